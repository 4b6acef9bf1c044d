"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
source's cumulative word count, including that document, divided by the source's target. Documents are
selected in finish-time order until the budget is reached, so source proportions hold throughout the mix.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.numbers import zero_if_null, total
from tablewarden.llm.corpus import deduplicate_by_id, word_count
from tablewarden.operators.ordering import number_rows, with_running_total
from tablewarden.operators.skew import HotKeys, skew_join
from tablewarden.runtime.frames import create_small_dataframe
from tablewarden.runtime.scratch import Scratch, materialize

type Weights = Mapping[str | None, float] | Sequence[float]

# Null-safe join key that sorts the null source last.
SOURCE_KEY_EXPR = "coalesce(concat('+', source), '-') AS queue"


@dataclass(frozen=True)
class MixPlan:
    """Document statistics and sampling schedule for a data mix.

    ``documents`` has ``(doc_id, source, size, source_size, target)``, with all sizes in words. ``schedule`` has
    one ``(doc_id, epoch, size, finish, end)`` row per use of a document; ``end`` is the mix's cumulative word count.
    """

    documents: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return ``documents`` with each document's sampled word count (``taken``) and number of ``copies``."""
        copy_counts = self.schedule.groupBy("doc_id").agg(F.count("*").alias("copies"))
        with_copies = self.documents.join(copy_counts, "doc_id", "left").withColumn(
            "copies", zero_if_null("copies")
        )
        return with_copies.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_fraction: float,
    max_epochs: int,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of at most ``budget_fraction`` of the total word count, using each document at most ``max_epochs`` times.

    ``weights`` is either a mapping, where unlisted sources get weight 0, or a sequence assigned round-robin to
    the sources in code-point order. A source's shortfall is redistributed among the others by weight.

    Null counts as a source and sorts last. Documents with null text or no words are never selected, and long
    ones are never truncated. Finish-time ties are broken by id, so the plan is deterministic. Ids are
    deduplicated with ``deduplicate_by_id``, other columns are ignored, and empty input gives an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_fraction < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "a mix needs weights and a budget that are not negative, and at least one epoch"
        )
    docs = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            F.expr(SOURCE_KEY_EXPR),
            word_count("text").alias("size"),
        )
    )
    with Scratch(docs.sparkSession) as scratch:
        sources = materialize(
            _with_weights(
                doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size")),
                weights,
            )
        )
        budget = budget_fraction * sources.agg(total("source_size")).first()[0]
        targets = scratch.keep(_with_targets(sources, budget, max_epochs))
        hot_keys = HotKeys(doc_sizes, ["queue"])
        documents = skew_join(doc_sizes, targets, ["queue"], hot=hot_keys)

        epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch")
        queued = documents.filter("size > 0 AND target > 0").select(
            "queue", "target", "doc_id", "size", epochs
        )
        shuffle_order = ["epoch", F.xxhash64("doc_id", "epoch", F.lit(seed)), "doc_id"]
        queued = with_running_total(
            queued, "source_words", F.col("size"), shuffle_order, ["queue"]
        )
        finish_times = materialize(
            queued.selectExpr(
                "doc_id", "epoch", "size", "source_words / target AS finish"
            )
        )
        schedule = with_running_total(
            finish_times, "end", F.col("size"), ["finish", "doc_id", "epoch"]
        )
        return MixPlan(
            documents.drop("queue"),
            scratch.keep(schedule.filter(F.col("end") <= budget)),
        )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    budget_fraction: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by ``plan_mix``, unchanged and in schedule order. Repeated documents keep their id."""
    docs = deduplicate_by_id(docs)
    schedule = plan_mix(docs, weights, budget_fraction, max_epochs, seed).schedule
    doc_structs = docs.select("doc_id", F.struct("*").alias("row"))
    return (
        doc_structs.join(schedule.select("doc_id", "end"), "doc_id")
        .orderBy("end")
        .select("row.*")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        lookup = [
            {"source": source, "weight": float(weight)}
            for source, weight in weights.items()
        ]
        lookup = create_small_dataframe(
            sources.sparkSession, lookup, "source string, weight double"
        ).selectExpr(SOURCE_KEY_EXPR, "weight")
        return sources.join(lookup, "queue", "left").withColumn(
            "weight", zero_if_null("weight")
        )
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        (F.col("turn") % len(weights)).cast("int")
    ]
    return (
        number_rows(sources, "turn", ["queue"], first=0)
        .withColumn("weight", round_robin_weight)
        .drop("turn")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Compute word targets by water-filling, redistributing the shortfall of exhausted sources by weight."""
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight, prev_exhausted_count = 0.0, -1
    while True:
        is_exhausted = capacity <= words_per_weight * weight
        aggregates = [
            F.count_if(is_exhausted),
            total(F.when(is_exhausted, capacity)),
            total(F.when(~is_exhausted, weight)),
        ]
        exhausted_count, exhausted_words, remaining_weight = sources.agg(
            *aggregates
        ).first()
        if exhausted_count <= prev_exhausted_count or not remaining_weight:
            return sources.select(
                "queue",
                "source_size",
                F.least(capacity, words_per_weight * weight).alias("target"),
            )
        words_per_weight = (budget - exhausted_words) / remaining_weight
        prev_exhausted_count = exhausted_count
