"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts seen in its training texts. A byte is encoded in the longest
context in which it was observed, plus an escape cost for each longer context. This is method C with full
exclusion (Moffat, "Implementing the PPM data compression scheme", 1990), with statistics that are not
updated during scoring. The predicted language is the one with the shortest exact code length for the text.

Before training and scoring, text is normalized: A to Z are lowercased and each run of ASCII digits,
punctuation and whitespace is collapsed to one space, since those carry no language information.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablewarden.llm.batches import (
    uint64_sort_keys,
    flatten_binary,
    map_batches,
    map_texts,
    concat_ranges,
    slice_texts,
)
from tablewarden.llm.corpus import encode_utf8, with_struct_fields
from tablewarden.runtime.frames import create_small_dataframe
from tablewarden.runtime.scratch import temporary_table
from tablewarden.runtime.session import run_concurrently

UNDETERMINED = "und"
ORDER = 3
MAX_NGRAMS = 2_000_000
MAX_LANGUAGES = 1000
MIN_SCORE = 0.5

# If even the best-matching model cannot compress a text, it is not in any of the trained languages.
MAX_BITS_PER_BYTE = 8.0

NUM_FOLDS = 3

# A text may cost up to this multiple of the upper quartile of its language's held-out costs, provided the
# sample is large enough. The bit allowance lets a short text contain a proper name or a rare letter.
COST_MARGIN = 2.0
MIN_TEXTS_FOR_LIMIT = 10
COST_ALLOWANCE_BITS = 64

SPACE = ord(" ")
BYTE_NORMALIZATION_TABLE = np.array(
    [ord(chr(byte).lower()) if chr(byte).isalpha() else SPACE for byte in range(128)],
    np.uint8,
)
BYTE_NORMALIZATION_TABLE = np.concatenate(
    [BYTE_NORMALIZATION_TABLE, np.arange(128, 256, dtype=np.uint8)]
)

# Pads the context before a text's first byte. This byte never occurs in UTF-8.
START_MARKER = b"\xff"

PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, bits_per_byte: double>"
HELD_OUT_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, bits_per_byte: double, cost: double>"
)


class BitCostTable(NamedTuple):
    """Lookup table from sorted keys to their costs in bits."""

    keys: np.ndarray
    bits: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of which ``keys`` are present and their bit costs (0 for missing keys)."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        found = self.keys[indices] == keys
        return found, np.where(found, self.bits[indices], 0.0)


class ContextTree:
    """Static PPM statistics for one language. An n-gram packs a context and its next byte into one integer.

    Bytes observed in a context are excluded from the next shorter one. This scales all of the shorter
    context's probabilities equally, so the factor is included in the longer context's escape cost.
    """

    def __init__(
        self, counts_by_order: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ):
        """Build the tree from the sorted n-grams, counts and context totals for each order, starting at 0.

        Totals include escapes and pruned n-grams, so pruning does not change the remaining probabilities.
        The probability mass of pruned n-grams moves to the escape symbol, through which they are encoded.
        """
        self.levels: list[tuple[BitCostTable, BitCostTable]] = []
        for order, (ngrams, counts, context_totals) in enumerate(counts_by_order):
            contexts, first_indices, context_ids = np.unique(
                ngrams >> 8, return_index=True, return_inverse=True
            )
            totals = context_totals[first_indices]
            escape_counts = totals - np.bincount(context_ids, counts)
            if order == 0:
                exclusion_factor = 1 / (256 - escape_counts)
            else:
                _, lower_order_bits = self.levels[-1][0].look_up(
                    _last_bytes(ngrams, order)
                )
                exclusion_factor = 1 / (
                    1 - np.bincount(context_ids, np.exp2(-lower_order_bits))
                )
            symbol_costs = BitCostTable(ngrams, -np.log2(counts / context_totals))
            self.levels.append(
                (
                    symbol_costs,
                    BitCostTable(
                        contexts, -np.log2(escape_counts / totals * exclusion_factor)
                    ),
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        unresolved = np.arange(len(ngrams))
        for order, (symbol_costs, escape_costs) in reversed(
            list(enumerate(self.levels))
        ):
            suffixes = _last_bytes(ngrams[unresolved], order + 1)
            found, cost = symbol_costs.look_up(suffixes)
            bits[unresolved] += cost
            unresolved = unresolved[~found]
            bits[unresolved] += escape_costs.look_up(suffixes[~found] >> 8)[1]
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """PPM model with one context tree per language, sorted by language name."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each UTF-8 text's code length in bits per language, and its number of encoded bytes."""
        ngrams, sizes = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        text_indices = np.repeat(np.arange(len(sizes)), sizes)
        unique_ngrams = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        bits = [
            np.bincount(
                text_indices, tree.code_lengths(unique_ngrams)[inverse], len(sizes)
            )
            for tree in self.trees.values()
        ]
        return np.stack(bits, axis=1), sizes


def train_language_model(
    labelled_df: DataFrame, order: int = ORDER, max_grams: int = MAX_NGRAMS
) -> LanguageModel:
    """Train a model with contexts of up to ``order`` bytes on rows that have a ``lang`` and a letter in ``text``.

    The ``max_grams`` budget bounds what is collected and broadcast, and is split equally across languages.
    A language over budget has its rarest n-grams pruned, but never its unigrams. Remaining n-grams keep their
    exact probabilities, and pruned ones back off to a shorter context. Rows are not deduplicated.
    """
    return _build_model(
        _aggregate_ngram_counts(labelled_df, order, folds=1), order, max_grams
    )


def train_fold_models(
    labelled_df: DataFrame, order: int = ORDER, max_grams: int = MAX_NGRAMS
) -> list[LanguageModel]:
    """Train ``NUM_FOLDS`` models, each with one fold held out, in a single pass over the texts.

    Folds are assigned from the normalized bytes, so duplicates are held out together. If all of a language's
    texts fall in one fold, they are not held out, since it has no other training data.
    """
    with temporary_table(
        _aggregate_ngram_counts(labelled_df, order, NUM_FOLDS)
    ) as counts_df:
        single_fold_flags_df = counts_df.groupBy("lang").agg(
            (F.min("fold") == F.max("fold")).alias("alone")
        )
        training_dfs = [
            counts_df.join(single_fold_flags_df, "lang").filter(
                f"fold != {fold} OR alone"
            )
            for fold in range(NUM_FOLDS)
        ]
        return run_concurrently(
            counts_df.sparkSession,
            *[partial(_build_model, df, order, max_grams) for df in training_dfs],
        )


def _aggregate_ngram_counts(
    labelled_df: DataFrame, order: int, folds: int
) -> DataFrame:
    if not 1 <= order <= 6:
        raise ValueError(f"order must be from 1 to 6, not {order}")
    texts_df = labelled_df.filter(
        F.isnotnull("lang") & _has_letter(F.col("text"))
    ).select("lang", encode_utf8("text").alias("text"))
    batch_counts_df = map_batches(
        texts_df,
        partial(_count_batch_ngrams, order, folds),
        "lang string, fold long, gram long, count long",
    )
    return batch_counts_df.groupBy("lang", "fold", "gram").agg(
        F.sum("count").alias("count")
    )


def _build_model(longest: DataFrame, order: int, max_grams: int) -> LanguageModel:
    suffixes_df = longest.selectExpr("*", f"explode(sequence(0, {order})) AS order")
    suffixes_df = suffixes_df.withColumn(
        "gram", F.expr("gram & (shiftleft(1L, 8 * order + 8) - 1)")
    )
    with temporary_table(
        suffixes_df.groupBy("lang", "order", "gram").agg(F.sum("count").alias("count"))
    ) as counts_df:
        thresholds = _min_count_thresholds(counts_df, max_grams)
        thresholds_df = create_small_dataframe(
            counts_df.sparkSession, thresholds, "lang string, number int, floor bigint"
        )
        context_window = Window.partitionBy("lang", "order", F.shiftright("gram", 8))
        totals_df = counts_df.withColumn(
            "total", F.sum(F.col("count") + 1).over(context_window)
        )
        retained_df = totals_df.join(F.broadcast(thresholds_df), "lang").filter(
            "count >= floor OR order = 0"
        )
        table = (
            retained_df.select("number", "order", "gram", "count", "total")
            .toArrow()
            .sort_by("gram")
        )

    def build_tree(language_id: int) -> ContextTree:
        language_table = table.filter(pc.equal(table["number"], language_id))
        levels = [
            language_table.filter(pc.equal(language_table["order"], level))
            for level in range(order + 1)
        ]
        return ContextTree(
            [
                tuple(level[name].to_numpy() for name in ("gram", "count", "total"))
                for level in levels
            ]
        )

    return LanguageModel(
        order,
        {
            threshold["lang"]: build_tree(threshold["number"])
            for threshold in thresholds
        },
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` columns, computed only from the full ``text``.

    The score is the language's posterior under a uniform prior, and ties are broken by language name. Texts
    that are null or have no letters, or all texts if the model is empty, get ``und`` with score 0. Rows are
    scored independently, regardless of id, and existing columns with these three names are replaced.
    """
    return with_struct_fields(docs_df, _predict_language(docs_df, model))


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows whose predicted language meets ``min_score`` and is in ``languages`` if given.

    One trained language always scores best, so text in an unknown language is detected by a cost above
    ``max_bits_per_byte``. Texts that are null or have no letters are always dropped. An empty model keeps the rest.
    """
    if not model.trees:
        return docs_df.filter(_has_letter(F.col("text")))
    allowed_languages = sorted(model.trees if languages is None else languages)
    predictions_df = docs_df.select(
        F.struct("*").alias("row"), _predict_language(docs_df, model).alias("verdict")
    )
    is_confident = (F.col("verdict.score") >= min_score) & (
        F.col("verdict.bits_per_byte") <= max_bits_per_byte
    )
    return predictions_df.filter(
        is_confident & F.col("verdict.lang_pred").isin(allowed_languages)
    ).select("row.*")


def filter_language_outliers(
    docs_df: DataFrame, order: int = ORDER, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return, unchanged, the rows whose text confidently matches a language learned from ``docs_df`` itself.

    A model underestimates the cost of its own training data, so each text is scored with its fold held out.
    The cost limit is that of the predicted language, falling back to that of ``lang``, then ``MAX_BITS_PER_BYTE``.
    Texts that are null or have no letters are always dropped. If no text is labelled, the rest are kept.
    """
    models = train_fold_models(docs_df, order)
    with_letters_df = docs_df.filter(_has_letter(F.col("text")))
    if not models[0].trees:
        return with_letters_df
    predictions_df = with_letters_df.select(
        F.struct("*").alias("row"), _predict_held_out(docs_df, models).alias("verdict")
    )
    limits = F.create_map(
        *[F.lit(value) for pair in _cost_limits(predictions_df) for value in pair]
    ).cast("map<string, double>")
    limit = F.coalesce(
        *[
            F.try_element_at(limits, F.col(name))
            for name in ("verdict.lang_pred", "row.lang")
        ]
    )
    within_limit = F.col("verdict.cost") <= F.least(limit, F.lit(MAX_BITS_PER_BYTE))
    return predictions_df.filter(
        within_limit & (F.col("verdict.score") >= min_score)
    ).select("row.*")


def _cost_limits(predictions_df: DataFrame) -> list[tuple[str, float]]:
    """Compute each language's bits-per-byte limit from the distinct texts whose prediction matches their label."""
    costs_df = predictions_df.filter("row.lang IS NOT NULL").select(
        "row.lang", F.xxhash64("row.text").alias("text"), "verdict"
    )
    with temporary_table(costs_df) as scored_df:
        correct_df = scored_df.filter("lang = verdict.lang_pred")
        # Round to bound the number of distinct values that the exact percentile holds in memory.
        rounded_df = correct_df.select(
            "lang", "text", F.round("verdict.bits_per_byte", 2).alias("cost")
        ).distinct()
        quartiles_df = rounded_df.groupBy("lang").agg(
            F.percentile("cost", 0.75).alias("cost"), F.count("*").alias("texts")
        )
        eligible_df = quartiles_df.filter(F.col("texts") >= MIN_TEXTS_FOR_LIMIT)
        return [(row.lang, COST_MARGIN * row.cost) for row in eligible_df.collect()]


def _predict_held_out(docs_df: DataFrame, models: Sequence[LanguageModel]) -> Column:
    """Return each text's out-of-fold prediction and ``cost``: bits per byte after subtracting ``COST_ALLOWANCE_BITS``."""
    broadcast_models = docs_df.sparkSession.sparkContext.broadcast(models)

    def predict_batch(texts: pa.Array) -> pa.Array:
        fold_ids = _assign_folds(texts, len(broadcast_models.value))
        predictions = []
        for fold in np.unique(fold_ids):
            (lang_pred, score, bits_per_byte), sizes = _score_texts(
                broadcast_models.value[fold], texts.filter(fold_ids == fold)
            )
            fields = [
                lang_pred,
                score,
                bits_per_byte,
                bits_per_byte - COST_ALLOWANCE_BITS / sizes,
            ]
            predictions.append(
                pa.StructArray.from_arrays(
                    fields, ["lang_pred", "score", "bits_per_byte", "cost"]
                )
            )
        return pa.concat_arrays(predictions).take(
            fold_ids.argsort(stable=True).argsort()
        )

    return map_texts("text", predict_batch, HELD_OUT_PREDICTION_SCHEMA)


def _predict_language(docs_df: DataFrame, model: LanguageModel) -> Column:
    undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
        PREDICTION_SCHEMA
    )
    if not model.trees:
        return undetermined
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        fields, _ = _score_texts(broadcast_model.value, texts)
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_byte"]
        )

    return F.when(
        _has_letter(F.col("text")), map_texts("text", predict_batch, PREDICTION_SCHEMA)
    ).otherwise(undetermined)


def _score_texts(model: LanguageModel, texts: pa.Array) -> tuple[list, np.ndarray]:
    """Return each text's ``PREDICTION_SCHEMA`` fields and its encoded byte count, clipped to at least 1."""
    bits, sizes = model.code_lengths(texts)
    min_bits = bits.min(axis=1)
    language_names = pa.array(list(model.trees))
    sizes = sizes.clip(min=1)
    score = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    return [language_names.take(bits.argmin(axis=1)), score, min_bits / sizes], sizes


def _assign_folds(texts: pa.Array, folds: int) -> np.ndarray:
    """Hash each text to a fold, ignoring ASCII case, digits, punctuation and whitespace as the model does."""
    if folds == 1:
        return np.zeros(len(texts), np.int64)
    table = BYTE_NORMALIZATION_TABLE.tobytes()
    ignored_bytes = bytes(np.flatnonzero(BYTE_NORMALIZATION_TABLE == SPACE).tolist())
    return np.array(
        [
            xxh64_intdigest(text.translate(table, ignored_bytes)) % folds
            for text in texts.to_pylist()
        ],
        np.int64,
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _min_count_thresholds(counts_df: DataFrame, max_grams: int) -> list[dict]:
    """Find the smallest power-of-two count threshold that keeps each language within its n-gram budget."""
    magnitudes_df = counts_df.groupBy(
        "lang", F.expr("length(bin(count)) - 1 AS magnitude")
    ).count()
    histograms = defaultdict(dict)
    for language, magnitude, num_ngrams in magnitudes_df.limit(
        64 * MAX_LANGUAGES + 1
    ).collect():
        histograms[language][magnitude] = num_ngrams
    if len(histograms) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def compute_threshold(histogram: dict[int, int]) -> int:
        cumulative_counts = np.cumsum(
            [histogram.get(magnitude, 0) for magnitude in range(62, -1, -1)]
        )
        return 2 ** int((cumulative_counts > max_grams // len(histograms)).sum())

    indexed_languages = enumerate(sorted(histograms))
    return [
        {
            "lang": name,
            "number": language_id,
            "floor": compute_threshold(histograms[name]),
        }
        for language_id, name in indexed_languages
    ]


def _count_batch_ngrams(
    order: int, folds: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for language in batch["lang"].unique():
        texts = batch["text"].filter(pc.equal(batch["lang"], language))
        fold_ids = _assign_folds(texts, folds)
        for fold in np.unique(fold_ids):
            text_chunks = slice_texts(texts.filter(fold_ids == fold))
            partial_counts = pa.chunked_array(
                [
                    pc.value_counts(_extract_ngrams(chunk, order)[0])
                    for chunk in text_chunks
                ]
            )
            totals = (
                pa.Table.from_struct_array(partial_counts)
                .group_by("values", use_threads=False)
                .aggregate([("counts", "sum")])
            )
            keys = {
                "lang": pa.repeat(language, len(totals)),
                "fold": pa.repeat(fold, len(totals)),
            }
            yield from pa.table(
                {**keys, "gram": totals["values"], "count": totals["counts_sum"]}
            ).to_batches()


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram for each normalized byte and its ``order`` preceding bytes, and the n-gram count per text."""
    data, sizes = flatten_binary(
        pc.binary_replace_slice(texts, 0, 0, START_MARKER * order)
    )
    symbols = BYTE_NORMALIZATION_TABLE[data]
    repeated_spaces = np.flatnonzero((symbols[1:] == SPACE) & (symbols[:-1] == SPACE))
    end_offsets = np.cumsum(sizes)
    end_offsets -= np.searchsorted(repeated_spaces, end_offsets)
    ngrams = uint64_sort_keys(np.delete(symbols, repeated_spaces)) >> np.uint64(
        8 * (7 - order)
    )
    cross_boundary_indices = concat_ranges(
        end_offsets - order, np.full(len(end_offsets), order)
    )
    return (
        np.delete(ngrams, cross_boundary_indices).view(np.int64),
        np.diff(end_offsets, prepend=0) - order,
    )


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & (2 ** (8 * count) - 1)
