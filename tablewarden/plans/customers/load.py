"""Customer load: quarantine, deduplicate, standardise and upsert, one batch at a time.

Transformations that do not depend on the stored customers run in a single pass over all pending batches.
Each batch is then published as one store snapshot containing its customers, its discards and metadata with
its fingerprint and counts. An interrupted load therefore resumes at the first unpublished batch. The
staged files are never modified.
"""

import logging
from bisect import bisect_left
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablewarden.functions.times import timestamp_ntz_literal
from tablewarden.operators.batches import (
    Batches,
    batch_fingerprints,
    select_new_batches,
)
from tablewarden.operators.constraints import (
    Rule,
    allowed_values,
    not_null,
    enforce_constraints,
    unique,
)
from tablewarden.operators.fingerprints import Fingerprint, VerificationError
from tablewarden.operators.merge import union_all
from tablewarden.operators.ordering import number_rows
from tablewarden.operators.ranking import best_per_key, flag_best
from tablewarden.plans.customers.rules import (
    DEFAULT_RULES,
    ATTRIBUTE_COLUMNS,
    DUPLICATE,
    EMAIL_CONFLICT,
    CUSTOMER_COLUMNS,
    CleansingRules,
    get_ranking_columns,
    numeric_id,
    get_rejection_reason,
    standardise_customers,
)
from tablewarden.runtime.frames import create_small_dataframe
from tablewarden.runtime.scratch import Scratch, materialize, temporary_table
from tablewarden.runtime.session import run_concurrently
from tablewarden.sources.merged import MergedTable
from tablewarden.sources.store import Draft, StoreSnapshot, Store
from tablewarden.sources.tables import BIGINT, INT, SCHEMAS, TEXT, TIME, build_schema

logger = logging.getLogger(__name__)

CUSTOMERS = MergedTable("customers", ["customer_id"])
DISCARD_LOG = "discard_log"
DISCARD_KINDS = ("rejected", "duplicates", "email_conflicts")
DISCARD_SCHEMA = build_schema(
    discard_id=BIGINT,
    **{column.name: column.dataType for column in SCHEMAS["customer_staging"]},
    discard_reason=TEXT,
    discard_time=TIME,
)


@dataclass(frozen=True)
class BatchCounts:
    """Row counts by outcome for one batch. ``staged`` is the sum of the five counts that follow it."""

    batch_no: int
    staged: int
    rejected: int
    duplicates: int
    email_conflicts: int
    inserted: int
    updated: int
    customers_after: int


def open_customer_store(
    store: Store, existing_customers: DataFrame | None = None
) -> StoreSnapshot:
    """Return the latest snapshot. A new store is initialised with ``existing_customers``, if provided."""
    snapshot = store.latest()
    if "consumed" in snapshot.notes:
        return snapshot
    draft = store.draft("start")
    draft.create(DISCARD_LOG, DISCARD_SCHEMA)
    draft.create(CUSTOMERS.settled_name, SCHEMAS["customer_master"])
    customer_count = (
        0
        if existing_customers is None
        else CUSTOMERS.replace(
            draft, existing_customers.select(*CUSTOMER_COLUMNS)
        ).count()
    )
    return draft.publish(consumed={}, customer_count=customer_count, discard_count=0)


def load_customers(
    staged: DataFrame,
    store: Store,
    now: datetime,
    existing_customers: DataFrame | None = None,
    rules: CleansingRules = DEFAULT_RULES,
    as_one_batch: bool = False,
) -> StoreSnapshot:
    """Load the unprocessed batches of ``staged`` in ascending ``batch_no`` order.

    Within a batch, each customer's top-ranked row is kept; across batches, the later row takes precedence.
    ``as_one_batch`` deduplicates and loads all pending rows together, under their highest batch number.
    Replaying an unchanged batch is a no-op. If a processed batch has changed, or a new batch has a lower
    number than a processed one, an error is raised before anything is written.
    """
    snapshot = open_customer_store(store, existing_customers)
    staged = staged.select(SCHEMAS["customer_staging"].names)
    pending = select_new_batches(
        batch_fingerprints(staged),
        get_last_batch_no(snapshot),
        partial(_find_batch_fingerprint, snapshot),
    )
    if not pending:
        return snapshot
    batch_groups = (
        [pending]
        if as_one_batch
        else [{batch_no: fingerprint} for batch_no, fingerprint in pending.items()]
    )
    load_no = F.lit(max(pending)) if as_one_batch else F.col("batch_no")
    rows = staged.filter(F.col("batch_no") >= min(pending)).withColumn(
        "load_no", load_no
    )
    constraints = _build_constraints(rules)
    with temporary_table(
        _prepare_rows(rows, rules),
        partition_by=["load_no"] if len(batch_groups) > 1 else [],
    ) as prepared:
        for batches in batch_groups:
            with Scratch(store.spark):
                snapshot = _load_batch(
                    snapshot,
                    prepared.filter(F.col("load_no") == max(batches)),
                    batches,
                    now,
                    constraints,
                )
    return snapshot


def get_last_batch_no(release: StoreSnapshot) -> int | None:
    """Return the highest batch number processed as of ``release``, or None if there is none."""
    return max(map(int, release.notes.get("consumed", ())), default=None)


def batch_counts(release: StoreSnapshot, after_version: int = 0) -> DataFrame:
    """Return one ``BatchCounts`` row per batch loaded after ``after_version``, up to and including ``release``."""
    metadata = (
        release.store.release(version).notes
        for version in range(after_version, release.number + 1)
    )
    counts = [
        current["counts"]
        for previous, current in pairwise(metadata)
        if current.get("counts") != previous.get("counts")
    ]
    schema = build_schema(
        **{
            name: INT if name == "batch_no" else BIGINT
            for name in BatchCounts.__annotations__
        }
    )
    return create_small_dataframe(release.store.spark, counts, schema)


def build_curated_customers(
    staged: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the result of loading ``staged`` as one batch into an empty store, without writing it."""
    lowest_id_first = F.bitwise_not("customer_id")
    return best_per_key(
        standardise_customers(staged, rules).select(*CUSTOMER_COLUMNS),
        ["email"],
        [lowest_id_first],
    )


def resolve_email_owners(incoming: DataFrame, existing_owners: DataFrame) -> DataFrame:
    """Return the owning ``customer_id`` for each email: the existing owner, otherwise the lowest incoming ID.

    Joining the result back on customer ID avoids skew when many rows share a placeholder email.
    """
    candidates = [
        incoming.selectExpr("email", "customer_id AS claimant"),
        existing_owners.selectExpr("email", "customer_id AS holder"),
    ]
    return (
        union_all(candidates)
        .groupBy("email")
        .agg(F.coalesce(F.min("holder"), F.min("claimant")).alias("customer_id"))
    )


def preview_merge(
    staged: DataFrame, customers: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each incoming customer's outcome for a dry run of loading ``staged`` as one batch."""
    incoming = standardise_customers(staged, rules)
    owners = resolve_email_owners(
        incoming, customers.join(incoming, "email", "left_semi")
    ).withColumn("owns_email", F.lit(True))
    stored = customers.select(
        "customer_id", F.struct(*ATTRIBUTE_COLUMNS).alias("stored")
    )
    changed_columns = F.concat_ws(
        ",",
        *[
            F.when(~F.col(name).eqNullSafe(F.col(f"stored.{name}")), name)
            for name in ATTRIBUTE_COLUMNS
        ],
    )
    outcome = (
        F.when(F.isnull("owns_email"), EMAIL_CONFLICT)
        .when(F.isnull("stored"), "insert")
        .when(changed_columns == "", "unchanged")
        .otherwise("update")
    )
    joined = incoming.join(stored, "customer_id", "left").join(
        owners, ["customer_id", "email"], "left"
    )
    return joined.select(
        "customer_id",
        "ingest_seq",
        outcome.alias("outcome"),
        F.when(outcome == "update", changed_columns).alias("changed_columns"),
    )


def _find_batch_fingerprint(
    release: StoreSnapshot, batch_no: int
) -> Fingerprint | None:
    """Find a batch's recorded fingerprint by binary search, since batch numbers increase with snapshot versions."""

    def has_reached_batch(version: int) -> bool:
        last_batch_no = get_last_batch_no(release.store.release(version))
        return last_batch_no is not None and last_batch_no >= batch_no

    fingerprints = release.store.release(
        bisect_left(range(release.number), True, key=has_reached_batch)
    ).notes["consumed"]
    return (
        Fingerprint(**fingerprints[str(batch_no)])
        if str(batch_no) in fingerprints
        else None
    )


def _build_constraints(rules: CleansingRules) -> list[Rule]:
    return [
        *[not_null(name) for name in CUSTOMER_COLUMNS],
        unique("customer_id"),
        unique("email"),
        allowed_values("gender", list(rules.genders)),
        allowed_values("status", list(rules.statuses)),
    ]


def _prepare_rows(pending: DataFrame, rules: CleansingRules) -> DataFrame:
    """Add a ``clean`` struct to the top-ranked valid row per load and customer, and a ``discard_reason`` to the rest."""
    validated = pending.withColumns(
        {"numeric_id": numeric_id(), "discard_reason": get_rejection_reason()}
    )
    ranked = flag_best(
        validated,
        ["load_no", "numeric_id"],
        get_ranking_columns(),
        "ingest_seq",
        F.isnull("discard_reason"),
        "best",
    )
    clean_columns = [
        column.alias(name) for name, column in rules.clean_details().items()
    ]
    return ranked.select(
        *pending.columns,
        F.coalesce("discard_reason", F.when(~F.col("best"), DUPLICATE)).alias(
            "discard_reason"
        ),
        F.when(
            F.col("best"),
            F.struct(F.col("numeric_id").alias("customer_id"), *clean_columns),
        ).alias("clean"),
    )


def _get_affected_customers(release: StoreSnapshot, incoming: DataFrame) -> DataFrame:
    """Find the stored customers that match an incoming ID or email, in a single scan of those columns.

    Returns ``(customer_id, email)`` for email matches and ``(customer_id, null)`` for ID matches.
    """

    def explode_join_keys(rows: DataFrame) -> DataFrame:
        exploded = rows.select(
            "customer_id", F.explode(F.array("email", F.lit(None))).alias("email")
        )
        return exploded.withColumn(
            "key", F.expr("if(email IS NULL, customer_id, xxhash64(email))")
        )

    def filter_by_incoming_keys(stored: DataFrame) -> DataFrame:
        return (
            explode_join_keys(stored)
            .join(incoming_keys, "key", "left_semi")
            .drop("key")
        )

    incoming_keys = explode_join_keys(incoming).select("key").distinct()
    return materialize(CUSTOMERS.read_some(release, filter_by_incoming_keys))


def _exclude_email_conflicts(
    incoming: DataFrame, affected_customers: DataFrame
) -> DataFrame:
    """Keep the ``incoming`` rows that own their email, with an ``existed`` flag for IDs already stored."""
    owners = resolve_email_owners(
        incoming, affected_customers.filter("email IS NOT NULL")
    )
    # collect_list is bounded: a customer owns at most two emails, the stored one and the incoming one.
    agg_exprs = [
        F.collect_list("email").alias("owned"),
        F.bool_or(F.isnull("email")).alias("existed"),
    ]
    per_customer = (
        owners.unionByName(affected_customers.filter("email IS NULL"))
        .groupBy("customer_id")
        .agg(*agg_exprs)
    )
    return incoming.join(per_customer, "customer_id").filter(
        "array_contains(owned, email)"
    )


def _load_batch(
    before: StoreSnapshot,
    rows: DataFrame,
    batches: Batches,
    now: datetime,
    constraints: list[Rule],
) -> StoreSnapshot:
    """Upsert the prepared ``rows`` from ``batches``, log the discards and publish a new snapshot."""
    draft = before.successor(f"batch-{max(batches)}")
    metadata = before.notes
    incoming = rows.filter("discard_reason IS NULL").select("clean.*")
    staged_count = sum(b.row_count for b in batches.values())
    upsert_metrics = Observation()
    count_exprs = [
        F.expr("count_if(NOT existed) inserted"),
        F.expr("count_if(existed) updated"),
    ]
    upserts = _exclude_email_conflicts(
        incoming, _get_affected_customers(before, incoming)
    ).observe(upsert_metrics, *count_exprs)
    loaded = CUSTOMERS.add(draft, upserts.select(*CUSTOMER_COLUMNS))
    insert_count = upsert_metrics.get["inserted"]
    update_count = upsert_metrics.get["updated"]

    # An email in use is never assigned to another customer, so validating the loaded rows covers the whole table.
    discard_counts, *_ = run_concurrently(
        before.store.spark,
        lambda: _log_discards(
            draft, rows, loaded, staged_count - insert_count - update_count, now
        ),
        lambda: enforce_constraints(loaded, constraints),
        lambda: CUSTOMERS.settle(draft),
    )
    customers_after = metadata["customer_count"] + insert_count
    counts = BatchCounts(
        max(batches),
        staged_count,
        **discard_counts,
        **upsert_metrics.get,
        customers_after=customers_after,
    )
    if staged_count != sum(discard_counts.values()) + insert_count + update_count:
        raise VerificationError(
            f"not every staged row was either loaded or discarded: {counts}"
        )
    logger.info("loading %s", counts)
    return draft.publish(
        consumed={
            str(batch_no): asdict(fingerprint)
            for batch_no, fingerprint in batches.items()
        },
        counts=asdict(counts),
        customer_count=counts.customers_after,
        discard_count=metadata["discard_count"] + sum(discard_counts.values()),
    )


def _log_discards(
    draft: Draft, rows: DataFrame, loaded: DataFrame, expected_count: int, now: datetime
) -> dict[str, int]:
    """Append the prepared ``rows`` that were not ``loaded`` to the discard log and return their counts by kind."""
    loaded_ids = loaded.selectExpr("customer_id AS loaded_id")
    email_conflicts = rows.filter("discard_reason IS NULL").join(
        loaded_ids, F.expr("clean.customer_id = loaded_id"), "anti"
    )
    discards = rows.filter("discard_reason IS NOT NULL").unionByName(
        email_conflicts.fillna({"discard_reason": EMAIL_CONFLICT})
    )
    log_entries = discards.select(
        *SCHEMAS["customer_staging"].names,
        "discard_reason",
        timestamp_ntz_literal(now).alias("discard_time"),
        F.array_position(
            F.lit([DUPLICATE, EMAIL_CONFLICT]), F.col("discard_reason")
        ).alias("kind"),
    )
    numbered = number_rows(
        log_entries,
        "discard_id",
        ["kind", "ingest_seq"],
        draft.notes["discard_count"] + 1,
        expected_count,
    )
    discard_metrics = Observation()
    count_exprs = [
        F.expr(f"count_if(kind = {kind}) AS {name}")
        for kind, name in enumerate(DISCARD_KINDS)
    ]
    draft.append(
        DISCARD_LOG, numbered.observe(discard_metrics, *count_exprs).drop("kind")
    )
    return discard_metrics.get
