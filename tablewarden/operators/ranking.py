"""Per-key ranking and deduplication. Each input partition is reduced locally before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    merits: Sequence[str | Column],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the highest ``merits`` for each key, compared in order with nulls lowest.

    ``count_as`` names an optional column with the number of input rows for the key.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    best_df = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*merits)).alias("_best"),
        *count_exprs,
    )
    columns = [name if name in keys else f"_best.`{name}`" for name in rows.columns]
    return best_df.select(*columns, *([count_as] if count_as else []))


def flag_best(
    rows: DataFrame,
    keys: Sequence[str],
    merits: Sequence[str | Column],
    row_id: str,
    is_eligible: Column,
    flag_column: str,
) -> DataFrame:
    """Keep all rows and flag those that ``best_per_key`` would select from the eligible ones.

    The selected rows are joined back on the unique ``row_id``, so a hot key is spread across tasks.
    The result is evenly partitioned, even if the input was a single file.
    """
    best_ids_df = (
        rows.filter(is_eligible)
        .groupBy(*keys)
        .agg(F.max_by(row_id, F.struct(*merits)).alias(row_id))
    )
    flagged_df = rows.repartition(*keys, row_id).join(
        best_ids_df.withColumn(flag_column, F.lit(True)), [*keys, row_id], "left"
    )
    return flagged_df.select(
        *rows.columns, F.col(flag_column).isNotNull().alias(flag_column)
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_as: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order_by``, with their rank in ``rank_as`` if given.

    Spark limits each input partition to ``count`` rows per key before the shuffle, for counts up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank_column = rank_as or "_rank"
    ranked_df = rows.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_column) <= count).drop("_rank")


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the duplicated non-null keys with ``occurrences``, ``surplus`` and any extra ``aggregates``."""
    grouped = rows.dropna(subset=list(keys)).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("occurrences"),
        (F.count("*") - 1).alias("surplus"),
        *aggregates,
    ).filter(F.col("occurrences") > 1)
