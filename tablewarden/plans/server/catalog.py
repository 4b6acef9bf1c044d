"""Size, usage and dependency reports for the server's tables, indexes and views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tablewarden.functions.numbers import zero_if_null, pretty_size, rounded_ratio
from tablewarden.operators.graph import find_reachable_nodes
from tablewarden.operators.skew import skew_join

# An index whose name contains this marker is assumed to back a primary key, and is needed even if never scanned.
PRIMARY_KEY_MARKER = "pk"


def filter_objects_by_kind(objects: DataFrame, kind: str) -> DataFrame:
    """Return catalog entries of the given kind: ``table``, ``index`` or ``view``."""
    return objects.filter(F.col("object_kind") == kind)


def _get_indexes(objects: DataFrame) -> DataFrame:
    indexes = filter_objects_by_kind(objects, "index")
    return indexes.selectExpr(
        "object_name AS index_name", "parent_name AS table_name", "size_bytes"
    )


def compute_table_sizes(objects: DataFrame) -> DataFrame:
    """Compute each table's size with and without its indexes. Null sizes count as 0."""
    indexes = filter_objects_by_kind(objects, "index").groupBy(
        F.col("parent_name").alias("object_name")
    )
    indexes = indexes.agg(
        F.count("*").alias("index_count"), F.sum("size_bytes").alias("index_bytes")
    )
    tables = filter_objects_by_kind(objects, "table").join(
        indexes, "object_name", "left"
    )
    total_bytes = zero_if_null("size_bytes") + zero_if_null("index_bytes")
    return tables.select(
        F.col("object_name").alias("table_name"),
        zero_if_null("size_bytes").alias("table_bytes"),
        zero_if_null("index_count").alias("index_count"),
        zero_if_null("index_bytes").alias("index_bytes"),
        total_bytes.alias("total_bytes"),
        pretty_size(total_bytes).alias("size_text"),
    )


def find_unused_indexes(objects: DataFrame, log: DataFrame) -> DataFrame:
    """Find non-primary-key indexes that add storage and write overhead but that no logged statement used."""
    indexes = _get_indexes(objects).filter(
        ~F.col("index_name").contains(PRIMARY_KEY_MARKER)
    )
    used_indexes = log.select(F.explode("indexes_used").alias("index_name")).distinct()
    return indexes.join(used_indexes, "index_name", "left_anti")


def summarize_index_scans(objects: DataFrame, log: DataFrame) -> DataFrame:
    """Return each index's size, logged scan count and last scan time."""
    scans = log.select(
        F.explode("indexes_used").alias("index_name"), "logged_at"
    ).groupBy("index_name")
    scans = scans.agg(
        F.count("*").alias("scans"), F.max("logged_at").alias("last_scanned")
    )
    return _get_indexes(objects).join(scans, "index_name", "left").fillna({"scans": 0})


def profile_table_scans(objects: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the count and average duration of sequential and index scans for each queried table."""

    def avg_duration_ms(condition: Column) -> Column:
        duration_us = F.when(condition, F.col("duration_us").cast("decimal(19,0)"))
        return rounded_ratio(
            F.sum(duration_us), 1000 * F.count(duration_us), DecimalType(20, 3)
        )

    uses_index = F.exists("indexes_used", F.isnotnull).eqNullSafe(True)
    reads = log.filter(F.col("command_tag") == "SELECT").groupBy("object_name")
    profiles = reads.agg(
        F.count_if(~uses_index).alias("sequential_reads"),
        avg_duration_ms(~uses_index).alias("avg_sequential_ms"),
        F.count_if(uses_index).alias("index_reads"),
        avg_duration_ms(uses_index).alias("avg_index_ms"),
    )
    table_profiles = profiles.join(
        filter_objects_by_kind(objects, "table"), "object_name", "left_semi"
    )
    return table_profiles.withColumnRenamed("object_name", "table_name")


def compute_drop_impact(objects: DataFrame) -> DataFrame:
    """List the objects that ``DROP ... CASCADE`` would remove for each table, with their dependency depth."""
    sources = F.concat(F.array("parent_name"), F.coalesce("depends_on", F.array()))
    edges = objects.select(
        F.explode(sources).alias("source"), F.col("object_name").alias("target")
    )
    dependents = find_reachable_nodes(
        filter_objects_by_kind(objects, "table").select("object_name"), edges
    )
    kinds = objects.selectExpr("object_name AS node", "object_kind AS dependent_kind")
    with_kind = skew_join(dependents, kinds, ["node"])
    return with_kind.selectExpr(
        "start AS table_name", "node AS dependent_name", "dependent_kind", "distance"
    )
