"""Compare table contents using row counts and checksums, without shuffling either table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablewarden.functions.digests import row_checksum, row_digest
from tablewarden.operators.merge import union_with_label


class VerificationError(RuntimeError):
    """Raised when a table does not contain the expected rows."""


@dataclass(frozen=True)
class Fingerprint:
    """Metrics that identify a table's contents. The slow, portable ``digest`` is computed only on request."""

    row_count: int
    checksum: int
    digest: int | None = None
    max_id: int | None = None

    def matches(self, other: "Fingerprint") -> bool:
        """Return whether the row counts, checksums and digests (if both are present) match."""
        digests_match = (
            None in (self.digest, other.digest) or self.digest == other.digest
        )
        return (self.row_count, self.checksum) == (
            other.row_count,
            other.checksum,
        ) and digests_match


class FingerprintObserver:
    """Computes a fingerprint during a single write, avoiding an extra scan.

    Attach it after the last shuffle, the only stage where Spark does not double-count retried tasks.
    """

    def __init__(self, key: str | None = None, portable: bool = False):
        self._key = key
        self._portable = portable
        self._observation = Observation()

    def attach(
        self, df: DataFrame, columns: Sequence[str] = (), counted: Column | None = None
    ) -> DataFrame:
        """Observe ``columns`` of the rows matching ``counted`` (all by default), leaving the data unchanged."""
        return df.observe(
            self._observation,
            *_fingerprint_aggregates(
                columns or df.columns, self._portable, self._key, counted
            ),
        )

    def read(self) -> Fingerprint:
        """Return the fingerprint. Call only after the write has succeeded."""
        return _fingerprint_from_metrics(self._observation.get)


def fingerprints(
    tables: Mapping[str, DataFrame], portable: bool = False
) -> dict[str, Fingerprint]:
    """Compute fingerprints for several tables in a single query."""
    metrics_by_table = {
        name: df.agg(*_fingerprint_aggregates(df.columns, portable))
        for name, df in tables.items()
    }
    results = {
        row.name: _fingerprint_from_metrics(row.asDict())
        for row in union_with_label(metrics_by_table, "name").collect()
    }
    return {name: results[name] for name in tables}


def compute_fingerprints_by(
    df: DataFrame, group_column: str, key: str | None = None
) -> dict[Any, Fingerprint]:
    """Compute a fingerprint for each value of ``group_column``, which must have low cardinality."""
    metrics_df = df.groupBy(group_column).agg(
        *_fingerprint_aggregates(df.columns, portable=False, key=key)
    )
    return {
        row[group_column]: _fingerprint_from_metrics(row.asDict())
        for row in metrics_df.collect()
    }


def verify_fingerprints(
    actual: Mapping[str, Fingerprint], expected: Mapping[str, Fingerprint]
) -> None:
    """Raise ``VerificationError`` if any fingerprint in ``actual`` does not match the expected one."""
    mismatched_tables = [
        name
        for name, fingerprint in actual.items()
        if not fingerprint.matches(expected[name])
    ]
    if mismatched_tables:
        raise VerificationError(
            "; ".join(
                f"{name} is {actual[name]}, not {expected[name]}"
                for name in mismatched_tables
            )
        )


def _fingerprint_aggregates(
    columns: Sequence[str],
    portable: bool,
    key: str | None = None,
    counted: Column | None = None,
) -> list[Column]:
    def null_if_excluded(value: Column) -> Column:
        return value if counted is None else F.when(counted, value)

    aggregates = [
        F.count(null_if_excluded(F.lit(1))).alias("row_count"),
        F.sum(null_if_excluded(row_checksum(columns))).alias("checksum"),
    ]
    if portable:
        aggregates.append(F.sum(null_if_excluded(row_digest(columns))).alias("digest"))
    if key:
        aggregates.append(
            F.max(null_if_excluded(F.col(key))).try_cast("bigint").alias("max_id")
        )
    return aggregates


def _fingerprint_from_metrics(metrics: Mapping) -> Fingerprint:
    digest = int(metrics["digest"] or 0) if "digest" in metrics else None
    return Fingerprint(
        metrics["row_count"],
        int(metrics["checksum"] or 0),
        digest,
        metrics.get("max_id"),
    )
