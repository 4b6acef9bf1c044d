"""Replay detection for numbered batches that must be processed exactly once and in order."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tablewarden.operators.fingerprints import Fingerprint, compute_fingerprints_by

type Batches = Mapping[int, Fingerprint]


class ChangedBatchError(ValueError):
    """Raised when a loaded batch is replayed with different rows. Skipping it would lose data."""


class LateBatchError(ValueError):
    """Raised when a new batch precedes one already loaded. Applying it would overwrite newer values with stale ones."""


def batch_fingerprints(df: DataFrame) -> dict[int, Fingerprint]:
    """Return each batch's fingerprint, including its maximum ``ingest_seq``, in ascending ``batch_no`` order."""
    return dict(
        sorted(
            compute_fingerprints_by(
                df.select(sorted(df.columns)), "batch_no", "ingest_seq"
            ).items()
        )
    )


def select_new_batches(
    incoming: Batches,
    last_batch_no: int | None,
    get_loaded_fingerprint: Callable[[int], Fingerprint | None],
) -> Batches:
    """Return the ``incoming`` batches after ``last_batch_no``. Raise if any other batch is not an exact replay."""
    for batch_no, fingerprint in incoming.items():
        if last_batch_no is None or batch_no > last_batch_no:
            break
        if (loaded_fingerprint := get_loaded_fingerprint(batch_no)) is None:
            raise LateBatchError(
                f"batch {batch_no} comes too late: batch {last_batch_no} is already loaded"
            )
        if not fingerprint.matches(loaded_fingerprint):
            count_description = (
                "as many others"
                if fingerprint.row_count == loaded_fingerprint.row_count
                else fingerprint.row_count
            )
            raise ChangedBatchError(
                f"batch {batch_no} was loaded with {loaded_fingerprint.row_count} rows but now has {count_description}"
            )
    return {
        batch_no: fingerprint
        for batch_no, fingerprint in incoming.items()
        if last_batch_no is None or batch_no > last_batch_no
    }
