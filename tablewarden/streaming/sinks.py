"""Exactly-once streaming sinks for a store or a plain Parquet directory."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewarden.runtime.scratch import Scratch
from tablewarden.sources.store import Draft, Store

# The checkpoint is stored inside the output directory so both are retained, copied and deleted together.
CHECKPOINT_FOLDER = "_progress"


def start(writer: DataStreamWriter, root: str, every: str | None) -> StreamingQuery:
    """Start the stream that writes to ``root``, resuming from its checkpoint if one exists."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{root}/{CHECKPOINT_FOLDER}")
        .trigger(**trigger)
        .start()
    )


def append_to_folder(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), every: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet directory. The file sink's metadata log excludes files from failed attempts."""
    return start(
        df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path),
        path,
        every,
    )


def publish_each_batch(
    df: DataFrame,
    store: Store,
    write_batch: Callable[[Draft, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write each micro-batch to a draft using ``write_batch`` and commit it with the batch ID.

    Spark replays a batch if the query stops between writing and checkpointing it. The committed ID
    makes replays idempotent. Scratch tables are cleaned up at the end of each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft(f"stream-{batch_id}")
        last_batch_id = draft.notes.get("micro_batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{store.root} holds micro-batch {last_batch_id}, but its {CHECKPOINT_FOLDER} is behind that"
            )
        if batch_id > last_batch_id:
            with Scratch(store.spark):
                write_batch(draft, batch_df)
            draft.publish(micro_batch=batch_id)
        else:
            # A stateful query commits its state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    return start(
        df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        store.root,
        every,
    )
