"""Ingest landing files into a staging table with their raw values intact, and retire processed batches."""

import uuid
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewarden.operators.batches import batch_fingerprints, select_new_batches
from tablewarden.operators.constraints import not_null, enforce_constraints, unique
from tablewarden.operators.fingerprints import Fingerprint
from tablewarden.operators.merge import union_all
from tablewarden.operators.ordering import number_rows
from tablewarden.runtime import files
from tablewarden.runtime.frames import create_small_dataframe
from tablewarden.runtime.scratch import Scratch
from tablewarden.sources.logs import append_new_rows, unseen
from tablewarden.sources.store import StoreSnapshot, Store
from tablewarden.sources.usage import list_files

STAGING_TABLE = "staging"
LANDED_FILES_TABLE = "landed_files"
RETIRED_BATCHES_TABLE = "retired_batches"
RETIRED_BATCHES_SCHEMA = (
    "batch_no int, ingest_seq bigint, row_count bigint, checksum decimal(38,0)"
)
INGEST_ORDER_KEYS = ("batch_no", "ingest_seq")

# Reader and writer options per format. In CSV an empty field is null and a quoted empty field is an empty string.
# Multiline CSV files are not splittable, so large inputs should be delivered as many files.
FILE_FORMATS = {
    "csv": {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "enforceSchema": False,
    },
    "json": {},
    "xml": {"rowTag": "row", "ignoreSurroundingSpaces": False},
    "parquet": {},
}


def _get_format_options(file_format: str) -> dict:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file format must be one of {', '.join(FILE_FORMATS)}, not {file_format!r}"
        )
    return FILE_FORMATS[file_format]


def write_landing_files(df: DataFrame, path: str, file_format: str) -> None:
    """Write ``df`` to a new folder with the format options that ``read_landing_files`` expects."""
    df.write.format(file_format).options(**_get_format_options(file_format)).save(path)


def read_landing_files(
    spark: SparkSession,
    path: str | list[str],
    file_format: str,
    schema: StructType,
    **options,
) -> DataFrame:
    """Read landing files with ``schema``. Invalid values load as strings; a malformed record fails the read."""
    # Readers convert nullValue (by default the empty string) to null, so use a sentinel that no input contains.
    strict_options = {"mode": "FAILFAST", "nullValue": uuid.uuid4().hex}
    reader = spark.read.format(file_format).schema(schema)
    return reader.options(
        **{**_get_format_options(file_format), **strict_options, **options}
    ).load(path)


def stage_rows(store: Store, incoming_df: DataFrame) -> StoreSnapshot:
    """Append rows that already have ``batch_no`` and ``ingest_seq`` to the staging table.

    These keys preserve ingestion order regardless of partitioning and make the load idempotent, even
    after a batch is retired. Different rows under a retired batch number, or a new batch numbered
    below a retired one, are rejected before anything is written.
    """
    draft = store.draft("landing")
    if (retired_through := draft.notes.get("retired_through")) is not None:
        replay_fingerprints = batch_fingerprints(
            incoming_df.filter(F.col("batch_no") <= retired_through)
        )
        retired_batches = (
            draft.read(RETIRED_BATCHES_TABLE)
            .filter(F.col("batch_no").isin(*replay_fingerprints))
            .collect()
        )
        select_new_batches(
            replay_fingerprints,
            retired_through,
            {
                row.batch_no: Fingerprint(row.row_count, int(row.checksum))
                for row in retired_batches
            }.get,
        )
        incoming_df = incoming_df.filter(
            F.isnull("batch_no") | (F.col("batch_no") > retired_through)
        )
    appended_df = append_new_rows(draft, STAGING_TABLE, incoming_df, INGEST_ORDER_KEYS)
    enforce_constraints(
        appended_df.withColumn("arrival", F.struct(*INGEST_ORDER_KEYS)),
        [*map(not_null, INGEST_ORDER_KEYS), unique("arrival")],
    )
    return draft.publish()


def retire_batches(store: Store, max_batch_no: int) -> StoreSnapshot:
    """Remove batches up to and including ``max_batch_no`` from the staging table, retaining only their fingerprints."""
    snapshot = store.latest()
    staged_df = snapshot.read(STAGING_TABLE)
    should_retire = F.col("batch_no") <= max_batch_no
    if not (fingerprints := batch_fingerprints(staged_df.filter(should_retire))):
        return snapshot
    records = [
        {"batch_no": batch_no, "ingest_seq": fingerprint.max_id, **asdict(fingerprint)}
        for batch_no, fingerprint in fingerprints.items()
    ]
    draft = snapshot.successor("retirement")
    draft.append(
        RETIRED_BATCHES_TABLE,
        create_small_dataframe(store.spark, records, RETIRED_BATCHES_SCHEMA).coalesce(
            1
        ),
    )
    draft.write(STAGING_TABLE, staged_df.filter(~should_retire))
    return draft.publish(retired_through=max(fingerprints))


def land_files(
    store: Store, path: str, file_format: str, schema: StructType, **options
) -> StoreSnapshot:
    """Read landing files and append them to the staging table using ``stage_rows``."""
    return stage_rows(
        store, read_landing_files(store.spark, path, file_format, schema, **options)
    )


def land_unnumbered_files(
    store: Store, path: str, file_format: str, schema: StructType, **options
) -> StoreSnapshot:
    """Append files under ``path`` that have not been ingested yet to the staging table as the next batch.

    The files contain every column of ``schema`` except ``batch_no`` and ``ingest_seq``. Sequence numbers
    are assigned by file name, then by row position within each file.
    """
    spark, snapshot = store.spark, store.latest()
    new_files = [
        row.path
        for row in unseen(
            snapshot, LANDED_FILES_TABLE, list_files(spark, [path]), ["path"]
        ).collect()
    ]
    if not new_files:
        return snapshot
    ingest_key_dfs = [
        snapshot.read(name).select(*INGEST_ORDER_KEYS)
        for name in (STAGING_TABLE, RETIRED_BATCHES_TABLE)
        if name in snapshot
    ]
    last_batch_no, last_seq = (
        union_all(ingest_key_dfs).agg(*map(F.max, INGEST_ORDER_KEYS)).first()
        if ingest_key_dfs
        else (0, 0)
    )
    batch_no = F.lit((last_batch_no or 0) + 1)

    file_schema = StructType(
        [field for field in schema if field.name not in INGEST_ORDER_KEYS]
    )
    incoming_df = read_landing_files(
        spark,
        list(map(files.escape_glob, new_files)),
        file_format,
        file_schema,
        **options,
    )
    order_columns = {
        "_file": F.col("_metadata.file_path"),
        "_block": F.col("_metadata.file_block_start"),
        "_row": F.monotonically_increasing_id(),
    }
    new_files_df = create_small_dataframe(
        spark, [{"path": file} for file in new_files], "path string"
    )
    draft = snapshot.successor("landing")
    with Scratch(spark):
        numbered_df = number_rows(
            incoming_df.withColumns(order_columns),
            "ingest_seq",
            list(order_columns),
            first=(last_seq or 0) + 1,
        )
        draft.append(
            STAGING_TABLE,
            numbered_df.withColumn("batch_no", batch_no).select(*schema.names),
        )
    draft.append(LANDED_FILES_TABLE, new_files_df.withColumn("batch_no", batch_no))
    return draft.publish()
