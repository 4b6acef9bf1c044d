"""Intermediate results stored under ``spark.checkpoint.dir`` so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tablewarden.runtime import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Dictionary encoding takes half the write time, which is not worth it for a table read only a few times.
SCRATCH_OPTIONS = {"parquet.enable.dictionary": "false"}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tablewarden-")
    if checkpoint_dir is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, with the application ID in its name to identify the owner."""
    return f"{get_shared_folder(spark)}/{prefix}-{spark.sparkContext.applicationId}-{uuid.uuid4().hex}"


class Scratch:
    """Context manager that, on exit, deletes the tables written by ``materialize`` within its scope.

    Scopes can be nested. Each scope deletes only the folders it created.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: dict[str, DataFrame | None] = {}

    def __enter__(self) -> "Scratch":
        self._outer = _active_scratch.get()
        self._entry = _active_scratch.set(self)
        return self

    def __exit__(self, *exc_info) -> None:
        _active_scratch.reset(self._entry)
        for scratch_path in list(self._tables):
            self._remove(scratch_path)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a result that outlives this scope. It is owned by the enclosing scope, if any."""
        return (self._outer or Scratch(self._spark))._write(rows, (), {})

    def free(self, *dfs: DataFrame) -> None:
        """Delete the given tables before the scope exits. DataFrames this scope does not own are ignored."""
        for scratch_path, materialized_df in list(self._tables.items()):
            if any(materialized_df is df for df in dfs):
                self._remove(scratch_path)

    def _write(
        self, rows: DataFrame, partition_by: Sequence[str], options: Mapping[str, str]
    ) -> DataFrame:
        scratch_path = new_scratch_path(self._spark, "scratch")
        self._tables[scratch_path] = None
        rows.write.options(**SCRATCH_OPTIONS, **options).partitionBy(
            *partition_by
        ).parquet(scratch_path)
        self._tables[scratch_path] = rows.sparkSession.read.schema(rows.schema).parquet(
            scratch_path
        )
        return self._tables[scratch_path]

    def _remove(self, scratch_path: str) -> None:
        del self._tables[scratch_path]
        file_system, hadoop_path = files.resolve_hadoop_path(self._spark, scratch_path)
        file_system.delete(hadoop_path, True)


_active_scratch: ContextVar[Scratch | None] = ContextVar("scratch", default=None)


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write ``rows`` as a table in the shared folder and read it back.

    Unlike a checkpoint, the table supports column pruning and gives downstream joins accurate size
    statistics. It is deleted when the enclosing ``Scratch`` scope exits. Outside any scope it is
    retained, since a lazily evaluated result may still read it.
    """
    return (_active_scratch.get() or Scratch(rows.sparkSession))._write(
        rows, partition_by, options
    )


@contextmanager
def temporary_table(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a new ``Scratch`` scope and yield the result."""
    with Scratch(rows.sparkSession):
        yield materialize(rows, partition_by)
