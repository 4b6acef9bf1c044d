"""Distribute this package to the executors, for jobs whose Python tasks import it."""

import io
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tablewarden.runtime import files
from tablewarden.runtime.scratch import new_scratch_path

PACKAGE_DIR = Path(__file__).resolve().parents[1]


@lru_cache(maxsize=1)
def ship_package(context: SparkContext) -> None:
    """Zip the package and add it to the application once. Skipped when run from an archive, which is already shipped."""
    if not PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                str(source_file.relative_to(PACKAGE_DIR.parent)),
                source_file.read_bytes(),
            )
    spark = SparkSession.active()
    path = f"{new_scratch_path(spark, PACKAGE_DIR.name)}.zip"
    files.create_file(spark, path, zip_buffer.getvalue())
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    context.addPyFile(file_system.makeQualified(hadoop_path).toString())
