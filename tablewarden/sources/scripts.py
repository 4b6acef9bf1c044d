"""Export rows as a script of idempotent SQL INSERT statements, and parse such scripts back into rows.

A script is a folder with one numbered subfolder of text files per table. Run in name order, the
files load parent tables before child tables. Each script is published as a store snapshot.
"""

import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewarden.functions.sql_text import (
    LITERAL_PATTERN,
    parse_sql_literal,
    sql_literal,
)
from tablewarden.runtime.session import run_concurrently
from tablewarden.sources.store import Store

# Values may contain newlines, so a newline alone cannot delimit statements. This SQL comment can,
# because no literal contains an unescaped single quote. It keeps script files splittable in Spark.
STATEMENT_END = " --'\n"


def _build_insert_prefix_and_suffix(
    table: str, schema: StructType, key: str
) -> tuple[str, str]:
    return (
        f"INSERT INTO {table} ({', '.join(schema.names)}) VALUES (",
        f") ON CONFLICT ({key}) DO NOTHING;",
    )


def build_insert_statement(table: str, schema: StructType, key: str) -> Column:
    """Build the SQL statement that inserts the current row unless its key already exists."""
    prefix, suffix = _build_insert_prefix_and_suffix(table, schema, key)
    values = [sql_literal(F.col(field.name), field.dataType) for field in schema]
    return F.concat(F.lit(prefix), F.concat_ws(", ", *values), F.lit(suffix))


def write_script(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str], path: str
) -> None:
    """Publish ``tables``, in the order given, as the current script under ``path``.

    Each script is written to a new subfolder to avoid conflicts with earlier scripts or an interrupted run's output.
    """
    draft = Store(next(iter(tables.values())).sparkSession, path).draft("script")
    folders = {
        name: f"{draft.folder}/{position:02d}_{name}"
        for position, name in enumerate(tables, start=1)
    }

    def write_statements(name: str) -> None:
        statements_df = tables[name].select(
            build_insert_statement(name, tables[name].schema, keys[name])
        )
        statements_df.write.text(f"{path}/{folders[name]}", lineSep=STATEMENT_END)

    run_concurrently(
        draft.store.spark, *[partial(write_statements, name) for name in tables]
    )
    draft.publish(script=folders)


def read_statements(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read each table's statements from the latest complete script into a ``statement_text`` column."""
    if (folders := Store(spark, path).latest().notes.get("script")) is None:
        raise FileNotFoundError(f"no complete script in {path}")
    return {
        name: spark.read.text(f"{path}/{folder}", lineSep=STATEMENT_END).toDF(
            "statement_text"
        )
        for name, folder in folders.items()
    }


def parse_insert_statements(
    statements_df: DataFrame, table: str, schema: StructType, key: str
) -> DataFrame:
    """Parse each statement into the row it inserts, keeping the ``statement_text`` column.

    Only the format produced by ``build_insert_statement`` is supported. Anything else fails the job,
    since skipping it would lose a row.
    """
    prefix, suffix = _build_insert_prefix_and_suffix(table, schema, key)
    statement_text = F.col("statement_text")
    literals = F.regexp_extract_all(
        F.substr(statement_text, F.lit(len(prefix) + 1)), F.lit(LITERAL_PATTERN), 0
    )
    statement_pattern = rf"\A{re.escape(prefix)}{', '.join([LITERAL_PATTERN] * len(schema))}{re.escape(suffix)}\z"
    parse_error = F.raise_error(
        F.concat(F.lit(f"not an insert statement for {table}: "), statement_text)
    )
    literals_df = statements_df.withColumn(
        "literals",
        F.when(statement_text.rlike(statement_pattern), literals).otherwise(
            parse_error
        ),
    )
    values = [
        parse_sql_literal(F.col("literals")[position], field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    ]
    return literals_df.select(*values, statement_text)
