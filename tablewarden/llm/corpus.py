"""Corpus table schemas, shared column helpers and deduplication by id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators.skew import skew_join
from tablewarden.runtime.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. It has at least the columns in ``SCHEMAS``, possibly with wider types."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields to ``df`` as top-level columns, replacing any columns with the same name."""
    nested_df = df.select(F.struct("*").alias("row"), struct_col.alias("fields"))
    field_names = nested_df.schema["fields"].dataType.names
    other_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in field_names
    ]
    return nested_df.select(*other_cols, "fields.*")


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per id, for operators that require a unique, non-null key.

    Rows with a null id are dropped. Rows that share an id are treated as versions of one document,
    and the greatest is kept, comparing non-map columns in order. An initial pass over just the ids
    checks for duplicates, so a table without any never has its full rows shuffled.
    """
    non_null_df = df.filter(F.isnotnull(id_column))
    duplicate_ids_df = (
        non_null_df.groupBy(id_column).count().filter("count > 1").select(id_column)
    )
    if duplicate_ids_df.count() == 0:
        return non_null_df
    duplicate_ids_df = materialize(duplicate_ids_df)
    nested_df = non_null_df.select(id_column, F.struct("*").alias("row"))
    duplicates_df = skew_join(nested_df, duplicate_ids_df, [id_column], "left_semi")
    orderable_cols = [
        F.col("row")[name] for name, dtype in df.dtypes if "map<" not in dtype
    ]
    deduped_df = duplicates_df.groupBy(id_column).agg(
        F.max_by("row", F.struct(*orderable_cols)).alias("row")
    )
    return (
        skew_join(nested_df, duplicate_ids_df, [id_column], "left_anti")
        .unionByName(deduped_df)
        .select("row.*")
    )
