"""Queries that run each corpus operator on a full table in a data directory, with default parameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm import (
    embeddings,
    language,
    mixing,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    sketches,
    templates,
)
from tablewarden.llm.corpus import deduplicate_by_id, read_corpus_table, encode_utf8

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

# Ordinal grades derived from a label's quality and toxic flags.
JUNK, TOXIC, CLEAN = 0, 1, 2


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Report how many words the source mix takes from each document, along with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, weights, budget_share, max_epochs).report()


def document_languages(
    spark: SparkSession, data_dir: str, order: int = language.ORDER
) -> DataFrame:
    """Predict the language of each document. One third is held out of training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.selectExpr(
        "doc_id", "crc32(binary(string(doc_id))) % 3 <=> 1 AS held_out", "text", "lang"
    )
    model = language.train_language_model(docs.filter("NOT held_out"), order)
    return language.identify_languages(docs.drop("lang"), model).drop("text")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, max_distance: int = simhash.MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.simhash_groups(
        read_corpus_table(spark, data_dir, "documents"), max_distance=max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def duplicate_passages(
    spark: SparkSession, data_dir: str, length: int = repeats.MIN_DUPLICATE_BYTES
) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a SHA-256 of the deduplicated text."""
    return repeats.remove_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents"), length
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = 8, output: str | None = None
) -> DataFrame:
    """Assign each document a shard and slot, balanced by row count. Write the shards to ``output`` if given."""
    docs = deduplicate_by_id(read_corpus_table(spark, data_dir, "documents"))
    assignments = sharding.assign_shards(docs, shards)
    if output:
        sharding.write_shards(docs, assignments, output)
    size = (F.length(encode_utf8("text")) + 1).cast("bigint")
    checksum = F.crc32(encode_utf8("text"))
    digests = docs.select(
        "doc_id",
        size.alias("size"),
        checksum.alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return digests.join(assignments, "doc_id").withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def similar_embeddings(
    spark: SparkSession, data_dir: str, min_cosine: float = embeddings.MIN_COSINE
) -> DataFrame:
    """Return each vector's near-duplicate count and whether it is its cluster's representative."""
    return embeddings.cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine
    )


def document_sketches(
    spark: SparkSession, data_dir: str, fraction: float = sketches.SAMPLE_FRACTION
) -> DataFrame:
    """Compute a sketch of each document for estimating resemblance and containment later."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", sketches.sketch("text", fraction).alias("sketch"))


def packed_chunks(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    capacity: int = packing.SEQUENCE_CAPACITY,
) -> DataFrame:
    """Return the position of each document chunk in the packed sequences, with a checksum of its token ids."""
    chunks = packing.tokenize_and_chunk(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path, capacity
    )
    return packing.assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def document_quality(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Return each document's expected grade (junk < toxic < clean) and whether it is likely clean."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    grade_expr = f"CASE WHEN quality = 0 THEN {JUNK} WHEN toxic = 1 THEN {TOXIC} WHEN quality > toxic THEN {CLEAN} END"
    ratings = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{grade_expr} AS grade"
    )
    return quality.score_quality(
        docs, quality.train_quality_model(docs, ratings), CLEAN, min_probability
    ).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its site's template."""
    return templates.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
