"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input columns. Null or empty text, null sources and languages, and empty tables
are supported. From the second stage on, rows with a null id are dropped and the rest are deduplicated
by id, until source mixing intentionally upsamples documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm import language, mixing, packing, repeats, simhash
from tablewarden.llm.corpus import read_corpus_table
from tablewarden.llm.queries import BUDGET_SHARE, MAX_EPOCHS, SOURCE_WEIGHTS
from tablewarden.runtime.scratch import Scratch


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents with no clear language."""
    return language.filter_language_outliers(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (SimHash Hamming distance of at most 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of at least 100 bytes and drop documents that become empty."""
    return repeats.drop_duplicate_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero, one or two times."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS, BUDGET_SHARE, MAX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ids and position in a packed sequence."""
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


PIPELINE_STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", drop_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet and then freeing the previous one."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Scratch(spark) as pipeline_scratch:
        for _, stage in PIPELINE_STAGES[:-1]:
            with Scratch(spark) as stage_scratch:
                docs, previous_docs = (
                    stage_scratch.keep(stage(spark, docs, sf_dir)),
                    docs,
                )
            pipeline_scratch.free(previous_docs)
        return pipeline_scratch.keep(PIPELINE_STAGES[-1][1](spark, docs, sf_dir))
