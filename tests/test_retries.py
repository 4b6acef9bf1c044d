"""Tests that retrying partially completed tasks does not affect counts, row numbers or fingerprints."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablewarden.operators.fingerprints import FingerprintObserver, fingerprints
from tablewarden.operators.ordering import number_rows, write_numbered
from tablewarden.operators.skew import skew_join
from tablewarden.plans.customers.load import CUSTOMERS, load_customers
from tablewarden.plans.customers.sql import CUSTOMER_INITIAL_LOAD
from tablewarden.runtime.session import settings
from tablewarden.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    inject_task_failures,
    collect_sorted,
)

pytestmark = pytest.mark.usefixtures("as_if_large", "small_batches")


@pytest.fixture
def small_batches(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        yield


@pytest.fixture
def skewed(spark):
    return spark.range(0, 3000, 1, 3).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def test_fingerprint_observer_counts_retried_task_once(skewed, store):
    observer = FingerprintObserver(portable=True)
    stored_df = store.publish_table(
        "rows", observer.attach(inject_task_failures(skewed))
    )
    assert set(
        fingerprints({"source": skewed, "stored": stored_df}, portable=True).values()
    ) == {observer.read()}


def test_row_numbers_stay_gapless(skewed):
    numbered_df = number_rows(inject_task_failures(skewed), "n", ["id"], first=0)
    assert collect_sorted(inject_task_failures(numbered_df), "n", "id") == [
        (i, i) for i in range(3000)
    ]


@pytest.mark.parametrize(("splits_at_write", "writes"), [(3, 1), (1, 2)])
def test_write_numbered_retries_only_if_input_splits_change(
    spark, skewed, store, splits_at_write, writes
):
    source_df = store.child("source").publish_table("rows", skewed)
    min_partitions_key = "spark.sql.files.minPartitionNum"

    def write(df):
        spark.conf.set(min_partitions_key, splits_at_write)
        return store.publish_table("numbered", df)

    with settings(spark, {min_partitions_key: "3"}):
        stored_df = write_numbered(source_df.filter("key > 0"), "n", write)
    assert collect_sorted(stored_df, "n") == [(i + 1,) for i in range(2000)]
    assert (
        collect_multiset(stored_df, "id", "key")
        == collect_multiset(skewed.filter("key > 0"))
        and len(store.numbers()) == writes
    )
    assert spark.conf.get(min_partitions_key) is None


def test_salted_join_does_not_drop_or_duplicate_rows(skewed):
    key_counts_df = skewed.groupBy("key").agg(F.count("*").alias("size"))
    assert collect_multiset(
        skew_join(inject_task_failures(skewed), key_counts_df, ["key"])
    ) == collect_multiset(skewed.join(key_counts_df, "key"), "id", "key", "size")


def test_customer_load_matches_reference_sql_after_retries(spark, odd_dir, store):
    staged_df = inject_task_failures(read_table(spark, odd_dir, "customer_staging"))
    release = load_customers(staged_df, store, datetime(2026, 6, 8), as_one_batch=True)
    assert_matches_sql(CUSTOMERS.read(release), CUSTOMER_INITIAL_LOAD, odd_dir)
