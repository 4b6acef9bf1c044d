"""Query entry points for the ``customer_staging`` and ``customer_master`` tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.cleansing import (
    clean_email,
    clean_name,
    clean_phone,
    is_valid_email,
    map_category,
    parse_date,
    repair_email,
)
from tablewarden.functions.times import day
from tablewarden.operators.ranking import find_duplicate_keys
from tablewarden.plans import DEFAULT_CLOCK
from tablewarden.plans.customers.job import list_pending_rows, run_customer_job
from tablewarden.plans.customers.linking import find_linked_customers
from tablewarden.plans.customers.load import (
    CUSTOMERS,
    DISCARD_LOG,
    build_curated_customers,
    load_customers,
    preview_merge,
)
from tablewarden.plans.customers.quality import (
    before_and_after,
    profile_curated,
    profile_staging,
    find_staging_violations,
)
from tablewarden.plans.customers.rules import (
    DEFAULT_RULES,
    CleansingRules,
    find_duplicate_records,
    select_golden_records,
    quarantine,
)
from tablewarden.sources.store import open_store
from tablewarden.sources.tables import read_table


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_staging")


def _read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_master")


def customer_initial_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DEFAULT_CLOCK,
    rules: CleansingRules = DEFAULT_RULES,
) -> DataFrame:
    """Load all staged rows into an empty table as one batch, and return one cleansed row per customer."""
    store = open_store(spark, output, "customers")
    return CUSTOMERS.read(
        load_customers(
            _read_staging(spark, data_dir), store, now, rules=rules, as_one_batch=True
        )
    )


def customer_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DEFAULT_CLOCK,
    rules: CleansingRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the staged batches one by one into the existing customers, and return the final table."""
    store = open_store(spark, output, "customers")
    return CUSTOMERS.read(
        load_customers(
            _read_staging(spark, data_dir),
            store,
            now,
            _read_master(spark, data_dir),
            rules,
        )
    )


def customer_discard_log(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DEFAULT_CLOCK,
    rules: CleansingRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the incremental load and return its numbered log of discarded raw rows, with reasons."""
    store = open_store(spark, output, "customers")
    return load_customers(
        _read_staging(spark, data_dir), store, now, _read_master(spark, data_dir), rules
    ).read(DISCARD_LOG)


def customer_load_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DEFAULT_CLOCK,
    rules: CleansingRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the incremental load with all its reports, and return each batch's row counts by outcome."""
    store = open_store(spark, output, "customers")
    return run_customer_job(
        _read_staging(spark, data_dir), store, now, _read_master(spark, data_dir), rules
    ).read("batch_counts")


def customer_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each customer's outcome in a single-batch load: insert, update, unchanged or email conflict."""
    return preview_merge(_read_staging(spark, data_dir), _read_master(spark, data_dir))


def customer_pending_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the staged rows in a deterministic order for review before a load."""
    return list_pending_rows(_read_staging(spark, data_dir))


def customer_quarantine(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write valid and rejected staged rows to separate tables, and return the rejected rows with reasons."""
    valid, rejected = quarantine(_read_staging(spark, data_dir))
    draft = open_store(spark, output, "quarantine").draft()
    draft.write_all({"valid": valid, "rejected": rejected})
    return draft.publish().read("rejected").drop("batch_no")


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each customer's most complete staged row."""
    return select_golden_records(_read_staging(spark, data_dir))


def customer_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged rows dropped by deduplication, with the deciding ranking criterion."""
    return find_duplicate_records(_read_staging(spark, data_dir))


def customer_linked_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs linked by shared emails or phone numbers."""
    return find_linked_customers(_read_staging(spark, data_dir))


def customer_clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise whitespace and capitalisation in staged names."""
    return _read_staging(spark, data_dir).select(
        "ingest_seq", clean_name(F.col("full_name")).alias("clean_name")
    )


def customer_clean_emails(
    spark: SparkSession, data_dir: str, *, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Lowercase valid emails, and generate a fallback email from the name for the other rows."""
    email = F.col("email")
    return _read_staging(spark, data_dir).select(
        "ingest_seq",
        clean_email(email, F.col("full_name"), rules.email_domain).alias("clean_email"),
        (~is_valid_email(email)).alias("invented"),
    )


def customer_repair_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid emails, with a repaired value if surrounding whitespace or Turkish characters are the only issue."""
    email = F.col("email")
    invalid = _read_staging(spark, data_dir).filter(
        email.isNotNull() & ~is_valid_email(email)
    )
    return invalid.select(
        "ingest_seq", "email", repair_email(email).alias("repaired_email")
    )


def customer_clean_phones(
    spark: SparkSession, data_dir: str, *, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Convert staged phone numbers to international format, and flag those that fall back to the default."""
    cleaned = _read_staging(spark, data_dir).withColumn(
        "phone", clean_phone(F.col("phone"), rules.country_code, None)
    )
    return cleaned.select(
        "ingest_seq",
        F.coalesce("phone", F.lit(rules.unknown_phone)).alias("clean_phone"),
        F.isnull("phone").alias("defaulted"),
    )


def customer_parse_dates(
    spark: SparkSession, data_dir: str, *, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Parse the staged birth and registration dates, and flag those that fall back to the default."""
    parsed = _read_staging(spark, data_dir).withColumns(
        {
            name: parse_date(F.col(name), rules.date_formats, None)
            for name in ("birth_date", "registered_on")
        }
    )
    return parsed.select(
        "ingest_seq",
        F.coalesce("birth_date", day(rules.unknown_birth_date)).alias("birth_date"),
        F.coalesce("registered_on", day(rules.unknown_registration_date)).alias(
            "registered_on"
        ),
        F.isnull("birth_date").alias("birth_defaulted"),
        F.isnull("registered_on").alias("registered_defaulted"),
    )


def customer_map_categories(
    spark: SparkSession, data_dir: str, *, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Map gender and status to their canonical labels, and flag values that fall back to the default."""
    mapped = _read_staging(spark, data_dir).withColumns(
        {
            "gender": map_category(F.col("gender"), rules.genders, None),
            "status": map_category(F.col("status"), rules.statuses, None),
        }
    )
    return mapped.select(
        "ingest_seq",
        F.coalesce("gender", F.lit(rules.default_gender)).alias("gender"),
        F.coalesce("status", F.lit(rules.default_status)).alias("status"),
        F.isnull("gender").alias("gender_defaulted"),
        F.isnull("status").alias("status_defaulted"),
    )


def customer_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate raw IDs in staging, with the number of batches each appears in."""
    return find_duplicate_keys(
        _read_staging(spark, data_dir),
        ["customer_id"],
        F.count_distinct("batch_no").alias("batches"),
    )


def customer_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all violations of the curated table's constraints in the raw staged rows."""
    return find_staging_violations(_read_staging(spark, data_dir))


def staging_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality defects in the staged rows."""
    return profile_staging(_read_staging(spark, data_dir))


def staging_quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality defects per batch, to show when a source degraded."""
    return profile_staging(_read_staging(spark, data_dir), by=["batch_no"])


def master_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality defects and imputed values in the curated customer table."""
    return profile_curated(_read_master(spark, data_dir))


def customer_quality_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare data quality metrics between the staged rows and the result of an initial load."""
    staged = _read_staging(spark, data_dir)
    return before_and_after(
        profile_staging(staged), profile_curated(build_curated_customers(staged))
    )
