"""Validation, deduplication and standardisation rules for staged customer rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.cleansing import (
    NATIONAL_DIGITS,
    clean_email,
    clean_name,
    clean_phone,
    has_min_phone_digits,
    map_category,
    parse_date,
    parse_id,
)
from tablewarden.functions.text import is_blank
from tablewarden.operators.constraints import first_violated_rule
from tablewarden.operators.ranking import best_per_key
from tablewarden.operators.skew import skew_join

ATTRIBUTE_COLUMNS = (
    "full_name",
    "email",
    "phone",
    "birth_date",
    "registered_on",
    "gender",
    "status",
)
CUSTOMER_COLUMNS = ("customer_id", *ATTRIBUTE_COLUMNS)
RANKING_CRITERIA = ("email", "phone", "arrival")

# Reasons recorded in the discard log: missing ID, missing name, non-numeric ID, lower-ranked
# duplicate, and an email owned by another customer.
MISSING_ID = "Müşteri ID bulunamadı (NULL)"
MISSING_NAME = "Ad Soyad alanı boş (NULL)"
INVALID_ID = "invalid_id"
DUPLICATE = "Mükerrer Kayıt (Deduplicated)"
EMAIL_CONFLICT = "email_conflict"

# The accepted date formats, and the aliases for each gender (male, female) and status (active, inactive).
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "yyyy/MM/dd", "dd-MM-yyyy", "MM/dd/yyyy")
GENDERS = {"Erkek": ("e", "erkek", "male", "m"), "Kadın": ("k", "kadin", "female", "f")}
STATUSES = {"Aktif": ("aktif", "aktif_uye"), "Pasif": ("pasif",)}


@dataclass(frozen=True)
class CleansingRules:
    """Cleansing configuration. ``repair_emails`` fixes emails with surrounding whitespace or Turkish characters."""

    email_domain: str = "kutuphane.com"
    repair_emails: bool = False
    country_code: str = "90"
    date_formats: Sequence[str] = DATE_FORMATS
    unknown_birth_date: date = date(1900, 1, 1)
    unknown_registration_date: date = date(2026, 1, 1)
    genders: Mapping[str, Sequence[str]] = field(default_factory=GENDERS.copy)
    default_gender: str = "Erkek"
    statuses: Mapping[str, Sequence[str]] = field(default_factory=STATUSES.copy)
    default_status: str = "Aktif"

    @property
    def unknown_phone(self) -> str:
        return f"+{self.country_code}{'0' * NATIONAL_DIGITS}"

    def clean_details(self) -> dict[str, Column]:
        """Return the cleansing expression for each attribute column, keyed by column name."""
        return {
            "full_name": clean_name(F.col("full_name")),
            "email": clean_email(
                F.col("email"),
                F.col("full_name"),
                self.email_domain,
                self.repair_emails,
            ),
            "phone": clean_phone(F.col("phone"), self.country_code, self.unknown_phone),
            "birth_date": parse_date(
                F.col("birth_date"), self.date_formats, self.unknown_birth_date
            ),
            "registered_on": parse_date(
                F.col("registered_on"),
                self.date_formats,
                self.unknown_registration_date,
            ),
            "gender": map_category(F.col("gender"), self.genders, self.default_gender),
            "status": map_category(F.col("status"), self.statuses, self.default_status),
        }


DEFAULT_RULES = CleansingRules()


def numeric_id() -> Column:
    """Parse the staged ``customer_id`` as a number, returning null if it cannot be parsed."""
    return parse_id(F.col("customer_id"))


def get_rejection_reason() -> Column:
    """Return the rejection reason for a staged row, or null if the row is valid."""
    return first_violated_rule(
        {
            MISSING_ID: F.isnull("customer_id"),
            MISSING_NAME: is_blank(F.col("full_name")),
            INVALID_ID: numeric_id().isNull(),
        }
    )


def quarantine(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged rows, unchanged, into valid rows and rejected rows with a ``discard_reason``."""
    validated = staged.withColumn("discard_reason", get_rejection_reason())
    return validated.filter("discard_reason IS NULL").drop(
        "discard_reason"
    ), validated.filter("discard_reason IS NOT NULL")


def filter_valid_rows(staged: DataFrame) -> DataFrame:
    """Return the valid rows with a numeric ``customer_id``, so that ``7`` and ``007`` are the same customer."""
    return staged.filter(get_rejection_reason().isNull()).withColumn(
        "customer_id", numeric_id()
    )


def get_ranking_columns() -> list[Column]:
    """Return the columns that rank duplicates, in priority order: has an email, has a full phone number, ingested later."""
    has_email = F.isnotnull("email") & F.col("email").contains("@")
    return [has_email, has_min_phone_digits(F.col("phone")), F.col("ingest_seq")]


def select_golden_records(staged: DataFrame) -> DataFrame:
    """Return each customer's top-ranked raw row and its ``candidates`` count. Fields are never merged across rows."""
    rows = filter_valid_rows(staged).select(
        "customer_id", "ingest_seq", *ATTRIBUTE_COLUMNS
    )
    return best_per_key(
        rows, ["customer_id"], get_ranking_columns(), count_as="candidates"
    )


def find_duplicate_records(staged: DataFrame) -> DataFrame:
    """Return the dropped duplicates with the golden record's ``ingest_seq`` and the deciding criterion (``lost_on``)."""
    ranking_key = F.struct(
        *[
            column.alias(name)
            for name, column in zip(RANKING_CRITERIA, get_ranking_columns())
        ]
    )
    rows = filter_valid_rows(staged).select(
        "customer_id", "ingest_seq", *ATTRIBUTE_COLUMNS, ranking_key.alias("own")
    )
    top_ranks = rows.groupBy("customer_id").agg(
        F.max("own").alias("best"), F.count("*").alias("candidates")
    )
    duplicates = skew_join(rows, top_ranks.filter("candidates > 1"), ["customer_id"])
    deciding_criterion = first_violated_rule(
        {name: F.col("own")[name] < F.col("best")[name] for name in RANKING_CRITERIA}
    )
    return duplicates.filter("own != best").select(
        "customer_id",
        "ingest_seq",
        *ATTRIBUTE_COLUMNS,
        F.col("best.arrival").alias("kept_ingest_seq"),
        deciding_criterion.alias("lost_on"),
    )


def standardise_customers(
    staged: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the cleansed, typed golden records with their source ``ingest_seq``."""
    return (
        select_golden_records(staged)
        .drop("candidates")
        .withColumns(rules.clean_details())
    )
