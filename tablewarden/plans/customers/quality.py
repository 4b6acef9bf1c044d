"""Data quality profiles and checks for customer data before and after a load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.cleansing import (
    NATIONAL_DIGITS,
    has_min_phone_digits,
    is_valid_email,
    parse_date,
    parse_id,
)
from tablewarden.functions.text import is_blank, is_full_match
from tablewarden.functions.times import day
from tablewarden.operators.constraints import (
    allowed_values,
    check_constraints,
    max_length,
    not_null,
    parseable_by,
    unique,
)
from tablewarden.operators.statistics import compare_profiles, profile
from tablewarden.plans.customers.rules import (
    DEFAULT_RULES,
    CUSTOMER_COLUMNS,
    CleansingRules,
)

# The pattern for date-like strings in raw data, and the placeholder that forms use for an unknown date.
DATE_PATTERN = "[0-9]{4}[-/.][0-9]{2}[-/.][0-9]{2}|[0-9]{2}[-/.][0-9]{2}[-/.][0-9]{4}"
PLACEHOLDER_REGISTRATION_DATE = "2026.99.99"

# Maximum string length of each curated column.
MAX_LENGTHS = {"full_name": 150, "email": 150, "phone": 15, "gender": 10, "status": 20}


def _contact_defect_conditions() -> dict[str, Column]:
    return {
        "missing_names": is_blank(F.col("full_name")),
        "bad_emails": ~is_valid_email(F.col("email")),
    }


def profile_staging(staged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count missing, malformed and duplicate values in raw customer rows, overall or per group."""
    registered_on = F.col("registered_on")
    defects = {
        **_contact_defect_conditions(),
        "bad_phones": ~has_min_phone_digits(F.col("phone")),
        "bad_birth_dates": ~is_full_match(F.col("birth_date"), DATE_PATTERN),
        "bad_registration_dates": ~is_full_match(registered_on, DATE_PATTERN)
        | (registered_on == PLACEHOLDER_REGISTRATION_DATE),
    }
    return profile(staged, defects, "customer_id", by=by)


def profile_curated(
    customers: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Count defects in the curated table, plus imputed values, which look valid but are only defaults."""
    defects = {
        **_contact_defect_conditions(),
        "bad_phones": ~is_full_match(
            F.col("phone"), rf"\+{rules.country_code}[0-9]{{{NATIONAL_DIGITS}}}"
        ),
        "bad_birth_dates": F.isnull("birth_date"),
        "bad_registration_dates": F.isnull("registered_on"),
    }
    imputed = {
        "imputed_phones": F.col("phone") == rules.unknown_phone,
        "imputed_birth_dates": F.col("birth_date") == day(rules.unknown_birth_date),
        "imputed_registration_dates": F.col("registered_on")
        == day(rules.unknown_registration_date),
    }
    counts = profile(
        customers, {**defects, **imputed}, "customer_id", null_keys_are_surplus=True
    )
    return counts.select("total_rows", *defects, "duplicate_surplus", *imputed)


def before_and_after(
    staging_profile: DataFrame, curated_profile: DataFrame
) -> DataFrame:
    """Compare a staging profile with a curated profile, returning one row per metric."""
    return compare_profiles(
        {"before_load": staging_profile, "after_load": curated_profile}
    )


def find_staging_violations(
    staged: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Check the raw staged rows against the curated table's constraints and return all violations."""

    def parse_iso_date(column: Column) -> Column:
        return parse_date(column, ["yyyy-MM-dd"], None)

    constraints = [
        *[not_null(name) for name in CUSTOMER_COLUMNS],
        unique("customer_id"),
        unique("email"),
        *[max_length(name, limit) for name, limit in MAX_LENGTHS.items()],
        allowed_values("gender", list(rules.genders)),
        allowed_values("status", list(rules.statuses)),
        parseable_by("customer_id", parse_id),
        parseable_by("birth_date", parse_iso_date),
        parseable_by("registered_on", parse_iso_date),
    ]
    return check_constraints(staged, constraints, "ingest_seq")
