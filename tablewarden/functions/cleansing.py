"""Normalize manually entered ids, names, email addresses, phone numbers, dates and categories.

These functions never raise on malformed data. Where a function takes a fallback, pass ``None`` to get
null for unparseable values and identify the rows that would use the fallback.
"""

import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewarden.functions.text import (
    collapse_whitespace,
    extract_digits,
    transliterate_turkish,
    is_blank,
    lower_case,
    is_full_match,
    strip_whitespace,
    title_case,
)

# Accepted email address format.
EMAIL_PATTERN = r"[A-Za-z0-9._%+!$#&-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,4}"

# Digits in a phone number without its trunk prefix or country code.
NATIONAL_DIGITS = 10

# Regex for each date format token, in ISO order. Year 0 is invalid.
DATE_PART_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def parse_id(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint, ignoring surrounding spaces. Return null if invalid."""
    return F.when(is_full_match(text, " *[+-]?[0-9]+ *"), text.try_cast("bigint"))


def clean_name(name: Column) -> Column:
    """Trim spaces, collapse whitespace and convert to title case."""
    return title_case(collapse_whitespace(F.trim(name)))


def is_valid_email(email: Column) -> Column:
    """Check whether the entire untrimmed value matches ``EMAIL_PATTERN``. Return false for null."""
    return is_full_match(email, EMAIL_PATTERN)


def normalize_email(email: Column) -> Column:
    """Return the lowercased email if it is already valid, otherwise null."""
    return F.when(is_valid_email(email), F.lower(email))


def repair_email(email: Column) -> Column:
    """Strip surrounding whitespace and transliterate Turkish letters, then apply ``normalize_email``."""
    return normalize_email(transliterate_turkish(strip_whitespace(email)))


def invent_email(name: Column, domain: str) -> Column:
    """Generate a placeholder email at ``domain`` from a name. Return null if the name is blank."""
    local_part = F.lower(transliterate_turkish(F.regexp_replace(name, r"\s+", "")))
    return F.when(~is_blank(name), F.concat(local_part, F.lit(f"@{domain}")))


def clean_email(
    email: Column, name: Column, domain: str, repair_first: bool = False
) -> Column:
    """Return the lowercased email if valid, falling back to a placeholder generated from the name."""
    return F.coalesce(
        repair_email(email) if repair_first else normalize_email(email),
        invent_email(name, domain),
    )


def has_min_phone_digits(phone: Column) -> Column:
    """Check whether a phone number has at least ``NATIONAL_DIGITS`` digits. Return false for null."""
    return phone.isNotNull() & phone.rlike(rf"\A(?:[^0-9]*+[0-9]){{{NATIONAL_DIGITS}}}")


def clean_phone(phone: Column, country_code: str, fallback: str | None) -> Column:
    """Convert a national number, optionally prefixed with ``0`` or the country code, to international format."""
    pattern = rf"\A(?:0|{country_code})?([0-9]{{{NATIONAL_DIGITS}}})\z"
    national_number = F.get(
        F.regexp_extract_all(extract_digits(phone), F.lit(pattern), 1), 0
    )
    return F.coalesce(
        F.concat(F.lit(f"+{country_code}"), national_number), F.lit(fallback)
    )


def parse_date(text: Column, formats: Sequence[str], fallback: date | None) -> Column:
    """Parse a date with the first of ``formats`` that matches exactly. Return ``fallback`` if invalid.

    Each format must contain ``yyyy``, ``MM`` and ``dd`` exactly once, with any separators.
    """
    iso_text = F.coalesce(*[_as_iso_date(text, date_format) for date_format in formats])
    return F.coalesce(
        iso_text.try_cast("date"), F.lit(fallback and fallback.isoformat()).cast("date")
    )


def _as_iso_date(text: Column, date_format: str) -> Column:
    if any(date_format.count(part) != 1 for part in DATE_PART_PATTERNS):
        raise ValueError(
            f"a date format needs yyyy, MM and dd once each, unlike {date_format!r}"
        )
    pattern = re.sub(
        "|".join(DATE_PART_PATTERNS),
        lambda m: DATE_PART_PATTERNS[m.group()],
        re.escape(date_format),
    )
    parts = [
        F.substring(text, date_format.index(part) + 1, len(part))
        for part in DATE_PART_PATTERNS
    ]
    return F.when(is_full_match(text, pattern), F.concat_ws("-", *parts))


def map_category(
    text: Column, synonyms: Mapping[str, Sequence[str]], fallback: str | None
) -> Column:
    """Map untrimmed text to its canonical label with a case-insensitive lookup in ``synonyms``.

    Each label also maps to itself, so already clean values are unchanged.
    """
    label_by_synonym = {
        spelling.replace("İ", "i").lower(): label
        for label, spellings in synonyms.items()
        for spelling in (label, *spellings)
    }
    lookup = F.create_map(
        *[F.lit(item) for pair in label_by_synonym.items() for item in pair]
    )
    return F.coalesce(F.try_element_at(lookup, lower_case(text)), F.lit(fallback))
