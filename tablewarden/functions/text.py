"""Locale-independent string functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\f\r"

# Non-ASCII Turkish letters and their ASCII equivalents.
TURKISH_LETTERS = "ışğüçöİŞĞÜÇÖ"
ASCII_EQUIVALENTS = "isgucoISGUCO"

WORD_CHARACTERS = r"\p{L}\p{Nd}"
INITCAP_SAFE_PATTERN = rf"\A[ 0-9A-Za-z{TURKISH_LETTERS.replace('İ', '')}]*+\z"


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only spaces. Tabs are not considered blank."""
    return text.isNull() | (F.trim(text) == "")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text``, including any trailing newline, matches. Return false for null."""
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def default_if_empty(text: Column, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace; ``trim`` would remove only spaces."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, r"\s{2,}|[\t-\r]", " ")


def extract_digits(text: Column) -> Column:
    """Keep only the ASCII digits 0-9. Digits from other scripts are removed too."""
    return F.regexp_replace(text, "[^0-9]+", "")


def transliterate_turkish(text: Column) -> Column:
    """Replace Turkish letters with their ASCII equivalents."""
    return F.translate(text, TURKISH_LETTERS, ASCII_EQUIVALENTS)


def lower_case(text: Column) -> Column:
    """Convert to lowercase, mapping ``İ`` to plain ``i`` rather than ``i`` with a combining dot."""
    return F.lower(F.replace(text, F.lit("İ"), F.lit("i")))


def title_case(text: Column) -> Column:
    """Capitalize each alphanumeric token, including those after a hyphen or apostrophe.

    Spark's ``initcap`` is much faster but splits only on spaces, so it is used only for simple input.
    """

    def capitalize(token: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.left(token, F.lit(1))), lower_case(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(rf"\A[{WORD_CHARACTERS}]"), capitalized).otherwise(
            token
        )

    tokens = F.regexp_extract_all(
        text, F.lit(f"[{WORD_CHARACTERS}]+|[^{WORD_CHARACTERS}]+"), 0
    )
    title_cased = F.array_join(F.transform(tokens, capitalize), "")
    return F.when(text.rlike(INITCAP_SAFE_PATTERN), F.initcap(text)).otherwise(
        title_cased
    )


def outer_lines(text: Column, count: int) -> Column:
    """Return the first ``count`` lines, or the last ``-count`` if negative, without trailing newlines."""
    newline = F.lit("\n")
    return F.rtrim(
        F.substring_index(text if count > 0 else F.rtrim(text, newline), "\n", count),
        newline,
    )


def last_filled_line(text: Column) -> Column:
    """Return the last non-blank line with whitespace stripped, or null if there is none."""
    line = strip_whitespace(F.substring_index(strip_whitespace(text), "\n", -1))
    return F.nullif(line, F.lit(""))
