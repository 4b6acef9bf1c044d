"""Format and parse SQL literals for scripts, and normalize logged statements."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from tablewarden.functions.text import collapse_whitespace

# Possessive quantifiers prevent a regex stack overflow on literals with many quotes.
QUOTED_PATTERN = "(?:'[^']*+')++"
NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
LITERAL_PATTERN = rf"(?:NULL|-?{NUMBER_PATTERN}|E?{QUOTED_PATTERN})"


def sql_literal(value: Column, data_type: DataType) -> Column:
    """Format ``value`` as a PostgreSQL literal: ``NULL``, an unquoted number or a quoted string.

    Quotes are escaped by doubling. Strings with backslashes use ``E'...'`` syntax with backslashes doubled.
    """
    text = value.cast("string")
    if not isinstance(data_type, (IntegralType, DecimalType)):
        opening_quote = F.when(text.contains("\\"), "E'").otherwise("'")
        text = F.concat(
            opening_quote, F.regexp_replace(text, r"['\\]", "$0$0"), F.lit("'")
        )
    return F.coalesce(text, F.lit("NULL"))


def parse_sql_literal(literal: Column, data_type: DataType) -> Column:
    """Parse a literal produced by ``sql_literal`` back into ``data_type``."""
    unquoted = F.regexp_replace(
        F.regexp_replace(literal, r"\AE?'|'\z", ""), r"(['\\])\1", "$1"
    )
    return (
        F.when(literal.endswith("'"), unquoted)
        .when(literal != "NULL", literal)
        .cast(data_type)
    )


def statement_shape(statement: Column) -> Column:
    """Normalize a statement for grouping by replacing literals with ``?`` and collapsing whitespace."""
    without_strings = F.regexp_replace(statement, QUOTED_PATTERN, "?")
    without_literals = F.regexp_replace(
        without_strings, rf"(?<![A-Za-z0-9_$]){NUMBER_PATTERN}", "?"
    )
    return F.trim(collapse_whitespace(without_literals))
