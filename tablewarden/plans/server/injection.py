"""Detect SQL injection attempts in user input and flag the successful ones.

Input is either a bind parameter or interpolated into a string literal at the end of the statement. Bound or
escaped payloads are harmless, but are still reported because the attacker may later find a vulnerable form.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.constraints import first_violated_rule

# Captures everything after the opening quote of interpolated search input.
INTERPOLATED_INPUT_PATTERN = r"(?is)\binvoice_no\s*=\s*'(.*)"

# SQL treats comments and any whitespace as a space, so input is normalized to lowercase with single spaces.
COMMENT_PATTERN = r"(?s)/\*.*?\*/"
WHITESPACE_PATTERN = r"[\s\x0B]+"

# A value ends at a quote or, if interpolated without quotes, after a number.
_VALUE_END = r"(?:'[ )]*|^ ?[a-z]?-?[0-9]+[ )]+)"
_OPERAND = r"(?:'[^']*'|[\w.]+)"
_PREDICATE = (
    rf"(?:not\b|[ (])*(?:(?:true|false)\b|\w+\(|exists \(|{_OPERAND}[ )]*"
    r"(?:[=<>~]|!=|--|/\*|(?:not )?(?:(?:i?like|between|similar to) ?['0-9]|in ?\()|is (?:not )?(?:null|true|false)\b))"
)
_COMMAND = (
    r"(?:alter|copy|create|delete|drop|exec|grant|insert|select|truncate|update)\b"
)

# Injection techniques, identified by the SQL that follows the value, in descending order of severity.
INJECTION_PATTERNS = {
    "stacked_statement": rf"'[ )]*; ?(?:--|/\*|$)|['0-9][ )]*; ?{_COMMAND}",
    "union_select": r"['0-9][ )]*union(?: all| distinct)?[ (]+select\b",
    "added_condition": rf"{_VALUE_END}(?:(?:or|and|having)\b|\|\|){_PREDICATE}",
    "column_probe": rf"{_VALUE_END}(?:order|group) by (?:[0-9]|\w+ ?(?:--|/\*))",
    "cut_off": r"'[ )]*(?:--|/\*)",
}


def find_suspected_injections(log: DataFrame) -> DataFrame:
    """Return logged statements whose user input (``typed_text``) matches an injection pattern.

    An apostrophe or keyword alone is not flagged. ``got_through`` is true if the input was
    interpolated with an unescaped quote that terminated the string literal.
    """
    interpolated = F.when(
        F.isnull("bound_value"),
        F.regexp_extract("statement_text", INTERPOLATED_INPUT_PATTERN, 1),
    )
    has_unescaped_quote = F.coalesce(
        F.replace(interpolated, F.lit("''")).rlike("(?s)'."), F.lit(False)
    )
    unquoted = F.regexp_replace(interpolated, r"'\z", "")
    user_input = F.coalesce(
        "bound_value",
        F.when(has_unescaped_quote, unquoted).otherwise(
            F.replace(unquoted, F.lit("''"), F.lit("'"))
        ),
    )
    normalized = F.lower(
        F.regexp_replace(
            F.regexp_replace("typed_text", COMMENT_PATTERN, " "),
            WHITESPACE_PATTERN,
            " ",
        )
    )
    technique = first_violated_rule(
        {
            name: F.col("plain").rlike(pattern)
            for name, pattern in INJECTION_PATTERNS.items()
        }
    )

    # Most inputs are plain invoice numbers, so exclude them with a cheap prefilter.
    candidates = (
        log.withColumn("typed_text", user_input)
        .filter(F.col("typed_text").rlike(r"\W"))
        .withColumn("plain", normalized)
    )
    classified = candidates.withColumns(
        {"technique": technique, "got_through": has_unescaped_quote}
    )
    return classified.dropna(subset="technique").drop(
        "plain", "statement_text", "bound_value"
    )
