"""Row hashes that sum to a table checksum independent of row order and file layout."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGEST_HEX_DIGITS = 15


def row_digest(columns: Sequence[str]) -> Column:
    """Return a prefix of the row's MD5 hash as a decimal that can be summed without overflow.

    Values are serialized as ``<length>:<text>`` and nulls as ``N``, so distinct rows have distinct
    encodings. Any SQL database can compute the same digest to validate a copy.
    """
    str_cols = [F.col(name).cast("string") for name in columns]
    fields = [
        F.coalesce(F.concat(F.length(col).cast("string"), F.lit(":"), col), F.lit("N"))
        for col in str_cols
    ]
    hex_prefix = F.substring(F.md5(F.concat(*fields)), 1, DIGEST_HEX_DIGITS)
    # A decimal sum evaluates its argument twice unless Spark knows it is non-nullable.
    return F.coalesce(F.conv(hex_prefix, 16, 10).cast("bigint"), F.lit(0)).cast(
        "decimal(28,0)"
    )


def row_checksum(columns: Sequence[str]) -> Column:
    """Hash a row about 10x faster than ``row_digest``, for comparisons where Spark hashes both sides."""
    # xxhash64 skips nulls, so the null flags are needed to detect a value shifting to an adjacent column.
    return F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28,0)")
