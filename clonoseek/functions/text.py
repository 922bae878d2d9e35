"""Clean and validate sequences, annotations and numeric strings.

An argument typed ``str`` is a column name or any other SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, regexp_extract, regexp_replace

AMINO_ACIDS = "ACDEFGHIKLMNPQRSTVWY"

# Shorter catalogue chains are fragments and would produce spurious matches.
MIN_SEARCH_LENGTH = 8

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

_DECIMAL_NUMBER = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def quoted(name: str) -> str:
    """Quote a column name for Spark so it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def _trim_sql(text: str) -> str:
    # Fast path: nearly all values are unpadded ASCII, and checking is ten times cheaper than trimming.
    is_trimmed_ascii = f"octet_length({text}) = length({text}) AND {text} >= '!' AND substr(binary({text}), -1) > x'20'"
    return f"if({is_trimmed_ascii}, {text}, btrim({text}, '{WHITE_SPACE}'))"


def _is_valid_sql(sequence: str, min_length: int) -> str:
    return rf"{sequence} RLIKE r'\A[{AMINO_ACIDS}]{{{min_length},}}+\z'"


def trim_whitespace(text: str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return expr(_trim_sql(text))


def clean_sequence(sequence: str) -> Column:
    """Trim and upper-case a sequence."""
    return expr(f"upper({_trim_sql(sequence)})")


def is_valid(sequence: str, min_length: int = 1) -> Column:
    """Check that a cleaned sequence consists of at least ``min_length`` amino acids; null for null input."""
    return expr(_is_valid_sql(sequence, min_length))


def valid_or_null(sequence: str, min_length: int = 1) -> Column:
    """Return the cleaned sequence if it is valid, otherwise null."""
    candidates = (sequence, f"upper({_trim_sql(sequence)})")
    return expr(
        f"CASE {' '.join(f'WHEN {_is_valid_sql(text, min_length)} THEN {text}' for text in candidates)} END"
    )


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double; null for anything else, including ``NaN`` and ``1d``."""
    return regexp_extract(text, _DECIMAL_NUMBER, 0).try_cast("double")


def file_suffix(file_name: Column | str) -> Column:
    """Return the lower-case extension with its dot, or an empty string. A leading dot is ignored."""
    return lower(regexp_extract(file_name, r"(?s).(\.[^.]*)\z", 1))


def file_stem(file_name: Column | str) -> Column:
    """Return the file name without its last extension."""
    return regexp_replace(file_name, r"(?s)(?<=.)\.[^.]*\z", "")
