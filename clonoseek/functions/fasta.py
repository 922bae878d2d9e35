"""Parse FASTA text columns. Each record starts after the ``>`` of a header line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    upper,
)

_INDENT = r"[\s&&[^\r\n]]*+"
_HEADER_START = rf"(?U)(?:\A|[\r\n]){_INDENT}>"
_NAME = rf"(?U)\A{_INDENT}(\S*+)"

# Matches the header line and any whitespace adjacent to a line break or the end of the record.
_NON_SEQUENCE_TEXT = rf"(?U)\A[^\r\n]*+\s*+|(?<!\s){_INDENT}(?:[\r\n]\s*+|\z)"


def split_records(text: Column | str) -> Column:
    """Split text into records, preserving order. Anything before the first header is ignored."""
    return F.slice(split(text, _HEADER_START), 2, 2**31 - 3)


def record_name(record: Column | str) -> Column:
    """Return the first word of the header, or null if the header is blank."""
    return nullif(regexp_extract(record, _NAME, 1), lit(""))


def record_sequence(record: Column | str) -> Column:
    """Trim, concatenate and upper-case the sequence lines, preserving spaces within a line."""
    return upper(regexp_replace(record, _NON_SEQUENCE_TEXT, ""))
