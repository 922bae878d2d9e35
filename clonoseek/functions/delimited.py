"""Parse CSV and TSV text columns into records and fields inside the JVM.

Spark's file reader applies one header to all files, but each upload and delivery has its own
header and separator. A table is represented here as an array of records, each an array of fields.

A quote opens a quoted field only at the start of a field; elsewhere it is a literal character.
All regex quantifiers are possessive, so matching takes linear time and constant stack space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    rlike,
    size,
    split,
    transform,
    when,
)

from clonoseek.functions.literals import constant

TAB, COMMA = "\t", ","

# Tokens that spreadsheets and DataFrame libraries write for a missing value.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_OPENING_QUOTE = r'(?<![^{sep}\r\n])"'
_RECORD = rf'(?:{_OPENING_QUOTE}{_INSIDE_QUOTES}"?|[^"\r\n]++|")++'
_BALANCED_QUOTES = (
    rf'\A(?:{_OPENING_QUOTE}{_INSIDE_QUOTES}"|[^"]++|(?<=[^{{sep}}\r\n])")*+\z'
)
_FIELD = rf'((?:"{_INSIDE_QUOTES}")?+[^{{sep}}]*+){{sep}}'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'


def _pattern_for_separator(template: str, separator: Column) -> Column:
    return when(separator == TAB, template.format(sep=TAB)).otherwise(
        template.format(sep=COMMA)
    )


def split_records(text: Column, separator: Column) -> Column:
    """Split text into non-empty records. Line breaks inside quotes do not end a record."""
    return regexp_extract_all(text, _pattern_for_separator(_RECORD, separator), 0)


def first_record(text: Column, separator: Column) -> Column:
    """Return the first record as defined by :func:`split_records`, or an empty string."""
    return coalesce(
        regexp_substr(text, _pattern_for_separator(_RECORD, separator)), lit("")
    )


def has_unclosed_quote(text: Column, separator: Column) -> Column:
    """Check whether the text ends inside a quoted field."""
    return ~rlike(text, _pattern_for_separator(_BALANCED_QUOTES, separator))


def _unquote(text: Column) -> Column:
    unescaped = regexp_replace(regexp_extract(text, _QUOTED_FIELD, 1), '""', '"')
    trailing = regexp_extract(text, _QUOTED_FIELD, 2)
    return when(text.startswith('"'), concat(unescaped, trailing)).otherwise(text)


def split_fields(record: Column, separator: Column) -> Column:
    """Split a record into unquoted fields without trimming whitespace."""
    fields = regexp_extract_all(
        concat(record, separator), _pattern_for_separator(_FIELD, separator), 1
    )
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, separator)
    )


def value_or_null(text: str) -> Column:
    """Return the value of a SQL string expression, or null if it is a missing-value token."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return expr(f"CASE WHEN {text} NOT IN ({tokens}) THEN {text} END")


def field_at(position: str, fields: str = "fields") -> Column:
    """Return the field at a 1-based position; null if it is missing, or the position is 0 or null."""
    return value_or_null(f"get({fields}, {position} - 1)")


def position_of(header: Column | str, name: Column | str) -> Column:
    """Return the 1-based position of the first column named exactly ``name``, or 0 if not found."""
    return array_position(header, name).cast("int")


def position_by_alias(header: str, aliases: Sequence[str]) -> Column:
    """Return the 1-based column position for the first matching alias, or 0 if none matches.

    Each alias is matched exactly, then case-insensitively, before the next one is tried.
    Case-insensitive matching prefers the rightmost column. For exact duplicate column names,
    only the leftmost is considered.
    """
    lowercase_header = f"transform({header}, (name, i) -> if(array_position({header}, name) = i + 1, lower(name), NULL))"
    reversed_header = expr(f"reverse({lowercase_header})")

    def try_alias(acc: Column, alias: Column) -> Column:
        exact_position = position_of(header, alias)
        reverse_position = position_of(reversed_header, lower(alias))
        return (
            when(acc > 0, acc)
            .when(exact_position > 0, exact_position)
            .when(reverse_position > 0, size(header) + 1 - reverse_position)
            .otherwise(0)
        )

    return aggregate(constant(list(aliases), "array<string>"), lit(0), try_alias)
