"""Parsing and writing of feed records as Spark Column expressions.

A record is one line of space-separated fields. Parsing is lenient, like a
permissive CSV read with a space delimiter:

* fields are split at single spaces (0x20) outside quotes; nothing is trimmed,
  so a tab stays inside a value and a tab-separated line is a single field;
* a field that starts with a double quote is quoted; it runs to the next unescaped
  double quote before a space or the line end, or without one to the line end. The
  quotes are removed, ``\\"`` becomes ``"`` and ``\\\\`` becomes ``\\``; any other
  quote or backslash is literal, as all are in unquoted fields;
* empty fields, quoted or not, are null;
* the first six fields are the record; missing ones are null, extra ones dropped,
  and ``field_count`` keeps the true count so malformed lines can be flagged.

Everything stays inside the JVM (two regular-expression passes and positional
array access), so parsing runs in whole-stage code generation with no Python
worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedroute import FIELDS

RECORD_SCHEMA = StructType([StructField(name, StringType(), True) for name in FIELDS])

# One field and the space that ends it (a space is appended to every line first,
# so each field, the last included, is followed by one). Group 1 is a quoted field
# with its quotes, or with the appended space in place of a missing closing one;
# group 2 is an unquoted field. Possessive quantifiers keep the regex engine from
# backtracking or recursing on long notes.
_FIELD_PATTERN = r'(?:("(?:[^"\\]++|\\["\\]?+|"(?![ ]))*+"?+)(?:[ ]|\z)|([^ ]*+)[ ])'


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return (Windows line ends)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def field_arrays(line: Column, separators: str = " ") -> tuple[Column, Column]:
    """Two aligned arrays over every field of a line (carriage return already
    removed): the quoted form (with its quotes, empty when the field is not
    quoted) and the plain form (empty when it is quoted). Their size is the
    field count. Any of the ``separators`` ends a field."""
    padded = F.concat(line, F.lit(" "))
    pattern = F.lit(_FIELD_PATTERN.replace("[ ]", f"[{separators}]").replace("[^ ]", f"[^{separators}]"))
    return F.regexp_extract_all(padded, pattern, 1), F.regexp_extract_all(padded, pattern, 2)


def field_value(quoted: Column, plain: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a line: unquoted and unescaped, null when empty or missing."""
    q, p = F.get(quoted, i), F.get(plain, i)
    inner = q.substr(F.lit(2), F.length(q) - 2)
    unquoted = F.when(inner.contains("\\"), F.regexp_replace(inner, r'\\(["\\])', "$1")).otherwise(inner)
    return F.nullif(F.when(q != "", unquoted).otherwise(p), F.lit(""))


def record_columns(quoted: Column, plain: Column) -> list[Column]:
    """The six record columns of a line's field arrays (null when missing).

    Fields are taken by position, so the work per line does not grow with
    fields beyond the sixth and every expression stays in generated code.
    """
    return [field_value(quoted, plain, i).alias(name) for i, name in enumerate(FIELDS)]


_TRIM = r"^\s+|\s+$"


def trimmed(value: Column) -> Column:
    """A value as it reads back from delimited text: without outer white space, null if empty."""
    return F.nullif(F.regexp_replace(value, _TRIM, ""), F.lit(""))


def write_field(value: Column) -> Column:
    """One value as the delimited writer prints it.

    Leading and trailing white space is dropped; a value that then holds a space
    or a double quote is quoted, with every ``\\`` written as ``\\\\`` and every ``"``
    as ``\\"``; null is an empty field.
    """
    trimmed = F.regexp_replace(value, _TRIM, "")
    needs_quotes = trimmed.contains(" ") | trimmed.contains('"')
    escaped = F.replace(F.replace(trimmed, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    quoted = F.concat(F.lit('"'), escaped, F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(trimmed), F.lit(""))


def write_record(*values: Column) -> Column:
    """The canonical text line of a record: written fields joined by one space."""
    cols = values or tuple(F.col(name) for name in FIELDS)
    return F.concat_ws(" ", *[write_field(c) for c in cols])
