"""Parse raw feed lines into records.

Input rows carry a raw text line; output rows keep the input's other columns and
add the six record fields, ``field_count`` and ``malformed``. Blank lines (empty
after dropping one trailing carriage return) give no record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedroute.functions.records import field_arrays, record_columns, strip_cr


def parsed_record(quoted: Column, plain: Column, *extra: Column) -> Column:
    """The record columns, field_count and malformed, emitted by a one-row generator.

    Filters on the parsed columns (a route's tag) cannot be pushed below a
    generator, so the regular expressions run once per line instead of being
    copied into every filter and branch that reads a field.
    """
    record = F.struct(
        *record_columns(quoted, plain),
        F.size(quoted).cast("int").alias("field_count"),
        (F.size(quoted) != 6).alias("malformed"),
        *extra,
    )
    return F.inline(F.array(record))


def parse_lines(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One record per non-blank line: ``keep`` columns, six fields, field_count, malformed.

    ``keep`` defaults to every input column except the raw line.
    """
    keep = [c for c in lines.columns if c != line] if keep is None else keep
    text = strip_cr(F.col(line))
    quoted, plain = field_arrays(text)
    parsed = lines.where(text != "").select(*keep, quoted.alias("__q"), plain.alias("__p"))
    return parsed.select(*keep, parsed_record(F.col("__q"), F.col("__p")))


def parse_with_raw(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Like ``parse_lines`` but also keeps ``raw_line``: the line without its carriage return."""
    keep = [c for c in lines.columns if c != line] if keep is None else keep
    text = strip_cr(F.col(line))
    quoted, plain = field_arrays(text)
    parsed = lines.where(text != "").select(*keep, text.alias("raw_line"), quoted.alias("__q"), plain.alias("__p"))
    return parsed.select(*keep, parsed_record(F.col("__q"), F.col("__p"), F.col("raw_line")))
