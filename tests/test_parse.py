"""Record parsing and writing: fixed edge cases, a property, and whole tables."""

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedroute import FIELDS
from feedroute.functions.records import write_record
from feedroute.operators.parsing import parse_lines
from tests.helpers import parse_line

# Made-up lines covering the lenient parsing rules.
EDGE_CASES = [
    ("USAGE 1 a b c d", ("USAGE", "1", "a", "b", "c", "d"), 6),
    ("TOPUP 2 a b", ("TOPUP", "2", "a", "b", None, None), 4),
    ("USAGE 3 a b c d extra", ("USAGE", "3", "a", "b", "c", "d"), 7),
    ("USAGE 4  b c d", ("USAGE", "4", None, "b", "c", "d"), 6),
    (" USAGE 5 a b c", (None, "USAGE", "5", "a", "b", "c"), 6),
    ("usage 6 a b c d", ("usage", "6", "a", "b", "c", "d"), 6),
    ("USAGE\t8\ta\tb\tc\td", ("USAGE\t8\ta\tb\tc\td", None, None, None, None, None), 1),
    ('USAGE 10 "a b" c d e', ("USAGE", "10", "a b", "c", "d", "e"), 6),
    ('USAGE 11 "" b c d', ("USAGE", "11", None, "b", "c", "d"), 6),
    ("TOPUP 012 1.50 b c d", ("TOPUP", "012", "1.50", "b", "c", "d"), 6),
    ("TOPUP 15 a b c d\r", ("TOPUP", "15", "a", "b", "c", "d"), 6),
    ('USAGE 16 a"x b c d', ("USAGE", "16", 'a"x', "b", "c", "d"), 6),
    ("USAGE 17 a\t b c d", ("USAGE", "17", "a\t", "b", "c", "d"), 6),
    ("USAGE 18 a b c d ", ("USAGE", "18", "a", "b", "c", "d"), 7),
    ('USAGE 19 a b c "say \\"hi\\" now"', ("USAGE", "19", "a", "b", "c", 'say "hi" now'), 6),
    ('USAGE 20 a b c "open "x"', ("USAGE", "20", "a", "b", "c", 'open "x'), 6),
    ('USAGE 21 a b c "unclosed note ', ("USAGE", "21", "a", "b", "c", "unclosed note "), 6),
    ('USAGE 23 a "b\\\\" c d', ("USAGE", "23", "a", "b\\", "c", "d"), 6),
    ('USAGE 24 a "b\\" c d', ("USAGE", "24", "a", 'b" c d', None, None), 4),
    ('USAGE 25 a\\\\ "b\\c" "', ("USAGE", "25", "a\\\\", "b\\c", None, None), 5),
    ("USAGE 22 a b c ñandú 🎉", ("USAGE", "22", "a", "b", "c", "ñandú"), 7),
]


def test_edge_cases(spark):
    rows = [(i, line) for i, (line, _, _) in enumerate(EDGE_CASES)] + [(99, ""), (100, "\r")]
    df = spark.createDataFrame(rows, "line_no long, line string")
    got = {r.line_no: r for r in parse_lines(df).collect()}
    assert 99 not in got and 100 not in got
    for i, (line, fields, count) in enumerate(EDGE_CASES):
        r = got[i]
        assert tuple(r[f] for f in FIELDS) == fields, line
        assert r.field_count == count, line
        assert r.malformed == (count != 6)
        assert parse_line(line) == (fields, count)


values = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\n\r"), max_size=12),
)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(*[values] * 6), min_size=1, max_size=20))
def test_written_lines_parse_back(spark, records):
    """Writing a record and parsing the line gives the trimmed values, six fields."""
    df = spark.createDataFrame(records, ", ".join(f"{f} string" for f in FIELDS))
    lines = df.select(write_record().alias("line"), *FIELDS)
    back = parse_lines(lines.select("line", *[lines[f].alias("o_" + f) for f in FIELDS]), keep=[f"o_{f}" for f in FIELDS])
    import re

    def trimmed(v):
        if v is None:
            return None
        t = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", v)
        return t or None

    out = back.collect()
    assert len(out) == len(records)
    for r in out:
        assert r.field_count == 6
        assert tuple(r[f] for f in FIELDS) == tuple(trimmed(r[f"o_{f}"]) for f in FIELDS)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_whole_table_matches_reference_parser(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.file_id, r.line_no): (tuple(r[f] for f in FIELDS), r.field_count) for r in parse_lines(spark.read.parquet(f"{folder}/feed_lines.parquet")).collect()}
    expected = {}
    for file_id, line_no, line in duckdb.sql(f"SELECT file_id, line_no, line FROM '{folder}/feed_lines.parquet'").fetchall():
        p = parse_line(line)
        if p is not None:
            expected[(file_id, line_no)] = p
    assert got == expected
