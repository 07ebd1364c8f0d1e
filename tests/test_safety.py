"""Reruns, replays and odd folders must not lose or change what was delivered."""

import os
import tempfile

import pytest

from feedroute import fs
from feedroute.operators.routing import filter_type, split_routes
from feedroute.operators.parsing import parse_lines
from feedroute.fs import OverlapError
from feedroute.plans import feed
from feedroute.sinks.lines import read_lines
from feedroute.sinks.quarantine import read_quarantine, write_quarantine
from feedroute.sources.feed import feed_table


def land(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


@pytest.fixture()
def gateway():
    gw = tempfile.mkdtemp(prefix="feedroute-gw-") + "/gw1"
    land(f"{gw}/in", "mobile1.tsv", "USAGE 1 a t 1 x", "TOPUP 2 b t 2 y")
    return gw


def test_quarantined_lines_keep_their_text(spark, gateway):
    # made-up damaged lines
    bad = ["USAGE 1 a", "\tUSAGE 1 a t 1 x  ", 'TOPUP "é" \\ "', "a b c d e f g"]
    land(f"{gateway}/bad", "mobile1.tsv", *bad, "USAGE 1 a t 1 x", "")
    write_quarantine(feed_table(spark, f"{gateway}/bad"), f"{gateway}/quarantine")
    assert sorted(r.line for r in read_quarantine(spark, f"{gateway}/quarantine").collect()) == sorted(bad)


def test_type_filter_and_routes_give_the_right_rows(spark):
    lines = spark.createDataFrame([("USAGE 1 a t 1 x",), ("usage 2 a t 1 x",), ("TOPUP 3 a t 1 x",), ("PROMO 4 a t 1 x",)], "line string")
    parsed = parse_lines(lines)
    assert [r.C2 for r in filter_type(parsed, "USAGE").collect()] == ["1"]
    routed = sorted((r.C2, r.route) for r in split_routes(parsed).collect())
    assert routed == [("1", "usage"), ("2", "other"), ("3", "topup"), ("4", "other")]


def test_mended_lines_leave_quarantine_once(spark, tmp_path):
    # made-up damaged lines
    bad = {
        1: ("USAGE\t1\ta\tt\t1\tx", "usage", ("USAGE", "1", "a", "t", "1", "x")),
        2: (' \tTOPUP 2 "a\tb"\t\t1 x  ', "topup", ("TOPUP", "2", "a\tb", None, "1", "x")),
        3: ("PROMO\t3\ta\tt\t1\tx", "dropped", (None,) * 6),
        4: ("USAGE 4 a", "quarantine", (None,) * 6),
        5: (" \t ", "quarantine", (None,) * 6),
    }
    lines = [(1, n, line) for n, (line, _, _) in bad.items()] + [(1, 9, "USAGE 9 a t 1 x"), (2, 1, "USAGE hidden")]
    spark.createDataFrame(lines, "file_id long, line_no long, line string").write.parquet(f"{tmp_path}/t/feed_lines.parquet")
    landing = spark.createDataFrame([(1, "file:///g/in/2024-01-01/a.tsv"), (2, "file:///g/in/2024-01-01/_b.tsv")], "file_id long, path string")
    landing.write.parquet(f"{tmp_path}/t/landing_files.parquet")
    out = f"{tmp_path}/out"
    assert feed.route_with_quarantine(spark, f"{tmp_path}/t", out).where("route = 'quarantine'").count() == 5
    got = {r.line_no: (r.raw_line, r.outcome, tuple(r)[4:]) for r in feed.mend_quarantine(spark, out).collect()}
    assert got == bad
    held = lambda: sorted((r.route, r.line_no, r.raw_line) for r in read_lines(spark, out).collect())
    now = held()
    assert [x[:2] for x in now] == [("quarantine", 4), ("quarantine", 5), ("topup", 2), ("usage", 1), ("usage", 9)]
    assert now[0][2] == "USAGE 4 a" and {x[2] for x in now[2:]} == {None}
    assert feed.mend_quarantine(spark, out).count() == 2 and held() == now
    # a backfill routes by tag alone and replaces all of it
    assert sorted(r.line_no for r in feed.route_feed_backfill(spark, f"{tmp_path}/t", out).collect()) == [4, 9]
    with pytest.raises(OverlapError):
        feed.route_feed_backfill(spark, f"{tmp_path}/t", f"{tmp_path}/t/out")
