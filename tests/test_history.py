"""Repairs, launch histories, first-come names and backfills against plain versions (all content made up)."""

import os
import tempfile
from collections import Counter

import pytest

from feedroute import FIELDS
from feedroute.operators.lineage import first_entries, latest_outputs, pending_outputs


def land(path, *lines, at=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    if at is not None:
        os.utime(path, (at, at))


def fields(df):
    return Counter(tuple(r[f] for f in FIELDS) for r in df.collect())


@pytest.fixture()
def gw():
    return tempfile.mkdtemp(prefix="feedroute-gw-") + "/gw1"


def replayed(launches, files, lines):
    """Each launch run in order on a dictionary of folders."""
    held = {}
    for launch_id, _, stopped, input_dir, out, _ in sorted(launches, key=lambda x: (x[1], x[0])):
        cleared = [f"{out}/usage", f"{out}/topup"]
        gone = lambda d: d == out or any(d == c or d.startswith(c + "/") for c in cleared)
        held = {d: rows for d, rows in held.items() if not gone(d)}
        read = [i for i, path, landed in files if path.startswith(input_dir + "/") and (landed is None or stopped is None or landed <= stopped)]
        held[out] = [(launch_id, out, *line[1:]) for line in lines if line[0] in read]
    return Counter(row for rows in held.values() for row in rows)


def test_a_backfill_records_the_files_it_read(spark, gw):
    from feedroute.sources.feed import feed_files, feed_table

    land(f"{gw}/in/a b%é.tsv", "USAGE 1 a t 1 x")
    land(f"{gw}/in/empty.tsv")
    raw = feed_table(spark, f"{gw}/in")
    land(f"{gw}/in/late.tsv", "USAGE 2 a t 1 x")
    listed = {r.source_path for r in feed_files(raw).collect()}
    assert {p.rsplit("/", 1)[1] for p in listed} == {"a b%é.tsv", "empty.tsv"}
    assert {r.source_path for r in raw.collect()} < listed


def test_first_latest_and_pending_log_entries(spark):
    entries = [("c", "sources/0", b, n, f"p{b}{n}") for b in range(3) for n in range(2)]
    first = first_entries(spark.createDataFrame(entries, "checkpoint string, log string, batch_id long, entry_no long, path string"))
    assert sorted(r.path for r in first.collect()) == ["p00", "p10", "p20"]
    pairs = spark.createDataFrame(
        [("c", 1, "a", "z", "/o/z"), ("c", 2, "a", "y", "/o/y"), ("c", 2, "a", "x", "/o/x"), ("c", 1, "b", "w", "/o/w"), ("d", 0, "a", "v", "/o/v")],
        "checkpoint string, batch_id long, source_file string, output_file string, output_path string",
    )
    assert Counter(tuple(r) for r in latest_outputs(pairs).collect()) == Counter([("c", "a", 2, "x"), ("c", "b", 1, "w"), ("d", "a", 0, "v")])
    listing = spark.createDataFrame([("/o/x", False), ("/o/v", False), ("/o/w", True)], "path string, is_dir boolean")
    assert sorted(r.output_path for r in pending_outputs(pairs, listing).collect()) == ["/o/v", "/o/x"]
