"""Writers and streams on small folders the tests build (all content made up)."""

import os
import tempfile

import pytest

from feedroute import FIELDS


def write(path, lines, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def rows(df, cols=("route", *FIELDS)):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def gateway():
    root = tempfile.mkdtemp(prefix="feedroute-gw-")
    gw = f"{root}/gw1"
    write(f"{gw}/in/d1/mobile001.tsv", ["USAGE 1 u7 t 12.50 a", "TOPUP 2 u7 t 20.00 b", "OTHER 3 u8 t 0.00 c", "USAGE 4 u8 t 3.25 d", "USAGE 4 u8 t 3.25 d"], 1_700_000_000)
    write(f"{gw}/in/d2/mobile002.tsv", ['USAGE 5 u9 t 1.00 "a note"', "", "usage 6 x t 1 z"], 1_700_000_100)
    write(f"{gw}/in/d2/_hidden.tsv", ["USAGE 99 h t 1 h"], 1_700_000_200)
    write(f"{gw}/in/d1/old.tsv", ["TOPUP 7 o t 1 o"], 1_500_000_000)
    write(f"{gw}/out/keep.txt", ["untouched"])
    return gw


EXPECTED = sorted(
    [
        ("usage", "USAGE", "1", "u7", "t", "12.50", "a"),
        ("topup", "TOPUP", "2", "u7", "t", "20.00", "b"),
        ("usage", "USAGE", "4", "u8", "t", "3.25", "d"),
        ("usage", "USAGE", "4", "u8", "t", "3.25", "d"),
        ("usage", "USAGE", "5", "u9", "t", "1.00", "a note"),
        ("topup", "TOPUP", "7", "o", "t", "1", "o"),
    ]
)


def _made_up_folder(seed):
    """A folder of made-up feed files with odd lines (quotes, blanks, tabs, short, long)."""
    import random

    rnd = random.Random(seed)
    root = tempfile.mkdtemp(prefix="feedroute-prop-")
    tags = ["USAGE", "TOPUP", "usage", "OTHER", "", "Type"]
    notes = ["cell-1", '"a b"', '"q \\"x\\" r"', "x\ty", '""', "ñ🎉", ""]
    for f in range(rnd.randint(3, 7)):
        lines = []
        for i in range(rnd.randint(0, 25)):
            fields = [rnd.choice(tags), str(i), f"S{rnd.randint(0, 3)}", "t", f"{rnd.randint(0, 9)}.00", rnd.choice(notes)]
            fields = fields[: rnd.choice([6, 6, 6, 4, 7])] + (["extra"] if rnd.random() < 0.1 else [])
            line = " ".join(fields)
            lines.append(line + ("\r" if rnd.random() < 0.1 else ""))
            if rnd.random() < 0.1:
                lines.append(line)
        write(f"{root}/in/d{f % 2}/mobile{f:03d}.tsv", lines, 1_700_000_000 + 10 * f)
    return root


def test_sql_view_over_a_stream(spark):
    """The parameterised view query also derives a stream from a stream."""
    from feedroute.operators.routing import query_view
    from feedroute.sources.feed import feed_stream, parse_feed

    root = tempfile.mkdtemp(prefix="feedroute-view-")
    write(f"{root}/in/a.tsv", ["TOPUP 1 a b c d", "USAGE 2 a b c d", "topup 3 a b c d"], 1_700_000_000)
    stream = parse_feed(feed_stream(spark, f"{root}/in"))
    topups = query_view(spark, stream, "feed_stream_view", "SELECT C2 FROM feed_stream_view WHERE Type = :tag", tag="TOPUP")
    assert topups.isStreaming
    seen = []
    q = topups.writeStream.foreachBatch(lambda df, _: seen.extend(r.C2 for r in df.collect())).trigger(availableNow=True)
    q.option("checkpointLocation", tempfile.mkdtemp(prefix="feedroute-ck-")).start().awaitTermination()
    assert seen == ["1"]


def test_small_batches_are_grouped_without_a_shuffle(spark, gateway):
    from feedroute.operators.joins import in_one_task
    from feedroute.sources.feed import feed_table

    raw = feed_table(spark, f"{gateway}/in")
    one = in_one_task(raw.coalesce(1)).groupBy("source_path").count()
    assert "Exchange" not in one._jdf.queryExecution().executedPlan().toString()
    many = raw.repartition(3)
    assert in_one_task(many) is many


def test_stream_logs_suit_the_checkpoint(spark, monkeypatch):
    from feedroute import fs
    from feedroute.session import LOCAL_LOG_WRITER, LOG_WRITER, choose_log_writer

    own = spark.newSession()
    own.conf.unset(LOG_WRITER)
    choose_log_writer(own, tempfile.mkdtemp(prefix="feedroute-ck-"))
    assert own.conf.get(LOG_WRITER) == LOCAL_LOG_WRITER
    with monkeypatch.context() as patch:
        patch.setattr(fs, "qualified", lambda _, path: f"hdfs://store{path}")
        choose_log_writer(own, "/checkpoints")
    assert own.conf.get(LOG_WRITER, None) is None
    own.conf.set(LOG_WRITER, "mine")
    choose_log_writer(own, "/tmp/checkpoints")
    assert own.conf.get(LOG_WRITER) == "mine"


@pytest.fixture()
def two_gateways():
    """Made-up files of two gateways; both files of the first claim the same names."""
    root = tempfile.mkdtemp(prefix="feedroute-two-")
    write(f"{root}/g1/in/d1/mobile1.tsv", ["USAGE 1 a t 1 x", "TOPUP 2 a t 1 x"], 1_700_000_000)
    write(f"{root}/g1/in/d2/mobile1.tsv", ["USAGE 3 a t 1 x"], 1_700_000_010)
    write(f"{root}/g2/in/d1/mobile1.tsv", ["USAGE 4 b t 1 y", "TOPUP 5 b t 1 y"], 1_700_000_020)
    return root
