"""Path rules: names, gateways, landing days, hidden files, decoding, routed names."""

import datetime

from pyspark.sql import functions as F

from feedroute.functions import paths as P


def test_path_rules(spark):
    rows = [
        ("file:///data/feed/gw1/in/2024-05-01/mobile001.tsv",),
        ("file:///data/mobile_out/gw2/in/2024-05-02/mobile_mobile.tsv",),
        ("file:///data/feed/gw1/in/2024-05-03/a b+c%.tsv",),
        ("file:///data/feed/gw1/in/2024-05-04/_x.tsv",),
        ("file:///data/feed/gw1/in/2024-05-04/.x.tsv",),
        ("file:///data/feed/gw1/in/2024-05-04/x.tsv._COPYING_",),
        ("file:///data/feed/gw1/in/2024-05-04/x.tsv.tmp",),
        ("file:///data/feed/gw1/in/2024-05-04/Mobile9.tsv",),
    ]
    df = spark.createDataFrame(rows, "path string").select(
        "path",
        P.basename(F.col("path")).alias("name"),
        P.gateway(F.col("path")).alias("gateway"),
        P.landing_day(F.col("path")).alias("day"),
        P.hidden_reason(F.col("path")).alias("reason"),
        P.route_target(F.col("path"), F.lit("usage")).alias("target"),
    )
    got = {r.path: r for r in df.collect()}
    r = got["file:///data/mobile_out/gw2/in/2024-05-02/mobile_mobile.tsv"]
    assert r.target == "file:///data/mobile_out/gw2/out/usage/usage_usage.tsv"
    assert r.gateway == "file:///data/mobile_out/gw2"
    assert r.day == datetime.date(2024, 5, 2)
    assert got["file:///data/feed/gw1/in/2024-05-03/a b+c%.tsv"].name == "a b+c%.tsv"
    assert got["file:///data/feed/gw1/in/2024-05-04/Mobile9.tsv"].target.endswith("/out/usage/Mobile9.tsv")
    reasons = {p.rsplit("/", 1)[1]: r.reason for p, r in got.items()}
    assert reasons["_x.tsv"] == "underscore" and reasons[".x.tsv"] == "dot" and reasons["x.tsv._COPYING_"] == "copying"
    assert reasons["x.tsv.tmp"] is None and reasons["mobile001.tsv"] is None


def test_percent_decoding_keeps_plus(spark):
    df = spark.createDataFrame([("file:///in/a%20b+c%25.tsv",), ("file:///in/bad%zz.tsv",)], "p string")
    got = [r.d for r in df.select(P.percent_decode(F.col("p")).alias("d")).collect()]
    assert got == ["file:///in/a b+c%.tsv", "file:///in/bad%zz.tsv"]
