"""Reports over the tables, checked against DuckDB SQL or a line-by-line Python twin."""

import collections
import re
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from feedroute import FIELDS
from feedroute.plans import feed, files, runs
from feedroute.plans.reference_sql import ORACLES
from tests.helpers import duckdb_bag, parse_line, spark_bag

JOBS = {
    "path_basename": files.path_basename,
    "skipped_hidden_files": files.skipped_hidden_files,
    "files_beyond_default_age": files.files_beyond_default_age,
    "manifest_json_scan": runs.manifest_json_scan,
    "first_entry_per_batch": runs.first_entry_per_batch,
    "route_progress_per_checkpoint": runs.route_progress_per_checkpoint,
    "uncommitted_batches": runs.uncommitted_batches,
    "empty_input_files": files.empty_input_files,
    "validate_launch_arguments": files.validate_launch_arguments,
    "match_logged_inputs": runs.match_logged_inputs,
    "lineage_from_checkpoint_logs": runs.lineage_from_checkpoint_logs,
    "lineage_join": runs.lineage_join,
    "latest_output_per_source": runs.latest_output_per_source,
    "pending_outputs": runs.pending_outputs,
    "committed_output_rows": runs.committed_output_rows,
    "orphan_output_files": runs.orphan_output_files,
    "missing_committed_files": runs.missing_committed_files,
    "landing_to_commit_latency": runs.landing_to_commit_latency,
    "unread_input_files": runs.unread_input_files,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = JOBS[name](spark, folder)
    assert spark_bag(df) == duckdb_bag(folder, ORACLES[name])


def _read_lines(folder):
    con = duckdb.connect()
    landing = {r[0]: r[1] for r in con.execute(f"SELECT file_id, path FROM '{folder}/landing_files.parquet'").fetchall()}
    lines = con.execute(f"SELECT file_id, line_no, line FROM '{folder}/feed_lines.parquet'").fetchall()
    return landing, lines


def _is_read(path):
    name = path.rsplit("/", 1)[-1]
    return not (name.startswith("_") or name.startswith(".") or name.endswith("._COPYING_"))


def _routed(folder):
    landing, lines = _read_lines(folder)
    out = []
    for file_id, line_no, line in lines:
        if file_id not in landing or not _is_read(landing[file_id]):
            continue
        p = parse_line(line)
        if p and p[0][0] in ("USAGE", "TOPUP"):
            out.append((file_id, line_no, p[0][0].lower(), *p[0]))
    return landing, out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backfill_matches_python_router(spark, request, which):
    folder = request.getfixturevalue(which)
    _, expected = _routed(folder)
    assert spark_bag(feed.route_feed_backfill(spark, folder)) == collections.Counter(expected)


def test_route_counts_law_and_values(spark, sf001):
    landing, lines = _read_lines(sf001)
    df = feed.route_counts_per_file(spark, sf001).collect()
    per = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for file_id, _, line in lines:
        p = parse_line(line)
        if p is None:
            per[file_id][4] += 1
            continue
        per[file_id][0] += 1
        per[file_id][1] += p[0][0] == "USAGE"
        per[file_id][2] += p[0][0] == "TOPUP"
        per[file_id][3] += p[1] != 6
    assert {r.file_id for r in df} == {f for f, p in landing.items() if _is_read(p)}
    for r in df:
        assert r.n_usage + r.n_topup + r.n_other == r.n_records
        e = per[r.file_id]
        assert (r.n_records, r.n_usage, r.n_topup, r.n_malformed, r.n_blank) == tuple(e)


def test_named_output_rows_keep_line_order(spark, sf001):
    landing, routed = _routed(sf001)
    targets = collections.defaultdict(set)
    for file_id, _, route, *_ in routed:
        path = landing[file_id]
        gw = path.split("/in/", 1)[0]
        targets[f"{gw}/out/{route}/" + path.rsplit("/", 1)[-1].replace("mobile", route)].add(file_id)
    expected = collections.Counter()
    counters = collections.Counter()
    for file_id, line_no, route, *fields in sorted(routed, key=lambda r: (r[0], r[1])):
        path = landing[file_id]
        t = f"{path.split('/in/', 1)[0]}/out/{route}/" + path.rsplit("/", 1)[-1].replace("mobile", route)
        if len(targets[t]) > 1:
            continue
        counters[t] += 1
        expected[(t, counters[t], *fields)] += 1
    assert spark_bag(files.named_output_routing(spark, sf001)) == expected


def test_duplicates_match_python(spark, sf001):
    landing, lines = _read_lines(sf001)
    groups = collections.defaultdict(lambda: [0, set()])
    for file_id, _, line in lines:
        if file_id not in landing or not _is_read(landing[file_id]):
            continue
        p = parse_line(line)
        if p:
            key = (landing[file_id].split("/in/", 1)[0], *p[0])
            groups[key][0] += 1
            groups[key][1].add(file_id)
    expected = collections.Counter({(*k, v[0], len(v[1])): 1 for k, v in groups.items() if v[0] > 1})
    assert spark_bag(feed.duplicate_lines_report(spark, sf001)) == expected


def test_redelivered_matches_brute_force(spark, sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    files_ = con.execute(f"SELECT file_id, path, landed_at, modified_at FROM '{sf001}/landing_files.parquet'").fetchall()
    content = collections.defaultdict(list)
    for file_id, line_no, line in con.execute(f"SELECT file_id, line_no, line FROM '{sf001}/feed_lines.parquet' ORDER BY 1, 2").fetchall():
        content[file_id].append((line_no, line))
    groups = collections.defaultdict(list)
    for file_id, path, landed, modified in files_:
        if content[file_id]:
            groups[(path.split("/in/", 1)[0], tuple(content[file_id]))].append((landed is not None, landed, modified, file_id, path))
    expected = collections.Counter()
    for members in groups.values():
        members.sort(key=lambda m: (m[0], m[1] or m[2], m[2], m[3]))
        o = members[0]
        for m in members[1:]:
            expected[(m[3], m[4], o[3], o[4], len(content[m[3]]))] += 1
    assert spark_bag(files.redelivered_files(spark, sf001)) == expected


def test_approx_distinct_within_five_percent(spark, sf001):
    _, routed = _routed(sf001)
    exact = collections.defaultdict(set)
    landing, _ = _read_lines(sf001)
    for file_id, _, route, t, c2, *_ in routed:
        if c2 is not None:
            exact[(landing[file_id].split("/in/", 1)[0], route)].add(c2)
    got = {(r.gateway, r.route): r.approx_distinct for r in feed.approx_distinct_record_ids(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


def test_reconcile_is_zero_for_balanced_batches(spark, sf001):
    counts = runs.batch_delivery_counts(spark, sf001)
    problems = runs.reconcile_outputs(spark, sf001).groupBy("checkpoint", "batch_id").agg(F.sum("n").alias("n"))
    joined = counts.join(problems, ["checkpoint", "batch_id"], "left").collect()
    for r in joined:
        if r.status == "balanced":
            assert r.n is None or r.n % 2 == 0
        else:
            assert r.n is not None and r.n >= abs(r.expected - r.delivered)


def test_raw_count_law(spark, sf001):
    for r in runs.raw_directory_double_count(spark, sf001).collect():
        assert r.n_raw == r.n_committed + r.n_orphan + r.n_named


def test_every_query_runs_on_odd_tables(spark, odd):
    for job in (feed.unmatched_tag_summary, feed.lines_by_field_count, files.landing_volume_per_day, runs.gateway_health_summary,
                runs.complete_output_naming, runs.pending_delivery_rows, runs.landing_to_commit_latency, runs.output_format_violations,
                runs.missing_committed_files, runs.latest_output_per_source, runs.pending_outputs, feed.route_with_quarantine,
                feed.approx_lines_per_file_quantiles, feed.sql_view_over_feed, feed.split_by_type, feed.validate_records):
        job(spark, odd).write.format("noop").mode("overwrite").save()


def test_split_partitions_rows(spark, sf001):
    split = feed.split_by_type(spark, sf001)
    parsed = feed.read_parsed(spark, sf001)
    assert split.count() == parsed.count()
    assert {r.route for r in split.select("route").distinct().collect()} <= {"usage", "topup", "other"}
    assert set(FIELDS) <= set(split.columns)


def test_lineage_store_upserts_without_duplicates(spark, sf001, tmp_path):
    table = str(tmp_path / "lineage")
    other = spark.createDataFrame([("usage", 1, 2, "p", "file:///elsewhere/usage")], runs.LINEAGE_SCHEMA)
    other.write.partitionBy("checkpoint").parquet(table)
    runs.store_lineage(spark, sf001, table)
    runs.store_lineage(spark, sf001, table)
    stored = runs.stored_lineage(spark, table)
    assert stored.where("checkpoint = 'file:///elsewhere/usage'").count() == 1
    stored = stored.where("checkpoint <> 'file:///elsewhere/usage'")
    assert spark_bag(stored) == spark_bag(runs.lineage_from_checkpoint_logs(spark, sf001), stored.columns)


def _parsed_read(folder):
    landing, lines = _read_lines(folder)
    out = []
    for file_id, line_no, line in lines:
        if file_id in landing and _is_read(landing[file_id]):
            p = parse_line(line)
            if p:
                out.append((file_id, line_no, p))
    return landing, out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profiles_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    landing, parsed = _parsed_read(folder)
    def gw(f):
        return landing[f].split("/in/", 1)[0]

    tags = collections.defaultdict(lambda: [0, set()])
    shapes = collections.defaultdict(lambda: [0, set()])
    for file_id, _, (fields, count) in parsed:
        if fields[0] not in ("USAGE", "TOPUP"):
            tags[(gw(file_id), fields[0])][0] += 1
            tags[(gw(file_id), fields[0])][1].add(file_id)
        shapes[(gw(file_id), count)][0] += 1
        shapes[(gw(file_id), count)][1].add(file_id)
    assert spark_bag(feed.unmatched_tag_summary(spark, folder)) == collections.Counter(
        {(*k, v[0], len(v[1])): 1 for k, v in tags.items()}
    )
    assert spark_bag(feed.lines_by_field_count(spark, folder)) == collections.Counter(
        {(*k, v[0], len(v[1])): 1 for k, v in shapes.items()}
    )


def test_quantiles_within_rank_tolerance(spark, sf001):
    landing, parsed = _parsed_read(sf001)
    n = collections.Counter(f for f, _, _ in parsed)
    per_gw = collections.defaultdict(list)
    for f, p in landing.items():
        if _is_read(p):
            per_gw[p.split("/in/", 1)[0]].append(n.get(f, 0))
    for r in feed.approx_lines_per_file_quantiles(spark, sf001).collect():
        values = sorted(per_gw[r.gateway])
        assert r.n_files == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * len(values)) <= 0.01 * len(values) + 1 for k in ranks)


def test_validation_and_quarantine_match_python(spark, sf001):
    landing, lines = _read_lines(sf001)
    status, quarantined = collections.Counter(), collections.Counter()
    for file_id, line_no, line in lines:
        p = parse_line(line)
        if p is None:
            continue
        raw = line[:-1] if line.endswith("\r") else line
        s = "malformed" if p[1] != 6 else ("ok" if p[0][0] in ("USAGE", "TOPUP") else "unknown_type")
        status[(file_id, line_no, s, raw)] += 1
        if file_id in landing and _is_read(landing[file_id]):
            if p[1] != 6:
                quarantined[(file_id, line_no, "quarantine", *p[0], raw)] += 1
            elif p[0][0] in ("USAGE", "TOPUP"):
                quarantined[(file_id, line_no, p[0][0].lower(), *p[0], None)] += 1
    assert spark_bag(feed.validate_records(spark, sf001)) == status
    assert spark_bag(feed.route_with_quarantine(spark, sf001)) == quarantined


def test_landing_volume_matches_python(spark, sf001):
    con = duckdb.connect()
    files_ = con.execute(f"SELECT file_id, path, size_bytes FROM '{sf001}/landing_files.parquet'").fetchall()
    _, parsed = _parsed_read(sf001)
    n = collections.Counter(f for f, _, _ in parsed)
    agg = collections.defaultdict(lambda: [0, 0, 0, 0])
    import datetime

    for f, p, size in files_:
        day = datetime.date.fromisoformat(p.split("/in/", 1)[1].split("/", 1)[0])
        a = agg[(p.split("/in/", 1)[0], day)]
        a[0] += 1
        a[1] += _is_read(p)
        a[2] += size
        a[3] += n.get(f, 0) if _is_read(p) else 0
    assert spark_bag(files.landing_volume_per_day(spark, sf001)) == collections.Counter({(*k, *v): 1 for k, v in agg.items()})


def _lineage_pieces(folder):
    from feedroute.plans.reference_sql import _LINEAGE_CTES

    con = duckdb.connect()
    for t in ("landing_files", "checkpoint_log", "output_listing", "delivered_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    committed = con.execute(f"WITH {_LINEAGE_CTES} SELECT checkpoint, batch_id, output_path FROM committed").fetchall()
    inputs = con.execute(f"WITH {_LINEAGE_CTES} SELECT checkpoint, batch_id, decoded, file_id FROM batch_input").fetchall()
    sink = con.execute(
        "SELECT DISTINCT checkpoint, CAST(replace(file_name, '.compact', '') AS BIGINT) FROM checkpoint_log WHERE log = '_spark_metadata'"
    ).fetchall()
    delivered = con.execute("SELECT path, line_no, line FROM delivered_lines").fetchall()
    return committed, inputs, sink, delivered


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reconcile_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    committed, inputs, sink, delivered = _lineage_pieces(folder)
    landing, routed = _routed(folder)
    by_file = collections.defaultdict(list)
    for file_id, _, route, *fields in routed:
        by_file[(file_id, route)].append(tuple(fields))
    lines_of = collections.defaultdict(list)
    for path, _, line in delivered:
        p = parse_line(line)
        if p:
            lines_of[path].append(p[0])
    batch_in = {(c, b): (d, f) for c, b, d, f in inputs}
    named = {}
    for (c, b), (d, _) in batch_in.items():
        if (c, b) in set(sink):
            named[(c, b)] = c + "/" + d.rsplit("/", 1)[-1].replace("mobile", c.rsplit("/", 1)[-1])
    top = collections.defaultdict(lambda: -1)
    for (c, b), n in named.items():
        top[(c, n)] = max(top[(c, n)], b)
    outs = collections.defaultdict(set)
    for c, b, o in committed:
        outs[(c, b)].add(o)
    expected_rows, counts = collections.Counter(), {}
    for c, b in sink:
        route = c.rsplit("/", 1)[-1]
        file_id = batch_in.get((c, b), (None, None))[1]
        exp = collections.Counter(by_file[(file_id, route)]) if file_id is not None else collections.Counter()
        sources = set(outs[(c, b)])
        if (c, b) in named and top[(c, named[(c, b)])] == b:
            sources.add(named[(c, b)])
        got = collections.Counter(rec for s in sources for rec in lines_of[s])
        for rec in set(exp) | set(got):
            d = exp[rec] - got[rec]
            if d:
                expected_rows[(c, b, *rec, "missing" if d > 0 else "surplus", abs(d))] += 1
        e, g = sum(exp.values()), sum(got.values())
        counts[(c, b)] = (file_id, e, g, "balanced" if e == g else ("short" if g < e else "over"))
    assert spark_bag(runs.reconcile_outputs(spark, folder)) == expected_rows
    got_counts = {(r.checkpoint, r.batch_id): (r.file_id, r.expected, r.delivered, r.status) for r in runs.batch_delivery_counts(spark, folder).collect()}
    assert got_counts == counts


def test_complete_output_naming_matches_python(spark, sf001):
    committed, inputs, _, delivered = _lineage_pieces(sf001)
    listing = {r[0] for r in duckdb.sql(f"SELECT path FROM '{sf001}/output_listing.parquet'").fetchall()}
    lines_of = collections.defaultdict(list)
    for path, line_no, line in sorted(delivered):
        lines_of[path].append(line)
    batch_in = {(c, b): d for c, b, d, _ in inputs}
    outs = collections.defaultdict(list)
    for c, b, o in committed:
        if (c, b) in batch_in:
            outs[(c, b)].append(o)
    winners = {}
    for (c, b) in outs:
        name = c + "/" + batch_in[(c, b)].rsplit("/", 1)[-1].replace("mobile", c.rsplit("/", 1)[-1])
        if name not in winners or winners[name][1] < b:
            winners[name] = (c, b)
    expected = collections.Counter()
    for name, (c, b) in winners.items():
        content = []
        for i, o in enumerate(sorted(outs[(c, b)])):
            if o in listing:
                content += lines_of[o]
            elif i == 0 and name in listing:
                content += lines_of[name]
        for n, line in enumerate(content, 1):
            expected[(name, n, line)] += 1
    assert spark_bag(runs.complete_output_naming(spark, sf001)) == expected


def test_output_format_violations_match_python(spark, odd):
    from tests.helpers import format_record

    expected = collections.Counter()
    for path, line_no, line in duckdb.sql(f"SELECT path, line_no, line FROM '{odd}/delivered_lines.parquet'").fetchall():
        p = parse_line(line) or ((None,) * 6, 1)
        folder = path.rsplit("/", 2)[-2]
        if p[1] != 6:
            problem = "malformed"
        elif (folder == "usage" and p[0][0] != "USAGE") or (folder == "topup" and p[0][0] != "TOPUP"):
            problem = "wrong_route"
        elif line != format_record(p[0]):
            problem = "not_canonical"
        else:
            continue
        expected[(path, line_no, problem)] += 1
    assert spark_bag(runs.output_format_violations(spark, odd)) == expected


def test_output_format_violations_on_made_up_lines(spark):
    from feedroute.operators.delivery import output_format_violations

    # Made-up delivered lines, one per kind of problem.
    rows = [
        ("file:///g/out/usage/a.tsv", 1, "USAGE 1 a b c d"),
        ("file:///g/out/usage/a.tsv", 2, "USAGE 2 a b c"),
        ("file:///g/out/usage/a.tsv", 3, "TOPUP 3 a b c d"),
        ("file:///g/out/usage/a.tsv", 4, 'USAGE 4 "a" b c d'),
        ("file:///g/out/topup/b.tsv", 1, 'TOPUP 5 "x y" b c "say \\"hi\\""'),
        ("file:///g/out/topup/b.tsv", 2, " TOPUP 6 a b c"),
        ("file:///g/out/topup/b.tsv", 3, ""),
    ]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    got = {(r.path[-5:], r.line_no): r.problem for r in output_format_violations(df).collect()}
    assert got == {
        ("a.tsv", 2): "malformed",
        ("a.tsv", 3): "wrong_route",
        ("a.tsv", 4): "not_canonical",
        ("b.tsv", 2): "wrong_route",
        ("b.tsv", 3): "malformed",
    }


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_balances_match_python_sums(spark, request, which):
    folder = request.getfixturevalue(which)
    want = collections.defaultdict(lambda: [0, 0, 0, Decimal("0.00"), Decimal("0.00")])
    for route, *fields in {r[2:] for r in _routed(folder)[1]}:
        row, topup = want[fields[2]], route == "topup"
        row[topup] += 1
        if re.fullmatch(r"-?[0-9]{1,18}\.[0-9]{2}", fields[4] or ""):
            row[3 + topup] += Decimal(fields[4])
        else:
            row[2] += 1
    got = {r.subscriber: list(r)[1:] for r in feed.subscriber_balances(spark, folder).collect()}
    assert got == {k: [*v, v[4] - v[3]] for k, v in want.items()}


def test_reports_leave_nothing_cached(spark, odd):
    runs.gateway_health_summary(spark, odd).collect()
    files.named_output_routing(spark, odd).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_lineage_is_stored_once(spark, odd, tmp_path):
    once = spark_bag(runs.lineage_from_checkpoint_logs(spark, odd, str(tmp_path)))
    assert spark_bag(runs.lineage_from_checkpoint_logs(spark, odd, str(tmp_path))) == once
