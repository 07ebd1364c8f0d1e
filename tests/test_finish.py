"""Finishing the names of a stopped run's output, on folders that a file-sink stream wrote."""

import os
import tempfile

import pytest

from feedroute import fs
from feedroute.sinks.finish import finish_names, finished_lines

INPUTS = {"mobile001.tsv": ["a", "b", "c", "d"], "mobile 2+%.tsv": ["e"], "mobile003.tsv": [], "data.tsv": ["f", "f"]}


def land(folder, name, lines, at):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.writelines(line + "\n" for line in lines)
    os.utime(f"{folder}/{name}", (at, at))


def run_stream(spark, root, parts):
    """One file for each batch, written as ``parts`` part files, checkpoint and output in one folder."""
    lines = spark.readStream.option("maxFilesPerTrigger", 1).text(f"{root}/in/*")
    out = f"{root}/out/usage"
    writer = lines.repartitionByRange(parts, "value").writeStream.format("text").option("checkpointLocation", out)
    writer.trigger(availableNow=True).start(out).awaitTermination()


@pytest.fixture
def stopped(spark):
    root = tempfile.mkdtemp(prefix="feedroute-finish-")
    for i, (name, lines) in enumerate(INPUTS.items()):
        land(f"{root}/in/d1", name, lines, 1_700_000_000 + i)
    # the same name a day later: the later batch wins
    land(f"{root}/in/d2", "data.tsv", ["g", "h"], 1_700_000_100)
    run_stream(spark, root, 2)
    return root


FINISHED = {"usage001.tsv": ["a", "b", "c", "d"], "usage 2+%.tsv": ["e"], "data.tsv": ["g", "h"]}


def content(spark, root):
    found = {}
    for r in finished_lines(spark, f"{root}/out/usage").orderBy("final_path", "line_no").collect():
        found.setdefault(os.path.basename(r.final_path), []).append(r.line)
        assert r.line_no == len(found[os.path.basename(r.final_path)])
    return found


def visible(root):
    return {n for n in os.listdir(f"{root}/out/usage") if os.path.isfile(f"{root}/out/usage/{n}") and n[0] != "." and n != "metadata"}


def test_each_batch_becomes_one_file_named_after_its_input(spark, stopped):
    with open(f"{stopped}/out/usage/part-orphan.txt", "w") as f:  # made up: no batch committed it
        f.write("x\n")
    finish_names(spark, f"{stopped}/out/usage", f"{stopped}/staging")
    assert content(spark, stopped) == FINISHED
    assert visible(stopped) == {*FINISHED, "part-orphan.txt"}
    for name, lines in FINISHED.items():
        with open(f"{stopped}/out/usage/{name}") as f:
            assert f.read().splitlines() == lines
    finish_names(spark, f"{stopped}/out/usage", f"{stopped}/staging")
    assert content(spark, stopped) == FINISHED


def test_the_stream_goes_on_after_its_files_were_named(spark, stopped):
    finish_names(spark, f"{stopped}/out/usage", f"{stopped}/staging")
    land(f"{stopped}/in/d3", "mobile009.tsv", ["z"], 1_700_000_200)
    run_stream(spark, stopped, 1)
    found = content(spark, stopped)
    assert {n: found.pop(n) for n in FINISHED} == FINISHED
    assert [lines for lines in found.values()] == [["z"]]
    finish_names(spark, f"{stopped}/out/usage", f"{stopped}/staging-2")
    assert content(spark, stopped) == FINISHED | {"usage009.tsv": ["z"]}


def test_an_interrupted_run_is_completed_by_the_next(spark, stopped, monkeypatch):
    """Stop at every single move in turn; each call goes on where the last one stopped."""
    real, calls = fs.move, 0

    def one_move(session, src, dst):
        nonlocal calls
        if calls:
            raise OSError("stopped by the test")
        real(session, src, dst)
        calls += 1

    monkeypatch.setattr(fs, "move", one_move)
    for _ in range(30):
        calls = 0
        try:
            finish_names(spark, f"{stopped}/out/usage", f"{stopped}/staging")
            break
        except OSError as err:
            assert "stopped by the test" in str(err)
    else:
        pytest.fail("never finished")
    assert content(spark, stopped) == FINISHED
    assert visible(stopped) == set(FINISHED)
