"""The command line runs a job and writes its result as a snapshot."""

from __future__ import annotations

import os

from shiftbook.__main__ import main


def test_list_and_run(spark, small_dir, scratch, capsys):
    assert main(["list"]) == 0
    assert "engagement_book" in capsys.readouterr().out
    out = os.path.join(scratch, "latest_event")
    assert main(["run", "latest_event", "--tables", small_dir, "--out", out]) == 0
    written = capsys.readouterr().out.strip().splitlines()[-1]
    assert spark.read.parquet(written).count() > 0


def test_rows_are_written_and_shown_in_order(spark, small_dir, scratch, capsys):
    args = ["run", "completed_shifts", "--tables", small_dir, "--show", "3"]
    assert main([*args, "--sort", "person-day", "--out", os.path.join(scratch, "names")]) == 0
    written = capsys.readouterr().out.strip().splitlines()[0]
    ids = [r.vanid for r in spark.read.parquet(written).collect() if r.vanid is not None]
    assert ids == sorted(ids)
    assert main(args) == 0
    first = capsys.readouterr().out
    assert main(args) == 0 and capsys.readouterr().out == first
