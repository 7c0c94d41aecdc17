"""The command line runs the layer jobs and writes reports."""

from __future__ import annotations

import pytest

from campusflow.__main__ import main
from campusflow.session import new_work_dir
from tests.golden import write_golden


def test_cli_runs_all_layers_and_a_report(spark, capsys):
    base = new_work_dir(spark, "cli-test")
    folder = write_golden(spark, f"{base}/sources")
    main(["all", "--sources", folder, "--warehouse", f"{base}/wh", "--prefix", "cli_test"])
    printed = capsys.readouterr().out
    assert "course_completion_rate" in printed and "fact_lesson_views" in printed
    main(["report", "top_viewers", "--sources", folder, "--out", f"{base}/top_viewers"])
    top = spark.read.parquet(f"{base}/top_viewers").orderBy("rank").collect()
    assert [(r.rank, r.user_id, r.views) for r in top[:2]] == [(1, 1, 3), (2, 5, 2)]


def test_cli_rejects_unknown_report(spark):
    with pytest.raises(SystemExit):
        main(["report", "no_such_report", "--sources", "/nowhere"])
