"""The command line runs a report by name and writes it."""

from __future__ import annotations

import glob
import os

from logtally import cli
from logtally.plans.registry import REPORTS
from tests.conftest import data_dir


def test_every_report_function_takes_spark_and_a_folder():
    import inspect

    for name, job in REPORTS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "data_dir"], name


def test_cli_writes_a_report(spark, tmp_path, capsys):
    sample = data_dir("sf0.001")
    out = str(tmp_path / "usage")
    assert cli.main(["line_count", sample, "--output", out, "--format", "csv"], spark=spark) == 0
    files = glob.glob(os.path.join(out, "*.csv"))
    assert len(files) == 1
    with open(files[0]) as f:
        assert f.readline().strip() == "count"
        assert int(f.readline()) > 0
    assert cli.main(["--list"], spark=spark) == 0
    assert "ontology_monthly_usage" in capsys.readouterr().out
