"""The command-line runner lists every job over a folder and runs one."""

from __future__ import annotations

import pytest

from courtline import __main__ as cli
from courtline.plans import catalog
from courtline.sources.tables import read_table


def test_lists_every_folder_job():
    names = cli.job_names()
    assert "match_features" in names and "tiebreak_records" in names
    assert all(callable(getattr(catalog, n)) for n in names)


def test_runs_a_job_into_a_new_folder(spark, sf0001, tmp_path):
    out = tmp_path / "serve"
    cli.main(["serve_win_rates", sf0001, str(out)])
    assert spark.read.parquet(str(out)).count() > 0
