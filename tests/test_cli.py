"""The command line lists and runs queries."""

from __future__ import annotations

import os
import tempfile

from shopledger.__main__ import available, main
from tests.conftest import data_dir


def test_lists_every_query(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "customer_stats" in listed and "allocate_stock" in listed
    assert listed == sorted(available())


def test_runs_a_query_into_a_folder(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "category_list")
    assert main(["category_list", os.path.join(data_dir(), "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 40
