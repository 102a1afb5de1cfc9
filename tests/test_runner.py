"""The command-line runner knows every job and writes results."""

from __future__ import annotations

import os

from outfitry.__main__ import main
from outfitry.plans.jobs import JOBS


def test_runner_lists_and_runs(spark, small_dir, scratch_dir, capsys):
    assert main(["--list"]) == 0
    assert set(capsys.readouterr().out.split()) == {*JOBS, "load_wardrobe_csv", "load_policies_csv"}
    out = os.path.join(scratch_dir, "flags")
    assert main(["item_rule_flags", small_dir, out]) == 0
    assert spark.read.parquet(out).count() == 2 * spark.read.parquet(f"{small_dir}/garments.parquet").count()
    assert main(["no_such_job", small_dir, out]) == 2
