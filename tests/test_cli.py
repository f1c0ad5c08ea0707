"""The command line lists the jobs and runs one."""

import os
import tempfile

from tablework.__main__ import jobs, main


def test_runs_a_job_into_an_output_folder(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "standings")
    assert main(["run", "team_standings", sf001, out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.count() > 0 and "goals_for" in back.columns
    assert main(["run", "no_such_job", sf001, out]) == 2
