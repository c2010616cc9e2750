"""The command line lists the jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from marquee.__main__ import main
from marquee.jobs import JOBS


def test_list(capsys):
    main(["--list"])
    assert set(capsys.readouterr().out.split()) == set(JOBS)


def test_run_to_folder(spark, data_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/films"
    main(["film_records", f"{data_dir}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == JOBS["film_records"](spark, f"{data_dir}/sf0.001").count()
