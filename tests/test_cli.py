"""The command line lists jobs, runs one into a new folder, and runs the build."""

from __future__ import annotations

from touchline.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "attribution_comparison" in listed and "build_warehouse" in listed


def test_run_writes_result(spark, scratch, data_dir):
    out = f"{scratch}/flag_rates"
    assert main(["run", "flag_rates", "--source", f"{data_dir}/sf0.001", "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.total_rows == spark.read.parquet(f"{data_dir}/sf0.001/ad_events.parquet").count()
