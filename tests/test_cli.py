"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from delaylens.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out
    assert "delay_hotspots" in printed and "refresh_tables" in printed
    assert len(job_names()) > 70


def test_job_result_written_to_a_folder(spark, sf001, scratch):
    assert main(["count_by_service", sf001, "--out", f"{scratch}/counts"]) == 0
    rows = {r["service_type"]: r["count"] for r in spark.read.parquet(f"{scratch}/counts").collect()}
    assert set(rows) == {"bus", "streetcar"} and all(v > 0 for v in rows.values())
