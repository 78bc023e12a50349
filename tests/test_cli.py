"""The command-line runner writes a job's result where asked."""

from tests.conftest import data_dir
from tidemark.__main__ import JOBS, main
from tidemark.plans import batch


def test_cli_runs_a_job_with_parameters(spark, scratch):
    assert "gap_check" in JOBS and "feed_ticks" not in JOBS
    main(["gap_check", data_dir("sf0.001"), "--set", "max_gap_ms=600000", "--out", f"{scratch}/gaps"])
    out = spark.read.parquet(f"{scratch}/gaps")
    assert out.columns == ["device_id", "metric", "gap_start", "gap_end", "gap_ms"]
    assert out.where("gap_ms <= 600000").count() == 0


def test_cli_streams_into_a_catalog_table(spark, scratch):
    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/reading_log.parquet").write.orc(f"{scratch}/log")
    main([
        "stream", f"{scratch}/log", f"{source}/metric_limits.parquet", f"{scratch}/base", "--format", "orc",
        "--option", "maxFilesPerTrigger=1", "--table", "cli_readings", "--until-caught-up",
    ])
    assert spark.table("cli_readings").count() == batch.raw_backfill_batch(spark, source).count()


def test_cli_explains_a_plan(spark, capsys):
    main(["null_rate_check", data_dir("sf0.001"), "--explain"])
    assert "Physical Plan" in capsys.readouterr().out
