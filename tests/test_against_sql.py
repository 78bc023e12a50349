"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

import pytest

from tests.compare import assert_same, duckdb_rows
from tests.conftest import data_dir
from tidemark.operators import offsets, quality, rollup
from tidemark.plans import batch
from tidemark.sources import raw_table

CASES = [
    (batch.null_rate_check, quality.NULL_RATE_SQL),
    (batch.range_check, quality.RANGE_SQL),
    (batch.freshness_check, quality.FRESHNESS_SQL),
    (batch.gap_check, quality.GAP_SQL),
    (batch.duplicate_key_check, quality.DUPLICATE_KEY_SQL),
    (batch.series_quality_scorecard, quality.SCORECARD_SQL),
    (batch.quality_report, quality.QUALITY_REPORT_SQL),
    (batch.minute_rollup, rollup.MINUTE_ROLLUP_SQL),
    (batch.device_minute_states, rollup.MINUTE_STATES_SQL),
    (batch.consumer_lag, offsets.CONSUMER_LAG_SQL),
    (batch.raw_history_load, raw_table.RAW_HISTORY_LOAD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    cols, rows = duckdb_rows(tables, sql)
    dated = {"as_of": "2026-03-09 06:00:00"} if job in (batch.freshness_check, batch.quality_report) else {}
    assert_same(job(spark, tables, **dated), cols, rows)
