"""Order-event queries against check SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from conftest import duck_rows, rows_of
from ordermill.operators import keys, records, totals
from ordermill.plans import event_jobs, gateway_jobs

CASES = [
    (event_jobs.latest_order_versions, totals.LATEST_ORDER_VERSIONS_SQL, ["order_events"]),
    (event_jobs.store_day_order_totals, totals.STORE_DAY_ORDER_TOTALS_SQL, ["order_events"]),
    (event_jobs.order_revision_deltas, totals.ORDER_REVISION_DELTAS_SQL, ["order_events"]),
    (event_jobs.order_revision_stats, totals.ORDER_REVISION_STATS_SQL, ["order_events"]),
    (event_jobs.order_resend_latency, totals.ORDER_RESEND_LATENCY_SQL, ["order_events"]),
    (event_jobs.order_totals_rollup, totals.ORDER_TOTALS_ROLLUP_SQL, ["order_events"]),
    (event_jobs.top_stores_by_revenue, totals.TOP_STORES_BY_REVENUE_SQL, ["order_events"]),
    (event_jobs.store_month_totals, totals.STORE_MONTH_TOTALS_SQL, ["store_day_totals"]),
    (event_jobs.group_key_pack, keys.GROUP_KEY_PACK_SQL, ["store_day_totals"]),
    (event_jobs.group_key_unpack, keys.GROUP_KEY_UNPACK_SQL, ["store_day_totals"]),
    (gateway_jobs.partition_offsets, records.PARTITION_OFFSETS_SQL, ["gateway_records"]),
    (gateway_jobs.key_partition_consistency, records.KEY_PARTITION_CONSISTENCY_SQL,
     ["gateway_records"]),
    (gateway_jobs.hot_store_keys, records.HOT_STORE_KEYS_SQL, ["gateway_records"]),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, data_dir, scale, job, sql, tables):
    base = f"{data_dir}/{scale}"
    df = job(spark, base)
    assert rows_of(df) == duck_rows(sql, base, tables, df.columns)


def test_quantiles_within_rank_window(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    latest = event_jobs.latest_order_versions(spark, base)
    got = {r.order_type: r for r in event_jobs.order_amount_quantiles(spark, base).collect()}
    for otype, group in latest.toPandas().groupby("order_type"):
        values = sorted(group["amount"])
        n = len(values)
        row = got[otype]
        assert row.n == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(values) if v == getattr(row, name)]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (otype, name)


def test_deltas_sum_to_totals(spark, data_dir):
    base = f"{data_dir}/odd"
    deltas = event_jobs.order_revision_deltas(spark, base)
    summed = deltas.groupBy("store_id", "order_type", "order_date").agg(
        {"count_delta": "sum", "amount_delta": "sum"}).toDF(
        "store_id", "order_type", "order_date", "order_count", "order_amount")
    assert rows_of(summed) == rows_of(event_jobs.store_day_order_totals(spark, base),
                                      summed.columns)
