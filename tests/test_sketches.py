import math

import numpy as np
from loadloom.queries import readings
from loadloom.queries import sql_parts as sql
from tests.support import run_sql


def test_finds_all_heavy_hitters_within_error_bound(spark, dataset_dir):
    exact_counts_sql = f"""SELECT make_timestamp(t)::DATE AS event_date, vm_id, count(*) AS n,
                       (sum(count(*)) OVER (PARTITION BY event_date))::BIGINT AS total
                FROM {sql.READINGS} GROUP BY event_date, vm_id"""
    estimates = readings.approx_chatty_vms(spark, dataset_dir).toPandas()
    merged = estimates.merge(
        run_sql(exact_counts_sql, dataset_dir).to_pandas(), how="outer"
    )
    reported = merged[merged.estimated_count.notna()]
    assert merged.estimated_count[merged.n >= 0.01 * merged.total].notna().all()
    assert (reported.n >= 0.005 * reported.total).all() and (
        reported.day_total == reported.total
    ).all()
    assert (
        (reported.estimated_count - reported.n).abs() <= 0.005 * reported.total
    ).all()
