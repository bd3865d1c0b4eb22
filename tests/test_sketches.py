"""Compare approximate query results with exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import isfinite

import pytest

from heliospark.queries import analytics, sql
from tests.support import run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return f"{data_root}/sf0.1" if request.param == "sample" else awkward_dir


def pairs(query_name, data_dir, time_col, value_col):
    result = run_sql(sql.get_statement(query_name), data_dir)
    return zip(result[time_col].to_pylist(), result[value_col].to_pylist())


def test_speed_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    speeds = defaultdict(list)
    for time, speed in pairs("stage_analyses", data_dir, "time_21_5", "speed"):
        if speed is not None and isfinite(speed) and speed > 0:
            for period in (f"{time:%Y-%m}" if time else "unknown", "all"):
                speeds[period].append(speed)

    result = analytics.cme_speed_quantiles(spark, data_dir).collect()
    assert sorted(row.period for row in result) == sorted(speeds)
    for row in result:
        sorted_speeds = sorted(speeds[row.period])
        assert (row.analyses, row.max_speed) == (len(sorted_speeds), sorted_speeds[-1])
        assert row.p50 <= row.p90 <= row.p99
        tolerance = 0.005 * len(sorted_speeds) + 1
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(sorted_speeds, estimate) + 1
            max_rank = bisect_right(sorted_speeds, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_speeds)
                <= max_rank + tolerance
            )


def test_approx_distinct_region_counts_are_within_five_percent(spark, data_dir):
    regions = defaultdict(list)
    for query_name, time_col in (
        ("stage_flares", "begin_time"),
        ("stage_cmes", "start_time"),
    ):
        for time, region in pairs(query_name, data_dir, time_col, "active_region_num"):
            if time and region is not None:
                for period in (f"{time:%Y-%m}", f"{time:%Y}", "all"):
                    regions[period].append(region)

    result = analytics.distinct_active_regions(spark, data_dir).collect()
    assert sorted(row.period for row in result) == sorted(regions)
    for period, event_count, estimate in result:
        assert event_count == len(regions[period])
        assert estimate == pytest.approx(len(set(regions[period])), rel=0.05, abs=2)
