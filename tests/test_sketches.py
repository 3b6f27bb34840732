"""Tests that approximate reports stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from smeltery import schemas as s
from smeltery.queries import analytics
from smeltery.queries.inputs import location, read
from smeltery.reports import sketches
from tests.support import records


@pytest.fixture(params=["awkward", "realistic"])
def data_dir(request, awkward_dir, test_data):
    return str(awkward_dir if request.param == "awkward" else test_data / "sf0.1")


def values_by_day(data_dir, column):
    daily_values = defaultdict(list)
    for row in pq.read_table(
        location(data_dir, s.DELIVERIES), columns=[s.CYCLE, column]
    ).to_pylist():
        daily_values[row[s.CYCLE].date()].append(row[column])
    return daily_values


def approx_distinct_count(values):
    return pytest.approx(len(set(values) - {None}), rel=0.03, abs=0)


def test_distinct_counts(spark, data_dir):
    estimates = sorted(
        records(analytics.approx_distinct_daily(spark, data_dir)),
        key=lambda row: row["cycle_day"],
    )
    date_range = [row["cycle_day"] for row in estimates[1:3]]
    sketches_df = sketches.daily_sketches(read(spark, data_dir, s.DELIVERIES))
    (range_estimate,) = records(sketches.distinct_between(sketches_df, *date_range))
    for name, column in {"jobs": s.KEY, "workspaces": s.WORKSPACE}.items():
        daily_values, cumulative_values = values_by_day(data_dir, column), []
        row_counts = sorted((day, len(values)) for day, values in daily_values.items())
        assert [(row["cycle_day"], row["row_count"]) for row in estimates] == row_counts
        for row in estimates:
            cumulative_values += daily_values[row["cycle_day"]]
            assert (row[name], row[f"{name}_to_date"]) == (
                approx_distinct_count(daily_values[row["cycle_day"]]),
                approx_distinct_count(cumulative_values),
            )
        assert range_estimate[name] == approx_distinct_count(
            daily_values[date_range[0]] + daily_values[date_range[1]]
        )


def test_quantiles(spark, data_dir):
    durations = defaultdict(list)
    for row in (
        pq.read_table(location(data_dir, s.GOLD), columns=[s.WORKSPACE, s.DURATION])
        .drop_null()
        .to_pylist()
    ):
        durations[row[s.WORKSPACE]].append(row[s.DURATION])
    estimates = records(analytics.approx_duration_quantiles(spark, data_dir))
    assert {row[s.WORKSPACE]: row["jobs"] for row in estimates} == {
        w: len(d) for w, d in durations.items()
    }
    for row in estimates:
        sorted_durations = sorted(durations[row[s.WORKSPACE]])
        n = row["jobs"]
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = math.ceil((quantile + 0.005) * n)
            assert row[name] in sorted_durations[min_rank - 1 : max_rank]


def test_heavy_hitter_workspaces(spark, data_dir):
    estimates = records(analytics.approx_heavy_workspaces(spark, data_dir))
    for day, workspaces in values_by_day(data_dir, s.WORKSPACE).items():
        counts = Counter(workspace for workspace in workspaces if workspace is not None)
        total = counts.total()
        heavy_hitters = {
            row[s.WORKSPACE]: row for row in estimates if row["cycle_day"] == day
        }
        assert {
            workspace for workspace, count in counts.items() if count >= 0.02 * total
        } <= heavy_hitters.keys()
        for workspace, row in heavy_hitters.items():
            assert row["day_rows"] == total and counts[workspace] >= 0.01 * total
            assert abs(row["estimated_rows"] - counts[workspace]) <= 0.005 * total
