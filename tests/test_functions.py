"""Edge-case tests for metrics, size bands, rounding and timestamp handling."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from smeltery import schemas as s
from smeltery.functions import jobs
from smeltery.functions.times import floor_time, parse_time
from smeltery.operators.gold import bronze_to_gold
from smeltery.reports.kpis import kpi_summary
from tests.awkward import BAD_TIME_TEXTS
from tests.support import START, by_key, make_df, job, records


def evaluate_column_function(spark, sql_type, values, function):
    df = make_df(
        spark,
        s.Table("values", {"value": sql_type}),
        ({"value": value} for value in values),
    )
    return [
        row["result"]
        for row in records(df.select(function(col("value")).alias("result")))
    ]


def round_to_decimal(value: Fraction, places: int) -> Decimal | None:
    unscaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return (
        Decimal(unscaled if value >= 0 else -unscaled).scaleb(-places)
        if unscaled < 10**10
        else None
    )


def test_derived_columns(spark):
    cases = [
        (
            (99, 600, "COMPLETED"),
            ("CONCLUIDO", "10.00", "0.1010", True, "PEQUENO", False),
        ),
        (
            (500, 5400, "PROCESSING"),
            ("EM_PROCESSAMENTO", "90.00", "0.1800", False, "MEDIO", False),
        ),
        (
            (501, 7200, "CANCELED"),
            ("CANCELADO", "120.00", "0.2395", False, "GRANDE", True),
        ),
        ((999, 60.3, "FAILED"), ("FALHOU", "1.01", "0.0010", False, "GRANDE", True)),
        (
            (None, 300, "completed"),
            ("completed", "5.00", "0.0000", False, "MUITO_GRANDE", False),
        ),
        ((-5, -60.3, "QUEUED"), ("QUEUED", "-1.01", "0.0000", False, "PEQUENO", False)),
        ((10, None, None), (None, None, None, None, "PEQUENO", None)),
    ]
    bronze = [
        job(
            str(index),
            total_contatos=contacts,
            status_processamento=status,
            data_criacao=START,
            data_atualizacao=seconds and START + timedelta(seconds=seconds),
        )
        for index, ((contacts, seconds, status), _) in enumerate(cases)
    ]
    metrics = [col(metric).cast("string") for metric in (s.DURATION, s.PER_CONTACT)]
    derived = bronze_to_gold(make_df(spark, s.BRONZE, bronze)).select(
        s.STATUS, *metrics, s.SUCCESS, s.BAND, s.REPROCESS
    )
    assert [tuple(row) for row in derived.collect()] == [
        expected for _, expected in cases
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**16), 10**16), st.integers(1, 2**31 - 1)),
        min_size=40,
        max_size=40,
    )
)
@example(
    [
        (300_000, 100),
        (-300_000, 100),
        (299_999, 100),
        (5_999_999_999_699_999, 1),
        (5_999_999_999_700_000, 1),
    ]
)
def test_metrics_match_exact_rational_arithmetic(spark, cases):
    bronze = [
        job(
            str(index),
            total_contatos=contacts,
            data_criacao=START,
            data_atualizacao=START + timedelta(0, 0, micros),
        )
        for index, (micros, contacts) in enumerate(cases)
    ]
    derived = bronze_to_gold(make_df(spark, s.BRONZE, bronze)).select(
        s.DURATION, s.PER_CONTACT
    )
    assert [tuple(row) for row in derived.collect()] == [
        (
            round_to_decimal(Fraction(micros, 60_000_000), 2),
            round_to_decimal(Fraction(micros, 60_000_000 * contacts), 4),
        )
        for micros, contacts in cases
    ]


def test_size_band_boundaries_and_nulls(spark):
    counts = [99, 100, 499, 500, 501, 999, 1000, 1001, None]
    small = jobs.SMALL
    medium = jobs.MEDIUM
    large = jobs.LARGE
    huge = jobs.HUGE
    expected = {
        jobs.size_band: [
            small,
            medium,
            medium,
            medium,
            large,
            large,
            large,
            huge,
            huge,
        ],
        jobs.size_band_nullable: [
            small,
            medium,
            medium,
            medium,
            large,
            large,
            large,
            huge,
            None,
        ],
        jobs.size_band_half_open: [
            small,
            medium,
            medium,
            large,
            large,
            large,
            huge,
            huge,
            huge,
        ],
    }
    assert {
        rule: evaluate_column_function(spark, "int", counts, rule) for rule in expected
    } == expected


def test_mean_avoids_double_rounding(spark):
    durations = [Decimal("0.01")] * 10_000 + [Decimal("0.00")] * 10_001
    gold = make_df(spark, s.GOLD, ({s.DURATION: duration} for duration in durations))
    assert by_key(kpi_summary(gold), "tempo_medio_minutos", key="total_jobs") == {
        20_001: Decimal("0.00")
    }


def test_parse_time_drops_timezone_without_converting(spark):
    strings = ["2025-03-09", "2025-03-09T02:30:00Z", "2025-03-09 02:30:00.5-03:00"]
    expected = [
        datetime(2025, 3, 9),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 2, 30, 0, 500_000),
    ]
    assert evaluate_column_function(spark, "string", strings, parse_time) == expected
    assert set(
        evaluate_column_function(
            spark, "string", [*BAD_TIME_TEXTS, "0000-01-01", "", None], parse_time
        )
    ) == {None}


def test_floor_time_handles_dst_gap_and_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 1),
    ]
    expected = [datetime(2025, 3, 9, 2, 30), datetime(1969, 12, 31, 23)]
    assert (
        evaluate_column_function(
            spark, "timestamp_ntz", timestamps, lambda ts: floor_time(ts, 30)
        )
        == expected
    )
