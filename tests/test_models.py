"""Model tests for holdout accuracy, data leakage and edge-case inputs."""

from __future__ import annotations

import json
import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from smeltery import schemas as s
from smeltery.models import duration, failure_risk, segments, volume
from smeltery.models.backtest import backtest
from smeltery.queries import models
from smeltery.queries.inputs import read
from tests.support import at_minute, by_key, make_df, job


@pytest.fixture
def realistic(test_data):
    return str(test_data / "sf0.1")


def test_failure_risk_auc_and_calibration_on_holdout(spark, realistic, tmp_path):
    jobs = failure_risk.finished_jobs(read(spark, realistic, s.BRONZE))
    scored = (
        backtest(failure_risk, jobs, models.HELD_OUT_FROM, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    failed = scored["failed"]
    probability = scored["failure_probability"]
    auc = (probability.rank()[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum()
    assert auc >= 0.70
    assert probability.mean() == pytest.approx(failed.mean(), abs=0.03)
    assert json.loads((tmp_path / "quality.json").read_text())[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.001)


def test_duration_median_relative_error_on_holdout(spark, realistic):
    scored = models.duration_model(spark, realistic).toArrow().to_pandas()
    assert (
        abs(scored["predicted_minutes"] / scored["actual_minutes"] - 1)
    ).median() <= 0.30


@pytest.mark.parametrize(
    ("model", "examples", "prediction", "highest"),
    [
        (failure_risk, failure_risk.finished_jobs, "failure_probability", 1),
        (duration, duration.completed_jobs, "predicted_minutes", math.inf),
    ],
)
def test_saved_model_scores_edge_case_jobs_without_data_leakage(
    spark, awkward_dir, tmp_path, model, examples, prediction, highest
):
    bronze = read(spark, str(awkward_dir), s.BRONZE)
    cutoff = at_minute(180)
    jobs = examples(bronze)
    holdout_scores = by_key(
        backtest(model, jobs, cutoff, str(tmp_path / "backtest")), prediction
    )
    model.train(
        jobs.where(~col(s.KEY).isin(list(holdout_scores))), str(tmp_path / "past")
    )
    submissions = bronze.select(s.KEY, s.WORKSPACE, s.TYPE, s.CONTACTS, s.CREATED)
    scores = by_key(model.predict(submissions, str(tmp_path / "past")), prediction)
    assert holdout_scores and holdout_scores == pytest.approx(
        {key: scores[key] for key in holdout_scores}
    )
    assert all(0 < value < highest for value in scores.values())


def test_models_train_on_single_example(spark, tmp_path):
    completed = {s.STATUS: "COMPLETED", s.CONTACTS: 5}
    jobs = [
        job(
            str(n),
            data_criacao=at_minute(n),
            data_atualizacao=at_minute(n + 10),
            **completed,
        )
        for n in (0, 60)
    ]
    bronze = make_df(spark, s.BRONZE, jobs)
    risk_df = backtest(
        failure_risk,
        failure_risk.finished_jobs(bronze),
        at_minute(30),
        str(tmp_path / "risk"),
    )
    duration_df = backtest(
        duration,
        duration.completed_jobs(bronze),
        at_minute(30),
        str(tmp_path / "duration"),
    )
    assert 0 <= risk_df.first().failure_probability < 0.5
    assert duration_df.first().predicted_minutes == pytest.approx(10, rel=0.01)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_explain_most_variance(spark, test_data, scale):
    segmented = (
        models.workspace_segments(spark, str(test_data / scale)).toArrow().to_pandas()
    )
    features = segmented[list(segments.FEATURE_COLUMNS)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    residuals = standardized - standardized.groupby(segmented["segment"]).transform(
        "mean"
    )
    assert set(segmented["segment"]) == {0, 1, 2, 3}
    assert np.sum(residuals.to_numpy() ** 2) <= 0.45 * np.sum(
        standardized.to_numpy() ** 2
    )


@pytest.mark.parametrize("sizes", [[7, 7, 7], [7, 7, 900]])
def test_workspaces_with_identical_features_share_segment(spark, sizes):
    jobs = [
        job("", id_workspace=str(w), total_contatos=size)
        for w, size in enumerate(sizes)
        for _ in range(5 + 6 * w)
    ]
    assignments = by_key(
        segments.workspace_segments(make_df(spark, s.BRONZE, jobs)),
        "segment",
        key=s.WORKSPACE,
    )
    assert assignments["0"] == assignments["1"] and len(
        set(assignments.values())
    ) == len(set(sizes))


def test_forecast_error_on_holdout_week(spark, realistic):
    forecast = models.hourly_volume_forecast(spark, realistic).toArrow().to_pandas()
    assert sorted(forecast["hour_start"]) == [
        models.FORECAST_WEEK + timedelta(hours=hour) for hour in range(168)
    ]
    assert (
        abs(forecast["forecast_jobs"] - forecast["actual_jobs"]).sum()
        <= 0.40 * forecast["actual_jobs"].sum()
    )


def test_forecast_extrapolates_trend_and_ignores_jobs_outside_training_window(spark):
    start = models.FORECAST_WEEK
    peak_hour = start + timedelta(days=2, hours=9)
    weeks_ago = [4] * 1 + [3] * 2 + [2] * 3 + [1] * 4 + [0] * 50 + [200] * 30
    jobs = [
        job("", data_criacao=peak_hour - timedelta(weeks=weeks)) for weeks in weeks_ago
    ] + [job("")]
    forecast_df = volume.forecast_hourly_volume(make_df(spark, s.BRONZE, jobs), start)
    forecast = by_key(forecast_df, "forecast_jobs", key="hour_start")
    assert {hour: count for hour, count in forecast.items() if count} == {
        peak_hour: pytest.approx(5)
    }
