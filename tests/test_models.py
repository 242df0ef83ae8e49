from collections import Counter
from datetime import date, timedelta
from math import isfinite

import pytest
from pyspark.sql.functions import col, count_distinct, expr

from dashledger.learning.early_trash import score_early_trash
from dashledger.learning.forecast import forecast_creates
from dashledger.learning.workspace_tier import predict_tiers
from dashledger.operators.audit import flatten_audit
from dashledger.plans import models
from dashledger.plans.models_sql import (
    ACTUAL_DAILY_CREATES,
    EARLY_TRASH_LABELS,
    WORKSPACE_SPLITS,
)
from dashledger.sources.inputs import Inputs
from dashledger.vocabulary import NAMED_TIERS
from tests.support import assert_matches_sql, at, event, create_input_df, workspace


def test_predicts_tier_for_every_logged_workspace(spark, data_dir):
    predictions_df = models.learn_workspace_tier(spark, data_dir)
    assert_matches_sql(
        predictions_df.drop("predicted_environment", "confidence"),
        data_dir,
        WORKSPACE_SPLITS,
    )
    assert all(
        row.predicted_environment in NAMED_TIERS and 0 <= row.confidence <= 1
        for row in predictions_df.collect()
    )


def test_tier_model_beats_majority_baseline_on_test_split(spark, large_sample_dir):
    events_df = flatten_audit(Inputs(spark, large_sample_dir)["audit_log"])
    active_df = (
        events_df.groupBy("workspace_id")
        .agg(count_distinct("event_id").alias("events"))
        .where("events >= 30")
    )
    predictions_df = models.learn_workspace_tier(spark, large_sample_dir)
    test_rows = (
        predictions_df.join(active_df, "workspace_id")
        .where("split_name = 'test'")
        .collect()
    )
    correct_count = sum(
        row.predicted_environment == row.named_environment for row in test_rows
    )
    majority_count = max(Counter(row.named_environment for row in test_rows).values())
    assert len(test_rows) >= 50
    assert (correct_count - majority_count) / len(test_rows) >= 0.2


def test_held_out_workspace_names_do_not_leak_into_predictions(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    masked_name = expr(
        "if(try_cast(workspace_id AS BIGINT) % 5 = 0, 'all-sit', workspace_name)"
    )
    original, masked = (
        dict(
            predict_tiers(inputs["audit_log"], workspaces_df)
            .select("workspace_id", "confidence")
            .collect()
        )
        for workspaces_df in (
            inputs["workspaces"],
            inputs["workspaces"].withColumn("workspace_name", masked_name),
        )
    )
    assert masked == pytest.approx(original)


def test_single_labeled_tier_is_predicted_for_all_workspaces(spark):
    audit_df = create_input_df(
        spark,
        "audit_log",
        [event("get", "a", "2025-10-01", workspace=ws_id) for ws_id in "12"],
    )
    workspaces_df = create_input_df(
        spark, "workspaces", [workspace(1, "a-dev"), workspace(2, "sandbox")]
    )
    assert [
        row.predicted_environment
        for row in predict_tiers(audit_df, workspaces_df).collect()
    ] == ["Dev", "Dev"]


def test_labels_and_scores_every_created_dashboard(spark, data_dir):
    scored_df = models.learn_early_trash(spark, data_dir)
    assert_matches_sql(scored_df.drop("score"), data_dir, EARLY_TRASH_LABELS)
    assert all(0 <= row.score <= 1 for row in scored_df.collect())


def test_early_trash_model_meets_min_auc_on_test_split(spark, large_sample_dir):
    test_pdf = (
        models.learn_early_trash(spark, large_sample_dir)
        .where("split_name = 'test'")
        .toPandas()
    )
    positives = test_pdf.trashed_early.sum()
    negatives = (~test_pdf.trashed_early).sum()
    u_statistic = (
        test_pdf.score.rank()[test_pdf.trashed_early].sum()
        - positives * (positives + 1) / 2
    )
    assert min(positives, negatives) >= 100
    assert u_statistic / (positives * negatives) >= 0.65


def test_trash_events_after_training_label_window_do_not_affect_scores(
    spark, sample_dir
):
    inputs = Inputs(spark, sample_dir)
    is_later_trash = (col("action_name") == "trashDashboard") & (
        col("event_time") >= at("2025-10-15")
    )

    def collect_scores(audit_df):
        scored_df = score_early_trash(
            audit_df, inputs["workspaces"], models.TRAIN_CUTOFF_DATE
        )
        return dict(scored_df.select("dashboard_id", "score").collect())

    assert collect_scores(inputs["audit_log"].where(~is_later_trash)) == pytest.approx(
        collect_scores(inputs["audit_log"])
    )


def test_forecasts_one_week_for_every_tier_with_history(spark, data_dir):
    forecast_df = models.forecast_daily_creates(spark, data_dir)
    assert_matches_sql(forecast_df.drop("forecast"), data_dir, ACTUAL_DAILY_CREATES)
    assert all(
        isfinite(row.forecast) and row.forecast >= 0 for row in forecast_df.collect()
    )


def test_forecast_error_is_within_tolerance_on_held_out_week(spark, large_sample_dir):
    forecast_pdf = models.forecast_daily_creates(spark, large_sample_dir).toPandas()
    assert forecast_pdf.actual.sum() >= 1000
    assert (
        forecast_pdf.forecast - forecast_pdf.actual
    ).abs().sum() <= 0.3 * forecast_pdf.actual.sum()


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_events(
    spark,
):
    monday = date(2025, 10, 27)
    counts = {
        day: 10
        for lag in range(1, 43)
        if (day := monday - timedelta(days=lag)).weekday() < 5
    }
    counts |= {date(2025, 10, 21): 500, monday: 300}
    events = [
        event("create", f"{day}/{n}", str(day))
        for day, count in counts.items()
        for n in range(count)
    ]
    forecast_df = forecast_creates(
        create_input_df(spark, "audit_log", events),
        create_input_df(spark, "workspaces", []),
        monday,
    )
    assert [
        row.forecast for row in forecast_df.orderBy("event_date").collect()
    ] == pytest.approx([10] * 5 + [0, 0], rel=0.25)


def test_create_event_100_days_old_affects_forecast(spark):
    monday = date(2025, 10, 27)

    def collect_forecasts(*lag_days):
        events = [
            event("create", str(n), str(monday - timedelta(days=lag)))
            for n, lag in enumerate(lag_days)
        ]
        forecast_df = forecast_creates(
            create_input_df(spark, "audit_log", events),
            create_input_df(spark, "workspaces", []),
            monday,
        )
        return [row.forecast for row in forecast_df.orderBy("event_date").collect()]

    assert collect_forecasts(*range(1, 120), 100) != pytest.approx(
        collect_forecasts(*range(1, 120))
    )
