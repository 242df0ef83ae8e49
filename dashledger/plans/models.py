"""Queries that train models on the audit log. Each marks its holdout rows for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dashledger.learning.early_trash import score_early_trash
from dashledger.learning.forecast import forecast_creates
from dashledger.learning.workspace_tier import predict_tiers
from dashledger.plans.scenario import LAST_SYNC_DAY
from dashledger.sources.inputs import Inputs

TRAIN_CUTOFF_DATE = date(2025, 10, 8)


def learn_workspace_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each workspace's tier from its activity and return it alongside the name-based tier."""
    inputs = Inputs(spark, data_dir)
    return predict_tiers(inputs["audit_log"], inputs["workspaces"])


def learn_early_trash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each created dashboard's probability of being trashed within a week, with the actual label."""
    inputs = Inputs(spark, data_dir)
    return score_early_trash(
        inputs["audit_log"], inputs["workspaces"], TRAIN_CUTOFF_DATE
    )


def forecast_daily_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and actual new dashboards per tier, for the week from the day of the last sync."""
    inputs = Inputs(spark, data_dir)
    return forecast_creates(inputs["audit_log"], inputs["workspaces"], LAST_SYNC_DAY)
