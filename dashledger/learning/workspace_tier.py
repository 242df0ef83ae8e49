"""Predict a tier for workspaces that cannot be classified by name and are therefore not covered by any alert.

Users mostly view dashboards in production and edit them in development, while automated clients are active in
test. The model learns these usage patterns from workspaces that follow the naming convention. Its features come
only from a workspace's event distribution, never its name, URL or id.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    weekday,
    when,
)

from dashledger.learning import classifier
from dashledger.operators.audit import flatten_audit
from dashledger.operators.workspaces import classify_workspaces
from dashledger.sources.scratch import materialize
from dashledger.vocabulary import NAMED_TIERS, UNCLASSIFIED

UNLABELLED = "unlabelled"

# Number of feature hash buckets. Bounds the vector size regardless of how many actions and clients the log contains.
_NUM_FEATURES = 256
# Labelled workspaces whose id is divisible by this value are held out for testing.
_HOLDOUT_MODULUS = 5
_REG_PARAM = 0.05


def count_workspace_features(audit: DataFrame) -> DataFrame:
    """Return the number of distinct ``events`` and the feature ``counts`` by hash bucket for each workspace id.

    The features are the action, the user agent and a weekend flag.
    """
    features = {
        "action": col("action_name"),
        "client": col("user_agent"),
        "weekend": weekday("event_date") >= 5,
    }
    buckets = (
        pmod(F.hash(lit(name), value), lit(_NUM_FEATURES)).alias(name)
        for name, value in features.items()
    )
    events = (
        flatten_audit(audit)
        .filter(col("workspace_id").isNotNull())
        .select("event_id", "workspace_id", *buckets)
    )
    return (
        events.distinct()
        .select("workspace_id", explode(array(*features)).alias("slot"))
        .groupBy("workspace_id", "slot")
        .count()
        .groupBy("workspace_id")
        .agg(
            map_from_entries(collect_list(struct("slot", "count"))).alias("counts"),
            (F.sum("count") / len(features)).alias("events"),
        )
    )


def _normalize_feature_counts() -> Column:
    """Return the square root of each feature's relative frequency, so common features do not dominate rare ones."""

    def sqrt_frequency(bucket: Column) -> Column:
        return sqrt(coalesce(col("counts")[bucket], lit(0)) / col("events"))

    return array_to_vector(
        transform(sequence(lit(0), lit(_NUM_FEATURES - 1)), sqrt_frequency)
    )


def predict_tiers(audit: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the most likely tier and its probability for every running workspace that has events."""
    named_tier = col("workspace_environment")
    split = (
        when(named_tier == UNCLASSIFIED, UNLABELLED)
        .when(col("workspace_id") % _HOLDOUT_MODULUS == 0, classifier.TEST)
        .otherwise(classifier.TRAIN)
    )
    workspaces = classify_workspaces(directory).select(
        "workspace_id", named_tier.alias("named_environment"), split.alias("split_name")
    )
    features_df = materialize(
        workspaces.join(count_workspace_features(audit), "workspace_id"), "profiles"
    )
    scores = classifier.predict_class_probabilities(
        features_df,
        _normalize_feature_counts(),
        col("named_environment"),
        list(NAMED_TIERS),
        _REG_PARAM,
    )
    confidence = array_max(map_values("probabilities"))
    prediction = map_keys(
        map_filter("probabilities", lambda _, probability: probability == confidence)
    )[0]
    return scores.select(
        *workspaces.columns,
        prediction.alias("predicted_environment"),
        confidence.alias("confidence")
    )
