"""Scoring how likely a new dashboard is to be trashed within a week, so that reviews start with the others.

The evidence is what is known at the moment of creation: the words of the title, the client, the user and
the workspace with its tier. Trashes only ever supply labels.
"""

from datetime import date, timedelta

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from dashledger.functions.times import DAY, micros_between, utc_date
from dashledger.learning.classifier import TEST, TRAIN, predict_class_probabilities
from dashledger.operators.audit import action_is, get_tracked_events
from dashledger.operators.workspaces import with_tier
from dashledger.sources.scratch import materialize
from dashledger.vocabulary import CREATE, KEY, TRASH, UNKNOWN

OTHER = "other"
EARLY_DAYS = 7

_NUM_FEATURES = 1 << 16
_REG_PARAM = 20.0


def label_creations(audit: DataFrame) -> DataFrame:
    """Return each dashboard's first create event, labelled ``trashed_early`` if it was trashed within a week.

    A one-week window covers whole days plus a partial day at each end, so a day's first and last trash events
    determine whether any falls inside it. At most two timestamps are therefore collected per dashboard and day.
    """
    detail_columns = "display_name", "user_email", "user_agent", "workspace_id"
    create = when(
        action_is(CREATE),
        struct(col("event_time").alias("create_time"), *detail_columns),
    )
    trash = when(action_is(TRASH), col("event_time"))
    dashboards = (
        get_tracked_events(audit)
        .filter(action_is(CREATE, TRASH))
        .groupBy(KEY, "event_date")
        .agg(
            F.min(create).alias("create"),
            array_compact(array(F.min(trash), F.max(trash))).alias("trashes"),
        )
        .groupBy(KEY)
        .agg(
            F.min("create").alias("create"),
            flatten(collect_list("trashes")).alias("trashes"),
        )
    )

    def is_early(trash_time: Column) -> Column:
        return micros_between("create.create_time", trash_time).between(
            0, EARLY_DAYS * DAY
        )

    created_dashboards = dashboards.filter(col("create").isNotNull())
    return created_dashboards.select(
        KEY, "create.*", exists("trashes", is_early).alias("trashed_early")
    )


def _build_feature_terms() -> Column:
    title_words = regexp_extract_all(
        lower(coalesce("display_name", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    categoricals = {
        "tier": col("workspace_environment"),
        "workspace": col("workspace_id"),
        "client": col("user_agent"),
        "user": lower("user_email"),
        "domain": lower(regexp_extract("user_email", "@(.*)", 1)),
    }
    categorical_terms = array(
        *(
            concat_ws("", lit(f"{name}="), column)
            for name, column in categoricals.items()
        )
    )
    return array_union(title_words, categorical_terms)


def score_early_trash(
    audit: DataFrame, directory: DataFrame, train_before: date, test_days: int = 14
) -> DataFrame:
    """Return a ``score`` from 0 to 1 for every created dashboard, training on those created before ``train_before``.

    The test period starts a week after that date, once all training labels are known.
    """
    test_start = train_before + timedelta(days=EARLY_DAYS)
    create_date = utc_date("create_time")
    split = (
        when(create_date < train_before, TRAIN)
        .when(
            create_date.between(test_start, test_start + timedelta(days=test_days - 1)),
            TEST,
        )
        .otherwise(OTHER)
    )
    columns = [KEY, "create_time", "trashed_early"]
    creations = with_tier(label_creations(audit), directory, UNKNOWN)
    terms_df = creations.select(
        *columns, split.alias("split_name"), _build_feature_terms().alias("evidence")
    )
    hashing_tf = HashingTF(
        inputCol="evidence", outputCol="slots", numFeatures=_NUM_FEATURES, binary=True
    )
    hashed_df = hashing_tf.transform(materialize(terms_df, "creations"))
    scores = predict_class_probabilities(
        hashed_df, col("slots"), col("trashed_early"), [False, True], _REG_PARAM
    )
    return scores.select(
        *columns, "split_name", col("probabilities")[True].alias("score")
    )
