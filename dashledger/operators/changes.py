"""Row-level change data feeds for consumers that read the inventory incrementally."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from dashledger.operators.merge import (
    CHANGED,
    INSERTED,
    KEPT,
    has_merge_action,
    pair_with_snapshot,
    replace_rows,
    get_target_columns,
)
from dashledger.vocabulary import KEY

INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"


def _select_row_images(merge_result: DataFrame, *actions: str) -> DataFrame:
    current_row = struct(*get_target_columns(merge_result))

    def build_image(change_type: str, row: Column) -> Column:
        return struct(lit(change_type).alias("change_type"), row.alias("row"))

    images = (
        when(
            has_merge_action(CHANGED),
            array(
                build_image(PREIMAGE, col("before")),
                build_image(POSTIMAGE, current_row),
            ),
        )
        .when(has_merge_action(INSERTED), array(build_image(INSERT, current_row)))
        .otherwise(array(build_image(DELETE, current_row)))
    )
    return (
        merge_result.filter(has_merge_action(*actions))
        .select(inline(images))
        .select("change_type", "row.*")
    )


def change_feed(merge_result: DataFrame) -> DataFrame:
    """Return a merge's change feed: one row per insert, and a preimage and postimage per update."""
    return _select_row_images(merge_result, INSERTED, CHANGED)


def compute_change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the change feed between two versions of a table, including deletes."""
    return _select_row_images(
        replace_rows(before, after, pair_with_snapshot), INSERTED, CHANGED, KEPT
    )


def _exclude_preimages(feed: DataFrame) -> DataFrame:
    return feed.filter(col("change_type") != PREIMAGE)


def get_upserted_rows(feed: DataFrame) -> DataFrame:
    """Return the inserted rows and update postimages of a change feed."""
    return feed.filter(col("change_type").isin(INSERT, POSTIMAGE)).drop("change_type")


def get_inserted_rows(feed: DataFrame) -> DataFrame:
    """Return the inserted rows of a change feed."""
    return feed.filter(col("change_type") == INSERT).drop("change_type")


def apply_changes(table: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply a change feed to a copy of the table. This is idempotent.

    A feed with a ``version`` column may span multiple versions; the latest change for each id is applied.
    """
    changes = _exclude_preimages(feed)
    if "version" in feed.columns:
        latest_change = max_by(struct(*feed.drop(KEY).columns), "version")
        changes = (
            changes.groupBy(KEY).agg(latest_change.alias("last")).select(KEY, "last.*")
        )
    return table.join(feed, KEY, "left_anti").unionByName(
        get_upserted_rows(changes).select(*table.columns)
    )


def initialize_history(table: DataFrame, version: int) -> DataFrame:
    """Initialize SCD Type 2 history from a table's first version, with ``from_version`` set and ``to_version`` null."""
    return table.withColumns(
        {"from_version": lit(version), "to_version": lit(None).cast("int")}
    )


def update_history(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply a versioned change feed to the history, closing superseded intervals and opening new ones.

    Changes already in the history have no effect. Only changed ids are shuffled, with at most one row per version.
    """
    data_columns = history.drop("from_version", "to_version").columns
    affected_history = history.join(feed, KEY, "left_semi").withColumn(
        "change_type", lit(POSTIMAGE)
    )
    new_versions = _exclude_preimages(feed).withColumnRenamed("version", "from_version")
    row_versions = (
        affected_history.unionByName(new_versions, allowMissingColumns=True)
        .repartition(KEY)
        .groupBy(
            *data_columns,
            "from_version",
            (col("change_type") == DELETE).alias("is_gone")
        )
        .agg(F.min("to_version").alias("to_version"))
    )
    next_version = lead("from_version").over(
        Window.partitionBy(KEY).orderBy("from_version")
    )
    intervals = row_versions.withColumn(
        "to_version", least("to_version", next_version)
    ).filter(~col("is_gone"))
    return history.join(feed, KEY, "left_anti").unionByName(intervals.drop("is_gone"))


def get_snapshot_at_version(history: DataFrame, version: int) -> DataFrame:
    """Return a snapshot of the table as of the given version."""
    is_valid = (col("from_version") <= version) & (
        col("to_version").isNull() | (col("to_version") > version)
    )
    return history.filter(is_valid).drop("from_version", "to_version")
