"""Upserts with per-column merge rules.

A merge joins stored and incoming rows on dashboard id. Both sides have at most one row per id, so the join cannot
be skewed. The *merge result* holds the merged columns, each row's merge action (``effect``) and the previous values
of changed rows (``before``). The updated table, its counts and its change feed are all derived from this result.
"""

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    format_string,
    lit,
    raise_error,
    struct,
    when,
)

from dashledger.schemas import INVENTORY_SCHEMA
from dashledger.vocabulary import KEY

# Merge actions: stored only (KEPT), incoming only (INSERTED or DROPPED), or matched (CHANGED or UNCHANGED).
KEPT = "kept"
INSERTED = "inserted"
DROPPED = "dropped"
CHANGED = "changed"
UNCHANGED = "unchanged"

# Computes a matched row's value from its stored and incoming values, e.g. ``F.coalesce`` or ``F.greatest``.
MergeRule = Callable[[Column, Column], Column]

# Joins a table and incoming rows as ``stored`` and ``incoming``, usually keeping all rows from both sides.
JoinStrategy = Callable[[DataFrame, DataFrame], DataFrame]


def overwrite(_stored: Column, incoming_value: Column) -> Column:
    """Merge rule that takes the incoming value, even if it is null."""
    return incoming_value


def overwrite_unless(condition: Column) -> MergeRule:
    """Return a merge rule that overwrites unless a condition on ``stored`` and ``incoming`` columns is true."""
    return lambda stored_value, incoming_value: when(condition, stored_value).otherwise(
        incoming_value
    )


def stored(name: str) -> Column:
    """Reference a column on the stored side, for use in merge conditions."""
    return expr(f"stored.{name}")


def incoming(name: str) -> Column:
    """Reference a column on the incoming side, for use in merge conditions."""
    return expr(f"incoming.{name}")


def pair_with_snapshot(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Join rows that cover most of the table, using one full outer join that shuffles any unbucketed side."""
    return table.alias("stored").join(
        rows.alias("incoming"), stored(KEY) == incoming(KEY), "full"
    )


def pair_with_changes(
    table: DataFrame, rows: DataFrame, unknown: DataFrame | None = None
) -> DataFrame:
    """Join an incremental batch to the table. If Spark broadcasts the batch, the stored rows are not shuffled.

    ``rows`` is read more than once, so materialize it first, which also gives Spark size statistics. The table is
    scanned a second time to find unmatched incoming rows, unless these are passed as ``unknown``.
    """
    joined = table.alias("stored").join(
        rows.alias("incoming"), stored(KEY) == incoming(KEY), "left"
    )
    if unknown is None:
        unknown = rows.join(
            table.select(KEY).join(rows, KEY, "left_semi"), KEY, "left_anti"
        )
    return joined.selectExpr(
        "struct(stored.*) AS stored", "struct(incoming.*) AS incoming"
    ).union(unknown.select(lit(None).cast(table.schema), struct(*rows.columns)))


def pair_touched(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Join in one table scan, omitting unmatched stored rows. Suitable for a change feed, but not a full table."""
    return pair_with_snapshot(table.join(rows, KEY, "left_semi"), rows)


def upsert(
    table: DataFrame,
    rows: DataFrame,
    rules: Mapping[str, MergeRule],
    admit: Column | None = None,
    pair: JoinStrategy = pair_with_changes,
) -> DataFrame:
    """Upsert ``rows`` into ``table`` and return the merge result.

    Matched rows keep their stored values for columns without a rule. Unmatched rows are inserted, subject to the
    optional ``admit`` condition. Columns present only in ``rows`` are passed through.
    """
    is_new = stored(KEY).isNull()
    is_stored_only = incoming(KEY).isNull()
    updates = {name: rule(stored(name), incoming(name)) for name, rule in rules.items()}
    is_unchanged = reduce(
        operator.and_,
        (value.eqNullSafe(stored(name)) for name, value in updates.items()),
    )
    action = (
        when(is_stored_only, KEPT)
        .when(
            is_new,
            (
                lit(INSERTED)
                if admit is None
                else when(admit, INSERTED).otherwise(DROPPED)
            ),
        )
        .when(is_unchanged, UNCHANGED)
        .otherwise(CHANGED)
    )

    def merge_column(name: str) -> Column:
        value = when(is_new, incoming(name))
        if name in updates:
            value = value.when(~is_stored_only, updates[name])
        return value.otherwise(stored(name)).alias(name)

    target_columns = table.columns
    return pair(table, rows).select(
        *map(merge_column, target_columns),
        *(incoming(name) for name in rows.columns if name not in target_columns),
        action.alias("effect"),
        when(action == CHANGED, struct(*map(stored, target_columns))).alias("before"),
    )


def replace_rows(
    table: DataFrame, rows: DataFrame, pair: JoinStrategy = pair_with_changes
) -> DataFrame:
    """Upsert ``rows``, overwriting every non-key column of matched rows."""
    return upsert(
        table, rows, dict.fromkeys(table.drop(KEY).columns, overwrite), pair=pair
    )


def has_merge_action(*actions: str) -> Column:
    """Return whether a merge result row has one of the given actions."""
    return col("effect").isin(*actions)


def get_target_columns(merge_result: DataFrame) -> list[str]:
    """Return the column names of the merge's target table."""
    return merge_result.schema["before"].dataType.names


def get_merged_rows(merge_result: DataFrame) -> DataFrame:
    """Return the target table after the merge."""
    return merge_result.filter(~has_merge_action(DROPPED)).select(
        *get_target_columns(merge_result)
    )


def count_merge_actions() -> list[Column]:
    """Return aggregates that count merge result rows by action."""
    return [
        count_if(has_merge_action(CHANGED, UNCHANGED)).alias("matched"),
        count_if(has_merge_action(INSERTED)).alias("inserted"),
        count_if(has_merge_action(DROPPED)).alias("dropped"),
        count_if(has_merge_action(CHANGED)).alias("changed"),
        count_if(~has_merge_action(DROPPED)).alias("total_rows"),
    ]


def conform_inventory(rows: DataFrame) -> DataFrame:
    """Validate staged rows against the inventory schema. Mismatches fail immediately; null ids fail at execution."""
    actual_types = {field.name: field.dataType for field in rows.schema}
    if mismatches := [
        field.simpleString()
        for field in INVENTORY_SCHEMA
        if actual_types.get(field.name) != field.dataType
    ]:
        raise ValueError(
            f"the staged rows lack the inventory columns {', '.join(mismatches)}"
        )
    # Referencing a second column stops the optimizer from pushing the check down past the staging step.
    error_message = format_string(
        f"a staged row of the workspace %s has no {KEY}", "workspace_name"
    )
    return rows.filter(
        when(col(KEY).isNull(), raise_error(error_message)).otherwise(True)
    )
