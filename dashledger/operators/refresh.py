"""Refresh stale workspace columns, which the seed and sync merges populate once and never update."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from dashledger.operators.merge import JoinStrategy, overwrite, upsert
from dashledger.operators.workspaces import classify_workspaces
from dashledger.vocabulary import KEY

# Columns derived from the workspace name, mapped to their aliases in the corrections DataFrame.
_REFRESH_COLUMN_ALIASES = {
    "workspace_name": "name",
    "workspace_environment": "environment",
    "is_deprecated": "deprecated",
}


def _alias_with_prefix(prefix: str) -> list[Column]:
    return [
        col(column).alias(f"{prefix}_{alias}")
        for column, alias in _REFRESH_COLUMN_ALIASES.items()
    ]


def find_workspace_corrections(
    inventory: DataFrame, directory_df: DataFrame
) -> DataFrame:
    """Return old and new values for dashboards in running workspaces with a stale name, tier or deprecation flag."""
    old_df = inventory.select(KEY, "workspace_id", *_alias_with_prefix("old"))
    new_df = classify_workspaces(directory_df).select(
        "workspace_id", *_alias_with_prefix("new")
    )
    old_cols, new_cols = (
        [f"{prefix}_{alias}" for alias in _REFRESH_COLUMN_ALIASES.values()]
        for prefix in ("old", "new")
    )
    stale_df = old_df.join(new_df, "workspace_id").filter(
        struct(*old_cols) != struct(*new_cols)
    )
    return stale_df.select(
        KEY,
        "workspace_id",
        *(name for pair in zip(old_cols, new_cols, strict=True) for name in pair),
    )


def merge_corrections(
    inventory: DataFrame, corrections: DataFrame, pair: JoinStrategy
) -> DataFrame:
    """Apply the output of ``find_workspace_corrections`` and return the merge result.

    Other columns are left unchanged and no rows are inserted.
    """
    new_values = {
        KEY: col(KEY),
        **{
            column: col(f"new_{alias}")
            for column, alias in _REFRESH_COLUMN_ALIASES.items()
        },
    }
    updates_df = corrections.select(
        *(new_values.get(name, lit(None)).alias(name) for name in inventory.columns)
    )
    return upsert(
        inventory,
        updates_df,
        dict.fromkeys(_REFRESH_COLUMN_ALIASES, overwrite),
        admit=lit(False),
        pair=pair,
    )
