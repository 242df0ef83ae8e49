"""Look up workspace status, tier and host in the workspace directory.

The directory grows with the account, so no broadcast hints are used. Spark broadcasts it automatically while
it is small, and otherwise splits skewed workspace partitions across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from dashledger.functions.tiers import (
    seed_deprecated,
    classify_seed_tier,
    sync_deprecated,
    classify_sync_tier,
)
from dashledger.vocabulary import RUNNING

SCHEME = "https://"


def parse_workspace_id() -> Column:
    """Cast the ``workspace_id`` string to bigint, returning null if it is not a valid 64-bit integer."""
    return col("workspace_id").try_cast("bigint")


def get_running_workspaces(directory_df: DataFrame) -> DataFrame:
    """Return running workspaces with both the numeric ID and the original ID string (``id_text``)."""
    return directory_df.filter(col("status") == RUNNING).select(
        parse_workspace_id().alias("workspace_id"),
        col("workspace_id").alias("id_text"),
        "workspace_name",
        "workspace_url",
    )


def classify_workspaces(directory_df: DataFrame) -> DataFrame:
    """Return the name, tier and deprecation flag of each running workspace with a numeric ID, using sync rules."""
    name = col("workspace_name")
    valid_df = get_running_workspaces(directory_df).filter(
        col("workspace_id").isNotNull()
    )
    return valid_df.select(
        "workspace_id",
        name,
        classify_sync_tier(name).alias("workspace_environment"),
        sync_deprecated(name).alias("is_deprecated"),
    )


def classify_workspaces_seed(workspaces_df: DataFrame) -> DataFrame:
    """Add the tier and deprecation flag derived from ``workspace_name``, using seed rules."""
    name = col("workspace_name")
    return workspaces_df.withColumns(
        {
            "workspace_environment": classify_seed_tier(name),
            "is_deprecated": seed_deprecated(name),
        }
    )


def enrich_workspace(df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Add the workspace name, tier and deprecation flag by ``workspace_id``; null if no running workspace matches."""
    return df.join(classify_workspaces(directory_df), "workspace_id", "left")


def with_tier(
    df: DataFrame, directory_df: DataFrame, default_tier: str | None = None
) -> DataFrame:
    """Add the tier by ``workspace_id``, falling back to ``default_tier`` if no running workspace matches."""
    tier = coalesce("workspace_environment", lit(default_tier))
    return enrich_workspace(df, directory_df).select(
        *df.columns, tier.alias("workspace_environment")
    )


def dedupe_workspaces(workspaces_df: DataFrame) -> DataFrame:
    """Deduplicate running workspaces by name, keeping the one with the highest ID."""
    max_id_row = F.max(struct("workspace_id", "id_text", "workspace_url"))
    return (
        workspaces_df.groupBy("workspace_name")
        .agg(max_id_row.alias("kept"))
        .select("workspace_name", "kept.*")
    )


def get_workspace_endpoints(directory_df: DataFrame) -> DataFrame:
    """Return the endpoints for a seed to scan: one running workspace per name, with its host and seed tier."""
    url = nullif(col("workspace_url"), lit(""))
    url_with_scheme = when(url.startswith(SCHEME), url).otherwise(
        concat(lit(SCHEME), url)
    )
    endpoints_df = dedupe_workspaces(get_running_workspaces(directory_df)).select(
        "workspace_name",
        "workspace_id",
        regexp_replace(url_with_scheme, r"/+\z", "").alias("host"),
    )
    return classify_workspaces_seed(endpoints_df)


def create_host_df(spark: SparkSession, host: str) -> DataFrame:
    """Create a single-row DataFrame containing ``host``."""
    return spark.sql("SELECT * FROM VALUES (:host) AS hosts(host)", {"host": host})


def resolve_workspace(hosts_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Resolve each distinct ``host`` to a workspace, regardless of workspace status.

    A workspace matches if its URL equals the host, with or without a trailing slash; ties go to the lowest ID.
    An unmatched host gets a null ID and uses its first DNS label as the workspace name.
    """
    host = col("host")
    candidate = struct(
        parse_workspace_id().isNull().alias("unnumbered"),
        parse_workspace_id().alias("workspace_id"),
        col("workspace_id").alias("id_text"),
        "workspace_name",
    )
    best_by_url_df = directory_df.groupBy("workspace_url").agg(
        F.min(candidate).alias("candidate")
    )
    url_variants = explode(array(host, concat(host, lit("/")))).alias("workspace_url")
    best_by_host_df = (
        hosts_df.select(host)
        .distinct()
        .select(host, url_variants)
        .join(best_by_url_df, "workspace_url", "left")
        .groupBy(host)
        .agg(F.min("candidate").alias("found"))
    )
    is_matched = col("found").isNotNull()
    first_label = when(
        host.contains("//"), regexp_extract(host, r"//([^.]*)", 1)
    ).otherwise("unknown")
    resolved_df = best_by_host_df.select(
        host,
        is_matched.alias("matched"),
        when(is_matched, col("found.workspace_name"))
        .otherwise(first_label)
        .alias("workspace_name"),
        "found.workspace_id",
    )
    return classify_workspaces_seed(resolved_df)
