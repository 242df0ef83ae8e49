"""Remove boilerplate lines repeated across many pages of a site. Uses only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from dashledger.llm.skew import join_salted
from dashledger.llm.tables import store


def drop_boilerplate_lines(
    documents: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of a host's pages and on at least ``min_pages`` of them.

    ``host`` is a column name or an expression, such as the host of a URL; pages with a null host are grouped together.
    ``min_pages`` protects small hosts, where a single page would exceed the ratio. Text is split on line feeds and
    lines are trimmed for comparison. Each line is counted once per page, and blank lines are always kept.

    Returns every input row with its cleaned ``text``, ``n_lines`` and ``n_lines_dropped``. Existing columns with those
    names are overwritten and all others pass through. A null text stays null and has no lines, and a row with a null
    id keeps its text; both still count as pages. A page may end up empty. Rows with duplicate ids count as separate
    pages, each evaluated on its own host and text. Empty input returns no rows.
    """
    host = col(host) if isinstance(host, str) else host
    text = col("text").cast("string")
    content_hash = xxhash64(host, text).alias("edition")
    pages = documents.select("doc_id", content_hash, host.alias("host"), text)
    lines = store(_explode_line_hashes(pages), "lines")
    boilerplate = store(
        _find_frequent_lines(lines, pages, max_ratio, min_pages), "boilerplate"
    )
    positions_to_drop = (
        join_salted(
            lines,
            boilerplate,
            ["host", "line"],
            "page",
            "left_semi",
            counts=boilerplate,
        )
        .groupBy("doc_id", "edition")
        .agg(collect_set("place").alias("dropped"))
    )
    # Pack the input row into a struct to avoid column name collisions.
    packed_rows = documents.select("doc_id", content_hash, struct("*").alias("row"))
    return _remove_lines(
        packed_rows.join(positions_to_drop, ["doc_id", "edition"], "left")
    )


def _explode_line_hashes(pages: DataFrame) -> DataFrame:
    """Return each non-blank line's hash and position, with a ``page`` surrogate key to distinguish duplicate rows."""
    keyed_pages = pages.withColumn("page", monotonically_increasing_id())
    lines = keyed_pages.select(
        "*", posexplode(split("text", "\n")).alias("place", "line")
    ).drop("text")
    trimmed_line = btrim("line", lit(" \t\r\f\v"))
    return lines.filter(trimmed_line != "").withColumn("line", xxhash64(trimmed_line))


def _find_frequent_lines(
    lines: DataFrame, pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``host``, ``line`` hash and page ``count`` of each boilerplate line."""
    line_counts = lines.groupBy("host", "line").agg(
        count_distinct("page").alias("holders")
    )
    host_counts = store(pages.groupBy("host").count(), "hosts")
    line_stats = join_salted(
        line_counts.filter(col("holders") >= min_pages),
        host_counts,
        ["host"],
        "line",
        counts=host_counts,
    )
    frequent_lines = line_stats.filter(col("holders") / col("count") > max_ratio)
    return frequent_lines.select("host", "line", col("holders").alias("count"))


def _remove_lines(packed_rows: DataFrame) -> DataFrame:
    """Unpack each ``row`` struct and remove the lines at the ``dropped`` positions from its text."""
    text = col("row.text").cast("string")
    lines = col("lines")
    positions_to_keep = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    cleaned_text = array_join(
        transform(positions_to_keep, lambda pos: lines[pos]), "\n"
    )
    columns = {
        name: col("row")[name] for name in packed_rows.schema["row"].dataType.names
    } | {
        "text": when(col("dropped").isNull(), text).otherwise(cleaned_text),
        "n_lines": when(text != "", size(lines)).otherwise(0).cast("long"),
        "n_lines_dropped": coalesce(array_size("dropped"), lit(0)).cast("long"),
    }
    with_lines = packed_rows.withColumn("lines", split(text, "\n"))
    return with_lines.select(*(column.alias(name) for name, column in columns.items()))
