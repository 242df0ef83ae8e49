"""Extract the main text of web pages using per-host wrapper induction."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    trim,
    xxhash64,
)

from dashledger.llm.skew import join_salted
from dashledger.llm.tables import store
from dashledger.llm.wrappers import extract_articles

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info or port, or an empty string if it has no host."""
    return coalesce(regexp_extract(lower(trim(url)), _HOST_PATTERN, 1), lit(""))


def extract_main_text(
    pages: DataFrame,
    template_threshold: float = 0.8,
    cohort_pages: int = 48,
    cohort_bytes: int = 1 << 23,
) -> DataFrame:
    """Extract each page's article text, dropping menus, headers, footers, notices, ads, forms and user comments.

    Each host's pages are hash-partitioned into cohorts of about ``cohort_pages`` pages, or fewer if they would exceed
    ``cohort_bytes``. This distributes large hosts across the cluster, and every page helps induce the wrapper that is
    applied to it. Text counts as template content if it appears in the same slot on a ``template_threshold`` fraction
    of the cohort's distinct pages. Single-page hosts have no template, so they rely on markup and text distribution.

    Returns ``page_id``, ``url`` and ``text`` for every input row, including duplicates. Character references are
    decoded, whitespace within a block is collapsed, and blocks are separated by a blank line. Null or empty ``html``
    yields empty text, and pages without a host are grouped as one host. Other columns are ignored, and empty input
    returns no rows.
    """
    host_pages = pages.select(
        "page_id", col("url").cast("string"), col("html").cast("string")
    )
    host_pages = host_pages.withColumn("host", extract_host("url"))
    num_cohorts = greatest(
        count("*") / cohort_pages, F.sum(octet_length("html")) / cohort_bytes
    )
    host_stats = host_pages.groupBy("host").agg(
        ceil(num_cohorts).alias("cohorts"), count("*").alias("count")
    )
    large_hosts = store(host_stats.filter(col("cohorts") > 1), "hosts")
    cohort_id = pmod(xxhash64("page_id", "url"), coalesce("cohorts", lit(1)))

    def extract_cohort_text(table: pa.Table) -> pa.Table:
        table = table.sort_by([("page_id", "ascending"), ("html", "ascending")])
        htmls = [
            (html or b"").decode("utf-8-sig", "replace")
            for html in table["html"].cast(pa.binary()).to_pylist()
        ]
        return table.select(["page_id", "url"]).append_column(
            "text", [extract_articles(htmls, template_threshold)]
        )

    schema = f"page_id {host_pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    with_cohort = join_salted(
        host_pages, large_hosts, ["host"], "page_id", "left", large_hosts
    ).withColumn("cohort", cohort_id)
    return with_cohort.groupBy("host", "cohort").applyInArrow(
        extract_cohort_text, schema
    )
