from collections import Counter
from math import ceil, floor

import pytest

from dashledger.plans import summaries
from dashledger.plans.summaries_sql import (
    EXACT_DELIVERY_LAGS,
    EXACT_DISTINCT_EDITORS,
    EXACT_ROWS_PER_VALUE,
)
from dashledger.reports.estimates import distinct_editors
from dashledger.sources.inputs import Inputs
from tests.support import to_multiset, run_sql


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Return each dataset directory. The large sample has enough distinct values to exceed sketch capacity."""
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in to_multiset(run_sql(data_dir, EXACT_DISTINCT_EDITORS))
    }
    estimated = {
        row[:2]: row[2:]
        for row in to_multiset(summaries.approx_distinct_editors(spark, data_dir))
    }
    assert estimated == {
        period: pytest.approx(counts, rel=0.05, abs=2)
        for period, counts in exact.items()
    }


def test_distinct_counts_are_unaffected_by_duplicates_and_row_order(
    spark, large_sample_dir
):
    inputs = Inputs(spark, large_sample_dir)
    audit_log = inputs["audit_log"]
    workspaces = inputs["workspaces"].limit(0)
    duplicated_df = audit_log.union(audit_log).repartition(7)
    assert to_multiset(distinct_editors(duplicated_df, workspaces)) == to_multiset(
        distinct_editors(audit_log, workspaces)
    )


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = {
        row["action_name"]: row["lags"]
        for row in run_sql(data_dir, EXACT_DELIVERY_LAGS).to_pylist()
    }
    estimated = summaries.approx_delivery_lag(spark, data_dir).collect()
    assert sorted(row.action_name for row in estimated) == sorted(exact)
    for action, count, *quantiles, max_lag in estimated:
        lags = exact[action]
        assert (count, max_lag) == (len(lags), lags[-1])
        for q, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = max(floor((q - 0.005) * count), 1)
            max_rank = min(ceil((q + 0.005) * count), count)
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_values(
    spark, data_dir
):
    exact = Counter(
        {
            row[:2]: row[2]
            for row in to_multiset(run_sql(data_dir, EXACT_ROWS_PER_VALUE))
        }
    )
    total = exact.total() // 3
    estimated = summaries.approx_heavy_hitters(spark, data_dir).collect()
    heavy_hitters = {
        key
        for key, count in exact.items()
        if key[1] is not None and count >= 0.002 * total
    }
    assert heavy_hitters <= {row[:2] for row in estimated}
    for dimension, value, estimate, total_rows in estimated:
        assert value is not None
        assert total_rows == total
        assert (
            abs(estimate - exact[dimension, value])
            <= 0.001 * total
            <= exact[dimension, value]
        )
