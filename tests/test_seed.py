import pytest
from pyspark.errors import PySparkException

from dashledger.jobs.seed import (
    PAGES,
    RESULTS,
    ListingFailedError,
    seed_inventory,
    seed_workspace,
    write_pages,
)
from dashledger.operators.merge import conform_inventory
from dashledger.sources.inventory import InventoryTable
from dashledger.sources.versions import QUARANTINE
from tests.support import (
    HOST,
    at,
    to_multiset,
    collect_by_id,
    dashboard,
    create_input_df,
    page,
    response,
    create_inventory_table,
    workspace,
)

RUN_TIME = at("2025-11-05 10:00")
OTHER = "https://other.example"


@pytest.fixture
def directory(spark):
    return create_input_df(
        spark,
        "workspaces",
        [workspace(1, "one-prod"), workspace(2, "other-sit", OTHER)],
    )


@pytest.fixture
def responses(spark):
    existing_item = {
        "dashboard_id": "known",
        "creator": "bo",
        "update_time": "2025-01-01",
        "lifecycle_status": "TRASHED",
    }
    newer_duplicate = {
        "dashboard_id": "twice",
        "update_time": "2025-02-01",
        "parent_path": "/newer",
    }
    rows = [
        response(page(existing_item, newer_duplicate, None, next_token="t")),
        response(page({"dashboard_id": "twice", "parent_path": "/undated"}), "t"),
        response(page("early page", next_token="t"), host=OTHER),
        response(token="t", status=403, host=OTHER),
    ]
    return create_input_df(spark, "listing_responses", rows)


def test_seed_upserts_listing_columns_and_reports_failures_and_quarantine(
    spark, tmp_path, directory, responses
):
    table = create_inventory_table(
        spark, tmp_path, [dashboard("known", parent_path="/old"), dashboard("unlisted")]
    )
    before = collect_by_id(table.read())

    seed_version = seed_inventory(table, directory, responses, RUN_TIME)

    after = collect_by_id(table.read())
    assert after.keys() == {"known", "unlisted", "twice"}
    assert after["unlisted"] == before["unlisted"]
    updates = {
        "update_time": at("2025-01-01"),
        "parent_path": None,
        "lifecycle_status": "TRASHED",
    }
    assert after["known"] == before["known"] | updates
    assert (
        after["twice"].items()
        >= {
            "parent_path": "/newer",
            "source": "API_SEED",
            "seed_timestamp": RUN_TIME,
        }.items()
    )
    assert (
        seed_version.report.items()
        >= {"failures": 1, "quarantine": 1, "inserted": 1, "total_rows": 3}.items()
    )
    assert seed_version.read(QUARANTINE).first().item_no == 3
    assert set(
        to_multiset(seed_version.read(RESULTS).select("workspace_id", "error"))
    ) == {(1, None), (2, "denied")}

    rerun_version = seed_inventory(table, directory, responses, at("2025-11-06"))
    assert collect_by_id(rerun_version.read()) == after


def test_failed_single_workspace_seed_leaves_table_unchanged(
    spark, tmp_path, directory, responses
):
    table = InventoryTable(spark, str(tmp_path))
    seed_version = seed_workspace(table, directory, responses, RUN_TIME, HOST)
    for host, expected_error in (
        (OTHER, "denied"),
        ("https://absent.example", "no_response"),
    ):
        with pytest.raises(ListingFailedError, match=expected_error):
            seed_workspace(table, directory, responses, RUN_TIME, host)
    assert table.latest() == seed_version
    assert collect_by_id(table.read()).keys() == {"known", "twice"}


def test_write_pages_persists_page_items(spark, tmp_path):
    rows = [response(page("a", next_token="t")), response(page("orphan"), "elsewhere")]
    version = write_pages(
        str(tmp_path), create_input_df(spark, "listing_responses", rows)
    )
    pages_df = version.read().join(version.read(PAGES), "response_id", "left")
    assert set(
        to_multiset(pages_df.selectExpr("page_no", "items[0].dashboard_id"))
    ) == {(1, "a"), (2, None)}


def test_conform_inventory_rejects_missing_column_and_null_id(spark):
    with pytest.raises(ValueError, match="workspace_id:bigint"):
        conform_inventory(create_input_df(spark, "inventory", []).drop("workspace_id"))
    with pytest.raises(PySparkException, match="no dashboard_id"):
        conform_inventory(
            create_input_df(spark, "inventory", [dashboard(None)])
        ).collect()
