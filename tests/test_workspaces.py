from dashledger.operators.workspaces import resolve_workspace, get_workspace_endpoints
from tests.support import to_multiset, create_input_df, response, workspace


def test_endpoints_deduplicate_running_workspaces_by_name(spark):
    workspaces = [
        workspace(9, "twin", "nine.example"),
        workspace(10, "twin", "ten.example//"),
        workspace("x", "twin"),
        workspace(11, "twin", status="STOPPED"),
        workspace("", None, "http://old.example"),
        workspace(3, "homeless", ""),
    ]
    endpoints_df = get_workspace_endpoints(
        create_input_df(spark, "workspaces", workspaces)
    )
    assert set(
        to_multiset(endpoints_df.select("workspace_name", "workspace_id", "host"))
    ) == {
        ("twin", 10, "https://ten.example"),
        (None, None, "https://http://old.example"),
        ("homeless", 3, None),
    }


def test_host_resolves_to_lowest_workspace_id_or_falls_back_to_first_dns_label(spark):
    workspaces = [
        workspace(10, "late", "https://a.example"),
        workspace(9, "early-sit", "https://a.example/", status="STOPPED"),
        workspace("", "unnumbered", "https://a.example"),
        workspace(1, "no-scheme", "b-prod.example"),
    ]
    responses = [
        response(host=host)
        for host in ("https://a.example", "https://b-prod.example", "nonsense")
    ]
    resolved_df = resolve_workspace(
        create_input_df(spark, "listing_responses", responses),
        create_input_df(spark, "workspaces", workspaces),
    )
    assert set(to_multiset(resolved_df)) == {
        ("https://a.example", True, "early-sit", 9, "SIT", True),
        ("https://b-prod.example", False, "b-prod", None, "Production", False),
        ("nonsense", False, "unknown", None, "Unclassified", False),
    }
