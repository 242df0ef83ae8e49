"""Input row builders and result comparison helpers. All names, email addresses and hosts are fictitious."""

import itertools
import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import concat, lit, raise_error
from pyspark.sql.pandas.types import to_arrow_schema

from dashledger.schedule import as_utc
from dashledger.schemas import INPUT_SCHEMAS
from dashledger.sources.files import FileSystem
from dashledger.sources.inventory import create_inventory
from dashledger.sources.tables import EventTable

HOST = "https://one.example"

_serial = itertools.count(1)


def at(text):
    return text and as_utc(datetime.fromisoformat(text))


def event(
    action, dashboard_id, time, email="ann@example.com", workspace="1", delivered=None
):
    return {
        "event_id": f"e{next(_serial)}",
        "event_time": at(time),
        "delivered_at": at(delivered or time),
        "action_name": f"{action}Dashboard",
        "workspace_id": workspace,
        "request_params": {"dashboard_id": dashboard_id},
        "user_identity": {"email": email},
    }


def workspace(workspace_id, name, url=HOST, status="RUNNING"):
    return {
        "workspace_id": str(workspace_id),
        "workspace_name": name,
        "workspace_url": url,
        "status": status,
    }


def dashboard(dashboard_id, **columns):
    defaults = {
        "create_time": at("2025-10-01"),
        "update_time": at("2025-10-01"),
        "lifecycle_status": "ACTIVE",
        "workspace_environment": "Dev",
        "source": "API_SEED",
        "seed_timestamp": at("2025-10-02"),
    }
    return {"dashboard_id": dashboard_id, **defaults, **columns}


def make_rule(name, tier="Dev", **columns):
    return {
        "alert_name": name,
        "workspace_environment": tier,
        "subscribers": ["ann@example.com"],
        **columns,
    }


def page(*items, next_token=None):
    dashboards = [
        item if isinstance(item, dict) else {"dashboard_id": item} for item in items
    ]
    return json.dumps({"dashboards": dashboards, "next_page_token": next_token})


def response(body=None, token=None, status=200, host=HOST, retry_after=None):
    return {
        "response_id": next(_serial),
        "host": host,
        "page_token": token,
        "requested_at": at("2025-11-05 10:00"),
        "http_status": status,
        "retry_after": retry_after,
        "body": body,
    }


def _to_arrow_table(name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(INPUT_SCHEMAS[name].toNullable())
    )


def create_input_df(spark, name, rows):
    """Create a DataFrame with the named input's schema. Missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(name, rows))


def write_tables(folder, files=1, **tables):
    """Write every input table to a folder as Parquet. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        for file_index in range(files):
            add_file(folder, name, tables.get(name, [])[file_index::files])
    return str(folder)


def add_file(folder, name, rows):
    table_folder = Path(folder) / f"{name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(name, rows), table_folder / "_arriving")
    (table_folder / "_arriving").rename(table_folder / f"part-{next(_serial)}.parquet")


def create_inventory_table(spark, folder, rows, **options):
    """Create an inventory table initialized with the given rows."""
    add_file(folder, "inventory", rows)
    return create_inventory(
        spark, f"{folder}/table", start_from=f"{folder}/inventory.parquet", **options
    )


def make_failing_df(rows):
    """Return the DataFrame with an extra row that raises an error in the task that evaluates it."""
    error_expr = raise_error(concat(lit("a made-up fault in row "), "id"))
    failing_df = rows.sparkSession.range(1).select(
        *(error_expr.cast(f.dataType).alias(f.name) for f in rows.schema)
    )
    return rows.union(failing_df)


@contextmanager
def crash_after_next_write(monkeypatch):
    """Simulate a crash by raising OSError right after the next table version commit or append."""

    def with_crash(write_func):
        def write_then_crash(*args):
            write_func(*args)
            raise OSError("a made-up crash")

        return write_then_crash

    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "rename", with_crash(FileSystem.rename))
        patch.setattr(EventTable, "append", with_crash(EventTable.append))
        yield


def record_calls(func, calls):
    """Wrap `func` to append each call's positional arguments and result to `calls`."""

    def wrapper(*args, **kwargs):
        calls.append((args, result := func(*args, **kwargs)))
        return result

    return wrapper


def read_input(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_dicts(rows):
    """Collect a DataFrame as dicts, with timestamps in UTC regardless of the system time zone."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in rows.toArrow().to_pylist()
    ]


def collect_by_id(rows):
    records = collect_dicts(rows)
    records_by_id = {row["dashboard_id"]: row for row in records}
    assert len(records_by_id) == len(records)
    return records_by_id


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return as_utc(value) if isinstance(value, datetime) else value


def to_multiset(rows):
    """Convert a DataFrame or Arrow table to a multiset of row tuples."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return Counter(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def run_sql(folder, query):
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(rows, folder, query):
    expected_table = run_sql(folder, query)
    assert rows.columns == expected_table.column_names
    actual = to_multiset(rows)
    expected = to_multiset(expected_table)
    assert (
        actual == expected
    ), f"in {folder}: surplus {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"


def physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()
