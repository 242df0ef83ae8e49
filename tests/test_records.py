"""Tests for parsing and importing record files. Contents are synthetic, and some are deliberately malformed."""

import csv
import io
import json
import re
from collections import Counter
from contextlib import suppress
from datetime import date

import pytest
from hypothesis import given

from dashledger.jobs.records import (
    REJECTED_FILES,
    import_records,
    load_generic_records,
    read_file_as_table,
)
from dashledger.operators.records import read_fields, read_records, rejected_files
from dashledger.plans.loads import (
    import_record_files,
    read_any_records,
    read_record_files,
    rejected_record_files,
)
from dashledger.schemas import INVENTORY_COLUMNS
from dashledger.sources.inputs import read_folder
from dashledger.sources.inventory import InventoryTable
from dashledger.sources.versions import QUARANTINE
from tests.json_texts import FEW_EXAMPLES, record_files
from tests.support import at, to_multiset, collect_by_id, create_input_df, read_input


class RawInteger(str):
    """The source text of a JSON number with no fraction or exponent."""


class RawFloat(str):
    """The source text of a JSON number with a fraction or exponent."""


def parse_json(text):
    return json.loads(
        text, parse_int=RawInteger, parse_float=RawFloat, parse_constant=int
    )


def parse_file_reference(file_path, file_text):
    """Parse a file's records into dictionaries, or return None if the file is rejected."""
    if file_path.lower().endswith(".csv"):
        rows = [row for row in csv.reader(io.StringIO(file_text, newline="")) if row]
        return [
            dict(zip(rows[0], row + [None] * len(rows[0]), strict=False))
            for row in rows[1:]
        ]
    with suppress(ValueError):
        if file_path.lower().endswith(".json") and isinstance(
            records := parse_json(file_text), list
        ):
            return (
                records if all(isinstance(record, dict) for record in records) else None
            )
    return None


def read_file_reference(file_path, file_text):
    """Return each record's inventory columns as a list of nullable strings, or None if the file is rejected."""
    if (records := parse_file_reference(file_path, file_text)) is None:
        return None
    serializers = {str: str, RawInteger: str, RawFloat: str, bool: json.dumps}
    return [
        [
            serializers.get(type(v), lambda _: None)(v)
            for v in map(r.get, INVENTORY_COLUMNS)
        ]
        for r in records
    ]


def assert_fields_match_reference(fields_df, files):
    type_names = {
        str: "string",
        RawInteger: "integer",
        RawFloat: "float",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    actual_fields = {row[:3]: row[3:] for row in fields_df.collect()}
    for file in files:
        records = parse_file_reference(**file) or []
        for name in {name for record in records for name in record}:
            observed_types = {
                type_names[type(record[name])]
                for record in records
                if record.get(name) is not None
            }
            for record_no, value in enumerate(
                (record.get(name) for record in records), 1
            ):
                inferred_type, text = actual_fields.pop(
                    (file["file_path"], record_no, name)
                )
                assert inferred_type == (
                    "mixed"
                    if len(observed_types) > 1
                    else min(observed_types, default="void")
                )
                assert value == (
                    parse_json(text) if isinstance(value, bool | list | dict) else text
                )
    assert not actual_fields


def count_records_reference(files):
    return Counter(
        (file["file_path"], *values)
        for file in files
        for values in read_file_reference(**file) or []
    )


def convert_field_reference(name, text):
    if not text:
        return None
    with suppress(ValueError):
        if name in ("create_time", "update_time", "seed_timestamp"):
            return at(text) if re.match(r"\d{4}-\d\d-\d\d", text) else None
        if name == "first_seen_date":
            return date.fromisoformat(text)
        if name == "workspace_id":
            return int(text) if -(2**63) <= int(text) < 2**63 else None
        return (
            {"true": True, "false": False}.get(text.lower())
            if name == "is_deprecated"
            else text
        )
    return None


def test_file_parsing_matches_python_reference(spark, data_dir):
    files = read_input(data_dir, "record_files")
    assert to_multiset(read_record_files(spark, data_dir)) == count_records_reference(
        files
    )
    rejected_paths = {
        path for path, _ in to_multiset(rejected_record_files(spark, data_dir))
    }
    assert rejected_paths == {
        file["file_path"] for file in files if read_file_reference(**file) is None
    }
    assert_fields_match_reference(read_any_records(spark, data_dir), files)


def test_import_matches_reference_upsert(spark, data_dir):
    records = [
        {
            name: convert_field_reference(name, text)
            for name, text in zip(INVENTORY_COLUMNS, values, strict=True)
        }
        for file in sorted(
            read_input(data_dir, "record_files"), key=lambda file: file["file_path"]
        )
        for values in read_file_reference(**file) or []
    ]
    latest_by_id = {
        r["dashboard_id"]: r
        for r in sorted(records, key=lambda r: r["update_time"] or at("1000-01-01"))
    }
    latest_by_id.pop(None, None)
    expected = {row["dashboard_id"]: row for row in read_input(data_dir, "inventory")}
    for key, record in latest_by_id.items():
        updates = {
            name: record[name]
            for name in ("update_time", "parent_path", "lifecycle_status")
        }
        expected[key] = expected.get(key, record) | updates
    assert collect_by_id(import_record_files(spark, data_dir)) == expected


def test_edge_case_parsing_matches_python_reference(spark):
    json_texts = [
        '[{"workspace_id": 1.50, "source": -0, "parent_path": 1E+3}]',
        '[{"dashboard_id": 123456789012345678901234567890123456789012}]',
        '[{"source": "a\\"1\\\\", "parent_path": 2, "dashboard_id": {"x": [1]}, "is_deprecated": true}]',
        '[{"source": "first", "source": "second"}, {}]',
        json.dumps([{"parent_path": 'long "1" \\' * 12_000, "workspace_id": 1}]),
        '[{"dashboard_id": "kept", "source": {"k": 1, "k": [":2:", 2]}, "Source": null, "": ""}]',
        *('[{"dashboard_id": "c"}],null]}junk', '[{}],"x"]}', "[{}]]}"),
        *(
            "[]",
            "",
            "{}",
            "null",
            "[1]",
            "[null]",
            "[[]]",
            "[{},]",
            "[{}] []",
            "[{1: 2}]",
            '[{"source": 01}]',
        ),
        *(
            '[{"source": NaN}]',
            '[{"source": 1.}]',
            "[{'source': 1}]",
            '[{"source": "a\nb"}]',
        ),
    ]
    csv_texts = [
        '\n\r\n"source",dashboard_id\r\n"a,""b""\r\n\r\nc",\\\n\n,\n \n""\nx"y,"z"',
        'source,parent_path\n"""",""""""\n"open\n',
        'source\n"' + 'long ""1"",\n' * 10_000 + '"',
        *("", "source", "Source, source\n1,2,3", "source,source\n1,2"),
    ]
    files = [
        {"file_path": f"{index}{suffix}", "file_text": text}
        for suffix, texts in ((".json", json_texts), (".csv", csv_texts))
        for index, text in enumerate(texts)
    ]
    files_df = create_input_df(spark, "record_files", files)
    assert to_multiset(
        read_records(files_df).drop("record_no")
    ) == count_records_reference(files)
    assert rejected_files(files_df).count() == sum(
        read_file_reference(**file) is None for file in files
    )
    assert_fields_match_reference(read_fields(files_df), files)


def test_folder_import_quarantines_invalid_records_and_reports_rejected_files(
    spark, tmp_path
):
    folder = tmp_path / "my exports"
    (folder / "deep down").mkdir(parents=True)
    (folder / "deep down" / "a.CSV").write_text(
        "dashboard_id,source\nd1,MANUAL\n,orphan\n", encoding="utf-8-sig"
    )
    (folder / "b.json").write_text('[{"dashboard_id": "d2"}')
    (folder / "c.txt").write_text("notes")
    table = InventoryTable(spark, str(tmp_path / "table"))

    import_version = import_records(table, read_folder(spark, str(folder)))

    assert collect_by_id(table.read()).keys() == {"d1"}
    assert set(
        to_multiset(import_version.read(QUARANTINE).select("file_path", "record_no"))
    ) == {("deep down/a.CSV", 2)}
    assert set(to_multiset(import_version.read(REJECTED_FILES))) == {
        ("b.json", "not_a_json_array_of_objects"),
        ("c.txt", "unsupported_suffix"),
    }
    rerun_version = import_records(table, read_folder(spark, str(folder)))
    assert (
        rerun_version.report.items()
        >= {"inserted": 0, "changed": 0, "total_rows": 1}.items()
    )


@FEW_EXAMPLES
@given(texts=record_files)
def test_generated_json_parsing_matches_python_reference(spark, texts):
    files = [
        {"file_path": f"{index}.json", "file_text": text}
        for index, text in enumerate(texts)
    ]
    files_df = create_input_df(spark, "record_files", files)
    assert to_multiset(
        read_records(files_df).drop("record_no")
    ) == count_records_reference(files)
    assert_fields_match_reference(read_fields(files_df), files)


def test_every_file_in_folder_is_loaded_or_rejected(spark, tmp_path):
    valid_paths = [
        "ok.csv",
        "_old/x.csv",
        "_old/.older/y.csv",
        "a=1/b [2].csv",
        "_a=1/z.csv",
        "_[odd]/w.csv",
    ]
    contents = dict.fromkeys(
        [*valid_paths, "_export.csv", "deep/.draft.csv", "_SUCCESS"], "id\n1"
    )
    for name, text in (
        contents | {"empty.json": "", "huge.csv": "id" + "\n1" * 50}
    ).items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)

    version = load_generic_records(
        f"{tmp_path}/out",
        read_folder(spark, f"{tmp_path}/in", max_file_bytes=99),
        "id INT",
    )

    assert to_multiset(version.read().select("file_path", "record.id")) == {
        (name, 1): 1 for name in valid_paths
    }
    assert dict(to_multiset(version.read(REJECTED_FILES)).elements()) == {
        "_export.csv": "hidden_file_name",
        "deep/.draft.csv": "hidden_file_name",
        "_SUCCESS": "unsupported_suffix",
        "empty.json": "not_a_json_array_of_objects",
        "huge.csv": "too_large",
    }


def test_read_file_as_table_infers_schema(spark, tmp_path):
    records = [
        {
            "n": 1,
            "big": 2**64,
            "a.b": 0.5,
            "on": True,
            "tags": ["x", 1],
            "file_path": "",
        },
        {"n": None},
    ]
    (tmp_path / "one.json").write_text(json.dumps(records))
    (tmp_path / "two.json").write_text("{}")

    df = read_file_as_table(spark, f"{tmp_path}/one.json")

    assert [dtype for _, dtype in df.dtypes] == [
        "double",
        "string",
        "string",
        "bigint",
        "boolean",
        "string",
    ]
    assert df.collect() == [(0.5, str(2**64), "", 1, True, '["x",1]'), (None,) * 6]
    with pytest.raises(ValueError, match="not_a_json_array"):
        read_file_as_table(spark, f"{tmp_path}/two.json")
