"""Parse exported JSON and CSV files, using either the inventory schema or the fields found in each file.

Spark's built-in readers are unsuitable: they apply one header to all CSV files, convert empty fields to nulls,
reformat JSON numbers, and return partial results for malformed files. Each file is split into records in the
task that reads it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    every,
    explode,
    forall,
    from_json,
    get,
    lit,
    lower,
    map_from_entries,
    max_by,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    reverse,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from dashledger.functions import json_text
from dashledger.functions.times import parse_date, parse_timestamp
from dashledger.operators.seed import get_latest_per_dashboard
from dashledger.schemas import INVENTORY_SCHEMA, INVENTORY_COLUMNS
from dashledger.sources.inputs import HIDDEN_FILE_PATTERN
from dashledger.sources.scratch import materialize

# File rejection reasons.
UNSUPPORTED_SUFFIX = "unsupported_suffix"
NOT_AN_ARRAY_OF_OBJECTS = "not_a_json_array_of_objects"
HIDDEN_NAME = "hidden_file_name"
TOO_LARGE = "too_large"

MAX_COLUMNS = 1000

_RECORD_KEY = ["file_path", "record_no"]

# All quantifiers are possessive, so matching runs in linear time and long values cannot overflow the stack.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_LINE_PATTERN = rf"\G({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def _has_suffix(suffix: str) -> Column:
    return lower("file_path").endswith(suffix)


def _parse_json_objects() -> Column:
    """Parse the file into tagged JSON objects, or return null if it is not an array containing only objects."""
    elements = json_text.let(
        json_text.parse_tagged(col("file_text")), json_text.elements_of
    )
    return json_text.let(
        elements, lambda values: when(forall(values, json_text.is_object), values)
    )


def _parse_json_records(files_df: DataFrame) -> DataFrame:
    objects_df = files_df.filter(_has_suffix(".json")).select(
        "file_path", posexplode(_parse_json_objects())
    )
    return objects_df.select(
        "file_path", (col("pos") + 1).alias("record_no"), col("col").alias("object")
    )


def _parse_csv_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        return when(
            field.startswith('"'), regexp_replace(field, '^"|"("?)', "$1")
        ).otherwise(field)

    return transform(
        regexp_extract_all(concat(lit(","), line), lit(rf"\G,({_CSV_FIELD_PATTERN})")),
        unquote,
    )


def _parse_csv_records(files_df: DataFrame, layout: Column) -> DataFrame:
    """Parse each CSV record into ``fields``, with ``layout`` evaluated once per file from its ``header``."""
    non_empty_lines = array_remove(
        regexp_extract_all("file_text", lit(_CSV_LINE_PATTERN)), ""
    )
    return (
        files_df.filter(_has_suffix(".csv"))
        .select("file_path", non_empty_lines.alias("lines"))
        .withColumn("header", _parse_csv_fields(get("lines", 0)))
        .withColumn("layout", layout)
        .select(
            "file_path", "layout", posexplode_outer("lines").alias("record_no", "line")
        )
        .filter(col("record_no") > 0)
        .withColumn("fields", _parse_csv_fields(col("line")))
    )


def read_records(files_df: DataFrame) -> DataFrame:
    """Return one row per record with ``file_path``, a per-file ``record_no`` and the inventory columns as strings.

    The format is detected from the file suffix, ignoring case. Fields are matched by name within each file.
    """

    def find_header_index(name: Column) -> Column:
        """Return the zero-based index of the last occurrence of ``name`` in the header, or null if absent."""
        reverse_position = array_position(reverse("header"), name).cast("int")
        return when(reverse_position > 0, array_size("header") - reverse_position)

    json_df = _parse_json_records(files_df).withColumn(
        "members", json_text.get_members(col("object"), *INVENTORY_COLUMNS)
    )
    csv_df = _parse_csv_records(
        files_df, transform(lit(list(INVENTORY_COLUMNS)), find_header_index)
    )
    records_df = json_df.select(
        *_RECORD_KEY,
        transform(array("members.*"), json_text.scalar_text).alias("texts"),
    ).union(
        csv_df.select(
            *_RECORD_KEY, transform("layout", lambda position: get("fields", position))
        )
    )
    return records_df.selectExpr(
        *_RECORD_KEY,
        *(f"texts[{n}] AS {name}" for n, name in enumerate(INVENTORY_COLUMNS)),
    )


def read_fields(files_df: DataFrame) -> DataFrame:
    """Return one row per record and field, with ``field_name``, ``field_type`` and ``field_value`` as a string.

    A file's fields are its CSV header names or the union of its JSON keys; for duplicate names the last is used. The
    type is the field's JSON type within that file: ``mixed`` if the types differ and ``void`` if there are no values.
    """

    def build_csv_entry(name: Column, position: Column) -> Column:
        return struct(
            name.alias("name"),
            json_text.to_tagged_string(get("fields", position)).alias("value"),
        )

    records_df = _parse_json_records(files_df).select(
        *_RECORD_KEY, json_text.get_entries(col("object")).alias("entries")
    )
    records_df = records_df.union(
        _parse_csv_records(files_df, col("header")).select(
            *_RECORD_KEY, transform("layout", build_csv_entry)
        )
    )
    records_df = materialize(records_df, "records")
    values_df = (
        records_df.select(*_RECORD_KEY, posexplode("entries"))
        .groupBy(*_RECORD_KEY, col("col.name").alias("field_name"))
        .agg(max_by("col.value", "pos").alias("value"))
    )
    json_type = json_text.get_json_type(col("value"))
    common_type = when(F.min(json_type) != F.max(json_type), "mixed").otherwise(
        coalesce(F.min(json_type), lit("void"))
    )
    field_types_df = values_df.groupBy("file_path", "field_name").agg(
        common_type.alias("field_type")
    )
    fields_df = (
        records_df.select(*_RECORD_KEY)
        .join(field_types_df, "file_path")
        .join(values_df, [*_RECORD_KEY, "field_name"], "left")
    )
    return fields_df.select(
        *_RECORD_KEY,
        "field_name",
        "field_type",
        json_text.tagged_to_text(col("value")).alias("field_value"),
    )


def infer_schema(fields_df: DataFrame) -> StructType:
    """Infer a schema from one file's ``read_fields`` output, with columns sorted by name.

    Booleans, floats and integers that fit in a long are typed; all other fields are strings.
    """
    is_long_or_null = (
        col("field_value").isNull() | col("field_value").try_cast("long").isNotNull()
    )
    columns_df = (
        fields_df.groupBy("field_name", "field_type")
        .agg(every(is_long_or_null))
        .orderBy("field_name")
    )
    column_rows = columns_df.take(MAX_COLUMNS + 1)
    if len(column_rows) > MAX_COLUMNS:
        raise ValueError(
            f"more than {MAX_COLUMNS} fields do not make a table; use read_fields or give a schema"
        )
    spark_types = {"boolean": BooleanType(), "float": DoubleType()}
    return StructType(
        [
            StructField(
                name,
                (
                    LongType()
                    if json_type == "integer" and fits_long
                    else spark_types.get(json_type, StringType())
                ),
            )
            for name, json_type, fits_long in column_rows
        ]
    )


def pivot_fields(fields_df: DataFrame, schema: StructType) -> DataFrame:
    """Pivot ``read_fields`` output into one ``record`` struct per ``file_path`` and ``record_no``.

    Fields not in ``schema`` are dropped, and values that cannot be cast become null.
    """
    entries = collect_list(
        when(col("field_name").isin(schema.names), struct("field_name", "field_value"))
    )
    records_df = fields_df.groupBy(*_RECORD_KEY).agg(
        map_from_entries(entries).alias("texts")
    )
    raw_values = col("texts")
    record = struct(
        *(
            _cast_text(raw_values[field.name], field.dataType).alias(field.name)
            for field in schema
        )
    )
    return records_df.select(*_RECORD_KEY, record.alias("record"))


def rejected_files(files_df: DataFrame) -> DataFrame:
    """Return each rejected file with its rejection ``reason``."""
    is_json = _has_suffix(".json")
    is_hidden = col("file_path").rlike(HIDDEN_FILE_PATTERN)
    reason = (
        when(~is_json & ~_has_suffix(".csv"), UNSUPPORTED_SUFFIX)
        .when(
            col("file_text").isNull(), when(is_hidden, HIDDEN_NAME).otherwise(TOO_LARGE)
        )
        .when(is_json & _parse_json_objects().isNull(), NOT_AN_ARRAY_OF_OBJECTS)
    )
    return files_df.select("file_path", explode(array(reason)).alias("reason")).dropna()


def _cast_text(text: Column, data_type: DataType) -> Column:
    match data_type:
        case TimestampType():
            return parse_timestamp(text)
        case DateType():
            return parse_date(text)
        case BooleanType():
            return when(lower(text) == "true", True).when(lower(text) == "false", False)
        case ArrayType() | MapType() | StructType():
            return from_json(text, data_type)
        case _:
            return text.try_cast(data_type)


def cast_records(records_df: DataFrame) -> DataFrame:
    """Cast records to the inventory schema. Empty strings and values that cannot be cast become null."""
    return records_df.withColumns(
        {
            f.name: _cast_text(nullif(f.name, lit("")), f.dataType)
            for f in INVENTORY_SCHEMA
        }
    )


def deduplicate_import_records(records_df: DataFrame) -> DataFrame:
    """Return the latest inventory row per dashboard ID, breaking ties by last file, then last record in the file."""
    return get_latest_per_dashboard(
        cast_records(records_df), ["file_path", "record_no"]
    )
