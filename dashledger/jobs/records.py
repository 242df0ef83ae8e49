"""Jobs that load exported record files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from dashledger.jobs.merging import merge_and_write
from dashledger.operators.records import (
    pivot_fields,
    infer_schema,
    deduplicate_import_records,
    read_fields,
    read_records,
    rejected_files,
)
from dashledger.operators.seed import merge_seed
from dashledger.sources.files import FileSystem
from dashledger.sources.inputs import read_folder
from dashledger.sources.inventory import InventoryTable
from dashledger.sources.scratch import materialize
from dashledger.sources.tables import SnapshotTable
from dashledger.sources.versions import QUARANTINE, Version
from dashledger.vocabulary import KEY

REJECTED_FILES = "rejected_files"


def load_records(path: str, files_df: DataFrame) -> Version:
    """Write the files' inventory records as strings, along with ``rejected_files`` and their rejection reasons."""
    return _write_records(path, read_records(files_df), files_df)


def load_generic_records(
    path: str, files_df: DataFrame, schema: StructType | str | None = None
) -> Version:
    """Write records with arbitrary fields, along with ``rejected_files`` and their rejection reasons.

    Without a schema, the output has one row per record and field, as in ``read_fields``. With a schema, each row holds
    a typed ``record``. Use ``read_folder`` to build ``files_df`` from a file or folder path.
    """
    fields_df = read_fields(files_df)
    if schema is None:
        return _write_records(path, fields_df, files_df)
    return _write_records(
        path,
        pivot_fields(
            fields_df, StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ),
        files_df,
    )


def read_file_as_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one JSON or CSV file with an inferred schema. Raise ``ValueError`` if the file is rejected."""
    if not FileSystem(spark, path).is_file(path):
        raise FileNotFoundError(f"{path} is not a file")
    files_df = read_folder(spark, path)
    if rejected := rejected_files(files_df).first():
        raise ValueError(f"{path} cannot be loaded: {rejected.reason}")
    fields_df = read_fields(files_df)
    return (
        pivot_fields(fields_df, infer_schema(fields_df))
        .orderBy("record_no")
        .select("record.*")
    )


def _write_records(path: str, records_df: DataFrame, files_df: DataFrame) -> Version:
    with SnapshotTable(files_df.sparkSession, path, records_df.schema).publish(
        "load"
    ) as draft:
        draft.set_aside(REJECTED_FILES, rejected_files(files_df))
        draft.write(records_df)
    return draft.version


def import_records(table: InventoryTable, files_df: DataFrame) -> Version:
    """Upsert the files' records using the seed merge rules. Records without an id go to ``quarantine`` unconverted."""
    table.create()
    with table.publish("import") as draft:
        draft.set_aside(REJECTED_FILES, rejected_files(files_df))
        records_df = materialize(read_records(files_df), "records")
        draft.set_aside(
            QUARANTINE, records_df.filter(col(KEY).isNull() | (col(KEY) == ""))
        )
        merge_and_write(
            table, draft, merge_seed, deduplicate_import_records(records_df)
        )
    return draft.version
