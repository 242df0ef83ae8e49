"""Read and write Parquet data bucketed by dashboard ID, so merges can join it without a shuffle."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dashledger.vocabulary import KEY

MAX_BUCKETS = 1 << 16


def quote_sql_string(text: str) -> str:
    """Escape and quote a SQL string literal for statements that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through the catalog. Dropping an external table does not delete its files.
    """
    table_name = f"dashledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, path: str, buckets: int) -> None:
    """Write bucketed Parquet. ``df`` should already be partitioned by bucket so that each task writes one file."""
    with _temporary_table(df.sparkSession) as table_name:
        df.write.bucketBy(buckets, KEY).sortBy(KEY).saveAsTable(
            table_name, format="parquet", path=path
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, buckets: int
) -> DataFrame:
    """Read the output of ``write_bucketed`` with one partition per bucket."""
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS LOCATION {quote_sql_string(path)}"
        )
        return spark.table(table_name)
