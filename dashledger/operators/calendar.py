"""Date spine helpers for filling in days with no activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence


def build_date_range(dates_df: DataFrame, date_col: str) -> DataFrame:
    """Return one row with a ``days`` array from the min to the max of ``date_col``; null if there are no dates."""
    return dates_df.agg(sequence(F.min(date_col), F.max(date_col)).alias("days"))


def cross_join_dates(df: DataFrame, dates_df: DataFrame, date_col: str) -> DataFrame:
    """Repeat each row for every date in the range of ``dates_df``, adding the date as ``date_col``."""
    return df.withColumn(
        date_col, build_date_range(dates_df, date_col).scalar()
    ).withColumn(date_col, explode(date_col))
