from datetime import date

import pytest
from pyspark.sql.functions import col, concat_ws, explode, lit

from dashledger.functions.templates import render_template, format_markdown_row
from dashledger.functions.tiers import (
    seed_deprecated,
    classify_seed_tier,
    sync_deprecated,
    classify_sync_tier,
)
from dashledger.functions.times import (
    parse_timestamp,
    seconds_between,
    utc_date,
    format_utc_minute,
)
from dashledger.schedule import get_sync_times
from tests.support import at, collect_dicts


def evaluate(spark, build_expr, texts):
    df = spark.range(1).select(explode(lit(list(texts))).alias("text"))
    return {
        row["text"]: row["value"]
        for row in collect_dicts(df.withColumn("value", build_expr(col("text"))))
    }


def test_sync_and_seed_classify_workspace_names_differently(spark):
    def classify(name):
        return concat_ws(
            " ",
            classify_sync_tier(name),
            sync_deprecated(name),
            classify_seed_tier(name),
            seed_deprecated(name),
        )

    expected = {
        **dict.fromkeys(
            ["prod", "PROD-a", "dev-prod"], "Production false Production false"
        ),
        **dict.fromkeys(["a-cat-eu", "a-test", "-test"], "Test false Test false"),
        **dict.fromkeys(["a-sit", "adevsit"], "SIT true SIT true"),
        **dict.fromkeys(["dev-a", "a-dev", "dev-"], "Dev false Dev false"),
        **dict.fromkeys(
            ["production", "a_prod", "a-prod ", "", None],
            "Unclassified false Unclassified false",
        ),
        **dict.fromkeys(["test-eu", "cat"], "Test false Unclassified false"),
        "sit": "SIT true Unclassified false",
        "dev": "Dev false Unclassified false",
        "sit-a-dev": "SIT true Dev false",
        "cat-sit": "Test true SIT true",
        "a-prod-sit": "Production true Production false",
    }
    assert evaluate(spark, classify, expected) == expected


def test_parse_timestamp_accepts_only_iso_format(spark):
    expected = {
        "2025-10-03": at("2025-10-03"),
        "2025-10-03T08:15": at("2025-10-03 08:15"),
        "2025-10-03T08:15Z": at("2025-10-03 08:15"),
        "2025-10-03 08:15+05:30": at("2025-10-03 02:45"),
        "2025-09-28 02:30:00": at("2025-09-28 02:30"),
        "2023-12-01T23:30:00.250-05:00": at("2023-12-02 04:30:00.250"),
        "2025-10-03T08:15:01.9999999Z": at("2025-10-03 08:15:01.999999"),
        **dict.fromkeys(
            [
                None,
                "",
                "2025",
                "12:30:00",
                "2025-1-3",
                "2025-02-30",
                "0000-01-01",
                "2025-10-03T24:00",
            ]
        ),
        **dict.fromkeys(
            [" 2025-10-03", "2025-10-03\n", "2025-10-03T08", "2025-10-03T08:15:00 UTC"]
        ),
    }
    assert evaluate(spark, parse_timestamp, expected) == expected


def test_dates_and_minutes_are_utc(spark):
    def format_date_and_minute(text):
        return concat_ws(
            "|",
            utc_date(parse_timestamp(text)),
            format_utc_minute(parse_timestamp(text)),
        )

    expected = {
        "2025-10-29T23:59:59.999999Z": "2025-10-29|2025-10-29 23:59",
        "2025-09-28T02:30:00Z": "2025-09-28|2025-09-28 02:30",
        "1969-12-31T23:59:59.5Z": "1969-12-31|1969-12-31 23:59",
    }
    assert evaluate(spark, format_date_and_minute, expected) == expected


def test_negative_durations_are_floored(spark):
    def seconds_since_noon(text):
        return seconds_between(lit(at("2025-10-01 12:00")), parse_timestamp(text))

    expected = {
        "2025-10-01 12:00:01.9": 1,
        "2025-10-01 11:59:59.9": -1,
        "2025-10-01 11:59:59": -1,
    }
    assert evaluate(spark, seconds_since_noon, expected) == expected


def test_template_substitution_is_not_recursive(spark):
    values = {"@ONE": lit("@TWO"), "@TWO": lit("$1\\"), "@GAP": lit("")}
    expected = {
        "@ONE@TWO @THREE": "@TWO$1\\ @THREE",
        "@T@GAPWO": "@TWO",
        "@ONEs": "@TWOs",
        "": "",
        None: None,
    }
    assert (
        evaluate(spark, lambda template: render_template(template, values), expected)
        == expected
    )


def test_markdown_row_escapes_cell_values(spark):
    expected = {"a|b\\\nc": "| a\\|b\\\\ c |", None: "|  |"}
    assert (
        evaluate(spark, lambda _: format_markdown_row(["text"]), expected) == expected
    )


def test_sync_times_follow_daylight_saving():
    assert get_sync_times(date(2025, 11, 1), date(2025, 11, 2)) == [
        at("2025-11-01 12:00:46"),
        at("2025-11-02 13:00:46"),
    ]
    with pytest.raises(ValueError, match="before"):
        get_sync_times(date(2025, 11, 2), date(2025, 11, 1))
