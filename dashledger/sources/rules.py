"""Default alert rules for deployments without an alert rules table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from dashledger.operators.alerts import ALWAYS
from dashledger.schemas import ALERT_RULES_SCHEMA
from dashledger.vocabulary import DEV, PRODUCTION, SIT, TEST

# Alert name for each tier.
_ALERT_NAMES = {
    PRODUCTION: "Prod_Dashboard_Alert",
    TEST: "Cat_Dashboard_Alert",
    DEV: "Dev_Dashboard_Alert",
    SIT: "Sit_Dashboard_Alert",
}

_SUBJECT_TEMPLATE = "@ALERT_NAME - @ALERT_STATUS"
_BODY_TEMPLATE = (
    "The daily alert @ALERT_NAME is @ALERT_STATUS.\n\n"
    "It fires when a new row meets `@ALERT_COLUMN @ALERT_CONDITION @ALERT_THRESHOLD`.\n\n"
    "@QUERY_RESULT_TABLE\n"
)
_LINK_TEMPLATE = "\n[Go to this alert](@ALERT_URL)\n"


def build_default_rules(
    spark: SparkSession, subscribers: Sequence[str], base_url: str | None = None
) -> DataFrame:
    """One alert per named tier, which tells the subscribers on every day that has new dashboards.

    With a ``link``, each message points to ``<link>/<alert name>``.
    """
    body = _BODY_TEMPLATE + _LINK_TEMPLATE if base_url else _BODY_TEMPLATE
    rules = [
        (
            name,
            tier,
            ALWAYS,
            False,
            list(subscribers),
            _SUBJECT_TEMPLATE,
            body,
            base_url and f"{base_url.rstrip('/')}/{name}",
        )
        for tier, name in _ALERT_NAMES.items()
    ]
    rule_structs = (struct(*map(lit, rule)).cast(ALERT_RULES_SCHEMA) for rule in rules)
    return spark.range(1).select(inline(array(*rule_structs)))
