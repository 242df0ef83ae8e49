"""Classify workspaces into tiers by naming convention.

The sync and seed jobs apply slightly different rules, and stored rows contain results from both.
``reports.reconcile.tier_rule_conflicts`` lists the workspaces on which they disagree.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_overlap,
    coalesce,
    lit,
    lower,
    split,
    when,
)

from dashledger.vocabulary import DEV, PRODUCTION, SIT, TEST, UNCLASSIFIED

# Hyphen-separated tokens that identify each tier, in order of precedence.
TIER_KEYWORDS = {
    PRODUCTION: ["prod"],
    TEST: ["cat", "test"],
    SIT: ["sit"],
    DEV: ["dev"],
}
# Matches SIT anywhere in a name, even inside a token.
SIT_SUBSTRING = "devsit"


def _split_name(name: Column) -> Column:
    return split(lower(name), "-")


def _matches_tier(tier: str, name: Column, tokens: Column) -> Column:
    has_keyword = arrays_overlap(tokens, lit(TIER_KEYWORDS[tier]))
    return (
        has_keyword | lower(name).contains(SIT_SUBSTRING)
        if tier == SIT
        else has_keyword
    )


def _resolve_tier(name: Column, tokens_by_tier: dict[str, Column]) -> Column:
    matches = [
        when(_matches_tier(tier, name, tokens_by_tier[tier]), tier)
        for tier in TIER_KEYWORDS
    ]
    return coalesce(*matches, lit(UNCLASSIFIED))


def classify_sync_tier(name: Column) -> Column:
    """Return the tier under the sync rules, where a keyword matches at any position."""
    return _resolve_tier(name, dict.fromkeys(TIER_KEYWORDS, _split_name(name)))


def sync_deprecated(name: Column) -> Column:
    """Return the sync job's deprecation flag: true for any SIT match, even if another tier takes precedence."""
    return coalesce(_matches_tier(SIT, name, _split_name(name)), lit(False))


def classify_seed_tier(name: Column) -> Column:
    """Return the tier under the seed rules: Test and SIT keywords skip the first token; Dev needs multiple tokens."""
    tokens = _split_name(name)
    tail_tokens = F.slice(tokens, 2, array_size(tokens))
    tokens_if_multiple = when(array_size(tokens) > 1, tokens)
    return _resolve_tier(
        name,
        {
            PRODUCTION: tokens,
            TEST: tail_tokens,
            SIT: tail_tokens,
            DEV: tokens_if_multiple,
        },
    )


def seed_deprecated(name: Column) -> Column:
    """Return the seed job's deprecation flag: true only if the resolved tier is SIT."""
    return classify_seed_tier(name) == SIT
