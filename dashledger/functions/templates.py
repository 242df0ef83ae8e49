"""Message template rendering and Markdown formatting."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)


def render_template(template: Column, values: Mapping[str, Column]) -> Column:
    """Replace placeholders in a single pass, so substituted text is never treated as a placeholder.

    Placeholders without a value are left unchanged, and a null template returns null.
    """
    placeholder_pattern = "|".join(re.escape(placeholder) for placeholder in values)
    tokens = split(template, f"(?={placeholder_pattern})|(?<={placeholder_pattern})")

    def substitute(token: Column) -> Column:
        return coalesce(
            *(
                when(token == placeholder, value)
                for placeholder, value in values.items()
            ),
            token,
        )

    return array_join(transform(tokens, substitute), "")


def format_markdown_header(names: Sequence[str]) -> str:
    """Return the header and separator rows of a Markdown table."""
    return f"| {' | '.join(names)} |\n|{' --- |' * len(names)}"


def format_markdown_row(columns: Sequence[str]) -> Column:
    """Format a Markdown table row, escaping pipes and backslashes and replacing line breaks with spaces."""

    def escape_cell(column: str) -> Column:
        single_line = translate(coalesce(column, lit("")), "\r\n", "  ")
        return regexp_replace(single_line, r"[\\|]", r"\\$0")

    return concat(lit("| "), concat_ws(" | ", *map(escape_cell, columns)), lit(" |"))
