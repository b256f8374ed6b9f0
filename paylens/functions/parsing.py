"""Column expressions that turn landed text into typed values.

Each expression judges one row alone and stays inside Spark's generated code:
a regular expression decides whether the text has an accepted shape, and only
then does ``try_cast`` produce the value. ``try_cast`` alone is too lenient
(it accepts zone offsets, one-digit months, ``5d`` and hexadecimal floats).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values read as missing, compared exactly (the pandas CSV reader's default list).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# YYYY-MM-DD, optionally followed by 'T' or a space, HH:MM:SS and 1-6 fraction digits.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"

# Optional sign, digits with an optional point and fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def sql_string_literal(value: str) -> str:
    """``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_if_token(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """``c`` unless it exactly equals a missing-value token; NULL stays NULL."""
    tokens = list(tokens)
    if not tokens:
        return c
    return F.when(~c.isin(tokens), c)


def null_if_token_named(name: str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """:func:`null_if_token` for a column given by name, built as one SQL expression.

    Equivalent to the Column form; one expression string keeps building a
    wide projection cheap on the Python side.
    """
    tokens = list(tokens)
    quoted = "`" + name.replace("`", "``") + "`"
    if not tokens:
        return F.col(name)
    listed = ", ".join(sql_string_literal(t) for t in tokens)
    return F.expr(f"CASE WHEN {quoted} IN ({listed}) THEN NULL ELSE {quoted} END")


def parse_timestamp_text(c: Column) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` from ISO text, NULL for anything unreadable.

    Surrounding spaces are trimmed. Accepted: a bare date (midnight) or a date,
    'T' or space, time and up to six fraction digits, naming a real calendar
    instant. Zone offsets, day-first dates and words give NULL.
    """
    t = F.trim(c)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def parse_decimal_text(c: Column) -> Column:
    """Double from plain decimal text (sign, fraction, exponent), else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
