"""Column expressions shared by the operators: text, number, money and time rules."""

from ordermill.functions.text import NA_TOKENS, WHITESPACE, na_to_null, strip
from ordermill.functions.numbers import (
    finite_number,
    is_whole_number,
    round_cents,
    round_exact,
    to_bigint,
    whole_number,
)
from ordermill.functions.dates import iso_text, now_utc, parse_timestamp, time_literal

__all__ = [
    "NA_TOKENS",
    "WHITESPACE",
    "na_to_null",
    "strip",
    "finite_number",
    "whole_number",
    "is_whole_number",
    "to_bigint",
    "round_cents",
    "round_exact",
    "parse_timestamp",
    "iso_text",
    "now_utc",
    "time_literal",
]
