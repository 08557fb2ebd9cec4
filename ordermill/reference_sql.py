"""Building blocks for the DuckDB reference queries that tests compare the jobs with.

Each query's reference SQL sits beside its operator as a top-level constant
with ``{name}`` placeholders for input relations; ``expand`` fills them. The
literals below spell the same token list and white-space set that the Spark
expressions use.
"""

from __future__ import annotations

from ordermill.functions.numbers import NUMBER_PATTERN
from ordermill.functions.text import NA_TOKENS, WHITESPACE


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


NA_LIST = ", ".join(_quote(t) for t in NA_TOKENS)
WS = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)
NUM = _quote(NUMBER_PATTERN.strip("^$"))
TS_DATE = _quote("[0-9]{4}-[0-9]{2}-[0-9]{2}")
TS_DATETIME = _quote(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?")
TS_MDY = _quote("[0-9]{2}/[0-9]{2}/[0-9]{4}")


def na(col: str) -> str:
    return f"CASE WHEN {col} IN ({NA_LIST}) THEN NULL ELSE {col} END"


def strip(col: str) -> str:
    return f"trim({col}, {WS})"


def num(col: str) -> str:
    """Finite double of a text number, else NULL."""
    t = strip(col)
    return (
        f"(CASE WHEN regexp_full_match({t}, {NUM}) AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def whole(col: str) -> str:
    """Text number truncated toward zero as DECIMAL(38,0), else NULL."""
    t = strip(col)
    return (
        f"(CASE WHEN regexp_full_match({t}, {NUM}) AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN "
        f"coalesce(CAST(trunc(TRY_CAST({t} AS DECIMAL(38,18))) AS DECIMAL(38,0)), "
        f"TRY_CAST(TRY_CAST({t} AS DOUBLE) AS DECIMAL(38,0))) END)"
    )


def ts(col: str) -> str:
    t = strip(col)
    return (
        f"(CASE WHEN regexp_full_match({t}, {TS_DATE}) OR regexp_full_match({t}, {TS_DATETIME}) "
        f"THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) "
        f"WHEN regexp_full_match({t}, {TS_MDY}) THEN TRY_STRPTIME({t}, '%m/%d/%Y') END)"
    )


def r2(expr: str) -> str:
    """numpy-style rounding to cents of a double."""
    return f"(round_even(({expr}) * 100, 0) / 100)"


def r_exact(expr: str, places: int = 2) -> str:
    """Python round(x, places): exact binary value, ties to even."""
    return f"CAST(printf('%.{places}f', ({expr})::DOUBLE) AS DOUBLE)"


def expand(sql: str, **relations: str) -> str:
    """Fill ``{name}`` placeholders with relations (table names or parenthesised queries)."""
    for name, rel in relations.items():
        sql = sql.replace("{" + name + "}", rel)
    return sql
