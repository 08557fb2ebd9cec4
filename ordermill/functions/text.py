"""Text rules: missing-value tokens and Unicode white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that a CSV reader treats as a missing value (the pandas defaults),
# matched exactly and case-sensitively.
NA_TOKENS = [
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
]

# Characters that count as white space when stripping text: Python's
# str.isspace set (ASCII controls 9-13 and 28-32, NEL, no-break space, the
# Unicode space separators, line and paragraph separators).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def na_to_null(c: Column) -> Column:
    """Null when the text is one of NA_TOKENS, else the text unchanged."""
    return F.when(~c.isin(NA_TOKENS), c)


_WHITESPACE_CHARS = list(WHITESPACE)


def strip(c: Column) -> Column:
    """Remove white space (as defined by WHITESPACE) from both ends.

    Trimming with a character set walks the whole string, so it runs only
    when the first or last character is white space (a hash-set lookup on
    one-character substrings); other values pass through unchanged.
    """
    edge = F.substring(c, 1, 1).isin(_WHITESPACE_CHARS) | F.substring(c, -1, 1).isin(_WHITESPACE_CHARS)
    return F.when(edge, F.btrim(c, F.lit(WHITESPACE))).otherwise(c)
