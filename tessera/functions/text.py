"""Token expressions for text columns.

A token is a maximal run of characters other than space, tab, line feed,
carriage return and form feed.  Case, punctuation, vertical tab and no-break
space are kept as ordinary characters, and no Unicode normalization is done,
so ``Ka``, ``KA`` and ``ka,`` are three different terms.  ``\\s`` is avoided on
purpose: Java's ``\\s`` also splits on vertical tab.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five separator characters: space, tab, line feed, carriage return, form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order; a null text gives ``[]``."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(TOKEN_PATTERN), 0)
