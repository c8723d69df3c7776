"""Deterministic surrogate keys for hubs and links.

A key is the integer value of the first 15 hex digits (60 bits) of the MD5
digest of its arguments written in decimal, with NULL written as ``^`` and
the arguments joined by ``|``.  The same text rule is easy to state in any
SQL engine, so keys computed elsewhere can be compared with ours.

Everything here is a plain Column expression: it stays inside whole-stage
code generation and needs no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Written in place of a NULL argument.
NULL_TOKEN = "^"
#: Separates the arguments of a composite key.
SEPARATOR = "|"
#: Number of leading hex digits of the MD5 digest kept in the key.
HEX_DIGITS = 15


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(*cols: Column | str) -> Column:
    """The text a key is computed from: arguments in decimal, NULL as ``^``."""
    parts = [F.coalesce(_as_col(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.concat_ws(SEPARATOR, *parts)


def hash_key(*cols: Column | str) -> Column:
    """60-bit key of one business key, or of several keys in the given order.

    ``hash_key("id")`` keys a hub; ``hash_key("hk_a", "hk_b")`` keys a link
    from two hub keys, and the argument order matters.  Never NULL.
    """
    if not cols:
        raise ValueError("hash_key needs at least one column")
    digest = F.md5(key_text(*cols))
    return F.conv(F.substring(digest, 1, HEX_DIGITS), 16, 10).cast("bigint")


def hash_key_sql(*exprs: str) -> str:
    """The same key as a DuckDB expression, for comparison queries."""
    parts = [f"coalesce(CAST({e} AS VARCHAR), '{NULL_TOKEN}')" for e in exprs]
    text = f" || '{SEPARATOR}' || ".join(parts)
    return f"('0x' || substr(md5({text}), 1, {HEX_DIGITS}))::BIGINT"
