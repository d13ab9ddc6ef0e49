"""Column expressions used across the jobs.

Every function returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- parsing


def parse_date_strict(c, fmt: str = "yyyy-MM-dd") -> Column:
    """String to date, NULL for empty, other layouts or impossible dates.

    ``try_to_date`` rejects '2023-02-30'; the shape check rejects layouts the
    formatter would accept leniently (one-digit months, trailing text).
    """
    c = _col(c)
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$" if fmt == "yyyy-MM-dd" else None
    parsed = F.try_to_date(c, fmt)
    return F.when(c.rlike(shape), parsed) if shape else parsed


def whole_number(c) -> Column:
    """A text field as ``bigint`` when it is an optionally signed run of digits."""
    c = _col(c)
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("bigint"))


def strip_dots(c) -> Column:
    """Remove every literal full stop; nothing else changes."""
    return F.translate(_col(c), ".", "")


#: A code point that is no character and so stands in no text.
_QUOTED_COMMA = "\uffff"


def csv_fields(line) -> Column:
    """Split one CSV line on commas outside double quotes; quotes are removed.

    A comma separates fields when an even number of quotes follows it.  The line
    is cut at its quotes and the commas of every second piece are set aside, so
    the work grows with the line only.
    """
    # The pieces are bound as one element, else they would be split anew for each.
    set_aside = lambda pieces: F.transform(
        pieces, lambda p, i: F.when((F.size(pieces) - i) % 2 == 0, F.translate(p, ",", _QUOTED_COMMA)).otherwise(p)
    )
    plain = F.get(F.transform(F.array(F.split(_col(line), '"', -1)), set_aside), 0)
    return F.transform(F.split(F.array_join(plain, ""), ",", -1), lambda p: F.translate(p, _QUOTED_COMMA, ","))


def is_blank(c) -> Column:
    return F.trim(_col(c)) == ""


# ---------------------------------------------------------------- masking


def mask_email(c) -> Column:
    """'***@' plus the text between the first '@' and the next one (or the end).

    NULL when the address is NULL or has no '@'.
    """
    c = _col(c)
    domain = F.get(F.split(c, "@", -1), 1)
    return F.when(F.instr(c, "@") > 0, F.concat(F.lit("***@"), domain))


# ---------------------------------------------------------------- hashing


def unit_hash(key, seed) -> Column:
    """Repeatable uniform number in [0, 1) for a key and a seed.

    The first eight hex digits of md5('<seed>:<key>') read as an integer and
    divided by 2^32.  Works the same in any engine that has md5.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


# ---------------------------------------------------------------- text and time


def truncate_or_default(c, n: int = 100, default: str = "No description") -> Column:
    """First n characters, or a default when NULL or empty."""
    return F.coalesce(F.nullif(F.substring(_col(c), 1, n), F.lit("")), F.lit(default))


def format_epoch_ms(c, fmt: str = "yyyy-MM-dd HH:mm") -> Column:
    """Epoch milliseconds to formatted text in the session time zone (UTC)."""
    return F.date_format(F.timestamp_millis(_col(c)), fmt)


# ---------------------------------------------------------------- small helpers


def split_concat(c, sep: str, index: int, prefix: str) -> Column:
    """``prefix`` followed by the zero-based ``index``-th part of ``c`` split
    on ``sep`` (a literal); NULL when ``c`` is NULL or the part is missing."""
    import re

    return F.concat(F.lit(prefix), F.get(F.split(_col(c), re.escape(sep), -1), index))


def cast_add(a, b) -> Column:
    """Two text fields as integers, added; NULL when either is not a number."""
    return _col(a).try_cast("int") + _col(b).try_cast("int")


def audit_columns(df, at: Column | None = None, user: Column | None = None):
    """Adds ``processed_at`` (the clock, overridable) and ``processed_by``
    (the session user, overridable)."""
    return df.withColumns({
        "processed_at": at if at is not None else F.current_timestamp(),
        "processed_by": user if user is not None else F.current_user(),
    })


def in_values(c, values) -> Column:
    """Whether ``c`` is one of ``values`` (exact match; NULL is never one)."""
    return F.coalesce(F.array_contains(F.array(*[F.lit(v) for v in values]), _col(c)), F.lit(False))


# ---------------------------------------------------------------- user functions


def add_one_udf():
    """A typed Python function exchanged with the JVM in Arrow batches:
    x + 1, NULL for NULL.

    Jobs use the native ``col + 1``; this is the pattern for logic that has no
    built-in expression.
    """
    return F.udf(lambda x: None if x is None else x + 1, "long", useArrow=True)


def register_sql_function(spark, name: str, params: str, returns: str, body: str) -> None:
    """A named, replaceable SQL scalar function usable from SQL and
    ``F.expr``: ``CREATE OR REPLACE TEMPORARY FUNCTION name(params) RETURNS
    type RETURN body``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
