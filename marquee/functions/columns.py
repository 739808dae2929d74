"""Column expressions used across the jobs (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def subtotal(unit_price: Column | str = "unit_price", discount: Column | str = "discount",
             quantity: Column | str = "quantity") -> Column:
    """(unit_price - discount) * quantity, exact, as decimal(20,2).

    The discount is an amount per unit, not a rate.  decimal(10,2) minus
    decimal(10,2) is decimal(11,2); times an int it fits decimal(22,2), and
    every stored value fits decimal(20,2).
    """
    up = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    dc = F.col(discount) if isinstance(discount, str) else discount
    qt = F.col(quantity) if isinstance(quantity, str) else quantity
    return ((up - dc) * qt.cast("decimal(10,0)")).cast("decimal(20,2)")


def next_six_am(ts: Column | str) -> Column:
    """The first 06:00:00 strictly after ``ts`` (wall clock, no zone).

    Shift back six hours, take the calendar day, and go to 06:00 of the day
    after: 05:59:59 gives 06:00 the same day, 06:00:00 gives 06:00 the next.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    day = F.to_date(t - F.expr("INTERVAL 6 HOURS"))
    return day.cast("timestamp_ntz") + F.expr("INTERVAL 30 HOURS")


_WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def strip_ws(col: Column) -> Column:
    """Python's str.strip(): remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, "^" + _WS + "+|" + _WS + "+$", "")


def normalized(text: Column) -> Column:
    """Lower-cased text with outer white space removed, as keyword rules read it."""
    return strip_ws(F.lower(text))


def contains_any(col: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | col.contains(w)
    return cond


def keyword_label(col: Column, rules: list[tuple[str, list[str]]], default: str) -> Column:
    """First rule whose keyword occurs in ``col`` gives the label."""
    expr = None
    for label, words in rules:
        cond = contains_any(col, words)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


# Characters that JSON strings escape: line feeds and tabs by short name, the
# other control characters as \u00XX (lower-case hex).
_CONTROL = {chr(code): f"\\u{code:04x}" for code in range(32)} | {"\n": "\\n", "\t": "\\t"}


def json_string(col: Column) -> Column:
    """A string column rendered as a JSON string literal (null stays SQL null)."""
    out = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    for raw, escaped in _CONTROL.items():
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return F.concat(F.lit('"'), out, F.lit('"'))


def python_timestamp_text(col: Column) -> Column:
    """str(datetime): 'YYYY-MM-DD HH:MM:SS', plus '.ffffff' only when micros are set."""
    base = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(col, "SSSSSS")
    return F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))


def json_value(col: Column, kind: str) -> Column:
    """One JSON value: 'number', 'string', 'timestamp' (as string) or 'decimal' (as string)."""
    if kind == "number":
        text = col.cast("string")
    elif kind == "string":
        text = json_string(col)
    elif kind == "timestamp":
        text = json_string(python_timestamp_text(col))
    elif kind == "decimal":
        text = json_string(col.cast("string"))
    else:
        raise ValueError(kind)
    return F.coalesce(text, F.lit("null"))


def json_object(fields: list[tuple[str, Column, str]]) -> Column:
    """A JSON object with keys in the given order and separators ', ' and ': '."""
    parts = []
    for i, (key, col, kind) in enumerate(fields):
        prefix = ("{" if i == 0 else ", ") + '"' + key + '": '
        parts += [F.lit(prefix), json_value(col, kind)]
    parts.append(F.lit("}"))
    return F.concat(*parts)


def like_contains(value: Column, text: Column) -> Column:
    """value ILIKE '%' || text || '%', with '%' and '_' in text as wildcards.

    A backslash escapes the next character as in PostgreSQL; a trailing
    lone backslash is taken literally.
    """
    return contains_needle(F.lower(value), like_needle(text))


def like_needle(text: Column) -> Column:
    """The part of :func:`like_contains` that depends on the text only, for use once per text."""
    return F.lower(_escape_backslashes(text))


def contains_needle(lowered: Column, needle: Column) -> Column:
    """Whether a lower-case value contains a :func:`like_needle`; only wildcards need a pattern match."""
    wild = needle.contains("%") | needle.contains("_") | needle.contains("\\")
    return (F.when(wild, F.like(lowered, F.concat(F.lit("%"), needle, F.lit("%"))))
            .otherwise(F.contains(lowered, needle)))


def _escape_backslashes(text: Column) -> Column:
    # Spark rejects '\' before an ordinary character; PostgreSQL drops the
    # backslash there.  Rewrite '\x' as 'x' unless x is '%', '_' or '\'.
    cleaned = F.regexp_replace(text, r"\\([^%_\\])", "$1")
    return F.regexp_replace(cleaned, r"\\$", r"\\\\")
