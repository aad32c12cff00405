"""Scalar column expressions.

All of them are compositions of ``pyspark.sql.functions`` and stay inside
whole-stage code generation. They are written to give the same answer whether
or not the session runs in ANSI mode: casts are ``try_cast`` behind a regular
expression guard, so bad text turns into the documented default, never an error.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integer text: optional spaces around an optional sign and ASCII digits.
INTEGER_TEXT = r"\A *[+-]?[0-9]+ *\z"
# Decimal number text: sign, digits, optional fraction, optional exponent (its leading zeros apart).
DECIMAL_PARTS = r"\A([+-]?)([0-9]+)(?:\.([0-9]*))?(?:[eE]([+-]?0*[0-9]{1,3}))?\z"
# A strict calendar date: four-digit year, two-digit month and day.
ISO_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

DEFAULT_RELEASE_DATE = _dt.date(1900, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def trim_spaces(c: Column | str) -> Column:
    """Trim the space character (U+0020) from both ends; tabs and no-break spaces stay."""
    return F.btrim(_col(c), F.lit(" "))


def default_if_null(c: Column | str, value) -> Column:
    """Replace null (but not the empty string) with a constant."""
    return F.coalesce(_col(c), F.lit(value))


def int_text(c: Column | str, bits: int = 32) -> Column:
    """Integer text to INT (``bits=32``) or BIGINT (``bits=64``); null otherwise.

    ``'57'`` and ``' 57 '`` parse; ``''``, ``'None'``, ``'7.5'`` and values
    outside the type's range give null.
    """
    c = _col(c)
    target = "int" if bits == 32 else "bigint"
    return F.when(c.rlike(INTEGER_TEXT), trim_spaces(c).try_cast(target))


def text(c: Column | str) -> Column:
    """Any value as text; numbers as plain decimal digits, nulls stay null."""
    return _col(c).cast("string")


def thousands_label(c: Column | str, sep: str = ".") -> Column:
    """Follower count as display text with ``sep`` between groups of three digits.

    A decimal number (spaces around it ignored) is rounded half to even to a
    whole number: ``'1234567'`` gives ``'1.234.567'``. It is rounded and grouped as
    text, so no number is too large or too fine. Anything else gives ``'0'``, as
    does an exponent of more than three digits.
    """
    def placed(p: Column) -> Column:
        exponent = F.coalesce(p["exponent"].try_cast("int"), F.lit(0))
        # all digits, with so many zeros around them that the point falls inside
        digits = F.concat(F.repeat(F.lit("0"), 1 - exponent - F.length(p["whole"])), p["whole"], p["fraction"],
                          F.repeat(F.lit("0"), exponent - F.length(p["fraction"])))
        return F.struct(digits.alias("digits"), F.greatest(F.length(p["whole"]) + exponent, F.lit(1)).alias("point"))

    def rounded(d: Column) -> Column:
        kept = F.substring(d["digits"], F.lit(1), d["point"])
        rest = F.substring(d["digits"], d["point"] + 1, F.length(d["digits"]))
        up = rest.rlike("^([6-9]|5.*[1-9])") | (rest.rlike("^50*$") & kept.rlike("[13579]$"))
        return F.when(up, _once(F.concat(F.lit("0"), kept), one_more)).otherwise(kept)

    def one_more(padded: Column) -> Column:
        # the last digit below nine grows, and the nines behind it become zeros
        nines = F.length(F.regexp_extract(padded, "9*$", 0))
        grown = F.length(padded) - nines
        return F.concat(F.substring(padded, F.lit(1), grown - 1), (F.substring(padded, grown, F.lit(1)).try_cast("int") + 1).cast("string"),
                        F.repeat(F.lit("0"), nines))

    def label(p: Column) -> Column:
        number = F.regexp_replace(_once(_once(p, placed), rounded), "^0+(?=[0-9])", "")
        return _once(number, lambda n: F.concat(
            F.when((p["sign"] == "-") & (n != "0"), "-").otherwise(""),
            F.replace(F.reverse(F.regexp_replace(F.reverse(n), "([0-9]{3})(?=[0-9])", "$1,")), F.lit(","), F.lit(sep))))

    c = trim_spaces(c)
    parts = F.struct(*(F.regexp_extract(c, DECIMAL_PARTS, i + 1).alias(name)
                       for i, name in enumerate(("sign", "whole", "fraction", "exponent"))))
    return F.when(c.rlike(DECIMAL_PARTS), _once(parts, label)).otherwise(F.lit("0"))


def parse_release_date(c: Column | str, default: _dt.date | None = DEFAULT_RELEASE_DATE) -> Column:
    """Strict ``yyyy-MM-dd`` text to DATE, else ``default`` (1900-01-01).

    Year-only (``'1999'``), month-only (``'1999-07'``) and unpadded
    (``'1999-7-4'``) dates, surrounding spaces and impossible days all default.
    """
    c = _col(c)
    parsed = F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default))


def duration_label(c: Column | str) -> Column:
    """Milliseconds as ``m:ss``: minutes without hours, seconds truncated.

    ``'215999'`` gives ``'3:35'``, ``'3600000'`` gives ``'60:00'``; negative,
    fractional or missing text gives ``'0:00'``.
    """
    ms = int_text(c, bits=64)
    label = F.concat(
        F.floor(ms / 60000).cast("bigint").cast("string"),
        F.lit(":"),
        F.lpad(F.floor((ms % 60000) / 1000).cast("bigint").cast("string"), 2, "0"),
    )
    return F.when(ms >= 0, label).otherwise(F.lit("0:00"))


def genre_tokens(c: Column | str) -> Column:
    """Split comma-joined genre text into pieces trimmed of spaces; ``''`` stays a piece."""
    return F.transform(F.split(_col(c), ","), lambda x: trim_spaces(x))


def join_tokens(c: Column | str, sep: str) -> Column:
    """Array of text to delimited text; a null or empty array gives ``''``."""
    return F.concat_ws(sep, _col(c))


def is_json_object(c: Column | str) -> Column:
    """True when the whole text is one JSON object; false for null, truncated or trailing text.

    The parser stops after the first value and takes single quotes unless told
    otherwise; wrapped in an array, anything behind the object shows. The text
    is read once, and its values are passed over rather than copied.
    """
    c = _col(c)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    objects = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<struct<id:string>>", strict)
    closed = c.endswith("}") | c.rlike(r"\}\s*\z")
    return F.coalesce(closed & (F.array_size(objects) == 1), F.lit(False))


def json_text(c: Column | str) -> Column:
    """A parsed JSON value as text when it is a JSON string, else null."""
    c = _col(c)
    return F.when(F.schema_of_variant(c) == "STRING", F.try_variant_get(c, "$", "string"))


def json_elements(c: Column | str, path: str, element: T.DataType) -> Column:
    """The elements of the array at ``path`` (names joined by dots) in a JSON object.

    One element of another type would void the whole array when it is parsed
    with a single schema. Only such a text is read once more, with each element
    on its own; the odd one then has null fields. Null elements stay null, and
    without an array the result is null.
    """
    def array_of(kind: T.DataType) -> Column:
        shape, names = T.ArrayType(kind), path.split(".")
        for name in reversed(names):
            shape = T.StructType([T.StructField(name, shape)])
        found = F.from_json(_col(c), shape)
        for name in names:
            found = found[name]
        return found

    return F.coalesce(array_of(element), F.transform(array_of(T.StringType()), lambda e: F.from_json(e, element)))


def round_half_up(c: Column | str) -> Column:
    """Round to a whole number, halves away from zero, as DOUBLE."""
    return F.round(_col(c), 0).cast("double")


def released_on_or_after(c: Column | str, as_of: _dt.date | str | None, days: int) -> Column:
    """``c >= as_of - days``: written as a range so it can reach a Parquet scan."""
    ref = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return _col(c) >= F.date_sub(ref, days)


def int_or_zero(c: Column | str) -> Column:
    """Integer text to INT, 0 when missing or not an integer."""
    return F.coalesce(int_text(c), F.lit(0))


def age_in_days(c: Column | str, as_of: _dt.date | str | None = None) -> Column:
    """Days from a date to ``as_of`` (default today); negative for future dates."""
    ref = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return F.datediff(ref, _col(c).cast("date"))


def round_metric(c: Column | str, mode: str = "half_up") -> Column:
    """Round to a whole number: ``half_up`` gives DOUBLE, ``ceil`` gives BIGINT."""
    if mode == "ceil":
        return F.ceil(_col(c)).cast("bigint")
    if mode == "half_up":
        return round_half_up(c)
    raise ValueError(f"unknown rounding mode: {mode}")


def field(c: Column | str, *path: str) -> Column:
    """A nested field of a parsed struct or map; null when any step is absent."""
    out = _col(c)
    for step in path:
        out = out[step]
    return out
