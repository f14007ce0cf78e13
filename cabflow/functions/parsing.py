"""Strict conversion of feed text into typed columns.

Spark's CSV reader is lenient: it trims doubles, accepts ``1d`` or hex
floats and falls back to a permissive timestamp parser that takes dates
without times.  Feed fields must instead match exact layouts, so every field
is read as text and converted here with a regular expression guard and a
``try_`` conversion; anything else becomes null.  All of it is JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.schema import TRIP_COLUMNS, trip_type

# yyyy-MM-dd HH:mm:ss, or yyyy-MM-ddTHH:mm:ss with an optional trailing Z.
FEED_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}Z?)\z"
# yyyy-MM-dd HH:mm:ss with an optional fraction of one to six digits.
FRACTION_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# Optional minus sign and digits.
INTEGER_PATTERN = r"^-?\d+\z"
# Decimal text: optional sign, digits with optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def feed_timestamp(text: Column) -> Column:
    """Feed time text as a UTC timestamp; invalid layouts or dates give null."""
    normalized = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")
    return F.when(
        text.rlike(FEED_TIMESTAMP_PATTERN),
        F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def fraction_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f]`` (one to six fraction digits) as UTC, else null."""
    return F.when(
        text.rlike(FRACTION_TIMESTAMP_PATTERN),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")),
    )


def strict_int(text: Column) -> Column:
    """Digits with an optional minus sign that fit in 32 bits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(T.IntegerType()))


def strict_long(text: Column) -> Column:
    """Digits with an optional minus sign that fit in 64 bits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(T.LongType()))


def strict_double(text: Column, allow_nan: bool = False) -> Column:
    """Decimal text (sign, fraction, exponent) as a double, else null.

    ``allow_nan`` also accepts the exact text ``NaN``, which is how Spark's
    CSV writer spells a NaN; it is used to read back files this library wrote.
    """
    ok = text.rlike(DECIMAL_PATTERN)
    if allow_nan:
        ok = ok | (text == F.lit("NaN"))
    return F.when(ok, text.try_cast(T.DoubleType()))


def typed_field(name: str, text: Column, allow_nan: bool = False) -> Column:
    """Convert one trip field from text to its schema type, strictly."""
    kind = trip_type(name)
    blank_as_null = F.when(text != F.lit(""), text)
    if isinstance(kind, T.StringType):
        return blank_as_null
    if isinstance(kind, T.TimestampType):
        return feed_timestamp(blank_as_null)
    if isinstance(kind, T.IntegerType):
        return strict_int(blank_as_null)
    if isinstance(kind, T.DoubleType):
        return strict_double(blank_as_null, allow_nan)
    raise TypeError(f"no parser for {name}: {kind}")


def field_is_bad(name: str, text: Column) -> Column:
    """True when a present, non-empty field cannot hold its column's type."""
    kind = trip_type(name)
    if isinstance(kind, T.StringType):
        return F.lit(False)
    present = text.isNotNull() & (text != F.lit(""))
    return present & typed_field(name, text).isNull()


def once(*cols: Column) -> Column:
    """A generator emitting ``cols`` once per row, computed exactly once.

    Catalyst inlines projected expressions into every later filter and
    projection that uses them, so a costly parse (a regex, a split) would run
    once per use.  Predicates are never pushed below a generator's output,
    and ``inline`` of a one-element array is a cheap, code-generated
    generator, so the values leave it materialized.
    """
    return F.inline(F.array(F.struct(*cols)))


def split_fields(line: Column) -> Column:
    """Split a raw feed line at every comma, keeping empty trailing fields."""
    return F.split(line, ",", -1)


def trip_fields_from_array(fields: Column, allow_nan: bool = False) -> list[Column]:
    """The 17 typed trip columns from an array of field texts.

    Missing trailing fields are null (``get`` is null past the end) and fields
    after the 17th are ignored.
    """
    return [
        typed_field(name, F.get(fields, i), allow_nan).alias(name)
        for i, name in enumerate(TRIP_COLUMNS)
    ]


def trip_fields_from_text_columns(allow_nan: bool = False) -> list[Column]:
    """The 17 typed trip columns from 17 text columns of the same names."""
    return [typed_field(name, F.col(name), allow_nan).alias(name) for name in TRIP_COLUMNS]
