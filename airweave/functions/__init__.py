"""Column expressions used across the library.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds outside this range cannot be held as nanosecond timestamps;
# such readings get a null timestamp instead of an error.
EPOCH_SECONDS_LIMIT = 9223372036

_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(**values: Column) -> Column:
    """``values`` as columns that are computed once a row, however often they are used.

    The optimizer copies an expression into every filter above it that uses its
    column.  It can't do so with the output of a generator, here one of a single row.
    """
    return F.inline(F.array(F.struct(*[v.alias(name) for name, v in values.items()])))


def city_slug(name: str | Column) -> Column:
    """Folder name of a city: lower case, each space turned into '_'.

    No trimming and no accent folding, so a trailing blank gives a trailing '_'.
    """
    return F.replace(F.lower(col(name)), F.lit(" "), F.lit("_"))


def batch_of(file_name: str | Column) -> Column:
    """File name without its final '.json'; null for any other name (case matters)."""
    fn = col(file_name)
    return F.when(fn.endswith(".json"), fn.substr(F.lit(1), F.length(fn) - 5))


def is_json_name(file_name: str | Column) -> Column:
    return col(file_name).endswith(".json")


def iso_date(text: str | Column) -> Column:
    """A 'YYYY-MM-DD' string as a DATE; anything else gives null."""
    t = col(text)
    return F.when(t.rlike(_ISO_DAY), F.call_function("try_to_date", t, F.lit("yyyy-MM-dd")))


def day_of_one_day_file(file_name: str | Column) -> Column:
    """The date a file named 'YYYY-MM-DD.json' covers, else null."""
    fn = col(file_name)
    return F.when(fn.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\.json$"), iso_date(F.substring(fn, 1, 10)))


def range_of_file(file_name: str | Column) -> tuple[Column, Column]:
    """First and last date of a file named 'full_<first>_<last>.json', else nulls."""
    fn = col(file_name)
    pattern = r"^full_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$"
    first = iso_date(F.regexp_extract(fn, pattern, 1))
    last = iso_date(F.regexp_extract(fn, pattern, 2))
    ok = fn.rlike(pattern)
    return F.when(ok, first), F.when(ok, last)


def no_nan(x: Column) -> Column:
    """NaN becomes null, so that averages skip it like a missing value."""
    return F.nanvl(x, F.lit(None).cast("double"))


def json_number(v: Column) -> Column:
    """A variant holding a JSON number or quoted decimal text, as a double.

    Booleans, other text, lists and objects give null, and so does NaN.  Quoted
    text counts only in decimal notation, not as ``5d``, ``0x1p3`` or ``inf``.
    """
    text = F.try_variant_get(v, "$", "string")
    other = (F.schema_of_variant(v) == F.lit("STRING")) & ~text.rlike(_DECIMAL)
    return no_nan(F.when(~F.coalesce(other, F.lit(False)), text.try_cast("double")))


def number_from_text(text: Column, v: Column) -> Column:
    """The same as ``json_number(v)`` where the text of ``v`` is at hand.

    The text tells nearly all values; ``v`` itself is looked at only to tell a bare
    Infinity from a quoted one.
    """
    bare = text.isin("Infinity", "-Infinity") & (F.schema_of_variant(v) == F.lit("DOUBLE"))
    return F.when(text.rlike(_DECIMAL) | bare, text.try_cast("double"))


def plain_number(text: Column) -> Column:
    """The text of a number in decimal notation, or of an infinite one, as a double; else null.

    The JSON parser puts quotes around the text of a number too large for a double.
    """
    bare = F.when(text.isin('"Infinity"', '"-Infinity"'), F.btrim(text, F.lit('"'))).otherwise(text)
    return F.when(text.rlike(_DECIMAL) | bare.isin("Infinity", "-Infinity"), bare.try_cast("double"))


def json_integer(v: Column) -> Column:
    """A variant holding an integral JSON number, as a bigint; else null."""
    kind = F.schema_of_variant(v)
    return F.when(kind == F.lit("BIGINT"), F.try_variant_get(v, "$", "bigint"))


def json_kind(v: Column) -> Column:
    """JSON kind of a variant value: number, text, null, nan, nested or boolean.

    A bare NaN is a double in the variant; the quoted text "NaN" is text.
    """
    kind = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(v.isNull() | (kind == F.lit("VOID")), F.lit("null"))
        .when(kind.startswith("ARRAY") | kind.startswith("OBJECT"), F.lit("nested"))
        .when((kind == F.lit("DOUBLE")) & (text == F.lit("NaN")), F.lit("nan"))
        .when(kind == F.lit("STRING"), F.lit("text"))
        .when(kind == F.lit("BOOLEAN"), F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


# Stands before the text of a number that ``numbers_as_text`` has quoted.
_NUMBER = "\uE000"


def numbers_as_text(body: Column) -> Column:
    """A JSON text with every number quoted and marked, so that parsing keeps it as written.

    Strings, and with them names, are matched first and stay as they are.
    """
    tokens = r'''("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'''
    parted = F.replace(F.regexp_replace(body, tokens, "$1\x01$2\x01"), F.lit("\x01\x01"), F.lit(""))
    return F.regexp_replace(parted, "\x01([^\x01]*)\x01", f'"{_NUMBER}$1"')


def json_text(v: Column, written: Column) -> Column:
    """Text form of a JSON cell: number text, string content, compact JSON of a
    list or object; '' for null, NaN or a missing cell.

    ``written`` is the cell's text in a body changed by ``numbers_as_text``, since
    a variant tells 1.50 and 15e-1 no longer apart.
    """
    kind = json_kind(v)
    nested = F.regexp_replace(written, f'"{_NUMBER}([^"]*)"', "$1")
    text = F.when(kind == "nested", nested).when(kind == "number", F.ltrim(written, F.lit(_NUMBER))).otherwise(written)
    return F.when(kind.isin("null", "nan"), F.lit("")).otherwise(F.coalesce(text, F.lit("")))


def round3(x: Column) -> Column:
    """Round half to even at 3 decimals by scaling: rint(x * 1000) / 1000.

    Adding 0.0 turns a negative zero into 0.0.
    """
    return F.rint(x * F.lit(1000.0)) / F.lit(1000.0) + F.lit(0.0)


def epoch_to_timestamp(dt: str | Column) -> Column:
    """Epoch seconds to a UTC timestamp; null, or out of range, gives null."""
    d = col(dt)
    return F.when(
        d.between(-EPOCH_SECONDS_LIMIT, EPOCH_SECONDS_LIMIT), F.timestamp_seconds(d)
    )


def utc_midnight_epoch(day: str | Column) -> Column:
    """Epoch seconds of a date's UTC midnight, independent of the session zone."""
    return F.unix_date(col(day)).cast("bigint") * F.lit(86400)


def iso_text(day: str | Column) -> Column:
    return F.date_format(col(day), "yyyy-MM-dd")
