"""Decoding JSON message text.

Message values arrive as bytes that should hold one UTF-8 JSON object.  Two
decodings are used, both single-pass and built in:

* ``json_map`` parses an object into ``map<string,string>``.  Spark renders
  each value the way the point and document formats need it: strings as
  their content, integers as digits, other numbers as Java prints doubles,
  objects and lists as compact JSON in their original field order, and JSON
  null as null.  A value that is not one JSON object gives null.
* ``json_variant_map`` parses into ``map<string,variant>`` where a rule
  depends on the JSON type of a field (a JSON integer rather than a digit
  string, a string rather than a number).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from speedtrace.functions.numbers import STRICT_INTEGER

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: Column | str) -> Column:
    """Message bytes as text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def last_values(fields: Column) -> Column:
    """A parsed object with each name once; of a repeated name the last value counts."""
    names = F.array_distinct(F.map_keys(fields))
    last = F.transform(names, lambda n: F.element_at(
        F.map_values(fields), (F.size(fields) - F.array_position(F.reverse(F.map_keys(fields)), n) + 1).cast("int")))
    return F.when(F.size(names) == F.size(fields), fields).otherwise(F.map_from_arrays(names, last))


END = "end of text"
STRICT = {"allowSingleQuotes": "false"}


def closed_list(items: Column, text: Column) -> tuple[Column, Column]:
    """JSON items as a list with one more object behind them, and the value that its field ``end of text`` has.

    Spark's parser stops after the first complete value. Only if the list is read up to this object was there nothing
    else in the text; its value is a hash of the text, so that no text can hold it by chance."""
    mark = F.xxhash64(text).cast("string")
    return F.concat(F.lit("["), items, F.lit(f'{{"{END}":"'), mark, F.lit('"}]')), mark


def _whole(text: Column, element: str, end: Callable[[Column], Column], value: Callable[[Column], Column] = lambda v: v) -> Column:
    """The value of a text that is exactly one JSON object; null for any other text."""
    listed, mark = closed_list(F.concat(text, F.lit(",")), text)
    found = F.from_json(listed, f"array<{element}>", STRICT)
    return F.transform(F.array(found), lambda f: F.when((F.size(f) == 2) & (end(f[1]) == mark), value(f[0])))[0]


def json_record(text: Column | str, fields: str) -> Column:
    """Parse one JSON object into a struct of the declared fields; null if not an object."""
    return _whole(_col(text), f"struct<{fields}, `{END}`: string>", lambda last: last[END])


def json_map(text: Column | str) -> Column:
    """Parse one JSON object into ``map<string,string>`` of rendered values; null if not an object."""
    return _whole(_col(text), "map<string,string>", lambda last: last[END], last_values)


def json_variant_map(text: Column | str) -> Column:
    """Parse one JSON object into ``map<string,variant>``; null if not an object."""
    return _whole(_col(text), "map<string,variant>", lambda last: F.try_variant_get(last[END], "$", "string"), last_values)


def json_groups(text: Column | str, names: tuple[str, ...]) -> Column:
    """A struct with each named field as ``map<string,string>``, null unless the field is an object."""
    return F.from_json(_col(text), ", ".join(f"{n} map<string,string>" for n in names))


def json_type(v: Column | str) -> Column:
    """JSON type name of a variant value (``BIGINT``, ``STRING``, ``OBJECT<...>``, ``VOID`` ...)."""
    return F.schema_of_variant(_col(v))


def is_json_integer(v: Column | str) -> Column:
    """True when the variant holds a JSON integer that fits 64 bits."""
    return F.coalesce(json_type(v).isin(*INTEGER_TYPES), F.lit(False))


def is_json_string(v: Column | str) -> Column:
    """True when the variant holds a JSON string."""
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def json_long(v: Column | str) -> Column:
    """The value of a JSON integer, else null (digit strings do not count)."""
    return F.when(is_json_integer(v), F.try_variant_get(_col(v), "$", "bigint"))


def json_strict_long(v: Column | str) -> Column:
    """A JSON integer, or a string of an optional sign and digits, as a 64-bit integer; else null."""
    c = _col(v)
    text = F.try_variant_get(c, "$", "string")
    return F.when(is_json_integer(c), F.try_variant_get(c, "$", "bigint")).when(
        is_json_string(c) & text.rlike(STRICT_INTEGER), text.try_cast("bigint")
    )


def variant_text(v: Column | str) -> Column:
    """Render a scalar variant as text: strings as content, integers as digits,
    other numbers as Java prints doubles; null for JSON null.  Objects and
    lists are compact JSON (keys in sorted order)."""
    c = _col(v)
    t = json_type(c)
    return (
        F.when(c.isNull() | (t == "VOID"), F.lit(None).cast("string"))
        .when(t.isin(*INTEGER_TYPES) | t.rlike(r"^DECIMAL\([0-9]+,0\)$"), F.try_variant_get(c, "$", "string"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.try_variant_get(c, "$", "double").cast("string"))
        .when(t.isin("STRING", "BOOLEAN"), F.try_variant_get(c, "$", "string"))
        .otherwise(F.to_json(c))
    )
