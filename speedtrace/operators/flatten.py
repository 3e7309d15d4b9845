"""Flatten nested JSON records to path-named leaves.

Spark's own parsers rewrite numbers (1.50 becomes 1.5), and its recursive queries stop at a fixed number of rows. Each
record is therefore walked in its task, whatever its size or depth, with numbers kept as written.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

class _Number(str):
    """A number's JSON text."""


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_int=_Number, parse_float=_Number, parse_constant=_refuse)


_TOKEN = re.compile(r'''[ \t\n\r]*(?:([][{},:])|("(?:[^"\\\x00-\x1f]|\\.)*"|-?[0-9][0-9.eE+-]*|true|false|null))''')


def _deep_value(text: str) -> object:
    """Decode JSON of any depth, token by token."""
    top: list = []
    around, name, due, at = [top], None, "value", 0
    while token := _TOKEN.match(text, at):
        at, (sign, scalar), inner = token.end(), token.groups(), around[-1]
        if due in ("name", "name or end") and scalar and scalar[0] == '"':
            name, due = _DECODER.decode(scalar), "colon"
        elif due in ("value", "value or end") and (scalar or sign in ("{", "[")):
            value = _DECODER.decode(scalar) if scalar else {} if sign == "{" else []
            if isinstance(inner, dict):
                inner[name] = value
            else:
                inner.append(value)
            if sign:
                around.append(value)
            due = {"{": "name or end", "[": "value or end"}.get(sign, "comma or end")
        elif sign == ":" and due == "colon":
            due = "value"
        elif sign == "," and due == "comma or end" and inner is not top:
            due = "name" if isinstance(inner, dict) else "value"
        elif sign == ("}" if isinstance(inner, dict) else "]") and due.endswith("end") and inner is not top:
            around.pop()
            due = "comma or end"
        else:
            raise ValueError(f"unexpected {token[0].strip()[:20]}")
    if len(around) > 1 or due != "comma or end" or text[at:].strip(" \t\n\r"):
        raise ValueError("not one JSON value")
    return top[0]


def json_leaves(text: str) -> Iterator[tuple[str, str | None]]:
    """(path, value) for each leaf of a JSON object; nothing if the text isn't exactly one object."""
    try:
        try:
            record = _DECODER.decode(text)
        except RecursionError:
            record = _deep_value(text)
    except ValueError:
        return
    waiting = [("", record)] if isinstance(record, dict) else []
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            waiting.extend((f"{path}.{name}" if path else name, v) for name, v in value.items())
        elif isinstance(value, list):
            waiting.extend((f"{path}[{i}]", v) for i, v in enumerate(value))
        else:
            yield path, str(value).lower() if isinstance(value, bool) else value


def _whole_characters(text: str | None) -> str | None:
    """Text with U+FFFD for each half of a character, which JSON can spell but UTF-8 can't."""
    try:
        text is None or text.encode()
    except UnicodeEncodeError:
        return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return text


def flatten_json(df: DataFrame, text: str, keys: Sequence[str]) -> DataFrame:
    """One row per leaf of each JSON object in column ``text``: ``keys``, ``path``, ``value``.

    Rows whose text is not one JSON object give nothing.  ``value`` is a
    string's content, a number's text as written, ``true``/``false``, or null
    for JSON null.  Of a repeated field name the last value counts."""
    rows = df.select(*[F.col(f"`{k}`") for k in keys], F.col(f"`{text}`").cast("string").alias("_text"))
    names, per_batch = list(keys), 50_000

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows_of(batch: pa.RecordBatch, found: list[tuple[int, str, str | None]]) -> pa.RecordBatch:
            at, paths, values = zip(*found) if found else ((), (), ())
            kept = batch.select(names).take(pa.array(at, pa.int64()))
            return pa.RecordBatch.from_arrays([*kept.columns, pa.array(map(_whole_characters, paths), pa.string()), pa.array(map(_whole_characters, values), pa.string())],
                                              [*names, "path", "value"])

        for batch in batches:
            found: list[tuple[int, str, str | None]] = []
            for i, record in enumerate(batch["_text"]):
                for path, value in json_leaves(record.as_py() or ""):
                    found.append((i, path, value))
                    if len(found) == per_batch:
                        yield rows_of(batch, found)
                        found = []
            yield rows_of(batch, found)

    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("path", T.StringType()), T.StructField("value", T.StringType())])
    return rows.mapInArrow(leaves, schema)
