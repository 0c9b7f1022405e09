"""Chat formatting: records of many layouts become canonical turns, then one training text each.

A record's layout is known by a fingerprint: the hash of its nested field paths, as far as any mapping
uses them, so that an id or a name beside them does not matter. For each known fingerprint there is a
declared mapping to turns, an array of (role, text). A ``system`` text beside them becomes the first turn.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from threatlens.llm.storage import map_batches

TURNS = "array<struct<role: string, text: string>>"

_SPEAKERS = "map('human', 'user', 'gpt', 'assistant', 'bot', 'assistant')"
LAYOUTS = {
    "role string, text string": "array(named_struct('role', r.role, 'text', r.text))",
    "prompt string, completion string":
        "array(named_struct('role', 'user', 'text', r.prompt), named_struct('role', 'assistant', 'text', r.completion))",
    "prompt string, response string":
        "array(named_struct('role', 'user', 'text', r.prompt), named_struct('role', 'assistant', 'text', r.response))",
    "instruction string, output string":
        "array(named_struct('role', 'user', 'text', r.instruction), named_struct('role', 'assistant', 'text', r.output))",
    "instruction string, input string, output string":
        "array(named_struct('role', 'user', 'text', concat_ws('\\n', r.instruction, nullif(r.input, ''))), "
        "named_struct('role', 'assistant', 'text', r.output))",
    "messages array<struct<role: string, content: string>>":
        "transform(r.messages, m -> named_struct('role', m.role, 'text', m.content))",
    "conversations array<struct<`from`: string, value: string>>":
        f"transform(r.conversations, m -> named_struct('role', coalesce({_SPEAKERS}[m.`from`], m.`from`), 'text', m.value))",
}
"""The fields of each known layout, and the SQL expression that makes turns of a record ``r``."""

CONTROL = ["<|", "|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]"]
"""Strings that chat models read as marks. Inside a text a backslash parts each after its first
character, and backslashes are doubled."""

_OPEN, _BETWEEN, _CLOSE = "<|", "|>", "</s>"
_MARK = "([<|\\[])(?=" + "|".join(sorted({"".join(f"\\{c}" if not c.isalnum() else c for c in mark[1:]) for mark in CONTROL})) + ")"


def field_paths(kind: DataType, at: str = "") -> Iterator[str]:
    """Paths of all fields that hold values; ``[]`` stands for any element of an array."""
    if isinstance(kind, StructType):
        for field in kind.fields:
            yield from field_paths(field.dataType, f"{at}.{field.name}" if at else field.name)
    elif isinstance(kind, ArrayType):
        yield from field_paths(kind.elementType, f"{at}[]")
    else:
        yield at


def _value_paths(value: object, at: str = "") -> Iterator[str]:
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from _value_paths(inner, f"{at}.{name}" if at else name)
    elif isinstance(value, list):
        for inner in value:
            yield from _value_paths(inner, f"{at}[]")
    else:
        yield at


def used_paths() -> set[str]:
    """Paths of all fields that some mapping uses."""
    return {path for fields in LAYOUTS for path in field_paths(StructType.fromDDL(fields))}


def fingerprint(paths: Iterable[str], used: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(used.intersection(paths))).encode()).hexdigest()


def known_layouts() -> dict[str, tuple[str, str]]:
    """Fields and mapping of each known layout by its fingerprint; the mapping takes ``r.system`` as well."""
    system = "if(r.system is null, array(), array(named_struct('role', 'system', 'text', r.system)))"
    used = used_paths()
    return {fingerprint(field_paths(StructType.fromDDL(fields)), used): (f"{fields}, system string", f"concat({system}, {turns})")
            for fields, turns in LAYOUTS.items()}


def table_turns(table: DataFrame, keys: list[str]) -> DataFrame:
    """The keys and ``turns`` of a table whose other columns have one of the known layouts, or more columns."""
    fields = StructType([f for f in table.schema.fields if f.name not in keys])
    layout = known_layouts().get(fingerprint(field_paths(fields), used_paths()))
    if layout is None:
        raise ValueError(f"no mapping for the fields {sorted(set(field_paths(fields)))}")
    columns = [F.col(f"`{f.name}`") for f in fields]
    if "system" not in fields.names:
        columns.append(F.lit(None).cast("string").alias("system"))
    record = table.select(*keys, F.struct(*columns).alias("r"))
    return record.select(*keys, F.expr(layout[1]).cast(TURNS).alias("turns"))


def record_turns(records: DataFrame, keys: list[str], column: str = "record") -> DataFrame:
    """The keys and ``turns`` of JSON records of mixed layouts.

    ``turns`` is null where the text is null, no JSON object or of an unknown layout, such as one without
    any message.
    """
    used = used_paths()

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(column).to_pylist():
                try:
                    value = json.loads(text) if text else None
                except ValueError:
                    value = None
                found.append(fingerprint(_value_paths(value), used) if isinstance(value, dict) else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, "layout"])

    chosen = records.select(*keys, column)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema)
    rows = map_batches(chosen, marked, f"{schema}, layout string")
    turns = F.lit(None).cast(TURNS)
    for mark, (fields, mapping) in known_layouts().items():
        rows = rows.withColumn(f"layout_{mark}", F.when(F.col("layout") == mark, F.from_json(column, fields)))
        made = F.expr(f"transform(array(layout_{mark}), r -> {mapping})[0]")
        turns = F.when(F.col("layout") == mark, made.cast(TURNS)).otherwise(turns)
    return rows.select(*keys, turns.alias("turns"))


def join_turns(rows: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key with the turns of all its rows, by ``order``, then role, then text.

    Rows without an order come first; repeated rows stay. A conversation becomes one training text,
    so its turns are gathered in one row.
    """
    parts = F.sort_array(F.collect_list(F.struct(F.col(order).alias("at"), "turns")))
    return rows.groupBy(key).agg(F.flatten(F.transform(parts, lambda p: p["turns"])).alias("turns"))


def _escape(text: Column) -> Column:
    doubled = F.regexp_replace(F.coalesce(text, F.lit("")), r"\\", r"\\\\")
    return F.regexp_replace(doubled, _MARK, r"$1\\")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Replace ``turns`` by ``formatted`` text and ``loss_spans``.

    A turn is written ``<|role|>text</s>``; null roles and texts count as empty. A loss span is the
    place (first character from 0, and length) of an assistant's text in the formatted text.
    """
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(_OPEN), _escape(t["role"]), F.lit(_BETWEEN)).alias("head"), _escape(t["text"]).alias("body"),
        F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learn")))
    rows = conversations.withColumn("parts", parts)
    spans = F.aggregate(
        "parts",
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["head"]) + F.length(p["body"]) + len(_CLOSE)).alias("at"),
            F.when(p["learn"], F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length")))))
            .otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(_CLOSE))), "")
    return rows.withColumns({"formatted": text, "loss_spans": spans}).drop("parts", "turns")


def read_turns(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` and ``loss_texts``, read back from ``formatted`` and ``loss_spans``."""
    pieces = F.filter(F.split("formatted", _CLOSE), lambda p: p != "")
    turns = F.transform(pieces, lambda p: F.struct(
        _unescape(F.substring_index(F.substr(p, F.lit(len(_OPEN) + 1)), _BETWEEN, 1)).alias("role"),
        _unescape(F.substr(p, F.position(F.lit(_BETWEEN), p) + len(_BETWEEN))).alias("text")))
    texts = F.transform("loss_spans", lambda s: _unescape(F.substr("formatted", s["start"] + 1, s["length"])))
    return formatted.withColumns({"turns": turns, "loss_texts": texts})
