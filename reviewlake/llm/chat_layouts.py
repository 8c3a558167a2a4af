"""Turn chat records of many layouts into canonical turns, and turns into training text.

The layout of a record is told by a fingerprint: a hash of all its nested field paths. Each known
fingerprint selects a mapping that says, as data, where roles and texts are. Turns are then written
with a template that marks their ends, and control strings inside texts are escaped so that they can
be restored exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"  # whose texts a model is trained on

TURNS = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))
RANGES = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))


@dataclass(frozen=True)
class Mapping:
    """Where a layout keeps its turns.

    A layout with a list of messages names the list (``each``) and the fields for role and text;
    ``roles`` translates its role names. Any other layout gives ``turns``: pairs of a role and the
    fields whose texts, if any, make up that turn, joined by a blank line.
    """

    name: str
    paths: tuple[str, ...]
    each: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict)
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()


MAPPINGS = (
    Mapping("messages", ("messages[].content", "messages[].role"), "messages", "role", "content"),
    Mapping(
        "exchanges", ("conversations[].from", "conversations[].value"), "conversations", "from", "value",
        {"human": "user", "gpt": "assistant"},
    ),
    Mapping("prompt", ("prompt", "response"), turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Mapping(
        "instruction", ("input", "instruction", "output"),
        turns=(("user", ("instruction", "input")), ("assistant", ("output",))),
    ),
)


def field_paths(value: Any, prefix: str = "") -> set[str]:
    """The paths of all leaves: ``a.b`` for nested objects, ``a[].b`` for objects in lists.

    Dots, brackets and backslashes in a field's own name get a backslash.
    """
    if isinstance(value, dict) and value:
        names = {k: re.sub(r"([\\.\[\]])", r"\\\1", k) for k in value}
        inner = (field_paths(v, f"{prefix}.{names[k]}" if prefix else names[k]) for k, v in value.items())
    elif isinstance(value, list) and value:
        inner = (field_paths(v, f"{prefix}[]") for v in value)
    else:
        return {prefix}
    return set().union(*inner)


def layout_fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    """Hash of a set of field paths; their order and the values do not matter."""
    return hashlib.sha256("\n".join(sorted(paths)).encode(errors="surrogatepass")).hexdigest()


def _text(value: Any) -> str:
    """A role or text as stored in a record; halves of broken surrogate pairs become U+FFFD."""
    if value is not None and not isinstance(value, str):
        raise TypeError("roles and texts must be strings")
    return re.sub("[\ud800-\udfff]", "\ufffd", value or "")


def canonical_turns(record: dict, mapping: Mapping) -> list[dict[str, str]]:
    """The turns of a record with the layout of ``mapping``. Missing texts and roles are empty.

    Raises ``TypeError`` if a role or text is no string.
    """
    if mapping.each:
        rows = [(_text(row.get(mapping.role)), _text(row.get(mapping.text))) for row in record[mapping.each]]
        return [{"role": mapping.roles.get(role, role), "text": text} for role, text in rows]
    filled = [(role, [_text(record[name]) for name in names]) for role, names in mapping.turns]
    return [{"role": role, "text": "\n\n".join(filter(None, texts))} for role, texts in filled]


def with_turns(records: DataFrame, column: str, mappings: tuple[Mapping, ...] = MAPPINGS) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` to rows whose ``column`` is a JSON object.

    Records of an unknown layout keep their fingerprint, so that a mapping can be added for them;
    their ``layout`` and ``turns`` are null. So it is if a role or text is no string. Text that is
    no JSON object, or nested too deeply to be read, has null in all three.
    """
    known = {layout_fingerprint(m.paths): m for m in mappings}
    at = records.columns.index(column)
    added = [T.StructField("fingerprint", T.StringType()), T.StructField("layout", T.StringType()), T.StructField("turns", TURNS)]
    schema = T.StructType([*records.schema.fields, *added])

    def convert(text: str | None) -> tuple[str | None, str | None, list | None]:
        try:
            record = json.loads(text or "")
            if not isinstance(record, dict):
                return None, None, None
            fingerprint = layout_fingerprint(field_paths(record))
        except (ValueError, RecursionError):
            return None, None, None
        mapping = known.get(fingerprint)
        try:
            return (fingerprint, mapping.name, canonical_turns(record, mapping)) if mapping else (fingerprint, None, None)
        except TypeError:
            return fingerprint, None, None

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            prints, layouts, turns = zip(*map(convert, batch.column(at).to_pylist())) if batch.num_rows else ((), (), ())
            columns = [pa.array(prints, pa.string()), pa.array(layouts, pa.string()), pa.array(turns, kind)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.fieldNames())

    return records.mapInArrow(add, schema)


def escape(text: str) -> str:
    """Break up every ``<|`` with a backslash, and lengthen those that look broken up already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape`` exactly."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turns(turns: list[dict[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The turns as one text, and the ranges of it that a model learns from (in code points)."""
    pieces, learned, at = [], [], 0
    for turn in turns:
        head = f"{TURN_START}{escape(json.dumps(turn['role'], ensure_ascii=False)[1:-1])}\n"
        body = escape(turn["text"])
        if turn["role"] == LEARNED_ROLE:
            learned.append({"start": at + len(head), "stop": at + len(head) + len(body)})
        pieces += [head, body, f"{TURN_END}\n"]
        at += len(head) + len(body) + len(TURN_END) + 1
    return "".join(pieces), learned


def read_turns(formatted: str) -> list[dict[str, str]]:
    """The turns of a text that ``format_turns`` wrote."""
    turns = []
    for part in formatted.split(TURN_START)[1:]:
        role, _, text = part.removesuffix(f"{TURN_END}\n").partition("\n")
        turns.append({"role": json.loads(f'"{unescape(role)}"'), "text": unescape(text)})
    return turns


def with_formatted(chats: DataFrame) -> DataFrame:
    """Add ``formatted`` and the ranges ``learned`` to rows with ``turns``; null turns give null."""
    at = chats.columns.index("turns")
    schema = T.StructType([*chats.schema.fields, T.StructField("formatted", T.StringType()), T.StructField("learned", RANGES)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            done = [(None, None) if turns is None else format_turns(turns) for turns in batch.column(at).to_pylist()]
            columns = [pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], kind)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.fieldNames())

    return chats.mapInArrow(add, schema)


def with_restored(formatted: DataFrame) -> DataFrame:
    """Add what can be read back from ``formatted`` and ``learned``: ``turns`` and ``learned_text``."""
    text, ranges = formatted.columns.index("formatted"), formatted.columns.index("learned")
    schema = T.StructType([*formatted.schema.fields, T.StructField("turns", TURNS), T.StructField("learned_text", T.StringType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts = batch.column(text).to_pylist()
            turns = [None if t is None else read_turns(t) for t in texts]
            learned = [
                None if t is None else "".join(unescape(t[r["start"] : r["stop"]]) for r in own)
                for t, own in zip(texts, batch.column(ranges).to_pylist())
            ]
            columns = [pa.array(turns, kind), pa.array(learned, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.fieldNames())

    return formatted.mapInArrow(add, schema)


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def chat_report(records: DataFrame, key: str, column: str) -> DataFrame:
    """Format chat records and describe what the formatted texts hold when read back.

    One row per record: its key, ``n_turns``, ``turns_sha256`` (of role, line break, text and line
    break of each turn), ``loss_chars`` and ``loss_sha256`` (of the texts a model learns from),
    ``formatted_chars`` and ``layout``.
    """
    formatted = with_formatted(with_turns(records, column)).select(key, "layout", "formatted", "learned")
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return with_restored(formatted).select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        _digest(F.array_join(told, "")).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"),
        _digest(F.col("learned_text")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )
