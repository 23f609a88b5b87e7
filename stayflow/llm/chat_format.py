"""Chat records of different layouts as one training format.

A record's layout is recognised by a fingerprint: a hash of the nested field paths that are
filled in.  The fingerprint selects a declarative mapping from fields to turns, so a table may mix
prompt-and-response, instruction and message records.

The template writes each turn as ``<|turn|>role<|text|>text<|end|>``.  A backslash stands before
every backslash and every ``|`` after ``<`` inside roles and texts, so no text can contain a
marker and the records can be read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Fields:
    """One turn with a fixed role, its text taken from fields that are joined by a blank line."""

    role: str
    paths: tuple[str, ...]


@dataclass(frozen=True)
class Messages:
    """A list of messages with a role and a text field; known role names are put into ours."""

    path: str
    role: str
    text: str
    names: dict[str, str] = field(default_factory=dict, hash=False)


@dataclass(frozen=True)
class Layout:
    name: str
    turns: tuple[Fields | Messages, ...]

    @property
    def paths(self) -> list[str]:
        """The field paths that a record of this layout fills in."""
        out = []
        for t in self.turns:
            out += t.paths if isinstance(t, Fields) else (f"{t.path}[].{t.role}", f"{t.path}[].{t.text}")
        return sorted(out)


SHARED = {"human": "user", "gpt": "assistant", "bot": "assistant"}
LAYOUTS = (
    Layout("messages", (Messages("messages", "role", "content"),)),
    Layout("conversations", (Messages("conversations", "from", "value", SHARED),)),
    Layout("prompt", (Fields("user", ("prompt",)), Fields("assistant", ("response",)))),
    Layout("completion", (Fields("user", ("prompt",)), Fields("assistant", ("completion",)))),
    Layout("instruction", (Fields("user", ("instruction",)), Fields("assistant", ("output",)))),
    Layout("instruction with input", (Fields("user", ("instruction", "input")), Fields("assistant", ("output",)))),
    Layout("system prompt", (Fields("system", ("system",)), Fields("user", ("prompt",)), Fields("assistant", ("response",)))),
)


def _leaves(kind: DataType, path: str, filled: Column, value: Column) -> list[tuple[str, Column]]:
    """Every leaf below a field, with whether a record fills it in."""
    if isinstance(kind, StructType):
        return [x for f in kind for x in _leaves(f.dataType, f"{path}.{f.name}", filled & value[f.name].isNotNull(), value[f.name])]
    if isinstance(kind, ArrayType):
        element = kind.elementType
        if isinstance(element, StructType):  # a list is filled in as a whole: its messages may hold nulls
            return [(f"{path}[].{f.name}", filled) for f in element]
        return [(f"{path}[]", filled)]
    return [(path, filled)]


def layout_fingerprint(schema: StructType, ignore: Sequence[str] = ()) -> Column:
    """Hash of the sorted field paths that a record fills in, columns in ``ignore`` left out."""
    leaves = [
        leaf for f in schema if f.name not in ignore
        for leaf in _leaves(f.dataType, f.name, F.col(f"`{f.name}`").isNotNull(), F.col(f"`{f.name}`"))
    ]
    paths = [F.when(filled, F.lit(path)) for path, filled in sorted(leaves, key=lambda leaf: leaf[0])]
    return F.xxhash64(F.concat_ws("\n", *paths))


def _mapped(turn: Fields | Messages) -> Column:
    if isinstance(turn, Fields):
        text = F.concat_ws("\n\n", *(F.col(p).cast("string") for p in turn.paths))
        return F.array(F.struct(F.lit(turn.role).alias("role"), text.alias("text")))

    def message(m: Column) -> Column:
        role = m[turn.role]
        for theirs, ours in turn.names.items():
            role = F.when(m[turn.role] == theirs, ours).otherwise(role)
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(m[turn.text], F.lit("")).alias("text"))

    return F.transform(F.col(turn.path), message)


def canonical_turns(records: DataFrame, id_col: str, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``id_col, layout, turns``: each record's layout name and its turns (``role``, ``text``).

    Null roles and texts of messages become empty.  A record of an unknown layout, such as one
    without any filled field, keeps its row with a null layout and no turns.  Columns that no
    layout names are ignored.
    """
    known = {p.split(".")[0].split("[")[0] for layout in layouts for p in layout.paths}
    there = set(records.columns) & known - {id_col}
    fingerprint = layout_fingerprint(records.schema, [c for c in records.columns if c not in there])
    name, turns = F.lit(None).cast("string"), F.array().cast(TURNS)
    for layout in layouts:
        if {p.split(".")[0].split("[")[0] for p in layout.paths} <= there:
            fits = F.col("_layout") == F.xxhash64(F.lit("\n".join(layout.paths)))
            name = F.when(fits, F.lit(layout.name)).otherwise(name)
            turns = F.when(fits, F.concat(*map(_mapped, layout.turns)).cast(TURNS)).otherwise(turns)
    return records.withColumn("_layout", fingerprint).select(id_col, name.alias("layout"), turns.alias("turns"))


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def format_turns(turns: Column, learned: str = "assistant") -> tuple[Column, Column]:
    """The formatted record and its loss mask.

    The mask lists the spans (``start`` from 0 and ``length``, in code points) of the texts to learn
    from: those of the role ``learned``, without markers.
    """
    written = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("text"),
        (t["role"] == learned).alias("learned"),
    ))
    formatted = F.array_join(F.transform(written, lambda w: F.concat(w["head"], w["text"], F.lit(END))), "")
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(done: Column, w: Column) -> Column:
        start = done["at"] + F.length(w["head"])
        span = F.array(F.struct(start.alias("start"), F.length(w["text"]).alias("length")))
        return F.struct(
            (start + F.length(w["text"]) + len(END)).alias("at"),
            F.when(w["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    return formatted, F.aggregate(written, empty, step, lambda done: done["spans"])


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted record, as they were before formatting."""
    parts = F.split(formatted, r"<\|end\|>")

    def turn(part: Column) -> Column:
        halves = F.split(F.substring(part, len(TURN) + 1, 2147483647), r"<\|text\|>")
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def read_learned(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, joined without anything between."""
    return unescape(F.array_join(F.transform(mask, lambda s: F.substring(formatted, s["start"] + 1, s["length"])), ""))


def records_of_turns(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Rows of single turns (``turn, role, text``) as one record per conversation.

    Turns stand in the order of ``turn``; rows that share a number are ordered by role and text, and
    repeated rows are kept.
    """
    turn = F.struct("turn", "role", F.col("text").alias("content"))
    messages = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return rows.groupBy(id_col).agg(messages.alias("messages"))


def format_records(records: DataFrame, id_col: str) -> DataFrame:
    """``id_col, layout, formatted, loss_mask`` of every record."""
    formatted, mask = format_turns(F.col("turns"))
    return canonical_turns(records, id_col).select(id_col, "layout", formatted.alias("formatted"), mask.alias("loss_mask"))
