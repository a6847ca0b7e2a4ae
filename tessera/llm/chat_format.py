"""Conversations of any common layout as marked-up training texts.

Chat data comes as one row for each turn, as prompt and answer, as instruction, input and output, or as a list of
messages. A layout is recognised by its fingerprint, the hash of its nested field paths, and each known fingerprint
names a declarative mapping to turns of a role and a text.

Turns are written between control strings. Where a text holds a control string or the escape character, it is
escaped, so that the turns can be read back exactly and no text can forge a turn. Everything here is DataFrame
functions.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: An escape character, or the place after the first character of a control string.
_TO_ESCAPE = r"\\|(?<=<)(?=\|(?:turn|text|end)\|>)"

#: Names of roles in other layouts, and the role they stand for.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


class Layout(NamedTuple):
    """How one layout's fields become turns.

    turns lists (role, paths) for layouts with a field for each turn; the texts of several paths are joined by an
    empty line. A layout with a list of messages, or with a row for each turn, names the fields that hold role and text
    instead; order is the field that sorts the rows of a conversation.
    """

    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: str = ""
    role: str = ""
    text: str = ""
    order: str = ""

    def paths(self) -> set[str]:
        inside = f"{self.messages}[]." if self.messages else ""
        named = {self.order, *(f"{inside}{field}" for field in (self.role, self.text) if field)} - {""}
        return named | {path for _, paths in self.turns for path in paths}


LAYOUTS = (
    Layout(role="role", text="text", order="turn"),
    Layout(role="role", text="content", order="turn"),
    Layout(messages="messages", role="role", text="content"),
    Layout(messages="conversations", role="from", text="value"),
    Layout(turns=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(turns=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(turns=(("user", ("question",)), ("assistant", ("answer",)))),
)


def field_paths(schema: DataType, prefix: str = "") -> set[str]:
    """Paths of all leaves, such as messages[].role."""
    if isinstance(schema, StructType):
        return {path for f in schema for path in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)}
    if isinstance(schema, ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    return {prefix}


def fingerprint(paths: set[str]) -> str:
    """Hash of a set of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_KNOWN = {fingerprint(layout.paths()): layout for layout in LAYOUTS}


def layout_of(schema: StructType) -> Layout:
    """The known layout with the most fields that schema holds. Fields that belong to no layout don't count."""
    paths = field_paths(schema)
    parts = sorted((layout.paths() & paths for layout in LAYOUTS), key=len, reverse=True)
    for part in parts:
        if fingerprint(part) in _KNOWN:
            return _KNOWN[fingerprint(part)]
    raise ValueError(f"No known chat layout has only fields of these: {', '.join(sorted(paths))}")


def canonical_turns(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row for each turn: conv_id, turn (from 1), role and text.

    Null roles and texts read as empty. In layouts with a field for each turn, a turn whose fields are all null is
    left out. Rows of one turn each are sorted by its number, then by role and text; repeated rows are turns of their
    own. In all other layouts, rows that repeat an id are put one after the other.
    """
    layout = layout_of(conversations.schema)
    conv_id = F.col(f"`{id_column}`").alias("conv_id")
    if layout.order:
        rows = conversations.select(conv_id, F.struct(layout.order).alias("place"), _turn(F.col(layout.role), F.col(layout.text)).alias("said"))
    else:
        if layout.messages:
            said = F.transform(layout.messages, lambda m: _turn(m[layout.role], m[layout.text]))
        else:
            texts = [(role, F.concat_ws("\n\n", *paths), F.coalesce(*paths).isNotNull()) for role, paths in layout.turns]
            said = F.array_compact(F.array(*(F.when(there, _turn(F.lit(role), text)) for role, text, there in texts)))
        rows = conversations.select(conv_id, F.xxhash64(said).alias("row"), F.posexplode(said).alias("position", "said"))
        rows = rows.select("conv_id", F.struct("row", "position").alias("place"), "said")
    in_order = Window.partitionBy("conv_id").orderBy("place", "said")
    return rows.select("conv_id", F.row_number().over(in_order).alias("turn"), "said.role", "said.text")


def _turn(role: Column, text: Column) -> Column:
    role = F.coalesce(role.cast("string"), F.lit(""))
    known = F.create_map(*(F.lit(name) for pair in ROLES.items() for name in pair))
    return F.struct(F.coalesce(known[role], role).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def format_conversations(conversations: DataFrame, id_column: str = "conv_id", learnt_role: str = "assistant") -> DataFrame:
    """One row for each conversation: its id, the formatted text and its loss_mask.

    loss_mask lists the spans (start, end; code points, end exclusive) of the texts of learnt_role. The whole of a
    conversation has to fit one row; one without turns gets none. Layouts, nulls and repeated rows are treated as by canonical_turns.
    """
    said = canonical_turns(conversations, id_column)
    said = said.withColumn("head", F.concat(F.lit(TURN), escape("role"), F.lit(TEXT))).withColumn("body", escape("text"))
    said = said.withColumn("written", F.concat("head", "body", F.lit(f"{END}\n")))
    end = F.sum(F.length("written")).over(Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0))
    start = end - F.length("written") + F.length("head")
    said = said.select("conv_id", "turn", "role", "written", start.alias("start"), (start + F.length("body")).alias("end"))
    learnt = F.when(F.col("role") == learnt_role, F.struct("start", "end"))
    whole = said.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "written"))).alias("turns"), F.sort_array(F.collect_list(learnt)).alias("loss_mask")
    )
    return whole.select(F.col("conv_id").alias(id_column), F.array_join("turns.written", "").alias("formatted"), "loss_mask")


def escape(text: str) -> Column:
    """Put the escape character before itself, and inside each control string."""
    return F.regexp_replace(text, _TO_ESCAPE, r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def read_turns(formatted: str) -> Column:
    """The turns of a formatted text: an array of role and text."""
    written = F.split(F.col(formatted), r"<\|end\|>\n")
    parts = F.transform(F.slice(written, F.lit(1), F.size(written) - 1), lambda t: F.split(F.substr(t, F.lit(len(TURN) + 1)), r"<\|text\|>"))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def read_learnt(formatted: str, loss_mask: str) -> Column:
    """The texts under the loss mask, unescaped."""
    return F.transform(loss_mask, lambda s: unescape(F.substr(F.col(formatted), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of what is read back from each formatted conversation.

    turns_sha256 covers role, line feed, text and line feed of each turn; loss_sha256 all text under the loss mask.
    """
    read = format_conversations(conversations).select(
        "conv_id", F.length("formatted").alias("formatted_chars"), read_turns("formatted").alias("turns"), F.array_join(read_learnt("formatted", "loss_mask"), "").alias("learnt")
    )
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
