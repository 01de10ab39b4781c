"""Chats of any known layout as canonical turns, and turns as one training text that can be read back.

The layout of a row is known by the hash of the paths of its filled fields; LAYOUTS says for each
how the fields become turns. Only DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
#: The first character of any control string of the common chat templates, where one begins.
_CONTROL = r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"

#: Field paths of a layout, each with the role of its text; ``None`` stands for a list of turns
#: whose role and text the two paths name.
LAYOUTS: list[dict[str, str | None]] = [
    {"messages.role": None, "messages.content": None},
    {"conversations.from": None, "conversations.value": None},
    {"prompt": "user", "response": "assistant"},
    {"prompt": "user", "completion": "assistant"},
    {"question": "user", "answer": "assistant"},
    {"instruction": "user", "output": "assistant"},
    {"instruction": "user", "input": "user", "output": "assistant"},
    {"system": "system", "prompt": "user", "response": "assistant"},
]
#: Names that datasets give to the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _paths(kind: T.StructType, before: str = "") -> list[str]:
    """Dotted paths of all text fields, through structs and lists of structs."""
    found = []
    for field in kind.fields:
        inner = field.dataType.elementType if isinstance(field.dataType, T.ArrayType) else field.dataType
        found += _paths(inner, f"{before}{field.name}.") if isinstance(inner, T.StructType) else [before + field.name]
    return found


def _text(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(""))


def _turns(layout: dict[str, str | None]) -> Column:
    if None in layout.values():
        (column, role), (_, text) = (path.split(".") for path in layout)
        names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
        return F.transform(column, lambda t: F.struct(
            F.coalesce(F.try_element_at(names, F.lower(_text(t[role]))), _text(t[role])).alias("role"), _text(t[text]).alias("text")))
    said = F.array(*[F.struct(F.lit(role).alias("role"), _text(F.col(path)).alias("text")) for path, role in layout.items()])
    return said if "input" not in layout else F.when(_text(F.col("input")) != "", said).otherwise(
        _turns({path: role for path, role in layout.items() if path != "input"}))


def canonical_turns(rows: DataFrame) -> Column:
    """``array<struct<role, text>>`` for each of ``rows``, chosen by the fingerprint of its filled fields.

    Rows of several layouts may share a table. Fields that no layout names are ignored. A row
    that fits no layout gives null; a null text in a list of turns is the empty text. An instruction
    with an empty input has no turn for it.
    """
    known = {path for layout in LAYOUTS for path in layout}
    here = sorted(known.intersection(_paths(rows.schema)))
    if not here:
        return F.lit(None).cast("array<struct<role:string,text:string>>")
    print_of = lambda paths: F.xxhash64(F.concat_ws("\n", *paths))
    filled = print_of([F.when(F.col(path.split(".")[0]).isNotNull(), path) for path in here])
    fits = [layout for layout in LAYOUTS if set(layout) <= set(here)]
    return F.coalesce(*[F.when(filled == print_of([F.lit(p) for p in sorted(layout)]), _turns(layout)) for layout in fits],
                      F.lit(None).cast("array<struct<role:string,text:string>>"))


def gather_turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Tables with a row per turn as a row per conversation with ``messages``, ordered by turn, role and text."""
    return rows.select(F.col(conversation), F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("content"))
                       .alias("message")).groupBy(conversation).agg(F.sort_array(F.collect_list("message")).alias("messages"))


def escape(text: Column) -> Column:
    """Text in which no control string is left: backslashes are doubled, control strings get one inside."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, r"([<\[])\\(?!\\)", "$1"), F.lit("\\\\"), F.lit("\\"))


def format_chat(turns: Column, trained: str = "assistant") -> tuple[Column, Column]:
    """The training text of ``turns``, and its loss mask.

    Each turn is ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``, a line feed. The
    mask has for each turn how many of its characters to skip and then how many to train on: all
    of a text of the role ``trained``, none of other texts or of the control strings.
    """
    head = lambda t: F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit("[\\n]")), F.lit("\n"))
    text = F.array_join(F.transform(turns, lambda t: F.concat(head(t), escape(t["text"]), F.lit(END + "\n"))), "")
    mask = F.transform(turns, lambda t: F.struct(
        F.length(head(t)).alias("skip"), F.when(t["role"] == trained, F.length(escape(t["text"]))).otherwise(0).alias("train")))
    return text, mask


def _pieces(formatted: Column) -> Column:
    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.slice(parts, 1, F.size(parts) - 1)


def read_chat(formatted: Column) -> Column:
    """The turns that ``format_chat`` made a text of."""
    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = unescape(F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit("[\\n]"), F.lit("\n")))
        return F.struct(role.alias("role"), unescape(F.substr(piece, F.length(head) + 2)).alias("text"))
    return F.transform(_pieces(formatted), turn)


def trained_text(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, end to end."""
    return F.array_join(F.zip_with(_pieces(formatted), mask, lambda piece, m: unescape(F.substr(piece, m["skip"] + 1, m["train"]))), "")
