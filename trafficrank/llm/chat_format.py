"""Chat records of any known layout as canonical turns and as training text.

Chat corpora store conversations in many layouts: a prompt and its completion,
an instruction with its input, or a list of messages.  ``canonical_turns`` hashes
the nested field paths that a JSON record holds, and the hash picks the
declarative mapping that turns the record into roles and texts.
``format_turns`` writes turns as one string with a loss mask over what the
assistant says; ``read_turns`` and ``masked_text`` read both back without loss.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How records that hold certain field paths map to turns.

    A record has this layout if it holds all ``paths``, any of ``optional`` and
    no other path that a layout names.  Either ``turns`` lists the role and the
    fields of each turn (several fields are joined by blank lines), or
    ``messages`` names a list, its role field and its text field.  ``roles``
    renames roles.
    """

    name: str
    paths: tuple[str, ...]
    optional: tuple[str, ...] = ()
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: tuple[str, str, str] | None = None
    roles: dict[str, str] = field(default_factory=dict)


LAYOUTS = (
    Layout("messages", ("messages", "messages[0].role", "messages[0].content"), messages=("messages", "role", "content")),
    Layout("no messages", ("messages",), messages=("messages", "role", "content")),
    Layout(
        "from and value",
        ("conversations", "conversations[0].from", "conversations[0].value"),
        ("system",),
        turns=(("system", ("system",)),),
        messages=("conversations", "from", "value"),
        roles={"human": "user", "gpt": "assistant"},
    ),
    Layout(
        "prompt",
        ("prompt", "completion"),
        ("system",),
        turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))),
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        ("input", "system"),
        turns=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
    ),
)


def _fingerprint(paths: list[str]) -> Column:
    return F.xxhash64(F.lit("\n".join(sorted(paths))))


def _variants(layout: Layout) -> list[Column]:
    """The fingerprints of a layout, with every choice of optional fields."""
    chosen = [c for k in range(len(layout.optional) + 1) for c in combinations(layout.optional, k)]
    return [_fingerprint([*layout.paths, *c]) for c in chosen]


def _holds(record: Column, path: str) -> Column:
    return F.try_variant_get(record, f"$.{path}", "variant").isNotNull()


def _turn(record: Column, role: str, fields: tuple[str, ...]) -> Column:
    """A list with the turn, or without any if the record lacks all its fields."""
    texts = [F.try_variant_get(record, f"$.{name}", "string") for name in fields]
    said = F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *texts).alias("text"))
    held = F.exists(F.array(*[_holds(record, name) for name in fields]), lambda x: x)
    return F.when(held, F.array(said)).otherwise(F.array().cast(TURNS))


def _turns(record: Column, layout: Layout) -> Column:
    parts = [_turn(record, role, fields) for role, fields in layout.turns]
    if layout.messages:
        name, role, text = layout.messages
        said = F.try_variant_get(record, f"$.{name}", f"array<struct<`{role}`:string,`{text}`:string>>")
        renamed = lambda x: F.coalesce(
            *[F.when(x[role] == old, F.lit(new)) for old, new in layout.roles.items()], x[role], F.lit("")
        )
        parts.append(
            F.transform(
                said, lambda x: F.struct(renamed(x).alias("role"), F.coalesce(x[text], F.lit("")).alias("text"))
            )
        )
    return F.concat(*parts)


def canonical_turns(records: DataFrame, column: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout`` and ``turns``, a list of roles and texts.

    ``column`` holds one JSON object per row.  Fields that no layout names are
    ignored.  A record that is null, isn't JSON (or exceeds what a variant can
    hold, 16 MB at least) or has none of the layouts keeps its row, with a null
    layout and null turns.  Missing roles and texts are empty.  Columns of
    ``records`` named ``layout`` or ``turns`` are replaced.
    """
    known = sorted({path for layout in layouts for path in (*layout.paths, *layout.optional)})
    record = F.col("__record")
    held = F.array_compact(F.array(*[F.when(_holds(record, path), F.lit(path)) for path in known]))
    found = records.drop("layout", "turns").withColumn("__record", F.try_parse_json(F.col(column)))
    found = found.withColumn("__fingerprint", F.xxhash64(F.array_join(held, "\n")))
    chosen = [(layout, F.col("__fingerprint").isin(_variants(layout))) for layout in layouts]
    return (
        found.withColumn("turns", F.coalesce(*[F.when(fits, _turns(record, layout)) for layout, fits in chosen]))
        .withColumn(
            "layout",
            F.when(
                F.col("turns").isNotNull(), F.coalesce(*[F.when(fits, F.lit(layout.name)) for layout, fits in chosen])
            ),
        )
        .drop("__record", "__fingerprint")
    )


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` of a table with one row for every turn.

    Turns follow the column ``turn``; rows with an equal one follow by role and
    text, and repeated rows are repeated turns.  Missing roles and texts are
    empty.  Rows without a ``conv_id`` make one conversation.
    """
    said = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return gathered.withColumn("turns", F.transform("turns", lambda x: F.struct(x["role"], x["text"])).cast(TURNS))


# A turn is "<turn ROLE>\nTEXT\n</turn>\n".  In texts, "<turn" and "</turn" get a
# backslash more than they have before them.

def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\*</?turn)", r"\\$1")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\*</?turn)", "$1")


def format_turns(conversations: DataFrame, learn: str = "assistant") -> DataFrame:
    """``conversations`` with ``formatted`` and ``loss_mask``.

    ``formatted`` is the whole conversation as one string.  ``loss_mask`` lists
    the start (from 0) and length, in code points, of every text of the role
    ``learn``; marks and other roles lie outside.  Null turns give nulls, a
    conversation without turns an empty string.  Texts may hold anything, also
    the marks themselves.
    """
    parts = F.transform(
        "turns",
        lambda x: F.struct(
            x["role"].alias("role"),
            F.concat(F.lit("<turn "), F.url_encode(x["role"]), F.lit(">\n")).alias("head"),
            _escaped(x["text"]).alias("text"),
        ),
    )
    tail = "\n</turn>\n"
    sizes = F.transform("__parts", lambda x: F.length(x["head"]) + F.length(x["text"]) + len(tail))
    place = lambda x, i: F.struct(
        x["role"].alias("role"),
        (F.aggregate(F.slice("__sizes", 1, i), F.lit(0), lambda a, b: a + b) + F.length(x["head"])).alias("start"),
        F.length(x["text"]).alias("length"),
    )
    mask = F.filter(F.transform("__parts", place), lambda x: x["role"] == learn)
    return (
        conversations.drop("formatted", "loss_mask")
        .withColumn("__parts", parts)
        .withColumn("__sizes", sizes)
        .withColumn(
            "formatted",
            F.array_join(F.transform("__parts", lambda x: F.concat(x["head"], x["text"], F.lit(tail))), ""),
        )
        .withColumn("loss_mask", F.transform(mask, lambda x: F.struct(x["start"], x["length"])).cast(
            "array<struct<start:int,length:int>>"
        ))
        .drop("__parts", "__sizes")
    )


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted conversation was made from."""
    pieces = F.split(formatted, "\n</turn>\n")
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda x: F.struct(
            F.url_decode(F.substring_index(F.substring(x, 7, 1 << 30), ">", 1)).alias("role"),
            _unescaped(F.substring(x, F.locate(">", x) + 2, F.length(x))).alias("text"),
        ),
    )


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """What stands under the mask, as written before formatting, end to end."""
    return F.array_join(
        F.transform(loss_mask, lambda x: _unescaped(F.substring(formatted, x["start"] + 1, x["length"]))), ""
    )
