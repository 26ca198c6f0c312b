"""Chat turns to one training text per conversation, with a loss flag per segment.

A declarative template names the markers, the roles that carry loss and the allowed order
of roles. The order is checked by a finite-state machine whose state is the last role.
Texts are escaped so that no marker can occur inside them, and reading back restores them
exactly. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that markers are made of, and what stands for them inside texts. The escape
#: character itself comes first on the way in and last on the way back.
ESCAPES = (("\\", "\\b"), ("#", "\\h"), ("<", "\\l"), (":", "\\c"))


@dataclass(frozen=True)
class ChatTemplate:
    """``opening`` + role + ``after_role`` + text + ``closing`` for each turn. ``following``
    maps a state to the roles that may come next; ``final`` lists the states to end in."""

    opening: str = "### "
    after_role: str = ": "
    closing: str = "</turn>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    following: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    final: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _order_state(turns: Column, template: ChatTemplate) -> Column:
    """Last state of the machine: a role, ``start`` without turns, or null after a turn that
    the template doesn't allow."""
    moves = F.create_map(*[F.lit(x) for state, roles in template.following.items() for r in roles for x in (f"{state}>{r}", r)])
    return F.aggregate(turns, F.lit("start"), lambda state, turn: F.try_element_at(moves, F.concat(state, F.lit(">"), turn["role"])))


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conv_id from rows (conv_id, turn, role, text).

    Returns conv_id, segments (array of text and loss, in order), and valid (the order of
    roles is allowed). Turns with equal numbers are ordered by role and text, a null number
    comes first, null roles and texts count as empty, repeated rows are repeated turns, and
    rows without conv_id form one conversation. Conversations in a wrong order are formatted
    like the others, so that nothing is lost; select by ``valid`` to leave them out."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        head = F.concat(F.lit(template.opening), escape(t["role"]), F.lit(template.after_role))
        return F.array(
            part(head, F.lit(False)),
            part(escape(t["text"]), t["role"].isin(*template.loss_roles)),
            part(F.lit(template.closing), F.lit(False)),
        )

    return chats.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.coalesce(_order_state(F.col("turns"), template).isin(*template.final), F.lit(False)).alias("valid"),
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) turns of a formatted conversation, restored from its text alone."""
    blocks = F.filter(F.split(formatted, template.closing), lambda x: x != "")

    def turn(block: Column) -> Column:
        body = F.substr(block, F.lit(len(template.opening) + 1))
        at = F.instr(body, template.after_role)
        return F.struct(
            unescape(F.substr(body, F.lit(1), at - 1)).alias("role"),
            unescape(F.substr(body, at + len(template.after_role))).alias("text"),
        )

    return F.transform(blocks, turn)


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Formats the conversations and reads every turn and loss text back from the output.

    Returns conv_id, n_turns, turns_sha256 (over role, newline, text, newline of each turn),
    loss_chars and loss_sha256 (over all text that carries loss), formatted_chars and valid."""
    whole = format_chats(turns, template).select(
        "conv_id", "valid", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted")
    )
    read = whole.select(
        "conv_id",
        "valid",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )
