"""Conversations as training text, with a loss mask, in a format that reads back exactly."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Strings with a meaning to chat templates in use. A model must only ever see them as markup, so inside
#: a text each is written with a backslash before it.
CONTROL_STRINGS = (
    TURN_START, TURN_END, "<|endoftext|>", "<|begin_of_text|>", "<|end_of_text|>", "<|start_header_id|>", "<|end_header_id|>",
    "<|eot_id|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
CONTROL = "(?:" + "|".join(re.escape(x) for x in CONTROL_STRINGS) + ")"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one backslash before every control string."""
    return F.regexp_replace(text, f"(?={CONTROL})", r"\\")


def unescape(text: Column) -> Column:
    """Take the last backslash before every control string away."""
    return F.regexp_replace(text, rf"\\(?={CONTROL})", "")


def _render(role: Column, body: Column) -> Column:
    # A role is percent-encoded: plain names stay as they are, and no role can end its line early.
    return F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"), body, F.lit("\n" + TURN_END + "\n"))


def parse_turn(block: Column) -> Column:
    """The struct (role, text) of one rendered turn; null if it isn't exactly one turn.

    A turn is its start mark, the role, a line break, the text, a line break and its end mark. Its text
    holds no control string without a backslash before it.
    """
    start, end = len(TURN_START), len("\n" + TURN_END + "\n")
    role = F.substring_index(block.substr(F.lit(start + 1), F.length(block)), "\n", 1)
    body_start = start + F.length(role) + 2
    body = block.substr(body_start, F.length(block) - body_start - end + 1)
    one_turn = ~body.rlike(rf"(?<!\\){CONTROL}") & block.startswith(TURN_START) & block.endswith("\n" + TURN_END + "\n")
    return F.when(one_turn, F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text")))


def parse_conversation(formatted: Column) -> Column:
    """The rendered turns of a formatted conversation, in order. Start marks inside texts are escaped."""
    blocks = F.split(formatted, rf"(?<!\\)(?={re.escape(TURN_START)})")
    return F.filter(blocks, lambda x: x != "")


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    loss_roles: Sequence[str] = (LOSS_ROLE,),
) -> DataFrame:
    """``id, formatted, loss_spans``: one row per conversation, its turns in order.

    Each turn is rendered as it is, parsed again and compared with its source. Where they differ, the
    text holds something that reads as markup; it is then escaped, and the result is parsed and compared
    once more. A turn that still doesn't read back stops the job with an error.

    ``loss_spans`` marks the text to train on: for each text of a role in ``loss_roles`` the number of
    its turn, and its start and length within that turn's block, in characters.

    Null roles and texts count as empty. Turns of equal number are ordered by role and text, those
    without a number come first, and repeated rows stay. Rows without a conversation id form one
    conversation. Turns are rendered before they are brought together; only a conversation itself, which
    is one value of the result, has to fit in a task.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    source = F.struct("role", "text")
    plain, escaped = _render(F.col("role"), F.col("text")), _render(F.col("role"), escape(F.col("text")))

    def same(block: Column) -> Column:
        return parse_turn(block).eqNullSafe(source)

    failed = F.raise_error(F.lit("a turn does not read back as it was")).cast("string")
    rendered = rows.withColumn("block", F.when(same(plain), plain).when(same(escaped), escaped).otherwise(failed))
    start = F.length(F.url_encode("role")) + len(TURN_START) + 1
    length = F.length("block") - start - len("\n" + TURN_END + "\n")
    span = F.when(F.col("role").isin(*loss_roles), F.struct(start.alias("start"), length.alias("length")))
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "block", span.alias("span"))))
    grouped = rendered.groupBy("id").agg(ordered.alias("turns"))
    spans = F.transform("turns", lambda x, k: F.struct(k.alias("turn"), x["span"]["start"].alias("start"), x["span"]["length"].alias("length")))
    return grouped.select("id", F.array_join("turns.block", "").alias("formatted"), F.filter(spans, lambda x: x["start"].isNotNull()).alias("loss_spans"))


def read_conversations(formatted: DataFrame, *keep: str) -> DataFrame:
    """``id, turns, loss_texts``, read back from the formatted text and its loss spans alone.

    The columns named in ``keep`` are returned as well.
    """
    read = formatted.withColumn("blocks", parse_conversation(F.col("formatted")))
    masked = F.transform("loss_spans", lambda s: unescape(F.get("blocks", s["turn"]).substr(s["start"] + 1, s["length"])))
    return read.select("id", F.transform("blocks", parse_turn).alias("turns"), masked.alias("loss_texts"), *keep)
