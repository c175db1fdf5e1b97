"""Format conversations as training texts that can be read back exactly.

A message is ``<s>role[INST]text</s>``. Neighbouring turns of one role form one message
and are set apart by ``[TURN]``. Control strings inside roles and texts are broken up
with a backslash, and backslashes are doubled, so no text can end its turn or start
another one. Everything is done by Spark expressions over each conversation's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL_STRINGS = r"(<|\[)(/?s>|/?INST\]|TURN\])"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, CONTROL_STRINGS, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    Turns are sorted by number, role and text; repeated rows stay. A null role or text
    reads as empty. The segments' texts, one after the other, are the formatted text;
    ``trained`` marks those that a model learns from, which are exactly the (escaped)
    texts of the trained role. A conversation is one output row and so must fit in memory.
    """
    role, text = (escape(F.coalesce(F.col(name), F.lit(""))) for name in (role_col, text_col))
    ordered = F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))))
    grouped = turns.groupBy(id_col).agg(ordered.alias("turns"))

    def segments(turn: Column, place: Column) -> Column:
        before, after = (F.get(F.col("turns"), place + step)["role"] for step in (-1, 1))
        start = F.when(before.eqNullSafe(turn["role"]), "[TURN]").otherwise(
            F.concat(F.lit("<s>"), turn["role"], F.lit("[INST]")))
        end = F.when(after.eqNullSafe(turn["role"]), "").otherwise("</s>")
        return F.array(*(F.struct(part.alias("text"), trained.alias("trained")) for part, trained in (
            (start, F.lit(False)), (turn["text"], turn["role"] == trained_role), (end, F.lit(False)))))

    parts = grouped.select(id_col, F.flatten(F.transform("turns", segments)).alias("segments"))
    return parts.select(id_col, F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``(role, text)``."""
    messages = F.filter(F.split(formatted, "</s>"), lambda message: message != "")

    def turns(message: Column) -> Column:
        head = F.instr(message, "[INST]")
        role = unescape(F.substring(message, F.lit(4), head - 4))
        texts = F.split(F.substring(message, head + 6, F.length(message)), r"\[TURN\]")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(messages, turns))


def trained_text(segments: Column) -> Column:
    """All text that a model learns from, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")
