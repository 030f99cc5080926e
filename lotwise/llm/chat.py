"""Turn conversations into training examples, one for each assistant reply.

Each reply becomes an example of its own: all turns before it are context, and only the
reply's text is trainable. Turns are marked with control strings; the characters that
could form one inside a text or role are escaped, and can be restored exactly.

Defined results: null texts and roles are empty. Turns with equal numbers are ordered by
role, then text. Repeated rows are repeated turns. Rows without a conversation id form
one conversation. A conversation that doesn't end with a reply gets one more example,
whole and with nothing trainable, so that no turn is lost. Other columns are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REPLIES = "assistant"
_OPEN, _AFTER_ROLE, _CLOSE = "<s>[", "]\n", "</s>\n"
#: Each character with what stands for it; the first is restored last.
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"), ("]", "&#93;"))


def escape(text: Column) -> Column:
    for character, stands in _ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(stands))
    return text


def unescape(text: Column) -> Column:
    for character, stands in reversed(_ESCAPES):
        text = F.replace(text, F.lit(stands), F.lit(character))
    return text


def reply_examples(turns: DataFrame) -> DataFrame:
    """Examples of ``conv_id``: ``text``, and which of its characters are trainable.

    ``whole`` marks the last example of a conversation, which holds all its turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = F.concat(F.lit(_OPEN), escape(F.col("role")), F.lit(_AFTER_ROLE), escape(F.col("text")), F.lit(_CLOSE))
    is_reply = F.col("role") == REPLIES
    examples = said.withColumns({"marked": marked, "whole": F.lead(F.lit(True)).over(order).isNull()}).withColumns(
        {"context": F.collect_list("marked").over(so_far), "example": F.row_number().over(order)})
    loss_chars = F.when(is_reply, F.length(escape(F.col("text")))).otherwise(0)
    whole_text = F.array_join("context", "")
    return examples.where(is_reply | F.col("whole")).select(
        "conv_id", "example", whole_text.alias("text"),
        (F.length(whole_text) - len(_CLOSE) - loss_chars).alias("loss_start"), loss_chars.alias("loss_chars"), "whole")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as roles and texts before escaping."""
    parts = F.split(text, _CLOSE)
    inside = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda t: F.substring(t, F.lit(len(_OPEN) + 1), F.length(t)))
    return F.transform(inside, lambda t: F.struct(
        unescape(F.substring_index(t, _AFTER_ROLE, 1)).alias("role"),
        unescape(F.substring(t, F.instr(t, _AFTER_ROLE) + len(_AFTER_ROLE), F.length(t))).alias("text")))


def read_trainable(text: Column, start: Column, length: Column) -> Column:
    return unescape(F.substring(text, start + 1, length))
