"""Chat transcripts as training examples: one example for every assistant reply.

A conversation becomes text with marked turns.  Each assistant turn gives an example that
holds every preceding turn as context and marks only that reply as trainable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``: a backslash goes before each bar that follows ``<`` and backslashes."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def reply_examples(turns: DataFrame) -> DataFrame:
    """Examples of all conversations in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, example, text, loss_start, loss_end``: the reply to train on is the
    characters from ``loss_start`` up to ``loss_end``.  Turns after the last reply, or a
    conversation without any, give a last example with nothing to train on, so every turn
    is in the output.  Null roles and texts count as empty; turns with the same number are
    ordered by role and text, and repeated rows stay repeated turns.
    """
    told = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    marked = F.transform("turns", lambda t: F.concat(F.lit(TURN_START), _escape_role(t["role"]), F.lit("\n"),
                                                     escape(t["text"]), F.lit(TURN_END)))
    replies = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.get("turns", i - 1)["role"] == TRAINED_ROLE)
    rest = F.when(F.element_at("turns", -1)["role"] == TRAINED_ROLE, F.array().cast("array<int>")).otherwise(
        F.array(F.size("turns") + 1))
    examples = (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(told)).alias("turns"))
                .select("conv_id", marked.alias("marked"), F.posexplode(F.concat(replies, rest)).alias("example", "at")))
    context = F.array_join(F.slice("marked", F.lit(1), F.col("at") - 1), "")
    reply = F.get("marked", F.col("at") - 1)
    opening = F.lit(len(f"{TURN_START}{TRAINED_ROLE}\n"))
    none = reply.isNull()
    return (examples.select("conv_id", "example", context.alias("context"), F.coalesce(reply, F.lit("")).alias("reply"),
                            none.alias("none"))
            .select("conv_id", "example", F.concat("context", "reply").alias("text"),
                    (F.length("context") + F.when(F.col("none"), 0).otherwise(opening)).alias("loss_start"),
                    (F.length("context") + F.length("reply") - F.when(F.col("none"), 0).otherwise(len(TURN_END)))
                    .alias("loss_end")))


def read_back(examples: DataFrame) -> DataFrame:
    """The turns and the trained text of each conversation, read from its examples alone.

    Returns ``conv_id, turns`` (role and text), ``trained`` (the replies in order) and
    ``formatted_chars`` (characters of all its examples).
    """
    trained = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    whole = (examples.groupBy("conv_id").agg(
        F.max(F.struct("example", "text"))["text"].alias("longest"),
        F.array_sort(F.collect_list(F.struct("example", trained.alias("text"), (F.col("loss_end") > F.col("loss_start"))
                                             .alias("any")))).alias("trained"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars")))
    blocks = F.filter(F.split("longest", TURN_END.replace("|", r"\|")), lambda b: b != "")
    body = F.transform(blocks, lambda b: F.substr(b, F.lit(len(TURN_START) + 1)))
    turns = F.transform(body, lambda b: F.struct(
        _unescape_role(F.substring_index(b, "\n", 1)).alias("role"),
        unescape(F.substr(b, F.length(F.substring_index(b, "\n", 1)) + 2)).alias("text")))
    return whole.select("conv_id", turns.alias("turns"), F.transform(F.filter("trained", lambda t: t["any"]),
                                                                     lambda t: unescape(t["text"])).alias("trained"),
                        "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats ``turns`` and returns digests of what the examples hold, per conversation.

    Columns: ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read_back(reply_examples(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
