"""Chats rendered with turn marks that a deterministic parser can always read back.

A turn is ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and
another line break. Every turn is first rendered as it is and parsed again. If
the parser doesn't recover the same role and text, because the text holds a
mark or looks escaped, the turn's content is escaped, which the parser undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no mark is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Take one backslash from between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def _parse_turn(turn: Column) -> Column:
    """Role and text of what follows a start mark."""
    role = F.substring_index(turn, "\n", 1)
    text = F.substring_index(F.substring(turn, F.length(role) + 2, F.length(turn)), END, 1)
    plain = F.when(role.startswith("%"), F.try_url_decode(F.substring(role, F.lit(2), F.length(role)))).otherwise(role)
    return F.struct(plain.alias("role"), unescape(text).alias("text"))


def parse_chat(formatted: Column) -> Column:
    """The turns (array of role and text) that a rendered chat holds."""
    turns = F.split(formatted, r"\Q" + START + r"\E", -1)
    return F.transform(F.slice(turns, F.lit(2), F.greatest(F.size(turns) - 1, F.lit(0))), _parse_turn)


def masked_texts(formatted: Column, mask: Column) -> Column:
    """The texts under a loss mask, unescaped and in order."""
    return F.transform(mask, lambda span: unescape(F.substring(formatted, span["start"] + 1, span["length"])))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text, its ``loss_mask`` and the number of ``escaped_turns``.

    ``turns`` has conv_id, turn, role and text. Turns go by number, equal
    numbers by role and text, a null number first; repeated rows stay. Null
    roles and texts count as empty, and null conv_ids form one chat. The mask
    lists start and length, in characters, of every assistant text. A chat that
    didn't parse back to its turns would stop the job. No rows give none.
    Other columns are left out.
    """
    rows = turns.select("conv_id", "turn", F.coalesce(F.col("role"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text"), F.lit("")).alias("text"))
    turn = F.struct("role", "text")
    plain = _render(F.col("role"), F.col("text"))
    safe_role = F.when(F.col("role").rlike(r"^%|\n|<\\*\|"), F.concat(F.lit("%"), F.url_encode("role"))).otherwise(
        F.col("role"))
    rows = (rows.withColumn("conflict", parse_chat(plain) != F.array(turn))
            .withColumn("shown_role", F.when(F.col("conflict"), safe_role).otherwise(F.col("role")))
            .withColumn("shown", F.when(F.col("conflict"), escape(F.col("text"))).otherwise(F.col("text")))
            .withColumn("rendered", _render(F.col("shown_role"), F.col("shown"))))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "conv_id", "conflict", F.struct(F.sum(F.length("rendered")).over(before).alias("ends"), "rendered", "role",
                                        "text", F.length("shown").alias("length")).alias("turn"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"),
                                        F.count_if("conflict").alias("escaped_turns"))
    spoken = F.filter("turns", lambda t: t["role"] == "assistant")
    tail = len(END) + 1
    chats = chats.select(
        "conv_id", "escaped_turns", F.array_join(F.col("turns.rendered"), "").alias("formatted"),
        F.transform(spoken, lambda t: F.struct(
            (t["ends"] - tail - t["length"]).cast("int").alias("start"), t["length"].alias("length"))).alias("loss_mask"),
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"))
    same = parse_chat(F.col("formatted")) == F.col("source")
    return chats.select("conv_id", F.when(same, F.col("formatted")).otherwise(
        F.raise_error(F.lit("a rendered chat does not parse back to its turns"))).alias("formatted"),
        "loss_mask", "escaped_turns")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted chats, all read back from the rendered text."""
    read = formatted.select("conv_id", "formatted", parse_chat(F.col("formatted")).alias("turns"),
                            F.array_join(masked_texts(F.col("formatted"), F.col("loss_mask")), "").alias("loss"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
