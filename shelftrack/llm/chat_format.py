"""Format conversations as training text with a loss mask, using Spark expressions only.

The turns of a conversation are collected and sorted, neighbouring turns of one
role share a header, and everything is concatenated::

    <turn>user
    first text<more>second text</turn>
    <turn>assistant
    answer</turn>

``&`` and ``<`` inside roles and texts are written ``&amp;`` and ``&lt;``, so a
text can't imitate the template and every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss`` from rows of ``conv_id, turn, role, text``.

    ``loss`` lists (start, size) in characters of each text by role ``learn``, without the template around it.
    NULL texts and roles count as empty; line breaks in a role become spaces. Rows with equal or NULL ``turn`` are
    ordered by role, then text, NULL first. Repeated rows stay. Rows with a NULL ``conv_id`` are one conversation.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", escape(F.translate(F.coalesce("role", F.lit("")), "\n", " ")).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text")).alias("one"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))

    def piece(t, i):
        new = (i == 0) | (F.get("turns", i - 1)["role"] != t["role"])
        last = F.coalesce(F.get("turns", i + 1)["role"] != t["role"], F.lit(True))
        return F.struct(F.when(new, F.concat(F.lit("<turn>"), t["role"], F.lit("\n"))).otherwise("<more>").alias("head"),
                        t["text"].alias("text"), F.when(last, "</turn>\n").otherwise("").alias("tail"),
                        (t["role"] == learn).alias("learn"))

    pieces = sorted_turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,size:int>>)").alias("loss"))

    def add(done, p):
        start = done["at"] + F.length(p["head"])
        size = F.length(p["text"])
        span = F.array(F.struct(start.alias("start"), size.alias("size")))
        return F.struct((start + size + F.length(p["tail"])).alias("at"),
                        F.when(p["learn"], F.concat(done["loss"], span)).otherwise(done["loss"]).alias("loss"))

    return pieces.select("conv_id", F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"], p["tail"])), "").alias("formatted"),
                         F.aggregate("pieces", empty, add)["loss"].alias("loss"))


def read_turns(formatted: str | Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order, as they were before formatting."""
    column = F.col(formatted) if isinstance(formatted, str) else formatted
    blocks = F.filter(F.split(column, "<turn>"), lambda b: b != "")

    def texts(block):
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - F.lit(len("\n</turn>\n")))
        return F.transform(F.split(body, "<more>"), lambda x: F.struct(unescape(role).alias("role"), unescape(x).alias("text")))

    return F.flatten(F.transform(blocks, texts))


def read_loss(formatted: str, loss: str) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["size"]))), "")


def summarize(formatted: DataFrame) -> DataFrame:
    """Per conversation: turns and loss text read back from the output, as counts and digests."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.withColumns({"turns": read_turns("formatted"), "learned": read_loss("formatted", "loss")}).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
