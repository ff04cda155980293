"""Formats conversations as single training texts, and reads them back.

A text looks like ``<role>user</role>\\nHello</turn>\\n`` for each speaker in turn.
Turns of one role in a row share a block and are parted by ``</part>``. Every
``</`` inside a role or text is written ``<\\/`` and every backslash doubled, so
control strings in a text can't be taken for the template's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE_START, ROLE_END, PART_END, TURN_END = "<role>", "</role>\n", "</part>", "</turn>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("</"), F.lit("<\\/"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\/"), F.lit("</")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conv_id with ``formatted`` and ``loss_spans``, the start and
    length (in characters) of each text to learn from: those of ``learned_role``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    come in the order of turn, then role and text where that ties, with NULLs
    first. NULL roles and texts count as empty, repeated rows stay, and rows with
    a NULL conv_id form one conversation. An empty table gives no rows."""
    clean = turns.select("conv_id", F.struct(
        "turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text")).alias("said"))
    said = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    # Each turn opens a block where the role changes, and otherwise a part of the block before.
    pieces = said.select("conv_id", F.expr(f"""transform(said, (x, i) -> struct(
        CASE WHEN i > 0 AND said[i - 1].role = x.role THEN '{PART_END}'
             ELSE concat(if(i > 0, '{TURN_END}', ''), '{ROLE_START}', x.role, '{ROLE_END}') END AS lead,
        x.text AS text, x.role = '{learned_role}' AS learned))""").alias("pieces"))
    spans = F.expr("""aggregate(pieces,
        named_struct('at', 0L, 'spans', CAST(array() AS array<struct<start: bigint, length: bigint>>)),
        (s, p) -> named_struct('at', s.at + length(p.lead) + length(p.text), 'spans', if(p.learned,
            concat(s.spans, array(named_struct('start', s.at + length(p.lead), 'length', CAST(length(p.text) AS bigint)))),
            s.spans))).spans""")
    text = F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["lead"], p["text"])), ""), F.lit(TURN_END))
    return pieces.select("conv_id", text.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    blocks = F.filter(F.split(formatted, TURN_END), lambda block: block != "")

    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, ROLE_END, 1)
        body = F.substr(block, F.length(role) + len(ROLE_END) + 1)
        return F.transform(F.split(body, PART_END), lambda part: F.struct(
            unescape(F.substr(role, F.lit(len(ROLE_START) + 1))).alias("role"), unescape(part).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def read_learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order and with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what is read back from the result: n_turns,
    the SHA-256 of all turns (role and text, each with a line break), length and
    SHA-256 of the learned text, and the length of the formatted conversation."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
