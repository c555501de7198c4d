"""Chat turns with typed content parts, written in one template for training.

A turn's content is an array of parts: text, or an attached image, audio clip
or document.  Parts are flattened in order; an attachment becomes a placeholder,
and its reference and the number of tokens it will expand to are recorded.
Control strings inside texts are escaped, so the template can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Tokens per unit of an attachment: image tiles, seconds of audio, pages of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}
LEARNED_ROLE = "assistant"

PARTS_TYPE = "array<struct<kind:string,text:string,reference:string,units:double>>"


def escape(text: Column) -> Column:
    """Break up ``<|`` so that no text holds a control string; ``unescape`` undoes it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """A plain text as an array of parts; null counts as empty."""
    none = F.lit(None)
    part = F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), none.alias("r"), none.alias("u"))
    return F.array(part).cast(PARTS_TYPE)


def _placeholder(part: Column) -> Column:
    marks = F.when(F.lit(False), F.lit(""))
    for kind in TOKENS_PER_UNIT:
        marks = marks.when(part["kind"] == kind, F.lit(f"<|{kind}|>"))
    return marks.otherwise(F.lit("<|attachment|>"))


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"] == "text", F.lit(False))


def _flatten(parts: Column) -> Column:
    """Texts and placeholders in order.

    Texts that follow each other are joined before they are escaped, so that no
    control string can come from the end of one and the start of the next.
    """

    def visit(seen: Column, part: Column) -> Column:
        closed = F.concat(seen["written"], escape(seen["text"]), _placeholder(part))
        return F.struct(
            F.when(_is_text(part), seen["written"]).otherwise(closed).alias("written"),
            F.when(_is_text(part), F.concat(seen["text"], F.coalesce(part["text"], F.lit("")))).otherwise("").alias("text"))

    nothing = F.struct(F.lit("").alias("written"), F.lit("").alias("text"))
    return F.aggregate(parts, nothing, visit, lambda seen: F.concat(seen["written"], escape(seen["text"])))


def _tokens(part: Column) -> Column:
    rate = F.lit(0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        rate = F.when(part["kind"] == kind, tokens).otherwise(rate)
    return F.ceil(rate * F.coalesce(part["units"], F.lit(1.0)))


def format_turns(turns: DataFrame) -> DataFrame:
    """One row per turn of ``turns`` (conv_id, turn, role, parts), written in the template.

    - ``position`` (from 0) and ``turn_start`` (characters before it) place the
      turn in its conversation; ``formatted`` is its text there.
    - ``loss_start`` and ``loss_chars`` tell which characters of ``formatted`` an
      assistant turn is trained on (null for other roles).
    - ``attachments`` lists references in the order of their placeholders, and
      ``attachment_tokens`` is what those will expand to.

    Turns go by number, ties by role and content, null numbers first; repeated
    rows are turns of their own.  Null roles and contents count as empty, an
    unknown kind of part becomes a general placeholder without tokens, other
    columns are ignored, and an empty table gives an empty result.
    """
    role = F.regexp_replace(F.regexp_replace(F.coalesce("role", F.lit("")), "%", "%25"), "\n", "%0A")
    head = F.concat(F.lit(TURN_START), escape(role), F.lit("\n"))
    parts = F.coalesce("parts", F.array().cast(PARTS_TYPE))
    attached = F.filter(parts, lambda p: ~_is_text(p))
    learned = F.col("role") == LEARNED_ROLE
    written = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        head.alias("head"), _flatten(parts).alias("content"), learned.alias("learned"),
        F.transform(attached, lambda p: p["reference"]).alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda n, p: n + _tokens(p)).alias("attachment_tokens"),
    ).withColumn("formatted", F.concat("head", "content", F.lit(f"{TURN_END}\n")))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "formatted")
    return written.select(
        "conv_id", (F.row_number().over(in_order) - 1).alias("position"),
        F.coalesce(
            F.sum(F.length("formatted")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("turn_start"),
        "formatted",
        F.when(F.col("learned"), F.length("head")).alias("loss_start"),
        F.when(F.col("learned"), F.length("content")).alias("loss_chars"),
        "attachments", "attachment_tokens",
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Whole conversations of ``turns``: ``conv_id``, ``formatted`` and ``masks``.

    ``masks`` has an entry (turn_start, loss_start, loss_chars) for every turn, in order.
    """
    turn = F.struct("position", "formatted", "turn_start", "loss_start", "loss_chars")
    gathered = format_turns(turns).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select(
        "conv_id", F.array_join("turns.formatted", "").alias("formatted"),
        F.transform("turns", lambda t: F.struct(t["turn_start"], t["loss_start"], t["loss_chars"])).alias("masks"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), unescaped."""

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        skipped = F.length(role) + 2
        text = F.substring(turn, skipped, F.length(turn) - skipped - len(TURN_END))
        role = F.regexp_replace(F.regexp_replace(unescape(role), "%0A", "\n"), "%25", "%")
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    turns = F.split(formatted, r"<\|im_start\|>")  # the first piece, before any turn, is empty
    return F.transform(F.slice(turns, 2, F.size(turns)), read)


def chat_report(turns: DataFrame) -> DataFrame:
    """What the formatted conversations of ``turns`` hold when read back.

    ``conv_id``; ``n_turns`` and ``turns_sha256`` (role and text of every turn);
    ``loss_chars`` and ``loss_sha256`` (the unescaped text under the loss mask);
    ``formatted_chars``.
    """
    segments = F.split("formatted", r"(?=<\|im_start\|>)")
    learned = F.transform(
        F.arrays_zip(segments.alias("turn"), F.col("masks").alias("mask")),
        lambda pair: F.when(
            pair["mask"]["loss_start"].isNotNull(),
            unescape(F.substring(pair["turn"], pair["mask"]["loss_start"] + 1, pair["mask"]["loss_chars"])),
        ).otherwise(""),
    )
    read = format_conversations(turns).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned"),
    )
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
