"""Chat training texts from every participant's point of view.

For each participant the dialogue is rendered with that speaker as the assistant and all others
as named users. Only the assistant's words are to be learned; their places are returned as
spans. System messages stay as they are in every view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.sources.tables import read_table

START, STOP = "<|im_start|>", "<|im_end|>"


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the view of each of its participants."""
    return perspectives(read_table(spark, data_dir, "conversations"))


def perspectives(turns: DataFrame, part_turns: int = 256, context_turns: int = 16) -> DataFrame:
    """``conv_id, part, speaker, n_turns, text, learned`` for each participant of each conversation.

    ``turns`` has ``conv_id, turn, role, text``. ``learned`` lists the start (from 0) and length in characters of what the
    speaker says, end marks included. Long conversations are rendered in parts of ``part_turns`` turn
    numbers, so none is gathered whole; a speaker gets the parts they speak in. A part begins with what was said in the last
    ``context_turns`` numbers of the part before, which is neither learned there nor in ``n_turns``. Turns
    with equal numbers stand in the order of role and text; repeated rows stay. A
    null role speaks as ``unknown``, null texts are empty, and turns without a number come first, in a part of their own.
    Marks inside a text are broken with a space, so texts can't begin a turn.
    """
    said = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|im_(start|end)\|>", r"<| im_$1 |>")
    name = F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"[\s<>|]+", "_")
    part = F.floor(F.col("turn") / part_turns)
    own = F.struct(part.alias("part"), F.lit(False).alias("context"))
    following = F.struct((part + 1).alias("part"), F.lit(True).alias("context"))
    last = F.col("turn") >= (part + 1) * part_turns - context_turns
    parts = (turns.select("conv_id", "turn", name.alias("name"), said.alias("said"),
                          F.explode(F.when(last, F.array(own, following)).otherwise(F.array(own))).alias("at"))
             .groupBy("conv_id", F.col("at.part").alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "name", "said", "at.context"))).alias("messages")))
    new = F.filter("messages", lambda m: ~m["context"])
    speakers = F.array_distinct(F.filter(F.transform(new, lambda m: m["name"]), lambda n: n != "system"))
    views = parts.select("conv_id", "part", "messages", F.explode(speakers).alias("speaker"))

    def rendered(message):
        own = message["name"] == F.col("speaker")
        head = (F.when(own, "assistant").when(message["name"] == "system", "system")
                .otherwise(F.concat(F.lit("user name="), message["name"])))
        return F.struct((own & ~message["context"]).alias("learned"), F.concat(F.lit(START), head, F.lit("\n")).alias("head"),
                        F.concat(message["said"], F.lit(STOP)).alias("body"))

    def measured(so_far, message):
        begin = so_far["at"] + F.length(message["head"])
        size = F.length(message["body"])
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct((begin + size + 1).alias("at"),
                        F.when(message["learned"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start: int, length: int>>)").alias("spans"))
    pieces = views.withColumn("pieces", F.transform("messages", rendered))
    return pieces.select(
        "conv_id", "part", "speaker", F.size(new).alias("n_turns"),
        F.concat_ws("", F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n")))).alias("text"),
        F.aggregate("pieces", none, measured, lambda end: end["spans"]).alias("learned"))
