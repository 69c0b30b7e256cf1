"""Training text from dialogues, once from the view of every participant.

In each view one participant is the assistant and all others are users with their
names; the spans to learn from are the assistant's messages. System messages are context for
everyone and have no view of their own. A dialogue is rendered as one text. Only one of more than ``PART``
messages comes in parts, so that a dialogue that holds a third of all messages is
spread over many tasks; its parts follow each other by number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.sources.tables import read_table

PART = 512
SYSTEM = "system"
UNNAMED = "unknown"


def rotate_perspectives(messages: DataFrame) -> DataFrame:
    """One row per participant and part: ``conv_id, perspective, part, text, learned, n_messages``.

    ``part`` counts from 0 within a dialogue.

    ``messages`` holds ``conv_id, turn, role, text``; the role names the speaker. A
    message becomes ``<|assistant|>text<|end|>`` in its speaker's own view and ``<|user
    name=...|>text<|end|>`` in others. Messages of the role ``system`` become ``<|system|>text<|end|>`` in every
    view, so a dialogue with no one else has none. ``learned`` lists the character spans ``start, stop``
    of the assistant's texts with their end marks. ``<|`` within a text is written ``< |``,
    so no text can pose as a mark.

    Messages are ordered by turn, then by speaker and text; those without a turn come
    last. A null text is empty, a null role is the speaker ``unknown``, and rows without a
    conversation ID form one dialogue. Repeated rows are repeated messages; other columns are ignored.
    """
    quoted = lambda column: F.replace(column, F.lit("<|"), F.lit("< |"))
    rows = messages.select(
        F.struct(F.col("conv_id").alias("id")).alias("conv"),
        F.coalesce(F.col("turn").cast("long"), F.lit(2**62)).alias("turn"),
        quoted(F.coalesce("role", F.lit(UNNAMED))).alias("speaker"),
        quoted(F.coalesce("text", F.lit(""))).alias("text"),
    ).withColumn("stretch", F.floor(F.col("turn") / PART))
    # Messages are numbered in stretches of turns, which start from the number of messages before them.
    before = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("conv", "stretch").count().select("conv", "stretch", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    order = Window.partitionBy("conv", "stretch").orderBy("turn", "speaker", "text")
    numbered = rows.withColumn("within", F.row_number().over(order) - 1).join(earlier, ["conv", "stretch"])
    numbered = numbered.withColumn("place", F.col("earlier") + F.col("within")).withColumn("part", F.floor(F.col("place") / PART))
    parts = numbered.groupBy("conv", "part").agg(F.array_sort(F.collect_list(F.struct("place", "speaker", "text"))).alias("said"))
    views = parts.join(rows.where(F.col("speaker") != SYSTEM).select("conv", F.col("speaker").alias("perspective")).distinct(), "conv")

    own = lambda message: message["speaker"] == F.col("perspective")
    context = lambda message: F.when(message["speaker"] == SYSTEM, F.lit("<|system|>"))
    head = lambda message: F.when(own(message), F.lit("<|assistant|>")).otherwise(F.coalesce(context(message), F.concat(F.lit("<|user name="), message["speaker"], F.lit("|>"))))
    rendered = F.transform(
        "said", lambda message: F.struct(own(message).alias("own"), head(message).alias("head"), F.concat(message["text"], F.lit("<|end|>")).alias("body"))
    )
    no_spans = F.array().cast("array<struct<start:int,stop:int>>")
    placed = F.aggregate(
        "rendered",
        F.struct(F.lit(0).alias("length"), no_spans.alias("spans")),
        lambda done, message: F.struct(
            (done["length"] + F.length(message["head"]) + F.length(message["body"])).alias("length"),
            F.when(
                message["own"],
                F.array_append(
                    done["spans"],
                    F.struct(
                        (done["length"] + F.length(message["head"])).alias("start"),
                        (done["length"] + F.length(message["head"]) + F.length(message["body"])).alias("stop"),
                    ),
                ),
            ).otherwise(done["spans"]).alias("spans"),
        ),
    )
    return views.withColumn("rendered", rendered).select(
        F.col("conv.id").alias("conv_id"), "perspective", "part",
        F.array_join(F.transform("rendered", lambda message: F.concat(message["head"], message["body"])), "").alias("text"),
        placed["spans"].alias("learned"), F.size("said").alias("n_messages"),
    )


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the view of each of its participants."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations", ["conv_id", "turn", "role", "text"]))
