"""Chat formatting with perspective rotation: render each dialogue once per participant, who acts as the assistant.

Uses only built-in Spark functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.frames import skew_join_aggregate, checkpoint_and_clean_shuffle

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
PART_CHARS = 1 << 20

_SORT_COLUMNS = ("turn_missing", "turn", "speaker", "text_hash")
_MARKER_PATTERN = f"(?={re.escape(START)}|{re.escape(END)})(.)"


def _escape_markers(text: Column) -> Column:
    """Insert a space into each start or end marker so that the text cannot spoof a message boundary."""
    return F.regexp_replace(text, _MARKER_PATTERN, "$1 ")


def _exclusive_prefix_sum(
    value: Column, partition_cols: list[str], order: tuple[str, ...]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def _message_size() -> Column:
    return F.length("text") + len(START + END)


def _participant() -> Column:
    return F.when(F.col("speaker") != SYSTEM, F.col("speaker"))


def _rotate_whole(messages: DataFrame) -> DataFrame:
    """Replicate each message once per participant. Rows are exploded after the only shuffle."""
    deduped = (
        messages.repartition("dialogue")
        .distinct()
        .withColumn("part", F.lit(0).cast("long"))
    )
    with_participants = deduped.withColumn(
        "cast", F.collect_set(_participant()).over(Window.partitionBy("dialogue"))
    )
    return with_participants.withColumn("participant", F.explode("cast")).drop("cast")


def _rotate_in_parts(messages: DataFrame) -> DataFrame:
    """Rotate dialogues too large for one task. A prefix sum over range partitions gives the offsets used for parts."""
    range_partitioned = messages.distinct().repartitionByRange(
        "dialogue", *_SORT_COLUMNS
    )
    with_range_id = checkpoint_and_clean_shuffle(
        range_partitioned.withColumn("range", F.spark_partition_id())
    )
    range_sizes = with_range_id.groupBy("dialogue", "range").agg(
        F.sum(_message_size()).alias("size")
    )
    range_starts = range_sizes.select(
        "dialogue",
        "range",
        _exclusive_prefix_sum(F.col("size"), ["dialogue"], ("range",)).alias("start"),
    )
    offset = F.col("start") + _exclusive_prefix_sum(
        _message_size(), ["dialogue", "range"], _SORT_COLUMNS
    )
    participants = (
        with_range_id.select("dialogue", _participant().alias("participant"))
        .dropna()
        .distinct()
    )
    with_offsets = with_range_id.join(range_starts, ["dialogue", "range"]).withColumn(
        "offset", offset
    )
    return skew_join_aggregate(with_offsets, participants, "dialogue")


def _render(rotated: DataFrame) -> DataFrame:
    group_cols = ["dialogue", "part", "participant"]
    is_assistant = F.col("speaker") == F.col("participant")
    name = _escape_markers(
        F.regexp_replace(F.coalesce("speaker", F.lit(UNKNOWN_SPEAKER)), r"\R", " ")
    )
    role = F.when(is_assistant, "assistant").when(F.col("speaker") == SYSTEM, SYSTEM)
    header = F.concat(
        F.lit(START), role.otherwise(F.concat(F.lit("user name="), name)), F.lit("\n")
    )
    formatted = rotated.withColumn("header", header).withColumn(
        "message", F.concat("header", "text", F.lit(f"{END}\n"))
    )
    with_offsets = formatted.drop("text").withColumn(
        "at", _exclusive_prefix_sum(F.length("message"), group_cols, _SORT_COLUMNS)
    )
    span = F.struct(
        (F.col("at") + F.length("header")).alias("start"),
        (F.col("at") + F.length("message") - 1).alias("end"),
    )
    return (
        with_offsets.groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_messages"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("at", "message")))["message"], ""
            ).alias("text"),
            F.sort_array(F.collect_list(F.when(is_assistant, span))).alias("mask"),
        )
        .select("dialogue.conv_id", "participant", "part", "n_messages", "text", "mask")
    )


def rotate_perspectives(
    conversations: DataFrame, speaker_col: str = "role", part_chars: int = PART_CHARS
) -> DataFrame:
    """Render each dialogue once per participant, returning conv_id, participant, part, n_messages, text and mask.

    The participant is rendered as the assistant and the others as named users. `mask` is the loss mask: zero-based
    (start, end) code point ranges covering the participant's messages and their end markers. Dialogues longer than
    `part_chars` are split at message boundaries into parts of about that size, which concatenate to the full text.

    Messages are ordered by `turn` (nulls last), then by speaker and text hash. Rows are deduplicated and null text is
    treated as empty. System and null speakers are not participants; a null speaker is rendered as an unknown user.
    Dialogues without participants produce no rows. Rows with a null `conv_id` form a single dialogue.
    """
    text = _escape_markers(F.coalesce("text", F.lit("")))
    messages = conversations.select(
        F.struct("conv_id").alias("dialogue"),
        F.isnull("turn").alias("turn_missing"),
        "turn",
        F.col(speaker_col).cast("string").alias("speaker"),
        text.alias("text"),
    ).withColumn("text_hash", F.xxhash64("text"))
    sizes = messages.groupBy("dialogue").agg(F.sum(_message_size()).alias("size"))
    long_dialogues = checkpoint_and_clean_shuffle(
        sizes.filter(F.col("size") > part_chars).select("dialogue")
    )
    if long_dialogues.isEmpty():
        return _render(_rotate_whole(messages))
    rotated_short = _rotate_whole(
        messages.join(long_dialogues, "dialogue", "left_anti")
    )
    rotated_long = _rotate_in_parts(
        messages.join(long_dialogues, "dialogue", "left_semi")
    )
    return _render(rotated_short).unionByName(
        _render(rotated_long.withColumn("part", F.expr(f"offset div {part_chars}")))
    )
