"""Build chat training samples from multi-party conversations, one per participant.

Uses only built-in DataFrame functions. A conversation of typical length is shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytide.operators.joins import broadcast_if_small
from paytide.operators.sequences import prefix_scan_skewed
from paytide.runtime import materialize

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
UNKNOWN_SPEAKER = "unknown"

# Approximate number of characters that the template markers add to a turn.
_TURN_OVERHEAD = 32
_SAMPLE_KEYS = ("dialogue", "perspective")


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn: ``START role[ name=SPEAKER]\\ncontent END\\n``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a space, to prevent turn injection."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


CHATML = ChatTemplate()


def render_per_participant(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = CHATML,
    part_length: int = 1_000_000,
) -> DataFrame:
    """Render ``(conv_id, turn, text)`` rows once for each participant in the ``speaker`` column.

    The participant, ``perspective``, takes the assistant role and all others become named users.
    The ``system`` speaker keeps its role and is not a participant. Each sample has ``conv_id``,
    ``part``, ``n_turns``, ``text``, ``messages`` and a loss ``mask``: the end-exclusive code point
    spans of the participant's own content and its end markers.

    A conversation longer than ``part_length`` characters is split at turn boundaries into parts of
    about that length, numbered from 0. Each part is rendered only for its own participants.

    Identical rows are deduplicated. Ties on turn number are broken by speaker and text, and null
    turn numbers sort last. Null text is treated as empty, a null speaker becomes ``unknown``, and
    rows with a null ``conv_id`` form one conversation. System-only conversations produce no
    samples. Other columns are ignored.
    """
    turn = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        F.col("turn").alias("number"),
        F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    parts = _assign_parts(turns.select("conv_id", turn.alias("turn")), part_length)
    dialogues = parts.groupBy(F.struct("conv_id", "part").alias("dialogue")).agg(
        F.sort_array(F.collect_set("turn")).alias("turns")
    )
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    samples = dialogues.withColumn("perspective", F.explode(participants))
    sample_turns = samples.select(
        *_SAMPLE_KEYS, F.posexplode("turns").alias("place", "turn")
    )
    return (
        _render_samples(sample_turns, template)
        .select("dialogue.*", "*")
        .drop("dialogue")
    )


def _assign_parts(turns: DataFrame, part_length: int) -> DataFrame:
    """Add a ``part`` column, running a distributed prefix sum over long conversations only."""
    length = (F.length("turn.text") + F.length("turn.speaker") + _TURN_OVERHEAD).cast(
        "bigint"
    )
    conv_lengths = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum(length).alias("length")
    )
    long_ids = materialize(
        conv_lengths.filter(F.col("length") > part_length).select("long_id")
    )
    unsplit_turns = turns.withColumn("part", F.lit(0).cast("bigint"))
    if long_ids.isEmpty():
        return unsplit_turns
    long_ids = broadcast_if_small(long_ids)
    join_cond = F.col("conv_id").eqNullSafe(F.col("long_id"))
    with_lengths = (
        turns.join(long_ids, join_cond, "left_semi")
        .distinct()
        .withColumn("before", length)
    )
    with_offsets = prefix_scan_skewed(
        with_lengths, ["conv_id"], ["turn"], {"before": F.sum}
    )
    split_turns = with_offsets.select(
        "conv_id", "turn", F.floor(F.zeroifnull("before") / part_length)
    )
    return unsplit_turns.join(long_ids, join_cond, "left_anti").union(split_turns)


def _render_samples(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Aggregate turns into one row per sample. They are co-located, so no shuffle is needed."""
    speaker = F.col("turn.speaker")
    is_assistant = F.col("role") == ASSISTANT
    role = F.when(speaker == F.col("perspective"), ASSISTANT).when(
        speaker == SYSTEM, SYSTEM
    )
    name = F.regexp_replace(template.defused(speaker), r"\s+", "_")
    messages = turns.withColumns(
        {
            "role": role.otherwise(USER),
            "name": F.when(role.isNull(), name),
            "content": template.defused(F.col("turn.text")),
        }
    )
    header = F.concat(
        F.lit(template.start), F.concat_ws(" name=", "role", "name"), F.lit("\n")
    )
    rendered_turn = F.concat(header, "content", F.lit(f"{template.end}\n"))
    running_window = (
        Window.partitionBy(*_SAMPLE_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = messages.withColumn("piece", rendered_turn).withColumn(
        "end", F.sum(F.length("piece")).over(running_window) - 1
    )
    span = F.struct(
        (F.col("end") - F.length("content") - len(template.end)).alias("start"), "end"
    )

    def collect_ordered(value: Column) -> Column:
        return F.sort_array(F.collect_list(F.struct("place", value.alias("value"))))[
            "value"
        ]

    return with_offsets.groupBy(*_SAMPLE_KEYS).agg(
        F.count("*").alias("n_turns"),
        F.array_join(collect_ordered(F.col("piece")), "").alias("text"),
        F.sort_array(F.collect_list(F.when(is_assistant, span))).alias("mask"),
        collect_ordered(
            F.struct("role", "name", "content", is_assistant.alias("train"))
        ).alias("messages"),
    )
