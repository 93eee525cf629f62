"""Build chat training samples from multi-speaker dialogues, using only Spark SQL.

Each dialogue is rendered once per participant. That speaker's turns get the assistant role, the
other participants become named users, and the loss mask covers only the assistant's messages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.llm.corpus import sanitize_text
from linemeter.llm.expressions import let, running_sum
from linemeter.operators.ordered import OrderedGroups, RunningAggregate
from linemeter.operators.skew import pair_up
from linemeter.storage.workspace import write_scratch_table

# Non-null sort keys for turns. Turns with a missing turn number sort last.
_TURN_ORDER_COLS = ["unnumbered", "turn", "tie"]
_CONVERSATION_KEYS = ["has_id", "id"]


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn, and the speakers that never get the assistant role."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_speaker: str = "system"
    unknown_speaker: str = "unknown"

    def defused(self, text: Column) -> Column:
        """Escape markers in the text by inserting a space, so they cannot open or close a turn."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 512,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per conversation, ``part`` and ``speaker``, with the rendered ``text``.

    ``mask`` lists the ``start`` and ``end`` offsets, in code points, of each assistant message,
    including its end marker. ``n_turns``, ``n_own_turns`` and ``n_masked`` (code points) are summary
    counts. Conversations longer than ``max_turns`` are split into parts, numbered from 0, so row
    and task sizes do not grow with conversation length. Every part is rendered for every
    participant, and concatenating a participant's parts in order gives the full rendering. Mask
    offsets are relative to the start of their part.

    Turns are sorted by turn number, nulls last, with ties broken by a hash of speaker and text.
    Exact duplicate rows are rendered once. Null text is treated as empty, and rows with a null id
    form one conversation. System turns and turns without a speaker are context only, so a
    conversation with no other turns produces no rows, as does an empty table. Turns are never
    truncated, and other columns are ignored.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be positive")
    conv_id = F.col(id_col).cast("long")
    turn = F.col(turn_col).cast("long")
    speaker = F.col(speaker_col).cast("string")
    normalized = turns.select(
        conv_id.isNotNull().alias("has_id"),
        F.coalesce(conv_id, F.lit(0)).alias("id"),
        turn.isNull().alias("unnumbered"),
        F.coalesce(turn, F.lit(0)).alias("turn"),
        F.xxhash64(speaker.isNull(), speaker, sanitize_text(text_col)).alias("tie"),
        speaker.alias("speaker"),
        template.defused(sanitize_text(text_col)).alias("text"),
    )
    short_df, long_df = _split_long_conversations(normalized, max_turns)
    speakers = F.array_distinct(
        F.filter("turns.speaker", lambda s: s != template.system_speaker)
    )
    short_dialogues = _collect_dialogues(
        template, short_df, _CONVERSATION_KEYS
    ).withColumn("part", F.lit(0).cast("long"))
    perspectives = short_dialogues.withColumn("viewer", F.explode(speakers))
    if not long_df.isEmpty():
        participant_turns = long_df.where(F.col("speaker") != template.system_speaker)
        viewers = participant_turns.select(
            *_CONVERSATION_KEYS, F.col("speaker").alias("viewer")
        ).distinct()
        parts = _collect_dialogues(template, long_df, [*_CONVERSATION_KEYS, "part"])
        join_inputs = write_scratch_table(parts, "long-parts"), write_scratch_table(
            viewers, "viewers"
        )
        perspectives = perspectives.unionByName(
            pair_up(*join_inputs, _CONVERSATION_KEYS, ["part"], ["viewer"])
        )
    assistant_header = f"{template.start}assistant\n"

    def render_for_viewer(turn: Column) -> Column:
        header = F.when(_is_viewer_turn(turn), assistant_header).otherwise(
            turn["header"]
        )
        return F.concat(header, turn["body"], F.lit("\n"))

    def build_mask_span(turn: Column, index: Column) -> Column:
        # Every viewer turn up to this one swaps in the assistant header, shifting later offsets.
        end = (
            turn["end"]
            - 1
            + (index + 1) * (len(assistant_header) - F.length(turn["header"]))
        )
        return F.struct((end - F.length(turn["body"])).alias("start"), end.alias("end"))

    samples = perspectives.select(
        F.when(F.col("has_id"), F.col("id")).alias("conv_id"),
        "part",
        F.col("viewer").alias("speaker"),
        F.array_join(F.transform("turns", render_for_viewer), "").alias("text"),
        F.transform(F.filter("turns", _is_viewer_turn), build_mask_span).alias("mask"),
        F.size("turns").cast("long").alias("n_turns"),
    )
    n_masked = F.aggregate(
        "mask",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return samples.withColumns(
        {"n_own_turns": F.size("mask").cast("long"), "n_masked": n_masked}
    )


def _split_long_conversations(
    turns: DataFrame, max_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the turns of short conversations, and those of long ones with a ``part`` number."""
    turn_counts = turns.groupBy(*_CONVERSATION_KEYS).count()
    long_keys = write_scratch_table(
        turn_counts.where(F.col("count") > max_turns).drop("count"),
        "long-conversations",
    )
    short_df = turns.join(long_keys, _CONVERSATION_KEYS, "left_anti")
    long_df = write_scratch_table(
        turns.join(long_keys, _CONVERSATION_KEYS, "left_semi").distinct(), "long-turns"
    )
    ranked = OrderedGroups.sampled(long_df, _CONVERSATION_KEYS, _TURN_ORDER_COLS).scan(
        long_df, rank=RunningAggregate.count()
    )
    part = F.floor((F.col("rank") - 1) / max_turns)
    return short_df, ranked.withColumn("part", part)


def _collect_dialogues(
    template: ChatTemplate, turns: DataFrame, keys: list[str]
) -> DataFrame:
    """Return one row per key, with its ``turns`` sorted and rendered with no assistant role."""
    sorted_turns = F.array_sort(
        F.collect_set(F.struct(*_TURN_ORDER_COLS, "speaker", "text"))
    ).alias("turns")
    # Fix the partition count, or AQE would coalesce by size before the per-speaker fan-out.
    num_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = turns.repartition(num_partitions, *keys).groupBy(*keys)
    return grouped.agg(sorted_turns).withColumn(
        "turns", _render_as_observer(template, F.col("turns"))
    )


def _render_as_observer(template: ChatTemplate, turns: Column) -> Column:
    """Render each turn's ``header`` and ``body`` with no assistant role, and add its end offset."""

    def render_turn(turn: Column) -> Column:
        name = template.defused(
            F.coalesce(turn["speaker"], F.lit(template.unknown_speaker))
        )
        user_role = F.concat(F.lit("user name="), F.regexp_replace(name, r"\s", "_"))
        role = F.when(turn["speaker"] == template.system_speaker, "system").otherwise(
            user_role
        )
        return F.struct(
            turn["speaker"].alias("speaker"),
            F.concat(F.lit(template.start), role, F.lit("\n")).alias("header"),
            F.concat(turn["text"], F.lit(template.end)).alias("body"),
        )

    def add_end_offsets(turns: Column) -> Column:
        lengths = F.transform(
            turns, lambda t: F.length(t["header"]) + F.length(t["body"]) + 1
        )
        return F.zip_with(
            turns, running_sum(lengths), lambda turn, end: turn.withField("end", end)
        )

    return let(F.transform(turns, render_turn), add_end_offsets)


def _is_viewer_turn(turn: Column) -> Column:
    return turn["speaker"].eqNullSafe(F.col("viewer"))
