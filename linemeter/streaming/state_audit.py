"""Reconcile a job's checkpointed state with its source topic.

State is cumulative, so a missed or duplicated input file affects every later snapshot, and
repairing the output table does not help. The audit reads the state through Spark's state store data
source, in parallel and without affecting the job, and recomputes the same metrics from the topic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemeter.functions.literals import is_below_offsets
from linemeter.operators.customers import get_latest_flags
from linemeter.operators.offsets import collect_offsets_by_partition
from linemeter.operators.records import union_by_name
from linemeter.streaming.core import ChargeBands, SnapshotJob, StrictSnapshotJob

# Relative tolerance for floating-point sums, which depend on the order of addition.
FLOAT_TOLERANCE = 1e-9


def read_state(
    checkpoint: str, template_df: DataFrame, batch_id: int | None = None
) -> DataFrame:
    """Read an aggregation's state as of a batch (default: latest), with ``template_df``'s columns.

    Supports sums, counts, minimums and maximums, whose stored state equals their result.
    """
    reader = template_df.sparkSession.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    state_df = reader.load(checkpoint)
    key_fields, value_fields = (
        state_df.schema[name].dataType.fields for name in ("key", "value")
    )
    if [f.dataType.simpleString() for f in key_fields + value_fields] != [
        dtype for _, dtype in template_df.dtypes
    ]:
        raise ValueError(
            f"{checkpoint} does not hold the state of {template_df.columns}"
        )
    # State fields with duplicate names would all be read as one, so rename them with a cast first.
    value_ddl = ", ".join(
        f"`{name}` {dtype}" for name, dtype in template_df.dtypes[len(key_fields) :]
    )
    renamed_df = state_df.withColumn(
        "value", F.col("value").cast(f"struct<{value_ddl}>")
    )
    return renamed_df.select("key.*", "value.*").toDF(*template_df.columns)


def audit_totals(
    job: SnapshotJob, checkpoint: str, batch_id: int | None = None
) -> DataFrame:
    """Compare a job's checkpointed aggregates with values recomputed from its topic.

    Returns one row per ``state_key`` and ``figure``, with ``in_checkpoint``, ``in_topic`` and a
    ``finding``: ``right``, ``wrong``, ``unread`` (key missing from the state) or ``expired`` (key
    missing from the topic).

    A strict job's state is keyed by partition and records the last offset read, so it is compared
    with only the consumed messages, at any batch that the checkpoint still retains. Other jobs are
    compared with the whole topic and should have caught up with it. A skipped backlog, or messages
    that expired after the job read them, also cause mismatches.
    """
    messages = job.topic.read()
    if isinstance(job, StrictSnapshotJob):
        keys = ["msg_partition"]
        state_df = read_state(checkpoint, job.by_partition(messages), batch_id)
        end_offsets = collect_offsets_by_partition(state_df, F.col("last_offset") + 1)
        is_covered = is_below_offsets(end_offsets) | ~F.col("msg_partition").isin(
            list(end_offsets)
        )
        expected_df = job.by_partition(messages.where(is_covered))
        state_df, expected_df = state_df.drop("last_offset"), expected_df.drop(
            "last_offset"
        )
    else:
        expected_df = job.aggregate(messages)
        keys = ["total_day_charge"] if isinstance(job, ChargeBands) else []
        state_df = read_state(checkpoint, expected_df, batch_id)

    stored = F.col("in_checkpoint.value")
    expected = F.col("in_topic.value")
    is_double = F.col("figure").isin(
        [name for name, dtype in state_df.dtypes if dtype == "double"]
    )
    is_close = F.abs(stored - expected) <= FLOAT_TOLERANCE * (
        1 + F.least(F.abs(stored), F.abs(expected))
    )
    is_equal = stored.eqNullSafe(expected) | (is_double & is_close)
    comparison_df = _join_for_comparison(
        _unpivot_metrics(state_df, keys),
        _unpivot_metrics(expected_df, keys),
        ["state_key", "figure"],
    )
    return comparison_df.select(
        "state_key",
        "figure",
        stored.alias("in_checkpoint"),
        expected.alias("in_topic"),
        _classify_finding(is_equal),
    )


def audit_statuses(churn_df: DataFrame, checkpoint: str) -> DataFrame:
    """Return each customer's churn status ``in_checkpoint`` and ``in_topic``, with a ``finding``.

    The checkpoint must belong to a ``CustomerStatus`` job. Findings are the same as in
    ``audit_totals``. A status matches only if it comes from the exact message that holds the
    customer's latest flag, since that determines which late flags can replace it.
    """
    expected_df = get_latest_flags(churn_df)
    comparison_df = _join_for_comparison(
        read_state(checkpoint, expected_df), expected_df, ["customer"]
    )
    return comparison_df.select(
        "customer",
        *(
            F.col(f"{side}.flag.churned").alias(side)
            for side in ("in_checkpoint", "in_topic")
        ),
        _classify_finding(F.col("in_checkpoint") == F.col("in_topic")),
    )


def _unpivot_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    metric_cols = (
        F.col(name).cast("double") for name in df.columns if name not in keys
    )
    keyed_df = df.select(F.concat_ws("/", *keys).alias("state_key"), *metric_cols)
    return keyed_df.unpivot("state_key", None, "figure", "value")


def _join_for_comparison(
    state_df: DataFrame, expected_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key, with each side's non-key columns as a struct (null if missing)."""
    value_struct = F.struct(*(name for name in state_df.columns if name not in keys))
    sides = {"in_checkpoint": state_df, "in_topic": expected_df}
    combined_df = union_by_name(
        *(df.select(*keys, value_struct.alias(side)) for side, df in sides.items())
    )
    return combined_df.groupBy(*keys).agg(*(F.max(side).alias(side) for side in sides))


def _classify_finding(is_equal: Column) -> Column:
    return (
        F.when(F.col("in_checkpoint").isNull(), "unread")
        .when(F.col("in_topic").isNull(), "expired")
        .when(is_equal, "right")
        .otherwise("wrong")
        .alias("finding")
    )
