"""Reports on each conversation's latest fetch.

Each report explodes only the arrays it needs. Flattening everything would produce a Cartesian product of sibling
arrays and overcount values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    to_date,
    transform,
    try_element_at,
    when,
)

from nestlake.calls.fetches import (
    SESSION_KEY,
    flatten_session_field,
    get_latest_fetches,
)
from nestlake.functions.times import seconds_between
from nestlake.operators.flatten import flatten
from nestlake.operators.json_read import with_json_object
from nestlake.operators.ordered import with_preceding_sum

CUSTOM_DATA_SCHEMA = (
    "ticket bigint, opened timestamp_ltz, customer struct<tier string, verified boolean>, "
    "origin string, topics array<string>"
)
ORIGIN_SCHEMA = "app string, score double"

# A KLL sketch is exact for up to this many values, and has a rank error of about 0.07% beyond that.
_SKETCH_SIZE = 4096


def agent_daily_metrics(calls: DataFrame) -> DataFrame:
    """Compute the count, sum, maximum and mean of each metric per agent and day."""
    return (
        _explode_agent_session_field(calls, "metrics")
        .dropna(subset=["name", "emit_date", "value"])
        .groupBy(
            "user_id",
            to_date("emit_date").alias("emit_day"),
            col("name").alias("metric_name"),
        )
        .agg(
            count_distinct("conversation_id").alias("conversations"),
            count("*").alias("readings"),
            F.sum("value").alias("total"),
            F.max("value").alias("highest"),
            avg("value").alias("mean"),
        )
    )


def agent_busy_time(calls: DataFrame) -> DataFrame:
    """Compute each agent's total busy time, number of busy intervals and peak number of concurrent segments.

    A sweep line over start and end events tracks the number of active segments. The running sum is split into ranges
    to handle skew, because a single agent, such as a bot, may account for a large share of all segments.
    """
    segments = _explode_agent_session_field(calls, "segments").filter(
        col("segment_end") > col("segment_start")
    )
    events = (
        segments.selectExpr(
            "user_id", "stack(2, segment_start, 1, segment_end, -1) AS (moment, step)"
        )
        .groupBy("user_id", "moment")
        .agg(F.sum("step").alias("step"), count_if(col("step") == 1).alias("starts"))
    )
    running_counts = with_preceding_sum(
        events, ["user_id"], ["moment"], "step", "open_before"
    )
    open_after = col("open_before") + col("step")
    is_start = col("open_before") == 0
    is_end = open_after == 0
    epoch_seconds = seconds_between(expr("TIMESTAMP_NTZ '1970-01-01'"), col("moment"))
    return running_counts.groupBy("user_id").agg(
        F.sum("starts").alias("segments"),
        F.sum(when(is_end, epoch_seconds).when(is_start, -epoch_seconds))
        .cast("double")
        .alias("busy_seconds"),
        count_if(is_start).alias("stretches"),
        F.max(open_after).alias("peak"),
    )


def match_metrics_to_segments(calls: DataFrame) -> DataFrame:
    """Match each metric to the latest-starting segment in its session that contains its emit time."""
    metrics = (
        get_latest_fetches(calls, col("participants.sessions").alias("sessions"))
        .select(
            "conversation_id",
            posexplode("sessions").alias("participant_pos", "sessions"),
        )
        .select(
            *SESSION_KEY[:2], posexplode("sessions").alias("session_pos", "session")
        )
        .select(
            *SESSION_KEY,
            "session.segments",
            posexplode("session.metrics").alias("metric_pos", "metric"),
        )
        .filter(col("metric").isNotNull())
    )
    emitted_at = col("metric.emit_date")

    def get_start_if_matching(segment: Column) -> Column:
        is_match = (segment.segment_start < emitted_at) & (
            coalesce(segment.segment_end, emitted_at) >= emitted_at
        )
        return when(is_match, segment.segment_start)

    latest_start = array_max("starts")
    return metrics.withColumn(
        "starts", transform("segments", get_start_if_matching)
    ).select(
        *SESSION_KEY,
        "metric_pos",
        col("metric.name").alias("metric_name"),
        col("metric.value").alias("metric_value"),
        (array_position("starts", latest_start) - 1).cast("int").alias("segment_pos"),
        latest_start.alias("segment_start"),
    )


def division_daily_summary(calls: DataFrame) -> DataFrame:
    """Compute conversation, agent and campaign counts, mean duration and mean wait time per division and day."""
    start = col("conversation_start")
    end = col("conversation_end")
    conversations = get_latest_fetches(
        calls,
        _distinct_non_null("division_ids").alias("division_id"),
        to_date(start).alias("call_day"),
        _distinct_non_null("participants.user_id").alias("agents"),
        try_element_at("attributes", lit("campaign")).alias("campaign"),
        when(end >= start, seconds_between(start, end)).cast("double").alias("seconds"),
        col("routing.queue.`wait (ms)`").alias("wait_ms"),
    )
    exploded = conversations.withColumn("division_id", explode_outer("division_id"))
    is_first_row = coalesce("place", lit(0)) == 0
    return (
        exploded.select("*", posexplode_outer("agents").alias("place", "agent"))
        .groupBy("division_id", "call_day")
        .agg(
            count_if(is_first_row).alias("conversations"),
            count_distinct("agent").alias("agents"),
            count_distinct("campaign").alias("campaigns"),
            avg(when(is_first_row, col("seconds"))).alias("mean_seconds"),
            avg(when(is_first_row, col("wait_ms"))).alias("mean_wait_ms"),
        )
    )


def metric_percentiles(
    calls: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of each metric per queue. Estimates are observed values, never interpolated."""
    readings = transform(
        flatten_session_field("metrics"),
        lambda m: struct(m["name"].alias("metric_name"), m["value"]),
    )
    sketches = (
        get_latest_fetches(
            calls, col("routing.queue.name").alias("queue"), readings.alias("metrics")
        )
        .select("queue", inline("metrics"))
        .dropna(subset=["metric_name", "value"])
        .groupBy("queue", "metric_name")
        .agg(
            count("*").alias("readings"),
            kll_sketch_agg_bigint("value", _SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = {
        f"p{p}": kll_sketch_get_quantile_bigint("sketch", lit(p / 100))
        for p in percentiles
    }
    return sketches.withColumns(estimates).drop("sketch")


def custom_data(calls: DataFrame) -> DataFrame:
    """Parse the ``custom_data`` JSON attribute and the JSON embedded in its ``origin``, returning one row per topic.

    Text that isn't a JSON object is kept in ``value``.
    """
    text = try_element_at("attributes", lit("custom_data")).alias("text")
    parsed = with_json_object(
        get_latest_fetches(calls, text).dropna(subset="text"),
        "text",
        CUSTOM_DATA_SCHEMA,
        "data",
    )
    nested = with_json_object(parsed, "data.origin", ORIGIN_SCHEMA, "origin").select(
        "conversation_id",
        *("data.ticket", "data.opened", "data.customer", "origin", "data.topics"),
        when(col("data").isNull(), col("text")).alias("value"),
    )
    flat = flatten(nested)
    return flat.select(*flat.drop("value").columns, "value")


def _explode_agent_session_field(calls: DataFrame, field: str) -> DataFrame:
    """Explode the session array ``field`` into one row per element, for agent participants only."""
    return (
        get_latest_fetches(
            calls,
            F.filter("participants", lambda p: p.user_id.isNotNull()).alias("agents"),
        )
        .select("conversation_id", inline("agents"))
        .select(
            "conversation_id",
            "user_id",
            explode(col("sessions")[field]).alias("elements"),
        )
        .select("conversation_id", "user_id", inline("elements"))
    )


def _distinct_non_null(array: str) -> Column:
    return array_distinct(array_compact(array))
