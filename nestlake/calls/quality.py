"""Compare audio quality across codecs and predict scores for unscored conversations."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    log1p,
    lower,
    sqrt,
    stddev_pop,
    to_date,
    try_divide,
    when,
)

from nestlake.calls.fetches import flatten_session_field, get_latest_fetches
from nestlake.functions.arrays import flat_map, length
from nestlake.operators.joins import lookup
from nestlake.operators.ordered import exact_median
from nestlake.scratch import checkpoint

# Valid range of the mean opinion score (MOS). Values outside it are measurement errors.
WORST_SCORE, BEST_SCORE = 1.0, 5.0

_NUM_HASH_FEATURES = 256
_RIDGE_PENALTY = 0.001


@dataclass(frozen=True)
class ScoreForecast:
    """Per-conversation ``predictions`` and one row of ``errors`` for the model and the training-mean baseline."""

    predictions: DataFrame
    errors: DataFrame


def summarize_codec_quality(calls: DataFrame) -> DataFrame:
    """Compute the mean, median and minimum MOS per codec and direction. A conversation counts once per codec."""
    keys = ["codec", "originating_direction"]
    histogram = checkpoint(
        get_latest_fetches(
            calls,
            "originating_direction",
            _valid_audio_score().alias("score"),
            _distinct_codecs().alias("codec"),
        )
        .withColumn("codec", explode("codec"))
        .groupBy(*keys, "score")
        .count()
    )
    scored_count = F.sum(when(col("score").isNotNull(), col("count")).otherwise(0))
    totals = histogram.groupBy(*keys).agg(
        F.sum("count").alias("conversations"),
        scored_count.alias("scored"),
        try_divide(F.sum(col("score") * col("count")), scored_count).alias("mean_mos"),
        F.min("score").alias("lowest_mos"),
    )
    medians = exact_median(
        histogram.dropna(subset="score"), keys, "score", "count", "median_mos"
    )
    return lookup(totals, medians, keys).select(
        *keys, "conversations", "scored", "mean_mos", "median_mos", "lowest_mos"
    )


def forecast_scores(calls: DataFrame, cutoff: date) -> ScoreForecast:
    """Train on conversations that started before ``cutoff`` and predict the MOS of the later ones.

    The model is a ridge regression on codec, direction and invalid packet features. Its normal equations are
    accumulated in a single pass.
    """
    invalid_packets = array_compact(
        flatten_session_field("media_endpoint_stats").invalid_packets
    )
    numeric_features = {
        "worst_packets": log1p(greatest(array_max(invalid_packets), lit(0))),
        "packet_reports": log1p(length(invalid_packets)),
        "codec_count": log1p(length(_distinct_codecs())),
    }
    direction = concat_ws("=", lit("direction"), lower("originating_direction"))
    examples = checkpoint(
        get_latest_fetches(
            calls,
            (to_date("conversation_start") < lit(cutoff)).alias("is_early"),
            _valid_audio_score().alias("actual_mos"),
            array_append(coalesce(_distinct_codecs(), array()), direction).alias(
                "terms"
            ),
            *[feature.alias(name) for name, feature in numeric_features.items()],
        )
    )
    train_df = examples.filter("is_early AND actual_mos IS NOT NULL")
    test_df = examples.filter("NOT is_early")
    mean, stddev = train_df.agg(avg("actual_mos"), stddev_pop("actual_mos")).first()
    baseline = lit(mean or (WORST_SCORE + BEST_SCORE) / 2)
    if stddev:
        stages = [
            HashingTF(
                inputCol="terms",
                outputCol="hashed_terms",
                numFeatures=_NUM_HASH_FEATURES,
            ),
            VectorAssembler(
                inputCols=["hashed_terms", *numeric_features], outputCol="features"
            ),
            LinearRegression(
                labelCol="actual_mos", regParam=_RIDGE_PENALTY, solver="normal"
            ),
        ]
        test_df = Pipeline(stages=stages).fit(train_df).transform(test_df)
    else:
        test_df = test_df.withColumn("prediction", baseline)
    clipped_prediction = least(
        greatest("prediction", lit(WORST_SCORE)), lit(BEST_SCORE)
    )
    predictions = test_df.select(
        "conversation_id", clipped_prediction.alias("predicted_mos"), "actual_mos"
    )

    def rmse(predicted: Column) -> Column:
        return sqrt(avg((predicted - col("actual_mos")) ** 2))

    errors = predictions.agg(
        count("actual_mos").alias("labelled"),
        rmse(col("predicted_mos")).alias("model_rmse"),
        rmse(baseline).alias("baseline_rmse"),
    )
    return ScoreForecast(predictions, errors)


def _valid_audio_score() -> Column:
    raw_score = col("media_stats_min_conversation_mos")
    return when(raw_score.between(WORST_SCORE, BEST_SCORE), raw_score)


def _distinct_codecs() -> Column:
    codecs = flat_map(
        flatten_session_field("media_endpoint_stats"), lambda stats: stats.codecs
    )
    return array_distinct(array_compact(codecs))
