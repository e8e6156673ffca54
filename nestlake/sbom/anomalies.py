"""Anomaly detection for SBOM exports, to catch exporter failures before loading.

Each export's features are scored only against exports that landed earlier. A feature's baseline is its rolling median
over the document's recent exports, which is robust to outliers. Its scale is estimated from the same exports and shrunk
toward the pooled estimate across all documents, with stronger shrinkage for shorter histories.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    expm1,
    get,
    greatest,
    lit,
    log1p,
    rint,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    to_date,
    transform,
    try_divide,
    when,
)

from nestlake.functions.arrays import with_sorted
from nestlake.operators.joins import lookup
from nestlake.operators.ordered import with_previous_values
from nestlake.sbom.licenses import is_license_missing
from nestlake.sbom.usages import (
    EXPORT_ORDER,
    LICENSE,
    VERSION,
    extract_library,
    get_usage_entries,
)
from nestlake.scratch import materialize

HISTORY_SIZE = 7

_SIZE = "size"
_DEFECT_RATES = (
    "missing_versions",
    "missing_licenses",
    "malformed_names",
    "repeated_entries",
)
_ARRIVAL_ORDER = ("landed_at", *EXPORT_ORDER)

# Lower bound on each scale, so small changes in a zero-variance feature don't trigger alerts.
_MIN_SCALES = {_SIZE: 0.25, **dict.fromkeys(_DEFECT_RATES, 0.1)}

# Weight of the pooled deviation, expressed as an equivalent number of the document's own exports.
_POOL_WEIGHT = 6


def extract_export_features(documents: DataFrame) -> DataFrame:
    """Return one row per export with its ``usages`` count, log-scaled count (``size``) and defect rates."""

    def count_matching(predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter("entries", predicate))

    usage_count = size("entries")
    defect_counts = (
        count_matching(lambda entry: coalesce(entry[VERSION], lit("")) == ""),
        count_matching(lambda entry: is_license_missing(entry[LICENSE])),
        count_matching(
            lambda entry: coalesce(extract_library(entry["name"]), lit("")) == ""
        ),
        usage_count - size(array_distinct(F.col("entries")["name"])),
    )
    exports = documents.withColumn(
        "entries", get_usage_entries(documents, [VERSION, LICENSE])
    )
    return exports.select(
        F.col("name").alias("document_name"),
        *_ARRIVAL_ORDER,
        usage_count.cast("bigint").alias("usages"),
        log1p(usage_count).alias(_SIZE),
        *[
            try_divide(count, usage_count).alias(name)
            for name, count in zip(_DEFECT_RATES, defect_counts)
        ],
    ).distinct()


def score_exports(
    features: DataFrame, threshold: float = 4.0, history_size: int = HISTORY_SIZE
) -> DataFrame:
    """Score each export by its largest standardized feature deviation and flag scores at or above ``threshold``.

    Size is scored in both directions; defect rates are scored only on increases. Small exports get a wider tolerance
    because a few bad entries produce a high rate. Unnamed exports and each document's first export are compared with
    all exports from prior days, and score 0 if there are none. Later arrivals never change an existing score.
    """
    with_baselines = materialize(_with_document_baselines(features, history_size))
    joined = lookup(with_baselines, _compute_pooled_baselines(with_baselines), ["day"])

    def compute_z_scores(feature: str) -> tuple[Column, Column]:
        """Return the feature's standardized deviations above and below its baseline."""
        doc = F.col(f"own_{feature}")
        pooled = F.col(f"pooled_{feature}")
        min_scale = lit(_MIN_SCALES[feature])
        if feature != _SIZE:
            min_scale = greatest(min_scale, try_divide(lit(1.0), "usages"))
        # Twice the median absolute deviation approximates the interquartile range.
        shrunk_scale = (
            2
            * (doc.seen * doc.deviation + _POOL_WEIGHT * pooled.deviation)
            / (doc.seen + _POOL_WEIGHT)
        )
        scale = greatest(min_scale, coalesce(shrunk_scale, pooled.spread))
        low = coalesce(doc.low, pooled.mean)
        high = coalesce(doc.high, pooled.mean)
        return (F.col(feature) - high) / scale, (low - F.col(feature)) / scale

    scores = dict(
        zip(("too_many_packages", "too_few_packages"), compute_z_scores(_SIZE))
    )
    scores |= {defect: compute_z_scores(defect)[0] for defect in _DEFECT_RATES} | {
        "none": lit(0.0)
    }
    max_score = greatest(
        *[
            struct(z.alias("score"), lit(name).alias("reason"))
            for name, z in scores.items()
        ]
    )
    is_anomaly = F.col("worst.score") >= threshold
    return joined.withColumn("worst", max_score).select(
        "export_id",
        "document_name",
        "created_at",
        "usages",
        rint(expm1(coalesce("own_size.low", "pooled_size.mean")))
        .cast("bigint")
        .alias("usual_usages"),
        (F.col("own_size.seen") > 0).alias("has_history"),
        "worst.score",
        is_anomaly.alias("unusual"),
        when(is_anomaly, F.col("worst.reason")).alias("reason"),
    )


def _with_document_baselines(features: DataFrame, history_size: int) -> DataFrame:
    """Add each feature's low and high medians and median absolute deviation over the document's prior exports."""

    def compute_baseline(values: Column) -> Column:
        count = size(values)
        low = get(values, shiftright(count - 1, 1))
        high = get(values, shiftright(count, 1))
        deviations = sort_array(transform(values, lambda value: F.abs(value - low)))
        mad = get(deviations, shiftright(count - 1, 1))
        return struct(
            count.alias("seen"),
            low.alias("low"),
            high.alias("high"),
            mad.alias("deviation"),
        )

    has_name = F.col("document_name").isNotNull()
    values = struct(
        *[when(has_name, F.col(feature)).alias(feature) for feature in _MIN_SCALES]
    )
    baselines = {
        f"own_{c}": with_sorted(array_compact(F.col("earlier")[c]), compute_baseline)
        for c in _MIN_SCALES
    }
    return (
        with_previous_values(
            features, ["document_name"], _ARRIVAL_ORDER, values, history_size, "earlier"
        )
        .withColumns({**baselines, "day": to_date("landed_at")})
        .drop("earlier")
    )


def _compute_pooled_baselines(features: DataFrame) -> DataFrame:
    """Compute each feature's mean, stddev and mean deviation from document baselines over all days before ``day``."""
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    measures = {}
    for feature, min_scale in _MIN_SCALES.items():
        deviation = F.abs(F.col(feature) - F.col(f"own_{feature}.low"))
        # Clip deviations so outliers don't inflate the pooled scale.
        clipped = when(deviation > 2 * min_scale, 2 * min_scale).otherwise(deviation)
        measures |= {
            feature: F.col(feature),
            f"squared_{feature}": F.col(feature) ** 2,
            f"deviation_{feature}": clipped,
        }
    sums = [
        struct(F.sum(col).alias("sum"), F.count(col).alias("n")).alias(name)
        for name, col in measures.items()
    ]
    daily = features.groupBy("day").agg(*sums)

    def prior_mean(name: str) -> Column:
        return try_divide(
            F.sum(f"{name}.sum").over(prior_days_window),
            F.sum(f"{name}.n").over(prior_days_window),
        )

    def compute_baseline(feature: str) -> Column:
        stddev = sqrt(
            F.abs(prior_mean(f"squared_{feature}") - prior_mean(feature) ** 2)
        )
        deviation = coalesce(prior_mean(f"deviation_{feature}"), lit(0.0))
        return struct(
            prior_mean(feature).alias("mean"),
            stddev.alias("spread"),
            deviation.alias("deviation"),
        )

    # The unpartitioned window is safe because its input has only one row per day.
    return daily.select(
        "day",
        *[
            compute_baseline(feature).alias(f"pooled_{feature}")
            for feature in _MIN_SCALES
        ],
    )
