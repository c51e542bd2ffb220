"""Detect valid-rate anomalies against per-source baselines, independently of fixed thresholds.

For example, 97% is normal for a call centre that always delivers 97%, while 98.5% is anomalous for
a source that always delivers 99.7%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from quilate.core.scratch import materialize, materialize_if_large
from quilate.core.skew import skew_safe_join
from quilate.functions.measures import KPI_DECIMALS
from quilate.operators.monitoring import SERIES_KEY, get_latest_readings

# Z-score of the upper quartile of a normal distribution.
_QUARTILE_DEVIATIONS = 0.6745
_MIN_SPREAD = 10.0**-KPI_DECIMALS


def valid_rate_anomalies(
    history: DataFrame, max_deviations: float = 3.5, min_readings: int = 10
) -> DataFrame:
    """Score each valid rate against the baseline for its layer and source.

    ``normal_rate`` is the series median. ``spread`` is estimated from the upper half of the
    distribution, because incidents only lower the rate and would otherwise widen the tolerance band
    used to detect them. ``score`` is a robust z-score: the deviation from ``normal_rate`` divided
    by ``spread``.

    For a series with fewer than ``min_readings``, the baseline is shrunk toward the layer's pooled
    baseline. Each reading gives the series more weight, within the layer's tolerance band.
    """
    rates = get_latest_readings(history, ["valid_rate"]).filter(
        "metric_value IS NOT NULL"
    )
    rates = materialize_if_large(rates, "rates").withColumn(
        "series", struct(*SERIES_KEY)
    )
    series_stats = col("own")
    layer_stats = col("pooled")
    per_series = rates.groupBy("series", "layer").agg(
        count("*").alias("n"), _baseline_stats("own")
    )
    per_layer = rates.groupBy("layer").agg(_baseline_stats("pooled"))

    weight = col("n") / min_readings
    band = max_deviations * layer_stats["spread"]
    rate_delta = greatest(
        -band, least(band, series_stats["normal_rate"] - layer_stats["normal_rate"])
    )
    spread_delta = least(series_stats["spread"] - layer_stats["spread"], lit(0))
    shrunk_stats = struct(
        (layer_stats["normal_rate"] + weight * rate_delta).alias("normal_rate"),
        (layer_stats["spread"] + weight * spread_delta).alias("spread"),
    )
    baselines = skew_safe_join(
        per_series, per_layer, ["layer"], "inner", ["series"]
    ).select(
        "series",
        when(weight >= 1, series_stats).otherwise(shrunk_stats).alias("normal"),
    )
    score = expr("(metric_value - normal.normal_rate) / normal.spread")
    return skew_safe_join(
        rates, materialize(baselines), ["series"], "left", ["run_id"]
    ).select(
        "run_id",
        *SERIES_KEY,
        "run_ts",
        col("metric_value").alias("valid_rate"),
        "normal.*",
        score.alias("score"),
        (F.abs(score) > max_deviations).alias("is_anomaly"),
    )


def _baseline_stats(name: str) -> Column:
    # Negate the rates so the median is the higher of the two middle values when the count is even.
    negated = percentile_approx(-col("metric_value"), [0.25, 0.5])
    upper_quartile, median = -negated[0], -negated[1]
    spread = greatest(
        (upper_quartile - median) / _QUARTILE_DEVIATIONS, lit(_MIN_SPREAD)
    )
    return struct(median.alias("normal_rate"), spread.alias("spread")).alias(name)
