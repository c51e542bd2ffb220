"""Predict near-term customer withdrawal risk from balances, levels and streaks."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    first,
    floor,
    greatest,
    lag,
    last,
    least,
    lit,
    log2,
    when,
)

from quilate.core.scratch import materialize
from quilate.functions.amounts import STANDARD_LEVELS
from quilate.functions.dates import last_closed_month, month_number
from quilate.operators.balances import CUSTOMER
from quilate.operators.streaks import level_spans, level_timeline

FEATURES = ("magnitude", "trend", "silent", "streak")
_TREND_MONTHS = 6


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression, or a constant base rate if training had fewer than two classes."""

    base_rate: float
    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def risk(self) -> Column:
        """Compute the withdrawal probability from the :func:`build_monthly_examples` features."""
        if not self.weights:
            return lit(self.base_rate)
        terms = (col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def build_monthly_examples(
    balances: DataFrame, withdrawals: DataFrame, as_of: date | str, horizon_months: int
) -> DataFrame:
    """Build point-in-time features and a label for each active customer and month.

    ``magnitude`` is the latest balance on a log2 scale in half-step buckets, and ``trend`` is its
    six-month change. ``silent`` flags months with no balance, and ``streak`` is the log2-bucketed
    number of months at the current level. The ``withdrew`` label indicates whether the customer
    withdrew within the horizon.
    """
    customer_window = Window.partitionBy(CUSTOMER).orderBy("corte_mes")
    latest_balance = last("saldo", ignorenulls=True).over(customer_window)
    level_changed = ~col("nivel").eqNullSafe(lag("nivel").over(customer_window))
    timeline = level_timeline(
        level_spans(balances, withdrawals, as_of, STANDARD_LEVELS)
    ).withColumns(
        {
            "month": month_number("corte_mes"),
            "magnitude": floor(log2(latest_balance + 1.0) * 2),
            "level_since": when(level_changed, month_number("corte_mes")),
        }
    )
    lagged_magnitude = coalesce(
        lag("magnitude", _TREND_MONTHS).over(customer_window),
        first("magnitude").over(customer_window),
    )
    months_at_level = col("month") - F.max("level_since").over(customer_window) + 1
    months_to_withdrawal = month_number("fecha_retiro") - col("month")
    return timeline.join(withdrawals, CUSTOMER, "left").select(
        CUSTOMER,
        "month",
        "magnitude",
        greatest(lit(-8), least(lit(2), col("magnitude") - lagged_magnitude)).alias(
            "trend"
        ),
        col("filled").cast("int").alias("silent"),
        floor(log2(months_at_level)).alias("streak"),
        (months_to_withdrawal <= horizon_months).eqNullSafe(True).alias("withdrew"),
    )


def fit(examples: DataFrame) -> RiskModel:
    """Fit the model on distinct examples weighted by frequency.

    The features have low cardinality, so one aggregation reduces any number of customers to a small
    weighted table, and the optimizer never iterates over the full dataset.
    """
    counts = materialize(examples.groupBy(*FEATURES, "withdrew").count(), "examples")
    base_rate = (
        counts.selectExpr("sum(if(withdrew, count, 0)) / sum(count)").first()[0] or 0.0
    )
    if base_rate in (0.0, 1.0):
        return RiskModel(base_rate)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        counts
    )
    labeled = vectors.withColumn("label", col("withdrew").cast("double"))
    model = LogisticRegression(weightCol="count", regParam=1e-3).fit(labeled)
    weights = dict(zip(FEATURES, model.coefficients.toArray().tolist()))
    return RiskModel(base_rate, model.intercept, weights)


def withdrawal_risk(
    balances: DataFrame,
    withdrawals: DataFrame,
    as_of: date | str,
    horizon_months: int = 6,
) -> DataFrame:
    """Return the predicted ``risk`` and ``withdrew`` label for each customer active on ``as_of``.

    Training uses only months at least a full horizon before that date, to avoid leaking future data
    into the scores.
    """
    month = col("month")
    scoring_month = last_closed_month(as_of)
    is_training = month <= scoring_month - horizon_months
    examples = build_monthly_examples(balances, withdrawals, as_of, horizon_months)
    examples = materialize(
        examples.filter(is_training | (month == scoring_month)), "examples"
    )
    model = fit(examples.filter(is_training))
    scoring_examples = examples.filter(month == scoring_month)
    return scoring_examples.select(CUSTOMER, "withdrew", model.risk().alias("risk"))
