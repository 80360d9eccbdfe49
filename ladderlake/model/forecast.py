"""One-month-ahead usage forecasts from each creature's history in a format.

A single ridge regression, shared by all creatures, predicts the change in usage from momentum and
mean reversion. Without training data, it predicts no change.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lead, least, lit, when

from ladderlake.analytics.monthly import history_window, previous_usage
from ladderlake.functions.arithmetic import null_to_zero
from ladderlake.functions.dates import month_from_index
from ladderlake.marts.facts import MAX_USAGE, MIN_USAGE
from ladderlake.marts.trends import SERIES_KEYS
from ladderlake.operators.scratch import materialize

FEATURES = ("momentum", "above_average")

# L2 shrinkage towards no change, in squared percentage points. It only matters for short histories.
_RIDGE_PENALTY = 1.0


def _with_features(monthly_df: DataFrame) -> DataFrame:
    """Add point-in-time features and the next month's usage to each row."""
    usage = col("usage_percentage")
    has_next_month = lead("month").over(history_window()) == col("month") + 1
    return monthly_df.select(
        *SERIES_KEYS,
        "month",
        usage,
        null_to_zero((usage - previous_usage()).cast("double")).alias("momentum"),
        (usage - avg(usage.cast("double")).over(history_window())).alias(
            "above_average"
        ),
        when(has_next_month, lead(usage).over(history_window())).alias("next_usage"),
    )


def _normal_equation_terms(is_training: Column) -> dict[str, Column]:
    """Return the per-row normal equation terms: each feature times each feature and the target change."""
    factors = {name: col(name) for name in FEATURES}
    factors["change"] = (col("next_usage") - col("usage_percentage")).cast("double")
    return {
        f"{a}_{b}": when(is_training, factors[a] * factors[b])
        for a in FEATURES
        for b in factors
    }


def usage_forecast(monthly_df: DataFrame, backtest: bool = True) -> DataFrame:
    """Forecast the latest month from earlier months, or the month after it if ``backtest`` is false.

    Returns one row per name and format present in the month before the forecast month. A single pass
    aggregates each series to its features at the forecast origin and its partial least-squares sums.
    """
    latest_month = monthly_df.agg(F.max("month")).first()[0] or 0
    origin = latest_month - 1 if backtest else latest_month
    products = _normal_equation_terms(
        col("next_usage").isNotNull() & (col("month") < origin)
    )
    origin_cols = ("usage_percentage", "next_usage", *FEATURES)
    series_df = (
        _with_features(monthly_df)
        .groupBy(*SERIES_KEYS)
        .agg(
            *[F.sum(product).alias(name) for name, product in products.items()],
            *[
                F.max(when(col("month") == origin, col(name))).alias(name)
                for name in origin_cols
            ],
        )
    )
    series_df = materialize(series_df, "series")

    sums = np.reshape(
        series_df.agg(*[null_to_zero(F.sum(name)) for name in products]).first(),
        (len(FEATURES), -1),
    )
    weights = np.linalg.solve(
        sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(FEATURES)), sums[:, -1]
    ).tolist()
    forecast = col("usage_percentage") + sum(
        col(name) * w for name, w in zip(FEATURES, weights)
    )
    return series_df.filter(col("usage_percentage").isNotNull()).select(
        *SERIES_KEYS,
        month_from_index(lit(origin + 1)).alias("month_year"),
        col("usage_percentage").alias("previous_usage"),
        col("next_usage").alias("actual_usage"),
        least(greatest(forecast, lit(MIN_USAGE)), lit(MAX_USAGE)).alias(
            "forecast_usage"
        ),
    )
