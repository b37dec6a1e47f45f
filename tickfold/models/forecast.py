"""Forecast each day's close return at market open, using one linear model for all symbols."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, zeroifnull

from tickfold.operators.daily import DAY_KEY, symbol_date_window
from tickfold.storage.files import materialize

FEATURE_COLUMNS = ("open_return", "previous_open_return", "previous_close_return")


def build_forecast_examples(daily_df: DataFrame) -> DataFrame:
    """Return `FEATURE_COLUMNS` and the `actual` close return for each symbol and day.

    Days with missing values are dropped, as is each symbol's first complete day, which has no lag.
    """
    lag_columns = {
        f"previous_{name}": lag(name).over(symbol_date_window())
        for name in ("open_return", "close_return")
    }
    features_df = daily_df.dropna().withColumns(lag_columns).dropna()
    return features_df.select(
        *DAY_KEY, *FEATURE_COLUMNS, col("close_return").alias("actual")
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[Column], target: Column
) -> list[float]:
    """Regress `target` on `features` and return the minimum-norm least-squares coefficients.

    One aggregation builds the normal equations, whose size depends only on the number of features.
    """
    product_sums = (
        zeroifnull(F.sum(left * right))
        for left in features
        for right in (*features, target)
    )
    normal_equations = np.array(df.agg(*product_sums).first()).reshape(
        len(features), -1
    )
    return np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-13
    )[0].tolist()


def close_return_forecast(daily_df: DataFrame, holdout_divisor: int = 5) -> DataFrame:
    """Predict the most recent 1/`holdout_divisor` of the dates after training on the rest."""
    examples_df = materialize(build_forecast_examples(daily_df), "forecast-examples")
    dates_df = examples_df.select("trade_date").distinct()
    test_dates_df = dates_df.orderBy(desc("trade_date")).limit(
        dates_df.count() // holdout_divisor
    )
    first_test_date = test_dates_df.agg(F.min("trade_date")).first()[0]
    is_test = col("trade_date") >= lit(first_test_date)

    features = [lit(1.0), *map(col, FEATURE_COLUMNS)]
    coefficients = fit_least_squares(
        examples_df.filter(~is_test), features, col("actual")
    )
    predicted = sum(
        coefficient * feature for coefficient, feature in zip(coefficients, features)
    )
    return examples_df.filter(is_test).select(
        *DAY_KEY, "actual", predicted.alias("predicted")
    )
