"""Weekly demand forecasts per product, from a single model trained on all products."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import literal, named
from tillhouse.sources.scratch import materialize

HORIZON_WEEKS = 4
BASELINE_WEEKS = 4
HISTORY_WEEKS = (2, BASELINE_WEEKS, 8, 16, 52)


def demand_forecast_model(
    fct_order_items: DataFrame, as_of: date, training_periods: int = 4
) -> DataFrame:
    """Forecast the last four full weeks before the run date, with actual demand and a moving average baseline.

    The model is a linear regression of a product's log demand in a future week on its log mean demand over
    several lookback windows. It is trained on earlier cutoffs, spaced four weeks apart, so no data from the
    cutoff onward leaks into training. To forecast the upcoming weeks, pass a run date four weeks in the
    future.
    """
    cutoff = as_of - timedelta(days=as_of.weekday(), weeks=HORIZON_WEEKS)
    features = ", ".join(f"log1p(mean_{weeks})" for weeks in HISTORY_WEEKS)
    examples = materialize(
        _examples(fct_order_items, cutoff, training_periods)
    ).withColumn("features", array_to_vector(expr(f"array({features})")))
    training = examples.filter("periods_back > 0").selectExpr(
        "features", "log1p(actual_units) AS label"
    )
    holdout = examples.filter("periods_back = 0")
    if training.filter("label > 0").isEmpty():
        predictions = holdout.selectExpr(
            "*", f"log1p(mean_{BASELINE_WEEKS}) AS prediction"
        )
    else:
        predictions = (
            LinearRegression(regParam=0.001, solver="normal")
            .fit(training)
            .transform(holdout)
        )
    return predictions.selectExpr(
        "product_id",
        f"date_add({literal(cutoff)}, 7 * weeks_ahead) AS week_start",
        "actual_units",
        f"mean_{BASELINE_WEEKS} AS baseline_units",
        "greatest(expm1(prediction), 0) AS predicted_units",
    )


def _examples(
    fct_order_items: DataFrame, cutoff: date, training_periods: int
) -> DataFrame:
    """Compute historical mean demand and actual units for each cutoff, previously sold product and forecast week."""
    weekly_demand = fct_order_items.groupBy(
        "product_id",
        *named(calendar_week=f"floor(datediff(order_date, {literal(cutoff)}) / 7)"),
    ).agg(*named(units="sum(quantity)"))
    means = {
        f"mean_{weeks}": f"sum(IF(week BETWEEN -{weeks} AND -1, units, 0)) / {weeks}"
        for weeks in HISTORY_WEEKS
    }
    outcomes = ", ".join(
        f"sum(IF(week = {weeks_ahead}, units, 0))"
        for weeks_ahead in range(HORIZON_WEEKS)
    )
    return (
        weekly_demand.selectExpr(
            "*", f"explode(sequence(0, {training_periods})) AS periods_back"
        )
        .selectExpr("*", f"calendar_week + periods_back * {HORIZON_WEEKS} AS week")
        .groupBy("product_id", "periods_back")
        .agg(*named(**means, first_week="min(week)", outcomes=f"array({outcomes})"))
        .filter("first_week < 0")
        .selectExpr(
            "product_id",
            "periods_back",
            *means,
            "posexplode(outcomes) AS (weeks_ahead, actual_units)",
        )
    )
