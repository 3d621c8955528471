"""Customer churn prediction."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import literal, named
from tillhouse.learning.probability import with_probability
from tillhouse.sources.scratch import materialize

FEATURES = (
    "log1p(recency_days)",
    "sqrt(recency_days)",
    "log1p(known_days)",
    "log1p(order_days)",
    "log1p(recent_order_days)",
    "log1p(spend / order_days)",
    # Time since the last order, as a multiple of the customer's average interval between orders.
    "log1p(recency_days * order_days / known_days)",
)


def churn_prediction(
    stg_orders: DataFrame,
    as_of: date,
    horizon_days: int = 90,
    training_periods: int = 3,
) -> DataFrame:
    """Return the churn probability and actual outcome for each customer with an order before the cutoff.

    The cutoff is one horizon before the run date, and churn means placing no further order. The model is trained on
    earlier cutoffs, spaced one horizon apart, whose labels were all known by the scoring cutoff. To score current
    customers, pass a run date one horizon in the future.
    """
    cutoff = as_of - timedelta(horizon_days)
    examples = materialize(
        _examples(stg_orders, cutoff, horizon_days, training_periods)
    ).withColumn("features", array_to_vector(expr(f"array({', '.join(FEATURES)})")))
    scored = with_probability(
        examples.filter("periods_back = 0"),
        "churn_probability",
        LogisticRegression(regParam=0.003, maxIter=50, tol=1e-4),
        training=examples.filter("periods_back > 0"),
        label="churned",
    )
    return scored.select("customer_id", "recency_days", "churned", "churn_probability")


def _examples(
    stg_orders: DataFrame, cutoff: date, horizon_days: int, training_periods: int
) -> DataFrame:
    """Build order history features and a churn label for each cutoff and each customer with an order before it."""
    daily_spend = stg_orders.groupBy("customer_id", "order_date").agg(
        *named(spend="sum(total_amount)")
    )
    days_ago = (
        f"datediff({literal(cutoff)}, order_date) - periods_back * {horizon_days}"
    )
    return (
        daily_spend.selectExpr(
            "*", f"explode(sequence(0, {training_periods})) AS periods_back"
        )
        .selectExpr("*", f"{days_ago} AS days_ago")
        .filter(f"periods_back = 0 OR days_ago > -{horizon_days}")
        .groupBy("customer_id", "periods_back")
        .agg(
            *named(
                recency_days="min(days_ago) FILTER (WHERE days_ago > 0)",
                known_days="max(days_ago)",
                order_days="count_if(days_ago > 0)",
                recent_order_days=f"count_if(days_ago BETWEEN 1 AND {2 * horizon_days})",
                spend="CAST(sum(spend) FILTER (WHERE days_ago > 0) AS DOUBLE)",
                churned="min(days_ago) > 0",
            )
        )
        .filter("order_days > 0")
    )
