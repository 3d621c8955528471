"""Review-level models. Invalid reviews are retained and reported by the data quality checks."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions import (
    classify,
    contains_word,
    days_until,
    flag,
    literal,
    named,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.relations import Relation, SqlModel, select_sql

# Valid ratings and their categories.
RATINGS = (1, 2, 3, 4, 5)
LOWEST_POSITIVE_RATING = 4
RATING_CATEGORY = classify(
    {"Poor": "rating IN (1, 2)", "Average": "rating = 3", "Good": "rating IN (4, 5)"}
)

# Keywords that flag a review for a customer support response.
RESPONSE_KEYWORDS = ("broken", "refund", "terrible")


@SqlModel
def stg_reviews(raw_reviews: Relation) -> str:
    """Stage reviews with trimmed text, text length and a positive review flag."""
    columns = [
        "review_id",
        "product_id",
        "customer_id",
        "rating",
        "trim(review_title) AS review_title",
        "trim(review_text) AS review_text",
        "review_date",
        f"{flag(f'rating >= {LOWEST_POSITIVE_RATING}')} AS is_positive_review",
        "length(trim(review_text)) AS review_length",
    ]
    return select_sql(raw_reviews, columns)


def fct_reviews(stg_reviews: DataFrame, as_of: date) -> DataFrame:
    """Build the review fact table, adding review age in days and rating category."""
    return stg_reviews.selectExpr(
        "*",
        f"{days_until('review_date', as_of)} AS review_age_days",
        f"{RATING_CATEGORY} AS rating_category",
    )


def reviews_needing_response(
    stg_reviews: DataFrame, keywords: Iterable[str] = RESPONSE_KEYWORDS
) -> DataFrame:
    """Flag reviews whose title or text contains a keyword as a whole word, and list the matches."""
    match_exprs = [
        f"IF({contains_word('wording', keyword)}, {literal(keyword)}, NULL)"
        for keyword in sorted({keyword.lower() for keyword in keywords})
    ]
    return (
        stg_reviews.selectExpr(
            "*", "concat_ws(' ', review_title, review_text) AS wording"
        )
        .selectExpr(
            "*", f"concat_ws(',', array({', '.join(match_exprs)})) AS matched_keywords"
        )
        .selectExpr(
            "review_id",
            "product_id",
            "rating",
            "matched_keywords <> '' AS needs_response",
            "matched_keywords",
        )
    )


def verified_purchases(
    stg_reviews: DataFrame, stg_orders: DataFrame, stg_order_items: DataFrame
) -> DataFrame:
    """Flag each review as verified if its author first purchased the product on or before the review date.

    Any non-cancelled order counts as a purchase. Order headers are deduplicated first to avoid fan-out in the join
    to order lines.
    """
    orders = (
        stg_orders.filter("order_status <> 'cancelled'")
        .groupBy("order_id", "customer_id")
        .agg(*named(order_date="min(order_date)"))
    )
    first_purchases = (
        skew_join(stg_order_items, orders, "order_id")
        .groupBy("customer_id", "product_id")
        .agg(*named(first_purchase_date="min(order_date)"))
    )
    return skew_join(
        stg_reviews, first_purchases, ["customer_id", "product_id"], "left"
    ).selectExpr(
        "review_id",
        "product_id",
        "customer_id",
        "review_date",
        "first_purchase_date",
        f"{flag('first_purchase_date <= review_date')} AS is_verified_purchase",
    )
