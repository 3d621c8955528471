"""Reports on ratings and reviewers."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions import (
    classify,
    days_until,
    mean,
    money,
    named,
    percentage,
    ratio,
)
from tillhouse.operators.ordering import with_position
from tillhouse.reviews.facts import RATINGS

# Classification thresholds for average ratings.
POOR_RATING_BELOW = 3
REVIEWER_TYPE = classify(
    {
        "Harsh Critic": f"avg(rating) < {POOR_RATING_BELOW}",
        "Enthusiastic Reviewer": "avg(rating) >= 4",
    },
    otherwise="Balanced Reviewer",
)


def rpt_product_ratings(
    fct_reviews: DataFrame, current_products: DataFrame
) -> DataFrame:
    """Aggregate ratings per reviewed product. Reviews matching no current product roll up into one null-key row."""
    rating_stats = fct_reviews.groupBy(*named(reviewed_id="product_id")).agg(
        *named(
            reviews="count(*)",
            positive="count_if(is_positive_review)",
            ratings="count(rating)",
            stars="sum(rating)",
            lowest="min(rating)",
            highest="max(rating)",
        )
    )
    return (
        rating_stats.join(
            current_products,
            rating_stats.reviewed_id == current_products.product_id,
            "left",
        )
        .groupBy("product_id", "product_name", "product_category")
        .agg(
            *named(
                total_reviews="sum(reviews)",
                avg_rating=ratio("sum(stars)", "sum(ratings)"),
                min_rating="min(lowest)",
                max_rating="max(highest)",
                positive_review_count="sum(positive)",
                positive_review_pct=percentage(
                    "sum(positive)", "sum(reviews)", places=1
                ),
            )
        )
    )


def rpt_customer_review_activity(
    fct_reviews: DataFrame, current_customers: DataFrame, as_of: date
) -> DataFrame:
    """Compute review count, recency and average rating per customer. Unmatched customers have null attributes."""
    measures = {
        "total_reviews_written": "count(*)",
        "avg_rating_given": mean("rating"),
        "first_review_date": "min(review_date)",
        "last_review_date": "max(review_date)",
        "days_since_last_review": days_until("max(review_date)", as_of),
        "reviewer_type": REVIEWER_TYPE,
    }
    return (
        fct_reviews.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(*named(**measures))
        .join(current_customers, "customer_id", "left")
        .select("customer_id", "first_name", "last_name", "email", *measures)
    )


def review_shortlists(
    rpt_product_ratings: DataFrame,
    rpt_customer_review_activity: DataFrame,
    top_rated: int = 10,
) -> DataFrame:
    """Build ranked lists of products (top_rated, needs_attention) and reviewers (most_active, harsh_critics)."""
    stack_columns = "list_name, belongs, score, direction"
    products = rpt_product_ratings.selectExpr(
        "product_id AS entity_id",
        "product_name AS entity_name",
        f"""stack(2,
            'top_rated', true, avg_rating, -1,
            'needs_attention', avg_rating < {POOR_RATING_BELOW}, avg_rating, 1
        ) AS ({stack_columns})""",
    )
    reviewers = rpt_customer_review_activity.selectExpr(
        "customer_id AS entity_id",
        "email AS entity_name",
        f"""stack(2,
            'most_active', true, {money("total_reviews_written")}, -1,
            'harsh_critics', reviewer_type = 'Harsh Critic', avg_rating_given, 1
        ) AS ({stack_columns})""",
    )
    entries = (
        products.unionByName(reviewers)
        .filter("belongs AND entity_id IS NOT NULL AND score IS NOT NULL")
        .selectExpr(
            "list_name",
            "entity_id",
            "entity_name",
            "score",
            "score * direction AS sort_key",
        )
    )
    return (
        with_position(
            entries, "list_position", ["sort_key", "entity_id"], within=["list_name"]
        )
        .filter(f"list_name <> 'top_rated' OR list_position <= {top_rated}")
        .select("list_name", "list_position", "entity_id", "entity_name", "score")
    )


def review_velocity(stg_reviews: DataFrame) -> DataFrame:
    """Count reviews per week and per month, with the change from the previous calendar period."""
    daily_counts = (
        stg_reviews.filter("review_date IS NOT NULL")
        .groupBy("review_date")
        .agg(*named(reviews="count(*)"))
    )
    period_counts = (
        daily_counts.selectExpr("*", "explode(array('week', 'month')) AS grain")
        .groupBy("grain", *named(period_start="trunc(review_date, grain)"))
        .agg(*named(review_count="sum(reviews)"))
    )
    change_expr = """CASE
        WHEN before.period_start = trunc(date_sub(period_start, 1), grain) THEN review_count - before.review_count
        WHEN before IS NOT NULL THEN review_count
    END"""
    return period_counts.selectExpr(
        "*", "lag(struct(*)) OVER (PARTITION BY grain ORDER BY period_start) AS before"
    ).selectExpr(*period_counts.columns, f"{change_expr} AS change_from_previous")


def rpt_rating_distribution(fct_reviews: DataFrame) -> DataFrame:
    """Count reviews per valid rating, including ratings with no reviews."""
    map_entries = ", ".join(
        f"{rating}, count_if(rating = {rating})" for rating in RATINGS
    )
    return (
        fct_reviews.filter(fct_reviews.rating.isin(*RATINGS))
        .agg(*named(counts=f"map({map_entries})", total="count(*)"))
        .selectExpr("explode(counts) AS (rating, review_count)", "total")
        .selectExpr(
            "rating",
            "review_count",
            f"{percentage('review_count', 'total')} AS review_pct",
        )
    )
