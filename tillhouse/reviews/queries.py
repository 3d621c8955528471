"""Review job entry points. Each reads from a data directory and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from tillhouse.plans.shop import Shop
from tillhouse.reviews import facts, reports
from tillhouse.run import RunConfig


def stg_reviews(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Publish the silver view of cleaned reviews."""
    return Shop(spark, data_dir, run).refresh("stg_reviews")


def fct_reviews(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Publish the cleaned reviews and write the review fact table, with review age and rating category."""
    return Shop(spark, data_dir, run).refresh("stg_reviews", "fct_reviews")


def rpt_product_ratings(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Write the product ratings report and return it sorted by average rating, descending."""
    return (
        Shop(spark, data_dir, run)
        .refresh("rpt_product_ratings")
        .orderBy(desc_nulls_last("avg_rating"))
    )


def rpt_customer_review_activity(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Write the report of activity, recency and reviewer type for each customer with reviews."""
    return Shop(spark, data_dir, run).refresh("rpt_customer_review_activity")


def rpt_rating_distribution(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Write the report of review counts for each rating from 1 to 5."""
    return Shop(spark, data_dir, run).refresh("rpt_rating_distribution")


def review_shortlists(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return ranked lists of top-rated products, low-rated products, most active reviewers and harsh critics."""
    return Shop(spark, data_dir, run).apply(reports.review_shortlists)


def review_velocity(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return weekly and monthly review counts with the period-over-period change."""
    return Shop(spark, data_dir, run).apply(reports.review_velocity)


def reviews_needing_response(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Flag reviews that need a customer support response, based on keyword matches."""
    return Shop(spark, data_dir, run).apply(facts.reviews_needing_response)


def verified_purchases(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Flag reviews whose author purchased the product on or before the review date."""
    return Shop(spark, data_dir, run).apply(facts.verified_purchases)
