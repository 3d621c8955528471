"""Customer job entry points. Each reads from a data directory and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillhouse.customers import cohorts, dimension, exports, history, identity, master
from tillhouse.plans.shop import Shop
from tillhouse.run import RunConfig
from tillhouse.sources.upsert import KeyedTable
from tillhouse.sources.warehouse import RAW


def stg_customers(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Publish the silver view of cleaned customer accounts."""
    return Shop(spark, data_dir, run).refresh("stg_customers")


def current_customers(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return the latest version of each customer account, cleaned."""
    return Shop(spark, data_dir, run).read("current_customers")


def dim_customers(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Write the customer dimension: profile, order history, and frequency, value and recency segments."""
    return Shop(spark, data_dir, run).refresh("dim_customers")


def customer_tiers(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Return order count, revenue and a three-level tier for each customer."""
    return Shop(spark, data_dir, run).apply(dimension.customer_tiers)


def rpt_customer_metrics(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Write the customer cohort report and return it sorted by descending revenue."""
    return (
        Shop(spark, data_dir, run)
        .refresh("rpt_customer_metrics")
        .orderBy(desc("total_revenue"))
    )


def approx_revenue_percentiles(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Estimate revenue percentiles per customer cohort in a single pass."""
    return Shop(spark, data_dir, run).apply(cohorts.approx_revenue_percentiles)


def channel_cohort_retention(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Compute monthly retention and revenue by acquisition channel and first-order month."""
    return Shop(spark, data_dir, run).apply(cohorts.channel_cohort_retention)


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Cluster accounts that belong to the same person, based on shared emails or phone numbers."""
    return Shop(spark, data_dir, run).apply(identity.customer_identity_clusters)


def customer_csv_load(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Load landed customer exports into the raw and quarantine tables, and return accepted and rejected lines."""
    shop = Shop(spark, data_dir, run)
    accepted_df, rejected_df = exports.load_exports(
        shop.warehouse, shop.read("customer_export_lines")
    )
    lines_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
    return lines_df.select(*exports.LINE_KEY, *exports.EXPORT_COLUMNS, "reject_reason")


def stg_customers_loyalty(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Load landed customer exports and publish a silver view of the cleaned records with loyalty points."""
    shop = Shop(spark, data_dir, run)
    exports.load_exports(shop.warehouse, shop.read("customer_export_lines"))
    return shop.refresh("stg_customers_loyalty")


def customer_export_upsert(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Merge landed customer exports, month by month, into the stored table ``raw.customer_master``."""
    shop = Shop(spark, data_dir, run)
    target = KeyedTable(shop.warehouse.table(RAW, "customer_master"), "customer_id")
    master.initialize_customer_master(target, shop.read("raw_customers"))
    accepted_df, _ = exports.load_exports(
        shop.warehouse, shop.read("customer_export_lines")
    )
    master.upsert_new_exports(target, accepted_df)
    return master.read_customer_master(target)


def dim_customer_history(
    spark: SparkSession, data_dir: str, run: RunConfig = RunConfig()
) -> DataFrame:
    """Take landed customer exports, month by month, into the type-2 history ``gold.dim_customer_history``."""
    shop = Shop(spark, data_dir, run)
    accepted_df, _ = exports.load_exports(
        shop.warehouse, shop.read("customer_export_lines")
    )
    return history.update_customer_history(
        shop.warehouse, shop.read("raw_customers"), accepted_df
    )
