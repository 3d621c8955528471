"""Supplier models: cleaned suppliers, product-supplier links and performance metrics."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions import (
    classify,
    days_until,
    flag,
    literal,
    money,
    money_mean,
    money_or_zero,
    money_sum,
    named,
    normalized,
    percentage,
    ratio,
)
from tillhouse.operators.joins import skew_join, skew_join_condition
from tillhouse.operators.ordering import with_rank
from tillhouse.operators.relations import Relation, SqlModel, select_sql
from tillhouse.operators.versions import deduplicate

# Lead time categories, and supplier tiers based on preferred status and reliability score.
LEAD_TIME_CATEGORY = classify(
    {"fast": "lead_time_days <= 7", "medium": "lead_time_days <= 14"}, otherwise="slow"
)
SUPPLIER_TIER = classify(
    {
        "platinum": "is_preferred AND reliability_score > 0.9",
        "gold": "is_preferred OR reliability_score > 0.85",
    },
    otherwise="silver",
)


@SqlModel
def stg_suppliers(raw_suppliers: Relation, as_of: date) -> str:
    """Clean suppliers that have a valid reliability score, adding contract status and lead time category."""
    as_of_sql = literal(as_of)
    is_active_contract = f"{as_of_sql} BETWEEN contract_start_date AND coalesce(contract_end_date, {as_of_sql})"
    columns = [
        "supplier_id",
        "trim(supplier_name) AS supplier_name",
        f"{normalized('contact_email')} AS contact_email",
        "upper(trim(country)) AS country",
        "lead_time_days",
        "reliability_score",
        "payment_terms_days",
        "is_preferred",
        "contract_start_date",
        "contract_end_date",
        f"{flag(is_active_contract)} AS is_active_contract",
        f"datediff(contract_end_date, {as_of_sql}) AS contract_days_remaining",
        f"{LEAD_TIME_CATEGORY} AS lead_time_category",
    ]
    return select_sql(raw_suppliers, columns, ["reliability_score BETWEEN 0 AND 1"])


@SqlModel
def stg_product_suppliers(
    raw_product_suppliers: Relation, current_products: Relation, stg_suppliers: Relation
) -> str:
    """Return links between current products and valid suppliers, comparing supplier cost with retail price."""
    markup = "product.price - link.unit_cost"
    return f"""
        SELECT
            link.*,
            product.price AS retail_price,
            {money(markup)} AS cost_variance_from_retail,
            {percentage(markup, "product.price")} AS margin_percentage,
            {flag("link.unit_cost > product.price")} AS is_cost_above_retail
        FROM {raw_product_suppliers} AS link
        JOIN {current_products} AS product
            ON {skew_join_condition("link.product_id", "product.product_id")}
        LEFT SEMI JOIN {stg_suppliers} AS supplier
            ON {skew_join_condition("link.supplier_id", "supplier.supplier_id")}
    """


def get_primary_suppliers(
    stg_product_suppliers: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return the supplier attributes and minimum order quantity for each product that has a primary supplier.

    Multiple primary links are deduplicated by latest effective date, then highest ``product_supplier_id``.
    """
    links = stg_product_suppliers.filter("is_primary_supplier").select(
        "product_id",
        "supplier_id",
        "minimum_order_quantity",
        "effective_date",
        "product_supplier_id",
    )
    primary = deduplicate(
        links, ["product_id"], ["effective_date", "product_supplier_id"]
    )
    return skew_join(
        primary.select("product_id", "supplier_id", "minimum_order_quantity"),
        suppliers,
        "supplier_id",
    )


def dim_suppliers(
    stg_suppliers: DataFrame, stg_product_suppliers: DataFrame, as_of: date
) -> DataFrame:
    """Build the supplier dimension with product count, average margin, tenure and tier."""
    supplier_stats = stg_product_suppliers.groupBy("supplier_id").agg(
        *named(
            products="count(DISTINCT product_id)",
            margin=money_mean("margin_percentage"),
        )
    )
    return stg_suppliers.join(supplier_stats, "supplier_id", "left").selectExpr(
        *stg_suppliers.columns,
        "coalesce(products, 0) AS total_products_supplied",
        "margin AS avg_margin_percentage",
        f"{days_until('contract_start_date', as_of)} AS days_as_supplier",
        f"{SUPPLIER_TIER} AS supplier_tier",
    )


def rpt_supplier_performance(
    dim_suppliers: DataFrame,
    stg_product_suppliers: DataFrame,
    fct_inventory_movements: DataFrame,
    stock_counts: DataFrame,
) -> DataFrame:
    """Build a scorecard per supplier: restock value and its rank, margin versus the average, and stockout count.

    A stockout is attributed to every supplier of the product. Reliability score is a proxy for on-time delivery.
    """
    restocked = fct_inventory_movements.groupBy("supplier_id").agg(
        *named(value=money_sum("inventory_value_change"))
    )
    product_stockouts = (
        stock_counts.filter("is_stockout")
        .groupBy("product_id")
        .agg(*named(stockouts="count(*)"))
    )
    supplier_stockouts = (
        skew_join(
            stg_product_suppliers.select("supplier_id", "product_id").distinct(),
            product_stockouts,
            "product_id",
        )
        .groupBy("supplier_id")
        .agg(*named(stockouts="sum(stockouts)"))
    )
    scorecard = (
        dim_suppliers.join(restocked, "supplier_id", "left")
        .join(supplier_stockouts, "supplier_id", "left")
        .selectExpr(
            "supplier_id",
            "supplier_name",
            "supplier_tier",
            "total_products_supplied",
            f"{money_or_zero('value')} AS total_inventory_value",
            "avg_margin_percentage",
            "coalesce(stockouts, 0) AS stockout_count",
            "reliability_score AS on_time_score",
        )
    )
    ranked = with_rank(scorecard, "value_rank", "total_inventory_value")
    margin_column = "avg_margin_percentage"
    margin_stats = dim_suppliers.selectExpr(
        f"struct(sum({margin_column}) AS total, count({margin_column}) AS known)"
    )
    margin_vs_average = ratio(
        f"{margin_column} * margins.known - margins.total", "margins.known"
    )
    return ranked.withColumn("margins", margin_stats.scalar()).selectExpr(
        *ranked.columns, f"{margin_vs_average} AS margin_vs_average"
    )


def single_supplier_risk(
    current_products: DataFrame, stg_product_suppliers: DataFrame
) -> DataFrame:
    """Count the suppliers of each current product and identify the sole supplier of single-sourced products."""
    supplier_counts = stg_product_suppliers.groupBy("product_id").agg(
        *named(suppliers="count(DISTINCT supplier_id)", any_supplier="min(supplier_id)")
    )
    return current_products.join(supplier_counts, "product_id", "left").selectExpr(
        "product_id",
        "coalesce(suppliers, 0) AS supplier_count",
        "suppliers <=> 1 AS is_single_sourced",
        "IF(suppliers = 1, any_supplier, NULL) AS sole_supplier_id",
    )
