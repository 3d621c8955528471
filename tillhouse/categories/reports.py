"""Category sales reports. Revenue is measured before discounts."""

from pyspark.sql import DataFrame

from tillhouse.categories.tree import category_hierarchy
from tillhouse.functions import money_or_zero, money_sum, month_start, named
from tillhouse.operators.joins import skew_join

SALES_MEASURES = {
    "total_orders": "count(DISTINCT order_id)",
    "total_units_sold": "sum(quantity)",
    "total_revenue": money_sum("line_total"),
}


def _join_category_slug(
    stg_order_items: DataFrame, current_products: DataFrame
) -> DataFrame:
    slugs = current_products.selectExpr(
        "product_id", "product_category AS category_slug"
    )
    return skew_join(stg_order_items, slugs, "product_id")


def _labels(dim_categories: DataFrame) -> DataFrame:
    return dim_categories.select(
        "category_name", "department", "category_slug"
    ).distinct()


def rpt_sales_by_category(
    dim_categories: DataFrame, current_products: DataFrame, stg_order_items: DataFrame
) -> DataFrame:
    """Return orders, units, revenue and revenue rank per category name and department, even those with no sales."""
    grouped_sales = _join_category_slug(stg_order_items, current_products).groupBy(
        "category_slug"
    )
    report = (
        _labels(dim_categories)
        .join(grouped_sales.agg(*named(**SALES_MEASURES)), "category_slug", "left")
        .fillna({"total_orders": 0})
        .drop("category_slug")
    )
    # Categories are maintained manually and don't grow with sales, so a single-partition window is safe.
    return report.selectExpr(
        "*",
        "bigint(rank() OVER (ORDER BY total_revenue DESC NULLS LAST)) AS category_rank",
    )


def rpt_category_sales_by_month(
    dim_categories: DataFrame, fct_order_items: DataFrame
) -> DataFrame:
    """Return orders, units and revenue per category name and department for each month with sales."""
    monthly_sales = fct_order_items.groupBy(
        *named(category_slug="product_category", month_start=month_start("order_date"))
    ).agg(*named(**SALES_MEASURES))
    return (
        _labels(dim_categories)
        .join(monthly_sales, "category_slug")
        .drop("category_slug")
    )


def category_subtree_sales(
    dim_categories: DataFrame, current_products: DataFrame, stg_order_items: DataFrame
) -> DataFrame:
    """Roll up sales for each rooted category and its descendants, counting each order once per subtree."""
    rooted_categories = category_hierarchy(dim_categories).filter(
        "link_status = 'rooted'"
    )
    subtree_members = rooted_categories.join(dim_categories, "category_id").selectExpr(
        "category_slug",
        "posexplode(CAST(split(id_path, '/') AS ARRAY<BIGINT>)) AS (depth, category_id)",
    )
    subtrees = subtree_members.groupBy("category_id", "depth").agg(
        *named(subtree_size="count(*)")
    )
    subtree_slugs = subtree_members.select("category_id", "category_slug").distinct()
    order_totals = (
        _join_category_slug(stg_order_items, current_products)
        .groupBy("category_slug", "order_id")
        .agg(*named(quantity="sum(quantity)", line_total=money_sum("line_total")))
    )
    sales = (
        skew_join(order_totals, subtree_slugs, "category_slug")
        .groupBy("category_id")
        .agg(*named(**SALES_MEASURES))
    )
    return subtrees.join(sales, "category_id", "left").selectExpr(
        *subtrees.columns,
        "coalesce(total_orders, 0) AS total_orders",
        "coalesce(total_units_sold, 0) AS total_units_sold",
        f"{money_or_zero('total_revenue')} AS total_revenue",
    )


def approx_category_reach(
    fct_order_items: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct customers and orders per category and month, plus all-time rows with a null month.

    Completed order lines are scanned once. The all-time rows merge the monthly HyperLogLog sketches, whose error
    is under 1% at the default size.
    """
    monthly_sketches = (
        fct_order_items.filter("is_completed")
        .groupBy("product_category", *named(month_start=month_start("order_date")))
        .agg(
            *named(
                lines="count(*)",
                customers=f"hll_sketch_agg(customer_id, {sketch_bits})",
                orders=f"hll_sketch_agg(order_id, {sketch_bits})",
            )
        )
    )
    grouping_sets = [["product_category", "month_start"], ["product_category"]]
    return monthly_sketches.groupingSets(
        grouping_sets, "product_category", "month_start"
    ).agg(
        *named(
            line_count="sum(lines)",
            approx_customers=_merged_sketch_estimate("customers"),
            approx_orders=_merged_sketch_estimate("orders"),
        )
    )


def _merged_sketch_estimate(sketch_column: str) -> str:
    """Return a SQL aggregate expression that merges HLL sketches and estimates the distinct count.

    Unioning the merged sketch with itself discards state that depends on insertion order, so the estimate depends
    only on the input values.
    """
    return f"hll_sketch_estimate(hll_union(hll_union_agg({sketch_column}), hll_union_agg({sketch_column})))"
