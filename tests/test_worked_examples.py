"""Each report on a few rows, with the expected values worked out by hand. All names here are made up for the tests."""

from itertools import permutations
from random import Random

import pytest

from tests.helpers import VALID_ROWS, row_multiset, create_df, write_sources
from tillhouse.jobs import JOBS
from tillhouse.sales.baskets import products_bought_together


@pytest.fixture
def report(spark, tmp_path):
    """Provide a job runner that returns selected columns as sorted text rows. Sources default to one valid row."""

    def run_job(job: str, columns: str = "*", **sources: list[dict]) -> list[str]:
        inputs = dict.fromkeys(VALID_ROWS, [{}]) | {
            f"raw_{name}": overrides for name, overrides in sources.items()
        }
        result = (
            JOBS[job](spark, write_sources(tmp_path / job, **inputs))
            .select(*columns.split())
            .collect()
        )
        return sorted(
            " ".join(
                f"{value:g}" if isinstance(value, float) else str(value)
                for value in row
            )
            for row in result
        )

    return run_job


def rows(columns: str, *records: tuple) -> list[dict]:
    return [dict(zip(columns.split(), record, strict=True)) for record in records]


def ledger_rows(columns: str, *records: tuple) -> list[dict]:
    return [
        row | {"transaction_id": row_id}
        for row_id, row in enumerate(rows(columns, *records), 1)
    ]


def counts(columns: str, *records: tuple) -> list[dict]:
    return [
        row | {"snapshot_id": row_id}
        for row_id, row in enumerate(rows(columns, *records), 1)
    ]


def test_stg_products_filters_invalid_rows_and_assigns_price_category(report):
    products = rows(
        "product_id price cost",
        (1, "49.99", 0),
        (2, 150, 100),
        (3, "150.01", -1),
        (4, 0, 1),
        (5, 9, None),
    )
    assert report(
        "stg_products",
        "product_id profit_amount profit_margin_pct price_category",
        products=products,
    ) == [
        "1 49.99 100.00 budget",
        "2 50.00 33.33 mid_range",
        "3 151.01 100.67 premium",
    ]


def test_dim_products_averages_discounts_over_all_lines(report):
    lines = rows("quantity line_total discount_applied", (2, 20, 5), (1, 10, 0))
    columns = "product_id total_units_sold total_sales avg_discount_percentage"
    actual = report(
        "dim_products", columns, order_items=lines, products=[{}, {"product_id": 2}]
    )
    assert actual == ["1 3 25.00 12.50", "2 0 0.00 None"]


def test_customer_tiers_require_revenue_strictly_above_threshold(report):
    customers = rows("customer_id", (1,), (2,), (3,), (4,))
    orders = rows(
        "customer_id total_amount", (1, 500), (2, 500), (2, 500), (3, "1000.01"), (9, 5)
    )
    columns = "customer_id total_orders lifetime_revenue customer_tier"
    assert report("customer_tiers", columns, customers=customers, orders=orders) == [
        "1 1 500.00 standard",
        "2 2 1000.00 high_value",
        "3 1 1000.01 vip",
        "4 0 None standard",
    ]


def test_cohort_starts_at_first_non_cancelled_order(report):
    customers = rows("customer_id acquisition_channel", (1, "ads"), (2, "ads"))
    orders = rows(
        "customer_id order_date",
        (1, "2025-01-31"),
        (2, "2025-01-02"),
        (2, "2025-03-01"),
        (2, "2025-03-09"),
    )
    orders.append({"order_date": "2024-12-01", "order_status": "cancelled"})
    assert report("channel_cohort_retention", customers=customers, orders=orders) == [
        "ads 2025-01-01 0 2 2 100.00 20.00",
        "ads 2025-01-01 2 2 1 50.00 20.00",
    ]


def test_rank_trends_compare_only_consecutive_months(report):
    orders = rows(
        "order_id order_date", (1, "2025-01-05"), (2, "2025-02-05"), (4, "2025-04-05")
    )
    lines = rows(
        "order_id product_id line_total",
        (1, 1, 30),
        (1, 2, 10),
        (2, 1, 25),
        (2, 2, 25),
        (4, 2, 1),
    )
    assert report(
        "product_rank_trends",
        orders=orders,
        order_items=lines,
        products=[{}, {"product_id": 2}],
    ) == [
        "1 2025-01-01 30.00 1 None None",
        "1 2025-02-01 25.00 1 0 -5.00",
        "2 2025-01-01 10.00 2 None None",
        "2 2025-02-01 25.00 1 1 15.00",
        "2 2025-04-01 1.00 1 None None",
    ]


def test_orders_are_reconciled_with_their_lines(report):
    orders = rows(
        "order_id total_amount tax_amount",
        (1, 12, 2),
        (2, 12, 0),
        (3, 10, 0),
        (4, 10, 0),
        (4, 9, 0),
    )
    assert report(
        "order_reconciliation",
        orders=orders,
        order_items=rows("order_id", (1,), (2,), (4,), (5,)),
    ) == [
        "1 1 1 10.00 10.00 0.00 match",
        "2 1 1 12.00 10.00 2.00 mismatch",
        "3 1 0 10.00 None None no_lines",
        "4 2 1 10.00 10.00 0.00 repeated_header",
        "5 0 1 None 10.00 None no_header",
    ]


def test_duplicate_order_impact_counts_superseded_rows_as_overstatement(report):
    orders = rows("order_id total_amount", (1, 30), (2, 70))
    orders.append({"order_id": 1, "total_amount": 20, "created_at": "2025-06-21"})
    orders.append(
        {"order_id": 2, "order_date": "2025-05-31", "created_at": "2025-05-31"}
    )
    assert report("duplicate_order_impact", orders=orders) == [
        "2025-05 1 1 10.00 10.00 100.00",
        "2025-06 3 1 120.00 30.00 25.00",
    ]


def test_products_bought_together(report):
    baskets = {1: [1, 2, 2], 2: [1, 2], 3: [1, 2, 3], 4: [1, 3], 5: [3]}
    lines = [
        {"order_id": order, "product_id": product}
        for order, basket in baskets.items()
        for product in basket
    ]
    sources = {
        "orders": rows("order_id", *zip(baskets)),
        "products": rows("product_id", (1,), (2,), (3,)),
    }
    actual = report("products_bought_together", order_items=lines, **sources)
    assert actual == ["1 2 3 4 3 0.6 0.75 1.25", "2 1 3 3 4 0.6 1 1.25"]


@pytest.mark.parametrize("min_orders", [1, 3])
def test_chunking_large_baskets_preserves_pair_counts(spark, min_orders):
    baskets = [
        Random(size).sample(range(40), size)
        for size in (40, 39, 30, 12, 9, 5, 4, 3, 2, 1)
    ]
    orders, products = zip(
        *(
            (order, product)
            for order, basket in enumerate(baskets)
            for product in basket
        )
    )
    lines = create_df(spark, order_id=orders, product_id=products).selectExpr(
        "*", "true AS is_completed"
    )
    pair_counts = {
        pair: sum(set(pair) <= set(basket) for basket in baskets)
        for pair in permutations(range(40), 2)
    }
    actual = products_bought_together(lines, min_orders, products_per_chunk=4)
    assert row_multiset(actual, *actual.columns[:3]) == {
        (*pair, n): 1 for pair, n in pair_counts.items() if n >= min_orders
    }


def test_campaign_spend_is_prorated_by_day(report):
    campaigns = [{"start_date": "2025-06-29", "end_date": "2025-07-03", "spend": 50}]
    assert report("marketing_spend_vs_revenue", marketing_campaigns=campaigns) == [
        "2025-06-01 1 20 10.00 0.5",
        "2025-07-01 1 30 0.00 0",
    ]


def test_order_is_attributed_to_last_known_campaign_within_seven_days(report):
    touches = [
        (1, 1, "2025-06-01"),
        (2, 1, "2025-06-10 09:00"),
        (3, 2, "2025-06-10 09:00"),
        (4, 9, "2025-06-11"),
    ]
    touches = rows("touch_id campaign_id touched_at", *touches, touches[0])
    order_times = ["2025-06-08", "2025-06-08 00:01", "2025-06-10 09:00", "2025-06-12"]
    orders = [
        {"order_id": n, "created_at": time, "total_amount": 10**n}
        for n, time in enumerate(order_times)
    ]
    campaigns = rows("campaign_id spend", (1, 4), (2, 100), (3, 5))
    columns = "campaign_id touches attributed_orders attributed_revenue roas"
    sources = {
        "campaign_touches": touches,
        "orders": orders,
        "marketing_campaigns": campaigns,
    }
    actual = report("campaign_last_touch", columns, **sources)
    assert actual == ["1 2 1 1.00 0.25", "2 1 2 1100.00 11", "3 0 0 0.00 None"]


CATEGORY_SOURCES = {
    "categories": rows(
        "category_id category_name parent_category_id",
        (1, "tools", None),
        (2, "saws", 1),
        (3, "axes", 1),
    ),
    "products": rows("product_id product_category", (1, "Saws"), (2, "axes")),
    "orders": rows("order_id order_date", (1, "2025-05-31"), (2, "2025-06-01")),
    "order_items": rows(
        "order_id product_id quantity line_total",
        (1, 1, 1, 10),
        (1, 2, 2, 30),
        (2, 1, 4, 20),
    ),
}


def test_categories_with_equal_revenue_share_a_rank(report):
    assert report("rpt_sales_by_category", **CATEGORY_SOURCES) == [
        "axes None 1 2 30.00 1",
        "saws None 2 5 30.00 1",
        "tools None 0 None None 3",
    ]


def test_category_sales_by_month(report):
    assert report("rpt_category_sales_by_month", **CATEGORY_SOURCES) == [
        "axes None 2025-05-01 1 2 30.00",
        "saws None 2025-05-01 1 1 10.00",
        "saws None 2025-06-01 1 4 20.00",
    ]


def test_subtree_sales_count_distinct_orders(report):
    actual = report("category_subtree_sales", **CATEGORY_SOURCES)
    assert actual == ["1 0 3 2 7 60.00", "2 1 1 2 5 30.00", "3 1 1 1 2 30.00"]


REVIEWS = rows(
    "customer_id rating review_date",
    (1, 2, "2025-05-31"),
    (1, 3, "2025-06-01"),
    (1, None, "2025-06-02"),
    (2, 3, "2025-06-21"),
)


def test_reviewer_activity_counts_unrated_reviews_but_does_not_average_them(report):
    columns = "customer_id total_reviews_written avg_rating_given days_since_last_review reviewer_type"
    actual = report("rpt_customer_review_activity", columns, reviews=REVIEWS)
    assert actual == ["1 3 2.50 29 Harsh Critic", "2 1 3.00 10 Balanced Reviewer"]


def test_rating_distribution_includes_ratings_with_no_reviews(report):
    actual = report("rpt_rating_distribution", reviews=[*REVIEWS, {"rating": 6}])
    assert actual == ["1 0 0.00", "2 1 33.33", "3 2 66.67", "4 0 0.00", "5 0 0.00"]


def test_review_shortlists(report):
    assert report(
        "review_shortlists", "list_name list_position entity_id score", reviews=REVIEWS
    ) == [
        "harsh_critics 1 1 2.50",
        "most_active 1 1 3.00",
        "most_active 2 2 1.00",
        "needs_attention 1 1 2.67",
        "top_rated 1 1 2.67",
    ]


def test_review_velocity_treats_missing_periods_as_zero(report):
    assert report("review_velocity", reviews=REVIEWS) == [
        "month 2025-05-01 1 None",
        "month 2025-06-01 3 2",
        "week 2025-05-26 2 None",
        "week 2025-06-02 1 -1",
        "week 2025-06-16 1 1",
    ]


def test_reviews_are_verified_on_or_after_purchase_date(report):
    reviews = rows("review_id review_date", (1, "2025-06-19"), (2, "2025-06-20")) + [
        {"review_id": 3, "customer_id": 2}
    ]
    orders = [{}, {"customer_id": 2, "order_status": "cancelled"}]
    columns = "review_id first_purchase_date is_verified_purchase"
    actual = report("verified_purchases", columns, reviews=reviews, orders=orders)
    assert actual == ["1 2025-06-20 False", "2 2025-06-20 True", "3 None False"]


SUPPLIER_SOURCES = {
    "suppliers": rows(
        "supplier_id lead_time_days reliability_score is_preferred contract_start_date contract_end_date",
        (1, 7, "0.91", True, "2025-06-21", None),
        (2, 15, "0.85", False, "2025-06-01", "2025-06-30"),
        (3, 8, "1.01", True, None, None),
    ),
    "products": rows("product_id", (1,), (2,), (3,)),
    "product_suppliers": rows(
        "product_supplier_id product_id supplier_id unit_cost is_primary_supplier",
        (1, 1, 1, 4, True),
        (2, 2, 1, 7, True),
        (3, 1, 2, 11, False),
        (4, 2, 3, 1, False),
    ),
}


def test_stg_suppliers_derives_contract_status_and_lead_time_category(report):
    columns = (
        "supplier_id is_active_contract contract_days_remaining lead_time_category"
    )
    assert report("stg_suppliers", columns, **SUPPLIER_SOURCES) == [
        "1 True None fast",
        "2 False -1 slow",
    ]


def test_stg_product_suppliers_compares_cost_with_retail_price(report):
    columns = "product_supplier_id cost_variance_from_retail margin_percentage is_cost_above_retail"
    actual = report("stg_product_suppliers", columns, **SUPPLIER_SOURCES)
    assert actual == ["1 6.00 60.00 False", "2 3.00 30.00 False", "3 -1.00 -10.00 True"]


def test_dim_suppliers_computes_metrics_and_tier(report):
    columns = "supplier_id total_products_supplied avg_margin_percentage days_as_supplier supplier_tier"
    assert report("dim_suppliers", columns, **SUPPLIER_SOURCES) == [
        "1 2 45.00 10 platinum",
        "2 1 -10.00 30 silver",
    ]


def test_restocks_are_attributed_to_primary_supplier_and_stockouts_to_all(report):
    inventory = {"inventory_transactions": [{"quantity": 5, "unit_cost": 4}]}
    inventory["inventory_snapshots"] = [{"quantity_available": 0}]
    columns = (
        "supplier_id total_inventory_value stockout_count value_rank margin_vs_average"
    )
    assert report(
        "rpt_supplier_performance", columns, **SUPPLIER_SOURCES, **inventory
    ) == ["1 20.00 1 1 27.50", "2 0.00 1 2 -27.50"]


def test_single_supplier_risk_ignores_invalid_suppliers(report):
    assert report("single_supplier_risk", **SUPPLIER_SOURCES) == [
        "1 2 False None",
        "2 1 True 1",
        "3 0 False None",
    ]


STOCK_COUNTS = counts(
    "snapshot_date quantity_on_hand quantity_available reorder_point",
    ("2025-06-01", 8, 7, 2),
    ("2025-06-08", 2, 0, 2),
    ("2025-06-15", 0, 0, 2),
    ("2025-06-22", 4, 1, 2),
    ("2025-06-29", 1, 0, 2),
)
MOVEMENTS = ledger_rows(
    "transaction_type quantity unit_cost transaction_date reference_id",
    ("restock", 8, 2, "2025-06-01", None),
    ("sale", 6, None, "2025-06-08", "ORD-0002"),
    ("restock", 1, 3, "2025-06-20", None),
    ("return", 1, None, "2025-06-28", "ORD-0002"),
    ("restock", 1, 9, "2025-06-30", None),
)


def test_stg_inventory_snapshots_derives_days_of_supply_weekly_change_and_health(
    report,
):
    columns = "snapshot_id days_of_supply wow_quantity_change wow_change_percentage inventory_health"
    assert report(
        "stg_inventory_snapshots",
        columns,
        inventory_snapshots=STOCK_COUNTS,
        order_items=[{"quantity": 60}],
    ) == [
        "1 3.5 None None overstocked",
        "2 0.0 -6 -75.00 critical",
        "3 0.0 -2 -100.00 critical",
        "4 0.5 4 None low",
        "5 0.0 -3 -75.00 critical",
    ]


def test_abc_class_uses_cumulative_value_share_of_preceding_products(report):
    snapshots = counts(
        "product_id quantity_on_hand", (1, 1), (2, 3), (3, 3), (4, 3), (5, 0)
    )
    assert report(
        "abc_analysis",
        inventory_snapshots=snapshots,
        products=rows("product_id", *zip(range(1, 6))),
    ) == [
        "1 4.00 4 0.9 C",
        "2 12.00 1 0 A",
        "3 12.00 2 0.3 B",
        "4 12.00 3 0.6 C",
    ]


def test_turnover_is_units_sold_over_mean_stock(report):
    actual = report(
        "inventory_turnover",
        inventory_snapshots=STOCK_COUNTS,
        inventory_transactions=MOVEMENTS,
    )
    assert actual == ["1 2025-06-01 3 6 2 15"]


def test_stockout_ends_at_next_in_stock_snapshot_or_run_date(report):
    actual = report("stockout_spells", inventory_snapshots=STOCK_COUNTS)
    assert actual == ["1 2025-06-08 2 2025-06-22 14", "1 2025-06-29 1 None 2"]


def test_lost_sales_are_shortfall_against_trailing_four_week_baseline(report):
    orders = rows(
        "order_id order_date",
        (1, "2025-05-10"),
        (2, "2025-05-11"),
        (3, "2025-06-21"),
        (4, "2025-06-22"),
    )
    lines = rows(
        "order_id quantity line_total",
        (1, 99, 1),
        (2, 56, 168),
        (3, 4, 20),
        (4, 10, 50),
    )
    actual = report(
        "stockout_lost_sales",
        inventory_snapshots=STOCK_COUNTS,
        orders=orders,
        order_items=lines,
    )
    assert actual == ["1 2025-06-08 14 56 4 24 72", "1 2025-06-29 2 14 0 1 5"]


def test_snapshots_are_reconciled_with_same_day_ledger_balance(report):
    columns = "snapshot_id ledger_balance difference match_status"
    sources = {"inventory_snapshots": STOCK_COUNTS, "inventory_transactions": MOVEMENTS}
    actual = report("ledger_snapshot_reconciliation", columns, **sources)
    assert actual == [
        "1 8 0 match",
        "2 2 0 match",
        "3 2 -2 shortage",
        "4 3 1 surplus",
        "5 4 -3 shortage",
    ]


def test_shipped_lines_are_reconciled_with_ledger_sales(report):
    actual = report(
        "order_ledger_reconciliation", inventory_transactions=MOVEMENTS, orders=[{}, {}]
    )
    assert actual == ["1 1 1 0 not_booked", "2 1 0 6 not_ordered"]


def test_historical_profit_uses_latest_restock_cost_as_of_order_date(report):
    actual = report("profit_at_historical_cost", inventory_transactions=MOVEMENTS)
    assert actual == ["1 1 2025-06-20 6.00 3.00 7.00 1.00"]


def test_fifo_valuation_retains_latest_receipts(report):
    # Two units costing 2 each remain from the first restock, aged 30 days. The other three are 11, 3 and 1 days old.
    assert report("fifo_stock_valuation", inventory_transactions=MOVEMENTS) == [
        "1 5 1 16.00 2025-06-01 15"
    ]
