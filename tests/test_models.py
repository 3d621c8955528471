"""Model tests covering hand-calculated examples, tier boundaries and model parameters."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.helpers import (
    single_row_as_strings,
    row_multiset,
    index_by_key,
    write_sources,
)
from tillhouse.customers import queries as customer_queries
from tillhouse.inventory import anomalies, planning
from tillhouse.jobs import JOBS
from tillhouse.marketing import returns
from tillhouse.plans.shop import Shop
from tillhouse.reviews import queries as review_queries
from tillhouse.reviews.facts import reviews_needing_response
from tillhouse.run import DEFAULT_RUN_DATE, RunConfig
from tillhouse.sales import queries as sales_queries


@pytest.fixture
def shop_of(spark, tmp_path):
    def create_shop(as_of: date = DEFAULT_RUN_DATE, **sources: list[dict]) -> Shop:
        return Shop(spark, write_sources(tmp_path, **sources), RunConfig(as_of))

    return create_shop


def test_order_amounts(shop_of):
    shop = shop_of(
        raw_orders=[
            {
                "total_amount": "89.99",
                "shipping_cost": "5.99",
                "tax_amount": "7.20",
                "discount_amount": 10,
            }
        ],
        raw_order_items=[{"quantity": 1}, {"quantity": 2, "product_id": 99}],
    )
    columns = [
        "subtotal_amount",
        "discount_percentage",
        "net_revenue",
        "avg_item_value",
        "order_day_of_week",
    ]
    assert single_row_as_strings(shop.read("fct_orders"), *columns) == [
        "86.80",
        "11.11",
        "79.99",
        "28.93",
        "Fri",
    ]


def test_status_flags_are_derived_from_raw_status(shop_of):
    statuses = [
        "delivered",
        " DELIVERED ",
        "cancelled",
        "completed",
        "delivered\t",
        None,
    ]
    shop = shop_of(
        raw_orders=[
            {"order_id": id, "order_status": status}
            for id, status in enumerate(statuses)
        ]
    )
    assert index_by_key(
        shop.read("stg_orders"),
        "order_id",
        "order_status",
        "is_completed",
        "is_cancelled",
    ) == {
        0: ("delivered", True, False),
        1: ("delivered", False, False),
        2: ("cancelled", False, True),
    }


def test_line_profit_falls_back_to_quantity_times_price(shop_of):
    shop = shop_of(
        raw_orders=[{}],
        raw_products=[{"cost": "8.50"}],
        raw_order_items=[
            {"unit_price": "24.99", "line_total": None, "discount_applied": 5}
        ],
    )
    columns = [
        "line_total",
        "line_total_after_discount",
        "discount_percentage",
        "estimated_profit_margin_pct",
    ]
    assert single_row_as_strings(shop.read("fct_order_items"), *columns) == [
        "0.00",
        "19.99",
        "20.01",
        "57.48",
    ]


def test_campaign_rates(shop_of):
    totals = {
        "budget": 2000,
        "spend": 2100,
        "impressions": 35000,
        "clicks": 2100,
        "conversions": 120,
    }
    campaigns_df = shop_of(raw_marketing_campaigns=[totals]).read(
        "stg_marketing_campaigns"
    )
    columns = [
        "budget_utilization_pct",
        "ctr_percentage",
        "conversion_rate_percentage",
        "cost_per_acquisition",
    ]
    assert single_row_as_strings(campaigns_df, *columns, "campaign_status") == [
        "105.00",
        "6.0000",
        "5.7143",
        "17.50",
        "completed",
    ]


def test_customer_classification_boundaries_with_custom_run_date(shop_of):
    as_of = date(2024, 5, 1)
    # Keyed by (order count, revenue, days since the last order).
    cases = {
        (0, 0, 0): ("never_purchased", "no_value", "never_ordered"),
        (1, "99.99", -5): ("one_time", "low_value", "active"),
        (2, 100, 30): ("occasional", "medium_value", "active"),
        (5, "499.99", 31): ("occasional", "medium_value", "at_risk"),
        (6, 500, 90): ("regular", "high_value", "at_risk"),
        (10, "999.99", 91): ("regular", "high_value", "churned"),
        (11, 1000, 91): ("champion", "vip", "churned"),
    }
    orders = [
        {
            "customer_id": id,
            "order_id": n,
            "total_amount": 0 if n else revenue,
            "order_date": as_of - timedelta(recency_days),
        }
        for id, (order_count, revenue, recency_days) in enumerate(cases)
        for n in range(order_count)
    ]
    shop = shop_of(
        as_of,
        raw_customers=[{"customer_id": id} for id in range(len(cases))],
        raw_orders=orders,
    )
    actual = index_by_key(
        shop.read("dim_customers"),
        "customer_id",
        "customer_segment",
        "value_tier",
        "activity_status",
    )
    assert actual == dict(enumerate(cases.values()))


def test_cohort_percentiles_interpolate_and_round_half_up(shop_of):
    shop = shop_of(
        raw_customers=[{}, {"customer_id": 2}],
        raw_orders=[
            {"total_amount": "1457.50"},
            {"customer_id": 2, "total_amount": 1075},
        ],
    )
    percentiles = ["revenue_p25", "revenue_median", "revenue_p75", "revenue_p90"]
    assert single_row_as_strings(shop.read("rpt_customer_metrics"), *percentiles) == [
        "1170.63",
        "1266.25",
        "1361.88",
        "1419.25",
    ]


def test_product_report_counts_completed_orders_and_keeps_unsold_products(shop_of):
    price = Decimal("79.99")
    completed_items = [
        {
            "order_item_id": id,
            "quantity": quantity,
            "line_total": quantity * price,
            "discount_applied": discount,
        }
        for id, (quantity, discount) in enumerate([(1, 0), (3, 25), (5, 50), (1, 0)])
    ]
    report_df = shop_of(
        raw_products=[{"price": price, "cost": 35}, {"product_id": 2}],
        raw_orders=[{}, {"order_id": 2, "order_status": "shipped"}],
        raw_order_items=[
            *completed_items,
            {"order_id": 2},
            {"order_id": 2, "product_id": 2},
        ],
    ).read("rpt_product_performance")
    columns = [
        "total_units_sold",
        "net_revenue",
        "total_estimated_profit",
        "pct_sales_with_discount",
        "margin_tier",
    ]
    assert index_by_key(report_df, "product_id", *columns) == {
        1: (10, Decimal("724.90"), Decimal("374.90"), 50, "high_margin"),
        2: (None, None, None, 0, "low_margin"),
    }


@pytest.mark.parametrize(
    ("job", "column", "null_counts_as"),
    [
        (customer_queries.rpt_customer_metrics, "total_revenue", None),
        (sales_queries.rpt_product_performance, "net_revenue", float("inf")),
        (review_queries.rpt_product_ratings, "avg_rating", float("-inf")),
    ],
)
def test_reports_are_sorted_descending(spark, sample_dir, job, column, null_counts_as):
    values = [
        null_counts_as if row[column] is None else row[column]
        for row in job(spark, sample_dir).collect()
    ]
    assert values == sorted(values, reverse=True)


def test_revenue_is_attributed_to_active_campaigns_by_daily_spend(shop_of):
    shop = shop_of(
        raw_marketing_campaigns=[
            {"campaign_id": 1, "spend": 30},
            {
                "campaign_id": 2,
                "spend": 3,
                "start_date": "2025-06-20",
                "end_date": "2025-06-20",
            },
            {"campaign_id": 3, "spend": 9, "campaign_type": "search"},
            {"campaign_id": 4, "spend": -9},
            {"campaign_id": 5, "spend": 30, "campaign_type": "other"},
        ],
        raw_customers=[
            {"acquisition_channel": "Newsletter "},
            {"customer_id": 2, "acquisition_channel": "direct"},
        ],
        raw_orders=[
            {"total_amount": 80},
            {"total_amount": 80},
            {"order_id": 2, "total_amount": 40, "order_date": "2025-06-30"},
            {"order_id": 3, "total_amount": 500, "order_date": "2025-07-01"},
            {"order_id": 4, "total_amount": 500},
            {
                "order_id": 4,
                "total_amount": 500,
                "order_status": "cancelled",
                "created_at": "2025-06-21",
            },
            {"order_id": 5, "total_amount": 600, "customer_id": 2},
        ],
    )
    campaigns_df = shop.apply(returns.campaign_roas)
    assert index_by_key(
        campaigns_df, "campaign_id", "attributed_orders", "attributed_revenue", "roas"
    ) == {
        1: (1.25, 60, 2),
        2: (0.75, 60, 20),
        3: (None, None, None),
        4: (0, 0, None),
        5: (None, None, None),
    }
    remapped_df = JOBS["campaign_roas"](
        shop.spark, shop.data_dir, channel_types={"direct": "other"}
    )
    assert index_by_key(remapped_df, "campaign_id", "roas") == {
        1: None,
        2: None,
        3: None,
        4: None,
        5: 20,
    }


def test_avg_order_value_of_one_trillion_does_not_overflow(shop_of):
    shop = shop_of(raw_customers=[{}], raw_orders=[{"total_amount": 10**12}])
    assert shop.read("dim_customers").first().avg_order_value == 10**12


def test_keywords_are_configurable_and_matched_literally(shop_of):
    # The reviews are synthetic.
    shop = shop_of(
        raw_reviews=[
            {
                "review_id": 1,
                "review_title": "LATE",
                "review_text": "can't use it, a.k.a junk",
            },
            {"review_id": 2, "review_text": "aXkXa"},
        ]
    )
    flagged_df = shop.apply(
        reviews_needing_response, keywords=["late", "Late", "can't", "a.k.a"]
    )
    assert index_by_key(flagged_df, "review_id", "matched_keywords") == {
        1: "a.k.a,can't,late",
        2: "",
    }
    assert (
        shop.apply(reviews_needing_response, keywords=[])
        .filter("needs_response")
        .isEmpty()
    )


def test_inventory_history_uses_latest_snapshot_per_day(shop_of):
    dates = {1: "2025-03-02", 2: "2025-03-09", 3: "2025-03-09"}
    shop = shop_of(
        raw_inventory_snapshots=[
            {"snapshot_id": id, "snapshot_date": day} for id, day in dates.items()
        ]
    )
    assert index_by_key(
        shop.read("dim_inventory_history"), "snapshot_id", "valid_to", "is_current"
    ) == {
        1: (date(2025, 3, 8), False),
        2: (date(2025, 3, 8), False),
        3: (date(9999, 12, 31), True),
    }


def test_stockout_risk_decreases_with_lead_time_coverage(shop_of):
    risk_by_stock = {None: None, -1: 100, 0: 100, 2: 80, 5: 50, 10: 0, 99: 0}
    product_ids = range(len(risk_by_stock))
    shop = shop_of(
        raw_products=[{"product_id": id} for id in product_ids],
        raw_suppliers=[{"lead_time_days": 10}],
        raw_product_suppliers=[
            {"product_supplier_id": id, "product_id": id} for id in product_ids
        ],
        raw_orders=[{}],
        raw_order_items=[{"product_id": id, "quantity": 30} for id in product_ids],
        raw_inventory_snapshots=[
            {"snapshot_id": id, "product_id": id, "quantity_available": stock}
            for id, stock in enumerate(risk_by_stock)
        ],
    )
    assert (
        index_by_key(
            shop.read("rpt_inventory_health"),
            "quantity_available",
            "stockout_risk_score",
        )
        == risk_by_stock
    )


def test_planning_parameters(shop_of):
    shop = shop_of(
        raw_products=[{"cost": 4}],
        raw_orders=[{}],
        raw_order_items=[{"quantity": 100}],
        raw_inventory_transactions=[{"transaction_date": "2025-05-01"}],
        raw_inventory_snapshots=[
            {"snapshot_id": 1, "snapshot_date": "2025-06-01", "quantity_on_hand": 2},
            {"snapshot_id": 2, "snapshot_date": "2025-06-08", "quantity_on_hand": 4},
            {"snapshot_id": 3, "snapshot_date": "2025-06-29", "quantity_on_hand": 9},
            {"snapshot_id": 4, "product_id": 2},
        ],
    )
    assert single_row_as_strings(
        shop.apply(planning.economic_order_quantity, order_cost=9, holding_rate=0.5),
        "eoq",
    ) == ["30.0"]
    assert shop.apply(planning.demand_seasonality).filter("is_seasonal").isEmpty()
    assert (
        shop.apply(planning.demand_seasonality, peak_index=12, min_units=100)
        .filter("is_seasonal")
        .count()
        == 12
    )
    assert index_by_key(
        shop.apply(planning.inventory_forecast, periods=2),
        "quantity_on_hand",
        "forecast_next",
    ) == {
        2: 2,
        4: 3,
        9: 6.5,
    }
    holiday_anomalies_df = shop.apply(
        anomalies.inventory_rule_anomalies, holidays=[(5, 1)]
    )
    assert single_row_as_strings(holiday_anomalies_df, "rule_name") == [
        "off_day_activity"
    ]
    assert list(
        row_multiset(
            shop.apply(planning.inventory_shortlists, product_id=2),
            "list_name",
            "entity_id",
        )
    ) == [("product_history", 4)]
