"""Registry of the models that can be published to the warehouse.

A model is a function whose parameters are named after the sources and models it depends on. To add one, write
the function and register it here.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from inspect import Parameter, signature

from pyspark.sql import DataFrame

from tillhouse.categories import reports as category_reports
from tillhouse.categories import tree
from tillhouse.customers import cohorts, dimension
from tillhouse.customers import staging as customer_staging
from tillhouse.inventory import anomalies, incremental, ledger, stock, suppliers
from tillhouse.marketing import staging as marketing_staging
from tillhouse.reviews import facts as review_facts
from tillhouse.reviews import reports as review_reports
from tillhouse.sales import facts, orders, products, staging
from tillhouse.sources.warehouse import GOLD, RAW, SILVER


@dataclass(frozen=True)
class Model:
    """A model definition. Silver models are published as views and gold models as tables.

    In an incremental run, ``merge`` builds a gold model from its ``stored`` rows and the ``new_loads`` of the
    ``loaded_from`` source. Its other parameters name its dependencies, as in a model function.
    """

    layer: str
    function: Callable[..., DataFrame]
    merge: Callable[..., DataFrame] | None = None
    loaded_from: str | None = None


MODELS = {
    model.function.__name__: model
    for model in [
        Model(SILVER, customer_staging.stg_customers),
        Model(SILVER, customer_staging.current_customers),
        Model(SILVER, customer_staging.stg_customers_loyalty),
        Model(SILVER, staging.stg_orders),
        Model(SILVER, staging.stg_order_items),
        Model(SILVER, staging.stg_products),
        Model(SILVER, staging.current_products),
        Model(SILVER, marketing_staging.stg_marketing_campaigns),
        Model(SILVER, tree.stg_categories),
        Model(SILVER, review_facts.stg_reviews),
        Model(SILVER, suppliers.stg_suppliers),
        Model(SILVER, suppliers.stg_product_suppliers),
        Model(SILVER, ledger.stock_movements),
        Model(SILVER, ledger.ledger_timeline),
        Model(SILVER, ledger.stg_inventory_transactions),
        Model(SILVER, stock.stock_counts),
        Model(SILVER, stock.stg_inventory_snapshots),
        Model(GOLD, dimension.dim_customers),
        Model(GOLD, cohorts.rpt_customer_metrics),
        Model(GOLD, facts.fct_orders),
        Model(GOLD, facts.fct_order_items),
        Model(GOLD, orders.rpt_monthly_sales),
        Model(GOLD, products.dim_products),
        Model(GOLD, products.rpt_product_performance),
        Model(GOLD, products.sales_velocity),
        Model(GOLD, tree.dim_categories),
        Model(GOLD, category_reports.rpt_sales_by_category),
        Model(GOLD, category_reports.rpt_category_sales_by_month),
        Model(GOLD, review_facts.fct_reviews),
        Model(GOLD, review_reports.rpt_product_ratings),
        Model(GOLD, review_reports.rpt_customer_review_activity),
        Model(GOLD, review_reports.rpt_rating_distribution),
        Model(GOLD, suppliers.dim_suppliers),
        Model(GOLD, suppliers.rpt_supplier_performance),
        Model(
            GOLD,
            ledger.fct_inventory_movements,
            incremental.merge_movement_fact,
            "raw_inventory_transactions",
        ),
        Model(GOLD, stock.dim_inventory_history),
        Model(GOLD, stock.rpt_inventory_health),
        Model(GOLD, anomalies.rpt_inventory_anomalies),
    ]
}


def get_dependencies(func: Callable[..., DataFrame]) -> list[str]:
    """Return the sources and models a function depends on: its required parameters, excluding ``as_of``."""
    parameters = signature(func).parameters.values()
    return [
        param.name
        for param in parameters
        if param.default is Parameter.empty and param.name != "as_of"
    ]


def get_layer(name: str) -> str:
    """Return a model's layer. Unregistered names are treated as raw tables."""
    return MODELS[name].layer if name in MODELS else RAW


def with_upstream(names: Iterable[str]) -> list[str]:
    """Return the given names and all their upstream sources and models, in topological order."""
    ordered = {}
    for name in names:
        upstream = (
            with_upstream(get_dependencies(MODELS[name].function))
            if name in MODELS
            else []
        )
        ordered |= dict.fromkeys([*upstream, name])
    return list(ordered)
