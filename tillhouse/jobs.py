"""Registry of the jobs that run against a data directory, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from tillhouse.categories import queries as categories
from tillhouse.customers import queries as customers
from tillhouse.inventory import queries as inventory
from tillhouse.learning import queries as learning
from tillhouse.marketing import queries as marketing
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.reviews import queries as reviews
from tillhouse.sales import queries as sales

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        plans,
        customers,
        sales,
        marketing,
        categories,
        reviews,
        inventory,
        quality,
        learning,
    )
    for name, job in getmembers(module, isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
