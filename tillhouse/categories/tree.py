"""Category silver model, dimension and hierarchy."""

from pyspark.sql import DataFrame

from tillhouse.functions import normalized, slug
from tillhouse.operators.graphs import trace_to_root
from tillhouse.operators.relations import Relation, SqlModel, select_sql


@SqlModel
def stg_categories(raw_categories: Relation) -> str:
    """Select all categories, normalizing the name and department."""
    columns = [
        "category_id",
        f"{normalized('category_name')} AS category_name",
        f"{normalized('department')} AS department",
        "created_at",
        "parent_category_id",
    ]
    return select_sql(raw_categories, columns)


def dim_categories(stg_categories: DataFrame) -> DataFrame:
    """Add the category slug, the join key to cleaned products. Multiple categories may share a slug."""
    return stg_categories.selectExpr("*", f"{slug('category_name')} AS category_slug")


def category_hierarchy(dim_categories: DataFrame) -> DataFrame:
    """Return each category's root, depth and path, or a status explaining why it has no root."""
    return trace_to_root(dim_categories, "category_id", "parent_category_id")
