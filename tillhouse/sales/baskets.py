"""Market basket analysis of products purchased in the same order."""

from pyspark.sql import DataFrame

from tillhouse.functions import named, one_of
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

PRODUCTS_PER_CHUNK = 256


def products_bought_together(
    fct_order_items: DataFrame,
    min_orders: int = 3,
    products_per_chunk: int = PRODUCTS_PER_CHUNK,
) -> DataFrame:
    """Compute support, confidence and lift for ordered product pairs in at least ``min_orders`` completed orders.

    All baskets count toward the metrics, but candidate pairs are pruned in two ways. Infrequent products are
    skipped because they cannot be part of a frequent pair. The ``min_orders - 1`` largest baskets cannot meet the
    threshold on their own, so they are only checked for candidate pairs generated from the other baskets.
    """
    items = materialize(
        fct_order_items.filter("is_completed")
        .select("order_id", "product_id")
        .distinct()
    )
    basket_sizes = materialize(items.groupBy("order_id").agg(*named(size="count(*)")))
    basket_count = basket_sizes.count()
    largest_baskets = basket_sizes.orderBy(
        basket_sizes["size"].desc(), "order_id"
    ).take(max(min_orders - 1, 0))
    in_largest_baskets = one_of(
        "order_id", [basket.order_id for basket in largest_baskets]
    )
    frequent_products = materialize(
        items.groupBy("product_id")
        .agg(
            *named(
                product_orders="count(*)",
                largest=f"collect_list(IF({in_largest_baskets}, order_id, NULL))",
            )
        )
        .filter(f"product_orders >= {min_orders}")
    )

    candidate_items = skew_join(
        items.filter(f"NOT {in_largest_baskets}"),
        frequent_products,
        "product_id",
        "left_semi",
    )
    pair_counts = (
        _generate_product_pairs(candidate_items, basket_sizes, products_per_chunk)
        .groupBy("product_id", "other_product_id")
        .count()
    )
    other_products = frequent_products.toDF(
        "other_product_id", "other_orders", "other_largest"
    )
    symmetric_pairs_expr = """stack(
        2,
        product_id, other_product_id, product_orders, other_orders,
        other_product_id, product_id, other_orders, product_orders
    ) AS (product_id, other_product_id, product_orders, other_orders)"""
    return (
        skew_join(
            skew_join(pair_counts, frequent_products, "product_id"),
            other_products,
            "other_product_id",
        )
        .selectExpr(
            "*",
            "count + cardinality(array_intersect(largest, other_largest)) AS pair_orders",
        )
        .filter(f"pair_orders >= {min_orders}")
        .selectExpr("pair_orders", symmetric_pairs_expr)
        .selectExpr(
            "product_id",
            "other_product_id",
            "pair_orders",
            "product_orders",
            "other_orders",
            f"pair_orders / {basket_count} AS support",
            "pair_orders / product_orders AS confidence",
            f"pair_orders * {basket_count}D / (double(product_orders) * other_orders) AS lift",
        )
    )


def _generate_product_pairs(
    items: DataFrame, basket_sizes: DataFrame, products_per_chunk: int
) -> DataFrame:
    """Generate all product pairs within each basket, with the lower product ID first.

    Large baskets are split into chunks, and the chunk pairs are repartitioned to spread the work across tasks.
    """
    large_baskets = basket_sizes.filter(f"size > {products_per_chunk}")
    chunks = (
        skew_join(items, large_baskets, "order_id", "left")
        .groupBy(
            "order_id",
            *named(
                chunk=f"pmod(xxhash64(product_id), size DIV {products_per_chunk} + 1)"
            ),
        )
        .agg(*named(these="collect_list(product_id)"))
    )
    chunks = materialize(chunks)
    split_baskets = chunks.filter("chunk IS NOT NULL")
    chunk_pairs = skew_join(
        split_baskets,
        split_baskets.toDF("order_id", "other_chunk", "those"),
        "order_id",
        where="chunk <> other_chunk",
    )
    return (
        chunks.selectExpr("these", "these AS those")
        .union(
            chunk_pairs.repartition("order_id", "chunk", "other_chunk").select(
                "these", "those"
            )
        )
        .selectExpr("explode(these) AS product_id", "those")
        .selectExpr("product_id", "explode(those) AS other_product_id")
        .filter("product_id < other_product_id")
    )
