"""Stock ledger models: cleaned movements, running balances and the movement fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions import flag, literal, money, normalized, one_of
from tillhouse.inventory.suppliers import get_primary_suppliers
from tillhouse.operators.joins import skew_join
from tillhouse.operators.relations import Relation, SqlModel, select_sql
from tillhouse.operators.timeline import along_timeline, running_sum
from tillhouse.operators.versions import deduplicate

# Valid transaction types, and the subsets that always add or always remove stock.
TRANSACTION_TYPES = ("restock", "sale", "adjustment", "return", "damaged")
INBOUND_TYPES = ("restock", "return")
OUTBOUND_TYPES = ("sale", "damaged")

# Non-key columns of a movement.
MOVEMENT_COLUMNS = (
    "product_id",
    "transaction_type",
    "quantity",
    "unit_cost",
    "transaction_date",
)

# A version with a null in any of these columns voids its transaction.
IS_BOOKED = (
    "product_id IS NOT NULL AND quantity IS NOT NULL AND transaction_date IS NOT NULL"
)

# Extracts the order number from a movement's reference_id.
ORDER_REFERENCE_PATTERN = r"(?i)\AORD-([0-9]{1,18})\z"

MOVEMENT_VALUE = money("quantity * unit_cost")
LEDGER_ORDER = {
    "key": "product_id",
    "day": "transaction_date",
    "row_id": "transaction_id",
}
RECENCY_RANK = {"transaction_recency_rank": running_sum("1", newest_first=True)}
LEDGER_MEASURES = {"running_inventory_balance": running_sum("quantity"), **RECENCY_RANK}


@SqlModel
def ledger_versions(
    raw_inventory_transactions: Relation, carry: Sequence[str] = ()
) -> str:
    """Return all loaded versions of each transaction, with the type normalized and the quantity signed by type."""
    normalized_type = normalized("transaction_type")
    signed_quantity = f"""CASE
        WHEN {one_of(normalized_type, INBOUND_TYPES)} THEN abs(quantity)
        WHEN {one_of(normalized_type, OUTBOUND_TYPES)} THEN -abs(quantity)
        ELSE quantity
    END"""
    columns = [
        "transaction_id",
        "product_id",
        f"{normalized_type} AS transaction_type",
        f"{signed_quantity} AS quantity",
        "unit_cost",
        "transaction_date",
        *carry,
        "loaded_at",
    ]
    return select_sql(raw_inventory_transactions, columns)


@SqlModel
def stock_movements(
    raw_inventory_transactions: Relation, carry: Sequence[str] = ()
) -> str:
    """Deduplicate transactions to their latest loaded version and drop those that are voided.

    Only the movement columns and the raw columns listed in ``carry`` are shuffled.
    """
    versions = ledger_versions.sql(raw_inventory_transactions, carry)
    latest_versions = deduplicate.sql(
        f"({versions})", ["transaction_id"], ["loaded_at"]
    )
    return select_sql(
        f"({latest_versions})",
        ["transaction_id", *MOVEMENT_COLUMNS, *carry],
        [IS_BOOKED],
    )


@SqlModel
def detailed_movements(raw_inventory_transactions: Relation) -> str:
    """Return movements with their reference, notes, value, inbound flag and order number."""
    movements = stock_movements.sql(
        raw_inventory_transactions, carry=["reference_id", "notes"]
    )
    columns = [
        "*",
        f"{MOVEMENT_VALUE} AS transaction_value",
        f"{flag(one_of('transaction_type', INBOUND_TYPES))} AS is_inbound",
        f"CAST(nullif(regexp_extract(trim(reference_id), {literal(ORDER_REFERENCE_PATTERN)}), '') AS BIGINT) AS order_number",
    ]
    return select_sql(f"({movements})", columns)


@SqlModel
def ledger_timeline(raw_inventory_transactions: Relation) -> str:
    """Return detailed movements with a per-product running balance and recency rank, computed in one shuffle."""
    movements = f"({detailed_movements.sql(raw_inventory_transactions)})"
    return along_timeline.sql(
        movements,
        **LEDGER_ORDER,
        measures=LEDGER_MEASURES,
        sized_by=raw_inventory_transactions,
    )


@SqlModel
def stg_inventory_transactions(ledger_timeline: Relation) -> str:
    """Return the cleaned ledger: one row per transaction, with its value, order number and running balance."""
    return select_sql(ledger_timeline, ["* EXCEPT (transaction_recency_rank)"])


def fct_inventory_movements(
    ledger_timeline: DataFrame,
    current_products: DataFrame,
    stg_product_suppliers: DataFrame,
    stg_suppliers: DataFrame,
) -> DataFrame:
    """Enrich each movement with product attributes and, for restocks, the product's primary supplier."""
    supplier_columns = ["supplier_id", "supplier_name", "lead_time_days"]
    products = current_products.join(
        get_primary_suppliers(stg_product_suppliers, stg_suppliers),
        "product_id",
        "left",
    )
    return skew_join(ledger_timeline, products, "product_id", "left").selectExpr(
        "transaction_id",
        "product_id",
        "product_name",
        "product_category",
        "brand",
        "transaction_type",
        "transaction_date",
        "quantity",
        "unit_cost",
        "is_inbound",
        "order_number",
        "running_inventory_balance",
        *(
            f"IF(transaction_type = 'restock', {column}, NULL) AS {column}"
            for column in supplier_columns
        ),
        "transaction_value AS inventory_value_change",
        "transaction_recency_rank",
    )
