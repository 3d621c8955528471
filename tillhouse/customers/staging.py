"""Silver models for customer accounts."""

from datetime import date

from tillhouse.functions import (
    days_until,
    digits,
    money_or_zero,
    normalized,
    title_case,
)
from tillhouse.operators.relations import Relation, SqlModel, select_sql
from tillhouse.operators.versions import deduplicate

# Validation rules a raw account must pass, keyed by column in schema order.
CUSTOMER_RULES = {
    "customer_id": "customer_id IS NOT NULL",
    "email": "email IS NOT NULL",
    "created_at": "created_at IS NOT NULL",
}

CLEANED_CONTACT = (
    f"{title_case('first_name')} AS first_name",
    f"{title_case('last_name')} AS last_name",
    f"{normalized('email')} AS email",
    f"{digits('phone')} AS phone_clean",
)
CLEANED_CHANNEL = "lower(acquisition_channel) AS acquisition_channel"


def _cleaned_columns(as_of: date) -> list[str]:
    return [
        "customer_id",
        *CLEANED_CONTACT,
        "date_of_birth",
        "created_at",
        "updated_at",
        f"{money_or_zero('customer_lifetime_value')} AS customer_lifetime_value",
        CLEANED_CHANNEL,
        f"{as_of.year} - year(date_of_birth) AS customer_age",
        f"{days_until('created_at', as_of)} AS days_since_signup",
    ]


@SqlModel
def stg_customers(raw_customers: Relation, as_of: date) -> str:
    """Select valid accounts and standardize names, email and phone. Duplicate rows and IDs are retained.

    Age is the run year minus the birth year, ignoring month and day.
    """
    return select_sql(raw_customers, _cleaned_columns(as_of), CUSTOMER_RULES.values())


@SqlModel
def current_customers(raw_customers: Relation, as_of: date) -> str:
    """Select and clean the latest version of each account. Accounts whose latest version is invalid are dropped."""
    latest_sql = deduplicate.sql(raw_customers, ["customer_id"], ["updated_at"])
    return select_sql(
        f"({latest_sql})",
        [*_cleaned_columns(as_of), "version_count"],
        CUSTOMER_RULES.values(),
    )


@SqlModel
def stg_customers_loyalty(raw_customer_exports: Relation, as_of: date) -> str:
    """Select cleaned exported accounts with loyalty points, which are null for files that predate the column."""
    columns = ["file_name", "line_no", *_cleaned_columns(as_of), "loyalty_points"]
    return select_sql(raw_customer_exports, columns, CUSTOMER_RULES.values())
