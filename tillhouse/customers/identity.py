"""Identity resolution for customer accounts."""

from pyspark.sql import DataFrame

from tillhouse.functions import named
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import skew_join


def customer_identity_clusters(current_customers: DataFrame) -> DataFrame:
    """Assign each account a ``person_id``: the lowest customer ID transitively linked by email or phone number.

    Empty values and all-zero phone numbers are placeholders and are not matched. Accounts that share a contact
    are each linked to the lowest ID in the group, so the edge count stays linear even for widely shared contacts.
    """
    contacts_df = current_customers.selectExpr(
        "customer_id",
        "stack(2, 'email', nullif(email, ''), 'phone', IF(phone_clean RLIKE '[1-9]', phone_clean, NULL))"
        " AS (kind, contact)",
    ).filter("contact IS NOT NULL")
    shared_contacts_df = (
        contacts_df.groupBy("kind", "contact")
        .agg(*named(first_holder="min(customer_id)", holders="count(*)"))
        .filter("holders > 1")
    )
    edges_df = skew_join(contacts_df, shared_contacts_df, ["kind", "contact"])
    non_root_accounts_df = connected_components(
        edges_df, "customer_id", "first_holder"
    ).toDF("customer_id", "person_id")
    cluster_sizes_df = non_root_accounts_df.groupBy("person_id").agg(
        *named(accounts="count(*) + 1")
    )
    resolved_df = current_customers.join(
        non_root_accounts_df, "customer_id", "left"
    ).selectExpr("customer_id", "coalesce(person_id, customer_id) AS person_id")
    return skew_join(resolved_df, cluster_sizes_df, "person_id", "left").selectExpr(
        "customer_id", "person_id", "coalesce(accounts, 1) AS account_count"
    )
