"""Identity resolution: linking accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    size,
    when,
)

from cartlake.functions.money import exact_sum
from cartlake.functions.text import phone_digits
from cartlake.operators.enrichment import customer_spend
from cartlake.operators.graphs import connected_components
from cartlake.operators.joins import skew_safe_join
from cartlake.operators.versions import top_n_per_group
from cartlake.session import checkpoint
from cartlake.sources.snapshot import Snapshot

# An email or phone shared by more accounts than this is treated as a placeholder and ignored for matching.
MAX_ACCOUNTS_PER_CONTACT = 5


def build_account_edges(
    customers: DataFrame, max_sharers: int = MAX_ACCOUNTS_PER_CONTACT
) -> DataFrame:
    """Build edges from each `customer_id` to the smallest ID (`first_id`) among accounts sharing its email or phone."""
    digits = phone_digits(col("phone"))
    # Emails contain an @ and phones contain only digits, so the two cannot collide.
    contacts = array(
        when(col("email").contains("@"), col("email")), when(digits != "", digits)
    )
    account_contacts = (
        customers.select("customer_id", explode(contacts).alias("contact"))
        .dropna()
        .distinct()
    )
    # One account over the limit is enough to detect a placeholder, so no task has to collect all of its accounts.
    return (
        top_n_per_group(
            account_contacts, ["contact"], ["customer_id"], max_sharers + 1, "place"
        )
        .groupBy("contact")
        .agg(collect_list("customer_id").alias("sharers"))
        .filter(size("sharers").between(2, max_sharers))
        .select(
            explode("sharers").alias("customer_id"),
            array_min("sharers").alias("first_id"),
        )
    )


def customer_identity_clusters(
    spark: SparkSession, folder: str, max_sharers: int = MAX_ACCOUNTS_PER_CONTACT
) -> DataFrame:
    """Map each account to a person by transitively linking shared emails and phones.

    `person_id` is the cluster's smallest customer ID. Each row includes the person's account count and total spend.
    """
    snapshot = Snapshot(spark, folder)
    customers = snapshot.customers()
    components = connected_components(
        build_account_edges(customers, max_sharers), "customer_id", "first_id"
    )
    members = checkpoint(
        customers.select("customer_id")
        .dropna()
        .distinct()
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .join(customer_spend(snapshot.orders()), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("component"),
            "total_spent",
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("person_id"),
        count("*").alias("accounts"),
        exact_sum("total_spent").alias("person_spent"),
    )
    return skew_safe_join(members, clusters, "component", "inner").select(
        "customer_id", "person_id", "accounts", "person_spent"
    )
