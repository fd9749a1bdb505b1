"""Identity resolution: find and merge accounts that belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.logic import label_sort_key
from tillwork.functions.money import total
from tillwork.functions.text import (
    digits_only,
    normalize_text,
    is_null_or_empty,
    looks_like_email,
)
from tillwork.operators.components import connected_components
from tillwork.operators.customers import TIERS, order_totals
from tillwork.operators.joins import lookup_join
from tillwork.session import staged

MIN_PHONE_DIGITS = 7


def find_masters(customers: DataFrame) -> DataFrame:
    """Map accounts to their ``master_id``, the lowest id transitively linked by shared emails or phones.

    Masters and unlinked accounts are omitted. Each shared contact is represented by its lowest
    customer id, and only accounts with two shared contacts connect these nodes. A phone number
    shared by a million accounts is therefore a single node in the connected components graph.
    """
    contacts = customers.select(
        "customer_id", F.explode(_contact_keys()).alias("contact")
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("low"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    account_edges = staged(
        lookup_join(contacts, shared_contacts, "contact", "inner")
        .groupBy("customer_id")
        .agg(F.min("low").alias("node"), F.max("low").alias("other_node"))
    )
    return (
        lookup_join(
            account_edges,
            connected_components(account_edges.select("node", "other_node")),
            "node",
        )
        .select("customer_id", F.coalesce("root", "node").alias("master_id"))
        .filter(F.col("customer_id") != F.col("master_id"))
    )


def merge_duplicate_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each account's ``master_id`` with the size, order count and revenue of its group."""
    members = customers.join(find_masters(customers), "customer_id", "left").select(
        "customer_id", F.coalesce("master_id", "customer_id").alias("master_id")
    )
    group_totals = (
        members.join(order_totals(orders), "customer_id", "left")
        .groupBy("master_id")
        .agg(
            F.count("*").alias("group_size"),
            F.zeroifnull(F.sum("total_orders")).alias("group_orders"),
            total("total_revenue").alias("group_revenue"),
        )
    )
    return lookup_join(members, group_totals, "master_id")


def merge_accounts(customers: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Merge ``duplicates`` into their master accounts, drop them, and add an ``accounts_closed`` count.

    A master gets the group's earliest registration date and highest tier. A missing email, phone or
    segment is filled from the duplicate with the lowest id that has a value.
    """
    fill_columns = ("email", "phone", "customer_segment")
    tier_rank = F.nullifzero(label_sort_key("loyalty_tier", TIERS))
    candidates = F.struct(
        *(
            F.min_by(
                col, F.when(~is_null_or_empty(F.col(col)), F.col("customer_id"))
            ).alias(col)
            for col in fill_columns
        ),
        F.min("registration_date").alias("registration_date"),
        F.min(tier_rank).alias("tier_place"),
    )
    updates = duplicates.groupBy("master_id").agg(
        F.count("*").alias("accounts_closed"), candidates.alias("offered")
    )

    def fill_missing(col: str) -> Column:
        return F.coalesce(
            F.when(is_null_or_empty(F.col(col)), F.col("offered")[col]), col
        )

    best_tier = F.get(F.lit(list(TIERS)), F.least(tier_rank, "offered.tier_place") - 1)
    merged_columns = {
        **{col: fill_missing(col) for col in fill_columns},
        "registration_date": F.least("registration_date", "offered.registration_date"),
        "loyalty_tier": F.coalesce(best_tier, "loyalty_tier"),
    }
    return (
        customers.join(duplicates.select("customer_id"), "customer_id", "anti")
        .join(
            updates.withColumnRenamed("master_id", "customer_id"), "customer_id", "left"
        )
        .withColumns(merged_columns)
        .select(
            *customers.columns, F.zeroifnull("accounts_closed").alias("accounts_closed")
        )
    )


def reassign_orders(orders: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Reassign orders from duplicate accounts to their master accounts."""
    joined = lookup_join(
        orders, duplicates.select("customer_id", "master_id"), "customer_id"
    )
    return joined.withColumn(
        "customer_id", F.coalesce("master_id", "customer_id")
    ).drop("master_id")


def _contact_keys() -> Column:
    """Return a customer's valid email and phone as match keys. They can't collide, as only emails contain ``@``."""
    email = normalize_text(F.col("email"))
    phone = digits_only(F.col("phone"))
    is_valid_phone = (F.length(phone) >= MIN_PHONE_DIGITS) & phone.rlike("[1-9]")
    return F.array_compact(
        F.array(F.when(looks_like_email(email), email), F.when(is_valid_phone, phone))
    )
