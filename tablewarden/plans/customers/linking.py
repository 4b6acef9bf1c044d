"""Entity resolution for customers registered under multiple IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.cleansing import clean_phone, normalize_email
from tablewarden.operators.graph import connected_components
from tablewarden.operators.skew import skew_join, materialize_unless_small
from tablewarden.plans.customers.rules import (
    DEFAULT_RULES,
    CleansingRules,
    filter_valid_rows,
)
from tablewarden.runtime.scratch import Scratch, materialize


def find_linked_customers(
    staged: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Group customer IDs that are transitively linked by shared valid emails or phone numbers.

    Returns one row per ID with its group's minimum ID and size. Each ID is linked only to the minimum
    ID with the same contact, so a contact shared by n customers produces O(n) edges instead of O(n^2).
    """
    with Scratch(staged.sparkSession) as scratch:
        return scratch.keep(_assign_group_ids(staged, rules))


def _assign_group_ids(staged: DataFrame, rules: CleansingRules) -> DataFrame:
    email = normalize_email(F.col("email"))
    phone = clean_phone(F.col("phone"), rules.country_code, None)
    rows = materialize(
        filter_valid_rows(staged).select(
            "customer_id", email.alias("email"), phone.alias("phone")
        )
    )

    contacts = rows.select(
        "customer_id", F.explode(F.array("email", "phone")).alias("contact")
    )
    contacts = contacts.filter(F.col("contact") != rules.unknown_phone)
    id_ranges = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
    )
    shared_contacts = skew_join(
        contacts,
        materialize_unless_small(id_ranges.filter("lowest < highest").drop("highest")),
        ["contact"],
    )
    edges = (
        shared_contacts.filter("customer_id != lowest")
        .selectExpr("lowest AS a", "customer_id AS b")
        .distinct()
    )

    components = materialize(connected_components(edges)).withColumnRenamed(
        "node", "customer_id"
    )
    groups = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    linked_customers = skew_join(components, groups, ["component"])
    all_customers = (
        rows.select("customer_id")
        .distinct()
        .join(linked_customers, "customer_id", "left")
    )
    return all_customers.selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
