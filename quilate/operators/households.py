"""Group customers linked directly or transitively by shared phone numbers into households."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quilate.core.graph import connected_components
from quilate.core.scratch import materialize, materialize_if_large
from quilate.core.skew import skew_safe_join
from quilate.operators.candidates import exclude_whitelisted
from quilate.operators.phone_rules import PhoneRules
from quilate.operators.silver import valid_records


def _map_customers_to_hubs(phones: DataFrame, rules: PhoneRules) -> DataFrame:
    """Map each customer to the ``hub`` (minimum customer ID) of every number they share."""
    phone_stats = phones.groupBy("phone_e164").agg(
        F.min("customer_id").alias("hub"), count("*").alias("customers")
    )
    shared_phones = exclude_whitelisted(phone_stats.filter("customers > 1"), rules)
    hubs = materialize_if_large(shared_phones.select("phone_e164", "hub"), "hubs")
    joined = skew_safe_join(
        phones, hubs, ["phone_e164"], "inner", spread_by=["customer_id"]
    )
    return joined.select("customer_id", "hub")


def group_households(silver: DataFrame, rules: PhoneRules) -> DataFrame:
    """Group customers into connected components over shared, non-whitelisted numbers.

    To avoid generating all pairs of customers sharing a number, each customer is assigned to one
    hub. Only hubs linked by a common customer enter the connected components search, so an isolated
    group, whether a family or a large switchboard, adds no work to that step.
    """
    phones = valid_records(silver).select("customer_id", "phone_e164").distinct()
    phones = materialize(phones, "holders")
    customer_hubs = materialize(_map_customers_to_hubs(phones, rules), "spokes")
    min_hubs = customer_hubs.groupBy("customer_id").agg(F.min("hub").alias("node"))
    min_hubs = materialize(min_hubs, "followed")
    hub_pairs = skew_safe_join(
        customer_hubs, min_hubs, ["customer_id"], "inner", spread_by=["hub"]
    )
    edges = (
        hub_pairs.filter("hub <> node")
        .selectExpr("hub AS node", "node AS smaller")
        .distinct()
    )
    components = connected_components(materialize(edges, "links"))

    members = skew_safe_join(
        min_hubs, components, ["node"], "left", ["customer_id"]
    ).selectExpr("customer_id", "coalesce(component, node) AS household_id")
    sizes = members.groupBy("household_id").agg(count("*").alias("household_size"))
    households = skew_safe_join(
        members, materialize(sizes), ["household_id"], "inner", ["customer_id"]
    )
    customers = phones.select("customer_id").distinct()
    return customers.join(households, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(household_id, customer_id) AS household_id",
        "coalesce(household_size, 1) AS household_size",
    )
