"""Contract holders, who negotiate on behalf of other customers, and their customer networks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from parcelmill.functions.keys import customer_of
from parcelmill.operators.graphs import connected_components, resolve_roots
from parcelmill.operators.joins import lookup_join
from parcelmill.operators.rows import union_all, union_with_source
from parcelmill.plans.contracts.framework import active_contracts


def rekey_to_holder(df: DataFrame, account_contracts: DataFrame) -> DataFrame:
    """Set ``ekpnr`` to the holder of each row's account and keep its own customer as ``ag_ekp``.

    An account without a holder falls back to its own customer. Rows fan out once per distinct
    holder of their account, with null counting as one. Duplicate contract rows add no output rows.
    """
    return with_holders(df, get_account_holders(account_contracts))


def get_account_holders(account_contracts: DataFrame) -> DataFrame:
    """Return the distinct holders of each account, in the schema :func:`with_holders` expects."""
    return account_contracts.select("abrnr", col("rv_ekp").alias("_holder")).distinct()


def with_holders(df: DataFrame, holders: DataFrame) -> DataFrame:
    """Apply :func:`rekey_to_holder` using precomputed :func:`get_account_holders` output."""
    own_customer = customer_of("abrnr")
    customer_columns = {
        "ekpnr": coalesce("_holder", own_customer),
        "ag_ekp": own_customer,
    }
    joined = lookup_join(df, holders, ["abrnr"], "left").select(*df.columns, "_holder")
    return joined.withColumns(customer_columns).drop("_holder")


def resolve_ultimate_holders(account_contracts: DataFrame) -> DataFrame:
    """Resolve each customer's root holder and hop count, following the lowest holder ID at each hop.

    If holders form a cycle, the lowest customer ID in the cycle is used as the root.
    """
    valid_contracts = account_contracts.dropna(subset=["abrnr"])
    customer = customer_of("abrnr")
    holder = col("rv_ekp")
    parent_edges = valid_contracts.select(
        customer.alias("node"), when(holder != customer, holder).alias("parent")
    )
    holder_nodes = valid_contracts.select(holder.alias("node")).dropna()
    nodes = (
        union_all([parent_edges, holder_nodes])
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    return resolve_roots(nodes).select(
        col("node").alias("ekpnr"),
        col("top").alias("top_holder"),
        col("hops").cast("int"),
        col("hops").isNull().alias("reaches_cycle"),
    )


def build_customer_networks(
    account_contracts: DataFrame,
    customer_groups: DataFrame,
    framework_contracts: DataFrame,
    reference_date: date,
) -> DataFrame:
    """Return each customer's network, identified by its lowest customer ID, and the network's size.

    Networks are the connected components of customers linked by a holder, a corporate group or an
    active framework contract.
    """
    current_contracts = active_contracts(framework_contracts, reference_date)
    holder_edges = account_contracts.select(customer_of("abrnr"), "rv_ekp").toDF(
        "ekpnr", "other"
    )
    memberships = {
        "group": customer_groups.select("ag_ekp", "konzern_code").toDF("ekpnr", "code"),
        "contract": current_contracts.select("ekpnr", "rahmenvertrag").toDF(
            "ekpnr", "code"
        ),
    }
    members = union_with_source(memberships, "kind")
    edges = union_all(
        [
            _drop_incomplete_rows(holder_edges),
            _build_edges_to_min_member(_drop_incomplete_rows(members)),
        ]
    )
    components = connected_components(edges).toDF("ekpnr", "network")

    network_sizes = components.groupBy("network").agg(
        (count("*") + 1).alias("network_size")
    )
    root_customers = network_sizes.withColumn("ekpnr", col("network"))
    linked_customers = union_all(
        [lookup_join(components, network_sizes, ["network"]), root_customers]
    )
    customer_ids = union_all(
        [holder_edges, holder_edges.select(col("other").alias("ekpnr")), members]
    ).select("ekpnr")
    customers = _drop_incomplete_rows(customer_ids).distinct()
    return customers.join(linked_customers, "ekpnr", "left").select(
        "ekpnr",
        coalesce("network", "ekpnr").alias("network"),
        coalesce("network_size", lit(1)).alias("network_size"),
    )


def _build_edges_to_min_member(members: DataFrame) -> DataFrame:
    """Link each member to its code's lowest customer ID, giving the same components as all pairs."""
    min_members = members.groupBy("kind", "code").agg(F.min("ekpnr").alias("other"))
    return lookup_join(members, min_members, ["kind", "code"]).select("ekpnr", "other")


def _drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty string in any column."""
    return df.replace("", None).dropna()
