"""Identity resolution: cluster customer accounts that belong to the same person."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.text import normalize_text
from tillbook.operators.graphs import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.sources.tables import TableReader
from tillbook.storage.workspace import materialize

# Two accounts are linked if they match on every field of any one of these keys.
MATCH_KEYS = (("email",), ("first_name", "last_name", "city"))


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Return the minimum ID and the size of the connected component for each `customer_id`.

    Accounts that share a match key are linked to their minimum ID rather than pairwise, so a
    placeholder email shared by millions of accounts adds only one edge per account.
    """
    valid_customers = customers.filter(F.col("customer_id").isNotNull())
    match_keys = F.array(*[_build_match_key(fields) for fields in MATCH_KEYS])
    customer_keys = valid_customers.select(
        "customer_id", F.explode(match_keys).alias("trait")
    ).dropna()
    shared_keys = materialize(
        customer_keys.groupBy("trait")
        .agg(
            F.min("customer_id").alias("target"), F.max("customer_id").alias("greatest")
        )
        .filter(F.col("target") < F.col("greatest"))
    )
    edges = lookup_join(customer_keys.distinct(), shared_keys, ["trait"])
    clusters = connected_components(
        edges.select(F.col("customer_id").alias("source"), "target")
    )
    return (
        valid_customers.select("customer_id")
        .distinct()
        .join(clusters.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("component", "customer_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by email, or by name and city."""
    return resolve_identities(TableReader(spark, data_dir)["customers"])


def _build_match_key(fields: Sequence[str]) -> Column:
    """Return an array of the normalized values of `fields`, or null if any is missing."""
    values = [normalize_text(name) for name in fields]
    return F.when(
        reduce(and_, [value.isNotNull() for value in values]), F.array(*values)
    )
