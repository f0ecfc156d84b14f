"""Find and cluster accounts that share e-mail addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlake.functions.text import mail_address
from userlake.operators.components import connected_components
from userlake.operators.skew import find_hot_keys, partition_by_key, lookup

# An address shared by more accounts than this is treated as a placeholder, not as evidence of a link.
MAX_ACCOUNTS_PER_ADDRESS = 50


def _with_address(records: DataFrame) -> DataFrame:
    valid_records = records.filter(
        F.col("id").isNotNull() & F.col("email").contains("@")
    )
    return valid_records.withColumn("address", mail_address(F.col("email")))


def find_shared_addresses(records: DataFrame) -> DataFrame:
    """Return addresses used by multiple accounts, with their account, record and spelling counts."""
    address_rows = _with_address(records).select("address", "id", "email", "record_id")
    partitioned, hot_keys = partition_by_key(
        address_rows, "address", records.count(), fan_out=3
    )
    shared = _count_within_partitions(partitioned)
    return (
        shared.unionByName(
            _count_across_partitions(address_rows.filter(hot_keys.condition()))
        )
        if hot_keys
        else shared
    )


def _count_within_partitions(address_rows: DataFrame) -> DataFrame:
    """Aggregate rows already partitioned by address, using three sorts and no additional shuffle."""
    window = Window.partitionBy("address")
    # The maximum dense rank of a column equals its distinct count.
    ranks = {
        f"{name}_rank": F.dense_rank().over(window.orderBy(name))
        for name in ("id", "record_id", "email")
    }
    return (
        address_rows.withColumn(
            "is_shared", F.min("id").over(window) != F.max("id").over(window)
        )
        .filter("is_shared")
        .withColumns(ranks)
        .groupBy("address")
        .agg(
            F.max("id_rank").cast("long").alias("n_ids"),
            F.min("id").alias("first_id"),
            F.max("record_id_rank").cast("long").alias("n_records"),
            F.max("email_rank").cast("long").alias("n_spellings"),
        )
    )


def _count_across_partitions(address_rows: DataFrame) -> DataFrame:
    """Aggregate hot addresses, which have too many records for a single task."""
    return (
        address_rows.distinct()
        .groupBy("address")
        .agg(
            F.count_distinct("id").alias("n_ids"),
            F.min("id").alias("first_id"),
            F.count("*").alias("n_records"),
            F.count_distinct("email").alias("n_spellings"),
        )
        .filter(F.col("n_ids") > 1)
    )


def assign_account_groups(records: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each account ``id`` with the ``least_id`` and ``size`` of its connected component in ``edges`` (a, b)."""
    accounts = records.select("id").filter(F.col("id").isNotNull()).distinct()
    return accounts.join(
        connected_components(edges).withColumnRenamed("node", "id"), "id", "left"
    ).select(
        "id",
        F.coalesce("component", "id").alias("least_id"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )


def cluster_linked_accounts(
    records: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_ADDRESS
) -> DataFrame:
    """Cluster accounts that are directly or transitively connected by shared addresses."""
    address_rows = _with_address(records).select("address", "id")
    account_addresses = address_rows.distinct()
    shared_addresses = (
        account_addresses.groupBy("address")
        .agg(F.count("*").alias("n_holders"), F.min("id").alias("first_holder"))
        .filter(F.col("n_holders").between(2, max_accounts))
    )
    # Linking each account to the address's smallest id gives the same components as linking all pairs.
    edges = lookup(
        account_addresses,
        shared_addresses,
        ["address"],
        hot=find_hot_keys(address_rows, ["address"]),
    )
    clusters = assign_account_groups(
        records, edges.select(F.col("id").alias("a"), F.col("first_holder").alias("b"))
    )
    return clusters.toDF("id", "cluster_id", "cluster_size")
