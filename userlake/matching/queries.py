"""Predefined matching queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from userlake.matching import addresses, cities, identity
from userlake.matching.double_signups import find_duplicate_signups
from userlake.sources.lake import Lake
from userlake.sources.tables import read_table


def city_state_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling to its city and state in the reference table."""
    return cities.repair_states(
        read_table(spark, data_dir, "raw_users"), read_table(spark, data_dir, "cities")
    )


def city_typo_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest reference city for each misspelled city value."""
    return cities.suggest_cities(
        read_table(spark, data_dir, "raw_users"), read_table(spark, data_dir, "cities")
    )


def shared_email_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email addresses shared by multiple accounts."""
    return addresses.find_shared_addresses(read_table(spark, data_dir, "raw_users"))


def linked_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a cluster of accounts linked by shared email addresses."""
    return addresses.cluster_linked_accounts(read_table(spark, data_dir, "raw_users"))


def double_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with the same city and sign-up date as an earlier user with a near-identical name."""
    return find_duplicate_signups(read_table(spark, data_dir, "raw_users"))


def user_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links between accounts matched to the same person, with evidence type and match probability."""
    links = identity.link_accounts(read_table(spark, data_dir, "raw_users"))
    return links.withColumnsRenamed({"a": "id", "b": "linked_id", "kind": "evidence"})


def user_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with its resolved person and that person's golden record."""
    accounts, persons = identity.resolve_identities(
        read_table(spark, data_dir, "raw_users"), Lake.scratch(spark)
    )
    return identity.join_accounts_to_persons(accounts, persons)
