"""Accounts that belong to the same person, found by shared e-mail addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.casts import strip_space
from campusflow.operators import star
from campusflow.operators.components import connected


def duplicate_accounts(user_dim: DataFrame) -> DataFrame:
    """(user_id, person_id, accounts) for every account: the smallest account of its person, and how many there are.

    Accounts that share an e-mail address, whatever its case and surrounding white space,
    are one person, and so are accounts connected through others. Empty and NULL
    addresses connect nothing.

    Every account is linked to the smallest one with the same address, so an address
    shared by very many accounts gives as many links, not their square.
    """
    rows = user_dim.where(F.col("user_id").isNotNull()).select("user_id", F.lower(strip_space(F.col("email"))).alias("email"))
    shared = rows.where("email <> ''").groupBy("email").agg(F.min("user_id").alias("first"), F.max("user_id").alias("last")).where("first < last")
    links = rows.join(shared, "email").select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    person = connected(links).withColumnsRenamed({"node": "user_id", "root": "person_id"})
    found = rows.select("user_id").distinct().join(person, "user_id", "left").select(
        "user_id", F.coalesce("person_id", "user_id").alias("person_id"))
    sizes = found.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return found.join(sizes, "person_id").select("user_id", "person_id", "accounts")


def duplicate_accounts_at(spark: SparkSession, folder: str) -> DataFrame:
    """The persons behind the accounts of a source snapshot."""
    return duplicate_accounts(star.dim_user_at(spark, folder))


# Reference SQL (DuckDB) over the raw users: everything reachable through shared addresses.
PERSONS_SQL = """
WITH RECURSIVE addresses AS (
    SELECT DISTINCT CAST(user_id AS INTEGER) AS user_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email
    FROM users WHERE user_id IS NOT NULL),
neighbours AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM addresses a JOIN addresses b USING (email) WHERE email <> ''),
reached AS (
    SELECT DISTINCT user_id, user_id AS other FROM addresses
    UNION SELECT r.user_id, n.other FROM reached r JOIN neighbours n ON n.user_id = r.other),
persons AS (SELECT user_id, MIN(other) AS person_id, COUNT(*) AS accounts FROM reached GROUP BY user_id)
"""
DUPLICATE_ACCOUNTS_SQL = PERSONS_SQL + "SELECT user_id, person_id, accounts FROM persons"
