"""Identity resolution for commit author names and emails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    isnotnull,
    lit,
    lower,
    nullif,
    trim,
)

from dayweave.operators.components import connected_components
from dayweave.operators.skew import left_join_salted
from dayweave.sources.scratch import materialize
from dayweave.sources.warehouse import Warehouse


def resolve_author_identities(commits: DataFrame) -> DataFrame:
    """Map each email to the smallest email transitively linked to it by shared author names.

    Each email gets an edge only to the smallest email for each of its names, which yields the same
    connected components as linking all pairs.
    """
    authors = commits.select(
        _normalize_text("author_name").alias("name"),
        _normalize_text("author_email").alias("email"),
        "sha",
    )
    authors = authors.filter(isnotnull("email"))
    aliases = materialize(authors.select("name", "email").distinct())

    named_aliases = aliases.filter(isnotnull("name"))
    anchors = named_aliases.groupBy("name").agg(F.min("email").alias("anchor"))
    edges = left_join_salted(named_aliases, anchors, ["name"], crowded="left").select(
        "email", "anchor"
    )
    components = connected_components(edges).withColumnRenamed("node", "email")

    def with_identity(df: DataFrame) -> DataFrame:
        joined_df = left_join_salted(df, components, ["email"], crowded="left")
        return joined_df.withColumn("identity_email", coalesce("root", "email")).drop(
            "root"
        )

    email_identities = materialize(with_identity(aliases.select("email").distinct()))
    email_counts = email_identities.groupBy("identity_email").agg(
        count("*").alias("addresses")
    )
    commit_counts = (
        with_identity(authors.drop("name"))
        .groupBy("identity_email")
        .agg(count_distinct("sha").alias("commits"))
    )
    enriched_df = left_join_salted(
        email_identities,
        email_counts.join(commit_counts, "identity_email"),
        ["identity_email"],
        crowded="left",
    )
    return enriched_df.select("email", "identity_email", "addresses", "commits")


def _normalize_text(column: str) -> Column:
    return nullif(lower(trim(column)), lit(""))


def author_identity_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group commit emails by author identity, so that each author's commits are counted together."""
    return resolve_author_identities(Warehouse(spark, data_dir, out_dir).raw("commits"))
