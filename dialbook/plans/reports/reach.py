"""Campaign reach and audience overlap reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.cells import is_missing
from dialbook.operators.filters import drop_missing
from dialbook.operators.joins import skew_safe_join, many_to_many_join
from dialbook.operators.sizing import materialize_unless_broadcastable
from dialbook.scratch import materialize
from dialbook.sources.warehouse import Warehouse

# Sketches of 2**14 registers have a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_reach_rollup(memberships: DataFrame, contacts: DataFrame) -> DataFrame:
    """Roll up membership and distinct contact counts by campaign, country and centre.

    A contact has one country and one centre, so distinct counts are additive within a campaign.
    Only the grand total needs to deduplicate contacts across campaigns.
    """
    is_callable = ~is_missing(F.col("telefono")) | ~is_missing(F.col("celular"))
    contact_dims = contacts.select(
        "id_empresario", "id_pais", "id_centro_alta", is_callable.alias("phone")
    )
    measures = (
        F.zeroifnull(F.sum("n")).alias("memberships"),
        F.count("*").alias("contacts"),
        F.count_if("phone").alias("callable_contacts"),
    )
    membership_counts = memberships.groupBy("id_empresario", "id_campania").agg(
        F.count("*").alias("n")
    )
    # Pre-aggregation leaves one row per contact and campaign, even with duplicate memberships.
    members = membership_counts.join(contact_dims, "id_empresario")
    group_cols = ["id_campania", "id_pais", "id_centro_alta"]
    level = (
        F.when(F.grouping("id_pais") == 1, "campaign")
        .when(F.grouping("id_centro_alta") == 1, "country")
        .otherwise("centre")
    )
    subtotals = members.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(level.alias("level"), *measures)
    total = (
        members.groupBy("id_empresario", "phone")
        .agg(F.sum("n").alias("n"))
        .agg(F.lit("total").alias("level"), *measures)
    )
    return subtotals.unionByName(total, allowMissingColumns=True).select(
        "level", *group_cols, "memberships", "contacts", "callable_contacts"
    )


def compute_audience_overlap(memberships: DataFrame) -> DataFrame:
    """Compute the overlap size and Jaccard similarity of each campaign pair that shares contacts.

    Contacts are first aggregated by their set of campaigns. The self-join therefore pairs campaigns
    once per distinct combination, regardless of its number of contacts or duplicate memberships,
    and no combination produces more pairs than the result has rows.
    """
    combinations = materialize(
        drop_missing(memberships, ["id_empresario"])
        .groupBy("id_empresario")
        .agg(F.sort_array(F.collect_set("id_campania")).alias("campaigns"))
        .groupBy("campaigns")
        .agg(
            F.min("id_empresario").alias("combination"), F.count("*").alias("contacts")
        )
        .select("combination", F.explode("campaigns").alias("campaign_a"), "contacts")
    )
    audience_sizes = materialize_unless_broadcastable(
        combinations.groupBy("campaign_a").agg(F.sum("contacts").alias("contacts_a"))
    )
    combinations_b = combinations.selectExpr("combination", "campaign_a AS campaign_b")
    overlaps = (
        many_to_many_join(combinations, combinations_b, ["combination"])
        .filter("campaign_a < campaign_b")
        .groupBy("campaign_a", "campaign_b")
        .agg(F.sum("contacts").alias("shared_contacts"))
    )
    overlaps = skew_safe_join(overlaps, audience_sizes, ["campaign_a"])
    return skew_safe_join(
        overlaps, audience_sizes.toDF("campaign_b", "contacts_b"), ["campaign_b"]
    ).selectExpr(
        "campaign_a",
        "campaign_b",
        "contacts_a",
        "contacts_b",
        "shared_contacts",
        "shared_contacts / (contacts_a + contacts_b - shared_contacts) AS jaccard",
    )


def estimate_reach(campaign_contacts: DataFrame) -> DataFrame:
    """Estimate distinct contacts per campaign with HyperLogLog, and overall by merging sketches."""
    sketches = materialize(
        drop_missing(campaign_contacts, ["id_empresario"])
        .groupBy("id_campania")
        .agg(
            F.count("*").alias("listed_rows"),
            F.hll_sketch_agg("id_empresario", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    overall_estimate = sketches.select(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).scalar()
    return sketches.select(
        "id_campania",
        "listed_rows",
        F.hll_sketch_estimate("sketch").alias("approx_contacts"),
        overall_estimate.alias("approx_all_contacts"),
    )


def campaign_reach_rollup(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Count memberships and distinct contacts by campaign, country and centre, with subtotals.

    ``level`` distinguishes a subtotal from a group whose country or centre is null. A contact is
    callable if it has a landline or mobile number.
    """
    read_table = Warehouse(spark, source, destination).read
    return compute_reach_rollup(
        read_table(tables.MEMBERSHIPS), read_table(tables.CONTACTS)
    )


def campaign_overlap(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Count the contacts shared by each pair of campaigns, to avoid calling people twice."""
    return compute_audience_overlap(
        Warehouse(spark, source, destination).read(tables.MEMBERSHIPS)
    )


def approx_campaign_reach(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Estimate distinct contacts per campaign and overall, including those in pending files."""
    read_table = Warehouse(spark, source, destination).read
    key_cols = ["id_campania", "id_empresario"]
    pending = read_table(tables.CAMPAIGN_ROWS)
    stored = read_table(tables.MEMBERSHIPS)
    return estimate_reach(pending.select(*key_cols).union(stored.select(*key_cols)))
