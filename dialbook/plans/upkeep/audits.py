"""Cross-table integrity checks, needed because file-based tables enforce no constraints."""

from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.operators.dedup import distinct_keys
from dialbook.operators.filters import first_match
from dialbook.operators.ordering import SplitWindow
from dialbook.operators.tallies import count_rows_by
from dialbook.sources.warehouse import Warehouse

# Each entry is (table, foreign key column, referenced table, referenced key).
FOREIGN_KEYS = (
    (tables.CENTRES, "id_pais", tables.COUNTRIES, "id_pais"),
    (tables.CONTACTS, "id_pais", tables.COUNTRIES, "id_pais"),
    (tables.CAMPAIGN_COUNTRIES, "id_pais", tables.COUNTRIES, "id_pais"),
    (tables.CONTACTS, "id_centro_alta", tables.CENTRES, "id_centro"),
    (tables.MEMBERSHIPS, "id_empresario", tables.CONTACTS, "id_empresario"),
    (tables.DETAILS, "id_campania_eo", tables.MEMBERSHIPS, "id_campania_eo"),
    (tables.CALLS, "id_campania_eo", tables.MEMBERSHIPS, "id_campania_eo"),
    (tables.CALLS, "id_usuario", tables.USERS, "id_usuario"),
)


def audit_foreign_keys(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Count the null and dangling references for each foreign key."""
    row_count = F.col("count")
    is_dangling = F.expr("value IS NOT NULL AND found IS NULL")
    metrics = (
        F.zeroifnull(F.sum(row_count)).alias("total_rows"),
        F.zeroifnull(F.sum(F.when(F.isnull("value"), row_count))).alias("null_rows"),
        F.zeroifnull(F.sum(F.when(is_dangling, row_count))).alias("dangling_rows"),
        F.count_if(is_dangling).alias("dangling_values"),
    )

    def check_foreign_key(
        table: str, column: str, parent_table: str, parent_key: str
    ) -> DataFrame:
        value_counts = read_table(table).groupBy(F.col(column).alias("value")).count()
        parent_keys = read_table(parent_table).selectExpr(
            f"{parent_key} AS value", "true AS found"
        )
        summary = value_counts.join(parent_keys, "value", "left").agg(*metrics)
        return summary.select(F.lit(f"{table}.{column}").alias("reference"), "*")

    return reduce(
        DataFrame.union,
        (check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS),
    )


def find_ranges_without_details(
    memberships: DataFrame, details: DataFrame
) -> DataFrame:
    """Find each campaign's maximal ranges of consecutive memberships that have no details."""
    keys_with_details = distinct_keys(details, ["id_campania_eo"]).withColumn(
        "detailed", F.lit(1)
    )
    flagged_memberships = memberships.select("id_campania", "id_campania_eo").join(
        keys_with_details, "id_campania_eo", "left"
    )
    # Gaps and islands: rows in one range share the same running count of memberships with details.
    is_whole_campaign = (F.col("detailed_before") == 0) & F.bool_or(
        F.isnull("next_membership")
    )
    return (
        SplitWindow.over(flagged_memberships, ["id_campania"], "id_campania_eo")
        .running_sum(F.col("detailed"), "detailed_before")
        .lead(F.col("id_campania_eo"), "next_membership")
        .result()
        .filter(F.isnull("detailed"))
        .groupBy("id_campania", "detailed_before")
        .agg(
            F.min("id_campania_eo").alias("first_membership"),
            F.max("id_campania_eo").alias("last_membership"),
            F.count("*").alias("memberships"),
            is_whole_campaign.alias("whole_campaign"),
        )
        .drop("detailed_before")
    )


def find_country_discrepancies(
    campaign_countries: DataFrame, memberships: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return the reconciliation status of each campaign-country pair recorded or with members."""
    contact_countries = contacts.select("id_empresario", "id_pais").dropna()
    # Deduplicate before the join so that each contact appears once per campaign.
    members = distinct_keys(memberships, ["id_campania", "id_empresario"])
    member_countries = members.join(contact_countries, "id_empresario")
    status_conditions = {
        "not_recorded": F.col("recorded") == 0,
        "no_members": F.col("contacts") == 0,
    }
    return (
        count_rows_by(
            ["id_campania", "id_pais"],
            contacts=member_countries,
            recorded=campaign_countries,
        )
        .withColumn("status", first_match(status_conditions, "ok"))
        .drop("recorded")
    )


def audit_references(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Count the null and dangling foreign keys between the stored tables."""
    return audit_foreign_keys(cache(Warehouse(spark, source, destination).read))


def find_incomplete_loads(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Find ranges of memberships without details, which indicate interrupted loads.

    ``whole_campaign`` flags a range that spans its entire campaign, for example because the
    campaign's files had no attributes.
    """
    read_table = Warehouse(spark, source, destination).read
    return find_ranges_without_details(
        read_table(tables.MEMBERSHIPS), read_table(tables.DETAILS)
    )


def reconcile_campaign_countries(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Compare the recorded campaign countries with the members' current countries.

    A pair's ``status`` is ``ok``, ``not_recorded`` if it has members but is not recorded, or
    ``no_members`` if it is recorded but has no members.
    """
    read_table = Warehouse(spark, source, destination).read
    return find_country_discrepancies(
        read_table(tables.CAMPAIGN_COUNTRIES),
        read_table(tables.MEMBERSHIPS),
        read_table(tables.CONTACTS),
    )
