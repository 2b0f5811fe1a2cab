"""Resolve country and centre names in campaign files to ids, and report unmatched names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.cells import normalize_text, is_missing
from dialbook.operators.filters import drop_missing
from dialbook.operators.joins import skew_safe_join, many_to_many_join, lookup
from dialbook.sources.warehouse import Warehouse

MAX_SUGGESTION_DISTANCE = 2


def with_country_id(
    rows: DataFrame, countries: DataFrame, *, all_matches: bool = False
) -> DataFrame:
    """Add ``id_pais`` by looking up the country name in ``pais``."""
    return lookup(
        rows, countries, {"pais": "nombre"}, "id_pais", all_matches=all_matches
    )


def with_centre_id(
    rows: DataFrame, centres: DataFrame, *, all_matches: bool = False
) -> DataFrame:
    """Add ``id_centro_alta`` by looking up ``centro_alta`` within the row's country."""
    join_keys = {"id_pais": "id_pais", "centro_alta": "nombre_centro"}
    return lookup(
        rows, centres, join_keys, "id_centro", "id_centro_alta", all_matches=all_matches
    )


def find_lookup_candidates(
    rows: DataFrame, countries: DataFrame, centres: DataFrame
) -> DataFrame:
    """Return every country and centre match for each row, with the row's candidate count.

    The count is computed on the lookup tables to avoid shuffling the input rows: a row has one
    candidate per matching country, plus one for each duplicate of its centre within a country.
    """
    valid_countries = drop_missing(
        countries.select(F.col("nombre").alias("pais"), "id_pais"), ["pais"]
    )
    country_counts = valid_countries.groupBy("pais").agg(
        F.count("*").alias("countries")
    )
    centre_duplicate_counts = (
        drop_missing(centres, ["nombre_centro"])
        .join(valid_countries, "id_pais")
        .groupBy("pais", F.col("nombre_centro").alias("centro_alta"))
        .agg((F.count("*") - F.count_distinct("id_pais")).alias("repeats"))
    )
    enriched = skew_safe_join(
        rows.select("row_id", "pais", "centro_alta"), country_counts, ["pais"]
    )
    enriched = skew_safe_join(
        enriched, centre_duplicate_counts, ["pais", "centro_alta"]
    )
    enriched = with_country_id(enriched, countries, all_matches=True)
    candidate_count = F.coalesce("countries", F.lit(1)) + F.zeroifnull("repeats")
    return with_centre_id(enriched, centres, all_matches=True).select(
        "row_id", "id_pais", "id_centro_alta", candidate_count.alias("candidates")
    )


def get_countries_by_contact(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Join each row to the countries of all rows with the same contact key and file."""
    join_keys = ["id_empresario", "file_id"]
    keyed_rows = drop_missing(rows, ["id_empresario"])
    contact_countries = with_country_id(
        keyed_rows.select(*join_keys, F.col("row_id").alias("source_row_id"), "pais"),
        countries,
        all_matches=True,
    )
    joined = many_to_many_join(
        keyed_rows.select(*join_keys, "row_id"),
        contact_countries.drop("pais"),
        join_keys,
    )
    missing_key_rows = rows.filter(is_missing(F.col("id_empresario"))).select("row_id")
    return joined.select("row_id", "source_row_id", "id_pais").unionByName(
        missing_key_rows, allowMissingColumns=True
    )


def find_unresolved_names(
    rows: DataFrame, countries: DataFrame, centres: DataFrame
) -> DataFrame:
    """Return each unmatched name with its row count and the id of its closest fuzzy match."""
    pair_counts = rows.groupBy("pais", "centro_alta").count()
    resolved = with_centre_id(with_country_id(pair_counts, countries), centres)
    unmatched_name = F.when(F.isnull("id_pais"), F.col("pais")).otherwise(
        F.col("centro_alta")
    )
    unmatched = resolved.filter(F.isnull("id_centro_alta")).withColumn(
        "name", unmatched_name
    )
    name_counts = (
        drop_missing(unmatched, ["name"])
        .groupBy("id_pais", "name")
        .agg(F.sum("count").alias("file_rows"))
        .withColumns(
            {
                "scope": F.struct("id_pais"),
                "length": F.length(normalize_text(F.col("name"))),
            }
        )
    )
    distance = (
        F.levenshtein(normalize_text(F.col("name")), "known")
        .cast("bigint")
        .alias("distance")
    )
    suggestion = F.when(
        distance <= MAX_SUGGESTION_DISTANCE, F.struct(distance, "suggested_id")
    )
    return (
        skew_safe_join(
            name_counts, _index_known_names(countries, centres), ["scope", "length"]
        )
        .groupBy("id_pais", "name", "file_rows")
        .agg(F.min(suggestion).alias("nearest"))
        .select(
            F.when(F.isnull("id_pais"), "pais").otherwise("centro").alias("kind"),
            "id_pais",
            "name",
            "file_rows",
            "nearest.suggested_id",
            "nearest.distance",
        )
    )


def _index_known_names(countries: DataFrame, centres: DataFrame) -> DataFrame:
    """Build a blocking index of known names, keyed by scope and each possible fuzzy match length."""
    known_names = (
        centres.filter(F.isnotnull("id_pais"))
        .selectExpr("id_pais", "id_centro AS suggested_id", "nombre_centro AS known")
        .union(countries.select(F.lit(None), "id_pais", "nombre"))
        .withColumn("known", normalize_text(F.col("known")))
    )
    length = F.length("known")
    tolerance = MAX_SUGGESTION_DISTANCE
    return known_names.select(
        F.struct("id_pais").alias("scope"),
        F.explode(F.sequence(length - tolerance, length + tolerance)).alias("length"),
        "known",
        "suggested_id",
    )


def resolve_lookup_ids(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Resolve each file row's country and centre ids, keeping all matches for ambiguous names.

    Returns one row per file row and country/centre combination; ``candidates`` is the number of
    combinations for that file row. Unmatched names get a null id.
    """
    read = Warehouse(spark, source, destination).read
    return find_lookup_candidates(
        read(tables.CAMPAIGN_ROWS), read(tables.COUNTRIES), read(tables.CENTRES)
    )


def attach_countries_by_contact(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Join each file row to every country listed for its contact in that file.

    ``source_row_id`` identifies the row the country came from, so a contact listed k times yields
    at least k * k rows. A row with a missing contact key appears once, with nulls.
    """
    read = Warehouse(spark, source, destination).read
    return get_countries_by_contact(read(tables.CAMPAIGN_ROWS), read(tables.COUNTRIES))


def unresolved_lookup_names(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """List unmatched country and centre names with their closest known match.

    A match is suggested if its Levenshtein distance is at most two, ignoring case and leading or
    trailing spaces. Centres are only compared within their country.
    """
    read = Warehouse(spark, source, destination).read
    return find_unresolved_names(
        read(tables.CAMPAIGN_ROWS), read(tables.COUNTRIES), read(tables.CENTRES)
    )
