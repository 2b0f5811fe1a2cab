"""Jobs that rewrite stored tables.

Jobs that modify several tables write the memberships last, so an interrupted run leaves no
dangling references to deleted memberships and can be completed by rerunning it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.cells import clamp_enum, text_or_default
from dialbook.operators.dedup import find_duplicate_rows
from dialbook.operators.filters import drop_missing
from dialbook.operators.joins import skew_safe_join
from dialbook.operators.mutations import remap_foreign_key
from dialbook.operators.sizing import materialize_unless_broadcastable
from dialbook.operators.tallies import count_rows_by
from dialbook.scratch import materialize
from dialbook.sources.warehouse import Warehouse
from dialbook.tables import SEXES, UNKNOWN_SEX

_MEMBERSHIP_KEY = "id_campania_eo"


def repair_contacts(contacts: DataFrame, centres: DataFrame) -> DataFrame:
    """Clean invalid contact fields and flag the changed rows as ``repaired``."""

    def clean_phone(col_name: str) -> Column:
        return F.regexp_replace(
            text_or_default(F.col(col_name)), r"\A([0-9]+)\.0\z", "$1"
        )

    cleaned_cols = {
        "nombre": text_or_default(F.col("nombre")),
        "mail": text_or_default(F.col("mail")),
        "telefono": clean_phone("telefono"),
        "celular": clean_phone("celular"),
        "sexo": clamp_enum(F.col("sexo"), SEXES, UNKNOWN_SEX),
        "id_centro_alta": F.when(F.col("_in_country"), F.col("id_centro_alta")),
    }
    is_changed = F.struct(*cleaned_cols) != F.struct(
        *(col.alias(name) for name, col in cleaned_cols.items())
    )
    centre_countries = centres.selectExpr(
        "id_centro AS id_centro_alta", "id_pais", "true AS _in_country"
    )
    return (
        skew_safe_join(contacts, centre_countries, ["id_centro_alta", "id_pais"])
        .withColumns({**cleaned_cols, "repaired": is_changed})
        .select(*contacts.columns, "repaired")
    )


def find_duplicate_memberships(memberships: DataFrame) -> DataFrame:
    """Find duplicate memberships per campaign and contact, with the first's key as ``kept_id``."""
    dedup_keys = ["id_campania", "id_empresario"]
    valid_memberships = drop_missing(memberships, ["id_empresario"]).select(
        _MEMBERSHIP_KEY, *dedup_keys
    )
    return find_duplicate_rows(valid_memberships, dedup_keys, _MEMBERSHIP_KEY)


def find_largest_campaign(memberships: DataFrame) -> int | None:
    """Return the id of the campaign with the most memberships, breaking ties by lowest id."""
    campaign_sizes = memberships.groupBy("id_campania").count()
    largest = campaign_sizes.orderBy(F.desc("count"), "id_campania").first()
    return largest.id_campania if largest else None


def repair_stored_contacts(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Fix phone numbers parsed as floats, stored missing-value tokens, and mismatched centres.

    The trailing ``.0`` is stripped from phone numbers, but lost leading zeros are not restored. A
    centre outside the contact's country is set to null. Returns all contacts with a ``repaired``
    flag.
    """
    warehouse = Warehouse(spark, source, destination)
    contacts = repair_contacts(
        warehouse.read(tables.CONTACTS), warehouse.read(tables.CENTRES)
    )
    warehouse.replace(tables.CONTACTS, contacts.drop("repaired"))
    return contacts


def dedupe_details(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Deduplicate attribute rows, reporting copies per row and distinct values per attribute."""
    warehouse = Warehouse(spark, source, destination)
    details = warehouse.read(tables.DETAILS)
    detail_counts = materialize(
        details.groupBy(*details.columns).agg(F.count("*").alias("copies"))
    )
    warehouse.replace(tables.DETAILS, detail_counts.drop("copies"))
    attribute_keys = [_MEMBERSHIP_KEY, "nombre_detalle"]
    conflicts = materialize_unless_broadcastable(
        detail_counts.groupBy(*attribute_keys).count().filter("count > 1")
    )
    return skew_safe_join(detail_counts, conflicts, attribute_keys).select(
        *attribute_keys,
        "valor_detalle",
        "copies",
        F.coalesce("count", F.lit(1)).alias("variants")
    )


def collapse_repeated_memberships(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Deduplicate memberships by campaign and contact, remapping details and calls to the first.

    Returns the removed memberships.
    """
    warehouse = Warehouse(spark, source, destination)
    memberships = warehouse.read(tables.MEMBERSHIPS)
    details = warehouse.read(tables.DETAILS)
    calls = warehouse.read(tables.CALLS)
    duplicates = materialize(find_duplicate_memberships(memberships))
    warehouse.replace(
        tables.DETAILS,
        remap_foreign_key(details, _MEMBERSHIP_KEY, duplicates, "kept_id"),
    )
    warehouse.replace(
        tables.CALLS, remap_foreign_key(calls, _MEMBERSHIP_KEY, duplicates, "kept_id")
    )
    warehouse.replace(
        tables.MEMBERSHIPS, memberships.join(duplicates, _MEMBERSHIP_KEY, "anti")
    )
    child_counts = count_rows_by(
        [_MEMBERSHIP_KEY], details_moved=details, calls_moved=calls
    )
    return duplicates.join(child_counts, _MEMBERSHIP_KEY, "left").fillna(
        0, ["details_moved", "calls_moved"]
    )


def purge_campaign(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    campaign: int | None
) -> DataFrame:
    """Delete a campaign's memberships, details and countries, and return row counts per table.

    Contacts are retained. Calls are also retained, with their membership key set to null.
    """
    warehouse = Warehouse(spark, source, destination)
    memberships, details, countries, calls = map(
        warehouse.read,
        (tables.MEMBERSHIPS, tables.DETAILS, tables.CAMPAIGN_COUNTRIES, tables.CALLS),
    )
    in_campaign = F.col("id_campania").eqNullSafe(campaign)
    purged_keys = materialize_unless_broadcastable(
        memberships.filter(in_campaign).select(_MEMBERSHIP_KEY)
    )

    def replace_and_count(
        table: str, before: DataFrame, replacement: DataFrame, column: str
    ) -> DataFrame:
        """Replace the table, counting deleted or unlinked rows by the drop in non-null ``column``."""
        after = warehouse.replace(table, replacement)
        signed_rows = before.select(column, F.lit(1).alias("sign")).union(
            after.select(column, F.lit(-1))
        )
        return signed_rows.select(
            F.lit(table).alias("table_name"),
            F.lit(campaign).cast("bigint").alias("id_campania"),
            F.count_if(F.col("sign") > 0).alias("rows_before"),
            F.zeroifnull(F.sum(F.when(F.isnotnull(column), F.col("sign")))).alias(
                "rows_affected"
            ),
            F.count_if(F.col("sign") < 0).alias("rows_after"),
        )

    updated_calls = remap_foreign_key(
        calls,
        _MEMBERSHIP_KEY,
        purged_keys.withColumn("nothing", F.lit(None)),
        "nothing",
    )
    row_counts = [
        replace_and_count(tables.CALLS, calls, updated_calls, _MEMBERSHIP_KEY),
        replace_and_count(
            tables.DETAILS,
            details,
            skew_safe_join(details, purged_keys, [_MEMBERSHIP_KEY], "anti"),
            _MEMBERSHIP_KEY,
        ),
        replace_and_count(
            tables.CAMPAIGN_COUNTRIES,
            countries,
            countries.filter(~in_campaign),
            "id_campania",
        ),
        replace_and_count(
            tables.MEMBERSHIPS,
            memberships,
            memberships.filter(~in_campaign),
            _MEMBERSHIP_KEY,
        ),
    ]
    return reduce(DataFrame.union, row_counts)


def dry_run_largest_purge(spark: SparkSession, source: str) -> DataFrame:
    """Dry-run :func:`purge_campaign` on the largest campaign, writing to a scratch directory."""
    campaign = find_largest_campaign(Warehouse(spark, source).read(tables.MEMBERSHIPS))
    return purge_campaign(spark, source, campaign=campaign)


def compact_table(
    spark: SparkSession, source: str, destination: str | None = None, *, table: str
) -> DataFrame:
    """Compact a table's source data and changes into one Parquet directory for external tools."""
    return Warehouse(spark, source, destination).compact(table)
