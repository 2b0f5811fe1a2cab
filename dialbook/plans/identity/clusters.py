"""Identity resolution: cluster contacts by shared email or phone and merge the duplicates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.cells import is_missing
from dialbook.functions.identifiers import mail_identifier, phone_identifier
from dialbook.operators.components import connected_components
from dialbook.operators.joins import skew_safe_join
from dialbook.operators.mutations import remap_foreign_key
from dialbook.operators.reshape import quoted
from dialbook.operators.sizing import materialize_unless_broadcastable
from dialbook.operators.tallies import count_rows_by
from dialbook.scratch import materialize
from dialbook.sources.warehouse import Warehouse
from dialbook.tables import CONTACT_TEXT_COLUMNS

MERGED_KEYS = "merged_contact_keys"

# An email or phone shared by more contacts than this is treated as a placeholder value.
MAX_CONTACTS_PER_IDENTIFIER = 20

_CONTACT_KEY = "id_empresario"


def link_contacts(
    contacts: DataFrame, max_holders: int = MAX_CONTACTS_PER_IDENTIFIER
) -> DataFrame:
    """Return the connected ``component`` of each contact that shares an identifier with another.

    Contacts with the same identifier are linked to the one with the smallest key, not pairwise.
    """
    identifiers = F.array(
        mail_identifier(F.col("mail")),
        phone_identifier(F.col("telefono")),
        phone_identifier(F.col("celular")),
    )
    exploded = contacts.select(
        _CONTACT_KEY, F.explode(F.array_distinct(identifiers)).alias("held")
    ).dropna()
    shared = (
        exploded.groupBy("held").count().filter(F.col("count").between(2, max_holders))
    )
    # The semi join drops placeholders, so no window partition exceeds ``max_holders`` rows.
    links = skew_safe_join(
        exploded, materialize_unless_broadcastable(shared), ["held"], "semi"
    ).select(
        _CONTACT_KEY,
        F.min(_CONTACT_KEY).over(Window.partitionBy("held")).alias("first_holder"),
    )
    edges = materialize(links.filter(f"{_CONTACT_KEY} <> first_holder"))
    return connected_components(edges).withColumnRenamed("node", _CONTACT_KEY)


def build_identity_clusters(
    contacts: DataFrame, max_holders: int = MAX_CONTACTS_PER_IDENTIFIER
) -> DataFrame:
    """Return each contact's cluster ID (the smallest key in the cluster) and cluster size."""
    components = link_contacts(contacts, max_holders)
    clusters = components.groupBy("component").agg(
        F.min(_CONTACT_KEY).alias("smallest"), F.count("*").alias("size")
    )
    return contacts.join(
        skew_safe_join(components, clusters, ["component"]), _CONTACT_KEY, "left"
    ).select(
        _CONTACT_KEY,
        F.coalesce("smallest", _CONTACT_KEY).alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def build_golden_records(contacts: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the latest signup per ``component``, filling missing text fields from its duplicates."""
    age = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - fecha_alta")
    precedence = F.struct(age.isNull(), age, _CONTACT_KEY)
    survivor = F.min_by(F.struct(*map(quoted, contacts.columns)), precedence)
    merged = {name: survivor[name] for name in contacts.columns}
    for name in CONTACT_TEXT_COLUMNS:
        latest_non_missing = F.min_by(
            name, F.when(~is_missing(F.col(name)), precedence)
        )
        merged[name] = F.coalesce(latest_non_missing, merged[name])
    duplicates = contacts.join(components, _CONTACT_KEY)
    return duplicates.groupBy("component").agg(
        *(v.alias(name) for name, v in merged.items())
    )


def contact_identity_clusters(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    max_holders: int = MAX_CONTACTS_PER_IDENTIFIER,
) -> DataFrame:
    """Cluster contact keys that are transitively linked by shared emails or phones.

    An email or phone shared by more than ``max_holders`` contacts is treated as a placeholder and
    ignored. A contact without links forms a singleton cluster.
    """
    contacts = Warehouse(spark, source, destination).read(tables.CONTACTS)
    return build_identity_clusters(contacts, max_holders)


def merge_duplicate_contacts(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    max_holders: int = MAX_CONTACTS_PER_IDENTIFIER,
) -> DataFrame:
    """Merge duplicate contacts into golden records and remap memberships to the surviving keys.

    Contacts are written last, so an interrupted merge is safe to rerun. Returns the merged table
    with the number of source records and memberships for each contact.
    """
    warehouse = Warehouse(spark, source, destination)
    contacts = warehouse.read(tables.CONTACTS)
    components = link_contacts(contacts, max_holders)
    golden_records = materialize(build_golden_records(contacts, components))
    survivors = golden_records.select(
        "component", F.col(_CONTACT_KEY).alias("surviving_id")
    )
    replaced = skew_safe_join(components, survivors, ["component"]).filter(
        f"{_CONTACT_KEY} <> surviving_id"
    )
    key_mapping = materialize(replaced.drop("component"))
    existing_mapping = (
        warehouse.read(MERGED_KEYS)
        if warehouse.exists(MERGED_KEYS)
        else key_mapping.limit(0)
    )
    warehouse.append(
        MERGED_KEYS, key_mapping.join(existing_mapping, key_mapping.columns, "anti")
    )

    remapped = remap_foreign_key(
        warehouse.read(tables.MEMBERSHIPS), _CONTACT_KEY, key_mapping, "surviving_id"
    )
    memberships = warehouse.replace(tables.MEMBERSHIPS, remapped)
    deduplicated = contacts.join(components, _CONTACT_KEY, "anti").unionByName(
        golden_records.drop("component")
    )
    counts = count_rows_by(
        [_CONTACT_KEY],
        absorbed=key_mapping.selectExpr(f"surviving_id {_CONTACT_KEY}"),
        n=memberships,
    )
    return (
        warehouse.replace(tables.CONTACTS, deduplicated)
        .join(counts, _CONTACT_KEY, "left")
        .withColumns(
            {
                "merged_contacts": F.zeroifnull("absorbed") + 1,
                "memberships": F.zeroifnull("n"),
            }
        )
        .drop("absorbed", "n")
    )
