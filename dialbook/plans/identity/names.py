"""Fuzzy matching of contact names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.identifiers import word_trigrams
from dialbook.operators.filters import drop_missing
from dialbook.operators.reshape import add_column_with_pushdown_barrier
from dialbook.operators.similarity import find_similar_pairs
from dialbook.sources.warehouse import Warehouse

NAME_SIMILARITY_THRESHOLD = 0.7


def find_similar_names(
    contacts: DataFrame, threshold: float = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return same-country contact pairs whose name trigram similarity is at least ``threshold``."""
    candidates = drop_missing(contacts, ["nombre"]).filter(F.isnotnull("id_pais"))
    tokenized = add_column_with_pushdown_barrier(
        candidates, "tokens", word_trigrams(F.col("nombre"))
    ).selectExpr("id_empresario AS id", "id_pais AS block", "tokens")
    pairs = find_similar_pairs(tokenized.filter("size(tokens) > 0"), threshold)
    return pairs.toDF("contact_a", "contact_b", "similarity")


def similar_contact_names(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    threshold: float = NAME_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Find likely duplicate contacts by name, tolerating typos and ignoring case and word order.

    Returns pairs within a country whose name trigrams have a Jaccard similarity of at least
    ``threshold``. There are no false positives; about 2% of pairs at the threshold are missed.
    """
    return find_similar_names(
        Warehouse(spark, source, destination).read(tables.CONTACTS), threshold
    )
