"""Recover missing contact keys in campaign rows with probabilistic record linkage."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.cells import is_missing
from dialbook.functions.identifiers import (
    mail_identifier,
    name_identifier,
    phone_identifier,
)
from dialbook.operators.linkage import MatchModel, link_records
from dialbook.operators.sizing import repartition_small_input
from dialbook.plans.campaigns.lookups import with_centre_id, with_country_id
from dialbook.sources.warehouse import Warehouse

MATCHING_WEIGHTS = "contact_matching_weights"

MIN_PROBABILITY = 0.9

_MATCH_FIELDS = ("nombre", "mail", "telefono", "celular", "id_centro_alta")


def match_keyless_rows(
    rows: DataFrame,
    contacts: DataFrame,
    countries: DataFrame,
    centres: DataFrame,
    min_probability: float = MIN_PROBABILITY,
) -> tuple[DataFrame, MatchModel]:
    """Link each keyless row to its best-matching contact if the match meets ``min_probability``."""
    keyless = rows.filter(is_missing(F.col("id_empresario")))
    resolved = with_centre_id(with_country_id(keyless, countries), centres)
    matches, model = link_records(
        _normalize_match_fields(resolved, F.struct("file_id", "row_id")),
        _normalize_match_fields(
            repartition_small_input(contacts), F.col("id_empresario")
        ),
        _MATCH_FIELDS,
    )
    meets_threshold = F.col("probability") >= min_probability
    best_matches = matches.select(
        "id.*",
        F.when(meets_threshold, F.col("match")).alias("id_empresario"),
        "probability",
        "agrees_on",
        F.when(meets_threshold, F.col("ties")).alias("equally_likely"),
    )
    result = keyless.select("file_id", "row_id").join(
        best_matches, ["file_id", "row_id"], "left"
    )
    return result.fillna({"probability": 0.0, "agrees_on": ""}), model


def _normalize_match_fields(records: DataFrame, record_id: Column) -> DataFrame:
    return records.select(
        record_id,
        name_identifier(F.col("nombre")),
        mail_identifier(F.col("mail")),
        phone_identifier(F.col("telefono")),
        phone_identifier(F.col("celular")),
        "id_centro_alta",
    ).toDF("id", *_MATCH_FIELDS)


def _weights(spark: SparkSession, model: MatchModel) -> DataFrame:
    rates = {
        "column_name": list(model.agrees_if_same),
        "agrees_if_same": list(model.agrees_if_same.values()),
        "agrees_if_different": list(model.agrees_if_different.values()),
        "converged": [model.converged] * len(model.agrees_if_same),
    }
    return spark.createDataFrame(pa.table(rates)).selectExpr(
        "*",
        "log2(agrees_if_same / agrees_if_different) AS agreement_bits",
        "log2((1 - agrees_if_same) / (1 - agrees_if_different)) AS disagreement_bits",
    )


def learn_contact_matching(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Link keyless campaign rows to stored contacts using an unsupervised model.

    The match weights for name, email, each phone and centre are written to a table, along with
    whether the fit ``converged``; a warning is also issued if it did not. Each keyless row is
    returned with the probability of its best match and the columns that agree. ``id_empresario`` is
    set when the probability is at least ``min_probability``.
    """
    warehouse = Warehouse(spark, source, destination)
    input_tables = (
        tables.CAMPAIGN_ROWS,
        tables.CONTACTS,
        tables.COUNTRIES,
        tables.CENTRES,
    )
    links, model = match_keyless_rows(
        *map(warehouse.read, input_tables), min_probability
    )
    warehouse.replace(MATCHING_WEIGHTS, _weights(spark, model))
    return links
