"""Predict the country of contacts whose country name could not be resolved."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.identifiers import mail_identifier, phone_identifier
from dialbook.operators.filters import first_match
from dialbook.operators.joins import skew_safe_join
from dialbook.scratch import materialize
from dialbook.sources.warehouse import Warehouse

# Labelled contacts whose key ends in one of these digits are held out as the test set.
HOLDOUT_KEY_SUFFIXES = ("3", "7")


def country_features() -> Column:
    """Return the feature array: positional digit trigrams of each phone, plus the email domain.

    The model learns which positions hold the dialling codes.
    """

    def digit_trigrams(name: str) -> Column:
        digits = F.coalesce(phone_identifier(F.col(name)), F.lit(""))
        trigrams = F.regexp_extract_all(digits, F.lit("(?=(...))."), 1)
        return F.transform(
            trigrams, lambda trigram, pos: F.concat_ws(" ", F.lit(name), pos, trigram)
        )

    domain = F.concat(
        F.lit("@"), F.substring_index(mail_identifier(F.col("mail")), "@", -1)
    )
    domain = F.array(F.coalesce(domain, F.lit("no mail")))
    return F.concat(digit_trigrams("telefono"), digit_trigrams("celular"), domain)


def fit_feature_weights(training: DataFrame, labels: list[int]) -> DataFrame:
    """Fit complement naive Bayes (Rennie et al., 2003) ``weights`` per feature and label.

    The rarer a feature is in all other countries, the higher its weight for a country. Fitting only
    requires counts and the model stays a DataFrame, so the vocabulary size is not limited.
    """
    complement_counts = F.array(
        *(F.count_if(F.col("id_pais") != label) + 1 for label in labels)
    )
    features = training.select("id_pais", F.explode("clues").alias("clue"))
    counts = materialize(
        features.groupBy("clue").agg(complement_counts.alias("elsewhere"))
    )
    totals = counts.agg(
        *(F.sum(F.col("elsewhere")[i]) for i in range(len(labels)))
    ).first()
    weights = (F.log(total / F.col("elsewhere")[i]) for i, total in enumerate(totals))
    return counts.select("clue", F.array(*weights).alias("weights"))


def predict_countries(contacts: DataFrame, countries: DataFrame) -> DataFrame:
    """Predict a country for each held-out contact and each contact without a known country."""
    known_countries = countries.selectExpr("id_pais", "true AS labelled")
    split_conditions = {
        "unresolved": F.isnull("labelled"),
        "test": F.substring("id_empresario", -1, 1).isin(*HOLDOUT_KEY_SUFFIXES),
    }
    dataset = skew_safe_join(contacts, known_countries, ["id_pais"]).select(
        "id_empresario",
        first_match(split_conditions).alias("role"),
        "id_pais",
        country_features().alias("clues"),
    )
    contact_cols = ["id_empresario", "role", "id_pais"]
    to_predict = dataset.filter(F.isnotnull("role"))
    training = dataset.filter(F.isnull("role"))
    # Safe to collect: at most one row per known country. The most frequent is first and wins ties.
    label_counts = (
        training.groupBy("id_pais").count().orderBy(F.desc("count"), "id_pais")
    )
    labels = [row.id_pais for row in label_counts.collect()]
    if not labels:
        no_model_error = F.raise_error(
            "no contact with a known country is left to learn from"
        )
        return to_predict.select(
            *contact_cols, no_model_error.cast("bigint").alias("predicted_id_pais")
        )
    label_scores = (
        F.round(F.zeroifnull(F.sum(F.col("weights")[i])), 9) for i in range(len(labels))
    )
    best_label = F.element_at(
        F.lit(labels), F.expr("int(array_position(scores, array_max(scores)))")
    )
    features = to_predict.select(*contact_cols, F.explode("clues").alias("clue"))
    return (
        skew_safe_join(features, fit_feature_weights(training, labels), ["clue"])
        .groupBy(*contact_cols)
        .agg(F.array(*label_scores).alias("scores"))
        .select(*contact_cols, best_label.cast("bigint").alias("predicted_id_pais"))
    )


def predict_contact_country(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Train a classifier on phones and emails, and predict the country where the lookup failed.

    Rows with the role ``test`` are held out from training and can be used to measure accuracy.
    """
    read = Warehouse(spark, source, destination).read
    return predict_countries(read(tables.CONTACTS), read(tables.COUNTRIES))
