"""Predict the probability that a call is answered, to rank contacts for dialling."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.identifiers import phone_identifier
from dialbook.operators.joins import skew_safe_join
from dialbook.scratch import cached, materialize
from dialbook.sources.warehouse import Warehouse

SCORING_START_DATE = date(2024, 9, 1)

# Keep this well above the combined cardinality of hours, campaigns and countries to limit collisions.
NUM_HASH_FEATURES = 1 << 14

# L2 regularization strength, measured in calls so that it weakens as the training set grows.
_PRIOR_CALLS = 30.0


def build_call_features(
    calls: DataFrame, memberships: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return each finished call's ``answered`` label and the features known before dialling."""
    contact_features = contacts.select(
        "id_empresario",
        phone_identifier(F.col("celular")).isNotNull().alias("has_mobile"),
        phone_identifier(F.col("telefono")).isNotNull().alias("has_landline"),
        "id_pais",
        "descuento",
    )
    finished_calls = calls.dropna(subset=["inicio", "resultado"]).select(
        "id_registro",
        "id_campania_eo",
        "inicio",
        (F.col("resultado") == tables.ANSWERED).alias("answered"),
    )
    member_features = skew_safe_join(
        memberships, contact_features, ["id_empresario"]
    ).drop("id_empresario")
    return skew_safe_join(
        finished_calls, member_features, ["id_campania_eo"]
    ).selectExpr(
        "id_registro",
        "CAST(inicio AS date) AS day",
        "answered",
        "string(hour(inicio)) AS hour",
        "string(dayofweek(inicio)) AS weekday",
        "string(id_campania) AS campaign",
        "string(id_pais) AS country",
        "has_mobile",
        "has_landline",
        "descuento IS NULL AS no_discount",
        # Nearly linear for percentages and logarithmic beyond, so an outlier cannot dominate.
        "5 * sign(descuento) * asinh(abs(descuento / 50)) AS discount",
    )


def predict_answer_probabilities(
    features: DataFrame,
    scored_from: date = SCORING_START_DATE,
    feature_slots: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Fit a logistic regression on calls before ``scored_from`` and score the remaining calls."""
    feature_cols = [
        name
        for name in features.columns
        if name not in ("id_registro", "day", "answered")
    ]
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=feature_slots
    )
    calls = materialize(features)
    scored = hasher.transform(calls.filter(F.col("day") >= scored_from))
    # Aggregate identical examples into one weighted row, so the fit iterates over far fewer rows.
    examples = (
        calls.filter(F.col("day") < scored_from)
        .groupBy(*feature_cols, "answered")
        .count()
    )

    with cached(
        examples.withColumn("label", F.col("answered").cast("double"))
    ) as training:
        num_calls, num_answered = (
            training.selectExpr("sum(count)", "sum(count * label)").fillna(0).first()
        )
        if num_answered in (0, num_calls):
            probability = F.lit((num_answered + 1) / (num_calls + 2))
        else:
            regression = LogisticRegression(
                weightCol="count", regParam=_PRIOR_CALLS / num_calls, tol=1e-4
            )
            scored = regression.fit(hasher.transform(training)).transform(scored)
            probability = vector_to_array(F.col("probability"))[1]
    return scored.select("id_registro", "answered", probability.alias("probability"))


def predict_call_answer(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    scored_from: date = SCORING_START_DATE,
    feature_slots: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Train on earlier calls and predict the answer probability of later ones.

    The model is trained on calls before ``scored_from``, using hour, weekday, campaign and contact
    features. Each remaining call is returned with its ``probability`` and actual outcome.
    """
    read = Warehouse(spark, source, destination).read
    features = build_call_features(
        read(tables.CALLS), read(tables.MEMBERSHIPS), read(tables.CONTACTS)
    )
    return predict_answer_probabilities(features, scored_from, feature_slots)
