"""Diagnose signature verification failures and any resulting data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.signatures import Key, hmac_sha256
from dialbook.operators.filters import first_match
from dialbook.operators.reshape import add_column_with_pushdown_barrier
from dialbook.operators.sizing import repartition_small_input
from dialbook.scratch import materialize
from dialbook.sources.warehouse import Warehouse

# Minimum prefix length for a truncated signature, long enough to rule out a chance match.
_SIGNATURE_MATCH_DIGITS = 16


def summarize_signature_failures(deliveries: DataFrame, key: Key) -> DataFrame:
    """Count failed deliveries, distinct bodies and lost bodies per day and failure cause.

    A body is lost if no delivery of it, earlier or later, has a valid signature. Causes other than
    ``absent`` and ``mismatch`` mean the sender has the key but formats the header incorrectly.
    """
    actual = F.col("signature")
    expected = F.col("right")
    cause_rules = {
        "absent": actual.isNull() | (actual == ""),
        "none": actual == expected,
        "upper_case": actual.rlike(r"\A\p{XDigit}{64}\z")
        & (F.unhex(actual) == F.unhex(expected)),
        "padded": F.trim(actual) == expected,
        "prefixed": actual.endswith(expected),
        "cut_short": (F.length(actual) >= _SIGNATURE_MATCH_DIGITS)
        & expected.startswith(actual),
    }
    # The expected signature also identifies the body. Hash it again before persisting it, since
    # the raw value would let a forged body pass verification.
    body_counts = materialize(
        add_column_with_pushdown_barrier(
            deliveries,
            "right",
            hmac_sha256(deliveries.sparkSession, F.col("body"), key),
        )
        .groupBy(
            F.sha2(expected, 256).alias("body_id"),
            F.col("received_at").cast("date").alias("received_day"),
            first_match(cause_rules, "mismatch").alias("cause"),
        )
        .count()
    )
    verified_bodies = (
        body_counts.filter("cause = 'none'")
        .selectExpr("body_id", "true AS verified")
        .distinct()
    )
    return (
        body_counts.filter("cause <> 'none'")
        .join(verified_bodies, "body_id", "left")
        .groupBy("received_day", "cause")
        .agg(
            F.sum("count").alias("deliveries"),
            F.count("*").alias("bodies"),
            F.count_if(F.isnull("verified")).alias("lost_bodies"),
        )
    )


def diagnose_signature_failures(
    spark: SparkSession, source: str, destination: str | None = None, *, key: Key
) -> DataFrame:
    """Count daily signature failures by cause, and the bodies never delivered validly signed."""
    deliveries = Warehouse(spark, source, destination).read(tables.DELIVERIES)
    return summarize_signature_failures(repartition_small_input(deliveries), key)
