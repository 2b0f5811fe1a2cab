"""Call coverage metrics per campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.sources.warehouse import Warehouse


def compute_call_coverage(memberships: DataFrame, calls: DataFrame) -> DataFrame:
    """Count each campaign's calls and its called, answered and locked memberships."""
    membership_stats = calls.groupBy("id_campania_eo").agg(
        F.count("*").alias("calls"),
        F.bool_or(F.col("resultado") == tables.ANSWERED).alias("answered"),
        F.bool_or("en_llamada").alias("locked"),
    )
    return (
        memberships.join(membership_stats, "id_campania_eo", "left")
        .groupBy("id_campania")
        .agg(
            F.count("*").alias("memberships"),
            F.zeroifnull(F.sum("calls")).alias("calls"),
            F.count("calls").alias("called"),
            F.count_if("answered").alias("answered"),
            F.count_if("locked").alias("locked"),
        )
        .withColumn("coverage", F.col("called") / F.col("memberships"))
    )


def campaign_call_coverage(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Report how many members per campaign were called, answered, or are flagged as in a call."""
    read = Warehouse(spark, source, destination).read
    return compute_call_coverage(read(tables.MEMBERSHIPS), read(tables.CALLS))
