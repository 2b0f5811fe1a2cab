"""Anomaly detection for campaign files.

A signal is a boolean row-level indicator, such as a blank cell, an unparseable date or a specific
country. Each file's signal rate is compared with the median rate of its peer group, as in a funnel
plot (Spiegelhalter 2005): the excess is standardized using the sampling variance for a file of that
size plus the estimated between-file variance. Medians keep the baseline robust to outliers, and a
file that exceeds the median is never its own baseline.

The peer group is all files, except for country signals, because campaigns target different
countries. A file's country distribution is compared within its campaign or, if the campaign has few
files, with that of all other files, accounting for the variance among them.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.cells import DAY_FIRST_FORMAT, is_missing, parse_timestamp
from dialbook.operators.dedup import keep_last
from dialbook.operators.joins import skew_safe_join
from dialbook.operators.sizing import (
    materialize_unless_broadcastable,
    repartition_small_input,
)
from dialbook.plans.campaigns.lookups import with_centre_id, with_country_id
from dialbook.plans.campaigns.quality import defect_rules
from dialbook.scratch import materialize
from dialbook.sources.warehouse import Warehouse
from dialbook.tables import PERSONAL_COLUMNS

# In standard deviations. Set high because each file is tested on dozens of signals.
ANOMALY_THRESHOLD = 5.0

# Floor on between-file variance, so a very large file is not flagged for a negligible deviation.
_MIN_VARIANCE = 0.02**2
_MEDIAN_OF_SQUARED_NORMAL = 0.455

# Minimum number of other files in a campaign needed to tell which file is the outlier.
_MIN_PEERS = 2

_FILE_KEYS = ["file_id", "id_campania"]


def compute_signal_rates(
    rows: DataFrame, countries: DataFrame, centres: DataFrame
) -> DataFrame:
    """Return the rate (``share``) and peer group (``peers``) for each file and signal."""
    signals = {
        f"missing_{name}": is_missing(F.col(name)) for name in PERSONAL_COLUMNS
    } | defect_rules()
    is_day_first = parse_timestamp(F.col("fecha_alta"), [DAY_FIRST_FORMAT]).isNotNull()
    signals["day_first_dates"] = is_day_first & signals["bad_dates"]
    signals["bad_dates"] &= ~is_day_first
    signals["bad_mails"] = ~is_missing(F.col("mail")) & ~F.col("mail").contains("@")
    by_country = materialize(
        with_centre_id(
            with_country_id(repartition_small_input(rows), countries), centres
        )
        .groupBy(*_FILE_KEYS, "id_pais")
        .agg(
            F.count("*").alias("rows"),
            *(F.count_if(s).alias(n) for n, s in signals.items()),
        )
    )
    by_file = by_country.groupBy(*_FILE_KEYS).agg(
        F.sum("rows").alias("file_rows"), *(F.sum(name).alias(name) for name in signals)
    )
    quality_signals = by_file.unpivot(
        [*_FILE_KEYS, "file_rows"], list(signals), "signal", "rows"
    )

    campaign_countries = by_country.select("id_campania", "id_pais").dropna().distinct()
    country_signals = (
        skew_safe_join(by_file, campaign_countries, ["id_campania"], "inner")
        .join(
            by_country.select(*_FILE_KEYS, "id_pais", "rows"),
            [*_FILE_KEYS, "id_pais"],
            "left",
        )
        .withColumn("signal", F.format_string("country_%d", "id_pais"))
        .select(*quality_signals.columns, F.col("id_campania").alias("peers"))
    )
    rate = F.zeroifnull("rows") / F.col("file_rows")
    return quality_signals.unionByName(
        country_signals, allowMissingColumns=True
    ).withColumn("share", rate)


def detect_file_anomalies(
    rates: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each signal against its baseline and return the highest-scoring signal per file."""
    # The Anscombe transform stabilizes the sampling variance of a rate over n rows at about 1 / n.
    angle = F.expr("2 * asin(sqrt((share * file_rows + 3 / 8) / (file_rows + 3 / 4)))")
    rates = materialize(
        rates.withColumns({"angle": angle, "norm": F.struct("signal", "peers")})
    )
    peer_baselines = _with_peer_baseline(rates)
    has_few_peers = F.isnotnull("peers") & (F.col("files") <= _MIN_PEERS)
    fallback = _with_leave_one_out_baseline(
        peer_baselines.filter(has_few_peers).select(rates.columns), rates
    )
    baselines = (
        _add_between_file_variance(peer_baselines.filter(~has_few_peers))
        .select(fallback.columns)
        .union(fallback)
    )
    scored = baselines.selectExpr(
        *_FILE_KEYS,
        "file_rows",
        "signal",
        "share",
        "round(pow(sin(usual / 2), 2), 4) AS usual_share",
        "round((angle - usual) / sqrt(1 / file_rows + variance), 3) AS score",
    )
    top_signals = keep_last(scored, _FILE_KEYS, ["score", "signal"])
    return top_signals.withColumn("anomalous", F.col("score") >= threshold)


def _with_peer_baseline(rates: DataFrame) -> DataFrame:
    """Add the peer group's approximate median (``usual``) and the ``variance`` of that median.

    Rates from small files have a discretization error that does not average out with more files.
    """
    discretization_factor = 1 / 16
    variance = F.avg(1 / F.col("file_rows")) * (
        math.pi / 2 / F.count("*") + discretization_factor
    )
    baselines = rates.groupBy("norm").agg(
        F.percentile_approx("angle", 0.5).alias("usual"),
        variance.alias("variance"),
        F.count("*").alias("files"),
    )
    return skew_safe_join(rates, materialize(baselines), ["norm"])


def _add_between_file_variance(baselines: DataFrame) -> DataFrame:
    """Add each signal's between-file variance (overdispersion) to ``variance``."""
    squared_deviation = (
        F.pow(F.col("angle") - F.col("usual"), 2) / _MEDIAN_OF_SQUARED_NORMAL
    )
    excess_variance = F.percentile_approx(
        squared_deviation - 1 / F.col("file_rows") - F.col("variance"), 0.5
    )
    signal_variances = baselines.groupBy("signal").agg(
        F.greatest(excess_variance, F.lit(_MIN_VARIANCE)).alias("between_files")
    )
    joined = skew_safe_join(
        baselines, materialize_unless_broadcastable(signal_variances), ["signal"]
    )
    return joined.withColumn("variance", F.expr("variance + between_files"))


def _with_leave_one_out_baseline(
    target_rates: DataFrame, all_rates: DataFrame
) -> DataFrame:
    """Add each country's mean and ``variance`` over all other files, counting absence as zero.

    Few campaigns target a small country, so the variance is floored at the mean across countries.
    """
    num_files = all_rates.select(F.count_distinct(*_FILE_KEYS)).first()[0]
    sums = materialize(
        all_rates.filter(F.isnotnull("peers"))
        .groupBy("signal")
        .agg(F.sum("angle").alias("total"), F.sum(F.pow("angle", 2)).alias("squares"))
    )
    pooled_variance = sums.selectExpr(
        f"avg(squares / {num_files} - pow(total / {num_files}, 2))"
    ).scalar()
    mean = F.coalesce(F.expr(f"try_divide(total - angle, {num_files - 1})"), "angle")
    variance = F.expr(f"try_divide(squares - pow(angle, 2), {num_files - 1})") - F.pow(
        mean, 2
    )
    return skew_safe_join(target_rates, sums, ["signal"]).select(
        *target_rates.columns,
        mean.alias("usual"),
        F.greatest(variance, pooled_variance).alias("variance"),
    )


def flag_anomalous_files(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    *,
    table: str = tables.CAMPAIGN_ROWS,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Estimate baseline signal rates and flag anomalous campaign files before they are loaded.

    Returns one row per file in ``table`` with its top ``signal``, the observed and baseline rates,
    and a ``score`` in standard deviations. Files scoring at least ``threshold`` are ``anomalous``.
    """
    read = Warehouse(spark, source, destination).read
    rates = compute_signal_rates(
        read(table), read(tables.COUNTRIES), read(tables.CENTRES)
    )
    return detect_file_anomalies(rates, threshold)
