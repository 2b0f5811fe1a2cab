"""Unsupervised record linkage (Fellegi and Sunter 1969, fitted by EM as in Winkler 1988).

Record pairs are never enumerated. Instead, the reference records are counted by every subset of
their fields. Joining on those subsets gives the exact number of pairs that agree on any set of
fields, and the best reference record for each query record. No blocking rule is needed, so none can
miss a match, and a placeholder value shared by millions of records costs no more than any other
value. The cost is linear in the number of records and doubles with each field.

Sets of fields are represented as bit masks throughout.
"""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialbook.operators.dedup import keep_first
from dialbook.operators.joins import skew_safe_join
from dialbook.scratch import materialize

# Each EM step runs on the agreement pattern counts, not on the records, and takes microseconds.
MAX_EM_STEPS = 20_000


@dataclass(frozen=True)
class MatchModel:
    """Fellegi-Sunter parameters: the prior match probability and per-field m and u probabilities.

    ``agrees_if_same`` (m) is the probability that a field agrees for a matching pair, and
    ``agrees_if_different`` (u) the probability that it agrees for a non-matching pair.
    """

    prior: float
    agrees_if_same: dict[str, float]
    agrees_if_different: dict[str, float]
    converged: bool


def link_records(
    query_df: DataFrame, reference_df: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, MatchModel]:
    """Fit a match model and link each query record to its most likely reference record.

    Both inputs have a unique ``id`` and the ``fields``, which are null where unknown. The result
    has ``id``, ``match``, ``probability``, ``agrees_on`` and ``ties``. ``ties`` is the number of
    reference records with the same agreement pattern, and ``match`` is the lowest id among them.
    """
    agreements = agreement_groups(query_df, reference_df, fields)
    model = _fit_match_model(pattern_counts(agreements), fields)
    return _best_matches(agreements, model), model


def _has_bit(mask: str, position: int) -> Column:
    return F.getbit(mask, F.lit(position)) == 1


def _hash_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Hash each field, and add a ``present`` bit mask of the non-null fields."""
    hashes = (
        F.when(F.isnotnull(name), F.xxhash64(name)).alias(name) for name in fields
    )
    return df.select("id", _non_null_mask(fields).alias("present"), *hashes)


def _non_null_mask(fields: Sequence[str]) -> Column:
    return sum(
        F.isnotnull(name).cast("int") * (1 << i) for i, name in enumerate(fields)
    )


def _explode_field_subsets(hashed_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per record and subset of its non-null fields, with the subset's ``values``."""
    masks = range(1 << len(fields))
    subsets_by_mask = F.lit(
        [[subset for subset in masks if subset & mask == subset] for mask in masks]
    )
    values = (
        F.when(_has_bit("agreed", i), F.col(name)).alias(name)
        for i, name in enumerate(fields)
    )
    return hashed_df.withColumn(
        "agreed", F.explode(subsets_by_mask[_non_null_mask(fields)])
    ).select("id", "present", "agreed", F.struct(*values).alias("values"))


def agreement_groups(
    query_df: DataFrame, reference_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """For each query record, return the reference record groups agreeing on at least ``agreed``."""
    query_df = materialize(_hash_fields(query_df, fields))
    reference_df = _hash_fields(reference_df, fields)
    # Null out values absent from the query records. They cannot agree, and without them most
    # reference records have few subsets.
    for name in fields:
        query_values = (
            query_df.select(name, F.col(name).alias("asked")).dropna().distinct()
        )
        reference_df = (
            skew_safe_join(reference_df, query_values, [name])
            .withColumn(name, F.col("asked"))
            .drop("asked")
        )
    groups = materialize(
        _explode_field_subsets(reference_df, fields)
        .groupBy("values", F.col("present").alias("known_present"))
        .agg(F.count("*").alias("ties"), F.min("id").alias("match"))
    )
    return skew_safe_join(
        _explode_field_subsets(query_df, fields), groups, ["values"], "inner"
    ).selectExpr("id", "agreed", "present & known_present AS compared", "ties", "match")


def pattern_counts(agreements: DataFrame) -> dict[tuple[int, int], int]:
    """Count the record pairs with each exact ``(compared, agreed)`` pattern of fields.

    There are at most 3 ** fields patterns. Inclusion-exclusion converts the "at least" counts to
    exact counts.
    """
    totals = agreements.groupBy("compared", "agreed").agg(
        F.sum(F.col("ties").cast("decimal(28)"))
    )
    at_least_counts = {
        (compared, agreed): int(n_pairs)
        for compared, agreed, n_pairs in totals.collect()
    }
    return {
        (compared, agreed): sum(
            (-1) ** (superset ^ agreed).bit_count() * n_pairs
            for (other_compared, superset), n_pairs in at_least_counts.items()
            if other_compared == compared and superset & agreed == agreed
        )
        for compared, agreed in sorted(at_least_counts)
    }


def _fit_match_model(
    patterns: dict[tuple[int, int], int], fields: Sequence[str]
) -> MatchModel:
    masks = np.array(list(patterns), int).reshape(-1, 2).T
    compared, agreed = (masks[..., None] >> np.arange(len(fields))) & 1
    pair_counts = np.array(list(patterns.values()), float)

    def estimate_rates(weights: np.ndarray) -> np.ndarray:
        return (weights @ agreed + 0.5) / (weights @ compared + 1)

    def likelihood(rates: np.ndarray) -> np.ndarray:
        return (rates**agreed * (1 - rates) ** (compared - agreed)).prod(axis=1)

    # Initialise EM by treating pairs that agree on most fields as matches.
    posterior = (2 * agreed.sum(axis=1) > len(fields)).astype(float)
    for _ in range(MAX_EM_STEPS):
        prior = (pair_counts @ posterior + 0.5) / (pair_counts.sum() + 1)
        m_probs, u_probs = estimate_rates(pair_counts * posterior), estimate_rates(
            pair_counts * (1 - posterior)
        )
        joint_prob = prior * likelihood(m_probs)
        previous = posterior
        posterior = joint_prob / (joint_prob + (1 - prior) * likelihood(u_probs))
        if converged := np.allclose(posterior, previous, rtol=1e-6, atol=0):
            break
    else:
        warnings.warn(
            f"the match model has not converged in {MAX_EM_STEPS} steps", stacklevel=2
        )
    rates_by_field = (dict(zip(fields, rates.tolist())) for rates in (m_probs, u_probs))
    return MatchModel(float(prior), *rates_by_field, converged)


def _best_matches(agreements: DataFrame, model: MatchModel) -> DataFrame:
    """Return the highest-scoring match for each query record.

    Each group is scored as if it agreed on no further fields, which is exact for the top group.
    Agreement weights are term-frequency adjusted, so values common among the reference records
    count for less. A query record has at most 4 ** fields groups, so its window partition is small.
    """

    def count_reference_records(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("ties"))).over(Window.partitionBy("id"))

    log_odds = F.lit(log(model.prior / (1 - model.prior)))
    agreed_fields = []
    for i, (name, m_prob) in enumerate(model.agrees_if_same.items()):
        value_count = count_reference_records(F.col("agreed") == 1 << i)
        non_null_count = count_reference_records(
            (F.col("agreed") == 0) & _has_bit("compared", i)
        )
        disagree_weight = F.lit(
            log((1 - m_prob) / (1 - model.agrees_if_different[name]))
        )
        agree_weight = F.greatest(
            F.log(m_prob * non_null_count / value_count), disagree_weight
        )
        weight = F.when(_has_bit("agreed", i), agree_weight).when(
            _has_bit("compared", i), disagree_weight
        )
        log_odds += F.zeroifnull(weight)
        agreed_fields.append(F.when(_has_bit("agreed", i), name))
    agrees_on = F.concat_ws(",", *agreed_fields).alias("agrees_on")
    scored = agreements.select(
        "id", "match", "ties", (-log_odds).alias("doubt"), agrees_on
    )
    return keep_first(scored, ["id"], ["doubt", "match", "agrees_on"]).selectExpr(
        "id", "match", "1 / (1 + exp(doubt)) AS probability", "agrees_on", "ties"
    )
