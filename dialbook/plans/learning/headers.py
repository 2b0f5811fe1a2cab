"""Infer the column mapping of uploads that were rejected for an invalid header.

Each column has three kinds of feature: cell character patterns, cell words and header trigrams.
Feature frequencies for each role (a personal column or an attribute) are learned from valid
uploads. Each column of a rejected file is then scored against every role by the mean log-likelihood
of its features, as in naive Bayes, so that cell values can override a wrong or missing header.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialbook import tables
from dialbook.functions.cells import null_if_token
from dialbook.functions.csv_text import (
    DELIMITERS,
    dispatch_by_delimiter,
    decode_utf8,
    guess_delimiter,
    split_cells,
    split_records,
    strip_bom,
)
from dialbook.functions.identifiers import lower_and_strip_accents, word_trigrams
from dialbook.operators.joins import skew_safe_join
from dialbook.operators.reshape import add_column_with_pushdown_barrier
from dialbook.plans.uploads.parsing import filter_lines_by_upload_status, split_uploads
from dialbook.scratch import materialize
from dialbook.sources.warehouse import Warehouse
from dialbook.tables import PERSONAL_COLUMNS

ATTRIBUTE_ROLE = "attribute"

# Additive smoothing of feature frequencies, so that a single unseen feature cannot rule out a role.
_SMOOTHING = 1e-4

# These files have invalid headers, so header features get less weight than cell features.
_HEADER_WEIGHT = 0.5


def fit_column_profiles(lines: DataFrame) -> DataFrame:
    """Learn the ``weight`` of each feature for each ``role`` from the lines of valid uploads."""
    cell_values = F.concat(F.array(*PERSONAL_COLUMNS), "attribute_values")
    role = F.coalesce(
        F.get(F.lit(list(PERSONAL_COLUMNS)), "position"), F.lit(ATTRIBUTE_ROLE)
    )
    cells = lines.select(
        "record_no", F.posexplode(cell_values).alias("position", "text")
    )
    frequencies = _compute_feature_frequencies(cells.withColumn("role", role), ["role"])
    weight = F.log1p(F.col("share") / _SMOOTHING).alias("weight")
    return materialize(frequencies.select("role", "kind", "clue", weight))


def predict_column_roles(rejected_uploads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Predict each column's role, assigning each personal role at most once per upload."""
    cells = materialize(_cells_by_position(rejected_uploads))
    column_keys = ["upload_id", "column_no"]
    kind_weight = F.when(F.col("kind") == "heading", _HEADER_WEIGHT).otherwise(1.0)
    scores = (
        skew_safe_join(
            _compute_feature_frequencies(cells, column_keys),
            profiles,
            ["kind", "clue"],
            "inner",
        )
        .groupBy(*column_keys, "role")
        .agg(F.sum(F.col("share") * F.col("weight") * kind_weight).alias("score"))
        .groupBy(*column_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("role", "score"))).alias(
                "scores"
            )
        )
    )
    scored_columns = materialize(
        cells.filter("record_no = 0").join(scores, column_keys, "left")
    )
    role = F.coalesce(F.try_element_at("chosen", "column_no"), F.lit(ATTRIBUTE_ROLE))
    missing_columns = F.array_except(
        F.lit(list(PERSONAL_COLUMNS)), F.map_values("chosen")
    )
    assigned = skew_safe_join(
        scored_columns, _assign_personal_roles(scored_columns), ["upload_id"]
    )
    return assigned.withColumn(
        "chosen", F.coalesce("chosen", _empty_role_map())
    ).select(
        *column_keys,
        "delimiter",
        F.col("text").alias("heading"),
        role.alias("proposed_column"),
        _confidence(role).alias("confidence"),
        F.array_join(missing_columns, ",").alias("absent_columns"),
    )


def _cells_by_position(uploads: DataFrame) -> DataFrame:
    """Explode each upload into cells, splitting on the most frequent delimiter in its first line."""
    lines = split_records(decode_utf8(strip_bom(F.col("content"))), DELIMITERS)
    records = (
        add_column_with_pushdown_barrier(uploads, "lines", lines)
        .withColumn("delimiter", guess_delimiter(F.get("lines", 0)))
        .select(
            "upload_id", "delimiter", F.posexplode("lines").alias("record_no", "line")
        )
        .hint("rebalance", "upload_id", "record_no")
    )
    cells = dispatch_by_delimiter(
        F.col("delimiter"), partial(split_cells, F.col("line"))
    )
    # A file with unrecognised line endings parses as one huge line, so rebalance the cells too.
    return (
        records.select("upload_id", "delimiter", "record_no", F.posexplode(cells))
        .selectExpr(
            "upload_id",
            "delimiter",
            "record_no",
            "pos + 1L AS column_no",
            "col AS text",
        )
        .hint("rebalance", "upload_id", "record_no", "column_no")
    )


def _compute_feature_frequencies(cells: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute each feature's relative frequency (``share``) per ``group_keys`` and feature kind."""
    text = null_if_token(F.col("text"))
    shape = F.regexp_replace(
        F.regexp_replace(text, r"[\p{L}\p{M}]+", "a"), "[0-9]", "9"
    )
    # Longer digit sequences are keys and phones, which do not repeat; the shape feature covers them.
    word_pattern = r"\p{L}+|(?<![0-9])[0-9]{1,4}(?![0-9])"
    cell_features = F.create_map(
        F.lit("shape"),
        F.array(shape),
        F.lit("word"),
        F.regexp_extract_all(lower_and_strip_accents(text), F.lit(word_pattern), 0),
    )
    header_features = F.create_map(
        F.lit("heading"), word_trigrams(lower_and_strip_accents(text))
    )
    features = F.when(F.col("record_no") == 0, header_features).otherwise(cell_features)
    counts = materialize(
        cells.filter(text.isNotNull())
        .select(*group_keys, F.explode(features).alias("kind", "clues"))
        .select(*group_keys, "kind", F.explode("clues").alias("clue"))
        .groupBy(*group_keys, "kind", "clue")
        .count()
    )
    totals = counts.groupBy(*group_keys, "kind").agg(F.sum("count").alias("total"))
    return skew_safe_join(counts, totals, [*group_keys, "kind"]).withColumn(
        "share", F.expr("count / total")
    )


def _role_score(role: Column) -> Column:
    return F.zeroifnull(F.try_element_at("scores", role))


def _assign_personal_roles(scored_columns: DataFrame) -> DataFrame:
    """Return a ``chosen`` map from column number to personal role for each upload.

    A column is a candidate for each role that scores higher than the attribute role. Other roles can
    take at most nine of a role's candidates, so only its top ten are needed, however wide the file.
    """
    cost = F.round(_role_score(F.lit(ATTRIBUTE_ROLE)) - _role_score(F.col("role")), 6)
    rank_window = Window.partitionBy("upload_id", "role").orderBy("doubt", "column_no")
    return (
        scored_columns.withColumn("role", F.explode(F.lit(list(PERSONAL_COLUMNS))))
        .select("upload_id", "column_no", "role", cost.alias("doubt"))
        .filter("doubt < 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= len(PERSONAL_COLUMNS))
        .groupBy("upload_id")
        .agg(
            _match_roles_greedily(
                F.collect_list(F.struct("doubt", "column_no", "role"))
            ).alias("chosen")
        )
    )


def _empty_role_map() -> Column:
    return F.create_map().cast("map<bigint, string>")


def _match_roles_greedily(candidates: Column) -> Column:
    """Build a one-to-one map from column number to role, taking the best candidates first."""

    def assign_if_available(acc: Column, candidate: Column) -> Column:
        has_conflict = F.map_contains_key(acc, candidate.column_no) | F.array_contains(
            F.map_values(acc), candidate.role
        )
        updated = F.map_concat(acc, F.create_map(candidate.column_no, candidate.role))
        return F.when(has_conflict, acc).otherwise(updated)

    return F.aggregate(F.sort_array(candidates), _empty_role_map(), assign_if_available)


def _confidence(role: Column) -> Column:
    """Return the softmax probability of ``role`` over the roles not assigned to other columns."""
    assigned_elsewhere = F.array_remove(F.map_values("chosen"), role)
    available_roles = F.array_except(
        F.lit([*PERSONAL_COLUMNS, ATTRIBUTE_ROLE]), assigned_elsewhere
    )
    total = F.aggregate(
        available_roles, F.lit(0.0), lambda acc, x: acc + F.exp(_role_score(x))
    )
    return F.round(F.exp(_role_score(role)) / total, 4)


def infer_upload_columns(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Learn column profiles from valid uploads and map the columns of uploads with a bad header.

    Returns one row per column of each rejected file, with the predicted personal column or
    ``attribute``. ``absent_columns`` lists the personal columns that the file appears to lack.
    """
    uploads = Warehouse(spark, source, destination).read(tables.UPLOADS)
    lines = materialize(split_uploads(uploads))
    rejected_uploads = uploads.join(
        lines.filter("status = 'bad_header'"), "upload_id", "semi"
    )
    return predict_column_roles(
        rejected_uploads,
        fit_column_profiles(filter_lines_by_upload_status(lines, ["ok"])),
    )
