"""Detect PII with regular expressions and context bootstrapping, using only DataFrame functions.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. The words around an
identifier are its lexical patterns, such as ``call me _``. Patterns and distinct identifiers form a
bipartite graph that is scored iteratively, as in Espresso (Pantel and Pennacchiotti, 2006): a
pattern is scored by the identifiers it extracts, and an unknown identifier by the trusted patterns
that extract it. Each iteration's discoveries can make more patterns trusted. Finally, the trusted
patterns are applied to the texts to catch identifiers too short or generic to detect by format.
"""

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialbook.llm.documents import (
    KEY,
    join_narrow_table,
    clean_text,
    select_texts,
    join_findings,
)
from dialbook.llm.pii_mentions import SEED_PATTERNS, UNKNOWN, find_mentions
from dialbook.operators.joins import skew_safe_join
from dialbook.scratch import materialize, scratch_scope

# Discounts a discovered identifier's confidence relative to the patterns that extracted it.
_DECAY = 0.9

# Caps the share threshold: in a corpus dense with identifiers, no word could reach ``min_lift``.
_ALWAYS_INFORMATIVE_SHARE = 0.25

_LOCATION_COLUMNS = (*KEY, "start", "end")
_SPAN_COLUMNS = (*_LOCATION_COLUMNS, "kind", "confidence")


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit and thresholds for trusting context patterns.

    A pattern needs ``min_support`` distinct identifiers of one kind, and that kind must make up a
    smoothed share of at least ``min_confidence`` of its extractions. Its rarest word must also
    occur next to an identifier ``min_lift`` times as often as the average word, which rules out
    ``the _``. Lift is computed over all occurrences of words and identifiers, not distinct values.
    """

    turns: int = 3
    min_support: int = 3
    min_confidence: float = 0.5
    min_lift: float = 20.0


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``spans`` for each document that contains PII.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, a ``seed`` flag and
    a ``confidence``. Spans are sorted by start and then by the order of :data:`SEED_PATTERNS`;
    seeds of different kinds may overlap. A discovered span is labelled after the seed kind whose
    contexts it shares, as in ``phone_like``, and is reported wherever it occurs. Short numbers and
    identifiers without a digit, such as handles, are reported only next to a trusted pattern,
    since they are ambiguous elsewhere.

    Null and empty texts have no spans, and empty input yields no rows. Texts are never truncated.
    Null ids are preserved, rows with the same id and text are deduplicated, and other columns are
    ignored.
    """
    with scratch_scope(docs.sparkSession) as persist_result:
        mentions = (
            find_mentions(docs)
            .withColumn("instance", F.sha2("value", 256))
            .drop("value")
        )
        mentions = materialize(mentions)
        seeds = mentions.filter(F.col("kind") != UNKNOWN).withColumn(
            "confidence", F.lit(1.0)
        )
        edges = materialize(_build_informative_edges(docs, mentions, config))
        discovered, trusted_patterns = _discover_instances(edges, seeds, config)
        unknown_mentions = mentions.filter(F.col("kind") == UNKNOWN).drop("kind")
        inferred_spans = skew_safe_join(
            unknown_mentions, discovered, ["instance"], "inner"
        ).select(*_SPAN_COLUMNS)
        if not trusted_patterns.isEmpty():
            inferred_spans = _drop_nested_spans(
                inferred_spans.unionByName(
                    _match_trusted_patterns(docs, trusted_patterns)
                )
            )
        inferred_spans = inferred_spans.withColumn(
            "kind", F.concat("kind", F.lit("_like"))
        )
        spans = seeds.select(*_SPAN_COLUMNS).unionByName(inferred_spans)
        kind_order = F.array_position(F.lit(list(SEED_PATTERNS)), F.col("kind"))
        span = F.struct(
            "start",
            kind_order.alias("order"),
            "end",
            "kind",
            (kind_order > 0).alias("seed"),
            "confidence",
        )
        sorted_spans = F.transform(
            F.sort_array(F.collect_list(span)), lambda s: s.dropFields("order")
        )
        return persist_result(spans.groupBy(*KEY).agg(sorted_spans.alias("spans")))


def redact_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    length_column: str = "n_chars",
) -> DataFrame:
    """Return all documents, with each PII span replaced by a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. If ``length_column`` exists,
    it is recomputed for redacted texts. All other texts and columns are unchanged.
    """
    preceding_window = (
        Window.partitionBy(*KEY)
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    redactions = (
        find_personal_data(docs, config)
        .select(*KEY, F.posexplode("spans").alias("number", "span"))
        .withColumn("resume", F.zeroifnull(F.max("span.end").over(preceding_window)))
        .groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "resume", "span.*"))).alias(
                "cuts"
            )
        )
    )
    joined = join_findings(docs, materialize(redactions)).withColumn(
        "redacted", F.when(F.isnotnull("cuts"), _redact_text("doc.text", "cuts"))
    )
    redacted_doc = F.col("doc").withField("text", F.col("redacted"))
    if length_column in docs.columns:
        length = F.length("redacted").cast(docs.schema[length_column].dataType)
        redacted_doc = redacted_doc.withField(length_column, length)
    doc = F.when(F.isnull("cuts"), F.col("doc")).otherwise(redacted_doc)
    return joined.select(F.inline(F.array(doc)))


def _explode_context_patterns(mentions: DataFrame, *columns: str | Column) -> DataFrame:
    """Explode mentions to one row per context ``pattern``, with its ``words`` and ``columns``."""
    contexts = F.array(
        *(
            F.struct(F.lit(side).alias("side"), F.slice(side, 1, size).alias("words"))
            for side in ("before", "after")
            for size in (1, 2)
        )
    )
    return (
        mentions.select(*columns, F.inline(F.array_distinct(contexts)))
        .filter(F.size("words") > 0)
        .withColumn("pattern", F.xxhash64("side", "words"))
    )


def _build_informative_edges(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return distinct (``pattern``, ``instance``) pairs for patterns with enough support and lift."""
    is_unknown = (F.col("kind") == UNKNOWN).alias("unknown")
    edges = materialize(
        _explode_context_patterns(mentions, "instance", is_unknown, "copies")
        .groupBy("pattern", "words", "instance", "unknown")
        .agg(F.sum("copies").alias("mentions"))
    )
    pattern_words = materialize(
        edges.groupBy("pattern", "words")
        .agg(F.count("*").alias("instances"), F.sum("mentions").alias("mentions"))
        .filter(F.col("instances") >= config.min_support)
        .select("pattern", "instances", "mentions", F.explode("words").alias("word"))
        .withColumn("word", F.xxhash64("word"))
    )
    word_counts = materialize(
        _count_cue_words(docs, materialize(pattern_words.select("word").distinct()))
    )
    total_mentions = mentions.agg(F.sum("copies")).first()[0] or 0
    base_rate = total_mentions / (word_counts.agg(F.sum("uses")).first()[0] or 1)
    informative_patterns = (
        skew_safe_join(pattern_words, word_counts, ["word"], "inner")
        .groupBy("pattern", "instances")
        .agg((F.max("mentions") / F.min("uses")).alias("share"))
        .filter(
            F.col("share")
            >= min(config.min_lift * base_rate, _ALWAYS_INFORMATIVE_SHARE)
        )
    )
    edges = edges.select("pattern", "instance", "unknown")
    return join_narrow_table(
        edges, materialize(informative_patterns.drop("share")), ["pattern"], "inner"
    )


def _count_cue_words(docs: DataFrame, cue_words: DataFrame) -> DataFrame:
    """Count each cue word across the corpus, grouping all other words under a null key."""
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))
    word_hashes = (
        select_texts(docs)
        .select(words.alias("word"))
        .select(F.xxhash64("word").alias("word"))
    )
    joined = join_narrow_table(
        word_hashes, cue_words.withColumn("cue", F.col("word")), ["word"], "left"
    )
    return joined.groupBy(F.col("cue").alias("word")).agg(F.count("*").alias("uses"))


def _discover_instances(
    edges: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return discovered instances with their ``kind`` and ``confidence``, and trusted patterns."""
    seeds = seeds.select("instance", "kind", "confidence").distinct()
    discovered, count = seeds.limit(0), 0
    trusted_patterns = edges.sparkSession.createDataFrame(
        [], "pattern bigint, kind string, score double"
    )
    for _ in range(config.turns):
        trusted_patterns = materialize(
            skew_safe_join(edges, seeds.unionByName(discovered), ["instance"], "inner")
            .groupBy("pattern", "kind", "instances")
            .agg(F.count("*").alias("support"), F.sum("confidence").alias("evidence"))
            .withColumn("score", F.col("evidence") / (F.col("instances") + 1))
            .filter(F.col("support") >= config.min_support)
            .filter(F.col("score") >= config.min_confidence)
            .select("pattern", "kind", "score")
        )
        extractions = skew_safe_join(
            edges.filter("unknown"), trusted_patterns, ["pattern"], "inner"
        )
        discovered = materialize(_most_likely_kind(extractions, "instance"))
        previous_count, count = count, discovered.count()
        if count == previous_count:
            break
    return discovered, trusted_patterns


def _most_likely_kind(extractions: DataFrame, *keys: str) -> DataFrame:
    """Combine pattern scores by noisy-OR and return the top ``kind`` and ``confidence`` per key."""
    noisy_or = 1 - F.exp(F.sum(F.log1p(-F.col("score"))))
    return (
        extractions.groupBy(*keys, "kind")
        .agg(F.round(_DECAY * noisy_or, 6).alias("confidence"))
        .groupBy(*keys)
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .select(*keys, "best.kind", "best.confidence")
    )


def _match_trusted_patterns(docs: DataFrame, trusted_patterns: DataFrame) -> DataFrame:
    """Return spans whose context matches a trusted pattern, excluding plain words and seeds."""
    candidates = find_mentions(docs, loose=True).filter(F.col("kind") == UNKNOWN)
    contexts = _explode_context_patterns(candidates, *_LOCATION_COLUMNS).select(
        *_LOCATION_COLUMNS, "pattern"
    )
    return _most_likely_kind(
        skew_safe_join(contexts, trusted_patterns, ["pattern"], "inner"),
        *_LOCATION_COLUMNS
    )


def _drop_nested_spans(spans: DataFrame) -> DataFrame:
    """Drop spans contained in another span, keeping the most confident of any duplicates."""
    sort_keys = "start", F.desc("end"), F.desc("confidence"), F.desc("kind")
    preceding_window = (
        Window.partitionBy(*KEY)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_previous_end = F.zeroifnull(F.max("end").over(preceding_window))
    return (
        spans.withColumn("outer", F.col("end") > max_previous_end)
        .filter(F.col("outer"))
        .drop("outer")
    )


def _redact_text(text_col: str, spans_col: str) -> Column:
    """Replace spans with placeholders, slicing the text as UTF-32 for constant-time indexing."""

    def redact(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            chunk = utf32_bytes.substr(
                (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            # The decoder strips one leading BOM, so prepend one to preserve any in the text itself.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def replace_span(span: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            prefix = decode_slice(span["resume"], span["start"])
            return F.when(
                span["start"] >= span["resume"], F.concat(prefix, placeholder)
            )

        suffix = decode_slice(
            F.array_max(F.col(spans_col)["end"]), F.length(utf32_bytes) / 4
        )
        return F.concat(F.array_join(F.transform(spans_col, replace_span), ""), suffix)

    return F.transform(F.array(F.encode(clean_text(text_col), "UTF-32")), redact)[0]
