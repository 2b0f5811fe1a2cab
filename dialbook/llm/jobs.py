"""Jobs that run each corpus operator on a directory of tables with production settings.

The directory contains ``documents``, ``benchmark``, ``embeddings`` and ``conversations``, each as
``<table>.parquet``. Jobs return compact summaries; call the operators directly for full output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.llm.chat import digest_conversations, format_conversations, to_text_turns
from dialbook.llm.decontamination import find_contamination
from dialbook.llm.documents import join_findings
from dialbook.llm.encoding import resolve_tokenizer_path
from dialbook.llm.language import identify_languages, fit_language_filters
from dialbook.llm.license_templates import CORE_PHRASES, TEMPLATES
from dialbook.llm.licenses import scan_licenses
from dialbook.llm.minhash import MinHash
from dialbook.llm.near_duplicates import group_near_duplicates
from dialbook.llm.neighbours import build_index, search_index
from dialbook.llm.packing import pack_documents
from dialbook.llm.pii import find_personal_data
from dialbook.llm.pii_mentions import SEED_PATTERNS
from dialbook.llm.token_counts import count_tokens
from dialbook.llm.token_files import read_token_files, write_token_files
from dialbook.scratch import materialize, create_temp_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a Parquet table from the ``source`` directory."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return each contaminated document with the matching benchmark item and evidence."""
    docs = read_table(spark, source, "documents")
    benchmark = read_table(spark, source, "benchmark")
    return find_contamination(docs, benchmark).drop("text_hash")


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, excluding a 25% ``held_out`` split from training."""
    docs = read_table(spark, source, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_token_ids(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write all documents to token shards and read back each one's offset, length and checksum."""
    output_dir = destination or create_temp_folder(spark)
    docs = read_table(spark, source, "documents")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2
    )
    stored_tokens = read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII counts by seed kind, a hash of its seed spans, and all spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", formatted)

    def count_spans(kind: str) -> Column:
        n_spans = F.array_size(F.filter("spans", lambda span: span["kind"] == kind))
        return F.zeroifnull(n_spans).cast("bigint").alias(f"n_{kind}")

    docs = read_table(spark, source, "documents")
    seed_spans = F.filter("spans", lambda span: span["seed"])
    return join_findings(docs, find_personal_data(docs)).select(
        "key.doc_id",
        *map(count_spans, SEED_PATTERNS),
        F.sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def line_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count tokens per document line. A multi-line token counts toward the line it starts on."""
    return count_tokens(
        read_table(spark, source, "documents"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, source, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def formatted_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format and materialize plain-text conversations, then compute digests of the stored output."""
    segments = format_conversations(
        to_text_turns(conversations), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return digest_conversations(materialize(segments))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences; return each piece's position, checksum and ids."""
    pieces = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1, capacity=4096
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def packing_layout(spark: SparkSession, source: str) -> DataFrame:
    """Return the :func:`packed_pieces` layout for all documents, without the token ids."""
    return packed_pieces(read_table(spark, source, "documents")).drop("ids")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% Jaccard similarity on word bigrams."""
    docs = read_table(spark, source, "documents")
    return group_near_duplicates(docs, MinHash(shingle_words=2)).drop("text_hash")


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's core phrase positions and labels, all labels, and the top score."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    core_template_ids = [TEMPLATES.index(phrase) for phrase in CORE_PHRASES]
    matches = F.col("matches")
    core_matches = F.filter(
        matches, lambda match: match["template"].isin(core_template_ids)
    )
    return scan_licenses(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        F.size(core_matches).cast("bigint").alias("n_base"),
        F.array_min(core_matches["start"]).alias("first_word"),
        F.array_max(core_matches["start"]).alias("last_word"),
        format_labels(core_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )
