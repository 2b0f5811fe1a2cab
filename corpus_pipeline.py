"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last return the ``documents`` schema,
and every result is written as Parquet before the next stage reads it.

The first stage drops texts that are null, empty or contain no letters. Later stages pass such
texts through, and packing encodes them as just the EOS token. Rows with a null ``lang`` are only
excluded from fitting, and nulls in other columns have no effect. The second stage keeps one copy of
duplicate rows. Texts are never truncated, extra columns are preserved, and empty input gives empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from dialbook.llm.decontamination import drop_contaminated
from dialbook.llm.jobs import packed_pieces, read_table
from dialbook.llm.language import drop_unknown_languages, fit_language_filters
from dialbook.llm.near_duplicates import drop_near_duplicates
from dialbook.llm.pii import redact_personal_data
from dialbook.scratch import scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit filters on the labelled languages and drop documents that match none of them."""
    return drop_unknown_languages(docs, fit_language_filters(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy or paraphrase an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No documents are dropped."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the pieces into 4,096-token sequences."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
