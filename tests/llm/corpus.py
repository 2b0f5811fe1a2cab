"""Helpers for building small synthetic test corpora."""

import random
from itertools import accumulate

from tokenizers import Tokenizer

from dialbook.llm.encoding import resolve_tokenizer_path
from tests.helpers import create_df

# Column names that the operators use internally, added to the input to test for name collisions.
CONFLICTING_COLUMNS = (
    "score",
    "key",
    "doc",
    "text_hash",
    "spans",
    "kept",
    "component",
    "start",
    "ids",
)
COLUMNS = "doc_id bigint, text string, lang string, " + ", ".join(
    f"{c} string" for c in CONFLICTING_COLUMNS
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ÉTÉ été İstanbul ΟΔΟΣ, 日本語の文。\U0001f600\U0001f600 a\x00b",
    "wide   space  \n\n  here.,. it's 3.14,<|endoftext|> end. ",
    "x" * 20_000,
)


class TextGenerator:
    """Generates random words with Zipf-like frequencies."""

    def __init__(self, seed=0, alphabet="abcdefghijklmnopqrstuvwxyz", vocabulary=5000):
        self.random = random.Random(seed)
        word_lengths = (self.random.randint(2, 8) for _ in range(vocabulary))
        self._words = [
            "".join(self.random.choices(alphabet, k=length)) for length in word_lengths
        ]
        self._weights = list(accumulate(1 / rank for rank in range(1, vocabulary + 1)))

    def words(self, num_words):
        return self.random.choices(self._words, cum_weights=self._weights, k=num_words)

    def text(self, num_words):
        return " ".join(self.words(num_words))

    def reworded(self, text, num_replacements):
        words = text.split()
        for index in self.random.sample(range(len(words)), num_replacements):
            words[index] = self.random.choice(self._words)
        return " ".join(words)


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame of ``(doc_id, text, lang)`` plus conflicting columns."""
    row_dicts = [
        dict.fromkeys(CONFLICTING_COLUMNS, "x")
        | dict(zip(("doc_id", "text", "lang"), r))
        for r in rows
    ]
    return create_df(spark, COLUMNS, row_dicts).repartition(3)


def write_source_table(df, source_dir, table="documents"):
    """Write a DataFrame as a Parquet table in a source directory, and return the directory."""
    df.write.parquet(f"{source_dir}/{table}.parquet")
    return str(source_dir)


def encode_texts(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [tokenizer.encode(text or "", add_special_tokens=False) for text in texts]
