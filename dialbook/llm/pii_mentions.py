"""Extract identifier mentions from text with Spark's built-in regular expression functions.

The patterns use possessive quantifiers and match only at the start of a run of their characters.
They therefore take linear time and constant stack on any text, and still find the leftmost matches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialbook.llm.documents import KEY, select_texts

# Kinds that can be recognized by format alone, in tie-breaking order.
SEED_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Other candidate identifiers: tokens containing a digit, including inner punctuation and
# space-separated digit groups. These can only be classified from context.
UNKNOWN = "unknown"
_UNKNOWN_PATTERN = r"(?<![\w.@+/-])(?=[A-Za-z_.@+/-]*+[0-9])\w++(?:(?:[.@+/-]|(?<=[0-9]) (?=[0-9]))\w++)*+"
_MIN_UNKNOWN_LENGTH = 6

# Any token except a plain word: numbers of any length, handles, and local or obfuscated addresses.
_OBFUSCATED_SEPARATOR = r" ?[(\[{](?i:at|dot)[)\]}] ?"
_LETTERS = r"\p{IsLatin}\p{IsGreek}\p{IsCyrillic}\p{M}"
_WORD_CHAR = rf"[\w{_LETTERS}]"
_LOOSE_PATTERN = (
    rf"(?<![\w{_LETTERS}.@+/-])"
    rf"(?=[{_LETTERS}+/-]*+(?:[0-9_]|(?:[@.]|{_OBFUSCATED_SEPARATOR}){_WORD_CHAR}))"
    rf"[@+]?{_WORD_CHAR}++(?:(?:[.@+/-]|{_OBFUSCATED_SEPARATOR}|(?<=[0-9]) (?=[0-9])){_WORD_CHAR}++)*+"
)

_CONTEXT_CHARS = 64
_WORD_SEPARATOR = r"[^\p{L}\p{N}\n]{1,4}"


def find_mentions(docs: DataFrame, loose: bool = False) -> DataFrame:
    """Return each document's seed entities and the ``unknown`` identifiers that overlap no seed.

    A mention has a ``kind``, a ``value``, a ``start`` and an exclusive ``end`` in code points, and
    up to two lowercase words ``before`` and ``after`` it on the same line, nearest first. Rows
    with the same id and text are deduplicated, and ``copies`` holds their count.
    With ``loose``, short numbers and non-word tokens without a digit also count as unknown.
    """
    patterns = {**SEED_PATTERNS, UNKNOWN: _LOOSE_PATTERN if loose else _UNKNOWN_PATTERN}
    match_array = F.concat(
        *(_matches(kind, pattern) for kind, pattern in patterns.items())
    )
    matches = (
        select_texts(docs)
        .filter(F.col("text").rlike(r"[0-9@_(\[{]|\.\S" if loose else "[0-9@]"))
        .select(*KEY, F.inline(match_array))
        .groupBy(*KEY, "kind", "number", "value", "step", "before", "after")
        .agg(F.count("*").alias("copies"))
        .repartition(*KEY)
        .withColumn(
            "end",
            F.sum("step").over(Window.partitionBy(*KEY, "kind").orderBy("number")),
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .filter(_is_valid_mention(F.col("kind"), F.col("value"), loose))
    )
    return _drop_seed_overlaps(matches).select(
        *KEY,
        "kind",
        "value",
        "start",
        "end",
        "copies",
        F.transform(_extract_leading_words(F.reverse("before")), F.reverse).alias(
            "before"
        ),
        _extract_leading_words(F.col("after")).alias("after"),
    )


def _matches(kind: str, pattern: str) -> Column:
    """Return each match with its context and ``step``, its end relative to the previous match's."""
    values = F.regexp_extract_all("text", F.lit(pattern), 0)
    gaps = F.split("text", pattern)

    def build_match_structs(gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                F.lit(kind).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                (F.length(gaps[index]) + F.length(value)).alias("step"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    # Bind the split to a lambda argument so it is evaluated once rather than once per match.
    return F.flatten(F.transform(F.array(gaps), build_match_structs))


def _is_valid_mention(kind: Column, value: Column, loose: bool) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    has_valid_octets = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    is_valid_card = F.when(
        F.length(digits).between(12, 19), _luhn_sum(digits) % 10 == 0
    )
    return (
        F.when(kind == "ip", has_valid_octets)
        .when(kind == "card", is_valid_card)
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == UNKNOWN, loose or F.length(value) >= _MIN_UNKNOWN_LENGTH)
        .otherwise(True)
    )


def _luhn_sum(digits: Column) -> Column:
    weighted = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, index: digit.cast("int") * (index % 2 + 1),
    )
    return F.aggregate(
        weighted, F.lit(0), lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n)
    )


def _drop_seed_overlaps(matches: DataFrame) -> DataFrame:
    """Drop unknown identifiers that overlap a seed, using a forward and a backward window."""
    is_seed = F.col("kind") != UNKNOWN
    doc_window = Window.partitionBy(*KEY)
    max_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (max_seed_end > F.col("start")) | (next_seed_start < F.col("end")), F.lit(False)
    )
    return matches.withColumn("clear", is_seed | ~overlaps_seed).filter("clear")


def _extract_leading_words(text: Column) -> Column:
    prefix = F.regexp_extract(text, rf"^(?:{_WORD_SEPARATOR}\p{{L}}+){{1,2}}", 0)
    return F.regexp_extract_all(F.lower(prefix), F.lit(r"\p{L}+"), 0)
