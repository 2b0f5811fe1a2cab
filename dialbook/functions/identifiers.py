"""Normalization of emails, phone numbers and names into match keys for entity resolution."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialbook.functions.cells import normalize_text, null_if_token

MIN_PHONE_DIGITS = 7


def mail_identifier(mail: Column) -> Column:
    """Return the trimmed, lowercased email address, or null if it has no ``@``."""
    return F.when(mail.contains("@"), normalize_text(mail))


def phone_identifier(phone: Column) -> Column:
    """Return the phone number's digits, or null if fewer than ``MIN_PHONE_DIGITS`` remain.

    A trailing ``.0`` and leading zeros are stripped because phones used to be stored as numbers.
    """
    digits = F.regexp_replace(phone, r"\.0\z|[^0-9]", "")
    significant_digits = F.regexp_extract(
        digits, f"[1-9][0-9]{{{MIN_PHONE_DIGITS - 1},}}", 0
    )
    return F.nullif(significant_digits, F.lit(""))


def name_identifier(name: Column) -> Column:
    """Return the name's words lowercased, unaccented and sorted, or null if it has none."""
    words = F.regexp_extract_all(
        lower_and_strip_accents(null_if_token(name)), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.nullif(F.array_join(F.sort_array(words), " "), F.lit(""))


def lower_and_strip_accents(text: Column) -> Column:
    """Lowercase the text and strip Spanish accents, whether precomposed or combining."""
    return F.translate(
        F.regexp_replace(F.lower(text), r"\p{M}", ""), "áéíóúüñ", "aeiouun"
    )


def word_trigrams(text: Column) -> Column:
    """Return the distinct lowercase character trigrams within the space-separated words."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit("(?=([^ ]{3}))[^ ]"), 1)
    )
