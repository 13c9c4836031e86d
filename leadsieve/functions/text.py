"""Normalization, tokenization and stemming for Spanish free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    upper,
)

# Articles, prepositions and conjunctions.
STOP_WORDS = "A AL CON DE DEL E EL EN LA LAS LOS O PARA POR SIN U UN UNA Y".split()


def normalize_text(text: Column) -> Column:
    """Uppercase text, strip accents and punctuation, and separate words with single spaces."""
    unaccented = regexp_replace(
        translate(upper(text), "ÁÉÍÓÚÜÑ", "AEIOUUN"), r"\p{M}", ""
    )
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{Nd}]+", " "))


def extract_content_words(normalized_text: Column) -> Column:
    """Tokenize the output of ``normalize_text`` and remove stop words, preserving word order."""
    content_word_pattern = rf"(?<![^ ])(?!(?:{'|'.join(STOP_WORDS)})(?![^ ]))[^ ]+"
    return regexp_extract_all(normalized_text, lit(content_word_pattern), 0)


def stem_plural(word: Column) -> Column:
    """Reduce a noun's singular and plural forms to one stem, such as ``MOTOR`` or ``ENVAS``."""
    return regexp_replace(word, r"(?<=...)(ES|E|S)\z", "")
