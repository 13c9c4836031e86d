"""Synthetic corpora and single-machine reference implementations of the operators."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import string
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, make_df, get_sample_dir

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Ünï ÇODE 漢字 🙂 İΣ",
    "nul\x00byte\x1c and\xa0more",
    "a" * 700,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "found repeats leaks copy key page owner bytes spans host judgement _key_bit".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_random_text(seed: object, num_words: int) -> str:
    """Generate random words. Texts from different seeds have negligible overlap."""
    rng = random.Random(str(seed))
    letters = "aeiouéñbcdklmnrst"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to the text."""
    rng = random.Random(str(seed))
    words = text.split()
    for pos in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        new_word = f"zz{rng.getrandbits(30)}"
        words[pos : pos + 1] = rng.choice([[], [new_word], [new_word, words[pos]]])
    return " ".join(words)


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows."""
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column holding its own name."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def write_corpus(output_dir: Path, **tables) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(StructType.fromDDL(schema), tables.get(name, []))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def sample_rows(name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(
        f"{get_sample_dir(scale)}/{name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = tokenize(text)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(
    rows, width: int, threshold: float
) -> set[tuple[int, int]]:
    """Return the id pairs whose Jaccard similarity meets the threshold, comparing all pairs."""
    min_similarity = Fraction(str(threshold))
    shingle_sets = [
        (doc_id, get_shingles(text, width))
        for doc_id, text in rows
        if doc_id is not None
    ]
    return {
        (min(left_id, right_id), max(left_id, right_id))
        for (left_id, left), (right_id, right) in itertools.combinations(
            shingle_sets, 2
        )
        if (overlap := len(left & right))
        and overlap >= min_similarity * (len(left) + len(right) - overlap)
    }


def brute_force_connected_components(rows, width: int, threshold: float) -> dict:
    """Map each id to the smallest id in its connected component."""
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    edges = brute_force_similar_pairs(rows, width, threshold)
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def brute_force_remove_repeats(
    texts, width: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's removed spans and remaining bytes, by counting every byte window."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + width] for i in range(len(data) - width + 1)] for data in encoded
    ]
    counts = Counter(itertools.chain(*windows))
    results = []
    for data, text_windows in zip(encoded, windows):
        is_removed = bytearray(len(data))
        for start, window in enumerate(text_windows):
            if counts[window] > 1:
                is_removed[start : start + width] = b"\x01" * width
        spans = [match.span() for match in re.finditer(b"\x01+", is_removed)]
        results.append(
            (
                spans,
                bytes(byte for byte, removed in zip(data, is_removed) if not removed),
            )
        )
    return results
