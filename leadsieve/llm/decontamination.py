"""Find verbatim or lightly edited benchmark items in documents using ``cgk.PassageIndex``.

Texts are compared as sequences of words, ignoring case, punctuation and spacing. A word is a run of
letters and digits, or one character of a script that is written without spaces. A window starts at
every word of every document. Verbatim items are always found, and every reported leak has been
verified by its exact edit distance. The documents are never shuffled.

Edge cases: documents and items that are null or contain no words never match. Matching depends only
on the text, so ids may be null or duplicated. An empty benchmark produces no leaks.
"""

from __future__ import annotations

import itertools
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, concat, get, size, sort_array
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from leadsieve.llm import batches
from leadsieve.llm.cgk import PassageIndex, find_closest_substring
from leadsieve.llm.columns import text_or_empty, rename_and_replace, unique_column_name
from leadsieve.llm.hashing import PrefixHashes, splitmix64
from leadsieve.llm.scratch import checkpoint_table
from leadsieve.llm.shared import PortableBroadcast

LEAKS_SCHEMA = "array<struct<item_id: bigint, edits: int, start: bigint, end: bigint>>"

_SEPARATOR, _LETTER, _WHOLE_WORD = range(3)
# Thai and Lao, kana, and the blocks of Han characters.
_UNSPACED_SCRIPTS = (
    (0x0E00, 0x0F00),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x40000),
)


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for the benchmark leak search.

    Attributes:
        edit_share: the fraction of an item's words that may be substituted, inserted or deleted.
        recall: the target LSH recall for leaks with that many edits.
        passage_words: longer items are split into overlapping passages of this many words; a match
            on any passage counts as a leak.
        block_passages: the maximum number of passages per broadcast. More require extra passes.
    """

    edit_share: float = 0.2
    recall: float = 0.98
    passage_words: int = 64
    block_passages: int = 20_000

    def __post_init__(self) -> None:
        if not (0 <= self.edit_share <= 0.4 and 0 < self.recall < 1):
            raise ValueError(
                "edit_share must be from 0 to 0.4, and recall between 0 and 1"
            )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: SearchConfig = SearchConfig(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add an array of benchmark leaks as ``output_col``, replacing any column with that name.

    The array holds the closest match for each ``item_id`` found in the text: its ``edits``, and its
    ``start`` and ``end`` offsets in code points. Ties are broken by earliest position.
    """
    char_classes = _build_char_class_table()
    passages = _split_into_passages(
        benchmark_df, config.passage_words, char_classes
    ).toLocalIterator()
    temp_col = unique_column_name(docs_df, "leaks")
    result_df = docs_df.withColumn(temp_col, array().cast(LEAKS_SCHEMA))
    blocks = iter(lambda: list(itertools.islice(passages, config.block_passages)), [])
    for block_idx, block in enumerate(blocks):
        result_df = checkpoint_table(result_df) if block_idx else result_df
        leaks = _find_block_leaks(
            PortableBroadcast(
                docs_df.sparkSession, _BenchmarkBlock(block, config, char_classes)
            )
        )
        result_df = result_df.withColumn(temp_col, sort_array(concat(temp_col, leaks)))

    def is_closest_match(leak: Column, idx: Column) -> Column:
        return (idx == 0) | ~leak["item_id"].eqNullSafe(
            get(temp_col, idx - 1)["item_id"]
        )

    return rename_and_replace(
        result_df.withColumn(temp_col, F.filter(temp_col, is_closest_match)),
        temp_col,
        output_col,
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark leak, preserving all input columns."""
    temp_col = unique_column_name(docs_df, "leaks")
    return (
        find_leaks(docs_df, benchmark_df, config, temp_col)
        .where(size(temp_col) == 0)
        .drop(temp_col)
    )


@cache
def _build_char_class_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    is_word_char = [unicodedata.category(char)[0] in "LMN" for char in characters]
    char_classes = np.where(is_word_char, _LETTER, _SEPARATOR).astype(np.uint8)
    for start, end in _UNSPACED_SCRIPTS:
        char_classes[start:end] *= _WHOLE_WORD
    return char_classes


def _word_bounds(
    text: str, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text's code points and the start and end offsets of its words."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    classes = np.pad(char_classes.take(code_points), 1)
    bounds = np.flatnonzero(
        (classes[1:] != classes[:-1]) | (classes[1:] == _WHOLE_WORD)
    )
    return (
        code_points,
        bounds[classes[bounds + 1] != _SEPARATOR],
        bounds[classes[bounds] != _SEPARATOR],
    )


def _hash_words(texts: Sequence[str], char_classes: np.ndarray) -> list[np.ndarray]:
    """Return an array of case-insensitive word hashes for each text."""
    hashes_by_text = []
    for row_slice in batches.slice_by_size(
        np.array([len(text) + 1 for text in texts]), 2**16
    ):
        casefolded = [text.casefold() for text in texts[row_slice]]
        code_points, starts, ends = _word_bounds(" ".join(casefolded), char_classes)
        text_offsets = batches.lengths_to_offsets(
            [len(text) + 1 for text in casefolded]
        )
        word_hashes = splitmix64(PrefixHashes(code_points).between(starts, ends))
        bounds = itertools.pairwise(np.searchsorted(starts, text_offsets).tolist())
        hashes_by_text += [word_hashes[start:end] for start, end in bounds]
    return hashes_by_text


def _split_into_passages(
    benchmark_df: DataFrame, passage_words: int, char_classes: np.ndarray
) -> DataFrame:
    def split_items(item_batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_size(item_batches, "text"):
            row_indices, passages = [], []
            for row_idx, word_hashes in enumerate(
                _hash_words(batch["text"].to_pylist(), char_classes)
            ):
                last_start = max(0, len(word_hashes) - passage_words)
                for start in (
                    [*range(0, last_start, (passage_words + 1) // 2), last_start]
                    if len(word_hashes)
                    else []
                ):
                    row_indices.append(row_idx)
                    passages.append(
                        word_hashes[start : start + passage_words].tobytes()
                    )
            item_ids = batch["item_id"].take(pa.array(row_indices, pa.int64()))
            yield pa.record_batch(
                {"item_id": item_ids, "words": pa.array(passages, pa.binary())}
            )

    items_df = benchmark_df.select(
        col("item_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    return items_df.mapInArrow(split_items, "item_id bigint, words binary").distinct()


class _BenchmarkBlock:
    """A size-limited block of benchmark passages, indexed for search."""

    def __init__(
        self, passages: Sequence[Row], config: SearchConfig, char_classes: np.ndarray
    ) -> None:
        self._search, self._kinds = config, char_classes
        self._items = [passage.item_id for passage in passages]
        self._words = [np.frombuffer(passage.words, np.uint64) for passage in passages]
        self._index = PassageIndex(self._words, config.edit_share, config.recall)

    def leaks(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return, per text, ``(item_id, edits, start, end)`` for each passage's closest match."""
        hashes_by_text = _hash_words(texts, self._kinds)
        leaks_by_text: list[list[tuple]] = [[] for _ in texts]
        for row_idx, candidates in self._candidates(hashes_by_text).items():
            matches = list(self._verified(hashes_by_text[row_idx], candidates))
            if matches:
                _, starts, ends = _word_bounds(texts[row_idx], self._kinds)
                for item_id, edits, start_word, end_word in matches:
                    leaks_by_text[row_idx].append(
                        (item_id, edits, starts[start_word], ends[end_word - 1])
                    )
        return leaks_by_text

    def _candidates(
        self, hashes_by_text: Sequence[np.ndarray]
    ) -> dict[int, dict[int, list[int]]]:
        """Return candidate window starts by text and passage. Padding stops windows spanning texts."""
        padding = np.zeros(self._search.passage_words, np.uint64)
        text_offsets = batches.lengths_to_offsets(
            [len(hashes) + len(padding) for hashes in hashes_by_text]
        )
        flat_hashes = np.concatenate(
            [part for hashes in hashes_by_text for part in (hashes, padding)]
        )
        candidates: dict = defaultdict(lambda: defaultdict(list))
        for passage_idx, start in self._index.candidates(flat_hashes):
            row_idx = int(text_offsets.searchsorted(start, "right")) - 1
            candidates[row_idx][passage_idx].append(start - int(text_offsets[row_idx]))
        return candidates

    def _verified(
        self, word_hashes: np.ndarray, candidates: dict[int, list[int]]
    ) -> Iterator[tuple]:
        for passage_idx, starts in candidates.items():
            pattern = self._words[passage_idx].tolist()
            max_edits = int(self._search.edit_share * len(pattern))
            regions: list[list[int]] = []
            for start in sorted(starts):
                low = max(0, start - len(pattern))
                high = start + 2 * len(pattern)
                if regions and low <= regions[-1][1]:
                    regions[-1][1] = high
                else:
                    regions.append([low, high])
            matches = []
            for low, high in regions:
                edits, match_start, match_end = find_closest_substring(
                    pattern, word_hashes[low:high].tolist()
                )
                matches.append((edits, low + match_start, low + match_end))
            if min(matches)[0] <= max_edits:
                yield self._items[passage_idx], *min(matches)


def _find_block_leaks(block: PortableBroadcast[_BenchmarkBlock]) -> Column:
    return_type = DataType.fromDDL(LEAKS_SCHEMA)

    def search_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[row_slice].to_pylist()
            for row_slice in batches.slice_by_text_bytes(texts, 2**22)
        )
        return pa.array(
            [*itertools.chain(*map(block.value.leaks, chunks))],
            to_arrow_type(return_type),
        )

    return arrow_udf(search_batch, return_type)(text_or_empty("text"))
