"""Encode and decode text with a byte-level BPE vocabulary in ``tokenizer.json`` format.

Token ids match the ``tokenizers`` library without added special tokens, truncation or padding,
but merges are applied by ``merges.MergeTable``. No shuffle is required.

Edge cases: null text is treated as empty and has no tokens, and null ids decode to an empty string.
A literal special token in a text is encoded as that token. Decoding skips out-of-vocabulary ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, islice
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from leadsieve.llm import batches
from leadsieve.llm.columns import text_or_empty
from leadsieve.llm.merges import MergeTable
from leadsieve.llm.shared import PortableBroadcast
from leadsieve.sources.location import Location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Each distinct word is encoded only once per chunk of this size.
_CHUNK_BYTES = 2**23
_BATCH_SIZE = 512
# Offset added to a word's last byte to give it a distinct end-of-word symbol.
_WORD_END = 256
# Excludes Latin, Greek, Cyrillic and common punctuation, stable across recent Unicode versions.
_VERSION_SENSITIVE_UNICODE_PATTERN = r"[^\x00-\u052f\u2000-\u206f]"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Pre-tokenizer pattern for lowercase vocabularies with an end-of-word suffix; drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class BytePairCodec:
    """BPE column functions for the vocabulary file at ``path``, on any file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._vocabulary = PortableBroadcast(
            spark, Vocabulary(Location(spark, path).read_text())
        )

    @classmethod
    def named(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> BytePairCodec:
        """Load a codec from a file in ``folder``, which defaults to the local ``TOKENIZER_DIR``."""
        folder = (
            folder or f"file://{os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}"
        )
        return cls(spark, f"{folder}/{name}")

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids."""
        return self._per_chunk(Vocabulary.encode, "array<int>", text)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the text's token ``ids`` and the text ``decoded`` from them.

        Use this when both are needed, as Spark would otherwise encode the text twice.
        """

        def encode_and_decode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
            ids = vocabulary.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["ids", "decoded"]
            )

        return self._per_chunk(
            encode_and_decode, "ids array<int>, decoded string", text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, including special tokens."""
        vocabulary = self._vocabulary

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return vocabulary.value.decode(id_lists)

        return arrow_udf(decode_batch, "string")(ids)

    def _per_chunk(
        self,
        func: Callable[[Vocabulary, pa.Array], pa.Array],
        return_type: str,
        text: Column | str,
    ) -> Column:
        vocabulary = self._vocabulary

        def process_batches(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_batches:
                for rows in batches.slice_by_text_bytes(texts, _CHUNK_BYTES):
                    yield func(vocabulary.value, texts[rows])

        return arrow_udf(process_batches, return_type)(text_or_empty(text))


class Vocabulary:
    """Executor-side encoder and decoder built from the contents of a ``tokenizer.json``.

    Raises:
        ValueError: if the file describes something other than plain byte-level BPE.
    """

    def __init__(self, description: str) -> None:
        spec = json.loads(description)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._splitter = _PreTokenizer(spec)
        self._word_end = _WORD_END if model["end_of_word_suffix"] else 0
        self._merges = _build_merge_table(model)

        self._is_byte_decoded = spec["decoder"] is not None
        to_bytes = _token_to_bytes if self._is_byte_decoded else str.encode
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in model["vocab"].items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids.

        Texts are split into segments, then words. Both are deduplicated to avoid repeated work.
        """
        segments = self._splitter.stretches(texts)
        segment_dict = segments.flatten().dictionary_encode()
        words = _build_list_array(
            map(self._splitter.words, _iter_values(segment_dict.dictionary)),
            pa.string(),
        )
        word_dict = words.flatten().dictionary_encode()
        order = pc.sort_indices(word_dict.dictionary).to_numpy()
        ids = _build_list_array(
            self._encode_words(word_dict.dictionary.take(order)), pa.int32()
        )
        ids = _concat_nested_lists(
            ids.take(np.argsort(order)).take(word_dict.indices), words
        )
        return _concat_nested_lists(ids.take(segment_dict.indices), segments)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to text. Tokens are joined by spaces if the spec has no decoder."""
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        chunks = [
            self._decode(id_lists[rows], counts[rows])
            for rows in batches.slice_by_size(counts, 2**18)
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    def _encode_words(self, words: pa.Array) -> Iterator[list[int]]:
        word_bytes = _iter_values(words.cast(pa.binary()))
        symbols = (
            raw[:-1].decode("latin-1") + chr(raw[-1] + self._word_end)
            for raw in word_bytes
        )
        for word, ids in zip(_iter_values(words), self._merges.encode(symbols)):
            yield [self._special[word]] if word in self._special else ids

    def _decode(self, id_lists: pa.Array, counts: np.ndarray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        valid_offsets = batches.lengths_to_offsets(np.asarray(tokens.is_valid()))
        counts = np.diff(valid_offsets[batches.lengths_to_offsets(counts)])
        tokens = batches.to_list_array(tokens.drop_null(), counts)
        if not self._is_byte_decoded:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([raw.decode(errors="replace") for raw in joined], pa.string())


class _PreTokenizer:
    """Normalizes text and splits it into words and special tokens according to the spec.

    The ``tokenizers`` pipeline is the reference implementation, including its Unicode version. The
    usual lowercase pipeline has a fast path for characters that are stable across Unicode versions.
    """

    def __init__(self, spec: dict) -> None:
        minimal_spec = spec | {
            "added_tokens": [],
            "model": spec["model"] | {"vocab": {}, "merges": []},
        }
        self._steps = Tokenizer.from_str(json.dumps(minimal_spec))
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self._any_special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens[::-1])) or '(?!)'})"
        )
        self._unusual = re.compile(
            f"{_VERSION_SENSITIVE_UNICODE_PATTERN}|{self._any_special.pattern}"
        )
        split_step, *other_steps = spec["pre_tokenizer"].get("pretokenizers", [{}])
        self._has_shortcut = (
            (spec["normalizer"] or {}).get("normalizers") == _LOWERCASE_NORMALIZERS
            and split_step.get("pattern") == {"Regex": _WORD_PATTERN}
            and (split_step["behavior"], split_step["invert"]) == ("Removed", True)
            and [(s.get("use_regex"), s.get("add_prefix_space")) for s in other_steps]
            == [(False, False)]
            and not re.search(r"\s", "".join(special_tokens))
        )
        self._pattern = regex.compile(_WORD_PATTERN)
        if any(token in self._ordinary_words(token) for token in special_tokens):
            raise ValueError(
                "a special token that could be an ordinary word is not supported"
            )

    def stretches(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into independent segments, or keep it whole if whitespace may matter."""
        if self._has_shortcut:
            return pc.ascii_split_whitespace(texts)
        return batches.to_list_array(texts, np.ones(len(texts), int))

    def words(self, text: str) -> list[str]:
        if self._has_shortcut and not self._unusual.search(text):
            # The library lowercases per character, so capital sigma never becomes final sigma.
            lowercased = normalize("NFC", text).replace("Σ", "σ").lower()
            return (
                [lowercased]
                if lowercased.isalpha()
                else self._pattern.findall(lowercased)
            )
        words = []
        for i, part in enumerate(self._any_special.split(text)):
            words += [part] if i % 2 else self._ordinary_words(part)
        return words

    def _ordinary_words(self, text: str) -> list[str]:
        if self._steps.normalizer:
            text = self._steps.normalizer.normalize_str(text)
        pre_tokens = self._steps.pre_tokenizer.pre_tokenize_str(text)
        return [_token_to_bytes(token).decode() for token, _ in pre_tokens]


def _build_merge_table(model: dict) -> MergeTable:
    vocab = model["vocab"]
    suffix = model["end_of_word_suffix"]
    alphabet = {
        chr(byte): vocab[chr(code_point)]
        for code_point, byte in _UNICODE_TO_BYTE.items()
    }
    for code_point, byte in _UNICODE_TO_BYTE.items() if suffix else ():
        alphabet[chr(byte + _WORD_END)] = vocab[chr(code_point) + suffix]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return MergeTable(
        alphabet,
        ((vocab[left], vocab[right], vocab[left + right]) for left, right in pairs),
    )


def _iter_values(values: pa.Array) -> Iterator:
    """Yield the values as Python objects, converting one chunk at a time to bound memory."""
    chunks = (
        values[start : start + _BATCH_SIZE]
        for start in range(0, len(values), _BATCH_SIZE)
    )
    return chain.from_iterable(chunk.to_numpy(zero_copy_only=False) for chunk in chunks)


def _build_list_array(rows: Iterator[list], value_type: pa.DataType) -> pa.ListArray:
    chunks = iter(lambda: list(islice(rows, _BATCH_SIZE)), [])
    return pa.chunked_array(chunks, pa.list_(value_type)).combine_chunks()


def _concat_nested_lists(inner: pa.ListArray, outer: pa.ListArray) -> pa.ListArray:
    """Replace each element of ``outer`` with the values of its corresponding list in ``inner``."""
    return pa.ListArray.from_arrays(inner.offsets.take(outer.offsets), inner.values)


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map code points to bytes. Printable bytes keep their value; others are numbered from 256."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(
        enumerate(non_printable, start=256)
    )


_UNICODE_TO_BYTE = _build_unicode_to_byte_map()


def _token_to_bytes(shown: str) -> bytes:
    return shown.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model.get("type") != "BPE"
        or any(map(model.get, model_options))
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
    ):
        raise ValueError(
            "only plain byte-level BPE with verbatim special tokens is supported"
        )
