"""Test BPE encoding and decoding against the tokenizers library and naive merging by rank."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadsieve.llm import jobs
from leadsieve.llm.bpe import TOKENIZER_DIR_ENV_VAR, BytePairCodec, Vocabulary
from leadsieve.llm.merges import MergeTable
from tests.llm.support import EDGE_CASE_TEXTS, make_random_text, sample_rows, sha256
from tests.support import evaluate_column_function, collect_sorted_rows, get_sample_dir

TRICKY = [
    "It's <|endoftext|>we'LL<|startoftext|> <|ENDOFTEXT|> </w> a</w>b",
    "ΟΔΥΣΣΕΥΣ İi é ạ\u0301 ﬁ ½ 12345 ٣",
    "\x85 \u200b\u3000 👩\u200d👩\u200d👧 \u1c89\u0558",
    "".join(map(chr, range(0x530))),
    " ".join(
        f"a{chr(code_point)}\u0323b"
        for code_point in [*range(0x530), *range(0x2000, 0x2070)]
    ),
    "!" * 3000 + "ab" * 3000,
    make_random_text("long", 20_000),
]


def get_tokenizer_path(name):
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


@pytest.fixture(scope="module", params=[jobs.VOCABULARY_FILE, "byte_bpe_50k.json"])
def pair(request):
    with open(get_tokenizer_path(request.param), encoding="utf-8") as file:
        tokenizer_json = file.read()
    return Vocabulary(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_matches_reference_tokenizer(pair, texts):
    vocabulary, reference = pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_matches_reference_on_edge_case_texts(pair):
    assert_matches_reference_tokenizer(pair, TRICKY)


def test_matches_reference_on_every_vocabulary_token(pair):
    decoded = pair[1].decode_batch(
        [[token_id] for token_id in range(pair[1].get_vocab_size())]
    )
    assert_matches_reference_tokenizer(
        pair, [word.removesuffix("</w>") for word in decoded]
    )


@settings(deadline=None, database=None)
@given(text=st.text())
def test_matches_reference_on_arbitrary_text(pair, text):
    assert_matches_reference_tokenizer(pair, [text])


def test_decode_skips_unknown_and_null_ids(pair):
    decoded = pair[0].decode(
        pa.array([None, [], [70, None, -1, 10**6, 71]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == ["", "", pair[1].decode([70, 71])]


@pytest.mark.parametrize("seed", range(20))
def test_dynamic_programming_matches_merging_by_rank(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    ranks = {}
    while len(tokens) < 30:
        left, right = rng.choices(sorted(tokens, key=len)[:12], k=2)
        if left + right not in tokens:
            ranks[left, right] = len(ranks)
            tokens.append(left + right)
    merges = [
        tuple(map(tokens.index, (left, right, left + right))) for left, right in ranks
    ]
    table = MergeTable({"a": 0, "b": 1}, merges)
    words = sorted("".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(200))
    for word, ids in zip(words, table.encode(words), strict=True):
        parts, actual = list(word), [tokens[token_id] for token_id in ids]
        while candidates := [
            (ranks[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in ranks
        ]:
            pos = min(candidates)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        assert actual == parts


def test_byte_level_round_trip_on_spark(spark):
    codec = BytePairCodec.named(spark, "byte_bpe_50k.json")
    texts = [*EDGE_CASE_TEXTS, *TRICKY]
    actual = evaluate_column_function(
        spark, lambda text: codec.decode(codec.encode(text)), texts
    )
    assert actual == [text or "" for text in texts]


def test_token_digests_job_matches_reference_on_sample_data(spark):
    reference = Tokenizer.from_file(get_tokenizer_path(jobs.VOCABULARY_FILE))
    expected = []
    for doc_id, text in sample_rows("documents", "doc_id", "text"):
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert collect_sorted_rows(
        jobs.token_digests(spark, get_sample_dir("sf0.001"))
    ) == sorted(expected)
