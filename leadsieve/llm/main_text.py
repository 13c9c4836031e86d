"""Extract the main text of web pages by removing boilerplate repeated across their host.

Each page becomes a token stream, with one token per text block and its tag. A host's streams are
concatenated into a suffix array, where adjacent suffixes with a long common prefix identify a
repeated substring. Large hosts are sorted in slices whose counts are then summed, so every repeat
is counted over all of the host's distinct pages. This step shuffles only hashes.

Repetition alone is not enough: ads and comments may be unique, a host may have a single page, and
an article may be mirrored or share lines with others. Markup is therefore used as well; see
``select_main_blocks``.

Edge cases: null HTML is treated as empty and gives an empty text. A page without a host is
processed using only its markup. Rows with the same host and HTML count as one page, and each gets
the result. ``page_id`` is not used. Empty input gives empty output.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    inline,
    pmod,
    size,
    struct,
    xxhash64,
)

from leadsieve.llm import batches
from leadsieve.llm.columns import text_or_empty, rename_and_replace, unique_column_name
from leadsieve.llm.hashing import PrefixHashes
from leadsieve.llm.html_blocks import TextBlock, extract_text_blocks
from leadsieve.llm.scratch import ScratchTables, checkpoint_table
from leadsieve.llm.suffix_sort import SuffixSorter
from leadsieve.llm.urls import extract_host
from leadsieve.operators.joins import lookup

# Approximate number of a host's tokens sorted together in one slice. Does not affect results.
SLICE_TOKENS = 20_000

# Fraction of a container's text weight that propagates to its parent container.
_OUTER_SHARE = 0.6
_SUBSTRINGS_SCHEMA = (
    "host bigint, substring bigint, pages bigint, length int, "
    "places array<struct<page: bigint, start: int>>"
)


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for detecting a host's boilerplate.

    Attributes:
        min_length: the minimum length of a repeat, in words and tags.
        template_share: the fraction of a host's pages a repeat must appear on to be removed even
            from the main text, where articles may otherwise share passages.
        template_pages: the minimum page count for that removal when markup identifies the main text.
    """

    min_length: int = 6
    template_share: float = 0.6
    template_pages: int = 8


def extract_main_text(
    pages: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    output: str = "text",
    slice_tokens: int = SLICE_TOKENS,
) -> DataFrame:
    """Add the main text to ``pages`` (``url``, ``html``) as ``output``, replacing any such column.

    Text blocks are separated by blank lines.
    """

    def extract_batch(
        htmls: pa.Array, repeats: pa.Array, host_sizes: pa.Array
    ) -> pa.Array:
        def extract_page(
            markup: pa.Scalar, page_repeats: pa.Scalar, host_pages: int | None
        ) -> str:
            blocks = extract_text_blocks(markup.as_py())
            page_counts = [1] * len(blocks)
            for repeat in page_repeats.as_py() or ():
                for i in range(repeat["start"], repeat["start"] + repeat["length"]):
                    page_counts[i] = max(page_counts[i], repeat["pages"])
            main_blocks = select_main_blocks(
                blocks, page_counts, host_pages or 1, config
            )
            return "\n\n".join(block.text for block in main_blocks)

        return pa.array(
            map(extract_page, htmls, repeats, host_sizes.to_pylist()), pa.string()
        )

    temp_col = unique_column_name(pages, "found")
    repeat_info = col(temp_col)
    repeats = find_host_repeats(pages, config.min_length, slice_tokens)
    joined = pages.join(
        repeats.select(struct("*").alias(temp_col)),
        _page_id() == repeat_info["page"],
        "left",
    )
    text = arrow_udf(extract_batch, "string")(
        text_or_empty("html"), repeat_info["repeats"], repeat_info["host_pages"]
    )
    return rename_and_replace(joined.withColumn(temp_col, text), temp_col, output)


def select_main_blocks(
    blocks: Sequence[TextBlock],
    page_counts: Sequence[int],
    host_pages: int,
    config: BoilerplateConfig,
) -> list[TextBlock]:
    """Select the main text blocks, given how many of the host's pages contain each block.

    Drops blocks that markup marks as boilerplate, and everything outside the article element if one
    is selected. The host's template is removed from that article unless it makes up most of the
    text, as on a host of mirrored pages. Without an article, runs of unique blocks locate the main
    text.
    """
    candidates = [
        _WeightedBlock(*pair)
        for pair in zip(blocks, page_counts)
        if not pair[0].is_furniture
    ]
    template_threshold = max(2, config.template_share * host_pages)
    if article := _select_article(candidates):
        content = [
            c
            for c in article
            if c.pages < max(template_threshold, config.template_pages)
        ]
        candidates = (
            content if 2 * _count_chars(content) >= _count_chars(article) else article
        )
    elif candidates:
        candidates = _select_unique_runs(
            [c for c in candidates if c.block.context.is_main] or candidates,
            template_threshold,
        )
    return [c.block for c in candidates]


class _WeightedBlock(NamedTuple):
    block: TextBlock
    pages: int

    @property
    def weight(self) -> float:
        """The block's non-link character count divided by the number of pages that contain it."""
        return max(0, len(self.block.text) - self.block.link_chars) / self.pages


def _select_article(candidates: list[_WeightedBlock]) -> list[_WeightedBlock]:
    """Return the highest-weight article's blocks, or none if it looks like one of several teasers."""
    weights: Counter = Counter()
    for candidate in candidates:
        weights[candidate.block.context.article] += candidate.weight
    non_article_weight = weights.pop(0, 0)
    best_id = max(weights, key=weights.get, default=None)
    article = [c for c in candidates if c.block.context.article == best_id]
    has_title = any(c.block.context.tag == "h1" for c in article)
    return (
        article
        if len(weights) == 1 or has_title or weights[best_id] >= non_article_weight
        else []
    )


def _select_unique_runs(
    candidates: list[_WeightedBlock], template_threshold: float
) -> list[_WeightedBlock]:
    """Select the container with the most unique text, its title and similar siblings' unique runs."""
    weights: Counter = Counter()
    for candidate in candidates:
        for distance, container in enumerate(candidate.block.context.containers):
            weights[container] += candidate.weight * _OUTER_SHARE**distance
    best_container = max(weights, key=weights.get)

    def is_in_best_container(candidate: _WeightedBlock) -> bool:
        return best_container in candidate.block.context.containers

    def is_in_similar_container(candidate: _WeightedBlock) -> bool:
        return any(
            container.kind == best_container.kind
            for container in candidate.block.context.containers
        )

    indices = [i for i, c in enumerate(candidates) if is_in_similar_container(c)]
    start = indices[0]
    while start and candidates[start - 1].block.is_heading:
        start -= 1
    span = candidates[start : indices[-1] + 1]
    prose = [
        c for c in span if c.block.context.tag == "p" or not c.block.is_mostly_links
    ]
    content = [
        c
        for c in prose
        if c.pages < (template_threshold if is_in_best_container(c) else 2)
    ]
    return content or [c for c in prose if is_in_best_container(c)]


def find_host_repeats(
    pages: DataFrame, min_length: int, slice_tokens: int = SLICE_TOKENS
) -> DataFrame:
    """Return each ``page`` that has ``repeats``, with its host's page count as ``host_pages``.

    Each repeat holds the ``start`` and ``length`` of a run of blocks and the number of ``pages``
    that contain it.
    """
    host = extract_host(col("url"))
    pages_with_host = pages.filter(host != "").select(
        xxhash64(host).alias("host"),
        _page_id().alias("page"),
        text_or_empty("html").alias("html"),
    )
    with ScratchTables() as scratch:
        token_streams = pages_with_host.mapInArrow(
            partial(_tokenize_pages, min_length=min_length),
            "host bigint, page bigint, tokens array<bigint>, lengths array<int>",
        )
        token_streams = scratch.store(token_streams.dropDuplicates(["page"]))
        host_stats = token_streams.groupBy("host").agg(
            count("*").alias("host_pages"),
            ceil(F.sum(size("lengths")) / slice_tokens).alias("slices"),
        )
        slice_key = xxhash64("host", pmod("page", "slices"))
        substrings = scratch.store(
            lookup(token_streams, host_stats, "host", "inner")
            .withColumn("slice", slice_key)
            .repartition("slice")
            .sortWithinPartitions("slice")
            .mapInArrow(
                partial(_find_long_substrings, min_length=min_length),
                _SUBSTRINGS_SCHEMA,
            )
        )
        key_cols = ["host", "substring"]
        page_counts = (
            substrings.groupBy(*key_cols)
            .agg(F.sum("pages").alias("pages"))
            .filter("pages > 1")
        )
        page_counts = lookup(page_counts, host_stats.drop("slices"), "host", "inner")
        repeats = lookup(substrings.drop("pages"), page_counts, key_cols, "inner")
        return checkpoint_table(
            repeats.select(inline("places"), "length", "pages", "host_pages")
            .groupBy("page", "host_pages")
            .agg(collect_list(struct("start", "length", "pages")).alias("repeats"))
        )


def _page_id() -> Column:
    return xxhash64(extract_host(col("url")), "html")


def _count_chars(candidates: Iterable[_WeightedBlock]) -> int:
    return sum(len(c.block.text) for c in candidates)


def _tokenize_pages(
    pages: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each page's tokens and their lengths, ending with a unique zero-length sentinel."""
    for batch in batches.rebatch_by_size(pages, "html"):
        tokens, lengths, token_counts = [], [], []
        for page_hash, markup in zip(
            batch["page"].to_pylist(), batch["html"].to_pylist()
        ):
            blocks = extract_text_blocks(markup)
            for block in blocks:
                tagged_text = f"{block.context.tag} {block.text}"
                tokens.append(xxhash.xxh3_64_intdigest(tagged_text.encode()))
                lengths.append(min(min_length, 2 + block.text.count(" ")))
            tokens.append(page_hash % 2**64)
            lengths.append(0)
            token_counts.append(len(blocks) + 1)
        streams = [
            np.array(tokens, np.uint64).view(np.int64),
            np.array(lengths, np.int32),
        ]
        columns = [
            batch["host"],
            batch["page"],
            *(batches.to_list_array(s, token_counts) for s in streams),
        ]
        yield pa.record_batch(columns, ["host", "page", "tokens", "lengths"])


def _find_long_substrings(
    pages: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row per interval of a slice's suffix array whose common prefix meets ``min_length``."""
    for batch in batches.rebatch_by_key(pages, "slice"):
        tokens = batch["tokens"].flatten().to_numpy().view(np.uint64)
        token_counts = batch["tokens"].value_lengths().to_numpy()
        offsets = batches.lengths_to_offsets(token_counts)
        row_ids = batches.lengths_to_parent_indices(token_counts)
        cumulative_lengths = batches.lengths_to_offsets(
            batch["lengths"].flatten().to_numpy()
        )
        ends = np.searchsorted(cumulative_lengths, cumulative_lengths[:-1] + min_length)
        starts = np.flatnonzero(ends < offsets[row_ids + 1])

        slice_ids = np.cumsum(batches.run_start_mask(batch["slice"].to_numpy()))
        first_token_ranks = np.unique(tokens[starts], return_inverse=True)[1]
        buckets = slice_ids[row_ids[starts]] * len(tokens) + first_token_ranks
        order, lcp = SuffixSorter(tokens, min_length).sort(starts, buckets)
        starts = starts[order]
        row_ids = row_ids[starts]
        lengths = (ends[starts] - starts).astype(np.int32)
        is_interval_start = lcp < lengths
        interval_ids = np.cumsum(is_interval_start) - 1
        interval_starts = np.flatnonzero(is_interval_start)
        distinct_pages = np.bincount(
            np.unique(interval_ids * len(batch) + row_ids) // len(batch)
        )

        occurrences = [
            batch["page"].take(row_ids),
            (starts - offsets[row_ids]).astype(np.int32),
        ]
        occurrences = pa.StructArray.from_arrays(occurrences, ["page", "start"])
        digests = PrefixHashes(tokens).between(
            starts[interval_starts], ends[starts[interval_starts]]
        )
        intervals = {
            "host": batch["host"].take(row_ids[interval_starts]),
            "substring": digests.view(np.int64),
            "pages": distinct_pages,
            "length": lengths[interval_starts],
            "places": batches.to_list_array(
                occurrences, np.diff(interval_starts, append=len(starts))
            ),
        }
        # A substring found on only one page in this slice may still occur in another slice.
        has_other_slices = batch["slices"].to_numpy()[row_ids[interval_starts]] > 1
        yield pa.record_batch(intervals).filter((distinct_pages > 1) | has_other_slices)
