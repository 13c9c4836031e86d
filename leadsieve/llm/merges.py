"""Exact byte-pair encoding (BPE) of a word by dynamic programming over its prefixes.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*,
meaning that encoding the pair's text yields the same two tokens (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). Each prefix therefore has a unique last token: among the
tokens ending there, the one compatible with the last token of the preceding text. An automaton
lists the tokens that are suffixes of each prefix, and the last tokens serve as back-pointers for
reconstructing the encoding.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

# Size limit for each of the automaton transition cache and the pair compatibility cache.
_MAX_CACHE_SIZE = 300_000


class _SuffixAutomaton(dict):
    """Maps a state plus one symbol to the next state and the tokens that end there, longest first.

    A state is the longest suffix of the input so far that is a prefix of some token. Transitions
    are computed lazily and cached.
    """

    def __init__(self, tokens: Mapping[str, int]) -> None:
        self._tokens = tokens
        self._states = {
            token[:end] for token in tokens for end in range(len(token) + 1)
        }

    def __missing__(self, key: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        if len(self) > _MAX_CACHE_SIZE:
            self.clear()
        suffixes = [key[start:] for start in range(len(key) + 1)]
        state = next(suffix for suffix in suffixes if suffix in self._states)
        matches = (
            (self._tokens[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._tokens
        )
        transition = self[key] = (
            (state, tuple(matches)) if state == key else self[state]
        )
        return transition


class MergeTable:
    """A BPE encoder over the tokens reachable from a ranked list of merges.

    Args:
        alphabet: the token id of each initial single-character symbol.
        merges: the (left, right, merged) token ids of each merge, in rank order.
    """

    def __init__(
        self, alphabet: Mapping[str, int], merges: Iterable[tuple[int, int, int]]
    ) -> None:
        token_text = {token: symbol for symbol, token in alphabet.items()}
        self._origin = {token: (-1, token, token) for token in token_text}
        self._rank: dict[tuple[int, int], int] = {}
        for rank, (left, right, merged) in enumerate(merges):
            # Skip merges whose parts can never be adjacent, since they can never apply.
            if (
                left in token_text
                and right in token_text
                and self._are_compatible(left, right)
            ):
                token_text[merged] = token_text[left] + token_text[right]
                self._origin[merged] = rank, left, right
                self._rank[left, right] = rank

        self._automaton = _SuffixAutomaton(
            {symbols: token for token, symbols in token_text.items()}
        )
        self._verdicts: dict[int, bool] = {}

    def encode(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's token ids, equivalent to applying the merges in rank order.

        A prefix's last token doesn't depend on what follows it, so each word reuses the table
        entries for its common prefix with the previous word. Sorted input is therefore fastest.
        """
        automaton = self._automaton
        compatibility_cache = self._verdicts
        prev_word = ""
        # Per prefix: the automaton state, the last token, and the prefix length before that token.
        table = [("", -1, -1)]
        for word in words:
            end = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                end += 1
            del table[end + 1 :]
            state, prev_word = table[end][0], word
            for symbol in word[end:]:
                end += 1
                state, matches = automaton[state + symbol]
                for token, length in matches:
                    prev_token = table[end - length][1]
                    is_compatible = compatibility_cache.get(prev_token << 24 | token)
                    if is_compatible or (
                        is_compatible is None and self._judge(prev_token, token)
                    ):
                        table.append((state, token, end - length))
                        break
            tokens = []
            while end:
                _, token, end = table[end]
                tokens.append(token)
            yield tokens[::-1]

    def _judge(self, prev_token: int, token: int) -> bool:
        if len(self._verdicts) > _MAX_CACHE_SIZE:
            self._verdicts.clear()
        is_compatible = prev_token < 0 or self._are_compatible(prev_token, token)
        self._verdicts[prev_token << 24 | token] = is_compatible
        return is_compatible

    def _are_compatible(self, left: int, right: int) -> bool:
        """Undo merges at the boundary, latest first, checking that none across it applies sooner."""
        rank_limit = math.inf
        while self._rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origin[left]
            right_rank, right_head, _ = self._origin[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the one across the boundary wins a tie.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False
