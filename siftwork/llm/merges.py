"""Vectorized byte-pair encoding of word batches, using speculative tokenization and verification.

A token sequence is the encoding of a word if and only if every token encodes to itself and every adjacent pair,
encoded together, yields the same two tokens. A cheap greedy tokenization can therefore be verified pair by pair,
and only words that fail verification fall back to the full merge algorithm.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np

from siftwork.llm.arrays import counts_to_offsets

MISSING_SENTINEL = np.iinfo(np.int32).max


class _PairHashTable:
    """A map from integer pairs to integers that supports vectorized lookups."""

    def __init__(self, entries: Mapping[tuple[int, int], int]):
        keys = np.array(
            [
                *(first << 32 | second for first, second in entries),
                np.iinfo(np.int64).max,
            ]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = np.array([*entries.values(), MISSING_SENTINEL])[order]

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._values[indices], MISSING_SENTINEL
        )


class MergeTable:
    """A BPE model. `end_of_word` is an optional suffix that marks the last character of a word."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word: str = "",
    ):
        pairs = [(vocabulary[left], vocabulary[right]) for left, right in merges]
        self._rank = {pair: rank for rank, pair in enumerate(pairs)}
        self._ranks = _PairHashTable(self._rank)
        self._made = [vocabulary[left + right] for left, right in merges]

        alphabet = [token for token in vocabulary if len(token) == 1]
        self._inner, self._final = np.zeros((2, max(map(ord, alphabet)) + 1), np.int32)
        for char in alphabet:
            self._inner[ord(char)], self._final[ord(char)] = (
                vocabulary[char],
                vocabulary[char + end_of_word],
            )
        symbols = {
            vocabulary[char + suffix]
            for char in alphabet
            for suffix in ("", end_of_word)
        }

        # Record the rank and operands of the first merge that produces each token. Single characters keep -1.
        self._birth, self._left, self._right = np.full(
            (3, max(vocabulary.values()) + 1), -1
        )
        known_tokens, merged_tokens = set(symbols), []
        for rank, ((left, right), token) in enumerate(zip(pairs, self._made)):
            if (
                token not in known_tokens
                and left in known_tokens
                and right in known_tokens
                and self._rank[left, right] == rank
            ):
                self._birth[token], self._left[token], self._right[token] = (
                    rank,
                    left,
                    right,
                )
                known_tokens.add(token)
                merged_tokens.append(token)
        self._build_trie(symbols, np.array(merged_tokens, np.int64))

    def _build_trie(self, symbols: set[int], merged_tokens: np.ndarray) -> None:
        """Build a trie over the symbol sequences of tokens that encode to themselves."""
        token_symbols = {symbol: (symbol,) for symbol in symbols}
        valid_tokens = merged_tokens[
            self.compatible(
                self._left[merged_tokens],
                self._right[merged_tokens],
                self._birth[merged_tokens],
            )
        ]
        for token, left, right in zip(
            valid_tokens.tolist(),
            self._left[valid_tokens].tolist(),
            self._right[valid_tokens].tolist(),
        ):
            if left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]

        # Single-symbol nodes reuse the symbol's id; ids of deeper nodes start after the vocabulary.
        edges, node_to_token = {}, {}
        for token, (node, *rest) in token_symbols.items():
            for symbol in rest:
                node = edges.setdefault((node, symbol), len(self._birth) + len(edges))
            node_to_token[node] = token
        self._edges = _PairHashTable(edges)
        self._token_at = np.full(len(self._birth) + len(edges), -1, np.int32)
        self._token_at[list(node_to_token)] = list(node_to_token.values())

    def encode(self, words: Sequence[str]) -> list[list[int]]:
        """Return the token ids of each word. All characters must be in the vocabulary."""
        symbols, offsets = self.spell(words)
        tokens, word_indices = self.propose(symbols, offsets)
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        is_valid = self.compatible(
            tokens[pair_starts],
            tokens[pair_starts + 1],
            np.full(len(pair_starts), MISSING_SENTINEL),
        )
        failed_words = set(word_indices[pair_starts[~is_valid]].tolist())

        token_offsets = np.searchsorted(word_indices, np.arange(len(offsets))).tolist()
        tokens, symbols, offsets = tokens.tolist(), symbols.tolist(), offsets.tolist()
        return [
            (
                self.merge(symbols[offsets[word_idx] : offsets[word_idx + 1]])
                if word_idx in failed_words
                else tokens[token_offsets[word_idx] : token_offsets[word_idx + 1]]
            )
            for word_idx in range(len(words))
        ]

    def spell(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol id of every character, and the word offsets. Words must be non-empty."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = counts_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self._inner[code_points]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final[code_points[last_indices]]
        return symbols, offsets

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize by greedy longest match; return the tokens and the word index of each."""
        word_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        remaining_lengths = offsets[word_indices + 1] - np.arange(len(symbols))
        longest_matches = symbols.copy()
        match_lengths = np.ones(len(symbols), np.int64)
        starts = np.arange(len(symbols))
        nodes = symbols
        depth = 1
        while len(starts):
            in_bounds = remaining_lengths[starts] > depth
            starts, nodes = starts[in_bounds], self._edges.get(
                nodes[in_bounds], symbols[starts[in_bounds] + depth]
            )
            starts = starts[nodes != MISSING_SENTINEL]
            nodes = nodes[nodes != MISSING_SENTINEL]
            depth = depth + 1
            tokens = self._token_at[nodes]
            longest_matches[starts[tokens >= 0]], match_lengths[starts[tokens >= 0]] = (
                tokens[tokens >= 0],
                depth,
            )

        token_starts = []
        position = 0
        steps = match_lengths.tolist()
        while position < len(steps):
            token_starts.append(position)
            position += steps[position]
        token_starts = np.array(token_starts, np.int64)
        return longest_matches[token_starts], word_indices[token_starts]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge ranked below `rank_limit`.

        Merges are undone in reverse order. Each step exposes an earlier pair at the boundary, which must not
        take priority over the merge just undone. Ties in rank go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending_indices = np.arange(len(left))
        while len(pending_indices):
            crosses_boundary = self._ranks.get(left, right) < rank_limit
            is_compatible[pending_indices[crosses_boundary]] = False
            is_pending = ~crosses_boundary & (
                (self._birth[left] >= 0) | (self._birth[right] >= 0)
            )
            pending_indices = pending_indices[is_pending]
            left = left[is_pending]
            right = right[is_pending]
            left_is_later = self._birth[left] > self._birth[right]
            rank_limit = np.where(
                left_is_later, self._birth[left], self._birth[right] + 1
            )
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return is_compatible

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to one word in rank order, in O(n log n) time."""
        get_rank = self._rank.get
        tokens = [None, *symbols, None]
        prev_links = list(range(-1, len(tokens)))
        next_links = list(range(1, len(tokens) + 1))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(tokens, symbols)))
            if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_links[pos]
            if get_rank((tokens[pos], tokens[right_pos])) != rank:
                continue
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            token = tokens[pos] = self._made[rank]
            tokens[right_pos], next_links[pos], prev_links[next_pos] = (
                None,
                next_pos,
                pos,
            )
            if (rank := get_rank((tokens[prev_pos], token))) is not None:
                heapq.heappush(heap, (rank, prev_pos))
            if (rank := get_rank((token, tokens[next_pos]))) is not None:
                heapq.heappush(heap, (rank, pos))
        return [token for token in tokens if token is not None]
