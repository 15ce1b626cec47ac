"""Vectorized byte-pair encoding (BPE) of word batches, using speculation and verification.

Applying merges pair by pair is slow, but verifying a result is fast: a token sequence is a word's encoding if and
only if every adjacent pair, encoded on its own, yields the same two tokens. Greedy longest match therefore proposes
a sequence, all pairs are verified at once, and only words with an invalid pair fall back to exact merging.

Words are concatenated in ``symbols``, an array of single-byte token ids, and delimited by ``offsets``. An encoding is
an array of the same size that holds each word's tokens, in order, within that word's span and -1 elsewhere.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np

MAX_TOKENS = 1 << 18

_FIELD_BITS = 21
_MISSING = (1 << _FIELD_BITS) - 1
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Vectorized passes are only efficient while many words are active, so cap the symbols they process per word.
_SEGMENT_LENGTH = 48


class _PairHashTable:
    """Linear-probing hash table that maps pairs of small integers to small integers, with vectorized lookups."""

    def __init__(self, entries: Mapping[tuple[int, int], int]):
        self._bits = len(entries).bit_length() + 2
        keys = np.array(
            [first << _FIELD_BITS | second for first, second in entries], np.int64
        )
        cells = keys << _FIELD_BITS | np.fromiter(entries.values(), np.int64)
        self._cells = np.full((1 << self._bits) + len(entries), -1)
        slots = self._slots(keys)
        while len(slots):
            is_empty = self._cells[slots] < 0
            self._cells[slots[is_empty]] = cells[is_empty]
            collided = self._cells[slots] != cells
            slots = slots[collided] + 1
            cells = cells[collided]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or ``_MISSING`` (greater than any stored value) if it is absent."""
        keys = (first.astype(np.int64) << _FIELD_BITS | second).ravel()
        slots = self._slots(keys)
        cells = self._cells.take(slots)
        pending = np.flatnonzero((cells >> _FIELD_BITS != keys) & (cells >= 0))
        while len(pending):
            slots[pending] += 1
            cells[pending] = probed = self._cells.take(slots[pending])
            pending = pending[(probed >> _FIELD_BITS != keys[pending]) & (probed >= 0)]
        return (cells & _MISSING).astype(np.int32).reshape(first.shape)


class Merges:
    """BPE merge table. ``rules`` are ``left, right, merged`` ids in rank order; ``atomic_words`` are never split."""

    def __init__(
        self,
        rules: Sequence[tuple[int, int, int]],
        size: int,
        atomic_words: Mapping[tuple[int, ...], int],
    ):
        left, right, self._merged = np.array(rules, np.int32).reshape(-1, 3).T.copy()
        ranks = np.arange(len(rules))
        self._size = size
        self._rank_by_pair = {rule[:2]: rank for rank, rule in enumerate(rules)}
        self._ranks = _PairHashTable(self._rank_by_pair)
        # The rank and operands of the merge that produced each token; single-byte tokens have rank -1.
        self._made, self._left, self._right = np.full((3, size), -1, np.int32)
        (
            self._made[self._merged],
            self._left[self._merged],
            self._right[self._merged],
        ) = (ranks, left, right)
        if (self._made[self._merged] != ranks).any() or (
            self._made[[left, right]] >= ranks
        ).any():
            raise ValueError(
                "Each token must be made by one merge, after the merges that make its parts."
            )

        # A token is unreachable if its own bytes do not merge into it. It is in no encoding, so never propose it.
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._made < 0).tolist()
        }
        for (first, second, token), is_valid in zip(
            rules, self.stay_apart(left, right, ranks).tolist()
        ):
            if is_valid and first in token_symbols and second in token_symbols:
                token_symbols[token] = token_symbols[first] + token_symbols[second]
        self._trie = self._build_trie(
            {symbols: token for token, symbols in token_symbols.items()}
            | dict(atomic_words)
        )

    def _build_trie(self, tokens: dict[tuple[int, ...], int]) -> _PairHashTable:
        """Build the ``(node, symbol) -> child`` table. Terminal nodes use their token id; others get higher ids."""
        nodes, transitions = dict(tokens), {}
        for symbols, node in tokens.items():
            while len(symbols) > 1:
                next_id = self._size + len(nodes)
                parent = nodes.setdefault(symbols[:-1], next_id)
                transitions[parent, symbols[-1]] = node
                symbols = symbols[:-1] if parent == next_id else ()
                node = parent
        if self._size + len(nodes) >= _MISSING:
            raise ValueError("The vocabulary is too large.")
        return _PairHashTable(transitions)

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the greedy longest-match encoding. Long words are split into segments matched in parallel."""
        encoding = np.full_like(symbols, -1)
        starts = np.flatnonzero(
            (np.arange(len(symbols)) - offsets[:-1].repeat(np.diff(offsets)))
            % _SEGMENT_LENGTH
            == 0
        )
        ends = np.append(starts, len(symbols))[1:]
        while len(starts):
            matches, match_ends = symbols[starts], starts + 1
            active = np.arange(len(starts))
            nodes = matches
            pos = match_ends
            while len(active):
                nodes = self._trie.get(nodes, symbols.take(pos, mode="clip"))
                remaining = np.flatnonzero((nodes != _MISSING) & (pos < ends[active]))
                active = active[remaining]
                nodes = nodes[remaining]
                pos = pos[remaining] + 1
                terminal = np.flatnonzero(nodes < self._size)
                matches[active[terminal]], match_ends[active[terminal]] = (
                    nodes[terminal],
                    pos[terminal],
                )
            encoding[starts] = matches
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        return encoding

    def stay_apart(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _MISSING,
    ) -> np.ndarray:
        """Return a mask of adjacent token pairs whose boundary is not crossed by any merge below ``rank_limit``.

        The merges that produced the two tokens are undone in reverse order, which visits every intermediate pair at
        the boundary. No such pair may take priority over the merge that consumed one of its tokens.
        """
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crossed = self._ranks.get(left, right) < rank_limit
            is_valid[pending[crossed]] = False
            remaining = np.flatnonzero(
                ~crossed
                & (np.maximum(self._made.take(left), self._made.take(right)) >= 0)
            )
            pending = pending[remaining]
            left = left[remaining]
            right = right[remaining]
            # Merges of equal rank are applied left to right.
            left_rank = self._made.take(left)
            right_rank = self._made.take(right)
            undo_left = left_rank > right_rank
            rank_limit = np.maximum(left_rank, right_rank + 1)
            left = np.where(undo_left, self._right.take(left), left)
            right = np.where(undo_left, right, self._left.take(right))
        return is_valid

    def failing_words(self, encoding: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the words in which an adjacent token pair fails verification."""
        is_invalid = np.zeros(len(offsets) - 1, bool)
        positions = np.flatnonzero(encoding >= 0)
        tokens = encoding[positions]
        word_ids = np.arange(len(is_invalid)).repeat(np.diff(offsets))[positions]
        boundaries = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        is_invalid[
            word_ids[
                boundaries[~self.stay_apart(tokens[boundaries], tokens[boundaries + 1])]
            ]
        ] = True
        return is_invalid

    def _merge_together(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        encoding: np.ndarray,
    ) -> None:
        """Apply exact BPE to short words, stored as matrix rows padded on both sides with a non-merging sentinel.

        Each pass applies every row's lowest-rank merge, shrinking the matrix so the next shorter words can be added.
        """
        max_len = lengths.max(initial=0)
        row_starts = starts[:0]
        tokens = np.empty((0, max_len + 2), np.int32)
        ranks = np.empty((0, max_len + 1), np.int32)
        for width in range(max_len, 0, -1):
            new_starts = starts[lengths == width]
            new_rows = np.full((len(new_starts), width + 2), self._size, np.int32)
            new_rows[:, 1:-1] = symbols[new_starts[:, None] + np.arange(width)]
            row_starts = np.append(row_starts, new_starts)
            tokens = np.vstack([tokens, new_rows])
            ranks = np.vstack(
                [ranks, self._ranks.get(new_rows[:, :-1], new_rows[:, 1:])]
            )

            pos = ranks.argmin(axis=1)
            done = np.flatnonzero(pos == 0)
            active = np.flatnonzero(pos)
            encoding[row_starts[done, None] + np.arange(width)] = tokens[done, 1:-1]
            row_starts = row_starts[active]
            pos = pos[active]
            rows = np.arange(len(active))
            tokens = np.delete(
                tokens.take(active, axis=0), rows * (width + 2) + pos
            ).reshape(-1, width + 1)
            ranks, merged = ranks.take(active, axis=0), self._merged.take(
                ranks[active, pos]
            )
            ranks = np.delete(ranks, rows * (width + 1) + pos).reshape(-1, width)
            tokens[rows, pos] = merged
            ranks[rows, pos - 1] = self._ranks.get(tokens[rows, pos - 1], merged)
            ranks[rows, pos] = self._ranks.get(merged, tokens[rows, pos + 1])

    def _merge_alone(self, symbols: list[int]) -> list[int]:
        """Apply exact BPE to one word, marking consumed symbols with -1. Uses a heap to run in near-linear time."""
        tokens = [*symbols, -1]
        get_rank = self._rank_by_pair.get
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 2))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(tokens, tokens[1:])))
            if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank((tokens[pos], tokens[right_pos])) != rank:
                continue
            tokens[pos], tokens[right_pos] = self._merged.item(rank), -1
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for first, second in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank((tokens[first], tokens[second]))) is not None:
                    heapq.heappush(heap, (rank, first))
        return tokens[:-1]

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact BPE encoding of every word."""
        encoding = self.propose(symbols, offsets)
        is_invalid = self.failing_words(encoding, offsets)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        encoding[is_invalid.repeat(lengths)] = -1
        batch_mask = is_invalid & (lengths <= _SEGMENT_LENGTH)
        self._merge_together(symbols, starts[batch_mask], lengths[batch_mask], encoding)
        for word_id in np.flatnonzero(is_invalid & ~batch_mask):
            span = slice(offsets[word_id], offsets[word_id + 1])
            encoding[span] = self._merge_alone(symbols[span].tolist())
        return encoding
