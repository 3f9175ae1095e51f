"""Sample tokenizations of texts from a lattice of vocabulary pieces.

Positions are byte offsets, and processing is vectorized across many texts with NumPy. The lattice stores one
id per position: the longest piece that ends there. All other pieces that end there are its suffixes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

_NONE = -1
# The lattice uses about 100 bytes of memory per position, so it is built in chunks of about this many positions.
_LOT_BYTES = 512 << 10
# Segments longer than this are too rare to benefit from vectorization.
_LONG_STRETCH_BYTES = 128


class Lattice:
    """A tokenization lattice over pieces and their log-weights, indexed by id. Empty pieces are never used.

    Every single byte must be a piece. Among duplicate pieces, the one with the highest weight is used.
    """

    def __init__(self, pieces: Sequence[bytes], log_weights: np.ndarray):
        self._log_weights = log_weights
        self._lengths = np.array([len(piece) for piece in pieces])
        ids = {
            pieces[piece_id]: piece_id
            for piece_id in np.argsort(log_weights).tolist()
            if pieces[piece_id]
        }
        suffixes = sorted(
            {piece[start:] for piece in ids for start in range(len(piece) + 1)}, key=len
        )
        nodes = {suffix: node for node, suffix in enumerate(suffixes)}

        # Trie of the reversed pieces. Node 0 is the root and also the sentinel for a missing child.
        self._children = np.zeros(len(nodes) << 8, np.min_scalar_type(len(nodes)))
        self._children[
            [nodes[suffix[1:]] << 8 | suffix[0] for suffix in suffixes[1:]]
        ] = np.arange(1, len(nodes))
        longest = {b"": _NONE}
        for suffix in suffixes[1:]:
            longest[suffix] = ids.get(suffix, longest[suffix[1:]])
        self._longest_at_node = np.array([longest[suffix] for suffix in suffixes])
        self._next_shorter = np.array([longest[piece[1:]] for piece in pieces])
        self._is_within_a_piece = np.zeros((256, 256), bool)
        for first, second in {suffix[:2] for suffix in suffixes if len(suffix) > 1}:
            self._is_within_a_piece[first, second] = True

    def sample(
        self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a tokenization of each text with probability proportional to the product of its piece weights.

        Text i is ``data[offsets[i]:offsets[i + 1]]``, and its tokenization depends only on its bytes and its seed.
        Returns the concatenated piece ids and their offsets: the start of each text's ids, then the total count.
        """
        sampled = np.empty(len(data), np.int32)
        for start, end in pairwise([0, *self._lot_edges(data), len(data)]):
            text_indices = np.repeat(
                np.arange(len(seeds)), np.diff(offsets.clip(start, end))
            )
            prefix_lengths = np.arange(start + 1, end + 1) - offsets[text_indices]
            sampled[start:end] = self._sample_lot(
                data[start:end], seeds[text_indices], prefix_lengths
            )
        last_bytes = np.flatnonzero(sampled != _NONE)
        return sampled[last_bytes], np.searchsorted(last_bytes, offsets)

    def _lot_edges(self, data: np.ndarray) -> Iterator[int]:
        """Yield roughly evenly spaced chunk boundaries, each between two bytes that are never adjacent in a piece."""
        for start in range(_LOT_BYTES, len(data), _LOT_BYTES):
            lookahead = data[start - 1 : start + _LOT_BYTES]
            yield from start + np.flatnonzero(
                ~self._is_within_a_piece[lookahead[:-1], lookahead[1:]]
            )[:1]

    def _sample_lot(
        self, data: np.ndarray, seeds: np.ndarray, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        """Sample one chunk, returning the id of the sampled piece that ends at each byte, or ``_NONE``."""
        longest = self._longest_pieces(
            data, np.minimum(prefix_lengths, np.arange(1, len(data) + 1))
        )

        # Split at boundaries that no piece spans. The resulting segments, mostly words, are independent.
        first_bytes = np.arange(1, len(data) + 1) - self._lengths[longest]
        starts = np.flatnonzero(
            np.minimum.accumulate(first_bytes[::-1])[::-1] == np.arange(len(data))
        )
        ends = np.append(starts[1:], len(data))[: len(starts)]
        sampled = np.full(len(data), _NONE, np.int32)
        is_long = ends - starts > _LONG_STRETCH_BYTES
        for segment in map(slice, starts[is_long], ends[is_long]):
            sampled[segment] = self._sample_alone(
                longest[segment], _uniform(seeds[segment], prefix_lengths[segment])
            )

        starts, ends = starts[~is_long], ends[~is_long]
        log_before, log_through = self._filter_forward(longest, starts, ends)
        while len(ends):
            last = ends - 1
            draws = _uniform(seeds[last], prefix_lengths[last])
            pieces = sampled[last] = self._draw_last_piece(
                longest[last], ends, draws, log_before, log_through[last]
            )
            ends = ends - self._lengths[pieces]
            starts, ends = starts[ends > starts], ends[ends > starts]
        return sampled

    def _sample_alone(self, longest: np.ndarray, draws: np.ndarray) -> list[int]:
        """Sample one segment byte by byte, with the same result as the vectorized path."""
        candidates = {
            piece: list(self._with_suffixes(piece))
            for piece in np.unique(longest).tolist()
        }
        log_through = [0.0]
        for piece in longest.tolist():
            scores = [
                log_through[-length] + log_weight
                for _, length, log_weight in candidates[piece]
            ]
            max_score = max(scores)
            log_through.append(
                max_score
                + math.log(sum([math.exp(score - max_score) for score in scores]))
            )

        sampled = [_NONE] * len(longest)
        end = len(longest)
        while end:
            draw = draws[end - 1]
            for piece, length, log_weight in candidates[longest[end - 1]]:
                draw -= math.exp(
                    log_through[end - length] + log_weight - log_through[end]
                )
                if draw < 0:
                    break
            sampled[end - 1] = piece
            end -= length
        return sampled

    def _with_suffixes(self, piece: int) -> Iterator[tuple[int, int, float]]:
        while piece != _NONE:
            yield piece, int(self._lengths[piece]), float(self._log_weights[piece])
            piece = int(self._next_shorter[piece])

    def _longest_pieces(
        self, data: np.ndarray, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the longest piece that ends at each byte without crossing a text boundary."""
        deepest = nodes = self._children[data].astype(np.intp)
        positions, depth = np.arange(len(data)), 1
        while len(positions):
            nodes = self._children[nodes << 8 | data[positions - depth]]
            active = np.flatnonzero((nodes != 0) & (prefix_lengths[positions] > depth))
            positions = positions[active]
            nodes = nodes[active].astype(np.intp)
            depth = depth + 1
            deepest[positions] = nodes
        return self._longest_at_node[deepest]

    def _filter_forward(
        self, longest: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward algorithm on each segment.

        Returns the log total weight of all paths from the segment start to each byte, excluding and including it.
        """
        log_before = np.zeros(len(longest))
        log_through = np.zeros(len(longest))
        positions = starts
        while len(positions):
            pieces = longest[positions]
            piece_ends = positions + 1
            totals = self._log_weight_via(pieces, piece_ends, log_before)
            rows = np.arange(len(positions))
            while len(
                remaining := np.flatnonzero(
                    (pieces := self._next_shorter[pieces]) != _NONE
                )
            ):
                rows, pieces = rows[remaining], pieces[remaining]
                totals[rows] = np.logaddexp(
                    totals[rows],
                    self._log_weight_via(pieces, piece_ends[rows], log_before),
                )
            log_through[positions] = totals
            active = np.flatnonzero(piece_ends < ends)
            positions, ends = piece_ends[active], ends[active]
            log_before[positions] = totals[active]
        return log_before, log_through

    def _draw_last_piece(
        self,
        pieces: np.ndarray,
        ends: np.ndarray,
        draws: np.ndarray,
        log_before: np.ndarray,
        log_totals: np.ndarray,
    ) -> np.ndarray:
        """Choose the piece at each end position by inverse CDF sampling, trying candidates from longest to shortest."""
        rows = np.flatnonzero(self._next_shorter[pieces] != _NONE)
        while len(rows):
            draws[rows] -= np.exp(
                self._log_weight_via(pieces[rows], ends[rows], log_before)
                - log_totals[rows]
            )
            rows = rows[draws[rows] >= 0]
            pieces[rows] = self._next_shorter[pieces[rows]]
            rows = rows[self._next_shorter[pieces[rows]] != _NONE]
        return pieces

    def _log_weight_via(
        self, pieces: np.ndarray, ends: np.ndarray, log_before: np.ndarray
    ) -> np.ndarray:
        return log_before[ends - self._lengths[pieces]] + self._log_weights[pieces]


def _uniform(seeds: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Return the uniform value in [0, 1) that SplitMix64 generates for each seed and step."""
    state = seeds.astype(np.uint64) + steps.astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return ((state ^ state >> 31) >> 11) * 2.0**-53
