"""Covering codes whose codewords (anchors) serve as join keys for similar 64-bit fingerprints.

Every bit string is within the covering radius of its nearest codeword. Any string within Hamming distance
d of it is within that radius plus d of the same codeword. So if each string probes all codewords in that
range, every similar pair matches on the nearest codeword of either string.

A single code over all 64 bits would need tens of thousands of probes for a distance of 4. Instead,
fingerprints are split into a few fields, each with its own code, and the distance is divided among them
so that a similar pair is within the threshold of at least one field.

Afrati, Das Sarma, Menestrina, Parameswaran and Ullman, "Fuzzy joins using MapReduce", 2012.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise
from operator import xor

from pyspark.sql import Column
from pyspark.sql import functions as F

from spikewatch.llm.expressions import nested_literal

COVERING_RADIUS = 1
# Shuffling a row costs about as much as this many comparisons.
_COMPARISONS_PER_PROBE = 200


@dataclass(frozen=True)
class FieldCode:
    """A lengthened Hamming code over ``n_bits`` from ``first_bit``, for pairs within ``distance`` in that field."""

    first_bit: int
    n_bits: int
    distance: int

    @property
    def n_checks(self) -> int:
        return (self.n_bits + 1).bit_length() - 1

    @property
    def n_anchors(self) -> int:
        return 2 ** (self.n_bits - self.n_checks)

    @property
    def mean_visits(self) -> float:
        radius = COVERING_RADIUS + self.distance
        return (
            sum(math.comb(self.n_bits, n_flips) for n_flips in range(radius + 1))
            / 2**self.n_checks
        )

    def home(self, fingerprint: Column) -> Column:
        """Return the nearest codeword."""
        return self._anchors(fingerprint, COVERING_RADIUS)[0]

    def visits(self, fingerprint: Column) -> Column:
        """Return the codewords to probe: all those within the covering radius plus ``distance``."""
        return self._anchors(fingerprint, COVERING_RADIUS + self.distance)

    def _anchors(self, fingerprint: Column, radius: int) -> Column:
        """Return the codewords within ``radius``, nearest first, tagged with their field.

        A set of bit flips produces a codeword if it cancels the syndrome.
        """
        # Every nonzero syndrome corresponds to some bit, which makes the covering radius 1.
        syndromes = [bit % (2**self.n_checks - 1) + 1 for bit in range(self.n_bits)]
        flips: list[list[int]] = [[] for _ in range(2**self.n_checks)]
        for n_flips in range(radius + 1):
            for bits in combinations(range(self.n_bits), n_flips):
                flips[reduce(xor, (syndromes[bit] for bit in bits), 0)].append(
                    sum(1 << bit for bit in bits)
                )

        field = F.shiftrightunsigned(fingerprint, self.first_bit).bitwiseAND(
            2**self.n_bits - 1
        )
        parity_masks = [
            sum((s >> i & 1) << bit for bit, s in enumerate(syndromes))
            for i in range(self.n_checks)
        ]
        syndrome = sum(
            F.bit_count(field.bitwiseAND(mask)) % 2 * 2**i
            for i, mask in enumerate(parity_masks)
        )
        tagged = field.bitwiseOR(self.first_bit << 32)
        return F.transform(
            nested_literal(flips, "array<array<long>>")[syndrome],
            lambda mask: tagged.bitwiseXOR(mask),
        )


def build_field_codes(max_distance: int, n_fields: int) -> list[FieldCode]:
    """Build codes for two or more fields of near-equal width.

    A pair that exceeds the distance threshold of every field also exceeds ``max_distance``.
    """
    bounds = [64 * field // n_fields for field in range(n_fields + 1)]
    distances = [(max_distance - field) // n_fields for field in range(n_fields)]
    return [
        FieldCode(start, end - start, d)
        for (start, end), d in zip(pairwise(bounds), distances)
        if d >= 0
    ]


def choose_field_codes(max_distance: int, n_fingerprints: int) -> list[FieldCode]:
    """Choose the field layout with the lowest estimated join cost.

    Wider fields need more probes but cause fewer random collisions, which pays off on large inputs.
    """

    def estimate_cost(codes: list[FieldCode]) -> float:
        return sum(
            code.mean_visits
            * (_COMPARISONS_PER_PROBE + n_fingerprints / code.n_anchors)
            for code in codes
        )

    return min(
        (build_field_codes(max_distance, n_fields) for n_fields in (2, 3)),
        key=estimate_cost,
    )
