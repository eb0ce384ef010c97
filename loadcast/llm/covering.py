"""Anchor points for joining 64-bit fingerprints by Hamming distance.

The anchors are the codewords of a Hamming code, whose covering radius is 1: every bit string has a
home anchor at most one bit away. Two strings within a threshold of each other are then both
within radius plus threshold of either home anchor, so replicating each string to all anchors in
that range co-locates every such pair (Afrati et al., "Fuzzy Joins Using MapReduce", 2012).

Over all 64 bits at threshold 4, that would take 130,000 copies. The bits are therefore split into
segments, each with its own code and a share of the threshold. By the pigeonhole principle, a pair
within the overall threshold is within the threshold of at least one segment, so no pair is missed.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import comb
from operator import xor

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bit_count,
    expr,
    get,
    shiftleft,
    shiftrightunsigned,
)

BITS = 64
COVERING_RADIUS = 1

# Maximum fingerprints per slice of an anchor. A task compares one slice with another.
SLICE_ROWS = 1 << 17

# Shuffling one row costs about as much as this many comparisons.
_COMPARISONS_PER_COPY = 1000

# Limits the size of the bit-flip lookup table embedded in the query plan.
_MAX_BALL = 10_000


@dataclass(frozen=True)
class Segment:
    """A range of ``width`` bits starting at bit ``shift``, used to match pairs at most ``threshold`` bits apart."""

    shift: int
    width: int
    threshold: int

    @property
    def check_bits(self) -> int:
        """The maximum number of parity checks for which a single bit flip can correct every syndrome."""
        return (self.width + 1).bit_length() - 1

    @property
    def ball(self) -> int:
        """The size of a Hamming ball whose radius is the covering radius plus the threshold."""
        return sum(
            comb(self.width, n_flips)
            for n_flips in range(COVERING_RADIUS + self.threshold + 1)
        )

    def anchor_size(self, n_fingerprints: int) -> float:
        """Return the expected number of fingerprints per anchor, assuming they are uniformly distributed."""
        return n_fingerprints * self.ball / 2**self.width

    def cost(self, n_fingerprints: int) -> float:
        """Estimate the shuffle and comparison cost per fingerprint, in comparisons. Each anchor slice needs a copy."""
        size = self.anchor_size(n_fingerprints)
        return (
            _COMPARISONS_PER_COPY
            * self.ball
            / 2**self.check_bits
            * max(size / SLICE_ROWS, 1)
            + size
        )

    def bits(self, fingerprint: Column) -> Column:
        """Extract this segment's bits from a fingerprint."""
        return shiftrightunsigned(
            shiftleft(fingerprint, BITS - self.shift - self.width), BITS - self.width
        )

    def flips_to_anchors(self, bits: Column) -> Column:
        """Return the XOR masks that map ``bits`` to each anchor in its Hamming ball, home anchor first."""
        masks = [[] for _ in range(2**self.check_bits)]
        for n_flips in range(COVERING_RADIUS + self.threshold + 1):
            for positions in combinations(range(self.width), n_flips):
                masks[reduce(xor, map(self._syndrome, positions), 0)].append(
                    f"{_mask(positions)}L"
                )
        by_syndrome = array(*(expr(f"array({', '.join(row)})") for row in masks))
        return get(
            by_syndrome,
            sum(
                self._parity(bits, check) * 2**check for check in range(self.check_bits)
            ),
        )

    def _syndrome(self, position: int) -> int:
        return position % (2**self.check_bits - 1) + 1

    def _parity(self, bits: Column, check: int) -> Column:
        positions = [
            position
            for position in range(self.width)
            if self._syndrome(position) >> check & 1
        ]
        return bit_count(bits.bitwiseAND(_mask(positions))) % 2


def build_covering(max_distance: int, n_segments: int) -> list[Segment]:
    """Build segments of near-equal width, such that exceeding every threshold takes ``max_distance`` + 1 bit flips."""
    widths = _split_evenly(BITS, n_segments)
    budgets = _split_evenly(max_distance + 1, n_segments)
    return [
        Segment(sum(widths[:i]), widths[i], budgets[i] - 1) for i in range(n_segments)
    ]


def choose_cheapest_covering(max_distance: int, n_fingerprints: int) -> list[Segment]:
    """Return the lowest-cost covering. Larger inputs get wider segments; all coverings find the same pairs."""
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {BITS // 2 - 1}")
    candidates = [
        build_covering(max_distance, n_segments)
        for n_segments in range(1, max_distance // 2 + 2)
    ]
    feasible = [segments for segments in candidates if segments[0].ball <= _MAX_BALL]
    return min(
        feasible,
        key=lambda segments: sum(segment.cost(n_fingerprints) for segment in segments),
    )


def _split_evenly(total: int, n_parts: int) -> list[int]:
    return [total // n_parts + (i < total % n_parts) for i in range(n_parts)]


def _mask(positions: list[int] | tuple[int, ...]) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return sum(
        -(2**position) if position == BITS - 1 else 2**position
        for position in positions
    )
