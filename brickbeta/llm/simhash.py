"""SimHash fingerprints (Charikar, 2002) and their multi-index search (Norouzi et al., 2012) as column expressions."""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    bit_get,
    concat,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

BITS = 64


def zero_votes() -> Column:
    return array_repeat(lit(0).cast("bigint"), BITS)


def add_votes(votes: Column, feature_hash: Column, weight: Column) -> Column:
    """Add the feature's weight to each bit's total where its hash has that bit set, and subtract it otherwise."""

    def update_total(total: Column, bit: Column) -> Column:
        return when(bit_get(feature_hash, bit) == 1, total + weight).otherwise(
            total - weight
        )

    return transform(votes, update_total)


def fingerprint(end_votes: Column, start_votes: Column) -> Column:
    """Compute the SimHash of the features added between two running totals."""
    bits = zip_with(
        end_votes, start_votes, lambda end, start: (end > start).cast("bigint")
    )
    return aggregate(
        bits, lit(0).cast("bigint"), lambda acc, bit: shiftleft(acc, 1).bitwiseOR(bit)
    )


@dataclass(frozen=True)
class HammingIndex:
    """Index for finding all fingerprints within Hamming distance ``radius`` of a query fingerprint.

    When split into ``n_blocks`` blocks, two such fingerprints differ in at most ``radius // n_blocks`` bits of some
    block. Each fingerprint is therefore indexed under all such block variants, and a query looks up its exact blocks.
    """

    radius: int = 17
    n_blocks: int = 6

    def __post_init__(self):
        if not 2 <= self.n_blocks <= BITS:
            raise ValueError(f"A fingerprint is cut into 2 to {BITS} blocks")

    def _bits(self, block: int) -> range:
        return range(BITS * block // self.n_blocks, BITS * (block + 1) // self.n_blocks)

    def _key(self, value: Column, block: int) -> Column:
        """Build a key with the block's value in the low 32 bits and its index in the high bits."""
        bits = self._bits(block)
        return shiftrightunsigned(value, bits.start).bitwiseAND(
            (1 << len(bits)) - 1
        ) + (block << 32)

    def _variants(self, value: Column, block: int) -> Column:
        masks = [1 << bit for bit in range(len(self._bits(block)))]
        flip_masks = [
            sum(subset)
            for n in range(self.radius // self.n_blocks + 1)
            for subset in combinations(masks, n)
        ]
        key = self._key(value, block)
        return transform(
            expr(f"array({', '.join(map(str, flip_masks))})"),
            lambda mask: key.bitwiseXOR(mask),
        )

    def filing_keys(self, value: Column) -> Column:
        return concat(*(self._variants(value, block) for block in range(self.n_blocks)))

    def lookup_keys(self, value: Column) -> Column:
        return array(*(self._key(value, block) for block in range(self.n_blocks)))

    def is_within_radius(self, a: Column, b: Column) -> Column:
        return bit_count(a.bitwiseXOR(b)) <= self.radius
