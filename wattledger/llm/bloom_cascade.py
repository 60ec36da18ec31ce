"""Exact set membership without a join, from a cascade of Bloom filters.

The first level holds the listed keys. The second holds the keys of the universe that the first
wrongly accepts, the third the listed keys that the second wrongly accepts, and so on until a level
makes no mistake. Answers are exact for the keys of that universe, and for no others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.bits import build_bit_array
from wattledger.session import checkpoint_with_metrics

# Each probe halves a level's mistakes. More of them cost bits, but fewer levels cost fewer jobs.
_MIN_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    """One level. Its bits are a literal in the plans that use it."""

    bits: bytes
    n_probes: int
    seed: int

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, n_probes: int, seed: int) -> BloomFilter:
        """A filter of the column `key` that wrongly accepts about one in `2 ** n_probes`."""
        n_bytes = math.ceil(n_keys * n_probes / math.log(2) / 8)
        probes = _bit_positions(F.col("key"), n_probes, seed, n_bytes)
        bits = build_bit_array(
            keys.select(F.explode(probes).alias("position")), n_bytes
        )
        return cls(bits, n_probes, seed)

    def accepts(self, key: Column) -> Column:
        def is_set(position: Column) -> Column:
            byte = F.substring(
                F.lit(self.bits), F.shiftright(position, 3).cast("int") + 1, 1
            )
            return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1

        return F.forall(
            _bit_positions(key, self.n_probes, self.seed, len(self.bits)), is_set
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> BloomCascade:
        """The cascade that tells the `listed` keys from all others of the `universe`.

        Both have a non-null `key`, which may repeat. The first level is sized to let through about
        as many strangers as there are listed keys. So the universe is filtered but never shuffled,
        and the cascade takes under 16 bytes per listed key whatever the size of the universe.
        """
        inside, n_inside = _materialize_and_count(listed.select("key").distinct())
        if not n_inside:
            return cls(())
        n_probes = max(_MIN_PROBES, (universe.count() // n_inside).bit_length())
        levels = [BloomFilter.of(inside, n_inside, n_probes, seed=0)]
        accepted = (
            universe.select("key").filter(levels[0].accepts(F.col("key"))).distinct()
        )
        mistaken, n_mistaken = _materialize_and_count(accepted.subtract(inside))
        while n_mistaken:
            levels.append(
                BloomFilter.of(mistaken, n_mistaken, _MIN_PROBES, seed=len(levels))
            )
            outside, inside = inside, mistaken
            mistaken, n_mistaken = _materialize_and_count(
                outside.filter(levels[-1].accepts(F.col("key")))
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Whether `key` is listed, which is so if it passes an odd number of levels."""
        answer = F.lit(False)
        for level in reversed(self.levels):
            answer = level.accepts(key) & ~answer
        return answer


def _bit_positions(key: Column, n_probes: int, seed: int, n_bytes: int) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.lit(n_probes)),
        lambda probe: F.pmod(F.xxhash64(F.lit(seed), probe, key), F.lit(8 * n_bytes)),
    )


def _materialize_and_count(keys: DataFrame) -> tuple[DataFrame, int]:
    kept, found = checkpoint_with_metrics(keys, n_keys="count(*)")
    return kept, found["n_keys"]
