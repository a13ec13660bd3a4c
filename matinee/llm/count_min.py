"""A count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus.

A fixed-size sketch saturates, and a large enough one cannot be broadcast, so the sketch is sharded.
A key's hash selects a shard, and its low 32 bits address one counter in each row of that shard.
Each block builds a local sketch of its keys. Local sketches are sparse, so they are shuffled as
(address, count) entries. Each shard sums the local sketches, and each block receives the part of
the merged sketch that covers its own keys.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from matinee.llm.arrays import splitmix64
from matinee.llm.blocks import BlockPartitions, ShardResponses, assign_shards

_ENTRY_DTYPE = np.dtype([("address", "<u4"), ("count", "<u2")])


@dataclass(frozen=True)
class CountMin:
    """Sketch configuration. Counts saturate at `ceiling` and are never underestimated up to that limit."""

    n_shards: int
    ceiling: int = 65535
    depth: int = 3
    counters_per_key: int = 4

    def sketch(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build the local sketch of one block's keys and return (shard IDs, entries)."""
        cells, counts = np.unique(self._cells(hashes), return_counts=True)
        entries = np.empty(len(cells), _ENTRY_DTYPE)
        entries["address"], entries["count"] = cells & 0xFFFFFFFF, np.minimum(
            counts, self.ceiling
        )
        return cells >> 32, entries

    def merge(self, entries: np.ndarray) -> np.ndarray:
        """Sum all blocks' entries for one shard and return the minimum counter for each entry."""
        width = np.uint64(self.counters_per_key * len(entries))
        addresses = entries["address"].astype(np.uint64)
        counts = entries["count"].astype(np.float64)
        estimates = np.full(len(entries), float(self.ceiling))
        for row in range(self.depth):
            columns = assign_shards(splitmix64(addresses + (row << 32)), width).view(
                np.int64
            )
            np.minimum(estimates, np.bincount(columns, counts)[columns], out=estimates)
        return estimates

    def look_up(self, hashes: np.ndarray, merged_counts: np.ndarray) -> np.ndarray:
        """Return the estimated count of each key a block sketched, given its part of the merged sketch."""
        return merged_counts[np.unique(self._cells(hashes), return_inverse=True)[1]]

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return assign_shards(hashes, self.n_shards) << 32 | hashes & 0xFFFFFFFF


def build_merged_sketch(
    blocks: BlockPartitions,
    count_min: CountMin,
    hash_fn: Callable[..., np.ndarray],
    knowing: tuple[ShardResponses, ...] = (),
) -> ShardResponses:
    """Sketch the hashes returned by `hash_fn(rows, *responses)` for each block and merge the sketches."""
    return blocks.ask(
        lambda *args: count_min.sketch(hash_fn(*args)),
        _ENTRY_DTYPE,
        count_min.merge,
        np.uint16,
        knowing,
    )
