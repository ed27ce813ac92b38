"""Minimal perfect hashing using the hash-and-displace algorithm.

Keys are hashed into buckets with an average size of two. Each bucket stores a pilot value that maps its
keys to free slots; a single-key bucket encodes its slot directly. ``n`` keys therefore fill exactly ``n``
slots, and a lookup reads one pilot. See Belazzougui et al., "Hash, displace, and compress" (2009).
"""

from itertools import count

import numpy as np

from ladderflow.llm.arrays import mix64

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(key_count: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``key_count`` keys."""
    return key_count // 2 + 1


def compute_buckets(keys: np.ndarray, key_count: int) -> np.ndarray:
    """Return the bucket index of each unsigned 64-bit key."""
    return (mix64(~keys) % np.uint64(bucket_count(key_count))).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. Unknown keys map to an arbitrary slot."""
    hashed_slots = mix64(keys + mix64(pilots)) % np.uint64(key_count)
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct keys to slots without collisions, placing the largest buckets first."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("a perfect hash function needs distinct keys")
    buckets = compute_buckets(keys, len(keys))
    sorted_indices = np.argsort(buckets)
    bucket_sizes = np.bincount(buckets)[buckets[sorted_indices]]
    pilots = np.zeros(bucket_count(len(keys)), PILOT_DTYPE)
    is_occupied = np.zeros(len(keys), bool)
    slot_owners = np.zeros(len(keys), np.int64)

    for size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = sorted_indices[bucket_sizes == size].reshape(-1, size)
        candidate_pilots = count()
        while len(pending):
            pilot = np.array([next(candidate_pilots)], PILOT_DTYPE)
            slots = compute_slots(keys[pending], pilot, len(keys))
            slot_owners[slots] = pending
            is_placed = (~is_occupied[slots] & (slot_owners[slots] == pending)).all(
                axis=1
            )
            is_occupied[slots[is_placed]] = True
            pilots[buckets[pending[is_placed, 0]]] = pilot
            pending = pending[~is_placed]

    pilots[buckets[sorted_indices[bucket_sizes == 1]]] = ~np.flatnonzero(~is_occupied)
    return pilots
