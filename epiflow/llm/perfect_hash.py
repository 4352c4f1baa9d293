"""Minimal perfect hashing: n distinct keys to the numbers 0 to n - 1, with about two bytes a key."""

from __future__ import annotations

import numpy as np

from epiflow.llm.words import mix


def _slots(keys: np.ndarray, seeds, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (mix(keys + np.asarray(seeds).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits by which a lookup tells a stored key from others."""
    return (mix(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


def build(keys: np.ndarray) -> np.ndarray:
    """A displacement per bucket for distinct 64-bit ``keys``.

    Buckets with several keys, largest first, try seeds until their keys fall on
    free slots; buckets with one key then take a free slot directly, written as
    a negative number.
    """
    n = len(keys)
    table = np.zeros(max(1, n // 2), np.int32)
    bucket = _slots(keys, 0, len(table))
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=len(table))
    first = np.cumsum(sizes) - sizes
    taken = np.zeros(n, bool)
    for size in range(int(sizes.max(initial=0)), 1, -1):
        waiting = np.flatnonzero(sizes == size)
        members = keys[order[first[waiting][:, None] + np.arange(size)]]
        seed = 0
        while len(waiting):
            seed += 1
            slots = _slots(members, seed, n)
            owner = np.full(n, -1)
            rows = np.repeat(np.arange(len(waiting)), size)
            owner[slots.ravel()[::-1]] = rows[::-1]
            apart = np.sort(slots, axis=1)
            good = ~taken[slots].any(axis=1) & (apart[:, 1:] != apart[:, :-1]).all(axis=1)
            good &= (owner[slots] == np.arange(len(waiting))[:, None]).all(axis=1)
            taken[slots[good]] = True
            table[waiting[good]] = seed
            waiting, members = waiting[~good], members[~good]
    single = np.flatnonzero(sizes == 1)
    table[single] = -np.flatnonzero(~taken)[:len(single)] - 1
    return table


def lookup(table: np.ndarray, size: int, keys: np.ndarray) -> np.ndarray:
    """The slot of each key; any slot for keys that ``table`` was not built for."""
    seeds = table[_slots(keys, 0, len(table))].astype(np.int64)
    return np.where(seeds < 0, -seeds - 1, _slots(keys, np.maximum(seeds, 0), size))
