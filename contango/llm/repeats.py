"""Numpy and bytes helpers for finding repeated strings: content-chosen places, front coding, and merging of runs."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Strings of MATCH bytes are compared. A place is chosen by the smallest hash of SEED bytes inside such a string.
MATCH, SEED = 50, 16
CHUNK = 1 << 16
# Separates the two halves of a place's key; this byte never occurs in UTF-8.
GAP = b"\xff"
_PLACE = np.uint64((1 << 24) - 1)
_BYTE = np.random.default_rng(5).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class Places(NamedTuple):
    """Chosen places in a list of texts: each stands for `n` strings that start at `first` and what follows."""
    text: np.ndarray
    first: np.ndarray
    n: np.ndarray
    seed: np.ndarray  # where the seed starts
    hash: np.ndarray


def _chunk_places(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    h = _BYTE[raw]
    for power, step in enumerate(_STEP):  # hashes of 1, 2, 4, 8 and 16 bytes
        h = h[:-(1 << power)] * step + h[1 << power:]
    h ^= h >> np.uint64(32)
    h *= _STEP[1]
    h ^= h >> np.uint64(29)
    least = (h & ~_PLACE) | np.arange(len(h), dtype=np.uint64)  # ties go to the leftmost
    width, wanted = 1, MATCH - SEED + 1
    while width * 2 <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    seed = (least & _PLACE).astype(np.int64)
    for end in ends[:-1]:  # strings that reach into the next text
        seed[max(0, end - MATCH + 1):end] = -1
    starts = np.flatnonzero(np.r_[True, seed[1:] != seed[:-1]])
    n = np.diff(np.r_[starts, len(seed)])
    real = seed[starts] >= 0
    return starts[real], n[real], seed[starts[real]], h[seed[starts[real]]]


def places(texts: list[bytes]) -> Places:
    """The places of all texts. Equal strings of MATCH bytes choose equal seeds at equal distances."""
    found, at = [], 0
    while at < len(texts):
        first, size = at, 0
        while at < len(texts) and (not size or size + len(texts[at]) <= CHUNK):
            size += len(texts[at])
            at += 1
        joined = b"".join(texts[first:at])
        ends = np.cumsum([len(t) for t in texts[first:at]])
        for offset in range(0, size - MATCH + 1, 1 << 23):  # more than one part only for a very long text
            part = np.frombuffer(joined[offset:offset + (1 << 23) + MATCH - 1], np.uint8)
            s, n, seed, h = _chunk_places(part, ends if size <= 1 << 23 else ends[-1:])
            s, seed = s + offset, seed + offset
            text = np.searchsorted(ends, s, side="right")
            start = np.r_[0, ends][text]
            found.append((text + first, s - start, n, seed - start, h))
    if not found:
        return Places(*(np.zeros(0, np.int64) for _ in range(4)), np.zeros(0, np.uint64))
    return Places(*(np.concatenate(c) for c in zip(*found)))


def common(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in their first `known` bytes."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


def front_code(keys: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted keys of under 256 bytes as shared prefix lengths, lengths of the rests, and the rests."""
    shared = [0, *(common(a, b) for a, b in zip(keys, keys[1:]))][:len(keys)]
    rests = [k[n:] for k, n in zip(keys, shared)]
    return bytes(shared), bytes(map(len, rests)), b"".join(rests)


def front_decode(shared: bytes, sizes: bytes, rests: bytes) -> Iterator[bytes]:
    """Yields each key."""
    key, at = b"", 0
    for n, size in zip(shared, sizes):
        key = key[:n] + rests[at:at + size]
        at += size
        yield key


def merge_runs(runs: list[tuple[bytes, bytes, bytes]]) -> Iterator[tuple[int, bytes, int]]:
    """Merges front-coded runs; yields (prefix shared with the last key, key, number of the run).

    The runs are laid end to end and sorted: Python's sort finds keys that
    ascend already and merges them without a step of Python for each comparison.
    """
    keys, run = [], []
    for r, coded in enumerate(runs):
        keys += front_decode(*coded)
        run += [r] * (len(keys) - len(run))
    last = b""
    for i in sorted(range(len(keys)), key=keys.__getitem__):
        key = keys[i]
        yield len(key) if key == last else common(last, key), key, run[i]
        last = key
