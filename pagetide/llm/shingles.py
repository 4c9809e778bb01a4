"""Word shingles of whole texts as 64-bit hashes, computed in numpy.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
A text's set holds the hashes of its distinct five-word shingles; a text with
fewer words has its whole sequence as one shingle, one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
CHUNK = 1_000_000  # bytes of text hashed at a time; longer texts are hashed on their own

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)  # a fixed random value per byte
_BYTE = np.where(_SPACE, 0, _BYTE[_LOWER]).astype(np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """1, s, s*s, ... modulo 2^64."""
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), _STEP)]))[:max(n, 1)]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many each text has."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = _BYTE[data[starts[0]:]] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0])), counts


def shingle_sets(texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray]]:
    """(position, sorted distinct shingle hashes) of each text."""
    group, held = [], 0
    for i, text in enumerate(texts):
        group.append((i, text or b""))
        held += len(text or b"")
        if held >= CHUNK:
            yield from _sets(group)
            group, held = [], 0
    yield from _sets(group)


def _sets(group: list[tuple[int, bytes]]) -> Iterator[tuple[int, np.ndarray]]:
    if not group:
        return
    words, counts = word_hashes([t for _, t in group])
    shingles = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for back, power in enumerate(powers(WORDS)):
        shingles += words[back:back + len(shingles)] * power
    shingles = mix(shingles)
    at = 0
    for (i, _), n in zip(group, counts.tolist(), strict=True):
        if n >= WORDS:
            found = np.sort(shingles[at:at + n - WORDS + 1])
            yield i, found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif n:
            yield i, mix(np.sum(words[at:at + n] * powers(n), keepdims=True) + np.uint64(n))
        else:
            yield i, np.zeros(0, np.uint64)
        at += n
