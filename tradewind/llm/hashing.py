"""Vectorised hashing of the words of a text and of runs of words.

Words are maximal runs of bytes other than ASCII white space. Every hash has
64 bits, depends only on content, and is the same in every process.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 5  # 5 modulo 8: its powers repeat late
_RANDOM = np.random.default_rng(20).integers(1, 1 << 63, 512, np.uint64) | np.uint64(1)
BYTE_VALUES, WORD_FACTORS = _RANDOM[:256], _RANDOM[256:]
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTER = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
SIGN_LEADS = {0xC2: 2, 0xE2: 3, 0xF0: 4}  # first UTF-8 bytes of Latin-1 signs, punctuation and symbols, and emoji; lengths
_next_space = re.compile(rb"[\x20\x09-\x0D]").search


def pieces(data: bytes, size: int = PIECE) -> Iterator[bytes]:
    """The text in parts of about ``size`` bytes that end between words, so that buffers stay small."""
    start = 0
    while len(data) - start > size:
        found = _next_space(data, start + size)
        if not found:
            break
        yield data[start:found.start()]
        start = found.start()
    yield data[start:] if start else data


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole result; one-to-one."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse modulo 2**64."""
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _words(data: bytes, fold_case: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Callable]]:
    """For each piece its bytes, where words start and end, and what hashes the bytes between such bounds."""
    values = FOLDED_VALUES if fold_case else BYTE_VALUES
    for piece in pieces(data):
        codes = np.frombuffer(piece, np.uint8)
        solid = np.zeros(len(codes) + 2, np.int8)
        solid[1:-1] = ~SPACE[codes]
        edges = np.flatnonzero(np.diff(solid))
        up, down = _powers(max(PIECE + 4096, 1 << len(codes).bit_length()))
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(values[codes] * up[:len(codes)], out=total[1:])
        yield codes, edges[::2], edges[1::2], lambda starts, ends: mix((total[ends] - total[starts]) * down[starts])


def word_hashes(data: bytes, fold_case: bool = False) -> np.ndarray:
    """One hash for each word, in order; ``fold_case`` takes A-Z as a-z."""
    return np.concatenate([hashed(starts, ends) for _, starts, ends, hashed in _words(data, fold_case)])


def bare_word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes for each word, A-Z as a-z: of all of it, and without the punctuation and symbols around it.

    Words of nothing else are taken whole in both.
    """
    whole, bare = [], []
    for codes, starts, ends, hashed in _words(data, fold_case=True):
        letter = LETTER[codes]
        for lead, length in SIGN_LEADS.items():
            at = np.flatnonzero(codes == lead)
            for k in range(length):
                letter[at + k] = False
        whole.append(hashed(starts, ends))
        bare.append(whole[-1].copy())
        wrapped = np.flatnonzero(~(letter[starts] & letter[ends - 1]))
        letters = np.flatnonzero(letter)
        first, last = np.searchsorted(letters, starts[wrapped]), np.searchsorted(letters, ends[wrapped])
        some = first < last
        bare[-1][wrapped[some]] = hashed(letters[first[some]], letters[last[some] - 1] + 1)
    return np.concatenate(whole), np.concatenate(bare)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` consecutive words; none if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n] * WORD_FACTORS[0]
    for k in range(1, size):
        total += words[k:k + n] * WORD_FACTORS[k]
    return mix(total)
