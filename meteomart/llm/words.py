"""Words of a text in any script."""

from __future__ import annotations

import re
from functools import cache

import numpy as np

# Thai to Lao, Myanmar, Khmer, kana and Chinese characters: written without spaces between words.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF),
             (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
_RANGES = "".join(f"{chr(a)}-{chr(b)}" for a, b in _UNSPACED)
_WORD = re.compile(rf"[^\W{_RANGES}]+|[{_RANGES}]")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def words(text: str | None) -> list[str]:
    """Lower-cased words without punctuation; in scripts without spaces, characters."""
    return _WORD.findall(text.lower()) if text else []


@cache
def _kinds() -> np.ndarray:
    """Of each character: 0 a space, 1 part of a word, 2 a word or mark of its own."""
    every = list(map(chr, range(0x110000)))
    out = np.where(np.fromiter(map(str.isspace, every), bool), 0, 2).astype(np.uint8)
    out[np.fromiter(map(str.isalnum, every), bool)] = out[ord("_")] = 1
    for first, last in _UNSPACED:
        out[first:last + 1][out[first:last + 1] == 1] = 2
    return out


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers spread over their whole range, one to one."""
    out = (values ^ values >> np.uint64(30)) * _MIX
    return out ^ out >> np.uint64(31)


def word_hashes(texts: list[str], end: int, letters: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words and marks of all texts, with ``end`` after each text, and how
    many each text has with its end.  With ``letters``, only so many at a word's start count."""
    lowered = [t.lower() for t in texts]
    chars = np.frombuffer(("\n".join(lowered) + "\n").encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in lowered]) - 1
    kind = _kinds()[chars]
    kind[ends] = 2
    first = kind == 2
    first[1:] |= (kind[1:] == 1) & (kind[:-1] != 1)
    first[0] |= kind[0] == 1
    starts = np.flatnonzero(first)
    # A word's hash is a polynomial of its characters, the first one with power 0.
    place = np.arange(len(chars)) - starts[np.maximum(np.cumsum(first) - 1, 0)]
    place[:starts[0]] = 0
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _STEP))
    counted = kind > 0 if letters is None else (kind > 0) & (place < letters)
    hashes = mixed(np.add.reduceat(mixed(chars + _STEP) * powers[place] * counted, starts))
    last = np.searchsorted(starts, ends)
    hashes[last] = end
    return hashes, np.diff(last, prepend=-1)
