"""Hashing of word shingles (overlapping word n-grams)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
from xxhash import xxh64_intdigest

_SEED = 42

_SHINGLES_PER_CHUNK = 1 << 15


def shingle_hashes(text: str, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hash of every shingle, including duplicates, in chunks of bounded size.

    Words are split on ASCII whitespace, ASCII-lowercased and joined with a single space. A text
    with fewer than `shingle_words` words produces one shingle, and a text with no words produces none.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)):
        yield chunk
