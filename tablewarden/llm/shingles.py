"""Hash the word shingles (overlapping n-grams) of a text."""

from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

# Matches the seed of Spark's xxhash64, so both produce the same 64-bit hash for a shingle.
SEED = 42


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the unsigned XXH64 hash of every shingle of ``shingle_size`` words, including duplicates.

    Words are split on ASCII whitespace, lowercased (A-Z only) and joined with a single space. A shorter
    text produces one shingle of all its words, and a text without words produces none.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
