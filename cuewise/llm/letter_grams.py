"""Character n-grams of the words of whole texts, for classifiers that read spelling.

Texts are lower-cased and words are runs of letters with one boundary mark before and after. The
distinct words of a chunk of texts are spelled out once, so frequent words cost nothing extra.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cuewise.llm.common import hash_spans, mix

BOUNDARY = 32


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


@dataclass
class Words:
    """The words of some texts: ``row`` and ``word`` per occurrence, and the distinct words' spelling.

    ``spelling`` strings all distinct words together; ``place`` counts from 0 in each word's boundary
    mark, and ``owner`` is the word that a character belongs to.
    """

    row: np.ndarray
    word: np.ndarray
    spelling: np.ndarray
    place: np.ndarray
    owner: np.ndarray
    distinct: int

    def gram_hashes(self, size: int) -> list[np.ndarray]:
        """For 1 to ``size``: a hash of that many characters up to each character; junk before a word's start."""
        found = [mix(self.spelling.astype(np.uint64) + np.uint64(1))]
        for order in range(1, size):
            left = np.concatenate([np.zeros(min(order, len(self.spelling)), np.uint64),
                                   self.spelling[:-order].astype(np.uint64)])
            found.append(mix(found[-1] ^ (left + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)))
        return found


def letter_words(text: pa.Array) -> Words:
    """The words of a text column; null counts as empty."""
    lowered = [(value or "").lower() for value in text.to_pylist()]
    codes = np.frombuffer("\n".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")
    first = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], _letters()[codes], [False]]).view(np.int8)))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    hashes = hash_spans(codes.view(np.uint8), 4 * starts, 4 * lengths)
    _, index, word = np.unique(hashes, return_index=True, return_inverse=True)
    sizes = lengths[index] + 2
    begins = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(begins, sizes)
    inner = (place > 0) & (place < np.repeat(sizes, sizes) - 1)
    spelling = np.full(len(place), BOUNDARY, "<u4")
    spelling[inner] = codes[(np.repeat(starts[index], sizes) + place - 1)[inner]]
    return Words(np.searchsorted(first, starts, side="right") - 1, word, spelling, place,
                 np.repeat(np.arange(len(index)), sizes), len(index))
