"""Word shingles, their circulant MinHash signatures, and the exact comparison of shingle sets.

Circulant MinHash is from Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant
Permutation" (2022).
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from bunchwatch.llm.ragged import (
    Ragged,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    hash_runs,
    split_words,
)

# The permutations cover 2 ** 20 positions. Shingle collisions can only add candidates.
_UNIVERSE_BITS = 20

# Number of shingles per lookup of shifted ranks, sized to fit in the CPU cache.
_BLOCK = 256


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash LSH with a configurable similarity threshold and false negative rate.

    Two texts are similar if the Jaccard index of their sets of ``shingle_words``-word shingles is
    at least ``percent`` / 100. The number of bands, each of ``band_rows`` rows, is chosen so that
    a pair exactly at the threshold is missed with probability below ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.band_rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError("Sizes must be positive, and percent between 1 and 100")

    @property
    def bands(self) -> int:
        """The number of bands in a signature."""
        p_mismatch = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log(p_mismatch))
            if p_mismatch
            else 1
        )

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

        A text shorter than ``shingle_words`` yields one shingle; a text without words yields none.
        """
        words, vocabulary = split_words(pc.ascii_lower(texts))
        word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        widths = np.minimum(words.sizes, self.shingle_words)
        counts = np.where(widths > 0, words.sizes - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        shingles = Ragged(
            hash_runs(hashes[words.values], starts, np.repeat(widths, counts)),
            sizes_to_offsets(counts),
        )
        for row in shingles.rows():
            row.sort()
        is_first_occurrence = np.ones(len(starts), bool)
        is_first_occurrence[1:] = shingles.values[1:] != shingles.values[:-1]
        is_first_occurrence[shingles.offsets[:-1][counts > 0]] = True
        return shingles.where(is_first_occurrence)

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return one signature per set. Entry k is the minimum ``pi[sigma[shingle] + k]``.

        Indices into ``pi`` wrap around.
        """
        length = self.bands * self.band_rows
        sigma, shifted_pi = _permutations(self.seed, length)
        positions = Ragged(
            sigma[sets.values >> np.uint64(64 - _UNIVERSE_BITS)], sets.offsets
        )
        result = np.full((len(sets.sizes), length), len(sigma), np.int32)
        for signature, row in zip(result, positions.rows(), strict=True):
            for start in range(0, len(row), _BLOCK):
                ranks = shifted_pi[row[start : start + _BLOCK]]
                np.minimum(signature, ranks.min(axis=0), out=signature)
        return result

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature, with its band index, to a 64-bit LSH bucket key."""
        banded = signatures.reshape(len(signatures), self.bands, self.band_rows).astype(
            np.uint64
        )
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = mix64(keys + banded[:, :, row])
        return keys.view(np.int64)


@lru_cache(maxsize=2)
def _permutations(seed: int, shifts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``sigma`` and a circular sliding-window view of ``pi`` whose row i starts at i."""
    rng = np.random.RandomState(seed)
    sigma, pi = (
        rng.permutation(1 << _UNIVERSE_BITS).astype(np.int32) for _ in range(2)
    )
    return sigma, sliding_window_view(np.concatenate([pi, pi[: shifts - 1]]), shifts)


def cluster_similar_sets(sets: Ragged, threshold_pct: int) -> np.ndarray:
    """Label each non-empty set with the index of the first set in its connected component.

    The graph search uses exact Jaccard similarity. Each set is compared only with unvisited sets,
    so a cluster of near-duplicates takes a single pass rather than all pairwise comparisons.
    """
    sizes = sets.sizes
    roots = np.arange(len(sizes))
    _, codes, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    shared = Ragged(codes, sets.offsets).where(counts[codes] > 1)
    unvisited = np.flatnonzero(100 * shared.sizes >= threshold_pct * sizes)
    stack: list[int] = []
    while len(unvisited):
        if not stack:
            stack, unvisited = [unvisited[0]], unvisited[1:]
        current = stack.pop()
        in_current = np.zeros(len(counts), bool)
        in_current[
            shared.values[shared.offsets[current] : shared.offsets[current + 1]]
        ] = True
        candidates = shared.take(unvisited)
        overlap = Ragged(in_current[candidates.values], candidates.offsets).sums()
        is_similar = 100 * overlap >= threshold_pct * (
            sizes[current] + sizes[unvisited] - overlap
        )
        roots[unvisited[is_similar]] = roots[current]
        stack.extend(unvisited[is_similar])
        unvisited = unvisited[~is_similar]
    return roots
