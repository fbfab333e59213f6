"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash")."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from playledger.llm.arrays import gram_hashes, mix
from playledger.llm.texts import Words

_SHINGLE_BATCH_SIZE = 1024


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of `width` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased. A text with fewer than `width` words yields a single shingle, or
    none if it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = gram_hashes(hashes, width)
    for start, end in pairwise(words.offsets):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            yield sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]
        else:
            fallback = (
                [xxhash.xxh3_64_intdigest(hashes[start:end])] if end > start else []
            )
            yield np.array(fallback, np.uint64)


def draw_permutations(universe_size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the two random permutations used to compute C-MinHash signatures."""
    rng = np.random.default_rng(seed)
    items = np.arange(universe_size, dtype=np.uint32)
    return rng.permutation(items), rng.permutation(items)


def compute_signatures(
    sets: list[np.ndarray], permutations: tuple[np.ndarray, np.ndarray], n_hashes: int
) -> np.ndarray:
    """Return `n_hashes` MinHash values per set. Their match rate estimates Jaccard similarity.

    The first permutation shuffles the shingles. Hash k is their minimum under the second
    permutation, shifted circularly by k positions. A shingle's values under all shifts are
    therefore contiguous in memory, and no rehashing is needed per signature value.
    """
    initial_permutation, circulant = permutations
    shifts = sliding_window_view(
        np.pad(circulant, (0, n_hashes - 1), mode="wrap"), n_hashes
    )
    signatures = np.full((len(sets), n_hashes), len(circulant), np.uint32)
    for signature, shingles in zip(signatures, sets):
        positions = initial_permutation[shingles % len(initial_permutation)]
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            batch_min = shifts[positions[start : start + _SHINGLE_BATCH_SIZE]].min(
                axis=0
            )
            np.minimum(signature, batch_min, out=signature)
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` equal LSH bands, and hash each band with its index."""
    keys = mix(np.arange(n_bands))
    for band_values in np.moveaxis(
        signatures.reshape(len(signatures), n_bands, -1), 2, 0
    ):
        keys = mix(keys + band_values)
    return keys.view(np.int64)
