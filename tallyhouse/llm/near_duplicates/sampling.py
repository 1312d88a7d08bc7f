"""Shingling, exact weighted overlap, weighted MinHash and LSH banding."""

from __future__ import annotations

from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest, xxh32_intdigest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 128
_UNIFORMS_PER_SAMPLE = 5


def count_shingles(text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the text's distinct `width`-word shingles and their counts.

    Case and whitespace are normalized. A text with fewer than `width` words, including an empty
    text, yields a single shingle.
    """
    words = " ".join(text.lower().split()).encode().split(b" ")
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(len(words) - width + 1, 1)
    shingles = hashes[:count]
    for offset in range(1, min(width, len(words))):
        shingles = shingles * _ODD_MULTIPLIER + hashes[offset : offset + count]
    return np.unique(shingles.view(np.int64), return_counts=True)


def overlap(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Return the sum of minimum weights over the intersection of two sorted shingle sets."""
    indices = np.searchsorted(other_shingles[:-1], shingles)
    min_weights = np.minimum(weights, other_weights[indices])
    return float(min_weights[other_shingles[indices] == shingles].sum())


def weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Compute a `count`-sample signature using Ioffe's improved consistent weighted sampling.

    The probability that two sets match on a sample equals their weighted Jaccard similarity. Each
    sample encodes the minimum-score shingle and its quantized weight as a single integer.
    """
    min_scores = np.full(count, np.inf, np.float32)
    signature = np.zeros(count, np.int64)
    sample_idx = np.arange(count)
    log_weights = np.log(weights).astype(np.float32)[:, None]
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        u1, u2, u3, u4, phase = _generate_uniforms(shingles[batch], count)
        stride, scale = -np.log(u1 * u2), -np.log(u3 * u4)
        level = np.floor(log_weights[batch] / stride + phase)
        log_score = np.log(scale) - stride * (level - phase + 1)
        min_idx = log_score.argmin(axis=0)
        batch_samples = shingles[batch][min_idx] + level[min_idx, sample_idx].astype(
            np.int64
        )
        signature = np.where(
            log_score[min_idx, sample_idx] < min_scores, batch_samples, signature
        )
        min_scores = np.minimum(log_score[min_idx, sample_idx], min_scores)
    return signature


def lsh_band_buckets(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band to a bucket, which two sets share if all of the band's samples match."""
    rows = signature.reshape(num_bands, -1)
    hashes = [
        xxh3_64_intdigest(row.tobytes(), seed=band) for band, row in enumerate(rows)
    ]
    return np.array(hashes, np.uint64).view(np.int64)


@cache
def _generate_salts(count: int) -> np.ndarray:
    salts = [
        xxh32_intdigest(b"", seed=index)
        for index in range(_UNIFORMS_PER_SAMPLE * count)
    ]
    return np.array(salts, np.uint32).reshape(_UNIFORMS_PER_SAMPLE, 1, count)


def _generate_uniforms(shingles: np.ndarray, count: int) -> np.ndarray:
    """Generate five uniform values in (0, 1) per shingle and sample, consistent across texts."""
    low = shingles.astype(np.uint32)[:, None]
    high = (shingles >> 32).astype(np.uint32)[:, None]
    bits = low ^ _generate_salts(count)
    bits *= np.uint32(0x9E3779B1)
    bits += high
    # Mix the bits using the shifts and multipliers from the MurmurHash3 finalizer.
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        bits ^= bits >> shift
        bits *= np.uint32(multiplier)
    bits >>= 8
    bits |= 1
    return bits.view(np.int32).astype(np.float32) * np.float32(2**-24)
