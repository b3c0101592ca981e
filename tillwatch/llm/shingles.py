"""Vectorised hashing of word shingles for batches of texts."""

from collections.abc import Sequence

import numpy as np
import xxhash

# Odd multiplier: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def word_spans(codes: np.ndarray) -> np.ndarray:
    """Return the start and end offsets of each word in an array of bytes or code points."""
    is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    return np.flatnonzero(np.diff(is_space, prepend=True, append=True)).reshape(-1, 2)


def shingle_hashes(
    texts: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each shingle of ``shingle_words`` words, ignoring ASCII case, and the count per text."""
    buffer = b" ".join([*texts, b" " * 8]).lower()
    starts, ends = word_spans(np.frombuffer(buffer, np.uint8)).T
    word_hashes = np.append(
        _word_hashes(buffer, starts, ends), np.zeros(shingle_words, np.uint64)
    )
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
    cumulative_words = np.searchsorted(
        starts, np.cumsum([len(text) + 1 for text in texts])
    )
    word_counts = np.diff(cumulative_words, prepend=0)
    within_text = np.arange(len(starts)) + shingle_words <= np.repeat(
        cumulative_words, word_counts
    )
    return hashes[within_text], np.maximum(word_counts - shingle_words + 1, 0)


def permute_hashes(values: np.ndarray, seed: int) -> np.ndarray:
    """Rehash 64-bit values with the hash function selected by ``seed``."""
    mixed = (values ^ np.uint64(xxhash.xxh3_64_intdigest(b"", seed))) * _HASH_MULTIPLIER
    mixed = (mixed ^ mixed >> 32) * _HASH_MULTIPLIER
    return mixed ^ mixed >> 32


def _word_hashes(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte blocks, each salted with its distance from the word's end."""
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    block_counts = (ends - starts + 7) >> 3
    first_blocks = np.cumsum(block_counts) - block_counts
    block_starts = np.repeat(starts - 8 * first_blocks, block_counts) + 8 * np.arange(
        block_counts.sum()
    )
    remaining_bytes = (np.repeat(ends, block_counts) - block_starts).view(np.uint64)
    blocks = uint64_view[block_starts] << 64 - 8 * np.minimum(remaining_bytes, 8)
    return np.add.reduceat(
        permute_hashes(blocks + remaining_bytes * _HASH_MULTIPLIER, 0), first_blocks
    )
