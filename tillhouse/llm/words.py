"""Vectorized 64-bit hashing of words and word n-grams over a batch of texts."""

import numpy as np

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    sliding_uint64,
    sizes_to_offsets,
    concat_ranges,
)

# Words are delimited by ASCII whitespace. The regex is for Spark, the lookup table for NumPy.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def ascii_lower(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return Ragged(_LOWER_CASE.take(texts.values), texts.offsets)


def word_spans(
    texts: Ragged, is_word_byte: np.ndarray = IS_WORD_BYTE
) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets in the batch and the byte lengths of each text's words."""
    in_word = is_word_byte.take(texts.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), lengths


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash all the bytes of each span. Spans must be non-empty."""
    chunks = sliding_uint64(data)

    def load_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return chunks[offsets] << (64 - 8 * remaining.clip(max=8)).astype(np.uint64)

    hashes = mix64(load_chunks(starts, lengths)) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tails = load_chunks(
        starts[long_spans].repeat(tail_counts) + tail_offsets,
        lengths[long_spans].repeat(tail_counts) - tail_offsets,
    )
    tails = mix64(mix64(tails) + tail_offsets.astype(np.uint64))
    hashes[long_spans] += np.add.reduceat(tails, sizes_to_offsets(tail_counts)[:-1])
    return mix64(hashes)


def word_hashes(texts: Ragged) -> Ragged:
    """Return the word hashes of each text, in order."""
    starts, lengths = word_spans(texts)
    return Ragged(span_hashes(texts.values, starts.values, lengths), starts.offsets)


def window_hashes(words: Ragged, width: int) -> Ragged:
    """Hash sliding windows of ``width`` words in order. A shorter non-empty text gets one hash."""
    sizes = words.sizes
    padded_starts = words.offsets[:-1] + width * np.arange(len(sizes))
    padded = np.zeros(len(words.values) + width * (len(sizes) + 1), np.uint64)
    padded[concat_ranges(padded_starts, sizes)] = words.values
    hashes = np.zeros(len(padded) - width, np.uint64)
    for step in range(width):
        hashes += padded[step : step + len(hashes)]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> 32
    counts = np.maximum(sizes - width + 1, sizes > 0)
    return Ragged(
        hashes[concat_ranges(padded_starts, counts)], sizes_to_offsets(counts)
    )
