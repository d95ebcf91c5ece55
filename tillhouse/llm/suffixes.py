"""Array algorithms for repeat detection: anchored fragments and the enhanced suffix array.

Both operate on a single task's batch. See ``repeats`` for how Spark co-locates matching fragments.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    sliding_uint64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)

_WINDOWS_PER_BATCH = 2**15


class Fragments(NamedTuple):
    """Substrings of a batch's texts; ``starts`` holds byte offsets from the start of the batch."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


class Repeats(NamedTuple):
    """Groups of equal substrings: their lengths, and the row and offset of every occurrence."""

    lengths: np.ndarray
    rows: Ragged
    offsets: np.ndarray


def extract_anchored_fragments(texts: Ragged, width: int) -> Fragments:
    """Split texts so that each ``width``-byte window is in exactly one fragment, with its anchor.

    The anchor is the window's minimizer: the minimum hash of its substrings of about half its width
    (Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
    Equal windows have equal anchors. Adjacent windows usually do too, and then share a fragment.
    """
    ngram_size = max(8, width // 16 * 8)
    run_starts = [np.zeros(0, int)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, len(texts.values) - width + 1, _WINDOWS_PER_BATCH):
        overlap = min(chunk_start, 1)
        chunk = texts.values[
            chunk_start - overlap : chunk_start + _WINDOWS_PER_BATCH + width - 1
        ]
        min_hashes = _window_anchors(chunk, width, ngram_size)
        runs = run_offsets(min_hashes)[overlap:-1]
        run_starts.append(runs + chunk_start - overlap)
        anchors.append(mix64(min_hashes[runs]))
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)

    rows = np.flatnonzero(texts.sizes >= width)
    first_window = texts.offsets[rows]
    last_window = texts.offsets[rows + 1] - width
    first_run = np.searchsorted(run_starts, first_window, "right") - 1
    run_counts = np.searchsorted(run_starts, last_window, "right") - first_run
    runs = concat_ranges(first_run, run_counts)
    clipped_starts = np.maximum(run_starts[runs], first_window.repeat(run_counts))
    run_ends = np.append(run_starts[1:], len(texts.values))
    clipped_ends = np.minimum(run_ends[runs], last_window.repeat(run_counts) + 1)

    # An n-gram appears in at most this many windows, so only periodic text produces longer runs.
    max_windows = width - ngram_size + 1
    fragment_counts = -((clipped_starts - clipped_ends) // max_windows)
    starts = clipped_starts.repeat(fragment_counts) + max_windows * concat_ranges(
        0, fragment_counts
    )
    lengths = (
        np.minimum(clipped_ends.repeat(fragment_counts) - starts, max_windows)
        + width
        - 1
    )
    rows = rows.repeat(run_counts).repeat(fragment_counts)
    return Fragments(rows, starts, lengths, anchors[runs].repeat(fragment_counts))


def find_maximal_repeats(
    strings: Ragged, has_duplicates: np.ndarray, min_length: int
) -> Repeats:
    """Find all maximal repeats of at least ``min_length`` bytes among short strings.

    Each interval of the longest-common-prefix (LCP) array is a substring that cannot be extended to
    the right. It is maximal if its occurrences also differ in the preceding byte (Abouelhoda et
    al., "Replacing suffix trees with enhanced suffix arrays", 2004). A string flagged in
    ``has_duplicates`` represents several identical strings, so it is itself a repeat.
    """
    suffix_counts = (strings.sizes - min_length + 1).clip(min=0)
    duplicate_rows = np.flatnonzero(has_duplicates & (suffix_counts > 0))
    rows = np.concatenate(
        [np.arange(len(suffix_counts)).repeat(suffix_counts), duplicate_rows]
    )
    offsets = np.concatenate(
        [concat_ranges(0, suffix_counts), np.zeros_like(duplicate_rows)]
    )
    order, lcp = _sort_suffixes(strings, rows, offsets)
    rows = rows[order]
    offsets = offsets[order]
    is_copy = order >= suffix_counts.sum()

    prev_bytes = strings.values[strings.offsets[rows] + offsets - 1]
    left_differs = (
        (prev_bytes[1:] != prev_bytes[:-1]) | (offsets[1:] == 0) | (offsets[:-1] == 0)
    )
    lcp[lcp < min_length] = 0
    intervals = np.array([*_left_diverse_intervals(lcp, left_differs)], int).reshape(
        -1, 3
    )
    lengths, left_bounds, right_bounds = intervals.T
    members = Ragged(
        concat_ranges(left_bounds, right_bounds - left_bounds + 1),
        sizes_to_offsets(right_bounds - left_bounds + 1),
    )
    is_original = ~is_copy[members.values]
    suffix_indices = members.values[is_original]
    return Repeats(
        lengths,
        Ragged(rows[suffix_indices], sizes_to_offsets(members.sums(is_original))),
        offsets[suffix_indices],
    )


def _window_anchors(data: np.ndarray, width: int, ngram_size: int) -> np.ndarray:
    block_hashes = sliding_uint64(data) * GOLDEN_RATIO_64
    block_hashes ^= block_hashes >> 32
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in range(0, ngram_size, 8):
        hashes += block_hashes[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    covered_width = ngram_size
    while covered_width < width:
        step = min(covered_width - ngram_size + 1, width - covered_width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_width += step
    return hashes


def _sort_suffixes(
    strings: Ragged, rows: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the given suffixes and the LCP length of each adjacent pair."""
    sizes = strings.sizes
    width = sizes.max(initial=0) + 1
    # Byte 255 never occurs in UTF-8, so adding one frees zero for use as the string terminator.
    padded = np.zeros((len(sizes), 2 * width), np.uint8)
    padded[np.arange(2 * width) < sizes[:, None]] = strings.values + 1
    suffixes = sliding_window_view(padded, width, axis=1)[rows, offsets]
    order = suffixes.view(f"S{width}").ravel().argsort()
    suffixes = suffixes[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    return order, np.minimum(mismatches.argmax(1), (sizes[rows] - offsets)[order[1:]])


def _left_diverse_intervals(
    lcp: np.ndarray, left_differs: np.ndarray
) -> Iterator[tuple[int, ...]]:
    """Traverse the LCP interval tree bottom-up, yielding each repeat's length and suffix bounds."""
    depths = np.append(lcp, 0)
    cumulative_changes = sizes_to_offsets(left_differs)
    run_starts = run_offsets(depths)[:-1]
    stack = [(0, 0, 0)]
    for last, depth, changes_at_last in zip(
        run_starts.tolist(),
        depths[run_starts].tolist(),
        cumulative_changes[run_starts].tolist(),
    ):
        first, changes_at_first = last, changes_at_last
        while depth < stack[-1][0]:
            length, first, changes_at_first = stack.pop()
            if changes_at_last > changes_at_first:
                yield length, first, last
        if depth > stack[-1][0]:
            stack.append((depth, first, changes_at_first))
