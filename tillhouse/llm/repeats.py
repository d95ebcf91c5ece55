"""Exact substring deduplication: find passages shared across documents and keep only the first.

The corpus's suffix array is never built on a single node. Suffixes with the same first
``min_length`` bytes have the same anchor (minimizer), so the array can be partitioned into buckets
by anchor, and no longest-common-prefix (LCP) interval crosses a bucket boundary.

1. Shuffle only 32-bit anchor fingerprints to find the anchors that occur in multiple documents.
2. Split the text around those anchors into short fragments. Fragments are deduplicated before
   the shuffle, so a passage with a million copies is indexed once.
3. Scan each bucket's enhanced suffix array for maximal repeats and all their occurrences.
4. Join the occurrences back to their documents and merge the overlapping ones.

Nothing is sampled or capped. Hash collisions in steps 1 and 2 add work but do not affect results.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count_if,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    octet_length,
    sequence,
    shiftleft,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    Ragged,
    to_binary_array,
    find_sorted,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    to_utf8_bytes,
)
from tillhouse.llm.frames import (
    Columns,
    columns_except,
    map_batches,
    map_groups,
    map_partitions,
    materialize,
    with_arrow_columns,
)
from tillhouse.llm.suffixes import extract_anchored_fragments, find_maximal_repeats
from tillhouse.llm.words import WORD_PATTERN, span_hashes
from tillhouse.operators.joins import lookup

_TEXT_PER_SHARD = 2**24
_TEXT_PER_BLOCK = 2**22
_BLOCKS_SCHEMA = "shard int, prints array<int>, doc_ids array<long>"
_SPAN_FIELDS = "offset: int, length: int, first_doc_id: long"


def find_repeat_groups(
    docs: DataFrame, min_length: int = 50, bucket_size: int = 10_000
) -> DataFrame:
    """Return every repeat occurrence: group_id, first_doc_id, doc_id, start and length in bytes.

    A group is a passage of at least ``min_length`` bytes shared by two or more documents. It
    extends across fragments until its occurrences diverge. A substring that also appears in other
    documents forms its own group and may split the enclosing one. Rows with a null text or id are
    ignored, and duplicate rows count once. ``bucket_size`` only limits the fragments a task holds.
    """
    occurrences = _find_occurrences(docs, min_length, bucket_size, fold=False).select(
        "*", inline("repeats")
    )
    location = struct(
        "doc_id", "variant", (col("start") + col("offset")).alias("start")
    )
    locations = materialize(
        occurrences.select("group_id", "length", location.alias("place")).distinct()
    )
    joined = lookup(
        locations.drop("length"),
        _merge_overlapping_groups(locations),
        "group_id",
        "inner",
    )
    return joined.select(
        "group_id", "first_doc_id", "place.doc_id", "place.start", "length"
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    bucket_size: int = 10_000,
    *,
    whole_characters: bool = False,
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes`` columns, replacing any with the same names.

    A byte is removed if it is part of a ``min_length``-byte substring that also occurs in the
    original text of a document with a smaller ``doc_id``. With ``whole_characters``, spans are
    extended to character boundaries so that the remaining bytes are valid UTF-8.

    A null text is treated as empty. Rows with a null id keep all their text and do not affect other
    rows. Text is never deduplicated between rows with the same id or within a single row.
    """
    earlier_repeats = F.filter(
        "repeats", lambda repeat: repeat.first_doc_id < col("doc_id")
    )
    spans = (
        _find_occurrences(docs, min_length, bucket_size, fold=True)
        .select("doc_id", "variant", "start", inline(earlier_repeats))
        .select("doc_id", "variant", _packed_span().alias("span"))
        .groupBy("doc_id", "variant")
        .agg(collect_set("span").alias("spans"))
    )
    new_columns = ["removed_spans", "kept_bytes"]
    packed = docs.select(
        "doc_id",
        _text_variant_key(),
        struct(*columns_except(docs, new_columns)).alias("row"),
    )
    return with_arrow_columns(
        lookup(packed, materialize(spans), ["doc_id", "variant"]),
        partial(_remove_spans, whole_characters=whole_characters),
        ["row.text", "spans"],
        "removed_spans array<struct<start: long, length: long>>, kept_bytes binary",
    ).select("row.*", *new_columns)


def strip_repeats(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Apply ``remove_repeats`` to ``text`` and drop modified rows that have no words left."""
    packed = docs.select(
        "doc_id", "text", struct(*columns_except(docs, ["text"])).alias("rest")
    )
    deduped = remove_repeats(packed, min_length, whole_characters=True)
    text = when(isnotnull("text"), col("kept_bytes").cast("string"))
    retained = deduped.filter((size("removed_spans") == 0) | text.rlike(WORD_PATTERN))
    return retained.select("rest.*", text.alias("text")).select(*columns_except(docs))


def _merge_overlapping_groups(locations: DataFrame) -> DataFrame:
    """Merge overlapping groups that occur in the same documents at the same relative offsets.

    The merged group keeps the first group's id.
    """
    first_locations = locations.groupBy("group_id").agg(F.min("place").alias("head"))
    start = col("head.start")
    layout_hash = bit_xor(
        xxhash64("place.doc_id", "place.variant", col("place.start") - start)
    )
    layout_window = Window.partitionBy("layout").orderBy(start, "group_id")
    end = start + col("length")
    max_prev_end = F.max(end).over(
        layout_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lookup(locations, first_locations, "group_id")
        .groupBy("group_id", "head", "length")
        .agg(layout_hash.alias("layout"))
        .withColumn("opens", start > max_prev_end)
        .withColumn("chain", count_if("opens").over(layout_window))
        .groupBy("layout", "chain", col("head.doc_id").alias("first_doc_id"))
        .agg(
            F.min(struct(start, "group_id"))["group_id"].alias("group_id"),
            (F.max(end) - F.min(start)).alias("length"),
        )
    )


def _text_variant_key() -> Column:
    """Return a hash of ``text`` that distinguishes rows with the same id."""
    return F.hash("text").alias("variant")


def _packed_span() -> Column:
    start = (col("start") + col("offset")).cast("long")
    return shiftleft(start, 32) + col("length")


def _find_occurrences(
    docs: DataFrame, width: int, bucket_size: int, fold: bool
) -> DataFrame:
    """Return every occurrence of a fragment that contains repeats, along with its ``repeats``.

    With ``fold``, a fragment's many nested groups are collapsed into a few spans that record the
    first document containing each window, which is all that removal needs.
    """
    if width < 8:
        raise ValueError("min_length must be at least 8")
    texts = docs.select("text", col("doc_id").cast("long")).filter("doc_id IS NOT NULL")
    candidates = lookup(
        texts, materialize(_find_shared_anchors(texts, width)), "doc_id", "inner"
    )
    fragments = materialize(
        map_batches(
            candidates.select("text", "doc_id", _text_variant_key(), "prints"),
            partial(_extract_fragments, width=width),
            "bytes binary, bucket int, doc_id long, variant int, start int",
        )
    )
    deduped = materialize(_deduplicate_fragments(fragments, "doc_id", "doc_id"))
    skewed_buckets = materialize(
        deduped.groupBy("bucket").count().filter(col("count") > bucket_size)
    )
    windows = _split_skewed_buckets(
        lookup(deduped, skewed_buckets, "bucket", "semi"), skewed_buckets, width
    )
    deduped = lookup(deduped, skewed_buckets, "bucket", "anti").unionByName(
        _deduplicate_fragments(windows, "first_doc_id", "last_doc_id")
    )

    digest = xxhash64("bytes").alias("digest")
    fields = _SPAN_FIELDS if fold else f"{_SPAN_FIELDS}, group_id: long"
    repeats = map_partitions(
        deduped.repartition("bucket")
        .sortWithinPartitions("bucket")
        .select("bytes", "bucket", "first_doc_id", "last_doc_id", digest),
        lambda batches: (
            _scan_for_repeats(*batch, width=width, fold=fold)
            for batch in _align_batches_to_buckets(batches)
        ),
        f"bucket int, digest long, repeats array<struct<{fields}>>",
    )
    locations = _split_skewed_buckets(fragments, skewed_buckets, width).select(
        "*", digest
    )
    return lookup(locations, materialize(repeats), ["bucket", "digest"], "inner")


def _deduplicate_fragments(fragments: DataFrame, first: str, last: str) -> DataFrame:
    doc_id_bounds = F.min(first).alias("first_doc_id"), F.max(last).alias("last_doc_id")
    return fragments.groupBy("bytes", "bucket").agg(*doc_id_bounds)


def _split_skewed_buckets(
    fragments: DataFrame, skewed_buckets: DataFrame, width: int
) -> DataFrame:
    """Split fragments in skewed buckets into single windows, rebucketed by full-window hash."""
    is_skewed = isnotnull("count")
    max_shift = when(is_skewed, length("bytes") - width).otherwise(0)
    window = substring("bytes", col("shift") + 1, width)
    replacements = {
        "bucket": when(is_skewed, F.hash(window)).otherwise(col("bucket")),
        "bytes": when(is_skewed, window).otherwise(col("bytes")),
        "start": col("start") + col("shift"),
    }
    return (
        lookup(fragments, skewed_buckets, "bucket")
        .withColumn("shift", explode(sequence(lit(0), max_shift)))
        .select(
            *(
                replacements.get(name, col(name)).alias(name)
                for name in fragments.columns
            )
        )
    )


def _find_shared_anchors(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's anchor fingerprints (``prints``) shared with another document."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shards = total_bytes // _TEXT_PER_SHARD + 1
    shard_batch = partial(_shard_anchors, width=width, shards=shards)
    by_anchor = map_batches(texts, shard_batch, _BLOCKS_SCHEMA, _TEXT_PER_BLOCK)
    by_document = map_groups(
        by_anchor,
        ["shard"],
        partial(_filter_shared_fingerprints, shards=shards),
        _BLOCKS_SCHEMA,
    )
    return map_groups(
        by_document, ["shard"], _group_by_document, "doc_id long, prints array<int>"
    )


def _shard_anchors(
    texts: pa.Array, doc_ids: pa.Array, width: int, shards: int
) -> Columns:
    """Pack a batch's anchor fingerprints and document ids into one block per shard.

    Frequent anchors are salted to avoid skew. Two of their documents go to the anchor's own shard,
    which is enough to detect it as shared there. The rest match each other in the salted shard.
    """
    fragments = extract_anchored_fragments(to_utf8_bytes(texts), width)
    ids = doc_ids.to_numpy()[fragments.rows]
    order = np.lexsort((ids, fragments.anchors))
    order = order[run_offsets(fragments.anchors[order], ids[order])[:-1]]
    anchors = fragments.anchors[order]
    ids = ids[order]
    doc_counts = np.diff(run_offsets(anchors))
    needs_salt = (concat_ranges(0, doc_counts) >= 2) & (doc_counts >= 4).repeat(
        doc_counts
    )
    shard_keys = np.where(needs_salt, anchors ^ mix64(ids).sum(), anchors) >> 32
    return _group_into_blocks(shard_keys % shards, anchors.astype(np.int32), ids)


def _filter_shared_fingerprints(blocks: pa.RecordBatch, shards: int) -> Columns:
    """Keep a shard's fingerprints that occur in multiple documents and reshard by document id."""
    fingerprints, ids = (
        blocks[name].flatten().to_numpy() for name in ("prints", "doc_ids")
    )
    order = np.argsort(fingerprints)
    fingerprints = fingerprints[order]
    ids = ids[order]
    boundaries = run_offsets(fingerprints)
    is_shared = np.minimum.reduceat(ids, boundaries[:-1]) < np.maximum.reduceat(
        ids, boundaries[:-1]
    )
    mask = is_shared.repeat(np.diff(boundaries))
    return _group_into_blocks(mix64(ids[mask]) % shards, fingerprints[mask], ids[mask])


def _group_by_document(blocks: pa.RecordBatch) -> Columns:
    return _group_into_blocks(
        *(blocks[name].flatten().to_numpy() for name in ("doc_ids", "prints"))
    )


def _group_into_blocks(keys: np.ndarray, *columns: np.ndarray) -> Columns:
    """Group by key, collecting each column's values into one array per key."""
    order = np.argsort(keys)
    boundaries = run_offsets(keys[order])
    return keys[order[boundaries[:-1]]], *(
        Ragged(column[order], boundaries).to_arrow() for column in columns
    )


def _extract_fragments(
    texts: pa.Array, doc_ids: pa.Array, variants: pa.Array, shared: pa.Array, width: int
) -> Columns:
    data = to_utf8_bytes(texts)
    fragments = extract_anchored_fragments(data, width)
    fingerprints = fragments.anchors.astype(np.int32)
    shared_by_row = Ragged.from_arrow(shared)
    shared_keys = np.sort((shared_by_row.owners() << 32) + shared_by_row.values)
    is_shared = find_sorted(shared_keys, (fragments.rows << 32) + fingerprints) >= 0
    rows = fragments.rows[is_shared]
    starts = fragments.starts[is_shared]
    lengths = fragments.lengths[is_shared]
    content = to_binary_array(
        Ragged(data.values[concat_ranges(starts, lengths)], sizes_to_offsets(lengths))
    )
    starts_in_doc = starts - data.offsets[rows]
    return (
        content,
        fingerprints[is_shared],
        doc_ids.take(rows),
        variants.take(rows),
        starts_in_doc,
    )


def _align_batches_to_buckets(
    batches: Iterator[Sequence[pa.Array]],
) -> Iterator[Sequence[pa.Array]]:
    """Rebatch fragments, already sorted by bucket, so that no bucket spans two batches."""
    buffered = None
    for batch in batches:
        buffered = (
            [pa.concat_arrays(pair) for pair in zip(buffered, batch)]
            if buffered
            else batch
        )
        buckets = buffered[1].to_numpy()
        if split_index := np.searchsorted(buckets, buckets[-1]):
            yield [column[:split_index] for column in buffered]
            buffered = [column[split_index:] for column in buffered]
    if buffered:
        yield buffered


def _scan_for_repeats(
    fragments: pa.Array,
    buckets: pa.Array,
    first_ids: pa.Array,
    last_ids: pa.Array,
    digests: pa.Array,
    width: int,
    fold: bool,
) -> Columns:
    """List each fragment's repeats that occur in more than one document."""
    data = to_utf8_bytes(fragments)
    min_ids = first_ids.to_numpy()
    max_ids = last_ids.to_numpy()
    lengths, members, offsets = find_maximal_repeats(data, min_ids < max_ids, width)
    rows = members.values
    group_starts = members.offsets[:-1]
    groups = members.owners()
    group_min_ids = np.minimum.reduceat(min_ids[rows], group_starts)
    cross_doc = np.flatnonzero(
        (group_min_ids < np.maximum.reduceat(max_ids[rows], group_starts))[groups]
    )
    occurrences = [
        rows[cross_doc],
        offsets[cross_doc],
        lengths[groups[cross_doc]],
        group_min_ids[groups[cross_doc]],
    ]
    if fold:
        occurrences = _collapse_window_runs(
            *occurrences, windows=data.sizes - width + 1, last_ids=max_ids, width=width
        )
    else:
        group_ids = span_hashes(
            data.values,
            data.offsets[rows[group_starts]] + offsets[group_starts],
            lengths,
        )
        order = np.argsort(occurrences[0], stable=True)
        occurrences = [
            column[order]
            for column in (*occurrences, group_ids.view(np.int64)[groups[cross_doc]])
        ]

    rows, *fields = occurrences
    names = ["offset", "length", "first_doc_id", "group_id"][: len(fields)]
    repeats = Ragged(pa.StructArray.from_arrays(fields, names), run_offsets(rows))
    fragment_rows = rows[repeats.offsets[:-1]]
    return buckets.take(fragment_rows), digests.take(fragment_rows), repeats.to_arrow()


def _collapse_window_runs(
    rows: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    first_ids: np.ndarray,
    windows: np.ndarray,
    last_ids: np.ndarray,
    width: int,
) -> list[np.ndarray]:
    """Collapse each fragment's consecutive windows with the same first document into runs.

    Runs whose first document is the fragment's last document are dropped.
    """
    starts = sizes_to_offsets(windows)
    window_counts = lengths - width + 1
    min_ids = Ragged(last_ids.repeat(windows), starts)
    np.minimum.at(
        min_ids.values,
        concat_ranges(starts[rows] + offsets, window_counts),
        first_ids.repeat(window_counts),
    )
    window_rows = min_ids.owners()
    boundaries = run_offsets(min_ids.values, window_rows)
    rows, first_ids = window_rows[boundaries[:-1]], min_ids.values[boundaries[:-1]]
    runs = (
        rows,
        boundaries[:-1] - starts[rows],
        np.diff(boundaries) + width - 1,
        first_ids,
    )
    return [column[first_ids < last_ids[rows]] for column in runs]


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> Columns:
    """Merge each text's overlapping or adjacent spans and remove them from the text."""
    data = to_utf8_bytes(texts)
    packed_spans = Ragged.from_arrow(spans)
    rows = packed_spans.owners()
    starts = data.offsets[rows] + (packed_spans.values >> 32)
    ends = starts + (packed_spans.values & 0xFFFFFFFF)
    if whole_characters:
        is_continuation = np.append(data.values >> 6 == 2, False)
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    # With starts and ends sorted independently, an end before the next start marks a gap.
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = (ends[:-1] < starts[1:]) | (rows[:-1] < rows[1:])
    rows = rows[is_gap[:-1]]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]

    lengths = ends - starts
    merged_spans = pa.StructArray.from_arrays(
        [starts - data.offsets[rows], lengths], ["start", "length"]
    )
    removed_spans = Ragged(merged_spans, np.searchsorted(starts, data.offsets))
    kept_bytes = np.delete(data.values, concat_ranges(starts, lengths))
    offsets = sizes_to_offsets(data.sizes - removed_spans.sums(lengths))
    return removed_spans.to_arrow(), to_binary_array(Ragged(kept_bytes, offsets))
