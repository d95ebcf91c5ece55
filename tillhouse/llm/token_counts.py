"""Incremental token counts that are updated after edits without re-encoding the whole text.

Each text is split into segments at pre-token boundaries, where token counts are additive. A
segment tree stores the character and token sums. An edit locates its segments by character offset,
re-encodes only those segments, and updates their ancestors. The trees are ordinary columns, so an
index can be stored as Parquet and edited again later.
"""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import cycle, zip_longest
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.frames import (
    Columns,
    columns_except,
    materialize,
    with_arrow_columns,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import rank_rows

# Byte-level BPE pre-tokenizer pattern: contractions, letters, digits, symbols and whitespace.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-token boundaries that depend only on the two adjacent characters: before whitespace, and
# before a comma or full stop that follows a Latin letter, digit, kana or ideograph.
_BOUNDARY_PATTERN = (
    r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-zぁ-んァ-ン一-龥])(?=[,.、。，])"
)

# Long whitespace pre-tokens, which would overflow the stack in tiktoken's regex engine.
_LONG_RUN_LENGTH = 1000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"([^\S\x1c-\x1f]{{{_LONG_RUN_LENGTH},}})(?![\S\x1c-\x1f])"
)

_TREES_SCHEMA = "n_tokens long, char_sums array<int>, token_sums array<int>"


@dataclass(frozen=True)
class TokenCounter:
    """Token counter defined by a byte-level BPE vocabulary and a minimum segment length."""

    ranks: dict[bytes, int]
    segment_chars: int = 256

    @classmethod
    def load(cls, path: str | None = None, segment_chars: int = 256) -> "TokenCounter":
        """Load a BPE rank file, by default ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        lines = map(bytes.split, file.read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, segment_chars
        )

    def segments(self, text: str) -> list[tuple[int, int]]:
        """Return the character count and token count of each segment of the text."""
        return [(len(part), self._count(part)) for part in self._segment.findall(text)]

    def _count(self, text: str) -> int:
        if len(text) < _LONG_RUN_LENGTH:
            return len(self._splitting.encode_ordinary(text))
        parts = zip(
            cycle([self._splitting, self._unsplit]),
            _LONG_WHITESPACE_PATTERN.split(text),
        )
        return sum(len(encoding.encode_ordinary(part)) for encoding, part in parts)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(PRE_TOKEN_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    @cached_property
    def _segment(self) -> re.Pattern:
        return re.compile(
            rf".{{{self.segment_chars},}}?(?:{_BOUNDARY_PATTERN})|.+", re.DOTALL
        )


@dataclass
class SegmentTree:
    """Character and token sums in heap order. The root is node 1; leaves fill the second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, segments: list[tuple[int, int]]) -> "SegmentTree":
        """Build a tree from the segments, padded with empty leaves to a power of two."""
        num_leaves = 1 << max(len(segments) - 1, 0).bit_length()
        tree = cls([0] * 2 * num_leaves, [0] * 2 * num_leaves)
        tree._assign(range(num_leaves, 2 * num_leaves), segments)
        return tree

    def find(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` (clamped to the text) and its start offset."""
        position = max(min(position, self.chars[1] - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, leaves: range, segments: list[tuple[int, int]]) -> None:
        """Replace a range of leaves with new segments, rebuilding the tree if they do not fit."""
        if len(segments) <= len(leaves):
            self._assign(leaves, segments)
            return
        nodes = list(zip(self.chars, self.tokens))
        spliced = (
            nodes[len(nodes) // 2 : leaves.start] + segments + nodes[leaves.stop :]
        )
        rebuilt = SegmentTree.over([segment for segment in spliced if segment[0]])
        self.chars, self.tokens = rebuilt.chars, rebuilt.tokens

    def _assign(self, nodes: range, segments: list[tuple[int, int]]) -> None:
        for node, segment in zip_longest(nodes, segments, fillvalue=(0, 0)):
            self.chars[node], self.tokens[node] = segment
        while nodes.start > 1:
            nodes = range(nodes.start // 2, nodes[-1] // 2 + 1)
            for node in nodes:
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def index_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add or replace ``n_tokens`` and the segment tree columns ``char_sums`` and ``token_sums``.

    Each row's full text is counted independently, and null text is treated as empty. Special tokens
    are encoded as ordinary text. Empty input produces empty output.
    """
    return with_arrow_columns(
        docs, partial(_build_token_trees, counter=counter), ["text"], _TREES_SCHEMA
    )


def apply_edits(
    index: DataFrame,
    edits: DataFrame,
    counter: TokenCounter,
    edits_per_pass: int = 50_000,
) -> DataFrame:
    """Update ``text``, ``n_tokens`` and the trees, and add the ``n_reencoded`` character count.

    An edit to ``doc_id`` replaces ``deleted`` characters at the zero-based offset ``start`` with
    ``inserted``. Edits are applied in ``seq`` order, each to the result of the previous one. Ties
    are broken by the other columns, nulls first, and identical edits are deduplicated. Ranges are
    clamped to the text. A null ``start`` appends; a null ``deleted`` or ``inserted`` deletes or
    inserts nothing.

    Rows with the same id all receive its edits. Rows with a null id are not edited, and edits for
    unknown ids are ignored. Null text is treated as empty when edited. Unedited texts are not sent
    to Python.

    No task holds more than ``edits_per_pass`` edits per document. Documents over that limit are
    processed separately, in as many materialized passes as needed to apply all their edits.
    """
    if edits_per_pass < 1:
        raise ValueError("edits_per_pass must be at least 1")
    edit = struct("seq", "start", "deleted", "inserted").alias("edit")
    edit_log = edits.filter(isnotnull("doc_id")).select("doc_id", edit)
    row_fields = *columns_except(index, ["n_reencoded"]), lit(0).cast("long").alias(
        "n_reencoded"
    )
    packed_docs = index.select("doc_id", struct(*row_fields).alias("row"))

    hot_ids = materialize(
        edit_log.groupBy("doc_id").count().filter(col("count") > edits_per_pass)
    )
    if hot_ids.isEmpty():
        return _apply_edit_log(packed_docs, edit_log, counter).select("row.*")
    regular_docs, regular_log = (
        lookup(df, hot_ids, "doc_id", "anti") for df in (packed_docs, edit_log)
    )
    hot_docs, hot_log = (
        lookup(df, hot_ids, "doc_id", "semi") for df in (packed_docs, edit_log)
    )
    for batch in _batch_edits(hot_log, edits_per_pass):
        hot_docs = materialize(_apply_edit_log(hot_docs, batch, counter))
    return (
        _apply_edit_log(regular_docs, regular_log, counter)
        .union(hot_docs)
        .select("row.*")
    )


def _batch_edits(edit_log: DataFrame, size: int) -> Iterator[DataFrame]:
    """Yield deduplicated edits in order, in batches of at most ``size`` per document."""
    ranked = rank_rows(edit_log.distinct(), "doc_id", "edit").rows
    first_positions = ranked.groupBy("doc_id").agg(F.min("position").alias("first"))
    batch_col = floor((col("position") - col("first")) / size).alias("portion")
    batched = materialize(
        lookup(ranked, first_positions, "doc_id").select("doc_id", "edit", batch_col)
    )
    for batch_id in range(batched.agg(F.max("portion")).first()[0] + 1):
        yield batched.filter(col("portion") == batch_id)


def _apply_edit_log(
    packed_docs: DataFrame, edit_log: DataFrame, counter: TokenCounter
) -> DataFrame:
    edits_by_doc = edit_log.groupBy("doc_id").agg(
        sort_array(collect_set("edit")).alias("edits")
    )
    has_edits = isnotnull("edits")
    state_cols = ["text", "char_sums", "token_sums"]
    inputs = [*(when(has_edits, col("row")[name]) for name in state_cols), "edits"]
    schema = f"text string, {_TREES_SCHEMA}, n_reencoded long"
    row = col("row").withField(
        "n_reencoded", col("row.n_reencoded") + col("n_reencoded")
    )
    for name in [*state_cols, "n_tokens"]:
        row = row.withField(
            name, when(has_edits, col(name)).otherwise(col("row")[name])
        )
    joined = lookup(packed_docs, edits_by_doc, "doc_id")
    updated = with_arrow_columns(
        joined, partial(_apply_batch_edits, counter=counter), inputs, schema
    )
    return updated.select("doc_id", row.alias("row"))


def _build_token_trees(texts: pa.Array, counter: TokenCounter) -> Columns:
    trees = (
        SegmentTree.over(counter.segments(text or "")) for text in texts.to_pylist()
    )
    return [*zip(*((tree.tokens[1], tree.chars, tree.tokens) for tree in trees))]


def _apply_batch_edits(*columns: pa.Array, counter: TokenCounter) -> Columns:
    rows = zip(*(column.to_pylist() for column in columns))
    unedited_result = None, None, None, None, 0
    results = (
        (
            _apply_document_edits(
                text or "", SegmentTree(chars, tokens), edits, counter
            )
            if edits
            else unedited_result
        )
        for text, chars, tokens, edits in rows
    )
    return [*zip(*results)]


def _apply_document_edits(
    text: str, tree: SegmentTree, edits: list[dict], counter: TokenCounter
) -> tuple:
    reencoded_chars = 0
    for edit in edits:
        start = (
            len(text)
            if edit["start"] is None
            else min(max(edit["start"], 0), len(text))
        )
        end = min(start + max(edit["deleted"] or 0, 0), len(text))
        # Include one character of context on each side so the outer boundaries remain valid.
        (first_leaf, region_start), (last_leaf, last_leaf_start) = tree.find(
            start - 1
        ), tree.find(end)
        region_end = last_leaf_start + tree.chars[last_leaf]
        region = (
            text[region_start:start] + (edit["inserted"] or "") + text[end:region_end]
        )
        tree.replace(range(first_leaf, last_leaf + 1), counter.segments(region))
        text = text[:region_start] + region + text[region_end:]
        reencoded_chars += len(region)
    return text, tree.tokens[1], tree.chars, tree.tokens, reencoded_chars
