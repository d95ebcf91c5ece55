"""SentencePiece encoding with seeded BPE-dropout, and lossless decoding.

Each text starts as a sequence of characters. A priority queue holds every adjacent pair that forms
a piece, ordered by best score and then leftmost position. Each popped pair is merged unless a keyed
hash drops it (Provilkov et al., "BPE-Dropout", 2020). Using a hash instead of a random generator
keeps task retries deterministic. Without dropout, the output matches the SentencePiece library.

A merge cannot span two characters that are never adjacent in any piece, so a text splits into short
segments, mostly words, with independent queues. All segments in a batch are merged in lockstep.
"""

import heapq
import json
import os
from base64 import b64encode
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    format_string,
    from_json,
    get,
    lit,
    make_valid_utf8,
    raise_error,
    substr,
    transform,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)
from tillhouse.llm.frames import Columns, columns_except, with_arrow_columns

_SPACE_MARK = "▁"
_UNIT_WIDTHS = (1, 4, 8, 16, 64)
_NO_PIECE, _ABSORBED = -1, -2
_EMPTY = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback, stored as lookup tables."""

    surfaces: pa.Array  # piece id -> decoded bytes
    ranks: np.ndarray  # piece id -> rank by descending score
    byte_ids: np.ndarray  # byte -> piece id
    char_ids: (
        np.ndarray
    )  # code point -> piece id, with a trailing sentinel for higher code points
    pairs: (
        pd.Index
    )  # left << 32 | right, for adjacent symbols that form or occur within a piece
    results: (
        np.ndarray
    )  # pair index -> merged piece id, with a trailing sentinel for unknown pairs

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Read a model file, by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        sp = SentencePieceProcessor(model_file=path)
        piece_ids = range(len(sp))
        special_checks = sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte
        vocab = {
            sp.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }
        byte_ids = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        surfaces = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}

        chars = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        char_ids = np.full(max(chars) + 2, _NO_PIECE)
        char_ids[[*chars]] = [*chars.values()]
        splits = {pair for piece in vocab for pair in pairwise(piece)}
        splits |= {
            (piece[:i], piece[i:]) for piece in vocab for i in range(1, len(piece))
        }
        merges = {
            vocab[left] << 32 | vocab[right]: vocab.get(left + right, _NO_PIECE)
            for left, right in splits
            if left in vocab and right in vocab
        }
        model = cls(
            pa.array([surfaces.get(piece_id, b"") for piece_id in piece_ids]),
            np.unique(
                [-sp.get_score(piece_id) for piece_id in piece_ids], return_inverse=True
            )[1],
            np.array(byte_ids),
            char_ids,
            pd.Index([*merges]),
            np.array([*merges.values(), _NO_PIECE]),
        )
        sample = "  Tokenizers  merge\tcharacters: ﬁ \U0010fffd 2024"
        if model.encode(pa.array([sample]), pa.array([0]))[0][0].as_py() != sp.encode(
            sample
        ):
            raise ValueError(
                f"{path} is no merge-type model with byte fallback and unchanged text"
            )
        return model

    @cached_property
    def merges(self) -> dict[int, int]:
        """Mapping from packed pair to merged piece id, for scalar lookups."""
        return dict(zip(self.pairs.tolist(), self.results.tolist()))

    def slots(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the index of each adjacent pair in ``pairs``, or -1 if it is missing."""
        return self.pairs.get_indexer(pd.Index(left_ids << 32 | right_ids, copy=False))

    def encode(self, texts: pa.Array, keys: pa.Array, dropout: float = 0.0) -> Columns:
        """Encode each text as token ids, using its 64-bit key to seed dropout."""
        strings = [" " + text if text else "" for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        chars = Ragged(code_points, sizes_to_offsets([*map(len, strings)]))
        symbols = _Segmentation(self, chars, keys.to_numpy(), dropout).finish()

        starts = np.flatnonzero(symbols != _ABSORBED)
        ids = symbols[starts]
        counts = np.ones(len(starts), int)
        is_oov = ids == _NO_PIECE
        oov_chars = code_points[starts[is_oov]]
        counts[is_oov] += np.searchsorted([0x80, 0x800, 0x10000], oov_chars, "right")
        ids = ids.repeat(counts)
        fallback = np.frombuffer(
            oov_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == _NO_PIECE] = self.byte_ids[fallback]
        offsets = sizes_to_offsets(counts)[
            np.searchsorted(starts, chars.offsets)
        ].astype(np.int32)
        return [
            pa.ListArray.from_arrays(
                offsets, ids.astype(np.int32), mask=texts.is_null()
            )
        ]

    def decode(self, token_ids: pa.Array) -> Columns:
        """Decode each array of token ids to text."""
        data = to_utf8_bytes(self.surfaces.take(token_ids.flatten()))
        offsets = data.offsets[
            sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        parts = (data.values[start:end].tobytes() for start, end in pairwise(offsets))
        texts = [part.removeprefix(b" ").decode(errors="replace") for part in parts]
        return [pa.array(texts, pa.string(), mask=np.asarray(token_ids.is_null()))]


class _Segmentation:
    """BPE merge state for a batch. Each symbol is stored at the position of its first character."""

    def __init__(
        self, model: PieceModel, chars: Ragged, keys: np.ndarray, dropout: float
    ) -> None:
        self.model = model
        self.symbols = model.char_ids.take(chars.values, mode="clip")
        self.following = np.arange(1, len(self.symbols) + 1)
        self.preceding = np.arange(-1, len(self.symbols))
        self.salts = (
            concat_ranges(mix64(keys).view(np.int64), chars.sizes).view(np.uint64)
            * GOLDEN_RATIO_64
        )
        self.skip_below = round(dropout * 2**53)
        pair_idx = model.slots(self.symbols, np.roll(self.symbols, -1))
        pair_idx[chars.offsets[1:][chars.sizes > 0] - 1] = -1
        self.offers = model.results[pair_idx]
        self.unit_offsets = np.append(0, np.flatnonzero(pair_idx < 0) + 1)

    def finish(self) -> np.ndarray:
        """Drain every segment's merge queue and return the resulting symbols."""
        starts = self.unit_offsets[:-1]
        sizes = np.diff(self.unit_offsets)
        for prev_width, width in pairwise(_UNIT_WIDTHS):
            in_bucket = (sizes > prev_width) & (sizes <= width)
            self._merge_in_step(starts[in_bucket], sizes[in_bucket], width)
        for segment in np.flatnonzero(sizes > _UNIT_WIDTHS[-1]):
            self._merge_by_heap(*self.unit_offsets[segment : segment + 2].tolist())
        return self.symbols

    def _taken(self, lefts: np.ndarray | list[int]) -> np.ndarray:
        return (
            mix64(self.salts[lefts] ^ self.offers[lefts].view(np.uint64)) >> 11
            >= self.skip_below
        )

    def _merge(self, lefts: np.ndarray | int) -> None:
        rights = self.following[lefts]
        self.symbols[lefts], self.symbols[rights] = self.offers[lefts], _ABSORBED
        self.following[lefts] = successors = self.following[rights]
        self.preceding[successors] = lefts

    def _merge_in_step(self, starts: np.ndarray, sizes: np.ndarray, width: int) -> None:
        """Merge short segments in lockstep, popping from every queue (matrix column) each round."""
        num_segments = len(starts)
        queues = np.full((width, num_segments), _EMPTY, np.int32)
        # Flat indexing is faster in NumPy than 2-D indexing or a boolean mask.
        flat_queues = queues.reshape(-1)
        priorities = np.append(self.model.ranks * width, _EMPTY)

        def enqueue(
            segments: np.ndarray, positions: np.ndarray, candidates: np.ndarray
        ) -> None:
            entries = np.minimum(priorities[candidates] + positions, _EMPTY)
            flat_queues[positions * num_segments + segments] = entries.astype(np.int32)

        segments, positions = np.arange(num_segments).repeat(sizes - 1), concat_ranges(
            0, sizes - 1
        )
        enqueue(segments, positions, self.offers[starts[segments] + positions])
        ends = starts + sizes
        while len(segments := np.flatnonzero((best := queues.min(0)) < _EMPTY)):
            positions = (best[segments] % width).astype(int)
            flat_queues[positions * num_segments + segments] = _EMPTY
            lefts = starts[segments] + positions
            accepted = np.flatnonzero(self._taken(lefts))
            segments, lefts = segments[accepted], lefts[accepted]
            segment_starts = starts[segments]
            flat_queues[
                (self.following[lefts] - segment_starts) * num_segments + segments
            ] = _EMPTY
            self._merge(lefts)
            with_prev = np.flatnonzero(lefts > segment_starts)
            with_next = np.flatnonzero(self.following[lefts] < ends[segments])
            segments = np.concatenate([segments[with_prev], segments[with_next]])
            lefts = np.concatenate([self.preceding[lefts[with_prev]], lefts[with_next]])
            pair_idx = self.model.slots(
                self.symbols[lefts], self.symbols[self.following[lefts]]
            )
            self.offers[lefts] = candidates = self.model.results[pair_idx]
            enqueue(segments, lefts - starts[segments], candidates)

    def _merge_by_heap(self, start: int, end: int) -> None:
        """Merge a long segment using a heap, since lockstep merging would take quadratic time."""
        heap = []

        def enqueue(left: int) -> None:
            if left >= start and (right := self.following[left]) < end:
                pair = self.symbols[left] << 32 | self.symbols[right]
                self.offers[left] = candidate = self.model.merges.get(pair, _NO_PIECE)
                if candidate != _NO_PIECE:
                    heapq.heappush(
                        heap, (int(self.model.ranks[candidate]), left, candidate)
                    )

        for position in range(start, end):
            enqueue(position)
        while heap:
            _, left, candidate = heapq.heappop(heap)
            is_current = (
                self.symbols[left] != _ABSORBED and self.offers[left] == candidate
            )
            if is_current and self._taken([left])[0]:
                self._merge(left)
                enqueue(int(self.preceding[left]))
                enqueue(left)


def encode_pieces(
    docs: DataFrame, model: PieceModel, *, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize ``text`` into ``token_ids``, replacing any existing column with that name.

    Each merge is skipped with probability ``dropout``, based on a hash of the seed, ``doc_id``,
    position and piece. Use a new seed for each epoch. Rows with the same id (including null) and
    text get the same tokens. Null text yields null and empty text yields no tokens. Byte fallback
    is used for out-of-vocabulary characters and for a literal U+2581, which would otherwise decode
    as a space. Long texts are never truncated, and empty input returns no rows.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    encode = partial(model.encode, dropout=dropout)
    key = xxhash64(lit(seed), "doc_id")
    return with_arrow_columns(docs, encode, ["text", key], "token_ids array<int>")


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, replacing any existing column with that name.

    This is the exact inverse of ``encode_pieces``, including for nulls. Null and control ids are
    skipped, invalid UTF-8 bytes decode to U+FFFD, and an out-of-range id raises an error.

    Uses built-in Spark functions so that a task that also encodes does not chain two Python
    workers, where the upstream worker's output would sit unread in the meantime.
    """
    # Use one literal for all pieces. Some hold partial characters, so validate UTF-8 after joining.
    vocab_json = json.dumps(
        [b64encode(surface).decode() for surface in model.surfaces.to_pylist()]
    )
    surfaces = from_json(lit(vocab_json), "array<binary>").cast("array<string>")

    def decode_piece(piece_id: Column) -> Column:
        error = raise_error(format_string("no piece has the id %s", piece_id))
        piece = get(surfaces, piece_id.try_cast("int"))
        return coalesce(piece, when(piece_id.isNotNull(), error))

    joined = make_valid_utf8(array_join(transform("token_ids", decode_piece), ""))
    decoded = df.select(*columns_except(df, ["decoded"]), joined.alias("decoded"))
    start = when(col("decoded").startswith(" "), 2).otherwise(1)
    return decoded.withColumn("decoded", substr("decoded", start))
