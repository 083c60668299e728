"""Column functions for byte-level byte-pair encoding (BPE) and decoding, using a rank file as the vocabulary."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.llm.arrays import map_chunks, counts_to_offsets, concat_ranges, to_lists

# The pre-tokenization pattern used to train the public 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers added after Unicode 16.0. They are treated as symbols to match tiktoken,
# whether or not the installed ``regex`` version recognizes them.
_NEWER_CHARACTERS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)

# Sentinel rank for a pair that cannot be merged. Also used as the padding ID.
_NO_RANK = np.iinfo(np.int32).max
_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
# Keep chunks small: each piece is briefly held as a Python string, which uses many times its size in memory.
_CHUNK_SIZE = 1 << 19


def load_tokenizer(
    filename: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Load a rank file (one Base64 token and its rank per line) from ``directory``, by default ``$TOKENIZER_DIR``."""
    fields = (
        (Path(directory or os.environ["TOKENIZER_DIR"]) / filename).read_bytes().split()
    )
    return Tokenizer(
        dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        ),
        pattern,
    )


class Tokenizer:
    """A BPE tokenizer without special tokens. A token's ID is also its rank, and lower ranks are merged first.

    Each match of ``pattern`` is a *piece* and is encoded independently. The distinct pieces in a chunk are
    bucketed by length, and each bucket is a padded matrix with one row per piece. The vocabulary is serialized
    with the tasks, and no shuffle is needed.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _PairTable(ranks)
        self._pattern = regex.compile(pattern)

    def encode(self, text: Column) -> Column:
        """Encode the full text as token IDs. Null gives an empty array, and invalid UTF-8 is replaced with U+FFFD."""
        valid_text = F.make_valid_utf8(F.coalesce(text, F.lit("")))
        return map_chunks(valid_text, self.encode_batch, "array<int>", _CHUNK_SIZE)

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to bytes. Return null if the array is null or contains a null or unknown ID."""
        return map_chunks(ids, self.decode_batch, "binary", _CHUNK_SIZE)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        has_newer_characters = pc.match_substring_regex(texts, _NEWER_CHARACTERS)
        split_texts = list(
            map(self._split, texts.to_pylist(), has_newer_characters.to_pylist())
        )
        pieces = (
            pa.array(list(chain.from_iterable(split_texts)), pa.string())
            .cast(pa.binary())
            .dictionary_encode()
        )
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        piece_offsets = counts_to_offsets(
            np.array([len(text_pieces) for text_pieces in split_texts], np.int64)
        )
        return pa.ListArray.from_arrays(
            encoded.offsets.take(piece_offsets), encoded.values
        )

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        decoded = pc.binary_join(
            to_lists(tokens, pc.list_value_length(ids).fill_null(0).to_numpy()), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _split(self, text: str, has_newer_characters: bool) -> list[str]:
        if not has_newer_characters:
            return self._pattern.findall(text)
        masked_text = regex.sub(_NEWER_CHARACTERS, "\ufffd", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in a flat buffer of byte IDs, overwriting the start of each piece with its merged token IDs."""
        lengths = pc.binary_length(pieces).to_numpy()
        starts = counts_to_offsets(lengths)[:-1]
        ids = self._byte_ids[np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)]
        token_counts = np.ones(len(pieces), np.int64)
        # A piece found in the vocabulary is encoded as one token, even if no sequence of merges produces it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        buckets = np.where(vocab_ids >= 0, -1, np.searchsorted(_BUCKET_WIDTHS, lengths))

        for bucket, width in enumerate(_BUCKET_WIDTHS):
            indices = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(indices), width + 2), _NO_RANK, np.int32)
            matrix[:, 1:-1][np.arange(width) < lengths[indices, None]] = ids[
                concat_ranges(starts[indices], lengths[indices])
            ]
            for rows, merged in self._merge_rows(matrix):
                finished = indices[rows]
                token_mask = merged != _NO_RANK
                token_counts[finished] = token_mask.sum(axis=1)
                ids[concat_ranges(starts[finished], token_counts[finished])] = merged[
                    token_mask
                ]

        oversized = np.flatnonzero(buckets == len(_BUCKET_WIDTHS))
        if len(oversized):
            ranks = {token: rank for rank, token in enumerate(self._tokens.to_pylist())}
            for index in oversized:
                merged = _merge_long_piece(pieces[index].as_py(), ranks)
                token_counts[index] = len(merged)
                ids[starts[index] : starts[index] + len(merged)] = merged
        return to_lists(ids[concat_ranges(starts, token_counts)], token_counts)

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Repeatedly merge each row's leftmost lowest-ranked pair, yielding the indices and IDs of finished rows.

        Rows are padded at both ends. Each iteration drops the finished rows, shrinks the matrix by one column,
        and looks up only the two pairs adjacent to the new token.
        """
        rows = np.arange(len(ids))
        ranks = self._pairs.rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            positions = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(rows)), positions]
            can_merge = merged_ids != _NO_RANK
            yield rows[~can_merge], ids[~can_merge]
            rows = rows[can_merge]
            positions = positions[can_merge]
            merged_ids = merged_ids[can_merge]
            ids = _delete_per_row(ids[can_merge], positions)
            ranks = _delete_per_row(ranks[can_merge], positions)
            active_rows = np.arange(len(rows))
            ids[active_rows, positions] = merged_ids
            ranks[active_rows, positions - 1] = self._pairs.rank(
                ids[active_rows, positions - 1], merged_ids
            )
            ranks[active_rows, positions] = self._pairs.rank(
                merged_ids, ids[active_rows, positions + 1]
            )


class _PairTable:
    """A linear-probing hash table that maps a pair of token IDs to the ID of the merged token."""

    _FREE = -1
    _MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, values = np.array(merges, np.int64).reshape(-1, 2).T
        self._bits = len(merges).bit_length() + 2
        self._keys = np.full(1 << self._bits, self._FREE, np.int64)
        self._values = np.full(1 << self._bits, _NO_RANK, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_free = self._keys[slots] == self._FREE
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next(slots[~inserted])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        collisions = np.flatnonzero(self._holds_other(slots, keys))
        while len(collisions):
            slots[collisions] = self._next(slots[collisions])
            collisions = collisions[
                self._holds_other(slots[collisions], keys[collisions])
            ]
        return self._values[slots].reshape(left.shape)

    def _holds_other(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored_keys = self._keys[slots]
        return (stored_keys != keys) & (stored_keys != self._FREE)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * self._MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


def _delete_per_row(matrix: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the matrix with the element at ``positions[i]`` removed from each row ``i``."""
    return np.where(
        np.arange(matrix.shape[1] - 1) < positions[:, None],
        matrix[:, :-1],
        matrix[:, 1:],
    )


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges using a heap, for pieces so long that the quadratic matrix algorithm would stall the task."""
    size = len(piece)
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        if (
            start >= 0
            and (middle := ends[start]) < size
            and (token := piece[start : ends[middle]]) in ranks
        ):
            heapq.heappush(heap, (ranks[token], start, middle, ends[middle]))

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
