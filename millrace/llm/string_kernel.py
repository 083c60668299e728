"""A gap-weighted subsequence kernel on words (Lodhi et al., 2002), evaluated against a fixed set of landmarks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np

from millrace.llm.arrays import code_points, concat_ranges

_WORDS_PER_BATCH = 1024
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Pack each occurrence's word index, subsequence hash and gap count into one integer so a single sort groups them.
_KEY_BITS, _GAP_BITS = 44, 4


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences of ``length`` characters, counting word boundaries as characters.

    An occurrence may skip up to ``max_gaps`` characters, each multiplying its weight by ``decay``. This keeps a
    word with insertions or deletions similar to the original. The kernel is normalised and squared
    to suppress the many weak similarities between unrelated words.
    """

    length: int = 3
    max_gaps: int = 2
    decay: float = 0.7

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse L2-normalised feature vectors as arrays of word indices, subsequence hashes and weights."""
        chars = code_points("".join(f" {word} " for word in words)).astype(np.uint64)
        word_ids = np.repeat(
            np.arange(len(words), dtype=np.uint64), [len(word) + 2 for word in words]
        )
        occurrences = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            span = offsets[-1]
            starts = np.flatnonzero(word_ids[:-span] == word_ids[span:])
            keys = chars[starts] * _MULTIPLIER
            for offset in offsets:
                keys = (keys + chars[starts + offset]) * _MULTIPLIER
            occurrences.append(
                (word_ids[starts] << _KEY_BITS | keys >> (64 - _KEY_BITS)) << _GAP_BITS
                | span + 1 - self.length
            )
        occurrences = np.sort(np.concatenate(occurrences))
        entries = occurrences >> _GAP_BITS
        group_starts = np.flatnonzero(np.diff(entries, prepend=~entries[:1]))
        weights = np.add.reduceat(
            (self.decay ** np.arange(self.max_gaps + 1))[
                occurrences % (1 << _GAP_BITS)
            ],
            group_starts,
        )
        word_ids, keys = np.divmod(entries[group_starts].view(np.int64), 1 << _KEY_BITS)
        return (
            word_ids,
            keys,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )


class Landmarks:
    """Landmark words for a Nystroem approximation of the kernel, with an inverted index on their subsequences."""

    def __init__(self, words: Sequence[str], kernel: SubsequenceKernel) -> None:
        self.words, self.kernel = list(words), kernel
        word_ids, keys, weights = kernel.features(self.words)
        order = np.argsort(keys, kind="stable")
        self._keys, self._starts, self._counts = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        self._owners = word_ids[order]
        self._weights = weights[order]

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between ``words`` and the landmarks."""
        blocks = map(self._block, batched(words, _WORDS_PER_BATCH))
        return np.concatenate([np.zeros((0, len(self.words))), *blocks])

    def expand(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Compute ``similarities(words) @ coefficients`` in batches, without materializing the full kernel matrix."""
        blocks = (
            (self._block(batch) * coefficients).sum(axis=1)
            for batch in batched(words, _WORDS_PER_BATCH)
        )
        return np.concatenate([np.zeros(0), *blocks])

    def whitening(self) -> np.ndarray:
        """Return the matrix that projects similarities to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(self.words))
        is_positive = eigenvalues > 1e-9
        return eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive])

    def _block(self, words: Sequence[str]) -> np.ndarray:
        width = len(self.words)
        if not len(self._keys):
            return np.zeros((len(words), width))
        word_ids, keys, weights = self.kernel.features(words)
        positions = np.searchsorted(self._keys[:-1], keys)
        matches = np.flatnonzero(self._keys[positions] == keys)
        counts = self._counts[positions[matches]]
        postings = concat_ranges(self._starts[positions[matches]], counts)
        flat_indices = (
            np.repeat(word_ids[matches] * width, counts) + self._owners[postings]
        )
        products = np.repeat(weights[matches], counts) * self._weights[postings]
        return np.square(
            np.bincount(flat_indices, products, minlength=len(words) * width).reshape(
                len(words), width
            )
        )
