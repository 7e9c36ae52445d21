"""Bottom-k sketches of word shingles (Broder, 1997): the k smallest values of one hash function."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from aerolake.llm.arrays import chain, lengths_to_offsets
from aerolake.llm.text import hash_words

_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and sketch-based candidate filtering.

    Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least
    ``threshold``. A sketch has ``size`` values. The false negative rate of the sketch estimate is
    at most ``miss`` for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    threshold: Fraction = Fraction(3, 4)
    words: int = 5
    size: int = 96
    miss: float = 1e-9

    @cached_property
    def least_overlap(self) -> int:
        """The minimum number of shared values in a full union sketch to compare a pair exactly."""
        p, k = float(self.threshold), self.size
        binomial_pmf = (
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        return max(sum(tail <= self.miss for tail in accumulate(binomial_pmf)), 1)

    def sketch(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[list[int], list[np.ndarray]]:
        """Return the distinct shingle count and sorted sketch of each text."""
        word_hashes, word_counts = hash_words(texts)
        num_windows = max(len(word_hashes) - self.words + 1, 0)
        shingles = chain(
            *(word_hashes[shift : shift + num_windows] for shift in range(self.words))
        )
        sizes, sketches = [], []
        for start, count in zip(
            lengths_to_offsets(word_counts).tolist(), word_counts.tolist()
        ):
            if 0 < count < self.words:
                values = chain(*word_hashes[start : start + count, None])
            else:
                values = shingles[start : start + max(count - self.words + 1, 0)]
            values = np.sort(values.view(np.int64))
            values = np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
            sizes.append(len(values))
            sketches.append(values[: self.size])
        return sizes, sketches

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the unhashed shingle set. A text with too few words forms a single shingle."""
        words = text.lower().split()
        width = min(self.words, len(words))
        return set(map(b" ".join, zip(*(words[shift:] for shift in range(width)))))

    def confirms(self, left: set[bytes], right: set[bytes]) -> bool:
        """Check whether the exact Jaccard similarity of two non-empty sets meets the threshold."""
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def estimates(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate each candidate's Jaccard similarity: the shared fraction of the union sketch."""
        merged = np.sort(
            np.hstack([candidates, np.broadcast_to(sketch, candidates.shape)])
        )
        is_first = merged != _EMPTY_SLOT
        is_shared = is_first[:, 1:] & (merged[:, 1:] == merged[:, :-1])
        is_first[:, 1:] &= ~is_shared
        ranks = is_first.cumsum(axis=1)
        return (is_shared & (ranks[:, 1:] <= self.size)).sum(axis=1) / ranks[
            :, -1
        ].clip(1, self.size)

    def links(
        self, texts: pa.ChunkedArray, labels: np.ndarray, is_probe: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return edges between labels that connect each probe to its non-probe near duplicates.

        Texts with the same component label are already connected and are never compared.
        Components merge as edges are found, so there are fewer edges than texts.
        """
        sizes, sketches = self.sketch(texts)
        sizes, labels = np.array(sizes), labels.copy()
        padded = np.full((len(sketches), self.size), _EMPTY_SLOT)
        postings = defaultdict(list)
        for row, sketch in enumerate(sketches):
            padded[row, : len(sketch)] = sketch
            if not is_probe[row]:
                for value in sketch.tolist():
                    postings[value].append(row)
        get_postings = cache(lambda value: np.array(postings[value]))
        get_shingles = cache(lambda row: self.shingles(texts[row].as_py()))
        cutoff, (numerator, denominator) = (
            self.least_overlap / self.size,
            self.threshold.as_integer_ratio(),
        )

        edges = []
        for probe in np.flatnonzero(is_probe).tolist():
            hits = [
                get_postings(value)
                for value in sketches[probe].tolist()
                if value in postings
            ]
            if len(hits) / len(sketches[probe]) < cutoff:
                continue
            overlaps = np.bincount(np.concatenate(hits), minlength=len(sizes))
            min_sizes = np.minimum(sizes, sizes[probe])
            max_sizes = np.maximum(sizes, sizes[probe])
            is_candidate = (overlaps / len(sketches[probe]) >= cutoff) & (
                labels != labels[probe]
            )
            rows = np.flatnonzero(
                is_candidate & (min_sizes * denominator >= max_sizes * numerator)
            )
            estimates = self.estimates(padded[probe], padded[rows])
            rows = rows[np.argsort(-estimates)[: np.count_nonzero(estimates >= cutoff)]]
            for row in rows.tolist():
                if labels[row] != labels[probe] and self.confirms(
                    get_shingles(probe), get_shingles(row)
                ):
                    edges.append((int(labels[probe]), int(labels[row])))
                    labels[labels == labels[probe]] = labels[row]
        return edges
