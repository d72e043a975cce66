"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A filter is a unit direction, and a unit vector passes it if their inner product meets a threshold. Two nearby vectors
are likely to pass a common filter. The directions are all concatenations of one codeword from each of a few small
codebooks, so the filters that a vector passes can be enumerated without an exhaustive search.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log, sqrt
from typing import Self

import numpy as np

_CODEBOOK_SIZE = 2048
_MIN_WIDTH, _MAX_WIDTH = 8, 64
_PASSED_PER_CODE = 3
_FILTERS_PER_VECTOR = 200
_CALIBRATION_VECTORS = 400
_TRIALS = 4000
_MOST_CODES = 2000

# Cosine similarities, measured after centring, for which filters are built.
_CENTRED_COSINES = (0.6, 0.7, 0.8)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@dataclass(frozen=True)
class ProductCode:
    """A product code. ``books[b, :, w]`` is codeword w of codebook b, and ``axes[b]`` is b's part of an orthonormal frame."""

    axes: np.ndarray
    books: np.ndarray

    @classmethod
    def draw(
        cls, seed: list[int], dimension: int, codebook_count: int, codebook_size: int
    ) -> ProductCode:
        """Sample a random code with ``codebook_size ** codebook_count`` directions.

        Very low-dimensional inputs are embedded in a larger space, and very high-dimensional ones are projected down.
        """
        rng = np.random.default_rng(seed)
        width = min(max(ceil(dimension / codebook_count), _MIN_WIDTH), _MAX_WIDTH)
        frame = np.linalg.qr(
            rng.standard_normal(
                sorted([dimension, codebook_count * width], reverse=True)
            )
        )[0]
        axes = (
            (frame if len(frame) == dimension else frame.T)
            .reshape(dimension, codebook_count, width)
            .swapaxes(0, 1)
        )
        codebooks = _l2_normalise(
            rng.standard_normal((codebook_count, codebook_size, width))
        ).swapaxes(1, 2) / sqrt(codebook_count)
        return cls(
            *(np.ascontiguousarray(values, np.float32) for values in (axes, codebooks))
        )

    def _scores(self, vectors: np.ndarray) -> np.ndarray:
        subvectors = vectors.astype(np.float32) @ self.axes
        return (
            subvectors
            / np.linalg.norm(subvectors, axis=(0, 2), keepdims=True)
            @ self.books
        )

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the direction closest to each vector."""
        codebook_count, _, codebook_size = self.books.shape
        return np.ravel_multi_index(
            self._scores(vectors).argmax(axis=2), (codebook_size,) * codebook_count
        )

    def list_decode(
        self, vectors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (vector index, direction id) pairs whose inner product is at least ``threshold``.

        Directions are extended one codebook at a time, pruning any prefix whose best completion misses the threshold.
        """
        scores = self._scores(vectors)
        score_gaps = scores.max(axis=2, keepdims=True) - scores
        slack = scores.max(axis=2).sum(axis=0) - threshold
        vector_indices = np.flatnonzero(slack >= 0)
        slack = slack[vector_indices]
        direction_ids = np.zeros(len(vector_indices), np.int64)
        for gaps in score_gaps:
            rows, codewords = np.nonzero(gaps[vector_indices] <= slack[:, None])
            vector_indices = vector_indices[rows]
            direction_ids = direction_ids[rows] * gaps.shape[1] + codewords
            slack = slack[rows] - gaps[vector_indices, codewords]
        return vector_indices, direction_ids

    def bar_for(self, vectors: np.ndarray, filters_per_vector: float) -> float:
        """Find the highest threshold at which the vectors pass at least ``filters_per_vector`` filters on average."""
        threshold = float(self._scores(vectors).max(axis=2).sum(axis=0).max())
        while len(self.list_decode(vectors, threshold)[0]) < filters_per_vector * len(
            vectors
        ):
            threshold -= 0.02 / sqrt(self.books[..., 0].size)
        return threshold


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes of the same dimension, with a shared threshold (``bar``)."""

    codes: tuple[ProductCode, ...]
    bar: float

    @classmethod
    def with_recall(
        cls,
        dimension: int,
        vector_count: int,
        cosine: float,
        recall: float,
        seed: int = 0,
    ) -> CapFilters:
        """Build filters selective enough to separate ``vector_count`` unrelated vectors.

        Codes are added until a fraction ``recall`` of simulated pairs at exactly ``cosine`` pass a common filter. Each
        code is randomly rotated, so this recall holds for any such pair, regardless of the data distribution. If too
        many codes would be needed, fall back to a single filter that all vectors pass, so every pair is verified.
        """
        direction_count = _FILTERS_PER_VECTOR * vector_count
        codebook_count = max(ceil(log(direction_count, _CODEBOOK_SIZE)), 2)
        codebook_size = ceil(direction_count ** (1 / codebook_count))
        codes = [ProductCode.draw([seed, 0], dimension, codebook_count, codebook_size)]

        first, orthogonal = _l2_normalise(
            np.random.default_rng(seed).standard_normal((2, _TRIALS, dimension))
        )
        orthogonal -= first * (orthogonal * first).sum(axis=1, keepdims=True)
        second = (
            cosine * first + sqrt(1 - cosine**2) * _l2_normalise(orthogonal)
            if dimension > 1
            else first
        )
        threshold = codes[0].bar_for(first[:_CALIBRATION_VECTORS], _PASSED_PER_CODE)
        while True:
            decoded = [
                codes[-1].list_decode(side, threshold) for side in (first, second)
            ]
            matched = (
                np.intersect1d(
                    *(
                        indices + _TRIALS * direction_ids
                        for indices, direction_ids in decoded
                    )
                )
                % _TRIALS
            )
            first, second = np.delete(first, matched, axis=0), np.delete(
                second, matched, axis=0
            )
            if len(first) <= (1 - recall) * _TRIALS:
                return cls(tuple(codes), threshold)
            if len(codes) == _MOST_CODES:
                return cls((ProductCode.draw([seed], dimension, 1, 1),), -np.inf)
            codes.append(
                ProductCode.draw(
                    [seed, len(codes)], dimension, codebook_count, codebook_size
                )
            )

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a (vector index, filter id) pair for every filter that each unit vector passes."""
        vector_indices, direction_ids = zip(
            *(code.list_decode(vectors, self.bar) for code in self.codes)
        )
        filter_ids = [
            ids * _MOST_CODES + code_index
            for code_index, ids in enumerate(direction_ids)
        ]
        return np.concatenate(vector_indices), np.concatenate(filter_ids)


def min_squared_radius(cosine: float) -> float:
    """Return the squared distance from a centre beyond which centred filters can find neighbours at ``cosine``."""
    return 2 * (1 - cosine) / (1 - _CENTRED_COSINES[0] ** 2)


@dataclass(frozen=True)
class CentredFilters:
    """Filters for unit vectors that may share a direction, in which case nearly all would pass the same ``plain`` ones.

    Centring spreads such vectors over all directions. If two are d apart and the farther one is r from the centre, the
    sine of their angle at the centre is at most d / r, so each vector uses the ``centred`` filters for its own r. Filters
    for a wider angle only add codes, so the nearer vector's codes are a superset of the farther one's. Two vectors that
    are both within ``min_squared_radius`` of the centre are matched by the plain filters.
    """

    cosine: float
    plain: CapFilters
    centred: tuple[CapFilters, ...]

    @classmethod
    def with_recall(
        cls,
        dimension: int,
        vector_count: int,
        cosine: float,
        recall: float,
        centre: bool,
    ) -> Self:
        """Build plain filters with ``CapFilters.with_recall``, plus filters for centred vectors if ``centre`` is set."""
        centred = (
            CapFilters.with_recall(dimension, vector_count, centred_cosine, recall)
            for centred_cosine in _CENTRED_COSINES
            if centre
        )
        return cls(
            cosine,
            CapFilters.with_recall(dimension, vector_count, cosine, recall),
            tuple(centred),
        )

    def nearest(self, vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return the id of the direction closest to each vector after centring."""
        return self.plain.codes[0].nearest(_directions_from_centres(centres, vectors))

    def passed(
        self, vectors: np.ndarray, centres: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a (vector index, filter id) pair for every filter passed. An all-zero centre means no centre."""
        squared_radii = ((vectors - centres) ** 2).sum(axis=1)
        has_centre = centres.any(axis=1)
        levels = (
            np.searchsorted(
                2 * (1 - self.cosine) / (1 - np.square(_CENTRED_COSINES)), squared_radii
            )
            - 1
        )
        rows = np.flatnonzero(~has_centre | (levels < 0))
        vector_indices, filter_ids = self.plain.passed(vectors[rows])
        matches = [(rows[vector_indices], filter_ids)]
        for level, filters in enumerate(self.centred):
            rows = np.flatnonzero(has_centre & (levels.clip(0) == level))
            vector_indices, filter_ids = filters.passed(
                _directions_from_centres(centres[rows], vectors[rows])
            )
            matches.append((rows[vector_indices], ~filter_ids))
        return tuple(map(np.concatenate, zip(*matches)))


def _directions_from_centres(centres: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the unit direction from each centre to its vector, or the vector's own direction if they are equal."""
    return _l2_normalise(
        np.where(
            (vectors == centres).all(axis=1, keepdims=True), vectors, vectors - centres
        )
    )
