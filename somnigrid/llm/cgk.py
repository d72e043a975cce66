"""Locality-sensitive hashing (LSH) for edit distance.

The CGK embedding of Chakraborty, Goldenberg and Koucký (STOC 2016) is a random walk over a sequence: each step emits
the current symbol, and a random bit derived from the step and that symbol decides whether to advance. Two walks with
the same random bits diverge after an edit and then resynchronize, so a small edit distance maps to a small Hamming
distance. Each LSH key hashes a few sampled steps of one walk. With enough walks and samples, similar sequences are
likely to collide on at least one key.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

PADDING = np.uint64(0)

_SAMPLED_STEPS = 3
_MIN_STRIDE = 4
_KEYS_PER_WALK = 8
_TRIALS = 500
_MAX_WALKS = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _random_odd_uint64(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(0, 2**64, shape, np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class EditHash:
    """A CGK hash family: a random multiplier (``coins``) per walk and step, and sampled steps and a salt per key."""

    coins: np.ndarray
    samples: np.ndarray
    salts: np.ndarray

    @classmethod
    def draw(cls, rng: np.random.Generator, size: int) -> EditHash:
        """Generate one random walk, long enough on average to consume ``size`` symbols.

        Each key covers a random range of the walk and samples one step from each third of that range.
        """
        steps_per_third = -(-2 * size // _SAMPLED_STEPS)
        shape = (1, _KEYS_PER_WALK, 1)
        strides = rng.integers(
            min(steps_per_third, _MIN_STRIDE),
            min(steps_per_third, 2 * _MIN_STRIDE),
            shape,
            endpoint=True,
        )
        starts = rng.integers(
            0, (steps_per_third - strides) * _SAMPLED_STEPS, endpoint=True
        )
        samples = (
            starts
            + strides * np.arange(_SAMPLED_STEPS)
            + rng.integers(0, strides.repeat(_SAMPLED_STEPS, 2))
        )
        coins = _random_odd_uint64(rng, 1, steps_per_third * _SAMPLED_STEPS)
        return cls(coins, samples, _random_odd_uint64(rng, 1, _KEYS_PER_WALK))

    @classmethod
    def with_recall(
        cls, size: int, edits: int, recall: float, seed: int = 0
    ) -> EditHash:
        """Build a hash family with enough walks to reach ``recall`` on pairs that are ``edits`` edits apart.

        The target must be met separately for each simulated edit pattern. If that needs too many walks, fall back to a
        single constant key, so that every pair is verified.
        """
        rng = np.random.default_rng([seed, size, edits])
        originals = _random_odd_uint64(rng, _TRIALS, size)
        edited_by_pattern = _simulate_edit_patterns(rng, originals, edits)
        edited = np.concatenate(edited_by_pattern)
        missed = np.arange(len(edited_by_pattern) * _TRIALS)
        walks = []
        while (
            np.bincount(missed // _TRIALS, minlength=1).max() > (1 - recall) * _TRIALS
        ):
            if len(walks) == _MAX_WALKS:
                return cls(
                    walks[0].coins, np.zeros((1, 1, 0), int), walks[0].salts[:, :1]
                )
            walks.append(walk := cls.draw(rng, size))
            missed = missed[
                (
                    walk.keys(originals)[missed % _TRIALS] != walk.keys(edited[missed])
                ).all(axis=1)
            ]
        return cls(
            *(
                np.concatenate(parts)
                for parts in zip(*((w.coins, w.samples, w.salts) for w in walks))
            )
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings with shape (walks, steps, windows). Steps past a window's end emit padding."""
        num_windows, window_size = windows.shape
        num_walks, num_steps = self.coins.shape
        padded = np.full((num_windows, max(window_size, num_steps)), PADDING)
        padded[:, :window_size] = windows
        positions = np.tile(np.arange(num_windows) * padded.shape[1], (num_walks, 1))
        embeddings = np.empty((num_walks, num_steps, num_windows), np.uint64)
        for step in range(num_steps):
            embeddings[:, step] = symbols = padded.take(positions)
            positions += (symbols * self.coins[:, step, None]).view(np.int64) < 0
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of LSH keys for each row of 64-bit symbols."""
        embeddings = self.embed(windows)
        walk_indices = np.arange(len(self.coins))[:, None]
        keys = np.broadcast_to(self.salts[..., None], (*self.salts.shape, len(windows)))
        for steps in self.samples.transpose(2, 0, 1):
            keys = (keys ^ embeddings[walk_indices, steps]) * _HASH_MULTIPLIER
        return keys.reshape(self.salts.size, len(windows)).T


def _simulate_edit_patterns(
    rng: np.random.Generator, rows: np.ndarray, edits: int
) -> list[np.ndarray]:
    """Return an edited copy of ``rows`` for each combination of edit type and layout.

    Edits are insertions, substitutions or deletions, placed contiguously, at the start, evenly spaced or at random.
    Edits that all shift in the same direction are the worst case, since they make two walks diverge the most.
    """
    (num_rows, size), edit_indices = rows.shape, np.arange(edits)
    layouts = (
        rng.integers(0, size - edits, (num_rows, 1), endpoint=True) + edit_indices,
        np.tile(edit_indices, (num_rows, 1)),
        ((rng.random((num_rows, 1)) + edit_indices) * size / max(edits, 1)).astype(int),
        np.sort(rng.random((num_rows, size)).argsort()[:, :edits]),
    )
    edited_by_pattern = []
    columns = np.arange(size + 1)
    for layout, shift in product(layouts, (-1, 0, 1)):
        edited = np.hstack([rows, _random_odd_uint64(rng, num_rows, 1)])
        for position in layout.T[::-1, :, None]:
            edited = np.take_along_axis(
                edited,
                np.clip(columns + shift * (columns >= position), 0, size),
                axis=1,
            )
            edited = np.where(
                (columns == position) & (shift < 1),
                _random_odd_uint64(rng, num_rows, 1),
                edited,
            )
        edited_by_pattern.append(edited[:, :size])
    return edited_by_pattern


def find_closest_passage(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return ``(edit distance, start, end)`` for the passage of ``text`` closest to ``item``, the first if tied."""
    # Encode each DP cell as distance * scale + start, so that taking the minimum also propagates the start offset.
    scale = len(text) + 1
    row = np.arange(scale)
    insertion_costs = row * scale
    for symbol in item:
        next_row = row + scale
        np.minimum(next_row[1:], row[:-1] + scale * (text != symbol), out=next_row[1:])
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), scale), end
