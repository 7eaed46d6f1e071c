"""Match the points of one tile within a task, without enumerating all pairs.

A source and a target that are mutual nearest neighbours by cost always belong to the greedy
matching. A nearest-neighbour chain from any point ends at such a pair, because each step improves
on the last. Lookups are pruned using blocks of points whose bounding boxes bound the cost.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from itertools import repeat

import numpy as np
from pyspark import cloudpickle

from flowlake.functions.geo import EARTH_RADIUS_KM

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A bounding box: minimum and maximum feature values, one row per feature.
Box = tuple[np.ndarray, np.ndarray]
# A lower bound on a pair's cost, given its minimum distance in kilometres and the source and target
# bounding boxes. It is infinite if no such pair is feasible, and exact for single points.
Cost = Callable[[np.ndarray, Box, Box], np.ndarray]

_MIN_BLOCK_SIZE = 128
_NO_CANDIDATE = (np.inf, -1)


class Side:
    """A spatial index of the unmatched sources or targets, numbered in ID order.

    `values` has one column per point: its Cartesian coordinates followed by its features.
    """

    def __init__(self, values: np.ndarray, km_per_unit: Sequence[float]) -> None:
        self.values, point_count = values, values.shape[1]
        scaled = values * np.array([1, 1, 1, *km_per_unit])[:, None]
        self._blocks = []
        stack = [np.arange(point_count)] if point_count else []
        while stack:
            block = stack.pop()
            if len(block) <= max(_MIN_BLOCK_SIZE, 2 * point_count**0.5):
                self._blocks.append(np.sort(block))
            else:
                split_values = scaled[
                    np.argmax(np.ptp(scaled[:, block], axis=1)), block
                ]
                stack += np.array_split(block[np.lexsort((block, split_values))], 2)
        self._block_of = np.zeros(point_count, np.int64)
        self._low, self._high = np.zeros((2, len(values), len(self._blocks)))
        self._first = np.zeros(len(self._blocks))
        for block_id, block in enumerate(self._blocks):
            self._block_of[block] = block_id
            self._measure(block_id)

    def remove(self, duplicates: np.ndarray) -> None:
        block_id = self._block_of[duplicates[0]]
        block = self._blocks[block_id]
        self._blocks[block_id] = np.delete(block, np.searchsorted(block, duplicates))
        self._measure(block_id)

    def best(self, cost_to: Callable[[Box], np.ndarray]) -> tuple[float, int]:
        """Return the minimum cost and the lowest point index with that cost."""
        if len(self._blocks) < 2:
            return self._best_in(range(len(self._blocks)), cost_to)
        lower_bounds = np.where(
            self._first < np.inf, cost_to((self._low, self._high)), np.inf
        )
        nearest_block = np.argmin(
            np.where(lower_bounds == lower_bounds.min(), self._first, np.inf)
        )
        cost, point = self._best_in([nearest_block], cost_to)
        may_improve = (lower_bounds < cost) | (
            (lower_bounds == cost) & (self._first < point)
        )
        may_improve[nearest_block] = False
        return min((cost, point), self._best_in(np.flatnonzero(may_improve), cost_to))

    def twins(
        self, best_point: int, cost: float, cost_to: Callable[[Box], np.ndarray]
    ) -> np.ndarray:
        """Return `best_point` and the duplicates in its block that are guaranteed to rank next."""
        block_id = self._block_of[best_point]
        block = self._blocks[block_id]
        values = self.values[:, block]
        is_duplicate = (values == self.values[:, best_point, None]).all(axis=0)
        if is_duplicate.sum() > 1:
            may_tie = cost_to((self._low, self._high)) <= cost
            may_tie[block_id] = False
            ties = block[~is_duplicate & (cost_to((values, values)) <= cost)]
            is_duplicate &= block <= max(
                best_point, np.append(ties, self._first[may_tie]).min(initial=np.inf)
            )
        return block[is_duplicate]

    def _best_in(self, block_ids, cost_to) -> tuple[float, int]:
        points = np.concatenate(
            [np.zeros(0, np.int64), *(self._blocks[i] for i in block_ids)]
        )
        if not len(points):
            return _NO_CANDIDATE
        values = self.values[:, points]
        costs = cost_to((values, values))
        min_cost = costs.min()
        return (
            (min_cost, points[costs == min_cost].min())
            if min_cost < np.inf
            else _NO_CANDIDATE
        )

    def _measure(self, block_id: int) -> None:
        block = self._blocks[block_id]
        self._first[block_id] = block[0] if len(block) else np.inf
        if len(block) and len(self._blocks) > 1:
            values = self.values[:, block]
            self._low[:, block_id], self._high[:, block_id] = values.min(
                axis=1
            ), values.max(axis=1)


def match_tile(
    sides: tuple[Side, Side], border_km: Sequence[np.ndarray], cost_fn: Cost
):
    """Match sources to targets wherever points outside the tile cannot affect the result.

    Returns the pairs as (source, target, cost) tuples, and the unresolved points of each side.
    """

    def cost_from_chord(
        side: int, chord_km: np.ndarray, features: np.ndarray, other: Box
    ) -> np.ndarray:
        km = (
            2
            * EARTH_RADIUS_KM
            * np.arcsin(np.minimum(chord_km / (2 * EARTH_RADIUS_KM), 1))
        )
        return (
            cost_fn(km, other, (features, features))
            if side
            else cost_fn(km, (features, features), other)
        )

    def make_point_cost(side: int, point: int) -> Callable[[Box], np.ndarray]:
        query = sides[side].values[:, point, None]

        def cost_to(box: Box) -> np.ndarray:
            low, high = box
            squared_gaps = (
                np.maximum(np.maximum(low[:3] - query[:3], query[:3] - high[:3]), 0)
                ** 2
            )
            chord_km = np.sqrt(squared_gaps[0] + squared_gaps[1] + squared_gaps[2])
            return cost_from_chord(side, chord_km, query[3:, 0], (low[3:], high[3:]))

        return cost_to

    unbounded = np.full((len(sides[0].values) - 3, 1), np.inf)
    min_outside_cost = [
        cost_from_chord(
            side, border_km[side], sides[side].values[3:], (-unbounded, unbounded)
        )
        for side in (0, 1)
    ]
    pairs = []
    processed = set()
    unresolved = (set(), set())

    def record_matches(source: int, target: int, min_cost: float) -> None:
        """Record this pair, along with the pairs it implies among co-located duplicates."""
        sources = sides[0].twins(source, min_cost, make_point_cost(1, target))
        targets = sides[1].twins(target, min_cost, make_point_cost(0, source))[
            : len(sources)
        ]
        for side, points in enumerate((sources[: len(targets)], targets)):
            sides[side].remove(points)
            unresolved[side].difference_update(points)
            processed.update((side, point) for point in points)
        pairs.extend(zip(sources, targets, repeat(min_cost)))

    for start in (
        (side, point) for side in (0, 1) for point in range(len(border_km[side]))
    ):
        chain = [start]
        while start not in processed:
            side, point = chain[-1]
            min_cost, nearest = sides[1 - side].best(make_point_cost(side, point))
            candidate = (1 - side, nearest)
            if min_cost >= min_outside_cost[side][point] or candidate in processed:
                processed.add(chain.pop())
                if min(min_cost, min_outside_cost[side][point]) < np.inf:
                    unresolved[side].add(point)
            elif chain[-2:-1] == [candidate]:
                record_matches(
                    *((nearest, point) if side else (point, nearest)), min_cost
                )
                del chain[-2:]
            else:
                chain.append(candidate)
    return pairs, [sorted(points) for points in unresolved]
