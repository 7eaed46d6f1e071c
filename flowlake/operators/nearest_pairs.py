"""One-to-one matching of source and target points, closest pairs first."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from flowlake.operators.matching import greedy_matching
from flowlake.operators.mutual_best import Cost


def nearest_pairs(points: DataFrame, group_col: str, max_metres: int) -> DataFrame:
    """Run `greedy_matching` by `distance_m`, rounded to whole metres and at most `max_metres`."""
    pairs = greedy_matching(points, group_col, make_distance_cost(max_metres))
    return pairs.withColumnRenamed("cost", "distance_m")


def make_distance_cost(max_metres: int) -> Cost:
    def distance_cost(km, *_):
        metres = np.floor(km * 1000 + 0.5)
        return np.where(metres <= max_metres, metres, np.inf)

    return distance_cost
