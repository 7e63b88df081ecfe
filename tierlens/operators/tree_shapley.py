"""Exact Shapley values of boosted regression trees: what each input adds to a prediction.

The inputs are grouped into players, such as the two coordinates of a place.
Where players are unknown, a tree's prediction is averaged over its training
rows.  A leaf then depends only on which of its path's players agree with the
path.  There are few such patterns, so each leaf's contributions are worked
out once for every pattern; a row looks its patterns up.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.operators.sizing import scratch_path


@dataclass
class Leaf:
    """A leaf's players, the range (above, up to) that its path allows each input, and contributions by pattern."""

    players: list[int]
    ranges: list[tuple[int, int, float, float]]  # place in `players`, input, above, up to
    contributions: np.ndarray  # pattern x players


def _contributions(value: float, shares: list[float]) -> np.ndarray:
    """What each player of a leaf adds, for each pattern of agreeing players; `shares` are the rows that follow the path at a player's splits."""
    m = len(shares)
    weights = [math.factorial(s) * math.factorial(m - s - 1) / math.factorial(m) for s in range(m)]
    out = np.zeros((1 << m, m))
    for pattern in range(1 << m):
        for i in range(m):
            by_size = np.ones(1)  # summed products over the sets of other players, by the sets' sizes
            for j in range(m):
                if j != i:
                    by_size = np.convolve(by_size, [shares[j], float(pattern >> j & 1)])
            out[pattern, i] = value * ((pattern >> i & 1) - shares[i]) * np.dot(by_size, weights)
    return out


class TreeExplainer:
    """The leaves of a fitted MLlib tree ensemble, and its mean prediction."""

    def __init__(self, model, player_of: list[int], spark):
        path = f"{scratch_path(spark, 'trees')}/model"
        model.save(path)
        nodes = {(r["treeID"], r["nodeData"]["id"]): r["nodeData"] for r in spark.read.parquet(f"{path}/data").collect()}
        self.players = max(player_of) + 1
        self.mean = 0.0
        self.leaves: list[Leaf] = []
        for tree, weight in enumerate(model.treeWeights):
            self._walk(nodes, tree, 0, weight, player_of, {}, {})

    def _walk(self, nodes: dict, tree: int, node: int, weight: float, player_of: list[int], ranges: dict, shares: dict) -> None:
        data = nodes[tree, node]
        if data["leftChild"] < 0:
            value, players = weight * data["prediction"], sorted(shares)
            self.mean += value * math.prod(shares.values())
            places = [(players.index(player_of[i]), i, low, high) for i, (low, high) in ranges.items()]
            self.leaves.append(Leaf(players, places, _contributions(value, [shares[p] for p in players])))
            return
        feature, threshold = data["split"]["featureIndex"], data["split"]["leftCategoriesOrThreshold"][0]
        low, high = ranges.get(feature, (-math.inf, math.inf))
        player = player_of[feature]
        for child, allowed in ((data["leftChild"], (low, min(high, threshold))), (data["rightChild"], (max(low, threshold), high))):
            share = nodes[tree, child]["rawCount"] / data["rawCount"]
            self._walk(nodes, tree, child, weight, player_of, ranges | {feature: allowed}, shares | {player: shares.get(player, 1.0) * share})

    def explain(self, inputs: np.ndarray) -> np.ndarray:
        """Contributions of each player (columns) for each row of inputs; with the mean they add up to the prediction."""
        out = np.zeros((len(inputs), self.players))
        columns = np.ascontiguousarray(inputs.T)
        for leaf in self.leaves:
            agrees = np.ones((len(leaf.players), len(inputs)), dtype=bool)
            for place, feature, low, high in leaf.ranges:
                agrees[place] &= (columns[feature] > low) & (columns[feature] <= high)
            pattern = (1 << np.arange(len(leaf.players))) @ agrees
            out[:, leaf.players] += leaf.contributions[pattern]
        return out


def add_contributions(rows: DataFrame, explainer: TreeExplainer, inputs: list[str], name: str = "contributions") -> DataFrame:
    """Add an array column with each player's contribution."""
    shared = rows.sparkSession.sparkContext.broadcast(explainer)  # as large as the model

    def explain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in inputs])
            values = shared.value.explain(x)
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            yield batch.append_column(name, pa.ListArray.from_arrays(pa.array(ends), pa.array(values.reshape(-1))))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(explain, f"{schema}, `{name}` array<double>")
