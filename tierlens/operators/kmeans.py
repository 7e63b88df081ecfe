"""Euclidean k-means (Lloyd 1982) with k-means++ seeding and restarts, on Spark.

Many models (several k, several restarts) advance together: one Spark job
per iteration streams the points once through ``mapInArrow``, and each task
returns, per model and cluster, the member count, coordinate sums, squared
error and, where asked, how many of its rows changed cluster since the previous centres.
Spark sums these partials per (model, cluster), so only k-sized values reach
the driver.  A model stops when no row changes cluster (its centres are then
exactly the means of their members) or at its iteration cap.

Seeding is k-means|| (Bahmani et al. 2012): a few passes over all points draw
candidates in proportion to their squared distance from those drawn so far,
and every restart picks its start among them, weighted by the points that
each stands for, with a random stream of its own.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.functions.vectors import nearest_centre
from tierlens.operators.sizing import materialize

# Passes that draw seeding candidates, and candidates drawn in each.
SEED_PASSES, SEED_DRAWS = 4, 500

# Distances that a task forms at a time, and the most rows that they are for.
PASS_DISTANCES, PASS_ROWS = 1 << 19, 4096
# Part of a row's squared norm below which its squared distance is formed again from differences.
CLOSE = 1e-4


def indexed_points(rows: DataFrame, keep: list[str]) -> DataFrame:
    """``rows`` (the ``keep`` columns) with a stable row id ``rid``, written once to the shared folder.

    The ids come from ``monotonically_increasing_id`` and are fixed by the
    written copy, so a recomputed task cannot renumber rows.  Later steps
    derive z-scores from the copy lazily; Parquet lets each pass read only
    the measure columns.
    """
    parts = rows.sparkSession.sparkContext.defaultParallelism
    indexed = rows.select(F.monotonically_increasing_id().alias("rid"), *keep)
    if indexed.rdd.getNumPartitions() < parts:
        # Small inputs load as one partition; spread them so every core takes part in each pass.
        indexed = indexed.repartition(parts)
    return materialize(indexed, "points")


@contextmanager
def pinned(points: DataFrame):
    """``rid`` and ``z`` kept in executor memory (spilling to disk) while a fit passes over them many times.

    The kept copy derives from the written points, so a lost executor's part
    is recomputed from that copy; it is released when the fit ends.
    """
    kept = points.select("rid", "z").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def _squared_to_nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre and the squared distance to it."""
    d = (x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1)
    near = d.argmin(1)
    return near, ((x - centres[near]) ** 2).sum(1)


def seed_candidates(points: DataFrame, seed: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates for starting centres, drawn from all points, and the number of points nearest to each.

    A point's key is an exponential variate with its squared distance as the
    rate, so the smallest keys are a draw without replacement in proportion
    to that distance.  A few far points are thus drawn from any table.
    """
    first = points.orderBy(F.xxhash64("rid", F.lit(seed)), "rid").select("z").first()
    found = np.array([first["z"]], dtype=float)
    matrix = lambda column: column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    for turn in range(SEED_PASSES):

        def draw(batches, found=found):
            for rb in batches:
                if rb.num_rows:
                    _, far = _squared_to_nearest(matrix(rb.column(0)), found)
                    with np.errstate(divide="ignore"):
                        key = np.where(far > 0, -np.log(rb.column(1).to_numpy()) / far, np.inf)
                    best = np.argsort(key, kind="stable")[:SEED_DRAWS]
                    best = pa.array(best[np.isfinite(key[best])])
                    yield pa.RecordBatch.from_arrays([rb.column(0).take(best), pa.array(key).take(best)], names=["z", "key"])

        uniform = (F.shiftrightunsigned(F.xxhash64("rid", F.lit(seed), F.lit(turn)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        drawn = points.select("z", uniform.alias("u")).mapInArrow(draw, "z array<double>, key double").orderBy("key", "z").limit(SEED_DRAWS).collect()
        if not drawn:
            break
        found = np.vstack([found, np.array([r["z"] for r in drawn], dtype=float)])

    def count(batches):
        total = np.zeros(len(found), dtype=np.int64)
        for rb in batches:
            if rb.num_rows:
                total += np.bincount(_squared_to_nearest(matrix(rb.column(0)), found)[0], minlength=len(found))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(total)], names=["candidate", "points"])

    weights = np.zeros(len(found))
    for r in points.select("z").mapInArrow(count, "candidate long, points long").groupBy("candidate").agg(F.sum("points").alias("points")).collect():
        weights[r["candidate"]] = r["points"]
    return found, weights


def spread_start(candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """``k`` different candidates, each drawn by weight and squared distance from those before it."""
    chance = weights.astype(float)
    nearest = np.full(len(candidates), np.inf)
    chosen: list[int] = []
    for _ in range(k):
        if not chance.sum() > 0:
            chance = (nearest > 0).astype(float) if (nearest > 0).any() else np.ones(len(candidates))
        chosen.append(int(rng.choice(len(candidates), p=chance / chance.sum())))
        nearest = np.minimum(nearest, ((candidates - candidates[chosen[-1]]) ** 2).sum(1))
        chance = weights * nearest
    return candidates[chosen]


def _pass_schema(width: int) -> str:
    return "model int, cluster int, count long, sse double, changed long, " + ", ".join(
        f"s_{i} double" for i in range(width)
    )


def _equal_ks(ks: list[int]) -> list[list[int]]:
    """For neighbouring models of equal k: their first centre, k and how many they are."""
    groups: list[list[int]] = []
    for i, k in enumerate(ks):
        if i == 0 or k != ks[i - 1]:
            groups.append([sum(ks[:i]), k, 0])
        groups[-1][2] += 1
    return groups


def _nearest_of_each(g: np.ndarray, groups: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Per model and row, the nearest centre's number (ties to the lower) and its value in ``g`` (centres x rows).

    ``groups`` are those of ``_equal_ks``.
    """
    models, n = sum(r for _, _, r in groups), g.shape[1]
    near = np.zeros((models, n), dtype=np.min_scalar_type(max(k for _, k, _ in groups)))
    least = np.empty((models, n))
    first = 0
    for lo, k, r in groups:
        own = g[lo : lo + k * r].reshape(r, k, n)
        which, best = near[first : first + r], least[first : first + r]
        best[:] = own[:, 0]
        for j in range(1, k):
            # A later centre's number is higher than any before it.
            np.maximum(which, (own[:, j] < best) * which.dtype.type(j), out=which)
            np.minimum(best, own[:, j], out=best)
        first += r
    return near, least


def lloyd_pass(points: DataFrame, models: dict[int, tuple[np.ndarray, np.ndarray | None]], width: int) -> dict:
    """One pass over the points for all models.

    ``models`` maps a model id to (centres, previous centres or None).
    Returns per model: counts (k,), sums (k, width), sse (float), changed (int).
    """

    # Models of equal k sit side by side, so each group's labels come from one reshaped argmin.
    ids = sorted(models, key=lambda m: (len(models[m][0]), m))
    ks = [len(models[m][0]) for m in ids]
    offs = np.concatenate([[0], np.cumsum(ks)]).astype(int)
    total = int(offs[-1])
    groups = _equal_ks(ks)
    cur = np.vstack([models[m][0] for m in ids])
    tracked = [i for i, m in enumerate(ids) if models[m][1] is not None]
    tracked_groups = _equal_ks([ks[i] for i in tracked])
    first_centre = offs[:-1]
    chunk = max(1, min(PASS_ROWS, PASS_DISTANCES // total))

    def augmented(centres: np.ndarray) -> np.ndarray:
        """[-2c, |c|^2]: its product with [x, 1] is the squared distance less the row's own norm."""
        return np.hstack([-2.0 * centres, (centres * centres).sum(1)[:, None]])

    cur_a = augmented(cur)
    prev_a = augmented(np.vstack([models[ids[i]][1] for i in tracked])) if tracked else None

    def run(batches):
        sums = np.zeros((total, width + 1))
        sse = np.zeros(total)
        changed = np.zeros(total)
        for rb in batches:
            if rb.num_rows == 0:
                continue
            x_all = rb.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            x_all = np.hstack([x_all, np.ones((x_all.shape[0], 1))])
            for start in range(0, x_all.shape[0], chunk):
                x = x_all[start : start + chunk]
                n = x.shape[0]
                xt = np.ascontiguousarray(x.T)
                near, sq = _nearest_of_each(cur_a @ xt, groups)
                # Coordinate sums and counts of all clusters, from one product with the rows' memberships.
                members, first = np.empty((total, n)), 0
                for lo, k, r in groups:
                    numbers = np.arange(k, dtype=near.dtype)[None, :, None]
                    members[lo : lo + k * r] = (near[first : first + r, None] == numbers).reshape(k * r, n)
                    first += r
                sums += members @ x
                norm = (x[:, :-1] ** 2).sum(1)
                sq += norm
                m, i = np.nonzero(sq <= CLOSE * norm)
                sq[m, i] = ((x[i, :-1] - cur[first_centre[m] + near[m, i]]) ** 2).sum(1)
                sse[first_centre] += sq.sum(1)
                if tracked:
                    before, _ = _nearest_of_each(prev_a @ xt, tracked_groups)
                    changed[first_centre[tracked]] += (near[tracked] != before).sum(1)
        cols = {
            "model": pa.array(np.repeat(np.array(ids, dtype=np.int32), ks), pa.int32()),
            "cluster": pa.array(np.concatenate([np.arange(k) for k in ks]).astype(np.int32), pa.int32()),
            "count": pa.array(sums[:, width].astype(np.int64), pa.int64()),
            "sse": pa.array(sse, pa.float64()),
            "changed": pa.array(changed.astype(np.int64), pa.int64()),
        }
        for i in range(width):
            cols[f"s_{i}"] = pa.array(sums[:, i], pa.float64())
        yield pa.RecordBatch.from_pydict(cols)

    partial = points.select("z").mapInArrow(run, _pass_schema(width))
    collected = (
        partial.groupBy("model", "cluster")
        .agg(
            F.sum("count").alias("count"),
            F.sum("sse").alias("sse"),
            F.sum("changed").alias("changed"),
            *[F.sum(f"s_{i}").alias(f"s_{i}") for i in range(width)],
        )
        .collect()
    )
    result: dict[int, dict] = {}
    for r in collected:
        m = r["model"]
        k = len(models[m][0])
        if m not in result:
            result[m] = {"counts": np.zeros(k), "sums": np.zeros((k, width)), "sse": 0.0, "changed": 0}
        e = result[m]
        j = r["cluster"]
        e["counts"][j] += r["count"]
        e["sums"][j] += [r[f"s_{i}"] for i in range(width)]
        e["sse"] += r["sse"]
        e["changed"] += r["changed"]
    return result


@dataclass
class FitResult:
    """A fitted model: centres, member counts, inertia, iterations and convergence."""

    centres: np.ndarray
    counts: np.ndarray
    inertia: float
    iterations: int
    converged: bool
    history: list = field(default_factory=list)


def run_lloyd(
    points: DataFrame,
    starts: dict[int, np.ndarray],
    max_iter: int | dict[int, int],
    width: int,
    relocate_sample: np.ndarray | None = None,
    stop_when_stable: bool = True,
    shift_tol: float | None = None,
) -> dict[int, FitResult]:
    """Lloyd iterations for every start at once.

    With ``stop_when_stable`` a model stops when no row changes cluster;
    otherwise exactly ``max_iter`` updates run.  With ``shift_tol`` a model
    also stops once the summed squared movement of its centres in one update
    is at most ``shift_tol`` (the usual tolerance rule).  Empty clusters move
    to the sample point farthest from its nearest centre when
    ``relocate_sample`` is given, else keep their centre.  A final pass
    scores models that did not stop on a stable assignment.
    """
    caps = max_iter if isinstance(max_iter, dict) else {m: max_iter for m in starts}
    state = {m: {"c": c.astype(float).copy(), "p": None, "it": 0, "cap": caps[m]} for m, c in starts.items()}
    done: dict[int, FitResult] = {}
    while True:
        active = {m: s for m, s in state.items() if m not in done and s["it"] < s["cap"]}
        if not active:
            break
        stats = lloyd_pass(points, {m: (s["c"], s["p"]) for m, s in active.items()}, width)
        for m, s in active.items():
            st = stats[m]
            new, stable, shift = _update(s, st, relocate_sample)
            s["p"], s["c"] = s["c"], new
            s["it"] += 1
            if stop_when_stable and stable:
                done[m] = FitResult(new, st["counts"], st["sse"], s["it"], True)
            elif shift_tol is not None and shift <= shift_tol:
                s["cap"] = s["it"]
    pending = {m: s for m, s in state.items() if m not in done}
    if pending:
        stats = lloyd_pass(points, {m: (s["c"], None) for m, s in pending.items()}, width)
        for m, s in pending.items():
            done[m] = FitResult(s["c"], stats[m]["counts"], stats[m]["sse"], s["it"], False)
    return done


@dataclass
class FitSpec:
    """A group of restarts: name, k, number of restarts and iteration cap."""

    name: str
    k: int
    restarts: int
    max_iter: int


# Relative tolerance on centre movement: a restart stops once its centres
# move (summed squared shift) by at most this fraction of the mean
# per-measure variance of the points in one update.
SHIFT_TOLERANCE = 1e-4
# The best restart ends once its squared movement is so small a part of the tolerated one:
# among billions of rows a few always change cluster, which moves no centre by a billionth.
SETTLED = 1e-14
# Squared movement of centres, as a part of the squared size of their points, that only rounding
# makes: one row that changes cluster moves two centres by more, in any table below 1e11 rows.
ROUNDING = 1e-24


def mean_variance(points: DataFrame, width: int) -> float:
    """Mean over measures of the population variance of ``z`` (one aggregate)."""
    row = points.agg(*[F.var_pop(F.col("z").getItem(i)) for i in range(width)]).collect()[0]
    return float(np.mean([v or 0.0 for v in row]))


def _update(s: dict, st: dict, relocate_sample: np.ndarray | None, counted: bool = True) -> tuple[np.ndarray, bool, float]:
    """One Lloyd update of a model's centres from a pass's statistics: new centres, stability, squared shift.

    A model is stable when no row has changed cluster, or, where a pass has
    not ``counted`` that, when the means of its clusters are where they were.
    Empty clusters move to the seeding candidate farthest from its nearest filled centre.
    """
    counts = st["counts"]
    new = s["c"].copy()
    filled = counts > 0
    new[filled] = st["sums"][filled] / counts[filled][:, None]
    if relocate_sample is not None and (~filled).any() and len(relocate_sample):
        dist = ((relocate_sample[:, None, :] - new[None, filled, :]) ** 2).sum(2).min(1)
        order = np.argsort(-dist, kind="stable")
        for slot, j in enumerate(np.flatnonzero(~filled)):
            new[j] = relocate_sample[order[slot % len(order)]]
    shift = float(((new - s["c"]) ** 2).sum())
    size = st["sse"] / max(1, counts.sum()) + (new**2).sum()
    still = st["changed"] == 0 if counted else shift <= ROUNDING * size
    return new, bool(s["p"] is not None and still and filled.all()), shift


def fit_groups(
    points: DataFrame, specs: list[FitSpec], seed: int, width: int, tolerance: float = SHIFT_TOLERANCE
) -> dict[str, FitResult]:
    """Best fit per spec (lowest inertia, ties to the lower restart); every model shares passes.

    Restart r of a k starts from seeding candidates drawn with the random stream (seed, k, r).
    A restart stops on a stable assignment, at its iteration cap, or once its
    centres move by at most ``tolerance`` times the mean measure variance;
    one more pass then scores the centres it stopped at.  Once all restarts
    of a spec have stopped, the one with the lowest inertia continues (in
    the same passes as the other specs' restarts) until no row changes
    cluster, its centres hardly move (see SETTLED) or its cap, so its centres are the means of their members;
    further Lloyd updates only lower its inertia, so it stays the best.
    """
    with pinned(points) as points:
        kmax = max(s.k for s in specs)
        n_distinct = points.select("z").distinct().limit(kmax).count()
        if n_distinct < kmax:
            raise ValueError(f"fewer distinct points ({n_distinct}) than clusters ({kmax})")
        sample, weights = seed_candidates(points, seed, width)
        state, owner = {}, {}
        for si, spec in enumerate(specs):
            for r in range(spec.restarts):
                m = len(state)
                start = spread_start(sample, weights, spec.k, np.random.default_rng([seed, spec.k, r]))
                state[m] = {"c": start, "p": None, "it": 0, "cap": spec.max_iter, "phase": "run"}
                owner[m] = (si, r)
        shift_tol = tolerance * mean_variance(points, width) if tolerance else None
        unresolved = set(range(len(specs)))
        winners: dict[str, int] = {}
        while True:
            for si in sorted(unresolved):
                members = [m for m in state if owner[m][0] == si]
                if not all(state[m]["phase"] in ("parked", "done") for m in members):
                    continue
                unresolved.discard(si)
                win = min(members, key=lambda m: (state[m]["fit"].inertia, owner[m][1]))
                winners[specs[si].name] = win
                w = state[win]
                if w["phase"] == "parked" and not w["fit"].converged and w["it"] < w["cap"]:
                    # Continue from the update the scoring pass already computed.
                    w["c"], w["p"] = w["next"]
                    w["it"] += 1
                    w["phase"] = "resume" if w["it"] < w["cap"] else "final"
            active = {m: s for m, s in state.items() if s["phase"] in ("run", "score", "resume", "final")}
            if not active:
                break
            # Changes are counted for the models that are kept: it takes as long as the assignment itself.
            counted = {m for m, s in active.items() if s["phase"] in ("resume", "final")}
            stats = lloyd_pass(points, {m: (s["c"], s["p"] if m in counted else None) for m, s in active.items()}, width)
            for m, s in active.items():
                st = stats[m]
                new, stable, shift = _update(s, st, sample, m in counted)
                if s["phase"] in ("score", "final"):
                    # The pass measured the centres the model stopped at.
                    s["fit"] = FitResult(s["c"], st["counts"], st["sse"], s["it"], stable)
                    s["next"] = (new, s["c"])
                    s["phase"] = "parked" if s["phase"] == "score" else "done"
                    continue
                s["p"], s["c"] = s["c"], new
                s["it"] += 1
                if stable:
                    s["fit"] = FitResult(new, st["counts"], st["sse"], s["it"], True)
                    s["phase"] = "done"
                elif s["it"] >= s["cap"]:
                    s["phase"] = "score" if s["phase"] == "run" else "final"
                elif s["phase"] == "run" and shift_tol is not None and shift <= shift_tol:
                    s["phase"] = "score"
                elif s["phase"] == "resume" and shift_tol is not None and shift <= SETTLED * shift_tol:
                    s["phase"] = "final"
        return {name: state[m]["fit"] for name, m in winners.items()}


def assign(points: DataFrame, centres: np.ndarray, column: str = "Cluster_ID") -> DataFrame:
    """Adds the nearest centre's number (ties to the lower number) and the squared distance."""
    near = nearest_centre("z", list(enumerate(centres.tolist())))
    return points.withColumn("_near", near).withColumns(
        {column: F.col("_near.Cluster_ID"), f"{column}_sqdist": F.col("_near.squared_distance")}
    ).drop("_near")
