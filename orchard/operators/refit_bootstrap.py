"""Bootstrap of a logistic model that is refitted from scratch on every resample, all resamples at once.

Rows lie in blocks, one table row each.  How often a resample draws each row
follows from the seed, the resample and the block, so every pass sees the same
draws without storing them.  One pass finds the fill values and bin edges of all
resamples.  Another counts, for each resample, how often it draws each
combination of features and label.  Models are fitted and scored on these counts,
so their cost grows with the combinations and not with the rows; columns that
are not binned should therefore have few values.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.functions.expressions import is_missing
from orchard.session import stored

BLOCK_ROWS, LEAST_BLOCKS = 1 << 15, 16
#: Resamples whose sums are shuffled together.
CHUNK = 25
#: Blocks that a task counts together, at most, and combinations whose counts lie in one row.
TASK_BLOCKS, PIECE = 32, 2048


class Bootstrap:
    """Resamples of a table, and their models; number 0 is the table itself."""

    def __init__(
        self, rows: DataFrame, key: str, label: str, categorical: Sequence[str], binned: dict[str, Sequence[float]], plain: Sequence[str], replicates: int, seed: int
    ) -> None:
        """Rows need a label of 0 or 1.  A missing value of a binned column becomes the column's median, of a plain one 0."""
        rows = rows.where(F.col(label).isNotNull())
        self.n, self.runs, self.seed, self.binned = rows.count(), replicates + 1, seed, {c: tuple(q) for c, q in binned.items()}
        seen = rows.agg(*[F.sort_array(F.collect_set(F.coalesce(F.col(c).cast("string"), F.lit("")))).alias(c) for c in categorical]).first()
        marks: list[Column] = [F.coalesce(F.col(c).cast("string"), F.lit("")) == v for c in categorical for v in seen[c]]
        fixed = [F.lit(1.0), *[m.cast("double") for m in marks], *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in plain]]
        numbers = [F.when(~is_missing(c), F.col(c)).cast("double").alias(c) for c in binned]
        n_blocks = max(LEAST_BLOCKS, math.ceil(self.n / BLOCK_ROWS))
        row = F.struct(F.col(key), F.col(label).cast("double").alias("label"), F.array(*fixed).alias("fixed"), F.array(*numbers).alias("numbers"))
        blocks = rows.groupBy(F.pmod(F.xxhash64(key), F.lit(n_blocks)).alias("block")).agg(F.sort_array(F.collect_list(row)).alias("r"))
        self.blocks = stored(blocks.select("block", "r.label", F.flatten("r.fixed").alias("fixed"), F.flatten("r.numbers").alias("numbers")), "blocks").repartition(n_blocks, "block")
        sizes = dict(self.blocks.select("block", F.size("label")).collect())
        shares = np.array(list(sizes.values())) / max(1, self.n)
        drawn = [np.random.default_rng([seed, r]).multinomial(self.n, shares) for r in range(1, self.runs)]
        self.drawn = dict(zip(sizes, np.array([list(sizes.values()), *drawn]).T, strict=True))
        self.width = len(fixed)
        self.pieces = math.ceil(rows.select(F.col(label).cast("double"), F.array(*fixed)).distinct().count() / PIECE) or 1
        self.edges = {c: np.zeros((self.runs, 1 + len(q))) for c, q in self.binned.items()}  # fill value, then edges
        self.weights = np.zeros((self.runs, self.width + sum(len(q) + 1 for q in self.binned.values())))

    def _counter(self):
        """A function that says how often resample r draws each row of a block."""
        drawn, seed = self.drawn, self.seed

        def counts(r: int, block: int, size: int) -> np.ndarray:
            if not r:
                return np.ones(size, np.int64)
            return np.bincount(np.random.default_rng([seed, r, block]).integers(0, size, drawn[block][r]), minlength=size)

        return counts

    def fit_edges(self, margin: float = 3.0) -> None:
        """The median of each binned column in each resample, and the quantiles after filling missing values with it.

        Only values near the table's own quantiles can be a resample's, so the
        others are shuffled as one count per gap; the margin is in units of 1/√n
        and widened if a quantile should fall into a gap after all.
        """
        runs, quantiles, columns, counts = self.runs, list(self.binned.values()), list(self.binned), self._counter()
        while True:
            windows = [self._windows(k, margin) for k in range(len(columns))]

            def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                for row in (row for batch in batches for row in batch.itertuples()):
                    size = len(row.label)
                    places = [_places(value, *window) for value, window in zip(np.array(row.numbers, float).reshape(size, -1).T, windows, strict=True)]
                    for first in range(0, runs, CHUNK):
                        drawn = [counts(r, row.block, size) for r in range(first, min(first + CHUNK, runs))]
                        for k, (value, gap, at) in enumerate(places):
                            sums = np.stack([np.bincount(at, d, len(value)) for d in drawn], axis=1).astype(np.int64)
                            yield pd.DataFrame({"k": k, "first": first, "value": value, "gap": gap, "sums": [s.tobytes() for s in sums]})

            def solve(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
                parts = parts.sort_values(["value", "gap"], na_position="last")
                value, gap = parts["value"].to_numpy(float), parts["gap"].to_numpy()
                sums = np.frombuffer(b"".join(parts["sums"]), np.int64).reshape(len(parts), -1)
                missing = np.isnan(value)
                value, gap = np.where(gap, np.nan, value)[~missing], gap[~missing]
                rows = []
                for place in range(sums.shape[1]):
                    count, lost = sums[~missing, place], sums[missing, place].sum()
                    median = _quantile(value, count, 0.5)
                    below = value_below(value, gap, median)
                    filled = np.insert(value, below, median), np.insert(count, below, lost)
                    rows.append((key[0], key[1] + place, [median, *(_quantile(*filled, q) for q in quantiles[key[0]])]))
                return pd.DataFrame(rows, columns=["k", "r", "found"])

            found = self.blocks.mapInPandas(tally, "k int, first int, value double, gap boolean, sums binary").groupBy("k", "first")
            found = found.applyInPandas(solve, "k int, r int, found array<double>").collect()
            for k, r, values in found:
                self.edges[columns[k]][r] = values
            if not any(np.isnan(e).any() for e in self.edges.values()) or margin > 2 * math.sqrt(self.n):
                return
            margin *= 4

    def _windows(self, k: int, margin: float) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of values that may be a quantile of a resample, as sorted lower and upper ends without overlap."""
        column = self.blocks.select(F.explode(F.col("numbers")).alias("value")) if len(self.binned) == 1 else self.blocks.select(
            F.explode(F.filter("numbers", lambda x, i: i % len(self.binned) == k)).alias("value")
        )
        known = column.where("value IS NOT NULL")
        present = known.count() / max(1, self.n)
        wide = margin / math.sqrt(max(1, self.n))
        wanted = [0.5, *list(self.binned.values())[k]]
        # After filling, a quantile lies between where it is without the missing values above and without those below.
        ranges = sorted((max(0.0, min(q, (q - 1 + present) / present if present else 0.0) - 2 * wide), min(1.0, max(q, q / present if present else 1.0) + 2 * wide)) for q in wanted)
        joined: list[list[float]] = []
        for low, high in ranges:
            if joined and low <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], high)
            else:
                joined.append([low, high])
        ends = known.agg(F.percentile_approx("value", F.array(*[F.lit(float(p)) for pair in joined for p in pair]), F.lit(10_000)).alias("e")).first()["e"]
        low, high = (np.array(ends or [0.0, 0.0])[side::2] for side in (0, 1))
        low[[p[0] <= 0 for p in joined]], high[[p[1] >= 1 for p in joined]] = -np.inf, np.inf
        return low, high

    def _tables(self) -> DataFrame:
        """(first, kinds, sums): for the CHUNK resamples from `first` on, what they draw and leave out of each combination.

        A kind is a label with its fixed features; sums has, for each kind, how
        often each resample draws its rows and how many it doesn't draw, by bins.
        """
        runs, width, pieces, counts = self.runs, self.width, self.pieces, self._counter()
        edges, spans = list(self.edges.values()), [len(q) + 1 for q in self.binned.values()]
        bins = math.prod(spans)

        def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known: dict[bytes, int] = {}
            blocks = []
            for row in (row for batch in batches for row in batch.itertuples()):
                size = len(row.label)
                kinds, at = np.unique(np.c_[np.array(row.label), np.array(row.fixed).reshape(size, width)], axis=0, return_inverse=True)
                ids = np.array([known.setdefault(kind.tobytes(), len(known)) for kind in kinds])
                numbers = [np.unique(value, return_inverse=True) for value in np.array(row.numbers, float).reshape(size, -1).T]
                blocks.append((row.block, ids[at.ravel()] * bins, numbers))
            piece = np.array([zlib.crc32(kind) % pieces for kind in known])
            for first in range(0, runs if known else 0, CHUNK):
                some = range(first, min(first + CHUNK, runs))
                sums = np.zeros((2, len(some), len(known) * bins), np.int64)
                for block, cell, numbers in blocks:
                    for k, r in enumerate(some):
                        inner = 0
                        for (value, at), edge, span in zip(numbers, edges, spans, strict=True):
                            filled = np.where(np.isnan(value), edge[r, 0], value)
                            inner = inner * span + np.searchsorted(edge[r, 1:], filled, side="right")[at]
                        count = counts(r, block, len(cell))
                        sums[0, k] += np.bincount(cell + inner, count, sums.shape[2]).astype(np.int64)
                        sums[1, k] += np.bincount((cell + inner)[count == 0], minlength=sums.shape[2])
                by_kind = sums.reshape(2, len(some), len(known), bins).transpose(2, 0, 1, 3)
                for p in np.unique(piece):
                    here = np.flatnonzero(piece == p)
                    kinds = [kind for kind, q in zip(known, piece, strict=True) if q == p]
                    yield pd.DataFrame({"first": [first], "piece": [p], "kinds": [b"".join(kinds)], "sums": [by_kind[here].tobytes()]})

        def add(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            found = [np.frombuffer(kinds).reshape(-1, 1 + width) for kinds in parts["kinds"]]
            kinds, at = np.unique(np.concatenate(found), axis=0, return_inverse=True)
            sums = np.zeros((len(kinds), 2 * min(CHUNK, runs - key[0]) * bins), np.int64)
            for part, places in zip(parts["sums"], np.split(at.ravel(), np.cumsum([len(f) for f in found])[:-1]), strict=True):
                sums[places] += np.frombuffer(part, np.int64).reshape(len(places), -1)
            return pd.DataFrame({"first": [key[0]], "kinds": [kinds.tobytes()], "sums": [sums.tobytes()]})

        n_blocks = len(self.drawn)
        tasks = max(2 * self.blocks.sparkSession.sparkContext.defaultParallelism, math.ceil(n_blocks / TASK_BLOCKS))
        found = self.blocks.coalesce(tasks).mapInPandas(tally, "first int, piece int, kinds binary, sums binary")
        return stored(found.groupBy("first", "piece").applyInPandas(add, "first int, kinds binary, sums binary"), "resample-counts")

    def _summed(self, work, width: int) -> np.ndarray:
        """Sums over the table of `work(r, label, x, drawn, left)` for each resample r, a row of `width` numbers.

        x has the features of each combination; drawn and left say how often r draws its rows and how many it doesn't draw.
        """
        runs, n_fixed, spans = self.runs, self.width, [len(q) + 1 for q in self.binned.values()]

        def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            inner = np.concatenate([np.eye(span)[at.ravel()] for span, at in zip(spans, np.indices(spans), strict=True)], axis=1)
            for row in (row for batch in batches for row in batch.itertuples()):
                kinds = np.frombuffer(row.kinds).reshape(-1, 1 + n_fixed)
                drawn, left = np.frombuffer(row.sums, np.int64).reshape(len(kinds), 2, -1, len(inner)).transpose(1, 2, 0, 3).reshape(2, -1, len(kinds) * len(inner))
                used = np.flatnonzero(drawn.any(axis=0) | left.any(axis=0))
                kind, place = np.divmod(used, len(inner))
                label, x = kinds[kind, 0], np.c_[kinds[kind, 1:], inner[place]]
                sums = [work(row.first + k, label, x, drawn[k, used], left[k, used]) for k in range(len(drawn))]
                yield pd.DataFrame({"first": [row.first], "sums": [np.concatenate(sums).tobytes()]})

        def add(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"first": [key[0]], "sums": [sum(np.frombuffer(p) for p in parts["sums"]).tobytes()]})

        found = self.tables.mapInPandas(over, "first int, sums binary").groupBy("first").applyInPandas(add, "first int, sums binary")
        return np.frombuffer(b"".join(bytes(sums) for _, sums in sorted(found.collect()))).reshape(runs, width)

    def fit_models(self, l2: float = 1.0, steps: int = 50) -> None:
        """Minimise Σ log-loss + l2/2 · squared weights, intercept free, for every resample by Newton's method."""
        self.tables, size = self._tables(), self.weights.shape[1]
        penalty = np.r_[0.0, np.full(size - 1, l2)]
        for _ in range(steps):
            weights = self.weights

            def slopes(r, label, x, drawn, left) -> np.ndarray:
                p = 1 / (1 + np.exp(-np.clip(x @ weights[r], -500, 500)))
                return np.r_[x.T @ (drawn * (p - label)), (x.T @ (x * (drawn * p * (1 - p))[:, None])).ravel()]

            sums = self._summed(slopes, size + size * size)
            slope, curve = sums[:, :size] + penalty * weights, sums[:, size:].reshape(-1, size, size) + np.diag(penalty)
            step = np.linalg.solve(curve + 1e-12 * np.eye(size), slope[:, :, None])[:, :, 0]
            self.weights = weights - step * np.minimum(1, 5 / np.maximum(abs(step).max(axis=1, keepdims=True), 1e-12))
            if abs(step).max() < 1e-8:
                return
        raise RuntimeError(f"a resample's model did not converge in {steps} steps")

    def accuracies(self) -> pd.DataFrame:
        """(replicate, resample, out_of_bag): accuracy on the rows drawn, repeats counted, and on those not drawn."""
        weights = self.weights

        def hits(r, label, x, drawn, left) -> np.ndarray:
            right = (x @ weights[r] >= 0) == (label == 1)
            return np.array([drawn @ right, drawn.sum(), left @ right, left.sum()], float)

        sums = self._summed(hits, 4)
        with np.errstate(invalid="ignore"):
            return pd.DataFrame({"replicate": range(self.runs), "resample": sums[:, 0] / sums[:, 1], "out_of_bag": sums[:, 2] / sums[:, 3]})


def _places(value: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values within the ranges, one place for each gap between them and one for all missing values: (value, gap, each row's place)."""
    values, at = np.unique(value, return_inverse=True)
    gap = np.searchsorted(high, values)
    near = (gap < len(low)) & (values >= np.r_[low, np.inf][gap])
    new = np.r_[True, near[1:] | near[:-1] | (gap[1:] != gap[:-1]) | np.isnan(values[1:])][: len(values)]
    place = np.where(near, values, np.r_[-np.inf, high][gap])
    place[np.isnan(values)] = np.nan
    return place[new], ~near[new], (np.cumsum(new) - 1)[at]


def value_below(value: np.ndarray, gap: np.ndarray, x: float) -> int:
    """Where x goes into sorted values in which gaps are NaN."""
    below = np.flatnonzero(~gap & (value <= x))
    return int(below[-1]) + 1 if len(below) else 0


def _quantile(value: np.ndarray, count: np.ndarray, q: float) -> float:
    """Linearly interpolated quantile of sorted values that occur `count` times; NaN if it falls into a gap."""
    ends = np.cumsum(count)
    if not len(ends) or not ends[-1]:
        return 0.0
    place = (ends[-1] - 1) * q
    low, high = (value[np.searchsorted(ends, k, side="right")] for k in (math.floor(place), math.ceil(place)))
    return float(low if low == high else low + (place - math.floor(place)) * (high - low))
