"""Penalised logistic regression with an effect for every level of every column.

One column, the entity (a user, say), may have as many levels as the table has rows. Its
effects never reach the driver: given all other coefficients, the best effect of an
entity depends on its own rows only, so each task solves it where those rows are. What
is left is a smooth function of the other columns' coefficients. The driver minimises it by
L-BFGS, with one pass over the data for each value and gradient.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.operators.joins import left_join
from clickwise.session import materialize

_VALUE, _INTERCEPT = -1, 0  # numbers of what is no level


@dataclass
class LevelEffects:
    """Coefficients by number: the intercept, then each column's levels, then 0 for unseen ones."""

    columns: list[str]
    levels: list[pa.Array]
    coefficients: np.ndarray

    def numbers(self, values: list[pa.Array]) -> np.ndarray:
        """The coefficient number of each row's level, one column each."""
        found, first = [], 1
        for levels, column in zip(self.levels, values):
            at = pc.index_in(column, value_set=levels)  # null is a level like others
            found.append(np.where(at.is_valid().to_numpy(False), at.fill_null(0).to_numpy(False) + first, len(self.coefficients) - 1))
            first += len(levels)
        return np.stack(found, 1).astype(np.int64)


def _solved(base: np.ndarray, rows: np.ndarray, clicks: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The best effect of each of ``n`` entities, given what the other columns add up to.

    Newton steps in one dimension each; steps of at most 1 always get nearer.
    """
    effect = np.zeros(n)
    for _ in range(200):
        p = 1 / (1 + np.exp(-(base + effect[owner])))
        slope = np.bincount(owner, rows * p - clicks, n) + effect
        step = np.clip(slope / (np.bincount(owner, rows * p * (1 - p), n) + 1), -1, 1)
        effect -= step
        if not len(step) or np.abs(step).max() < 1e-13:
            break
    return effect


def _packed(batch: pa.RecordBatch, model: LevelEffects) -> tuple[np.ndarray, ...]:
    """Level numbers, rows, clicks and entity of each cell of a batch, and the cells' sum of coefficients."""
    cells = batch.column(1)
    owner = np.repeat(np.arange(len(batch)), np.diff(cells.offsets.to_numpy()))
    rows, clicks, numbers = (cells.flatten().field(k) for k in range(3))
    numbers = numbers.flatten().to_numpy().reshape(len(owner), -1)
    return numbers, rows.to_numpy(), clicks.to_numpy(), owner, model.coefficients[0] + model.coefficients[numbers].sum(1)


def _pass(cells: DataFrame, model: LevelEffects) -> tuple[float, np.ndarray, np.ndarray]:
    """The loss with all entities at their best effects, its gradient, and the curvature of each coefficient alone."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, size = 0.0, len(model.coefficients)
        slope, bend = np.zeros(size), np.zeros(size)
        for batch in batches:
            numbers, rows, clicks, owner, base = _packed(batch, model)
            effect = _solved(base, rows, clicks, owner, len(batch))
            z = base + effect[owner]
            p = 1 / (1 + np.exp(-z))
            loss += (rows * np.logaddexp(0, z) - clicks * z).sum() + (effect**2).sum() / 2
            for at in (np.zeros(len(z), np.int64), *numbers.T):
                slope += np.bincount(at, rows * p - clicks, size)
                bend += np.bincount(at, rows * p * (1 - p), size)
        used = np.flatnonzero(bend)
        columns = [np.r_[_VALUE, used], np.r_[loss, slope[used]], np.r_[0, bend[used]]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["number", "slope", "bend"])

    found = cells.mapInArrow(run, "number long, slope double, bend double").groupBy("number").agg(F.sum("slope").alias("slope"), F.sum("bend").alias("bend")).toArrow()
    number, slope, bend = (found.column(c).to_numpy() for c in ("number", "slope", "bend"))
    out = np.zeros((2, len(model.coefficients)))
    out[:, number[number >= 0]] = slope[number >= 0], bend[number >= 0]
    penalised = np.r_[0, model.coefficients[1:]]
    return slope[number == _VALUE].sum() + (penalised**2).sum() / 2, out[0] + penalised, out[1] + 1


def minimise(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], x: np.ndarray, tolerance: float = 1e-6, memory: int = 60, most: int = 500) -> np.ndarray:
    """L-BFGS for a smooth convex function; ``evaluate`` gives value, gradient and a diagonal to scale by."""
    value, slope, scale = evaluate(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(most):
        if np.sqrt((slope**2).sum()) <= tolerance:
            break
        step, weights = slope.copy(), []
        for s, y in reversed(past):
            weights.append((s @ step) / (s @ y))
            step -= weights[-1] * y
        step /= scale
        if past:
            s, y = past[-1]
            step *= (s @ y) / (y @ (y / scale))
        for (s, y), w in zip(past, reversed(weights)):
            step += (w - (y @ step) / (s @ y)) * s
        length = 1.0
        while True:
            new = x - length * step
            new_value, new_slope, new_scale = evaluate(new)
            if new_value <= value + 1e-12 * abs(value) or length < 1e-6:
                break
            length /= 4
        if (new - x) @ (new_slope - slope) > 0:
            past = [*past, (new - x, new_slope - slope)][-memory:]
        x, value, slope, scale = new, new_value, new_slope, new_scale
    return x


def effect_probabilities(fit: DataFrame, score: DataFrame, entity: str, columns: list[str], label: str, output: str) -> DataFrame:
    """``score`` with the click probability of a logistic model fitted on ``fit``.

    The model has an intercept and one coefficient for each level of ``entity`` and of each of
    ``columns``; null is a level. The coefficients minimise the log loss summed over rows plus
    half their squares, the intercept's left out. A level that ``fit`` lacks adds nothing.
    The probability is null if ``fit`` lacks labels of 0 or of 1.

    Rows of equal levels are counted first, so an entity's rows weigh no more than its
    distinct combinations of levels. The levels of ``columns`` are held by the driver and by each
    task; those of ``entity`` are not.
    """
    spark = fit.sparkSession
    text = [F.col(c).cast("string").alias(f"c{k}") for k, c in enumerate(columns)]
    counts = fit.select(F.col(entity).alias("entity"), *text, F.col(label).alias("y")).groupBy("entity", *[f"c{k}" for k in range(len(columns))])
    counts = materialize(spark, counts.agg(F.count("*").alias("rows"), F.sum("y").cast("long").alias("clicks")), "level-counts")
    seen = counts.agg(F.sum("rows").alias("rows"), F.sum("clicks").alias("clicks")).first()
    if not seen.clicks or seen.clicks == seen.rows:
        return score.withColumn(output, F.lit(None).cast("double"))

    levels = [counts.select(f"c{k}").distinct().orderBy(f"c{k}").toArrow().column(0).combine_chunks() for k in range(len(columns))]
    levels = [v if isinstance(v, pa.Array) else pa.concat_arrays(v.chunks) for v in levels]
    model = LevelEffects(columns, levels, np.zeros(sum(map(len, levels)) + 2))
    kind, names = dict(fit.dtypes)[entity], [*score.columns, "_base"]

    def numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = model.numbers(batch.columns[3:])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(columns)), pa.array(numbers.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], lists], ["entity", "rows", "clicks", "numbers"])

    cells = counts.select("entity", "rows", "clicks", *[f"c{k}" for k in range(len(columns))])
    cells = cells.mapInArrow(numbered, f"entity {kind}, rows long, clicks long, numbers array<long>")
    cells = cells.groupBy("entity").agg(F.collect_list(F.struct("rows", "clicks", "numbers")).alias("cells"))
    cells = materialize(spark, cells, "level-cells")

    def evaluate(free: np.ndarray):
        value, slope, bend = _pass(cells, LevelEffects(columns, levels, np.r_[free, 0]))
        return value, slope[:-1], bend[:-1] * (len(columns) + 1)

    model.coefficients = np.r_[minimise(evaluate, model.coefficients[:-1]), 0]

    def own(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, rows, clicks, owner, base = _packed(batch, model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_solved(base, rows, clicks, owner, len(batch)))], [entity, "_effect"])

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base = model.coefficients[0] + model.coefficients[model.numbers(batch.columns[-len(columns) :])].sum(1)
            yield pa.RecordBatch.from_arrays([*batch.columns[: -len(columns)], pa.array(base)], names)

    effects = materialize(spark, cells.mapInArrow(own, f"`{entity}` {kind}, _effect double"), "entity-effects")
    schema = T.StructType([*score.schema.fields, T.StructField("_base", T.DoubleType())])
    based = score.select("*", *text).mapInArrow(summed, schema)
    z = F.col("_base") + F.coalesce("_effect", F.lit(0.0))
    return left_join(based, effects, [entity]).withColumn(output, 1 / (1 + F.exp(-z))).drop("_base", "_effect")
