"""Whitening of vectors by their leading principal components.

The covariance is never built: each pass over the vectors multiplies it with a
small block of columns.  A Chebyshev polynomial of such passes damps the part of
the spectrum that is not wanted; the block is then made orthonormal (QR) and
rotated onto the best eigenvectors it holds (Rayleigh-Ritz).  This repeats until
the residuals certify the components to the limit of double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.tables import settle
from railpulse.sources.tables import read_table

COMPONENTS = 16
SCALE, SHIFT = 64, 1_000_000
#: Columns of the block for each wanted component; more columns widen the gap to the unwanted spectrum.
OVERSAMPLING = 3
DEGREE = 10
#: Passes that estimate where the spectrum begins.
PROBE_PASSES = 10
#: Largest residual of a component, as a share of the first eigenvalue.
TOLERANCE = 1e-13
#: Rounding can keep residuals above the tolerance; below this share, rounds end once they stop falling.
ROUNDING = 1e-11
BLOCK_ROWS = 8192
#: Data that one task of a pass reads; there are many short passes, so small tables need few tasks.
TASK_BYTES = 64 << 20


class Components(NamedTuple):
    """Unit columns ``vectors`` with falling ``variances`` of ``rows`` vectors around ``sums / rows``."""

    rows: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def whole_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows ``key, x`` with entries as ``floor(64 * c) + 1000000``.

    Vectors that are null, empty or hold a null or non-finite entry are left out.
    """
    value = F.col(vector).cast("array<double>")
    bad = F.exists(value, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return table.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad).select(
        F.col(key).alias("key"), F.transform(value, lambda c: F.floor(c * SCALE) + SHIFT).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def packed(vectors: DataFrame, tasks: int) -> DataFrame:
    """Store the ``x`` vectors as ``rows, data`` blocks, which later passes read without parsing in ``tasks`` tasks.

    The stored rows are told their number of partitions again: sums over a
    single one then need no shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                x = _matrix(batch.column("x")[first:first + BLOCK_ROWS])
                yield pa.RecordBatch.from_pydict({"rows": pa.array([len(x)], pa.int64()), "data": pa.array([x.astype("<i8").tobytes()], pa.binary())})

    return settle(vectors.select("x").coalesce(tasks).mapInArrow(run, "rows long, data binary")).coalesce(tasks)


def summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], whole: bool = False) -> np.ndarray:
    """Sum of ``part(x)`` over all blocks ``x``; ``whole`` numbers are added exactly.

    Every task adds up its own blocks, and Spark adds the tasks' sums place by
    place, so the caller gets one array whatever the number of tasks.
    """
    kind = ("long", pa.int64()) if whole else ("double", pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows, data in zip(batch.column("rows").to_pylist(), batch.column("data")):
                value = part(np.frombuffer(data.as_buffer(), "<i8").reshape(rows, -1)).ravel()
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(total)), pa.int32()), "value": pa.array(total, kind[1])})

    rows = blocks.mapInArrow(run, f"place int, value {kind[0]}").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return rows.sort_values("place")["value"].to_numpy()


def _lowest(times: Callable[[np.ndarray], np.ndarray], size: int, passes: int) -> float:
    """A lower bound of the spectrum by a short Lanczos run."""
    q = np.random.default_rng(0).normal(size=(size, 1))
    basis, main, side = q / np.linalg.norm(q), [], []
    for _ in range(min(passes, size)):
        w = times(basis[:, -1:])
        main.append(float(basis[:, -1] @ w[:, 0]))
        for _ in range(2):
            w = w - basis @ (basis.T @ w)
        side.append(float(np.linalg.norm(w)))
        if side[-1] <= ROUNDING * abs(main[0]):
            break
        basis = np.hstack([basis, w / side[-1]])
    ritz = np.linalg.eigvalsh(np.diag(main) + np.diag(side[:-1], 1) + np.diag(side[:-1], -1))
    return max(0.0, float(ritz[0]) - side[-1])


def leading_eigenpairs(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
                       degree: int = DEGREE) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their unit vectors of the symmetric map ``times``.

    Raises an error if their residuals cannot be brought near rounding.
    """
    width = min(size, max(wanted, 1) * OVERSAMPLING)
    low = _lowest(times, size, PROBE_PASSES) if width < size else 0.0
    block, before = np.linalg.qr(np.random.default_rng(1).normal(size=(size, width)))[0], np.inf
    for _ in range(100):
        image = times(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, block, image = values[::-1], block @ turn[:, ::-1], image @ turn[:, ::-1]
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max() / max(values[0], np.finfo(float).tiny)
        if values[0] <= 0 or residual <= TOLERANCE or width == size or (residual <= ROUNDING and residual > before / 2):
            return values[:wanted], block[:, :wanted]
        before = residual
        # the interval from low to the block's last value is mapped to -1..1, where the polynomial stays small
        half, centre = max((values[-1] - low) / 2, ROUNDING * values[0]), (values[-1] + low) / 2
        last, block = block, (image - centre * block) / half
        for _ in range(degree - 1):
            last, block = block, 2 * (times(block) - centre * block) / half - last
            scale = np.linalg.norm(block, axis=0).max()
            last, block = last / scale, block / scale
        block = np.linalg.qr(block)[0]
    raise ArithmeticError(f"components not certified: residual {residual:.1e}")


def fit(vectors: DataFrame, wanted: int = COMPONENTS) -> Components | None:
    """Principal components of the distinct ``x`` vectors; None if there are none.

    Components without variance are left out, so fewer than ``wanted`` can come back.
    """
    size = vectors.agg(F.sum(F.size("x") * 8)).first()[0]
    if not size:
        return None
    blocks = packed(vectors.select("x").distinct(), -(-size // TASK_BYTES))
    rows = blocks.agg(F.sum("rows")).first()[0]
    sums = summed(blocks, lambda x: x.sum(0), whole=True)
    mean, size = sums / rows, len(sums)

    def times(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ columns)
        return summed(blocks, part).reshape(size, -1) / rows

    total = float(summed(blocks, lambda x: np.array([np.square(x - mean).sum()]))[0]) / rows
    values, columns = leading_eigenpairs(times, size, min(wanted, size))
    real = values > ROUNDING * max(total, np.finfo(float).tiny)
    values, columns = values[real], columns[:, real]
    if not len(values):
        return Components(rows, sums, columns, values, total, 0.0)
    scaled = columns / np.sqrt(values)

    def product(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return white.T @ white

    spread = summed(blocks, product).reshape(len(values), -1) / rows
    return Components(rows, sums, columns, values, total, float(np.abs(spread - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, model: Components) -> DataFrame:
    """Rows ``key, deviation, whitened`` for ``key, x`` rows.

    ``whitened`` has one number for each component.  ``deviation`` is the sum of
    ``(rows * x - sums) ** 2``, exact, and null if it is too large for a long.
    """
    mean, scaled, most = model.sums / model.rows, model.vectors / np.sqrt(model.variances), 2 ** 63

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            far = model.rows * x - model.sums
            if float(np.abs(far.astype(float)).max()) ** 2 * x.shape[1] < most / 2:
                far = np.square(far).sum(1)
            else:
                far = [v if v < most else None for v in (far.astype(object) ** 2).sum(1)]
            white = np.ascontiguousarray((x - mean) @ scaled)
            offsets = np.arange(len(x) + 1) * scaled.shape[1]
            yield pa.RecordBatch.from_arrays([
                batch.column("key"), pa.array(far, pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(white.ravel(), pa.float64()))], names=["key", "deviation", "whitened"])

    return vectors.mapInArrow(run, f"key {vectors.schema['key'].dataType.simpleString()}, deviation long, whitened array<double>")


def whitened_components(table: DataFrame, key: str = "vec_id", vector: str = "embedding", wanted: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector of ``table`` and component, from 1, with how the fit holds.

    Repeated vectors count once in the fit and all come back; so do rows with a
    null key.  Vectors of another length than most are left out.  A table
    without usable vectors, or whose vectors are all the same, gives no rows.
    Other columns of ``table`` are left out and may have any name.
    """
    vectors = settle(whole_vectors(table, key, vector))
    usual = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    vectors = vectors.filter(F.size("x") == (usual["size"] if usual else 0))
    model = fit(vectors, wanted) or Components(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)

    def constant(value: float, kind: str) -> Column:
        return F.lit(value).cast(kind)

    shares = F.array(*[constant(float(v / model.total), "double") for v in model.variances]).cast("array<double>")
    found = whiten(vectors, model) if len(model.variances) else vectors.limit(0).select(
        "key", constant(0, "long").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
    return found.select("key", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), constant(model.rows, "long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), constant(model.identity_error, "double").alias("identity_error"))


def whitening_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings whitened by their sixteen leading components."""
    return whitened_components(read_table(spark, source_dir, "embeddings"))
