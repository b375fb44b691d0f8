"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are stored once as packed blocks. Each step then takes one pass over
them: every task multiplies its rows with a direction (Xw, the next left vector) and the
result with its rows (the transposed product), and Spark sums one short vector per task.
Left vectors are as long as the table, so they are never kept: each is X times a known
short vector, and its products with earlier ones follow from the sums that the passes
return. Both families are fully reorthogonalised. The singular value decomposition of the
small bidiagonal matrix gives components and deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.session import materialize

#: Numbers in one packed block (2 MB).
BLOCK_VALUES = 2**18
#: Directions whose share of the total variance is below this are rounding noise.
LEAST_SHARE = 1e-12


@dataclass
class Components:
    """Directions (one column each) and variances by falling variance, of ``n`` vectors with these sums."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.directions / np.sqrt(self.variances)


def packed(vectors: DataFrame, column: str) -> DataFrame:
    """``column`` as stored blocks of float64 rows."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch[column].to_numpy()).astype("f8")
                step = max(1, BLOCK_VALUES // x.shape[1])
                yield pd.DataFrame({"block": [x[i : i + step].tobytes() for i in range(0, len(x), step)]})

    return materialize(vectors.select(column).mapInPandas(pack, "block binary"))


def summed(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``part(rows)``, a short vector, over all blocks; tasks add up their own blocks first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            for block in batch["block"]:
                total = total + part(np.frombuffer(block).reshape(-1, width))
        if np.ndim(total):
            yield pd.DataFrame({"i": np.arange(len(total)), "v": total})

    sums = blocks.mapInPandas(run, f"i int, v {kind}").groupBy("i").agg(F.sum("v").alias("v")).toPandas()
    return sums.sort_values("i")["v"].to_numpy()


def bidiagonalised(blocks: DataFrame, mean: np.ndarray, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Right vectors V (columns) and the bidiagonal matrix B with XV = UB, for the centred rows X.

    One pass for each dimension at most; a direction that the rows don't have ends the work.
    """
    width = len(mean)
    pick = np.random.default_rng(seed)
    right, left, images = (np.zeros((width, 0)) for _ in range(3))
    alphas, betas = [], []

    def fresh() -> np.ndarray:
        """A unit vector at right angles to all right vectors so far."""
        v = pick.standard_normal(width)
        for _ in range(3):
            v -= right @ (right.T @ v)
        return v / np.linalg.norm(v)

    def products(w: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ w)

        return summed(blocks, width, part)

    v, scale = fresh(), 0.0
    while len(alphas) < width:
        w = v - (betas[-1] * left[:, -1] if betas else 0)
        image = products(w)
        scale = max(scale, float(np.linalg.norm(image)))
        for _ in range(2):
            overlap = left.T @ image
            w, image = w - left @ overlap, image - images @ overlap
        square = float(w @ image)
        right = np.column_stack([right, v])
        if square <= LEAST_SHARE * scale:
            # X maps v onto earlier left vectors only.
            alphas.append(0.0)
            left, images = (np.column_stack([m, np.zeros(width)]) for m in (left, images))
            rest = np.zeros(width)
        else:
            alphas.append(square**0.5)
            left, images = np.column_stack([left, w / alphas[-1]]), np.column_stack([images, image / alphas[-1]])
            rest = images[:, -1] - alphas[-1] * v
        for _ in range(2):
            rest = rest - right @ (right.T @ rest)
        beta = float(np.linalg.norm(rest))
        if len(alphas) == width:
            break
        if beta * alphas[-1] <= 1e-13 * scale:
            v, beta = fresh(), 0.0
        else:
            v = rest / beta
        betas.append(beta)
    return right, np.diag(alphas) + np.diag(betas, 1)


def components(vectors: DataFrame, column: str, most: int) -> tuple[Components, float] | None:
    """The ``most`` strongest components of ``column`` (arrays of one length, no nulls), each row counted.

    Also returns how far the covariance of the whitened rows is from the identity (largest
    absolute entry). None for an empty table; rows that are all equal have no component.
    """
    first = vectors.select(F.size(column).alias("width")).first()
    if first is None:
        return None
    width, blocks = first["width"], packed(vectors, column)
    counted = summed(blocks, width, lambda rows: np.append(rows.sum(0), len(rows)).astype("i8"), "long")
    sums, n = counted[:-1], int(counted[-1])
    right, bidiagonal = bidiagonalised(blocks, sums / n)
    _, deviations, turn = np.linalg.svd(bidiagonal)
    variances = deviations**2 / n
    kept = min(most, int((variances > LEAST_SHARE * max(variances.sum(), 1e-300)).sum()))
    found = Components(n, sums, (right @ turn.T)[:, :kept], variances[:kept], float(variances.sum()))
    if not kept:
        return found, 0.0
    spread = summed(blocks, width, lambda rows: (lambda z: (z.T @ z).ravel())(found.whiten(rows)))
    return found, float(np.abs(spread.reshape(kept, kept) / n - np.eye(kept)).max())


def whole_vectors(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` whose ``column`` has finite entries only and the most common length (the greater one on a tie)."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where(F.col(column).isNotNull() & finite & (F.size(column) > 0))
    common = rows.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size(column) == common["width"]) if common else rows


def whiten(rows: DataFrame, most: int = 16, cells: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Whitened coordinates of embeddings on a grid of ``cells`` steps a unit.

    rows: vec_id, embedding (array of numbers). Each entry c becomes floor(cells * c) +
    offset, so sums are exact. Components are fitted on the distinct grid vectors, so
    copies don't weigh more. Embeddings that are null, empty, of another length than most
    or that hold a null or non-finite entry are left out; repeated rows stay. An empty table
    or one distinct vector gives no rows. Other columns are ignored.

    Returns one row for each embedding and component: vec_id, component (from 1, by falling
    variance), n (distinct vectors), deviation (squared distance of n times the vector from
    the sum of all), whitened, explained (share of the variance), identity_error.
    """
    kept = whole_vectors(rows.select("vec_id", "embedding"), "embedding")
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * cells) + offset)
    kept = materialize(kept.select("vec_id", grid.alias("x")))
    fitted = components(kept.select("x").distinct(), "x", most)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted[0].variances):
        return kept.sparkSession.createDataFrame([], schema)
    found, error = fitted
    k, share = len(found.variances), found.variances / found.total_variance

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"].to_numpy())
                deviation = ((found.n * x - found.sums) ** 2).sum(1)
                yield pd.DataFrame({
                    "vec_id": np.repeat(batch["vec_id"].to_numpy(), k), "component": np.tile(np.arange(1, k + 1), len(x)),
                    "n": found.n, "deviation": np.repeat(deviation, k), "whitened": found.whiten(x).ravel(),
                    "explained": np.tile(share, len(x)), "identity_error": error,
                })

    return kept.mapInPandas(project, schema)


def whitened_embeddings(spark, data_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings, up to 16 components."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
