"""Whitened embeddings: their main components, uncorrelated and of equal variance."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.positions import continued
from docweave.llm.tables import ready, stored

SCALE, SHIFT = 64, 1_000_000  # grid: floor(SCALE * entry) + SHIFT
BLOCK_ROWS = 1024
TASK_BLOCKS = 32  # blocks that one task multiplies
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
FLAT = 1e-12  # eigenvalues below this share of the largest are rounding errors


def block_matrix(rows: DataFrame, width: int, count: int, block_rows: int = BLOCK_ROWS) -> BlockMatrix:
    """The blocks of a matrix with ``place, row`` (array of doubles) for each row; each block has all columns."""
    vectors = rows.select(F.col("place").alias("index"), array_to_vector("row").alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), count, width)
    return matrix.toBlockMatrix(block_rows, width)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself.

    The result is a single block.  Split along the rows, its sum is spread over tasks; the
    Python method has no argument for that, so this calls the Java one.
    """
    splits = -(-matrix.numRowBlocks // TASK_BLOCKS)
    turned = matrix.transpose()
    product = turned._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, turned.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitened_vectors(vectors: DataFrame, components: int = 16) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for ``vectors`` (``vec_id, embedding``).

    Entries are put on a grid of 1/64.  The model is fitted to each distinct grid vector once:
    ``n`` of them.  Component 1 has the largest variance; ``explained`` is its share of the whole.
    ``whitened`` is the row's centred vector along the component, divided by the standard
    deviation there.  ``deviation`` is the squared distance from the mean times ``n`` squared, exact
    (null if beyond a long).  ``identity_error`` tells how far the covariance of the whitened
    fit vectors is from the identity.

    Rows whose vector is null, empty or holds null or non-finite entries are left out.  Repeated
    rows each get their result, also without an id.  Components without variance have no rows, so
    one distinct vector, or an empty table, gives none.  Vectors of different lengths are an error,
    and so are entries too large for the grid (beyond 10^17).
    """
    spark = ready(vectors.sparkSession)
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    rows = stored(vectors.filter(finite & (F.size("embedding") > 0)).select("vec_id", grid.alias("x")), "grid-vectors")
    fit = continued(rows.select("x", F.lit(0).alias("all")).distinct(), "all", "fit-vectors").select("x", "place")

    width = rows.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    empty = spark.createDataFrame([], RESULT)
    if width[0] != width[1]:
        raise ValueError(f"The vectors have from {width[0]} to {width[1]} entries; they need equal lengths")
    if width[0] is None:
        return empty
    width = width[0]
    n, *sums = fit.agg(F.count("*"), *(F.sum(F.col("x")[k]) for k in range(width))).first()
    total = F.array(*(F.lit(s).cast("long") for s in sums))
    centred = F.zip_with("x", total, lambda x, s: x - s / n)
    matrix = block_matrix(fit.select("place", centred.alias("row")), width, n)

    covariance = scatter(matrix) / n
    variance, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    order = [k for k in np.argsort(-variance)[:components] if variance[k] > FLAT * max(variance.max(), 0)]
    if not order:
        return empty
    whitening = axes[:, order] / np.sqrt(variance[order])
    axes_rows = spark.createDataFrame([(k, [float(v) for v in row]) for k, row in enumerate(whitening)], "place long, row array<double>")
    # The right factor has as many rows in a block as the left one has columns.
    right = block_matrix(axes_rows, len(order), width, width)
    product = matrix.multiply(right)
    error = float(np.abs(scatter(product) / n - np.eye(len(order))).max())

    found = callMLlibFunc("getIndexedRows", product.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    found = stored(found.select(F.col("index").alias("place"), vector_to_array("vector").alias("values")), "whitened")
    square = F.aggregate(
        F.zip_with("x", total, lambda x, s: (x * n - s).cast("decimal(19,0)")), F.lit(0).cast("decimal(38,0)"),
        lambda t, v: (t + v * v).cast("decimal(38,0)"),
    )
    known = fit.join(found, "place").select("x", "values", square.alias("deviation"))
    share = F.array(*(F.lit(float(variance[k] / np.trace(covariance))) for k in order))
    return rows.join(known, "x").select("vec_id", "deviation", F.posexplode("values").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), F.expr("try_cast(deviation AS long)").alias("deviation"),
        "whitened", share[F.col("k")].alias("explained"), F.lit(error).alias("identity_error"),
    )
