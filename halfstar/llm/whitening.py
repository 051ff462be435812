"""PCA whitening: project embeddings onto decorrelated principal components with unit variance.

Raw embeddings are anisotropic, so all pairs look similar. Whitening makes them isotropic and cosine
similarity more informative (Su et al., "Whitening Sentence Representations", 2021).

The centred rows form a distributed block matrix X. The scatter matrix X^T X is small, so it is
eigendecomposed on the driver. A second block matrix multiplication then projects the rows.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.formulas import sql_name
from halfstar.llm.row_blocks import RowBlocks
from halfstar.llm.vectors import most_common_length, is_finite
from halfstar.storage.scratch import materialize, scratch_scope

N_COMPONENTS = 16
# Components with less than this fraction of the largest variance contain only rounding error.
MIN_VARIANCE = 1e-11


class Moments(NamedTuple):
    """Count, per-dimension sums and population covariance of a set of vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


class WhiteningModel(NamedTuple):
    """The fitted ``moments``, unit eigenvectors as the columns of ``axes``, and eigenvalues."""

    moments: Moments
    axes: np.ndarray
    variances: np.ndarray

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix to apply to centred rows."""
        return self.axes / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


@scratch_scope()
def fit_whitening(
    vectors: DataFrame, n_components: int = N_COMPONENTS, column: str = "embedding"
) -> WhiteningModel:
    """Fit the top ``n_components`` principal components, in descending order of variance.

    Vectors are deduplicated first, so duplicate rows and documents don't bias the result. A vector
    is excluded if it is null or empty, has a null or non-finite element, or differs from the most
    common length. Zero-variance components can't be scaled and are dropped, so the model may have
    fewer components: none for empty input or a single vector. For tied variances, the choice of
    orthogonal basis is arbitrary. Each component's sign is chosen so that its largest-magnitude
    entry is positive. Other columns are ignored.
    """
    vector = _as_doubles(column)
    distinct_df = vectors.filter(is_finite(vector)).select(sql_name(column)).distinct()
    stats = moments(materialize(distinct_df), column)
    variances, axes = np.linalg.eigh(stats.covariance)
    has_variance = variances > MIN_VARIANCE * variances.max(initial=0)
    top_indices = np.flatnonzero(has_variance)[::-1][:n_components]
    signs = [np.sign(max(axis, key=abs)) for axis in axes.T[top_indices]]
    return WhiteningModel(stats, axes[:, top_indices] * signs, variances[top_indices])


def whiten(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Replace each vector in ``column`` with its whitened components as doubles.

    Rows are dropped if their vector is null, has a null or non-finite element, or doesn't match the
    model's input dimension. Duplicate rows are kept, and other columns pass through regardless of
    name. A model with no components produces empty vectors. Empty input yields empty output.
    """
    vector, (n, sums, _) = _as_doubles(column), model.moments
    valid_df = vectors.filter(_is_valid_vector(vector, len(sums)))
    if not len(model.variances):
        return valid_df.withColumn(column, F.array().cast("array<double>"))

    aliases = {name: f"column_{i}" for i, name in enumerate(vectors.columns)}
    other_cols = (
        F.col(sql_name(name)) if name != column else F.lit(True) for name in aliases
    )
    passthrough = F.struct(*map(Column.alias, other_cols, aliases.values()))
    blocks = RowBlocks(
        valid_df.select(passthrough.alias("carried"), vector.alias("vector")), n, sums
    )
    output_cols = (
        "vector" if name == column else f"carried.{alias}"
        for name, alias in aliases.items()
    )
    return blocks.times(model.matrix).select(*output_cols).toDF(*aliases)


@scratch_scope()
def moments(vectors: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of the vectors that ``fit_whitening`` accepts, including duplicates.

    Rows are centred before multiplication to avoid losing precision when the mean is large.
    """
    vector = _as_doubles(column)
    length = most_common_length(vectors.filter(is_finite(vector)), vector)
    if not length:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    valid_df = vectors.filter(_is_valid_vector(vector, length)).select(
        vector.alias("vector")
    )
    totals = (
        valid_df.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.count("*"), F.sum("col"))
    )
    _, (n, *_), sums = zip(*sorted(totals.collect()))
    blocks = RowBlocks(valid_df.withColumn("carried", F.lit(True)), n, np.array(sums))
    return Moments(n, np.array(sums), blocks.scatter() / n)


def identity_error(whitened: DataFrame, column: str = "embedding") -> float:
    """Return the largest absolute entry of ``covariance - I``, or 0 if no vectors are valid."""
    covariance = moments(whitened, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _as_doubles(column: str) -> Column:
    return F.col(sql_name(column)).cast("array<double>")


def _is_valid_vector(vector: Column, length: int) -> Column:
    return (F.array_size(vector) == (length or None)) & is_finite(vector)
