"""Stratified holdout sampling with an exact quota per class of a categorical key, such as user.

As in ``splits``, the rows with the smallest digests in each class are held out. However, there may
be too many classes to collect to the driver, and a class may be too large to sort in one task. Each
cutoff is therefore found with a window over only the roughly sqrt(n) digests near its expected
position, and the cutoffs stay in a distributed table that is joined to the rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.formulas import sql_name
from halfstar.operators.joins import Keys, to_key_list, lookup
from halfstar.operators.partitioning import count_by_key
from halfstar.operators.splits import (
    AFTER_DIGESTS,
    BAND_SIGMAS,
    BEFORE_DIGESTS,
    RowKey,
    row_digest,
)
from halfstar.operators.strata import validate_holdout_share
from halfstar.settings import HOLDOUT_FRACTION
from halfstar.storage.scratch import materialize

# The most hexadecimal digits that a double can represent exactly.
PLACE_DIGITS = 13


@dataclass(frozen=True)
class ClassDraw:
    """A sample stratified by class. ``table`` holds each class's size, quota and cutoff."""

    classes: Sequence[str]
    digest: Column
    table: DataFrame

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        classes: Keys,
        seed: int,
        share: float = HOLDOUT_FRACTION,
        key: RowKey = "rating_id",
        keep: int = 0,
    ) -> "ClassDraw":
        """Sample ``ceil(share * n)`` of each class's n rows. Null is treated as a regular value.

        Args:
            classes: One or more columns to stratify by, of any name and any groupable type.
            keep: Minimum number of rows per class to leave unsampled, which caps the quota. With 1,
                every holdout class also appears in the remaining rows, so that key needs no repair.
        """
        validate_holdout_share(share)
        if keep < 0 or not classes:
            raise ValueError(
                "A draw needs a class column, and can't keep fewer than 0 rows"
            )
        classes = to_key_list(classes)
        digest = row_digest(seed, key)
        hashed = _hash_rows(rows, classes, digest)
        aliases = _class_aliases(classes)
        target_count = F.ceil(F.col("n") * F.lit(Decimal(str(share)))).cast("long")
        quota = F.greatest(F.least(target_count, F.col("n") - keep), F.lit(0))
        class_sizes = materialize(
            count_by_key(hashed, *aliases).withColumn("quota", quota)
        )

        resolved = [
            class_sizes.filter("quota = 0").withColumn("cutoff", F.lit(BEFORE_DIGESTS))
        ]
        pending = class_sizes.filter("quota > 0")
        sigmas = BAND_SIGMAS
        while not pending.isEmpty():
            pending_rows = lookup(
                hashed, pending, aliases, "inner", counts=class_sizes, match_nulls=True
            )
            cutoffs = materialize(_search_bands(pending_rows, aliases, sigmas))
            resolved.append(cutoffs.filter("cutoff IS NOT NULL"))
            pending = cutoffs.filter("cutoff IS NULL").drop("cutoff")
            sigmas = 4 * sigmas
        return cls(classes, digest, reduce(DataFrame.unionByName, resolved))

    def label(self, rows: DataFrame) -> DataFrame:
        """Set ``is_holdout`` on ``rows``, which must be the rows that were passed to ``find``."""
        hashed = _hash_rows(rows, self.classes, self.digest, F.struct("*").alias("row"))
        aliases = _class_aliases(self.classes)
        cutoffs = self.table.select(*aliases, "cutoff")
        joined = lookup(hashed, cutoffs, aliases, counts=self.table, match_nulls=True)
        is_holdout = F.coalesce(F.col("digest") <= F.col("cutoff"), F.lit(False))
        labelled = F.col("row").withField("is_holdout", is_holdout)
        return joined.select(labelled.alias("row")).select("row.*")

    def report(self) -> DataFrame:
        """Return ``[class, n_rows, quota]``, where ``class`` is a struct of the class columns."""
        class_cols = map(
            Column.alias, map(F.col, _class_aliases(self.classes)), self.classes
        )
        return self.table.select(
            F.struct(*class_cols).alias("class"), F.col("n").alias("n_rows"), "quota"
        )


def _class_aliases(classes: Sequence[str]) -> list[str]:
    return [f"class_{i}" for i in range(len(classes))]


def _hash_rows(
    rows: DataFrame, classes: Sequence[str], digest: Column, *carried: Column
) -> DataFrame:
    """Select the aliased class columns, ``digest``, the ``carried`` columns and ``place``.

    ``place`` is the digest scaled to [0, 1). It also spreads a skewed class across partitions.
    """
    class_cols = (
        F.col(sql_name(name)).alias(alias)
        for name, alias in zip(classes, _class_aliases(classes))
    )
    scaled_digest = (
        f"bigint(conv(left(digest, {PLACE_DIGITS}), 16, 10)) / {16**PLACE_DIGITS}D"
    )
    return rows.select(*class_cols, digest.alias("digest"), *carried).withColumn(
        "place", F.expr(scaled_digest)
    )


def _search_bands(sized: DataFrame, names: Sequence[str], sigmas: float) -> DataFrame:
    """Return ``[*names, n, quota, cutoff]``, with a null cutoff if it is outside the search band."""
    centre = F.col("quota") / (F.col("n") + 1)
    half_width = sigmas * (F.sqrt(centre * (1 - centre) / F.col("n")) + 1 / F.col("n"))
    clamped = (
        F.when(F.col("place") < centre - half_width, BEFORE_DIGESTS)
        .when(F.col("place") > centre + half_width, AFTER_DIGESTS)
        .otherwise(F.col("digest"))
    )
    running_count = F.sum("n_alike").over(Window.partitionBy(*names).orderBy("digest"))
    cutoff = F.when(
        ~F.col("digest").isin(BEFORE_DIGESTS, AFTER_DIGESTS), F.col("digest")
    )
    return (
        sized.groupBy(*names, "n", "quota", clamped.alias("digest"))
        .agg(F.count("*").alias("n_alike"))
        .withColumn("excess", running_count - F.col("quota"))
        .filter("0 <= excess AND excess < n_alike")
        .select(*names, "n", "quota", cutoff.alias("cutoff"))
    )
