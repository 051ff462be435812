"""Fit bias models with effects on arbitrary columns, in any order.

Each effect takes one pass over the ratings, a partial aggregation by its key. Consecutive
low-cardinality effects share a pass that groups by all of their keys, so the study's four effects
take three passes: by movie, by user, and by age and genres. Any number of recipes can share those
passes, and ratings are never duplicated per recipe.

For large inputs, a user or movie effect table grows with the ratings. The ratings are therefore
shuffled once by the effect's key, as compressed columnar shards, and the effect is fitted and
subtracted within each partition. Rows unsuitable for sharding, such as those holding the effects of
many recipes, are repartitioned by key without being packed.
"""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from graphlib import CycleError, TopologicalSorter
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.formulas import sql_array, sql_double, unique_column_name
from halfstar.models.bias import (
    SMALL_RECIPE_COUNT,
    MOVIE_EFFECT,
    USER_EFFECT,
    BiasModel,
    Effect,
    ModelFamily,
    Recipe,
    get_effect_keys,
    regularized_recipe,
)
from halfstar.operators.cleaning import (
    FEATURE_COLUMNS,
    extract_movie_features,
    with_features,
    apply_year_overrides,
    with_rate_year,
    with_year_diff,
)
from halfstar.operators.gathering import KeyPartitionedRows, gathered
from halfstar.operators.joins import Keys, to_key_list, lookup
from halfstar.operators.partitioning import count_by_key, estimate_tasks_for_rows
from halfstar.operators.profiles import compute_global_mean, aggregate_rating_totals
from halfstar.operators.shards import Shards, can_shard, sharded
from halfstar.settings import DEFAULT_LAMBDA, YEAR_OVERRIDES
from halfstar.storage.scratch import materialize

# With low-cardinality keys, every task emits a partial sum for most groups. Coalesce up to this
# many shards into one task to reduce shuffle output.
SHARDS_PER_SUM = 8


def fit(
    train: DataFrame,
    recipe: Recipe,
    movies: DataFrame | None = None,
    overrides: Mapping[int, int] = YEAR_OVERRIDES,
    *,
    wanted: Collection[Effect] | None = None,
) -> BiasModel:
    """Fit a single model. See ``fit_family`` for the arguments."""
    return fit_family(train, [recipe], movies, overrides, wanted=wanted).member(recipe)


def fit_effects(
    train: DataFrame, keys: Iterable[Keys], lam: float = DEFAULT_LAMBDA
) -> BiasModel:
    """Fit a regularized effect for each key in order, e.g. ``["movie_id", ("city", "hour")]``."""
    return fit(
        train, regularized_recipe(lam, (Effect.on(*to_key_list(key)) for key in keys))
    )


def fit_movie_and_user(train: DataFrame, lam: float = DEFAULT_LAMBDA) -> BiasModel:
    """Fit a regularized model with only movie and user effects, which need no movie metadata."""
    return fit(train, regularized_recipe(lam, (MOVIE_EFFECT, USER_EFFECT)))


def fit_family(
    train: DataFrame,
    recipes: Sequence[Recipe],
    movies: DataFrame | None = None,
    overrides: Mapping[int, int] = YEAR_OVERRIDES,
    *,
    wanted: Collection[Effect] | None = None,
) -> ModelFamily:
    """Fit one model per recipe. Recipes may omit effects, but must agree on their order.

    Effect keys are columns of ``train``. If ``movies`` is given, keys may also be any of
    ``FEATURE_COLUMNS``, which are derived from the movie metadata and the ratings' ``ts``. If the
    movie effect comes first, the metadata is joined to the per-movie totals, which avoids a
    separate join against the ratings.

    Effects not listed in ``wanted`` are still fitted, but their tables may not be materialized, so
    reading one can trigger recomputation.
    """
    first_pass, *later_passes = _group_effects_into_passes(
        _merge_effect_orders(recipes)
    )
    keys = get_effect_keys(
        effect for effects in (first_pass, *later_passes) for effect in effects
    )
    needs_features = movies is not None and any(key in FEATURE_COLUMNS for key in keys)
    if needs_features:
        keys = ["movie_id", "ts", *(key for key in keys if key not in FEATURE_COLUMNS)]
    rows = train.select(*dict.fromkeys([*keys, "rating"]))
    features_in_totals = needs_features and get_effect_keys(first_pass) == ["movie_id"]
    if needs_features and not features_in_totals:
        rows = with_features(rows, movies, overrides)

    n_rows = train.count()
    n_tasks = estimate_tasks_for_rows(train.sparkSession, n_rows)
    partitioned_passes = [
        p for p in later_passes[:-1] if n_tasks > 1 and _is_single_id_effect(p)
    ]
    # These passes scan their input twice. Ratings that needed a shuffle join are materialized for
    # them, so that no join runs twice.
    rescan_passes = [p for p in later_passes[:-1] if p not in partitioned_passes]

    with ExitStack() as stack:

        def try_shard(effects: Sequence[Effect], rows: DataFrame) -> Shards | None:
            effect, *others = effects
            if (
                n_tasks == 1
                or others
                or not (effect.is_by_one_id and can_shard(rows, effect.key))
            ):
                return None
            return stack.enter_context(sharded(rows, effect.key, n_tasks, train))

        rows = with_rate_year(rows) if features_in_totals else rows
        shards = try_shard(first_pass, rows) if later_passes else None
        ratings = (
            shards.select(*get_effect_keys(first_pass), "rating") if shards else rows
        )
        totals = aggregate_rating_totals(ratings, *get_effect_keys(first_pass))
        totals = (
            totals.join(extract_movie_features(movies), "movie_id", "left")
            if features_in_totals
            else totals
        )
        totals = materialize(totals)
        mu = compute_global_mean(totals)
        row_exprs = [f"rating - {sql_double(mu)}"] * len(recipes)
        total_exprs = [f"total - n * {sql_double(mu)}"] * len(recipes)

        if len(first_pass) > 1:
            tables = _Residuals(totals, total_exprs, ["n", "total"], "n").fit_in_turn(
                first_pass, recipes
            )
            residuals, pending = _Residuals(rows, row_exprs, ["rating"]), first_pass
        else:
            # Every recipe derives the first effect from a count and a total, so later shuffles
            # only need those two columns rather than one value per recipe.
            (effect,) = first_pass
            effect_exprs = _regularized_effect_exprs(effect, recipes, total_exprs)
            tables = {effect: _build_effect_table(totals, effect, effect_exprs)}
            if shards:
                rows = shards.look_up(totals)
            elif later_passes:
                rows = _look_up(
                    rows,
                    totals,
                    effect,
                    totals,
                    reused=later_passes[0] in rescan_passes,
                )
            rows = (
                with_year_diff(apply_year_overrides(rows, overrides))
                if features_in_totals
                else rows
            )
            formulas = [
                f"{residual} - {expr}"
                for residual, expr in zip(row_exprs, effect_exprs)
            ]
            residuals, pending = (
                _Residuals(rows, formulas, ["rating", "n", "total"]),
                [],
            )

        for pass_index, effects in enumerate(later_passes):
            for effect in pending:
                residuals = residuals.without(
                    effect, tables[effect], reused=effects in rescan_passes
                )
            remaining_keys = get_effect_keys(chain(*later_passes[pass_index:]))
            pruned, packable = residuals.narrowed(remaining_keys), residuals.packable(
                remaining_keys
            )
            is_too_wide = (
                len(recipes) > SMALL_RECIPE_COUNT and effects in partitioned_passes
            )
            if not is_too_wide and (shards := try_shard(effects, packable.rows)):
                (effect,), pending = effects, []
                is_read_once = pass_index == len(later_passes) - 2
                stored = wanted is None or effect in wanted or not is_read_once
                tables[effect], residuals = packable.fit_in_shards(
                    shards, effect, recipes, stored
                )
            elif effects in partitioned_passes:
                (effect,), pending = effects, []
                counts = count_by_key(train, *effect.keys)
                partitioned = stack.enter_context(
                    gathered(pruned.rows, effect.keys, counts, n_rows)
                )
                tables[effect], residuals = pruned.fit_in_place(
                    partitioned, effect, recipes
                )
            else:
                pass_input = (
                    residuals.collapsed(get_effect_keys(effects))
                    if len(effects) > 1
                    else residuals
                )
                tables, pending = (
                    tables | pass_input.fit_in_turn(effects, recipes),
                    effects,
                )
    return ModelFamily(mu, recipes, tables)


def _is_single_id_effect(effects: Sequence[Effect]) -> bool:
    return len(effects) == 1 and not effects[0].has_null_levels


def _merge_effect_orders(recipes: Sequence[Recipe]) -> list[Effect]:
    """Topologically sort all effects, preserving the order within each recipe."""
    sorter = TopologicalSorter({effect: () for recipe in recipes for effect in recipe})
    for recipe in recipes:
        for previous, effect in pairwise(recipe):
            sorter.add(effect, previous)
    try:
        order = list(sorter.static_order())
    except CycleError:
        raise ValueError(
            "The recipes of a family must agree on the order of effects"
        ) from None
    if not order:
        raise ValueError("A model needs at least one effect")
    if len({e.kind for e in order}) + len({e.column for e in order}) < 2 * len(order):
        raise ValueError(f"Each effect needs a kind and a column of its own: {order}")
    return order


def _group_effects_into_passes(order: Sequence[Effect]) -> list[list[Effect]]:
    passes = [[order[0]]]
    for previous, effect in pairwise(order):
        if not (previous.few_levels and effect.few_levels):
            passes.append([])
        passes[-1].append(effect)
    return passes


@dataclass(frozen=True)
class _Residuals:
    """Rows with SQL expressions for their residual under each recipe and their rating count.

    ``inputs`` are the columns referenced by ``formulas``. ``n_shards`` is 0 unless the rows are
    read directly from shards.
    """

    rows: DataFrame
    formulas: Sequence[str]
    inputs: Sequence[str]
    weight: str = "1"
    n_shards: int = 0

    def narrowed(self, keys: Sequence[str]) -> "_Residuals":
        """Select ``keys`` plus the inputs, or the evaluated residuals if clearly fewer columns."""
        if len(self.inputs) <= len(self.formulas) + 1:
            return self._cut_to(keys)
        names = [
            unique_column_name(self.rows, f"residual_{i}")
            for i in range(len(self.formulas))
        ]
        columns = (
            F.expr(formula).alias(name) for formula, name in zip(self.formulas, names)
        )
        return _Residuals(self.rows.select(*keys, *columns), names, names, self.weight)

    def packable(self, keys: Sequence[str]) -> "_Residuals":
        """Like ``narrowed``, for shards. Ratings, counts and totals compress well; residuals don't."""
        is_compressible = set(self.inputs) <= {"rating", "n", "total"}
        return self._cut_to(keys) if is_compressible else self.narrowed(keys)

    def collapsed(self, keys: Sequence[str]) -> "_Residuals":
        """Sum the residuals by ``keys``, which is sufficient to fit effects on those keys."""
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(math.ceil(self.n_shards / SHARDS_PER_SUM), n_cores)
        rows = self.rows.coalesce(n_tasks) if n_tasks < self.n_shards else self.rows
        aggregated = materialize(replace(self, rows=rows)._sum_by(keys))
        return _Residuals(aggregated, self._elements("sums"), ["sums"], "n")

    def fit_in_turn(
        self, effects: Sequence[Effect], recipes: Sequence[Recipe]
    ) -> dict[Effect, DataFrame]:
        """Fit each effect on the preceding ones' residuals and return ``[*keys, n, effect]`` tables."""
        effect, *others = effects
        table = materialize(self._table(effect, recipes))
        other_tables = (
            self.without(effect, table).fit_in_turn(others, recipes) if others else {}
        )
        return {effect: table, **other_tables}

    def fit_in_place(
        self, partitioned: KeyPartitionedRows, effect: Effect, recipes: Sequence[Recipe]
    ) -> tuple[DataFrame, "_Residuals"]:
        """Fit an effect on rows partitioned by its key and return its table and the new residuals."""
        effect_exprs = _regularized_effect_exprs(
            effect, recipes, self._elements("sums")
        )

        def sum_residuals(rows: DataFrame, keys: list[str]) -> DataFrame:
            return replace(self, rows=rows)._sum_by(keys)

        def compute_effects(rows: DataFrame, keys: list[str]) -> DataFrame:
            return sum_residuals(rows, keys).selectExpr(
                *keys, f"{sql_array(effect_exprs)} AS {effect.column}"
            )

        table = materialize(
            _build_effect_table(
                partitioned.summary(sum_residuals), effect, effect_exprs
            )
        )
        return table, self._less(effect, partitioned.with_summary(compute_effects))

    def fit_in_shards(
        self, shards: Shards, effect: Effect, recipes: Sequence[Recipe], stored: bool
    ) -> tuple[DataFrame, "_Residuals"]:
        """Like ``fit_in_place``, for rows sharded by the effect's key."""
        rows = shards.select(effect.key, *self.inputs)
        table = replace(self, rows=rows)._table(effect, recipes)
        table = materialize(table) if stored else table
        lookup_df = table.select(effect.key, F.col("effect").alias(effect.column))
        return table, replace(
            self._less(effect, shards.look_up(lookup_df)), n_shards=shards.n_shards
        )

    def without(
        self, effect: Effect, table: DataFrame, reused: bool = False
    ) -> "_Residuals":
        """Return the residuals after subtracting a fitted effect."""
        lookup_df = table.select(*effect.keys, F.col("effect").alias(effect.column))
        return self._less(effect, _look_up(self.rows, lookup_df, effect, table, reused))

    def _cut_to(self, keys: Sequence[str]) -> "_Residuals":
        return replace(
            self, rows=self.rows.select(*dict.fromkeys([*keys, *self.inputs]))
        )

    def _less(self, effect: Effect, joined: DataFrame) -> "_Residuals":
        formulas = [
            f"{residual} - {self.weight} * {effect_expr}"
            for residual, effect_expr in zip(
                self.formulas, self._elements(effect.column)
            )
        ]
        return _Residuals(joined, formulas, [*self.inputs, effect.column], self.weight)

    def _table(self, effect: Effect, recipes: Sequence[Recipe]) -> DataFrame:
        effect_exprs = _regularized_effect_exprs(
            effect, recipes, self._elements("sums")
        )
        return _build_effect_table(self._sum_by(effect.keys), effect, effect_exprs)

    def _sum_by(self, keys: Sequence[str]) -> DataFrame:
        sums = sql_array(f"sum({residual})" for residual in self.formulas)
        return self.rows.groupBy(*keys).agg(
            F.expr(f"sum({self.weight}) AS n"), F.expr(f"{sums} AS sums")
        )

    def _elements(self, array_column: str) -> list[str]:
        return [f"{array_column}[{index}]" for index in range(len(self.formulas))]


def _look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    effect: Effect,
    counts: DataFrame,
    reused: bool,
) -> DataFrame:
    null_safe = effect.has_null_levels
    return lookup(
        rows,
        lookup_df,
        effect.keys,
        counts=counts,
        match_nulls=null_safe,
        reused=reused,
    )


def _build_effect_table(
    level_totals: DataFrame, effect: Effect, effect_exprs: Sequence[str]
) -> DataFrame:
    return level_totals.select(
        *effect.keys, "n", F.expr(f"{sql_array(effect_exprs)} AS effect")
    )


def _regularized_effect_exprs(
    effect: Effect, recipes: Sequence[Recipe], residual_sums: Sequence[str]
) -> list[str]:
    """Return the effect's SQL expression for each recipe, or 0 for recipes that omit it."""
    return [
        recipe[effect].sql(residual_sum) if effect in recipe else "0D"
        for recipe, residual_sum in zip(recipes, residual_sums)
    ]
