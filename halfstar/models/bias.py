"""Additive bias model: a prediction is the global mean rating ``mu`` plus a sum of effects.

An effect assigns a value to each level of a key, such as each movie. Effects are fitted once, in
order, on the residuals of the preceding effects. The study uses four: movie, user, age and genres.

A *recipe* is an ordered mapping from a model's effects to their shrinkage settings. A *family* is
a set of models fitted on the same ratings with different recipes. Its tables store an array of
effect values per level, so a single join serves every model.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.formulas import sql_double
from halfstar.operators.cleaning import FEATURE_COLUMNS, USER_MOVIE_KEY, with_features
from halfstar.operators.joins import to_key_list, lookup
from halfstar.operators.partitioning import count_by_key
from halfstar.operators.shards import lookup_by_id
from halfstar.settings import DEFAULT_LAMBDA
from halfstar.storage.store import Contents, TableStore

# Columns that fitting adds alongside an effect's key columns.
RESERVED_NAMES = frozenset({"n", "total", "sums", "effect"})
# Above this many recipes, rows with their effects joined are too wide for a sharded lookup.
SMALL_RECIPE_COUNT = 8


@dataclass(frozen=True)
class Effect:
    """A model term, defined by its name, key columns and output column.

    Null is treated as a regular level, including within a composite key. ``few_levels`` is a
    performance hint that does not affect results: it allows consecutive low-cardinality effects
    to be fitted in a single pass over the ratings.
    """

    kind: str
    keys: Sequence[str]
    column: str
    few_levels: bool = field(default=False, compare=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", tuple(to_key_list(self.keys)))
        if not self.keys or RESERVED_NAMES.intersection(self.keys):
            raise ValueError(
                f"An effect needs keys other than {sorted(RESERVED_NAMES)}"
            )
        if not re.fullmatch(r"\w+ \w+", f"{self.kind} {self.column}", re.ASCII):
            raise ValueError(f"{self.kind!r} and {self.column!r} must be plain names")

    @classmethod
    def on(
        cls, *keys: str, kind: str | None = None, few_levels: bool = False
    ) -> "Effect":
        """Create an effect with output column ``b_<kind>``; ``kind`` defaults to the key names."""
        kind = kind or re.sub(r"\W", "_", "_".join(keys), flags=re.ASCII)
        return cls(kind, keys, f"b_{kind}", few_levels)

    @property
    def key(self) -> str:
        """The key column name. Only valid for single-column keys."""
        (key,) = self.keys
        return key

    @property
    def has_null_levels(self) -> bool:
        """Whether any key column is nullable. User and movie IDs are never null."""
        return not set(self.keys) <= set(USER_MOVIE_KEY)

    @property
    def is_by_one_id(self) -> bool:
        """Whether the effect is keyed by user ID alone or movie ID alone."""
        return len(self.keys) == 1 and not self.has_null_levels

    def level_text(self) -> Column:
        """Return the key as a string column, serializing composite keys as JSON."""
        if len(self.keys) == 1:
            return F.col(self.key).cast("string")
        return F.to_json(F.struct(*self.keys), {"ignoreNullFields": "false"})


MOVIE_EFFECT = Effect("movie", ["movie_id"], "b_i")
USER_EFFECT = Effect("user", ["user_id"], "b_u")
AGE_EFFECT = Effect("year_diff", ["year_diff"], "b_v", few_levels=True)
GENRES_EFFECT = Effect("genres", ["genres"], "b_w", few_levels=True)
EFFECTS = (MOVIE_EFFECT, USER_EFFECT, AGE_EFFECT, GENRES_EFFECT)


def get_effect_keys(effects: Iterable[Effect]) -> list[str]:
    """Return the distinct key columns of the given effects."""
    return list(dict.fromkeys(key for effect in effects for key in effect.keys))


def with_effect_keys(
    ratings: DataFrame, movies: DataFrame, effects: Iterable[Effect], *extra_cols: str
) -> DataFrame:
    """Select ``extra_cols`` and the effects' keys, deriving any that are in ``FEATURE_COLUMNS``.

    Columns are pruned up front because a sharded lookup moves every input column, even unused
    ones. The result is not materialized, so pass ``ratings`` as ``source`` when attaching effects.
    """
    output_cols = list(dict.fromkeys([*extra_cols, *get_effect_keys(effects)]))
    input_cols = dict.fromkeys(
        [
            "movie_id",
            "ts",
            *(name for name in output_cols if name not in FEATURE_COLUMNS),
        ]
    )
    return with_features(ratings.select(*input_cols), movies, reused=False).select(
        *output_cols
    )


@dataclass(frozen=True)
class Shrinkage:
    """Regularization settings: a level's effect is the sum of its n residuals over ``n + lam``.

    ``damped`` uses the mean residual instead of the sum, which shrinks levels with many ratings
    almost to 0.
    """

    lam: float = 0.0
    damped: bool = False

    def __post_init__(self) -> None:
        if self.lam < 0:
            raise ValueError(f"lam must not be negative, but is {self.lam}")

    def sql(self, residual_sum: str) -> str:
        """Build the SQL expression for the effect from ``residual_sum`` and a column ``n``."""
        numerator = f"({residual_sum}) / n" if self.damped else f"({residual_sum})"
        return f"{numerator} / (n + {sql_double(self.lam)})"


Recipe = Mapping[Effect, Shrinkage]
Fallback = Literal["zero", "mean", "skip_effect"]


def unregularized_recipe(effects: Iterable[Effect] = EFFECTS) -> Recipe:
    """Return a recipe without regularization, so each effect is its level's mean residual."""
    return regularized_recipe(0.0, effects)


def regularized_recipe(
    lam: float = DEFAULT_LAMBDA, effects: Iterable[Effect] = EFFECTS
) -> Recipe:
    """Return a recipe that applies standard regularization to every effect."""
    return {effect: Shrinkage(lam) for effect in effects}


def final_recipe(lam: float = DEFAULT_LAMBDA) -> Recipe:
    """Return the study's final recipe: standard movie and user effects, damped age and genres."""
    return {
        effect: Shrinkage(lam, damped=effect in (AGE_EFFECT, GENRES_EFFECT))
        for effect in EFFECTS
    }


@dataclass(frozen=True)
class Predictor:
    """SQL prediction expressions for rows that have a model's effects attached.

    ``fallback`` controls how unseen levels are handled: predict 0, predict ``mu``, or skip only
    the missing effect.
    """

    mu: float | None
    terms: Sequence[str]
    fallback: Fallback = "zero"

    @property
    def raw(self) -> str:
        """SQL expression for the prediction, which is null if any level is unseen."""
        return " + ".join([sql_double(self.mu), *self.terms])

    @property
    def filled(self) -> str:
        """SQL expression for the prediction with the fallback applied."""
        mu = sql_double(self.mu)
        return {
            "zero": f"coalesce({self.raw}, 0D)",
            "mean": f"coalesce({self.raw}, {mu})",
            "skip_effect": " + ".join(
                [mu, *(f"coalesce({term}, 0D)" for term in self.terms)]
            ),
        }[self.fallback]


@dataclass(frozen=True)
class BiasModel:
    """A fitted model: the global mean and a ``[*keys, n, effect]`` table per effect, in order."""

    mu: float | None
    recipe: Recipe
    tables: Mapping[Effect, DataFrame]

    def attach(self, df: DataFrame, source: DataFrame | None = None) -> DataFrame:
        """Join each effect's value and training count ``n_<kind>``, both null for unseen levels.

        If ``df`` is expensive to scan, pass a ``source`` with the same IDs for hot key detection.
        """
        return _join_effects(df, self.tables, df if source is None else source)

    def predictor(
        self, fallback: Fallback = "zero", n_effects: int | None = None
    ) -> Predictor:
        """Return this model's predictor, optionally limited to the first ``n_effects`` effects."""
        return Predictor(
            self.mu, [effect.column for effect in self.tables][:n_effects], fallback
        )

    def predict(
        self,
        df: DataFrame,
        fallback: Fallback = "zero",
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Attach effects, the unclipped ``prediction`` and ``is_missing`` (any level is unseen)."""
        predictor = self.predictor(fallback)
        return self.attach(df, source).withColumns(
            {
                "prediction": F.expr(predictor.filled),
                "is_missing": F.expr(predictor.raw).isNull(),
            }
        )

    def listing(self) -> DataFrame:
        """Return the whole model as a single ``[kind, level_key, n, effect, mu]`` DataFrame."""
        effect_dfs = [
            table.select(
                F.lit(effect.kind).alias("kind"),
                effect.level_text().alias("level_key"),
                "n",
                "effect",
                F.expr(f"{sql_double(self.mu)} AS mu"),
            )
            for effect, table in self.tables.items()
        ]
        return reduce(DataFrame.unionByName, effect_dfs)

    def contents(self, name: str) -> Contents:
        """Return the tables (one per effect) and metadata (mu, effect keys, shrinkage) to save."""
        metadata = {
            "mu": self.mu,
            "effects": [asdict(effect) for effect in self.tables],
            "recipe": {
                effect.kind: asdict(shrinkage)
                for effect, shrinkage in self.recipe.items()
            },
        }
        tables = {
            f"{name}_{effect.kind}": table for effect, table in self.tables.items()
        }
        return Contents(tables, {name: metadata})

    def save(self, store: TableStore, name: str = "model") -> None:
        """Commit the model atomically, overwriting any model saved under the same name."""
        tables, metadata = self.contents(name)
        store.commit(tables, notes=metadata)

    @classmethod
    def load(cls, store: TableStore, name: str = "model") -> "BiasModel":
        """Load a saved model. The training ratings are not required."""
        metadata = store.notes[name]
        shrinkage_by_kind = metadata["recipe"]
        # Models saved without effect definitions use a subset of the default EFFECTS.
        effects = (
            [Effect(**spec) for spec in metadata["effects"]]
            if "effects" in metadata
            else EFFECTS
        )
        recipe = {
            effect: Shrinkage(**shrinkage_by_kind[effect.kind])
            for effect in effects
            if effect.kind in shrinkage_by_kind
        }
        tables = {effect: store.read(f"{name}_{effect.kind}") for effect in recipe}
        return cls(metadata["mu"], recipe, tables)

    @classmethod
    def load_or_fit(
        cls,
        store: TableStore,
        fit_model: Callable[[], "BiasModel"],
        name: str = "model",
    ) -> "BiasModel":
        """Load the model, fitting and saving it first if needed, so that runs can be resumed."""
        if name not in store.notes:
            fit_model().save(store, name)
        return cls.load(store, name)


@dataclass(frozen=True)
class ModelFamily:
    """Models fitted on the same data. Each table's ``effect`` array has one value per recipe."""

    mu: float | None
    recipes: Sequence[Recipe]
    tables: Mapping[Effect, DataFrame]

    def attach(self, df: DataFrame, source: DataFrame | None = None) -> DataFrame:
        """Join effects as in ``BiasModel.attach``, with an array in each effect column."""
        return _join_effects(
            df, self.tables, df if source is None else source, len(self.recipes)
        )

    def predictor(self, recipe: Recipe, fallback: Fallback = "zero") -> Predictor:
        """Return the predictor for ``recipe``, for rows that have the whole family attached."""
        index = self.recipes.index(recipe)
        terms = [
            f"{effect.column}[{index}]" for effect in self.tables if effect in recipe
        ]
        return Predictor(self.mu, terms, fallback)

    def member(self, recipe: Recipe) -> BiasModel:
        """Extract the model fitted with ``recipe``."""
        effect_value = F.col("effect")[self.recipes.index(recipe)]
        tables = {
            effect: table.withColumn("effect", effect_value)
            for effect, table in self.tables.items()
            if effect in recipe
        }
        return BiasModel(self.mu, recipe, tables)


def _join_effects(
    df: DataFrame,
    tables: Mapping[Effect, DataFrame],
    source: DataFrame,
    n_recipes: int = 1,
) -> DataFrame:
    joined_df = df
    # Join user-keyed tables first: they are the most likely to need a shuffle, which is cheapest
    # while the rows are still narrow.
    for effect, table in sorted(
        tables.items(), key=lambda item: "user_id" not in item[0].keys
    ):
        lookup_df = table.withColumnsRenamed(
            {"n": f"n_{effect.kind}", "effect": effect.column}
        )
        if effect.is_by_one_id and n_recipes <= SMALL_RECIPE_COUNT:
            joined_df = lookup_by_id(joined_df, lookup_df, effect.key, source)
        else:
            key_counts = count_by_key(df, *effect.keys)
            null_safe = effect.has_null_levels
            joined_df = lookup(
                joined_df,
                lookup_df,
                effect.keys,
                counts=key_counts,
                match_nulls=null_safe,
            )
    return joined_df
