"""Tests that effects on arbitrary columns, in any order, match a sequential reference fit."""

import random

import pytest
from halfstar.models import fitting
from halfstar.models.bias import (
    MOVIE_EFFECT,
    USER_EFFECT,
    BiasModel,
    Effect,
    regularized_recipe,
)
from halfstar.models.fitting import fit_effects, fit_family
from halfstar.storage.store import TableStore
from tests import brute_force
from tests.awkward import to_arrow_table
from tests.comparison import assert_rows_equal, get_physical_plan

SCHEMA = "id long, user_id long, movie_id long, device string, hour int, rating double"
DEVICE = Effect.on("device", few_levels=True)
HOUR = Effect.on("hour", few_levels=True)
USER_DEVICE_EFFECT = Effect.on("user_id", "device")


def made_up(n_rows: int, n_users: int) -> list[dict]:
    rng = random.Random(n_rows)
    choices = (
        range(n_users),
        range(8),
        [None, "", "tv"],
        [None, 0, 9, 21],
        [1.0, 2.5, 4.0, 5.0],
    )
    return to_arrow_table(
        SCHEMA, [(n, *map(rng.choice, choices)) for n in range(n_rows)]
    ).to_pylist()


TRAIN, TEST = made_up(150, 20), made_up(40, 24)


def create_dataframe(session, rows: list[dict]):
    return session.createDataFrame(
        to_arrow_table(SCHEMA, [tuple(row.values()) for row in rows])
    )


def assert_matches_reference_fit(model: BiasModel, session, lam: float) -> None:
    reference = brute_force.fit_effects(
        TRAIN, [effect.keys for effect in model.recipe], lam
    )
    predictions = model.predict(create_dataframe(session, TEST))
    assert_rows_equal(
        predictions.select(
            "id", *(effect.column for effect in model.recipe), "prediction"
        ),
        [
            (
                r["id"],
                *reference(r)[1:],
                0.0 if None in reference(r) else sum(reference(r)),
            )
            for r in TEST
        ],
    )


def test_custom_effect_order_with_composite_key(spark, tmp_path):
    keys = ["device", "user_id", "hour", "movie_id", ("device", "hour")]
    fit_effects(create_dataframe(spark, TRAIN), keys, lam=2).save(
        TableStore(spark, str(tmp_path))
    )
    model = BiasModel.load(TableStore(spark, str(tmp_path)))
    assert [effect.kind for effect in model.recipe] == [*keys[:4], "device_hour"]
    assert_matches_reference_fit(model, spark, 2)
    levels = (
        model.listing()
        .filter("kind = 'device_hour'")
        .toArrow()["level_key"]
        .to_pylist()
    )
    assert len(set(levels)) == 12 and '{"device":null,"hour":9}' in levels


def test_family_members_can_omit_effects_without_broadcast(cramped_spark):
    effects_by_lam = {
        0: [HOUR, DEVICE, USER_DEVICE_EFFECT, MOVIE_EFFECT],
        3: [DEVICE, MOVIE_EFFECT],
    }
    recipes = {
        lam: regularized_recipe(lam, effects) for lam, effects in effects_by_lam.items()
    }
    family = fit_family(create_dataframe(cramped_spark, TRAIN), list(recipes.values()))
    for lam, recipe in recipes.items():
        assert_matches_reference_fit(family.member(recipe), cramped_spark, lam)


def test_joins_each_effect_table_once_without_broadcast(cramped_spark, patch_here):
    plans, original_lookup = [], fitting.lookup

    def lookup_spy(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return original_lookup(df, *args, **kwargs)

    patch_here(fitting, "lookup", lookup_spy)
    fit_effects(
        create_dataframe(cramped_spark, TRAIN),
        ["user_id", "movie_id", "device", "hour"],
    )
    assert len(plans) == 3 and not any("Join" in plan for plan in plans)


@pytest.mark.parametrize(
    ("choices", "complaint"),
    [
        (
            [[MOVIE_EFFECT, USER_EFFECT], [USER_EFFECT, MOVIE_EFFECT]],
            "agree on the order",
        ),
        ([[MOVIE_EFFECT, Effect.on("hour", kind="movie")]], "of its own"),
        ([[]], "at least one"),
    ],
)
def test_rejects_invalid_recipes(spark, choices, complaint):
    with pytest.raises(ValueError, match=complaint):
        fit_family(
            create_dataframe(spark, TRAIN),
            [regularized_recipe(1, effects) for effects in choices],
        )


def test_rejects_reserved_column_name_as_effect_key():
    with pytest.raises(ValueError, match="keys other than"):
        Effect.on("total")
