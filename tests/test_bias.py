"""Tests for the bias model on 14 synthetic ratings, few enough to verify by hand."""

import pytest

from halfstar.functions.titles import trailing_year
from halfstar.models.bias import (
    AGE_EFFECT,
    GENRES_EFFECT,
    MOVIE_EFFECT,
    USER_EFFECT,
    BiasModel,
    Shrinkage,
    final_recipe,
    unregularized_recipe,
)
from halfstar.models.evaluation import evaluate_nested_models
from halfstar.models.fitting import fit_family
from halfstar.models.tuning import select_best_point, tuning_curve
from halfstar.operators.cleaning import clean, parse_titles
from halfstar.settings import LAMBDA_GRID
from halfstar.sources.tables import SCHEMAS
from halfstar.storage.store import TableStore
from tests.awkward import YEAR_2000, to_arrow_table
from tests.comparison import assert_rows_equal, to_tuples

YEAR_2001 = 978_307_200
MOVIES = [
    (1, "Alpha (1995)", "Comedy"),
    (2, "Beta, The (1990)", "Action|Drama"),
    (3, "Delta: Part II (1995)", "Comedy"),
    (4, "Epsilon (1999)", "Horror"),
    (889, "Gamma (06) (1994)", "Drama"),
]
TRAIN = [
    (1, 1, 5.0, YEAR_2000),
    (1, 2, 3.5, YEAR_2000),
    (1, 889, 4.0, YEAR_2000 - 1),
    (2, 1, 4.0, YEAR_2001),
    (2, 2, 2.0, YEAR_2000),
    (2, 3, 3.0, YEAR_2000),
    (3, 1, 4.5, YEAR_2000),
    (3, 3, 0.5, YEAR_2001),
    (3, 889, 5.0, YEAR_2000),
]
# The last three rows have an unseen age, an unseen movie and an unseen user, respectively.
TEST = [
    (1, 3, 3.0, YEAR_2001),
    (2, 889, 4.0, YEAR_2000 - 1),
    (3, 2, 2.5, YEAR_2001),
    (1, 4, 4.0, YEAR_2001),
    (4, 1, 5.0, YEAR_2000),
]


def cleaned(spark, rows):
    ratings = to_arrow_table(
        "user_id long, movie_id long, rating double, ts long", rows
    )
    movies = to_arrow_table(SCHEMAS["movies"], MOVIES)
    return clean(spark.createDataFrame(ratings), spark.createDataFrame(movies))


@pytest.fixture(scope="module")
def family(spark):
    return fit_family(
        cleaned(spark, TRAIN), [unregularized_recipe(), *map(final_recipe, LAMBDA_GRID)]
    )


@pytest.fixture(scope="module")
def holdout(spark):
    return cleaned(spark, TEST)


@pytest.mark.parametrize(
    ("effect", "plain", "final"),
    [
        (MOVIE_EFFECT, [1, -0.75, -1.75, 1], [0.375, -0.214286, -0.5, 0.285714]),
        (USER_EFFECT, [0.25, 0, -0.25], [0.194196, -0.145089, -0.082589]),
        (AGE_EFFECT, [0.25, -0.25, -0.125], [0.050099, -0.035435, -0.080038]),
        (GENRES_EFFECT, [0, 0, 0], [-0.068604, -0.008865, 0.093021]),
    ],
)
def test_fitted_effects_match_expected_values(family, effect, plain, final):
    assert family.mu == 3.5
    for recipe, expected in ((unregularized_recipe(), plain), (final_recipe(), final)):
        levels = sorted(to_tuples(family.member(recipe).tables[effect]))
        assert [value for _, _, value in levels] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("fallback", "unseen"),
    [
        ("zero", [0.0, 0.0, 0.0]),
        ("mean", [3.5, 3.5, 3.5]),
        ("skip_effect", [2.5, 3.75, 4.75]),
    ],
)
def test_fallbacks_for_unseen_levels(family, holdout, fallback, unseen):
    predictions = family.member(unregularized_recipe()).predict(holdout, fallback)
    expected = [(1.75, False), (4.75, False), *((value, True) for value in unseen)]
    assert_rows_equal(predictions.select("prediction", "is_missing"), expected)


def test_nested_model_metrics(family, holdout):
    assert_rows_equal(
        evaluate_nested_models(family.member(unregularized_recipe()), holdout),
        [
            (1, 5, 1, 1.903943),
            (2, 5, 2, 2.906888),
            (3, 5, 3, 3.142451),
            (4, 5, 3, 3.142451),
        ],
        tolerance=1e-6,
    )


def test_final_model_applies_damping_even_at_zero_lambda(family, holdout):
    curve = dict(to_tuples(tuning_curve(family, holdout)))
    assert [curve[0], curve[3], curve[5]] == pytest.approx(
        [3.121734, 3.074436, 3.076337], abs=1e-6
    )
    assert min(curve, key=curve.get) == 3


def test_rmse_tie_at_nine_decimals_selects_smaller_lambda(table):
    curve = table("lam double, rmse double", [(2.0, 1 - 1e-12), (1.0, 1.0), (0.0, 3.0)])
    assert_rows_equal(select_best_point(curve), [(1.0, 1.0)])


def test_model_save_load_round_trip(spark, family, tmp_path):
    model = family.member(final_recipe(2.5))
    model.save(TableStore(spark, str(tmp_path)))
    loaded = BiasModel.load(TableStore(spark, str(tmp_path)))
    assert loaded.recipe == model.recipe
    assert all(str(tmp_path) in file for file in loaded.listing().inputFiles())
    assert_rows_equal(loaded.listing(), to_tuples(model.listing()), tolerance=0)


def test_rejects_negative_regularization():
    with pytest.raises(ValueError, match="negative"):
        Shrinkage(-1)


def test_trailing_year_parses_release_year_without_override(table):
    parsed = parse_titles(table(SCHEMAS["movies"], MOVIES[-1:]), year_of=trailing_year)
    assert parsed.first().release_year == 1994
