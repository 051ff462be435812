"""Tests that stratified sampling matches a full per-stratum sort while sorting only a narrow band."""

import hashlib
from collections import defaultdict

import pytest
from halfstar.operators import class_draws
from halfstar.operators.class_draws import ClassDraw
from tests.comparison import assert_rows_equal, to_tuples


def sample_keys_by_sorting(
    rows: list[tuple], seed: int, percent: int, keep: int = 0
) -> set[int]:
    """Return the keys sampled by sorting each stratum by hash, given (key, *stratum) rows."""
    keys_by_stratum = defaultdict(list)
    for key, *stratum in rows:
        keys_by_stratum[tuple(stratum)].append(key)
    sampled_keys = set()
    for keys in keys_by_stratum.values():
        keys.sort(key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).digest())
        sampled_keys.update(
            keys[: max(min(-(-len(keys) * percent // 100), len(keys) - keep), 0)]
        )
    return sampled_keys


def assert_matches_sorted_sample(df, seed: int, percent: int, keep: int = 0) -> None:
    key, *strata_cols = df.columns
    sample = ClassDraw.find(df, strata_cols, seed, percent / 100, key, keep)
    rows = to_tuples(df)
    sampled_keys = sample_keys_by_sorting(rows, seed, percent, keep)
    assert sorted(to_tuples(sample.label(df))) == [
        (*row, row[0] in sampled_keys) for row in sorted(rows)
    ]


def test_many_strata_with_skewed_null_stratum_without_broadcast(cramped_spark):
    strata_exprs = (
        "if(id % 3 = 0, NULL, id % 5003) AS kind",
        "if(id % 3 < 2, NULL, 'x') AS tag",
    )
    assert_matches_sorted_sample(
        cramped_spark.range(60_000).selectExpr("id", *strata_exprs), 5, 7, keep=1
    )


@pytest.mark.parametrize(("percent", "keep"), [(7, 0), (100, 0), (100, 3)])
def test_quotas_are_exact_for_every_stratum_size(spark, percent, keep):
    df = spark.range(5050).selectExpr("id", "int(sqrt(2 * id + 2) + 0.5) AS size")
    assert_matches_sorted_sample(df, 2, percent, keep)


def test_retries_only_strata_with_cutoff_outside_band(spark, patch_here):
    searched_counts = []
    original_search = class_draws._search_bands

    def search_narrow_bands(sized_df, names, sigmas):
        searched_counts.append(sized_df.count())
        return original_search(sized_df, names, sigmas / 12)

    patch_here(class_draws, "_search_bands", search_narrow_bands)
    assert_matches_sorted_sample(
        spark.range(20_000).selectExpr("id", "id % 40 AS kind"), 1, 30
    )
    assert searched_counts[0] == 20_000 > searched_counts[1] > 0


def test_preserves_columns_with_arbitrary_names(cramped_spark):
    columns = [
        "id",
        "a.b",
        "n",
        "digest",
        "place",
        "cutoff",
        "salt",
        "row",
        "class_0",
        "is_holdout",
    ]
    df = cramped_spark.range(60).selectExpr("id", "id % 2", *["7"] * 8).toDF(*columns)
    sample = ClassDraw.find(df, ["a.b", "n"], seed=1, key="id")
    sampled_keys = sample_keys_by_sorting([(n, n % 2) for n in range(60)], 1, 10)
    assert sample.label(df).columns == columns
    assert_rows_equal(
        sample.label(df), [(n, n % 2, *[7] * 7, n in sampled_keys) for n in range(60)]
    )
    assert_rows_equal(
        sample.report().select("class.*", "n_rows", "quota"),
        [(0, 7, 30, 3), (1, 7, 30, 3)],
    )


@pytest.mark.parametrize(
    "options", [{"share": 0}, {"share": 1.5}, {"keep": -1}, {"classes": []}]
)
def test_rejects_invalid_sampling_options(spark, options):
    with pytest.raises(ValueError):
        ClassDraw.find(
            spark.range(3), **{"classes": "id", "seed": 1, "key": "id", **options}
        )
