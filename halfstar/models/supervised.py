"""MLlib models on user, movie, genre and age features, for comparison with the bias model."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.functions.stats import clip_to_rating_scale
from halfstar.functions.titles import single_genres
from halfstar.operators.cleaning import (
    USER_MOVIE_KEY,
    REQUIRED_COLUMNS,
    parse_titles,
    apply_year_overrides,
    with_rate_year,
)
from halfstar.operators.gathering import gathered
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import count_by_key, estimate_tasks_for_rows
from halfstar.operators.profiles import compute_global_mean, aggregate_rating_totals
from halfstar.operators.shards import can_shard, lookup_by_id, sharded
from halfstar.settings import DEFAULT_LAMBDA, MID_RATING
from halfstar.storage.scratch import materialize

MIN_LIKED_RATING = 4.0
MAX_VOCAB_SIZE = 2**31 - 1

# A number outside this range is treated as part of the title, not as a release year.
PLAUSIBLE_YEARS = (1880, 2100)


def is_liked() -> Column:
    """Return a boolean column that is true for ratings of at least ``MIN_LIKED_RATING``."""
    return F.col("rating") >= MIN_LIKED_RATING


def predict_ratings_linear(
    train: DataFrame, targets: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add ``prediction`` to ``targets``, using a linear regression on all features."""
    if train.isEmpty():
        return targets.withColumn("prediction", F.lit(MID_RATING))
    with _build_history_features(train, targets, movies) as (train_rows, target_rows):
        model = LinearRegression(labelCol="rating", regParam=1e-3, solver="normal").fit(
            train_rows
        )
    prediction = clip_to_rating_scale(F.col("prediction")).alias("prediction")
    return model.transform(target_rows).select(*targets.columns, prediction)


def predict_liked_probability(
    train: DataFrame, targets: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add the ``probability`` of a liked rating to ``targets``, using logistic regression."""
    if train.isEmpty():
        return targets.withColumn("probability", F.lit(0.5))
    estimator = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=20, tol=1e-4
    )
    with _build_history_features(train, targets, movies) as (train_rows, target_rows):
        model = estimator.fit(train_rows.withColumn("label", is_liked().cast("double")))
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(target_rows).select(*targets.columns, probability)


def predict_from_catalogue(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``[movie_id, release_year, n_ratings, prediction]`` using only genres and year.

    Covers every movie in the catalogue, including cold-start movies with no ratings.
    """
    listed_movies = _compute_expected_ratings(ratings, movies).filter("listed")
    return listed_movies.selectExpr(
        "movie_id", "release_year", "n AS n_ratings", "expected AS prediction"
    )


def _plausible_year() -> Column:
    return F.when(
        F.col("release_year").between(*PLAUSIBLE_YEARS), F.col("release_year")
    )


def _to_feature_vector(*cols: Column) -> Column:
    """Assemble the columns into a feature vector, replacing nulls with 0."""
    return array_to_vector(
        F.array(*(F.coalesce(c.cast("double"), F.lit(0.0)) for c in cols))
    )


def _compute_expected_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``[movie_id, listed, release_year, n, total, expected]`` per listed or rated movie.

    Fitting on each movie's mean rating, weighted by its rating count, is equivalent to fitting on
    the individual ratings, so the regression only needs one row per movie.
    """
    catalogue = parse_titles(movies).selectExpr("*", "true AS listed").drop("title")
    movie_stats = catalogue.join(
        aggregate_rating_totals(ratings, "movie_id"), "movie_id", "full"
    )
    movie_stats = materialize(
        apply_year_overrides(movie_stats).fillna(0, ["n", "total"])
    )

    decades = (_plausible_year() - 2000) / 10
    year_features = {
        "decades": decades,
        "curvature": decades * decades,
        "undated": decades.isNull(),
    }
    # Multi-hot encode the genres, with a separate feature for movies that have none.
    genres = single_genres("genres")
    genre_list = F.when(F.size(genres) > 0, genres).otherwise(F.array(F.lit("")))
    rows = movie_stats.withColumns({**year_features, "genre_list": genre_list}).fillna(
        0, [*year_features]
    )

    if rows.filter("n > 0").isEmpty():
        rows = rows.withColumn("prediction", F.lit(MID_RATING))
    else:
        vectorizer = CountVectorizer(
            inputCol="genre_list", outputCol="flags", vocabSize=MAX_VOCAB_SIZE
        )
        assembler = VectorAssembler(
            inputCols=[*year_features, "flags"], outputCol="features"
        )
        rows = assembler.transform(vectorizer.fit(rows).transform(rows))
        estimator = LinearRegression(weightCol="n", regParam=1e-2, solver="l-bfgs")
        rated_movies = rows.filter("n > 0").withColumn("label", F.expr("total / n"))
        rows = estimator.fit(rated_movies).transform(rows)
    expected = clip_to_rating_scale(F.col("prediction")).alias("expected")
    return rows.select("movie_id", "listed", "release_year", "n", "total", expected)


@contextmanager
def _build_history_features(
    train: DataFrame, targets: DataFrame, movies: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the training and target rows with a ``features`` column.

    The features are the expected rating given the movie's genres and year, the residual movie and
    user effects, the rating count behind each effect, and the movie's age. The training rows stay
    partitioned by user until the context exits.

    Movie and user statistics are leave-one-out for training rows. Otherwise a row's rating would
    leak into its features, and the model would overweight effects based on few ratings.
    """
    movie_sums = {"movie_n": F.col("n"), "movie_sum": F.expr("total - n * expected")}

    def regularized_effect(entity: str) -> Column:
        return F.col(f"{entity}_sum") / (F.col(f"{entity}_n") + DEFAULT_LAMBDA)

    def leave_one_out(rows: DataFrame, entity: str, row_residual: Column) -> DataFrame:
        count_col = f"{entity}_n"
        sum_col = f"{entity}_sum"
        return rows.withColumns(
            {count_col: F.col(count_col) - 1, sum_col: F.col(sum_col) - row_residual}
        )

    baseline_residual = F.col("rating") - F.col("expected")
    residual = baseline_residual - regularized_effect("movie")

    def with_movie_sums(rows: DataFrame) -> DataFrame:
        return leave_one_out(rows.withColumns(movie_sums), "movie", baseline_residual)

    def aggregate_user_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
        aggs = F.count("*").alias("user_n"), F.sum(residual).alias("user_sum")
        return with_movie_sums(rows).groupBy(*keys).agg(*aggs)

    def with_feature_vector(rows: DataFrame, age: Column) -> DataFrame:
        sqrt_age = F.sqrt(F.when(age >= 0, age))
        shrinkage_weights = (
            F.col(c) / (F.col(c) + DEFAULT_LAMBDA) for c in ("movie_n", "user_n")
        )
        effects = (
            F.col("expected"),
            regularized_effect("movie"),
            regularized_effect("user"),
        )
        feature_cols = *effects, *shrinkage_weights, sqrt_age, sqrt_age.isNull()
        # Without this metadata, MLlib would rerun the joins just to infer the vector size.
        metadata = {"ml_attr": {"num_attrs": len(feature_cols)}}
        return rows.withColumn(
            "features", _to_feature_vector(*feature_cols)
        ).withMetadata("features", metadata)

    train_rows, n_rows = (
        with_rate_year(train.select(*REQUIRED_COLUMNS, "ts")),
        train.count(),
    )
    n_tasks = estimate_tasks_for_rows(train.sparkSession, n_rows)
    use_shards = n_tasks > 1 and all(
        can_shard(train_rows, key) for key in USER_MOVIE_KEY
    )
    use_shards = use_shards and can_shard(movies.select("movie_id"), "movie_id")

    with ExitStack() as stack:
        if use_shards:
            movie_shards = stack.enter_context(
                sharded(train_rows, "movie_id", n_tasks, train)
            )
        ratings = movie_shards.select("movie_id", "rating") if use_shards else train
        movie_totals = materialize(
            _compute_expected_ratings(ratings, movies).drop("listed")
        )
        if use_shards:
            train_rows = movie_shards.look_up(movie_totals)
        else:
            train_rows = lookup(
                train_rows, movie_totals, "movie_id", counts=movie_totals
            )

        # Counts and half-star totals compress much better than the residual sums derived from them.
        history_cols = "user_id", "rating", "expected", "n", "total"
        train_rows = train_rows.select(
            *history_cols, (F.col("rate_year") - _plausible_year()).alias("age")
        )
        if use_shards:
            user_shards = stack.enter_context(
                sharded(train_rows, "user_id", n_tasks, train)
            )
            user_history = materialize(
                aggregate_user_sums(user_shards.select(*history_cols), ["user_id"])
            )
            train_rows = user_shards.look_up(user_history)
        else:
            user_counts = count_by_key(train, "user_id")
            partitioned = stack.enter_context(
                gathered(train_rows, "user_id", user_counts, n_rows)
            )
            user_history = materialize(partitioned.summary(aggregate_user_sums))
            train_rows = partitioned.with_summary(aggregate_user_sums)
        train_rows = leave_one_out(with_movie_sums(train_rows), "user", residual)

        movie_history = movie_totals.withColumns(movie_sums).drop("n", "total")
        target_rows = lookup_by_id(targets, movie_history, "movie_id", targets)
        target_rows = target_rows.fillna(compute_global_mean(movie_totals), "expected")
        target_rows = lookup_by_id(target_rows, user_history, "user_id", targets)
        target_rows = with_feature_vector(
            target_rows, utc_year(F.col("ts")) - _plausible_year()
        )
        yield with_feature_vector(train_rows, F.col("age")), target_rows
