"""Segment users by the genres of the movies they rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.operators.cleaning import USER_MOVIE_KEY, extract_genre_lists
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import count_by_key
from halfstar.operators.ranking import with_global_position
from halfstar.storage.scratch import materialize

# Squared distances below this are rounding error, meaning the profile equals its centroid.
NEGLIGIBLE = 1e-12


def segment_users(
    ratings: DataFrame, movies: DataFrame, k: int = 8, seed: int = 1
) -> DataFrame:
    """Run k-means on genre profiles and return ``[user_id, n_movies, cluster_no, sq_distance]``.

    A profile holds the fraction of the user's distinct movies in each genre. Movies without a genre
    are ignored. ``sq_distance`` is the squared distance to the centroid of the user's cluster. All
    ``k`` clusters are non-empty if there are at least ``k`` distinct profiles.
    """
    profiles = materialize(_build_genre_profiles(ratings, movies))
    features = _build_sparse_features(profiles)
    assignments = features.select("user_id", "profile", F.lit(1).alias("cluster_no"))
    if not features.isEmpty():
        predictions = (
            KMeans(k=k, seed=seed, maxIter=20, tol=1e-3)
            .fit(features)
            .transform(features)
        )
        assignments = predictions.selectExpr(
            "user_id", "profile", "prediction + 1 AS cluster_no"
        )

    # Reseed each cluster that k-means leaves empty with the profile farthest from its centroid.
    while True:
        assignments = materialize(assignments)
        segments = _compute_centroid_distances(profiles, assignments.drop("profile"))
        empty_clusters = set(range(1, k + 1)) - set(
            dict(count_by_key(assignments, "cluster_no").collect())
        )
        candidates = segments.filter(F.col("sq_distance") > NEGLIGIBLE).join(
            features, "user_id"
        )
        farthest = (
            empty_clusters
            and candidates.orderBy(F.desc("sq_distance"), "user_id").first()
        )
        if not farthest:
            return segments
        new_cluster = F.when(F.col("profile") == farthest.profile, min(empty_clusters))
        assignments = assignments.withColumn(
            "cluster_no", F.coalesce(new_cluster, "cluster_no")
        )


def _compute_centroid_distances(
    profiles: DataFrame, assignments: DataFrame
) -> DataFrame:
    members = lookup(profiles, assignments, "user_id", reused=True).withColumn(
        "share", F.col("n") / F.col("n_movies")
    )
    cluster_sizes = F.broadcast(count_by_key(assignments, "cluster_no"))
    centroids = materialize(
        members.groupBy("cluster_no", "genre")
        .agg(F.sum("share").alias("shares"))
        .join(cluster_sizes, "cluster_no")
        .selectExpr("cluster_no", "genre", "shares / n AS centre")
    )
    # Profiles are sparse, so start from the centroid's squared norm (the distance if all shares
    # were 0) and add a correction for each genre present in the profile.
    squared_norms = centroids.groupBy("cluster_no").agg(
        F.expr("sum(centre * centre) AS sq_length")
    )
    return (
        lookup(members, centroids, ["cluster_no", "genre"])
        .groupBy("user_id", "n_movies", "cluster_no")
        .agg(F.expr("sum(share * (share - 2 * centre)) AS correction"))
        .join(F.broadcast(squared_norms), "cluster_no")
        .selectExpr(
            "user_id",
            "n_movies",
            "cluster_no",
            "greatest(sq_length + correction, 0D) AS sq_distance",
        )
    )


def _build_genre_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``[user_id, genre, n, n_movies]``, where ``n`` counts the user's movies in the genre."""
    movie_genres = extract_genre_lists(movies).filter("size(genre_list) > 0")
    rated = materialize(ratings.select(*USER_MOVIE_KEY).distinct())
    rated = lookup(rated, movie_genres, "movie_id", "inner")
    genre_counts = count_by_key(
        rated.withColumn("genre", F.explode("genre_list")), "user_id", "genre"
    )
    return genre_counts.join(
        count_by_key(rated, "user_id").toDF("user_id", "n_movies"), "user_id"
    )


def _build_sparse_features(profiles: DataFrame) -> DataFrame:
    """Return ``[user_id, profile, features]``: a profile hash and a sparse vector of genre shares."""
    genres = with_global_position(count_by_key(profiles, "genre"), ["genre"])
    genre_indices = genres.selectExpr("genre", "int(position - 1) AS axis")
    # This struct matches MLlib's sparse vector storage format, so it can be read back as a vector.
    vector_expr = f"""named_struct(
        'type', 0Y, 'size', {genres.count()}, 'indices', entries.axis, 'values', entries.share)"""
    features = (
        lookup(profiles, genre_indices, "genre", counts=genres)
        .groupBy("user_id")
        .agg(
            F.expr(
                "array_sort(collect_list(struct(axis, n / n_movies AS share))) AS entries"
            )
        )
        .selectExpr(
            "user_id", "xxhash64(entries) AS profile", f"{vector_expr} AS features"
        )
    )
    return materialize(
        features,
        schema=StructType(features.schema[:2].fields).add("features", VectorUDT()),
    )
