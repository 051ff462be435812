"""Graph algorithms on the bipartite user-movie rating graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.cleaning import (
    USER_MOVIE_KEY,
    REQUIRED_COLUMNS,
    get_latest_ratings,
)
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import count_by_key
from halfstar.storage.scratch import IterationCheckpoint, materialize


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return ``[kind, entity_id, component_id, n_users, n_movies]`` for each user and rated movie.

    The component id is the smallest movie id in the component. Effects fitted in different
    components share no ratings, so they are not comparable.
    """
    movie_counts = materialize(count_by_key(ratings, "movie_id"))
    mappings = _contract_to_stars(ratings, movie_counts)

    # Odd iterations contract the movie side. Compose their mappings in reverse to label each movie.
    movie_mappings = [mapping.select("node", "group") for mapping in mappings[1::2]]
    labels = movie_counts.selectExpr("movie_id AS node", "movie_id AS label")
    if movie_mappings:
        labels = movie_mappings.pop().toDF("node", "label")
    for mapping in reversed(movie_mappings):
        labels = lookup(mapping, labels.toDF("group", "label"), "group").select(
            "node", "label"
        )
        labels = materialize(labels)

    # The first iteration maps every user to one of the movies they rated.
    users = lookup(
        mappings[0].select("node", "group"), labels.toDF("group", "label"), "group"
    )
    entities = materialize(
        users.selectExpr("'user' AS kind", "node AS entity_id", "label").unionByName(
            labels.selectExpr("'movie' AS kind", "node AS entity_id", "label")
        )
    )
    components = entities.groupBy("label").agg(
        F.expr("min(entity_id) FILTER (WHERE kind = 'movie') AS component_id"),
        F.expr("count_if(kind = 'user') AS n_users"),
        F.expr("count_if(kind = 'movie') AS n_movies"),
    )
    return lookup(entities, materialize(components), "label").drop("label")


def _contract_to_stars(ratings: DataFrame, movie_counts: DataFrame) -> list[DataFrame]:
    """Contract each component to a star and return each iteration's ``[node, group]`` mapping.

    In each iteration, every node on one side selects a neighbour, nodes that select the same one
    are merged, and the sides swap. Selection uses a new hash each time, so even a long path loses
    a constant fraction of its nodes and the iteration count is logarithmic. In the first iteration,
    users select their most-rated movie, which collapses most of a real rating graph at once.
    """
    edges = lookup(
        ratings.select(*USER_MOVIE_KEY), movie_counts, "movie_id", counts=movie_counts
    )
    edges = edges.selectExpr("user_id AS node", "movie_id AS neighbour", "n AS appeal")
    checkpoint, mappings = IterationCheckpoint(), []
    for step in count():
        mapping = materialize(
            edges.groupBy("node").agg(
                F.max_by("neighbour", "appeal").alias("group"),
                (F.min("neighbour") < F.max("neighbour")).alias("has_others"),
                F.count("*").alias("n"),
            )
        )
        mappings.append(mapping)
        if mapping.filter("has_others").isEmpty():
            break
        contracted = lookup(
            edges, mapping.select("node", "group"), "node", counts=mapping
        )
        swapped = contracted.selectExpr(
            "neighbour AS node", "group AS neighbour"
        ).distinct()
        edges = checkpoint.advance(swapped).withColumn(
            "appeal", F.xxhash64(F.lit(step), "neighbour")
        )
    return mappings


def compute_k_core(ratings: DataFrame, min_ratings: int = 10) -> DataFrame:
    """Return the k-core of the latest ratings, where each user and movie has ``min_ratings`` or more.

    Only the degree table is rewritten. Each iteration prunes the users and movies below the minimum
    and decrements their neighbours' degrees, which takes one scan of two columns. The ratings are
    filtered once, at the end. There is no iteration limit.
    """
    latest = materialize(
        get_latest_ratings(ratings).select("rating_id", *REQUIRED_COLUMNS)
    )
    initial_degrees = latest.groupingSets(
        [[key] for key in USER_MOVIE_KEY], *USER_MOVIE_KEY
    ).agg(F.expr("count(*) AS n"))
    degrees = initial_degrees = materialize(initial_degrees)
    checkpoint = IterationCheckpoint()

    def join_nodes(df: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
        for key in USER_MOVIE_KEY:
            node_flags = nodes.selectExpr(key, f"true AS listed_{key}").dropna()
            df = lookup(
                df,
                node_flags,
                key,
                how,
                counts=initial_degrees.select(key, "n").dropna(),
            )
        return df

    while not (pruned := degrees.filter(F.col("n") < min_ratings)).isEmpty():
        decrements = (
            join_nodes(latest.select(*USER_MOVIE_KEY), pruned, "left")
            .filter("listed_user_id IS DISTINCT FROM listed_movie_id")
            .selectExpr(
                *(f"if(listed_{key}, NULL, {key}) AS {key}" for key in USER_MOVIE_KEY),
                "-1L AS n",
            )
        )
        # Only users and movies that have not been pruned contribute a positive term.
        terms = degrees.filter(F.col("n") >= min_ratings).unionByName(decrements)
        new_degrees = terms.groupBy(*USER_MOVIE_KEY).agg(
            F.sum("n").alias("n"), F.max("n").alias("before")
        )
        degrees = checkpoint.advance(new_degrees.filter("before > 0").drop("before"))
    return join_nodes(latest, degrees, "left_semi").select(latest.columns)
