"""Queries on the user-movie rating graph: connected components, k-core and similar users."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.graph import connected_components, compute_k_core
from halfstar.operators.user_similarity import find_similar_users
from halfstar.queries import sql_parts as sql
from halfstar.queries.inputs import history

MAX_FALSE_NEGATIVE_RATE = 0.005


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the bipartite user-movie rating graph."""
    return connected_components(history(spark, data_dir))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-core of the latest ratings, where each user and movie has at least ten."""
    return compute_k_core(history(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of active users whose rated movies have a Jaccard similarity of at least 0.5.

    The search is approximate and may miss a small fraction of pairs.
    """
    return find_similar_users(
        history(spark, data_dir), miss_rate=MAX_FALSE_NEGATIVE_RATE
    )


APPROX_SIMILAR_USERS_SQL = f"""
WITH {sql.HISTORY},
lists AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM history) QUALIFY size >= 20)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM lists a JOIN lists b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY user_a, user_b, a.size, b.size HAVING jaccard >= 0.5"""
