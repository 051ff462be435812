"""Shared CTEs and expressions used to build the queries' DuckDB SQL statements."""

IS_COMPLETE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
RATE_DAY = "CAST(make_timestamp(ts * 1000000) AS DATE)"
RATE_YEAR = f"CAST(year({RATE_DAY}) AS INTEGER)"
FIRST_TITLE_YEAR = r"TRY_CAST(regexp_extract(title, '\(([0-9]{1,9})\)', 1) AS INTEGER)"
RELEASE_YEAR = f"CASE WHEN movie_id = 889 THEN 1994 ELSE {FIRST_TITLE_YEAR} END"
STRIPPED_TITLE = r"regexp_replace(title, '[[:space:]]+\([0-9]{1,9}\)', '')"
RMSE = "sqrt(avg(pow(rating - prediction, 2)))"

HISTORY = f"history AS (SELECT * FROM ratings WHERE {IS_COMPLETE})"
PROBE = f"probe AS (SELECT * FROM probe_ratings WHERE {IS_COMPLETE})"
DATED_RATINGS = f"""dated AS (
    SELECT *, {RATE_DAY} AS rate_day, {RATE_YEAR} AS rate_year
    FROM ratings WHERE {IS_COMPLETE} AND ts IS NOT NULL)"""
LATEST_RATINGS = f"""latest AS (
    SELECT * FROM ratings WHERE {IS_COMPLETE}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating_id DESC) = 1)"""
RATING_COUNTS = f"""{HISTORY},
user_counts AS (
    SELECT user_id, count(*) AS n, stddev_samp(rating) AS standard_dev
    FROM history GROUP BY user_id),
movie_counts AS (SELECT movie_id, count(*) AS n FROM history GROUP BY movie_id)"""
LATEST_YEAR_FIXES = """latest_fixes AS (
    SELECT movie_id, arg_max(release_year, fix_id) AS new_year
    FROM year_fixes WHERE release_year IS NOT NULL GROUP BY movie_id)"""
EXPLODED_GENRES = """single_genres AS (
    SELECT DISTINCT movie_id, trim(piece, ' ') AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') != '')"""

VALID_RATING_LINES = r"""good_lines AS (
    SELECT file_name, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
           TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS ts
    FROM (SELECT file_name, [trim(x, ' ') FOR x IN string_split_regex(raw_line, '::|\t')] AS f
          FROM rating_lines)
    WHERE len(f) = 4
      AND regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{1,18}')
      AND regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[4], '[0-9]{1,10}')
      AND 2 * TRY_CAST(f[3] AS DOUBLE) IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10))"""
MOVIE_FIELDS = """movie_fields AS (
    SELECT file_name, raw_line, f[1] AS id_text,
           CASE WHEN regexp_full_match(trim(f[1], ' '), '[0-9]{1,18}')
                THEN TRY_CAST(f[1] AS BIGINT) END AS movie_id,
           coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT *, string_split(raw_line, '::') AS f FROM movie_lines))"""


def features_cte(name: str, source: str) -> str:
    """Build the CTE ``name``, which joins ``source`` to the catalogue and adds year features."""
    return f"""{name} AS (
    SELECT *, rate_year - release_year AS year_diff
    FROM (SELECT *, {RELEASE_YEAR} AS release_year, {RATE_YEAR} AS rate_year
          FROM {source} LEFT JOIN movies USING (movie_id)))"""


def stratified_split_cte(name: str, source: str, seed: int) -> str:
    """Build the CTE ``name``, which adds ``stratum`` and ``is_holdout`` columns to ``source``."""
    return f"""{name}_breaks AS (
    SELECT list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75])) AS breaks FROM {source}),
{name}_strata AS (
    SELECT {source}.*, CAST(greatest(1, len([b FOR b IN breaks IF b < rating])) AS INT) AS stratum
    FROM {source}, {name}_breaks),
{name} AS (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('{seed}:' || rating_id))
              <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS is_holdout
    FROM {name}_strata)"""


OUTER_SPLIT = f"""{HISTORY}, {stratified_split_cte("first_draw", "history", 1)},
undrawn AS (SELECT * FROM first_draw WHERE NOT is_holdout),
outer_split AS (
    SELECT *, CASE WHEN is_holdout AND user_id IN (SELECT user_id FROM undrawn)
                        AND movie_id IN (SELECT movie_id FROM undrawn)
                   THEN 'validation' ELSE 'dev' END AS set_name
    FROM first_draw),
dev AS (SELECT rating_id, user_id, movie_id, rating, ts FROM outer_split WHERE set_name = 'dev')"""

STUDY_SETS = f"""{OUTER_SPLIT}, {stratified_split_cte("second_draw", "dev", 125)},
study_sets AS (
    SELECT rating_id, user_id, movie_id, rating, ts, if(is_holdout, 'test', 'train') AS set_name
    FROM second_draw
    UNION ALL
    SELECT rating_id, user_id, movie_id, rating, ts, set_name
    FROM outer_split WHERE set_name = 'validation')"""

HISTORY_AND_PROBE = f"""{HISTORY}, {PROBE},
{features_cte("train", "history")}, {features_cte("holdout", "probe")}"""

# Model config rows for ``bias_model_ctes``: a label, each effect's lambda (null to exclude the
# effect), and whether the movie age and genre effects are damped.
UNREGULARIZED_CONFIG = "SELECT 'plain', 0, 0, 0, 0, false"
FINAL_CONFIG = "SELECT 'final', 5, 5, 5, 5, true"
MOVIE_AND_USER_CONFIG = "SELECT 'two', 5, 5, NULL, NULL, false"
LAMBDA_VALUES = "(SELECT range / 2 AS lam FROM range(21))"
FINAL_CONFIG_GRID = f"SELECT lam, lam, lam, lam, lam, true FROM {LAMBDA_VALUES}"


def bias_model_ctes(
    configs_sql: str, train_if: str = "true", score_if: str = "true"
) -> str:
    """Build the CTEs that fit each model config on ``train`` and score ``holdout``.

    Defines ``effects_i``, ``_u``, ``_v`` and ``_w``, their union ``listing``, and ``scored``.
    """
    effect_ctes, previous_cte = [], "residuals"
    for suffix, key in zip("iuvw", ("movie_id", "user_id", "year_diff", "genres")):
        damping = "if(damped, count(*), 1)" if suffix in "vw" else "1"
        effect_ctes.append(
            f"""effects_{suffix} AS (
    SELECT recipe, mu, {key}, count(*) AS n,
           coalesce(sum(residual) / {damping} / (count(*) + lam_{suffix}), 0) AS b_{suffix}
    FROM {previous_cte} GROUP BY recipe, mu, {key}, lam_{suffix}, damped),
after_{suffix} AS (
    SELECT r.* REPLACE (residual - b_{suffix} AS residual)
    FROM {previous_cte} r
    JOIN effects_{suffix} e ON r.recipe = e.recipe AND r.{key} IS NOT DISTINCT FROM e.{key})"""
        )
        previous_cte = f"after_{suffix}"
    return f"""recipes(recipe, lam_i, lam_u, lam_v, lam_w, damped) AS ({configs_sql}),
means AS (SELECT recipe, avg(rating) AS mu FROM recipes, train WHERE {train_if} GROUP BY recipe),
residuals AS (
    SELECT *, rating - mu AS residual FROM recipes JOIN means USING (recipe), train
    WHERE {train_if}),
{", ".join(effect_ctes)},
listing(kind, level_key, n, effect, mu) AS (
    SELECT 'movie', CAST(movie_id AS VARCHAR), n, b_i, mu FROM effects_i UNION ALL
    SELECT 'user', CAST(user_id AS VARCHAR), n, b_u, mu FROM effects_u UNION ALL
    SELECT 'year_diff', CAST(year_diff AS VARCHAR), n, b_v, mu FROM effects_v UNION ALL
    SELECT 'genres', genres, n, b_w, mu FROM effects_w),
scored AS (
    SELECT h.*, b_i, b_u, b_v, b_w, i.n AS n_movie, u.n AS n_user,
           h.mu + b_i + b_u + if(lam_v IS NULL, 0, b_v) + if(lam_w IS NULL, 0, b_w) AS raw,
           coalesce(raw, 0) AS prediction
    FROM (SELECT * FROM recipes LEFT JOIN means USING (recipe), holdout WHERE {score_if}) h
    LEFT JOIN effects_i i ON h.recipe = i.recipe AND h.movie_id = i.movie_id
    LEFT JOIN effects_u u ON h.recipe = u.recipe AND h.user_id = u.user_id
    LEFT JOIN effects_v v ON h.recipe = v.recipe AND h.year_diff IS NOT DISTINCT FROM v.year_diff
    LEFT JOIN effects_w w ON h.recipe = w.recipe AND h.genres IS NOT DISTINCT FROM w.genres)"""


UNREGULARIZED_MODEL = f"{HISTORY_AND_PROBE}, {bias_model_ctes(UNREGULARIZED_CONFIG)}"
FINAL_MODEL = f"{HISTORY_AND_PROBE}, {bias_model_ctes(FINAL_CONFIG)}"
MOVIE_AND_USER_MODEL = f"{HISTORY_AND_PROBE}, {bias_model_ctes(MOVIE_AND_USER_CONFIG)}"


def nested_scores_cte(source: str) -> str:
    """Build the CTE ``nested``: RMSE over scored rows using the first k effects, for each k."""
    return f"""nested AS (
    SELECT CAST(k AS INTEGER) AS n_effects, count(rating) AS n_scored,
           count(rating) - count(sums[k]) AS n_missing,
           sqrt(avg(pow(rating - coalesce(sums[k], 0), 2))) AS rmse
    FROM range(1, 5) sizes(k)
    LEFT JOIN (SELECT rating, [mu + b_i, mu + b_i + b_u, mu + b_i + b_u + b_v, raw] AS sums
               FROM {source}) ON true
    GROUP BY k)"""


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate over non-null ``x``; null if either is constant."""
    not_null_filter = f"FILTER (WHERE {x} IS NOT NULL)"
    has_variance = f"min({x}) < max({x}) AND min({y}) {not_null_filter} < max({y}) {not_null_filter}"
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) END"
