"""Table maintenance jobs. Commits are atomic: an interruption leaves the old or new version."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.cleaning import (
    USER_MOVIE_KEY,
    REQUIRED_COLUMNS,
    clean,
    drop_incomplete_ratings,
    incomplete,
    get_latest_ratings,
)
from halfstar.operators.duplicates import (
    build_merge_report,
    group_duplicate_movies,
    with_canonical_movie_ids,
)
from halfstar.operators.joins import lookup
from halfstar.operators.membership import build_id_bitmap, exclude_bitmap_ids
from halfstar.operators.merges import (
    apply_year_fixes,
    get_latest_year_fixes,
    compute_movie_changes,
    compute_rating_changes,
    upsert_rows,
)
from halfstar.operators.revisions import build_validity_periods
from halfstar.operators.sketches import build_yearly_sketches
from halfstar.plans.ingest import count_lines_per_file, filter_unprocessed_lines
from halfstar.settings import YEAR_OVERRIDES
from halfstar.sources.lines import (
    find_invalid_movie_lines,
    find_invalid_rating_lines,
    parse_movie_lines,
    parse_rating_lines,
)
from halfstar.storage.buckets import Buckets
from halfstar.storage.scratch import materialize, scratch_scope
from halfstar.storage.store import TableStore


def store_clean_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    overrides: Mapping[int, int] = YEAR_OVERRIDES,
) -> TableStore:
    """Overwrite ``clean_ratings`` and the ``quarantine`` table of rows missing a required value."""
    store = TableStore(ratings.sparkSession, output)
    cleaned = clean(drop_incomplete_ratings(ratings), movies, overrides)
    store.commit({"clean_ratings": cleaned, "quarantine": incomplete(ratings)})
    return store


@scratch_scope()
def backfill_release_years(fixes: DataFrame, output: str) -> TableStore:
    """Apply manual corrections to ``clean_ratings`` and record changed rows in ``year_changes``.

    The first correction rewrites the table, bucketed by movie. After that, change detection reads
    only the id and year columns of the corrected movies' buckets, and only buckets with changes
    are rewritten.
    """
    store = TableStore(fixes.sparkSession, output)
    table_name = "clean_ratings"
    changes = materialize(
        apply_year_fixes(
            store.read_near(table_name, get_latest_year_fixes(fixes)), fixes
        )
        .filter("release_year IS DISTINCT FROM old_year")
        .selectExpr(
            "rating_id", "movie_id", "old_year", "release_year AS new_year", "year_diff"
        )
    )
    patch, buckets = {}, {}
    if not changes.isEmpty():
        patch[table_name] = apply_year_fixes(
            store.read_near(table_name, changes), fixes
        ).drop("old_year")
        buckets[table_name] = store.buckets(table_name) or Buckets.fitting(
            store.read(table_name), "movie_id"
        )
    store.commit({"year_changes": changes}, patch=patch, buckets=buckets)
    return store


@scratch_scope()
def upsert_catalogue(movies: DataFrame, lines: DataFrame, output: str) -> TableStore:
    """Upsert new catalogue files into ``catalogue``, initialized from ``movies`` on the first run.

    Each row records its source ``file_name`` and ``raw_line``. ``changes`` describes the latest
    merge, and each file is appended to ``quarantine`` and ``files`` only once.
    """
    store = TableStore(movies.sparkSession, output)
    null_lineage_columns = dict.fromkeys(
        ["file_name", "raw_line"], F.lit(None).cast("string")
    )
    stored_movies = store.once(
        "catalogue", lambda: movies.withColumns(null_lineage_columns)
    )
    lines = filter_unprocessed_lines(lines, store)
    if "changes" not in store or not lines.isEmpty():
        changes = compute_movie_changes(stored_movies, parse_movie_lines(lines))
        _commit_merge(
            store,
            "catalogue",
            ["movie_id"],
            changes,
            lines,
            find_invalid_movie_lines(lines),
        )
    return store


@scratch_scope()
def merge_current_ratings(
    ratings: DataFrame, lines: DataFrame, output: str
) -> TableStore:
    """Upsert new rating files into ``current_ratings``, initialized from ``ratings`` on first run.

    The table is bucketed by user and movie, and a merge reads and rewrites only affected buckets.
    ``changes`` describes the latest merge, and each file is appended to ``quarantine`` and
    ``files`` only once.
    """
    store = TableStore(ratings.sparkSession, output)
    table_name = "current_ratings"
    if table_name not in store:
        initial_ratings = get_latest_ratings(drop_incomplete_ratings(ratings)).select(
            *REQUIRED_COLUMNS, "ts"
        )
        store.commit(
            {table_name: initial_ratings},
            buckets={table_name: Buckets.fitting(ratings, *USER_MOVIE_KEY)},
        )
    lines = filter_unprocessed_lines(lines, store)
    if "changes" not in store or not lines.isEmpty():
        new_ratings = materialize(parse_rating_lines(lines))
        changes = compute_rating_changes(
            store.read_near(table_name, new_ratings), new_ratings
        )
        _commit_merge(
            store,
            table_name,
            USER_MOVIE_KEY,
            changes,
            lines,
            find_invalid_rating_lines(lines),
        )
    return store


def _commit_merge(
    store: TableStore,
    table_name: str,
    keys: Sequence[str],
    changes: DataFrame,
    lines: DataFrame,
    invalid_lines: DataFrame,
) -> None:
    changes = materialize(changes)
    patch = {}
    if not changes.isEmpty():
        patch[table_name] = upsert_rows(
            store.read_near(table_name, changes), changes, keys
        )
    batch_tables = {"quarantine": invalid_lines, "files": count_lines_per_file(lines)}
    store.commit({"changes": changes}, patch=patch, append=batch_tables)


@scratch_scope()
def merge_duplicate_movies(
    ratings: DataFrame, movies: DataFrame, output: str
) -> TableStore:
    """Deduplicate movies and remap their ratings to the canonical movie id.

    Overwrites ``movies``, ``ratings`` and ``report``, which has one row per listed movie id.
    """
    store = TableStore(ratings.sparkSession, output)
    duplicate_groups = materialize(group_duplicate_movies(movies))
    duplicate_ids = duplicate_groups.filter("kept_id != movie_id").select("movie_id")
    remapped_ratings = with_canonical_movie_ids(ratings, duplicate_groups)
    store.commit(
        {
            "movies": lookup(movies, duplicate_ids, "movie_id", "left_anti"),
            "ratings": remapped_ratings,
            "report": build_merge_report(duplicate_groups, ratings, remapped_ratings),
        }
    )
    return store


@scratch_scope()
def store_rating_periods(
    ratings: DataFrame, events: DataFrame, output: str
) -> TableStore:
    """Overwrite ``periods``, which ``get_ratings_as_of`` uses for point-in-time queries."""
    store = TableStore(ratings.sparkSession, output)
    store.commit({"periods": build_validity_periods(ratings, events)})
    return store


@scratch_scope()
def add_yearly_sketches(ratings: DataFrame, output: str) -> TableStore:
    """Append yearly sketches of new ratings to ``sketches``, for ``estimate_distinct_counts``.

    ``summarized_ids`` tracks the ratings already processed, so batches may arrive out of order, be
    replayed or overlap.
    """
    store = TableStore(ratings.sparkSession, output)
    new_ratings = drop_incomplete_ratings(ratings)
    if "sketches" in store:
        new_ratings = materialize(
            exclude_bitmap_ids(new_ratings, "rating_id", store.read("summarized_ids"))
        )
    if "sketches" not in store or not new_ratings.isEmpty():
        batch_tables = {
            "sketches": build_yearly_sketches(new_ratings),
            "summarized_ids": build_id_bitmap(new_ratings, "rating_id"),
        }
        store.commit(append=batch_tables)
    return store
