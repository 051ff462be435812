"""Run halfstar's queries, batch jobs and streaming jobs."""

import argparse
import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.bias import Effect, regularized_recipe
from halfstar.plans import (
    challengers,
    export,
    holdouts,
    ingest,
    promotion,
    refresh,
    report,
    study,
    upkeep,
)
from halfstar.queries import TOPICS, get_all_queries, get_topic_queries
from halfstar.session import create_local_session
from halfstar.settings import (
    HOLDOUT_FRACTION,
    DEFAULT_LAMBDA,
    VALIDATION_SEED,
    StudySettings,
)
from halfstar.sources.archives import STANDARD_MEMBERS, MemberPaths
from halfstar.sources.tables import read_table, table_path
from halfstar.streaming import activity, effects, tables
from halfstar.streaming.feed import read_feed

LOADERS = {
    "archives": ingest.ingest_archives,
    "archive-lines": ingest.store_archive_lines,
    "ratings": ingest.load_rating_files,
    "movies": ingest.load_movie_files,
}

# Maps each job name to (job, *input table names).
BATCH_JOBS = {
    "clean": (upkeep.store_clean_ratings, "ratings", "movies"),
    "backfill-years": (upkeep.backfill_release_years, "year_fixes"),
    "upsert-catalogue": (upkeep.upsert_catalogue, "movies", "movie_lines"),
    "merge-ratings": (upkeep.merge_current_ratings, "ratings", "rating_lines"),
    "merge-movies": (upkeep.merge_duplicate_movies, "ratings", "movies"),
    "revisions": (upkeep.store_rating_periods, "ratings", "rating_events"),
    "sketch": (upkeep.add_yearly_sketches, "ratings"),
    "export": (export.export_archives, "ratings", "movies"),
    "hold-out": (holdouts.store_dev_validation, "ratings", "movies"),
    "split": (holdouts.store_study_sets, "ratings"),
    "explore": (report.explore_dev_set, "ratings", "movies"),
    "compare": (study.compare_models, "ratings", "movies"),
    "tune": (study.tune_final_model, "ratings", "movies"),
    "train": (study.train_final_model, "ratings", "movies"),
    "score": (study.score_with_saved_model, "probe_ratings", "movies"),
    "select": (challengers.select_model, "ratings", "movies"),
    "calibrate": (challengers.calibrate_final_model, "ratings", "movies"),
    "blend": (challengers.blend_models, "ratings", "probe_ratings"),
    "promote": (
        promotion.promote_if_better,
        "ratings",
        "rating_lines",
        "probe_ratings",
        "movies",
    ),
    "backtest": (promotion.backtest_recommendations, "ratings"),
    "start-model": (refresh.start_model, "ratings"),
    "refresh-model": (refresh.refresh_model, "rating_lines"),
}
STREAMING_JOBS = {
    "clean-ingest": (tables.CleanIngest, "movies"),
    "current-ratings": (tables.CurrentRatings, "ratings"),
    "movie-effects": (effects.MovieEffects,),
    "user-effects": (effects.UserEffects, "ratings"),
    "error-monitor": (effects.ErrorMonitor, "ratings", "movies"),
    "daily-distribution": (activity.DailyDistribution,),
    "trending-movies": (activity.TrendingMovies,),
    "rating-sessions": (activity.RatingSessions,),
    "feed-health": (activity.FeedHealth, "movies"),
}

PATH_ARG_HELP = {
    "data_dir": "the folder that holds the Parquet tables",
    "table": "a Parquet file or folder",
    "inbox": "the folder that holds the delivered files",
    "output": "the job's output folder; give the same one again to resume or update it",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    args.run(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    parser.add_argument(
        "--cluster",
        action="store_true",
        help="use spark-submit's session, not a local one",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, choices: Iterable[str] = (), *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help="a name from 'list'"
            )
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=PATH_ARG_HELP[path_arg])
        return subparser

    add_command("list", _list_commands)
    add_command("load", _run_loader, LOADERS, "inbox", "output")
    add_command("job", _run_batch_job, BATCH_JOBS, "data_dir", "output")

    query_cmd = add_command("query", _run_query, get_all_queries(), "data_dir")
    query_cmd.add_argument(
        "--output", help="a new folder to write the result to as Parquet"
    )

    feed_cmd = add_command(
        "feed", _run_streaming_job, STREAMING_JOBS, "data_dir", "output"
    )
    feed_cmd.add_argument(
        "--every", help="keep running, with a batch per interval such as '1 minute'"
    )

    draw_cmd = add_command("draw", _sample_holdout, (), "table", "output")
    strata_group = draw_cmd.add_mutually_exclusive_group()
    strata_group.add_argument(
        "--target", default="rating", help="the numeric column to stratify on"
    )
    strata_group.add_argument(
        "--classes", nargs="+", help="columns whose every value is a stratum"
    )
    draw_cmd.add_argument(
        "--keep", type=int, default=0, help="rows of each class that stay undrawn"
    )
    draw_cmd.add_argument(
        "--key", default="rating_id", help="a column that differs from row to row"
    )
    draw_cmd.add_argument("--share", type=float, default=HOLDOUT_FRACTION)
    draw_cmd.add_argument("--seed", type=int, default=VALIDATION_SEED)

    effects_cmd = add_command("effects", _fit_effects_model, (), "data_dir", "output")
    effects_cmd.add_argument(
        "keys", nargs="+", help="in fitting order; join a key's columns by commas"
    )
    effects_cmd.add_argument(
        "--lam", type=float, default=DEFAULT_LAMBDA, help="the regularizer"
    )

    study_cmd = add_command("study", _run_study, (), "inbox", "output")
    study_cmd.add_argument("--ratings-member", default=STANDARD_MEMBERS.ratings)
    study_cmd.add_argument("--movies-member", default=STANDARD_MEMBERS.movies)
    study_cmd.add_argument(
        "--lam",
        type=float,
        default=DEFAULT_LAMBDA,
        help="the final model's regularizer",
    )
    return parser


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    return (
        SparkSession.builder.getOrCreate() if args.cluster else create_local_session()
    )


def _read(
    spark: SparkSession, args: argparse.Namespace, table_names: Iterable[str]
) -> list[DataFrame]:
    return [read_table(spark, args.data_dir, name) for name in table_names]


def _list_commands(_: argparse.Namespace) -> None:
    """List the available loaders, jobs and queries."""
    groups = {
        "load": LOADERS,
        "job": {name: job for name, (job, *_) in BATCH_JOBS.items()},
        "feed": {name: job for name, (job, *_) in STREAMING_JOBS.items()},
        **{f"query ({topic})": get_topic_queries(topic) for topic in TOPICS},
    }
    lines = []
    for heading, commands in groups.items():
        lines.append(heading)
        lines += (
            f"  {name:<34}{cmd.__doc__.splitlines()[0]}"
            for name, cmd in commands.items()
        )
    print("\n".join(lines).replace("``", ""))


def _run_query(args: argparse.Namespace) -> None:
    """Run a query, and show or write its result."""
    result_df = get_all_queries()[args.name](_get_spark_session(args), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(30)


def _run_loader(args: argparse.Namespace) -> None:
    """Load a directory of raw files into typed tables."""
    LOADERS[args.name](_get_spark_session(args), args.inbox, args.output)


def _run_batch_job(args: argparse.Namespace) -> None:
    """Run a batch job on its input tables."""
    job, *table_names = BATCH_JOBS[args.name]
    job(*_read(_get_spark_session(args), args, table_names), args.output)


def _run_streaming_job(args: argparse.Namespace) -> None:
    """Run a streaming job on the rating events, either until caught up or continuously."""
    spark = _get_spark_session(args)
    job_class, *table_names = STREAMING_JOBS[args.name]
    job = job_class(spark, args.output, *_read(spark, args, table_names))
    events_df = read_feed(spark, table_path(args.data_dir, "rating_events"))
    if args.every:
        job.start(events_df, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(events_df).show(30)


def _sample_holdout(args: argparse.Namespace) -> None:
    """Sample a holdout set from any table, stratified by a numeric column or by class."""
    if args.keep and not args.classes:
        raise SystemExit("--keep needs --classes")
    df = _get_spark_session(args).read.parquet(args.table)
    options = (args.share, args.seed, args.key)
    if args.classes:
        store = holdouts.store_class_split(
            df, args.output, args.classes, *options, args.keep
        )
    else:
        store = holdouts.write_stratified_split(df, args.output, args.target, *options)
    store.read("strata").show()


def _fit_effects_model(args: argparse.Namespace) -> None:
    """Fit and save a model with one effect per key, and show each one's gain on the probe set."""
    input_dfs = _read(
        _get_spark_session(args), args, ["ratings", "probe_ratings", "movies"]
    )
    recipe = regularized_recipe(
        args.lam, (Effect.on(*key.split(",")) for key in args.keys)
    )
    challengers.try_effects(*input_dfs, args.output, recipe).read("gains").show(
        truncate=False
    )


def _run_study(args: argparse.Namespace) -> None:
    """Run or resume the full study, including the report, on a directory of ZIP exports."""
    settings = StudySettings(lam=args.lam)
    members = MemberPaths(args.ratings_member, args.movies_member)
    store = study.run_study(
        _get_spark_session(args),
        args.inbox,
        args.output,
        settings,
        members,
        with_report=True,
    )
    for name in ("set_sizes", "preview", "headline"):
        store.read(name).show()
    leaderboard_df = store.read("leaderboard").select(
        "model_no", "n_missing", "best_lam"
    )
    store.read("results").join(leaderboard_df, "model_no").orderBy("model_no").show(
        truncate=False
    )
