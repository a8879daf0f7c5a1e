"""Command-line interface: `python -m formline <command> --input <feed folder> --output <folder>`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from formline.jobs import archive, features, team_tables, training, validation
from formline.models.inputs import FIRST_HELD_OUT_SEASON
from formline.plans.team_stats import aggregate_team_stats
from formline.queries.catalogue import QUERIES
from formline.session import build_session
from formline.sources.dumps import FIRST_SEASON, LAST_SEASON
from formline.sources.feeds import Feeds
from formline.sources.tables import write_table
from formline.streaming import delay, ingest, results, teams, weather

# Maps each streaming job name to its function and the feeds it reads as streams.
_STREAMS = {
    "fixture-lines": (ingest.ingest_fixture_lines, ["fixture_dumps"]),
    "players": (ingest.ingest_players, ["player_stats"]),
    "results": (results.follow_results, ["fixture_updates"]),
    "rolling-goals": (results.follow_rolling_goals, ["fixture_updates"]),
    "team-stats": (teams.follow_team_stats, ["player_stats"]),
    "team-form": (teams.follow_team_form, ["player_stats"]),
    "feed-delay": (delay.follow_feed_delay, ["fixture_updates"]),
    "weather": (weather.follow_match_weather, ["fixtures", "match_results"]),
}


def backfill(feeds: Feeds, output: str, first_season: int, last_season: int) -> None:
    """Backfill the archive from raw fixture dumps for a range of seasons."""
    archive.backfill_seasons(feeds.dumps, output, first_season, last_season)


def archive_fixtures(feeds: Feeds, output: str) -> None:
    """Archive the typed fixtures, partitioned by season."""
    archive.archive_fixtures(feeds.fixtures, output)


def replace_season(feeds: Feeds, output: str, season: int) -> None:
    """Overwrite one archived season with its latest updates."""
    archive.replace_season(feeds.updates, output, season)


def upsert(feeds: Feeds, output: str) -> None:
    """Upsert fixture updates into the archive."""
    archive.upsert_fixtures(feeds.updates, output)


def history(feeds: Feeds, output: str) -> None:
    """Create an archive version for each year of updates and write the matches changed in each version."""
    archive_table = archive.record_history(feeds.fixtures, feeds.updates, output)
    write_table(archive.get_match_changes(archive_table), f"{output}/changed_matches")


def restore(feeds: Feeds, output: str, version: int, seasons: list[int] | None) -> None:
    """Restore the archive, or selected seasons, to an earlier version."""
    archive.get_fixture_archive(feeds.spark, output).restore(version, seasons)


def audit_files(feeds: Feeds, output: str, seasons: list[int] | None) -> None:
    """Check each landed file against its feed's schema and print finding counts by feed and problem."""
    findings = (feeds if seasons is None else feeds.for_seasons(seasons)).audit()
    _show_report(
        write_table(findings, f"{output}/file_findings")
        .groupBy("feed", "problem")
        .count()
    )


def validate(feeds: Feeds, output: str) -> None:
    """Validate fixtures and player rows, quarantine invalid rows and print violation counts by rule."""
    validation.validate_fixtures(feeds.fixtures, output).groupBy("rule").count().show()
    validation.validate_players(feeds.players, output).groupBy("rule").sum(
        "bad_rows"
    ).show()


def weekly_form(feeds: Feeds, output: str, delivery: int) -> None:
    """Update the team form table with one batch of player rows."""
    team_tables.append_round_form(feeds.players, feeds.aliases, output, delivery)


def publish_stats(feeds: Feeds, output: str) -> None:
    """Write team statistics sorted by team and round."""
    team_tables.write_sorted_team_stats(_build_team_stats(feeds), output)


def team_matches(feeds: Feeds, output: str, team: str) -> None:
    """Write one team's matches with both sides' basic statistics."""
    write_table(features.get_team_matches(feeds, team), f"{output}/team_matches")


def train(feeds: Feeds, output: str) -> None:
    """Train the win model on all played matches and save it."""
    training.train_win_model(_build_examples(feeds), output)


def evaluate(feeds: Feeds, output: str, first_held_out: int) -> None:
    """Train on earlier seasons, save the model and print its metrics on the held-out seasons."""
    _show_report(
        training.evaluate_held_out(
            _build_examples(feeds), output, first_held_out
        ).orderBy("year")
    )


def select_model(feeds: Feeds, output: str) -> None:
    """Compare win classifiers, save the best and print the comparison."""
    _show_report(
        training.select_and_save_best_model(_build_examples(feeds), output).orderBy(
            "log_loss"
        )
    )


def predict(feeds: Feeds, output: str) -> None:
    """Predict upcoming matches with the saved win model."""
    training.predict_upcoming(feeds.fixtures, _build_team_stats(feeds), output)


def stream(feeds: Feeds, output: str, name: str, interval: str | None) -> None:
    """Run a streaming job on all available data, or until stopped if a trigger interval is given."""
    job, feed_names = _STREAMS[name]
    lookups = (
        {"aliases": feeds.aliases}
        if "aliases" in inspect.signature(job).parameters
        else {}
    )
    job(
        *map(feeds.stream, feed_names), **lookups, output=output, interval=interval
    ).awaitTermination()


def query(feeds: Feeds, output: str, name: str, **options: int | str | None) -> None:
    """Run a predefined query and write the result to `<name>.parquet`."""
    query_kwargs = {
        option: value for option, value in options.items() if value is not None
    }
    if (
        unknown_options := query_kwargs.keys()
        - inspect.signature(QUERIES[name]).parameters.keys()
    ):
        raise SystemExit(f"formline: {name} does not take --{min(unknown_options)}")
    write_table(
        QUERIES[name](feeds.spark, feeds.folder, **query_kwargs),
        f"{output}/{name}.parquet",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="formline", description="Match features, ratings and win models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__.splitlines()[0], description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--input",
            required=handler is not restore,
            help="the folder that holds the feeds",
        )
        subparser.add_argument(
            "--output", required=True, help="the folder to write tables into"
        )
        subparser.add_argument(
            "--master", help="such as local[8]; leave out under spark-submit"
        )
        if handler not in (query, stream):
            subparser.add_argument(
                "--single-line-csv",
                action="store_true",
                help="no CSV field holds a line break",
            )
            subparser.add_argument(
                "--archive-version",
                type=int,
                help="read archived fixtures as of this version",
            )
        return subparser

    backfill_parser = add_command("backfill", backfill)
    backfill_parser.add_argument("--first-season", type=int, default=FIRST_SEASON)
    backfill_parser.add_argument("--last-season", type=int, default=LAST_SEASON)
    add_command("archive", archive_fixtures)
    add_command("replace-season", replace_season).add_argument(
        "--season", type=int, required=True
    )
    add_command("upsert", upsert)
    add_command("history", history)
    restore_parser = add_command("restore", restore)
    restore_parser.add_argument("--version", type=int, required=True)
    restore_parser.add_argument("--seasons", type=int, nargs="+")
    add_command("audit-files", audit_files).add_argument(
        "--seasons", type=int, nargs="+"
    )
    add_command("validate", validate)
    add_command("features", features.build_match_features)
    season_features_parser = add_command(
        "season-features", features.replace_season_features
    )
    season_features_parser.add_argument("--seasons", type=int, nargs="+", required=True)
    add_command("refresh", features.refresh_match_features).add_argument(
        "--since", type=datetime.fromisoformat
    )
    add_command("export-features", features.export_season_features).add_argument(
        "--season", type=int, required=True
    )
    add_command("export-stats", features.export_match_stats)
    add_command("weekly-form", weekly_form).add_argument(
        "--delivery", type=int, required=True
    )
    add_command("publish-stats", publish_stats)
    add_command("team-matches", team_matches).add_argument("--team", required=True)
    add_command("train", train)
    add_command("evaluate", evaluate).add_argument(
        "--first-held-out", type=int, default=FIRST_HELD_OUT_SEASON
    )
    add_command("select-model", select_model)
    add_command("predict", predict)
    stream_parser = add_command("stream", stream)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument("--interval", help='such as "5 minutes"')
    query_parser = add_command("query", query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    for option, option_type in (("--season", int), ("--team", str), ("--metric", str)):
        query_parser.add_argument(
            option, type=option_type, help="for the queries that take one"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("formline").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    multi_line = not options.pop("single_line_csv", False)
    version = options.pop("archive_version", None)
    feeds = Feeds(
        spark, options.pop("input"), multi_line_csv=multi_line, archive_version=version
    )
    options.pop("run")(feeds, **options)


def _build_team_stats(feeds: Feeds) -> DataFrame:
    return aggregate_team_stats(feeds.players, feeds.aliases)


def _build_examples(feeds: Feeds) -> DataFrame:
    return training.build_model_examples(feeds.fixtures, _build_team_stats(feeds))


def _show_report(report: DataFrame) -> None:
    report.show(report.count(), truncate=False)
