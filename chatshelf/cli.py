"""Command-line interface. See ``python -m chatshelf --help``."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from typing import Any

from pyspark.sql import DataFrame

from chatshelf.plans import (
    annotations,
    book_model,
    books,
    chat_run,
    gifs,
    imports,
    numeric,
    rating_run,
    ratings,
    sessions,
    steps,
    user_model,
    words,
)
from chatshelf.runtime.session import build_session
from chatshelf.sources.csv_files import DEFAULT_CSV_FORMAT, CsvFormat
from chatshelf.sources.versions import publish_table
from chatshelf.streaming.gifs import GifLeaderboards, LinkTargets
from chatshelf.streaming.job import read_table_stream
from chatshelf.streaming.messages import CleanMessageArchive, MessageArchive
from chatshelf.streaming.ratings import BookMeans, RatingPredictions
from chatshelf.streaming.samples import SampleMoments
from chatshelf.streaming.sessions import HourlyActivity, SessionStore
from chatshelf.streaming.tone import ProfanityRates, SentimentShares

JOB_MODULES = (
    sessions,
    gifs,
    words,
    annotations,
    chat_run,
    books,
    book_model,
    ratings,
    user_model,
    numeric,
    steps,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
    if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
}
STREAMS = {
    "messages": MessageArchive,
    "clean_messages": CleanMessageArchive,
    "sessions": SessionStore,
    "hourly_activity": HourlyActivity,
    "link_targets": LinkTargets,
    "gif_leaderboards": GifLeaderboards,
    "profanity_rates": ProfanityRates,
    "sentiment_shares": SentimentShares,
    "book_means": BookMeans,
    "rating_predictions": RatingPredictions,
    "sample_moments": SampleMoments,
}
CHECKS = {
    "book": book_model.check_saved_book_model,
    "user": user_model.check_saved_user_model,
}


def _option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _call_job(
    job: Callable, common_args: dict[str, Any], options: Sequence[tuple[str, Any]]
) -> Any:
    """Call a job with the ``common_args`` it accepts, applying ``options`` as arguments or ``settings`` overrides."""
    signature, kwargs = inspect.signature(job), dict(options)
    if settings := signature.parameters.get("settings"):
        setting_names = {
            field.name for field in fields(settings.default)
        } & kwargs.keys()
        kwargs["settings"] = replace(
            settings.default, **{name: kwargs.pop(name) for name in setting_names}
        )
    kwargs |= {
        name: value
        for name, value in common_args.items()
        if name in signature.parameters and value
    }
    try:
        signature.bind(None, **kwargs)
    except TypeError as exc:
        raise SystemExit(f"{job.__name__}: {exc}") from None
    return job(build_session(job.__name__), **kwargs)


def _list(_: argparse.Namespace) -> None:
    for title, jobs in (("Batch jobs", JOBS), ("Streams", STREAMS)):
        print(title)
        for name, job in jobs.items():
            print(f"  {name:31} {inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    result_df = _call_job(
        JOBS[args.job], {"data_dir": args.data, "output_dir": args.output}, args.set
    )
    if args.output:
        result_df = publish_table(result_df, f"{args.output}/results/{args.job}")
    result_df.show()


def _stream(args: argparse.Namespace) -> None:
    job = _call_job(
        STREAMS[args.job], {"data_dir": args.data, "folder": args.output}, args.set
    )
    stream_df = read_table_stream(
        job.spark, args.arrivals, job.source, args.files_per_batch
    )
    job.start(stream_df, args.every).awaitTermination()
    job.result().show()


def _build_csv_format(args: argparse.Namespace) -> CsvFormat:
    return CsvFormat(
        args.delimiter, args.encoding, dict(pair.split("=", 1) for pair in args.header)
    )


def _import_messages(args: argparse.Namespace) -> None:
    print(
        f"Imported {imports.import_messages(build_session(), args.csv, args.data, _build_csv_format(args)).count()} messages"
    )


def _import_stop_words(args: argparse.Namespace) -> None:
    print(
        f"Imported {imports.import_stop_words(build_session(), args.languages, args.data).count()} stop words"
    )


def _import_ratings(args: argparse.Namespace) -> None:
    imports.import_ratings(
        build_session(), args.books, args.ratings, args.data, _build_csv_format(args)
    ).show(truncate=False)


def _release(args: argparse.Namespace) -> None:
    paths = args.books, args.ratings, args.data, args.output
    rating_run.rating_release_run(
        build_session(), *paths, layout=_build_csv_format(args)
    ).show()


def _check(args: argparse.Namespace) -> None:
    result = _call_job(
        CHECKS[args.kind],
        {"model_path": args.model, "test_csv": args.test_csv},
        args.set,
    ).first()
    print(result.asDict())
    if not result.passed:
        raise SystemExit("The model is not accurate enough to release")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chatshelf", description="Chat analytics and rating models on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, summary: str, with_options: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        if with_options:
            help_text = "an argument of the job, or a field of its settings"
            subparser.add_argument(
                "--set",
                type=_option,
                action="append",
                default=[],
                metavar="NAME=VALUE",
                help=help_text,
            )
        return subparser

    def add_csv_command(
        name: str, action: Callable, summary: str, *file_args: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, action, summary)
        for file_arg in file_args:
            subparser.add_argument(file_arg)
        subparser.add_argument("--data", required=True)
        subparser.add_argument("--delimiter", default=DEFAULT_CSV_FORMAT.delimiter)
        subparser.add_argument("--encoding", default=DEFAULT_CSV_FORMAT.encoding)
        help_text = "the header of a column, if that is not its name"
        subparser.add_argument(
            "--header",
            action="append",
            default=[],
            metavar="COLUMN=HEADER",
            help=help_text,
        )
        return subparser

    add_command("list", _list, "Describe all jobs.")

    run = add_command("run", _run, "Run a batch job.", with_options=True)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--output", help="folder for the result and for whatever else the job stores"
    )

    stream = add_command(
        "stream",
        _stream,
        "Keep a result current from arriving Parquet files.",
        with_options=True,
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--arrivals", required=True, help="folder in which files arrive"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the job's tables and checkpoint"
    )
    stream.add_argument(
        "--data", help="folder of the static tables, for jobs that need some"
    )
    stream.add_argument(
        "--every", help="keep running with this trigger interval, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)

    add_csv_command(
        "import-messages",
        _import_messages,
        "Load a chat's CSV export into a data folder.",
        "csv",
    )

    stop_words = add_command(
        "import-stop-words",
        _import_stop_words,
        "Put standard stop lists into a data folder.",
    )
    stop_words.add_argument("languages", nargs="+")
    stop_words.add_argument("--data", required=True)

    file_args = "books", "ratings"
    add_csv_command(
        "import-ratings",
        _import_ratings,
        "Load book and rating CSV files into a data folder.",
        *file_args,
    )
    release = add_csv_command(
        "release",
        _release,
        "Import, train both models and release those that are good.",
        *file_args,
    )
    release.add_argument(
        "--output",
        required=True,
        help="folder for tables, models and scores; --data has stop words",
    )

    check = add_command(
        "check",
        _check,
        "Test a saved model on a CSV file; fail if it errs too much.",
        with_options=True,
    )
    check.add_argument("kind", choices=CHECKS)
    check.add_argument("--model", required=True)
    check.add_argument("--test-csv", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("chatshelf").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.action(args)
