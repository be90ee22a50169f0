"""The command line: `python -m colsight`, or `spark-submit colsight/__main__.py`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from colsight.operators.catalog import search_index
from colsight.operators.evaluation import clean_labels, compare_labels
from colsight.plans import folders, inputs
from colsight.plans.evaluation import save_evaluation, saved_predictions
from colsight.plans.profiling import resume_profiles
from colsight.plans.registry import JOBS
from colsight.session import build_session
from colsight.sources.column_files import BadLineError
from colsight.sources.sheets import read_labels
from colsight.streaming.profiles import track_files

MAX_DISPLAY_ROWS = 25
_PATH_ERROR_CLASSES = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")


def profile_file(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile one tab-separated dataset into <dataset>.json."""
    folders.profile_file(spark, args.dataset, args.output)


def profile_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile a folder of tab-separated datasets, one document each, into a new folder."""
    folders.profile_folder(spark, args.folder, args.output)


def profile_columns(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the semantic profile of each column file that the manifests list."""
    folders.profile_listed_columns(
        spark,
        args.manifests,
        args.columns,
        args.dictionaries,
        args.output,
        not args.quarantine,
    )


def check_dictionaries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail if the extracted columns need a term list that a dictionary folder lacks."""
    values = inputs.load_extracts(spark, args.data_dir)
    report = folders.check_dictionaries(values, args.dictionaries, not args.report_only)
    report.orderBy("list_name").show(report.count(), truncate=False)


def evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the semantic profiles last written to a folder against a sheet of hand labels."""
    truth = clean_labels(read_labels(spark, args.labels))
    comparison = compare_labels(truth, saved_predictions(spark, args.profiles))
    save_evaluation(comparison, args.output).show(MAX_DISPLAY_ROWS, truncate=False)


def resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Finish a stopped profile_collection job, keeping its complete documents."""
    profiled = resume_profiles(
        *inputs.load_collection(spark, args.data_dir), args.output
    )
    print(f"Profiled {profiled.count()} remaining datasets")


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Summarise each dataset that arrives in a folder, exactly once."""
    track_files(spark, args.folder, args.output, args.every).awaitTermination()


def search(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the datasets that mention all the given words, from a build_value_index table."""
    hits = search_index(spark.read.parquet(args.index), args.words)
    _write_or_show(
        hits.orderBy(hits.mentions.desc(), "dataset"), args.save, truncate=False
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on a folder of Parquet tables."""
    options = {"output": args.output} if args.output else {}
    _write_or_show(
        JOBS[args.job](spark, args.data_dir, **options), args.save, truncate=True
    )


def _write_or_show(result: DataFrame, path: str | None, truncate: bool) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate)
        print(
            f"At most {MAX_DISPLAY_ROWS} rows are shown; --save writes them all.",
            file=sys.stderr,
        )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each sets `handler` to the function that carries it out."""
    parser = argparse.ArgumentParser(
        "colsight", description="Profile collections of tables."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable, *positionals: str) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(handler=handler)
        for positional in positionals:
            added.add_argument(positional)
        return added

    command(profile_file, "dataset").add_argument(
        "--output",
        default=".",
        help="folder for the document (default: the current one)",
    )
    command(profile_folder, "folder", "output")
    command(
        profile_columns, "manifests", "columns", "dictionaries", "output"
    ).add_argument(
        "--quarantine",
        action="store_true",
        help="set bad lines aside instead of failing",
    )
    command(check_dictionaries, "data_dir", "dictionaries").add_argument(
        "--report-only",
        action="store_true",
        help="list missing lists instead of failing",
    )
    command(evaluate, "labels", "profiles", "output")
    command(resume, "data_dir", "output")
    command(watch, "folder", "output").add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )
    command(search, "index", "words").add_argument(
        "--save", help="write all hits as Parquet instead of showing the first"
    )

    runner = command(run)
    runner.add_argument("job", choices=JOBS, metavar="job")
    runner.add_argument("data_dir")
    runner.add_argument(
        "--output", help="where the job saves its documents, tables or model"
    )
    runner.add_argument(
        "--save", help="write the result rows as Parquet instead of showing some"
    )
    runner.formatter_class = argparse.RawDescriptionHelpFormatter
    runner.epilog = "jobs:\n" + "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Carry out one command and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.handler is run and args.output:
        if "output" not in inspect.signature(JOBS[args.job]).parameters:
            parser.error(
                f"{args.job} saves nothing by itself; use --save to keep its result"
            )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("colsight").setLevel(logging.INFO)
    try:
        args.handler(build_session(), args)
    except (
        FileExistsError,
        FileNotFoundError,
        BadLineError,
        AnalysisException,
    ) as problem:
        if (
            isinstance(problem, AnalysisException)
            and problem.getCondition() not in _PATH_ERROR_CLASSES
        ):
            raise
        print(f"colsight: {problem}", file=sys.stderr)
        return 1
    return 0
