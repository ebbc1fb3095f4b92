"""Command-line interface: run a job on an input directory and write to an output directory."""

import argparse
import inspect
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sectorlink.jobs import discover_jobs
from sectorlink.jobs.dataset import publish
from sectorlink.plans.layouts import LAYOUTS, REQUIRED_KINDS
from sectorlink.plans.workbook_release import release_flat_folder
from sectorlink.session import build_session

_OPTIONS = (
    "label",
    "instant",
    "further_columns",
    "editions",
    "min_filings",
    "superseded_dir",
)


def run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    data_dir: str,
    output_dir: str,
    **options,
) -> DataFrame:
    """Run a job and write its output under ``output_dir``.

    If the job does not write its own output, its result is saved as a table named after the job.
    """
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir=output_dir, **options)
    return publish(job(spark, data_dir, **options), output_dir, job.__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """List the jobs, or run one and show the first rows of its result."""
    jobs = discover_jobs()
    parser = _parser(jobs)
    args = parser.parse_args(argv)
    options = {name: value for name in _OPTIONS if (value := getattr(args, name, None))}
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "release":
        patterns = {
            kind: pattern for kind in LAYOUTS if (pattern := getattr(args, kind))
        }
        inputs = args.input, args.edition, patterns
        counts_df = release_flat_folder(
            build_session(args.master), *inputs, args.output, **options
        )
        counts_df.show(truncate=False)
    else:
        job = jobs[args.job]
        for name in options.keys() - inspect.signature(job).parameters.keys():
            parser.error(f"{args.job} takes no {name}")
        run_job(
            build_session(args.master), job, args.input, args.output, **options
        ).show()


def _parser(job_names: Iterable[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sectorlink", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each job does")

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=job_names, metavar="job", help="a name that 'list' shows"
    )
    run_parser.add_argument(
        "input", help="the folder of input tables or delivered files"
    )
    run_parser.add_argument(
        "--label", help="the name of the release, for release_with_restart"
    )
    run_parser.add_argument(
        "--instant", help="the time in ISO 8601 form, for crosswalk_as_of"
    )
    run_parser.add_argument(
        "--editions", type=int, nargs="+", help="build a crosswalk for these only"
    )
    run_parser.add_argument(
        "--min-filings", type=int, help="the fewest that a published cell may have"
    )

    release_parser = subparsers.add_parser(
        "release", help="release one edition from a flat folder of files"
    )
    release_parser.add_argument(
        "input", help="the folder of input files, under any names"
    )
    release_parser.add_argument(
        "--edition", type=int, default=1, help="the number of the edition"
    )
    for kind in LAYOUTS:
        help_text = f"the name of the {kind} file, in which * stands for any text"
        release_parser.add_argument(
            f"--{kind}", required=kind in REQUIRED_KINDS, help=help_text
        )

    for subparser in (run_parser, release_parser):
        subparser.add_argument("output", help="the folder to store results in")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--superseded-dir",
            help="where replaced workbooks are kept; by default <output>_superseded",
        )
        subparser.add_argument(
            "--further-columns",
            action="store_true",
            help="release the wide and the mission sheets with all their columns",
        )
    return parser
