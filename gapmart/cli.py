"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from typing import get_args, get_origin

from gapmart.catalog import Job, get_all_jobs
from gapmart.errors import GapmartError
from gapmart.session import build_session
from gapmart.sources.store import TableStore
from gapmart.stars.disclosures import HEADERS

# Help text and choices for options shared by multiple jobs.
_SHARED_OPTIONS = {
    "out_dir": {
        "help": "the folder for the job's tables; by default a new scratch folder"
    },
    "strict": {"help": "stop if any row has to be put in quarantine"},
    "files": {"help": "a file, folder or glob to read instead of the table of lines"},
    "language": {
        "help": "the language of the files' headers",
        "choices": list(HEADERS),
    },
    "year": {"help": "the year that the statements report on"},
    "base": {
        "help": "the folder of an earlier load, whose year and field keys are kept"
    },
    "sectors": {"help": "the sectors to cover; by default all"},
    "files_per_batch": {
        "help": "the most files to take at once; by default all that are new"
    },
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job. Return exit code 1 on a `GapmartError`, e.g. missing input or rejected rows."""
    jobs = jobs or get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    rows_to_show = options.pop("show")
    save_to = options.pop("save_to")
    save_as = options.pop("save_as")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gapmart").setLevel(logging.INFO)

    spark = build_session()
    try:
        result = jobs[job_name](spark, **options)
    except GapmartError as error:
        print(f"{job_name} stopped: {error}", file=sys.stderr)
        return 1
    if save_to:
        result = TableStore(spark, save_to, save_as).write(job_name, result)
    if rows_to_show:
        result.show(rows_to_show, truncate=40)
    return 0


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gapmart", description="Load, check and report gender gaps."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--save-to", help="a folder to write the whole result to"
        )
        subparser.add_argument(
            "--save-as", choices=("parquet", "csv"), default="parquet"
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        annotation = parameter.annotation
        if annotation is bool:
            kwargs = {"action": "store_true"}
        elif get_origin(annotation) is Sequence:
            kwargs = {"nargs": "+"}
        else:
            kwargs = {"type": (get_args(annotation) or (annotation,))[0]}
        if parameter.default:
            kwargs["help"] = f"default: {parameter.default}"
        kwargs.update(_SHARED_OPTIONS.get(parameter.name, {}))
        parser.add_argument(flag, default=parameter.default, **kwargs)
