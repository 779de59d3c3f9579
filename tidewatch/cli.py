"""Command-line job runner. Builds CLI options from each job's signature."""

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from tidewatch.session import build_session
from tidewatch.sinks.streams import print_rows
from tidewatch.sinks.tables import VersionedOutput
from tidewatch.storage import Folder
from tidewatch.streaming.options import Mode, RunOptions

Job = Callable[..., DataFrame]


def run_job(
    job: Job, argv: Sequence[str] | None = None, program: str | None = None
) -> None:
    """Parse ``argv`` and run ``job``. If the job has no ``output`` parameter, write its result to Parquet."""
    parameters = inspect.signature(job).parameters
    keyword_params = [
        parameter
        for parameter in parameters.values()
        if parameter.kind is parameter.KEYWORD_ONLY
    ]
    run_defaults = parameters["run"].default if "run" in parameters else None
    args = _build_parser(job, keyword_params, run_defaults, program).parse_args(argv)

    job_kwargs = {param.name: getattr(args, param.name) for param in keyword_params}
    if run_defaults:
        job_kwargs["run"] = RunOptions(
            Mode(args.mode),
            args.max_files_per_batch,
            args.trigger_interval,
            args.follow_for,
            args.show,
        )
    spark = build_session(job.__name__)
    if "output" in parameters:
        result = job(spark, args.data_dir, args.output, **job_kwargs)
    else:
        result = VersionedOutput(Folder(spark, args.output)).replace(
            job(spark, args.data_dir, **job_kwargs)
        )
    if args.show and not run_defaults:
        print_rows(result, args.show)


def dispatch_job(
    jobs: Mapping[str, Job], default: str, argv: Sequence[str] | None = None
) -> None:
    """Run the job named by the first argument, or ``default`` if no job name is given."""
    arguments = list(sys.argv[1:] if argv is None else argv)
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        usage="%(prog)s [JOB] --data-dir DATA_DIR --output OUTPUT [options]",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job",
        choices=jobs,
        metavar="JOB",
        help=f"default: {default}; JOB --help shows its options",
    )
    has_job_or_help = bool(arguments) and (
        not arguments[0].startswith("-") or arguments[0] in ("-h", "--help")
    )
    name = parser.parse_args([arguments.pop(0) if has_job_or_help else default]).job
    run_job(jobs[name], arguments, f"{parser.prog} {name}")


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser(
    job: Job,
    keyword_params: Sequence[inspect.Parameter],
    run_defaults: RunOptions | None,
    program: str | None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        program,
        description=inspect.getdoc(job),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder that holds the feeds"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for results and saved progress"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of each new result",
    )
    for param in keyword_params:
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            help="default: %(default)s",
            **_get_argument_kwargs(param),
        )

    if run_defaults:
        parser.set_defaults(show=run_defaults.show)
        group = parser.add_argument_group("streaming")
        group.add_argument(
            "--mode",
            choices=[mode.value for mode in Mode],
            default=run_defaults.mode.value,
            help="after the input at hand: finish for good (default), pause to resume later, or follow the feed",
        )
        group.add_argument(
            "--max-files-per-batch",
            type=int,
            metavar="FILES",
            help="for files written in log order",
        )
        group.add_argument(
            "--trigger-interval",
            type=seconds,
            default=run_defaults.trigger_interval,
            metavar="SECONDS",
        )
        group.add_argument(
            "--follow-for",
            type=seconds,
            metavar="SECONDS",
            help="default: until stopped",
        )
    return parser


def _get_argument_kwargs(param: inspect.Parameter) -> dict[str, Any]:
    arg_type, *_ = get_args(param.annotation) or [param.annotation]
    if arg_type is bool:
        return {"default": param.default, "action": argparse.BooleanOptionalAction}
    type_kwargs = (
        {"type": seconds, "metavar": "SECONDS"}
        if arg_type is timedelta
        else {"type": arg_type}
    )
    return {
        "default": param.default,
        "nargs": "+" if get_origin(param.annotation) is Sequence else None,
        **type_kwargs,
    }
