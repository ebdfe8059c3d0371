"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from laneledger import jobs
from laneledger.errors import BillingError
from laneledger.plans.billing.monthly_run import run_monthly_billing
from laneledger.plans.intake.archive import archive_folder
from laneledger.plans.intake.billing_folder import ingest_folder
from laneledger.session import build_session
from laneledger.streaming.billing_folder import ingest_new_files
from laneledger.terms import STANDARD_POLICY, BillingPolicy

_RAW_FILE_JOBS = (run_monthly_billing, ingest_folder, archive_folder, ingest_new_files)

_POLICY_FLAGS = {
    "strict": "fail if a parcel has no rate or a record cannot be read",
    "few_files": "shuffle the export into as few files as its size allows",
    "round_heaviest": "round every weight",
    "finance_headings": "head exported columns as the extract and the workbook do",
}

# Maps the type of an option's default value to the function that parses the option.
_OPTION_TYPES = {int: int, Decimal: Decimal, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified on the command line and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    save_as = options.pop("save_as")
    if "policy" in inspect.signature(job).parameters:
        policy_kwargs = {
            name: options.pop(name) for name in (*_POLICY_FLAGS, "rows_per_file")
        }
        options["policy"] = BillingPolicy(**policy_kwargs)
    try:
        result_df = job(build_session(master), **options)
    except BillingError as error:
        print(f"{job.__name__} stopped: {error}", file=sys.stderr)
        return 1
    if save_as:
        result_df.write.parquet(save_as)
    else:
        result_df.show(truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "laneledger", description="Volume-tiered parcel billing."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*_RAW_FILE_JOBS, *(getattr(jobs, name) for name in jobs.__all__)):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        subparser.add_argument(
            "--save-as", help="new Parquet folder for the result, if not shown"
        )
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a CLI argument for each job parameter after the Spark session."""
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        default = parameter.default
        if name == "policy":
            _add_policy_arguments(parser)
        elif default is parameter.empty:
            parser.add_argument(name)
        else:
            arg_type = _OPTION_TYPES.get(type(default), str)
            hint = None if default is None else "default: %(default)s"
            parser.add_argument(
                _to_option_flag(name), type=arg_type, default=default, help=hint
            )


def _add_policy_arguments(parser: argparse.ArgumentParser) -> None:
    policy_group = parser.add_argument_group("billing policy")
    for name, help_text in _POLICY_FLAGS.items():
        policy_group.add_argument(
            _to_option_flag(name), action="store_true", help=help_text
        )
    policy_group.add_argument(
        "--rows-per-file", type=int, default=STANDARD_POLICY.rows_per_file
    )


def _to_option_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
