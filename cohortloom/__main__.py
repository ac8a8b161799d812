"""Command-line entry point: ``python -m cohortloom JOB DATA_DIR [options]``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime

from cohortloom.plans.catalog import JOBS
from cohortloom.session import build_session, local_session

_REQUIRED_OPTIONS = {"brand_name", "brand_id"}
_OPTION_TYPES = {datetime: datetime.fromisoformat, int: int, float: float}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortloom", description="Customer cohort analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.replace("%", "%%"), description=description
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as a new Parquet table instead of showing it",
        )
        subparser.add_argument(
            "--local",
            metavar="CORES",
            type=int,
            help="run on this machine, with settings sized for it",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            is_required = param.name in _REQUIRED_OPTIONS
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=_OPTION_TYPES.get(param.annotation, str),
                required=is_required,
                default=param.default,
                help=(
                    None
                    if is_required or param.default is None
                    else "default: %(default)s"
                ),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("save")
    cores = options.pop("local")
    try:
        result = job(local_session(cores) if cores else build_session(), **options)
    except ValueError as exc:
        raise SystemExit(f"cohortloom: {exc}") from exc
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
