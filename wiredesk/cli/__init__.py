"""Command-line interface with one subcommand per job, each taking input and output locations."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from wiredesk.cli.jobs import JOBS
from wiredesk.cli.options import OPTIONS
from wiredesk.errors import WiredeskError
from wiredesk.session import build_session

logger = logging.getLogger("wiredesk")


def build_parser() -> argparse.ArgumentParser:
    """Build the parser from job signatures. Parameters without defaults become required options."""
    parser = argparse.ArgumentParser(
        "wiredesk", description="Ingest, load and report news headlines."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            required = parameter.default is parameter.empty
            default = None if required else parameter.default
            subparser.add_argument(
                "--" + name.replace("_", "-"),
                required=required,
                default=default,
                **OPTIONS[name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 on a `WiredeskError` so schedulers can detect the failure."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        job(build_session(f"wiredesk {job.__name__}"), **options)
    except WiredeskError as error:
        logger.error("%s", error)
        return 1
    return 0
