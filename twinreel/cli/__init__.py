"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from twinreel.cli import analytics, etl, upkeep
from twinreel.config import ConfigError, JobConfig
from twinreel.jobs.audit import AuditError
from twinreel.queries import all_queries
from twinreel.session import build_session
from twinreel.storage.workspace import removing_workspaces


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query_func in all_queries().items():
            print(f"{name:28} {inspect.getdoc(query_func).splitlines()[0]}")
        return 0
    try:
        config = JobConfig.load(args.config) if args.config else JobConfig({})
        if args.tables:
            config = config.with_tables_at(args.tables)
        spark = build_session(f"twinreel-{args.command.name}", config.spark)
        with removing_workspaces():
            args.command.run(spark, config, args)
    except (ConfigError, AuditError, FileNotFoundError) as error:
        print(f"twinreel: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="twinreel",
        description="Batch and streaming jobs over watch and rating events.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*etl.COMMANDS, *upkeep.COMMANDS, *analytics.COMMANDS):
        subparser = subparsers.add_parser(
            command.name, help=command.purpose, description=command.purpose
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("--config", help="JSON configuration file")
        subparser.add_argument(
            "--tables",
            help="folder or JDBC URL of the tables, in place of the configured one",
        )
        for flag, kwargs in command.arguments:
            subparser.add_argument(flag, **kwargs)
    subparsers.add_parser("list", help="Name and describe the queries.").set_defaults(
        command=None
    )
    return parser
