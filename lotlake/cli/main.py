"""Run the warehouse's jobs, each of which can be repeated or restarted with the same run time."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from lotlake.cli import commands
from lotlake.cli.reports import REPORTS
from lotlake.functions.utc import ensure_timezone
from lotlake.plans.nightly import Warehouse
from lotlake.plans.repair import DAY_FIRST_FORMAT
from lotlake.scratch import discarding_snapshots
from lotlake.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A failure is raised, so that a scheduler sees a non-zero exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    schemas = options.raw_schema, options.clean_schema, options.mart_schema
    if getattr(options, "into", None) in schemas:
        parser.error(
            "--into must not be one of the schemas that the nightly run rebuilds"
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lotlake").setLevel(logging.INFO)
    commands.log.info(
        "%s with run time %s", options.command, options.run_time.isoformat()
    )
    spark = build_session()
    with discarding_snapshots(spark):
        options.run(
            Warehouse.open(
                spark, *schemas, root=options.root, file_format=options.format
            ),
            options,
        )


def iso_time(text: str) -> datetime:
    """An ISO date or time, in UTC unless it has an offset."""
    return ensure_timezone(datetime.fromisoformat(text))


def iso_month(text: str) -> date:
    """The first day of a month given as ``yyyy-MM``."""
    return date.fromisoformat(f"{text}-01")


def _build_common_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--root",
        help="folder for schemas that do not exist yet (default: the catalog's)",
    )
    common.add_argument("--raw-schema", default="bronze")
    common.add_argument("--clean-schema", default="silver")
    common.add_argument("--mart-schema", default="gold")
    common.add_argument(
        "--format",
        default="parquet",
        help="file format of the tables (default: parquet)",
    )
    common.add_argument(
        "--run-time",
        type=iso_time,
        default=datetime.now(UTC),
        help="ISO time that stamps the run and decides what is future; UTC unless it says otherwise (default: now)",
    )
    return common


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lotlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    common = _build_common_parser()

    def add(run: Callable[[Warehouse, Namespace], None]) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = subparsers.add_parser(
            name, parents=[common], help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    nightly = add(commands.nightly)
    load = add(commands.load)
    clean = add(commands.clean)
    add(commands.publish).add_argument(
        "--by-month", action="store_true", help="partition the facts and the figure"
    )
    add(commands.import_history).add_argument(
        "folder", help="folder of <raw table>.parquet"
    )
    add(commands.upsert_headers).add_argument(
        "--since", type=iso_time, help="skip the headers loaded until then"
    )
    add(commands.replay)
    add(commands.backfill).add_argument(
        "month", type=iso_month, help="the UTC month, as yyyy-MM"
    )
    add(commands.restate)
    add(commands.publish_keyed)
    add(commands.withdraw).add_argument(
        "files", nargs="+", help="paths within the landing folder"
    )
    add(commands.repair).add_argument(
        "--time-format",
        nargs="*",
        default=[DAY_FIRST_FORMAT],
        help="patterns of UTC times to accept (default: %(default)s)",
    )
    refresh = add(commands.refresh)
    preview = add(commands.preview)
    merge = add(commands.merge)
    stream = add(commands.stream)
    compare = add(commands.compare_runs)
    report = add(commands.report)
    audit = add(commands.audit_landing)
    risk = add(commands.reject_risk)

    stream.add_argument("name", choices=commands.STREAMS)
    stream.add_argument(
        "--every", help='keep running, by the clock, with a pause such as "1 minute"'
    )
    report.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="one of: %(choices)s"
    )
    preview.add_argument("layer", choices=Warehouse._fields)
    preview.add_argument("tables", nargs="+")
    preview.add_argument(
        "--rows", type=int, default=20, help="rows per table (default: %(default)s)"
    )
    compare.add_argument(
        "earlier", type=iso_time, help="run time of the run to compare with"
    )
    risk.add_argument(
        "--train-before",
        type=iso_time,
        required=True,
        help="learn from the verdicts before this time",
    )
    risk.add_argument("--model", required=True, help="new folder to save the model in")
    for command in (nightly, load, refresh, audit):
        command.add_argument(
            "--landing",
            required=True,
            help="folder that the source systems deliver into",
        )
    for command in (nightly, clean):
        command.add_argument(
            "--resume",
            action="store_true",
            help="skip feeds already cleaned for this run time",
        )
    for command in (merge, refresh, stream):
        command.add_argument(
            "--into", required=True, help="schema for this job's tables and progress"
        )
    for command in (report, audit, compare, risk):
        command.add_argument(
            "--save",
            action="store_true",
            help="store all rows in the mart schema; else show some",
        )
    return parser
