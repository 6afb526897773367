"""Command-line interface for listing jobs, running a job and processing a drop folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from fieldcost.inbox.archive import ReportArchive
from fieldcost.inbox.journal import Journal
from fieldcost.inbox.routing import route_files
from fieldcost.plans.catalog import JOBS
from fieldcost.plans.inputs import Inputs
from fieldcost.scale.staging import scratch_scope
from fieldcost.session import build_session, tune_shuffle_partitions
from fieldcost.settings import DEFAULT_POLICY, PayPolicy
from fieldcost.sources.csv_exports import describe_csv_files
from fieldcost.sources.files import list_files
from fieldcost.sources.folders import HadoopFolder
from fieldcost.sources.published import audit_reports, repair_reports
from fieldcost.sources.stored import VersionedTable
from fieldcost.streaming.inbox import InboxIngest


def _load_policy_file(path: str) -> PayPolicy:
    try:
        return PayPolicy.from_file(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(error) from error


# `add_argument` keyword arguments by job parameter type. Other types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    PayPolicy: {"type": _load_policy_file, "metavar": "JSON_FILE"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    options.command(SparkSession.getActiveSession() or build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fieldcost", description="Shift, payroll and job costing."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    drain = subparsers.add_parser(
        "drain", help="Publish a report for each export in a drop folder."
    )
    drain.add_argument("inbox")
    drain.add_argument("destination")
    drain.add_argument("mirror")
    drain.add_argument(
        "--state-dir", required=True, help="where the journal and checkpoint are kept"
    )
    drain.add_argument(
        "--data-dir", required=True, help="holds workers and rate_changes"
    )
    drain.add_argument(
        "--load-into", metavar="DATA_DIR", help="also fill the raw tables there"
    )
    drain.add_argument(
        "--archive", help="where published exports go (default: INBOX-retired)"
    )
    drain.add_argument(
        "--time-zone", default="UTC", help="for the files' modification times"
    )
    drain.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep looking, this often"
    )
    drain.add_argument(
        "--settle",
        type=float,
        default=0,
        metavar="SECONDS",
        help="how long a file must lie still",
    )
    drain.add_argument(
        "--policy", default=DEFAULT_POLICY, **_ARGPARSE_KWARGS_BY_TYPE[PayPolicy]
    )
    drain.set_defaults(command=_drain_inbox)

    check = subparsers.add_parser(
        "check", help="Say what `drain` would make of each waiting file."
    )
    check.add_argument("inbox")
    check.add_argument("--rows", type=int, default=100, help="how many files to show")
    check.set_defaults(command=_check_files)

    backlog = subparsers.add_parser(
        "backlog", help="Say why each file is still in a drop folder."
    )
    backlog.add_argument("inbox")
    backlog.add_argument("--state-dir", required=True, help="as given to `drain`")
    backlog.add_argument(
        "--time-zone", default="UTC", help="for the files' modification times"
    )
    backlog.add_argument(
        "--rows", type=int, default=100, help="how many of the oldest to show"
    )
    backlog.set_defaults(command=_show_backlog)

    audit = subparsers.add_parser(
        "audit", help="Check published reports against their markers."
    )
    audit.add_argument("destination")
    audit.add_argument(
        "mirror", nargs="?", help="also check that this holds the same reports"
    )
    audit.add_argument(
        "--rows", type=int, default=100, help="how many faulty reports to show"
    )
    audit.set_defaults(command=_audit_reports)

    repair = subparsers.add_parser(
        "repair", help="Mend faulty reports from their other copy."
    )
    repair.add_argument("destination")
    repair.add_argument("mirror")
    repair.add_argument(
        "--rows", type=int, default=100, help="how many unmended reports to show"
    )
    repair.set_defaults(command=_repair_reports)

    rebuild = subparsers.add_parser(
        "rebuild", help="Store the shifts found in published reports."
    )
    rebuild.add_argument("reports")
    rebuild.add_argument("out_dir")
    rebuild.set_defaults(command=_rebuild_archive)

    unused = subparsers.add_parser(
        "unused", help="List a stored table's superseded folders."
    )
    unused.add_argument("table")
    unused.set_defaults(command=_list_unused_folders)

    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument("data_dir", help="the folder of input tables")
        job_parser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        for param in _get_job_parameters(job):
            argument_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(param.annotation, {})
            if param.name == "out_dir":
                argument_kwargs = {
                    "required": True,
                    "help": "where the job keeps what it writes",
                }
            job_parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                default=param.default,
                **argument_kwargs,
            )
        job_parser.set_defaults(command=_run_job, job=job)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


@scratch_scope()
def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = {
        p.name: getattr(options, p.name) for p in _get_job_parameters(options.job)
    }
    tune_shuffle_partitions(spark, HadoopFolder(spark, options.data_dir).size())
    result = options.job(spark, options.data_dir, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _check_files(spark: SparkSession, options: argparse.Namespace) -> None:
    routed = route_files(
        describe_csv_files(list_files(spark, options.inbox), options.inbox)
    )
    results = routed.select("file_name", "kind", "verdict", "records", "problem")
    results.orderBy(routed.problem.isNull(), "file_name").show(
        options.rows, truncate=False
    )


def _show_backlog(spark: SparkSession, options: argparse.Namespace) -> None:
    inbox_files = list_files(spark, options.inbox, options.time_zone)
    backlog = Journal(spark, options.state_dir).backlog(inbox_files)
    backlog.groupBy("state").count().orderBy("state").show()
    backlog.orderBy("modified_at", "file_name").show(options.rows, truncate=False)


def _audit_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    if not HadoopFolder(spark, options.destination).exists():
        raise SystemExit(f"there is no folder at {options.destination}")
    reports = audit_reports(spark, options.destination, options.mirror)
    invalid_reports = reports.filter(
        "NOT in_step" if options.mirror else "state != 'finished'"
    )
    if count := invalid_reports.count():
        invalid_reports.orderBy("report_name").show(options.rows, truncate=False)
        raise SystemExit(f"{count} of {reports.count()} reports need attention")
    print(f"all {reports.count()} reports are whole")


def _repair_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    if not any(
        HadoopFolder(spark, path).exists()
        for path in (options.destination, options.mirror)
    ):
        raise SystemExit(
            f"there is no folder at {options.destination} or at {options.mirror}"
        )
    reports = repair_reports(spark, options.destination, options.mirror)
    reports.groupBy("outcome").count().orderBy("outcome").show()
    unrepaired = reports.filter(reports.outcome.isin("lost", "unverified"))[
        "report_name", "outcome"
    ]
    if count := unrepaired.count():
        unrepaired.orderBy("report_name").show(options.rows, truncate=False)
        raise SystemExit(f"{count} of {reports.count()} reports could not be repaired")


def _rebuild_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    archive = ReportArchive(spark, options.out_dir)
    archive.load(options.reports)
    archive.read().groupBy("pay_month", "reported_again").count().orderBy(
        "pay_month"
    ).show()


def _list_unused_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    table = VersionedTable(spark, options.table)
    if not table.version():
        raise SystemExit(f"there is no stored table at {options.table}")
    for folder in table.unused_folders():
        print(folder)


def _drain_inbox(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = Inputs(spark, options.data_dir)
    ingest = InboxIngest(
        spark,
        options.inbox,
        options.destination,
        options.mirror,
        options.state_dir,
        inputs.roster,
        inputs.rate_changes,
        options.policy,
        options.archive,
        options.time_zone,
        load_into=options.load_into,
        settle_seconds=options.settle,
    )
    if options.every:
        ingest.watch(options.every)
    else:
        ingest.drain().groupBy("outcome").count().show()
