"""Run the low-balance alert controls."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from alertctl import streaming
from alertctl.catalog import get_docstring_summary, reports
from alertctl.jobs.backfill import backfill_history
from alertctl.jobs.landing import copy_table, extract_snapshots
from alertctl.jobs.publish import publish_stored_week
from alertctl.jobs.restatement import restate_week, summarize_restatement
from alertctl.jobs.typed_feeds import typed_feed_tables
from alertctl.jobs.upserts import CurrentPreferences, StoredLedger
from alertctl.jobs.warehouse import (
    find_first_changed_day,
    prepare_stores,
    with_store_dirs,
)
from alertctl.jobs.weekly import run_control
from alertctl.period import ControlRun, DateRange
from alertctl.plans.controls.tables import RESULT_COLUMNS
from alertctl.plans.delivery.rule_changes import rule_change_impact
from alertctl.plans.preferences.history import read_saves
from alertctl.rules import Rules
from alertctl.session import build_session
from alertctl.sinks.parquet import overwrite_table
from alertctl.sinks.store import ControlStore
from alertctl.sinks.warehouse import LandedWarehouse
from alertctl.sources.tables import (
    ALERT_FEEDS,
    EVENT_FEEDS,
    INCREMENTAL_FEEDS,
    SNAPSHOT_TABLES,
    check_schema,
    read_envelopes,
    stream_table,
    get_table_path,
)
from alertctl.streaming.monitor import Monitor

MERGED_TABLES = {
    "delivery_ledger": StoredLedger,
    "current_preferences": CurrentPreferences,
}
MONITORS = {
    "decision_ingest": streaming.DecisionIngest,
    "decision_volumes": streaming.DecisionVolumes,
    "ineligible_alerts": streaming.IneligibleAlerts,
    "alert_bursts": streaming.AlertBursts,
    "first_messages": streaming.FirstMessages,
    "overdue_alerts": streaming.OverdueAlerts,
    "control_totals": streaming.ControlTotals,
}

_MAX_DISPLAY_ROWS = 40
_DEFAULT_HELP = "default: %(default)s"

# ControlRun fields that can be set from the command line, mapped to their argument types.
_RUN_OPTIONS = {
    "launch_date": date.fromisoformat,
    "preference_load_date": date.fromisoformat,
    "regulatory_name": str,
    "report_name": str,
    "sample_per_day": int,
    "seed": int,
    "landed_through": date.fromisoformat,
    "warehouse_dir": str,
    "carried_dir": str,
    "settings_dir": str,
}


def _parse_centre_zone(text: str) -> tuple[str, str]:
    centre, zone = text.split("=")
    return centre, zone


def _build_rules(args: argparse.Namespace) -> Rules:
    return Rules(
        args.service_level_seconds,
        dict(args.centre_zone),
        args.default_zone,
        tuple(args.holiday_regions),
    )


def _build_control_run(args: argparse.Namespace) -> ControlRun:
    return ControlRun(
        args.run_date,
        rules=_build_rules(args),
        **{name: getattr(args, name) for name in _RUN_OPTIONS},
    )


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _list_reports_and_monitors(args: argparse.Namespace) -> None:
    """List the available reports and monitors."""
    for heading, entries in (("Reports", reports()), ("Monitors", MONITORS)):
        print(
            heading,
            *(
                f"  {name}: {get_docstring_summary(entry)}"
                for name, entry in entries.items()
            ),
            sep="\n",
        )


def _run(args: argparse.Namespace) -> None:
    """Run the weekly control. Treated as the initial run if the output directory has no current table."""
    spark = build_session()
    run = _build_control_run(args)
    ranges = dict.fromkeys(INCREMENTAL_FEEDS, run.landing_days) | dict.fromkeys(
        SNAPSHOT_TABLES, run.snapshot_days
    )
    for name in (*EVENT_FEEDS, *SNAPSHOT_TABLES):
        if not (run.warehouse_dir and name in SNAPSHOT_TABLES):
            check_schema(spark, args.input, name, ranges.get(name, run.load_days))
    store = ControlStore(spark, args.output)
    run_control(spark, args.input, run, store, args.review_pack)
    _show(store.current.read().select(*RESULT_COLUMNS).orderBy(*RESULT_COLUMNS))


def _restate(args: argparse.Namespace) -> None:
    """Republish a past week with late-arriving data and show how many rows changed."""
    spark = build_session()
    _show(
        summarize_restatement(
            restate_week(
                spark, args.input, ControlStore(spark, args.output), args.week_ending
            )
        )
    )


def _list_editions(args: argparse.Namespace) -> None:
    """List every published edition of every week, newest first, with its table paths."""
    store = ControlStore(build_session(), args.output)
    for edition in (
        edition for week in reversed(store.weeks()) for edition in store.editions(week)
    ):
        origin = f"run of {edition.run.run_date}" if edition.run else "single tables"
        print(
            f"Week ending {edition.week_ending}, edition {edition.version} ({origin})"
        )
        print(
            *(f"  {edition.folder(table)}" for table in sorted(edition.tables)),
            sep="\n",
        )


def _backfill(args: argparse.Namespace) -> None:
    """Backfill the weekly control tables from the first run date up to the run date."""
    spark = build_session()
    backfill_history(
        spark,
        args.input,
        args.first_run_date,
        _build_control_run(args),
        ControlStore(spark, args.output),
    )


def _publish(args: argparse.Namespace) -> None:
    """Export five of a finished run's tables as CSV and show their control totals."""
    _show(
        publish_stored_week(
            ControlStore(build_session(), args.output),
            ControlRun(args.run_date).week_end,
        )
    )


def _report(args: argparse.Namespace) -> None:
    """Compute one report, write it as Parquet under reports/<name> in the output directory, and preview it."""
    report = reports()[args.name]
    run = _build_control_run(args)
    options = {
        "run": run,
        "rules": run.rules,
        "first_run_date": args.first_run_date,
        "output_dir": args.output,
    }
    kwargs = {
        name: value
        for name, value in options.items()
        if name in inspect.signature(report).parameters
    }
    _show(
        overwrite_table(
            report(build_session(), args.input, **kwargs),
            f"{args.output}/reports/{args.name}",
        )
    )


def _compare_rules(args: argparse.Namespace) -> None:
    """Write and show the impact of the given rules on the week's alerts, compared with the default rules."""
    impact_df = rule_change_impact(
        build_session(), args.input, ControlRun(args.run_date), _build_rules(args)
    )
    _show(overwrite_table(impact_df, f"{args.output}/reports/rule_change_impact"))


def _parse_feeds(args: argparse.Namespace) -> None:
    """Parse feed partitions before the run date into typed tables. Reports use any found in their input directory."""
    _show(
        typed_feed_tables(
            build_session(),
            args.input,
            _build_control_run(args),
            args.output,
            EVENT_FEEDS,
        )
    )


def _extract(args: argparse.Namespace) -> None:
    """Extract the run's 14 days of warehouse snapshots into date-partitioned tables."""
    extract_snapshots(
        build_session(), args.input, _build_control_run(args), args.output
    )


def _land(args: argparse.Namespace) -> None:
    """Refresh the landed warehouse and carried-forward balances and settings in the output directory for a run."""
    spark = build_session()
    run = with_store_dirs(
        ControlRun(args.run_date, preference_load_date=args.preference_load_date),
        args.output,
    )
    for name in (*SNAPSHOT_TABLES, "preference_feed"):
        check_schema(spark, args.input, name, run.snapshot_days)
    first_changed_day = args.verify and find_first_changed_day(
        LandedWarehouse(spark, run.warehouse_dir), args.input
    )
    changed_since = min(
        filter(None, (args.changed_since, first_changed_day)), default=None
    )
    prepare_stores(spark, args.input, run, DateRange(changed_since), args.buckets)
    flags = f"--warehouse-dir {run.warehouse_dir} --carried-dir {run.carried_dir} --settings-dir {run.settings_dir}"
    print("Run with", flags)


def _list_landings(args: argparse.Namespace) -> None:
    """List the warehouse landings at the output path, newest first, and the directories that can be expired."""
    warehouse = LandedWarehouse(build_session(), args.output)
    for landing in warehouse.landings():
        print(f"Landing {landing.number}, complete through {landing.through}")
    print("Superseded:", *warehouse.superseded(args.keep), sep="\n  ")


def _fetch(args: argparse.Namespace) -> None:
    """Copy the given accounts' rows from the landed warehouse at the input path into a directory of input tables."""
    spark = build_session()
    accounts_df = spark.createDataFrame(zip(args.accounts), "ar_id string")
    clients_df = args.clients and spark.createDataFrame(
        zip(args.clients), "clnt_no bigint"
    )
    warehouse = LandedWarehouse(spark, args.input, args.landing)
    snapshots = warehouse.fetch(
        accounts_df, clients_df, DateRange(args.first_day, args.last_day)
    )
    for name, df in snapshots.tables().items():
        _show(overwrite_table(df.hint("rebalance"), get_table_path(args.output, name)))


def _copy(args: argparse.Namespace) -> None:
    """Copy the Parquet table at the input path to the output path, overwriting existing data."""
    copied_df = copy_table(build_session(), args.input, args.output)
    if args.peek:
        copied_df.show(args.peek)


def _merge_ledger(args: argparse.Namespace) -> None:
    """Upsert the rows that landed in a date range into the stored delivery ledger."""
    spark = build_session()
    feeds = [
        read_envelopes(
            spark, args.input, feed, DateRange(args.first_day, args.last_day)
        )
        for feed in ALERT_FEEDS
    ]
    StoredLedger(spark, args.output, _build_rules(args)).merge(args.batch, *feeds)


def _merge_preferences(args: argparse.Namespace) -> None:
    """Upsert the save events that landed in a date range, including the one-time load, into current preferences."""
    spark = build_session()
    run = ControlRun(
        args.last_day, preference_load_date=args.preference_load_date
    ).as_on_its_day()
    CurrentPreferences(spark, args.output).merge(
        read_saves(spark, args.input, run, since=args.first_day)
    )


def _build_monitor(
    args: argparse.Namespace, rules: Rules, data_dir: str | None = None
) -> Monitor:
    monitor_cls = MONITORS[args.name]
    kwargs = (
        {"warehouse_dir": data_dir} if monitor_cls is streaming.IneligibleAlerts else {}
    )
    return monitor_cls(
        build_session(), f"{args.output}/monitors/{args.name}", rules=rules, **kwargs
    )


def _compact(args: argparse.Namespace) -> None:
    """Compact a merged table or a monitor's result table, and list the directories that can then be expired."""
    owner = (
        MERGED_TABLES[args.name](build_session(), args.output)
        if args.name in MERGED_TABLES
        else _build_monitor(args, Rules())
    )
    print(*owner.table.compact(), sep="\n")


def _monitor(args: argparse.Namespace) -> None:
    """Start or resume a monitor under monitors/<name> in the output directory."""
    spark = build_session()
    monitor = _build_monitor(args, _build_rules(args), args.input)
    streams = [
        stream_table(spark, args.input, feed, args.files_per_batch)
        for feed in monitor.feeds
    ]
    monitor.start(
        *streams, every=args.every, partitions=args.partitions
    ).awaitTermination()
    _show(monitor.result())


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="folder that every executor can reach"
    )

    io_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    io_parser.add_argument(
        "--input", required=True, help="folder of input tables, or catalog:<namespace>"
    )

    run_date_parser = argparse.ArgumentParser(add_help=False)
    run_date_parser.add_argument(
        "--run-date", required=True, type=date.fromisoformat, help="YYYY-MM-DD"
    )

    rules_parser = argparse.ArgumentParser(add_help=False)
    rules_parser.add_argument(
        "--service-level-seconds",
        type=int,
        default=Rules.service_level_seconds,
        help=_DEFAULT_HELP,
    )
    rules_parser.add_argument(
        "--centre-zone",
        type=_parse_centre_zone,
        action="append",
        default=[],
        metavar="CENTRE=ZONE",
    )
    rules_parser.add_argument(
        "--default-zone", default=Rules.default_zone, help=_DEFAULT_HELP
    )
    rules_parser.add_argument(
        "--holiday-regions",
        nargs="*",
        default=Rules.holiday_regions,
        help=_DEFAULT_HELP,
    )

    run_parser = argparse.ArgumentParser(
        add_help=False, parents=[io_parser, run_date_parser, rules_parser]
    )
    for name, arg_type in _RUN_OPTIONS.items():
        option = f"--{name.replace('_', '-')}"
        run_parser.add_argument(
            option, type=arg_type, default=getattr(ControlRun, name), help=_DEFAULT_HELP
        )

    range_parser = argparse.ArgumentParser(add_help=False, parents=[io_parser])
    range_parser.add_argument(
        "--first-day",
        required=True,
        type=date.fromisoformat,
        help="first landing or snapshot day",
    )
    range_parser.add_argument(
        "--last-day",
        required=True,
        type=date.fromisoformat,
        help="last landing or snapshot day",
    )

    load_parser = argparse.ArgumentParser(add_help=False)
    load_parser.add_argument(
        "--preference-load-date",
        type=date.fromisoformat,
        default=ControlRun.preference_load_date,
    )

    parser = argparse.ArgumentParser(prog="alertctl", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=get_docstring_summary(action),
            description=get_docstring_summary(action),
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_reports_and_monitors)
    add_command("run", _run, run_parser).add_argument(
        "--review-pack", action="store_true", help="also store samples and checks"
    )
    add_command("restate", _restate, io_parser).add_argument(
        "--week-ending", required=True, type=date.fromisoformat
    )
    add_command("editions", _list_editions, output_parser)
    add_command("backfill", _backfill, run_parser).add_argument(
        "--first-run-date", required=True, type=date.fromisoformat
    )
    add_command("publish", _publish, output_parser, run_date_parser)
    report = add_command("report", _report, run_parser)
    report.add_argument(
        "name", choices=reports(), metavar="name", help="see the list command"
    )
    report.add_argument(
        "--first-run-date",
        type=date.fromisoformat,
        help="for a report on a range of runs",
    )
    add_command("try-rules", _compare_rules, io_parser, run_date_parser, rules_parser)
    add_command("parse", _parse_feeds, run_parser)
    add_command("extract", _extract, run_parser)
    land = add_command("land", _land, io_parser, run_date_parser, load_parser)
    land.add_argument(
        "--verify",
        action="store_true",
        help="first compare all landed days with the source",
    )
    land.add_argument(
        "--changed-since",
        type=date.fromisoformat,
        help="land and carry again from this day's week on",
    )
    land.add_argument(
        "--buckets",
        type=int,
        help="number of account buckets; only the first landing sets it",
    )
    landings = add_command("landings", _list_landings, output_parser)
    landings.add_argument(
        "--keep",
        type=int,
        default=1,
        help="how many of the last landings must stay readable",
    )
    fetch = add_command("fetch", _fetch, range_parser)
    fetch.add_argument(
        "--landing",
        type=int,
        help="read the warehouse as this landing left it; default: the latest",
    )
    fetch.add_argument("--accounts", required=True, nargs="+", metavar="AR_ID")
    fetch.add_argument(
        "--clients",
        nargs="+",
        type=int,
        metavar="CLNT_NO",
        help="default: all of these accounts",
    )
    add_command("copy", _copy, io_parser).add_argument(
        "--peek", type=int, help="show this many rows of the copy"
    )
    add_command("merge-ledger", _merge_ledger, range_parser, rules_parser).add_argument(
        "--batch",
        required=True,
        type=int,
        help="the number to mark the merged rows with",
    )
    add_command("merge-preferences", _merge_preferences, range_parser, load_parser)
    add_command("compact", _compact, output_parser).add_argument(
        "name", choices=[*MERGED_TABLES, *MONITORS]
    )
    monitor = add_command("monitor", _monitor, io_parser, rules_parser)
    monitor.add_argument("name", choices=MONITORS)
    monitor.add_argument(
        "--every", help='such as "1 minute"; without it, stop once caught up'
    )
    monitor.add_argument("--files-per-batch", type=int)
    monitor.add_argument(
        "--partitions",
        type=int,
        help="number of state stores; default: the shuffle width",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("alertctl").setLevel(logging.INFO)
    args.action(args)
