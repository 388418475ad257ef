"""Command-line interface with one subcommand per job, for schedulers and service managers."""

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from nadirkit.jobs import backfill, retention
from nadirkit.jobs.catalog import export_element_sets, load_catalog
from nadirkit.jobs.dashboard import refresh_dashboard
from nadirkit.jobs.staging import StagingError, run_refresh
from nadirkit.jobs.tracks import store_ground_tracks
from nadirkit.operators.messages import select_valid_positions, decode_messages
from nadirkit.operators.propagation import FEED_INTERVAL
from nadirkit.plans import all_queries
from nadirkit.session import build_session, configure, is_local
from nadirkit.sources import inputs
from nadirkit.sources.topics import DEFAULT_GROUP, open_topic
from nadirkit.streaming import activity, alerts, feed, ingest, live
from nadirkit.warehouse import Warehouse

log = logging.getLogger(__name__)

LIVE_JOBS = {
    "headline": live.live_headline,
    "latest_positions": live.live_latest_positions,
    "object_stats": live.live_object_stats,
    "latitude_histogram": live.live_latitude_histogram,
    "silent_objects": live.live_silent_objects,
    "sliding_activity": activity.live_sliding_activity,
    "tracking_sessions": activity.live_tracking_sessions,
    "low_altitude_alerts": alerts.live_low_altitude_alerts,
}
LIVE_JOBS_WITH_CATALOG = {
    "type_activity": activity.live_type_activity,
    "station_proximity": alerts.live_station_proximity,
}


class JobFailedError(Exception):
    """Raised when a job rejects its input. The message gives the reason."""


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _load_catalog(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Overwrite one day's catalog snapshot with a load of element records."""
    records = inputs.read_record_lines(warehouse.spark, args.records)
    report = load_catalog(
        warehouse, records, args.loaded_at or datetime.now(UTC), args.load_id
    )
    if report.status == "refused":
        raise JobFailedError(
            f"{report.n_malformed} of {report.n_records} records are malformed."
        )
    log.info("Loaded %d records", report.n_records)


def _publish_positions(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish a position message for every object at every tick."""
    spark = warehouse.spark
    if args.sets:
        objects = feed.feed_objects_from_sets(
            warehouse, inputs.read_element_sets(spark, args.sets)
        )
    else:
        objects = feed.feed_objects_from_catalog(warehouse.catalog.read())
    if args.ticks:
        ticks = inputs.stream_input(spark, args.ticks, "feed_ticks")
    else:
        ticks = inputs.stream_clock_ticks(spark, args.every or FEED_INTERVAL)
    query = feed.start_feed(
        warehouse, objects, ticks, args.topic, args.every, args.deep_space
    )
    query.awaitTermination()


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Ingest the topic's messages into the position table."""
    from_latest = not args.from_earliest
    if args.dedup:
        group_warehouse = ingest.get_group_warehouse(warehouse, args.group)
        checkpoint = group_warehouse.checkpoint("dedup_ingest")
        messages = args.topic.subscribe(
            group_warehouse.spark, checkpoint, from_latest, args.group
        )
        query = ingest.start_dedup_ingest(group_warehouse, messages, args.every)
    else:
        query = ingest.start_consumer(
            warehouse, args.topic, args.every, from_latest, group=args.group
        )
    query.awaitTermination()


def _report_lag(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Report a consumer group's lag without advancing its offsets."""
    _write_or_show(
        ingest.get_consumer_group_lag(warehouse, args.topic, args.group), args
    )


def _export_sets(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export the current catalog as TLEs to exported_sets.parquet in the warehouse."""
    tle_sets = export_element_sets(warehouse, warehouse.catalog.read())
    log.info(
        "Objects by status: %s", dict(tle_sets.groupBy("status").count().collect())
    )


def _run_live_job(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming job that updates one live result from the topic."""
    messages = args.topic.subscribe(
        warehouse.spark, warehouse.checkpoint(args.name), False
    )
    positions = select_valid_positions(decode_messages(messages))
    if args.name in LIVE_JOBS:
        result = LIVE_JOBS[args.name](warehouse, positions, args.every)
    else:
        catalog = warehouse.catalog.read()
        result = LIVE_JOBS_WITH_CATALOG[args.name](
            warehouse, positions, catalog, args.every
        )
    _write_or_show(result.final(), args)


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stage, validate and summarise the catalog, and trim the position logs."""
    result = run_refresh(warehouse, args.as_of, horizon=args.hours, log_files=args.logs)
    if n_failed := result.logs.filter("status = 'failed'").count():
        report_table = "log_file_reports" if args.logs else "log_cleanup_reports"
        log.warning(
            "%d logs could not be cleaned; see the table %s", n_failed, report_table
        )


def _refresh_dashboard(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Recompute and store every dashboard panel."""
    while True:
        refresh_dashboard(warehouse)["headline"].show(truncate=False)
        if args.every is None:
            return
        time.sleep(args.every.total_seconds())


def _expire(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Delete expired rows from the position table."""
    retention.expire_positions(warehouse, args.as_of, args.hours)


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Deduplicate the position table and compact its small files."""
    retention.compact_positions(warehouse)


def _merge_files(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact a table's small files, keeping every row."""
    retention.merge_small_files(warehouse.table(args.table))


def _drop_days(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Drop the partitions before a given date from a date-partitioned table."""
    retention.drop_days_before(warehouse.table(args.table), args.before)


def _fill_gaps(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Backfill short outages with positions computed from the catalog."""
    log.info("Added %d positions", backfill.fill_gaps(warehouse).count())


def _merge_logs(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Insert positions from the log files that are missing from the position table."""
    logs = inputs.read_documents(warehouse.spark, args.logs, "log_id")
    log.info("Added %d positions", backfill.merge_logs(warehouse, logs).count())


def _store_ground_tracks(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compute and store the ground tracks of the whole catalog."""
    store_ground_tracks(
        warehouse, warehouse.catalog.read(), args.start, args.end, args.step
    )


def _run_sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run Spark SQL over the position table, the catalog and their views."""
    warehouse.open_for_sql()
    session = configure(warehouse.spark.newSession())
    session.catalog.setCurrentDatabase(warehouse.database)
    _write_or_show(session.sql(args.statement), args)


def _show_table(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show or export any stored table."""
    _write_or_show(warehouse.table(args.table).read(), args)


def _run_query(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a predefined query over a directory of input tables."""
    _write_or_show(all_queries()[args.name](warehouse.spark, args.folder), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "nadirkit", description="Track spacecraft and debris."
    )
    parser.add_argument(
        "--warehouse", default="warehouse", help="folder of the stored tables"
    )
    parser.add_argument(
        "--database", help="their database in SQL; default: named after the folder"
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a Spark setting as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    topic_parser = argparse.ArgumentParser(add_help=False)
    topic_parser.add_argument(
        "--topic", type=open_topic, default="kafka://", help="folder or kafka://..."
    )
    group_parser = argparse.ArgumentParser(add_help=False)
    group_parser.add_argument(
        "--group", default=DEFAULT_GROUP, help="the consumer group"
    )
    stream_parser = argparse.ArgumentParser(add_help=False, parents=[topic_parser])
    stream_parser.add_argument(
        "--every", type=_parse_seconds, default=FEED_INTERVAL, help="seconds per batch"
    )
    stream_parser.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="catch up, then exit",
    )
    retention_parser = argparse.ArgumentParser(add_help=False)
    retention_parser.add_argument(
        "--as-of", type=_parse_timestamp, help="the run's time; default: now"
    )
    retention_parser.add_argument(
        "--hours", type=_parse_hours, default="24", help="how long positions are kept"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )

    add_arg = add_command("load-catalog", _load_catalog)
    add_arg("records", help="file or folder with one JSON record per line")
    add_arg("--loaded-at", type=_parse_timestamp, help="the load's time; default: now")
    add_arg("--load-id", type=int, default=0, help="the load's number in the reports")
    add_arg = add_command("feed", _publish_positions, stream_parser)
    add_arg(
        "--sets",
        help="two-line sets as Parquet or JSON lines; default: the newest snapshot",
    )
    add_arg(
        "--ticks", help="folder that holds feed_ticks.parquet; default: the wall clock"
    )
    add_arg(
        "--deep-space",
        action="store_true",
        help="include periods of 225 minutes or more",
    )
    add_arg = add_command("ingest", _ingest, stream_parser, group_parser)
    add_arg(
        "--from-earliest",
        action="store_true",
        help="on the first start, read the backlog too",
    )
    add_arg(
        "--dedup",
        action="store_true",
        help="store repeats once and set late messages aside",
    )
    add_command("lag", _report_lag, topic_parser, group_parser, output_parser)
    add_command("export-sets", _export_sets)
    add_command("live", _run_live_job, stream_parser, output_parser)(
        "name", choices=[*LIVE_JOBS, *LIVE_JOBS_WITH_CATALOG]
    )
    add_command("refresh", _refresh, retention_parser)(
        "--logs", help="JSON log files to trim where they are"
    )
    add_command("dashboard", _refresh_dashboard)(
        "--every", type=_parse_seconds, help="repeat after this pause"
    )
    add_command("expire", _expire, retention_parser)
    add_command("compact", _compact)
    add_command("merge-files", _merge_files)("table")
    add_arg = add_command("drop-days", _drop_days)
    add_arg("table")
    add_arg("--before", type=date.fromisoformat, required=True)
    add_command("fill-gaps", _fill_gaps)
    add_command("merge-logs", _merge_logs)(
        "logs", help="file or folder of JSON position logs"
    )
    add_arg = add_command("ground-tracks", _store_ground_tracks)
    add_arg("start", type=_parse_timestamp)
    add_arg("end", type=_parse_timestamp)
    add_arg(
        "--step",
        type=_parse_seconds,
        default=FEED_INTERVAL,
        help="seconds between positions",
    )
    add_command("sql", _run_sql, output_parser)("statement")
    add_command("show", _show_table, output_parser)("table")
    add_arg = add_command("query", _run_query, output_parser)
    add_arg(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_arg("folder")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nadirkit").setLevel(logging.INFO)
    try:
        spark = build_session(settings=dict(args.conf))
        if not (
            is_local(spark) or args.warehouse.startswith("/") or ":/" in args.warehouse
        ):
            raise JobFailedError(
                "On a cluster, --warehouse must be the full path of a shared folder."
            )
        args.run(Warehouse(spark, args.warehouse, args.database), args)
    except (JobFailedError, StagingError) as exc:
        log.error("%s", exc)
        return 1
    return 0
