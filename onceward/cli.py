"""Command-line interface to run, recover and audit jobs, manage stored topics and run queries."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from onceward.catalog import AUDITS, QUERIES, SEND_AUDITS, run_audit
from onceward.errors import ConfigError, OncewardError, ensure
from onceward.jobs.checkpoints import read_history
from onceward.jobs.config import JobConfig
from onceward.jobs.fleet import run_jobs
from onceward.jobs.recovery import recover_job
from onceward.runtime.scratch import materialize
from onceward.runtime.session import get_job_session
from onceward.streaming.journal import OffsetJournal
from onceward.topics.send_log import read_send_log
from onceward.topics.store import TopicStore


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. On ``OncewardError``, print the error and return 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("onceward").setLevel(logging.INFO)
    try:
        args.command(args)
    except OncewardError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _run(args: argparse.Namespace) -> None:
    configs = [JobConfig.from_file(path) for path in args.configs]
    for config, batch_counts in zip(
        configs, run_jobs(get_job_session("onceward run"), configs), strict=True
    ):
        print(
            f"{config.target_topic}: sent {sum(batch_counts.values())} rows in {len(batch_counts)} batches"
        )


def _recover(args: argparse.Namespace) -> None:
    config = JobConfig.from_file(args.config)
    print(
        f"{config.target_topic}: sent {recover_job(get_job_session('onceward recover'), config)} missing rows"
    )


def _audit(args: argparse.Namespace) -> None:
    config = JobConfig.from_file(args.config)
    spark = get_job_session(f"onceward {args.name}")
    if args.name in AUDITS:
        result = run_audit(
            args.name, read_history(spark, config), config.encoding.id_column
        )
    elif config.send_log_dir is None:
        raise ConfigError(f"{args.name} needs a job with a send-log-dir")
    else:
        journal = OffsetJournal(spark, config.checkpoint_dir, config.target_topic)
        result = SEND_AUDITS[args.name](
            read_send_log(spark, config.send_log_dir), journal.entries()
        )
    if args.expect_none:
        result = materialize(result)
    _show_or_write(result, args.output)
    ensure(
        not args.expect_none or result.isEmpty(),
        f"{args.name} found faults in {config.target_topic}",
    )


def _topic(args: argparse.Namespace) -> None:
    store = TopicStore(get_job_session("onceward topic"), args.store)
    if args.partitions is not None:
        create_or_grow = store.grow if store.has(args.name) else store.create
        create_or_grow(args.name, args.partitions)
    print(json.dumps({args.name: store.topic(args.name).end_offsets()}))


def _query(args: argparse.Namespace) -> None:
    _show_or_write(
        QUERIES[args.name](get_job_session(f"onceward {args.name}"), args.tables),
        args.output,
    )


def _list(args: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(
            f"{name:31} {'*' if name in AUDITS | SEND_AUDITS else ' '} {query.__doc__.splitlines()[0]}"
        )
    print("\n* also runs on a configured job, with the audit command")


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show(truncate=100)
    else:
        df.write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "onceward", description="Exactly-once delivery to topics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="a new folder for the whole result; by default its top is shown",
    )

    run_parser = subparsers.add_parser(
        "run", help="deliver what each job's source has gained, then stop"
    )
    run_parser.add_argument(
        "configs", nargs="+", metavar="CONFIG", help="a TOML or JSON file"
    )
    run_parser.set_defaults(command=_run)

    recover_parser = subparsers.add_parser(
        "recover", help="start a new checkpoint, sending only what the topic lacks"
    )
    recover_parser.add_argument("config", metavar="CONFIG")
    recover_parser.set_defaults(command=_recover)

    audit_parser = subparsers.add_parser(
        "audit",
        parents=[output_parser],
        help="check a job against its source and topic",
    )
    audit_parser.add_argument("name", choices=AUDITS | SEND_AUDITS, metavar="NAME")
    audit_parser.add_argument("config", metavar="CONFIG")
    audit_parser.add_argument(
        "--expect-none",
        action="store_true",
        help="exit with 1 if the result has any rows",
    )
    audit_parser.set_defaults(command=_audit)

    topic_parser = subparsers.add_parser(
        "topic", help="show the end offsets of a stored topic"
    )
    topic_parser.add_argument("store", metavar="STORE")
    topic_parser.add_argument("name", metavar="NAME")
    topic_parser.add_argument(
        "--partitions",
        type=int,
        help="first create the topic with, or grow it to, so many",
    )
    topic_parser.set_defaults(command=_topic)

    query_parser = subparsers.add_parser(
        "query", parents=[output_parser], help="run a query on a folder of tables"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("tables", metavar="FOLDER")
    query_parser.set_defaults(command=_query)

    subparsers.add_parser("list", help="list the queries and audits").set_defaults(
        command=_list
    )
    return parser
