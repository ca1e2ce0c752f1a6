"""Command line: ``python -m hearthline COMMAND``, or ``spark-submit hearthline/__main__.py COMMAND``."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from hearthline.operators.attribute_rules import RuleReader
from hearthline.operators.live_model import DEFAULT_CONCURRENCY, LiveModelReader
from hearthline.plans import (
    attributes,
    duplicates,
    extraction,
    history,
    learning,
    market,
    messages,
    pages,
    snapshots,
    steps,
    store,
    summaries,
    users,
)
from hearthline.plans.inputs import read_crawl
from hearthline.session import build_session
from hearthline.sources.listing_store import (
    STORE_TABLE,
    CassandraStore,
    CatalogStore,
    open_store,
)
from hearthline.sources.model_service import HttpModelClient
from hearthline.sources.snapshots import import_snapshot_files
from hearthline.sources.tables import stream_table, table_path
from hearthline.sources.topics import (
    LISTING_TOPIC,
    USER_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from hearthline.streaming import consumer, monitors
from hearthline.streaming import market as live_market
from hearthline.streaming import users as live_users
from hearthline.streaming.runner import Until

_JOB_MODULES = (
    extraction,
    consumer,
    live_users,
    pages,
    attributes,
    messages,
    store,
    snapshots,
    users,
    history,
    market,
    duplicates,
    summaries,
    learning,
    monitors,
    live_market,
    steps,
)

# A job is any public function whose first two parameters are ``spark`` and ``data_dir``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def _build_stop_condition(args: Namespace) -> Until:
    return Until(batches=args.batches, seconds=args.seconds, forever=args.follow)


def _build_topic(args: Namespace, name: str) -> Topic:
    return (
        KafkaTopic(args.kafka, name)
        if args.kafka
        else FolderTopic(args.topics or f"{args.out}/topics", name)
    )


def _build_model_client(args: Namespace) -> HttpModelClient:
    if not args.model_url:
        raise SystemExit(
            "This job calls a hosted model; give its address with --model-url."
        )
    return HttpModelClient(args.model_url, args.key_variable, args.key_header)


def list_jobs(args: Namespace) -> None:
    """List the jobs that can be run."""
    for name, job in JOBS.items():
        print(f"{name:<33}{inspect.getdoc(job).splitlines()[0]}")


def run_job(args: Namespace) -> None:
    """Run one job over the input tables, and show or save its result."""
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        "out_dir": args.out,
        "until": _build_stop_condition(args),
        "concurrency": args.concurrency,
        "table": args.table,
    }
    if (
        "client" in job_params
        and job_params["client"].default is inspect.Parameter.empty
    ):
        options["client"] = _build_model_client(args)
    result = job(
        build_session(),
        args.data,
        **{name: value for name, value in options.items() if name in job_params},
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def extract(args: Namespace) -> None:
    """Publish listings from new crawl runs, and corrections for runs with additional pages or model replies."""
    reader = RuleReader() if args.rules else None
    if args.model_url:
        reader = LiveModelReader(
            _build_model_client(args), f"{args.out}/replies", args.concurrency
        )
    spark = build_session()
    job = extraction.Extraction(spark, _build_topic(args, LISTING_TOPIC), args.out)
    job.run(read_crawl(spark, args.data, reader))


def consume(args: Namespace) -> None:
    """Stream updates from the listing topic into the listing store."""
    spark = build_session()
    topic = _build_topic(args, LISTING_TOPIC)
    if args.cassandra:
        target = CassandraStore(spark, args.cassandra, args.table)
    else:
        target = open_store(spark, f"{args.out}/store", args.table)
    consumer.Consumer(spark, target, args.out, topic).run(
        topic.stream(spark), args.position, _build_stop_condition(args)
    )


def compact(args: Namespace) -> None:
    """Compact the listing store by removing superseded rows. Run only while no consumer is active."""
    CatalogStore(build_session(), f"{args.out}/store", args.table).compact()


def feed_users(args: Namespace) -> None:
    """Publish user records from the landed profile responses."""
    responses = stream_table(
        build_session(), args.data, "user_responses", args.out, batches=1
    )
    live_users.feed_users(
        responses, _build_topic(args, USER_TOPIC), args.out, _build_stop_condition(args)
    )


def import_snapshots(args: Namespace) -> None:
    """Import a folder of JSON snapshots for one location into the ``snapshot_files`` input table."""
    import_snapshot_files(
        build_session(),
        args.folder,
        args.location_id,
        table_path(args.data, "snapshot_files"),
    )


def _build_parser() -> argparse.ArgumentParser:
    data, out, topic, table, stop, model = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    out.add_argument(
        "--out",
        required=True,
        help="folder of the job's output and progress; reuse it to continue",
    )
    table.add_argument(
        "--table",
        default=STORE_TABLE,
        help="namespace and name of the store (default: %(default)s)",
    )
    topic_group = topic.add_mutually_exclusive_group()
    topic_group.add_argument(
        "--topics", help="folder of the topics (default: OUT/topics)"
    )
    topic_group.add_argument(
        "--kafka", metavar="SERVERS", help="use Kafka topics on these brokers"
    )
    stop_group = stop.add_mutually_exclusive_group()
    stop_group.add_argument(
        "--follow",
        action="store_true",
        help="keep streaming instead of stopping when caught up",
    )
    stop_group.add_argument("--seconds", type=float, help="stream for this long")
    stop_group.add_argument(
        "--batches", type=int, help="stop the stream after this many batches"
    )
    model.add_argument("--model-url", help="address of a hosted language model")
    model.add_argument(
        "--key-variable",
        help="environment variable on the executors that holds the model's key",
    )
    model.add_argument(
        "--key-header",
        default=HttpModelClient.key_header,
        help="HTTP header that carries the key",
    )
    model.add_argument(
        "--concurrency",
        type=int,
        default=DEFAULT_CONCURRENCY,
        help="model calls under way at once",
    )

    parser = argparse.ArgumentParser(
        prog="hearthline", description="Property-listing jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        action: Callable[[Namespace], None],
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, parents=list(parents), help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("jobs", list_jobs)
    run_parser = add_command("run", run_job, data, table, stop, model)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--out",
        help="folder for what the job saves (default: a new one in spark.checkpoint.dir)",
    )
    run_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    extract_parser = add_command("extract", extract, data, out, topic, model)
    extract_parser.add_argument(
        "--rules",
        action="store_true",
        help="read attributes by rules, not from recorded replies",
    )
    consume_parser = add_command("consume", consume, out, topic, table, stop)
    consume_parser.add_argument(
        "--cassandra",
        metavar="CATALOG",
        help="store in Cassandra, through this Spark catalog",
    )
    consume_parser.add_argument(
        "--position",
        default=consumer.MAIN_CHECKPOINT,
        help="saved position; a new name replays all",
    )
    add_command("compact", compact, out, table)
    add_command("feed-users", feed_users, data, out, topic, stop)
    import_parser = add_command("import-snapshots", import_snapshots, data)
    import_parser.add_argument("folder")
    import_parser.add_argument("--location-id", type=int, required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hearthline").setLevel(logging.INFO)
    args.action(args)
