"""The library's entry points: reports, publisher, ingest and warehouse build.

Each entry point is a function taking a session and paths, and a command of
``python -m marketstar``:

* ``reports DATASET``: customer share per city and payment-type counts, each printed
  (first 20 rows in report order, cells never cut);
* ``publish DATASET ROOT [--every SECONDS] [--kafka SERVERS]``: replace the order
  snapshot with the export and publish every order on topic ``order``, under ROOT or on
  a Kafka cluster; with ``--every``, again after each interval until stopped;
* ``publish-landing LANDING ROOT [--every INTERVAL]``: keep topic ``order`` fed from
  new files of a landing folder (each file once);
* ``ingest TOPICS ROOT [--every INTERVAL]``: store order id, customer id and status of
  every valid ``order`` message, quarantine the rest, one micro-batch per interval
  (30 seconds by default) until stopped;
* ``state TOPICS ROOT [--counts] [--compact-every N]``: keep each order's current
  state (and, with ``--counts``, live order counts per status) from topic ``order``;
* ``warehouse DATASET ROOT``: build the star schema and write its six tables.

Every output lands under ROOT (a folder the whole cluster shares); stream checkpoints
live there too, so a restarted job resumes where it stopped.
"""

from __future__ import annotations

import argparse
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketstar.plans.messages import publish_orders
from marketstar.plans.reports import run_customer_share_by_city, run_payment_type_counts
from marketstar.plans.star import run_build_star_warehouse
from marketstar.schemas import ORDER_TOPIC, TOPIC_LOG_TABLE
from marketstar.session import build_session, work_dir
from marketstar.sources.exports import read_export, table_files
from marketstar.sources.topics import read_published, subscribe_kafka, subscribe_records
from marketstar.streaming.ingest import STORED_ORDER_FIELDS, ingest_orders, read_accepted
from marketstar.streaming.publish import publish_landed_orders
from marketstar.streaming.state import track_order_state, upsert_order_state

REPORTS = {
    "customer_share_by_city": run_customer_share_by_city,
    "payment_type_counts": run_payment_type_counts,
}


# ------------------------------------------------------------------- reports


def reports(
    spark: SparkSession, dataset_dir: str, names: Sequence[str] | None = None, rows: int = 20
) -> dict[str, DataFrame]:
    """Reports entry point: build the named reports, print each one's first ``rows`` rows.

    Cells are printed whole (never cut). Returns the report DataFrames by name.
    """
    results = {}
    for name in names or list(REPORTS):
        report = REPORTS[name](spark, dataset_dir)
        print(name)
        report.show(rows, truncate=False)
        results[name] = report
    return results


def customer_share_report(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Customer share per city, run (and printed) through the reports entry point."""
    return reports(spark, dataset_dir, ["customer_share_by_city"])["customer_share_by_city"]


def payment_type_report(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Payment-type counts, run (and printed) through the reports entry point."""
    return reports(spark, dataset_dir, ["payment_type_counts"])["payment_type_counts"]


# ----------------------------------------------------------------- publisher


def publisher(
    spark: SparkSession,
    dataset_dir: str,
    root: str,
    every_seconds: float | None = None,
    runs: int | None = 1,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> int:
    """Publisher entry point: snapshot the order export and publish every order.

    Each run replaces ``root/snapshot`` and appends the messages to ``root/topics``
    (or to Kafka with ``fmt='kafka'`` and its options). With ``every_seconds`` the run
    repeats after each interval, ``runs`` times (``None``: until stopped). Returns the
    number of runs done.
    """
    done = 0
    while True:
        started = time.monotonic()
        orders = read_export(spark, dataset_dir, "market_orders")
        publish_orders(orders, f"{root}/snapshot", f"{root}/topics", fmt, options)
        done += 1
        if every_seconds is None or (runs is not None and done >= runs):
            return done
        time.sleep(max(0.0, every_seconds - (time.monotonic() - started)))


def publish_order_messages(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """One publisher run into a fresh folder; returns the messages it published."""
    root = work_dir(spark, "publish-orders")
    publisher(spark, dataset_dir, root)
    return read_published(spark, f"{root}/topics")


def landing_publisher(
    spark: SparkSession, landing: str, root: str, every: str | None = "15 minutes"
) -> None:
    """Keep topic ``order`` under ``root/topics`` fed from new files of ``landing``."""
    query = publish_landed_orders(spark, landing, f"{root}/topics", f"{root}/checkpoints/publish", every)
    if every is not None:
        query.awaitTermination()


# -------------------------------------------------------------------- ingest


def order_topic_stream(
    spark: SparkSession,
    topics: str,
    kafka_servers: str | None = None,
    glob: str | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """Stream of topic ``order`` records from Kafka or a folder of stored records.

    ``batch_limit`` bounds each micro-batch, so a backlog is worked off in batches of
    predictable size: at most that many offsets per Kafka batch
    (``maxOffsetsPerTrigger``), or that many files per batch of a file topic.
    """
    if kafka_servers:
        options = {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else None
        return subscribe_kafka(spark, kafka_servers, [ORDER_TOPIC], starting_offsets="earliest", options=options)
    return subscribe_records(spark, topics, [ORDER_TOPIC], glob=glob, max_files_per_trigger=batch_limit)


def ingest(
    spark: SparkSession,
    topics: str,
    root: str,
    every: str | None = "30 seconds",
    kafka_servers: str | None = None,
    glob: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Ingest entry point: consume topic ``order`` into ``root/store``.

    ``topics`` is a folder of stored topic records (``glob`` picks its files), or is
    ignored when ``kafka_servers`` names a Kafka cluster. With ``every`` (default 30
    seconds) a micro-batch runs per interval until the query is stopped; with ``None``
    the available records are drained and the call returns. ``batch_limit`` bounds
    each micro-batch (see :func:`order_topic_stream`).
    """
    records = order_topic_stream(spark, topics, kafka_servers, glob, batch_limit)
    query = ingest_orders(records, f"{root}/store", f"{root}/checkpoints/ingest", every)
    if every is not None:
        query.awaitTermination()


def ingest_order_stream(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Drain the order topic of a dataset folder through the ingest entry point."""
    root = work_dir(spark, "order-ingest")
    ingest(spark, table_files(dataset_dir, TOPIC_LOG_TABLE), root, every=None)
    schema = ", ".join(f"{f} string" for f in ["outcome", *STORED_ORDER_FIELDS])
    return read_accepted(spark, f"{root}/store", STORED_ORDER_FIELDS, schema)


def order_state(
    spark: SparkSession,
    topics: str,
    root: str,
    every: str | None = "30 seconds",
    counts: bool = False,
    compact_every: int | None = None,
    kafka_servers: str | None = None,
    glob: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Order state entry point: keep each order's current state under ``root/state``.

    With ``counts``, live order counts per status are kept under ``root/counts`` too.
    With ``compact_every``, the state is snapshotted after every that many batches;
    ``batch_limit`` bounds each micro-batch (see :func:`order_topic_stream`). Runs until
    stopped, or drains the available records when ``every`` is None.
    """
    records = order_topic_stream(spark, topics, kafka_servers, glob, batch_limit)
    start_state = track_order_state if counts else upsert_order_state
    upsert, quarantine = start_state(records, root, every, compact_every)
    if every is not None:
        # Either query failing ends the job.
        spark.streams.awaitAnyTermination()


# ----------------------------------------------------------------------- CLI


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketstar", description=__doc__.split("\n\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    c = commands.add_parser("reports", help="print the customer-share and payment-type reports")
    c.add_argument("dataset")
    c.add_argument("--rows", type=int, default=20)
    c = commands.add_parser("publish", help="snapshot the order export and publish every order")
    c.add_argument("dataset")
    c.add_argument("root")
    c.add_argument("--every", type=float, default=None, help="seconds between runs; repeat until stopped")
    c.add_argument("--kafka", default=None, help="Kafka bootstrap servers")
    c = commands.add_parser("publish-landing", help="publish new files of a landing folder")
    c.add_argument("landing")
    c.add_argument("root")
    c.add_argument("--every", default="15 minutes")
    c = commands.add_parser("ingest", help="consume topic order into a store")
    c.add_argument("topics")
    c.add_argument("root")
    c.add_argument("--every", default="30 seconds")
    c.add_argument("--kafka", default=None, help="Kafka bootstrap servers")
    c.add_argument("--glob", default=None, help="file name pattern of the stored topic records")
    c.add_argument("--batch-limit", type=int, default=None, help="offsets (Kafka) or files per micro-batch")
    c = commands.add_parser("state", help="keep each order's current state from topic order")
    c.add_argument("topics")
    c.add_argument("root")
    c.add_argument("--every", default="30 seconds")
    c.add_argument("--counts", action="store_true", help="also keep live order counts per status")
    c.add_argument("--compact-every", type=int, default=None, help="snapshot the state every N batches")
    c.add_argument("--kafka", default=None, help="Kafka bootstrap servers")
    c.add_argument("--glob", default=None, help="file name pattern of the stored topic records")
    c.add_argument("--batch-limit", type=int, default=None, help="offsets (Kafka) or files per micro-batch")
    c = commands.add_parser("warehouse", help="build and write the star schema")
    c.add_argument("dataset")
    c.add_argument("root")
    args = parser.parse_args(argv)

    spark = build_session(f"marketstar-{args.command}")
    if args.command == "reports":
        reports(spark, args.dataset, rows=args.rows)
    elif args.command == "publish":
        target = ("kafka", {"kafka.bootstrap.servers": args.kafka}) if args.kafka else ("parquet", None)
        publisher(spark, args.dataset, args.root, args.every, None if args.every else 1, *target)
    elif args.command == "publish-landing":
        landing_publisher(spark, args.landing, args.root, args.every)
    elif args.command == "ingest":
        ingest(spark, args.topics, args.root, args.every, args.kafka, args.glob, args.batch_limit)
    elif args.command == "state":
        order_state(
            spark, args.topics, args.root, args.every, args.counts, args.compact_every, args.kafka, args.glob, args.batch_limit
        )
    elif args.command == "warehouse":
        run_build_star_warehouse(spark, args.dataset, args.root).show(truncate=False)
