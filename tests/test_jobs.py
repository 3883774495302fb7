"""Entry points: the reports command prints both reports; the publisher repeats on request."""

from __future__ import annotations

from marketstar import jobs
from marketstar.sources.store import read_table_at
from marketstar.sources.topics import read_published


def test_reports_command_prints_both_reports_uncut(spark, data_root, capsys):
    jobs.main(["reports", f"{data_root}/odd", "--rows", "3"])
    out = capsys.readouterr().out
    assert "customer_share_by_city" in out and "payment_type_counts" in out
    assert "|customer_city" in out and "|payment_type" in out
    assert "..." not in out  # cells are never cut


def test_publisher_repeats_and_appends(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    root = str(tmp_path / "publish")
    orders = spark.read.parquet(f"{folder}/market_orders.parquet").count()
    assert jobs.publisher(spark, folder, root, every_seconds=0.1, runs=2) == 2
    published = read_published(spark, f"{root}/topics")
    assert published.count() == 2 * orders  # a second run publishes every order again
    assert read_table_at(spark, f"{root}/snapshot").count() == orders  # the snapshot is replaced


def test_landing_publisher_publishes_each_file_once(spark, tmp_path):
    from marketstar.schemas import ORDER_FIELDS

    landing = tmp_path / "landing"
    landing.mkdir()
    # made-up order rows landed as a headered export file
    (landing / "orders-001.csv").write_text(",".join(ORDER_FIELDS) + "\no1,c1,created,2025-01-01 10:00:00,,,,\n")
    root = str(tmp_path / "root")
    jobs.landing_publisher(spark, str(landing), root, every=None)
    jobs.landing_publisher(spark, str(landing), root, every=None)
    assert [r.key for r in read_published(spark, f"{root}/topics").collect()] == ["o1"]
