"""Tables that come as folders of part files give a stream the same rows as single files."""

from __future__ import annotations

import pytest
from marketstar.plans import documents, refresh
from marketstar.streaming import history, live, matching
from tests.support import TABLES, assert_matches_sql

QUERIES = [
    (live.run_live_customer_share_by_city, live.LIVE_CUSTOMER_SHARE_BY_CITY_SQL),
    (live.run_live_payment_type_counts, live.LIVE_PAYMENT_TYPE_COUNTS_SQL),
    (live.run_orders_per_hour_stream, live.ORDERS_PER_HOUR_STREAM_SQL),
    (matching.run_live_payment_match, matching.LIVE_PAYMENT_MATCH_SQL),
    (documents.run_export_message_differences, documents.EXPORT_MESSAGE_DIFFERENCES_SQL),
    (refresh.run_refresh_order_fact, refresh.REFRESH_ORDER_FACT_SQL),
    (history.run_order_status_history, history.ORDER_STATUS_HISTORY_SQL),
]


@pytest.fixture(scope="module")
def parts_dir(spark, odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("parts")
    for name in TABLES:
        spark.read.parquet(f"{odd_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(("run", "sql"), QUERIES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_streams_read_all_part_files(spark, parts_dir, duck_odd, run, sql):
    assert_matches_sql(run(spark, parts_dir), duck_odd, sql)
