"""Order histories and published changes, whatever the order of messages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketstar.schemas import ORDER_TOPIC
from marketstar.sources.topics import subscribe_records
from marketstar.streaming.history import ORDER_STATUS_HISTORY_SQL, keep_status_history, status_history
from tests.support import assert_matches_sql


@pytest.mark.parametrize("descending", [False, True])
def test_history_does_not_depend_on_the_order_of_messages(spark, odd_dir, duck_odd, tmp_path, descending):
    topic, root, time = f"{tmp_path}/topic", f"{tmp_path}/history", F.col("timestamp")
    rows = spark.read.parquet(f"{odd_dir}/order_topic.parquet").repartitionByRange(3, time.desc() if descending else time)
    rows.write.parquet(topic)
    for _ in range(2):  # the second run finds nothing new
        keep_status_history(subscribe_records(spark, topic, [ORDER_TOPIC], max_files_per_trigger=1), root, every=None, compact_every=2)
        assert_matches_sql(status_history(spark, root), duck_odd, ORDER_STATUS_HISTORY_SQL)
