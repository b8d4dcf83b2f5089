import time
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.builders import column, write_tables
from tillmark.sources.schemas import SALES
from tillmark.streaming import feed


def test_corrupt_file_is_quarantined(spark, tmp_path):
    feed_rows = generate_edge_case_tables()["sales_feed"]
    data_dir = write_tables(tmp_path / "in", sales_feed=feed_rows)
    valid_file = next((tmp_path / "in").glob("*/*.parquet"))
    # Simulate a corrupt file with a truncated copy.
    valid_file.with_name("cut.parquet").write_bytes(valid_file.read_bytes()[:200])
    audit_df = feed.stream_feed_ingest(spark, data_dir, tmp_path / "out")
    assert sum(sum(row[1:5]) for row in audit_df.collect()) == len(feed_rows)
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/{feed.QUARANTINE_TABLE}")
    (path,) = column(
        quarantine_df.filter(quarantine_df.outcome == feed.UNREADABLE_FILE), "file_name"
    )
    assert path.endswith("/cut.parquet")
