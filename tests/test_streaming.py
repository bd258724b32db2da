"""Streaming jobs over input split into several files and micro-batches,
with a restart from the checkpoint part way through."""

import os

import pytest
from pyspark.sql import functions as F

from venuelens.operators import staging
from venuelens.plans import refresh
from venuelens.sources import sinks
from venuelens.sources.tables import read_table
from venuelens.streaming import jobs as streaming

COLS = ["run_id", "cell_seq", "page_offset", "pos", "id", "name", "rating", "ingestion_timestamp"]


def _split(df, folder, parts, key):
    """Write ``df`` as ``parts`` files (file i holds rows with key bucket i)."""
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(*key), F.lit(parts)) == i).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def test_stream_latest_over_batches_with_restart(spark, sf_medium):
    run = sinks.new_run_dir(spark, "test-stream-latest")
    raw = read_table(spark, sf_medium, "raw_listings")
    staged_in = os.path.join(run, "staged")
    _split(raw, staged_in, 4, ["ingest_seq"])
    live = os.path.join(run, "live")
    table, ckpt = os.path.join(run, "current"), os.path.join(run, "ckpt")
    for i in (3, 1):
        spark.read.parquet(os.path.join(staged_in, f"part{i}")).write.parquet(os.path.join(live, f"part{i}"))
    streaming.stream_latest_listings(spark, live, "*.parquet", table, ckpt, max_files=1).count()
    for i in (0, 2):
        spark.read.parquet(os.path.join(staged_in, f"part{i}")).write.parquet(os.path.join(live, f"part{i}"))
    got = streaming.stream_latest_listings(spark, live, "*.parquet", table, ckpt, max_files=1)
    cols = ["id", "name", "city", "city_raw", "ingestion_timestamp", "is_closed", "rating"]
    exp = staging.stage_listings(raw)
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in exp.select(*cols).collect())


def test_stop_in_mid_write_keeps_stored_listings(spark, sf_small, monkeypatch):
    raw = read_table(spark, sf_small, "raw_listings")
    older, newer = (raw.where(F.pmod("ingest_seq", F.lit(2)) == i) for i in (0, 1))
    store = sinks.new_run_dir(spark, "test-stop")
    held = lambda: sorted((r.id, r.ingest_seq) for r in refresh.read_store(spark, store, "current").collect())
    streaming.upsert_latest(spark, older, store)
    before = held()

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(sinks, "append_table", stop)
        streaming.upsert_latest(spark, newer, store)
    assert held() == before
    streaming.upsert_latest(spark, newer, store)
    assert held() == sorted((r.id, r.ingest_seq) for r in staging.latest_per_key(staging.drop_null_keys(raw)).collect())
