"""Stored summaries, loads and merged indices, each over several runs."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shoplake.context import job_dir, read_table
from shoplake.plans import telemetry
from shoplake.sources import loads
from shoplake.streaming import compaction

EVENTS = "event_id long, ts timestamp, name string, metric_type string, value double, sample_rate double"


def _tables(folder, **tables):
    """Add a file with the given rows to each of these tables of a folder."""
    for name, rows in tables.items():
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


def _check_trends(rows, events):
    spans = {}
    for series, ts, value in events:
        for span, start in (("hour", ts.replace(minute=0, second=0, microsecond=0)), ("day", ts.replace(hour=0, minute=0, second=0, microsecond=0))):
            spans.setdefault((*series, span, start), []).append(value)
    assert {(r.name, r.labels, r.span, r.span_start) for r in rows} == set(spans) and len(rows) == len(spans)
    for r in rows:
        values = sorted(spans[r.name, r.labels, r.span, r.span_start])
        assert r["count"] == len(values) and math.isclose(r.sum, math.fsum(values), rel_tol=1e-9, abs_tol=1e-6)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            need = math.ceil(q * len(values))
            low, high = values.index(got) + 1, len(values) - values[::-1].index(got)
            assert low - len(values) / 100 <= need <= high + len(values) / 100


def test_merged_indices_hold_each_document_once(spark, data_dir, scratch_dir, monkeypatch):
    messages = read_table(spark, f"{data_dir}/odd", "telemetry_messages")
    late = F.pmod(F.col("offset"), F.lit(5)) == 0
    base = _tables(scratch_dir, telemetry_messages=messages.where(~late))
    root = job_dir(spark, base, "compact_indices")

    def check(rows, sent):
        expected = telemetry.telemetry.index_rows(telemetry.telemetry.json_topic_scan(sent))
        held = compaction.read_indices(spark, root).drop("file", "file_bytes")
        assert held.exceptAll(expected.select(held.columns)).isEmpty() and held.count() == expected.count()
        assert {r.index_name: r.documents for r in rows} == {r.index_name: r["count"] for r in expected.groupBy("index_name").count().collect()}
        assert any(r.closed for r in rows) and not all(r.closed for r in rows)
        assert all(r.files == 1 for r in rows if r.closed)

    check(compaction.compact_indices(spark, base).collect(), messages.where(~late))
    before = compaction.current_indices(spark, root)
    compaction.compact_indices(spark, base)
    assert compaction.current_indices(spark, root) == before  # nothing new, nothing rewritten

    _tables(scratch_dir, telemetry_messages=messages.where(late))

    def cut_off(*_):
        raise RuntimeError("made to fail between the merged files and their entry")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(compaction, "_enter", cut_off)
        compaction.compact_indices(spark, base)
    assert compaction.read_indices(spark, root).count() == messages.count()
    check(compaction.compact_indices(spark, base).collect(), messages)
    merged = [x for name, x in compaction.current_indices(spark, root).items() if x.folder and x.version == 2]
    assert merged and not any(x.small for x in merged)


def test_large_indices_get_several_files(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    rows = compaction.compact_indices(spark, base).collect()
    root = job_dir(spark, base, "compact_indices")
    largest = max(rows, key=lambda r: r.documents * (not r.closed))
    before = compaction.read_indices(spark, root).groupBy("index_name").count().collect()
    compaction.merge_indices(spark, root, {largest.index_name}, file_bytes=2000)
    after = compaction.read_indices(spark, root)
    assert sorted(after.groupBy("index_name").count().collect()) == sorted(before)
    assert after.where(F.col("index_name") == largest.index_name).select("file").distinct().count() > 1
