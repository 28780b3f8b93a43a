"""Jobs in which one stream feeds the next."""

import pytest
from pyspark.sql import functions as F

from shoplake.context import read_table
from shoplake.operators import exposition
from shoplake.plans import telemetry
from shoplake.streaming import telemetry as streams
from shoplake.streaming.sinks import drain


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_and_samples_add_up_after_a_restart(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    first = streams.scrapes_to_index(spark, base).collect()
    assert sum(r.documents for r in first) == read_table(spark, base, "metric_scrapes").count()
    assert sum(r.samples for r in first) == telemetry.metric_samples(spark, base).count()
    assert sorted(streams.scrapes_to_index(spark, base).collect()) == sorted(first)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshots_of_single_pages_equal_grouped_ones(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    pages = exposition.page_snapshots(read_table(spark, base, "metric_scrapes")).select("scrape_id", "ts", "snapshot")
    assert pages.exceptAll(telemetry.metric_snapshot_json(spark, base)).isEmpty() and not pages.isEmpty()


def test_a_failing_stream_stops_the_others(spark, scratch_dir):
    spark.range(5).write.parquet(f"{scratch_dir}/rows")

    def start(column, name):
        rows = spark.readStream.schema("id long").parquet(f"{scratch_dir}/rows").select(column)
        return rows.writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/{name}").start()

    queries = [start(F.raise_error(F.lit("made up for the test")).cast("string").alias("x"), "bad"), start(F.col("id"), "good")]
    with pytest.raises(Exception, match="made up for the test"):
        drain(queries)
    assert not any(q.isActive for q in queries)
