import os

import pytest
from pyspark.sql import functions as F

from shoplake.functions.messages import json_messages
from shoplake.operators import exposition
from shoplake.sources.files import latest_generation_file, read_scrape_files


def test_scrape_files_read_whole(spark, scratch_dir):
    pages = {"a.prom": "# made-up page\njobs 1\njobs{x=\"y\"} 2\n", "b.prom": "jobs 3\r\n"}
    for name, text in pages.items():
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write(text)
    scrapes = read_scrape_files(spark, scratch_dir)
    assert scrapes.count() == 2
    samples = exposition.metric_samples(exposition.scrape_lines(scrapes), ["jobs"]).collect()
    assert sorted(r.value for r in samples) == [1.0, 2.0, 3.0]
    again = read_scrape_files(spark, scratch_dir).select("scrape_id").collect()
    assert sorted(again) == sorted(scrapes.select("scrape_id").collect())


def test_latest_generation_file_by_number(spark, scratch_dir):
    for name in ["orders_g2.csv", "orders_g9.csv", "orders_g10.csv", "notes.txt", "orders_backup.csv"]:
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write("order_id\n")
    row = latest_generation_file(spark, scratch_dir, "orders").first()
    assert row.generation == 10 and row.path.endswith("orders_g10.csv")
    with pytest.raises(Exception):
        latest_generation_file(spark, scratch_dir, "payments").collect()


def test_json_messages(spark):
    docs = spark.createDataFrame([(1, "a")], "n int, s string")
    msg = json_messages(docs, "statsd-metrics", F.struct("n", "s")).first()
    assert msg.topic == "statsd-metrics" and msg.key is None and bytes(msg.value) == b'{"n":1,"s":"a"}'
