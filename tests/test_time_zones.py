"""Day boundaries and dates do not depend on the session time zone."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake.plans import commerce, telemetry

JOBS = [commerce.clean_orders, telemetry.index_daily_counts, telemetry.late_telemetry_report,
        telemetry.host_cpu_percentiles_approx, telemetry.json_topic_scan]


def utc_rows(df, zone):
    cols = [
        F.date_format(F.to_utc_timestamp(F.col(c), zone), "yyyy-MM-dd HH:mm:ss.SSS").alias(c) if t == "timestamp" else F.col(c)
        for c, t in df.dtypes
    ]
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_results_in_another_zone(spark, data_dir, job):
    base = f"{data_dir}/sf0.01"
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert utc_rows(job(spark, base), "UTC") == utc_rows(job(other, base), "America/Los_Angeles")
