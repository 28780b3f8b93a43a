import datetime as dt
import json

from shoplake.operators import telemetry

T0 = dt.datetime(2024, 12, 30, 23, 59, 59)
SCHEMA = "topic string, partition int, offset long, timestamp timestamp, value string"


def doc(**extra):
    """A made-up host-metric document for the test."""
    base = {"@timestamp": "2024-12-30T23:59:59Z", "@metadata": {"beat": "metricbeat"}, "host": {"name": "h1"},
            "metricset": {"name": "cpu"}, "system": {"cpu": {"total": {"pct": 0.5}}}}
    base.update(extra)
    return json.dumps(base)


def messages(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_scan_and_expand(spark):
    # Made-up documents, some deliberately malformed.
    rows = [
        ("airflow-system-metrics", 0, 1, T0, doc()),
        ("airflow-system-metrics", 0, 2, T0, doc(message=json.dumps({"host": {"name": "inner"}, "extra": 1}))),
        ("airflow-system-metrics", 0, 3, T0, doc(message="plain text, not JSON")),
        ("airflow-system-metrics", 0, 4, T0, doc(message='{"broken": ')),
        ("kafka-system-metrics", 0, 5, T0, '{"@timestamp": "nope", "host": {"name": 7}'),  # truncated
        ("kafka-system-metrics", 0, 6, T0, "[1, 2]"),
        ("kafka-system-metrics", 0, 7, T0, json.dumps({"@timestamp": 5, "host": {"name": 7}})),
        ("airflow-system-metrics", 0, 8, T0, doc(message=None)),
    ]
    scanned = telemetry.json_topic_scan(messages(spark, rows))
    s = {r.offset: r for r in scanned.collect()}
    assert s[1].doc_ok and s[1].event_ts == T0 and (s[1].beat, s[1].host, s[1].metricset) == ("metricbeat", "h1", "cpu")
    assert not s[5].doc_ok and s[5].event_ts is None and not s[6].doc_ok
    assert s[7].doc_ok and s[7].event_ts is None and s[7].host is None
    e = {r.offset: r for r in telemetry.expand_json_message(scanned).collect()}
    assert set(e) == {1, 2, 3, 4, 7, 8}
    assert e[1].message_error is False and json.loads(e[1].doc) == json.loads(doc())
    merged = json.loads(e[2].doc)
    assert merged["host"] == {"name": "inner"} and merged["extra"] == 1 and "message" in merged
    assert e[2].host == "inner" and e[2].message_error is False
    assert e[3].message_error is True and e[4].message_error is True and e[3].host == "h1"
    assert e[8].message_error is False and json.loads(e[8].doc) == json.loads(doc(message=None))  # JSON null is no message
    idx = {r.offset: r for r in telemetry.index_rows(scanned).collect()}
    assert idx[1].index_name == "airflow-metrics-2024.12.30"
    assert idx[5].index_name == "kafka-metrics-2024.12.30" and idx[5].message_error and idx[5].doc.startswith('{"@timestamp"')


def test_drop_foreign_events(spark):
    rows = [
        ("airflow-system-metrics", 0, 1, T0, doc()),
        ("airflow-system-metrics", 0, 2, T0, doc(**{"@metadata": {"beat": "other"}})),  # host matches
        ("airflow-system-metrics", 0, 3, T0, doc(host={"name": "elsewhere"})),  # beat matches
        ("airflow-system-metrics", 0, 4, T0, doc(**{"@metadata": {"beat": "other"}}, host={"name": "x"})),
        ("airflow-system-metrics", 0, 5, T0, doc(**{"@metadata": {}}, host={})),  # both missing
        ("kafka-system-metrics", 0, 6, T0, doc()),
    ]
    expanded = telemetry.expand_json_message(telemetry.json_topic_scan(messages(spark, rows)))
    kept = sorted(r.offset for r in telemetry.drop_foreign_events(expanded, "metricbeat", "h1").collect())
    assert kept == [1, 2, 3]


def test_cpu_late_and_counts(spark):
    rows = [
        ("airflow-system-metrics", 0, 1, T0 + dt.timedelta(minutes=11), doc()),
        ("airflow-system-metrics", 0, 1, T0 + dt.timedelta(minutes=11), doc()),  # delivered twice
        ("airflow-system-metrics", 0, 2, T0, doc(system={"cpu": {"total": {"pct": 0.9}}})),
        ("airflow-system-metrics", 0, 3, T0, doc(system={"cpu": {"total": {"pct": "0.9"}}})),  # not a number
        ("statsd-metrics", 0, 4, T0, json.dumps({"m": []})),
    ]
    scanned = telemetry.json_topic_scan(messages(spark, rows))
    expanded = telemetry.expand_json_message(scanned)
    p = telemetry.host_cpu_percentiles_approx(telemetry.cpu_samples(expanded)).collect()
    assert len(p) == 1 and p[0].samples == 2 and p[0].p50 == 0.5 and p[0].p95 == 0.9
    rep = telemetry.late_report(expanded).collect()
    assert [(r.topic, r.arrival_day, r.late_docs, r.max_delay_s) for r in rep] == [
        ("airflow-system-metrics", dt.date(2024, 12, 31), 1, 660)
    ]
    counts = {r.index_name: r for r in telemetry.index_daily_counts(telemetry.index_rows(scanned)).collect()}
    a = counts["airflow-metrics-2024.12.30"]
    assert (a.docs, a.distinct_docs, a.hosts, a.flagged) == (4, 3, 1, 0)
    assert "statsd-metrics-2024.12.30" in counts


def test_top_processes(spark):
    rows = []
    for pid in range(1, 9):
        rows.append(("h", T0, pid, f"p{pid}", float(pid % 3) if pid != 8 else None, 100 - pid))
    rows.append(rows[0])  # an identical row counts once
    rows.append(("h", T0, 50, "big", 0.0, 1000))
    df = spark.createDataFrame(rows, "host string, ts timestamp, pid long, process_name string, cpu_pct double, memory_bytes long")
    out = {r.pid: (r.cpu_rank, r.memory_rank) for r in telemetry.top_processes(df, n=2).collect()}
    # cpu: 2 and 5 have 2.0 (pid order), null cpu ranks last; memory: big first, then pid 1.
    assert out == {2: (1, 3), 5: (2, 6), 50: (8, 1), 1: (3, 2)}


def test_event_times_are_full_and_utc(spark):
    # Made-up documents with times in several forms.
    times = {"2024-12-30T23:59:59Z": T0, "2024-12-30T23:59:59": T0, "2024-12-31T01:59:59+02:00": T0,
             "2024-12-30T23:59:59.000Z": T0, "12:30": None, "2025": None, "2024-12-32T00:00:00Z": None, "": None}
    rows = [("airflow-system-metrics", 0, i, T0, doc(**{"@timestamp": t})) for i, t in enumerate(times)]
    rows.append(("airflow-system-metrics", 0, 99, T0, '{"host": {"name": "a"}, "host": {"name": "b"}}'))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", session)
            scanned = telemetry.json_topic_scan(messages(spark, rows)).selectExpr("offset", "doc_ok", "host", "unix_seconds(event_ts) AS s")
            got = {r.offset: r for r in scanned.collect()}
            expected = int(dt.datetime(2024, 12, 30, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp())
            assert [got[i].s for i in range(len(times))] == [t and expected for t in times.values()]
            assert got[99].doc_ok and got[99].host == "b"  # of a repeated key the last value counts
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
