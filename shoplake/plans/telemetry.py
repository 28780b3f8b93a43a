"""Telemetry jobs over a folder of tables, as functions of (spark, base folder)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.context import job_dir, read_table, spread, stored
from shoplake.operators import exposition, statsd, telemetry

DEFAULT_EXPECTED_HOST = "af-node-01"


def _mapped(spark: SparkSession, base: str) -> DataFrame:
    rules = statsd.load_rules(read_table(spark, base, "statsd_rules"))
    return statsd.map_events(spread(read_table(spark, base, "statsd_events")), rules)


def statsd_rule_map(spark: SparkSession, base: str) -> DataFrame:
    return _mapped(spark, base)


def counter_totals(spark: SparkSession, base: str) -> DataFrame:
    return statsd.counter_totals(_mapped(spark, base))


def gauge_latest(spark: SparkSession, base: str) -> DataFrame:
    return statsd.gauge_latest(_mapped(spark, base))


def timer_summary(spark: SparkSession, base: str) -> DataFrame:
    mapped = _mapped(spark, base).where(F.col("metric_type") == "observer").select("metric_type", "name", "labels", "value")
    return statsd.timer_summary(stored(mapped, job_dir(spark, base, "timer_summary", uuid.uuid4().hex)))


def slow_task_runs(spark: SparkSession, base: str, days: int = 7, quantile: float = 0.99) -> DataFrame:
    """Task runs that took longer than nearly all runs of the same task in the week before."""
    rules = statsd.load_rules(read_table(spark, base, "statsd_rules"))
    runs = statsd.metric_events(spread(read_table(spark, base, "statsd_events")), rules, "observer", statsd.TASK_DURATION)
    return statsd.slow_runs(stored(runs, job_dir(spark, base, "task_runs", uuid.uuid4().hex)), days, quantile)


def timer_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return statsd.timer_quantiles_approx(_mapped(spark, base))


def statsd_exposition(spark: SparkSession, base: str) -> DataFrame:
    return statsd.exposition(_mapped(spark, base))


def scheduler_outages(spark: SparkSession, base: str) -> DataFrame:
    rules = statsd.load_rules(read_table(spark, base, "statsd_rules"))
    events = read_table(spark, base, "statsd_events")
    latest = events.agg(F.max("ts")).first()[0]
    return statsd.heartbeat_gaps(statsd.metric_events(events, rules, "counter", statsd.SCHEDULER_HEARTBEAT), latest)


def unmatched_statsd_names(spark: SparkSession, base: str) -> DataFrame:
    rules = statsd.load_rules(read_table(spark, base, "statsd_rules"))
    return statsd.unmatched_names(read_table(spark, base, "statsd_events"), rules)


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return exposition.scrape_lines(spread(read_table(spark, base, "metric_scrapes")))


def scrape_lines(spark: SparkSession, base: str) -> DataFrame:
    return _lines(spark, base)


def metric_samples(spark: SparkSession, base: str) -> DataFrame:
    return exposition.metric_samples(_lines(spark, base))


def scrape_rejects(spark: SparkSession, base: str) -> DataFrame:
    return exposition.scrape_rejects(_lines(spark, base))


def metrics_by_name(spark: SparkSession, base: str) -> DataFrame:
    return exposition.metrics_by_name(metric_samples(spark, base))


def metric_snapshot_json(spark: SparkSession, base: str) -> DataFrame:
    scrapes = read_table(spark, base, "metric_scrapes")
    return exposition.snapshots(scrapes, metrics_by_name(spark, base))


def task_outcomes_latest(spark: SparkSession, base: str) -> DataFrame:
    return exposition.task_outcomes_latest(metric_samples(spark, base))


def task_report_daily(spark: SparkSession, base: str) -> DataFrame:
    return exposition.task_report_daily(metric_samples(spark, base))


def _scanned(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.json_topic_scan(spread(read_table(spark, base, "telemetry_messages")))


def json_topic_scan(spark: SparkSession, base: str) -> DataFrame:
    return _scanned(spark, base).select(*telemetry.JSON_SCAN_COLUMNS)


def _expanded(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.expand_json_message(_scanned(spark, base))


def expand_json_message(spark: SparkSession, base: str) -> DataFrame:
    return _expanded(spark, base).select(*telemetry.EXPANDED_COLUMNS)


def drop_foreign_events(
    spark: SparkSession, base: str, beat: str = "metricbeat", host: str = DEFAULT_EXPECTED_HOST
) -> DataFrame:
    return telemetry.drop_foreign_events(_expanded(spark, base), beat=beat, host=host)


def index_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.index_daily_counts(telemetry.index_rows(_scanned(spark, base)))


def host_cpu_percentiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.host_cpu_percentiles_approx(telemetry.cpu_samples(_expanded(spark, base)))


def late_telemetry_report(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.late_report(_expanded(spark, base))


def top_processes(spark: SparkSession, base: str) -> DataFrame:
    return telemetry.top_processes(read_table(spark, base, "process_samples"))


# Reference SQL (DuckDB dialect): the rule mapping, then the aggregates over it. NaN is
# tested through its text, since DuckDB's Parquet statistics can prune NaN rows from a filter.
STATSD_RULE_MAP_SQL = """
WITH ev AS (
    SELECT *, row_number() OVER () AS rid,
           CASE metric_type WHEN 'c' THEN 'counter' WHEN 'g' THEN 'gauge' WHEN 'ms' THEN 'observer'
                            WHEN 'h' THEN 'observer' END AS kind
    FROM statsd_events
),
cand AS (
    SELECT ev.rid, r.priority, r.target, r.label_names, string_split(r.pattern, '.') AS ps, string_split(ev.name, '.') AS ns
    FROM ev JOIN statsd_rules r ON r.metric_type = ev.kind
),
hit AS (
    SELECT rid, target, label_names, ps, ns, row_number() OVER (PARTITION BY rid ORDER BY priority) AS rk
    FROM cand
    WHERE len(ps) = len(ns)
      AND list_bool_and(list_transform(range(1, len(ps) + 1), lambda i: (ps[i] = '*' AND ns[i] <> '') OR ps[i] = ns[i]))
),
labelled AS (
    SELECT rid, target, label_names,
           list_filter(list_transform(range(1, len(ps) + 1), lambda i: CASE WHEN ps[i] = '*' THEN ns[i] END), lambda x: x IS NOT NULL) AS vals
    FROM hit WHERE rk = 1
)
SELECT ev.event_id, ev.ts, ev.kind AS metric_type,
       coalesce(l.target, regexp_replace(ev.name, '[^A-Za-z0-9_]', '_', 'g')) AS name,
       CASE WHEN l.rid IS NULL THEN '' ELSE array_to_string(list_transform(
           list_sort(list_transform(range(1, len(l.label_names) + 1), lambda j: {'k': l.label_names[j], 'v': l.vals[j]})),
           lambda p: p.k || '="' || p.v || '"'), ',') END AS labels,
       ev.value, ev.sample_rate
FROM ev LEFT JOIN labelled l ON l.rid = ev.rid
WHERE ev.kind IS NOT NULL
"""

COUNTER_TOTALS_SQL = f"""
SELECT name, labels, sum(value / coalesce(sample_rate, 1.0)) AS total, count(*) AS events
FROM ({STATSD_RULE_MAP_SQL}) WHERE metric_type = 'counter' AND coalesce(lower(CAST(value AS VARCHAR)), '') <> 'nan'
GROUP BY name, labels
"""

GAUGE_LATEST_SQL = f"""
SELECT name, labels, arg_max_null(value, (ts, event_id)) AS value, max(ts) AS ts, count(*) AS events
FROM ({STATSD_RULE_MAP_SQL}) WHERE metric_type = 'gauge'
GROUP BY name, labels
"""

TIMER_SUMMARY_SQL = f"""
WITH obs AS (
    SELECT name, labels, value FROM ({STATSD_RULE_MAP_SQL})
    WHERE metric_type = 'observer' AND value IS NOT NULL AND coalesce(lower(CAST(value AS VARCHAR)), '') <> 'nan'
),
ranked AS (
    SELECT name, labels, value, row_number() OVER (PARTITION BY name, labels ORDER BY value) AS rn,
           count(*) OVER (PARTITION BY name, labels) AS n
    FROM obs
)
SELECT name, labels, count(*) AS count, sum(value) AS sum,
       max(value) FILTER (WHERE rn = ceil(0.5 * n)) AS p50,
       max(value) FILTER (WHERE rn = ceil(0.9 * n)) AS p90,
       max(value) FILTER (WHERE rn = ceil(0.99 * n)) AS p99
FROM ranked GROUP BY name, labels
"""

SLOW_TASK_RUNS_SQL = f"""
WITH runs AS (
    SELECT DISTINCT ON (event_id) event_id, ts, labels, value, CAST(epoch(date_trunc('day', ts)) / 86400 AS BIGINT) AS day
    FROM ({STATSD_RULE_MAP_SQL})
    WHERE metric_type = 'observer' AND name = 'af_agg_dag_task_duration' AND value IS NOT NULL
          AND lower(CAST(value AS VARCHAR)) <> 'nan'
),
days AS (SELECT DISTINCT labels, day FROM runs),
ranked AS (
    SELECT d.labels, d.day, r.value, row_number() OVER (PARTITION BY d.labels, d.day ORDER BY r.value) AS rn,
           count(*) OVER (PARTITION BY d.labels, d.day) AS n
    FROM days d JOIN runs r ON r.labels = d.labels AND r.day BETWEEN d.day - 7 AND d.day - 1
)
SELECT event_id, ts, labels, runs.value AS duration, ranked.value AS usual_limit, n AS earlier_runs
FROM runs JOIN ranked USING (labels, day) WHERE rn = ceil(0.99 * n) AND runs.value > ranked.value
"""

TOP_PROCESSES_SQL = """
WITH once AS (SELECT DISTINCT host, ts, pid, process_name, cpu_pct, memory_bytes FROM process_samples),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY host, ts ORDER BY cpu_pct DESC NULLS LAST, pid, memory_bytes DESC, process_name) AS cpu_rank,
        row_number() OVER (PARTITION BY host, ts ORDER BY memory_bytes DESC, pid, cpu_pct DESC NULLS LAST, process_name) AS memory_rank
    FROM once
)
SELECT host, ts, pid, process_name, cpu_pct, memory_bytes, CAST(cpu_rank AS INTEGER) AS cpu_rank,
       CAST(memory_rank AS INTEGER) AS memory_rank
FROM ranked WHERE cpu_rank <= 5 OR memory_rank <= 5
"""

UNMATCHED_STATSD_NAMES_SQL = """
WITH typed AS (
    SELECT name, metric_type, count(*) AS events,
           CASE metric_type WHEN 'c' THEN 'counter' WHEN 'g' THEN 'gauge' WHEN 'ms' THEN 'observer'
                            WHEN 'h' THEN 'observer' END AS kind
    FROM statsd_events GROUP BY name, metric_type
),
matched AS (
    SELECT DISTINCT t.name, t.metric_type
    FROM typed t JOIN statsd_rules r ON r.metric_type = t.kind
    WHERE len(string_split(r.pattern, '.')) = len(string_split(t.name, '.'))
      AND list_bool_and(list_transform(range(1, len(string_split(r.pattern, '.')) + 1), lambda i:
          (string_split(r.pattern, '.')[i] = '*' AND string_split(t.name, '.')[i] <> '')
          OR string_split(r.pattern, '.')[i] = string_split(t.name, '.')[i]))
)
SELECT t.name, t.metric_type, t.events,
       CASE WHEN t.kind IS NOT NULL THEN regexp_replace(t.name, '[^A-Za-z0-9_]', '_', 'g') END AS exported_name
FROM typed t ANTI JOIN matched m ON m.name = t.name AND m.metric_type = t.metric_type
"""

STATSD_EXPOSITION_SQL = f"""
SELECT name AS sample_name, labels, 'counter' AS kind, total AS value FROM ({COUNTER_TOTALS_SQL})
UNION ALL
SELECT name, labels, 'gauge', value FROM ({GAUGE_LATEST_SQL})
UNION ALL
SELECT name || '_sum', labels, 'observer', sum(value) FROM ({STATSD_RULE_MAP_SQL})
WHERE metric_type = 'observer' AND value IS NOT NULL AND coalesce(lower(CAST(value AS VARCHAR)), '') <> 'nan'
GROUP BY name, labels
UNION ALL
SELECT name || '_count', labels, 'observer', CAST(count(*) AS DOUBLE) FROM ({STATSD_RULE_MAP_SQL})
WHERE metric_type = 'observer' AND value IS NOT NULL AND coalesce(lower(CAST(value AS VARCHAR)), '') <> 'nan'
GROUP BY name, labels
"""

COUNTER_RATE_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', ts) AS window_start, name, labels,
       sum(value / coalesce(sample_rate, 1.0)) AS increments, count(*) AS events
FROM ({STATSD_RULE_MAP_SQL})
WHERE metric_type = 'counter' AND coalesce(lower(CAST(value AS VARCHAR)), '') <> 'nan'
GROUP BY ALL
"""

DEDUP_STATSD_EVENTS_SQL = """
SELECT DISTINCT event_id, ts, name, metric_type, value, sample_rate FROM statsd_events
"""

DEDUP_TELEMETRY_STREAM_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM telemetry_messages
"""

SCRAPE_LINES_SQL = """
WITH parts AS (SELECT scrape_id, ts, string_split(body, chr(10)) AS p FROM metric_scrapes),
numbered AS (
    SELECT scrape_id, ts, len(p) AS n, unnest(range(1, len(p) + 1)) AS line_no, unnest(p) AS raw FROM parts
),
lines AS (
    SELECT scrape_id, ts, line_no, n, raw,
           CASE WHEN ends_with(raw, chr(13)) THEN raw[1:len(raw) - 1] ELSE raw END AS line
    FROM numbered
)
SELECT scrape_id, ts, CAST(line_no AS INTEGER) AS line_no, line FROM lines
WHERE NOT (line_no = n AND raw = '') AND regexp_matches(line, '[^ \\t\\n\\r\\f\\v]') AND NOT starts_with(line, '#')
"""

# Documents with their merged top-level fields: the field's source is the inner `message` object
# when it carries that key, else the outer document.
_TELEMETRY_FIELDS_SQL = """
WITH v AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM telemetry_messages),
m AS (SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS ok FROM v),
x AS (
    SELECT *,
           coalesce(ok AND json_type(doc, '$.message') <> 'NULL', false) AS has_msg,
           CASE WHEN json_type(doc, '$.message') = 'VARCHAR' THEN json_extract_string(doc, '$.message') END AS msg
    FROM m
),
y AS (SELECT *, CASE WHEN json_valid(msg) THEN msg END AS msg_doc FROM x),
z AS (SELECT *, CASE WHEN json_type(msg_doc) = 'OBJECT' THEN msg_doc END AS inner_doc FROM y),
f AS (
    SELECT *,
        CASE WHEN coalesce(json_exists(inner_doc, '$."@timestamp"'), false) THEN inner_doc ELSE doc END AS ts_src,
        CASE WHEN coalesce(json_exists(inner_doc, '$.host'), false) THEN inner_doc ELSE doc END AS host_src,
        CASE WHEN coalesce(json_exists(inner_doc, '$.metricset'), false) THEN inner_doc ELSE doc END AS set_src,
        CASE WHEN coalesce(json_exists(inner_doc, '$.system'), false) THEN inner_doc ELSE doc END AS sys_src
    FROM z
)
SELECT topic, "partition", "offset", "timestamp" AS arrival_ts, ok AS doc_ok, value,
       has_msg AND inner_doc IS NULL AS message_error,
       CASE WHEN json_type(ts_src, '$."@timestamp"') = 'VARCHAR'
            THEN TRY_CAST(json_extract_string(ts_src, '$."@timestamp"') AS TIMESTAMPTZ) END AS event_ts,
       CASE WHEN json_type(host_src, '$.host.name') = 'VARCHAR' THEN json_extract_string(host_src, '$.host.name') END AS host,
       CASE WHEN json_type(set_src, '$.metricset.name') = 'VARCHAR' THEN json_extract_string(set_src, '$.metricset.name') END AS metricset,
       CASE WHEN json_type(sys_src, '$.system.cpu.total.pct') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
            THEN CAST(json_extract(sys_src, '$.system.cpu.total.pct') AS DOUBLE) END AS cpu_pct
FROM f
"""

JSON_TOPIC_SCAN_SQL = """
SELECT topic, "partition", "offset", "timestamp" AS arrival_ts, ok AS doc_ok,
       CASE WHEN ok AND json_type(value, '$."@timestamp"') = 'VARCHAR'
            THEN TRY_CAST(json_extract_string(value, '$."@timestamp"') AS TIMESTAMPTZ) END AS event_ts,
       CASE WHEN ok AND json_type(value, '$."@metadata".beat') = 'VARCHAR' THEN json_extract_string(value, '$."@metadata".beat') END AS beat,
       CASE WHEN ok AND json_type(value, '$.host.name') = 'VARCHAR' THEN json_extract_string(value, '$.host.name') END AS host,
       CASE WHEN ok AND json_type(value, '$.metricset.name') = 'VARCHAR' THEN json_extract_string(value, '$.metricset.name') END AS metricset
FROM (
    SELECT topic, "partition", "offset", "timestamp", doc AS value, coalesce(json_type(doc) = 'OBJECT', false) AS ok
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM telemetry_messages)
)
"""

LATE_TELEMETRY_REPORT_SQL = f"""
WITH once AS (
    SELECT DISTINCT topic, "partition", "offset", arrival_ts, event_ts
    FROM ({_TELEMETRY_FIELDS_SQL}) WHERE doc_ok AND event_ts IS NOT NULL
),
late AS (SELECT *, epoch(arrival_ts) - epoch(event_ts) AS delay FROM once)
SELECT topic, CAST(arrival_ts AS DATE) AS arrival_day, count(*) AS late_docs, CAST(floor(max(delay)) AS BIGINT) AS max_delay_s
FROM late WHERE delay > 600 GROUP BY ALL
"""

INDEX_DAILY_COUNTS_SQL = f"""
WITH rows AS (
    SELECT topic, "partition", "offset",
           CASE WHEN doc_ok THEN host END AS host,
           CASE WHEN doc_ok THEN message_error ELSE true END AS message_error,
           CASE WHEN doc_ok THEN coalesce(event_ts, arrival_ts) ELSE arrival_ts END AS index_time
    FROM ({_TELEMETRY_FIELDS_SQL})
)
SELECT CASE topic WHEN 'statsd-metrics' THEN 'statsd-metrics' WHEN 'airflow-system-metrics' THEN 'airflow-metrics'
                  WHEN 'kafka-system-metrics' THEN 'kafka-metrics' END || '-' || strftime(index_time, '%Y.%m.%d') AS index_name,
       count(*) AS docs, count(DISTINCT (topic, "partition", "offset")) AS distinct_docs, count(DISTINCT host) AS hosts,
       count(*) FILTER (WHERE message_error) AS flagged
FROM rows GROUP BY 1
"""

HOST_CPU_PER_MINUTE_SQL = f"""
SELECT host, date_trunc('minute', event_ts) AS window_start, count(*) AS samples, avg(cpu_pct) AS avg_pct,
       max(cpu_pct) AS max_pct
FROM (
    SELECT DISTINCT topic, "partition", "offset", host, event_ts, cpu_pct FROM ({_TELEMETRY_FIELDS_SQL})
    WHERE doc_ok AND metricset = 'cpu' AND event_ts IS NOT NULL AND host IS NOT NULL AND cpu_pct IS NOT NULL
)
GROUP BY ALL
"""

METRIC_SAMPLES_SQL = f"""
WITH lines AS ({SCRAPE_LINES_SQL}),
parsed AS (
    SELECT scrape_id, ts, line_no,
           regexp_extract(line, '^\\s*([^{{\\s]+)(\\{{((?:[^"}}]|"(?:[^"\\\\]|\\\\.)*")*)\\}})?\\s+(\\S+)', 1) AS name,
           regexp_extract(line, '^\\s*([^{{\\s]+)(\\{{((?:[^"}}]|"(?:[^"\\\\]|\\\\.)*")*)\\}})?\\s+(\\S+)', 3) AS label_text,
           regexp_extract(line, '^\\s*([^{{\\s]+)(\\{{((?:[^"}}]|"(?:[^"\\\\]|\\\\.)*")*)\\}})?\\s+(\\S+)', 4) AS token
    FROM lines
    WHERE regexp_matches(line, '^\\s*([^{{\\s]+)(\\{{((?:[^"}}]|"(?:[^"\\\\]|\\\\.)*")*)\\}})?\\s+(\\S+)')
),
labelled AS (
    SELECT *,
           regexp_extract_all(label_text, '([^=,{{}}\\s"]+)\\s*=\\s*"((?:[^"\\\\]|\\\\.)*)"', 1) AS ks,
           regexp_extract_all(label_text, '([^=,{{}}\\s"]+)\\s*=\\s*"((?:[^"\\\\]|\\\\.)*)"', 2) AS vs
    FROM parsed
    WHERE {" OR ".join(f"starts_with(name, '{p}')" for p in exposition.ALLOWED_PREFIXES)}
)
SELECT scrape_id, ts, CAST(line_no AS INTEGER) AS line_no, name,
       map_from_entries(list_filter(
           list_transform(range(1, len(ks) + 1), lambda i: {{'k': ks[i], 'v': vs[i], 'last': NOT list_contains(ks[i + 1:], ks[i])}}),
           lambda e: e.last).list_transform(lambda e: {{'key': e.k, 'value': e.v}})) AS labels,
       CASE WHEN regexp_full_match(token, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST(token AS DOUBLE)
            WHEN regexp_full_match(token, '[+-]?(?i:inf(inity)?)') THEN
                 CASE WHEN starts_with(token, '-') THEN '-infinity'::DOUBLE ELSE 'infinity'::DOUBLE END
            ELSE 0.0 END AS value
FROM labelled
"""

TASK_OUTCOMES_LATEST_SQL = f"""
SELECT labels['airflow_id'] AS airflow_id, labels['dag_id'] AS dag_id, labels['task_id'] AS task_id,
       labels['state'] AS state,
       arg_max_null(value, (ts, scrape_id, line_no)) AS value, max(ts) AS ts
FROM ({METRIC_SAMPLES_SQL}) WHERE name = 'af_agg_ti_finish'
GROUP BY ALL
"""

METRICS_BY_NAME_SQL = f"""
SELECT scrape_id, name, CAST(min(line_no) AS INTEGER) AS first_line_no,
       list({{'labels': labels, 'value': value}} ORDER BY line_no) AS samples
FROM ({METRIC_SAMPLES_SQL})
GROUP BY scrape_id, name
"""

TASK_REPORT_DAILY_SQL = f"""
WITH rises AS (
    SELECT CAST(ts AS DATE) AS day, name, labels,
           CASE WHEN lag(value) OVER w IS NULL THEN 0 WHEN value < lag(value) OVER w THEN value ELSE value - lag(value) OVER w END AS rise
    FROM ({METRIC_SAMPLES_SQL})
    WHERE name IN ('{exposition.START}', '{exposition.FINISH}', '{exposition.RUNS}', '{exposition.DURATION}') AND isfinite(value)
    WINDOW w AS (PARTITION BY name, list_sort(map_entries(labels)) ORDER BY ts, scrape_id, line_no)
),
report AS (
    SELECT day, labels['airflow_id'] AS airflow_id, labels['dag_id'] AS dag_id, labels['task_id'] AS task_id,
           coalesce(sum(rise) FILTER (WHERE name = '{exposition.START}'), 0) AS started,
           coalesce(sum(rise) FILTER (WHERE name = '{exposition.FINISH}' AND labels['state'] = 'success'), 0) AS succeeded,
           coalesce(sum(rise) FILTER (WHERE name = '{exposition.FINISH}' AND labels['state'] = 'failed'), 0) AS failed,
           coalesce(sum(rise) FILTER (WHERE name = '{exposition.RUNS}'), 0) AS timed_runs,
           coalesce(sum(rise) FILTER (WHERE name = '{exposition.DURATION}'), 0) AS duration
    FROM rises GROUP BY ALL
)
SELECT * EXCLUDE (duration), CASE WHEN timed_runs <> 0 THEN duration / timed_runs END AS mean_duration FROM report
"""
