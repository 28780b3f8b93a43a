"""JSON telemetry documents: decoding, message expansion, daily indices and host metrics.

Documents are parsed once into Spark's VARIANT type and read by path, so a document's
shape never has to be declared. A field is read as text only when it is a JSON string,
and as a number only when it is a JSON number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Index prefix of each telemetry topic.
INDEX_PREFIX = {
    "statsd-metrics": "statsd-metrics",
    "airflow-system-metrics": "airflow-metrics",
    "kafka-system-metrics": "kafka-metrics",
}

FIELDS = "map<string,variant>"


def _is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def variant_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def variant_number(v: Column) -> Column:
    """The value as double when it is a JSON number, else null."""
    kind = F.schema_of_variant(v)
    return F.when(kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(v, "$", "double"))


def _field(fields: Column, name: str) -> Column:
    return F.try_element_at(fields, F.lit(name))


def _nested(fields: Column, top: str, path: str) -> Column:
    return F.try_variant_get(_field(fields, top), path, "variant")


ISO_TIME = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?"
ISO_ZONE = r"([Zz]|[+-]\d{2}(:?\d{2})?)$"


def iso_timestamp(text: Column) -> Column:
    """A full ISO-8601 date and time; without a zone it is UTC in any session. Anything else gives null."""
    time = F.replace(F.upper(F.regexp_extract(text, ISO_TIME, 0)), F.lit(","), F.lit("."))
    rest = F.substring(text, F.length(time) + 1, F.length(text))
    zone = F.when(rest == "", F.lit("Z")).when(rest.rlike("^" + ISO_ZONE), F.upper(rest))
    return F.when(time != "", F.concat(time, F.regexp_replace(zone, r"^([+-]\d{2}):?(\d{2})?$", "$1:$2"))).try_cast("timestamp")


def computed(rows: DataFrame) -> DataFrame:
    """The same rows, with their columns computed before any filter that follows.

    Spark moves filters down to the scan and writes out there the whole expression of each column
    that they name. For columns read from a parsed document that means parsing it again and again.
    """
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def read_outer(fields: Column) -> list[Column]:
    """event_ts, beat, host, metricset read from a document's top-level fields."""
    ts_text = variant_string(_field(fields, "@timestamp"))
    return [
        iso_timestamp(ts_text).alias("event_ts"),
        variant_string(_nested(fields, "@metadata", "$.beat")).alias("beat"),
        variant_string(_nested(fields, "host", "$.name")).alias("host"),
        variant_string(_nested(fields, "metricset", "$.name")).alias("metricset"),
    ]


def json_topic_scan(messages: DataFrame) -> DataFrame:
    """One row per message: doc_ok when the value is one JSON object, and its outer fields.

    Keeps ``_fields`` (the document's top-level fields) for the steps that follow. JSON allows a
    key twice in an object; the last value counts, for which the session's setting is turned on.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.try_parse_json(F.col("value"))
    parsed = messages.select(
        "topic", "partition", "offset", F.col("timestamp").alias("arrival_ts"), "value", doc.alias("_doc")
    )
    ok = F.coalesce(_is_object(F.col("_doc")), F.lit(False))
    fields = F.when(ok, F.try_variant_get(F.col("_doc"), "$", FIELDS))
    scanned = parsed.select("topic", "partition", "offset", "arrival_ts", "value", ok.alias("doc_ok"), fields.alias("_fields"))
    return scanned.select("*", *read_outer(F.col("_fields")))


JSON_SCAN_COLUMNS = ["topic", "partition", "offset", "arrival_ts", "doc_ok", "event_ts", "beat", "host", "metricset"]


def expand_json_message(scanned: DataFrame) -> DataFrame:
    """Merge the JSON object held in ``message`` into the document; inner fields win.

    Only decodable documents (doc_ok) are expanded. A missing message leaves the document
    as it is, and so does one that is JSON null; a message that is anything else but one JSON object
    leaves it as it is and sets ``message_error``. The merge is top-level: an inner object replaces an outer one.
    """
    docs = scanned.where("doc_ok")
    outer = F.col("_fields")
    message = _field(outer, "message")
    inner_doc = F.try_parse_json(variant_string(message))
    inner_ok = F.coalesce(_is_object(inner_doc), F.lit(False))
    inner = F.try_variant_get(inner_doc, "$", FIELDS)
    kept_outer = F.map_filter(outer, lambda k, v: ~F.array_contains(F.map_keys(inner), k))
    merged = F.when(inner_ok, F.map_concat(kept_outer, inner)).otherwise(outer)
    expanded = docs.select(
        "topic",
        "partition",
        "offset",
        "arrival_ts",
        merged.alias("_fields"),
        (message.isNotNull() & ~F.coalesce(F.is_variant_null(message), F.lit(False)) & ~inner_ok).alias("message_error"),
    )
    return expanded.select(
        "topic",
        "partition",
        "offset",
        "arrival_ts",
        *read_outer(F.col("_fields")),
        "message_error",
        F.to_json(F.col("_fields")).alias("doc"),
        "_fields",
    )


EXPANDED_COLUMNS = [
    "topic", "partition", "offset", "arrival_ts", "event_ts", "beat", "host", "metricset", "message_error", "doc",
]


def drop_foreign_events(expanded: DataFrame, beat: str = "metricbeat", host: str | None = None,
                        topic: str = "airflow-system-metrics") -> DataFrame:
    """Keep a topic's documents unless both the agent and the host differ from the expected ones."""
    keep = F.coalesce(F.col("beat") == F.lit(beat), F.lit(False)) | F.coalesce(F.col("host") == F.lit(host), F.lit(False))
    return computed(expanded.where(F.col("topic") == topic).select(*EXPANDED_COLUMNS)).where(keep)


def index_name(topic: Column, index_time: Column) -> Column:
    prefix = None
    for t, p in INDEX_PREFIX.items():
        prefix = F.when(topic == t, F.lit(p)) if prefix is None else prefix.when(topic == t, F.lit(p))
    return F.concat_ws("-", prefix, F.date_format(F.to_utc_timestamp(index_time, F.current_timezone()), "yyyy.MM.dd"))


INDEX_COLUMNS = ["index_name", "topic", "partition", "offset", "index_time", "host", "metricset", "message_error", "doc"]


def index_rows(scanned: DataFrame) -> DataFrame:
    """Every message as an index row: expanded documents, plus undecodable ones kept as raw
    text and flagged. The index day is the event time, else the arrival time, in UTC."""
    expanded = expand_json_message(scanned).select(
        "topic", "partition", "offset", "arrival_ts", "event_ts", "host", "metricset", "message_error", "doc"
    )
    bad = scanned.where(~F.col("doc_ok")).select(
        "topic",
        "partition",
        "offset",
        "arrival_ts",
        F.lit(None).cast("timestamp").alias("event_ts"),
        F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("string").alias("metricset"),
        F.lit(True).alias("message_error"),
        F.col("value").alias("doc"),
    )
    rows = expanded.unionByName(bad)
    index_time = F.coalesce(F.col("event_ts"), F.col("arrival_ts"))
    return rows.select(
        index_name(F.col("topic"), index_time).alias("index_name"),
        "topic",
        "partition",
        "offset",
        index_time.alias("index_time"),
        "host",
        "metricset",
        "message_error",
        "doc",
    )


def index_daily_counts(rows: DataFrame) -> DataFrame:
    """Documents, distinct deliveries, distinct hosts and flagged documents per daily index."""
    return rows.groupBy("index_name").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_distinct("topic", "partition", "offset").alias("distinct_docs"),
        F.count_distinct("host").alias("hosts"),
        F.count_if("message_error").alias("flagged"),
    )


def cpu_samples(expanded: DataFrame) -> DataFrame:
    """Host CPU load samples: cpu documents with an event time, a host and a numeric total."""
    pct = variant_number(_nested(F.col("_fields"), "system", "$.cpu.total.pct"))
    rows = computed(expanded.select("topic", "partition", "offset", "arrival_ts", "event_ts", "host", "metricset", pct.alias("pct")))
    cpu = rows.where(F.col("metricset") == "cpu").drop("metricset")
    return cpu.where(F.col("event_ts").isNotNull() & F.col("host").isNotNull() & F.col("pct").isNotNull())


def host_cpu_percentiles_approx(samples: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Daily p50 and p95 CPU load per host (each delivery counted once)."""
    once = samples.dropDuplicates(["topic", "partition", "offset"])
    day = F.to_date(F.to_utc_timestamp("event_ts", F.current_timezone())).alias("day")
    agg = once.groupBy("host", day).agg(
        F.count(F.lit(1)).alias("samples"), F.percentile_approx("pct", [0.5, 0.95], accuracy).alias("_q")
    )
    return agg.select("host", "day", "samples", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def late_report(expanded: DataFrame, limit_seconds: int = 600) -> DataFrame:
    """Documents that arrived more than ``limit_seconds`` after their event, per topic and arrival day."""
    keyed = computed(expanded.select("topic", "partition", "offset", "arrival_ts", "event_ts"))
    once = keyed.where(F.col("event_ts").isNotNull()).dropDuplicates(["topic", "partition", "offset"])
    delay = (F.unix_micros("arrival_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000)
    late = once.withColumn("_delay", delay).where(F.col("_delay") > limit_seconds)
    day = F.to_date(F.to_utc_timestamp("arrival_ts", F.current_timezone())).alias("arrival_day")
    return late.groupBy("topic", day).agg(
        F.count(F.lit(1)).alias("late_docs"), F.floor(F.max("_delay")).cast("long").alias("max_delay_s")
    )


def top_processes(samples: DataFrame, n: int = 5) -> DataFrame:
    """Per host and sample time, the top ``n`` processes by CPU together with the top ``n`` by memory.

    Identical rows count once. Rows are clustered once by (host, ts); the deduplication and
    both rankings reuse that clustering, so the job shuffles once.
    """
    cols = ["host", "ts", "pid", "process_name", "cpu_pct", "memory_bytes"]
    once = samples.select(*cols).repartition("host", "ts").dropDuplicates(cols)
    by_cpu = Window.partitionBy("host", "ts").orderBy(
        F.col("cpu_pct").desc_nulls_last(), F.col("pid").asc(), F.col("memory_bytes").desc(), F.col("process_name").asc()
    )
    by_mem = Window.partitionBy("host", "ts").orderBy(
        F.col("memory_bytes").desc(), F.col("pid").asc(), F.col("cpu_pct").desc_nulls_last(), F.col("process_name").asc()
    )
    ranked = once.withColumn("cpu_rank", F.row_number().over(by_cpu)).withColumn(
        "memory_rank", F.row_number().over(by_mem)
    )
    return ranked.where((F.col("cpu_rank") <= n) | (F.col("memory_rank") <= n)).select(
        *cols, F.col("cpu_rank").cast("int"), F.col("memory_rank").cast("int")
    )
