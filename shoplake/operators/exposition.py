"""Metrics exposition pages to samples, per-name groups and JSON snapshots.

A page is text: one sample per line (``name{label="value",...} number [timestamp]``),
``#`` comments and blank lines. Lines are numbered with ``posexplode`` so every later
step can restore page order; parsing is a few anchored regular expressions, all
evaluated inside the JVM. Label values may hold spaces, commas, '=', braces inside
quotes and any Unicode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.telemetry import computed

# Name prefixes of the metrics a snapshot keeps (the duration prefix ends in '_', so it
# keeps the _sum and _count series and drops the bare quantile series).
ALLOWED_PREFIXES = [
    "af_agg_dag_processing_import_errors",
    "airflow_job_start",
    "af_agg_ti_start",
    "af_agg_ti_failures",
    "af_agg_ti_successes",
    "af_agg_ti_finish",
    "airflow_ti_finish",
    "af_agg_dagbag_size",
    "af_agg_dag_task_duration_",
]

# name, optional {labels} (quote-aware), white space, value token, optional rest. The runs are
# possessive: they never give characters back, so matching needs no stack however long a label is.
QUOTED = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
SAMPLE_LINE = r'^\s*+([^{\s]++)(\{((?:[^"}]++|' + QUOTED + r')*+)\})?\s++(\S++)'
LABEL_PAIR = r'([^=,{}\s"]++)\s*+=\s*+"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INFINITY = r"^[+-]?(?i)inf(inity)?$"


def scrape_lines(scrapes: DataFrame) -> DataFrame:
    """Numbered lines of each page, without comments and blank lines.

    Lines split at LF; one trailing CR is removed; numbering counts every line from 1,
    and the empty text after a final LF is not a line.
    """
    parts = F.split(F.col("body"), "\n", -1)
    exploded = scrapes.select("scrape_id", "ts", F.size(parts).alias("_n"), F.posexplode(parts).alias("_pos", "_raw"))
    lines = exploded.where(~((F.col("_pos") == F.col("_n") - 1) & (F.col("_raw") == ""))).select(
        "scrape_id",
        "ts",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace(F.col("_raw"), r"\r\z", "").alias("line"),
    )
    return lines.where(F.col("line").rlike(r"\S") & ~F.col("line").startswith("#"))


def parse_value(text: Column) -> Column:
    """A decimal or exponent number or ±Inf as double; NaN and anything else give 0."""
    inf = F.when(text.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (
        F.when(text.rlike(NUMBER), text.try_cast("double"))
        .when(text.rlike(INFINITY), inf)
        .otherwise(F.lit(0.0))
    )


def parse_labels(text: Column) -> Column:
    """Label text to a map of unquoted values; a repeated key keeps its last value."""
    keys = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LABEL_PAIR), 1)
    values = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LABEL_PAIR), 2)
    pairs = F.arrays_zip(keys.alias("key"), values.alias("value"))
    last_only = F.filter(
        pairs,
        lambda p, i: (F.size(keys) - F.array_position(F.reverse(keys), p["key"])) == i,
    )
    return F.map_from_entries(last_only).cast("map<string,string>")


def _parsed(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    return lines.withColumn("_ok", line.rlike(SAMPLE_LINE))


def all_samples(lines: DataFrame) -> DataFrame:
    """Every line that carries a value, parsed, before the allowlist."""
    line = F.col("line")
    ok = _parsed(lines).where("_ok")
    return ok.select(
        "scrape_id",
        "ts",
        "line_no",
        F.regexp_extract(line, SAMPLE_LINE, 1).alias("name"),
        parse_labels(F.regexp_extract(line, SAMPLE_LINE, 3)).alias("labels"),
        parse_value(F.regexp_extract(line, SAMPLE_LINE, 4)).alias("value"),
    )


def allowed(name: Column, prefixes: list[str]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | name.startswith(p)
    return cond


def metric_samples(lines: DataFrame, prefixes: list[str] = ALLOWED_PREFIXES) -> DataFrame:
    """Allowlisted samples: scrape_id, ts, line_no, name, labels, value.

    A name starts with a prefix exactly when its line does (prefixes hold no '{' or white
    space), so other lines are dropped before the regular expressions run; lines that
    start with white space take the full parse, and the name is checked again after it.
    """
    line = F.col("line")
    candidates = lines.where(allowed(line, prefixes) | line.rlike(r"^\s"))
    return all_samples(candidates).where(allowed(F.col("name"), prefixes))


def scrape_rejects(lines: DataFrame) -> DataFrame:
    """Lines with no value token after name and labels, set aside with reason 'no_value'."""
    return _parsed(lines).where(~F.col("_ok")).select("scrape_id", "line_no", "line", F.lit("no_value").alias("reason"))


def metrics_by_name(samples: DataFrame) -> DataFrame:
    """One row per (scrape, name): samples {labels, value} in line order, and the first line.

    A group is one metric of one page, so it is bounded by the page size.
    """
    grouped = samples.groupBy("scrape_id", "name").agg(
        F.min("line_no").alias("first_line_no"),
        F.collect_list(F.struct("line_no", "labels", "value")).alias("_s"),
    )
    ordered = F.array_sort(
        F.col("_s"), lambda a, b: F.when(a["line_no"] < b["line_no"], -1).when(a["line_no"] > b["line_no"], 1).otherwise(0)
    )
    return grouped.select(
        "scrape_id",
        "name",
        "first_line_no",
        F.transform(ordered, lambda s: F.struct(s["labels"].alias("labels"), s["value"].alias("value"))).alias(
            "samples"
        ),
    )


def snapshots(scrapes: DataFrame, by_name: DataFrame) -> DataFrame:
    """One JSON object per scrape: metric name to its samples, names in first-line order.

    Scrapes without samples get ``{}``. Infinite values are written as "Infinity" strings.
    """
    per_scrape = by_name.groupBy("scrape_id").agg(
        F.collect_list(F.struct("first_line_no", "name", "samples")).alias("_m")
    )
    ordered = F.array_sort(
        F.col("_m"),
        lambda a, b: F.when(a["first_line_no"] < b["first_line_no"], -1)
        .when(a["first_line_no"] > b["first_line_no"], 1)
        .otherwise(0),
    )
    as_json = per_scrape.select(
        "scrape_id",
        F.to_json(F.map_from_entries(F.transform(ordered, lambda e: F.struct(e["name"], e["samples"])))).alias(
            "snapshot"
        ),
    )
    return scrapes.select("scrape_id", "ts").join(as_json, "scrape_id", "left").select(
        "scrape_id", "ts", F.coalesce(F.col("snapshot"), F.lit("{}")).alias("snapshot")
    )


def page_snapshots(scrapes: DataFrame) -> DataFrame:
    """Each page with its `snapshot`, the same as that of ``snapshots``, made from the page's own row alone.

    Nothing is grouped across rows, so it also runs in a stream without state.
    """
    lines = F.transform(F.split("body", "\n", -1), lambda x: F.regexp_replace(x, r"\r\z", ""))
    lines = F.filter(lines, lambda x: ~x.startswith("#") & x.rlike(SAMPLE_LINE) & allowed(F.regexp_extract(x, SAMPLE_LINE, 1), ALLOWED_PREFIXES))
    samples = F.transform(lines, lambda x: F.struct(
        F.regexp_extract(x, SAMPLE_LINE, 1).alias("name"),
        F.struct(parse_labels(F.regexp_extract(x, SAMPLE_LINE, 3)).alias("labels"), parse_value(F.regexp_extract(x, SAMPLE_LINE, 4)).alias("value")).alias("sample"),
    ))
    parsed = computed(scrapes.withColumn("_samples", samples))
    own = lambda name: F.transform(F.filter("_samples", lambda s: s["name"] == name), lambda s: s["sample"])
    by_name = F.transform(F.array_distinct("_samples.name"), lambda name: F.struct(name, own(name)))
    return parsed.withColumn("snapshot", F.coalesce(F.to_json(F.map_from_entries(by_name)), F.lit("{}"))).drop("_samples")


def task_outcomes_latest(samples: DataFrame, metric: str = "af_agg_ti_finish") -> DataFrame:
    """Latest task-finish counter per (airflow_id, dag_id, task_id, state) label values."""
    rows = samples.where(F.col("name") == metric)
    label_cols = ["airflow_id", "dag_id", "task_id", "state"]
    keyed = rows.select(
        *[F.try_element_at(F.col("labels"), F.lit(k)).alias(k) for k in label_cols], "value", "ts", "scrape_id", "line_no"
    )
    latest = keyed.groupBy(*label_cols).agg(
        F.max_by(F.struct("value", "ts"), F.struct("ts", "scrape_id", "line_no")).alias("_l")
    )
    return latest.select(*label_cols, "_l.value", "_l.ts")


START, FINISH = "af_agg_ti_start", "af_agg_ti_finish"
RUNS, DURATION = "af_agg_dag_task_duration_count", "af_agg_dag_task_duration_sum"


def counter_increases(samples: DataFrame) -> DataFrame:
    """How much each counter rose per UTC day: name, labels, day, increase.

    A series is one name with one set of labels, its samples in order of ts, scrape_id and line_no. A value
    below the one before means that the exporter restarted and counted up from 0; the first sample of all
    adds nothing. Infinite values are no samples.

    A series' history is compared day by day, and the days are joined by their first and last samples. So the
    work of one task doesn't grow with the age of a series.
    """
    pairs = F.array_sort(F.map_entries("labels"))
    finite = samples.where(F.abs("value") < float("inf")).select(
        "name", pairs.alias("series"), F.to_date(F.to_utc_timestamp("ts", F.current_timezone())).alias("day"),
        F.struct("ts", "scrape_id", "line_no").alias("at"), "value",
    )

    def rise(value: Column, before: Column) -> Column:
        return F.when(before.isNull(), F.lit(0.0)).when(value < before, value).otherwise(value - before)

    within = Window.partitionBy("name", "series", "day").orderBy("at")
    days = finite.withColumn("rise", rise(F.col("value"), F.lag("value").over(within))).groupBy("name", "series", "day").agg(
        F.sum("rise").alias("within"), F.min_by("value", "at").alias("first"), F.max_by("value", "at").alias("last")
    )
    before = F.lag("last").over(Window.partitionBy("name", "series").orderBy("day"))
    return days.select("name", F.map_from_entries("series").alias("labels"), "day", (F.col("within") + rise(F.col("first"), before)).alias("increase"))


def task_report_daily(samples: DataFrame) -> DataFrame:
    """Per UTC day and task: runs started, succeeded and failed, and the mean duration of those that were timed.

    A day with samples of a task but no increase is a row of zeros; mean_duration is null if no run was timed.
    """
    names = [START, FINISH, RUNS, DURATION]
    rises = counter_increases(samples.where(F.col("name").isin(names)))
    label = lambda key: F.try_element_at("labels", F.lit(key))

    def total(name: str, state: str | None = None) -> Column:
        own = F.col("name") == name
        return F.coalesce(F.sum(F.when(own if state is None else own & (label("state") == state), F.col("increase"))), F.lit(0.0))

    keys = ["airflow_id", "dag_id", "task_id"]
    report = rises.groupBy("day", *(label(k).alias(k) for k in keys)).agg(
        total(START).alias("started"), total(FINISH, "success").alias("succeeded"), total(FINISH, "failed").alias("failed"),
        total(RUNS).alias("timed_runs"), total(DURATION).alias("_duration"),
    )
    mean = F.when(F.col("timed_runs") != 0, F.try_divide("_duration", "timed_runs"))
    return report.withColumn("mean_duration", mean).drop("_duration")
