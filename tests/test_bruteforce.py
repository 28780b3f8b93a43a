"""Whole-table checks against plain-Python versions of the same rules, at sf0.01 and on odd rows."""

import datetime as dt
import json
import math
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

import record_codec
from shoplake.operators.exposition import ALLOWED_PREFIXES
from shoplake.plans import commerce, telemetry
from shoplake.schemas import ENTITY_FIELDS, TOPIC_OF

FOLDERS = ["sf0.01", "odd"]
NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
INF = re.compile(r"^[+-]?inf(inity)?$", re.IGNORECASE)


def rows(data_dir, folder, table):
    return pq.read_table(f"{data_dir}/{folder}/{table}.parquet").to_pylist()


def page_lines(body):
    parts = body.split("\n")
    if parts and parts[-1] == "":
        parts = parts[:-1]
    for no, raw in enumerate(parts, 1):
        line = raw[:-1] if raw.endswith("\r") else raw
        if line.strip(" \t\n\x0b\f\r") and not line.startswith("#"):
            yield no, line


def parse_sample(line):
    s = line.lstrip(" \t\x0b\f\r")
    i = 0
    while i < len(s) and s[i] != "{" and s[i] not in " \t\n\x0b\f\r":
        i += 1
    name, labels = s[:i], {}
    if not name:
        return None
    if i < len(s) and s[i] == "{":
        j, quoted = i + 1, False
        while j < len(s):
            c = s[j]
            if quoted and c == "\\":
                j += 2
                continue
            if c == '"':
                quoted = not quoted
            elif c == "}" and not quoted:
                break
            j += 1
        if j >= len(s):
            return None
        for key, value in re.findall(r'([^=,{}\s"]+)\s*=\s*"((?:[^"\\]|\\.)*)"', s[i + 1:j]):
            labels[key] = value
        i = j + 1
    rest = s[i:]
    if not rest or rest[0] not in " \t\n\x0b\f\r" or not rest.split():
        return None
    token = rest.split()[0]
    if NUMBER.match(token):
        value = float(token)
    elif INF.match(token):
        value = -math.inf if token.startswith("-") else math.inf
    else:
        value = 0.0
    return name, labels, value


@pytest.mark.parametrize("folder", FOLDERS)
def test_exposition_against_python(spark, data_dir, folder):
    expected_lines, expected_samples, expected_rejects = Counter(), Counter(), Counter()
    for page in rows(data_dir, folder, "metric_scrapes"):
        for no, line in page_lines(page["body"]):
            expected_lines[(page["scrape_id"], no, line)] += 1
            parsed = parse_sample(line)
            if parsed is None:
                expected_rejects[(page["scrape_id"], no)] += 1
            elif any(parsed[0].startswith(p) for p in ALLOWED_PREFIXES):
                name, labels, value = parsed
                expected_samples[(page["scrape_id"], no, name, tuple(sorted(labels.items())), value)] += 1
    base = f"{data_dir}/{folder}"
    got_lines = Counter((r.scrape_id, r.line_no, r.line) for r in telemetry.scrape_lines(spark, base).collect())
    assert got_lines == expected_lines
    got = Counter(
        (r.scrape_id, r.line_no, r.name, tuple(sorted(r.labels.items())), r.value)
        for r in telemetry.metric_samples(spark, base).collect()
    )
    assert got == expected_samples
    rejects = Counter((r.scrape_id, r.line_no) for r in telemetry.scrape_rejects(spark, base).collect())
    assert rejects == expected_rejects


def outer_fields(doc):
    def text(v):
        return v if isinstance(v, str) else None

    def sub(name, key):
        v = doc.get(name)
        return text(v.get(key)) if isinstance(v, dict) else None

    ts = text(doc.get("@timestamp"))
    try:
        event_ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None) if ts else None
    except ValueError:
        event_ts = None
    return event_ts, sub("@metadata", "beat"), sub("host", "name"), sub("metricset", "name")


def canonical(value):
    """JSON text with sorted keys and every number as a float, so 27 and 27.0 compare equal."""

    def walk(v):
        if isinstance(v, dict):
            return {k: walk(x) for k, x in v.items()}
        if isinstance(v, list):
            return [walk(x) for x in v]
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v)
        return v

    return json.dumps(walk(value), sort_keys=True)


def loads_object(text):
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_documents_against_python(spark, data_dir, folder):
    scan, expand = Counter(), Counter()
    for m in rows(data_dir, folder, "telemetry_messages"):
        doc = loads_object(m["value"])
        key = (m["topic"], m["partition"], m["offset"])
        if doc is None:
            scan[key + (False, None, None, None, None)] += 1
            continue
        scan[key + (True,) + outer_fields(doc)] += 1
        error = False
        if "message" in doc:
            inner = loads_object(doc["message"]) if isinstance(doc["message"], str) else None
            if inner is None:
                error = True
            else:
                doc = {**doc, **inner}
        expand[key + outer_fields(doc) + (error, canonical(doc))] += 1
    base = f"{data_dir}/{folder}"
    got = Counter(
        (r.topic, r.partition, r.offset, r.doc_ok, r.event_ts, r.beat, r.host, r.metricset)
        for r in telemetry.json_topic_scan(spark, base).collect()
    )
    assert got == scan
    got = Counter(
        (r.topic, r.partition, r.offset, r.event_ts, r.beat, r.host, r.metricset, r.message_error,
         canonical(json.loads(r.doc)))
        for r in telemetry.expand_json_message(spark, base).collect()
    )
    assert got == expand


def iso_date(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def money(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_orders_against_python(spark, data_dir, folder):
    staged = set()
    for m in rows(data_dir, folder, "topic_messages"):
        if m["topic"] != TOPIC_OF["orders"]:
            continue
        record, _ = record_codec.classify_message(m["value"], ENTITY_FIELDS["orders"])
        if record is not None:
            staged.add((record[0], record[1], record[2], record[3]))
    expected = Counter()
    for order_id, customer_id, (text, days), total in staged:
        date = (dt.date(1970, 1, 1) + dt.timedelta(days=days)) if days is not None else iso_date(text)
        expected[(order_id, customer_id, date, date.strftime("%Y%m%d") if date else None, money(total))] += 1
    got = Counter(
        (r.order_id, r.customer_id, r.order_date, r.order_date_id, r.total_amount)
        for r in commerce.clean_orders(spark, f"{data_dir}/{folder}").collect()
    )
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_pair_reports_do_not_need_the_repeat_collapse(spark, data_dir, folder):
    from shoplake.operators import reports

    base = f"{data_dir}/{folder}"
    for report in (reports.revenue_by_quarter_method, reports.top_customers_by_spend, reports.payment_lag_distribution):
        collapsed = report(commerce.cleaned(spark, base, "orders"), commerce.cleaned(spark, base, "payments"))
        direct = report(
            commerce.cleaned(spark, base, "orders", collapse_repeats=False),
            commerce.cleaned(spark, base, "payments", collapse_repeats=False),
        )
        assert Counter(collapsed.collect()) == Counter(direct.collect())


def decoded_topic(data_dir, folder, entity):
    for m in rows(data_dir, folder, "topic_messages"):
        if m["topic"] == TOPIC_OF[entity]:
            record, reason = record_codec.classify_message(m["value"], ENTITY_FIELDS[entity])
            yield m, record, reason


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_and_replays_against_python(spark, data_dir, folder):
    expected = Counter()
    for entity in ENTITY_FIELDS:
        for m, _, reason in decoded_topic(data_dir, folder, entity):
            if reason is not None:
                expected[(m["topic"], m["partition"], m["offset"], reason)] += 1
    base = f"{data_dir}/{folder}"
    got = Counter(tuple(r) for r in commerce.decode_quarantine(spark, base).collect())
    assert got == expected
    copies, first = Counter(), {}
    for m, record, _ in decoded_topic(data_dir, folder, "orders"):
        if record is not None:
            key = tuple(record)
            copies[key] += 1
            ts = m["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            first[key] = min(first.get(key, ts), ts)
    got = {
        (r.order_id, r.customer_id, (r.order_date.member0, None if r.order_date.member1 is None else
                                     (r.order_date.member1 - dt.date(1970, 1, 1)).days), r.total_amount): (r.copies, r.first_offset_ts)
        for r in commerce.staging_dedup_orders(spark, base).collect()
    }
    assert got == {k: (copies[k], first[k]) for k in copies}


def conform(union):
    text, days = union
    return (dt.date(1970, 1, 1) + dt.timedelta(days=days)) if days is not None else iso_date(text)


@pytest.mark.parametrize("folder", FOLDERS)
def test_other_cleaned_tables_against_python(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    staged = {e: {tuple(r) for _, r, _ in decoded_topic(data_dir, folder, e) if r is not None} for e in ENTITY_FIELDS}
    customers = Counter((c[0], c[1], c[2], c[3], c[4], conform(c[5])) for c in staged["customers"])
    assert Counter(tuple(r) for r in commerce.clean_customers(spark, base).collect()) == customers
    products = Counter((p[0], p[1], p[2], money(p[3])) for p in staged["products"])
    assert Counter(tuple(r) for r in commerce.clean_products(spark, base).collect()) == products
    payments = Counter()
    for p in staged["payments"]:
        if p[0] is None and p[1] is None and p[2] == (None, None) and p[3] is None and p[4] is None:
            continue  # a record of null branches only is an empty row
        day = conform(p[2])
        payments[(p[0], p[1], day, day.strftime("%Y%m%d") if day else None, money(p[3]), p[4])] += 1
    assert Counter(tuple(r) for r in commerce.clean_payments(spark, base).collect()) == payments


def as_float32(x):
    import struct

    return None if x is None else struct.unpack("<f", struct.pack("<f", x))[0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_orders_before_signup_equals_plain_join(spark, data_dir, folder):
    from pyspark.sql import functions as F

    from shoplake.operators import reports

    base = f"{data_dir}/{folder}"
    orders, customers = commerce.cleaned(spark, base, "orders"), commerce.cleaned(spark, base, "customers")
    plain = orders.join(customers.select("customer_id", "signup_date"), "customer_id").where(
        F.col("order_date") < F.col("signup_date")
    ).select("order_id", "customer_id", "order_date", "signup_date")
    assert Counter(reports.orders_before_signup(orders, customers).collect()) == Counter(plain.collect())
