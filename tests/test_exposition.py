import datetime as dt
import json
import math

from shoplake.operators import exposition

T0 = dt.datetime(2025, 12, 1)
ALLOW = ["jobs", "wait_"]

# A made-up metrics page covering the parsing cases.
PAGE = "\r\n".join([
    "# TYPE jobs counter",
    "",
    "other 3",
    "jobs 2",
    'jobs_done{dag="a",state="ok"} 1e3',
    'wait{quantile="0.5"} 4',
    'wait_sum{dag="a"} NaN',
    "jobs abc",
    "jobs 1d",
    "jobs +Inf",
    'jobs{a="1",a="2"} 1',
    'jobs{dag="a b"} 5',
    "jobs 5 1700000000",
    'jobs{dag="a,b"} 5',
    "jobs{} 5",
    "jobs",
    'jobs{dag="é=}x"} -Inf',
    "   ",
]) + "\n"


def lines(spark, pages):
    df = spark.createDataFrame([(i, T0, p) for i, p in enumerate(pages)], "scrape_id long, ts timestamp, body string")
    return df, exposition.scrape_lines(df)


def test_lines_and_samples(spark):
    _, ls = lines(spark, [PAGE, ""])
    got = {r.line_no: r.line for r in ls.collect()}
    assert 1 not in got and 2 not in got and got[3] == "other 3" and 18 not in got
    assert max(got) == 17  # the text after the final line feed is not a line
    samples = {r.line_no: r for r in exposition.metric_samples(ls, ALLOW).collect()}
    assert 3 not in samples and 6 not in samples
    assert samples[4].labels == {} and samples[4].value == 2.0
    assert samples[5].labels == {"dag": "a", "state": "ok"} and samples[5].value == 1000.0
    assert samples[7].value == 0.0
    assert samples[8].value == 0.0 and samples[9].value == 0.0
    assert samples[10].value == math.inf
    assert samples[11].labels == {"a": "2"}
    assert samples[12].labels == {"dag": "a b"} and samples[12].value == 5.0
    assert samples[13].value == 5.0
    assert samples[14].labels == {"dag": "a,b"}
    assert samples[15].labels == {} and samples[15].value == 5.0
    assert 16 not in samples
    assert samples[17].labels == {"dag": "é=}x"} and samples[17].value == -math.inf
    rejects = {r.line_no: r.reason for r in exposition.scrape_rejects(ls).collect()}
    assert rejects == {16: "no_value"}


def test_groups_and_snapshots(spark):
    pages, ls = lines(spark, [PAGE, "# nothing here\n"])
    samples = exposition.metric_samples(ls, ALLOW)
    by_name = {(r.scrape_id, r.name): r for r in exposition.metrics_by_name(samples).collect()}
    jobs = by_name[(0, "jobs")]
    assert jobs.first_line_no == 4
    assert [s.value for s in jobs.samples][:3] == [2.0, 0.0, 0.0]
    snaps = {r.scrape_id: r.snapshot for r in exposition.snapshots(pages, exposition.metrics_by_name(samples)).collect()}
    assert snaps[1] == "{}"
    doc = json.loads(snaps[0])
    assert list(doc) == ["jobs", "jobs_done", "wait_sum"]
    assert doc["jobs"][3] == {"labels": {}, "value": "Infinity"}
    assert doc["jobs_done"] == [{"labels": {"dag": "a", "state": "ok"}, "value": 1000.0}]


def test_task_outcomes_latest(spark):
    pages = ['af_agg_ti_finish{airflow_id="p",dag_id="d",task_id="t",state="ok"} 1\n', 'af_agg_ti_finish{airflow_id="p",dag_id="d",task_id="t",state="ok"} 4\naf_agg_ti_finish{dag_id="d"} 2\n']
    df = spark.createDataFrame([(1, T0, pages[0]), (2, T0 + dt.timedelta(minutes=1), pages[1])], "scrape_id long, ts timestamp, body string")
    samples = exposition.metric_samples(exposition.scrape_lines(df))
    got = {(r.airflow_id, r.state): r.value for r in exposition.task_outcomes_latest(samples).collect()}
    assert got == {("p", "ok"): 4.0, (None, None): 2.0}


def test_long_labels_and_carriage_returns(spark):
    long = "x, =" * 25_000 + r"\"" * 1000
    df, ls = lines(spark, ['jobs{a="%s",b="1"} 7\njobs 1\r\r\n' % long])
    got = {r.line_no: r for r in exposition.metric_samples(ls, ALLOW).collect()}
    assert got[1].value == 7.0 and got[1].labels["b"] == "1" and len(got[1].labels["a"]) == len(long)
    assert {r.line_no: r.line for r in ls.collect()}[2] == "jobs 1\r"  # only one of two is removed
