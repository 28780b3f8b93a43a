"""Counters that restart, and records that change from one generation to the next, over made-up rows."""

import datetime as dt
import random

from shoplake.operators import exposition
from shoplake.operators.history import record_versions

SAMPLES = "ts timestamp, scrape_id long, line_no int, name string, labels map<string,string>, value double"


def test_counters_that_restart(spark):
    at = lambda day, hour: dt.datetime(2025, 12, day, hour)
    task = {"airflow_id": "a", "dag_id": "d", "task_id": "t"}
    done = {**task, "state": "success"}
    rows = [
        (at(1, 1), 1, 1, exposition.START, task, 5.0),  # the first sample adds nothing
        (at(1, 2), 2, 1, exposition.START, dict(reversed(task.items())), 7.0),
        (at(1, 2), 3, 1, exposition.START, task, 3.0),  # equal time: a restart by scrape_id
        (at(2, 0), 4, 2, exposition.START, task, float("inf")),  # no sample
        (at(3, 0), 5, 1, exposition.START, task, 4.0),  # continues from two days before
        (at(3, 1), 6, 1, exposition.START, task, 1.0),
        (at(1, 1), 1, 3, exposition.FINISH, done, 1.0),
        (at(3, 1), 6, 3, exposition.FINISH, done, 0.5),
        (at(3, 1), 6, 4, exposition.DURATION, task, 9.0),
        (at(4, 1), 7, 4, exposition.DURATION, task, 19.0),
        (at(4, 1), 7, 5, exposition.RUNS, task, 1.0),
        (at(4, 2), 8, 5, exposition.RUNS, task, 5.0),
        (at(4, 2), 8, 6, "af_agg_dagbag_size", {}, 5.0),
    ]
    got = exposition.task_report_daily(spark.createDataFrame(rows, SAMPLES)).collect()
    assert {r.day.day: tuple(r)[4:] for r in got} == {
        1: (5.0, 0.0, 0.0, 0.0, None), 3: (2.0, 0.5, 0.0, 0.0, None), 4: (0.0, 0.0, 0.0, 4.0, 2.5)
    }
    assert {tuple(r)[1:4] for r in got} == {("a", "d", "t")}


def test_versions_of_records(spark):
    rows = [
        ("a", "x", None, 2), ("a", "x", None, 3), ("a", "x", "1", 5), ("a", "x", None, 7), ("a", "x", "0", 5),
        ("a", "x", None, None), ("b", None, None, 4), ("b", None, None, 10), ("b", " ", None, 11), ("b", " ", None, 11),
    ]
    random.Random(1).shuffle(rows)
    got = record_versions(spark.createDataFrame(rows, "id string, name string, phone string, generation int"), "id", ["name", "phone"])
    assert sorted(tuple(r) for r in got.select("id", "version", "from_generation", "to_generation", "phone").collect()) == [
        ("a", 1, 2, 5, None), ("a", 2, 5, 7, "1"), ("a", 3, 7, None, None), ("b", 1, 4, 11, None), ("b", 2, 11, None, None),
    ]
