import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest


from shoplake.functions.dates import calendar
from shoplake.operators import cleaning, reports, star
from shoplake.schemas import staged_schema

D = dt.date


def staged_orders(spark, rows):
    return spark.createDataFrame(rows, staged_schema("orders"))


def staged_payments(spark, rows):
    return spark.createDataFrame(rows, staged_schema("payments"))


def u(text=None, day=None):
    return (text, day)


def test_clean_orders_dates_money_repeats(spark):
    rows = [
        ("o1", "c1", u("2024-02-29"), 19.99),
        ("o1", "c1", u("2024-02-29"), 19.99),  # replay
        ("o2", None, u(None, D(2024, 2, 29)), 10.0),
        ("o3", "c3", u("2023-02-29"), 1.005),  # impossible date
        ("o4", "c4", u("04/03/2019"), 2.675),
        ("o5", "c5", u(""), 3.0),
        (None, None, None, None),  # an undecodable message
    ]
    out = {r.order_id: r for r in cleaning.clean_orders(staged_orders(spark, rows)).collect()}
    assert set(out) == {"o1", "o2", "o3", "o4", "o5"}
    assert out["o1"].order_date == D(2024, 2, 29) and out["o1"].order_date_id == "20240229"
    assert out["o1"].total_amount == Decimal("19.99")
    assert out["o2"].order_date_id == "20240229" and out["o2"].customer_id is None
    assert out["o3"].order_date is None and out["o3"].order_date_id is None
    assert out["o4"].order_date is None and out["o5"].order_date is None
    assert out["o4"].total_amount == Decimal("2.67")  # the float is just below 2.675


def test_join_edge_cases(spark):
    orders = cleaning.clean_orders(staged_orders(spark, [
        ("o1", "c1", u("2024-01-01"), 10.0),
        ("o2", "c2", u("2024-01-01"), 20.0),  # unpaid
        ("o3", "c3", u("2024-01-01"), 30.0),  # split payment
        ("o4", "c4", u("2024-01-01"), 40.0),  # repeated order id with other values
        ("o4", "c4", u("2024-01-02"), 40.0),
        (None, "c6", u("2024-01-01"), 60.0),  # null id
    ]))
    payments = cleaning.clean_payments(staged_payments(spark, [
        ("p1", "o1", u("2024-01-02"), 10.0, "PayPal"),
        ("p2", "o9", u("2024-01-02"), 5.0, "PayPal"),  # orphan
        ("p3", "o3", u("2024-01-02"), 10.0, "Credit Card"),
        ("p4", "o3", u("2024-01-03"), 20.0, "Credit Card"),
        ("p5", "o4", u("2024-01-02"), 40.0, "Bank Transfer"),
        ("p6", None, u("2024-01-02"), 60.0, None),
    ]))
    paid = star.paid_orders(orders, payments)
    dim = star.payment_dim(orders, payments)
    assert Counter(r.order_id for r in paid.collect()) == Counter({"o1": 1, "o3": 2, "o4": 2})
    assert Counter(r.payment_id for r in dim.collect()) == Counter({"p1": 1, "p3": 1, "p4": 1, "p5": 2})
    unpaid = reports.unpaid_orders(orders, payments).collect()
    assert [r.order_id for r in unpaid] == ["o2"]
    orphans = {r.payment_id: r.reason for r in reports.orphan_payments(orders, payments).collect()}
    assert orphans == {"p2": "unknown_order", "p6": "null_order_id"}
    rev = reports.revenue_by_quarter_method(orders, payments).collect()
    got = {(r.year, r.quarter, r.payment_method): (r.orders, r.revenue) for r in rev}
    assert got == {
        (2024, 1, "PayPal"): (1, Decimal("10.00")),
        (2024, 1, "Credit Card"): (1, Decimal("30.00")),
        (2024, 1, "Bank Transfer"): (1, Decimal("40.00")),  # o4 twice, p5 counted once
    }
    mismatch = reports.payment_amount_mismatch(orders, payments).collect()
    assert mismatch == []
    top = reports.top_customers_by_spend(orders, payments).collect()
    assert [(r.rank, r.customer_id, r.spend) for r in top] == [
        (1, "c4", Decimal("40.00")), (2, "c3", Decimal("30.00")), (3, "c1", Decimal("10.00"))
    ]


def test_bridge_laws_and_determinism(spark):
    orders = spark.createDataFrame(
        [(f"o{i}", "c", None, "20240101", Decimal("1.00")) for i in range(300)] + [("o0", "c", "pX", "20240101", Decimal("1.00"))],
        "order_id string, customer_id string, payment_id string, order_date_id string, total_amount decimal(12,2)",
    )
    products = spark.createDataFrame([(f"p{i}", "n", "c", Decimal("1.00")) for i in range(5)] + [(None, "n", "c", None)],
                                     "product_id string, name string, category string, price decimal(12,2)")
    bridge = star.order_product_bridge(orders, products, seed=7)
    rows = bridge.collect()
    per_order = Counter(r.order_id for r in rows)
    assert set(per_order) == {f"o{i}" for i in range(300)}
    assert set(per_order.values()) == {1, 2, 3}
    assert len(set((r.order_id, r.product_id) for r in rows)) == len(rows)
    assert {r.product_id for r in rows} <= {f"p{i}" for i in range(5)}
    again = star.order_product_bridge(orders.repartition(7), products.repartition(3), seed=7).collect()
    assert sorted(rows) == sorted(again)
    fact = star.orders_fact(orders, bridge)
    assert fact.count() == len(rows) + per_order["o0"]


def test_bridge_caps_at_product_count(spark):
    orders = spark.createDataFrame([(f"o{i}",) for i in range(50)], "order_id string")
    one = spark.createDataFrame([("only",)], "product_id string")
    rows = star.order_product_bridge(orders, one).collect()
    assert len(rows) == 50 and {r.product_id for r in rows} == {"only"}
    none = spark.createDataFrame([], "product_id string")
    assert star.order_product_bridge(orders, none).count() == 0


def test_calendar_rows(spark):
    cal = {r.date: r for r in calendar(spark, "2010-01-01", "2024-12-31").collect()}
    assert len(cal) == 5479
    r = cal[D(2010, 1, 1)]
    assert (r.date_id, r.weekday, r.day_of_week_num, r.week_of_year, r.month_name, r.quarter) == (
        "20100101", "Friday", 6, 53, "January", 1)
    r = cal[D(2024, 12, 30)]
    assert (r.weekday, r.day_of_week_num, r.day_of_year, r.week_of_year, r.year) == ("Monday", 2, 365, 1, 2024)
    with pytest.raises(ValueError):
        calendar(spark, "2024-01-02", "2024-01-01")


def test_quantiles_and_distinct(spark):
    orders = cleaning.clean_orders(staged_orders(spark, [
        (f"o{i}", f"c{i % 40}", u(f"2024-0{1 + i % 3}-15"), float(i)) for i in range(1, 1001)
    ]))
    months = {r.month: r.customers for r in reports.approx_distinct_customers_by_month(orders).collect()}
    exact = Counter()
    for m in range(3):
        exact[D(2024, m + 1, 1)] = len({i % 40 for i in range(1, 1001) if i % 3 == m})
    assert months == dict(exact)
    q = reports.order_total_quantiles_approx(orders).collect()[0]
    assert q.orders == 1000
    for value, p in [(q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)]:
        assert abs(float(value) - p * 1000) <= 10


def test_bridge_with_one_or_two_products_never_divides_by_zero(spark):
    orders = spark.createDataFrame([(f"o{i}",) for i in range(200)], "order_id string").repartition(4)
    for n in (1, 2, 3):
        products = spark.createDataFrame([(f"p{i}",) for i in range(n)], "product_id string")
        rows = star.order_product_bridge(orders, products).collect()
        per_order = Counter(r.order_id for r in rows)
        assert len(per_order) == 200 and max(per_order.values()) <= n
        assert len(set(rows)) == len(rows)


def test_revenue_by_category_adds_up_to_payments(spark):
    fact = spark.createDataFrame(
        [("o1", "c", "p1", "20240101", Decimal("30.00"), "x"), ("o1", "c", "p1", "20240101", Decimal("30.00"), "y"),
         ("o1", "c", "p2", "20240101", Decimal("30.00"), "x"), ("o1", "c", "p2", "20240101", Decimal("30.00"), "y"),
         ("o2", "c", "p3", "20240101", Decimal("5.00"), "z")],
        "order_id string, customer_id string, payment_id string, order_date_id string, total_amount decimal(12,2), product_id string",
    )
    products = spark.createDataFrame([("x", "n", "Toys", None), ("x", "n", "toys", None), ("y", "n", "Books", None)],
                                     "product_id string, name string, category string, price decimal(12,2)")
    payments = spark.createDataFrame([("p1", None, Decimal("10.00"), "PayPal"), ("p2", None, Decimal("20.00"), "PayPal"),
                                      ("p3", None, Decimal("5.00"), "PayPal")],
                                     "payment_id string, payment_date_id string, amount decimal(12,2), payment_method string")
    got = {r.category: r.revenue for r in reports.revenue_by_category(fact, products, payments).collect()}
    assert got == {"Toys": Decimal("15.00"), "Books": Decimal("15.00"), None: Decimal("5.00")}
    assert sum(got.values()) == Decimal("35.00")


def test_amount_mismatch_counts_a_payment_once(spark):
    # Made-up rows: p1 was sent twice with its date in two forms, p3 misses a cent.
    orders = spark.createDataFrame([("o1", Decimal("10.00")), ("o2", Decimal("5.00"))], "order_id string, total_amount decimal(12,2)")
    payments = spark.createDataFrame([("p1", "o1", Decimal("10.00")), ("p1", "o1", Decimal("10.00")), ("p3", "o2", Decimal("4.99"))],
                                     "payment_id string, order_id string, amount decimal(12,2)")
    got = [tuple(r) for r in reports.payment_amount_mismatch(orders, payments).collect()]
    assert got == [("o2", Decimal("5.00"), Decimal("4.99"), 1)]


def test_star_tables_equal_their_own_jobs(spark, data_dir):
    from shoplake.context import job_dir
    from shoplake.plans import commerce, star_build

    base = f"{data_dir}/sf0.001"
    built = {r.table_name: r for r in star_build.star_schema_build(spark, base).collect()}
    assert all(r.status == "loaded" and r.message is None for r in built.values())
    jobs = {"payment_dim": commerce.payment_dim, "customer_dim": commerce.customer_dim, "product_dim": commerce.product_dim,
            "orders_fact": commerce.orders_fact}
    for name, job in jobs.items():
        stored = spark.read.parquet(f"{job_dir(spark, base, 'star')}/tables/{name}")
        assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, job(spark, base).collect())), name
        assert built[name].row_count == stored.count() > 0


def test_customer_cohorts(spark, data_dir):
    from shoplake.plans import commerce

    base = f"{data_dir}/sf0.01"
    months = {}
    for r in commerce.clean_orders(spark, base).where("customer_id is not null and order_date is not null").collect():
        months.setdefault(r.customer_id, set()).add(r.order_date.year * 12 + r.order_date.month - 1)
    size = Counter(min(m) for m in months.values())
    active = Counter((min(m), x - min(m)) for m in months.values() for x in m)
    got = {(r.cohort_month.year * 12 + r.cohort_month.month - 1, r.months_since): (r.customers, r.cohort_size, r.retention)
           for r in commerce.customer_cohorts(spark, base).collect()}
    assert got == {(c, k): (n, size[c], n / size[c]) for (c, k), n in active.items()}
