"""Customers are erased from every store, and nothing else is."""

from collections import Counter

import pytest

from shoplake.plans import commerce, erasure


def _ids(store, rows):
    """The customer id of every row, whatever the store holds."""
    if store == "topic":
        rows = erasure.decode_messages(rows, "customers")
    return Counter(r.customer_id for r in rows.select("customer_id").collect())


def test_stopped_run_is_finished_by_the_next_and_a_further_one_erases_nothing(spark, data_dir, scratch_dir, monkeypatch):
    base = f"{data_dir}/sf0.001"
    erasure.erase_customers(spark, base, spark.createDataFrame([], "customer_id string"), scratch_dir)
    full = {x: erasure.current_rows(spark, f"{scratch_dir}/{x}").count() for x in erasure.STORES}
    ids = commerce.customer_dim(spark, base).select("customer_id").where("customer_id is not null").distinct().orderBy("customer_id").limit(5)
    write, left = erasure.add_load, [2]

    def failing(*args):
        left[0] -= 1
        if left[0] < 0:
            raise RuntimeError("made to fail at the third store")
        write(*args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(erasure, "add_load", failing)
        erasure.erase_customers(spark, base, ids, scratch_dir)
    assert erasure.current_rows(spark, f"{scratch_dir}/staging").count() == full["staging"]
    second = {r.store: r.rows_erased for r in erasure.erase_customers(spark, base, ids, scratch_dir).collect()}
    assert second["landing"] == second["topic"] == 0 and second["staging"] >= 5 and second["customer_dim"] >= 5
    assert len(erasure.superseded_versions(spark, scratch_dir)) == 4
    third = erasure.erase_customers(spark, base, ids, scratch_dir).collect()
    assert all(r.rows_erased == 0 and r.rows_before == r.rows_left < full[r.store] for r in third)
    assert len(erasure.superseded_versions(spark, scratch_dir)) == 4  # nothing was written again
