from shoplake.sources.warehouse import load_tables, table_rows


def test_replace_append_and_failure_isolation(spark, scratch_dir):
    db = "test_wh"
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id int, v string")
    b = spark.createDataFrame([(3, "z")], "id int, v string")
    first = {r.table_name: r for r in load_tables(spark, {"t_a": a, "t_b": b}, db, scratch_dir).collect()}
    assert first["t_a"].status == "loaded" and first["t_a"].rows_loaded == 2
    assert sorted(r.id for r in table_rows(spark, db, "t_a").collect()) == [1, 2]
    appended = load_tables(spark, {"t_a": b}, db, scratch_dir, mode="append").first()
    assert appended.status == "loaded" and appended.rows_loaded == 1
    assert sorted(r.id for r in table_rows(spark, db, "t_a").collect()) == [1, 2, 3]
    # A table whose source cannot be read fails alone and keeps its rows; the next still loads.
    results = {r.table_name: r for r in load_tables(
        spark, {"t_a": f"{scratch_dir}/missing", "t_b": a}, db, scratch_dir).collect()}
    assert results["t_a"].status == "failed" and results["t_a"].rows_loaded == 0 and results["t_a"].message
    assert results["t_b"].status == "loaded"
    assert sorted(r.id for r in table_rows(spark, db, "t_a").collect()) == [1, 2, 3]
    assert sorted(r.id for r in table_rows(spark, db, "t_b").collect()) == [1, 2]
    # A load whose rows fail mid-write leaves the table as it was.
    bad = spark.createDataFrame([("1",), ("x",)], "id string").selectExpr("cast(id as int) as id", "'v' as v")
    r = load_tables(spark, {"t_b": bad}, db, scratch_dir).first()
    assert r.status == "failed"
    assert sorted(r.id for r in table_rows(spark, db, "t_b").collect()) == [1, 2]
