"""Table shape operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.operators.shape import add_column, append_rows, conform, insert_select, retype_column, with_defaults
from tablekit.sources.schemas import PAY_AUDIT_LOG, STAFF_PROFILES


def test_conform_casts_and_fills(spark):
    # Made-up profile row given as text.
    df = spark.createDataFrame([("204", "Ewa", "Zielinska", "30", "1994-05-09")], "employee_id string, first_name string, last_name string, age string, birth_date string")
    row = conform(df, STAFF_PROFILES).first()
    assert (row.employee_id, row.age, row.birth_date, row.gender, row.email_address) == (204, 30, dt.date(1994, 5, 9), None, None)
    with pytest.raises(ValueError):
        conform(df.withColumn("extra", F.lit(1)), STAFF_PROFILES)


def test_insert_select_by_position(spark):
    rows = spark.createDataFrame([(1, "Ann Lee", 30)], "a int, b string, c int")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())])
    assert insert_select(rows, schema).first().asDict() == {"id": 1, "name": "Ann Lee", "age": 30}
    with pytest.raises(ValueError):
        insert_select(rows.select("a"), schema)


def test_append_defaults_and_columns(spark):
    log = spark.createDataFrame([(1, 7, "x", None)], PAY_AUDIT_LOG)
    new = spark.createDataFrame([(8,)], "employee_id bigint")
    new = with_defaults(new, {"action_taken": F.lit("created"), "employee_id": F.lit(0)})
    out = append_rows(log, new).collect()
    assert [(r.employee_id, r.action_taken, r.log_id) for r in out] == [(7, "x", 1), (8, "created", None)]
    added = add_column(log, "note", T.StringType())
    assert added.first().note is None
    with pytest.raises(ValueError):
        add_column(log, "log_id", T.LongType())
    assert retype_column(log, "log_id", T.StringType()).schema["log_id"].dataType == T.StringType()


def test_temp_result_is_dropped(spark):
    from tablekit.operators.shape import temp_result

    df = spark.createDataFrame([(1,), (2,)], "x int")
    with temp_result(df, "chosen_rows") as view:
        assert spark.sql("SELECT sum(x) AS s FROM chosen_rows").first().s == 3
        assert view is df
    assert not spark.catalog.tableExists("chosen_rows")


def test_assign_keys_follow_order(spark):
    from tablekit.operators.numbering import assign_keys

    # Made-up department names inserted in this order.
    names = ["Harbour", "Tramways", "Museums", "Archive", "Ferries"]
    df = spark.createDataFrame([(i, n, i % 2) for i, n in enumerate(names)], "pos int, department_name string, _origin long")
    keyed = assign_keys(df, ["pos"], "_origin", "department_id", start=1).orderBy("department_id").collect()
    assert [(r.department_id, r.department_name) for r in keyed] == list(enumerate(names, start=1))
