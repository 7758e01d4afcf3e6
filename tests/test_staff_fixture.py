"""Known answers on the small staff tables."""

import pytest
from pyspark.sql import functions as F

from tablekit.plans import maintenance, staff
from tablekit.operators.mutate import DeleteRefused, guarded_delete
from tablekit.sources.tables import read_table
from tests import fixtures


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("staff"))
    fixtures.write_staff(spark, path)
    return path


def ids_of(df, first_names_col="first_name"):
    by_name = {f: i for i, f, *_ in fixtures.STAFF}
    return sorted(by_name[r[first_names_col]] for r in df.collect())


def test_names_a_or_m_ignore_case(spark, root):
    rows = staff.staff_names_a_or_m(spark, root).collect()
    assert [r.first_name for r in rows] == ["Mina", "Alina", "Marek", "Anselm"]


def test_salary_tiers(spark, root):
    tiers = {r.salary_tier: r.n for r in staff.salary_tiers(spark, root).groupBy("salary_tier").agg(F.count("*").alias("n")).collect()}
    assert tiers == {"Executive": 3, "Mid_Level": 3, "Entry_Level": 4}


def test_above_global_avg(spark, root):
    assert ids_of(staff.above_global_avg(spark, root)) == [101, 103, 105, 107, 108]
    avg = {r.avg_salary for r in staff.global_avg_on_rows(spark, root).collect()}
    assert avg == {56000.0}


def test_joins(spark, root):
    assert staff.profile_pay_join(spark, root).count() == 9
    right = staff.pay_right_join_profile(spark, root).collect()
    assert len(right) == 10
    assert [(r.first_name, r.employee_id, r.age) for r in right if r.employee_id is None] == [("Selma", None, None)]


def test_above_dept_avg(spark, root):
    assert ids_of(staff.above_dept_avg(spark, root)) == [101, 103, 105, 107]


def test_gender_averages(spark, root):
    ages = {r.gender: round(r.avg_age, 4) for r in staff.avg_age_by_gender(spark, root).collect()}
    assert ages == {"Female": 41.75, "Male": 38.0}
    pay = {r.gender: round(r.avg_salary, 4) for r in staff.avg_salary_by_gender(spark, root).collect()}
    assert pay == {"Female": 63500.0, "Male": 48000.0}


def test_dept_avg_above_50000(spark, root):
    found = {r.dept_id for r in staff.dept_avg_above_50000(spark, root).collect()}
    assert found == {10, 20, 30, 40, None}


def test_global_ranks(spark, root):
    rows = staff.salary_global_ranks(spark, root).orderBy("row_num").collect()
    assert [r.row_num for r in rows] == list(range(1, 11))
    assert [r.rank_num for r in rows] == [1, 2, 2, 4, 5, 6, 7, 8, 9, 10]
    assert [r.dense_rank_num for r in rows] == [1, 2, 2, 3, 4, 5, 6, 7, 8, 9]
    assert [r.salary for r in rows] == sorted((s for *_, s, _, _ in fixtures.STAFF), reverse=True)


def test_cohorts(spark, root):
    rows = staff.old_young_cohorts(spark, root).collect()
    by_name = {f: i for i, f, *_ in fixtures.STAFF}
    old = sorted(by_name[r.first_name] for r in rows if r.Old == "old")
    young = sorted(by_name[r.first_name] for r in rows if r.Old == "young")
    assert (old, young) == ([101, 103, 106, 107], [102, 104, 108, 109])


def test_procedures(spark, root):
    assert ids_of(staff.staff_by_min_salary(spark, root)) == [101, 105, 107, 108]
    report = sorted(tuple(r) for r in staff.dept_report_all(spark, root).collect())
    assert [(r[0], r[2], r[3], r[4]) for r in report] == [(10, 3, 151000, 1), (20, 3, 172000, 1), (30, 2, 112500, 1), (40, 1, 51000, 0)]
    high = sorted(r.department_id for r in staff.dept_report_high_earners(spark, root).collect())
    assert high == [10, 20, 30]
    young = sorted(r.id for r in staff.young_staff(spark, root).collect())
    assert young == [102, 104, 108, 109]


def test_top_paid_leaders(spark, root):
    rows = staff.top_paid_leaders(spark, root).collect()
    assert [r.full_name for r in rows] == ["INGRID SOLHEIM", "MINA FAROUK"]


def test_above_avg_ranked(spark, root):
    rows = staff.above_avg_ranked(spark, root).collect()
    by_name = {f"{f} {l}": i for i, f, l, *_ in fixtures.STAFF}
    assert sorted((by_name[r.employee_name], r.salary_rank) for r in rows) == [(101, 1), (103, 1), (107, 1)]


def test_guarded_update_keeps_old_salary(spark, root):
    pay = read_table(spark, root, "staff_pay")
    requests = spark.createDataFrame(
        [(1, 105, 0, "2024-01-01 00:00:00")], "update_id bigint, employee_id bigint, new_salary int, requested_at string"
    ).withColumn("requested_at", F.col("requested_at").cast("timestamp_ntz"))
    from tablekit.operators.mutate import apply_requests

    updated = apply_requests(pay, requests, "employee_id", "salary", "new_salary", ["requested_at", "update_id"], lambda v: v.isNull() | (v > 0))
    assert updated.filter("employee_id = 105").first().salary == 66000


def test_guarded_delete_refuses_protected_row(spark, root):
    pay = read_table(spark, root, "staff_pay")
    # A made-up executive row earning above the protected threshold.
    chief = spark.createDataFrame([(111, "Petra", "Ilves", "Harbour Master General", 130000, 10)], pay.schema)
    grown = pay.unionByName(chief)
    with pytest.raises(DeleteRefused):
        guarded_delete(grown, F.col("employee_id") == 111, F.col("salary") > 100000)
    assert guarded_delete(grown, F.col("employee_id") == 103, F.col("salary") > 100000).count() == 10


def test_annual_raise_payroll(spark, root):
    raised = maintenance.compound_raise(spark, root, dept=10, periods=1)
    assert raised.filter("dept_id = 10").agg(F.sum("salary")).first()[0] == 158550


def test_raise_over_many_periods(spark, root):
    """The plan does not grow with the periods, and each period rounds on its own."""
    want = 28000
    for _ in range(30):
        want = (want * 105 + 50) // 100
    short = maintenance.compound_raise(spark, root, dept=10, periods=2)
    long = maintenance.compound_raise(spark, root, dept=10, periods=30)
    assert long.filter("employee_id = 109").first().salary == want
    size = lambda df: len(df._jdf.queryExecution().optimizedPlan().toString())
    assert size(long) < size(short) + 20


def test_sorted_staff_reports(spark, root):
    ranges = [(r.gender, r.max_age) for r in staff.age_range_by_gender(spark, root).collect()]
    assert ranges == [("Male", 58), ("Female", 52)]
    titles = [r.occupation for r in staff.distinct_occupations(spark, root).collect()]
    assert titles == sorted(titles)
    ages = [r.age for r in staff.staff_names_a_or_m(spark, root).collect()]
    assert ages == sorted(ages, reverse=True)
