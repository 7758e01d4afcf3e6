"""Edge cases: NULL predicates and empty inputs."""

from pyspark.sql import functions as F

from tablekit.operators.clean import deduplicate
from tablekit.operators.mutate import delete_violations, delete_where, guarded_delete, update_where
from tablekit.operators.numbering import assign_ids
from tablekit.operators.ranking import dense_rank_within, global_ranks
from tablekit.plans import companies, layoffs
from tablekit.plans.layoffs import clean_layoff_rows, rank_company_years
from tablekit.sources import tables
from tablekit.sources.schemas import LAYOFF_REPORTS, STAFF_PAY


def pay_rows(spark):
    # Made-up pay rows, one with a NULL salary and one with a NULL department.
    rows = [(1, "Ana", "Lee", "Clerk", 50000, 1), (2, "Bo", "Kim", "Clerk", None, 1), (3, "Cy", "Ng", "Chief", 200000, None)]
    return spark.createDataFrame(rows, STAFF_PAY)


def test_null_predicates_neither_delete_nor_guard(spark):
    pay = pay_rows(spark)
    assert delete_where(pay, F.col("salary") > 100000).count() == 2
    assert delete_where(pay, F.col("dept_id") == 1).count() == 1  # the NULL department stays
    assert delete_violations(pay, F.col("dept_id") == 1, F.col("salary") > 100000).count() == 0
    # The NULL salary is targeted by the condition and not protected, so it can go.
    kept = guarded_delete(pay, F.col("salary").isNull(), F.col("salary") > 100000)
    assert sorted(r.employee_id for r in kept.collect()) == [1, 3]
    raised = update_where(pay, {"salary": F.col("salary") + 1}, F.col("dept_id") == 1)
    assert sorted((r.employee_id, r.salary) for r in raised.collect()) == [(1, 50001), (2, None), (3, 200000)]


def test_empty_inputs(spark):
    raw = spark.createDataFrame([], LAYOFF_REPORTS)
    assert clean_layoff_rows(raw).count() == 0
    assert rank_company_years(clean_layoff_rows(raw)).count() == 0
    assert deduplicate(raw).count() == 0
    pay = spark.createDataFrame([], STAFF_PAY).withColumn("_origin", F.lit(0).cast("bigint"))
    assert global_ranks(pay, "salary", "_origin").count() == 0
    assert assign_ids(pay, "_origin", "id").count() == 0
    assert dense_rank_within(pay, ["dept_id"], "salary", "r").count() == 0


def test_checkpoints_go_to_the_session_folder(spark):
    from tablekit.sources.tables import checkpoint_base, checkpointed

    df = checkpointed(spark.range(5))
    assert df.count() == 5
    base = checkpoint_base(spark).removeprefix("file:")
    assert base in spark.sparkContext.getCheckpointDir()


def test_largest_percentage_ignores_accents(spark):
    largest = lambda *texts: layoffs.max_values(
        spark.createDataFrame([(1, t) for t in texts], "total_laid_off int, percentage_laid_off string")
    ).first()[1]
    assert largest("é", "f", None) == "f"
    assert largest("e", "É", "E") == "É"
    assert largest(None) is None


def test_copies_are_removed_by_more_tasks_in_a_larger_table(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_A_TASK", 50)
    rows = [("Alder" if k % 2 else "alder", k % 7 if k < 600 else k, None) for k in range(1000)]
    found = deduplicate(spark.createDataFrame(rows, "company string, total int, note string"))
    assert found.rdd.getNumPartitions() == 20
    want = [("Alder", k, None) for k in range(7)] + [("Alder" if k % 2 else "alder", k, None) for k in range(600, 1000)]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == want


def test_surviving_copies_are_counted_by_as_many_tasks_as_the_rows_ask_for(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(companies, "task_count", lambda df, rows: asked.append(rows) or 3)
    schema = "company string, location string, industry string, total_laid_off int, percentage_laid_off string, date string, stage string, country string, funds_raised_millions int"
    rows = [(name, "Oslo", "Retail", 5, None, "1/2/2022", "Seed", "Norway", 1) for name in ("Alder", " Alder", "Birch")]
    steps = companies.cleaning_steps(spark.createDataFrame(rows, schema)).orderBy("step_no").collect()
    assert asked == [3] and tuple(steps[-1])[1:] == ("remaining_copies", 3, 1, 3)
