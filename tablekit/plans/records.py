"""Keep staff records complete: load deliveries, find records that disagree, and trace salary changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.functions.text import fold
from tablekit.operators.joins import broadcast_if_small
from tablekit.operators.numbering import assign_keys
from tablekit.operators.shape import add_column, insert_select, with_defaults
from tablekit.sources.schemas import MAX_LENGTHS, STAFF_PROFILES
from tablekit.sources.tables import ORIGIN, checkpointed, path_exists, read_table, read_table_with_origin, workspace, write_table

EMAIL_DOMAIN = "staff.example"


def staff_faults(profiles: DataFrame, pay: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees without a profile or pay row, or with several pay rows, other names or an unknown department.

    Equal pay rows are counted before they are joined, so an employee with very
    many repeated rows is one row there.
    """
    distinct = pay.groupBy(*pay.columns).agg(F.count("*").alias("rows"))
    known = departments.select(F.col("department_id").alias("dept_id"), F.lit(True).alias("known")).distinct()
    distinct = distinct.join(broadcast_if_small(known), "dept_id", "left")
    people = profiles.select("employee_id", F.col("first_name").alias("_first"), F.col("last_name").alias("_last"), F.lit(True).alias("profile"))
    other_name = F.coalesce((fold("first_name") != fold("_first")) | (fold("last_name") != fold("_last")), F.lit(True))
    unknown = F.col("dept_id").isNotNull() & F.col("known").isNull()
    rows_if = lambda condition: F.sum(F.when(condition, F.col("rows")).otherwise(0))
    found = distinct.join(people, "employee_id", "full").groupBy("employee_id").agg(
        F.coalesce(F.bool_or("profile"), F.lit(False)).alias("has_profile"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("pay_rows"),
        F.count("rows").alias("distinct_pay_rows"),
        F.coalesce(rows_if(F.col("profile") & F.col("rows").isNotNull() & other_name), F.lit(0)).alias("name_conflicts"),
        F.coalesce(rows_if(unknown), F.lit(0)).alias("unknown_depts"),
    )
    return found.where("NOT has_profile OR pay_rows != 1 OR name_conflicts > 0 OR unknown_depts > 0")


def salary_requests(pay: DataFrame, updates: DataFrame) -> DataFrame:
    """Every change request once, with its outcome and the time at which the next applied one replaced it."""
    values = ["employee_id", "new_salary", "requested_at"]
    requests = updates.groupBy("update_id").agg(F.min(F.struct(*values)).alias("request")).select("update_id", "request.*")
    paid = pay.select("employee_id", F.lit(True).alias("paid")).distinct()
    outcome = F.when(F.col("paid").isNull(), "unmatched").when(F.col("new_salary") <= 0, "refused").otherwise("applied")
    judged = requests.join(paid, "employee_id", "left").withColumn("outcome", outcome)
    # Requests that change nothing stand alone, so that they never gather under one id.
    alone = F.when(F.col("outcome") != "applied", F.col("update_id"))
    following = Window.partitionBy("employee_id", alone).orderBy("requested_at", "update_id")
    return judged.select("update_id", *values, "outcome", F.lead("requested_at").over(following).alias("valid_to"))


def _email(domain: str) -> Column:
    return F.concat(F.lower("first_name"), F.lit("."), F.lower("last_name"), F.lit(f"@{domain}"))


def check_intake(lines: DataFrame, domain: str = EMAIL_DOMAIN) -> DataFrame:
    """Delivered lines with their fields, the new e-mail address, and the reason for a rejection (NULL if accepted)."""
    named = lines.withColumns({"first_name": F.col("field_1"), "last_name": F.col("field_2")}).withColumn("email_address", _email(domain))
    age = F.when(F.col("field_3").rlike(r"\A-?[0-9]+\z"), F.expr("try_cast(field_3 AS INT)"))
    born = F.when(F.col("field_4").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("field_4", "yyyy-MM-dd"))
    limits = MAX_LENGTHS["staff_profiles"]
    reason = F.when(F.col("field_3").isNotNull() & age.isNull(), "age is not a whole number")
    reason = reason.when(F.col("field_4").isNotNull() & born.isNull(), "birth date is not a day")
    for name in ("first_name", "last_name", "email_address"):
        reason = reason.when(F.length(name) > limits[name], f"{name} is too long")
    return named.withColumns({"age": age, "birth_date": born, "reason": reason})


def run_staff_intake(spark: SparkSession, stored: DataFrame, lines: DataFrame, out_dir: str, batch_id: int = 1, domain: str = EMAIL_DOMAIN) -> DataFrame:
    """Append a delivery to a profile table that gains an e-mail column; returns the table.

    ``lines`` carry the ``_origin`` cell column.  The table lies at
    ``<out_dir>/staff_profiles``, with ``stored`` as batch 0, and rejected lines
    with their reason at ``<out_dir>/rejected``.  A load replaces what an
    earlier try of the same batch wrote and counts its ids from the batches
    before it, so a retry inserts no line twice.  Load batches in order.
    """
    table = f"{out_dir}/staff_profiles"
    if not path_exists(spark, f"{table}/batch_id=0/_SUCCESS"):
        write_table(add_column(stored, "email_address", T.StringType()), f"{table}/batch_id=0")
    checked = checkpointed(check_intake(lines, domain))
    rejected = checked.where("reason IS NOT NULL").select("line_no", "field_1", "field_2", "field_3", "field_4", "reason")
    write_table(rejected, f"{out_dir}/rejected/batch_id={batch_id}")
    before = spark.read.schema(f"{STAFF_PROFILES.simpleString()[7:-1].replace(':', ' ')}, batch_id int").parquet(table).where(F.col("batch_id") < batch_id)
    start = before.agg(F.coalesce(F.max("employee_id"), F.lit(0)) + 1).first()[0]
    keyed = assign_keys(checked.where("reason IS NULL"), ["line_no"], ORIGIN, "employee_id", start)
    columns = ["employee_id", "first_name", "last_name", "age", "birth_date", "email_address"]
    rows = insert_select(keyed.select(*columns), STAFF_PROFILES, columns)
    write_table(with_defaults(rows, {"gender": F.lit(None).cast("string")}), f"{table}/batch_id={batch_id}")
    return spark.read.schema(STAFF_PROFILES).parquet(table).select(*STAFF_PROFILES.fieldNames())


def reconcile_staff_tables(spark: SparkSession, root: str) -> DataFrame:
    """Staff who would go missing or count twice in reports, because their records disagree."""
    return staff_faults(*(read_table(spark, root, name) for name in ("staff_profiles", "staff_pay", "departments")))


def salary_change_history(spark: SparkSession, root: str) -> DataFrame:
    """What became of every salary change request, and until when each applied salary was in force."""
    return salary_requests(read_table(spark, root, "staff_pay"), read_table(spark, root, "pay_updates"))


def load_staff_intake(spark: SparkSession, root: str, domain: str = EMAIL_DOMAIN) -> DataFrame:
    """Load the delivery ``staff_intake`` into a copy of ``earlier_profiles`` and return the whole table."""
    lines = read_table_with_origin(spark, root, "staff_intake")
    return run_staff_intake(spark, read_table(spark, root, "earlier_profiles"), lines, workspace(spark, "staff_intake"), domain=domain)


# --------------------------------------------------------------------------
# DuckDB SQL stating what each report returns, for the tests.
# --------------------------------------------------------------------------

RECONCILE_STAFF_TABLES_SQL = """
WITH p AS (
  SELECT s.*, f.employee_id IS NOT NULL AS known,
         coalesce(strip_accents(lower(s.first_name)) <> strip_accents(lower(f.first_name))
               OR strip_accents(lower(s.last_name)) <> strip_accents(lower(f.last_name)), true) AS other
  FROM staff_pay s LEFT JOIN staff_profiles f USING (employee_id)
),
a AS (
  SELECT employee_id, count(*) AS pay_rows, count(*) FILTER (WHERE known AND other) AS name_conflicts,
         count(*) FILTER (WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT department_id FROM departments)) AS unknown_depts
  FROM p GROUP BY 1
),
d AS (SELECT employee_id, count(*) AS distinct_pay_rows FROM (SELECT DISTINCT * FROM staff_pay) GROUP BY 1),
i AS (SELECT employee_id FROM staff_profiles UNION SELECT employee_id FROM staff_pay)
SELECT i.employee_id, i.employee_id IN (SELECT employee_id FROM staff_profiles) AS has_profile, coalesce(pay_rows, 0) AS pay_rows,
       coalesce(distinct_pay_rows, 0) AS distinct_pay_rows, coalesce(name_conflicts, 0) AS name_conflicts, coalesce(unknown_depts, 0) AS unknown_depts
FROM i LEFT JOIN a USING (employee_id) LEFT JOIN d USING (employee_id)
WHERE NOT has_profile OR coalesce(pay_rows, 0) <> 1 OR name_conflicts > 0 OR unknown_depts > 0
"""

SALARY_CHANGE_HISTORY_SQL = """
WITH r AS (
  SELECT *, CASE WHEN employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM staff_pay WHERE employee_id IS NOT NULL) THEN 'unmatched'
                 WHEN new_salary <= 0 THEN 'refused' ELSE 'applied' END AS outcome
  FROM (SELECT DISTINCT * FROM pay_updates)
)
SELECT *, CASE WHEN outcome = 'applied' THEN
  lead(requested_at) OVER (PARTITION BY employee_id, outcome ORDER BY requested_at NULLS FIRST, update_id) END AS valid_to
FROM r
"""

LOAD_STAFF_INTAKE_SQL = """
WITH n AS (
  SELECT *, lower(field_1) || '.' || lower(field_2) || '@staff.example' AS email FROM staff_intake
),
ok AS (
  SELECT * FROM n
  WHERE (field_3 IS NULL OR (regexp_full_match(field_3, '-?[0-9]+') AND TRY_CAST(field_3 AS INTEGER) IS NOT NULL))
    AND (field_4 IS NULL OR (regexp_full_match(field_4, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(field_4 AS DATE) IS NOT NULL))
    AND coalesce(length(field_1), 0) <= 50 AND coalesce(length(field_2), 0) <= 50 AND coalesce(length(email), 0) <= 100
)
SELECT employee_id, first_name, last_name, age, gender, birth_date, CAST(NULL AS VARCHAR) AS email_address FROM earlier_profiles
UNION ALL
SELECT (SELECT coalesce(max(employee_id), 0) FROM earlier_profiles) + row_number() OVER (ORDER BY line_no), field_1, field_2,
       CAST(field_3 AS INTEGER), NULL, CAST(field_4 AS DATE), email FROM ok
"""
