"""Reports over the staff schema: demographics (``staff_profiles``), pay rows
(``staff_pay``, no key: repeated rows and ids each count) and ``departments``.

Text groupings (gender, job title) ignore case and accents and show the
group's code-point-smallest spelling; NULL is one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import concat_strict, contains_ci, like_ci, locate_ci
from tablekit.operators.grouping import folded_aggregate, folded_distinct
from tablekit.operators.joins import broadcast_if_small, small_side
from tablekit.operators.ranking import dense_rank_within, global_ranks
from tablekit.functions.text import fold
from tablekit.operators.numbering import null_safe_join
from tablekit.sources.tables import ORIGIN, read_table, read_table_with_origin

PAY_COLUMNS = ["employee_id", "first_name", "last_name", "occupation", "salary", "dept_id"]


def _pay(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staff_pay")


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staff_profiles")


def join_profiles_pay(profiles: DataFrame, pay: DataFrame, how: str = "inner") -> DataFrame:
    """Pair profile and pay rows on ``employee_id``; columns prefixed ``p_`` (profile) and ``s_`` (pay)."""
    p = profiles.select(*[F.col(c).alias(f"p_{c}") for c in profiles.columns])
    s = pay.select(*[F.col(c).alias(f"s_{c}") for c in pay.columns])
    return p.join(s, p["p_employee_id"] == s["s_employee_id"], how)


# --------------------------------------------------------------------------
# Operators on frames
# --------------------------------------------------------------------------


def salary_tier_column(salary: str = "salary"):
    """Executive above 70,000; Mid_Level 50,000-70,000; Entry_Level below; NULL stays NULL."""
    s = F.col(salary)
    return (
        F.when(s > 70000, "Executive")
        .when(s.between(50000, 70000), "Mid_Level")
        .when(s < 50000, "Entry_Level")
    )


def dept_report(pay: DataFrame, departments: DataFrame, threshold: int = 60000, require_high_earner: bool = False) -> DataFrame:
    """Headcount, payroll and high earners per staffed department (one aggregation)."""
    per_dept = (
        pay.filter(F.col("dept_id").isNotNull())
        .groupBy("dept_id")
        .agg(
            F.count(F.lit(1)).alias("total_employees"),
            F.sum("salary").alias("total_payroll"),
            F.count_if(F.col("salary") > threshold).alias("high_earners_count"),
        )
    )
    if require_high_earner:
        per_dept = per_dept.filter(F.col("high_earners_count") > 0)
    dims = broadcast_if_small(departments)
    joined = per_dept.join(dims, per_dept["dept_id"] == dims["department_id"])
    return joined.select(
        "department_id", "department_name", "total_employees", "total_payroll", "high_earners_count"
    )


def above_group_average(pay: DataFrame, group: str, value: str) -> DataFrame:
    """Rows whose ``value`` is strictly above their (non-NULL) group's average."""
    averages = (
        pay.filter(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.avg(value).alias("_group_avg"))
    )
    return pay.join(small_side(averages), group).filter(F.col(value) > F.col("_group_avg"))


# --------------------------------------------------------------------------
# Queries: (spark, root) -> DataFrame
# --------------------------------------------------------------------------


def dept_salary_dense_rank(spark: SparkSession, root: str) -> DataFrame:
    """Pay rows of staffed departments with the dense rank of salary in the department."""
    staffed = _pay(spark, root).filter(F.col("dept_id").isNotNull())
    return dense_rank_within(staffed, ["dept_id"], "salary", "rank_num").select(*PAY_COLUMNS, "rank_num")


def avg_salary_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Average salary per gender over profiles joined to pay rows."""
    joined = join_profiles_pay(_profiles(spark, root), _pay(spark, root))
    return folded_aggregate(joined, {"gender": "p_gender"}, [("avg_salary", "avg", "s_salary")])


def gender_avg_on_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every joined staff row with its gender's average salary."""
    joined = join_profiles_pay(_profiles(spark, root), _pay(spark, root)).withColumn("_g", fold("p_gender"))
    averages = joined.groupBy("_g").agg(F.avg("s_salary").alias("avg_salary"))
    out = null_safe_join(joined, small_side(averages), ["_g"])
    return out.select(F.col("p_gender").alias("gender"), F.col("p_first_name").alias("first_name"), "avg_salary")


def global_avg_on_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every pay row with the table-wide average salary."""
    pay = _pay(spark, root)
    average = pay.select(F.avg("salary")).scalar()
    return pay.select("first_name", "salary", average.alias("avg_salary"))


def distinct_occupations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct job titles (folded), in order."""
    return folded_distinct(_pay(spark, root), "occupation").orderBy(F.col("occupation").asc_nulls_first())


def avg_age_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Average age per gender."""
    return folded_aggregate(_profiles(spark, root), {"gender": "gender"}, [("avg_age", "avg", "age")])


def dept_headcount_max_salary(spark: SparkSession, root: str) -> DataFrame:
    """Pay rows and top salary per department id."""
    staffed = _pay(spark, root).filter(F.col("dept_id").isNotNull())
    return staffed.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("staff_count"), F.max("salary").alias("max_salary")
    )


def staff_names_a_or_m(spark: SparkSession, root: str) -> DataFrame:
    """Staff whose first name starts with A or M (ignoring case and accents), oldest first."""
    profiles = _profiles(spark, root)
    picked = profiles.filter(like_ci("first_name", "a%") | like_ci("first_name", "m%"))
    return picked.select("first_name", "last_name", "age").orderBy(F.col("age").desc_nulls_last())


def age_range_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Youngest and oldest age per gender."""
    ranges = folded_aggregate(
        _profiles(spark, root), {"gender": "gender"}, [("min_age", "min", "age"), ("max_age", "max", "age")]
    )
    return ranges.orderBy(F.col("gender").desc_nulls_last(), F.col("max_age").desc_nulls_last())


def director_avg_salary(spark: SparkSession, root: str) -> DataFrame:
    """Average salary per director job title, highest first."""
    directors = _pay(spark, root).filter(contains_ci("occupation", "director"))
    out = folded_aggregate(directors, {"occupation": "occupation"}, [("avg_salary", "avg", "salary")])
    return out.orderBy(F.col("avg_salary").desc_nulls_last())


def dept_pay_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per department id: pay rows, lowest and highest salary, and the salary standard deviation.

    The deviation is the sample standard deviation of non-NULL salaries,
    rounded to cents; NULL when a department has fewer than two salaries.
    """
    staffed = _pay(spark, root).filter(F.col("dept_id").isNotNull())
    return staffed.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("staff_count"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.round(F.stddev_samp("salary"), 2).alias("salary_stddev"),
    )


def dept_avg_above_50000(spark: SparkSession, root: str, threshold: int = 50000) -> DataFrame:
    """Departments (NULL included) whose average salary exceeds the threshold."""
    per_dept = _pay(spark, root).groupBy("dept_id").agg(F.avg("salary").alias("average_salary"))
    return per_dept.filter(F.col("average_salary") > threshold)


def highest_paid(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The k best-paid pay rows."""
    pay = _pay(spark, root)
    return pay.orderBy(F.col("salary").desc_nulls_last()).limit(k).select("first_name", "last_name", "salary")


def profile_pay_join(spark: SparkSession, root: str) -> DataFrame:
    """Profiles joined to pay rows: id, names, age and job."""
    joined = join_profiles_pay(_profiles(spark, root), _pay(spark, root))
    return joined.select(
        F.col("p_employee_id").alias("employee_id"),
        F.col("p_first_name").alias("first_name"),
        F.col("p_last_name").alias("last_name"),
        F.col("p_age").alias("age"),
        F.col("s_occupation").alias("occupation"),
    )


def pay_right_join_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every pay row with the matching profile's id and age where one exists."""
    joined = join_profiles_pay(_profiles(spark, root), _pay(spark, root), how="right")
    return joined.select(
        F.col("p_employee_id").alias("employee_id"),
        F.col("s_first_name").alias("first_name"),
        F.col("s_last_name").alias("last_name"),
        F.col("p_age").alias("age"),
        F.col("s_occupation").alias("occupation"),
    )


def old_young_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Staff over 40 labelled old stacked on staff 35 or younger labelled young."""
    profiles = _profiles(spark, root)
    old = profiles.filter(F.col("age") > 40).select("first_name", "last_name", F.lit("old").alias("Old"))
    young = profiles.filter(F.col("age") <= 35).select("first_name", "last_name", F.lit("young").alias("Young"))
    return old.union(young)


def short_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every job title with its first ten characters in lower case."""
    pay = _pay(spark, root)
    return pay.select("occupation", F.lower(F.left(F.col("occupation"), F.lit(10))).alias("short_title"))


def name_letter_ops(spark: SparkSession, root: str) -> DataFrame:
    """Per profile, the position of the first 'e' (ignoring case and accents) and the name with 'a' masked."""
    profiles = _profiles(spark, root)
    return profiles.select(
        "first_name",
        locate_ci("e", "first_name").alias("e_position"),
        F.replace(F.lower("first_name"), F.lit("a"), F.lit("*")).alias("masked"),
    )


def dept_report_all(spark: SparkSession, root: str, threshold: int = 60000) -> DataFrame:
    """Headcount, payroll and high earners for every staffed department."""
    return dept_report(_pay(spark, root), read_table(spark, root, "departments"), threshold)


def dept_report_high_earners(spark: SparkSession, root: str, threshold: int = 60000) -> DataFrame:
    """The department report limited to departments with at least one high earner."""
    return dept_report(
        _pay(spark, root), read_table(spark, root, "departments"), threshold, require_high_earner=True
    )


def staff_by_min_salary(spark: SparkSession, root: str, minimum: int = 60000) -> DataFrame:
    """Staff paid at least ``minimum``."""
    pay = _pay(spark, root)
    return pay.filter(F.col("salary") >= minimum).select("first_name", "last_name", "occupation", "salary")


def young_staff(spark: SparkSession, root: str, below: int = 38) -> DataFrame:
    """Id, full name and age of staff younger than ``below``."""
    profiles = _profiles(spark, root)
    return profiles.filter(F.col("age") < below).select(
        F.col("employee_id").alias("id"),
        concat_strict("first_name", F.lit(" "), "last_name").alias("name"),
        "age",
    )


def top_paid_leaders(
    spark: SparkSession,
    root: str,
    k: int = 2,
    min_age: int = 35,
    min_salary: int = 55000,
    titles: tuple[str, ...] = ("%manager%", "%director%"),
) -> DataFrame:
    """The k best-paid managers or directors over a minimum age and salary, names upper-cased."""
    joined = join_profiles_pay(_profiles(spark, root), _pay(spark, root))
    title_match = None
    for pattern in titles:
        term = like_ci("s_occupation", pattern)
        title_match = term if title_match is None else title_match | term
    picked = joined.filter((F.col("p_age") > min_age) & (F.col("s_salary") > min_salary) & title_match)
    top = picked.orderBy(F.col("s_salary").desc()).limit(k)
    return top.select(
        concat_strict(F.upper("p_first_name"), F.lit(" "), F.upper("p_last_name")).alias("full_name"),
        F.col("s_occupation").alias("occupation"),
        F.col("s_salary").alias("salary"),
    )


def above_avg_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Above-average earners with an age band and their salary rank in the department."""
    pay = _pay(spark, root)
    average = pay.select(F.avg("salary")).scalar()
    joined = join_profiles_pay(_profiles(spark, root), pay)
    kept = joined.filter(F.col("s_dept_id").isNotNull() & (F.col("s_salary") > average)).select(
        concat_strict("p_first_name", F.lit(" "), "p_last_name").alias("employee_name"),
        F.col("s_dept_id").alias("dept_id"),
        F.col("s_salary").alias("salary"),
        F.when(F.col("p_age") >= 40, "Senior").when(F.col("p_age") < 40, "Junior").alias("age_group"),
    )
    ranked = dense_rank_within(kept, ["dept_id"], "salary", "salary_rank")
    return ranked.select("employee_name", "dept_id", "salary", "age_group", "salary_rank")


def above_dept_avg(spark: SparkSession, root: str) -> DataFrame:
    """Pay rows above their department's average salary."""
    above = above_group_average(_pay(spark, root), "dept_id", "salary")
    return above.select(
        "first_name", "last_name", "salary", F.col("_group_avg").alias("average_department_salary")
    )


def salary_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Every pay row labelled with its salary tier."""
    pay = _pay(spark, root)
    return pay.select("first_name", "last_name", "salary", salary_tier_column().alias("salary_tier"))


def above_global_avg(spark: SparkSession, root: str) -> DataFrame:
    """Pay rows above the table-wide average salary."""
    pay = _pay(spark, root)
    average = pay.select(F.avg("salary")).scalar()
    return pay.filter(F.col("salary") > average).select("first_name", "last_name", "salary")


def salary_global_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Row number, rank and dense rank of every pay row by salary, highest first."""
    pay = read_table_with_origin(spark, root, "staff_pay")
    ranked = global_ranks(pay, "salary", ORIGIN)
    return ranked.select("first_name", "last_name", "salary", "row_num", "rank_num", "dense_rank_num")


# --------------------------------------------------------------------------
# DuckDB SQL stating what each report returns, for the tests.
# --------------------------------------------------------------------------


def _fold_sql(column: str) -> str:
    return f"strip_accents(lower({column}))"


_JOIN = "staff_profiles p JOIN staff_pay s ON p.employee_id = s.employee_id"

DEPT_SALARY_DENSE_RANK_SQL = """
SELECT *, CAST(dense_rank() OVER (PARTITION BY dept_id ORDER BY salary DESC NULLS LAST) AS INTEGER) AS rank_num
FROM staff_pay WHERE dept_id IS NOT NULL
"""

AVG_SALARY_BY_GENDER_SQL = f"""
SELECT min(p.gender) AS gender, avg(s.salary) AS avg_salary FROM {_JOIN} GROUP BY {_fold_sql('p.gender')}
"""

GENDER_AVG_ON_ROWS_SQL = f"""
SELECT p.gender AS gender, p.first_name AS first_name,
       avg(s.salary) OVER (PARTITION BY {_fold_sql('p.gender')}) AS avg_salary
FROM {_JOIN}
"""

GLOBAL_AVG_ON_ROWS_SQL = "SELECT first_name, salary, (SELECT avg(salary) FROM staff_pay) AS avg_salary FROM staff_pay"

DISTINCT_OCCUPATIONS_SQL = f"SELECT min(occupation) AS occupation FROM staff_pay GROUP BY {_fold_sql('occupation')}"

AVG_AGE_BY_GENDER_SQL = f"SELECT min(gender) AS gender, avg(age) AS avg_age FROM staff_profiles GROUP BY {_fold_sql('gender')}"

DEPT_HEADCOUNT_MAX_SALARY_SQL = """
SELECT dept_id, CAST(count(*) AS BIGINT) AS staff_count, max(salary) AS max_salary
FROM staff_pay WHERE dept_id IS NOT NULL GROUP BY dept_id
"""

STAFF_NAMES_A_OR_M_SQL = f"""
SELECT first_name, last_name, age FROM staff_profiles
WHERE {_fold_sql('first_name')} LIKE 'a%' OR {_fold_sql('first_name')} LIKE 'm%'
"""

AGE_RANGE_BY_GENDER_SQL = f"""
SELECT min(gender) AS gender, min(age) AS min_age, max(age) AS max_age FROM staff_profiles
GROUP BY {_fold_sql('gender')}
"""

DIRECTOR_AVG_SALARY_SQL = f"""
SELECT min(occupation) AS occupation, avg(salary) AS avg_salary FROM staff_pay
WHERE {_fold_sql('occupation')} LIKE '%director%' GROUP BY {_fold_sql('occupation')}
"""

DEPT_PAY_SPREAD_SQL = """
SELECT dept_id, CAST(count(*) AS BIGINT) AS staff_count, min(salary) AS min_salary, max(salary) AS max_salary,
       round(stddev_samp(salary), 2) AS salary_stddev
FROM staff_pay WHERE dept_id IS NOT NULL GROUP BY dept_id
"""

DEPT_AVG_ABOVE_50000_SQL = """
SELECT dept_id, avg(salary) AS average_salary FROM staff_pay GROUP BY dept_id HAVING avg(salary) > 50000
"""

PROFILE_PAY_JOIN_SQL = f"""
SELECT p.employee_id, p.first_name, p.last_name, p.age, s.occupation FROM {_JOIN}
"""

PAY_RIGHT_JOIN_PROFILE_SQL = """
SELECT p.employee_id, s.first_name, s.last_name, p.age, s.occupation
FROM staff_profiles p RIGHT JOIN staff_pay s ON p.employee_id = s.employee_id
"""

OLD_YOUNG_COHORTS_SQL = """
SELECT first_name, last_name, 'old' AS Old FROM staff_profiles WHERE age > 40
UNION ALL
SELECT first_name, last_name, 'young' FROM staff_profiles WHERE age <= 35
"""

SHORT_TITLES_SQL = "SELECT occupation, lower(left(occupation, 10)) AS short_title FROM staff_pay"

NAME_LETTER_OPS_SQL = f"""
SELECT first_name, CAST(instr({_fold_sql('first_name')}, 'e') AS INTEGER) AS e_position,
       replace(lower(first_name), 'a', '*') AS masked
FROM staff_profiles
"""

_DEPT_REPORT_SQL = """
SELECT d.department_id, d.department_name, CAST(count(*) AS BIGINT) AS total_employees,
       CAST(sum(s.salary) AS BIGINT) AS total_payroll,
       CAST(count(*) FILTER (WHERE s.salary > 60000) AS BIGINT) AS high_earners_count
FROM staff_pay s JOIN departments d ON s.dept_id = d.department_id
GROUP BY d.department_id, d.department_name
"""
DEPT_REPORT_ALL_SQL = _DEPT_REPORT_SQL
DEPT_REPORT_HIGH_EARNERS_SQL = _DEPT_REPORT_SQL + " HAVING count(*) FILTER (WHERE s.salary > 60000) > 0"

STAFF_BY_MIN_SALARY_SQL = "SELECT first_name, last_name, occupation, salary FROM staff_pay WHERE salary >= 60000"

YOUNG_STAFF_SQL = "SELECT employee_id AS id, first_name || ' ' || last_name AS name, age FROM staff_profiles WHERE age < 38"

ABOVE_AVG_RANKED_SQL = f"""
WITH kept AS (
  SELECT p.first_name || ' ' || p.last_name AS employee_name, s.dept_id, s.salary,
         CASE WHEN p.age >= 40 THEN 'Senior' WHEN p.age < 40 THEN 'Junior' END AS age_group
  FROM {_JOIN}
  WHERE s.dept_id IS NOT NULL AND s.salary > (SELECT avg(salary) FROM staff_pay)
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY dept_id ORDER BY salary DESC) AS INTEGER) AS salary_rank FROM kept
"""

ABOVE_DEPT_AVG_SQL = """
WITH a AS (SELECT dept_id, avg(salary) AS average_department_salary FROM staff_pay WHERE dept_id IS NOT NULL GROUP BY dept_id)
SELECT s.first_name, s.last_name, s.salary, a.average_department_salary
FROM staff_pay s JOIN a ON s.dept_id = a.dept_id WHERE s.salary > a.average_department_salary
"""

SALARY_TIERS_SQL = """
SELECT first_name, last_name, salary,
       CASE WHEN salary > 70000 THEN 'Executive' WHEN salary BETWEEN 50000 AND 70000 THEN 'Mid_Level'
            WHEN salary < 50000 THEN 'Entry_Level' END AS salary_tier
FROM staff_pay
"""

ABOVE_GLOBAL_AVG_SQL = "SELECT first_name, last_name, salary FROM staff_pay WHERE salary > (SELECT avg(salary) FROM staff_pay)"
