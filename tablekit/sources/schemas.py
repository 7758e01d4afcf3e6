"""Declared schemas of the tables the jobs read and write.

Reads pass one of these ``StructType`` s, so types never change silently.  A
column that a file lacks reads as NULL, and one that is not declared is left
out; ``profile_columns`` lists what the files really hold.
"""

from __future__ import annotations

from pyspark.sql import types as T

LAYOFF_REPORTS = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("total_laid_off", T.IntegerType()),
        T.StructField("percentage_laid_off", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("funds_raised_millions", T.IntegerType()),
    ]
)
LAYOFF_COLUMNS = [f.name for f in LAYOFF_REPORTS.fields]
LAYOFF_TEXT_COLUMNS = [f.name for f in LAYOFF_REPORTS.fields if isinstance(f.dataType, T.StringType)]

# The clean layoff table: same columns, ``date`` parsed to a date.
CLEAN_LAYOFFS = T.StructType(
    [
        T.StructField(f.name, T.DateType() if f.name == "date" else f.dataType)
        for f in LAYOFF_REPORTS.fields
    ]
)

STAFF_PROFILES = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("email_address", T.StringType()),
    ]
)

STAFF_PAY = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("salary", T.IntegerType()),
        T.StructField("dept_id", T.IntegerType()),
    ]
)

DEPARTMENTS = T.StructType(
    [
        T.StructField("department_id", T.IntegerType()),
        T.StructField("department_name", T.StringType()),
    ]
)

PAY_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("new_salary", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

USER_SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("last_activity", T.TimestampNTZType()),
    ]
)

PAY_AUDIT_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("action_taken", T.StringType()),
        T.StructField("log_date", T.TimestampNTZType()),
    ]
)

FISCAL_STATUS = T.StructType(
    [
        T.StructField("status_id", T.IntegerType()),
        T.StructField("unit_name", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("fiscal_year_locked", T.IntegerType()),
    ]
)

# Profiles stored before e-mail addresses were kept.
EARLIER_PROFILES = T.StructType([field for field in STAFF_PROFILES.fields if field.name != "email_address"])

# A delivery of new staff: text fields by position.
STAFF_INTAKE = T.StructType([T.StructField("line_no", T.LongType()), *[T.StructField(f"field_{k}", T.StringType()) for k in range(1, 5)]])

SCHEMAS: dict[str, T.StructType] = {
    "layoff_reports": LAYOFF_REPORTS,
    "staff_profiles": STAFF_PROFILES,
    "staff_pay": STAFF_PAY,
    "departments": DEPARTMENTS,
    "pay_updates": PAY_UPDATES,
    "user_sessions": USER_SESSIONS,
    "pay_audit_log": PAY_AUDIT_LOG,
    "fiscal_status": FISCAL_STATUS,
    "earlier_profiles": EARLIER_PROFILES,
    "staff_intake": STAFF_INTAKE,
}

# Declared text lengths (Unicode characters) and required columns of the staff schema.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "staff_profiles": {"first_name": 50, "last_name": 50, "gender": 10, "email_address": 100},
    "staff_pay": {"first_name": 50, "last_name": 50, "occupation": 50},
    "departments": {"department_name": 50},
}
REQUIRED: dict[str, list[str]] = {
    "staff_profiles": ["employee_id"],
    "staff_pay": ["employee_id", "first_name", "last_name"],
    "departments": ["department_id", "department_name"],
}
KEYS: dict[str, str] = {"staff_profiles": "employee_id", "departments": "department_id"}
