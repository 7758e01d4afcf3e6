"""Schema rule checks and column profiles over the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tablekit.operators.keys import table_keys
from tablekit.operators.quality import column_profile, constraint_violations
from tablekit.sources.schemas import KEYS, MAX_LENGTHS, REQUIRED, SCHEMAS
from tablekit.sources.tables import read_table, table_path

STAFF_TABLES = ["staff_profiles", "staff_pay", "departments"]
PROFILED_TABLES = [
    "layoff_reports",
    "staff_profiles",
    "staff_pay",
    "departments",
    "pay_updates",
    "user_sessions",
    "pay_audit_log",
    "fiscal_status",
]
KEYED_TABLES = [*PROFILED_TABLES, "earlier_profiles", "staff_intake"]


def check_table_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the staff schema's required columns, keys and text lengths."""
    parts = [
        constraint_violations(
            read_table(spark, root, t),
            t,
            not_null=REQUIRED.get(t, []),
            unique_key=KEYS.get(t),
            max_lengths=MAX_LENGTHS.get(t),
        )
        for t in STAFF_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types, row counts and NULL counts of every table, as its files hold them.

    The declared schemas play no part, so added, missing and retyped columns show.
    """
    stored = spark.read.option("mergeSchema", "true")
    parts = [column_profile(stored.parquet(table_path(root, t)), t) for t in PROFILED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def find_table_keys(spark: SparkSession, root: str) -> DataFrame:
    """The columns that could serve as a key of each table, as several are stored without a declared one."""
    return reduce(DataFrame.unionByName, [table_keys(read_table(spark, root, t), t) for t in KEYED_TABLES])


# --------------------------------------------------------------------------
# DuckDB SQL stating what each report returns, generated from the declared schemas.
# --------------------------------------------------------------------------


def _constraints_sql() -> str:
    parts = []
    for t in STAFF_TABLES:
        for c in REQUIRED.get(t, []):
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
                f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {t}"
            )
        for c, n in MAX_LENGTHS.get(t, {}).items():
            parts.append(
                f"SELECT '{t}', '{c}', 'max_length', CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) FROM {t}"
            )
        if t in KEYS:
            k = KEYS[t]
            parts.append(
                f"SELECT '{t}', '{k}', 'unique', CAST(coalesce(sum(n), 0) AS BIGINT) FROM "
                f"(SELECT count(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)"
            )
    return "\nUNION ALL\n".join(parts)


def _profile_sql() -> str:
    parts = []
    for t in PROFILED_TABLES:
        for f in SCHEMAS[t].fields:
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
                f"CAST(count(*) AS BIGINT) AS row_count, "
                f"CAST(count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS BIGINT) AS null_count FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


def _keys_sql() -> str:
    """Group each table by every set of its columns, and keep the sets without repeats that hold no smaller one."""
    parts = []
    for t in KEYED_TABLES:
        names = SCHEMAS[t].fieldNames()
        bits = {c: 1 << (len(names) - 1 - k) for k, c in enumerate(names)}
        in_key = " OR ".join(f'(g & {bit} = 0 AND "{c}" IS NULL)' for c, bit in bits.items())
        listed = ", ".join(f"CASE WHEN g & {bit} = 0 THEN '{c}' END" for c, bit in bits.items())
        columns = ", ".join(f'"{c}"' for c in names)
        parts.append(
            f"""SELECT '{t}' AS table_name, concat_ws(',', {listed}) AS key_columns,
    (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {t})) AS surplus_rows, null_rows
FROM (
    SELECT g, null_rows, list(g) OVER () AS all_keys
    FROM (
        SELECT g, CAST(count(*) FILTER (WHERE {in_key}) AS BIGINT) AS null_rows
        FROM (SELECT {columns}, GROUPING_ID({columns}) AS g, count(*) AS n FROM (SELECT DISTINCT {columns} FROM {t}) GROUP BY CUBE ({columns}))
        WHERE g < {(1 << len(names)) - 1}
        GROUP BY g HAVING max(n) = 1
    )
)
WHERE len(list_filter(all_keys, lambda k: k <> g AND k | g = k)) = 0"""
        )
    return "\nUNION ALL\n".join(parts)


CHECK_TABLE_CONSTRAINTS_SQL = _constraints_sql()
PROFILE_COLUMNS_SQL = _profile_sql()
FIND_TABLE_KEYS_SQL = _keys_sql()
