"""Declared schemas, table readers, staged copies and the job workspace."""

from tablekit.sources.schemas import (
    DEPARTMENTS,
    FISCAL_STATUS,
    LAYOFF_COLUMNS,
    LAYOFF_REPORTS,
    LAYOFF_TEXT_COLUMNS,
    PAY_AUDIT_LOG,
    PAY_UPDATES,
    SCHEMAS,
    STAFF_PAY,
    STAFF_PROFILES,
    USER_SESSIONS,
)
from tablekit.sources.tables import (
    ORIGIN,
    read_table,
    read_table_with_origin,
    stage_copy,
    table_path,
    workspace,
    write_table,
)

__all__ = [
    "DEPARTMENTS",
    "FISCAL_STATUS",
    "LAYOFF_COLUMNS",
    "LAYOFF_REPORTS",
    "LAYOFF_TEXT_COLUMNS",
    "ORIGIN",
    "PAY_AUDIT_LOG",
    "PAY_UPDATES",
    "SCHEMAS",
    "STAFF_PAY",
    "STAFF_PROFILES",
    "USER_SESSIONS",
    "read_table",
    "read_table_with_origin",
    "stage_copy",
    "table_path",
    "workspace",
    "write_table",
]
