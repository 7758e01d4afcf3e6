"""Small made-up tables with hand-worked answers.

All names, titles and companies below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from tablekit.sources.schemas import SCHEMAS
from tablekit.sources.tables import table_path

# (id, first, last, age, gender, salary, dept, occupation); Selma has no profile row.
STAFF = [
    (101, "Ingrid", "Solheim", 52, "Female", 82000, 10, "Director of Harbours"),
    (102, "Marek", "Dvorak", 27, "Male", 41000, 10, "Crane Operator"),
    (103, "Yusuf", "Adeyemi", 48, "Male", 58500, 20, "Tram Depot Manager"),
    (104, "Alina", "Petrescu", 31, "Female", 47500, 20, "Timetable Planner"),
    (105, "Selma", "Nygaard", None, None, 66000, 20, "Deputy Tram Director"),
    (106, "Oskar", "Lindqvist", 58, "Male", 39000, 30, "Museum Guard"),
    (107, "Mina", "Farouk", 45, "Female", 73500, 30, "Museum Director"),
    (108, "Tomas", "Varga", 33, "Male", 73500, None, "Festival Manager"),
    (109, "Anselm", "Krug", 24, "Male", 28000, 10, "Dock Apprentice"),
    (110, "Beatriz", "Lopes", 39, "Female", 51000, 40, "Archivist"),
]
NO_PROFILE = 105
DEPARTMENTS = [(10, "Harbour"), (20, "Tramways"), (30, "Museums"), (40, "Archive"), (50, "Ferries")]

# Dirty layoff rows: location 'X', stage 'Seed', funds NULL throughout.
# (company, industry, total, percentage, date, country)
LAYOFFS = [
    ("Alder", "Retail", 100, "0.1", "3/6/2021", "United States"),
    ("Alder", "Retail", 100, "0.1", "3/6/2021", "United States"),
    ("alder", "Retail", 100, "0.1", "3/6/2021", "United States"),
    (" Alder", "Retail", 100, "0.1", "3/6/2021", "United States"),
    ("Alder", "", 50, None, "04/01/2021", "United States."),
    ("Birch", "crypto currency", None, "1.0", "1/2/2022", "Chile"),
    ("Cedar", "Travel", None, None, "5/5/2022", "Chile"),
    ("Cedar", None, 30, "1", None, "Chile"),
    ("Dogwood", None, 20, "0.5", "6/1/2022", "Chile"),
    (None, "Media", 5, None, "6/1/2022", "Chile"),
    (None, None, 7, None, "6/1/2022", "Chile"),
]


def write_staff(spark, root: str) -> None:
    profiles = [
        (i, f, l, a, g, dt.date(2024 - a, 1, 1) if a else None, None)
        for i, f, l, a, g, _, _, _ in STAFF
        if i != NO_PROFILE
    ]
    pay = [(i, f, l, o, s, d) for i, f, l, _, _, s, d, o in STAFF]
    write(spark, root, "staff_profiles", profiles)
    write(spark, root, "staff_pay", pay)
    write(spark, root, "departments", DEPARTMENTS)


def write_layoffs(spark, root: str, rows=None) -> None:
    full = [(c, "X", i, t, p, d, "Seed", k, None) for c, i, t, p, d, k in (rows or LAYOFFS)]
    write(spark, root, "layoff_reports", full)


def write(spark, root: str, name: str, rows) -> None:
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(table_path(root, name))
