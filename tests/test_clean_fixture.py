"""Known answers of the cleaning pipeline on a small dirty feed."""

import pytest
from pyspark.sql import functions as F

from tablekit.plans import layoffs
from tests import fixtures


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("layoffs"))
    fixtures.write_layoffs(spark, path)
    return path


def test_clean_rows(spark, root):
    rows = layoffs.cleaned(spark, root).collect()
    assert len(rows) == 8
    assert sum(r.total_laid_off or 0 for r in rows) == 312
    by = {(r.company, r.total_laid_off, str(r.date)): r for r in rows}
    alder = [r for r in rows if r.company == "Alder" and r.total_laid_off == 100]
    assert len(alder) == 2  # one copy kept, plus the trimmed ' Alder'
    assert by[("Alder", 50, "2021-04-01")].industry == "Retail"
    assert by[("Alder", 50, "2021-04-01")].country == "United States"
    assert by[("Birch", None, "2022-01-02")].industry == "Crypto"
    assert by[("Cedar", 30, "None")].industry == "Travel"
    assert by[("Dogwood", 20, "2022-06-01")].industry is None
    assert by[(None, 7, "2022-06-01")].industry is None
    assert not [r for r in rows if r.company == "Cedar" and r.total_laid_off is None]


def test_rolling_monthly(spark, root):
    rows = layoffs.rolling_monthly_total(spark, root).orderBy("month").collect()
    assert [(r.month, r.rol_total) for r in rows] == [("2021-03", 200), ("2021-04", 250), ("2022-01", 250), ("2022-06", 282)]


def test_running_total_and_share_for_retail(spark, root):
    running = layoffs.industry_running_total(spark, root).filter("industry = 'Retail'")
    assert sorted(r.industry_running_total for r in running.collect()) == [200, 200, 250]
    share = layoffs.industry_share(spark, root).filter("industry = 'Retail'")
    assert sorted(r.percentage for r in share.collect()) == [20.0, 40.0, 40.0]


def test_shutdowns_and_max(spark, root):
    assert sorted(r.company for r in layoffs.full_shutdowns(spark, root).collect()) == ["Birch", "Cedar"]
    row = layoffs.layoff_max_values(spark, root).first()
    assert (row.max_total_laid_off, row.max_percentage_laid_off) == (100, "1.0")


def test_invalid_date_counted(spark, tmp_path):
    root = str(tmp_path)
    fixtures.write_layoffs(spark, root, fixtures.LAYOFFS + [("Elm", "Food", 3, None, "2/30/2021", "Chile")])
    run = layoffs.run_clean_job(spark, f"{root}/layoff_reports.parquet", str(tmp_path / "out"))
    assert run.failed_dates == 1
    stored = spark.read.parquet(run.clean_path)
    assert stored.filter("company = 'Elm'").first().date is None
    assert stored.count() == 9


def test_two_donors_take_the_smallest(spark, tmp_path):
    root = str(tmp_path)
    rows = [
        ("Fir", "Travel", 1, None, "1/1/2022", "Chile"),
        ("fír", "Food", 2, None, "1/1/2022", "Chile"),
        ("Fir", None, 3, None, "1/2/2022", "Chile"),
    ]
    fixtures.write_layoffs(spark, root, rows)
    filled = layoffs.cleaned(spark, root).filter(F.col("total_laid_off") == 3).first()
    assert filled.industry == "Food"


def test_group_summing_to_zero_has_null_share(spark, tmp_path):
    root = str(tmp_path)
    rows = [
        ("Gum", "Legal", 5, None, "1/1/2022", "Chile"),
        ("Hazel", "Legal", -5, None, "1/1/2022", "Chile"),
        ("Ivy", "Legal", None, "0.5", "1/1/2022", "Chile"),
    ]
    fixtures.write_layoffs(spark, root, rows)
    shares = layoffs.industry_share(spark, root).collect()
    assert {r.sum_layoff for r in shares} == {0}
    assert {r.percentage for r in shares} == {None}


def test_accented_names_group_together(spark, tmp_path):
    root = str(tmp_path)
    rows = [
        ("Jéna", "Legal", 5, None, "1/1/2022", "Chile"),
        ("JENA", "Legal", 7, None, "2/1/2022", "Chile"),
    ]
    fixtures.write_layoffs(spark, root, rows)
    totals = layoffs.company_totals(spark, root).collect()
    assert [(r.company, r.sum_of_layoffs) for r in totals] == [("JENA", 12)]


def test_reports_come_sorted(spark, root):
    totals = [r.sum_of_layoffs for r in layoffs.company_totals(spark, root).collect()]
    assert totals == sorted(totals, key=lambda v: (v is None, -(v or 0)))
    months = [r.month for r in layoffs.monthly_totals(spark, root).collect()]
    assert months == sorted(months)
    years = [r.sum_of_layoffs for r in layoffs.yearly_totals(spark, root).collect()]
    assert years == sorted(years, key=lambda v: (v is None, -(v or 0)))


def test_unparsed_dates_are_counted(spark, tmp_path):
    root = str(tmp_path)
    fixtures.write_layoffs(spark, root, fixtures.LAYOFFS + [("Elm", "Food", 3, None, "13/1/2022", "Chile"), ("Oak", "Food", 4, None, "2022-07-15", "Chile")])
    raw = layoffs.read_table(spark, root, "layoff_reports")
    assert layoffs.count_unparsed_dates(raw) == 2
    parsed = layoffs.parse_layoff_dates(spark, root)
    assert parsed.filter("date IS NULL").count() == 3
