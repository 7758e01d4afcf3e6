"""Reports of one layoff: planted pairs among invented reports, and the learned model."""

import datetime as dt

import numpy as np

from tablekit.plans import labels, matching
from tablekit.plans.layoffs import cleaned

CLEAN = (
    "company string, location string, industry string, total_laid_off int, percentage_laid_off string, date date, "
    "stage string, country string, funds_raised_millions int"
)


def invented(count=4000, planted=400):
    """Invented reports, a tenth of them by one company, and second reports of some with another date or head count."""
    rng = np.random.default_rng(12)
    start, rows, pairs = dt.date(2020, 3, 1), [], set()
    for k in range(count):
        company = 0 if k % 10 == 0 else int(rng.integers(1, 300))
        day = start + dt.timedelta(days=int(rng.integers(0, 1300)))
        total = int(rng.integers(1, 40)) * 10
        place, stage = f"City {rng.integers(0, 6)}", f"Series {'ABCDE'[rng.integers(0, 5)]}"
        share = f"0.{rng.integers(1, 60)}" if rng.random() < 0.7 else None
        rows.append((f"Firm {company}", place, f"Sector {rng.integers(0, 9)}", total, share, day, stage, "Norway", int(rng.integers(1, 900))))
    for k in rng.permutation(count)[:planted]:
        row = list(rows[k])
        if rng.random() < 0.5:
            row[5] += dt.timedelta(days=int(rng.integers(1, 6)))
        else:
            row[3] += max(1, row[3] // 12)
        if rng.random() < 0.3:
            row[int(rng.choice([4, 8]))] = None
        row[0] = row[0].upper() if rng.random() < 0.3 else row[0]
        rows.append(tuple(row))
        pairs.add(frozenset([(row[0].lower(), row[5], row[3]), (rows[k][0].lower(), rows[k][5], rows[k][3])]))
    return rows, pairs


def test_planted_pairs_are_found(spark, scratch):
    rows, planted = invented()
    found = matching.repeated_reports(spark.createDataFrame(rows + rows[:50], CLEAN), scratch).collect()
    pairs = {frozenset([(r.company.lower(), r.date, r.total_laid_off), (r.company.lower(), r.other_date, r.other_total_laid_off)]) for r in found}
    assert len(pairs & planted) / len(planted) > 0.9
    assert len(pairs & planted) / len(pairs) > 0.9
    assert all(r.probability >= matching.CERTAIN for r in found)


def test_reports_without_a_partner(spark, scratch):
    rows, _ = invented(3, 0)
    assert matching.repeated_reports(spark.createDataFrame(rows[:0], CLEAN), f"{scratch}/a").count() == 0
    nameless = [(None, *row[1:]) for row in rows for _ in range(2)]
    assert matching.repeated_reports(spark.createDataFrame(nameless, CLEAN), f"{scratch}/b").count() == 0


def test_pairs_of_the_odd_tables_differ(spark, data_dir, scratch):
    clean = cleaned(spark, f"{data_dir}/odd")
    found = matching.repeated_reports(clean, scratch).collect()
    assert all((r.date, r.total_laid_off) != (r.other_date, r.other_total_laid_off) for r in found)


def test_learned_probabilities_separate_two_kinds():
    rng = np.random.default_rng(1)
    match = rng.random(20000) < 0.2
    levels = np.where(match[:, None], rng.choice(3, (20000, 4), p=[0.9, 0.07, 0.03]), rng.choice(3, (20000, 4), p=[0.1, 0.3, 0.6]))
    patterns, kind, counts = np.unique(levels, axis=0, return_inverse=True, return_counts=True)
    chance = matching.learn_matches(patterns, counts.astype(float))[kind.ravel()]
    assert ((chance > 0.5) == match).mean() > 0.97 and abs(chance.mean() - 0.2) < 0.02


def test_label_variants_are_found_without_rules(spark):
    counts = {"Crypto": 5, "crypto currency": 2, "CryptoCurrency": 1, "Retail": 3, "Other": 2, "..": 9, "": 9}
    rows = [(label, "United States") for label, n in counts.items() for _ in range(n)] + [("Retail", "united states."), (None, "Norway"), (None, None)]
    found = labels.label_rules(spark.createDataFrame(rows, "industry string, country string")).collect()
    assert {(r.column_name, r.label, r.suggested_label) for r in found} == {
        ("industry", "crypto currency", "Crypto"),
        ("industry", "CryptoCurrency", "Crypto"),
        ("country", "united states.", "United States"),
    }
