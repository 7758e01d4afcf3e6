"""Held-out accuracy of the industry predictor on rows where attributes decide the industry."""

import datetime as dt

from pyspark.sql import functions as F

from tablekit.plans.predict import fit_industry_model, industry_model_accuracy, predict_industry
from tablekit.sources.schemas import CLEAN_LAYOFFS


def made_up_rows(n=400):
    """Invented companies: the funding stage decides the industry, with a little noise and odd rows."""
    rule = {"Seed": "Food", "Series A": "Media", "Series B": "Travel", "Post-IPO": "Retail"}
    stages = list(rule)
    rows = []
    for i in range(n):
        stage = stages[i % 4]
        industry = rule[stage] if i % 10 else "Legal"
        rows.append((f"Co{i} Labs", f"Town{i % 7}", industry, i, None, dt.date(2022, 1, 1), stage, "Chile", i % 50))
    rows.append((None, None, "Food", 1, None, None, None, None, None))
    rows.append(("Odd Co", "Town1", None, 2, "0.5", None, "Seed", None, None))
    return rows


def test_model_beats_majority_on_held_out_companies(spark):
    clean = spark.createDataFrame(made_up_rows(), CLEAN_LAYOFFS)
    accuracy, baseline = industry_model_accuracy(clean, holdout_percent=25)
    assert accuracy >= 0.8
    assert accuracy > baseline


def test_predictions_fill_only_missing_rows(spark):
    clean = spark.createDataFrame(made_up_rows(), CLEAN_LAYOFFS)
    model = fit_industry_model(clean)
    missing = clean.filter(F.col("industry").isNull())
    out = predict_industry(model, missing).collect()
    assert len(out) == 1
    assert out[0].predicted_industry == "Food"
    assert 0.0 < out[0].confidence <= 1.0
