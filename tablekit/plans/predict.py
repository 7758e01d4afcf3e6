"""Predict a missing industry from other company attributes.

After the backfill, rows of companies that never carry an industry keep a
NULL one.  We learn industry from the attributes those rows still have --
funding stage, country, location, the last word of the company name
(``Labs``, ``Health``, ``Pay`` ...) and the order of magnitude of funds
raised -- with a multinomial naive Bayes model from Spark ML.  Training is
one distributed aggregation of feature counts per class, so it scales with
the table like any other ``groupBy``; scoring is a per-row vector operation.

``industry_model_accuracy`` measures the model on companies held out by a
hash of their folded name (so no company is in both sets) against always
guessing the most common industry.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import fold
from tablekit.plans.layoffs import cleaned
from tablekit.sources.schemas import LAYOFF_COLUMNS
from tablekit.sources.tables import checkpointed

FEATURES = ["stage", "country", "location", "name_word", "funds_scale"]


def with_features(clean: DataFrame) -> DataFrame:
    """Add categorical feature columns; NULLs become the category ``'?'``."""
    words = F.split(F.trim(F.col("company")), " ")
    name_word = F.when(F.size(words) > 1, fold(F.element_at(words, -1)))
    funds_scale = F.floor(F.log2(F.col("funds_raised_millions").cast("double") + F.lit(1.0))).cast("string")
    exprs: dict[str, Column] = {
        "stage": fold("stage"),
        "country": fold("country"),
        "location": fold("location"),
        "name_word": name_word,
        "funds_scale": funds_scale,
    }
    return clean.withColumns({f"f_{k}": F.coalesce(v, F.lit("?")) for k, v in exprs.items()})


def industry_pipeline(smoothing: float = 1.0) -> Pipeline:
    """Index and one-hot encode the features, index the label, fit multinomial naive Bayes."""
    indexer = StringIndexer(
        inputCols=[f"f_{f}" for f in FEATURES], outputCols=[f"i_{f}" for f in FEATURES], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"i_{f}" for f in FEATURES], outputCols=[f"v_{f}" for f in FEATURES], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"v_{f}" for f in FEATURES], outputCol="features")
    label = StringIndexer(inputCol="industry", outputCol="label")
    model = NaiveBayes(modelType="multinomial", smoothing=smoothing)
    return Pipeline(stages=[indexer, encoder, assembler, label, model])


def fit_industry_model(clean: DataFrame, materialize: bool = True) -> PipelineModel:
    """Fit on rows with an industry.

    Fitting reads the training rows more than once (category indexes, then
    class counts).  With ``materialize`` the feature table is checkpointed to
    the session's checkpoint folder first, so the cleaning is not recomputed
    for every pass; pass False when ``clean`` is already materialised.
    """
    train = with_features(clean.filter(F.col("industry").isNotNull())).select(
        "industry", *[f"f_{f}" for f in FEATURES]
    )
    return industry_pipeline().fit(checkpointed(train) if materialize else train)


def predict_industry(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_industry`` and the model's ``confidence`` in it."""
    labels = model.stages[-2].labels
    scored = model.transform(with_features(rows))
    named = IndexToString(inputCol="prediction", outputCol="predicted_industry", labels=labels).transform(scored)
    return named.select(
        *LAYOFF_COLUMNS,
        "predicted_industry",
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def predict_missing_industry(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows whose industry is still NULL, with a predicted industry and its probability."""
    clean = checkpointed(cleaned(spark, root))
    model = fit_industry_model(clean, materialize=False)
    return predict_industry(model, clean.filter(F.col("industry").isNull()))


def _holdout(df: DataFrame, percent: int) -> Column:
    return F.pmod(F.xxhash64(fold(F.trim(F.col("company")))), F.lit(100)) < percent


def industry_model_accuracy(clean: DataFrame, holdout_percent: int = 20) -> tuple[float, float]:
    """(model accuracy, most-common-industry accuracy) on held-out companies."""
    known = clean.filter(F.col("industry").isNotNull())
    held = known.filter(_holdout(known, holdout_percent))
    train = known.filter(~_holdout(known, holdout_percent))
    model = fit_industry_model(train)
    scored = predict_industry(model, held)
    accuracy = scored.select(F.avg((F.col("predicted_industry") == F.col("industry")).cast("double"))).first()[0]
    top = train.groupBy("industry").count().orderBy(F.desc("count")).first()["industry"]
    baseline = held.select(F.avg((F.col("industry") == F.lit(top)).cast("double"))).first()[0]
    return float(accuracy or 0.0), float(baseline or 0.0)
