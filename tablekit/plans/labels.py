"""Find variant spellings of labels by what they have in common, and suggest one label for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import fold
from tablekit.sources.tables import checkpointed, read_table

LABELS = ("industry", "country")
# Characters of one piece of a label.
PIECE = 3


def label_rules(rows: DataFrame, columns: tuple[str, ...] = LABELS) -> DataFrame:
    """For each label in ``columns``, the near label on the most rows, if that is on more rows than the label itself.

    Labels are compared by their letters and digits, without case and accents.
    Two are near if they share four fifths of the three-letter pieces of the
    one that has fewer.

    Only labels that may be near are compared.  Of its rarest pieces, as many
    as it may lack and one more, a label shares at least one with every near
    label that has no fewer pieces, so they meet in a join on these.
    """
    named = F.explode(F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(name).alias("label")) for name in columns)))
    text = F.regexp_replace(fold("label"), r"[^\p{L}\p{N}]", "")
    runs = F.transform(F.sequence(F.lit(1), F.length("text") - PIECE + 1), lambda k: F.col("text").substr(k, F.lit(PIECE)))
    labels = rows.select(named.alias("x")).select("x.*").where("label IS NOT NULL").groupBy("column_name", "label").agg(F.count("*").alias("rows"))
    labels = checkpointed(
        labels.withColumn("text", text).where("text != ''")
        .withColumn("pieces", F.when(F.length("text") < PIECE, F.array("text")).otherwise(F.array_distinct(runs)))
        .select("column_name", "label", "rows", "pieces", F.size("pieces").alias("size"))
    )
    pieces = labels.withColumn("piece", F.explode("pieces"))
    common = pieces.groupBy("column_name", "piece").agg(F.count("*").alias("labels"))
    # A label has no more pieces than characters.
    by_rarity = pieces.join(common, ["column_name", "piece"]).groupBy("column_name", "label", "rows", "pieces", "size").agg(
        F.sort_array(F.collect_list(F.struct("labels", "piece"))).alias("rarest")
    )
    telling = by_rarity.withColumn("rarest", F.expr("slice(rarest.piece, 1, cast(size - (4 * size + 4) div 5 + 1 as int))")).withColumn("piece", F.explode("rarest"))
    other = pieces.select("column_name", "piece", *(F.col(name).alias(f"other_{name}") for name in ("label", "rows", "pieces", "size")))
    near = (
        telling.join(other, ["column_name", "piece"]).where("label != other_label AND size <= other_size").drop("piece", "rarest").distinct()
        .where(F.size(F.array_intersect("pieces", "other_pieces")) * 5 >= F.col("size") * 4)
        .select("column_name", F.struct("label", "rows").alias("a"), F.struct(F.col("other_label").alias("label"), F.col("other_rows").alias("rows")).alias("b"))
    )
    both = near.union(near.select("column_name", "b", "a")).where("a.rows < b.rows")
    best = both.groupBy("column_name", "a").agg(F.min(F.struct((-F.col("b.rows")).alias("less"), F.col("b.label").alias("label"))).alias("best"))
    return best.select(
        "column_name",
        F.col("a.label").alias("label"),
        F.col("a.rows").alias("row_count"),
        F.col("best.label").alias("suggested_label"),
        (-F.col("best.less")).alias("suggested_row_count"),
    )


def suggest_label_rules(spark: SparkSession, root: str) -> DataFrame:
    """Suggested labels for variant spellings of industries and countries in the raw feed."""
    return label_rules(read_table(spark, root, "layoff_reports"))


SUGGEST_LABEL_RULES_SQL = """
WITH labels AS (
  SELECT 'industry' AS column_name, industry AS label, count(*) AS n FROM layoff_reports WHERE industry IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'country', country, count(*) FROM layoff_reports WHERE country IS NOT NULL GROUP BY ALL
), texts AS (SELECT *, regexp_replace(strip_accents(lower(label)), '[^\\p{L}\\p{N}]', '', 'g') AS t FROM labels),
cut AS (
  SELECT *, CASE WHEN length(t) < 3 THEN [t] ELSE list_distinct(list_transform(range(1, length(t) - 1), lambda k: t[k:k + 2])) END AS p
  FROM texts WHERE t <> ''
), near AS (
  SELECT a.column_name, a.label, a.n, b.label AS other, b.n AS other_n,
         row_number() OVER (PARTITION BY a.column_name, a.label ORDER BY b.n DESC, b.label) AS place
  FROM cut a JOIN cut b ON a.column_name = b.column_name AND a.label <> b.label
  WHERE len(list_intersect(a.p, b.p)) * 5 >= 4 * least(len(a.p), len(b.p))
)
SELECT column_name, label, n AS row_count, other AS suggested_label, other_n AS suggested_row_count
FROM near WHERE place = 1 AND other_n > n
"""
