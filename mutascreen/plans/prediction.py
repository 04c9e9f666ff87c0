"""Predict how cell lines respond to compounds, judged on lines that the model has not seen.

Cell lines are dealt into folds. For each fold a model is learned from the responses of
the others: the screen's mean, what the compound adds to it, and what the damaged genes of
a line add. Each effect is a mean that is drawn towards 0 the fewer rows stand behind it.
All five models are learned in the same aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mutascreen.columns import CASE_LEVEL
from mutascreen.plans.associations import gene_levels, line_responses
from mutascreen.session import stored

FOLDS = 5
#: Rows of no effect that each mean of effects counts with its own.
PRIOR_ROWS = 2.0


def _drawn_to_zero(value: Column) -> Column:
    return F.sum(value) / (F.count(value) + PRIOR_ROWS)


def dealt_lines(lines: DataFrame) -> DataFrame:
    """``depmap_id`` and its ``fold``; the folds' sizes differ by one line at most.

    The window holds one short row per cell line.
    """
    order = Window.orderBy(F.xxhash64("depmap_id"), "depmap_id")
    return lines.select("depmap_id").distinct().select("depmap_id", ((F.row_number().over(order) - 1) % FOLDS).cast("int").alias("fold"))


def predicted(observed: DataFrame, damaged: DataFrame) -> DataFrame:
    """Add ``predicted_auc`` to ``observed`` (``screen_id``, ``name``, ``depmap_id``, ``fold``, ``auc``).

    ``damaged`` lists the damaged genes of the cell lines as ``depmap_id`` and ``gene``. A
    compound, gene or screen that the other folds lack has no effect of its own.
    """
    # A row takes part in the models of all folds but its own; "fold" then names the model.
    models = F.explode(F.array_except(F.sequence(F.lit(0), F.lit(FOLDS - 1)), F.array("fold"))).alias("fold")
    known = observed.select("screen_id", "name", "depmap_id", "auc", models)
    overall = known.groupBy("fold").agg(F.avg("auc").alias("overall"))
    screens = known.groupBy("fold", "screen_id").agg(F.avg("auc").alias("screen"))
    known = known.join(screens, ["fold", "screen_id"])
    compounds = stored(known.groupBy("fold", "screen_id", "name").agg(_drawn_to_zero(F.col("auc") - F.col("screen")).alias("compound")), "compounds")
    left = known.join(compounds, ["fold", "screen_id", "name"]).groupBy("fold", "depmap_id").agg(
        F.avg(F.col("auc") - F.col("screen") - F.col("compound")).alias("left"))
    genes = left.join(damaged, "depmap_id").groupBy("fold", "gene").agg(_drawn_to_zero(F.col("left")).alias("effect"))
    lines = observed.select("depmap_id", "fold").distinct().join(damaged, "depmap_id").join(genes, ["fold", "gene"])
    lines = lines.groupBy("depmap_id", "fold").agg(F.avg("effect").alias("line"))
    rows = observed.join(overall, "fold", "left").join(screens, ["fold", "screen_id"], "left")
    rows = rows.join(compounds, ["fold", "screen_id", "name"], "left").join(lines, ["depmap_id", "fold"], "left")
    none = F.lit(0.0)
    value = F.coalesce("screen", "overall", none) + F.coalesce("compound", none) + F.coalesce("line", none)
    return rows.select(*observed.columns, value.alias("predicted_auc"))


def response_prediction(responses: DataFrame, cells: DataFrame) -> DataFrame:
    """Observed and predicted ``auc`` of every screen, compound and cell line of the current matrix."""
    levels = stored(gene_levels(cells), "gene-levels")
    folds = dealt_lines(cells)
    observed = stored(line_responses(responses).join(folds, "depmap_id").select("screen_id", "name", "depmap_id", "fold", "auc"), "line-responses")
    return predicted(observed, levels.where(F.col("value") == CASE_LEVEL).select("depmap_id", "gene"))
