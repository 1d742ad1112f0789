"""ROC analysis, fold ensembling and thresholding over any score column.

Scores are first collapsed to ``(group, score, positives, negatives)`` with
partial aggregation, so the curve's size is the number of distinct scores,
not rows.  Running counts in descending score order are computed per
score-range bucket: bucket totals (a table bounded by groups x buckets) give
each bucket's offset, so no window holds a whole fold's points in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..errors import require_columns

# Score-range buckets for running counts; scores are expected in [0, 1].
SCORE_BUCKETS = 1024
# The ROC resampling grid: x_i = i / GRID_STEPS for i = 0..GRID_STEPS.
GRID_STEPS = 99


def roc_points(scored: DataFrame, groups: Sequence[str], label: str, score: str,
               buckets: int = SCORE_BUCKETS) -> DataFrame:
    """One ROC point per distinct score in each group, plus the (Infinity, 0, 0) start.

    A point at threshold t has the shares of label-0 and label-1 rows scoring
    at least t.  Tied scores make one point.  A rate is NULL when its class is
    absent.  Returns ``groups..., threshold, fpr, tpr, fp, tp, neg_total,
    pos_total, fp_prev, tp_prev`` (integer counts kept for exact comparisons).
    """
    groups = list(groups)
    require_columns(scored, [*groups, label, score])
    y = F.col(label)
    per_score = scored.groupBy(*groups, score).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg")
    )
    bucket = F.least(F.greatest(F.floor(F.col(score) * buckets), F.lit(-1)), F.lit(buckets + 1))
    per_score = per_score.withColumn("_bucket", bucket.cast("long"))
    bucket_tot = per_score.groupBy(*groups, "_bucket").agg(
        F.sum("_pos").alias("_bp"), F.sum("_neg").alias("_bn")
    )
    higher = Window.partitionBy(*groups).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*groups)
    offsets = bucket_tot.select(
        *groups, "_bucket",
        F.coalesce(F.sum("_bp").over(higher), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_on"),
        F.sum("_bp").over(whole).alias("pos_total"),
        F.sum("_bn").over(whole).alias("neg_total"),
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(F.col(score).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    pts = per_score.join(F.broadcast(offsets), [*groups, "_bucket"], "left").select(
        *groups,
        F.col(score).cast("double").alias("threshold"),
        (F.col("_op") + F.sum("_pos").over(within)).alias("tp"),
        (F.col("_on") + F.sum("_neg").over(within)).alias("fp"),
        "_pos", "_neg", "pos_total", "neg_total",
    )
    pts = pts.select(
        *groups, "threshold", "fp", "tp", "neg_total", "pos_total",
        (F.col("fp") - F.col("_neg")).alias("fp_prev"),
        (F.col("tp") - F.col("_pos")).alias("tp_prev"),
    )
    start = offsets.select(*groups, "neg_total", "pos_total").distinct().select(
        *groups, F.lit(float("inf")).alias("threshold"), F.lit(0).cast("long").alias("fp"),
        F.lit(0).cast("long").alias("tp"), "neg_total", "pos_total",
        F.lit(None).cast("long").alias("fp_prev"), F.lit(None).cast("long").alias("tp_prev"),
    )
    both = pts.unionByName(start)
    return both.withColumns(
        {
            "fpr": F.try_divide(F.col("fp").cast("double"), F.col("neg_total").cast("double")),
            "tpr": F.try_divide(F.col("tp").cast("double"), F.col("pos_total").cast("double")),
        }
    )


def roc_curve(scored: DataFrame, groups: Sequence[str], label: str, score: str) -> DataFrame:
    """``groups..., threshold, fpr, tpr`` (see :func:`roc_points`)."""
    return roc_points(scored, groups, label, score).select(*groups, "threshold", "fpr", "tpr")


def roc_auc_from_points(points: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Trapezoid area over consecutive points in descending threshold order.

    Each point carries the previous point's counts, so the area is a plain
    sum; NULL when a class is absent.
    """
    fpr_prev = F.col("fp_prev").cast("double") / F.col("neg_total").cast("double")
    tpr_prev = F.col("tp_prev").cast("double") / F.col("pos_total").cast("double")
    term = (F.col("fpr") - fpr_prev) * (F.col("tpr") + tpr_prev) / 2
    ok = (F.col("neg_total") > 0) & (F.col("pos_total") > 0)
    return points.groupBy(*groups).agg(
        F.when(F.max(ok), F.sum(F.when(ok & F.col("fp_prev").isNotNull(), term))).alias("auc")
    )


def roc_auc(scored: DataFrame, groups: Sequence[str], label: str, score: str) -> DataFrame:
    return roc_auc_from_points(roc_points(scored, groups, label, score), groups)


def roc_interpolate(points: DataFrame, groups: Sequence[str], steps: int = GRID_STEPS) -> DataFrame:
    """Resample each group's curve at ``x_i = i/steps`` (``i = 0..steps``).

    Grid points are compared with FPRs as exact fractions (``steps*fp`` vs
    ``i*N``).  On a point's FPR the highest TPR there is taken; between two
    FPRs the TPR is linear from the highest-TPR point at the lower FPR to the
    lowest-TPR point at the higher one.  The value at i = 0 is then 0.
    Returns ``groups..., grid_index, fpr, tpr``.

    Points are first reduced to the grid cell ``c = floor(steps*fp/N)`` they
    fall in (a partial aggregation), so the windows that find each grid
    point's neighbours run over at most ``steps + 1`` rows per group however
    many points the curve has.
    """
    groups = list(groups)
    pts = points.where(F.col("neg_total") > 0)
    n = F.col("neg_total")
    cell = F.floor(F.col("fp") * steps / n).cast("int")
    on_grid = (F.col("fp") * steps) % n == 0
    fp_tp = F.struct(F.col("fp").alias("fp"), F.col("tp").alias("tp"))
    cells = pts.groupBy(*groups, cell.alias("grid_index")).agg(
        F.max(F.when(on_grid, F.col("tp"))).alias("_exact_tp"),
        F.max(fp_tp).alias("_last"),
        F.min(fp_tp).alias("_first"),
        F.min(F.when(~on_grid, fp_tp)).alias("_first_off"),
        F.first("neg_total").alias("_N"), F.first("pos_total").alias("_P"),
    )
    totals = pts.groupBy(*groups).agg(F.first("neg_total").alias("_N"), F.first("pos_total").alias("_P"))
    grid = totals.withColumn("grid_index", F.explode(F.sequence(F.lit(0), F.lit(steps))))
    grid = grid.join(cells.drop("_N", "_P"), [*groups, "grid_index"], "left")
    order = Window.partitionBy(*groups).orderBy("grid_index")
    below = order.rowsBetween(Window.unboundedPreceding, -1)
    above = order.rowsBetween(1, Window.unboundedFollowing)
    lower = F.max("_last").over(below)
    upper = F.least(F.col("_first_off"), F.min("_first").over(above))
    grid = grid.withColumn("_lo", lower).withColumn("_hi", upper)
    N, P = F.col("_N").cast("double"), F.col("_P").cast("double")
    fa, fb = F.try_divide(F.col("_lo.fp").cast("double"), N), F.try_divide(F.col("_hi.fp").cast("double"), N)
    ta, tb = F.try_divide(F.col("_lo.tp").cast("double"), P), F.try_divide(F.col("_hi.tp").cast("double"), P)
    x = F.col("grid_index").cast("double") / steps
    tpr = (
        F.when(F.col("grid_index") == 0, F.lit(0.0))
        .when(F.col("_exact_tp").isNotNull(), F.try_divide(F.col("_exact_tp").cast("double"), P))
        .otherwise((tb - ta) / (fb - fa) * (x - fa) + ta)
    )
    return grid.select(
        *groups, F.col("grid_index").cast("int").alias("grid_index"),
        (F.col("grid_index").cast("double") / steps).alias("fpr"), tpr.alias("tpr"),
    )


def mean_roc_band(interp: DataFrame, steps: int = GRID_STEPS) -> DataFrame:
    """Mean TPR over groups per grid point with a clipped one-sigma band.

    The mean at the last grid point is set to 1 before the band is formed.
    """
    agg = interp.groupBy("grid_index").agg(
        F.avg("tpr").alias("_mean"), F.stddev_pop("tpr").alias("std_tpr")
    )
    mean = F.when(F.col("grid_index") == steps, F.lit(1.0)).otherwise(F.col("_mean"))
    return agg.select(
        F.col("grid_index").cast("int").alias("grid_index"),
        (F.col("grid_index").cast("double") / steps).alias("fpr"),
        mean.alias("mean_tpr"),
        "std_tpr",
    ).select(
        "grid_index", "fpr", "mean_tpr", "std_tpr",
        F.least(F.col("mean_tpr") + F.col("std_tpr"), F.lit(1.0)).alias("upper"),
        F.greatest(F.col("mean_tpr") - F.col("std_tpr"), F.lit(0.0)).alias("lower"),
    )


def band_area(band: DataFrame) -> DataFrame:
    """Trapezoid area under ``(fpr, mean_tpr)`` in grid order (one row: ``mean_auc``).

    The band has a fixed 100 points, so one ordered window is enough.
    """
    w = Window.orderBy("grid_index")
    prev = band.select(
        "fpr", "mean_tpr",
        F.lag("fpr").over(w).alias("_pf"), F.lag("mean_tpr").over(w).alias("_pt"),
    )
    return prev.agg(
        F.sum((F.col("fpr") - F.col("_pf")) * (F.col("mean_tpr") + F.col("_pt")) / 2).alias("mean_auc")
    )


def ensemble_mean(fold_scores: DataFrame, key: str, score: str, out: str = "p",
                  digits: int | None = None) -> DataFrame:
    """Mean score over the fold models per key, optionally rounded half away from zero."""
    mean = F.avg(score)
    if digits is not None:
        mean = F.round(mean, digits)
    return fold_scores.groupBy(key).agg(mean.alias(out))


def threshold_predict(df: DataFrame, prob: str, threshold: float = 0.5,
                      out: str = "Survived") -> DataFrame:
    """1 when the probability is at least ``threshold`` (inclusive), else 0."""
    return df.withColumn(out, (F.col(prob) >= F.lit(threshold)).cast("int"))
