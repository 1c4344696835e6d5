"""Evaluation of scored rows: confusion cells, rates, regression-style errors,
balanced accuracy, and exact or binned ROC area, per group (e.g. per model).

Counting metrics are one conditional aggregate per group.  The exact ROC
area needs, for every positive row, the number of negatives scoring below
it: a prefix sum over scores.  It is computed without sending a group to a
single task: scores are first collapsed to distinct values, range-partitioned
on (group, score), summed inside each range, and the ranges are stitched
together with offsets from a table of one row per (range, group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitkit.functions.columns import cuts_below
from transitkit.operators.prefix_sums import totals_below
from transitkit.session import store


def _pos(label: str) -> Column:
    return (F.col(label) == 1.0).cast("bigint")


def _neg(label: str) -> Column:
    return (F.col(label) == 0.0).cast("bigint")


def _cells(label: str, prediction: str) -> dict[str, Column]:
    l, p = F.col(label), F.col(prediction)
    return {
        "tn": F.count_if((l == 0.0) & (p == 0.0)),
        "fn": F.count_if((l == 1.0) & (p == 0.0)),
        "fp": F.count_if((l == 0.0) & (p == 1.0)),
        "tp": F.count_if((l == 1.0) & (p == 1.0)),
    }


_ALL = "_all_rows"


def _with_group(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Group on a constant column when no group is given, so every path is a
    keyed join or aggregate."""
    if by:
        return df, list(by)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def _without_group(df: DataFrame) -> DataFrame:
    return df.drop(_ALL)


def labelled(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows that carry a label; unlabelled rows cannot be evaluated."""
    return df.where(F.col(label).isNotNull())


def confusion_matrix(df: DataFrame, by: Sequence[str] = (), label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per group, label and prediction; empty cells are absent."""
    return (labelled(df, label).groupBy(*by, label, prediction)
            .agg(F.count(F.lit(1)).alias("n_rows")))


def outcome_counts(df: DataFrame, by: Sequence[str] = (), label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """Per group: ``total, correct, wrong, tn, fn, fp, tp`` in one pass.

    ``tn`` is what a plain "true positive" count of correct 0.0 predictions
    reports when 0.0 is taken as the positive class.
    """
    hit = F.col(label) == F.col(prediction)
    cells = _cells(label, prediction)
    return labelled(df, label).groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(hit).alias("correct"),
        F.count_if(~hit).alias("wrong"),
        *[cells[k].alias(k) for k in ("tn", "fn", "fp", "tp")])


def outcome_rates(df: DataFrame, by: Sequence[str] = (), label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """Per group: ``accuracy`` = correct / total and ``error_rate`` = wrong / total."""
    counts = outcome_counts(df, by, label, prediction)
    return counts.select(*by,
                         F.try_divide(F.col("correct").cast("double"), F.col("total")).alias("accuracy"),
                         F.try_divide(F.col("wrong").cast("double"), F.col("total")).alias("error_rate"))


def _regression_aggs(label: str, prediction: str) -> list[Column]:
    err = F.col(prediction) - F.col(label)
    return [
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("_mae"),
        F.var_pop(F.col(label)).alias("_var_label"),
        F.var_pop(F.col(prediction)).alias("_var_pred"),
        F.avg(F.col(prediction)).alias("_avg_pred"),
        F.avg(F.col(label)).alias("_avg_label"),
    ]


def _regression_columns() -> list[Column]:
    mse = F.col("_mse")
    return [
        mse.alias("mse"),
        F.col("_mae").alias("mae"),
        F.sqrt(mse).alias("rmse"),
        (F.lit(1.0) - F.try_divide(mse, F.when(F.col("_var_label") != 0, F.col("_var_label")))).alias("r2"),
        (F.col("_var_pred") + F.pow(F.col("_avg_pred") - F.col("_avg_label"), 2)).alias("explained_variance"),
    ]


def regression_metrics(df: DataFrame, by: Sequence[str] = (), label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """Per group: ``mse, mae, rmse, r2, explained_variance`` of prediction against label.

    ``r2`` = 1 - mse / var_pop(label) (NULL when the label is constant, may be
    negative).  ``explained_variance`` is mean((prediction - mean(label))²),
    computed in the same pass as var_pop(prediction) + (mean(prediction) -
    mean(label))².
    """
    agg = labelled(df, label).groupBy(*by).agg(*_regression_aggs(label, prediction))
    return agg.select(*by, *_regression_columns())


def _balanced(tp: Column, fn: Column, tn: Column, fp: Column) -> Column:
    tpr = F.try_divide(tp.cast("double"), F.when(tp + fn > 0, tp + fn))
    tnr = F.try_divide(tn.cast("double"), F.when(tn + fp > 0, tn + fp))
    return (tpr + tnr) / 2


def hard_label_auc(df: DataFrame, by: Sequence[str] = (), label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """Per group: the ROC area of 0/1 predictions, which is balanced accuracy
    (TPR + TNR) / 2; NULL when a group lacks either label."""
    cells = _cells(label, prediction)
    agg = labelled(df, label).groupBy(*by).agg(*[cells[k].alias(k) for k in ("tn", "fn", "fp", "tp")])
    return agg.select(*by, _balanced(F.col("tp"), F.col("fn"), F.col("tn"), F.col("fp")).alias("hard_label_auc"))


def _auc_from_counts(summed: DataFrame, by: list[str]) -> DataFrame:
    """ROC area from ``(by, pos, neg, neg_below)`` rows, one per score."""
    wins = F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg").cast("double") / 2)
    sums = summed.groupBy(*by).agg(
        F.sum("pos").cast("bigint").alias("n_pos"), F.sum("neg").cast("bigint").alias("n_neg"),
        F.sum(wins).alias("_wins"))
    denom = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return sums.select(*by, "n_pos", "n_neg",
                       F.try_divide(F.col("_wins"), F.when(denom > 0, denom)).alias("auc"))


def roc_auc(df: DataFrame, score: str = "raw_margin", by: Sequence[str] = (), label: str = "label") -> DataFrame:
    """Per group: ``n_pos, n_neg, auc``, the exact area under the ROC curve.

    ``auc`` is the probability that a label-1.0 row scores higher than a
    label-0.0 row, ties counting half: the area through every distinct
    threshold, with no binning.  NULL when a group lacks either label; 0.5
    when every row scores the same.  Rows without a label are ignored.
    """
    grouped, keys = _with_group(df, by)
    pairs = (labelled(grouped, label).groupBy(*keys, score)
             .agg(F.sum(_pos(label)).alias("pos"), F.sum(_neg(label)).alias("neg")))
    result = _auc_from_counts(totals_below(pairs, keys, [score], ["neg"]), keys)
    return result if by else _without_group(result)


def approx_roc_auc(df: DataFrame, score: str = "raw_margin", by: Sequence[str] = (), label: str = "label",
                   bins: int = 1000) -> DataFrame:
    """Per group: ``auc_approx``, the ROC area over at most ``bins`` thresholds.

    Thresholds are the group's approximate quantiles, so bins hold about
    equally many rows however far apart the scores lie.  Pairs inside one bin
    count half, so the error is at most half the share of positive-negative
    pairs that share a bin without being tied.  Work after the two passes is
    bounded by groups × bins.  A group whose scores are all equal gets 0.5.
    """
    df, by = _with_group(df, by)
    rows = labelled(df, label)
    shares = [i / bins for i in range(1, bins)]
    cuts = store(rows.groupBy(*by).agg(F.percentile_approx(score, shares, 10_000).alias("_cuts"))
                 .withColumn("_cuts", F.array_distinct("_cuts")), "score_quantiles")
    below = cuts_below(F.col("_cuts"), bins, F.col(score))
    binned = (rows.join(cuts, on=by, how="inner").groupBy(*by, below.alias("_bin"))
              .agg(F.sum(_pos(label)).alias("pos"), F.sum(_neg(label)).alias("neg")))
    # a group has at most ``bins`` rows here, so a plain window is enough
    earlier = Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    result = _auc_from_counts(binned.withColumn("neg_below", F.coalesce(F.sum("neg").over(earlier), F.lit(0))), by)
    return _without_group(result.select(*by, F.col("auc").alias("auc_approx")))


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    return F.try_divide(2.0 * tp, 2 * tp + fp + fn)


def best_f1_threshold(df: DataFrame, by: Sequence[str], probability: str = "probability", label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """Per group: ``threshold, precision, recall, f1, f1_default``.

    Every distinct probability is tried as the least one that counts as 1.0;
    the greatest F1 wins, ties going to the greatest threshold.
    ``f1_default`` is the F1 of the stored prediction.  All five are NULL in a
    group without label-1.0 rows.  Counts above a threshold come from prefix
    sums over score ranges, so no group has to fit in one task.
    """
    rows = labelled(df, label)
    cells = _cells(label, prediction)
    totals = store(rows.groupBy(*by).agg(
        F.sum(_pos(label)).alias("_n_pos"), F.sum(_neg(label)).alias("_n_neg"),
        _f1(cells["tp"], cells["fp"], cells["fn"]).alias("f1_default")), "group_totals")
    pairs = rows.groupBy(*by, probability).agg(F.sum(_pos(label)).alias("pos"), F.sum(_neg(label)).alias("neg"))
    tp, fp = F.col("_n_pos") - F.col("pos_below"), F.col("_n_neg") - F.col("neg_below")
    tried = totals_below(pairs, list(by), [probability], ["pos", "neg"]).where(F.col(probability).isNotNull()) \
        .join(totals, on=list(by), how="inner")
    best = tried.groupBy(*by).agg(F.max(F.struct(
        _f1(tp, fp, F.col("_n_pos") - tp).alias("f1"), F.col(probability).alias("threshold"),
        F.try_divide(tp.cast("double"), tp + fp).alias("precision"),
        F.try_divide(tp.cast("double"), F.col("_n_pos")).alias("recall"))).alias("_best"))
    known = lambda c: F.when(F.col("_n_pos") > 0, F.col(c))
    return totals.join(best, on=list(by), how="left").select(
        *by, *[known(f"_best.{c}").alias(c) for c in ("threshold", "precision", "recall", "f1")],
        known("f1_default").alias("f1_default"))


def best_first_max(df: DataFrame, value: str, order: str, places: int = 4, out: str = "best") -> DataFrame:
    """Flag the row with the highest ``value`` rounded to ``places`` digits,
    ties going to the smallest ``order``.  Meant for small result tables
    such as one row per penalty strength."""
    ranked = Window.orderBy(F.round(F.col(value), places).desc_nulls_last(), F.col(order).asc())
    return df.withColumn(out, F.row_number().over(ranked) == 1)


def evaluation_summary(df: DataFrame, by: Sequence[str], score: str = "raw_margin", label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """Per group: ``n, tn, fp, fn, tp, auc, balanced, accuracy, mse, mae, rmse,
    r2, explained_variance``.  Counting and error metrics share one pass;
    the ROC area comes from :func:`roc_auc` and is joined on the group."""
    df, by = _with_group(df, by)
    cells = _cells(label, prediction)
    counts = labelled(df, label).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), *[cells[k].alias(k) for k in ("tn", "fp", "fn", "tp")],
        *_regression_aggs(label, prediction))
    aucs = roc_auc(df, score, by, label).select(*by, "auc")
    joined = counts.join(aucs, on=by, how="left")
    return _without_group(joined).select(
        *[c for c in by if c != _ALL], "n", "tn", "fp", "fn", "tp", "auc",
        _balanced(F.col("tp"), F.col("fn"), F.col("tn"), F.col("fp")).alias("balanced"),
        F.try_divide((F.col("tn") + F.col("tp")).cast("double"), F.col("n")).alias("accuracy"),
        *_regression_columns())


def calibration_table(df: DataFrame, by: Sequence[str] = (), probability: str = "probability",
                      label: str = "label", bins: int = 10) -> DataFrame:
    """Per group and probability bin (``bins`` equal-width bins over [0, 1],
    1.0 in the last): ``n_rows``, ``mean_probability`` and ``observed_rate``,
    the share of label-1.0 rows.  A calibrated model has the two rates close
    in every bin.  One aggregate with map-side combine."""
    b = F.least(F.floor(F.col(probability) * bins), F.lit(bins - 1)).cast("int")
    return (labelled(df, label).groupBy(*by, b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(probability).alias("mean_probability"),
                 F.avg(label).alias("observed_rate")))
