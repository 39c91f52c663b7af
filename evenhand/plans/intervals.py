"""Bootstrap intervals for the gaps between groups, from counts alone.

Drawing a model's rows again with replacement changes its rates only through the number
of rows of each kind. Those numbers follow a multinomial distribution, so that a table of
counts is redrawn instead of the rows, at the same cost for any number of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions import norm
from evenhand.operators.audit import income_audit_rows

REDRAWS = 20_000
#: Number of rows by label and prediction.
CELLS = ["positive_selected", "positive_refused", "negative_selected", "negative_refused"]


def _rates(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Selection rate, tpr and fpr from counts in the order of ``CELLS``; NaN where undefined."""
    tp, fn, fp, tn = np.moveaxis(np.asarray(counts, float), -1, 0)
    with np.errstate(invalid="ignore"):
        return {"selection_rate": (tp + fp) / (tp + fn + fp + tn), "tpr": tp / (tp + fn), "fpr": fp / (fp + tn)}


def gap_bounds(group: np.ndarray, reference: np.ndarray, others: int, seed: int) -> list[tuple[str, float, float, float]]:
    """Each metric with the gap of ``group`` to ``reference`` and the bounds of the middle 95% of redrawn gaps."""
    cells = np.array([*group, *reference, others], np.int64)
    drawn = np.random.default_rng(seed).multinomial(cells.sum(), cells / cells.sum(), REDRAWS)
    found, redrawn = (_rates(group), _rates(reference)), (_rates(drawn[:, :4]), _rates(drawn[:, 4:8]))
    out = []
    for metric in found[0]:
        gap, gaps = (float(found[0][metric] - found[1][metric]), redrawn[0][metric] - redrawn[1][metric])
        gaps = gaps[~np.isnan(gaps)]
        known = not np.isnan(gap) and len(gaps)
        low, high = np.quantile(gaps, [0.025, 0.975], method="inverted_cdf") if known else (np.nan, np.nan)
        out.append((metric, gap, float(low), float(high)))
    return out


def _model_gaps(counts: pd.DataFrame) -> pd.DataFrame:
    model, total = int(counts["model_id"].iloc[0]), int(counts[CELLS].to_numpy().sum())
    cells = {race: row for race, row in zip(counts["race"], counts[CELLS].to_numpy(), strict=True)}
    white = cells.pop("white", np.zeros(4, np.int64))
    rows = []
    for place, (race, group) in enumerate(sorted(cells.items())):
        others = total - int(group.sum() + white.sum())
        found = gap_bounds(group, white, others, seed=abs(model) * 1000 + place)
        rows += [(model, race, metric, int(group.sum()), *bounds) for metric, *bounds in found]
    frame = pd.DataFrame(rows, columns=["model_id", "race", "metric", "n", "gap", "low", "high"])
    return frame.astype({name: object for name in ("gap", "low", "high")}).where(frame.notna(), None)


def gap_intervals(spark: SparkSession, root: str) -> DataFrame:
    """How far each race is from White people in selection and error rates, and how much of that may be chance.

    One row per income model, race and metric. ``low`` and ``high`` bound the middle 95% of
    the gaps found when the model's rows are drawn again. A gap is null where a rate is undefined.
    """
    rows = income_audit_rows(spark, root).select("model_id", norm("race").alias("race"), "label", "prediction")
    said = F.col("prediction") == 1
    which = [(F.col("label") == label) & kind for label in (1, 0) for kind in (said, ~said)]
    counts = rows.where("race is not null").groupBy("model_id", "race").agg(
        *[F.count_if(kind).alias(name) for kind, name in zip(which, CELLS, strict=True)]
    )
    schema = "model_id long, race string, metric string, n long, gap double, low double, high double"
    return counts.groupBy("model_id").applyInPandas(_model_gaps, schema)
