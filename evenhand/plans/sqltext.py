"""Pieces of DuckDB SQL shared by the reference queries of the report jobs.

Each report job keeps a reference SQL statement beside its code, stating what
the job returns over the same tables registered as views under their names.
Tests run both and compare. These helpers only assemble that text.
"""

from __future__ import annotations

INCOME_LABEL = ("CASE WHEN trim(replace(c.income, '.', '')) = '>50K' THEN 1 "
                "WHEN trim(replace(c.income, '.', '')) = '<=50K' THEN 0 END")
GENDER_PRIV = ("CASE WHEN lower(trim(c.gender)) = 'male' THEN 1 "
               "WHEN lower(trim(c.gender)) = 'female' THEN 0 END")

# Latest income score per (model_id, record_id), joined to its census record.
LATEST_INCOME = f"""
latest AS (
  SELECT s.model_id, s.record_id, s.split, s.score_id,
         CASE WHEN isnan(s.score) THEN NULL ELSE s.score END AS score,
         s.predicted_label, s.scored_at,
         {INCOME_LABEL} AS label, {GENDER_PRIV} AS priv, c.race, c.gender
  FROM (SELECT * FROM model_scores WHERE dataset = 'income'
        QUALIFY row_number() OVER (PARTITION BY model_id, record_id
                                   ORDER BY scored_at DESC, score_id DESC) = 1) s
  JOIN census_income c ON s.record_id = c.person_id
)"""

# Audit rows judged on the model's own call.
AUDIT = LATEST_INCOME + """,
audit AS (
  SELECT *, CAST(predicted_label AS INTEGER) AS prediction FROM latest
  WHERE label IS NOT NULL AND predicted_label IS NOT NULL
)"""

# Audit rows judged on the score.
SCORED = LATEST_INCOME + """,
scored AS (SELECT * FROM latest WHERE label IS NOT NULL AND score IS NOT NULL)"""

CELLS = (("tp", 1, 1), ("fp", 0, 1), ("tn", 0, 0), ("fn", 1, 0))


def counts(label: str = "label", prediction: str = "prediction", group: str | None = "priv") -> str:
    """SELECT-list items for the confusion cells overall and per group."""
    items = []
    for suffix, g in (("", None), ("_u", 0), ("_p", 1)):
        if g is not None and group is None:
            continue
        for name, lab, pred in CELLS:
            cond = f"{label} = {lab} AND {prediction} = {pred}"
            if g is not None:
                cond += f" AND {group} = {g}"
            items.append(f"CAST(count_if({cond}) AS BIGINT) AS {name}{suffix}")
    return ",\n       ".join(items)


def div(num: str, den: str) -> str:
    """num / den in doubles, NULL when den is 0."""
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST({num} AS DOUBLE) / ({den}) END)"


def div0(num: str, den: str) -> str:
    """num / den in doubles, 0 when den is 0."""
    return f"(CASE WHEN ({den}) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / ({den}) END)"


def n(s: str = "") -> str:
    return f"(tp{s} + fp{s} + tn{s} + fn{s})"


def sr(s: str = "") -> str:
    return div(f"tp{s} + fp{s}", n(s))


def tpr(s: str = "") -> str:
    return div(f"tp{s}", f"tp{s} + fn{s}")


def fpr(s: str = "") -> str:
    return div(f"fp{s}", f"fp{s} + tn{s}")


def tnr(s: str = "") -> str:
    return div(f"tn{s}", f"tn{s} + fp{s}")


def ba(s: str = "") -> str:
    return f"(({tpr(s)} + {tnr(s)}) / 2.0)"


def spd() -> str:
    return f"({sr('_u')} - {sr('_p')})"


def di() -> str:
    return f"(CASE WHEN {sr('_p')} = 0 THEN NULL ELSE {sr('_u')} / {sr('_p')} END)"


def aod() -> str:
    return f"((({fpr('_u')} - {fpr('_p')}) + ({tpr('_u')} - {tpr('_p')})) / 2.0)"


def eod() -> str:
    return f"({tpr('_u')} - {tpr('_p')})"


def theil(s: str = "") -> str:
    """Theil index from counts: 2 ln 2 FP/K - ln(K/N) with K = N + FP - FN."""
    k = f"({n(s)} + fp{s} - fn{s})"
    return (f"(CASE WHEN {k} > 0 THEN 1.3862943611198906 * (CAST(fp{s} AS DOUBLE) / {k}) "
            f"- ln(CAST({k} AS DOUBLE) / {n(s)}) END)")


def both_groups() -> str:
    return f"{n('_u')} > 0 AND {n('_p')} > 0"
