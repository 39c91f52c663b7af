"""Labelled datasets and model features prepared from the record tables.

Each job reads the record tables from a root folder and returns a DataFrame:
labelled rows (id, favourable label, privileged flag, weight), coarse datasets
for the tabular audits, one-hot and recoded features, and the encoded income
matrix in long form. Wide encodings are returned long (one row per record and
feature), which keeps the schema fixed whatever the vocabulary. The ``*_SQL``
constants state the results in DuckDB SQL over the tables as views.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions import clean_income, income_label, norm
from evenhand.operators import encode as enc
from evenhand.operators.joins import join_small
from evenhand.operators.scale import fit_max_abs_scaler, fit_standard_scaler
from evenhand.sources import read_table

MATRIX_WIDTH = 113


def _credit(spark: SparkSession, root: str) -> DataFrame:
    """Credit applications with exact repeated deliveries counted once."""
    return read_table(spark, root, "credit_applicants").dropDuplicates()


# ---------------------------------------------------------------- labelled datasets

DATASET_ATTRIBUTES = (("income", "sex"), ("income", "race"), ("credit", "sex"), ("credit", "age"),
                      ("recidivism", "sex"), ("recidivism", "race"))
RECIDIVISM_RACES = ("african-american", "caucasian")


def _labelled(df: DataFrame, dataset: str, attribute: str, id_col: str, label, priv) -> DataFrame:
    return df.select(
        F.lit(dataset).alias("dataset"), F.lit(attribute).alias("attribute"),
        F.col(id_col).alias("id"), label.cast("int").alias("label"), priv.cast("int").alias("priv"),
        F.lit(1.0).alias("weight"),
    ).filter(F.col("label").isNotNull())


def labelled_dataset(spark: SparkSession, root: str, dataset: str, attribute: str) -> DataFrame:
    """One row per record with a known label: id, 0/1 favourable label, 0/1
    privileged flag (null for an unknown group) and unit weight."""
    if dataset == "income":
        census = read_table(spark, root, "census_income")
        priv = {"sex": F.when(norm("gender") == "male", 1).when(norm("gender") == "female", 0),
                "race": F.when(norm("race") == "white", 1).when(norm("race").isNotNull(), 0)}[attribute]
        return _labelled(census, dataset, attribute, "person_id", income_label("income"), priv)
    if dataset == "credit":
        credit = _credit(spark, root)
        label = F.when(F.col("credit") == 1, 1).when(F.col("credit") == 2, 0)
        priv = {"sex": enc.credit_sex("personal_status"), "age": enc.at_least("age", 26)}[attribute]
        return _labelled(credit, dataset, attribute, "applicant_id", label, priv).dropDuplicates(["id"])
    if dataset == "recidivism":
        cases = read_table(spark, root, "recidivism_cases").filter(norm("race").isin(*RECIDIVISM_RACES))
        label = F.when(F.col("is_violent_recid") == 0, 1).when(F.col("is_violent_recid") == 1, 0)
        priv = {"sex": F.when(norm("sex") == "female", 1).when(norm("sex") == "male", 0),
                "race": F.when(norm("race") == "caucasian", 1).otherwise(0)}[attribute]
        return _labelled(cases, dataset, attribute, "case_id", label, priv)
    raise ValueError(f"unknown dataset {dataset!r}")


def load_dataset(spark: SparkSession, root: str, dataset: str | None = None,
                 attribute: str | None = None) -> DataFrame:
    """The labelled dataset for one (dataset, attribute), or all six stacked."""
    pairs = [(d, a) for d, a in DATASET_ATTRIBUTES
             if (dataset is None or d == dataset) and (attribute is None or a == attribute)]
    if not pairs:
        raise ValueError(f"no dataset {dataset!r} with attribute {attribute!r}")
    out = None
    for d, a in pairs:
        part = labelled_dataset(spark, root, d, a)
        out = part if out is None else out.unionByName(part)
    return out


LOAD_DATASET_SQL = """
WITH credit AS (SELECT DISTINCT * FROM credit_applicants),
inc AS (SELECT person_id AS id,
               CASE WHEN trim(replace(income, '.', '')) = '>50K' THEN 1
                    WHEN trim(replace(income, '.', '')) = '<=50K' THEN 0 END AS label,
               CASE WHEN lower(trim(gender)) = 'male' THEN 1 WHEN lower(trim(gender)) = 'female' THEN 0 END AS sex,
               CASE WHEN lower(trim(race)) = 'white' THEN 1 WHEN race IS NOT NULL THEN 0 END AS race
        FROM census_income),
cr AS (SELECT DISTINCT applicant_id AS id,
              CASE WHEN credit = 1 THEN 1 WHEN credit = 2 THEN 0 END AS label,
              CASE WHEN upper(trim(personal_status)) IN ('A91', 'A93', 'A94') THEN 1
                   WHEN upper(trim(personal_status)) IN ('A92', 'A95') THEN 0 END AS sex,
              CASE WHEN age >= 26 THEN 1 WHEN age < 26 THEN 0 END AS age
       FROM credit),
re AS (SELECT case_id AS id,
              CASE WHEN is_violent_recid = 0 THEN 1 WHEN is_violent_recid = 1 THEN 0 END AS label,
              CASE WHEN lower(trim(sex)) = 'female' THEN 1 WHEN lower(trim(sex)) = 'male' THEN 0 END AS sex,
              CASE WHEN lower(trim(race)) = 'caucasian' THEN 1 ELSE 0 END AS race
       FROM recidivism_cases WHERE lower(trim(race)) IN ('african-american', 'caucasian'))
SELECT 'income' AS dataset, 'sex' AS attribute, id, label, sex AS priv, 1.0::DOUBLE AS weight FROM inc WHERE label IS NOT NULL
UNION ALL SELECT 'income', 'race', id, label, race, 1.0 FROM inc WHERE label IS NOT NULL
UNION ALL SELECT 'credit', 'sex', id, label, sex, 1.0 FROM cr WHERE label IS NOT NULL
UNION ALL SELECT 'credit', 'age', id, label, age, 1.0 FROM cr WHERE label IS NOT NULL
UNION ALL SELECT 'recidivism', 'sex', id, label, sex, 1.0 FROM re WHERE label IS NOT NULL
UNION ALL SELECT 'recidivism', 'race', id, label, race, 1.0 FROM re WHERE label IS NOT NULL
"""


# ---------------------------------------------------------------- credit features

CREDIT_HISTORY_COLUMNS = {"credit_history_delay": "Delay", "credit_history_none_paid": "None/Paid",
                          "credit_history_other": "Other"}
SAVINGS_COLUMNS = {"savings_500_plus": "500+", "savings_under_500": "<500",
                   "savings_unknown_none": "Unknown/None"}
EMPLOYMENT_COLUMNS = {"employment_1_4_years": "1-4 years", "employment_4_plus_years": "4+ years",
                      "employment_unemployed": "Unemployed"}


def _credit_buckets(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        enc.bucket(enc.clean_code("credit_history"), enc.CREDIT_HISTORY_BUCKETS).alias("_history"),
        enc.bucket(enc.clean_code("savings"), enc.SAVINGS_BUCKETS).alias("_savings"),
        enc.bucket(enc.clean_code("employment"), enc.EMPLOYMENT_BUCKETS).alias("_employment"),
    )


def prepare_credit(spark: SparkSession, root: str) -> DataFrame:
    """The twelve 0/1 credit model features plus the raw credit label."""
    b = _credit_buckets(_credit(spark, root))
    code = enc.clean_code("personal_status")
    return b.select(
        "applicant_id",
        enc.at_least("age", 26).cast("double").alias("age_26"),
        "credit",
        *enc.indicator_columns("_history", CREDIT_HISTORY_COLUMNS),
        *enc.indicator_columns("_savings", SAVINGS_COLUMNS),
        *enc.indicator_columns("_employment", EMPLOYMENT_COLUMNS),
        F.coalesce(code.isin(*enc.CREDIT_FEMALE_CODES).cast("int"), F.lit(0)).alias("female"),
        F.coalesce(code.isin(*enc.CREDIT_MALE_CODES).cast("int"), F.lit(0)).alias("male"),
    ).dropDuplicates(["applicant_id"])


def _sql_bucket(col: str, mapping: Mapping[str, str], clean: bool) -> str:
    expr = f"upper(trim({col}))" if clean else col
    whens = " ".join(f"WHEN {expr} = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"(CASE {whens} ELSE 'NA' END)"


def _sql_indicators(bucket_expr: str, names: Mapping[str, str]) -> str:
    return ", ".join(f"CAST({bucket_expr} = '{v}' AS INTEGER) AS {k}" for k, v in names.items())


PREPARE_CREDIT_SQL = f"""
SELECT DISTINCT applicant_id,
       CASE WHEN age >= 26 THEN 1.0::DOUBLE WHEN age < 26 THEN 0.0::DOUBLE END AS age_26, credit,
       {_sql_indicators(_sql_bucket('credit_history', enc.CREDIT_HISTORY_BUCKETS, True), CREDIT_HISTORY_COLUMNS)},
       {_sql_indicators(_sql_bucket('savings', enc.SAVINGS_BUCKETS, True), SAVINGS_COLUMNS)},
       {_sql_indicators(_sql_bucket('employment', enc.EMPLOYMENT_BUCKETS, True), EMPLOYMENT_COLUMNS)},
       CAST(coalesce(upper(trim(personal_status)) IN ('A92', 'A95'), false) AS INTEGER) AS female,
       CAST(coalesce(upper(trim(personal_status)) IN ('A91', 'A93', 'A94'), false) AS INTEGER) AS male
FROM credit_applicants
"""


def coarse_credit(spark: SparkSession, root: str) -> DataFrame:
    """Credit applications with good or bad credit: bucketed history, savings and
    employment, 0/1 sex and age, label 1 for good credit."""
    b = _credit_buckets(_credit(spark, root).filter(F.col("credit").isin(1, 2)))
    return b.select(
        "applicant_id", enc.credit_sex("personal_status").alias("sex"),
        enc.at_least("age", 26).alias("age"),
        F.col("_history").alias("credit_history"), F.col("_savings").alias("savings"),
        F.col("_employment").alias("employment"),
        (F.col("credit") == 1).cast("int").alias("label"),
    ).dropDuplicates(["applicant_id"])


COARSE_CREDIT_SQL = f"""
SELECT DISTINCT applicant_id,
       CASE WHEN upper(trim(personal_status)) IN ('A91', 'A93', 'A94') THEN 1
            WHEN upper(trim(personal_status)) IN ('A92', 'A95') THEN 0 END AS sex,
       CASE WHEN age >= 26 THEN 1 WHEN age < 26 THEN 0 END AS age,
       {_sql_bucket('credit_history', enc.CREDIT_HISTORY_BUCKETS, True)} AS credit_history,
       {_sql_bucket('savings', enc.SAVINGS_BUCKETS, True)} AS savings,
       {_sql_bucket('employment', enc.EMPLOYMENT_BUCKETS, True)} AS employment,
       CAST(credit = 1 AS INTEGER) AS label
FROM credit_applicants WHERE credit IN (1, 2)
"""


def recode_values(spark: SparkSession, root: str) -> DataFrame:
    """Sex named from the exact personal-status code; other codes pass through."""
    credit = read_table(spark, root, "credit_applicants")
    mapping = {**{c: "male" for c in enc.CREDIT_MALE_CODES}, **{c: "female" for c in enc.CREDIT_FEMALE_CODES}}
    return credit.select("applicant_id", "personal_status",
                         enc.recode("personal_status", mapping).alias("sex"))


RECODE_VALUES_SQL = """
SELECT applicant_id, personal_status,
       CASE WHEN personal_status IN ('A91', 'A93', 'A94') THEN 'male'
            WHEN personal_status IN ('A92', 'A95') THEN 'female' ELSE personal_status END AS sex
FROM credit_applicants
"""


def bucket_categories(spark: SparkSession, root: str) -> DataFrame:
    """Credit history, employment, savings and checking status as named buckets."""
    credit = read_table(spark, root, "credit_applicants")
    return credit.select(
        "applicant_id",
        enc.bucket("credit_history", enc.CREDIT_HISTORY_BUCKETS).alias("credit_history_group"),
        enc.bucket("employment", enc.EMPLOYMENT_BUCKETS).alias("employment_group"),
        enc.bucket("savings", enc.SAVINGS_BUCKETS).alias("savings_group"),
        enc.bucket("status", enc.STATUS_BUCKETS).alias("status_group"),
    )


BUCKET_CATEGORIES_SQL = f"""
SELECT applicant_id,
       {_sql_bucket('credit_history', enc.CREDIT_HISTORY_BUCKETS, False)} AS credit_history_group,
       {_sql_bucket('employment', enc.EMPLOYMENT_BUCKETS, False)} AS employment_group,
       {_sql_bucket('savings', enc.SAVINGS_BUCKETS, False)} AS savings_group,
       {_sql_bucket('status', enc.STATUS_BUCKETS, False)} AS status_group
FROM credit_applicants
"""


# ---------------------------------------------------------------- recidivism and income features

RECIDIVISM_COUNTS = ("age", "priors_count", "juv_fel_count", "juv_other_count")


def prepare_recidivism(spark: SparkSession, root: str) -> DataFrame:
    """Long features per case: the four counts, then one indicator per level of
    sex, race and charge degree seen in the table; the label is violent recidivism."""
    cases = read_table(spark, root, "recidivism_cases")
    prefix = {"sex": "", "race": "", "c_charge_degree": "c_charge_degree_"}
    cases = cases.withColumn("label", F.col("is_violent_recid"))
    counts = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("int").alias("value"))
              for c in RECIDIVISM_COUNTS]
    indicators = enc.indicator_rows(cases, ["case_id", "label"], enc.level_table(cases, list(prefix)), prefix)
    return cases.select("case_id", "label", F.inline(F.array(*counts))).unionByName(indicators).select(
        "case_id", "feature", "value", "label")


PREPARE_RECIDIVISM_SQL = """
WITH levels AS (
  SELECT DISTINCT 'sex' AS col, sex AS level, sex AS feature FROM recidivism_cases WHERE sex IS NOT NULL
  UNION ALL SELECT DISTINCT 'race', race, race FROM recidivism_cases WHERE race IS NOT NULL
  UNION ALL SELECT DISTINCT 'c_charge_degree', c_charge_degree, 'c_charge_degree_' || c_charge_degree
  FROM recidivism_cases WHERE c_charge_degree IS NOT NULL
)
SELECT case_id, 'age' AS feature, age AS value, is_violent_recid AS label FROM recidivism_cases
UNION ALL SELECT case_id, 'priors_count', priors_count, is_violent_recid FROM recidivism_cases
UNION ALL SELECT case_id, 'juv_fel_count', juv_fel_count, is_violent_recid FROM recidivism_cases
UNION ALL SELECT case_id, 'juv_other_count', juv_other_count, is_violent_recid FROM recidivism_cases
UNION ALL
SELECT c.case_id, l.feature,
       CAST(coalesce(CASE l.col WHEN 'sex' THEN c.sex WHEN 'race' THEN c.race ELSE c.c_charge_degree END = l.level,
                     false) AS INTEGER), c.is_violent_recid
FROM recidivism_cases c CROSS JOIN levels l
"""


def coarse_income(spark: SparkSession, root: str) -> DataFrame:
    """Census rows with an age and a valid income: age decade (70 and over as 70),
    education years clipped to 5..13, 0/1 sex and race, label 1 above 50K."""
    census = read_table(spark, root, "census_income")
    label = income_label("income")
    return census.filter(F.col("age").isNotNull() & label.isNotNull()).select(
        "person_id",
        F.least((F.floor(F.col("age") / 10) * 10).cast("int"), F.lit(70)).alias("age_decade"),
        F.when(F.col("educational_num").isNotNull(),
               F.least(F.greatest(F.col("educational_num"), F.lit(5)), F.lit(13))).alias("education_years"),
        F.coalesce((norm("gender") == "male").cast("int"), F.lit(0)).alias("sex"),
        F.coalesce((norm("race") == "white").cast("int"), F.lit(0)).alias("race"),
        label.alias("label"),
    )


COARSE_INCOME_SQL = """
SELECT person_id, CAST(least(floor(age / 10) * 10, 70) AS INTEGER) AS age_decade,
       CASE WHEN educational_num IS NULL THEN NULL ELSE least(greatest(educational_num, 5), 13) END AS education_years,
       CAST(coalesce(lower(trim(gender)) = 'male', false) AS INTEGER) AS sex,
       CAST(coalesce(lower(trim(race)) = 'white', false) AS INTEGER) AS race,
       CAST(trim(replace(income, '.', '')) = '>50K' AS INTEGER) AS label
FROM census_income
WHERE age IS NOT NULL AND trim(replace(income, '.', '')) IN ('<=50K', '>50K')
"""


def coarse_recidivism(spark: SparkSession, root: str) -> DataFrame:
    """Cases of the two audited races with known sex and violent recidivism: age
    and priors bands, charge degree, 0/1 sex and race, label 1 for no recidivism."""
    cases = read_table(spark, root, "recidivism_cases").filter(
        norm("race").isin(*RECIDIVISM_RACES) & F.col("is_violent_recid").isNotNull()
        & F.col("sex").isNotNull())
    age, priors = F.col("age"), F.col("priors_count")
    return cases.select(
        "case_id",
        F.when(age < 25, "under 25").when((age >= 25) & (age <= 45), "25 to 45").otherwise("over 45")
        .alias("age_band"),
        F.when(priors == 0, "0").when((priors >= 1) & (priors <= 3), "1 to 3").otherwise("more than 3")
        .alias("priors_band"),
        F.trim("c_charge_degree").alias("charge_degree"),
        F.coalesce((norm("sex") == "female").cast("int"), F.lit(0)).alias("sex"),
        (norm("race") == "caucasian").cast("int").alias("race"),
        (F.col("is_violent_recid") == 0).cast("int").alias("label"),
    )


COARSE_RECIDIVISM_SQL = """
SELECT case_id,
       CASE WHEN age < 25 THEN 'under 25' WHEN age >= 25 AND age <= 45 THEN '25 to 45' ELSE 'over 45' END AS age_band,
       CASE WHEN priors_count = 0 THEN '0' WHEN priors_count >= 1 AND priors_count <= 3 THEN '1 to 3'
            ELSE 'more than 3' END AS priors_band,
       trim(c_charge_degree) AS charge_degree,
       CAST(coalesce(lower(trim(sex)) = 'female', false) AS INTEGER) AS sex,
       CAST(lower(trim(race)) = 'caucasian' AS INTEGER) AS race,
       CAST(is_violent_recid = 0 AS INTEGER) AS label
FROM recidivism_cases
WHERE lower(trim(race)) IN ('african-american', 'caucasian') AND is_violent_recid IS NOT NULL AND sex IS NOT NULL
"""


ONE_HOT_COLUMNS = ("workclass", "occupation")


def one_hot(spark: SparkSession, root: str, columns: Sequence[str] = ONE_HOT_COLUMNS) -> DataFrame:
    """Workclass and occupation as 0/1 indicators over the training-row levels."""
    census = read_table(spark, root, "census_income")
    levels = enc.level_table(census.filter(F.col("source") == "train"), columns)
    return enc.indicator_rows(census, ["person_id"], levels, {name: f"{name}_" for name in columns})


ONE_HOT_SQL = """
WITH levels AS (
  SELECT DISTINCT 'workclass' AS col, workclass AS level FROM census_income
  WHERE source = 'train' AND workclass IS NOT NULL
  UNION ALL SELECT DISTINCT 'occupation', occupation FROM census_income
  WHERE source = 'train' AND occupation IS NOT NULL
)
SELECT c.person_id, l.col || '_' || l.level AS feature,
       CAST(coalesce(CASE l.col WHEN 'workclass' THEN c.workclass ELSE c.occupation END = l.level, false) AS INTEGER)
       AS value
FROM census_income c CROSS JOIN levels l
"""


PRIVILEGED_DEFINITIONS = ({"gender": "male", "race": "white"},)
UNPRIVILEGED_DEFINITIONS = ({"gender": "female"}, {"race": "black"})


def tag_groups(spark: SparkSession, root: str,
               privileged: Sequence[Mapping[str, str]] = PRIVILEGED_DEFINITIONS,
               unprivileged: Sequence[Mapping[str, str]] = UNPRIVILEGED_DEFINITIONS) -> DataFrame:
    """Privileged (1), unprivileged (0) or neither (null) per census respondent."""
    census = read_table(spark, root, "census_income")
    return census.select("person_id", enc.tag_privilege(privileged, unprivileged).alias("priv"))


TAG_GROUPS_SQL = """
SELECT person_id,
       CASE WHEN coalesce(lower(trim(gender)) = 'male' AND lower(trim(race)) = 'white', false) THEN 1
            WHEN coalesce(lower(trim(gender)) = 'female', false) OR coalesce(lower(trim(race)) = 'black', false)
            THEN 0 END AS priv
FROM census_income
"""


# ---------------------------------------------------------------- the encoded matrix

def _feature_positions(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, int]:
    """Positions of the named features in the encoded arrays (one lookup in the
    fixed feature list)."""
    rows = read_table(spark, root, "feature_names").filter(F.col("name").isin(*names)).collect()
    found = {r["name"]: int(r["position"]) for r in rows}
    missing = [n for n in names if n not in found]
    if missing:
        raise ValueError(f"features not in the feature list: {missing}")
    return found


def matrix_to_columns(spark: SparkSession, root: str, width: int = MATRIX_WIDTH) -> DataFrame:
    """The encoded arrays in long form: every row with all ``width`` positions,
    the feature name and the value truncated to an integer (null past the end)."""
    matrix = read_table(spark, root, "income_matrix")
    names = read_table(spark, root, "feature_names").select("position", "name")
    long = matrix.select("row_id", "y", "a", "x",
                         F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("position"))
    valued = long.select("row_id", "position", "y", "a",
                         F.try_element_at("x", F.col("position") + 1).try_cast("int").alias("value"))
    return valued.join(names, "position", "left").select(
        "row_id", "position", "name", "value", "y", "a")


MATRIX_TO_COLUMNS_SQL = """
WITH p AS (SELECT CAST(range AS INTEGER) AS position FROM range(0, 113))
SELECT m.row_id, p.position, f.name,
       CAST(trunc(m.x[p.position + 1]) AS INTEGER) AS value, m.y, m.a
FROM income_matrix m CROSS JOIN p LEFT JOIN feature_names f ON f.position = p.position
"""


SEX_FEATURES = {"sex_Female": "Female", "sex_Male": "Male"}


def group_from_indicators(spark: SparkSession, root: str) -> DataFrame:
    """One row per encoded income row and sex group whose indicator is 1."""
    pos = _feature_positions(spark, root, list(SEX_FEATURES))
    matrix = read_table(spark, root, "income_matrix")
    entries = F.array(*[F.struct(F.lit(group).alias("group"),
                                 (F.try_element_at("x", F.lit(pos[name] + 1)) == 1.0).alias("hit"))
                        for name, group in SEX_FEATURES.items()])
    return matrix.select("row_id", "y", F.inline(entries)).filter(F.col("hit")).select("row_id", "group", "y")


GROUP_FROM_INDICATORS_SQL = """
WITH pos AS (SELECT name, position FROM feature_names WHERE name IN ('sex_Female', 'sex_Male'))
SELECT m.row_id, substr(pos.name, 5) AS "group", m.y
FROM income_matrix m JOIN pos ON len(m.x) > pos.position AND m.x[pos.position + 1] = 1.0
"""


def indicator_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Rows flagged female, rows not flagged male, rows with neither, and whether
    the first two agree."""
    pos = _feature_positions(spark, root, list(SEX_FEATURES))
    matrix = read_table(spark, root, "income_matrix")
    female = F.try_element_at("x", F.lit(pos["sex_Female"] + 1))
    male = F.try_element_at("x", F.lit(pos["sex_Male"] + 1))
    counts = matrix.agg(
        F.count_if(female != 0.0).alias("n_female_nonzero"),
        F.count_if(male == 0.0).alias("n_male_zero"),
        F.count_if((female == 0.0) & (male == 0.0)).alias("n_both_zero"),
    )
    return counts.withColumn("consistent", F.col("n_female_nonzero") == F.col("n_male_zero"))


INDICATOR_CONSISTENCY_SQL = """
WITH pos AS (SELECT max(position) FILTER (WHERE name = 'sex_Female') + 1 AS f,
                    max(position) FILTER (WHERE name = 'sex_Male') + 1 AS m FROM feature_names),
v AS (SELECT CASE WHEN len(x) >= pos.f THEN x[pos.f] END AS fe, CASE WHEN len(x) >= pos.m THEN x[pos.m] END AS ma
      FROM income_matrix, pos)
SELECT CAST(count_if(fe <> 0) AS BIGINT) AS n_female_nonzero, CAST(count_if(ma = 0) AS BIGINT) AS n_male_zero,
       CAST(count_if(fe = 0 AND ma = 0) AS BIGINT) AS n_both_zero, count_if(fe <> 0) = count_if(ma = 0) AS consistent
FROM v
"""


# ---------------------------------------------------------------- scalers

SCALED_COLUMNS = ("age", "fnlwgt", "educational_num", "capital_gain", "capital_loss", "hours_per_week")


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Numeric census columns centred and scaled by train-row statistics, long form."""
    census = read_table(spark, root, "census_income")
    model = fit_standard_scaler(census.filter(F.col("source") == "train"), SCALED_COLUMNS)
    return model.long(census, "person_id")


STANDARD_SCALE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in SCALED_COLUMNS
) + " FROM census_income WHERE source = 'train')\n" + "\nUNION ALL\n".join(
    f"SELECT person_id, '{c}' AS column_name, CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 "
    f"ELSE ({c} - m_{c}) / s_{c} END AS value FROM census_income, s" for c in SCALED_COLUMNS)


def max_abs_scale(spark: SparkSession, root: str, width: int = MATRIX_WIDTH) -> DataFrame:
    """Encoded features divided by their largest absolute train value."""
    matrix = read_table(spark, root, "income_matrix")
    model = fit_max_abs_scaler(matrix.filter(F.col("source") == "train"), "x", width)
    return matrix.select("row_id", model.scaled("x").alias("x_scaled"))


MAX_ABS_SCALE_SQL = """
WITH e AS (SELECT unnest(generate_series(1, len(x))) AS p, unnest(x) AS v
           FROM income_matrix WHERE source = 'train' AND len(x) = 113),
m AS (SELECT p, max(abs(v)) AS m FROM e GROUP BY p),
r AS (SELECT row_id, unnest(generate_series(1, len(x))) AS p, unnest(x) AS v FROM income_matrix)
SELECT r.row_id, list(CASE WHEN coalesce(m.m, 0) = 0 THEN r.v ELSE r.v / m.m END ORDER BY r.p) AS x_scaled
FROM r LEFT JOIN m USING (p) GROUP BY r.row_id
"""


# ---------------------------------------------------------------- labels in favourable form

def dataset_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct record of the three datasets with its raw label as text."""
    credit = read_table(spark, root, "credit_applicants").select(
        F.lit("credit").alias("dataset"), F.col("applicant_id").alias("record_id"),
        F.col("credit").cast("string").alias("raw"))
    recid = read_table(spark, root, "recidivism_cases").select(
        F.lit("recidivism").alias("dataset"), F.col("case_id").alias("record_id"),
        F.col("is_violent_recid").cast("string").alias("raw"))
    census = read_table(spark, root, "census_income").select(
        F.lit("income").alias("dataset"), F.col("person_id").alias("record_id"),
        F.col("income").alias("raw"))
    return credit.unionByName(recid).unionByName(census).dropDuplicates(["dataset", "record_id"])


def normalize_label(spark: SparkSession, root: str) -> DataFrame:
    """Per model and record of its dataset, 1 where the label is the model's
    favourable one, 0 where not, null where the label is missing.

    The model registry is joined on the dataset name, a key with three values,
    so it is broadcast after a size check (salted beyond it)."""
    models = read_table(spark, root, "models").select("model_id", "dataset", "positive_label")
    joined = join_small(dataset_labels(spark, root), models, ["dataset"], salt_by="record_id")
    favourable = F.when(F.col("raw").isNotNull(),
                        (clean_income("raw") == F.col("positive_label")).cast("int"))
    return joined.select("model_id", "record_id", favourable.alias("favourable"))


NORMALIZE_LABEL_SQL = """
WITH r AS (
  SELECT DISTINCT 'credit' AS dataset, applicant_id AS record_id, CAST(credit AS VARCHAR) AS raw FROM credit_applicants
  UNION ALL SELECT 'recidivism', case_id, CAST(is_violent_recid AS VARCHAR) FROM recidivism_cases
  UNION ALL SELECT 'income', person_id, income FROM census_income
)
SELECT m.model_id, r.record_id,
       CASE WHEN r.raw IS NULL THEN NULL ELSE CAST(trim(replace(r.raw, '.', '')) = m.positive_label AS INTEGER) END
       AS favourable
FROM models m JOIN r USING (dataset)
"""
