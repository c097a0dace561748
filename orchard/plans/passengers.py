"""Passenger profiling, features and fixed-rule evaluation.

Table: passengers (passenger_id, survived, pclass, name, sex, age, sibsp,
parch, ticket, fare, cabin, embarked).  Missing means NULL or NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.expressions import name_title
from orchard.operators import features as fe
from orchard.operators import metrics as me
from orchard.operators import profile as pr
from orchard.operators.profile import nan_to_null
from orchard.sources.tables import read_table

NUMERIC = ["survived", "pclass", "age", "sibsp", "parch", "fare"]
SEED = 42
TEST_SHARE = 0.25


def _passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


# ------------------------------------------------------------------ profiling


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each numeric passenger column."""
    return pr.describe(_passengers(spark, data_dir), NUMERIC)


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS v FROM passengers)"""
    for c in NUMERIC
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, present and missing counts for every passenger column."""
    return pr.null_profile(_passengers(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of each port of embarkation, most frequent first."""
    return pr.value_counts(_passengers(spark, data_dir), "embarked")


VALUE_COUNTS_SQL = """
SELECT embarked, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY n DESC
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct non-missing values per passenger column."""
    return pr.distinct_counts(_passengers(spark, data_dir))


def group_nonnull_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing count of every passenger column by class and sex."""
    return pr.group_count(_passengers(spark, data_dir), ["pclass", "sex"])


GROUP_NONNULL_COUNTS_SQL = """
SELECT pclass, sex, count(*) AS rows, count(passenger_id) AS n_passenger_id, count(survived) AS n_survived,
  count(name) AS n_name, count(CASE WHEN NOT isnan(age) THEN age END) AS n_age, count(sibsp) AS n_sibsp,
  count(parch) AS n_parch, count(ticket) AS n_ticket, count(CASE WHEN NOT isnan(fare) THEN fare END) AS n_fare,
  count(cabin) AS n_cabin, count(embarked) AS n_embarked
FROM passengers WHERE pclass IS NOT NULL AND sex IS NOT NULL GROUP BY pclass, sex
"""


def survival_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival share, mean age and mean fare per sex and class."""
    p = nan_to_null(_passengers(spark, data_dir), ["age", "fare"])
    return (
        p.where(F.col("sex").isNotNull() & F.col("pclass").isNotNull())
        .groupBy("sex", "pclass")
        .agg(
            F.count(F.lit(1)).alias("passengers"),
            F.try_divide(F.count_if(F.col("survived") == 1), F.count("survived")).cast("double").alias("survival_rate"),
            F.avg("age").alias("mean_age"),
            F.avg("fare").alias("mean_fare"),
        )
    )


SURVIVAL_RATE_BY_SEGMENT_SQL = """
SELECT sex, pclass, count(*) AS passengers,
  CASE WHEN count(survived) > 0 THEN count(*) FILTER (WHERE survived = 1) / count(survived) END AS survival_rate,
  avg(CASE WHEN NOT isnan(age) THEN age END) AS mean_age, avg(CASE WHEN NOT isnan(fare) THEN fare END) AS mean_fare
FROM passengers WHERE sex IS NOT NULL AND pclass IS NOT NULL GROUP BY sex, pclass
"""


def fare_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Twenty equal-width fare bins per passenger class with their counts."""
    p = _passengers(spark, data_dir).where(F.col("pclass").isNotNull())
    return pr.histogram(p, "fare", bins, ["pclass"])


FARE_HISTOGRAM_SQL = """
WITH v AS (SELECT pclass, fare FROM passengers WHERE pclass IS NOT NULL AND fare IS NOT NULL AND NOT isnan(fare)),
r AS (SELECT pclass,
        CASE WHEN min(fare) = max(fare) THEN min(fare) - 0.5 ELSE min(fare) END AS lo,
        CASE WHEN min(fare) = max(fare) THEN max(fare) + 0.5 ELSE max(fare) END AS hi
      FROM v GROUP BY pclass),
w AS (SELECT pclass, lo, (hi - lo) / 20 AS w FROM r),
b AS (SELECT v.pclass, least(20, CAST(floor((v.fare - w.lo) / w.w) AS INTEGER) + 1) AS bin
      FROM v JOIN w ON v.pclass = w.pclass)
SELECT w.pclass, g.bin, w.lo + (g.bin - 1) * w.w AS lower, w.lo + g.bin * w.w AS upper,
  (SELECT count(*) FROM b WHERE b.pclass = w.pclass AND b.bin = g.bin) AS n
FROM w CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21)) g
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of fare per passenger class."""
    p = _passengers(spark, data_dir).where(F.col("pclass").isNotNull())
    return pr.box_stats(p, "fare", ["pclass"])


BOX_STATS_SQL = """
WITH v AS (SELECT pclass, fare FROM passengers WHERE pclass IS NOT NULL AND fare IS NOT NULL AND NOT isnan(fare)),
q AS (SELECT pclass, count(*) AS n, quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.5) AS median,
        quantile_cont(fare, 0.75) AS q3 FROM v GROUP BY pclass)
SELECT q.pclass, q.n, q.q1, q.median, q.q3,
  min(v.fare) FILTER (WHERE v.fare >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(v.fare) FILTER (WHERE v.fare <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE v.fare < q.q1 - 1.5 * (q.q3 - q.q1) OR v.fare > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v ON q.pclass = v.pclass
GROUP BY q.pclass, q.n, q.q1, q.median, q.q3
"""


def age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of age for survivors and non-survivors on 0..80."""
    p = _passengers(spark, data_dir).where(F.col("survived").isin(0, 1))
    return pr.density(p, "age", ["survived"], [float(x) for x in range(81)])


AGE_DENSITY_SQL = """
WITH v AS (SELECT survived, age FROM passengers WHERE survived IN (0, 1) AND age IS NOT NULL AND NOT isnan(age)),
s AS (SELECT survived, count(*) AS n, stddev_samp(age) * pow(count(*), -0.2) AS h FROM v GROUP BY survived
      HAVING count(*) >= 2 AND stddev_samp(age) > 0),
g AS (SELECT CAST(range AS DOUBLE) AS x FROM range(0, 81))
SELECT s.survived, g.x, sum(exp(-pow(g.x - v.age, 2) / (2 * pow(s.h, 2)))) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM s JOIN v ON s.survived = v.survived CROSS JOIN g
GROUP BY s.survived, g.x, s.n, s.h
"""


# ------------------------------------------------------------------ features


def passenger_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Honorific title from each passenger's name ('Mrs.'), NULL without a comma."""
    return _passengers(spark, data_dir).select("passenger_id", name_title("name").alias("title"))


PASSENGER_TITLE_SQL = """
SELECT passenger_id, nullif(regexp_extract(name, '^[^,]*,\\s*([^\\s,]+)', 1), '') AS title FROM passengers
"""


def impute_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages filled with the median age of the passenger's class and sex."""
    p = _passengers(spark, data_dir).select("passenger_id", "pclass", "sex", "age")
    filled = fe.impute_by_group(p, "age", ["pclass", "sex"], "age_filled")
    return filled.join(p.select("passenger_id", F.col("age").alias("_raw")), "passenger_id").select(
        "passenger_id", "pclass", "sex", F.col("_raw").alias("age"), "age_filled",
        (F.col("_raw").isNull() | F.isnan("_raw")).alias("was_missing"),
    )


IMPUTE_BY_GROUP_SQL = """
WITH m AS (SELECT pclass, sex, median(age) AS med FROM passengers
           WHERE age IS NOT NULL AND NOT isnan(age) GROUP BY pclass, sex)
SELECT p.passenger_id, p.pclass, p.sex, p.age,
  CASE WHEN p.age IS NULL OR isnan(p.age) THEN m.med ELSE p.age END AS age_filled,
  (p.age IS NULL OR isnan(p.age)) AS was_missing
FROM passengers p LEFT JOIN m ON p.pclass = m.pclass AND p.sex = m.sex
"""


def impute_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing fare, port and cabin filled with the median, the mode and 'missing'."""
    p = _passengers(spark, data_dir)
    fare_median = fe.median_of(p, "fare")
    port_mode = fe.mode_of(p, "embarked")
    return p.select(
        "passenger_id",
        fe.fill_missing("fare", fare_median).alias("fare_filled"),
        F.coalesce(F.col("embarked"), F.lit(port_mode)).alias("embarked_filled"),
        F.coalesce(F.col("cabin"), F.lit("missing")).alias("cabin_filled"),
    )


IMPUTE_GLOBAL_SQL = """
WITH f AS (SELECT median(fare) AS med FROM passengers WHERE fare IS NOT NULL AND NOT isnan(fare)),
e AS (SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked
      ORDER BY count(*) DESC, embarked ASC LIMIT 1)
SELECT p.passenger_id,
  CASE WHEN p.fare IS NULL OR isnan(p.fare) THEN f.med ELSE p.fare END AS fare_filled,
  coalesce(p.embarked, e.embarked) AS embarked_filled, coalesce(p.cabin, 'missing') AS cabin_filled
FROM passengers p CROSS JOIN f LEFT JOIN e ON true
"""


def fare_qcut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile label of each fare, bins closed on the right."""
    p = _passengers(spark, data_dir).select("passenger_id", "fare")
    return fe.qcut(p, "fare", 4, "fare_bin")


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five fitted quantile bins of fare (0..4), closed on the left."""
    p = _passengers(spark, data_dir).select("passenger_id", "fare")
    return fe.quantile_bins(p, p, "fare", 5, "fare_bin")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and fare rescaled to the unit interval."""
    p = _passengers(spark, data_dir).select("passenger_id", "age", "fare")
    return fe.minmax_scale(p, ["age", "fare"]).select("passenger_id", "age_scaled", "fare_scaled")


MINMAX_SCALE_SQL = """
WITH p AS (SELECT passenger_id, CASE WHEN NOT isnan(age) THEN age END AS age,
                  CASE WHEN NOT isnan(fare) THEN fare END AS fare FROM passengers),
s AS (SELECT min(age) AS amin, max(age) AS amax, min(fare) AS fmin, max(fare) AS fmax FROM p)
SELECT passenger_id,
  CASE WHEN age IS NULL THEN NULL WHEN amax = amin THEN 0.0 ELSE (age - amin) / (amax - amin) END AS age_scaled,
  CASE WHEN fare IS NULL THEN NULL WHEN fmax = fmin THEN 0.0 ELSE (fare - fmin) / (fmax - fmin) END AS fare_scaled
FROM p CROSS JOIN s
"""


def dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """A named 0/1 column per value of sex and of port of embarkation."""
    p = _passengers(spark, data_dir).select("passenger_id", "sex", "embarked")
    return fe.dummies(p, ["sex", "embarked"]).drop("sex", "embarked")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 75/25 split of passengers by a hash of passenger_id."""
    p = _passengers(spark, data_dir)
    return p.select("passenger_id", fe.split_column(["passenger_id"], TEST_SHARE, SEED).alias("split"))


def split_passengers(p: DataFrame):
    return fe.train_test_split(p, ["passenger_id"], TEST_SHARE, SEED)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, sex and port encoding fitted on training passengers, applied to all."""
    p = _passengers(spark, data_dir)
    train, _ = split_passengers(p)
    return fe.one_hot(train, p, ["pclass", "sex", "embarked"], "encoded").select("passenger_id", "encoded")


# ------------------------------------------------------------------ fixed-rule evaluation


def _female_rule(p: DataFrame) -> DataFrame:
    return p.where(F.col("survived").isNotNull() & F.col("sex").isNotNull()).select(
        F.col("survived").alias("label"), (F.col("sex") == "female").cast("int").alias("pred")
    )


def _score(p: DataFrame) -> DataFrame:
    score = F.when(F.col("sex") == "female", 2).otherwise(0) + F.lit(3) - F.col("pclass")
    return p.where(F.col("survived").isNotNull()).select(
        F.col("survived").alias("label"), score.cast("double").alias("score")
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the rule 'female survives'."""
    return me.classification_metrics(_female_rule(_passengers(spark, data_dir)), "label", "pred")


CLASSIFICATION_METRICS_SQL = """
WITH r AS (SELECT survived AS label, CAST(sex = 'female' AS INTEGER) AS pred FROM passengers
           WHERE survived IS NOT NULL AND sex IS NOT NULL),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = pred) AS ok,
        count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE label <> 1 AND pred = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND pred <> 1) AS fn FROM r),
m AS (SELECT n, CASE WHEN n = 0 THEN 0.0 ELSE ok / n END AS accuracy,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT n AS rows, accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of actual against predicted survival for the rule 'female survives'."""
    return me.confusion_matrix(_female_rule(_passengers(spark, data_dir)), "label", "pred")


CONFUSION_MATRIX_SQL = """
WITH r AS (SELECT survived AS label, CAST(sex = 'female' AS INTEGER) AS pred FROM passengers
           WHERE survived IS NOT NULL AND sex IS NOT NULL),
cells AS (SELECT a.v AS actual, p.v AS predicted FROM (VALUES (0), (1)) a(v), (VALUES (0), (1)) p(v))
SELECT cells.actual, cells.predicted, count(r.label) AS n
FROM cells LEFT JOIN r ON r.label = cells.actual AND r.pred = cells.predicted
GROUP BY cells.actual, cells.predicted
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """FPR and TPR of the fixed survival score at each distinct threshold."""
    return me.roc_curve(_score(_passengers(spark, data_dir)), "label", "score")


_SCORE_CTE = """
WITH s AS (SELECT survived AS label,
             CAST((CASE WHEN sex = 'female' THEN 2 ELSE 0 END) + 3 - pclass AS DOUBLE) AS score
           FROM passengers WHERE survived IS NOT NULL),
t AS (SELECT (SELECT count(*) FROM s WHERE label = 1) AS P, (SELECT count(*) FROM s WHERE label <> 1) AS N),
d AS (SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s WHERE score IS NOT NULL GROUP BY score),
c AS (SELECT threshold, pos, neg, sum(pos) OVER (ORDER BY threshold DESC) AS tp,
        sum(neg) OVER (ORDER BY threshold DESC) AS fp FROM d)
"""

ROC_CURVE_SQL = _SCORE_CTE + """
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT threshold, CASE WHEN N > 0 THEN fp / N END, CASE WHEN P > 0 THEN tp / P END FROM c CROSS JOIN t
"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the fixed survival score at each distinct threshold."""
    return me.pr_curve(_score(_passengers(spark, data_dir)), "label", "score")


PR_CURVE_SQL = _SCORE_CTE + """
SELECT threshold, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN P > 0 THEN tp / P END AS recall
FROM c CROSS JOIN t
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the fixed survival score."""
    return me.roc_auc(_score(_passengers(spark, data_dir)), "label", "score")


ROC_AUC_SQL = _SCORE_CTE + """
SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos + pos / 2.0)) / (max(P) * max(N)) END AS auc
FROM c CROSS JOIN t
"""


def bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% interval of the accuracy of the rule 'female survives'."""
    p = _passengers(spark, data_dir).where(F.col("survived").isNotNull())
    rule = p.select(F.col("survived").alias("label"), F.coalesce((F.col("sex") == "female").cast("int"), F.lit(0)).alias("pred"))
    return me.bootstrap_accuracy(rule, "label", "pred", reps=1000, seed=SEED)


FARE_QCUT_SQL = """
WITH e AS (SELECT DISTINCT unnest(quantile_cont(fare, [0, 0.25, 0.5, 0.75, 1])) AS e
           FROM passengers WHERE fare IS NOT NULL AND NOT isnan(fare))
SELECT passenger_id, fare,
  CASE WHEN fare IS NULL OR isnan(fare) THEN NULL
       ELSE CAST(greatest(1, (SELECT count(*) FROM e WHERE e.e < p.fare)) AS INTEGER) END AS fare_bin
FROM passengers p
"""

QUANTILE_BINS_SQL = """
WITH e AS (SELECT DISTINCT unnest(quantile_cont(fare, [0.2, 0.4, 0.6, 0.8])) AS e
           FROM passengers WHERE fare IS NOT NULL AND NOT isnan(fare))
SELECT passenger_id, fare,
  CASE WHEN fare IS NULL OR isnan(fare) THEN NULL
       ELSE CAST((SELECT count(*) FROM e WHERE e.e <= p.fare) AS INTEGER) END AS fare_bin
FROM passengers p
"""

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(DISTINCT {e}) AS distinct_values FROM passengers"
    for c, e in [
        ("passenger_id", "passenger_id"), ("survived", "survived"), ("pclass", "pclass"), ("name", "name"),
        ("sex", "sex"), ("age", "CASE WHEN NOT isnan(age) THEN age + 0.0 END"), ("sibsp", "sibsp"),
        ("parch", "parch"), ("ticket", "ticket"), ("fare", "CASE WHEN NOT isnan(fare) THEN fare + 0.0 END"),
        ("cabin", "cabin"), ("embarked", "embarked"),
    ]
)

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, '{t}' AS data_type, count({e}) AS present, count(*) - count({e}) AS missing FROM passengers"
    for c, t, e in [
        ("passenger_id", "bigint", "passenger_id"), ("survived", "int", "survived"), ("pclass", "int", "pclass"),
        ("name", "string", "name"), ("sex", "string", "sex"),
        ("age", "double", "CASE WHEN NOT isnan(age) THEN age END"), ("sibsp", "int", "sibsp"),
        ("parch", "int", "parch"), ("ticket", "string", "ticket"),
        ("fare", "double", "CASE WHEN NOT isnan(fare) THEN fare END"), ("cabin", "string", "cabin"),
        ("embarked", "string", "embarked"),
    ]
)

TRAIN_TEST_SPLIT_SQL = """
SELECT passenger_id,
  CASE WHEN (CAST(('0x' || substr(md5('42:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) < 0.25
       THEN 'test' ELSE 'train' END AS split
FROM passengers
"""
