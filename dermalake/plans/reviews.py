"""Reviews of trained models before they are used on patients: who they serve badly, how they do per
lesion, how they compare with the published model, and where to put a screening threshold.

DuckDB SQL computing the same rows sits beside the queries as ``*_SQL`` constants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.functions.ranking import broadcast_checked, rank_within_groups
from dermalake.operators import calibrate as CAL
from dermalake.operators import clean as C
from dermalake.operators import evaluate as E
from dermalake.operators import resample as RS
from dermalake.operators import runs as R
from dermalake.plans.cleaning import CLEANED_METADATA_SQL, DEDUPLICATED_LINES_SQL, raw_metadata
from dermalake.plans.evaluation import SCORED_ROWS_SQL, predictions
from dermalake.plans.runs import CURRENT_RUN_SQL
from dermalake.session import scratch_path, shared_dir
from dermalake.sources.tables import read_table, stored

AGE_BAND_YEARS = 20
FOUND_PERCENT = 95  # share of the true cases that a screening threshold has to find
RESAMPLING_SEED = 1
TIE = 1e-9  # class means this close count as equal


def latest_scores(scored: DataFrame, *values: str) -> DataFrame:
    """One row per run and image: ``values`` of its latest scoring, ties to the highest ``pred_id``."""
    latest = F.max_by(F.struct(*values), F.struct("scored_at", "pred_id"))
    return scored.groupBy("run_id", "image_id").agg(latest.alias("_row")).select("run_id", "image_id", "_row.*")


def subgroup_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per run, how well each diagnosis is recognised in each age group, sex and body site.

    Images without metadata, and missing values, count as 'unknown'. Rows are counted once for all three
    attributes together; only these counts are split up by attribute.
    """
    scored = E.scored_rows(predictions(spark, root), keep_probability=False, extra=("image_id",))
    patients = C.dedup_metadata(raw_metadata(spark, root)).where(F.col("image_id").isNotNull())
    band = (F.floor(F.col("age") / AGE_BAND_YEARS) * AGE_BAND_YEARS).cast("long").cast("string")
    patients = patients.select("image_id", F.when(~F.isnan("age"), band).alias("age_group"), "sex", "localization")
    attributes = ["age_group", "sex", "localization"]
    counts = scored.join(patients, "image_id", "left").groupBy("run_id", "label", *attributes).agg(
        F.count("*").alias("n"), F.count_if(F.col("predicted") == F.col("label")).alias("right"))
    each = F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.coalesce(F.col(a), F.lit(C.UNKNOWN)).alias("value")) for a in attributes]))
    groups = counts.select("run_id", "label", "n", "right", each.alias("of")).groupBy(
        "run_id", F.col("of.attribute").alias("attribute"), F.col("of.value").alias("value"), "label")
    return groups.agg(F.sum("n").alias("support"), F.sum("right").alias("correct")).withColumn(
        "recall", F.col("correct") / F.col("support"))


def lesion_level_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per run, one diagnosis per lesion: the class with the highest mean probability over its images.

    The lesion's label is the most frequent one among its images. Means and votes are counted per class, so
    a lesion with very many images is summed up before the shuffle.
    """
    scored = E.scored_rows(predictions(spark, root), extra=("image_id", "scored_at"))
    lesions = C.validated(raw_metadata(spark, root)).where(F.col("lesion_id").isNotNull()).select("image_id", "lesion_id")
    images = latest_scores(scored, "label", "probability").join(lesions, "image_id")
    by_class = images.select("run_id", "lesion_id", "label", F.posexplode("probability").alias("class", "p"))
    by_class = by_class.groupBy("run_id", "lesion_id", "class").agg(
        F.avg("p").alias("mean"), F.count_if(F.col("label") == F.col("class")).alias("votes"), F.count("*").alias("n"))
    per_lesion = by_class.groupBy("run_id", "lesion_id").agg(
        F.max("n").alias("n_images"),
        F.max_by("class", F.struct("votes", -F.col("class"))).alias("label"),
        F.transform(F.array_sort(F.collect_list(F.struct("class", "mean"))), lambda c: c["mean"]).alias("probability"),
    )
    near_top = F.transform("probability", lambda p: p >= F.array_max("probability") - TIE)
    return per_lesion.withColumn("predicted", (F.array_position(near_top, True) - 1).cast("int")).withColumn(
        "correct", F.col("predicted") == F.col("label"))


def compare_with_current_run(spark: SparkSession, root: str) -> DataFrame:
    """Every run beside the published one on the images that both scored, with McNemar's statistic.

    Without a published run there is nothing to compare with, and no row.
    """
    current = R.current_run(read_table(spark, root, "run_files")).first()["run_id"]
    scored = E.scored_rows(predictions(spark, root), keep_probability=False, extra=("image_id", "scored_at"))
    scored = scored.withColumn("right", F.col("predicted") == F.col("label"))
    images = latest_scores(scored, "right")
    published = images.where(F.col("run_id") == F.lit(current)).select("image_id", F.col("right").alias("current"))
    both = images.where(F.col("run_id") != F.lit(current)).join(published, "image_id", "left")
    counts = both.groupBy("run_id").agg(
        F.count("current").alias("n_shared"),
        F.count_if(F.col("current") & F.col("right")).alias("both_right"),
        F.count_if(F.col("current") & ~F.col("right")).alias("only_current_right"),
        F.count_if(~F.col("current") & F.col("right")).alias("only_other_right"),
        F.count_if(~F.col("current") & ~F.col("right")).alias("both_wrong"),
    )
    apart = F.col("only_current_right") - F.col("only_other_right")
    return counts.withColumn(
        "statistic", F.try_divide((apart * apart).cast("double"), F.col("only_current_right") + F.col("only_other_right")))


def calibrate(predicted: DataFrame, target: str) -> DataFrame:
    """Per run, the temperature that makes its probabilities match how often it is right.

    The corrected probabilities of all scored rows are written to ``target``.
    """
    scored = E.scored_rows(predicted).select("pred_id", "run_id", "label", CAL.log_probabilities(F.col("probability")).alias("logs"))
    scored = stored(scored, "log-probabilities")
    found = CAL.temperatures(scored)
    CAL.corrected(scored, found).write.parquet(target)
    return found


def calibrate_runs(spark: SparkSession, root: str) -> DataFrame:
    """Correct the probabilities of every run, and show how much that lowers its log loss."""
    return calibrate(predictions(spark, root), scratch_path(spark, "calibrated_predictions"))


def run_confidence_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Per run, how far accuracy and weighted F1 could differ by chance with other patients.

    An image without metadata or without a lesion id is a lesion of its own.
    """
    scored = E.scored_rows(predictions(spark, root), keep_probability=False, extra=("image_id",))
    lesions = C.validated(raw_metadata(spark, root)).select("image_id", "lesion_id")
    alone = F.when(F.col("lesion_id").isNull(), F.col("image_id")).alias("alone")
    rows = scored.join(lesions, "image_id", "left").select("run_id", "label", "predicted", "k", "lesion_id", alone)
    return RS.confidence_intervals(stored(rows, "scored_lesions"), ["lesion_id", "alone"], RESAMPLING_SEED)


def screening_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Per run and class, the highest threshold that finds 95% of the true cases, and its false alarms.

    The true cases are ranked over many tasks, so a class may hold most of the rows. The thresholds, one per
    run and class, then go to the rows, which are counted where they are.
    """
    shared_dir(spark)
    scored = E.scored_rows(predictions(spark, root)).select("pred_id", "run_id", "label", "p_true", "probability")
    scored = scored.checkpoint()
    ranked = rank_within_groups(scored.select("pred_id", "run_id", "label", "p_true"), ["run_id", "label"],
                                [F.desc("p_true"), "pred_id"])
    needed = F.floor((F.col("group_size") * FOUND_PERCENT + 99) / 100)
    thresholds = ranked.where(F.col("rank") + 1 == needed).groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "p_true"))).alias("thresholds"))
    rows = scored.join(broadcast_checked(thresholds), "run_id")
    rows = rows.select("run_id", "label", "thresholds", F.posexplode("probability").alias("class_code", "p"))
    case, threshold = F.col("label") == F.col("class_code"), F.try_element_at("thresholds", F.col("class_code"))
    counts = rows.select("run_id", "class_code", "p", case.alias("case"), threshold.alias("t")).groupBy(
        "run_id", "class_code").agg(
        F.count_if("case").alias("positives"), F.count_if(~F.col("case")).alias("negatives"), F.max("t").alias("threshold"),
        F.count_if(F.col("case") & (F.col("p") >= F.col("t"))).alias("found"),
        F.count_if(~F.col("case") & (F.col("p") >= F.col("t"))).alias("alarms"),
    )
    alarms = F.when(F.col("positives") > 0, F.col("alarms"))
    return counts.select(
        "run_id", "class_code", "positives", "negatives", "threshold",
        F.try_divide(F.col("found").cast("double"), F.col("positives")).alias("sensitivity"),
        alarms.alias("false_alarms"), (1 - F.try_divide(alarms.cast("double"), F.col("negatives"))).alias("specificity"),
    )


# ---------------------------------------------------------------------------------------------
# Cross-check SQL (DuckDB)

_SCORED_IMAGES_SQL = f"""
SELECT s.*, p.image_id, p.scored_at FROM ({SCORED_ROWS_SQL}) s
JOIN (SELECT DISTINCT pred_id, image_id, scored_at FROM predictions) p USING (pred_id)
"""

_LATEST_SCORES_SQL = f"""
SELECT * FROM ({_SCORED_IMAGES_SQL})
QUALIFY row_number() OVER (PARTITION BY run_id, image_id ORDER BY scored_at DESC, pred_id DESC) = 1
"""

SUBGROUP_PERFORMANCE_SQL = f"""
WITH s AS (
  SELECT s.run_id, s.label, s.predicted, m.sex, m.localization,
         CASE WHEN NOT isnan(m.age) THEN CAST(CAST(floor(m.age / 20) * 20 AS BIGINT) AS VARCHAR) END AS age_group
  FROM ({_SCORED_IMAGES_SQL}) s LEFT JOIN ({DEDUPLICATED_LINES_SQL}) m ON m.image_id = s.image_id),
long AS (
  SELECT run_id, 'age_group' AS attribute, coalesce(age_group, 'unknown') AS value, label, predicted FROM s
  UNION ALL SELECT run_id, 'sex', coalesce(sex, 'unknown'), label, predicted FROM s
  UNION ALL SELECT run_id, 'localization', coalesce(localization, 'unknown'), label, predicted FROM s)
SELECT run_id, attribute, value, label, count(*) AS support, count(*) FILTER (WHERE predicted = label) AS correct,
       count(*) FILTER (WHERE predicted = label) / count(*) AS recall
FROM long GROUP BY run_id, attribute, value, label
"""

LESION_LEVEL_PREDICTIONS_SQL = f"""
WITH i AS (SELECT l.*, c.lesion_id FROM ({_LATEST_SCORES_SQL}) l JOIN ({CLEANED_METADATA_SQL}) c USING (image_id)
           WHERE c.lesion_id IS NOT NULL),
votes AS (SELECT run_id, lesion_id, label, count(*) AS n FROM i GROUP BY ALL),
labels AS (SELECT run_id, lesion_id, label, sum(n) OVER (PARTITION BY run_id, lesion_id) AS n_images FROM votes
           QUALIFY row_number() OVER (PARTITION BY run_id, lesion_id ORDER BY n DESC, label) = 1),
means AS (SELECT run_id, lesion_id, c, avg(p) AS p FROM (
            SELECT run_id, lesion_id, unnest(range(k)) AS c, unnest(probability) AS p FROM i) GROUP BY ALL),
lists AS (SELECT run_id, lesion_id, list(p ORDER BY c) AS probability FROM means GROUP BY ALL),
tops AS (SELECT run_id, lesion_id, CAST(min(c) AS INTEGER) AS predicted FROM (
           SELECT *, max(p) OVER (PARTITION BY run_id, lesion_id) AS top FROM means) WHERE p >= top - 1e-9 GROUP BY ALL)
SELECT run_id, lesion_id, CAST(n_images AS BIGINT) AS n_images, label, probability, predicted, predicted = label AS correct
FROM labels JOIN lists USING (run_id, lesion_id) JOIN tops USING (run_id, lesion_id)
"""

COMPARISON_WITH_CURRENT_RUN_SQL = f"""
WITH i AS (SELECT run_id, image_id, predicted = label AS ok FROM ({_LATEST_SCORES_SQL})),
cur AS (SELECT run_id FROM ({CURRENT_RUN_SQL})),
pairs AS (SELECT o.run_id, o.ok, c.ok AS cur_ok
          FROM i o LEFT JOIN (SELECT * FROM i WHERE run_id = (SELECT run_id FROM cur)) c USING (image_id)
          WHERE o.run_id <> (SELECT run_id FROM cur)),
n AS (SELECT run_id, count(cur_ok) AS n_shared,
             count(*) FILTER (WHERE cur_ok AND ok) AS both_right, count(*) FILTER (WHERE cur_ok AND NOT ok) AS only_current_right,
             count(*) FILTER (WHERE NOT cur_ok AND ok) AS only_other_right, count(*) FILTER (WHERE NOT cur_ok AND NOT ok) AS both_wrong
      FROM pairs GROUP BY run_id)
SELECT *, CASE WHEN only_current_right + only_other_right > 0
               THEN power(only_current_right - only_other_right, 2) / (only_current_right + only_other_right) END AS statistic
FROM n
"""

SCREENING_THRESHOLDS_SQL = f"""
WITH long AS (SELECT run_id, label, unnest(range(k)) AS c, unnest(probability) AS p FROM ({SCORED_ROWS_SQL})),
cases AS (SELECT run_id, c, p, count(*) OVER (PARTITION BY run_id, c ORDER BY p DESC) AS found,
                 count(*) OVER (PARTITION BY run_id, c) AS n FROM long WHERE label = c),
t AS (SELECT run_id, c, max(p) AS threshold FROM cases WHERE found * 100 >= 95 * n GROUP BY ALL),
counts AS (
  SELECT run_id, c, any_value(threshold) AS threshold, count(*) FILTER (WHERE label = c) AS positives,
         count(*) FILTER (WHERE label <> c) AS negatives, count(*) FILTER (WHERE label = c AND p >= threshold) AS found,
         count(*) FILTER (WHERE label <> c AND p >= threshold) AS alarms
  FROM long LEFT JOIN t USING (run_id, c) GROUP BY run_id, c)
SELECT run_id, CAST(c AS INTEGER) AS class_code, positives, negatives, threshold,
       CASE WHEN positives > 0 THEN found / positives END AS sensitivity,
       CASE WHEN positives > 0 THEN alarms END AS false_alarms,
       CASE WHEN positives > 0 AND negatives > 0 THEN 1 - alarms / negatives END AS specificity
FROM counts
"""
