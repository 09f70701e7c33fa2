"""How far accuracy and weighted F1 of a run could differ by chance with other patients.

Images of one lesion are alike, so whole lesions are resampled: as many as there are, with replacement. For these
metrics a lesion counts only through its numbers of images per true and predicted class. Lesions with the same
numbers are therefore drawn together, by a multinomial distribution, which gives the same chances as drawing them one
by one. The kinds of lesions are spread over buckets: first it is drawn how many lesions come from each bucket, then,
in a task for each bucket, which kinds they are.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dermalake.operators import evaluate as E

RESAMPLES = 2000
KINDS_PER_BUCKET = 5000
STEP = 100  # resamples drawn at once
METRICS = ["accuracy", "weighted_f1"]


def lesion_kinds(scored: DataFrame, lesion: list[str]) -> DataFrame:
    """``run_id, kind, label, predicted, n, lesions``: how many lesions have ``n[i]`` images of class ``label[i]`` that were
    taken for ``predicted[i]``. Images are counted first, so a lesion may have any number of them."""
    cells = scored.groupBy("run_id", *lesion, "label", "predicted").agg(F.count("*").alias("n"))
    cell = F.array_sort(F.collect_list(F.struct("label", "predicted", "n")))
    kinds = cells.groupBy("run_id", *lesion).agg(cell.alias("cells")).groupBy("run_id", "cells").agg(F.count("*").alias("lesions"))
    return kinds.select("run_id", F.col("cells").cast("string").alias("kind"), "cells.label", "cells.predicted", "cells.n", "lesions")


def resampled_totals(kinds: DataFrame, seed: int, resamples: int = RESAMPLES) -> DataFrame:
    """``run_id, resample, class_code, support, predicted_count, true_positives`` of each resample."""
    most = kinds.groupBy("run_id").count().agg(F.max("count")).first()[0] or 1
    kinds = kinds.withColumn("bucket", F.pmod(F.xxhash64("kind"), F.lit(-(-most // KINDS_PER_BUCKET))))

    def draw_buckets(key, buckets):
        buckets, total = buckets.sort_values("bucket"), buckets["lesions"].sum()
        drawn = np.random.default_rng([seed, crc32(key[0].encode())]).multinomial(total, buckets["lesions"] / total, resamples)
        return pd.DataFrame({"run_id": key[0], "bucket": buckets["bucket"], "drawn": list(drawn.T)})

    def draw_kinds(key, kinds, drawn):
        rng = np.random.default_rng([seed, crc32(key[0].encode()), key[1]])
        kinds, drawn = kinds.sort_values("kind"), np.asarray(drawn["drawn"].iloc[0])
        row = np.repeat(np.arange(len(kinds)), kinds["n"].map(len))
        label, predicted, n = (np.concatenate(kinds[c].to_list()) for c in ("label", "predicted", "n"))
        classes = max(label.max(), predicted.max()) + 1
        counts = np.zeros((len(kinds), 3, classes), np.int64)
        np.add.at(counts, (row, 0, label), n)
        np.add.at(counts, (row, 1, predicted), n)
        right = label == predicted
        np.add.at(counts, (row[right], 2, label[right]), n[right])
        shares, flat = kinds["lesions"].to_numpy() / kinds["lesions"].sum(), counts.reshape(len(kinds), -1)
        totals = np.concatenate([rng.multinomial(drawn[i:i + STEP], shares) @ flat for i in range(0, resamples, STEP)])
        support, found, true = totals.reshape(resamples, 3, classes).transpose(1, 0, 2).reshape(3, -1)
        return pd.DataFrame({"run_id": key[0], "resample": np.repeat(np.arange(resamples), classes),
                             "class_code": np.tile(np.arange(classes), resamples),
                             "support": support, "predicted_count": found, "true_positives": true})

    drawn = kinds.groupBy("run_id", "bucket").agg(F.sum("lesions").alias("lesions")).groupBy("run_id").applyInPandas(
        draw_buckets, "run_id string, bucket bigint, drawn array<bigint>")
    totals = kinds.groupBy("run_id", "bucket").cogroup(drawn.groupBy("run_id", "bucket")).applyInPandas(
        draw_kinds, "run_id string, resample int, class_code int, support bigint, predicted_count bigint, true_positives bigint")
    return totals.groupBy("run_id", "resample", "class_code").agg(
        *[F.sum(c).alias(c) for c in ("support", "predicted_count", "true_positives")])


def run_metrics(totals: DataFrame, *keys: str) -> DataFrame:
    """``keys, metric, value`` from the totals of each class, added up in the order of the classes."""
    def total(value) -> Column:
        return F.aggregate("classes", F.lit(0.0), lambda sum_, c: sum_ + value(c))

    def f1(c: Column) -> Column:
        return F.coalesce(F.try_divide(2.0 * c["true_positives"], c["support"] + c["predicted_count"]), F.lit(0.0))

    classes = F.array_sort(F.collect_list(F.struct("class_code", "support", "predicted_count", "true_positives")))
    images = total(lambda c: c["support"])
    values = [total(lambda c: c["true_positives"]) / images, F.least(total(lambda c: f1(c) * c["support"]) / images, F.lit(1.0))]
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in zip(METRICS, values)]))
    return totals.groupBy(*keys).agg(classes.alias("classes")).select(*keys, each.alias("of")).select(*keys, "of.*")


def confidence_intervals(scored: DataFrame, lesion: list[str], seed: int) -> DataFrame:
    """``run_id, metric, n_lesions, value, low, high``: each metric with the range that holds it in 95% of all resamples.

    ``lesion`` names the columns of ``scored`` that tell lesions apart. The same seed gives the same rows.
    """
    kinds = lesion_kinds(scored, lesion).persist()
    values = run_metrics(E.per_class_metrics(E.confusion_cells(scored)), "run_id")
    ranges = run_metrics(resampled_totals(kinds, seed), "run_id", "resample").groupBy("run_id", "metric").agg(
        F.percentile("value", F.array(F.lit(0.025), F.lit(0.975))).alias("range"))
    lesions = kinds.groupBy("run_id").agg(F.sum("lesions").alias("n_lesions"))
    return values.join(lesions, "run_id").join(ranges, ["run_id", "metric"]).select(
        "run_id", "metric", "n_lesions", "value", F.col("range")[0].alias("low"), F.col("range")[1].alias("high"))
