"""Find images whose diagnosis label is probably wrong."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermalake.functions.ranking import rank_within_groups
from dermalake.operators import train as T
from dermalake.sources.tables import stored

FOLDS = 5


def suspect_labels(items: DataFrame, review_list: str, seed: int = 1) -> DataFrame:
    """Compare each label with the prediction of a classifier that never saw the image.

    ``items`` are ``image_id, given_dx, features``. The images of each class are dealt out to five folds by id; a
    classifier fitted on four of them, scaling included, scores the fifth. Images whose most probable class isn't
    the given one are suspect; they are written to ``review_list``, least probable label first.
    """
    ranked = rank_within_groups(items, ["given_dx"], ["image_id"], rank_col="rank", size_col=None)
    folded = ranked.select("image_id", F.col("given_dx").alias("dx"), "features",
                           (F.col("rank") % FOLDS).cast("int").alias("fold"))
    ts = T.labelled_set(folded)
    scored = []
    for fold in range(FOLDS):
        held_out = F.col("fold") == fold
        model = T.fit(ts.items.where(~held_out), ts.n_features, len(ts.class_names), hidden=(), seed=seed)
        # Stored one by one: the plan of a write then holds one model, not five.
        scored.append(stored(T.score(model, ts.items.where(held_out), ts.class_names).select(
            "image_id", "dx", "fold", "label", "probability", "predicted"), f"fold-{fold}"))
    # A class that only occurs in the held-out fold has no probability.
    given = F.coalesce(F.get("probability", F.col("label").cast("int")), F.lit(0.0))
    result = stored(reduce(DataFrame.union, scored).select(
        "image_id", F.col("dx").alias("given_dx"), "fold", given.alias("given_probability"),
        F.col("predicted").alias("suggested_dx"), (F.col("predicted") != F.col("dx")).alias("suspect")), "suspect-labels")
    ts.items.unpersist()
    result.where("suspect").orderBy("given_probability", "image_id").write.parquet(review_list)
    return result
