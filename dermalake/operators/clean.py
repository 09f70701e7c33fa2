"""Metadata cleaning: deduplicate, validate, impute, fill and encode.

Order matters and follows the cleaning recipe: one line per key is chosen first, then lines without
an id or a diagnosis are dropped (so a key whose kept line lacks ``dx`` is lost), then the median fill
and the four frequency dictionaries are fitted on the surviving rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dermalake.functions.ranking import broadcast_checked, lower_median

KEY = "image_id"
# The line chosen for a key: earliest load, then smallest file name, then smallest line number.
DEDUP_ORDER = ["loaded_at", "source_file", "line_no"]
UNKNOWN = "unknown"
FILL_COLUMNS = ["sex", "localization", "dx_type"]
# Encoded columns in output order: (source column, code column).
ENCODINGS = [
    ("dx", "dx_label"),
    ("sex", "sex_encoded"),
    ("localization", "localization_encoded"),
    ("dx_type", "dx_type_encoded"),
]


def dedup_by_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Keep one whole row per key: the smallest under ``order_by`` (which must be non-null and unique).

    Implemented as ``min(struct(order..., rest...))`` per key, an aggregate with a map-side partial
    step, so a key holding a large share of the rows (a null id, say) is reduced before the shuffle.
    Null keys form one group.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest]).alias("_row")
    kept = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return kept.select(*[F.col("_row." + c).alias(c) if c not in keys else F.col(c) for c in df.columns])


def dedup_metadata(raw: DataFrame, order_by: list[str] = DEDUP_ORDER) -> DataFrame:
    return dedup_by_key(raw, [KEY], order_by)


def require_values(df: DataFrame, not_null=("image_id", "dx"), not_empty=("image_id",)) -> DataFrame:
    """Keep rows whose ``not_null`` columns are set and whose ``not_empty`` columns are not ''."""
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    for c in not_empty:
        cond = cond & (F.col(c) != "")
    return df.where(cond)


def fill_constant(df: DataFrame, columns=FILL_COLUMNS, value: str = UNKNOWN) -> DataFrame:
    """Null becomes ``value``; every other value (blank, cased, an existing 'unknown') is kept."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in columns})


def fill_value(df: DataFrame, column: str, value) -> DataFrame:
    """Replace null (not NaN) in ``column`` with ``value``; ``None`` leaves the column unchanged."""
    if value is None:
        return df
    return df.withColumn(column, F.coalesce(F.col(column).cast("double"), F.lit(float(value))))


def approx_median(df: DataFrame, column: str, relative_error: float = 0.01):
    """Median within ``relative_error`` rank error, skipping null and NaN (a distributed sketch)."""
    value = F.col(column).cast("double")
    accuracy = max(1, int(round(1.0 / relative_error)))
    row = df.agg(F.percentile_approx(F.when(~F.isnan(value), value), 0.5, accuracy).alias("m")).first()
    return row["m"]


def impute_median(df: DataFrame, column: str = "age", exact: bool = True):
    """Fill null ``column`` values with the median of the others; returns (filled DataFrame, median)."""
    median = lower_median(df, column) if exact else approx_median(df, column)
    return fill_value(df, column, median), median


def fit_dictionaries(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency-ranked code dictionaries for several columns in one pass.

    Returns ``(column, value, code)``: within each column, code 0 is the most frequent value, ties by
    ascending code point; nulls get no code. The rows are unpivoted and counted with one aggregate, so
    only (column, value, count) rows are shuffled; the ranking window sees one small group per column.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]))
        .alias("cv")
    ).select("cv.column", "cv.value")
    return ranked_codes(long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count("*").alias("n")))


def ranked_codes(counts: DataFrame) -> DataFrame:
    """``(column, value, code)`` from ``(column, value, n)``: the most frequent value of a column gets 0."""
    ranked = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("code", (F.row_number().over(ranked) - 1).cast("long")).select("column", "value", "code")


def apply_dictionary(df: DataFrame, dictionaries: DataFrame, column: str, out: str, strict: bool = True) -> DataFrame:
    """Add ``out``, the code of ``column`` as a double; an unseen non-null value raises an error.

    ``dictionaries`` should already be size-checked and broadcast (see :func:`encode`); the lookup is
    a left join so that an unseen value is reported rather than silently dropped.
    """
    d = dictionaries.where(F.col("column") == column).select(
        F.col("value").alias("_dv"), F.col("code").cast("double").alias(out)
    )
    joined = df.join(d, F.col(column).cast("string") == F.col("_dv"), "left").drop("_dv")
    if strict:
        unseen = F.col(column).isNotNull() & F.col(out).isNull()
        joined = joined.withColumn(
            out,
            F.when(unseen, F.raise_error(F.concat(F.lit(f"unseen value in {column}: "), F.col(column).cast("string"))))
            .otherwise(F.col(out))
            .cast("double"),
        )
    return joined


def encode(df: DataFrame, dictionaries: DataFrame, encodings=ENCODINGS, strict: bool = True) -> DataFrame:
    """Add every code column. The dictionaries (one row per distinct category value) are counted once
    and broadcast when within the limit, so the rows are encoded without a shuffle."""
    small = broadcast_checked(dictionaries)
    for column, out in encodings:
        df = apply_dictionary(df, small, column, out, strict=strict)
    return df


@dataclass
class CleaningModel:
    """What the cleaning job fits: the age fill value and the four code dictionaries."""

    age_fill: float | None
    dictionaries: DataFrame  # (column, value, code)

    def label_mapping(self) -> DataFrame:
        return label_mapping_from(self.dictionaries)


def label_mapping_from(dictionaries: DataFrame) -> DataFrame:
    return dictionaries.where(F.col("column") == "dx").select(
        F.col("value").alias("dx_name"), F.col("code").cast("long").alias("dx_label")
    )


def validated(raw: DataFrame) -> DataFrame:
    """Deduplicated then validated lines (steps 1-2 of the cleaning recipe)."""
    return require_values(dedup_metadata(raw))


def fit_cleaning(valid: DataFrame, exact_median: bool = True) -> tuple[DataFrame, CleaningModel]:
    """Fit the fill value and dictionaries on validated rows; returns (encoded-ready rows, model)."""
    filled, median = impute_median(valid, "age", exact=exact_median)
    filled = fill_constant(filled)
    dictionaries = fit_dictionaries(filled, [c for c, _ in ENCODINGS]).persist()
    return filled, CleaningModel(median, dictionaries)


def clean_metadata(raw: DataFrame, exact_median: bool = True) -> tuple[DataFrame, CleaningModel]:
    """The whole cleaning recipe. Returns the cleaned table (one row per image_id) and its model."""
    return clean_deduplicated(dedup_metadata(raw), exact_median)


def clean_deduplicated(dedup: DataFrame, exact_median: bool = True) -> tuple[DataFrame, CleaningModel]:
    """Steps 2-5 of the recipe on lines already reduced to one per image_id."""
    valid = require_values(dedup).persist()
    filled, model = fit_cleaning(valid, exact_median=exact_median)
    return encode(filled, model.dictionaries), model


def apply_cleaning(raw: DataFrame, model: CleaningModel) -> DataFrame:
    """Clean new lines with a previously fitted model; unseen categories raise an error."""
    filled = fill_constant(fill_value(validated(raw), "age", model.age_fill))
    return encode(filled, model.dictionaries, strict=True)


def class_labels(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``(image_id, dx, *extra, dx_label)`` of the cleaned table, without the other cleaning steps.

    Codes depend only on the de-duplicated, validated diagnoses, so the lines are pruned to the five
    columns that decide them before the shuffle, and no fill value is computed.
    """
    narrow = raw.select(KEY, "dx", *extra, *DEDUP_ORDER)
    kept = require_values(dedup_by_key(narrow, [KEY], DEDUP_ORDER)).select(KEY, "dx", *extra)
    dictionary = broadcast_checked(fit_dictionaries(kept, ["dx"]))
    return apply_dictionary(kept, dictionary, "dx", "dx_label")


def quarantine(raw: DataFrame, dedup: DataFrame | None = None) -> DataFrame:
    """Every raw line that cleaning drops, with its reason.

    ``missing_image_id``: null or empty id; ``duplicate``: not the kept line of its id; ``missing_dx``:
    the kept line has no diagnosis. Cleaned rows plus quarantined lines are exactly the input lines.
    Pass the already de-duplicated lines as ``dedup`` to avoid computing them again.
    """
    dedup = dedup if dedup is not None else dedup_metadata(raw)
    kept = dedup.select("source_file", "line_no", F.lit(True).alias("_kept"), F.col("dx").alias("_kdx"))
    tagged = raw.join(kept, ["source_file", "line_no"], "left")
    reason = (
        F.when(F.col("image_id").isNull() | (F.col("image_id") == ""), F.lit("missing_image_id"))
        .when(F.col("_kept").isNull(), F.lit("duplicate"))
        .when(F.col("_kdx").isNull(), F.lit("missing_dx"))
    )
    return tagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_kept", "_kdx")


def duplicate_conflicts(raw: DataFrame, compare=("lesion_id", "dx", "dx_type", "age", "sex", "localization")) -> DataFrame:
    """Ids on more than one line, with the number of distinct versions and the columns that disagree.

    Lines are first reduced to distinct versions per id (grouping treats null = null and NaN = NaN),
    which is a map-side combined aggregate; the per-id summary then only sees versions.
    """
    versions = raw.where(F.col(KEY).isNotNull()).groupBy(KEY, *compare).agg(F.count("*").alias("_n"))
    per_id = versions.groupBy(KEY).agg(
        F.sum("_n").alias("n_lines"),
        F.count("*").alias("n_versions"),
        *[
            # Least and greatest value differ, or a null stands beside a value. NaN equals NaN.
            ((F.min(c) != F.max(c)) | (F.max(F.col(c).isNull()) & F.max(F.col(c).isNotNull()))).alias("_d_" + c)
            for c in compare
        ],
    )
    names = F.array(*[F.when(F.col("_d_" + c), F.lit(c)) for c in compare])
    return per_id.where(F.col("n_lines") > 1).select(
        KEY,
        F.col("n_lines").cast("long").alias("n_lines"),
        F.col("n_versions").cast("long").alias("n_versions"),
        F.sort_array(F.filter(names, lambda x: x.isNotNull())).alias("differing"),
    )
