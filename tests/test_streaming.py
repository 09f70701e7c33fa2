import datetime as dt

from pyspark.sql import functions as F

from dermalake.operators import clean as C
from dermalake.operators import evaluate as E
from dermalake.sources.tables import LESION_META, PREDICTIONS
from dermalake.streaming import clean_stream, metrics_stream

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def stream_of(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(folder)


def test_running_confusion_counts_each_id_once_across_restarts(spark, tmp_path):
    # made-up prediction rows for the test
    rows = [(i, "r", f"I{i}", i % 3, [0.1, 0.2, 0.7] if i % 2 else [0.6, 0.3, 0.1], T0 + dt.timedelta(days=i)) for i in range(40)]
    # made-up late re-deliveries of ids 0..9 and one unscorable row
    late = [(i, "r", f"I{i}", i % 3, [0.1, 0.2, 0.7] if i % 2 else [0.6, 0.3, 0.1], T0 + dt.timedelta(days=90)) for i in range(10)]
    late.append((99, "r", "I99", 0, [0.5, 0.5], T0))
    df = spark.createDataFrame(rows, PREDICTIONS)
    inbox, cp, counts = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "counts")
    df.where(F.col("pred_id") < 20).write.parquet(f"{inbox}/a")
    metrics_stream.start_running_confusion(stream_of(spark, PREDICTIONS, inbox), cp, counts).awaitTermination()
    df.where(F.col("pred_id") >= 20).write.parquet(f"{inbox}/b")
    spark.createDataFrame(late, PREDICTIONS).write.parquet(f"{inbox}/c")
    metrics_stream.start_running_confusion(stream_of(spark, PREDICTIONS, inbox), cp, counts).awaitTermination()
    got = metrics_stream.confusion_from_counts(metrics_stream.read_counts(spark, counts))
    everything = df.unionByName(spark.createDataFrame(late, PREDICTIONS))
    want = E.confusion_matrix(E.confusion_cells(E.scored_rows(everything)))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    assert got.agg(F.sum("n")).first()[0] == 40


def test_clean_stream_keeps_the_line_cleaning_keeps(spark, tmp_path):
    # made-up metadata lines for the test
    rows = [("L", "I1", "nv", "h", 30.0, "m", "b", "raw/a.csv", 2, T0 + dt.timedelta(days=5)),
            ("L", "I2", "mel", "h", 40.0, "f", "b", "raw/a.csv", 3, T0),
            ("L", "I1", None, "h", 50.0, "m", "b", "raw/b.csv", 2, T0)]  # arrives last but was loaded first
    df = spark.createDataFrame(rows, LESION_META)
    inbox = str(tmp_path / "in")
    df.where(F.col("line_no") == 2).where(F.col("source_file") == "raw/a.csv").write.parquet(f"{inbox}/1")
    df.where(F.col("line_no") == 3).write.parquet(f"{inbox}/2")
    df.where(F.col("source_file") == "raw/b.csv").write.parquet(f"{inbox}/3")
    q = clean_stream.start_clean_stream(stream_of(spark, LESION_META, inbox), str(tmp_path / "cp"),
                                        str(tmp_path / "state"), str(tmp_path / "cleaned"))
    q.awaitTermination()
    got = clean_stream.read_cleaned(spark, str(tmp_path / "cleaned"))
    want, _ = C.clean_metadata(df)
    assert [r["image_id"] for r in got.collect()] == ["I2"]
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_incremental_cleaning_resumes_after_a_stop(spark, sf0001, tmp_path):
    from dermalake.functions.times import utc_month
    from dermalake.plans.cleaning import raw_metadata
    from dermalake.plans.incremental import incremental_clean, month_keys

    raw = raw_metadata(spark, sf0001)
    months = month_keys(raw)
    early = raw.where(utc_month("loaded_at") <= months[len(months) // 2])
    state, cleaned = str(tmp_path / "state"), str(tmp_path / "cleaned")
    incremental_clean(early, state, cleaned)  # stops after the first half of the months
    got = incremental_clean(raw, state, cleaned)  # resumes with the remaining months
    want, _ = C.clean_metadata(raw)
    cols = ["image_id", "source_file", "line_no", "dx_label", "sex_encoded", "localization_encoded", "dx_type_encoded"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())


def test_a_small_batch_rewrites_few_buckets(spark, sf0001, tmp_path):
    from dermalake.plans.cleaning import raw_metadata
    from dermalake.streaming import cleaned_table as T

    raw = raw_metadata(spark, sf0001).where(F.col("image_id").isNotNull())
    state, root = str(tmp_path / "state"), str(tmp_path / "cleaned")
    some = raw.where(F.col("image_id") != "").orderBy(F.desc("loaded_at"), "source_file", "line_no").limit(2).persist()
    assert len(T.merge_lines(raw.join(some, ["source_file", "line_no"], "left_anti"), state, root, 1)) == T.BUCKETS
    before = T.buckets(spark, root)
    touched = T.merge_lines(some, state, root, 2)
    after = T.buckets(spark, root)
    assert 1 <= len(touched) <= 2 and {b for b in after if after[b] != before[b]} == set(touched)
    got, (want, _) = T.read_cleaned(spark, root), C.clean_metadata(raw)
    assert got.columns == want.columns and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    T.merge_lines(some.limit(0), state, root, 3)
    assert T.buckets(spark, root) == after


def test_a_replayed_batch_starts_from_the_version_before(spark, tmp_path):
    from dermalake.streaming import cleaned_table as T

    # made-up metadata lines for the test
    line = lambda k, dx, no: ("L", k, dx, "h", 30.0, "m", "b", "raw/a.csv", no, T0)
    batch = lambda *rows: spark.createDataFrame(list(rows), LESION_META)
    state, root = str(tmp_path / "state"), str(tmp_path / "cleaned")
    T.merge_lines(batch(line("I1", "nv", 2)), state, root, 0)
    T.merge_lines(batch(line("I2", "mel", 3)), state, root, 1)
    T.merge_lines(batch(line("I3", "mel", 4)), state, root, 1)
    assert {r["image_id"] for r in T.read_cleaned(spark, root).collect()} == {"I1", "I3"}
