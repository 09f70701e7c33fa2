import datetime as dt
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dermalake.functions.ranking import rank_within_groups
from dermalake.operators import files as FL
from dermalake.plans.filing import organize_images

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
# Made-up cleaned rows and object keys for the test: marker, text file, case and multi-dot names,
# one name in two folders, ids without a row, and a lower-cased id.
CLEANED = [("I01", "nv", 0.0), ("I02", "nv", 0.0), ("I04", "mel", 2.0), ("I06", "bkl", 1.0), ("I05", "mel", 2.0)]
PATHS = ["raw/img/", "raw/img/notes.txt", "raw/img/I01.jpg", "raw/img/I02.PNG", "raw/img/I04.v2.jpeg",
         "raw/img/a/I06.bmp", "raw/img/b/I06.bmp", "raw/img/I08.jpg", "raw/img/I99.jpg", "raw/img/i05.jpg"]


def objects(spark):
    rows = [(p, len(p), T0, bytearray(p.encode())) for p in PATHS]
    return spark.createDataFrame(rows, "path string, size_bytes bigint, modified_at timestamp, content binary")


def cleaned(spark):
    return spark.createDataFrame(CLEANED, "image_id string, dx string, dx_label double")


def test_golden_file_labels(spark):
    status = FL.file_status(FL.candidate_files(objects(spark)), cleaned(spark))
    got = {r["path"]: (r["status"], r["destination"]) for r in status.collect()}
    assert got == {
        "raw/img/I01.jpg": ("labelled", "cleaned/img/0/I01.jpg"),
        "raw/img/I02.PNG": ("labelled", "cleaned/img/0/I02.PNG"),
        "raw/img/I04.v2.jpeg": ("labelled", "cleaned/img/2/I04.v2.jpeg"),
        "raw/img/a/I06.bmp": ("labelled", "cleaned/img/1/I06.bmp"),
        "raw/img/b/I06.bmp": ("labelled", "cleaned/img/1/I06.bmp"),
        "raw/img/I08.jpg": ("orphan", None),
        "raw/img/I99.jpg": ("orphan", None),
        "raw/img/i05.jpg": ("orphan", None),
    }
    counts = {r["status"]: r["files"] for r in FL.outcome_counts(FL.list_objects(objects(spark), "raw/img/"), status).collect()}
    assert counts == {"labelled": 5, "orphan": 3, "ignored": 2}
    coll = FL.destination_collisions(FL.labelled_files(status)).collect()
    assert [(r["destination"], r["paths"]) for r in coll] == [("cleaned/img/1/I06.bmp", ["raw/img/a/I06.bmp", "raw/img/b/I06.bmp"])]


def test_split_sizes_per_class(spark):
    rows = [(c, f"f{c}_{i:03d}") for c, n in ((0, 4), (1, 5), (2, 10)) for i in range(n)]
    items = spark.createDataFrame(rows, "label int, name string")
    split = FL.stratified_split(items, "label", ["name"])
    got = {r["label"]: r["v"] for r in split.groupBy("label").agg(F.count_if(F.col("subset") == "validation").alias("v")).collect()}
    assert got == {0: 0, 1: 1, 2: 2}
    first = {r["name"] for r in split.where(F.col("subset") == "validation").collect()}
    assert first == {"f1_000", "f2_000", "f2_001"}


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_rank_within_groups_matches_a_window(spark, parts):
    rng = random.Random(parts)
    # one hot group holding most rows, several small ones
    rows = [(("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 5)}"), f"k{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k string").repartition(parts)
    got = rank_within_groups(df, ["g"], ["k"], num_partitions=parts)
    want = df.withColumns({"rank": F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1,
                           "group_size": F.count("*").over(Window.partitionBy("g"))})
    cols = ["g", "k", "rank", "group_size"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert got.count() == 3000


def test_scan_class_folders(spark):
    # made-up folder-per-class keys for the test
    rows = [(p, 1, T0, bytearray()) for p in ["ext/set/b/x.png", "ext/set/a/y.JPG", "ext/set/a/sub/z.tiff", "ext/set/top.png", "ext/set/a/n.txt"]]
    objs = spark.createDataFrame(rows, "path string, size_bytes bigint, modified_at timestamp, content binary")
    got = sorted(tuple(r) for r in FL.scan_class_folders(objs, "ext/set/").collect())
    assert got == [("ext/set/a/sub/z.tiff", "a", 0, "sub/z.tiff"), ("ext/set/a/y.JPG", "a", 0, "y.JPG"), ("ext/set/b/x.png", "b", 1, "x.png")]


def test_a_failed_copy_is_counted_and_the_rest_are_stored(spark, tmp_path):
    store = tmp_path / "store"
    (store / "cleaned/img/0/I01.jpg").mkdir(parents=True)  # a folder where a file must go
    result = organize_images(objects(spark), cleaned(spark), str(store), str(tmp_path / "r"))
    written = {r["key"]: r["written"] for r in result.copies.collect()}
    assert result.failed == 1 and written["cleaned/img/0/I01.jpg"] is False
    assert sum(written.values()) == 3
    assert (store / "cleaned/img/2/I04.v2.jpeg").read_bytes() == b"raw/img/I04.v2.jpeg"


def test_upload_rejects_missing_folders_and_fails_on_missing_files(spark, tmp_path):
    from dermalake.plans.filing import upload_folders

    local = tmp_path / "drop"
    (local / "img").mkdir(parents=True)
    (local / "img" / "a.jpg").write_bytes(b"a")  # made-up file content for the test
    schema = "folder string, rel_path string, size_bytes bigint, modified_at timestamp, source_path string, folder_path string"
    ok_rows = [("drop", "img/a.jpg", 1, T0, str(local / "img" / "a.jpg"), str(local))]
    report = upload_folders(spark.createDataFrame(ok_rows, schema), str(tmp_path / "s1"), str(tmp_path / "r1")).first()
    assert (report["files"], report["ok"]) == (1, True)
    assert (tmp_path / "s1" / "raw" / "img" / "a.jpg").read_bytes() == b"a"
    missing_folder = [("gone", "x.jpg", 1, T0, str(tmp_path / "gone" / "x.jpg"), str(tmp_path / "gone"))]
    with pytest.raises(FileNotFoundError):
        upload_folders(spark.createDataFrame(missing_folder, schema), str(tmp_path / "s2"), str(tmp_path / "r2"))
    assert not (tmp_path / "s2").exists()
    missing_file = ok_rows + [("drop", "b.csv", 1, T0, str(local / "b.csv"), str(local))]
    with pytest.raises(RuntimeError):
        upload_folders(spark.createDataFrame(missing_file, schema), str(tmp_path / "s3"), str(tmp_path / "r3"))
    assert (tmp_path / "s3" / "raw" / "img" / "a.jpg").read_bytes() == b"a"


def test_a_key_shared_by_two_upload_folders_names_the_stored_file(spark, tmp_path):
    from dermalake.plans.filing import upload_folders

    rows = []
    for folder in ("monday", "tuesday"):  # made-up upload folders with one file name in common
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "a.csv").write_text(folder)
        rows.append((folder, "a.csv", 6, T0, str(tmp_path / folder / "a.csv")))
    schema = "folder string, rel_path string, size_bytes bigint, modified_at timestamp, source_path string"
    upload_folders(spark.createDataFrame(rows, schema), str(tmp_path / "s"), str(tmp_path / "r"))
    manifest = spark.read.parquet(str(tmp_path / "r" / "manifest")).orderBy("folder").collect()
    assert [(m["folder"], m["stored_folder"]) for m in manifest] == [("monday", "monday"), ("tuesday", "monday")]
    assert (tmp_path / "s" / "raw" / "a.csv").read_text() == "monday"


def test_labelled_table_keeps_one_source_per_destination(spark, tmp_path):
    from dermalake.plans.filing import store_labelled_table

    # Made-up files: two share a destination, one has no content.
    files = [("a/x.png", "c/0/x.png", 0, "x.png", 1), ("b/x.png", "c/0/x.png", 0, "x.png", 2), ("a/y.png", "c/1/y.png", 1, "y.png", 3)]
    labelled = spark.createDataFrame(files, "path string, destination string, dx_label int, base_name string, size_bytes bigint")
    contents = spark.createDataFrame([("a/x.png", b"1"), ("b/x.png", b"22"), ("a/y.png", None)], "path string, content binary")
    status = store_labelled_table(labelled, contents, str(tmp_path / "t")).orderBy("path").collect()
    assert [(r["path"], r["written"], r["size_bytes"]) for r in status] == [
        ("a/x.png", True, 1), ("a/y.png", False, None), ("b/x.png", True, 2)]
    kept = spark.read.parquet(str(tmp_path / "t")).collect()
    assert [(r["destination"], bytes(r["content"])) for r in kept] == [("c/0/x.png", b"1")]
