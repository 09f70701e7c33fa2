import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dermalake.functions.codecs import decode_rgb
from dermalake.operators.components import connected_components
from dermalake.plans.filing import labels
from dermalake.plans.label_review import suspect_labels
from dermalake.sources.photos import quick_decoding, read_photo_folder
from dermalake.sources.tables import read_table


def write(root, files):
    for name, data in files.items():
        target = os.path.join(root, name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(data)


@pytest.fixture(scope="module")
def stored_photos(spark, odd):
    return {r["path"]: bytes(r["content"]) for r in read_table(spark, odd, "photo_files").collect()}


@pytest.fixture(scope="module")
def photo_folder(stored_photos, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("photos"))
    write(root, stored_photos)
    return root


def test_reads_hidden_odd_and_broken_files(spark, stored_photos, tmp_path):
    photo = next(data for data in stored_photos.values() if data[-2:] == b"\xff\xd9")
    # Made-up names and broken files.
    good = ["a/x.jpg", "a/_y.JPG", ".b/z.jpeg", "Fotos ä (1)/100%+ é.jpg", "_k=1.jpg", "a/x.y.jpg", "trailer.jpg"]
    bad = {"cut.jpg": photo[: len(photo) * 3 // 4], "a/empty.png": b"", "a/_junk.bmp": b"no picture", "_cut.jpg": photo[:-2]}
    write(tmp_path, dict.fromkeys(good, photo) | bad | {"notes.txt": b"x", "trailer.jpg": photo + bytes(9000)})
    rows = {r["path"]: r for r in read_photo_folder(spark, str(tmp_path)).collect()}
    assert set(rows) == set(good) | set(bad)
    assert all(rows[p]["ok"] and len(rows[p]["data"]) == rows[p]["height"] * rows[p]["width"] * 3 for p in good)
    assert len({bytes(rows[p]["data"]) for p in good}) == 1
    assert all(tuple(rows[p])[1:] == (False, None, None, None, None) for p in bad)


def test_pixels_equal_those_of_the_table_decoder(spark, odd, tmp_path):
    files = read_table(spark, odd, "store_objects").where(F.lower("path").rlike("[.](png|bmp|jpe?g)$")).limit(60).collect()
    write(tmp_path, {f"{i}.png": bytes(r["content"]) for i, r in enumerate(files)})
    rows = {r["path"]: r for r in read_photo_folder(spark, str(tmp_path)).collect()}
    for i, r in enumerate(files):
        want, got = decode_rgb(r["content"]), rows[f"{i}.png"]
        assert got["ok"] == (want is not None)
        assert want is None or (got["height"] == want.shape[0] and bytes(got["data"]) == want.tobytes())


def test_empty_folder_has_no_photos(spark, tmp_path):
    assert read_photo_folder(spark, str(tmp_path)).count() == 0


def test_components_follow_chains(spark):
    edges = spark.createDataFrame([(f"n{i:02d}", f"n{i + 1:02d}") for i in range(20)] + [("x", "y"), ("y", "x")], "a string, b string")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {f"n{i:02d}": "n00" for i in range(21)} | {"x": "x", "y": "x"}


def test_suspect_labels_finds_swapped_ones(spark, tmp_path):
    # Made-up features: two well separated classes, with every tenth label swapped.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(200):
        true = i % 2
        rows.append((f"I{i:03d}", "ab"[true ^ (i % 10 == 3)], [float(x) for x in rng.normal(4 * true, 0.5, 4)]))
    items = spark.createDataFrame(rows, "image_id string, given_dx string, features array<float>")
    found = suspect_labels(items, str(tmp_path / "review")).collect()
    assert len(found) == 200 and {r["fold"] for r in found} == set(range(5))
    assert {r["image_id"] for r in found if r["suspect"]} == {f"I{i:03d}" for i in range(3, 200, 10)}
    assert spark.read.parquet(str(tmp_path / "review")).count() == 20


def test_quick_decoding_reads_the_same_pixels_in_fewer_tasks(spark, photo_folder):
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    slow = {r["path"]: r["data"] for r in read_photo_folder(spark, photo_folder).collect()}
    with quick_decoding(spark):
        photos = read_photo_folder(spark, photo_folder)
        assert {r["path"]: r["data"] for r in photos.collect()} == slow
        assert spark.conf.get("spark.sql.codegen.factoryMode") == "NO_CODEGEN"
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before
    assert spark.conf.get("spark.sql.codegen.factoryMode", None) != "NO_CODEGEN"
