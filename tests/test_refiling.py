"""Class folders brought up to date after new metadata and images. All files and labels are made up."""

import datetime as dt

import pytest

from dermalake.plans import filing

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


FILES = {"raw/img/a.jpg": "A", "raw/img/b ä.png": "BB", "raw/img/x/c.jpg": "CCC", "raw/img/y/c.jpg": "other", "raw/img/_d.bmp": "D", "raw/img/n.txt": "N"}
CODES = {"a": 0, "b ä": 0, "c": 1, "_d": 2}


def test_strays_are_listed_not_deleted(spark, tmp_path):
    raw = spark.createDataFrame([("raw/img/a.jpg", 1, T0, b"A")], "path string, size_bytes bigint, modified_at timestamp, content binary")
    cleaned = spark.createDataFrame([("a", "dx", 0.0)], "image_id string, dx string, dx_label double")
    stray = tmp_path / "store/cleaned/img/7/deep/_old.jpg"
    stray.parent.mkdir(parents=True)
    stray.write_text("left over")
    (tmp_path / "store/cleaned/img/loose.jpg").write_text("x")
    result = filing.organize_images(raw, cleaned, str(tmp_path / "store"), str(tmp_path / "reports"))
    assert {tuple(r) for r in result.strays.collect()} == {("cleaned/img/7/deep/_old.jpg", 9), ("cleaned/img/loose.jpg", 1)} and stray.exists()
