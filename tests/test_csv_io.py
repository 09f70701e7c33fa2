import math
import os

import pytest


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_nested_output_folders_are_refused(spark, tmp_path):
    from dermalake.plans.cleaning import check_output_folders, write_cleaned_csv_folder

    df = spark.createDataFrame([("a",)], "x string")
    with pytest.raises(ValueError, match="overlaps input"):
        write_cleaned_csv_folder(df, str(tmp_path / "in" / "out"), [str(tmp_path / "in")], [])
    with pytest.raises(ValueError, match="overlaps output"):
        check_output_folders([], {"cleaned": str(tmp_path / "c"), "images": str(tmp_path / "c" / "img")})
    check_output_folders([str(tmp_path / "in")], {"a": str(tmp_path / "a"), "b": str(tmp_path / "b")})


def test_cleaning_job_reads_csv_files_in_any_column_order(spark, tmp_path):
    from dermalake.plans.cleaning import clean_csv_files

    root = str(tmp_path / "in")
    # Made-up metadata: reordered header, a column of its own, a line break in a value, a repeated image.
    write(f"{root}/a b.csv", 'source_file,line_no,image_id,dx,dx_type,age,sex,localization,lesion_id,camera\n'
          'f1,10,I1,nv,histo,30,male,"lower\nback",L1,"say ""hi"", ok"\nf1,9,I2,mel,,,,face,L2,\n')
    write(f"{root}/c.csv", "lesion_id,image_id,dx,dx_type,age,sex,localization,source_file,line_no\n"
          "L9,I1,bkl,histo,50,male,back,f2,2\n")
    rows = {r["image_id"]: r for r in clean_csv_files(spark, root, str(tmp_path / "out")).cleaned.collect()}
    assert sorted(rows) == ["I1", "I2"]
    assert (rows["I1"]["dx"], rows["I1"]["localization"], rows["I1"]["camera"]) == ("nv", "lower\nback", 'say "hi", ok')
    assert (rows["I2"]["age"], rows["I2"]["sex"], rows["I2"]["line_no"]) == (30.0, "unknown", 9)


def test_nested_folders_are_seen_through_their_schemes():
    from dermalake.plans.cleaning import check_output_folders

    with pytest.raises(ValueError, match="overlaps"):
        check_output_folders(["/data/in"], {"cleaned": "file:/data/in/out"})
