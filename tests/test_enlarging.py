from hashlib import sha256

import pytest

from dermalake.plans import enlarging, filing
from dermalake.functions.codecs import decode_rgb


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_outside_files_are_added_once_and_never_as_copies(spark, scale, request):
    root = request.getfixturevalue(scale)
    got = {r["path"]: r for r in enlarging.enlarge_training_set_job(spark, root).collect()}
    content = {r["path"]: bytes(r["content"] or b"") for r in filing.store(spark, root).select("path", "content").collect()}
    code = {r["dx_name"]: r["dx_label"] for r in filing.class_file_counts(spark, root).collect()}

    own = [r for r in got.values() if r["origin"] == "own"]
    split = filing.stratified_split(spark, root).collect()
    assert sorted((f"cleaned/img/{r['dx_label']}/{r['path'].split('/')[-1]}", r["dx_label"], r["subset"]) for r in own) == sorted(map(tuple, split))
    assert all(code[r["dx"]] == r["dx_label"] for r in got.values())

    taken = {sha256(content[r["path"]]).digest() for r in own}
    want = {}
    for row in sorted(filing.scan_class_folders(spark, root).collect(), key=lambda r: r["path"]):
        digest = sha256(content[row["path"]]).digest()
        if row["class_name"] in code and digest not in taken and decode_rgb(content[row["path"]]) is not None:
            taken.add(digest)
            want[row["path"]] = (row["class_name"], "training")
    assert want and {p: (r["dx"], r["subset"]) for p, r in got.items() if r["origin"] == "outside"} == want
