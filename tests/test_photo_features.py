import hashlib

import numpy as np
import pytest

from dermalake.plans import photo_features as P
from dermalake.sources.tables import PHOTO_FILES, read_table


@pytest.fixture(scope="module")
def photos(spark, odd):
    rows = read_table(spark, odd, "photo_files").where("path like '%.jpg'").orderBy("path").limit(40).collect()
    found = list({bytes(r["content"]): None for r in rows if bytes(r["content"])[-2:] == b"\xff\xd9"})
    assert len(found) >= 4
    return found


def test_no_photos(spark, tmp_path):
    assert P.add_photos(spark.createDataFrame([], PHOTO_FILES), str(tmp_path)) == []
    assert P.stored_features(spark, str(tmp_path)).count() == 0
