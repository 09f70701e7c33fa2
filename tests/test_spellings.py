from collections import Counter, defaultdict
from datetime import datetime

import pytest

from dermalake.plans import spellings as S
from dermalake.sources.tables import LESION_META, read_table


def expected(rows):
    """(column, value) -> (lines, main spelling), counted in plain Python."""
    found = {}
    for column in S.CATEGORY_COLUMNS:
        counts, groups = Counter(r[column] for r in rows if r[column] is not None), defaultdict(list)
        for value in counts:
            groups[S.category_key(value)].append(value)
        for group in groups.values():
            main = min(group, key=lambda v: (-counts[v], v))
            found |= {(column, value): (counts[value], main) for value in group}
    return found


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_lines_are_cleaned_in_main_spellings(spark, scale, request, tmp_path):
    lines = read_table(spark, request.getfixturevalue(scale), "lesion_meta")
    spellings, cleaning = S.merge_spellings(lines, str(tmp_path / "out"), [])
    before = lines.collect()
    want = expected(before)
    got = {(r["column_name"], r["value"]): (r["n_lines"], r["main_value"]) for r in spellings.collect()}
    assert got == want and any(value != main for (_, value), (_, main) in got.items())

    def merged(row):
        return tuple(repr(want[c, row[c]][1] if c in S.CATEGORY_COLUMNS and row[c] is not None else row[c]) for c in lines.columns)

    written = spark.read.parquet(str(tmp_path / "out" / "lines")).select(*lines.columns).collect()
    assert Counter(map(merged, before)) == Counter(tuple(map(repr, r)) for r in written)
    classes = [r["dx_name"] for r in cleaning.label_mapping.collect()]
    assert len({S.category_key(c) for c in classes}) == len(classes)


def test_what_counts_as_one_category(spark):
    # Made-up spellings: case folding of sharp s, composed and decomposed accents, all kinds of white space.
    values = ["Straße", "STRASSE", "STRASSE", "café", "cafe\u0301", "cafe", "left  arm", "\u2003left\u00a0arm\n", "F", "female", "", " ", None]
    rows = [("L", f"I{i}", v, None, None, None, None, "a.csv", i, datetime(2025, 1, 1)) for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows, LESION_META)
    main = {r["value"]: r["main_value"] for r in S.main_spellings(lines).collect()}
    assert main == {"Straße": "STRASSE", "STRASSE": "STRASSE", "café": "cafe\u0301", "cafe\u0301": "cafe\u0301", "cafe": "cafe",
                    "left  arm": "left  arm",
                    "\u2003left\u00a0arm\n": "left  arm", "F": "F", "female": "female", "": "", " ": ""}
    assert S.main_spellings(lines.limit(0)).count() == 0
