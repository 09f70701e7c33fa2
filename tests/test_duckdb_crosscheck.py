"""Each query against its cross-check SQL, run by DuckDB over the same Parquet tables."""

import pytest

from dermalake.plans import cleaning, incremental, training
from tests.helpers import assert_same_rows


def test_incremental_cleaning_equals_the_batch_job(spark, sf0001):
    from tests.helpers import duck

    assert_same_rows(incremental.incremental_clean_metadata(spark, sf0001), duck(sf0001), cleaning.CLEANED_METADATA_SQL)
