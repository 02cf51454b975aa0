"""Jobs that rank rows or take exact percentiles, with their rows spread over several
range partitions, against the same DuckDB statements."""

import os

import pytest

from tests.compare import assert_matches_sql
from toxlake.plans import encoding, harmonise, modelling_table

JOBS = [
    (modelling_table.outlier_fence, modelling_table.OUTLIER_FENCE_SQL),
    (modelling_table.describe_numeric, modelling_table.DESCRIBE_NUMERIC_SQL),
    (modelling_table.category_dictionary, modelling_table.CATEGORY_DICTIONARY_SQL),
    (encoding.holdout_split, encoding.HOLDOUT_SPLIT_SQL),
    (encoding.kfold_shuffled, encoding.KFOLD_SHUFFLED_SQL),
    (encoding.kfold_contiguous, encoding.KFOLD_CONTIGUOUS_SQL),
    (harmonise.metrics_wide, harmonise.METRICS_WIDE_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_several_range_partitions(spark, job, sql, many_partitions):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
