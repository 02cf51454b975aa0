"""Materialised preparations are reused only while the input is unchanged."""

import os
import shutil

from toxlake.plans.modelling_table import prepared_variant2


def test_changed_input_builds_again(spark, tmp_path):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "tox_features.parquet")
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    shutil.copy(src, data_dir / "tox_features.parquet")
    first, _ = prepared_variant2(spark, str(data_dir))
    again, _ = prepared_variant2(spark, str(data_dir))
    assert first is again
    n = first.count()
    # Rewrite the table with fewer rows: a different file, so the result is rebuilt.
    rows = spark.read.parquet(str(data_dir / "tox_features.parquet")).filter("row_id % 2 = 0")
    out = tmp_path / "rewritten"
    rows.coalesce(1).write.parquet(str(out))
    part = next(p for p in os.listdir(out) if p.endswith(".parquet"))
    os.replace(out / part, data_dir / "tox_features.parquet")
    changed, _ = prepared_variant2(spark, str(data_dir))
    assert changed is not first
    assert changed.count() <= n
