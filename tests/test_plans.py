"""Physical-plan properties the jobs rely on at scale."""

from toxlake.plans import ingest, modelling_table
from toxlake.operators import clean, graph


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_dedup_combines_before_the_shuffle(spark, data_dir):
    plan = _plan(modelling_table.keyed_dedup_first(spark, data_dir))
    assert "partial_min" in plan and "Exchange" in plan
    assert plan.index("partial_min") > plan.index("Exchange")  # partial agg sits below the exchange


def test_latest_response_combines_before_the_shuffle(spark, data_dir):
    plan = _plan(ingest.response_latest(spark, data_dir))
    assert "partial_max" in plan


def test_hot_key_first_row(spark):
    # Made-up rows: one key holds a third of all rows.
    rows = [(i, "hot" if i % 3 == 0 else f"k{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "row_id long, k string").repartition(8)
    firsts = {r["k"]: r["row_id"] for r in clean.first_per_key(df, ["k"]).collect()}
    assert firsts["hot"] == 0 and len(firsts) == 2001


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(modelling_table.target_range_filter(spark, data_dir))
    assert "PushedFilters: [IsNotNull(ld50), GreaterThan(ld50,1.0), LessThan(ld50,15000.0)]" in plan
    assert "ReadSchema: struct<row_id:bigint,ld50:double>" in plan
    pending = _plan(ingest.worklist_pending(spark, data_dir))
    assert "IsNull(status_code)" in pending and "EqualNullSafe(version,0.1.0)" in pending


def test_fingerprint_plan_does_not_grow_with_the_radius(spark, data_dir):
    atoms, bonds = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("atoms", "bonds"))
    exchanges = [_plan(graph.circular_fingerprint(atoms, bonds, radius)).count("Exchange") for radius in (1, 4)]
    assert exchanges[0] == exchanges[1] <= 2
