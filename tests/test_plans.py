"""Physical plan checks: pushdown, pruning, partition pruning, no Python evaluation."""

from moodcast.operators import charts
from moodcast.plans import combined
from moodcast.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_source_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(combined.combined_from_tables(spark, sf001))
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,lastfm)]" in plan
    chart_scan = [line for line in plan.splitlines() if "chart_entries.parquet" in line][0]
    for unused in ("name", "artists", "artist_id", "speechiness", "liveness", "duration_ms", "country_name"):
        assert f"{unused}:" not in chart_scan.split("ReadSchema:")[1]


def test_no_python_evaluation_in_scoring(spark, sf001):
    plan = _plan(combined.combined_from_tables(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_deduplication_is_hash_based(spark, sf001):
    plan = _plan(charts.format_charts(tables.chart_entries(spark, sf001), source="lastfm",
                                      keep=charts.MOOD_INPUTS))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_results_ignore_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, combined.combined_from_tables(spark, sf001, run_date="2026-06-01").collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, combined.combined_from_tables(spark, sf001, run_date="2026-06-01").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
