"""Physical plans: JVM-only scoring, pruned scans, broadcast lookups and partition pruning."""

from pyspark.sql import functions as F

from postpulse.plans import archive_jobs, geo_jobs, sentiment_jobs
from postpulse.sources import archive
from postpulse.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_runs_without_python_and_reads_one_column(spark, sf0001):
    plan = _plan(sentiment_jobs.country_sentiment(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "ReadSchema: struct<value:string>" in plan
    assert "HashAggregate" in plan


def test_geography_lookup_is_a_broadcast_join(spark, sf0001):
    plan = _plan(geo_jobs.post_geography(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_collection_scan_prunes_partitions(spark, sf0001, tmp_path):
    root = str(tmp_path)
    read_table(spark, sf0001, "archive_posts").write.partitionBy("db", "keyword").parquet(f"{root}/archive_posts.parquet")
    df = archive_jobs.archive_collection_posts(spark, root, "news", "prince")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(db" in plan and "(keyword" in plan
    files = [r[0] for r in df.select(F.input_file_name()).distinct().collect()]
    assert files and all("db=news/keyword=prince" in f for f in files)
    expected = read_table(spark, sf0001, "archive_posts").where("db = 'news' and keyword = 'prince'").count()
    assert df.count() == expected


def test_catalog_counts_bytes_of_raw_json(spark, sf0001):
    rows = archive.catalog(read_table(spark, sf0001, "archive_posts")).collect()
    assert all(r.raw_bytes > 0 and r.posts >= r.collections for r in rows)
