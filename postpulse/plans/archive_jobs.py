"""Archive jobs: ingest, catalog, per-collection stats, hashtags and sentiment of stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.functions.sentiment import with_intensity, with_polarity
from postpulse.functions.text import clean_text, effective_text, flatten_newlines, lexicon_tokens, post_country
from postpulse.operators.counting import count_by, desc_then_asc, tag_uses, top_k_per_group
from postpulse.operators.parallelism import spread
from postpulse.operators.summary import sentiment_summary
from postpulse.plans import inputs
from postpulse.plans import reference_sql as _r
from postpulse.plans.sentiment_jobs import SUMMARY
from postpulse.session import run_dir
from postpulse.sources import archive
from postpulse.sources.tables import read_table, table_path

COLLECTION = ["db", "keyword"]


def stored_posts(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "archive_posts"))


def archive_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append every delivered post to its subscription's collection and return the archive read back."""
    path = out or run_dir(spark, "archive")
    records = archive.archive_records(inputs.feed(spark, root), read_table(spark, root, "subscriptions"))
    archive.write_archive(records, path)
    return archive.read_archive(spark, path, records).select("db", "keyword", "msg_seq", "id", "raw")


def archive_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The archive's databases with their collections, documents and raw bytes."""
    return archive.catalog(stored_posts(spark, root))


def archive_collection_posts(spark: SparkSession, root: str, db: str = "news", keyword: str = "prince") -> DataFrame:
    """Every document of one collection of the stored posts.

    Of a table partitioned by ``db`` and ``keyword`` only that partition is read; otherwise
    the filter goes down to the scan.
    """
    return archive.scan_collection(spark, table_path(root, "archive_posts"), db, keyword).select(
        "oid", "id", "created_at", "text", "full_text", "hashtags"
    )


def archive_sample_post(
    spark: SparkSession, root: str, db: str = "shows", keyword: str = "isla tentaciones", n: int = 1
) -> DataFrame:
    """The ``n`` documents of a collection with the smallest id (then oid)."""
    docs = stored_posts(spark, root).where((F.col("db") == db) & (F.col("keyword") == keyword))
    return docs.select("oid", "id", "raw").orderBy("id", "oid").limit(n)


def archive_collection_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per collection: documents, documents with a hashtag and distinct lower-cased tags, in one pass."""
    exploded = stored_posts(spark, root).select(*COLLECTION, F.posexplode_outer("hashtags").alias("pos", "tag"))
    return exploded.groupBy(*COLLECTION).agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("posts"),
        F.count_if(F.col("pos") == 0).alias("tagged_posts"),
        F.count_distinct(F.lower("tag")).alias("distinct_tags"),
    )


def archive_top_hashtags(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags of each collection."""
    counts = count_by(tag_uses(stored_posts(spark, root), keep=COLLECTION), [*COLLECTION, "tag"])
    return top_k_per_group(counts, COLLECTION, k, desc_then_asc("count", "tag")).select(
        *COLLECTION, "rank", "tag", "count"
    )


def archive_intensity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Intensity of every stored document's short text."""
    lex = inputs.lexicon(spark, root)
    return with_intensity(stored_posts(spark, root), "text", lex, key="oid").select(
        "oid", *COLLECTION, "id", "neg", "neu", "pos", "compound"
    )


def collection_intensity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean intensity scores per collection."""
    scores = archive_intensity_scores(spark, root)
    return scores.groupBy(*COLLECTION).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("neg").alias("avg_neg"),
        F.avg("neu").alias("avg_neu"),
        F.avg("pos").alias("avg_pos"),
        F.avg("compound").alias("avg_compound"),
    )


def archive_country_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Country sentiment of every collection from stored posts."""
    lex = inputs.lexicon(spark, root)
    docs = stored_posts(spark, root).select(
        "oid",
        *COLLECTION,
        post_country("country_code").alias("country"),
        clean_text(flatten_newlines(effective_text("full_text", "text"))).alias("clean"),
    )
    scored = with_polarity(docs, "clean", lex, key="oid")
    return sentiment_summary(scored, [*COLLECTION, "country"]).select(*COLLECTION, "country", *SUMMARY)


def collection_distinctive_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` words that most set each collection apart from the rest of the archive.

    Words are ranked by log-likelihood (Dunning, 1993): how much less likely their uses in the
    collection are if it used them as often as the whole archive does.
    """
    text = clean_text(flatten_newlines(effective_text("full_text", "text")))
    words = stored_posts(spark, root).select(*COLLECTION, F.explode(lexicon_tokens(text)).alias("word"))
    counts = words.groupBy(*COLLECTION, F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("count"))
    # One row per collection, with the uses of all words in it and in the archive.
    sizes = counts.groupBy(*COLLECTION).agg(F.sum("count").alias("_in"))
    sizes = sizes.withColumn("_all", F.sum("_in").over(Window.partitionBy()))
    known = counts.withColumn("_uses", F.sum("count").over(Window.partitionBy("word"))).join(sizes, COLLECTION)
    inside, outside = F.col("count"), F.col("_uses") - F.col("count")
    expected = F.col("_in") * F.col("_uses") / F.col("_all")
    rest = (F.col("_all") - F.col("_in")) * F.col("_uses") / F.col("_all")
    score = 2 * (inside * F.ln(inside / expected) + F.when(outside > 0, outside * F.ln(outside / rest)).otherwise(0.0))
    scored = known.where(inside > expected).withColumn("score", score)
    return top_k_per_group(scored, COLLECTION, k, desc_then_asc("score", "word")).select(*COLLECTION, "rank", "word", "count", "score")


# Reference statements of the jobs above, in DuckDB SQL (used by the tests).

ARCHIVE_CATALOG_SQL = """
SELECT db, count(DISTINCT keyword) AS collections, count(*) AS posts, CAST(sum(octet_length(encode(raw))) AS BIGINT) AS raw_bytes
FROM archive_posts GROUP BY db
"""

ARCHIVE_SAMPLE_POST_SQL = """
SELECT oid, id, raw FROM archive_posts
WHERE db = 'shows' AND keyword = 'isla tentaciones'
ORDER BY id, oid LIMIT 1
"""

_ARCHIVE_TAGS = f"""
uses AS (
  SELECT db, keyword, {_r.full_lower('tag')} AS tag
  FROM (SELECT db, keyword, unnest(hashtags) AS tag FROM archive_posts) WHERE tag IS NOT NULL
)"""

ARCHIVE_COLLECTION_STATS_SQL = f"""
WITH {_ARCHIVE_TAGS},
docs AS (SELECT db, keyword, count(*) AS posts, count(*) FILTER (WHERE len(hashtags) > 0) AS tagged_posts
         FROM archive_posts GROUP BY db, keyword),
tags AS (SELECT db, keyword, count(DISTINCT tag) AS distinct_tags FROM uses GROUP BY db, keyword)
SELECT d.db, d.keyword, d.posts, d.tagged_posts, coalesce(t.distinct_tags, 0) AS distinct_tags
FROM docs d LEFT JOIN tags t ON d.db = t.db AND d.keyword = t.keyword
"""

ARCHIVE_TOP_HASHTAGS_SQL = f"""
WITH {_ARCHIVE_TAGS},
c AS (SELECT db, keyword, tag, count(*) AS count FROM uses GROUP BY db, keyword, tag)
SELECT db, keyword, rank, tag, count FROM (
  SELECT db, keyword, CAST(row_number() OVER (PARTITION BY db, keyword ORDER BY count DESC, tag) AS INTEGER) AS rank, tag, count
  FROM c
) WHERE rank <= 10
"""

ARCHIVE_COUNTRY_SENTIMENT_SQL = f"""
WITH docs AS (
  SELECT oid, db, keyword, coalesce(nullif(country_code, ''), '??') AS country,
         coalesce(full_text, text) AS post_text
  FROM archive_posts
),
scoring_input AS (SELECT oid AS k, {_r.CLEAN_POST} AS clean FROM docs),
{_r.SCORES}
SELECT db, keyword, country, {_r.SUMMARY_SELECT}
FROM docs JOIN scores ON docs.oid = scores.k
GROUP BY db, keyword, country
"""


def collection_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Posts that each pair of collections has in common.

    Posts are counted by the set of collections they are in, of which there are few, and pairs
    are taken from these sets.
    """
    stored = read_table(spark, root, "collection_posts")
    sets = (
        stored.groupBy("post_id")
        .agg(F.sort_array(F.collect_set(F.struct("db", "keyword"))).alias("collections"))
        .where(F.size("collections") > 1)
        .groupBy("collections")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    first = sets.select("posts", "collections", F.posexplode("collections").alias("place", "a"))
    later = F.slice("collections", F.col("place") + 2, F.size("collections"))
    pairs = first.select("posts", "a", F.explode(later).alias("b"))
    return pairs.groupBy(
        F.col("a.db").alias("db_a"), F.col("a.keyword").alias("keyword_a"), F.col("b.db").alias("db_b"), F.col("b.keyword").alias("keyword_b")
    ).agg(F.sum("posts").alias("shared_posts"))


COLLECTION_OVERLAP_SQL = """
WITH p AS (SELECT DISTINCT post_id, db, keyword FROM collection_posts)
SELECT a.db AS db_a, a.keyword AS keyword_a, b.db AS db_b, b.keyword AS keyword_b, count(*) AS shared_posts
FROM p a JOIN p b ON a.post_id = b.post_id AND (a.db, a.keyword) < (b.db, b.keyword)
GROUP BY ALL
"""

COLLECTION_DISTINCTIVE_WORDS_SQL = f"""
WITH texts AS (SELECT db, keyword, coalesce(full_text, text) AS post_text FROM archive_posts),
words AS (
  SELECT db, keyword, {_r.full_lower('word')} AS word
  FROM (SELECT db, keyword, unnest(regexp_extract_all({_r.CLEAN_POST}, '[\\p{{L}}'']+')) AS word FROM texts)
),
uses AS (SELECT db, keyword, word, count(*) AS a FROM words GROUP BY ALL),
sizes AS (SELECT db, keyword, count(*) AS n FROM words GROUP BY ALL),
split AS (
  SELECT u.db, u.keyword, u.word, u.a, w.uses - u.a AS b, s.n AS a_all, t.n - s.n AS b_all
  FROM uses u JOIN sizes s ON u.db = s.db AND u.keyword = s.keyword
  JOIN (SELECT word, count(*) AS uses FROM words GROUP BY word) w ON u.word = w.word
  CROSS JOIN (SELECT count(*) AS n FROM words) t
),
scored AS (
  SELECT *, 2 * (a * ln(a * (a_all + b_all) / (a_all * (a + b)))
                 + CASE WHEN b = 0 THEN 0 ELSE b * ln(b * (a_all + b_all) / (b_all * (a + b))) END) AS score
  FROM split WHERE a * (a_all + b_all) > a_all * (a + b)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY db, keyword ORDER BY round(score, 7) DESC, word) AS rank FROM scored)
SELECT db, keyword, CAST(rank AS INTEGER) AS rank, word, a AS count, score FROM ranked WHERE rank <= 10
"""
