"""Match posts against a table of subscriptions (tracked phrase plus languages).

Each subscription has ``sub_id``, ``keyword`` (the phrase) and ``langs``
(null means any language).  A post may match several subscriptions.  Small
subscription tables (checked) are inlined as literal conditions, so matching
is a narrow projection with no shuffle.  Larger ones are matched by joining
the posts' distinct tokens with the phrases' terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import match_tokens
from postpulse.operators.filters import phrase_condition, phrase_terms
from postpulse.operators.once import with_column_once

MAX_INLINE_SUBSCRIPTIONS = 256


def _inline(posts: DataFrame, subs: list, text: str, lang: str) -> DataFrame:
    tokens = F.col("_sub_tokens")
    hits = []
    for sub_id, keyword, langs in subs:
        if not phrase_terms(keyword):
            continue
        cond = phrase_condition(tokens, keyword)
        if langs is not None:
            cond = cond & F.coalesce(F.col(lang).isin(list(langs)), F.lit(False))
        hits.append(F.when(cond, F.lit(sub_id).cast("bigint")))
    if not hits:
        return posts.withColumn("sub_ids", F.array().cast("array<bigint>")).where(F.lit(False))
    matched = F.filter(F.array(*hits), lambda s: s.isNotNull())
    return (
        with_column_once(posts, "_sub_tokens", match_tokens(F.col(text)))
        .withColumn("sub_ids", matched)
        .drop("_sub_tokens")
        .where(F.size("sub_ids") > 0)
    )


def _joined(posts: DataFrame, subs: DataFrame, key: str, text: str, lang: str) -> DataFrame:
    terms = (
        subs.select(
            "sub_id",
            "langs",
            F.explode(F.array_distinct(F.filter(F.split(F.lower("keyword"), " "), lambda t: t != ""))).alias("term"),
        )
    )
    sizes = terms.groupBy("sub_id").agg(F.count(F.lit(1)).alias("_n_terms"), F.first("langs").alias("langs"))
    post_terms = posts.select(key, F.explode(F.array_distinct(match_tokens(F.col(text)))).alias("term"))
    hits = (
        post_terms.join(terms.select("sub_id", "term"), "term")
        .groupBy(key, "sub_id")
        .agg(F.count(F.lit(1)).alias("_n_hit"))
        .join(sizes, "sub_id")
        .where(F.col("_n_hit") == F.col("_n_terms"))
        .select(key, "sub_id", "langs")
    )
    ids = (
        posts.select(key, lang)
        .join(hits, key)
        .where(F.col("langs").isNull() | F.coalesce(F.array_contains("langs", F.col(lang)), F.lit(False)))
        .groupBy(key)
        .agg(F.collect_list("sub_id").alias("sub_ids"))
    )
    # One list per post, at most one entry per subscription.
    return posts.join(ids, key)


def match_subscriptions(
    posts: DataFrame,
    subscriptions: DataFrame,
    key: str = "msg_seq",
    text: str = "post_text",
    lang: str = "lang",
    max_inline: int = MAX_INLINE_SUBSCRIPTIONS,
) -> DataFrame:
    """Posts matching at least one subscription, with the matching ids in ``sub_ids``.

    ``key`` must identify a post uniquely; it is used only by the join form.
    Explode ``sub_ids`` after any per-post work so that work runs once per post.
    """
    subs = subscriptions.select("sub_id", "keyword", "langs")
    if subs.limit(max_inline + 1).count() <= max_inline:
        rows = [(r.sub_id, r.keyword, r.langs) for r in subs.collect()]
        return _inline(posts, rows, text, lang)
    return _joined(posts, subs, key, text, lang)
