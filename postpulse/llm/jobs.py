"""The operators applied to whole tables: ``job(spark, root) -> DataFrame``.

``root`` is the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import (
    html_text,
    kneser_ney,
    language_filters,
    mixing,
    multi_index,
    passage_attention,
    piece_codec,
    quality_rules,
    shingle_join,
    token_alignment,
    token_counts,
    toxicity,
)
from postpulse.llm.pieces import read_model
from postpulse.llm.words import stored, word_count
from postpulse.sources.tables import read_table


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    docs = read_table(spark, root, "documents")
    sizes = stored(docs.select("doc_id", F.col("doc_id").alias("key"), "source", word_count(F.col("text")).alias("size")), "sizes")
    mixed = mixing.with_copies(sizes, mixing.mixing_plan(sizes))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def piece_round_trip(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and digest of the text they decode to."""
    coded = read_table(spark, root, "documents").select(
        "doc_id", piece_codec.round_trip(read_model(model))("text").alias("coded")
    )
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("coded.ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(F.col("coded.text")).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over a context limit."""
    count = token_counts.token_counter(read_model(model))
    counted = read_table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_alignment(
    spark: SparkSession, root: str, tokenizer: str | None = None, model: str | None = None
) -> DataFrame:
    """How the tokens of two tokenizers match in each document, with a digest of the matching groups."""
    docs = read_table(spark, root, "documents")
    aligned = token_alignment.align_tokens(docs, token_alignment.read_tokenizer(tokenizer), read_model(model))
    digest = F.when(F.col("n_groups") > 0, _sha256(F.col("groups"))).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of each web page, without what surrounds it."""
    pages = html_text.main_texts(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def _part(key: str, parts: int) -> Column:
    """Which of ``parts`` parts a row belongs to, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(_part("doc_id", 4) == 2, F.lit(False))
    filters = language_filters.learn_filters(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_filters.language_of(filters)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_texts(spark: SparkSession, root: str) -> DataFrame:
    """``(key, text)`` of the documents."""
    return read_table(spark, root, "documents").select(F.col("doc_id").alias("key"), "text")


def document_labels(spark: SparkSession, root: str, label: str) -> DataFrame:
    """``(key, label)`` of the labelled documents."""
    return read_table(spark, root, "labels").select(F.col("doc_id").alias("key"), F.col(label).alias("label"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of each document, and whether it passes fixed limits and the learned rules."""
    rules = quality_rules.learn_rules(document_texts(spark, root), document_labels(spark, root, "quality"))
    docs = read_table(spark, root, "documents").select("doc_id", quality_rules.text_statistics(F.col("text")).alias("s"))
    failed = (F.col("s.n_words") < 20) | (100 * F.col("s.n_repeat_words") > 30 * F.col("s.n_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return docs.select(
        "doc_id",
        *(F.col(f"s.{name}") for name in counts),
        failed.alias("base_failed"),
        (~failed & quality_rules.verdict(rules, F.col("s"))).alias("kept"),
    )


def document_passage_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labels."""
    held_out = F.coalesce(_part("doc_id", 5) == 0, F.lit(False))
    labels = read_table(spark, root, "labels").where(~held_out)
    labels = labels.select(F.col("doc_id").alias("key"), F.col("quality").alias("label"))
    score = passage_attention.quality_of(passage_attention.learn_quality(document_texts(spark, root), labels))
    scored = read_table(spark, root, "documents").select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How severe the toxicity of each document is expected to be, and whether it counts as toxic."""
    model = toxicity.learn_severity(document_texts(spark, root), document_labels(spark, root, "toxic"))
    found = read_table(spark, root, "documents").select("doc_id", toxicity.severity_of(model)("text").alias("found"))
    return found.select("doc_id", F.col("found.severity").alias("severity"), F.col("found.toxic").alias("toxic"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest id."""
    return shingle_join.near_duplicates(read_table(spark, root, "documents"), words=4, percent=85)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return multi_index.nearest_neighbours(vectors, F.col("id") % 20 == 0)


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a model of four fifths of them, and under their word counts alone."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(_part("doc_id", 5) == 1, F.lit(False))
    model = kneser_ney.learn_bigrams(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), kneser_ney.score_of(model)("text").alias("found"))
    return scored.select(
        "doc_id",
        "held_out",
        "found.n_tokens",
        "found.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "found.base_score",
        "found.score",
    )
