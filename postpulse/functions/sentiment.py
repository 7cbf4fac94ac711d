"""Lexicon sentiment scorers as Spark expressions (no Python at run time).

Polarity and subjectivity
    Tokens are runs of letters and apostrophes, looked up lower-cased.  Each
    ``term`` contributes its polarity p and subjectivity s.  When the previous
    token is a ``modifier`` both are multiplied by its factor and clamped
    (p to [-1, 1], s to [0, 1]).  When the token before the term, or before
    its modifier, is a ``negator``, p is multiplied by -0.5.  The score is the
    mean over terms, or (0, 0) when there are none.

Intensity (neg, neu, pos, compound)
    Each term's valence v is adjusted in order: +0.733 to |v| when the term
    is in capitals and some other token is not; + boost x 1, 0.95, 0.9 to |v|
    for a modifier one, two or three tokens back; x -0.74 once when a negator
    is among the three previous tokens; x 0.5 before the first "but" and
    x 1.5 after it.  With e = 0.292 per "!" (at most four), the sum s is moved
    e away from zero and compound = s / sqrt(s^2 + 15).  P sums v + 1 over
    positive terms, N sums |v| + 1 over negative ones and Z counts the other
    tokens; e goes to the strictly larger of P and N; pos, neg and neu are the
    shares of P, N and Z.  No tokens gives all zeros.

Both work on batch and streaming DataFrames: the work is array higher-order
functions over each row's own tokens, with the lexicon as a constant hash table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.lexicon import Lexicon, neutral_entry_columns
from postpulse.functions.text import col_, lexicon_tokens
from postpulse.operators.joins import broadcast_if_small

NEGATION_FACTOR = -0.5
CAPS_INCREMENT = 0.733
MODIFIER_DECAY = (1.0, 0.95, 0.9)
INTENSITY_NEGATION = -0.74
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
EXCLAMATION_INCREMENT = 0.292
MAX_EXCLAMATIONS = 4
COMPOUND_ALPHA = 15.0


def with_lexicon_hits(
    df: DataFrame, text: Column | str, lexicon: Lexicon | DataFrame, out: str, key: str | None = None
) -> DataFrame:
    """Add ``out``: for each token of ``text``, its lexicon entry (struct) or null.

    With a :class:`Lexicon` this is a hashed lookup inside the row.  With a lexicon
    table the tokens are exploded with their positions and equi-joined to the
    table (broadcast when its size allows), the hits are grouped per row by
    ``key`` (at most one entry per token of that row) and joined back.
    """
    tokens = lexicon_tokens(col_(text))
    if isinstance(lexicon, Lexicon):
        return df.withColumn(out, F.transform(F.transform(tokens, lambda t: F.lower(t)), lexicon.entry))
    if key is None:
        raise ValueError("scoring with a lexicon table needs a unique row key")
    entry = F.struct(*neutral_entry_columns())
    table = broadcast_if_small(
        lexicon.where(F.col("word").isNotNull() & F.col("kind").isNotNull())
        .groupBy("word")
        .agg(F.first(entry).alias("_entry"))
        .withColumnRenamed("word", "_word")
    )
    positions = df.select(F.col(key).alias("_hit_key"), F.posexplode(tokens).alias("_i", "_tok"))
    sparse = (
        positions.join(table, F.lower("_tok") == F.col("_word"))
        .groupBy("_hit_key")
        .agg(F.collect_list(F.struct("_i", "_entry")).alias("_sparse"))
    )
    joined = df.join(sparse, df[key] == sparse["_hit_key"], "left")
    dense = F.transform(tokens, lambda t, j: F.get(F.filter("_sparse", lambda h: h["_i"] == j), 0)["_entry"])
    return joined.withColumn(out, dense).drop("_hit_key", "_sparse")


def _kind_is(entry: Column, kind: str) -> Column:
    return F.coalesce(entry["kind"] == F.lit(kind), F.lit(False))


def _clamp(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def with_polarity(
    df: DataFrame,
    text: Column | str,
    lexicon: Lexicon | DataFrame,
    polarity: str = "polarity",
    subjectivity: str = "subjectivity",
    key: str | None = None,
) -> DataFrame:
    """Add lexicon ``polarity`` in [-1, 1] and ``subjectivity`` in [0, 1] of ``text``.

    ``lexicon`` is a :class:`Lexicon` (inlined) or a lexicon table (joined,
    batch only; ``key`` must then identify rows uniquely).
    """
    hits = "_pol_hits"
    df = with_lexicon_hits(df, text, lexicon, hits, key)

    def contribution(x: Column, i: Column) -> Column:
        prev1 = F.get(F.col(hits), i - 1)
        prev2 = F.get(F.col(hits), i - 2)
        modified = _kind_is(prev1, "modifier")
        factor = F.when(modified, prev1["factor"]).otherwise(F.lit(1.0))
        p = _clamp(x["polarity"] * factor, -1.0, 1.0)
        s = _clamp(x["subjectivity"] * factor, 0.0, 1.0)
        negated = _kind_is(prev1, "negator") | (modified & _kind_is(prev2, "negator"))
        p = F.when(negated, p * F.lit(NEGATION_FACTOR)).otherwise(p)
        return F.when(_kind_is(x, "term"), F.struct(p.alias("p"), s.alias("s")))

    terms = "_pol_terms"
    df = df.withColumn(terms, F.filter(F.transform(F.col(hits), contribution), lambda c: c.isNotNull()))
    n = F.size(F.col(terms))

    def mean_of(field: str) -> Column:
        total = F.aggregate(F.col(terms), F.lit(0.0), lambda acc, c: acc + c[field])
        return F.when(n > 0, total / n).otherwise(F.lit(0.0))

    return df.withColumn(polarity, mean_of("p")).withColumn(subjectivity, mean_of("s")).drop(hits, terms)


def with_intensity(
    df: DataFrame, text: Column | str, lexicon: Lexicon | DataFrame, prefix: str = "", key: str | None = None
) -> DataFrame:
    """Add ``neg``, ``neu``, ``pos`` and ``compound`` intensity scores of raw ``text`` (null = empty).

    ``lexicon`` is a :class:`Lexicon` (inlined) or a lexicon table (joined, batch only, by ``key``).
    """
    raw = F.coalesce(col_(text), F.lit(""))
    toks, hits, caps = "_int_toks", "_int_hits", "_int_caps"
    df = df.withColumn(toks, lexicon_tokens(raw)).withColumn(
        "_int_bangs", F.length(raw) - F.length(F.replace(raw, F.lit("!"), F.lit("")))
    )
    df = (
        with_lexicon_hits(df, raw, lexicon, hits, key)
        .withColumn(caps, F.transform(F.col(toks), lambda t: (t == F.upper(t)) & (t != F.lower(t))))
        .withColumn("_int_plain", F.exists(F.col(caps), lambda c: ~c))
        .withColumn("_int_but", F.array_position(F.transform(F.col(toks), lambda t: F.lower(t)), "but") - 1)
    )

    def valence(x: Column, i: Column) -> Column:
        v0 = x["valence"]
        caps_add = F.when(F.get(F.col(caps), i) & F.col("_int_plain"), F.lit(CAPS_INCREMENT)).otherwise(F.lit(0.0))
        boost = F.lit(0.0)
        negated = F.lit(False)
        for back, decay in enumerate(MODIFIER_DECAY, start=1):
            prev = F.get(F.col(hits), i - back)
            boost = boost + F.when(_kind_is(prev, "modifier"), prev["boost"] * F.lit(decay)).otherwise(F.lit(0.0))
            negated = negated | _kind_is(prev, "negator")
        v = F.signum(v0) * (F.abs(v0) + caps_add + boost)
        v = F.when(negated, v * F.lit(INTENSITY_NEGATION)).otherwise(v)
        but = F.col("_int_but")
        v = (
            F.when((but >= 0) & (i < but), v * F.lit(BEFORE_BUT))
            .when((but >= 0) & (i > but), v * F.lit(AFTER_BUT))
            .otherwise(v)
        )
        return F.when(_kind_is(x, "term") & v0.isNotNull(), v)

    vals = "_int_vals"
    df = df.withColumn(vals, F.transform(F.col(hits), valence))
    e = F.least(F.col("_int_bangs"), F.lit(MAX_EXCLAMATIONS)) * F.lit(EXCLAMATION_INCREMENT)
    df = df.withColumn("_int_e", e).select(
        "*",
        F.aggregate(F.col(vals), F.lit(0.0), lambda a, v: a + F.coalesce(v, F.lit(0.0))).alias("_int_s0"),
        F.aggregate(F.col(vals), F.lit(0.0), lambda a, v: a + F.when(v > 0, v + 1).otherwise(F.lit(0.0))).alias("_int_p0"),
        F.aggregate(F.col(vals), F.lit(0.0), lambda a, v: a + F.when(v < 0, -v + 1).otherwise(F.lit(0.0))).alias("_int_n0"),
        F.size(F.filter(F.col(vals), lambda v: F.coalesce(v, F.lit(0.0)) == 0)).alias("_int_z"),
        F.size(F.col(toks)).alias("_int_ntok"),
    )
    s0, p0, n0, ee = F.col("_int_s0"), F.col("_int_p0"), F.col("_int_n0"), F.col("_int_e")
    s = F.when(s0 > 0, s0 + ee).when(s0 < 0, s0 - ee).otherwise(F.lit(0.0))
    p = F.when(p0 > n0, p0 + ee).otherwise(p0)
    n = F.when(n0 > p0, n0 + ee).otherwise(n0)
    total = p + n + F.col("_int_z")
    empty = F.col("_int_ntok") == 0

    def share(c: Column) -> Column:
        return F.when(empty, F.lit(0.0)).otherwise(c / total)

    return df.select(
        "*",
        share(n).alias(prefix + "neg"),
        share(F.col("_int_z").cast("double")).alias(prefix + "neu"),
        share(p).alias(prefix + "pos"),
        F.when(empty, F.lit(0.0)).otherwise(s / F.sqrt(s * s + F.lit(COMPOUND_ALPHA))).alias(prefix + "compound"),
    ).drop(toks, hits, caps, vals, "_int_bangs", "_int_plain", "_int_but", "_int_e", "_int_s0", "_int_p0", "_int_n0", "_int_z", "_int_ntok")
