"""Plug a Python scorer into a DataFrame as an Arrow-batched pandas UDF.

``with_scorer`` adds the scorer's result as a struct column, on batch or
streaming DataFrames.  Use it for scorers that cannot be written with Spark
built-ins (for example a third-party library); the built-in scorers in
:mod:`postpulse.functions.sentiment` stay in the JVM and are faster.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.text import col_

POLARITY_TYPE = T.StructType(
    [T.StructField("polarity", T.DoubleType(), False), T.StructField("subjectivity", T.DoubleType(), False)]
)


def with_scorer(
    df: DataFrame, scorer: Callable[[str], tuple], schema: T.StructType, text: Column | str, out: str = "sentiment"
) -> DataFrame:
    """Add ``out``: ``scorer(text)`` for each row, as a struct of ``schema``."""
    names = [f.name for f in schema.fields]

    @F.pandas_udf(schema)
    def score(texts: pd.Series) -> pd.DataFrame:
        rows = [scorer(t if isinstance(t, str) else "") for t in texts]
        return pd.DataFrame(rows, columns=names)

    return df.withColumn(out, score(col_(text)))


def polarity_scorer(lexicon: dict) -> Callable[[str], tuple]:
    """A Python scorer with the same rules as the built-in polarity scorer.

    ``lexicon`` maps a word to ``{"kind", "polarity", "subjectivity", "factor", ...}``.
    The returned function is self-contained, so it ships to Python workers by value.
    """

    def letter_runs(text: str) -> list[str]:
        out, cur = [], []
        for ch in text:
            if ch == "'" or ch.isalpha():
                cur.append(ch)
            elif cur:
                out.append("".join(cur))
                cur = []
        if cur:
            out.append("".join(cur))
        return out

    def score(text: str) -> tuple:
        entries = [lexicon.get(t.lower()) for t in letter_runs(text)]
        ps, ss = [], []
        for i, e in enumerate(entries):
            if not e or e["kind"] != "term":
                continue
            prev1 = entries[i - 1] if i >= 1 else None
            prev2 = entries[i - 2] if i >= 2 else None
            modified = bool(prev1) and prev1["kind"] == "modifier"
            factor = prev1["factor"] if modified else 1.0
            p = min(max(e["polarity"] * factor, -1.0), 1.0)
            s = min(max(e["subjectivity"] * factor, 0.0), 1.0)
            negated = (bool(prev1) and prev1["kind"] == "negator") or (
                modified and bool(prev2) and prev2["kind"] == "negator"
            )
            ps.append(-0.5 * p if negated else p)
            ss.append(s)
        if not ps:
            return (0.0, 0.0)
        return (sum(ps) / len(ps), sum(ss) / len(ss))

    return score
