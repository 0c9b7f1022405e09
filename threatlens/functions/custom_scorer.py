"""Scoring with a caller-supplied sentiment scorer.

The scorer is any function from a pandas Series of texts to a DataFrame of neg, neu, pos and
compound. It runs in an iterator pandas UDF, so it is set up once per task and receives Arrow
batches; null texts are never passed to it and score all zeros.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

SCORE_DDL = "neg double, neu double, pos double, compound double"


def make_udf(scorer_factory: Callable[[], Callable[[pd.Series], pd.DataFrame]]):
    """A pandas UDF that builds the scorer once per task with ``scorer_factory``."""

    @pandas_udf(SCORE_DDL)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = scorer_factory()
        for texts in batches:
            out = pd.DataFrame({"neg": 0.0, "neu": 0.0, "pos": 0.0, "compound": 0.0},
                               index=texts.index)
            present = texts.notna()
            if present.any():
                scored = scorer(texts[present]).reset_index(drop=True)
                scored.index = texts.index[present]
                out.loc[present, ["neg", "neu", "pos", "compound"]] = scored[
                    ["neg", "neu", "pos", "compound"]].astype(float).values
            yield out

    return score


def score_with(df: DataFrame, scorer: Callable[[pd.Series], pd.DataFrame],
               text_col: str = "text") -> DataFrame:
    """Add neg, neu, pos and compound from ``scorer`` applied to ``text_col``."""
    from threatlens.session import ship_package

    ship_package(df.sparkSession)
    udf = make_udf(lambda: scorer)
    return df.withColumn("_sc", udf(F.col(text_col))).select(
        *df.columns, "_sc.neg", "_sc.neu", "_sc.pos", "_sc.compound")
