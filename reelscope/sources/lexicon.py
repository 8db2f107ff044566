"""Sentiment lexicons from tab-separated files.

Published rule-based lexicons are text files with one token per line:
``token<TAB>mean valence<TAB>standard deviation<TAB>raw ratings``. Only the
first two fields are used. Tokens are lower-cased, as the scorer matches
lower-cased words. Line order is not kept by a distributed read, so a token
listed more than once gets the mean of its valences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALENCE = T.DecimalType(3, 1)


def read_lexicon_tsv(spark: SparkSession, path: str) -> DataFrame:
    """``(token, valence)`` rows from a tab-separated lexicon file or folder."""
    lines = spark.read.text(path)
    fields = F.split(F.col("value"), "\t")
    parsed = (lines.filter(F.trim("value") != "")
              .select(F.lower(F.get(fields, 0)).alias("token"),
                      F.get(fields, 1).try_cast("double").alias("valence")))
    return (parsed.filter(F.col("token").isNotNull() & (F.col("token") != "") & F.col("valence").isNotNull())
            .groupBy("token")
            .agg(F.round(F.avg("valence"), 1).cast(VALENCE).alias("valence")))
