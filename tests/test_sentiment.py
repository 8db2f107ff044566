"""Scoring rules and the incremental merge.

All comment texts below are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

from reelscope import schemas


def _lexicon(spark):
    return spark.createDataFrame([("good", Decimal("1.9")), ("bad", Decimal("-2.5")), ("love", Decimal("3.2")),
                                  (":)", Decimal("2.0"))], schemas.SENTIMENT_LEXICON)


def test_tab_separated_lexicon(spark, tmp_path):
    from reelscope.sources.lexicon import read_lexicon_tsv
    path = tmp_path / "lexicon.txt"
    path.write_text("Good\t1.9\t0.9\t[2, 2, 1]\nbad\t-2.5\t0.5\t[-3, -2]\n\nbroken line\n:)\t2.0\t0.6\t[2]\n",
                    encoding="utf-8")
    got = {r.token: r.valence for r in read_lexicon_tsv(spark, str(path)).collect()}
    assert got == {"good": Decimal("1.9"), "bad": Decimal("-2.5"), ":)": Decimal("2.0")}
