"""Tables for the tests of corpus operators."""

import os

import pytest
from pyspark.sql import functions as F

SCALES = ["sf0.01", "odd"]


def base(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def table(spark, scale, name):
    """Rows of a table as dictionaries."""
    return [row.asDict() for row in spark.read.parquet(f"{base(scale)}/{name}.parquet").collect()]


# Made up for the tests: texts that operators often get wrong.
ODD_TEXTS = [
    None, "", " ", "one", "One two  three", "one two three", "é́ 😀\x1c ß", "a b c d e", "A B\tC D E ", "x " * 30_000,
    "'s it's <|endoftext|> 12 345", "the same long text " * 80, "the same long text " * 80,
]


def odd_docs(spark):
    """Odd texts with repeated rows, NULL identifiers and extra columns named like results."""
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)]
    rows += [(3, "one"), (None, "one"), (None, None), (None, "only without id"), (None, "only without id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clashing = ["digest", "row", "run", "node", "component", "shard", "toxicity", "found", "token_ids", "bucket", "part"]
    return docs.withColumns({name: F.lit("extra") for name in clashing})


def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


each_scale = pytest.mark.parametrize("scale", SCALES)
