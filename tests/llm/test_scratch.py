import pandas as pd
from pyspark.sql import functions as F

from sparkbars.llm.scratch import TEXTS_AT_ONCE, saved

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_few_texts_at_once_go_to_a_worker(spark):
    @F.pandas_udf("long")
    def batch_size(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    usual = spark.conf.get(SETTING)
    texts = spark.range(0, 3 * TEXTS_AT_ONCE, 1, 1).select(F.col("id").cast("string").alias("text"))
    sizes = saved(texts.select("text", batch_size("text").alias("size")), "sizes")
    assert sizes.count() == 3 * TEXTS_AT_ONCE
    assert sizes.agg(F.max("size")).first()[0] == TEXTS_AT_ONCE
    assert spark.conf.get(SETTING) == usual
