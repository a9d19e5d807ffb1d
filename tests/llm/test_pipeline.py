from corpus_pipeline import STAGES, drop_benchmark_leaks, run
from sparkbars.llm.scratch import saved
from tests.llm.corpus import ODD_TEXTS, base, odd_docs


def test_stages_filter_and_encode(spark):
    sizes, docs = [], spark.read.parquet(f"{base('sf0.01')}/documents.parquet")
    columns = docs.columns
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base("sf0.01")), name)
        sizes.append(docs.count())
        if name != STAGES[-1][0]:
            assert docs.columns == columns
    assert sizes == sorted(sizes, reverse=True) and sizes[3] == sizes[4] > 500
    assert docs.where("not round_trip").count() == 0
    assert run(spark, base("sf0.01")).count() == sizes[-1]


def test_odd_rows_pass_every_stage(spark):
    docs = odd_docs(spark).selectExpr("*", "cast(null as string) lang", "'' source", "0L n_chars")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base("sf0.01")), "odd")
    assert docs.where("text = 'one'").count() == 1
    assert docs.select("text").distinct().count() == docs.count() < len(ODD_TEXTS)
    empty = docs.limit(0)
    for _, stage in STAGES:
        empty = saved(stage(spark, empty, base("sf0.01")), "empty")
    assert empty.count() == 0


def test_texts_are_not_dealt_out_to_drop_a_few(spark):
    docs = spark.read.parquet(f"{base('sf0.01')}/documents.parquet")
    plan = drop_benchmark_leaks(spark, docs, base("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
