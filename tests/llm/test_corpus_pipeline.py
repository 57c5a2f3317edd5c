from __future__ import annotations

import gc
import random

import corpus_pipeline
from tripflow.llm.batches import map_batches, only_ids
from tripflow.llm.language import ContextTrees, identify_languages, learn_languages


def test_rows_without_an_id_of_their_own_are_judged_by_their_texts(spark, tmp_path):
    """Made-up rows that share an id or have none; only repeated rows and bad texts go."""
    words = lambda seed: " ".join(random.Random(seed).choices([a + b + c for a in "bcdfg" for b in "aeiou" for c in "lmnrst"], k=60))
    item = "which of these ten words is the one that was asked for today"
    kept = [(1, words(1)), (1, words(2)), (None, words(3)), (None, words(4)), (2, words(5))]
    rows = [*kept, kept[0], kept[2], (3, words(5)), (1, f"{words(6)} {item}"), (None, "12"), (1, None)]
    docs = spark.createDataFrame([(*r, "en", "extra") for r in rows], "doc_id long, text string, lang string, _extra string")
    benchmark = [(1, item)]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "_extra"]
    assert sorted(map(repr, docs.select("doc_id", "text").collect())) == sorted(f"Row(doc_id={i!r}, text={t!r})" for i, t in kept)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    words = lambda n, seed: " ".join(random.Random(seed).choices([a + b + c for a in "bcdfg" for b in "aeiou" for c in "lmnrst"], k=n))
    clean = [words(60, i) for i in range(1, 6)]
    item = "which of these ten words is the one that was asked for today"
    rows = [(i + 10, t, "en", "s", len(t)) for i, t in enumerate(clean)]
    rows += [(20, clean[0].replace(" ", "  "), "en", "s", 1), (21, words(900, 21), None, None, None), (22, words(900, 21) + " changed", "en", "s", 1)]
    rows += [(23, f"{words(40, 23)} {item.upper()} {words(9, 24)}", "en", "s", 1), (24, "12 34", "en", "s", 5), (25, None, "en", "s", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id for r in docs.collect()})
    assert [sorted(a - b) for a, b in zip([{r[0] for r in rows}, *left], left)] == [[24, 25], [20], [22], [23]]
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(result) == left[-1]
    assert result[10].text == clean[0] and len(result[10].ids) > 60


def test_rows_are_selected_without_a_broadcast_of_ids(spark, capsys):
    docs = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (None, "d")], "doc_id long, text string")
    kept = only_ids(docs, docs.filter("doc_id is null or doc_id = 2").distinct())
    assert sorted(r.text for r in kept.collect()) == ["b", "c", "d"]
    capsys.readouterr()
    kept.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_workers_let_go_of_the_models_of_earlier_stages(spark):
    docs = spark.range(16).selectExpr("id as doc_id", "'some words' as text", "'en' as lang").repartition(8)
    assert {r.lang_pred for r in identify_languages(docs, learn_languages(docs)).collect()} == {"en"}

    def models(batch):
        return {"n": [sum(isinstance(x, ContextTrees) for x in gc.get_objects())] * batch.num_rows}

    assert {r.n for r in map_batches(docs, models, "n long").collect()} == {0}


def test_token_ids_need_one_python_worker_for_a_task(spark, capsys):
    docs = spark.createDataFrame([(1, "some words"), (None, None)], "doc_id long, text string")
    result = corpus_pipeline.token_ids(spark, docs, "")
    assert {(r.doc_id, r.text) for r in result.collect()} == {(1, "some words"), (None, "")}
    capsys.readouterr()
    result.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
