"""Stages from documents to sequences on small made-up rows."""

import pytest
import tiktoken

import corpus_pipeline
from gavel.llm.byte_bpe import PATTERN, read_ranks
from gavel.llm.jobs import vocabulary


def test_a_repeated_row_keeps_its_text_once(spark):
    texts = {i: " ".join(f"word{i}x{k}" for k in range(60)) for i in (1, 2)}
    rows = [(1, texts[1], len(texts[1])), (2, texts[2], len(texts[2])), (1, texts[1], len(texts[1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    found = corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()
    assert sorted(map(tuple, found)) == sorted(rows[:2])


@pytest.mark.parametrize("labels", [[], [(1, None), (2, None)], [(99, 1), (98, 0)]])
def test_all_documents_stay_without_a_label_to_learn_from(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "A clean text."), (2, None)], "doc_id long, text string")
    assert corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).count() == 2


def test_whole_run_over_odd_documents(spark, tmp_path):
    prose = {i: " ".join(f"The {i} rivers of valley {k} met the sea near town {k * i}." for k in range(40)) for i in range(1, 40)}
    shared = " ".join(f"notice{k}" for k in range(60))
    rows = list(prose.items()) + [(100 + i, "BUY$$ NOW!!! ### WIN%%% " * 9) for i in range(40)]
    rows += [(201, prose[5]), (202, prose[6] + " More."), (203, f"{prose[7][:900]} {shared} end"), (204, f"{prose[8][:900]} {shared}"), (205, None), (206, ""), (207, "long " * 200_000), (1, prose[1])]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/a/documents.parquet")
    labels = docs.selectExpr("doc_id", "cast(doc_id < 100 or doc_id > 200 as int) quality", "0 toxic").where("doc_id < 140").distinct()
    labels.write.parquet(f"{tmp_path}/a/labels.parquet")
    pieces = corpus_pipeline.run(spark, f"{tmp_path}/a").collect()
    kept = {r.doc_id for r in pieces}
    assert set(prose) <= kept and not kept & set(range(100, 140)) and not kept & {201, 202}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(vocabulary("byte_bpe_50k.tiktoken")), special_tokens={})
    text = lambda i: library.decode(sum((r.ids for r in sorted(pieces, key=lambda r: r.start) if r.doc_id == i), [])[:-1])
    assert text(1) == prose[1] and "notice7" not in text(203)
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tmp_path}/a/{name}.parquet").where("false").write.parquet(f"{tmp_path}/b/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/b").count() == 0
