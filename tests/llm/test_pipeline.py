"""The corpus pipeline on invented documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents
from tests.llm.test_quality import invented


def test_stages_take_effect(spark, tmp_path):
    plain = invented(900, 3)
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    good = [t for _, t, g in plain if g == 2 and len(t.split()) > 40]
    extra = [(2000, good[0] + "\n" + passage), (2001, good[1]), (2002, good[2] + " more"), *[(3000 + (i or 0), t) for i, t in documents(3, 20)]]
    rows = [(i, t, "en", "s", len(t or "")) for i, t, *_ in [*plain, *extra]]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(g != 1), int(g == 0)) for i, _, g in plain[:800]], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, counts, ids = docs.columns, [docs.count()], []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        assert docs.columns == columns
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 200
    assert 2001 in ids[0] and 2001 not in ids[1]  # a copy has no line of its own
    assert 2002 in ids[1] and 2002 not in ids[2]
    assert 2000 in ids[2] and 2000 not in ids[3]
    packed = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct()
    assert {r.doc_id for r in packed.collect()} == ids[3]
