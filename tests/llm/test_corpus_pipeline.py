"""The whole preparation on documents made up for the test."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(9)
    sentence = lambda: " ".join(f"{rng.choice('bcdfg')}{rng.randrange(9000)}" for _ in range(12)) + "."
    paragraph = lambda: " ".join(sentence() for _ in range(5))
    shared = paragraph()
    texts = {i: "\n".join(paragraph() for _ in range(3)) for i in range(300)}
    for i in range(0, 200, 4):
        texts[i] += " badword"
    texts[301] = texts[1].replace(".", "!", 3)
    texts[302], texts[303] = f"{paragraph()}\n{shared}", f"{paragraph()}\n{shared}"
    texts |= {304: None, 305: ""}
    rows = [(i, text, 0 if text is None else len(text), "x", 1.0) for i, text in texts.items()]
    documents = spark.createDataFrame(rows + rows[1:3], "doc_id long, text string, n_chars int, row string, score double")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.schema == documents.schema, name
        seen.append(docs.collect())
    clean = {i for i in texts if i >= 200 or i % 4}
    assert {row.doc_id for row in seen[0]} == clean and len(seen[0]) == len(clean) + 2
    assert sorted(row.doc_id for row in seen[1]) == sorted(clean - {301})
    trimmed = {row.doc_id: row for row in seen[2]}
    assert len(seen[2]) == len(seen[1])
    assert trimmed[303].text == texts[303][:-len(shared)] and trimmed[303].n_chars == len(trimmed[303].text)
    assert all(trimmed[i].text == texts[i] for i in clean - {301, 303})
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in packed} == clean - {301}
