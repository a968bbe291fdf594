"""The whole corpus pipeline over a small folder of made-up documents."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

PASSAGE = "which of these rivers flows through the old town and then on to the northern sea"


def test_pipeline_keeps_clean_documents_whole(spark, tmp_path):
    rng = random.Random(8)
    words = [a + b for a in ("ba", "ke", "li", "mo", "nu", "pra", "sto") for b in ("n", "rt", "ssa", "vel", "dim", "ko")]

    def prose(n):
        return " ".join(rng.choices(words, k=n)).capitalize() + "."

    texts = {k: prose(80) for k in range(200)}
    toxic = {k: prose(40) + " vile scum filth " * 3 + prose(40) for k in range(200, 260)}
    odd = {300: None, 301: "", 302: texts[5], 303: prose(60) + " " + PASSAGE + " " + prose(60), 304: prose(150_000), 305: "  Ünï\u00a0\n\t code 🙂 "}
    rows = [(k, text, "en", "s", len(text or ""), f"own {k}") for k, text in (texts | toxic | odd).items()]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, toxicity string"
    spark.createDataFrame(rows + rows[:1], schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, int(k in toxic)) for k in [*texts, *toxic]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "toxicity", "token_ids"]
    kept = result.collect()
    found = {r.doc_id for r in kept}
    assert len(found) == len(kept)
    assert not found & set(toxic) and 303 not in found
    assert len(found & {5, 302}) == 1 and len(found & {300, 301}) == 1
    assert found >= set(texts) - {5} | {304, 305}
    given = {row[0]: row for row in rows}
    for r in kept:
        assert tuple(r)[:-1] == given[r.doc_id] and bool(r.token_ids) == bool(r.text)
