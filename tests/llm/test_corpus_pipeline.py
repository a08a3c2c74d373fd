"""The stages of the corpus pipeline. All texts are made up for the tests."""

import base64
from pathlib import Path

import corpus_pipeline
from quarry.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_of_each_class_survives_without_or_with_repeated_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in ("ash", "birch", "cedar", "elm", "fir")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]),
            (9, texts[4]), (8, texts[4]), (None, texts[4]), (3, texts[0] + " more")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()
    assert len(kept) == 5 and {(r.doc_id, r.text) for r in kept} == {
        (3, texts[0] + " more"), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])}


def test_last_stage_returns_the_token_ids(spark):
    lines = Path(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")).read_bytes().splitlines()
    token = {int(rank): base64.b64decode(text) for text, rank in map(bytes.split, lines)}
    texts = ["Ash and birch, 12 é.", "", "elm"]
    docs = spark.createDataFrame([(i, t, "en", f"web{i}", len(t)) for i, t in enumerate(texts)], SCHEMA)
    rows = sorted(corpus_pipeline.encode_tokens(spark, docs, "").collect(), key=lambda r: r.doc_id)
    assert [b"".join(map(token.get, r.ids)).decode() for r in rows] == texts
    assert [(r.source, r.n_tokens) for r in rows] == [(f"web{i}", len(r.ids)) for i, r in enumerate(rows)]
