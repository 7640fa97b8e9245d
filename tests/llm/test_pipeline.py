"""The corpus pipeline over a few made-up documents whose fate follows from the stages by hand."""

import random

import corpus_pipeline
from liftoff.llm.piece_encoding import decode_pieces
from liftoff.llm.queries import tokenizer_file
from liftoff.session import fresh_dir


def test_each_stage_drops_what_it_should(spark):
    rng = random.Random(1)
    text = lambda n: " ".join("".join(rng.choice("aeionrst") for _ in range(rng.randint(2, 7))) for _ in range(n))
    plain, item = [text(60) for _ in range(12)], text(25)
    changed = plain[1].split()
    changed[-1] = "other"
    texts = {i: t for i, t in enumerate(plain)}
    texts |= {20: None, 21: "", 22: "123 !?", 23: plain[0], 24: " ".join(changed), 25: f"{text(30)} {item} {text(30)}", 26: text(20_000)}
    rows = [(i, t, "en" if i % 2 else "fr", "s", len(t or ""), i) for i, t in texts.items()]
    folder = fresh_dir(spark, "documents")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    result = corpus_pipeline.run(spark, folder)
    # Of equal texts the largest id stays, of similar ones the smallest.
    kept = set(range(1, 12)) | {23, 26}
    decoded = {r.doc_id: r.text for r in decode_pieces(result, tokenizer_file("piece_bpe_32k.model")).collect()}
    assert decoded == {i: texts[i] for i in kept}

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, folder).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "kept"]
    again = corpus_pipeline.run(spark, folder, done=3, stored=f"{folder}/2")
    assert {r.doc_id: r.piece_ids for r in again.collect()} == {r.doc_id: r.piece_ids for r in result.collect()}


def test_empty_tables_pass_through(spark):
    folder = fresh_dir(spark, "documents")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
