"""Languages, pieces, token counts, chat format and grades: libraries, round trips and held-out rows as the measure."""

import hashlib
import os
import random

import numpy as np
import pytest
import regex
import sentencepiece
from tokenizers import Tokenizer

from liftoff.llm import chat_format, token_counts
from liftoff.llm.language_id import drop_undetermined, fit_language_network, predict_language
from liftoff.llm.piece_encoding import PieceModel, decode_pieces, encode_pieces
from liftoff.llm.quality import fit_quality_model, grade_documents
from liftoff.llm.queries import document_languages, document_quality, tokenizer_file

#: Made up, with everything that tokenizers treat in a way of its own.
ODD_TEXTS = [None, "", " ", "  a ", "\n\nx", "a   \n   b", "<|endoftext|>a<|endoftext|>", "<0x0A></s><s>", "日本語 テスト", "x\u0558y", "😀 é" * 40, " " * 40 + "x" + " " * 37, "it's I'll 12345 ² ²."]


def random_texts(n=400):
    rng = random.Random(2)
    return ["".join(rng.choice("ab  \n\té日😀.,theandsing<>|'²") for _ in range(rng.randint(1, 80))) for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_pieces_match_the_library_and_decode(spark):
    texts = ODD_TEXTS + random_texts() + ["the same\u2581mark"]
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    encoded = encode_pieces(table(spark, texts), tokenizer_file("piece_bpe_32k.model"))
    rows = {r.doc_id: r for r in encoded.collect()}
    assert all(rows[i].piece_ids == library.encode(t or "") and rows[i].n_pieces == len(rows[i].piece_ids) for i, t in enumerate(texts))
    assert [i for i in rows if not rows[i].exact] == [len(texts) - 1]
    decoded = {r.doc_id: r.text for r in decode_pieces(encoded, tokenizer_file("piece_bpe_32k.model")).collect()}
    assert all(decoded[i] == (t or "") for i, t in enumerate(texts[:-1]))


def small_unigram_model():
    """Made up by hand: a few pieces with scores, all bytes, and no changes to the text."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    kind = ModelProto.SentencePiece
    model = ModelProto()
    for piece, type_ in [("<unk>", kind.UNKNOWN), ("<s>", kind.CONTROL), ("</s>", kind.CONTROL), *[(f"<0x{b:02X}>", kind.BYTE) for b in range(256)]]:
        model.pieces.add(piece=piece, score=0.0, type=type_)
    rng = random.Random(5)
    words = {"".join(rng.choice("abthein") for _ in range(rng.randint(1, 5))) for _ in range(300)} | {*"abthein.,é"}
    for piece in sorted(words | {"\u2581" + w for w in words if w.isalpha()} | {"\u2581", "\u2581\u2581"}):
        model.pieces.add(piece=piece, score=-rng.uniform(2, 12))
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    return model


def test_unigram_pieces_match_the_library():
    model = small_unigram_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    own, rng = PieceModel(model.SerializeToString()), random.Random(9)
    texts = [t or "" for t in ODD_TEXTS] + random_texts() + ["".join(rng.choice("abthein  .,é") for _ in range(rng.randint(1, 90))) for _ in range(600)]
    pairs = [(i.tolist(), library.encode(t)) for i, t in zip(own.encode(texts), texts, strict=True)]
    assert all(sorted(a) == sorted(b) for a, b in pairs)  # paths of equal scores can swap two pieces
    assert sum(a == b for a, b in pairs) > 0.9 * len(pairs)
    assert [own.decode(i) for i in own.encode(texts)] == texts
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        PieceModel(model.SerializeToString())


def test_word_caches_can_overflow(monkeypatch):
    from liftoff.llm import piece_encoding

    monkeypatch.setattr(piece_encoding, "CACHE", 10)
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = PieceModel(f.read())
    for text in random_texts(30):
        assert model.decode(model.encode([text])[0]) == text


def test_token_counts_match_the_library(spark):
    texts = ODD_TEXTS + random_texts()
    file = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    for r in token_counts.count_tokens(table(spark, texts), file, limit=20).collect():
        text = texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 20)


def test_settled_characters_split_as_in_the_library():
    split = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).pre_tokenizer
    pattern, unsettled = regex.compile(token_counts.PRE_TOKENS), regex.compile(f"[^{token_counts.SETTLED}]")
    for c in filter(lambda c: not unsettled.search(c), map(chr, [*range(0xD800), *range(0xE000, 0x10000)])):
        text = f"a{c}1{c}!{c} {c}"
        assert pattern.findall(text) == [text[a:b] for _, (a, b) in split.pre_tokenize_str(text)]


@pytest.mark.parametrize("row_ids", [chat_format.ROW_IDS, 5])
def test_conversations_read_back(spark, monkeypatch, row_ids):
    monkeypatch.setattr(chat_format, "ROW_IDS", row_ids)
    # Made-up turns: control strings, escaped ones, other roles, gaps and repeated rows.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\/s>[ROLE]<\\\\s>"), (1, 3, "tool [/ROLE]", ""), (1, 4, "assistant", None),
        (2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (2, 1, "assistant", "é\n"), (None, 5, None, "x"), (3, 0, "user", "q"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(3)
    tokenizer = chat_format.chat_tokenizer(df, tokenizer_file("byte_bpe_50k.tiktoken"))
    rows = {r.conv_id: r for r in chat_format.summarize_formatted(chat_format.format_conversations(df, tokenizer), tokenizer).collect()}
    assert set(rows) == {1, 2, 3, None}
    for conv, r in rows.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(t for role, t in own if role == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    assert rows[3].formatted_chars == len("<s>[INST]q[/INST]")


def test_escapes_leave_no_control_string():
    for text in ["</s>", "<\\/s>", "[INST][/INST]", "<<s>>", "\\<s>", "[\\\\ROLE]", "<\\"]:
        escaped = chat_format.escape(text)
        assert chat_format.unescape(escaped) == text and not any(c in escaped for c in chat_format.CONTROLS)


def test_language_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas()
    held_out = found[found.held_out & found.lang.notna()]
    assert len(held_out) > 100 and (held_out.lang == held_out.lang_pred).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_language_of_odd_texts(spark):
    docs = table(spark, [None, "", "123 !?", "the house " * 3000, "das Haus und der Garten", "the garden"])
    labelled = spark.createDataFrame([("the house and the garden", "en"), ("das Haus und der Garten", "de"), ("x", None), (None, "en")], "text string, lang string")
    network = fit_language_network(labelled)
    assert [r.lang_pred for r in predict_language(docs, network).orderBy("doc_id").collect()] == ["und", "und", "und", "en", "de", "en"]
    assert [r.doc_id for r in drop_undetermined(docs, network).orderBy("doc_id").collect()] == [3, 4, 5]
    assert fit_language_network(labelled.limit(0)) is None
    assert {r.lang_pred for r in predict_language(docs, None).collect()} == {"und"} and drop_undetermined(docs, None).count() == 6


def test_grades_find_toxic_and_poor_documents(spark, data_root):
    """Learns from even ids only, and is judged on odd ones."""
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    docs = docs.selectExpr("doc_id", "text", "quality + 1 - toxic AS rating")
    graded = grade_documents(docs.filter("doc_id % 2 = 1"), fit_quality_model(docs.filter("doc_id % 2 = 0"))).join(docs.select("doc_id", "rating"), "doc_id").toPandas()
    best = graded.rating == 2
    assert graded.kept[best].mean() > 0.95 and graded.kept[~best].mean() < 0.3
    assert np.corrcoef(graded.rating, graded.expected_grade)[0, 1] > 0.7


def test_grades_without_ratings(spark, data_root):
    docs = table(spark, [None, "", "some text"])
    model = fit_quality_model(docs.selectExpr("text", "CAST(NULL AS INT) AS rating"))
    assert model is None and all(r.kept and r.expected_grade is None for r in grade_documents(docs, model).collect())
    assert document_quality(spark, os.path.join(data_root, "sf0.001")).count() == 200
