"""What the filtering steps keep when labels are missing or ids repeat; all texts are made up."""

from __future__ import annotations

from salesflow.llm import language, near_duplicates, toxicity
from salesflow.llm.queries import tokenizer_file

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PROSE = "the quick brown fox jumps over the lazy dog and then it sleeps under a tree until the evening comes"


def test_without_labels_all_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, PROSE, None), (2, "123 456", None), (3, None, None), (4, "", None)], "doc_id int, text string, lang string")
    assert [row.doc_id for row in language.keep_known_languages(docs, tokenizer_file(VOCABULARY)).collect()] == [1]


def test_long_vocabulary_pieces_count(tmp_path):
    from base64 import b64encode

    piece = "国际化测试".encode()
    (tmp_path / "ranks").write_bytes(b64encode(piece) + b" 0\n")
    assert piece in language.vocabulary(str(tmp_path / "ranks"))


def test_different_texts_with_one_id_stay(spark):
    other = PROSE.replace("the", "no").replace("it", "she")
    rows = [(1, PROSE), (5, PROSE), (5, other), (6, PROSE), (7, other), (8, "a b c"), (8, "a b c"), (None, PROSE), (None, None)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.text or "") for row in kept) == sorted(
        [(1, PROSE), (5, PROSE), (5, other), (8, "a b c"), (0, PROSE), (0, "")]
    )


def test_toxic_samples_hold_labelled_texts_once(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "d"), (None, "e")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (3, 1), (4, None), (None, 1), (9, 0)], "doc_id long, toxic int")
    assert sorted(map(tuple, toxicity.labelled_sample(docs, labels).collect())) == [("a", 1), ("b", 0)]
