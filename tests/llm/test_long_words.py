"""Languages written without spaces are learned from whole sentences."""

from __future__ import annotations

from salesflow.llm import language
from salesflow.llm.queries import tokenizer_file

CHINESE = "今天早上天气很好所以我们决定一起去公园散步然后在湖边吃午饭"
JAPANESE = "きょうはとてもてんきがいいのでみんなでこうえんへさんぽにいきました"


def test_sentences_without_spaces(spark):
    labelled = spark.createDataFrame([(CHINESE, "zh"), (JAPANESE, "ja")], "text string, lang string")
    model = language.fit(labelled, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    assert model is not None and model.languages == ["ja", "zh"]
    asked = spark.createDataFrame([(1, "我们一起去公园"), (2, "こうえんへいきました")], "doc_id long, text string")
    assert {row["doc_id"]: row["lang_pred"] for row in language.predict_language(asked, model).collect()} == {1: "zh", 2: "ja"}


def test_parts_end_between_characters():
    parts = language.word_parts(("a" + CHINESE * 3).encode())
    assert "".join(part.decode() for part in parts) == "a" + CHINESE * 3 and max(map(len, parts)) <= 64
