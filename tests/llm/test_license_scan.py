"""License notices: hand-worked texts, and phrase places against a plain search."""

from __future__ import annotations

import re

import pytest

from salesflow.llm import license_scan, queries

#: Texts made up around real notices.
GRANT = next(text for label, text in license_scan.NOTICES if label == "mit" and len(text) > 100)
TEXTS = {
    1: f"Notes.\n\n{GRANT}\n\nMore notes.",
    2: f"# {GRANT}".replace("any person obtaining", "any kind person or company obtaining").upper(),
    3: " ".join(GRANT.split()[:20]),
    4: "Licensed under CC BY-NC-SA 4.0.",
    5: "Some Attribution 4.0 International, or Attribution-NonCommercial 4.0 International.",
    6: "General Public\u00a0License, the general--public (license) and MIT, license",
    7: f"{GRANT}\n" * 40,
    8: None,
    9: "",
    10: "mit licensé, permit license; KMIT License",
    11: GRANT.replace(",", "").replace("software", "module").replace("copies", "pieces").replace("to", "for"),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(key, text, 0) for key, text in TEXTS.items()]
    table = spark.createDataFrame([*rows, rows[0], (None, TEXTS[4], None)], "doc_id long, text string, phrases int")
    return license_scan.find_licenses(table).collect()


def whole(row) -> list[tuple]:
    return [(notice.label, notice.start, notice.stop) for notice in row.notices if notice.whole]


def test_notices_are_found_whole_and_with_small_changes(found):
    rows = {row.doc_id: row for row in found}
    size = len(re.findall(r"\w+", GRANT))
    assert whole(rows[1]) == [("mit", 1, 1 + size)] and max(n.share for n in rows[1].notices) == 1
    assert whole(rows[2]) == [("mit", 0, size + 3)]
    assert whole(rows[3]) == [] and 0.2 < max(n.share for n in rows[3].notices) < 0.5
    assert [label for label, *_ in whole(rows[4])] == ["cc-by-nc-sa"]
    assert [label for label, *_ in whole(rows[5])] == ["cc-by-nc"]
    assert whole(rows[7]) == [("mit", k * size, (k + 1) * size) for k in range(40)]
    assert whole(rows[11]) == []


def test_phrases_stand_word_by_word(found):
    rows = {row.doc_id: row for row in found}
    assert [tuple(place) for place in rows[6].phrases] == [(3, "gpl"), (7, "mit")]  # a no-break space is part of a word
    assert [tuple(place) for place in rows[10].phrases] == []
    assert rows[8].n_words == rows[9].n_words == 0 and rows[8].phrases == rows[9].notices == []


def test_repeated_rows_and_rows_without_id_keep_their_own_result(found):
    assert len(found) == len(TEXTS) + 2
    first, again = [row for row in found if row.doc_id == 1]
    assert first == again
    assert [label for row in found if row.doc_id is None for label, *_ in whole(row)] == ["cc-by-nc-sa"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert license_scan.find_licenses(empty).count() == 0


def test_the_query_finds_the_phrases_of_a_plain_search(spark, odd):
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    lower = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
    for row in queries.document_licenses(spark, odd).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id].translate(lower))
        places = [
            (k, label)
            for k in range(len(words))
            for phrase, label in license_scan.PHRASES.items()
            if words[k : k + len(phrase.split())] == phrase.split()
        ]
        labels = {label for _, label in places}
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted(labels)))
        assert (row.first_word, row.last_word) == (places[0][0], places[-1][0]) if places else row.first_word is None
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1
