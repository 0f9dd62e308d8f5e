"""Secret spans and masks against plain Python, on texts with many matches."""

from __future__ import annotations

import random
import re

from salesflow.llm import secret_scan

PATTERNS = (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)


def plain_spans(text: str, ratios: list[float]) -> list[tuple]:
    """(start, kind, stop) of every secret, found one match at a time."""
    base = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            if kind or len(match[1]) >= secret_scan.MIN_ASSIGNED:
                base.append((match.start(), kind, match.end()))
    found = list(base)
    for match in re.finditer(secret_scan.CANDIDATE, text):
        codes = match[0].encode()
        ratio = sum(round(ratios[a * 128 + b], 4) for a, b in zip(codes, codes[1:]))
        apart = all(stop <= match.start() or match.end() <= start for start, _, stop in base)
        if ratio >= max(secret_scan.MIN_RATIO, secret_scan.MIN_RATIO_PER_PAIR * (len(codes) - 1)) and apart:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def plain_mask(text: str, spans: list[tuple]) -> str:
    done, at = "", 0
    for start, _, stop in spans:
        if start >= at:
            done += text[at:start] + secret_scan.MASK
        at = max(at, stop)
    return done + text[at:]


def test_spans_and_masks_equal_a_plain_search(spark):
    rng = random.Random(5)
    # Made-up credentials between words, some of them touching or holding one another.
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    makers = (
        lambda: "password=" + "".join(rng.choices(letters, k=rng.randint(3, 12))),
        lambda: "AKIA" + "".join(rng.choices(letters[26:], k=rng.randint(10, 24))),
        lambda: "".join(rng.choices("0123456789abcdef", k=rng.randint(20, 40))),
        lambda: "".join(rng.choices(letters, k=rng.randint(18, 40))),
        lambda: "token: " + "".join(rng.choices("0123456789abcdef", k=30)),
        lambda: rng.choice(("word", "größe", "\U0001f600", "customer_account_identifier", "\n")),
    )
    texts = ["".join(rng.choice(makers)() + rng.choice((" ", " ", ";", "")) for _ in range(n)) for n in (0, 1, 2, 3, 5, 40, 41, 300, 3000)]
    texts += ["x" * 1024 + " " + makers[2]() * 2, makers[4](), "é" * 5000 + " " + makers[0]()]
    ratios = [1.5 if a != b and (chr(a).isdigit() != chr(b).isdigit() or chr(a).isupper() != chr(b).isupper()) else -0.2 for a in range(128) for b in range(128)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(-1, None)], "doc_id long, text string")
    found = {row.doc_id: [tuple(span) for span in row.secret_spans] for row in secret_scan.find_secrets(docs, ratios).collect()}
    expected = {k: plain_spans(text, ratios) for k, text in enumerate(texts)}
    assert found == expected | {-1: []}
    assert {kind for spans in expected.values() for _, kind, _ in spans} == {0, 1, 2, 3}
    masked = {row.doc_id: row.text for row in secret_scan.mask_secrets(docs, ratios).collect()}
    assert masked == {k: plain_mask(text, expected[k]) for k, text in enumerate(texts)} | {-1: None}
