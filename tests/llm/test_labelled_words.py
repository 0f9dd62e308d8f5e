"""The language model and its limits use every labelled text; all texts are made up."""

from __future__ import annotations

import numpy as np
import pytest

from salesflow.llm import language


def test_uses_are_summed_over_all_segmentations():
    table = language.PieceTable([b"a", b"ab", b"b"])
    chance = np.array([[0.5, 0.2, 0.3]])
    uses = language.piece_uses(np.frombuffer(b"ab", np.uint8).reshape(1, 2), np.array([7]), np.array([0]), chance, table)
    assert uses[0] == pytest.approx([3, 4, 3])


def test_every_labelled_text_counts(spark):
    rows = [("en", "en", -1.0 - k / 1e4) for k in range(9000)] + [("en", "de", -50.0), (None, "en", -50.0)]
    judged = spark.createDataFrame(rows, "lang string, lang_pred string, fit double")
    median, low = np.percentile([fit for lang, pred, fit in rows if lang == pred], [50, 1])
    assert language.least_fits(judged) == {"en": pytest.approx(min(median - 3 * (median - low), 1.5 * median))}
