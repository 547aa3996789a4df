"""The language filter on documents of which none names its language."""

from __future__ import annotations

from kioskpulse.llm.language_id import drop_unidentified


def test_unlabelled_texts_stay(spark):
    texts = {1: None, 2: "", 3: "12 34 !", 4: "a plain sentence", 5: "été", 6: "и"}
    docs = spark.createDataFrame([(i, text, None) for i, text in texts.items()], "doc_id long, text string, lang string")
    assert sorted(drop_unidentified(docs).collect()) == [(4, "a plain sentence", None), (5, "été", None), (6, "и", None)]
