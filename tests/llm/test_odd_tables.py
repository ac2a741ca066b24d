"""Tables that lack what an operator learns from, and texts that name special tokens."""

from __future__ import annotations

import os

import numpy as np
import pytest

from geolens.llm import packing, quality_model, url_filter

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def test_urls_without_accepted_or_rejected_examples(spark):
    schema = "page_id long, url string, path string, score string"
    blocked, open_ = (1, "http://a.net/es/x", "clash", "clash"), (2, "http://b.org/y?q=1", "clash", "clash")
    for rows in ([], [open_], [blocked, open_], [(3, None, None, None), open_]):
        found = url_filter.judge_urls(spark.createDataFrame(rows, schema))
        assert found.columns == ["page_id", "url", "host", "path", "rule", "score", "verdict"]
        assert {r.page_id: r.verdict for r in found.collect()} == {r[0]: "block" if r is blocked else "allow" for r in rows}


def test_nothing_is_dropped_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(k, "text " * k, 0.1) for k in range(40)], "doc_id long, text string, quality_score double")
    for labels in ([], [(k, 1) for k in range(40)]):
        kept = quality_model.drop_rejected(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert sorted(kept.collect()) == sorted(docs.collect())


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_special_tokens_in_texts_are_encoded_as_the_tokenizer_does():
    from tokenizers import Tokenizer

    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json")) as file:
        definition = file.read()
    public, words = Tokenizer.from_str(definition), packing.WordTokenizer(definition)
    for text in ("a <|endoftext|> b", "x<|endoftext|>y é <|ENDOFTEXT|>", "<|startoftext|><|endoftext|>\n\nfoo", "plain"):
        ids = np.frombuffer(words.encode(text.encode()), "<u4").tolist()
        assert ids == public.encode(text, add_special_tokens=False).ids
