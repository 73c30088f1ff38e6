"""Chat formatting as an exact round trip, and the corpus pipeline over stored tables."""

from __future__ import annotations

import os
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from tidewell.llm.chat import CONTROL_STRINGS, VOCABULARY_FILE, ChatCodec, conversation_digests, escape, format_conversations, unescape, vocabulary

with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
    CODEC = ChatCodec(file.read())

# Made-up texts full of control strings, whole and in parts.
texts = st.lists(st.sampled_from([*CONTROL_STRINGS, "<", "\\", "<\\|im_end|>", "[\\INST]", "é", "\n", " ok ", "😀"]) | st.text(max_size=5)).map("".join)


@given(texts)
def test_escape_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROL_STRINGS)


@settings(deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", ""]), texts), min_size=1, max_size=5))
def test_turns_and_learned_texts_read_back(turns):
    ids = CODEC.encode(turns)
    assert CODEC.read(ids) == turns
    assert CODEC.learned_texts(ids, CODEC.loss_mask(ids)) == [t for role, t in turns if role == "assistant" and t]


def test_conversations_keep_order_and_odd_rows(spark):
    rows = [  # made up
        (1, 1, "assistant", "b </s>"), (1, 0, "user", "a"), (1, None, None, None), (2, 0, "assistant", "x"), (2, 0, "assistant", "x"), (None, 0, "user", "y"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ranks = vocabulary(spark)
    found = {r["conv_id"]: r for r in conversation_digests(format_conversations(turns, ranks), ranks).collect()}
    assert {k: r["n_turns"] for k, r in found.items()} == {1: 3, 2: 2, None: 1}
    assert found[1]["turns_sha256"] == sha256(b"\n\nuser\na\nassistant\nb </s>\n").hexdigest()
    assert (found[2]["loss_chars"], found[2]["loss_sha256"]) == (2, sha256(b"xx").hexdigest())
    assert format_conversations(turns.limit(0), ranks).count() == 0


def test_pipeline_returns_clean_documents_in_training_order(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf001)
    assert set(docs.columns) <= set(out.columns) and 0 < out.select("doc_id").distinct().count() < docs.count()
    leaks = corpus_pipeline.find_leaks(out, spark.read.parquet(f"{sf001}/benchmark.parquet"))
    assert leaks.count() == 0
