"""Token counts in chunks against the library's counts of whole texts, on texts made
up for the tests."""

import random

import pytest
import sentencepiece

from pitwall.llm import token_counts
from pitwall.llm.bpe import vocabulary_file

MODEL = vocabulary_file("piece_bpe_32k.model")


def make_texts():
    draw = random.Random(11)
    parts = ["the ", "running", " of", "  ", "\n", "日本語", "é", "ß", "𓀀", "▁", "x", "1234", "</s>", "\x00", " \t", "ation", "中文字符"]
    texts = ["".join(draw.choices(parts, k=n)) for n in (1, 50, 900, 3000, 3000, 9000)]
    texts += ["a" * 5000, " " * 4000, "日" * 3000, "𓀀" * 2000, "ab" * 3000 + " end", "aaaa " * 900]
    texts += [None, "", " ", "▁", texts[3], "x" * 2047, "x" * 2048, "é" * 1024]
    return texts


TEXTS = make_texts()


def test_counts_equal_those_of_whole_texts(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = [(i, t, "own", "own") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[3], (None, "null id", None, None)], "doc_id long, text string, key string, n_tokens string")
    found = token_counts.count_tokens(docs.repartition(3), MODEL, chunk_bytes=1024, overlap_bytes=64).collect()
    want = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in [*enumerate(TEXTS), (3, TEXTS[3]), (None, "null id")]]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(docs.limit(0), MODEL).count() == 0


@pytest.mark.parametrize("text", [TEXTS[5], "word " * 400, "aaaa bbbb" * 200])
def test_no_encoding_joins_what_a_stable_boundary_parts(text):
    model, data = token_counts.splicing_model(MODEL), text.encode()
    for start in range(0, 1500, 97):
        at = model.first_stable(data[start : start + 200])
        if at is not None:
            begins = [x.begin for x in model.library.encode(text, return_type="proto").pieces]
            assert start + at in begins


def test_rows_of_one_letter_have_no_stable_boundary():
    assert token_counts.splicing_model(MODEL).first_stable(b"a" * 500) is None
