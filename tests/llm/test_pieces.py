"""Encoding with spans against the library that the model is made for, on texts made up for the tests."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lakeprep.llm.pieces import Encoder, Normaliser, decoded, encoded

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_tokenizer = pytest.mark.skipif(not os.path.isfile(MODEL), reason="needs the tokenizers in TOKENIZER_DIR")

PARTS = ["hello", "Ünïcödé", " ", "  ", "\n", "\t", "▁", "<s>", "</s>", "<unk>", "<0x0A>", "€", "😀", "ﬁ", "①", "é", "\0", "日本語", "​", "a" * 90, ",", "123", "x"]


def texts(number):
    rng = random.Random(7)
    return ["", " ", "▁", "   a ", "\n\n", *("".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(number))]


@needs_tokenizer
def test_ids_are_the_library_s():
    encoder, library = Encoder(open(MODEL, "rb").read()), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in texts(2000):
        ids, starts, ends = encoder(text.encode())
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True), repr(text)
        assert (starts <= ends).all() and (np.diff(starts) >= 0).all() and ends[-1] == len(text.encode())


@needs_tokenizer
def test_spans_lead_back_to_the_text():
    encoder = Encoder(open(MODEL, "rb").read())
    for text in texts(300):
        data = text.encode()
        ids, starts, ends = (x[1:-1].tolist() for x in encoder(data))
        for i, start, end in zip(ids, starts, ends, strict=True):
            piece = encoder.bare.id_to_piece(i).replace("▁", " ").encode()
            if not encoder.bare.is_byte(i):
                assert piece.strip(b" ") == data[start:end].replace("▁".encode(), b" ").strip(b" ")
        covered = np.zeros(len(data), bool)
        for start, end in zip(starts, ends, strict=True):
            covered[start:end] = True
        assert covered.all()


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
@pytest.mark.parametrize("trim", [True, False])
@pytest.mark.parametrize("add", [True, False])
def test_text_is_normalised_through_the_compiled_map(rule, trim, add):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=add, remove_extra_whitespaces=trim, escape_whitespaces=True)
    own = Normaliser(library.serialized_model_proto())
    for text in texts(500):
        new, starts, ends = own(text.encode())
        assert new.decode() == library.normalize(text), repr(text)
        assert len(starts) == len(ends) == len(new) and (starts <= ends).all()


@needs_tokenizer
def test_encoding_whole_columns(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = [(i, t, "x") for i, t in enumerate([None, "", "one  two", "one  two", "word " * 50_000, "z" * 100_000])]
    found = spark.createDataFrame(rows, "doc_id long, text string, ids string").select("text", encoded(F.col("text"), MODEL, parts=("ids", "ends", "packed", "decoded")).alias("e"))
    found = found.select("text", "e.*").select("*", decoded(F.col("ids"), MODEL).alias("back")).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = library.encode(r["text"] or "", add_bos=True, add_eos=True)
        assert (r["ids"], r["back"], r["ends"][-1]) == (ids, library.decode(ids), len(r["text"] or ""))
        assert np.frombuffer(r["packed"], "<u4").tolist() == ids and r["decoded"] == r["back"]
    assert spark.createDataFrame([], "text string").select(encoded(F.col("text"), MODEL)).count() == 0
