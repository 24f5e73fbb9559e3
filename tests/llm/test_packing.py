"""Packing: an exact round trip against the tokenizer itself."""

import os
from array import array

import pytest
from tokenizers import Tokenizer

from marquee.llm.packing import pack_documents, piece_lengths

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def definition():
    with open(PATH, encoding="utf-8") as f:
        return f.read()


def test_piece_lengths_are_powers_of_two_and_sum_up():
    for n in (1, 2, 3, 2047, 2048, 2049, 9999):
        pieces = piece_lengths(n, 2048)
        assert sum(pieces) == n and all(p & (p - 1) == 0 and p <= 2048 for p in pieces)


def test_round_trip(spark, documents, definition):
    texts = ["The cat's hat, the CAT!! sat 12.5 times", "", None, " \n ", "dog's, 'twas ≠ don't ',a —x 漢字 ½ áb x\xa0y",
             "a <|endoftext|> b <|EndOfText|>", "Σας \x1c z\x85y ŉ İ", "word " * 5000, "The cat's hat, the CAT!! sat 12.5 times"]
    rows = pack_documents(documents(texts), definition).collect()
    whole = Tokenizer.from_file(PATH)
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = array("I", b"".join(bytes(r.ids) for r in pieces)).tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert all(r.offset == 0 and r.length & (r.length - 1) == 0 and r.doc_tokens == len(ids) for r in pieces)


def test_odd_tables(spark, documents, definition):
    assert pack_documents(documents([]), definition).count() == 0
    clash = spark.createDataFrame([(None, "a", 7, 8), (1, "a", 7, 8), (1, "a", 7, 8)], "doc_id long, text string, ids int, start int")
    assert sorted(str(r.doc_id) for r in pack_documents(clash, definition).where("start = 0").collect()) == ["1", "1", "None"]
