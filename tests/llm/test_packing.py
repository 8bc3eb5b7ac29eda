"""Packing: exact round trip of the tokens and the laws of the sequences."""

import os
import zlib

import numpy as np
from corpus_tables import documents
from tokenizers import Tokenizer

from shoplake.llm.packing import Encoder, OpenSequences, pack_documents


def test_pieces_hold_all_tokens_without_gaps(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    packed = pack_documents(docs, with_ids=True).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    for doc_id, pieces in packed.groupby("doc_id"):
        pieces = pieces.sort_values("piece")
        assert [*np.concatenate([*pieces.ids])] == want.pop(doc_id)
        assert [*pieces.start] == [0, *np.cumsum(pieces.length)[:-1]]
        assert len(pieces) == 1 or (pieces.length[1:] == 2048).all()
    assert not want
    assert all(zlib.crc32(np.asarray(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in packed.itertuples())
    for _, sequence in packed.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert [*sequence.offset] == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 2048
    assert packed.sequence_id.nunique() <= 1.15 * packed.length.sum() / 2048


def test_the_special_token_in_a_text_has_its_own_id(spark):
    # Made-up texts.
    texts = ["One.  <|endoftext|>  two", "<|endoftext|><|endoftext|>\n", "<|ENDOFTEXT|> <|endoftext"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = pack_documents(documents(spark, [*enumerate(texts)]), with_ids=True).collect()
    assert {r.doc_id: r.ids for r in packed} == {
        i: [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for i, text in enumerate(texts)
    }
    assert sum(r.ids.count(50256) for r in packed) == 3


def test_texts_of_any_shape_have_the_ids_of_the_tokenizer_file():
    # Made-up texts with long white space and other long runs.
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        encode = Encoder(file.read())
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [" " * 2_000_000, "\n" * 2_000_000 + "end", "a" * 300_000, "!" * 300_000, "7" * 300_000, "\x1c" * 2000 + "x"]
    for space in (" ", "\n", "\t ", "\r\n", "\u3000", "\xa0 "):
        for n in (499, 500, 501, 1000):
            for after in ("", "word", "!", "5", "'s", "<|endoftext|>", "\x1c"):
                texts.append(f"one{space * n}{after}{space * n} two")
    for text in texts:
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids, (text[:20], len(text))


def test_the_fullest_sequence_closes_first():
    bins = OpenSequences(10, 2)
    assert [bins.place(n) for n in (7, 6, 4, 8, 2)] == [(0, 0), (1, 0), (1, 6), (2, 0), (2, 8)]
    bins = OpenSequences(10, 1)
    assert [bins.place(n) for n in (7, 6, 3)] == [(0, 0), (1, 0), (1, 6)]


def test_odd_rows(spark):
    docs = documents(spark, [(1, None), (1, ""), (None, "a"), (3, "word " * 30_000)])
    assert sorted(r.length for r in pack_documents(docs).where("doc_id = 1").collect()) == [1, 1]
    assert pack_documents(docs).where("doc_id = 3").agg({"length": "sum"}).head()[0] > 30_000
    assert pack_documents(docs.where("doc_id > 9")).count() == 0
