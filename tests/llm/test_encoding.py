"""Token ids of packed pieces and subword segmentations against plain encoding of whole texts."""

import functools
import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from revlens.llm import packing, subwords
from revlens.llm.pieces import encode_distinct


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(count, length):
    rng = random.Random(8)
    parts = [*"aB1 .,\n\t'?!;:«é\xa0 　\u0085ß日🙂-|<>\r\x0b", "'s", "'ll", "<|endoftext|>", "  ", " word", "\n\n"]
    return ["".join(rng.choices(parts, k=rng.randint(0, length))) for _ in range(count)]


def test_cut_texts_have_the_ids_of_whole_texts():
    path = tokenizer_file("byte_bpe_50k.json")
    texts = odd_texts(40_000, 12)
    found = encode_distinct(texts, packing.starts_token, functools.partial(packing.encode_pieces, path))
    whole = packing._tokenizer(path).encode_batch_fast(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in found] == [e.ids for e in whole]


def test_packed_pieces_hold_the_ids_of_their_documents(spark):
    texts = [*odd_texts(60, 400), "", None, " long text" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), window=64).collect()
    tokenizer = packing._tokenizer(tokenizer_file("byte_bpe_50k.json"))
    taken = {i: 0 for i in range(len(texts))}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, packing.END_ID]
        assert row.start == taken[row.doc_id] and row.doc_tokens == len(ids)
        taken[row.doc_id] += row.length
        part = np.array(ids[row.start : row.start + row.length], dtype="<u4")
        assert row.ids_crc32 == zlib.crc32(part.tobytes())
        if taken[row.doc_id] == len(ids):
            del taken[row.doc_id]
    assert not taken


def test_subwords_have_the_best_score_of_all_segmentations():
    vocabulary = subwords.load_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    scores = {i: s for i, s in vocabulary.pieces.values()}

    def best(word):
        marked = word.replace(" ", subwords.MARK)
        found = [0.0]
        for end in range(1, len(word) + 1):
            bytes_ = found[-1] + vocabulary.byte_score * len(word[end - 1].encode())
            pieces = [found[s] + vocabulary.pieces[marked[s:end]][1] for s in range(end) if marked[s:end] in vocabulary.pieces]
            found.append(max([bytes_, *pieces]))
        return found[-1]

    rng = random.Random(9)
    words = {" " + "".join(rng.choices(["th", "e", "r", "ing", "é", "日", "s", "tion", "x"], k=6)) for _ in range(400)}
    for word, ids in subwords.encode_words(words, vocabulary).items():
        assert abs(sum(scores.get(i, vocabulary.byte_score) for i in ids) - best(word)) < 1e-6


def test_subword_columns_decode_exactly(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    docs = spark.createDataFrame(list(enumerate([*odd_texts(200, 40), None, "", "▁ mark"])), "doc_id long, text string")
    encoded = subwords.encode_documents(docs, model).join(docs, "doc_id")
    rows = encoded.withColumn("back", subwords.decode(F.col("ids"), model)).collect()
    assert len(rows) == 203 and all(r.exact and r.back == (r.text or "") for r in rows)
