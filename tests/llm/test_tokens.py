"""Encoding and token counts against the tokenizers library; texts are invented, partly as odd as possible."""

import os
import random

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from vitrine.llm import bpe, token_counts

TEXTS = [None, "", " ", "the thing", "don't  stop\n\n\tnow ", "aaaaaaaaaaaaaaaa", "<|endoftext|>x<|endoftext|>", "éü漢字🙂 123 456",
         "a" * 50_000, "\x00\x1f\x85 　", "= = == ===== -- ------"]


def _reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoder_equals_the_reference_on_random_text():
    reference, encoder, draw = _reference(), bpe.BytePairEncoder(bpe.read_vocabulary()), random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choice("theings  \n'.-=1230éß漢🙂 ") for _ in range(draw.randint(1, 40)))
        want = reference.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == want
        assert encoder.decode(np.array(want)).decode() == text


def test_encode_and_decode_columns(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)] * 2, "doc_id long, text string, token_ids long")
    encoded = bpe.encode(docs, bpe.read_vocabulary())
    want = {i: _reference().encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    assert encoded.columns == ["doc_id", "text", "token_ids"]
    got = encoded.collect()
    assert len(got) == 2 * len(TEXTS) and all(r.token_ids == want[r.doc_id] for r in got)
    back = bpe.decode(encoded, bpe.read_vocabulary()).collect()
    assert all(r.decoded == (r.text or "") for r in back)
    assert bpe.encode(docs.limit(0), bpe.read_vocabulary()).count() == 0


def test_counts_equal_the_reference_unigram_model(spark):
    pieces = token_counts.read_pieces()
    reference = Tokenizer(models.Unigram([("<unk>", min(s for _, s in pieces))] + pieces, 0, False))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    counter, draw = token_counts.PieceCounter(pieces), random.Random(3)
    texts = [t for t in TEXTS if t] + ["".join(draw.choice("theaings  \n'.漢🙂\x07éq") for _ in range(draw.randint(1, 30)))
                                       for _ in range(1500)]
    assert [counter.count(t) for t in texts] == [len(reference.encode(t).ids) for t in texts]
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "the thing")], "doc_id long, text string")
    assert [r.n_tokens for r in token_counts.count_tokens(docs, pieces).orderBy("doc_id").collect()] == [
        0, 0, len(reference.encode("the thing").ids)]


def test_ties_go_to_the_first_and_longest_piece():
    pieces = [("▁ab", -2.0), ("▁a", -1.0), ("b", -1.0), ("▁", -1.0), ("a", -1.0)]
    reference = Tokenizer(models.Unigram([("<unk>", -9.0)] + pieces, 0, False))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    assert token_counts.PieceCounter(pieces).count("ab") == len(reference.encode("ab").ids)
