"""Encoding against the tokenizers library, and round trips."""

import os
import random

import pytest
from tokenizers import Tokenizer

from haat.llm.tokens import BytePairCodec, encode_documents


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def codec(definition):
    return BytePairCodec(definition)


def texts():
    """Made-up texts: odd spaces, contractions, scripts, special tokens and long runs."""
    rng = random.Random(5)
    bits = [" ", "  ", "\n", " \n", "\t ", " ", "\x1c", "\x85", "a", "the", "'s", "'ll", "é", "ಕನ್ನಡ", "12", "½", "!!", "--",
            "\U0001f600", "‍", "x" * 9, "<|endoftext|>", "<|endof", "Hello", "　", "�"]
    return ["", " ", "a", " a ", *("".join(rng.choices(bits, k=rng.randrange(1, 40))) for _ in range(3000)),
            *("".join(rng.choices(letters, k=3000)) for letters in ("a", "ab", "-=", "the", "\n ", "é", "ACGT", "01", "aeinorst"))]


def test_equals_tokenizers(codec, definition):
    library = Tokenizer.from_str(definition)
    for text in texts():
        packed = codec.encode(text)
        assert memoryview(packed).cast("I").tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert codec.decode(packed) == text


def test_broken_ids_decode_like_the_library(codec, definition):
    library, rng = Tokenizer.from_str(definition), random.Random(6)
    for _ in range(300):
        ids = [rng.randrange(256) for _ in range(20)]
        assert codec.decode(b"".join(i.to_bytes(4, "little") for i in ids)) == library.decode(ids, skip_special_tokens=False)


def test_table(spark, definition):
    docs = spark.createDataFrame([(1, "Hello there"), (1, "Hello there"), (2, None), (None, "")], "doc_id long, text string")
    rows = encode_documents(docs.selectExpr("*", "1 as token_ids"), definition).collect()
    assert sorted((r.doc_id or 0, len(r.token_ids) // 4, r.decoded) for r in rows) == [
        (0, 0, ""), (1, 2, "Hello there"), (1, 2, "Hello there"), (2, 0, "")]
    assert encode_documents(docs.limit(0), definition).count() == 0
