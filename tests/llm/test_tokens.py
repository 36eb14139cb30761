"""Token ids equal those of plain calls of the library, on texts made up for the test."""

import random

import pytest
from tokenizers import Tokenizer

from ironledger.llm.licenses import licences
from ironledger.llm.queries import tokenizer
from ironledger.llm.tokens import Encoder, read_definition

PARTS = [" ", "  ", "   ", "\t", "\n", "\n\n", "\r\n", "\u00a0", "def f():", "return", "1", "0", "100", "Hello", "world,",
         "it's", "é", "日本", "🙂", "<|endoftext|>", "<eos>", "a", "_", "--", "\x1c", "\u200b", "x" * 50]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    definition, rng = read_definition(tokenizer(name)), random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(12))) for _ in range(6000)]
    texts += [" Hello   world", ' def f():\n    return 1', " ", "", " a", "a ", None]
    encoder, library = Encoder(definition), Tokenizer.from_str(definition)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    for again in range(2):  # the second time from memory
        got = encoder.encode(texts)
        wrong = [(t, w) for t, g, w in zip(texts, got, want, strict=True) if g != b"".join(
            i.to_bytes(encoder.dtype.itemsize, "little") for i in w)]
        assert not wrong, (again, wrong[:5])


def test_licence_of_a_repeated_row(spark):
    text = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.\nPermission is hereby granted, free of charge.\nLicensed under the MIT License.")
    docs = spark.createDataFrame([(1, text), (2, text), (2, text)], "doc_id bigint, text string")
    once, twice = (r[1:] for r in licences(docs).orderBy("doc_id").collect())
    assert once == twice
