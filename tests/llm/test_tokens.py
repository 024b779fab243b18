"""Tokenizing and packing against the tokenizers library and exact round trips."""

import unicodedata
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from timebill.llm.lexicon import Lexicon, compile_lexicon
from timebill.llm.packing import pack_documents
from timebill.llm.word_bpe import WordEncoder, encode_words, word_lexicon

TEXTS = [*ODD_TEXTS, "Hello, world! It's 12:30.", "naïve café 東京 Привет", "a<|endoftext|>b <|startoftext|>", "é́ 1234567 don't",
         "line one\nline two\n\n  indented", "Antidisestablishmentarianism " * 40]


def test_lexicon_finds_words_and_nothing_else():
    entries = {w.encode(): [i, i + 1] for i, w in enumerate(["a", "ab", "abs", "tops", "tap", "taps", "top", "é"])}
    lexicon = Lexicon(compile_lexicon(entries))
    assert lexicon.find(entries) == list(entries.values())
    assert lexicon.find([b"", b"t", b"tapss", b"z"]) == [None] * 4
    assert Lexicon(compile_lexicon({})).find([b"a"]) == [None]


@pytest.mark.parametrize("size", [0, 3, 1000])
def test_word_ids_are_those_of_the_library(docs, tokenizer, size):
    definition = tokenizer("word_bpe_49k.json")
    whole = Tokenizer.from_str(definition)
    whole.no_truncation()
    whole.no_padding()
    rows = docs(TEXTS)
    for row in encode_words(rows, definition, word_lexicon(rows, definition, size)).collect():
        ids = whole.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids) == (len(ids), " ".join(map(str, ids)))
        assert row.decoded == whole.decode(ids, skip_special_tokens=False)


def test_characters_that_no_unicode_table_knows(tokenizer):
    definition = tokenizer("word_bpe_49k.json")
    whole, encoder = Tokenizer.from_str(definition), WordEncoder(definition, compile_lexicon({}))
    unknown = [chr(c) for c in range(0xA0, 0x30000) if unicodedata.category(chr(c)) == "Cn"]
    texts = ["ab\u0558cd", *(f"Ab{c}cd 1{c} {c}" for c in unknown[::37])]
    for text, (_, ids, _) in zip(texts, encoder.encode(texts)):
        assert ids == " ".join(map(str, whole.encode(text, add_special_tokens=False).ids)), ascii(text)


def test_pieces_put_together_give_the_ids(docs, tokenizer):
    definition = tokenizer("byte_bpe_50k.json")
    whole = Tokenizer.from_str(definition)
    pieces = pack_documents(docs(TEXTS * 3), definition, max_tokens=256, max_segments=4, with_ids=True).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        documents[p.doc_id].append((p.start, p.ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(TEXTS * 3):
        ids = [t for _, part in sorted(documents[i]) for t in part]
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        parts.sort()
        assert len(parts) <= 4 and sum(n for _, n in parts) <= 256
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]


def test_limit_on_loss_tokens(spark, tokenizer):
    rows = spark.createDataFrame([(i, "say this again " * 5, "yes " * (i % 30)) for i in range(60)], "doc_id long, ask string, text string")
    packed = pack_documents(rows, tokenizer("byte_bpe_50k.json"), max_tokens=128, max_loss_tokens=20, prompt_column="ask")
    assert packed.groupBy("sequence_id").sum("loss_tokens").agg({"sum(loss_tokens)": "max"}).first()[0] <= 20
    assert packed.agg({"length": "sum"}).first()[0] == packed.filter("start = 0").agg({"doc_tokens": "sum"}).first()[0]
