"""Byte-level encoding against the ``tokenizers`` library, and the transducer against a dictionary.

All texts are made up for the tests.
"""

import os
import random
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reviewlake.llm import byte_pairs
from reviewlake.llm.byte_pairs import ByteLevelTokenizer
from reviewlake.llm.transducer import Transducer, compile_words

SCRAPS = "'s 't 're 've 'll 'm 'd ' s t r e a B é İ ж 漢 1 ½ ! .. ſ 😀 <|endoftext|> <|endof text|>".split(" ")
SCRAPS += [" ", "  ", "\n", "\t", " ", "\u0085", "\x00", "́"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def odd_texts(count, seed=5):
    rng = random.Random(seed)
    points = lambda: chr(rng.choice([rng.randrange(32, 0x250), rng.randrange(1, 0xD800), rng.randrange(0xE000, 0x110000)]))
    mixed = ["".join(rng.choices(SCRAPS, k=rng.randint(0, 14))) for _ in range(count)]
    return mixed + ["".join(points() for _ in range(12)) for _ in range(count // 2)]


def test_ids_and_texts_are_those_of_the_library(definition):
    texts = [*odd_texts(20_000), None, "", "x" * 70_000, "a b " * 40_000]
    library = Tokenizer.from_str(definition)
    expected = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    lexicon = compile_words({word: library.encode(word.decode(), add_special_tokens=False).ids for word in (b" a", b"a", b" b", b"'s", b"  ")})
    for tokenizer in (ByteLevelTokenizer(definition), ByteLevelTokenizer(definition, lexicon)):
        ids, bounds = tokenizer.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected
        assert tokenizer.decode(ids, bounds) == library.decode_batch(expected, skip_special_tokens=False)


def test_long_texts_are_cut_where_a_word_starts(definition, monkeypatch):
    text = " ".join(odd_texts(300) + ["plain words"] * 50)
    tokenizer = ByteLevelTokenizer(definition)
    whole = tokenizer.encode(pa.array(["one", text, "two"]))
    monkeypatch.setattr(byte_pairs, "_PIECE", 60)
    cut = tokenizer.encode(pa.array(["one", text, "two"]))
    assert whole[0].tolist() == cut[0].tolist() and whole[1].tolist() == cut[1].tolist()


def test_half_characters_decode_as_by_the_library(definition):
    ids = Tokenizer.from_str(definition).encode("漢😀é", add_special_tokens=False).ids
    runs = [ids[:k] for k in range(len(ids) + 1)] + [ids[k:] for k in range(len(ids))]
    bounds = np.cumsum([0] + [len(r) for r in runs])
    texts = ByteLevelTokenizer(definition).decode(np.array([i for r in runs for i in r]), bounds)
    assert texts == Tokenizer.from_str(definition).decode_batch(runs, skip_special_tokens=False)


def test_transducer_finds_its_words_only():
    rng = random.Random(3)
    words = {bytes(rng.choices(b"ab\x00\xff", k=rng.randint(1, 7))): [rng.randrange(99) for _ in range(rng.randrange(4))] for _ in range(900)}
    path = f"{tempfile.mkdtemp()}/words.bin"
    compile_words(words).save(path)
    made = Transducer.load(path)
    tried = [*words, *(w + b"a" for w in words), *(w[:-1] for w in words), b""]
    ends = np.cumsum([len(w) for w in tried])
    places = made.places(np.frombuffer(b"".join(tried), np.uint8), ends - [len(w) for w in tried], ends)
    found = [made.values[made.first[p] : made.first[p + 1]].tolist() if p >= 0 else None for p in places]
    assert found == [words.get(w) for w in tried]
    plurals = compile_words({stem + end: [1] for stem in (b"cat", b"dog", b"hen") for end in (b"", b"s")})
    assert len(plurals.base) == 9  # endings are shared: a trie would have 13 states
    assert compile_words({}).places(np.frombuffer(b"a", np.uint8), np.array([0]), np.array([1])).tolist() == [-1]


def test_encoding_and_decoding_tables(spark, definition):
    texts = [*odd_texts(200), "same", "same", None, "", "word " * 30_000]
    rows = [(None if i % 9 == 0 else i % 50, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id int, text string, ids string, key int").repartition(3)
    lexicon = byte_pairs.build_lexicon(docs, definition, size=20)
    found = byte_pairs.decode_texts(byte_pairs.encode_texts(docs, "id", definition, lexicon), definition)
    library = Tokenizer.from_str(definition)
    ids = lambda t: np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes()
    assert sorted(repr((r[0], bytes(r[1]), r[2])) for r in found.collect()) == sorted(repr((r[0], ids(r[1]), r[1] or "")) for r in rows)
    none = docs.limit(0)
    assert byte_pairs.encode_texts(none, "id", definition, byte_pairs.build_lexicon(none, definition)).count() == 0
