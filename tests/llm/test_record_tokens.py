"""The word-by-word encoder of token records against the ``tokenizers`` library, on made-up texts."""

import os
import random

import pyarrow as pa
from tokenizers import Tokenizer

from reviewlake.llm.token_records import read_tokenizer
from reviewlake.llm.tokens import WordwiseTokenizer

SCRAPS = "KİTABEVİ, İ. İ ß Σ ΑΣ Σ, 's 't 're 'll ' s re a B é ж 漢 1 ½ ! . , ( ſ ŉ 😀 <|endoftext|> <|EndOfText|>".split(" ")
SCRAPS += [" ", "  ", "\n", "\t", " ", "\u0085", "\x00", "́"]


def test_ids_of_random_texts_are_those_of_the_library():
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    rng = random.Random(7)
    ranges = [(32, 0x7F), (32, 0x250), (0x250, 0xD800), (0xE000, 0x110000)]
    texts = ["".join(rng.choices(SCRAPS, k=rng.randint(0, 14))) for _ in range(20_000)]
    texts += ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(12)) for _ in range(20_000)]
    expected = [e.ids for e in Tokenizer.from_str(read_tokenizer()).encode_batch(texts, add_special_tokens=False)]
    ids, bounds = WordwiseTokenizer(read_tokenizer()).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected
