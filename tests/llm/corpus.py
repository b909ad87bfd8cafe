"""Text corpus helpers for the tests. All words and texts are synthetic."""

import os
import re
from itertools import product
from random import Random

import tokenizers

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ka lo mi ru se ta vo ne pi du gé zü or an el is".split()
WORDS = [
    "".join(syllables)
    for length in (2, 3)
    for syllables in product(_SYLLABLES, repeat=length)
]

# Null, empty, whitespace-only, single-word, duplicate and special-character texts, plus null and duplicate IDs.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "Solo"),
    (9005, "solo"),
    (9006, "twice the same row"),
    (9006, "twice the same row"),
    (None, "a text without an id"),
    (
        9007,
        "ÄÖ İ ΟΔΟΣ e\u0301 J\u030c 漢字かな 😀😀 no\u00a0break \x00 it's 1234... <|endoftext|>x <|ENDOFTEXT|>",
    ),
]


def generate_text(rng: Random, n_words: int, vocabulary: list[str] = WORDS) -> str:
    return " ".join(rng.choices(vocabulary, k=n_words))


def replace_random_words(rng: Random, text: str, n_words: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_words):
        words[i] = rng.choice(WORDS)
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def get_reference_token_ids(
    texts: list[str | None], tokenizer_file: str = "word_bpe_49k.json"
) -> list[list[int]]:
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
