"""Small synthetic corpora for tests."""

import os
import random
import re
import string
import sys
import unicodedata

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def generate_text(seed, num_words, vocabulary=5000):
    """Generate text from synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("ba de fi go ku la me ni po ru".split()[int(digit)] for digit in str(n))
        for n in word_ids
    )


def generate_fuzz_texts(count, extra_fragments=()):
    """Generate texts from fragments that tokenizers often disagree on: whitespace, special tokens, rare characters."""
    fragments = [
        *"a b e in the The tion ing x xx == -- . , ' 's 'll 7 42 é ß ö 保 险 🙂".split(),
        *"<s> </s> <unk> <0x41> <|endoftext|>".split(),
        *" \n\t\r\x00\x1c\x7f\x85\xa0\u0301\u1680\u2003\u2028\u3000\ufeff\ufffd\U0010ffff",
        *(" " * width for width in (1, 1, 1, 1, 2, 3, 7, 17)),
        *extra_fragments,
    ]
    rng = random.Random(count)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(count)]


def generate_rare_character_texts():
    """Generate a text for each separator, control and format character and a sample of others, next to spaces."""
    char_categories = (
        (chr(code_point), unicodedata.category(chr(code_point)))
        for code_point in range(sys.maxunicode + 1)
    )
    rare_chars = (
        c
        for c, category in char_categories
        if category in ("Zs", "Zl", "Zp", "Cc", "Cf")
        or (ord(c) % 499 == 0 and category != "Cs")
    )
    return [f"{c}a{c} b {c} {c}{c}  's{c}'s 1{c}" for c in rare_chars]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (4, "One"),
    (None, "a row without an id"),
    (-(2**63), "İstanbul STRAẞE ΟΔΟΣ é 保险  x \x00 \x1c🙂 it's 3.14"),
    (2**63 - 1, generate_text("long", 30_000)),
    (5, "x" * 20_000),
]


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) tuples, or from plain texts with IDs assigned from 0."""
    return make_df(
        spark,
        [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(docs, *extra_names):
    """Add columns whose names collide with the operators' internal columns, plus one that needs quoting."""
    default_names = ("row", "id", "count", "draw", "weight", "size", "odd.name")
    return docs.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in dict.fromkeys([*default_names, *extra_names])
        ),
    )


def collect_sorted_rows(df, *columns):
    """Collect ``columns`` as tuples in a deterministic order, independent of Spark's row order."""
    return sort_rows(
        tuple(row[name] for name in columns) for row in df.toArrow().to_pylist()
    )


def sort_rows(rows):
    return sorted(rows, key=repr)
