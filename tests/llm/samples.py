"""Synthetic texts and document ids for the tests."""

import random
import string

from marketlens.sources.tables import create_literal_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "a a a a",
    "a b c a b c d\na b c a b c d\n\n \n\na b c a b c d\r\n",
    "  leading and   trailing  \n\n",
    "no\u00a0break\u2003em \u3000 wide\u0085next \u00a0 x\x1cy \x1f z\u2028",
    "Ünïcödé ÉTÉ e\u0301te\u0301 ΟΔΟΣ İstanbul ǅ ß \u212a 東京は晴れ 👩\u200d👩\u200d👧 ²½٣",
    "It's they'RE we'll 'd ''s 1234.5 #*$%&|<> \x00\x7f",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "x" * 3000,
    "ab" * 125 + " " + "ab" * 126 + " " * 700 + "-" * 249,
]

# Column names that operators use internally, and names that need quoting.
CLASHING_NAMES = (
    *(
        "words",
        "windows",
        "row",
        "key",
        "marks",
        "version",
        "cut",
        "digest",
        "bucket",
        "node",
    ),
    *(
        "count",
        "label",
        "task",
        "hashes",
        "bins",
        "copy",
        "records",
        "payload",
        "_salt",
    ),
    *("given:text", "a.b", "c`d"),
)


def generate_prose(seed, n_words):
    """Generate sentences of random words, a few of them frequent and most of them rare."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word_rng = random.Random(int(50_000 ** rng.random()))
        word = "".join(
            word_rng.choices(string.ascii_lowercase, k=word_rng.randint(2, 9))
        )
        is_sentence_start = not words or "." in words[-1]
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        words.append((word.capitalize() if is_sentence_start else word) + separator)
    return "".join(words).rstrip()


def generate_low_quality_text(seed, n_words):
    """Generate prose corrupted in one of four ways, selected by the seed."""
    words = generate_prose(seed, n_words).split()
    return [
        " ".join(word + "###" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[: n_words // 10 + 1] for _ in range(10)),
    ][seed % 4]


def apply_random_edits(text, seed, n_edits):
    """Apply `n_edits` random word substitutions, insertions or deletions to a text."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(n_edits):
        position = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + n_deleted] = [
            f"edit{seed}x{edit_index}"
        ] * n_inserted
    return " ".join(words)


def make_edge_case_documents():
    """Return rows with edge-case and very long texts, extreme and null ids, and duplicate rows and ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, generate_prose(100, 60_000)),
        (-(2**63), generate_prose(101, 70)),
        (2**63 - 1, generate_prose(101, 70)),
        (None, generate_prose(101, 70)),
        (None, None),
        (102, generate_prose(102, 80)),
        (102, generate_prose(102, 80)),
        (102, generate_prose(103, 90)),
    ]


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    return create_literal_table(spark, rows, schema).coalesce(partitions)


def with_clashing_columns(df):
    """Add a column with the constant 7 for each name in CLASHING_NAMES."""
    return df.selectExpr("*", *["7"] * len(CLASHING_NAMES)).toDF(
        *df.columns, *CLASHING_NAMES
    )


def normalise_rows(rows):
    return sorted(map(repr, map(tuple, rows)))
