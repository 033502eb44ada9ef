"""Small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from lakeferry.llm.recipe import SCHEMAS
from tests.helpers import arrow_table, table

SYLLABLES = "ka lo mi ren tu sa vel or in e da pho qui est zu ñe öl".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "  three  spaced\twords\n",
    "THREE spaced WORDS",
    "nul\x00inside and\x1cseparators\x85that\xa0are not ASCII space",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul é ́ 日本語のテキスト 🙂🙃 \U0010fffd �",
    "<s> special </s> <unk> <0x41> <|endoftext|>strings<|startoftext|> ▁marks▁▁",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "#*$%&|<> 12345 it's",
    "a" * 5000,
    " " * 3000 + "x",
    "echo " * 400,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key size score label rate seed copy nth shard slot rank position content metadata"
    " fingerprint part id kept original page payload _key draws cuts best prefix phrase"
).split()


def generate_text(seed, num_words):
    """Generate multiline text made of sentences of synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    )


def junk(seed, num_words):
    """Generate low-quality text, corrupted in one of two ways depending on the seed."""
    words = generate_text(seed, num_words).split()
    return " ".join(word + "$$$" if seed % 2 else word.upper() + "!!" for word in words)


def documents(spark, texts):
    """Build a documents DataFrame from texts (IDs start at 0) or ``(doc_id, text)`` pairs."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [{"doc_id": doc_id, "text": text, "source": "web"} for doc_id, text in pairs]
    return table(spark, SCHEMAS["documents"], rows)


def with_conflicting_columns(df):
    extra_cols = (
        lit("extra").alias(name)
        for name in [*CONFLICTING_COLUMNS, "a.b"]
        if name not in df.columns
    )
    return df.select("*", *extra_cols)


def make_edge_case_tables():
    rng = random.Random(1)
    long_text = generate_text(0, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " more",
        *[generate_text(1, 60)] * 5,
    ]
    texts += [generate_text(seed, rng.randint(25, 300)) for seed in range(2, 150)]
    quality_labels = [1] * len(texts) + [0] * 40
    texts += [junk(seed, rng.randint(25, 300)) for seed in range(40)]
    sources = [None, "", "Web", "web", "web", "web", "￿", "🙂"]
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(60)]
    vectors += [None, [], [None] * 64, [float("nan")] * 64, [1.0], *[vectors[0]] * 15]
    urls = [
        None,
        "",
        "https://a.example/x?y#z",
        "http://b.example/ü b\r\nWARC-Type: fake",
        "//[",
    ]
    return {
        "documents": [
            (i - 3, text, rng.choice([None, "en"]), rng.choice(sources), None)
            for i, text in enumerate(texts)
        ],
        "labels": [
            (i - 3, None if i % 10 == 0 else label, None if i % 14 == 0 else 1 - label)
            for i, label in enumerate(quality_labels)
            if i % 3 and i > len(EDGE_CASE_TEXTS)
        ],
        "pages": [
            (40 - i, rng.choice(urls), html)
            for i, html in enumerate([*texts[:50], "\r\n\r\nWARC/1.1\r\n", None])
        ],
        "conversations": [
            (
                i // 5,
                rng.choice([None, i, i]),
                rng.choice([None, "user", "assistant"]),
                text,
            )
            for i, text in enumerate(texts)
        ],
        "embeddings": [(50 * i, vector) for i, vector in enumerate(vectors)],
    }


def write_corpus(folder, tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(corpus_dir, name):
    return pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()
