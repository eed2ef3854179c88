"""Small test corpora. All texts, insults and credentials in this folder are synthetic test data."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa

from playgauge.operators.rows import create_literal_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "ÉCOLE École e\u0301cole İstanbul ΟΔΟΣ straße",
    "日本語のテキスト 😀😀 a\u00a0b\u2003c\u0085d \x00 \x1c\ufeff",
    "it's  spaced   out \n\n\n  oddly\u00a0 \u2003 here \r\n",
    "a<|endoftext|>b  <|endoftext|> <|ENDOFTEXT|> <|startoftext|>",
]
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed, num_words, syllables="ta ne ri so lu ka mi do ve pa", vocab_size=400
):
    """Generate text in a synthetic language with a Zipf-like word frequency distribution."""
    vocab_rng = random.Random(syllables)
    text_rng = random.Random(seed)
    vocabulary = [
        "".join(vocab_rng.choices(syllables.split(), k=vocab_rng.randint(1, 4)))
        for _ in range(vocab_size)
    ]
    return " ".join(
        text_rng.choices(
            vocabulary, [1 / (rank + 3) for rank in range(vocab_size)], k=num_words
        )
    )


def lower_ascii(text):
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, ids=None, langs=None):
    ids, langs = ids or range(len(texts)), langs or ["xx"] * len(texts)
    rows = [
        (doc_id, text, lang, "web", text and len(text) or 0)
        for doc_id, text, lang in zip(ids, texts, langs, strict=True)
    ]
    return create_literal_df(spark, rows, SCHEMA).coalesce(2)


def values(docs_df, column):
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            docs_df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def run_reference_sql(sql, folder):
    """Run a SQL query in DuckDB against a folder's ``documents`` and ``benchmark`` tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            path = Path(folder, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))
