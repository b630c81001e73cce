"""Test corpus and helpers. All texts, including any names, numbers and insults, are synthetic."""

import random

import pyarrow as pa

from cursus.sources.tables import create_literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Two  words",
    "it's we'll I'M 'tis \n\n x \n y  \n",
    "a  b   c  \n　 d\u0085 e\x1c f\x00 g",
    "été \U0001f600\U0001f600 漢字かな交じり文 ١٢٣ ǅ",
    "<|endoftext|> stays text <|endoftext|>",
    "x" * 70_000,
    " " * 5_000 + "end",
]


def words(n_words: int, seed: object) -> list[str]:
    """Generate seeded nonsense words with skewed frequencies: a few common, most rare."""
    rng = random.Random(str(seed))
    syllables = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_prose(n_words: int, seed: object) -> str:
    return " ".join(words(n_words, seed))


def make_texts_df(spark, texts):
    """Build a ``(doc_id, text)`` DataFrame with sequential ids starting at 0."""
    return create_literal_table(spark, enumerate(texts), "doc_id long, text string")


def make_documents_df(spark, rows):
    """Build a DataFrame with ``DOCUMENT_SCHEMA`` from ``(doc_id, text, source)`` tuples."""
    documents = [
        (i, text, "en", source, text and len(text) or 0) for i, text, source in rows
    ]
    return create_literal_table(spark, documents, DOCUMENT_SCHEMA)


def to_arrow_strings(texts) -> pa.Array:
    return pa.array([text or "" for text in texts], pa.string())


def shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    """Compute reference word shingles. Uses bytes, so lowercasing and splitting are ASCII-only."""
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1))
    return (
        {tuple(tokens[start : start + width]) for start in starts} if tokens else set()
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
