"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from hoopmill.runtime import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": ["th", "er", "ing", "wh", "ly", "sh", "ea", "and"],
    "fr": ["eau", "oi", "é", "ment", "que", "aux", "è", "ier"],
    "de": ["sch", "ung", "keit", "ü", "tz", "ein", "ß", "pf"],
    "es": ["ción", "ñ", "ado", "ll", "os", "í", "rr", "ez"],
    "ru": ["ов", "ст", "ни", "ая", "ть", "ко", "ый", "пр"],
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate words from random syllables; different seeds share almost no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng.getrandbits(32), 1) + "x"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from strings or tuples starting with ``(doc_id, text)``."""
    tuples = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    records = [dict(zip(("doc_id", "text", "lang", "source"), row)) for row in tuples]
    for record in records:
        record["n_chars"] = None if record["text"] is None else len(record["text"])
    return create_small_df(spark, records, DOCUMENTS_SCHEMA)


def with_clashing_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns of an unexpected type whose names collide with an operator's own columns."""
    return docs.withColumns({name: array(lit("mine")) for name in names})


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
