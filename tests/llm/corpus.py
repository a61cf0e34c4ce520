"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardsift.sources.literals import create_literal_df

# The operators' internal and output column names, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "_found",
    "text_key",
    "count",
    "label",
    "key",
    "hash",
    "host",
    "score",
    "n_removed",
    "a.b",
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo".split()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 6])))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: range | list[int], tag: object = "") -> str:
    return " ".join(
        f"new{tag}at{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows covering null, empty, blank and huge texts, a very long word, duplicate rows and ids, and a null id."""
    texts = [
        None,
        "",
        " \t\n\v\f\r ",
        "Öne",
        "a\x00 b c 語 😀",
        "x" * 3000,
        generate_text(8000, 140_000),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        *[(first_id + 20, generate_text(8001, 70))] * 2,
        (first_id + 20, generate_text(8002, 60)),
        (None, generate_text(8003, 55)),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a documents DataFrame coalesced to three partitions, with extra columns to test for name collisions."""
    df = create_literal_df(
        spark, rows, f"doc_id long, text string{extra_schema}"
    ).coalesce(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_texts() -> list[str]:
    """Generate texts from special tokens, contractions, all Latin characters, and normalization and casing edge cases."""
    rng = random.Random(0)
    latin = [chr(code_point) for code_point in range(0x250)]
    fragments = [
        *"aZ09 \n'<|>.",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|EndOfText|>",
        "ΑΣ",
        *"İẞ٣½😀",
    ]
    # Combining marks, the angstrom sign, composable Hangul jamo, and wide and invisible spaces.
    fragments += "\u0301\u0338\u212b\u1100\u1161\u11a8\u00a0\u3000\u200b\u200d\ufeff"
    return [
        "".join(rng.choices(pool, k=40))
        for pool in (fragments, latin, latin[:256] + [" "] * 60)
        for _ in range(150)
    ]


LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def make_labelled_corpus(num_docs: int) -> tuple[list[tuple], list[tuple]]:
    """Build documents and labels. Of every eight documents, two are low quality and one contains a made-up insult."""
    rows, labels = [], []
    for doc_id in range(num_docs):
        text = generate_text(7000 + doc_id, 20 + doc_id % 150)
        kind = doc_id % 8
        variants = {
            1: text.replace(" ", "### "),
            2: "buy " * 30 + text,
            3: f"{text} you Zorkhead.",
        }
        rows.append((doc_id, variants.get(kind, text)))
        labels.append((doc_id, int(kind not in (1, 2)), int(kind == 3)))
    return rows, labels
