"""Small synthetic corpora and helpers for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string"

# Syllables and stop words of three synthetic languages.
LANGUAGES = {
    "aa": ("th er an in on ou st ing ed ly".split(), "the of and to a is it".split()),
    "bb": (
        "sch ung ei ü tz ach keit pf ge ä".split(),
        "der die und zu von mit im".split(),
    ),
    "cc": ("ка ло ми ру не за по ст ов ый".split(), "и в не на что он с".split()),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "ONE",
    "two  words",
    "\x00 \xa0\u2003",
    "É é 😀 漢字",
    "12 34 ...",
    "\n\n\n",
]

# Column names the operators use internally, added to test inputs to expose name collisions.
_CLASHING_COLUMNS = (
    "key row lines removed words size count node bucket component kept score copies copy place shard pool draw "
    "weight hash first last content original payload fingerprint group_size _salt _slice carried spans vector"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    syllables, stop_words = LANGUAGES[lang]
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 5)))
        )
        for _ in range(num_words)
    ]
    return " ".join(word + "." if rng.random() < 0.08 else word for word in words)


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words of `text` with random tokens."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in _CLASHING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build documents from `(doc_id, text[, lang[, source]])` tuples, adding columns that clash with internal names."""
    return with_clashing_columns(
        spark.createDataFrame(
            [(*row, None, None)[:4] for row in rows], DOCUMENT_COLUMNS
        )
    )


def connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def has_python_operator(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
