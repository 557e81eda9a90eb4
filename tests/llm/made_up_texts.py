"""Small synthetic test corpora. All words, addresses and numbers are fictitious."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka ki ku ta to na mi ro shi en".split(),
    "bb": "sch ung ber keit ge zu pf äu en ta".split(),
    "cc": "ción la os ñe rr que do ía en ro".split(),
}

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "id",
        "key",
        "keys",
        "serial",
        "lane",
        "position",
        "digest",
        "stays",
        "text_hash",
        "group",
        "count",
    ),
    *(
        "size",
        "shard",
        "value0",
        "total",
        "part",
        "Length",
        "n_words",
        "KEPT",
        "score",
        "spans",
        "n_tokens",
        "sketch",
    ),
    *("_key0", "_salt", "_slot", "_value", "a.b"),
)


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions) -> str:
    """Replace the words at the given positions with suffixed variants."""
    return " ".join(
        f"{word}x{i}" if i in positions else word for i, word in enumerate(text.split())
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "12 34 !?",
    "\ufeffÉcole\u00a0d'été \u2028 日本語のテキスト、です。 "
    "\U0001f600\U0001f600 e\u0301 ▁marker▁ \x00 \x85 \x1c end ",
    "  two  spaces\n\nand\r\n\r\nlines \n lines \n",
    "same line\nsame line\nsame  line\n\n\nsame line",
    "a" * 20_000,
    generate_text(0, 30_000),
    *[generate_text(1, 80)] * 2,
)


def make_documents(spark, texts, ids=None, langs=None) -> DataFrame:
    texts = list(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(["aa"] * len(texts) if langs is None else langs, pa.string()),
        "source": pa.array(
            [None if i % 3 == 0 else f"s{i % 5}" for i in range(len(texts))],
            pa.string(),
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def make_edge_case_documents(spark) -> DataFrame:
    """Create documents from the edge-case texts, followed by two rows with null IDs and two identical rows."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 60),
        None,
        generate_text(3, 70),
        generate_text(3, 70),
    ]
    langs = [("aa", None, "aa")[i % 3] for i in range(len(texts) - 2)] + ["aa", "aa"]
    df = make_documents(
        spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, None, 99, 99], langs
    )
    return df.withColumn("source", F.when(F.col("doc_id") != 99, F.col("source")))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def assert_only_results_replace_columns(
    result_df: DataFrame, replaced_columns=()
) -> None:
    row = result_df.first().asDict()
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert {
        name for name in CONFLICTING_COLUMN_NAMES if row.get(name) != "mine"
    } == set(replaced_columns)
