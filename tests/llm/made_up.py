"""Synthetic test documents and reference implementations of shared steps."""

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotwise.sources.tables import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Synthetic edge cases: null and empty text, whitespace, Unicode and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  two\twords \r\n",
    "it's  isn't 'll\n\n  x\x0b\x0cy \x1c z\x00",
    "no  break  em　\nwide\u0085 next   line  end",
    "Grüße, ÉCOLE İstanbul ß 日本語 の 文章 😀 👩‍💻 é",
    "a <|endoftext|> b  <|endoftext|><|endoftext|>c <|endoftext",
    "# * $ % & | < > 12 345,6",
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row row_hash node size copies kept digest component component_id n_words n_tokens start "
    "length offset ids target taken line words removed given wanted group x task place col pos "
    "payload original record_id n_links cell distance least"
).split()


def random_text(seed: int, num_words: int, words_per_line: int = 0) -> str:
    """Generate random lowercase words. Texts from different seeds share almost no word 5-grams."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "be",
        "co",
        "dis",
        "er",
        "fu",
        "gra",
        "hi",
        "lo",
        "mun",
        "ot",
        "pre",
        "ré",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    step = words_per_line or max(num_words, 1)
    return "\n".join(" ".join(words[i : i + step]) for i in range(0, num_words, step))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"q{rng.randrange(10**4)}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` tuples with optional ``lang`` and ``source``."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_small_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_counts(data_dir: str) -> dict[int, int]:
    return {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_table_rows(data_dir, "documents")
    }


def least_reachable(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
