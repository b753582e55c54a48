"""Helpers for small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.sources.frames import create_local_dataframe, table_path

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "  Two   WORDS  ",
    "it's they'll I'M 'quoted' 1234 5.6e7 a_b",
    "tab\tvertical\x0bfeed\x0creturn\r\nend;\r\n next",
    "no  break  em　 wide\u0085 next  line\x1c sep  x",
    "ÉCOLE école ́ İstanbul ΟΔΥΣΣΕΥΣ ß ﬁn",
    "日本語 の 文章 한국어 문장 हिन्दी पाठ 🙂 👩‍👩‍👧 \U0010ffff",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "nul\x00 inside \x00\x00 and ▁ mark▁▁ here",
    " " * 70 + "far" + "=" * 90 + " \n \n",
)


def make_random_text(num_words: int, seed: int) -> str:
    """Generate lines of random words with very few duplicates."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéü", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )
    return "".join(
        word + ("\n" if i % 12 == 0 else " ") for i, word in enumerate(words, 1)
    ).strip()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add constant ``x`` columns for ``column_names`` and for names that need escaping or are likely to collide."""
    return df.withColumns(
        dict.fromkeys(
            ("a.b `c`", "c0", "source", "key", "bytes", *column_names), F.lit("x")
        )
    )


def read_sample_column(data_dir: str, table: str, key: str, column: str) -> dict:
    values_by_column = pq.read_table(
        table_path(data_dir, table), columns=[key, column]
    ).to_pydict()
    return dict(zip(values_by_column[key], values_by_column[column]))


def read_sample_texts(data_dir: str) -> dict[int, str]:
    return read_sample_column(data_dir, "documents", "doc_id", "text")
