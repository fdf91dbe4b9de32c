"""Small test corpora. All texts are synthetic, including the malformed ones."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.comparing import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two words",
    "12 345 !!! ...",
    "a  b   c \n d\n\ne\r\nf\n",
    "It's THEY'RE don't 'tis a.b,c., d...",
    "Café cafe\u0301 İSTANBUL ΟΔΟΣ ﬁn Straße",
    "no\u00a0break \u2003em\u3000 wide\u0085 next \x1c\x00 nul",
    "日本語のテキスト。 😀👩‍👩‍👧 𝒜𝒷 हिन्दी",
    "a <|endoftext|> b<|startoftext|>c  <|endoftext|><|ENDOFTEXT|>",
    "a" * 1001 + " " + "ab" * 300 + " " + "!" * 77,
    "same line\nsame line\nother\nsame line",
]

_SYLLABLES = "ta ne ri mo lu sa ke vi do pa an er ol is um".split()


def generate_prose(seed: int, words: int = 120, line_words: int = 40) -> str:
    """Generate lines of sentences built from random syllables."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(random_words[start : start + 10]).capitalize() + "."
        for start in range(0, words, 10)
    ]
    step = max(line_words // 10, 1)
    return "\n".join(
        " ".join(sentences[start : start + step])
        for start in range(0, len(sentences), step)
    )


def very_long_text() -> str:
    """Return a text that exceeds the batch size of most operators."""
    return generate_prose(99, words=400_000, line_words=200)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(
        spark, list(enumerate(texts)), "doc_id BIGINT, text STRING"
    ).coalesce(2)


def collect_records(df: DataFrame, order_by: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(order_by).to_pylist()


def read_sample_table(export_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{export_dir}/{name}.parquet").to_pylist()


def tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"set TOKENIZER_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [encoding.ids for encoding in encodings]


def min_reachable_ids(ids: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    component_ids = {node: node for node in ids}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if component_ids[src] != component_ids[dst]:
                component_ids[src] = component_ids[dst] = min(
                    component_ids[src], component_ids[dst]
                )
                changed = True
    return component_ids
