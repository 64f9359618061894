"""Small synthetic corpora for tests."""

import os
import random
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "text_hash row node rank twin count digest file kind start end piece length score kept part key".split()
_DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate ``num_words`` random words from a synthetic vocabulary of ``vocab_size`` words."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocab_size)) for _ in range(num_words))


def _make_word(word_id: int) -> str:
    syllables = ["ka", "lo", "mé", "tur", "i", "shan", "po", "zy"]
    return "".join(syllables[int(digit)] for digit in f"{word_id:o}")


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new, unique words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return null, empty, blank and very long documents, duplicate rows, and duplicate, null or extreme IDs."""
    shared_text = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    return [
        (5, None),
        (3, ""),
        (4, " \t\r\n "),
        (9, shared_text),
        (9, shared_text),
        (9, generate_text(3, 40)),
        (None, shared_text),
        (None, generate_text(4, 40)),
        (-(2**63), "Ünï ÇÖDÉ 😀 \0 nul\u00a0space İ ΑΣ <|endoftext|> `"),
        (2**62, long_text),
        (12, f"{shared_text}\n{long_text}"),
        (13, "x" * 70_000),
        (14, "one"),
        (15, "ONE"),
    ]


def make_documents_table(documents: Iterable[Document]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_DOCUMENTS_SCHEMA.names, row)) for row in documents],
        _DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame with extra columns that conflict with internal column names."""
    return with_conflicting_columns(
        spark.createDataFrame(make_documents_table(documents))
    )


def read_sample_rows(
    data_root: Path,
    table_name: str = "documents",
    columns: Sequence[str] = ("doc_id", "text"),
) -> list[tuple]:
    table = pq.read_table(
        data_root / "sf0.01" / f"{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame and count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def rank(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders IDs ascending with nulls last."""
    return doc_id is None, doc_id or 0


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    """Return the token IDs from encoding the entire text in a single tokenizer call."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
