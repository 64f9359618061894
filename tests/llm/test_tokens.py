from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import reference_token_ids, tokenizer_path
from tripflow.llm import tokens

TOKENIZER = SimpleNamespace(value=Path(tokenizer_path()).read_text(encoding="utf-8"))
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "\t",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u0301",
        "Σ",
        "İ",
        "'s",
        "`",
        "<|endoftext|>",
        "a",
    ]
)


def encode(texts: list[str]) -> list[list[int]]:
    token_ids, offsets = tokens.encode_documents(
        TOKENIZER, pa.array(texts, pa.string()), end_id=0
    )
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode(texts) == [[*reference_token_ids(text), 0] for text in texts]


def test_encoding_is_correct_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 0)
    for text in ["one two", "two three", ""]:
        assert encode([text]) == [[*reference_token_ids(text), 0]]
