import random
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    row_multiset,
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tripflow.llm.language_id import identify_languages, train_language_model
from tripflow.llm.queries import predicted_languages

# Syllables for five synthetic languages. Languages in the same family differ by only two syllables.
SYLLABLES = {
    "north-a": "sk tr ok un gr ik st ork vu zz".split(),
    "north-b": "sk tr ok un gr ik st ork øy pp".split(),
    "south-a": "la mi e ra so le ma ia ção nh".split(),
    "south-b": "la mi e ra so le ma ia ñe dd".split(),
    "isle": "да ны ко ше лю".split(),
}


def generate_sentence(language: str, seed: int, words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(words)
    )


def make_labelled_df(spark, seeds):
    rows = [
        (seed, generate_sentence(language, seed), language)
        for language in SYLLABLES
        for seed in seeds
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_labelled_df(spark, range(200)), sample_size=200)


def test_predicts_language_of_held_out_sample_documents(spark, data_root, sample_dir):
    labels = dict(read_sample_rows(data_root, columns=["doc_id", "lang"]))
    rows = predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.accepted and row.lang_pred == labels[row.doc_id]
        for row in rows
        if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_groups_and_distinguishes_related_languages(model):
    families = sorted(family.languages for family in model.families)
    assert families == [("isle",), ("north-a", "north-b"), ("south-a", "south-b")]
    for language in SYLLABLES:
        assert {
            model.predict(generate_sentence(language, seed))[0]
            for seed in range(1000, 1050)
        } == {language}


def test_accepts_explicit_language_family_mapping(spark):
    model = train_language_model(
        make_labelled_df(spark, range(10)),
        family_of={"north-a": "x", "south-a": "x", "isle": "x"},
    )
    assert sorted(len(family.languages) for family in model.families) == [1, 1, 3]
    assert model.predict(generate_sentence("isle", 99))[0] == "isle"


def test_edge_case_documents(spark, model):
    long_text = generate_sentence("south-b", 0, words=200_000)
    documents = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (None, "ДАНЫ"),
        (None, "ДАНЫ"),
        (4, long_text),
    ]
    assert row_multiset(
        identify_languages(make_documents_df(spark, documents), model),
        "doc_id",
        "lang_pred",
        "accepted",
    ) == {
        (1, "und", False): 1,
        (2, "und", False): 1,
        (3, "und", False): 1,
        (None, "isle", True): 2,
        (4, "south-b", True): 1,
    }
    assert identify_languages(make_documents_df(spark, []), model).count() == 0


def test_low_score_rejects_unknown_script_but_not_mixed_known_languages(spark, model):
    documents = [
        (1, f"{generate_sentence('north-a', 1)} {generate_sentence('south-b', 1)}"),
        (2, "ქართული ანბანი 漢字 かな ελληνικά"),
    ]
    predictions = identify_languages(
        make_documents_df(spark, documents), model, min_score=0.9
    )
    assert row_multiset(predictions.filter("score < 0.9"), "doc_id", "accepted") == {
        (1, True): 1,
        (2, False): 1,
    }


def test_prediction_does_not_truncate_long_text(model):
    assert (
        model.predict(
            f"{generate_sentence('isle', 0, 2000)} {generate_sentence('north-a', 0, 200_000)}"
        )[0]
        == "north-a"
    )


@pytest.mark.parametrize(
    "label, expected", [(None, ("und", 0.0, True)), ("only", ("only", 1.0, True))]
)
def test_training_with_zero_or_one_label(spark, label, expected):
    docs = make_documents_df(spark, [(1, "some words"), (2, None)]).withColumn(
        "lang", F.lit(label)
    )
    predictions = identify_languages(docs, train_language_model(docs))
    assert row_multiset(predictions, "lang_pred", "score", "accepted") == {
        expected: 1,
        ("und", 0.0, False): 1,
    }
