import numpy as np
import pytest

from obsync.llm.language_id import LanguageProfiles, sum_trigram_vectors
from obsync.llm.words import GOLDEN_GAMMA, mix64
from tests.llm.corpus import documents, prose
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The first two share an alphabet and differ only in letter order.
LEXICONS = {
    "forward": prose(1, 60),
    "backward": [word[::-1] for word in prose(1, 60)],
    "greek": prose(2, 60, "αβγδεζηθ"),
    "han": prose(3, 60, "山川水火木金"),
}


def generate_text(language: str, seed: int, length: int = 15) -> str:
    return " ".join(np.random.default_rng(seed).choice(LEXICONS[language], length))


@pytest.fixture(scope="module")
def profiles(spark) -> LanguageProfiles:
    rows = [
        (n, generate_text(language, n), language)
        for language in LEXICONS
        for n in range(30)
    ]
    edge_case_rows = [
        (None, None, "forward"),
        (1, "unlabelled", None),
        (2, "123", "digits"),
        rows[0],
    ]
    return LanguageProfiles.fit(documents(spark, rows + edge_case_rows, SCHEMA))


def test_identifies_language_of_unseen_texts_case_insensitively(spark, profiles):
    rows = [
        (n, generate_text(language, n).upper(), language)
        for language in LEXICONS
        for n in range(100, 150)
    ]
    predictions = collect_sorted_rows(
        profiles.identify(documents(spark, rows, SCHEMA)), "lang", "lang_pred", "score"
    )
    assert profiles.languages == tuple(sorted(LEXICONS)) and len(predictions) == len(
        rows
    )
    assert all(
        predicted == language and 0.2 < score <= 1
        for language, predicted, score in predictions
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, profiles
):
    texts = [
        None,
        "",
        "12 😀 ²\x00",
        generate_text("greek", 0, 3000) + " " + generate_text("forward", 0, 60_000),
    ]
    predictions_df = profiles.identify(
        documents(spark, [*enumerate(texts), (None, None), (None, None)])
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    ] == [
        *[("und", 0.0)] * 5,
        ("forward", pytest.approx(0.9, abs=0.1)),
    ]


def test_text_vector_is_sum_of_nearly_orthogonal_trigram_vectors():
    a, b, ab, ba, combined = sum_trigram_vectors(
        [b"a", b"b", b"ab", b"ba", b"A, b a"], np.arange(5), 4096
    )
    assert set(a) == {-1, 1} and np.array_equal(combined, 2 * a + b)
    assert abs(a @ b) / 4096 < 0.06 and abs(ab @ ba) / (2 * 4096) < 0.06


def test_chunking_long_text_does_not_change_its_vector():
    short_vector, long_vector = sum_trigram_vectors(
        [b"ab cd ", b"ab cd " * 600_000], np.arange(2), 64
    )
    assert np.array_equal(long_vector, 600_000 * short_vector)


def vector_by_hand(text: str, dimensions: int = 2048) -> np.ndarray:
    def encode_char(character: str) -> np.ndarray:
        random_words = mix64(
            (ord(character) << 32 | np.arange(dimensions // 64, dtype=np.uint64))
            * GOLDEN_GAMMA
        )
        return 1 - 2 * np.unpackbits(random_words.view(np.uint8)).astype(int)

    total = np.zeros(dimensions)
    for word in "".join(
        character.lower() if character.isalpha() else " " for character in text
    ).split():
        for first, middle, last in zip(f" {word}", word, f"{word[1:]} "):
            total += (
                np.roll(encode_char(first), 128)
                * np.roll(encode_char(middle), 64)
                * encode_char(last)
            )
    return total


def test_cosine_scores_match_per_trigram_reference_implementation(spark):
    training_rows = [
        (n, generate_text(language, n, 6), language)
        for language in LEXICONS
        for n in range(3)
    ]
    texts = [
        generate_text("greek", 9, 4).upper() + "1a",
        generate_text("han", 9, 900).replace(" ", ""),
        generate_text("backward", 9, 3),
    ]
    prototypes = {
        lang: sum(
            vector_by_hand(text) for _, text, label in training_rows if label == lang
        )
        for lang in LEXICONS
    }
    expected = [
        max(
            (
                vector @ prototype / np.linalg.norm(vector) / np.linalg.norm(prototype),
                lang,
            )
            for lang, prototype in prototypes.items()
        )
        for vector in map(vector_by_hand, texts)
    ]
    predictions_df = LanguageProfiles.fit(
        documents(spark, training_rows, SCHEMA)
    ).identify(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(predictions_df, "doc_id", "score", "lang_pred") == [
        (n, pytest.approx(cosine), lang) for n, (cosine, lang) in enumerate(expected)
    ]


def test_ties_between_languages_are_broken_alphabetically(spark):
    docs = documents(
        spark,
        [(1, "same text", "b"), (2, "same text", "a"), (3, "same text", "c")],
        SCHEMA,
    )
    assert (
        collect_sorted_rows(LanguageProfiles.fit(docs).identify(docs), "lang_pred")
        == [("a",)] * 3
    )


def test_empty_training_set_predicts_undetermined(spark):
    profiles = LanguageProfiles.fit(documents(spark, [], SCHEMA))
    assert collect_sorted_rows(
        profiles.identify(documents(spark, [(1, "abc")])), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert profiles.identify(documents(spark, [])).collect() == []
