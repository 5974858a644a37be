import os
import random
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from obsync.llm.queries import token_counts
from obsync.llm.token_counts import Encoder, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_rows

# Special-token strings are included as synthetic document text.
TEXT_FRAGMENTS = [
    *"     \n\t.'sA9é字😀▁ \u0085 　́",
    "the",
    "'ll",
    "<|endoftext|>",
    "<s>",
]


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def load_reference_token_counter(path: Path) -> Callable[[str], int]:
    if path.suffix == ".model":
        processor = SentencePieceProcessor(model_file=str(path))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_split_text_token_counts_match_reference_tokenizer(spark, name):
    rng = random.Random(name)
    path = tokenizer_file(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30)))
            for _ in range(3000)
        ),
    ]
    rows = [*enumerate(texts), (None, "a b"), (None, "a b")]
    reference_counter = load_reference_token_counter(path)
    counts_df = count_tokens(documents(spark, rows), name, batch_bytes=20_000)
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in rows
    ]
    assert Counter(
        collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens")
    ) == Counter(expected)
    assert Encoder(name, path.read_bytes()).space_to_keep() is not None


def test_texts_are_not_split_or_truncated_for_tokenizer_with_multiword_tokens(
    spark, tmp_path
):
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    tokenizer.add_tokens(["river bank"])
    tokenizer.enable_truncation(2)
    tokenizer.save(str(path := tmp_path / "phrases.json"))
    text = "the river bank is a river bank"
    assert collect_sorted_rows(
        count_tokens(documents(spark, [(1, text)]), str(path)), "n_tokens"
    ) == [(load_reference_token_counter(path)(text),)]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_long_texts_without_spaces_are_chunked_with_unchanged_token_counts(name):
    rng = random.Random(name)
    path = tokenizer_file(name)
    encoder = Encoder(name, path.read_bytes())
    reference_counter = load_reference_token_counter(path)
    alphabets = [
        "山川水火木金日月" * 4 + "\n",
        "山川水火，。",
        "abcXYZ019+/=",
        '{"a":1,}\t\n',
        TEXT_FRAGMENTS,
    ]
    texts = ["".join(rng.choices(alphabet, k=20_000)) for alphabet in alphabets]
    assert all(len([*encoder.cuts(text, 100)]) > 100 for text in texts)
    texts += [
        "x" * 5000,
        " " * 5000,
        "1" * 5000,
        "ab" * 2500,
        "a\n" * 2500,
        "字" * 5000,
        "",
        "short",
    ]
    assert encoder.lengths(texts, limit=100) == [*map(reference_counter, texts)]


def test_flags_documents_over_512_tokens(spark, tmp_path):
    docs_table = pa.table({"doc_id": [1, 2, 3], "text": [" a" * 512, " a" * 513, None]})
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    actual = collect_sorted_rows(token_counts(spark, str(tmp_path)))
    assert actual == [(1, 1024, 512, False), (2, 1026, 513, True), (3, 0, 0, False)]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), "piece_bpe_32k.model").collect() == []
