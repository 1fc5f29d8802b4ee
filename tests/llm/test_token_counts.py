import json
import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.comparing import sorted_rows, rows_of
from tests.llm.corpora import (
    plan_of,
    generate_text,
    read_parquet_rows,
    create_text_df,
    with_conflicting_columns,
)
from tillbook.llm.queries import document_tokens
from tillbook.llm.token_counts import (
    SentencePieceCounter,
    TokenCounter,
    count_tokens,
    whole_pieces,
    whole_tokens,
)

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
TEXTS = [
    None,
    "",
    "It's   they'RE\t\t here  \n\n",
    "It's   they'RE\t\t here  \n\n",
    "<|endoftext|> a <|endoftext|><|endoftext|>  <|endoftext|",
    "naïve 漢字 👩‍👩‍👧 ÿÿ \u00a0\u2028\u0085\x1c\x1f\0 ½²٣",
    # Recently added Unicode letters that some regex engines do not recognize.
    "a\U00011380b \U00010d4a\U000323b0 \ua7ce's",
    "z" * 20_000,
    generate_text(1, 50_000),
]


def read_tokenizer_definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_token_count(tokenizer: Tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_definition(BYTE_LEVEL))


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(
        read_tokenizer_definition(BYTE_LEVEL),
        whole_tokens(read_tokenizer_definition(BYTE_LEVEL)),
    )


@pytest.mark.parametrize("name", [BYTE_LEVEL, "word_bpe_49k.json"])
def test_counts_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    counts_df = count_tokens(create_text_df(spark, enumerate(TEXTS)), name).orderBy(
        "doc_id"
    )
    expected = [reference_token_count(tokenizer, text) for text in TEXTS]
    assert [row.n_tokens for row in counts_df.collect()] == expected


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.text(max_size=4) | st.sampled_from([" ", "\n", "'s", " the", "12"])))
def test_counts_match_reference_for_arbitrary_text(library, counter, parts):
    text = "".join(parts)
    assert counter.count(text) == reference_token_count(library, text)


@pytest.fixture(scope="module")
def piece_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], PIECES).read_bytes()


def test_sentencepiece_counts_match_reference_tokenizer(spark, piece_model):
    texts = [*TEXTS, "<s> a</s><unk> <0x41>", " ", "▁a▁ ▁b" + " " * 100_000]
    counts_df = count_tokens(create_text_df(spark, enumerate(texts)), PIECES).orderBy(
        "doc_id"
    )
    encode = SentencePieceProcessor(model_proto=piece_model).encode
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(encode(t or "")) for t in texts
    ]


def test_sentencepiece_per_word_counts_match_full_text_encoding(piece_model):
    count = SentencePieceCounter(piece_model, whole_pieces(piece_model)).count
    encode = SentencePieceProcessor(model_proto=piece_model).encode

    @settings(deadline=None, database=None, max_examples=500)
    @given(
        st.lists(
            st.text(max_size=4) | st.sampled_from([" ", "   ", "▁", "\n", " the", "12"])
        )
    )
    def assert_counts_match(parts):
        assert count("".join(parts)) == len(encode("".join(parts)))

    assert_counts_match()


def test_rejects_model_with_multi_word_piece(piece_model):
    # Append a synthetic vocabulary entry in the model's protobuf wire format.
    with pytest.raises(ValueError, match="within words"):
        whole_pieces(piece_model + b"\x0a\x0a\x0a\x08" + "of▁the".encode())


def test_whole_tokens_excludes_entries_unreachable_by_merges():
    vocabulary = {
        token: n for n, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    definition = Tokenizer(
        models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")])
    ).to_str()
    assert whole_tokens(definition) == vocabulary.keys() - {"abc"}
    assert TokenCounter(definition, whole_tokens(definition)).count("abc") == 2


def test_rejects_tokenizer_with_bpe_dropout():
    definition = json.loads(read_tokenizer_definition(BYTE_LEVEL))
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        whole_tokens(json.dumps(definition))


def test_handles_empty_input_null_ids_and_conflicting_columns(spark):
    assert count_tokens(create_text_df(spark, []), BYTE_LEVEL).collect() == []
    documents = with_conflicting_columns(
        create_text_df(spark, [(None, "one two")]), "n_tokens"
    )
    assert count_tokens(documents, BYTE_LEVEL).collect() == [
        (None, "one two", 2, "mine")
    ]


def test_report_uses_one_scan_and_matches_reference(spark, medium_dir, library):
    report = document_tokens(spark, medium_dir)
    expected = []
    for doc_id, text in read_parquet_rows(medium_dir, "documents", "doc_id", "text"):
        token_count = reference_token_count(library, text)
        expected.append((doc_id, len(text.encode()), token_count, token_count > 1024))
    assert (
        "Exchange" not in plan_of(report)
        and plan_of(report).count("ArrowEvalPython") == 1
    )
    assert rows_of(report) == sorted_rows(expected)
