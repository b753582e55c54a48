import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from starsift.llm import queries, words
from starsift.llm.token_counts import count_tokens, find_single_token_words
from starsift.llm.words import (
    WordCache,
    WordBatch,
    encodes_word_by_word,
    vocabulary_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    make_random_text,
    read_sample_texts,
    with_extra_columns,
)
from tests.rows import values

TOKENIZER_NAMES = (queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def libraries():
    return {
        name: Tokenizer.from_file(vocabulary_path(name)) for name in TOKENIZER_NAMES
    }


def ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_counts_match_reference_tokenizer_for_edge_cases_and_long_texts(
    spark, libraries, name
):
    texts = [*EDGE_CASE_TEXTS, make_random_text(40_000, 1), "x" * 30_000]
    counts_df = count_tokens(documents(spark, texts), vocabulary_path(name))
    assert values(counts_df, "doc_id", "n_tokens") == [
        (doc_id, len(ids(libraries[name], text))) for doc_id, text in enumerate(texts)
    ]


def test_query_counts_tokens_for_every_sample_document(spark, sample_dir, libraries):
    expected_counts = {
        doc_id: (len(text.encode()), len(ids(libraries[TOKENIZER_NAMES[0]], text)))
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    result_df = queries.token_counts(spark, sample_dir)
    assert values(result_df, *result_df.columns) == sorted(
        (doc_id, num_bytes, num_tokens, num_tokens > 2048)
        for doc_id, (num_bytes, num_tokens) in expected_counts.items()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(text=st.text(" \n\t\r'sa1.É́  語") | st.text())
def test_word_splitting_preserves_tokenization(libraries, text):
    batch = WordBatch.of(pa.array([text]))
    parts = batch.distinct.take(batch.references).to_pylist()
    for tokenizer in libraries.values():
        assert [token for part in parts for token in ids(tokenizer, part)] == ids(
            tokenizer, text
        )


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "tiny.json"))
    assert find_single_token_words(tokenizer) == vocabulary.keys() - {"abc"}
    assert values(
        count_tokens(documents(spark, ["abc ab"]), tmp_path / "tiny.json"), "n_tokens"
    ) == [3]


def test_skips_word_splitting_when_tokenizer_merges_across_spaces(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    tokenizer.save(str(tmp_path / "tiny.json"))
    assert not encodes_word_by_word(tokenizer.to_str())
    assert values(
        count_tokens(documents(spark, ["a a a"]), tmp_path / "tiny.json"), "n_tokens"
    ) == [3]


@pytest.mark.parametrize(
    ("room", "computed"), [(1 << 20, ["a", "bb", "ccc"]), (0, ["a", "bb", "ccc", "a"])]
)
def test_word_cache_results_are_independent_of_capacity(monkeypatch, room, computed):
    monkeypatch.setattr(words, "_MEMO_BYTES", room)
    cache_misses = []
    cache = WordCache(
        lambda batch: cache_misses.extend(batch) or pa.array(map(len, batch)),
        pa.int64(),
    )
    assert [
        cache.of(pa.array(batch)).to_pylist() for batch in (["a", "bb"], ["ccc", "a"])
    ] == [[1, 2], [3, 1]]
    assert cache_misses == computed


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, [(1, "the cat"), (1, "the cat"), (None, None)]),
        "N_Tokens",
    )
    counts_df = count_tokens(docs_df, vocabulary_path(TOKENIZER_NAMES[0]))
    assert counts_df.columns == [*docs_df.columns[:-1], "n_tokens"]
    assert values(counts_df, "doc_id", "source", "n_tokens") == [
        (None, "x", 0),
        (1, "x", 2),
        (1, "x", 2),
    ]
    assert count_tokens(docs_df.limit(0), vocabulary_path(TOKENIZER_NAMES[0])).isEmpty()
