import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starsift.llm.queries import PACKING_TOKENIZER
from starsift.llm.words import vocabulary_path
from starsift.sources.frames import create_local_dataframe, read_table, table_path
from starsift.sources.scratch import materialize
from tests.compare import index_by_key, records
from tests.llm.corpus import make_random_text, with_extra_columns

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint"
PASSAGE = make_random_text(60, 100)
# Synthetic data with rows for each stage to drop. The "!!" texts pass the rules but are labelled low quality.
TEXTS = {
    **{doc_id: make_random_text(150, doc_id) for doc_id in range(30)},
    **{
        doc_id: make_random_text(150, doc_id).replace(" ", "!! ")
        for doc_id in range(30, 45)
    },
    50: None,
    51: "too short",
    60: make_random_text(6000, 60),
    61: make_random_text(6000, 60) + " more",
    62: make_random_text(150, 0),
    70: f"{make_random_text(80, 70)}<{PASSAGE}>",
    71: f"é{PASSAGE}é{make_random_text(80, 71)}",
    72: PASSAGE,
}


def write_tables(spark, data_dir, texts):
    rows = [(doc_id, text, None, text and len(text)) for doc_id, text in texts.items()]
    docs_df = with_extra_columns(
        create_local_dataframe(spark, rows + rows[:1], DOCUMENT_SCHEMA),
        "score",
        "rest",
        "kept_bytes",
        "ids",
    )
    docs_df.write.parquet(table_path(data_dir, "documents"))
    labels = [(doc_id, int(doc_id < 30)) for doc_id in texts if doc_id < 45]
    create_local_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        table_path(data_dir, "labels")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), TEXTS)


def test_stages_drop_expected_documents_and_remaining_text_is_packed(spark, folder):
    docs_df, remaining_ids = read_table(spark, folder, "documents"), set(TEXTS)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{50, 51}, set(range(30, 45)), {61, 62}, {72}]
    ):
        input_df, docs_df, remaining_ids = (
            docs_df,
            materialize(stage(spark, docs_df, folder)),
            remaining_ids - dropped_ids,
        )
        assert (
            docs_df.dtypes == input_df.dtypes
            and {row["doc_id"] for row in records(docs_df)} == remaining_ids
        )

    expected = {doc_id: TEXTS[doc_id] for doc_id in remaining_ids} | {
        70: f"{make_random_text(80, 70)}<>",
        71: f"éé{make_random_text(80, 71)}",
    }
    actual = {
        doc_id: (row["text"], row["n_chars"], row["score"])
        for doc_id, row in index_by_key(docs_df, "doc_id").items()
    }
    assert actual == {
        doc_id: (text, len(text), "x") for doc_id, text in expected.items()
    }

    token_ids_by_doc = {doc_id: [] for doc_id in remaining_ids}
    for segment in records(corpus_pipeline.run(spark, folder).orderBy("start")):
        token_ids_by_doc[segment["doc_id"]] += np.frombuffer(
            segment["ids"], "<u4"
        ).tolist()
    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, {})).isEmpty()
