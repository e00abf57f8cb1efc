"""Tests for the pipeline stages from raw documents to token IDs. The toxic text is synthetic."""

import random

import pyarrow.parquet as pq

import corpus_pipeline
from streamgauge.llm.frames import store
from streamgauge.llm.queries import read_table
from tests.llm.support import random_words, with_conflicting_columns
from tests.support import create_arrow_table, to_row_multiset

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def write_tables(output_dir: str, documents: list, labels: list) -> None:
    pq.write_table(
        create_arrow_table(documents, DOCUMENTS_SCHEMA),
        f"{output_dir}/documents.parquet",
    )
    pq.write_table(
        create_arrow_table(labels, LABELS_SCHEMA), f"{output_dir}/labels.parquet"
    )


def test_each_stage_removes_only_expected_documents(spark, folder):
    rng = random.Random(0)
    texts = {doc_id: " ".join(random_words(rng, 100, 300)) for doc_id in range(80)}
    texts |= {doc_id: texts[doc_id].replace("w", "zäh") for doc_id in range(68, 80)}
    toxic_ids = set(range(10))
    texts |= {doc_id: f"dimwit {texts[doc_id]} dimwit" for doc_id in toxic_ids}
    texts |= {
        100: texts[20],
        101: texts[21].replace(" ", "\n"),
        102: texts[22] + " more",
    }
    texts |= {103: None, 104: "", 105: "x" * 100_000}
    documents = [
        (i, text, "de" if 68 <= i < 80 else "en", None, None)
        for i, text in texts.items()
    ]
    documents += [documents[30], (None, "no id", None, None, None)]
    write_tables(
        folder, documents, [(i, None, int(i in toxic_ids)) for i in range(3, 76)]
    )

    docs_df = with_conflicting_columns(read_table(spark, folder, "documents"))
    input_dtypes = docs_df.dtypes
    ids_by_stage = [to_row_multiset(docs_df, "doc_id")]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, folder), name)
        ids_by_stage.append(to_row_multiset(docs_df, "doc_id"))

    raw, filtered, exact_deduped, near_deduped, mixed, encoded = ids_by_stage
    assert set(raw - filtered) == {(doc_id,) for doc_id in toxic_ids}
    assert set(filtered - exact_deduped) == {(100,), (101,), (104,), (30,), (None,)}
    assert set(exact_deduped - near_deduped) == {(102,)}
    assert (
        set(mixed) < set(near_deduped) and sum(mixed[(i,)] for i in range(68, 80)) >= 20
    )
    assert encoded == mixed
    assert all(
        row.ids[0] == 1 and row.n_tokens == len(row.ids) for row in docs_df.collect()
    )


def test_empty_tables_produce_empty_output(spark, folder):
    write_tables(folder, [], [])
    result_df = corpus_pipeline.run(spark, folder)
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids", "offsets"]
        and result_df.collect() == []
    )
