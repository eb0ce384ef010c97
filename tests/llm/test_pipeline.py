"""Test the full pipeline on the sample corpus plus synthetic documents, and each stage on edge-case rows."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count_distinct
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, cut_repeated_passages, run
from loadcast.llm.corpus import DOCUMENTS
from loadcast.llm.packing import TOKENIZER_FILE
from loadcast.llm.vocabularies import Vocabulary
from tests.comparison import all_values
from tests.llm.texts import prose, table, with_edge_case_rows


def test_pipeline_filters_and_deduplicates_end_to_end(spark, data_folder, tmp_path):
    shared_passage = prose(1, 70)
    synthetic_docs = {
        9000: prose(2, 400),
        9001: prose(2, 400),
        9002: prose(2, 400).replace(" ", "\n", 3),
        9003: "12 34 56 !!!",
        9004: "$$$ ".join(prose(3, 200).split()),
        9005: f"{prose(4, 200)} {shared_passage}",
        9006: f"{shared_passage}\n{prose(5, 200)}",
    }
    sample = pq.read_table(data_folder / "sf0.01/documents.parquet")
    synthetic_table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in synthetic_docs.items()],
        sample.schema,
    )
    pq.write_table(
        pa.concat_tables([sample, synthetic_table]), tmp_path / "documents.parquet"
    )
    (tmp_path / "labels.parquet").symlink_to(data_folder / "sf0.01/labels.parquet")

    pieces_df = run(spark, str(tmp_path))
    tokens_by_doc = {}
    for piece in pieces_df.where("doc_id >= 9000").orderBy("piece").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_buffer(
        Vocabulary.read(spark, None, TOKENIZER_FILE).content
    )
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert decoded_texts == {
        9000: synthetic_docs[9000],
        9005: synthetic_docs[9005],
        9006: f"\n{prose(5, 200)}",
    }
    assert pieces_df.agg(count_distinct("doc_id")).first()[0] > 0.7 * len(sample)


@pytest.mark.parametrize("is_empty", [False, True])
@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, data_folder, name, is_empty
):
    docs = [] if is_empty else with_edge_case_rows(prose(seed) for seed in range(20))
    rows = [
        (doc_id and -doc_id, text, "north" if doc_id else None, None, None)
        for doc_id, text in docs
    ]
    result_df = dict(STAGES)[name](
        spark, table(spark, rows, DOCUMENTS.schema), str(data_folder / "sf0.001")
    )
    assert {row.doc_id for row in result_df.collect()} >= {row[0] for row in rows[:20]}
    assert dict(result_df.dtypes) == DOCUMENTS.types or name == STAGES[-1][0]


def test_passage_dedup_only_modifies_documents_with_removed_bytes(spark):
    rows = [
        (1, prose(1), "a", "s", 7),
        (2, prose(1), "a", "s", 7),
        (3, f"{prose(1)}é", "b", None, 7),
        (4, None, None, None, None),
    ]
    deduplicated_df = cut_repeated_passages(
        spark, table(spark, rows, DOCUMENTS.schema), ""
    )
    assert all_values(deduplicated_df) == [rows[0], (3, "é", "b", None, 1), rows[3]]
