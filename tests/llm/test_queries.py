"""Test the queries on the sample corpus against reference implementations or held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadcast.llm import queries
from loadcast.plain_sql import plain_sql
from tests.comparison import all_values, assert_same_rows, values
from tests.llm.plain import (
    brute_force_window_dedup,
    min_component_ids,
    reference_fingerprint,
)


def read(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture
def small(data_folder) -> Path:
    return data_folder / "sf0.001"


@pytest.fixture
def sample(data_folder) -> Path:
    return data_folder / "sf0.01"


def test_shards_are_balanced_and_colocate_duplicates(spark, sample):
    shard_sizes = Counter()
    shards_by_checksum = defaultdict(set)
    for row in queries.kd_tree_shards(spark, str(sample)).collect():
        shard_sizes[row.shard] += row.size
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert sorted(shard_sizes) == list(range(8))
    assert shard_sizes.total() == sum(
        len(row["text"].encode()) + 1 for row in read(sample, "documents")
    )
    assert max(shard_sizes.values()) < 1.06 * shard_sizes.total() / 8
    assert max(map(len, shards_by_checksum.values())) == 1


def test_packing_uses_minimum_number_of_sequences(spark, sample):
    pieces = queries.packed_pieces(spark, str(sample)).collect()
    assert len({piece.sequence_id for piece in pieces}) == -(
        -sum(piece.length for piece in pieces) // 2048
    )


def test_nearest_vectors_match_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(str(sample / "embeddings.parquet")).create_view(
            "embeddings"
        )
        expected = connection.sql(plain_sql("nearest_vectors")).to_arrow_table()
    assert_same_rows(queries.nearest_vectors(spark, str(sample)), expected)


def test_simhash_hex_fingerprints_and_groups_match_reference(spark, small):
    ids, fingerprints = zip(
        *(
            (row["doc_id"], reference_fingerprint(row["text"]))
            for row in read(small, "documents")
        ),
        strict=True,
    )
    bits = np.array(fingerprints, np.uint64)
    components = min_component_ids(ids, np.bitwise_count(bits[:, None] ^ bits) <= 4)
    expected = zip(
        ids, (f"{value:016x}" for value in fingerprints), components, strict=True
    )
    assert all_values(queries.simhash_groups(spark, str(small))) == sorted(expected)


def test_page_texts_match_article_content(spark, data_folder):
    def extract_article(page: dict) -> tuple:
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], text, len(text)

    result_df = queries.page_texts(spark, str(data_folder / "sf0.1"))
    assert values(result_df, "page_id", "text", "n_chars") == sorted(
        map(extract_article, read(data_folder / "sf0.1", "pages"))
    )
    assert not result_df.where("template_blocks > 0").isEmpty()


def test_all_documents_pass_parity_and_round_trip_checks(spark, sample):
    actual = values(
        queries.sentencepiece_ids(spark, str(sample)), "has_parity", "round_trips"
    )
    assert actual == [(True, True)] * len(read(sample, "documents"))


def test_repeated_passage_stats_and_hashes_match_brute_force(spark, small):
    expected = []
    for doc_id, retained, spans in brute_force_window_dedup(
        [(row["doc_id"], row["text"]) for row in read(small, "documents")], 50
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(retained) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
        )
    assert all_values(queries.repeated_passages(spark, str(small))) == sorted(expected)


def test_flags_near_duplicate_embeddings(spark, small, tmp_path):
    rows = sorted(read(small, "embeddings"), key=lambda row: row["vec_id"])
    near_duplicates = [
        row
        | {
            "vec_id": 9000 + row["vec_id"],
            "embedding": [x + 0.01 for x in row["embedding"]],
        }
        for row in rows[:50]
    ]
    pq.write_table(
        pa.Table.from_pylist(
            rows + near_duplicates, pq.read_schema(small / "embeddings.parquet")
        ),
        tmp_path / "embeddings.parquet",
    )
    dropped_df = queries.embedding_groups(spark, str(tmp_path)).where("NOT kept")
    assert values(dropped_df, "vec_id", "n_links", "component_id") == [
        (row["vec_id"], 1, row["vec_id"] - 9000) for row in near_duplicates
    ]


def test_predicts_held_out_languages_without_label_leakage(spark, sample, tmp_path):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read(sample, "documents")
        if fold(row["doc_id"], 5) == 0
    }
    masked_rows = [
        row | {"lang": "masked"} if row["doc_id"] in true_labels else row
        for row in read(sample, "documents")
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    predictions = dict(
        values(
            queries.predicted_languages(spark, str(tmp_path)).where("held_out"),
            "doc_id",
            "lang_pred",
        )
    )
    assert predictions.keys() == true_labels.keys()
    assert (
        np.mean([predictions[doc_id] == lang for doc_id, lang in true_labels.items()])
        >= 0.99
    )


def test_predicts_held_out_quality_without_label_leakage(spark, sample, tmp_path):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read(sample, "labels")
        if fold(row["doc_id"], 3) == 1
    }
    flipped_rows = [
        row | {"quality": 1 - row["quality"]} if row["doc_id"] in true_labels else row
        for row in read(sample, "labels")
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_rows, pq.read_schema(sample / "labels.parquet")),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(sample / "documents.parquet")
    scores_df = queries.quality_scores(spark, str(sample))
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores_df)
    predictions = dict(values(scores_df.where("held_out"), "doc_id", "predicted"))
    assert (
        np.mean(
            [predictions[doc_id] == quality for doc_id, quality in true_labels.items()]
        )
        >= 0.98
    )
