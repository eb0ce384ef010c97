"""Queries that run each operator on the corpus tables in a folder, with checksums for comparing runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from loadcast.llm.block_search import top_inner_products
from loadcast.llm.corpus import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from loadcast.llm.hyperplanes import group_similar_vectors
from loadcast.llm.language import LanguageModel, identify_languages
from loadcast.llm.packing import pack_pieces, tokenize_into_pieces
from loadcast.llm.piece_codec import encode_texts
from loadcast.llm.quality import MIN_SCORE, QualityModel, score_quality
from loadcast.llm.repeats import remove_repeats
from loadcast.llm.sharding import assign_shards
from loadcast.llm.simhash import group_near_duplicates
from loadcast.llm.site_templates import extract_main_text
from loadcast.sources.warehouse import Warehouse

SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def kd_tree_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, in size-balanced shards clustered by language, source and length.

    ``law`` names the sharding guarantee, here balance in bytes. There is no guarantee about which
    rows move when a shard is added, so ``grown_shard`` is null.
    """
    assigned = assign_shards(
        Warehouse(spark, folder).read(DOCUMENTS), SHARD_DIMENSIONS, shards=shards
    )
    guarantee = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", guarantee, "shard", "slot", grown_shard
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed training sequences of 2,048 tokens."""
    chunks = tokenize_into_pieces(
        Warehouse(spark, folder).read(DOCUMENTS), tokenizer_path
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def nearest_vectors(
    spark: SparkSession, folder: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Return the top ``k`` other vectors by inner product for each vector whose id is divisible by ``every``."""
    embeddings = Warehouse(spark, folder).read(EMBEDDINGS)
    return top_inner_products(
        embeddings.where(col("vec_id") % every == 0), embeddings, k
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document in its near-duplicate group."""
    groups = group_near_duplicates(Warehouse(spark, folder).read(DOCUMENTS))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its number of site template blocks."""
    texts = extract_main_text(Warehouse(spark, folder).read(PAGES))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "template_blocks",
    )


def sentencepiece_ids(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids, whether they match the sentencepiece library, and whether they round-trip."""
    encoded = encode_texts(
        Warehouse(spark, folder).read(DOCUMENTS), model_path, verify=True
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with earlier ones by 50-byte substrings, and hash the remaining text."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    texts = Warehouse(spark, folder).read(DOCUMENTS).select("doc_id", "text").fillna("")
    return remove_repeats(texts).select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links to same-label near duplicates, its component, and whether deduplication keeps it."""
    groups = group_similar_vectors(Warehouse(spark, folder).read(EMBEDDINGS))
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using dictionaries fitted with a fifth of the documents held out."""
    documents = Warehouse(spark, folder).read(DOCUMENTS)
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(
        documents, LanguageModel.fit(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "accepted"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, using a model trained with a third of the labels held out."""
    corpus = Warehouse(spark, folder)
    held_out = _in_fold(1, of=3)
    model = QualityModel.fit(
        corpus.read(DOCUMENTS), corpus.read(LABELS).where(~held_out)
    )
    predicted = (col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return score_quality(corpus.read(DOCUMENTS), model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
