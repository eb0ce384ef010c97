"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last return the documents
schema. Extra columns are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from loadcast.llm.corpus import DOCUMENTS, LABELS
from loadcast.llm.language import LanguageModel
from loadcast.llm.packing import pack_pieces, tokenize_into_pieces
from loadcast.llm.quality import MIN_SCORE, QualityModel
from loadcast.llm.repeats import remove_repeats
from loadcast.llm.simhash import drop_near_duplicates
from loadcast.llm.tasks import stored
from loadcast.sources.scratch import free_scratch_except, frees_scratch
from loadcast.sources.warehouse import Warehouse


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' own labels and drop texts with no confident prediction.

    Null texts and texts without letters are also dropped. A document does not need a ``lang`` or id
    to be kept, and duplicate rows are kept or dropped together.
    """
    docs = DOCUMENTS.conform(docs)
    return docs.where(LanguageModel.fit(docs).judge(col("text"))["accepted"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labels in ``sf_dir`` and drop documents whose predicted label is 0.

    If there are no labels, all documents are kept. Null text is scored as empty, and duplicate rows
    are kept or dropped together.
    """
    docs = DOCUMENTS.conform(docs)
    model = QualityModel.fit(docs, Warehouse(spark, sf_dir).read(LABELS))
    return docs.where(model.score(col("text")) >= MIN_SCORE)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping one copy of each group's first document.

    Blank and null texts form a single group. Rows without an id are kept.
    """
    return drop_near_duplicates(DOCUMENTS.conform(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in an earlier document, and drop documents that become empty.

    A character split by a removal is removed entirely, and ``n_chars`` is recomputed. Documents with
    nothing removed pass through unchanged, even if the text is null or empty or the id is missing.
    """
    deduplicated = remove_repeats(DOCUMENTS.conform(docs), whole_characters=True)
    is_changed = size("removed") > 0
    text = col("kept").cast("string")
    n_chars = when(is_changed, length(text)).otherwise(col("others.n_chars"))
    remaining = deduplicated.where(~is_changed | (length("kept") > 0))
    return remaining.select(
        "doc_id",
        text.alias("text"),
        "others.lang",
        "others.source",
        n_chars.alias("n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each input row, with its token ids and position in a packed sequence.

    Null text is treated as empty.
    """
    return pack_pieces(tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = Warehouse(spark, sf_dir).read(DOCUMENTS)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
        free_scratch_except(docs)
    return docs
