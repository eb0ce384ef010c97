"""Score document quality with a small calibrated network over pooled random-indexing word vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from loadcast.llm.arrays import as_matrix
from loadcast.llm.network import Network
from loadcast.llm.sampling import sample
from loadcast.llm.tasks import make_text_udf
from loadcast.llm.word_vectors import N_FEATURES, WordVectors

MAX_EXAMPLES = 20_000
MIN_SCORE = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Word vectors fitted on all documents, and a network trained on a bounded sample of the labelled ones."""

    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> QualityModel:
        """Fit on documents (``doc_id``, ``text``) and up to ``max_examples`` labels (``doc_id``, ``quality``).

        Examples are sampled by a hash of their id, which preserves class proportions. Labels other than
        0 and 1, and labels with no matching document, are ignored. If an id has several labels the
        minimum is used, and documents that share an id are deduplicated to one example.
        """
        vectors = WordVectors.fit(documents)
        valid_labels = labels.select("doc_id", "quality").where(
            col("quality").isin(0, 1)
        )
        matched_labels = valid_labels.join(
            documents.select("doc_id"), "doc_id", "left_semi"
        )
        sampled_labels = sample(
            matched_labels.groupBy("doc_id").agg(F.min("quality").alias("quality")),
            max_examples,
        )

        features = make_text_udf(_make_pooling_fn, (vectors,), "array<float>")(
            col("text")
        )
        labelled = documents.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        pooled = labelled.select("lot", "quality", features.alias("features"))
        examples = (
            pooled.groupBy("lot", "quality")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("lot")
        )
        return cls(
            vectors,
            Network.fit(
                as_matrix(examples["features"], N_FEATURES),
                examples["quality"].to_numpy(),
            ),
        )

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text. Null and blank texts are treated as empty."""
        return make_text_udf(_make_scoring_fn, (self.vectors, self.network), "double")(
            text
        )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Apply :meth:`QualityModel.score` to each row's ``text`` and return ``doc_id`` and ``score``.

    Duplicate rows and rows with a null id are scored like any other. Other columns are ignored.
    """
    return documents.select("doc_id", model.score(col("text")).alias("score"))


def _make_pooling_fn(vectors: WordVectors):
    return lambda texts: list(vectors.pool(texts))


def _make_scoring_fn(vectors: WordVectors, network: Network):
    return lambda texts: network.probabilities(vectors.pool(texts))
