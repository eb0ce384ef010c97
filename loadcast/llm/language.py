"""Compression-based language identification: text compresses best with a dictionary of its own language."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, pmod, substr

from loadcast.llm.sampling import sample_per_class
from loadcast.llm.tasks import make_text_udf

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 300
EXCERPT_CHARACTERS = 2000
DICTIONARY_BYTES = 1 << 16
MIN_MARGIN = 0.01

# Compress in short chunks, or back-references within a long text would outweigh the dictionary.
_CHUNK_BYTES = 2048
# Padding makes very short inputs compressible; otherwise zstandard would store them as raw blocks.
_CHUNK_PADDING = bytes(32)
_COMPRESSION_LEVEL = 6
_COMPRESSION_PARAMS = {
    "min_match": 4,
    "search_log": 2,
    "source_size": _CHUNK_BYTES,
    "dict_size": DICTIONARY_BYTES,
}
_ASCII_NON_LETTERS = bytes(
    code
    for code in range(128)
    if chr(code) not in string.ascii_letters + string.whitespace
)
_TO_SPACES = bytes.maketrans(string.whitespace.encode(), b" " * len(string.whitespace))


@dataclass(frozen=True)
class LanguageModel:
    """A raw-content zstandard dictionary for each language."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
        dictionary_bytes: int = DICTIONARY_BYTES,
    ) -> LanguageModel:
        """Build the dictionaries from excerpts of about ``documents_per_language`` sampled documents per ``lang``.

        Rows with no language or no letters are ignored, and duplicate ids and excerpts count once.
        """
        max_offset = greatest(length("text") - EXCERPT_CHARACTERS, lit(0))
        excerpt = substr(
            "text", pmod(F.hash("text"), max_offset + 1) + 1, lit(EXCERPT_CHARACTERS)
        )
        excerpts_df = documents_df.select(
            "doc_id", "lang", excerpt.cast("binary").alias("text")
        )
        samples, last_sample_keys = defaultdict(dict), {}
        for row in sample_per_class(
            excerpts_df, "lang", documents_per_language
        ).collect():
            if words := _normalize_text(row.text or b"").split():
                samples[row.lang][b" ".join(dict.fromkeys(words))] = None
                last_sample_keys[row.lang] = row.lot
        langs_by_frequency = sorted(
            samples,
            key=lambda lang: (last_sample_keys[lang] / len(samples[lang]), lang),
        )
        return cls(
            {
                lang: _build_dictionary(list(samples[lang]), dictionary_bytes)
                for lang in langs_by_frequency
            }
        )

    def judge(self, text: Column, min_margin: float = MIN_MARGIN) -> Column:
        """Classify the full text, returning a struct of ``lang_pred``, ``score``, ``margin`` and ``accepted``.

        The language with the smallest compressed size is predicted; ties go to the more frequent one.
        ``margin`` is the fraction of bytes saved relative to the second-best language, and predictions
        below ``min_margin`` are not accepted. ``score`` increases with the margin from 0 to 1.

        Text that is null or has no letters gets ``und`` with score 0 and is not accepted. The same
        applies to all text if the model has no languages. With only one language, the margin is 1.
        """
        schema = "struct<lang_pred: string, score: double, margin: double, accepted: boolean>"
        return make_text_udf(
            _LanguageClassifier, (self.dictionaries, min_margin), schema
        )(text)


def identify_languages(
    documents_df: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return each row's ``doc_id`` with the :meth:`LanguageModel.judge` prediction for its ``text``.

    Duplicate rows and rows with a null id are classified like any other. Other columns are ignored.
    """
    predictions_df = documents_df.select(
        "doc_id", model.judge(col("text"), min_margin).alias("verdict")
    )
    return predictions_df.select("doc_id", "verdict.*")


class _LanguageClassifier:
    """Per-task classifier that holds one compressor for each language."""

    def __init__(self, dictionaries: dict[str, bytes], min_margin: float):
        self._languages = list(dictionaries)
        self._min_margin = min_margin
        self._compressors = list(map(_build_compressor, dictionaries.values()))

    def __call__(self, texts) -> list[tuple]:
        return [self._verdict(_normalize_text(text)) for text in texts.to_pylist()]

    def _verdict(self, text: bytes) -> tuple[str, float, float, bool]:
        if not text or not self._languages:
            return UNDETERMINED, 0.0, 0.0, False
        sizes = [
            sum(len(compressor.compress(chunk)) for chunk in _iter_padded_chunks(text))
            for compressor in self._compressors
        ]
        smallest, second_smallest, *_ = sorted([*sizes, np.inf])
        margin = 1 - smallest / second_smallest
        score = margin / (margin + MIN_MARGIN)
        return (
            self._languages[sizes.index(smallest)],
            score,
            margin,
            margin >= self._min_margin,
        )


def _build_dictionary(excerpts: list[bytes], max_bytes: int) -> bytes:
    """Concatenate excerpts with equal byte budgets, reallocating unused bytes to the longer excerpts."""
    content = b""
    for i, excerpt in enumerate(sorted(excerpts, key=len)):
        content += (b" " + excerpt)[: (max_bytes - len(content)) // (len(excerpts) - i)]
    return content


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL, **_COMPRESSION_PARAMS
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text and remove ASCII digits and punctuation. Return empty bytes if it has no letters."""
    decoded = (
        bytes(text).translate(_TO_SPACES, _ASCII_NON_LETTERS).decode(errors="ignore")
    )
    return f" {decoded.lower()} ".encode() if any(map(str.isalpha, decoded)) else b""


def _iter_padded_chunks(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + _CHUNK_BYTES] + _CHUNK_PADDING
        for start in range(0, len(text), _CHUNK_BYTES)
    )
