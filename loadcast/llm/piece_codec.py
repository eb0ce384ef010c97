"""SentencePiece encoding and decoding built on the tokenizers library, verified against the sentencepiece library."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from loadcast.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    sizes_to_offsets,
    unflatten_bytes,
    unflatten_lists,
    rebatch_by_text_size,
)
from loadcast.llm.piece_model import MARKER, PieceType, PieceModel
from loadcast.llm.tasks import Batches, Columns, map_batches
from loadcast.llm.vocabularies import Vocabulary, sanitize_text
from loadcast.llm.word_cache import WordCache

MODEL_FILE = "piece_bpe_32k.model"

_SLICE_BYTES = 1 << 21
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class PieceCodec:
    """Encodes, decodes and verifies text columns using the serialized SentencePiece model in ``content``."""

    def __init__(self, content: bytes):
        self._model = model = PieceModel.parse(content)
        self._original = SentencePieceProcessor(model_proto=content)
        surfaces = model.surfaces()
        # The second half of the lookup table is for a text's first piece, whose marker is the dummy prefix.
        strip_prefix = model.dummy_prefix or model.squeeze_spaces
        initial_surfaces = [
            text[strip_prefix and piece.text.startswith(MARKER) :]
            for text, piece in zip(surfaces, model.pieces, strict=True)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self._sizes = np.array(list(map(len, surfaces)), np.int16)
        self._bare_marker = next(
            (
                token_id
                for token_id, piece in enumerate(model.pieces)
                if piece.text == MARKER
            ),
            -1,
        )
        self._mapping, self._words = model.mapping(), None
        if model.byte_fallback and not (model.is_unigram or model.squeeze_spaces):
            self._words = WordCache(
                self._tokenize, self._sizes, _build_split_table(model)
            )
        # When whitespace is preserved, add the dummy prefix once per text, even if normalization empties the text.
        self._adds_prefix = model.dummy_prefix and not model.squeeze_spaces
        self._tokenizer = replace(
            model, dummy_prefix=model.dummy_prefix and not self._adds_prefix
        ).tokenizer()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. BPE models that preserve every byte use the word cache."""
        normalized = (
            pa.array(map(self._mapping, texts.to_pylist()), texts.type)
            if self._mapping
            else texts
        )
        if self._adds_prefix:
            normalized = pc.if_else(
                pc.equal(texts, ""),
                normalized,
                pc.binary_replace_slice(normalized, 0, 0, " "),
            )
        if self._words is None:
            return pa.array(
                self._tokenize(normalized.to_pylist()), pa.list_(pa.int32())
            )
        ids, offsets = self._words.encode(pc.replace_substring(normalized, MARKER, " "))
        return unflatten_lists(ids.view(np.int32), offsets)

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids. Null and out-of-range ids are skipped; invalid UTF-8 bytes become U+FFFD."""
        ids, offsets = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        is_emitted = (ids >= 0) & (ids < len(self._sizes))
        is_emitted[is_emitted] = self._sizes[ids[is_emitted]] > 0
        if self._model.squeeze_spaces:
            non_marker_cumsum = sizes_to_offsets(
                is_emitted & (ids != self._bare_marker)
            )
            is_emitted &= non_marker_cumsum[1:] > np.repeat(
                non_marker_cumsum[offsets[:-1]], np.diff(offsets)
            )
        ids = ids[is_emitted]
        offsets = offsets - np.searchsorted(np.flatnonzero(~is_emitted), offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += len(self._sizes)
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        return list(
            map(_decode_utf8, unflatten_bytes(data, byte_offsets[offsets]).to_pylist())
        )

    def verify(self, texts: pa.Array, id_lists: pa.Array) -> list[bool]:
        """Check whether the sentencepiece library produces the same token ids for each full text."""
        ids, offsets = flatten_lists(id_lists)
        expected = self._original.encode_as_numpy(texts.to_pylist(), num_threads=1)
        return list(
            map(np.array_equal, np.split(ids.to_numpy(), offsets[1:-1]), expected)
        )

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def encode_texts(
    documents_df: DataFrame, model_path: str | None = None, verify: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` with the token ``ids`` of its full ``text``, without BOS or EOS tokens.

    With ``verify``, ``has_parity`` reports whether the sentencepiece library produces the same ids,
    and ``round_trips`` whether they decode to the original text. The round trip may fail if the
    model normalizes text or the text contains the word boundary marker U+2581.

    Null or empty text produces no ids. Duplicate rows and rows with a null id are encoded like any
    other. Other columns are ignored.
    """
    vocabulary = Vocabulary.read(documents_df.sparkSession, model_path, MODEL_FILE)

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        codec = vocabulary.load(PieceCodec)
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            texts = batch["text"]
            columns = {"doc_id": batch["doc_id"], "ids": codec.encode(texts)}
            if verify:
                columns["has_parity"] = codec.verify(texts, columns["ids"])
                columns["round_trips"] = pc.equal(
                    pa.array(codec.decode(columns["ids"]), texts.type), texts
                )
            yield columns

    verify_fields = ", has_parity boolean, round_trips boolean" if verify else ""
    return map_batches(
        documents_df.select("doc_id", sanitize_text("text")),
        encode_batches,
        f"doc_id long, ids array<int>{verify_fields}",
    )


def decode_ids(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return each row's ``doc_id`` with the ``text`` decoded from ``ids``. Null or empty lists give empty text.

    Control ids, null ids and ids outside the vocabulary are skipped. Other columns are ignored.
    """
    vocabulary = Vocabulary.read(encoded_df.sparkSession, model_path, MODEL_FILE)

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        codec = vocabulary.load(PieceCodec)
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}

    return map_batches(
        encoded_df.select("doc_id", col("ids").cast("array<int>")),
        decode_batches,
        "doc_id long, text string",
    )


def _build_split_table(model: PieceModel) -> np.ndarray:
    """Mark the byte pairs that no BPE merge can span: those on a character boundary and not adjacent in any piece."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    texts = [
        piece.text.replace(MARKER, " ")
        for piece in model.pieces
        if piece.kind == PieceType.NORMAL
    ]
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    interior_idx = np.setdiff1d(np.arange(len(data)), offsets)
    can_split[data[interior_idx - 1], data[interior_idx]] = False
    return can_split


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
