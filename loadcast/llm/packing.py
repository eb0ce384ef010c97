"""Pack documents into as few training sequences as possible, splitting only those that are too long.

Pieces are hash-partitioned into pools of a few thousand, so every pool reflects the corpus's length
distribution. Each pool is then packed in its own task using the bin completion algorithm.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    shiftleft,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from loadcast.llm.arrays import concat_ranges, unflatten_bytes, rebatch_by_text_size
from loadcast.llm.bin_completion import pack
from loadcast.llm.dealing import assign_hash_buckets
from loadcast.llm.tasks import Batches, Columns, map_batches, map_groups
from loadcast.llm.vocabularies import Vocabulary, sanitize_text
from loadcast.llm.word_cache import ID_TYPE, WordCache

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
POOL_PIECES = 8192

_SLICE_BYTES = 1 << 21
_POOL_COLUMN = "_pool"


def tokenize_into_pieces(
    documents_df: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its ``length``
    and its token ``ids`` as little-endian uint32 values. Only a document's first piece can be shorter
    than ``capacity``. The tokenizer must be a byte-level BPE file.

    Null or empty text produces one piece containing only ``eos_id``. Duplicate rows and rows with
    a null id are processed like any other. Other columns are ignored.
    """
    vocabulary = Vocabulary.read(
        documents_df.sparkSession, tokenizer_path, TOKENIZER_FILE
    )

    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        encoder = vocabulary.load(byte_level_encoder)
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            n_pieces = -(-np.diff(offsets) // capacity)
            row_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            bounds = np.append(
                0, offsets[row_idx + 1] - (n_pieces[row_idx] - 1 - piece_idx) * capacity
            )
            yield {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx,
                "start": bounds[:-1] - offsets[row_idx],
                "length": np.diff(bounds),
                "ids": unflatten_bytes(ids.view(np.uint8), bounds * ID_TYPE.itemsize),
            }

    texts_df = documents_df.select("doc_id", sanitize_text("text"))
    return map_batches(
        texts_df,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Other columns are carried through the shuffle, so drop ``ids`` first if only the packing plan is
    needed. Pieces of equal length are placed in ``doc_id`` order. Rows with a heavily skewed id,
    including null, are spread across all pools. A length outside 1 to ``capacity`` raises an error.
    """
    pooled_df, _ = assign_hash_buckets(
        pieces_df.drop("sequence_id", "offset"),
        xxhash64("doc_id", "piece", "length"),
        pool_pieces,
        _POOL_COLUMN,
    )
    pooled_df = pooled_df.withColumn("sequence_id", shiftleft(_POOL_COLUMN, 32)).drop(
        _POOL_COLUMN
    )
    schema = f"{pooled_df.schema.toNullable().toDDL()}, offset long"
    return map_groups(pooled_df, "sequence_id", partial(_pack_pool, capacity), schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def byte_level_encoder(definition: bytes) -> WordCache:
    """Load a byte-level tokenizer from its JSON definition and wrap it in a word cache.

    The pre-tokenizer regex always splits between an ASCII letter and following punctuation, and
    before a space or newline that follows non-whitespace. Bytes that could end a multi-byte
    whitespace character are ambiguous, so the cache never splits after them.
    """
    tokenizer = Tokenizer.from_buffer(definition)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if tokenizer.normalizer or not is_plain_byte_level:
        raise ValueError("the tokenizer must be a plain byte-level one")
    can_split = np.zeros((256, 256), bool)
    can_split[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    can_split[:, list(b" \n")] = True
    can_split[
        [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
    ] = False

    token_sizes = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        token_bytes = list(added_token.content.encode())
        token_sizes[token_id], can_split[token_bytes[:-1], token_bytes[1:]] = (
            len(token_bytes),
            False,
        )

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return WordCache(encode, token_sizes, can_split)


def _pack_pool(capacity: int, pool: pa.Table) -> Iterator[Columns]:
    lengths = pool["length"].to_pylist()
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    rows_by_length = defaultdict(list)
    for row_idx in pc.sort_indices(
        pool, [("doc_id", "descending"), ("piece", "descending")]
    ).to_pylist():
        rows_by_length[lengths[row_idx]].append(row_idx)

    sequence_ids = pool["sequence_id"].to_pylist()
    offsets = [0] * len(lengths)
    for bin_idx, bin_lengths in enumerate(pack(lengths, capacity)):
        offset = 0
        for length in bin_lengths:
            row_idx = rows_by_length[length].pop()
            sequence_ids[row_idx], offsets[row_idx], offset = (
                sequence_ids[row_idx] + bin_idx,
                offset,
                offset + length,
            )
    yield {
        **dict(zip(pool.column_names, pool.columns, strict=True)),
        "sequence_id": sequence_ids,
        "offset": offsets,
    }
