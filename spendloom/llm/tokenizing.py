"""Tokenize documents and split their token ids into chunks that fit a training sequence."""

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from spendloom.llm.workers import batch_by_weight, ship_library, iter_utf8_texts

TOKEN_ID_DTYPE = np.dtype("<u4")

BYTES_PER_BATCH = 1_000_000
WORDS_PER_CALL = 256

# Limits the word cache to about 70 MB per worker. Longer words are rare and are not cached.
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 40

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_ARROW_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_BOUNDARY = b" \x01 "
_SPACING_PROBE = " It's  12 o'clock,\tisn't it ?\r\n\n\x0b\x0cOui : déjà ! "


def tokenize_documents(
    documents: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize documents into one row per chunk, with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded without special tokens and terminated with ``end_id``. If it exceeds ``max_tokens``, it
    is split into full chunks and a remainder. ``piece`` is the zero-based chunk index, ``start`` is its token offset,
    and ``ids`` holds little-endian uint32 values. A null or empty text yields only ``end_id``. Duplicate rows and
    rows with a null id are tokenized like any other.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist on the driver. If the tokenizer splits
    on whitespace and discards it, ``word_by_word`` produces the same ids several times faster by caching them per
    word. This option raises ``ValueError`` if a probe text shows that the tokenizer encodes whitespace.
    """
    if max_tokens < 1:
        raise ValueError("a piece needs room for at least one token")
    definition = json.dumps(
        json.loads(Path(tokenizer_file).read_bytes())
        | {"truncation": None, "padding": None}
    )
    if word_by_word:
        encoder = _Encoder(definition)
        probe = [_SPACING_PROBE.encode()]
        if encoder.by_word(probe) != encoder.whole(probe):
            raise ValueError(
                f"{tokenizer_file} encodes white space, so it can't be applied word by word"
            )
    spark = documents.sparkSession
    ship_library(spark)
    broadcast_definition = spark.sparkContext.broadcast(definition)
    tokenize = partial(
        _tokenize_batches,
        definition=broadcast_definition,
        max_tokens=max_tokens,
        end_id=end_id,
        word_by_word=word_by_word,
    )
    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, _PIECE_SCHEMA
    )


class _Encoder:
    """Encodes UTF-8 texts as token ids packed into bytes."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[bytes, bytes] = {}
        (self._boundary_ids,) = self.whole([_BOUNDARY])

    def whole(self, texts: Iterable[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]

    def by_word(self, texts: Iterable[bytes]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.large_binary()).view(pa.large_string())
        )
        words = word_lists.values.view(pa.large_binary()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        cached_ids = list(map(self._known.get, distinct_words))
        new_ids = iter(
            self._learn(
                [word for word, ids in zip(distinct_words, cached_ids) if ids is None]
            )
        )
        encoded = pa.array(
            [next(new_ids) if ids is None else ids for ids in cached_ids],
            pa.large_binary(),
        )
        ids_per_text = pa.ListArray.from_arrays(
            word_lists.offsets, encoded.take(words.indices)
        )
        return pc.binary_join(
            ids_per_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _learn(self, words: list[bytes]) -> list[bytes]:
        word_batches = (
            words[start : start + WORDS_PER_CALL]
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        encoded = list(chain.from_iterable(map(self._in_one_call, word_batches)))
        # Frequent words appear early, so the cache needs no eviction once it is full.
        cacheable = (
            entry
            for entry in zip(words, encoded)
            if len(entry[0]) <= MAX_CACHED_WORD_BYTES
        )
        self._known.update(islice(cacheable, MAX_CACHED_WORDS - len(self._known)))
        return encoded

    def _in_one_call(self, words: list[bytes]) -> list[bytes]:
        """Encode the words as one delimited text, falling back to per-word encoding if the split is ambiguous."""
        (ids,) = self.whole([_BOUNDARY.join(words)])
        parts = ids.split(self._boundary_ids) if self._boundary_ids else []
        is_valid_split = len(parts) == len(words) and not any(
            len(part) % TOKEN_ID_DTYPE.itemsize for part in parts
        )
        return parts if is_valid_split else self.whole(words)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    max_tokens: int,
    end_id: int,
    word_by_word: bool,
) -> Iterator[pa.RecordBatch]:
    encoder = _get_worker_encoder(definition.value)
    encode = encoder.by_word if word_by_word else encoder.whole
    end_token = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    documents = chain.from_iterable(
        zip(batch[0].to_pylist(), iter_utf8_texts(batch[1])) for batch in batches
    )
    for doc_batch in batch_by_weight(
        documents, lambda document: len(document[1]) + len(end_token), BYTES_PER_BATCH
    ):
        doc_ids, texts = zip(*doc_batch)
        rows = []
        for doc_id, encoded in zip(doc_ids, encode(texts)):
            ids = np.frombuffer(encoded + end_token, TOKEN_ID_DTYPE)
            for chunk_index, start in enumerate(range(0, len(ids), max_tokens)):
                chunk = ids[start : start + max_tokens]
                rows.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _ARROW_PIECE_TYPE))
