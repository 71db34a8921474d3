"""Encoding and decoding whole texts with a byte-level BPE through a table of distinct words.

Spark splits all texts into words and counts them. Each of the most frequent ones is encoded once
for the whole corpus; that table has a fixed size, so every task can hold it. A word outside it
is encoded once by the task that meets it. Ids are then joined back to the words by position, and
texts are decoded by joining ids to the bytes of their pieces. No text is ever shuffled.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.pretokens import SPLIT, Splitter, added_tokens, byte_characters, read_tokenizer
from finmart.llm.words import slices, text_buffer

FREQUENT_WORDS = 100_000
"""Rows of the corpus-wide word table that go to every task (a few MB)."""
TASK_WORDS = 200_000
"""Further words that a task remembers between slices; when full it starts anew."""

_JAVA_SPLIT = SPLIT.replace("White_Space", "IsWhite_Space")


def word_table(documents: DataFrame, limit: int = FREQUENT_WORDS) -> DataFrame:
    """The `limit` most frequent words of all texts with their counts; ties go to the smaller word."""
    words = F.explode(F.regexp_extract_all("text", F.lit(_JAVA_SPLIT), F.lit(0))).alias("word")
    return documents.select(words).groupBy("word").count().orderBy(F.desc("count"), "word").limit(limit)


class WordEncoder:
    """Ids of single words as packed little-endian 32-bit integers."""

    def __init__(self, spec: str) -> None:
        import os

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __call__(self, words: list[str]) -> dict[str, bytes]:
        encoded = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return {w: np.array(e.ids, dtype="<u4").tobytes() for w, e in zip(words, encoded, strict=True)}


def encode_words(words: DataFrame, spec: str) -> DataFrame:
    """Encode a table of distinct words: (word, ids)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(spec)
        for batch in batches:
            ids = encoder(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(ids), pa.string()), pa.array(list(ids.values()), pa.binary())], ["word", "ids"]
            )

    return words.select("word").mapInArrow(encode, "word string, ids binary")


def piece_bytes(spec: dict) -> list[bytes]:
    """The bytes that each token id stands for."""
    value = {c: b for b, c in enumerate(byte_characters())}
    vocabulary = {**spec["model"]["vocab"], **added_tokens(spec)}
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = bytes(map(value.__getitem__, piece)) if all(c in value for c in piece) else piece.encode()
    return pieces


def encode_and_decode(documents: DataFrame, tokenizer_path: str, with_text: bool = False) -> DataFrame:
    """Token ids of every whole text, and what they decode to.

    Returns a row for each input row: doc_id, n_tokens, ids_sha256 (of the ids as little-endian
    32-bit integers) and decoded_sha256 (of the decoded text in UTF-8); `with_text` adds the ids
    themselves (binary, same layout) and the decoded text. A null text counts as empty. Null and
    repeated ids are kept as they are; other columns are not read. Strings of special tokens
    inside a text become those tokens, as the tokenizers library has it.
    """
    content = read_tokenizer(tokenizer_path)
    spec, added, pieces = json.dumps(content), added_tokens(content), piece_bytes(content)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    frequent = {r.word: bytes(r.ids) for r in encode_words(word_table(texts), spec).collect()}
    frequent |= {word: np.array([i], dtype="<u4").tobytes() for word, i in added.items()}
    shared = documents.sparkSession.sparkContext.broadcast((frequent, pieces))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, pieces = shared.value
        split, encoder, known = Splitter(added), WordEncoder(spec), dict(frequent)
        for batch in batches:
            column = batch.column(1)
            _, offsets = text_buffer(column)
            for first, last in slices(offsets) if len(column) else ():
                texts = [split(t) if t else [] for t in column.slice(first, last - first).to_pylist()]
                new = set().union(*texts).difference(known)
                if len(known) + len(new) > len(frequent) + TASK_WORDS:
                    known = dict(frequent)
                    new = set().union(*texts).difference(known)
                known.update(encoder(list(new)))
                rows = []
                for words in texts:
                    ids = b"".join(map(known.__getitem__, words))
                    decoded = b"".join(map(pieces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
                    text = decoded.decode("utf-8", errors="replace")
                    digests = hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()
                    rows.append((len(ids) // 4, *digests, *((ids, text) if with_text else ())))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                ids = batch.column(0).slice(first, last - first)
                yield pa.RecordBatch.from_arrays([ids, *columns], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *(["ids", "decoded"] if with_text else [])]
    types = [pa.int64(), pa.string(), pa.string(), *([pa.binary(), pa.string()] if with_text else [])]
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return texts.mapInArrow(convert, schema + (", ids binary, decoded string" if with_text else ""))
