"""Byte-level BPE over whole tables: texts to token ids, and ids back to text.

The vocabulary comes as ranks: one ``base64(token bytes) rank`` line per token.
Two neighbouring tokens merge if their joined bytes are a token, the lowest rank
first. For the ``tokenizers`` library, which works on characters, each byte is
written as one printable character. Decoding turns the characters back to bytes
and joins those before it reads them as UTF-8, because one character's bytes can
be spread over several tokens.
"""

from __future__ import annotations

import base64
import itertools
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from glassbox.llm.words import text_blocks
from glassbox.session import ship_package

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Contractions, then words, numbers and other signs with one space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_BYTES = 1 << 20
BATCH_TOKENS = 1 << 18
IDS = T.ArrayType(T.IntegerType())


def byte_characters() -> list[str]:
    """A printable character for each byte: itself if Latin-1 prints it, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_json(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> str:
    """A tokenizer of the ``tokenizers`` library that merges by ``ranks`` within each match of ``pattern``."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    table = byte_characters()
    written = {token: "".join(table[b] for b in token) for token in ranks}
    merges = [(written[token[:k]], written[token[k:]]) for token in sorted(ranks, key=ranks.get)
              for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
    made = Tokenizer(models.BPE(vocab={written[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return made.to_str()


class ByteBpe:
    """Encoder and decoder, sent to the executors as one JSON string and built there once per Python process."""

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
        ship_package(spark)
        self._json = spark.sparkContext.broadcast(tokenizer_json(read_ranks(ranks_path), pattern))

    def encode(self, docs: DataFrame, text: str = "text", offsets: bool = False) -> DataFrame:
        """``docs`` with ``ids``, and if asked for ``offsets``, the first character of each token and the one after it.

        A null or empty text has no tokens. ``docs`` may not have columns of these names.
        """
        schema = T.StructType([*docs.schema.fields, T.StructField("ids", IDS)])
        if offsets:
            schema = schema.add("offsets", T.ArrayType(IDS))
        source = self._json
        return docs.mapInArrow(lambda batches: _encode(batches, source, text, offsets), schema)

    def decode(self, encoded: DataFrame, ids: str = "ids", text: str = "decoded") -> DataFrame:
        """``encoded`` with the text of its token ids; bytes that are no UTF-8 come as U+FFFD."""
        schema = T.StructType([*encoded.schema.fields, T.StructField(text, T.StringType())])
        source = self._json
        return encoded.mapInArrow(lambda batches: _decode(batches, source, ids), schema)


@lru_cache(maxsize=4)
def _tokenizer(json: str):
    """The tokenizer, and the bytes of each token id."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(json)
    of_character = {c: b for b, c in enumerate(byte_characters())}
    tokens = made.get_vocab()
    pieces = [b""] * (max(tokens.values(), default=-1) + 1)
    for token, k in tokens.items():
        pieces[k] = bytes(of_character[c] for c in token)
    return made, pa.array(pieces, pa.binary())


def _appended(block: pa.RecordBatch, *columns: pa.Array) -> pa.RecordBatch:
    names = [*block.schema.names, *(f"added{k}" for k in range(len(columns)))]
    return pa.RecordBatch.from_arrays([*block.columns, *columns], names=names)


def _encode(batches, source, text: str, offsets: bool) -> Iterator[pa.RecordBatch]:
    tokenizer, _ = _tokenizer(source.value)
    encode = tokenizer.encode_batch if offsets else tokenizer.encode_batch_fast
    for block in text_blocks(batches, text, BATCH_BYTES):
        found = encode([t or "" for t in block.column(text).to_pylist()], add_special_tokens=False)
        added = [pa.array([e.ids for e in found], pa.list_(pa.int32()))]
        if offsets:
            added.append(pa.array([e.offsets for e in found], pa.list_(pa.list_(pa.int32()))))
        yield _appended(block, *added)


def _decode(batches, source, ids: str) -> Iterator[pa.RecordBatch]:
    _, pieces = _tokenizer(source.value)
    for batch in batches:
        count = pc.fill_null(pc.list_value_length(batch.column(ids)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(count) // BATCH_TOKENS
        for at, to in itertools.pairwise([0, *np.flatnonzero(np.diff(group)) + 1, len(group)]):
            block = batch.slice(at, to - at)
            tokens = pieces.take(block.column(ids).flatten())
            _, edges, data = tokens.buffers()
            ends = np.frombuffer(edges, np.int32, len(tokens) + 1)[np.append(0, np.cumsum(count[at:to]))]
            data = data.to_pybytes() if data else b""
            yield _appended(block, pa.array([data[i:j].decode("utf-8", "replace") for i, j in itertools.pairwise(ends)], pa.string()))
