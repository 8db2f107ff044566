"""Token ids of whole texts, from a cache of the pieces between spaces.

A byte-level pre-tokenizer always starts a new pre-token at a space that is
followed by other text. So a text can be cut at those spaces, each piece can be
encoded by itself, and the results joined give what the whole text gives.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.textbatch import pieces

INNER_SPACE = re.compile(r" (?=\S)")
#: How byte-level BPE vocabularies of this kind split a text before merging.
PRE_TOKENS = (r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s""")


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _bytes_of_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class _Irregular(Exception):
    """A piece is empty or begins with white space: its text has runs of spaces."""


class PieceEncoder(dict):
    """Maps pieces of text that follow a space to ``keep(ids)``, and encodes unseen ones.

    It starts with the whole tokens: vocabulary strings proven to encode alone
    as one token. At ``max_pieces`` entries it goes back to those, which costs
    time but changes no result.
    """

    def __init__(self, definition: str, keep: Callable[[list[int]], object], max_pieces: int = 200_000):
        import tiktoken
        described = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        vocabulary = {t: n for t, n in described["model"]["vocab"].items() if t not in self.special}
        as_byte = _bytes_of_characters()
        ranks = {bytes(map(as_byte.__getitem__, t)): n for t, n in vocabulary.items()}
        self.encode = tiktoken.Encoding("pieces", pat_str=PRE_TOKENS, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self.keep, self.max_pieces = keep, max_pieces
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        strings = (t[1:].decode(errors="ignore") for t in ranks if t[:1] == b" ")
        self.whole = {}
        for text in strings:
            if text and not text[0].isspace() and " " not in text and len(ids := self.encode(" " + text)) == 1:
                self.whole[text] = keep(ids)
        super().__init__(self.whole)

    def __missing__(self, piece: str) -> object:
        if not piece or piece[0].isspace():
            raise _Irregular
        if len(self) >= self.max_pieces:
            self.clear()
            self.update(self.whole)
        kept = self[piece] = self.keep(self.encode(" " + piece))
        return kept

    def of(self, text: str) -> list:
        """What is kept for each piece of ``text``, in order."""
        if not text:
            return []
        if self.special and any(map(text.__contains__, self.special)):
            return [self.keep([self.special[part]] if part in self.special else self.encode(part))
                    for part in self.cut_special.split(text) if part]
        head, *rest = text.split(" ")
        try:
            return [self.keep(self.encode(head)), *map(self.__getitem__, rest)]
        except _Irregular:
            head, *rest = INNER_SPACE.split(text)
            return [self.keep(self.encode(head)), *map(self.__getitem__, rest)]


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit values."""
    kept = array("I", ids)
    return kept.tobytes()


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 512,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text: ``n_bytes``, ``n_tokens``, ``over_limit``.

    Vocabulary strings that encode alone as one token are looked up, other
    pieces between spaces are merged once and remembered. One row per input row,
    repeated rows included; a null or empty text has 0 bytes and 0 tokens, and a
    null id stays null. Other columns of ``documents`` are ignored.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def count(batches):
        encoder = PieceEncoder(definition.value, len)
        for batch in pieces(batches):
            texts = batch.column("text").to_pylist()
            n_tokens = np.array([sum(encoder.of(t)) if t else 0 for t in texts], np.int64)
            n_bytes = np.array([len(t.encode()) if t else 0 for t in texts], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes), pa.array(n_tokens), pa.array(n_tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
