"""Byte-level BPE encoding and decoding with a local rank file.

Each task builds one encoder from the broadcast rank file and encodes whole
texts.  Long texts are cut into parts first, at blanks where the split pattern
always starts a new piece, so the ids equal those of the text in one piece and
memory stays bounded by the part.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

# How the vocabulary splits text into the pieces it merges bytes in.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

RANK_FILE = "byte_bpe_50k.tiktoken"

# Texts beyond this many characters are encoded in parts of about this length.
PART_CHARS = 100_000

# White space beyond this many characters is too long for the pattern.  All of it but the last
# character is one piece, or all where the text ends with it.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

# A blank between two visible characters: no piece spans the place before it.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


def encoder(rank_file: bytes) -> tiktoken.Encoding:
    """An encoder for the contents of a rank file."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def text_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """The text in parts that encode separately to the ids of the whole.

    A part is longer than ``part_chars`` where no blank between visible
    characters follows.
    """
    start = 0
    while len(text) - start > part_chars:
        cut = SAFE_CUT.search(text, start + part_chars)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    """Token ids of the whole text; none for a null or empty one."""
    ids, start = [], 0
    text = text or ""
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        ids += encode_parts(encoding, text[start:space.start()])
        ids += encoding._encode_single_piece(text[space.start():end])
        start = end
    return ids + encode_parts(encoding, text[start:])


def encode_parts(encoding: tiktoken.Encoding, text: str) -> list[int]:
    return [token for part in text_parts(text) for token in encoding.encode_ordinary(part)]


def read_ranks(spark: SparkSession, tokenizer_dir: str | None = None, rank_file: str = RANK_FILE) -> bytes:
    """Contents of a rank file of the folder, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], rank_file), "rb") as file:
        return file.read()


def _map_texts(docs: DataFrame, columns: list[str], text_col: str, ranks: bytes, schema: str,
               prepare: Callable[[tiktoken.Encoding], Callable[[pd.Series], dict]]) -> DataFrame:
    """The given columns and new ones made of ``text_col``, batch by batch.

    ``prepare`` gets a task's encoder and returns what makes the new columns.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        convert = prepare(encoder(shipped.value))
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                yield part[columns].assign(**convert(part["_input"]))

    source = docs.select(*(F.col(f"`{c}`") for c in columns), F.col(f"`{text_col}`").alias("_input"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.drop("_input").schema)
    return source.mapInPandas(run, f"{kept}, {schema}" if kept else schema)


def encode_texts(docs: DataFrame, ranks: bytes, text_col: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``ids``, the token ids of each whole text (none for null)."""
    return _map_texts(docs, list(keep), text_col, ranks, "ids array<int>",
                      lambda encoding: lambda texts: {"ids": [encode(encoding, t) for t in texts]})


def decode_ids(tokens: DataFrame, ranks: bytes, ids_col: str = "ids",
               keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``decoded``, the raw bytes of each row's ids (none for null).

    Ids cut out of a text may end inside a character, so bytes are returned, not text.
    """
    return _map_texts(tokens, list(keep), ids_col, ranks, "decoded binary", lambda encoding: lambda ids: {
        "decoded": [b"" if i is None else encoding.decode_bytes(list(i)) for i in ids]})


def round_trip_digests(docs: DataFrame, ranks: bytes, text_col: str = "text",
                       keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode each whole text and decode it again, returning digests of both.

    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by single spaces)
    and ``decoded_sha256`` (of the decoded bytes) stand in for the ids and the
    text, which need not leave the task.  A null text counts as empty; rows
    with repeated ids are all returned.
    """
    def prepare(encoding: tiktoken.Encoding) -> Callable[[pd.Series], dict]:
        decimals = [str(i) for i in range(encoding.n_vocab)]

        def digests(texts: pd.Series) -> dict:
            out = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            for text in texts:
                ids = encode(encoding, text)
                listed = " ".join([decimals[i] for i in ids])
                out["n_tokens"].append(len(ids))
                out["ids_sha256"].append(hashlib.sha256(listed.encode()).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(encoding.decode_bytes(ids)).hexdigest())
            return out

        return digests

    return _map_texts(docs, list(keep), text_col, ranks,
                      "n_tokens long, ids_sha256 string, decoded_sha256 string", prepare)
