"""Packing documents into token sequences of a fixed length, with little left empty.

Texts become token ids, longer ones are cut into pieces, and pieces shorter than
a sequence are packed by best-two-fit: a sequence is filled greedily, then its
smallest piece gives way to two unpacked ones if those fill the gap better.
Packing sees only lengths, in blocks of bounded size.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.storage import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces packed together. Each block may leave one sequence half empty, which is lost in tens of thousands.
BLOCK = 50_000
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space so long that looking for the end of it would exhaust the split pattern. All but its last character is one token run.
LONG_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}"


def load_vocabulary(tokenizer_file: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings and special tokens with their ids, from a byte-level BPE file of the ``tokenizers`` library."""
    with open(tokenizer_file, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    # The file writes each byte as a printable character: itself where printable, else the next from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items()
            if token not in special}, special


def make_encoder(vocabulary: tuple[dict[bytes, int], dict[str, int]]) -> Callable[[str], list[int]]:
    """A function from a text to its token ids."""
    import tiktoken

    ranks, special = vocabulary
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    unsplit = tiktoken.Encoding("spaces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens=special)

    def encode_part(text: str) -> list[int]:
        return (encoding.encode(text, allowed_special="all") if any(s in text for s in special)
                else encoding.encode_ordinary(text))

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for run in re.finditer(LONG_SPACE, text):
            end = run.end() - (run.end() < len(text))
            ids += encode_part(text[at:run.start()]) + unsplit.encode_ordinary(text[run.start():end])
            at = end
        return ids + encode_part(text[at:]) if at else encode_part(text)

    return encode


def token_pieces(df: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text",
                 length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Rows (id, piece, start, length, ids): each document's ids and an end id, cut into pieces.

    All pieces but the first are full. ``ids`` holds little-endian unsigned
    32-bit numbers. A null or empty text is its end id alone.
    """
    vocabulary = load_vocabulary(tokenizer_file)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = make_encoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.iloc[at:at + 500], []
                for key, body in zip(part[id_column].tolist(), part[text].tolist(), strict=True):
                    ids = np.array([*(encode(body) if body else ()), end_id], "<u4")
                    ends = range((len(ids) - 1) % length + 1, len(ids) + 1, length)
                    start = 0
                    for piece, end in enumerate(ends):
                        rows.append((key, piece, start, end - start, ids[start:end].tobytes()))
                        start = end
                out = pd.DataFrame(rows, columns=[id_column, "piece", "start", "length", "ids"])
                yield out.astype({id_column: "Int64"})

    return df.select(F.col(id_column).cast("long"), text).mapInPandas(
        cut, f"`{id_column}` long, piece int, start long, length long, ids binary")


def best_two_fit(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each length; every length must be between 1 and ``size``."""
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    for i, n in enumerate(lengths):
        waiting[n].append(i)
    count = np.array([len(w) for w in waiting])
    numbers = np.arange(size + 1)
    floor = np.maximum.accumulate(np.where(count > 0, numbers, 0))  # the longest waiting one up to each length

    def change(n: int, by: int) -> None:
        nonlocal floor
        count[n] += by
        if count[n] == max(by, 0):  # the last one went, or the first one came
            floor = np.maximum.accumulate(np.where(count > 0, numbers, 0))

    sequence, offset = [0] * len(lengths), [0] * len(lengths)
    number, left = 0, len(lengths)
    while left:
        chosen, gap = [], size
        while n := int(floor[gap]):
            chosen.append(n)
            change(n, -1)
            gap -= n
        if gap:
            smallest = chosen[-1]
            room = gap + smallest
            first = np.flatnonzero(count[:room + 1])
            second = floor[room - first]
            alone = (second == first) & (count[first] < 2)
            second = np.where(alone, floor[np.maximum(first - 1, 0)], second)
            both = np.where(second > 0, first + second, 0)
            if len(both) and both.max() > smallest:
                best = int(both.argmax())
                pair = [int(first[best]), int(second[best])]
                change(smallest, 1)
                for n in pair:
                    change(n, -1)
                chosen[-1:] = pair
        at = 0
        for n in chosen:
            i = waiting[n].pop()
            sequence[i], offset[i] = number, at
            at += n
        number += 1
        left -= len(chosen)
    return sequence, offset


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with a unique ``piece_key`` and a ``length``.

    A full piece is a sequence by itself. ``sequence_id`` is unique but has
    gaps; offsets run from 0 without any.
    """
    short = pieces.where(F.col("length") < size).select("piece_key", F.col("length").cast("int"))
    blocks = -(-short.count() // BLOCK)

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_two_fit(block["length"].tolist(), size)
        first = int(block["_block"].iloc[0]) << 32
        return pd.DataFrame({"piece_key": block["piece_key"], "sequence_id": [2 * (first + s) for s in sequence],
                             "offset": offset}).astype("int64")

    placed = (short.withColumn("_block", F.pmod(F.xxhash64("piece_key"), F.lit(max(1, blocks))))
              .groupBy("_block").applyInPandas(pack, "piece_key long, sequence_id long, offset long"))
    return pieces.join(placed, "piece_key", "left").withColumns({
        "sequence_id": F.coalesce("sequence_id", 2 * F.col("piece_key") + 1),
        "offset": F.coalesce("offset", F.lit(0).cast("long"))})


def pack_documents(df: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text",
                   keep_ids: bool = True, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row (id, piece, start, length, ids, ids_crc32, sequence_id, offset) per piece of a document.

    Laying the ``ids`` of a sequence one after the other by ``offset`` gives the
    training sequence; ``keep_ids=False`` leaves them out where only the plan is
    wanted. Repeated rows are packed as often as they come.
    """
    pieces = token_pieces(df, tokenizer_file, id_column, text, size, end_id).withColumn("ids_crc32", F.crc32("ids"))
    pieces = pieces if keep_ids else pieces.drop("ids")
    stored = materialize(pieces.withColumn("piece_key", F.monotonically_increasing_id()), "token-pieces")
    return pack_pieces(stored, size).drop("piece_key")
