"""Fill-in-the-middle training texts: the middle of a document moves to its end.

A text is cut at two of its units, runs of letters or single other characters,
into prefix, middle and suffix, which are put in another order with a mark before
each. The cuts, and whether a text is changed at all, follow from the SHA-2 digest
of a seed and the document's id, so a rerun gives the same texts.

Texts travel as pieces of at most :data:`PIECE_UNITS` units, keyed by document and
place in the output. Spark sorts the pieces of each partition, and the output is
then streamed piece by piece, so no task joins a long text unless asked for it.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Where the part after each mark stands in the document.
ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
PIECE_UNITS = 8192
PLAIN_FROM = 90
SUFFIX_FIRST_BELOW = 20
#: Bytes of text that a task sorts at a time.
PARTITION_BYTES = 32 << 20
#: Place of the record that describes a document, before all its pieces.
HEAD = -1

TEXTS = "doc_id {id}, form string, text string"
DIGESTS = ("doc_id {id}, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, "
           "restored_sha256 string")


def unit_starts(text: str) -> np.ndarray:
    """Where each unit of a text starts, in code points, and then the text's length."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    other = ((codes | 32) - np.uint32(97)) >= 26
    starts = other.copy()
    starts[1:] |= other[:-1]
    starts[:1] = True
    return np.append(np.flatnonzero(starts), len(text))


def arrange(text: str, doc_id: object, seed: int) -> tuple[tuple, list[bytes]]:
    """Description (n, form, prefix_chars, middle_chars) of a document and the pieces of its output in order."""
    at = unit_starts(text)
    n = len(at) - 1
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))

    def pieces(first: int, last: int) -> Iterator[bytes]:
        for i in range(first, last, PIECE_UNITS):
            yield text[at[i]:at[min(i + PIECE_UNITS, last)]].encode("utf-8", "surrogatepass")

    if not text or any(mark.decode() in text for mark in ORDER) or h3 % 100 >= PLAIN_FROM:
        return (n, "plain", None, None), list(pieces(0, n))
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = [PREFIX, *pieces(0, a)], [MIDDLE, *pieces(a, b)], [SUFFIX, *pieces(b, n)]
    suffix_first = h4 % 100 < SUFFIX_FIRST_BELOW
    parts = [suffix, prefix, middle] if suffix_first else [prefix, suffix, middle]
    return (n, "spm" if suffix_first else "psm", int(at[a]), int(at[b] - at[a])), list(itertools.chain(*parts))


def _document(key: tuple[int, int]) -> int:
    return key[0]


def _by_document(records: Iterable[tuple]) -> Iterator[tuple[int, tuple, Iterator[bytes]]]:
    """Each document of sorted records: its number, its description and its pieces."""
    for number, group in itertools.groupby(records, lambda record: record[0][0]):
        yield number, next(group)[1], (piece for _, piece in group)


def sorted_pieces(df: DataFrame, text: str, key: str, seed: int) -> RDD:
    """Records ((document, place), piece), sorted, with all of a document in one partition."""
    def cut(partition: int, rows: Iterator[Row]) -> Iterator[tuple]:
        for i, (doc_id, body) in enumerate(rows):
            number = (partition << 33) + i
            head, pieces = arrange(body or "", doc_id, seed)
            yield (number, HEAD), (doc_id, *head)
            for place, piece in enumerate(pieces):
                yield (number, place), piece

    rows = df.select(key, text).rdd
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    partitions = max(rows.getNumPartitions(), size // PARTITION_BYTES + 1)
    return rows.mapPartitionsWithIndex(cut).repartitionAndSortWithinPartitions(partitions, _document)


def restored(pieces: RDD) -> RDD:
    """The same records in the order of the original texts, told from the marks in the output alone.

    The description gains the digest of the output. Documents keep their
    partition, so pieces are sorted again but don't move.
    """
    def rekey(records: Iterator[tuple]) -> Iterator[tuple]:
        for number, head, output in _by_document(records):
            digest, part = hashlib.sha256(), 0
            for place, piece in enumerate(output):
                digest.update(piece)
                if head[2] != "plain" and piece in ORDER:
                    part = ORDER[piece]
                else:
                    yield (number, (part << 40) + place), piece
            yield (number, HEAD), (*head, digest.hexdigest())

    return pieces.mapPartitions(rekey, preservesPartitioning=True).repartitionAndSortWithinPartitions(
        pieces.getNumPartitions(), _document)


def infill_texts(df: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 1) -> DataFrame:
    """The training texts: one row (doc_id, form, text) per document.

    Form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``: the text as it was, for a tenth of the documents, empty texts and
    those that hold a mark themselves. A null text is empty. Repeated rows give
    repeated results, rows without an id share one set of cuts, and other columns
    are left out. The rows should come from a stored table, as a lost task reads
    its part again and must find the same rows in the same order.
    """
    def join(records: Iterator[tuple]) -> Iterator[tuple]:
        for _, (doc_id, _, form, *_), output in _by_document(records):
            yield doc_id, form, b"".join(output).decode("utf-8", "surrogatepass")

    return df.sparkSession.createDataFrame(sorted_pieces(df, text, key, seed).mapPartitions(join),
                                           TEXTS.format(id=df.schema[key].dataType.simpleString()), verifySchema=False)


def infill_digests(df: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 1) -> DataFrame:
    """What :func:`infill_texts` makes of each document, and proof that it can be undone.

    One row (doc_id, n, form, prefix_chars, middle_chars, output_sha256,
    restored_sha256) per document: its units, form and the lengths of the parts in
    code points, the SHA-2 digest of the output, and that of the text put together
    again from the output. Odd rows count as in :func:`infill_texts`.
    """
    def check(records: Iterator[tuple]) -> Iterator[tuple]:
        for _, head, original in _by_document(records):
            digest = hashlib.sha256()
            for piece in original:
                digest.update(piece)
            yield (*head, digest.hexdigest())

    return df.sparkSession.createDataFrame(restored(sorted_pieces(df, text, key, seed)).mapPartitions(check),
                                           DIGESTS.format(id=df.schema[key].dataType.simpleString()), verifySchema=False)
