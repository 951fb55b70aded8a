"""Packing documents into training sequences, in order, with little padding.

Documents are laid end to end and cut into windows of at most ``length`` tokens.  Cuts
fall at document ends and, for a penalty, at sentence ends inside a document.  Dynamic
programming picks the cuts with the least padding plus penalties.  As the padding of a
window is a constant minus the distance of its cuts, the best earlier cut is the least of
(cost - position) over a sliding window, which a monotone queue gives in constant time.

Each task packs the rows of its partition in their order and streams: it keeps the
tokens of one batch of windows and hands the unfinished end to the next.  The last rest
of a partition is cut at powers of two, which need no padding, so that many small
partitions waste no more than one large one.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.llm.arrow_rows import slices, texts
from vintagekit.llm.word_ids import VOCABULARY, tokenizer_file, word_encoder
from vintagekit.sources.tables import read_table

LENGTH = 4096
END_ID = 2
#: Tokens of padding that are as bad as a cut inside a document: at a sentence end, or
#: within a sentence that is longer than ``STRIDE``.
SENTENCE_CUT, WORD_CUT = 4, 40
STRIDE = 128
#: Tokens gathered before windows are chosen: some hundreds of windows.
BATCH_TOKENS = 1 << 20

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


def best_cuts(positions: list[int], penalties: list[int], length: int, last: bool) -> list[int]:
    """Cut positions, ascending, of the cheapest windows from 0.

    ``positions`` are the allowed cuts, ascending, with gaps of at most ``length``.
    With ``last`` the final position is cut; otherwise the cheapest cut within the last
    ``length`` tokens ends the choice, and what follows it is left over.
    """
    positions, penalties = [0, *positions], [0, *penalties]
    cost, came = [0] * len(positions), [0] * len(positions)
    queue: deque[tuple[int, int, int]] = deque([(0, 0, 0)])  # (cost + position, position, index), keys ascending
    for j in range(1, len(positions)):
        at = positions[j]
        while queue[0][1] < at - length:
            queue.popleft()
        key, _, came[j] = queue[0]
        cost[j] = key + length - at + penalties[j]
        key = cost[j] + at
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, at, j))
    j = len(positions) - 1
    if not last:
        first = next(k for k, at in enumerate(positions) if at > positions[-1] - length)
        j = min(range(max(1, first), len(positions)), key=cost.__getitem__)
    cuts = []
    while j:
        cuts.append(positions[j])
        j = came[j]
    return cuts[::-1]


def powers_of_two(start: int, end: int) -> list[int]:
    """Cuts that split ``start``..``end`` into pieces whose lengths are powers of two."""
    cuts = []
    while start < end:
        start += 1 << (end - start).bit_length() - 1
        cuts.append(start)
    return cuts


class _Packer:
    """Packs one partition: documents go in, pieces come out."""

    def __init__(self, length: int, ends_sentence: np.ndarray, first_sequence: int) -> None:
        self.length, self.ends_sentence, self.sequence = length, ends_sentence, first_sequence
        self.docs: list[tuple[int | None, int, int, bytes]] = []  # (id, tokens, start of what is left, what is left)
        self.held = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, len(ids) // 4, 0, ids))
        self.held += len(ids) // 4

    def _allowed(self) -> tuple[list[int], list[int]]:
        ids = np.frombuffer(b"".join(d[3] for d in self.docs), "<u4")
        ends = np.cumsum([len(d[3]) // 4 for d in self.docs])
        sentence = np.flatnonzero(self.ends_sentence[ids]) + 1
        cuts = np.union1d(sentence, ends)
        stride = min(STRIDE, self.length)
        gaps = np.diff(cuts, prepend=0)
        if (gaps > stride).any():  # sentences that no window could hold get more cuts
            more = [np.arange(b - g + stride, b, stride) for b, g in zip(cuts[gaps > stride], gaps[gaps > stride])]
            cuts = np.union1d(cuts, np.concatenate(more))
        penalty = np.full(len(cuts), WORD_CUT)
        penalty[np.isin(cuts, sentence, assume_unique=True)] = SENTENCE_CUT
        penalty[np.searchsorted(cuts, ends)] = 0
        return cuts.tolist(), penalty.tolist()

    def pack(self, last: bool) -> Iterator[tuple]:
        """Rows of the windows chosen among the documents held."""
        if not self.docs:
            return
        cuts = best_cuts(*self._allowed(), self.length, last)
        if last:
            before = cuts[-2] if len(cuts) > 1 else 0
            cuts[-1:] = powers_of_two(before, cuts[-1])
        docs, at, offset = deque(self.docs), 0, 0
        for cut in cuts:
            while at < cut:
                doc_id, tokens, start, ids = docs.popleft()
                n = min(len(ids) // 4, cut - at)
                yield doc_id, start, n, tokens, self.sequence, offset, ids[: 4 * n]
                if 4 * n < len(ids):
                    docs.appendleft((doc_id, tokens, start + n, ids[4 * n :]))
                at, offset = at + n, offset + n
            self.sequence, offset = self.sequence + 1, 0
        self.docs, self.held = list(docs), self.held - at


def pack_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   end_id: int = END_ID, tokenizer_dir: str | None = None) -> DataFrame:
    """One row for each piece of a document in a sequence.

    ``start``: the document's tokens before the piece; ``offset``: where it lies in its
    sequence; ``ids``: little-endian unsigned 32-bit integers.  Every token, with the
    ``end_id`` of each document, lies in exactly one piece.  A null text is an empty one
    and gives its end id alone; repeated rows and ids are packed each for itself; an
    empty table gives no rows.  Other columns of ``docs`` don't matter.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file(VOCABULARY, tokenizer_dir))
        packer = _Packer(length, encoder.ends_sentence, TaskContext.get().partitionId() << 33)
        end = end_id.to_bytes(4, "little")

        def rows(last: bool) -> pa.RecordBatch:
            found = list(zip(*packer.pack(last))) or [[]] * len(_SCHEMA)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(found, _SCHEMA)], schema=_SCHEMA)

        for batch in slices(batches, 200):
            for doc_id, ids in zip(batch.column("id").to_pylist(), encoder.encode_all(texts(batch, "text"))):
                packer.add(doc_id, ids + end)
            if packer.held >= BATCH_TOKENS:
                yield rows(last=False)
        yield rows(last=True)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, PIECES)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of ``pack_documents`` with a checksum in place of their ids."""
    return pack_documents(docs).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                                       "sequence_id", "offset")


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all stored documents."""
    return packed_pieces(read_table(spark, tables_dir, "documents"))
