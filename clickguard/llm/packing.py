"""Pack documents into training sequences with little padding.

Documents are tokenized, joined in order and cut into windows.  Dynamic
programming chooses the cuts among the ends of documents and sentences so that
padding and penalties for documents cut in two are smallest; a monotone queue
keeps the best start of a window, so each possible cut is looked at once.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 1024
END_TOKEN = 0
SENTENCE_PENALTY = 4.0
WORD_PENALTY = 12.0
LONGEST_STEP = 24
BLOCK_TOKENS = 1 << 20

# How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizer:
    """Byte-level BPE over a vocabulary folder; gives ids as little-endian unsigned 32-bit bytes.

    The folder holds the vocabulary as ``<name>.json`` and as ranks in
    ``<name>.tiktoken``.  Both give the same ids; the ranks are several times
    faster, and the other reads texts that contain a special token.
    """

    def __init__(self, folder: str, name: str):
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ordinary = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tokenizers.Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
        self.special = [token.content for token in self.whole.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.ordinary.encode_ordinary(text)).tobytes()


_tokenizers: dict[tuple[str, str], Tokenizer] = {}


def tokenizer(folder: str, name: str) -> Tokenizer:
    """The tokenizer of a vocabulary, loaded once in a process."""
    if (folder, name) not in _tokenizers:
        _tokenizers[folder, name] = Tokenizer(folder, name)
    return _tokenizers[folder, name]


def best_cuts(ends: list[int], penalties: list[float], window: int, final: bool) -> list[int]:
    """The cut positions that minimise padding plus penalties.

    ``ends`` are the possible cuts in order, at most ``window`` apart; the last
    is the end of the tokens and becomes a cut if ``final``.  Otherwise the last
    window is left open, without cost for its padding.
    """
    position, best, came_from = [0, *ends], [0.0], [0]
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    oldest = 0
    for at, penalty in zip(ends, penalties):
        while position[queue[0][1]] < at - window:
            queue.popleft()
        low, start = queue[0]
        cost = low + window - at + penalty
        best.append(cost)
        came_from.append(start)
        reach = cost + at
        while queue and queue[-1][0] >= reach:
            queue.pop()
        queue.append((reach, len(best) - 1))
    last = len(ends)
    if not final:
        while position[oldest] < position[last] - window:
            oldest += 1
        last = min(range(oldest, last + 1), key=best.__getitem__)
    cuts = []
    while last:
        cuts.append(position[last])
        last = came_from[last]
    return cuts[::-1]


class Packer:
    """Cuts the documents of one task into sequences, a block of tokens at a time."""

    def __init__(self, window: int, sentence_ends: np.ndarray, first_sequence: int):
        self.window, self.sentence_ends, self.sequence = window, sentence_ends, first_sequence
        self.open: list[tuple] = []  # (id, document's tokens, tokens before, ids)
        self.size = 0

    def add(self, key, ids: bytes) -> Iterator[tuple]:
        self.open.append((key, len(ids) // 4, 0, ids))
        self.size += len(ids) // 4
        if self.size >= BLOCK_TOKENS:
            yield from self.flush(final=False)

    def possible_cuts(self) -> tuple[list[int], list[float]]:
        """Ends of documents and sentences, and steps within long sentences, with their penalties."""
        ids = np.frombuffer(b"".join(part[3] for part in self.open), "<u4")
        penalty = np.full(len(ids) + 1, np.inf)
        sentences = np.flatnonzero(self.sentence_ends[ids]) + 1
        documents = np.cumsum([len(part[3]) // 4 for part in self.open])
        known = np.union1d(sentences, documents)
        gaps = np.diff(known, prepend=0)
        for end, gap in zip(known[gaps > LONGEST_STEP].tolist(), gaps[gaps > LONGEST_STEP].tolist()):
            penalty[end - gap + LONGEST_STEP : end : LONGEST_STEP] = WORD_PENALTY
        penalty[sentences] = SENTENCE_PENALTY
        penalty[documents] = 0
        ends = np.flatnonzero(np.isfinite(penalty))
        return ends.tolist(), penalty[ends].tolist()

    def flush(self, final: bool) -> Iterator[tuple]:
        """Pieces (id, start, length, ids, document's tokens, sequence, offset) of all closed windows."""
        if not self.open:
            return
        cuts = deque(best_cuts(*self.possible_cuts(), self.window, final))
        parts, self.open = deque(self.open), []
        begin = done = 0  # where the window and the next part begin
        while parts and cuts:
            key, total, before, ids = parts.popleft()
            length = min(len(ids) // 4, cuts[0] - done)
            if length:
                yield key, before, length, ids[: 4 * length], total, self.sequence, done - begin
            if 4 * length < len(ids):
                parts.appendleft((key, total, before + length, ids[4 * length :]))
            done += length
            if done == cuts[0]:
                begin = cuts.popleft()
                self.sequence += 1
        self.open = list(parts)
        self.size = sum(len(part[3]) // 4 for part in self.open)


def pack(
    docs: DataFrame, folder: str, vocabulary: str = "byte_bpe_50k", id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """Pieces of documents with their place in sequences of at most ``window`` tokens.

    Each task packs the documents it reads, in their order, so no text is
    shuffled.  ``ids`` holds a piece's token ids as little-endian unsigned 32-bit
    numbers; ``start`` counts the document's tokens before the piece and
    ``doc_tokens`` all of them, with the end token that follows each text.  A null
    or empty text is that end token alone.  Rows with the same or no id are packed
    like others; further columns are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    end = array("I", [END_TOKEN]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(folder, vocabulary)
        sentence_ends = np.zeros(encoder.whole.get_vocab_size(), bool)
        for mark in (".", "!", "?", "\n"):
            sentence_ends[np.frombuffer(encoder.encode(f"a{mark}"), "<u4")[-1]] = True
        packer = Packer(window, sentence_ends, TaskContext.get().partitionId() << 33)
        kind = None

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, k) for c, k in zip(zip(*pieces), [kind, *kinds])]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            kind = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if pieces := list(packer.add(key, encoder.encode(text.as_py() or "") + end)):
                    yield batch_of(pieces)
        if pieces := list(packer.flush(final=True)):
            yield batch_of(pieces)

    schema = rows.select("id", *[F.lit(None).cast("binary" if n == "ids" else "bigint").alias(n) for n in names[1:]]).schema
    return rows.mapInArrow(cut, schema)
