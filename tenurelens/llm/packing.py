"""Packing tokenized documents into fixed windows by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tenurelens.llm.tables import send_small_batches

#: Blanks that every tokenizer splits at; other white space stays for the tokenizer to judge.
CHUNK = re.compile(r"[^ \t\n\r]+")
#: Chunks cut further between words and ASCII punctuation, for fewer different ones.
SPLIT_CHUNK = re.compile(r"[^ \t\n\r!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+")
#: Where that cut or lower-casing could change tokens: contractions, control characters, the dotted I, the capital
#: sigma, special tokens, and punctuation beside other symbols or combining marks.
UNSAFE = re.compile(r"['İΣ\x00-\x08\x0b\x0c\x0e-\x1f\x7f]|<\||[!-/:-@\[-`{-~][^\x00-\x7f\w]|[^\x00-\x7f\w][!-/:-@\[-`{-~]")
#: Texts without any of these have no such place; most are cleared by this faster search.
SUSPECT = re.compile(r"['İΣ<\x00-\x08\x0b\x0c\x0e-\x1f\x7f]|[^\x00-\x7f\w]")
CACHED_CHUNKS = 800_000
PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class ChunkTokenizer:
    """Token ids of texts, remembered per blank-separated chunk.

    Right for tokenizers that ignore case, drop white space and join
    neither it nor punctuation with the words beside it. The memory is emptied when it holds more than ``remembered`` chunks.
    """

    def __init__(self, definition: str, remembered: int = CACHED_CHUNKS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [
            CHUNK.findall(text) if SUSPECT.search(text) and UNSAFE.search(text) else SPLIT_CHUNK.findall(text.lower())
            for text in texts
        ]
        known = self.known
        if len(known) > self.remembered:
            known.clear()
        new = list(set(chain.from_iterable(split)).difference(known))
        for chunk, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[chunk] = struct.pack(f"<{len(found.ids)}I", *found.ids)
        return [b"".join(map(known.__getitem__, chunks)) for chunks in split]


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str, remembered: int) -> ChunkTokenizer:
    """One tokenizer per Python worker, so later tasks find the chunks of earlier ones."""
    return ChunkTokenizer(definition, remembered)


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, by Karmarkar-Karp differencing.

    Every piece starts as a partition with one filled window. The two
    partitions with the widest gaps between their windows are merged, the
    fullest window of one with the emptiest of the other, until one is left.
    """
    into = np.arange(len(sizes))  # the piece whose window a piece joined
    first = [(-int(n), i, None) for i, n in enumerate(sizes)]
    heapq.heapify(first)

    def opened(i: int, held: tuple | None, gap: int) -> tuple[np.ndarray, np.ndarray]:
        if held:
            return held
        sums, roots = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[-1], roots[-1] = gap, i
        return sums, roots

    serial = len(sizes)
    while len(first) > 1:
        gap, i, held = heapq.heappop(first)
        a, ra = opened(i, held, -gap)
        gap, i, held = heapq.heappop(first)
        b, rb = opened(i, held, -gap)
        b, rb = b[::-1], rb[::-1]
        both = (ra >= 0) & (rb >= 0)
        into[rb[both]] = ra[both]
        sums, roots = a + b, np.maximum(ra, rb)
        roots[both] = ra[both]
        order = np.argsort(sums, kind="stable")
        sums, roots = sums[order], roots[order]
        sums -= sums[0]
        serial += 1
        heapq.heappush(first, (-int(sums[-1]), serial, (sums, roots)))
    while (into[into] != into).any():
        into = into[into]
    return np.unique(into, return_inverse=True)[1]


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Near-equal windows within ``capacity``; their number rises until the fullest one fits."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        found = difference(sizes, windows)
        over = int(np.bincount(found, weights=sizes).max()) - capacity
        if over <= 0:
            return found
        windows += -(-windows * over // capacity)


def cut(tokens: int, capacity: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full windows, then near-equal pieces up to ``longest``."""
    full = tokens - tokens % capacity
    pieces = [(at, capacity) for at in range(0, full, capacity)]
    if rest := tokens - full:
        edges = np.linspace(full, tokens, -(-rest // longest) + 1).astype(int)
        pieces += [(int(a), int(b - a)) for a, b in zip(edges, edges[1:], strict=False)]
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    end_id: int = 1,
    longest_piece: int = 512,
    group: int = 2048,
    remembered: int = CACHED_CHUNKS,
) -> DataFrame:
    """Tokenize whole documents and pack them into sequences of at most ``capacity`` ids.

    A document's ids are those of the tokenizer, then ``end_id``. Full windows
    become sequences as they are. The rest is cut into near-equal pieces of at
    most ``longest_piece`` ids, and every ``group`` pieces are dealt to
    near-equal windows by differencing. Tasks pack their own documents:
    nothing is shuffled, and one partition wastes less than a window a group.

    Returns a row per piece: doc_id, start (ids of its document before it),
    length, doc_tokens, sequence_id, offset (in the sequence) and ids
    (little-endian unsigned 32-bit). Null texts count as empty, so each row of
    ``docs`` has one piece at least; repeated rows are packed repeatedly.

    Each Python worker keeps the ids of up to ``remembered`` chunks of text, also
    after the job: fewer take less memory and more time, for the same result.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    send_small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(shared.value, remembered)
        next_id = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []
        done: list[tuple] = []

        def settle() -> None:
            nonlocal next_id
            found = fill_windows(np.array([len(p[-1]) // 4 for p in waiting]), capacity)
            offsets = [0] * (int(found.max()) + 1)
            for window, piece in zip(found.tolist(), waiting, strict=True):
                done.append((*piece[:-1], next_id + window, offsets[window], piece[-1]))
                offsets[window] += len(piece[-1]) // 4
            next_id += len(offsets)
            waiting.clear()

        def table() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True))
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type)]
                + [pa.array(c, pa.int64()) for c in columns[1:-1]]
                + [pa.array(columns[-1], pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        id_type = None
        end = struct.pack("<I", end_id)
        for batch in batches:
            id_type = batch.schema.field(0).type
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256).to_pydict()
                texts = tokenizer.encode([text or "" for text in part["text"]])
                for doc_id, held in zip(part["doc_id"], (ids + end for ids in texts), strict=True):
                    tokens = len(held) // 4
                    for start, length in cut(tokens, capacity, longest_piece):
                        piece = (doc_id, start, length, tokens)
                        ids = held[4 * start : 4 * (start + length)]
                        if length == capacity:
                            done.append((*piece, next_id, 0, ids))
                            next_id += 1
                        else:
                            waiting.append((*piece, ids))
                    if len(waiting) >= group:
                        settle()
                if len(done) >= group:
                    yield table()
        if waiting:
            settle()
        if done:
            yield table()

    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, {PIECES}")
