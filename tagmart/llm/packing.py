"""Packing tokenised documents into fixed-length training sequences, with every
sequence holding the sources in their target proportions.

The tokens of a source form one queue. A deficit round robin serves the queues:
in each round every queue earns its share of one sequence, and it sends a chunk
whenever what it has earned covers one; what is left is carried into the next
round. The chunk that a queue sends in a round, and so the place of every token,
follows from the queue sizes alone. Each task can therefore place its own
documents, with the deficits that all earlier rounds have left, and no task
waits for another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagmart.llm.tables import store

# Words whose tokens a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 500_000
# How byte-level BPE cuts a text before it merges bytes.
PIECES = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_encoders: dict[tuple, Encoder] = {}


class Irregular(Exception):
    """A text whose white space doesn't part its words singly."""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable characters for themselves, the others from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder(dict):
    """Token ids of texts as little-endian bytes; maps each word to its ids.

    Byte-level BPE never joins a word with the white space after it, so a text
    can be cut wherever white space begins and encoded word by word. Most words
    follow a single space or line end; texts where that is not so are cut by a
    slower expression. The merges are those of the tokenizer file, applied by a
    faster library.
    """

    def __init__(self, path: str, end_id: int):
        import tiktoken
        from tokenizers import Tokenizer

        tokenizer, letters = Tokenizer.from_file(path), byte_letters()
        self.special = {str(t.content): i for i, t in tokenizer.get_added_tokens_decoder().items()}
        ranks = {bytes(letters[c] for c in token): i for token, i in tokenizer.get_vocab().items()
                 if token not in self.special}
        self.bpe = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=self.special)
        self.kind = np.dtype("<u2" if tokenizer.get_vocab_size() <= 65536 else "<u4")
        self.end = np.array([end_id], self.kind).tobytes()

    def ids(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return np.array(self.bpe.encode(text, allowed_special="all"), self.kind).tobytes()
        return np.array(self.bpe.encode_ordinary(text), self.kind).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise Irregular
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = self.ids(word if word[0] == "\n" else " " + word)
        return found

    def encode(self, text: str) -> bytes:
        first, *words = text.replace("\n", " \n").split(" ")
        try:
            if words and (not first or first[-1].isspace()):
                raise Irregular
            return b"".join([self.ids(first), *map(self.__getitem__, words), self.end])
        except Irregular:
            return b"".join([*map(self.ids, re.split(r"(?<=\S)(?=\s)", text)), self.end])


def encoder(path: str, end_id: int) -> Encoder:
    """One encoder per Python worker and tokenizer file."""
    if (path, end_id) not in _encoders:
        _encoders[path, end_id] = Encoder(path, end_id)
    return _encoders[path, end_id]


class RoundRobin:
    """Where each queue's chunks go, given the tokens of every queue.

    ``share`` is what a queue earns per round, in chunks. After ``r`` rounds it
    has sent ``floor(r * share)`` of them: the fraction left over is its deficit.
    """

    def __init__(self, sizes: list[int], length: int, chunk: int,
                 weights: list[float] | None = None):
        self.sizes, self.chunk = np.array(sizes, np.int64), chunk
        weights = np.array(weights if weights else sizes, float)
        self.share = weights / weights.sum() * length / chunk
        self.chunks = -(-self.sizes // chunk)

    def sent(self, queue, rounds: np.ndarray) -> np.ndarray:
        """Tokens that ``queue`` has sent after ``rounds`` rounds."""
        count = np.minimum(np.floor(rounds * self.share[queue]).astype(np.int64), self.chunks[queue])
        return np.minimum(count * self.chunk, self.sizes[queue])

    def place(self, queue: np.ndarray, chunk: np.ndarray) -> np.ndarray:
        """Position in the packed token stream of each (queue, chunk)."""
        start, end = chunk * self.chunk, np.minimum((chunk + 1) * self.chunk, self.sizes[queue])
        turn = np.maximum(np.ceil((chunk + 1) / self.share[queue]), 1)
        turn += self.sent(queue, turn) < end  # the division may round either way
        turn -= (turn > 1) & (self.sent(queue, turn - 1) >= end)
        at = start - self.sent(queue, turn - 1)
        for q in range(len(self.sizes)):
            at += np.where(q < queue, self.sent(q, turn), self.sent(q, turn - 1))
        return at


def cut(order: RoundRobin, length: int, queue: np.ndarray, begin: np.ndarray,
        size: np.ndarray) -> pd.DataFrame:
    """Cut documents (``size`` tokens from ``begin`` of their queue) where the
    chunks and the sequences end; pieces that stay together are one piece."""
    first, last = begin // order.chunk, (begin + size - 1) // order.chunk
    doc = np.repeat(np.arange(len(begin)), last - first + 1)
    before = np.cumsum(last - first + 1) - (last - first + 1)
    chunk = first[doc] + np.arange(len(doc)) - before[doc]
    low = np.maximum(begin[doc], chunk * order.chunk)
    high = np.minimum((begin + size)[doc], (chunk + 1) * order.chunk)
    at = order.place(queue[doc], chunk) + low - chunk * order.chunk
    # A chunk is no longer than a sequence, so it crosses one border at most.
    border = (at // length + 1) * length
    over = np.flatnonzero(at + high - low > border)
    parts = pd.DataFrame({"doc": doc, "start": low - begin[doc], "at": at,
                          "length": np.minimum(high - low, border - at)})
    rest = pd.DataFrame({"doc": doc[over], "start": (low - begin[doc] + border - at)[over],
                         "at": border[over], "length": (at + high - low - border)[over]})
    parts = pd.concat([parts, rest]).sort_values(["doc", "start"], ignore_index=True)
    joins = (parts["doc"].eq(parts["doc"].shift())
             & parts["at"].eq((parts["at"] + parts["length"]).shift()) & (parts["at"] % length != 0))
    return parts.groupby((~joins).cumsum()).agg(
        {"doc": "first", "start": "first", "at": "first", "length": "sum"})


def few_rows(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, so that a worker holds fewer results at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch[at:at + rows].reset_index(drop=True)


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
         text_col: str = "text", source_col: str = "source", length: int = 2048,
         chunk: int = 256, weights: dict[str, float] | None = None) -> DataFrame:
    """Pack all of ``docs`` into sequences of ``length`` tokens; one row per piece.

    A document is the ids of its text and then ``end_id``. Columns: the id,
    ``start`` (the document's tokens before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit token ids), ``doc_tokens``, ``sequence_id``
    and ``offset`` within that sequence. Sequences are filled without gaps, so
    only the last one is short.

    ``weights`` gives the target share of each source; by default it is the
    source's share of all tokens. Each sequence deviates from its target by at
    most one ``chunk`` per source. A NULL text is empty, a NULL source is the
    source ''. Repeated rows are packed each. Other columns are not read. Tasks
    hold one number per source.
    """
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, part = encoder(tokenizer_path, end_id), TaskContext.get().partitionId()
        used: dict[str, int] = {}
        for batch in few_rows(batches):
            ids = [coder.encode(text) for text in batch["text"]]
            begin = []
            for source, x in zip(batch["source"], ids):
                begin.append(used.get(source, 0))
                used[source] = begin[-1] + len(x) // coder.kind.itemsize
            yield pd.DataFrame({
                "doc": batch["doc"], "source": batch["source"], "part": part, "begin": begin,
                "size": [len(x) // coder.kind.itemsize for x in ids], "ids": ids})

    doc_type = docs.schema[id_col].dataType.simpleString()
    read = docs.select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"))
    coded = store(read.mapInPandas(
        tokens, f"doc {doc_type}, source string, part int, begin long, size long, ids binary"), "tokens")

    parts = coded.groupBy("source", "part").agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = store(parts.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))), "offsets")
    queues = offsets.groupBy("source").agg(F.sum("size").alias("size")).orderBy("source").toPandas()
    number = {source: i for i, source in enumerate(queues["source"])}
    wanted = [float(weights.get(s, 0)) or 1e-9 for s in number] if weights else None

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kind = encoder(tokenizer_path, end_id).kind
        order = RoundRobin(queues["size"].tolist(), length, chunk, wanted)
        for batch in few_rows(batches):
            pieces = cut(order, length, batch["source"].map(number).to_numpy(np.int64),
                         (batch["begin"] + batch["before"]).to_numpy(np.int64),
                         batch["size"].to_numpy(np.int64))
            ids = [np.frombuffer(x, kind).astype("<u4") for x in batch["ids"]]
            yield pd.DataFrame({
                "doc": batch["doc"].take(pieces["doc"]).array, "start": pieces["start"].array,
                "length": pieces["length"].array,
                "ids": [ids[d][s:s + n].tobytes() for d, s, n in
                        zip(pieces["doc"], pieces["start"], pieces["length"])],
                "doc_tokens": batch["size"].take(pieces["doc"]).array,
                "sequence_id": (pieces["at"] // length).array, "offset": (pieces["at"] % length).array})

    located = coded.join(offsets.select("source", "part", "before"), ["source", "part"])
    return located.select("doc", "source", "begin", "before", "size", "ids").mapInPandas(
        place, f"doc {doc_type}, start long, length long, ids binary, doc_tokens long, "
               "sequence_id long, offset long").withColumnRenamed("doc", id_col)
