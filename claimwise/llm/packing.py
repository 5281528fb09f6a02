"""Packing token sequences by a linear grouping scheme, then best fit.

Documents are packed whole into sequences of ``capacity`` tokens; only longer
ones are cut. How many pieces there are of each length, at most ``capacity``
numbers whatever the size of the corpus, is all that the packing needs:

1. Long pieces, from ``capacity / SMALL_SHARE`` tokens on, are sorted by length and
   divided into ``GROUPS`` groups of equal cardinality. Every piece counts as long
   as the longest of its group, so only that many sizes are left.
2. A linear programme over configurations (how many pieces of each size share a
   sequence) finds how often to use which; new configurations come from a
   knapsack over the sizes' prices.
3. Each place of a configuration but the last is given to an actual piece of its
   group. As most pieces are shorter than their size, the last place stays open.
4. The other pieces, longest first, each go to the fullest sequence that has room,
   which mostly closes it to the token.

The plan names pieces by length and rank among the pieces of that length, in runs,
so it stays small. The ranks are counted in Spark, per task and then summed up, so
no length gathers its pieces in one task.

Defined results: a NULL text counts as empty, which is the end mark alone.
Repeated rows are packed each. An empty table gives no rows. Columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.tables import small_side, stored
from claimwise.llm.tokens import BYTE_BPE_FILE, byte_bpe, tokenizer_file
from claimwise.llm.words import pieces

CAPACITY = 2048
END_ID = 0
SMALL_SHARE = 3
GROUPS = 60
PIVOTS = 1000
RANK_BITS = 48

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, part int, nth long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, sequence_id long, offset long"


def _cut(path: str, capacity: int, with_ids: bool):
    """Tokenize and cut; ``nth`` numbers the pieces of one length within a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(path)
        seen = [0] * (capacity + 1)
        for batch in batches:
            for some in pieces(batch, "text"):
                rows = []
                for doc, text, part in zip(*(c.to_pylist() for c in some.select(["doc_id", "text", "part"]).columns)):
                    ids = np.array([*bpe.encode(text or "", allowed_special="all"), END_ID], "<u4")
                    # The first piece takes what full pieces leave over.
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)] if len(ids) > capacity else [0, len(ids)]
                    for i, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
                        own = ids[low:high]
                        rows.append((doc, i, low, high - low, zlib.crc32(own.tobytes()), own.view(np.int32) if with_ids else None, part, seen[high - low]))
                        seen[high - low] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "part", "nth"],
                )

    return run


def _best_configuration(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put into one sequence for the highest total price."""
    room = np.arange(capacity + 1)[:, None] - sizes
    fits, room = room >= 0, np.maximum(room, 0)
    best = np.zeros(capacity + 1)
    chosen = []
    for _ in range(capacity // int(sizes.min())):
        offers = np.where(fits, best[room] + prices, 0.0)
        pick = offers.argmax(axis=1)
        chosen.append(pick)
        best = offers[np.arange(capacity + 1), pick]
    counts, left = np.zeros(len(sizes), np.int64), capacity
    for pick in reversed(chosen):
        if sizes[pick[left]] <= left and prices[pick[left]] > 0:
            counts[pick[left]] += 1
            left -= sizes[pick[left]]
    return counts


def _configurations(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how many sequences to fill by each, never more than the ``wanted`` pieces of a size allow.

    A revised simplex method: it starts from sequences of one size each, and any
    step at which it stops is a valid plan.
    """
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(PIVOTS):
        amounts = np.linalg.solve(basis, wanted)
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = _best_configuration(sizes, prices, capacity)
        if column @ prices <= 1 + 1e-6:
            break
        change = np.linalg.solve(basis, column.astype(float))
        limits = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, limits.argmin()] = column
    left, plan = wanted.astype(np.int64).copy(), []
    for configuration, amount in zip(basis.T.round().astype(np.int64), np.linalg.solve(basis, wanted)):
        used = configuration > 0
        bins = min(int(max(amount, 0) + 1e-6), int((left[used] // configuration[used]).min()))
        if bins:
            plan.append((configuration, bins))
            left -= configuration * bins
    return plan


class _Plan:
    """Runs of pieces and their sequences: ``(length, first rank, pieces, pieces per sequence, first sequence, offset)``."""

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.left = [int(n) for n in counts]
        self.ranks = [0] * len(counts)
        self.runs: list[tuple[int, int, int, int, int, int]] = []
        self.sequences = 0
        self.open: list[list[tuple[int, int]]] = [[] for _ in counts]  # by free tokens: (first sequence, sequences)
        self.has_room = bytearray(len(counts))

    def put(self, length: int, pieces: int, each: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self.ranks[length], pieces, each, sequence, offset))
        self.ranks[length] += pieces
        self.left[length] -= pieces

    def leave(self, room: int, sequence: int, sequences: int) -> None:
        if room and sequences:
            self.open[room].append((sequence, sequences))
            self.has_room[room] = 1

    def new(self, sequences: int) -> int:
        self.sequences += sequences
        return self.sequences - sequences

    def fill(self, groups: list[list[int]], configuration: np.ndarray, bins: int) -> None:
        """Start ``bins`` sequences by ``configuration``, giving each place but the last to the longest piece left in its group."""
        wanted = {int(g): int(configuration[g]) for g in np.flatnonzero(configuration)}
        if configuration.sum() > 1:
            wanted[max(wanted)] -= 1  # groups go from long to short
            wanted = {g: n for g, n in wanted.items() if n}
        while bins:
            longest = {g: next(n for n in groups[g] if self.left[n]) for g in wanted}
            run = min(bins, max(1, min(self.left[longest[g]] // n for g, n in wanted.items())))
            sequence, offset = self.new(run), 0
            for g, n in wanted.items():
                while n:
                    length = next(x for x in groups[g] if self.left[x])
                    each = min(n, self.left[length] // run)
                    self.put(length, each * run, each, sequence, offset)
                    offset, n = offset + each * length, n - each
            self.leave(self.capacity - offset, sequence, run)
            bins -= run

    def best_fit(self) -> None:
        """Put all pieces left, longest first, where they leave the least room; equal ones in one go."""
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                room = self.has_room.find(1, length)
                if room < 0:
                    room = self.capacity
                    sequences = -(-self.left[length] // (room // length))
                    sequence = self.new(sequences)
                else:
                    sequence, sequences = self.open[room].pop()
                    self.has_room[room] = bool(self.open[room])
                each = min(room // length, self.left[length])
                full = min(sequences, self.left[length] // each)
                self.put(length, full * each, each, sequence, self.capacity - room)
                self.leave(room - each * length, sequence, full)
                self.leave(room, sequence + full, sequences - full)


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """The runs, sorted by length and rank, that pack ``counts[length]`` pieces of every length up to ``len(counts) - 1``."""
    plan, capacity = _Plan(counts), len(counts) - 1
    lengths = np.arange(capacity - 1, max(1, capacity // SMALL_SHARE) - 1, -1)
    lengths = lengths[counts[lengths] > 0]
    if len(lengths):
        upto = np.cumsum(counts[lengths])
        group = (upto - counts[lengths]) * GROUPS // upto[-1]
        groups = [[int(n) for n in lengths[group == g]] for g in np.unique(group)]
        wanted = np.array([counts[g].sum() for g in groups])
        for configuration, bins in _configurations(np.array([g[0] for g in groups]), wanted, capacity):
            plan.fill(groups, configuration, bins)
    plan.best_fit()
    return np.array(sorted(plan.runs), np.int64).reshape(-1, 6)


def _place(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, _, each, sequence, offset = shared.value.T
        begins = (length << RANK_BITS) | first
        for batch in batches:
            own, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(begins, (own << RANK_BITS) | rank, "right") - 1
            nth = rank - first[at]
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")]
            columns += [pa.array(sequence[at] + nth // each[at]), pa.array(offset[at] + nth % each[at] * own)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset"])

    return run


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Where every piece of ``documents(doc_id, text)`` goes: ``(doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset)``.

    ``tokenizer`` is the path of a byte-level BPE file. ``ids`` is NULL unless ``with_ids``.
    """
    texts = documents.select("doc_id", "text", F.spark_partition_id().alias("part"))
    cut = stored(texts.mapInArrow(_cut(tokenizer, capacity, with_ids), PIECES), "packing-pieces")
    tallies = stored(cut.groupBy("length", "part").agg(F.count("*").alias("n")), "packing-tallies")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in tallies.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        counts[length] = n
    shared = documents.sparkSession.sparkContext.broadcast(plan_sequences(counts))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = tallies.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = cut.join(small_side(before), ["length", "part"]).withColumn("rank", F.col("nth") + F.col("before"))
    return ranked.mapInArrow(_place(shared), PLACED)


def packed_sequences(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``(sequence_id, ids, doc_ids)``: the packed token ids, ready for training, and the documents they come from."""
    placed = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))  # capacity tokens at most
    rows = pack_documents(documents, tokenizer, capacity, with_ids=True).groupBy("sequence_id").agg(placed.alias("placed"))
    return rows.select("sequence_id", F.flatten("placed.ids").alias("ids"), F.col("placed.doc_id").alias("doc_ids"))


def packing_job(spark, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces with their sequences of at most 2048 tokens."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return pack_documents(documents, tokenizer_file(BYTE_BPE_FILE, tokenizers)).drop("ids")
