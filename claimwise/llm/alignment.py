"""Which tokens of two tokenizers stand for each other, by inverted pair bitmaps.

Tokenizer A is a byte-level BPE, tokenizer B a sentencepiece model. Both read a text
with a space before it. Where a token of each ends at the same byte, the two are
linked, and these places cut the text into groups of tokens that cover the same bytes.

How often two ids are linked is kept in an inverted index. For every pair of ids and
every block of documents it has a bitmap of the documents that link the pair, and
further planes of the same shape with the binary digits of how many more links each
document has. Bitmaps are compressed: only 64-bit words with a bit set are stored.

- Blocks hold different documents, so set bits add up over blocks: those of the
  first plane to the documents of a pair, those of all planes, by weight, to its links.
- The planes then carry each pair's total back to the documents whose bits are set.

A block is built in one task from its own texts. What moves between tasks is one
narrow row per pair and block, and no pair gathers its documents anywhere.

Defined results: a text that is NULL or empty, or that the tokens of A or B do not
give back byte by byte, has no tokens, groups or links. Repeated rows count each.
Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from claimwise.llm.tables import small_side, stored
from claimwise.llm.tokens import BYTE_BPE_FILE, PIECE_BPE_FILE, byte_bpe, tokenizer_file
from claimwise.llm.words import pieces

# A block of the index ends with the first piece of texts that reaches either number.
BLOCK_LINKS = 3_000_000
BLOCK_DOCUMENTS = 1_000_000
PLACE_BITS, ID_BITS = 24, 20

# A row is a document of a block with its figures, or one plane of a pair of ids (``a`` not NULL).
INDEX = pa.schema(
    [
        ("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
        ("n_groups", pa.int64()), ("groups_sha256", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()),
        ("at", pa.list_(pa.int32())), ("bits", pa.list_(pa.int64())),
    ]
)
INDEX_DDL = (
    "block long, place int, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
    "a int, b int, plane int, at array<int>, bits array<long>"
)


class _Tokens:
    """Byte strings of all ids of both tokenizers, and how the ids are written in a group."""

    def __init__(self, byte_file: str, piece_file: str):
        self.bpe = byte_bpe(byte_file)
        self.model = SentencePieceProcessor(model_file=piece_file)
        specials = {self.bpe.encode_single_token(s): s.encode() for s in self.bpe.special_tokens_set}
        a = [specials.get(i) or self.bpe.decode_single_token_bytes(i) for i in range(self.bpe.n_vocab)]
        b = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            b.append(bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode())
        self.a, self.b = np.array(a, object), np.array(b, object)
        self.a_size, self.b_size = (np.array([len(t) for t in x]) for x in (a, b))
        # Written with what follows inside a group and at the end of its half.
        self.a_text, self.b_text = (
            np.array([f"{i}{mark}".encode() for i in range(n) for mark in marks], object) for n, marks in ((len(a), ",|"), (len(b), ",;"))
        )


@lru_cache(maxsize=1)
def _tokens(byte_file: str, piece_file: str) -> _Tokens:
    return _Tokens(byte_file, piece_file)


def _align(known: _Tokens, texts: list[str | None]) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
    """``(n_a, n_b, n_groups, groups_sha256)`` per text, and the links of all: text number, A id, B id."""
    found_a, found_b = [], []
    of_b = known.model.encode([t or "" for t in texts], num_threads=1)
    for text, b in zip(texts, of_b):
        a = np.array(known.bpe.encode_ordinary(" " + text) if text else [], np.int64)
        b = np.array(b if text else [], np.int64)
        whole = (" " + (text or "")).encode()
        if b"".join(known.a[a]) != whole or b"".join(known.b[b]) != whole:
            a, b = a[:0], b[:0]
        found_a.append(a)
        found_b.append(b)
    upto_a, upto_b = (np.cumsum([0, *map(len, found)]) for found in (found_a, found_b))
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    if not len(a):
        none = np.zeros(0, np.int64)
        return [(0, 0, 0, "")] * len(texts), none, none, none
    # Both cover the same bytes in every text, so ends can be compared over all texts at once.
    end_a, end_b = np.cumsum(known.a_size[a]), np.cumsum(known.b_size[b])
    ends = np.zeros(end_a[-1] + 1, np.int8)
    ends[end_a] += 1
    ends[end_b] += 1
    cut_a, cut_b = ends[end_a] == 2, ends[end_b] == 2
    last_a, last_b = np.flatnonzero(cut_a), np.flatnonzero(cut_b)
    # In the written form, A's half of a group stands before B's.
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    written = np.empty(len(a) + len(b), object)
    written[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = known.a_text[2 * a + cut_a]
    written[np.arange(len(b)) + last_a[group_b] + 1] = known.b_text[2 * b + cut_b]
    text_of = np.repeat(np.arange(len(texts)), np.diff(upto_a))[last_a]
    groups = np.bincount(text_of, minlength=len(texts))
    figures = []
    for n_a, n_b, n, low, high in zip(np.diff(upto_a).tolist(), np.diff(upto_b).tolist(), groups.tolist(), (upto_a + upto_b)[:-1], (upto_a + upto_b)[1:]):
        figures.append((n_a, n_b, n, hashlib.sha256(b"".join(written[low:high])[:-1]).hexdigest() if n else ""))
    return figures, text_of, a[last_a], b[last_b]


def _bitmaps(links: np.ndarray) -> dict[str, pa.Array]:
    """One compressed bitmap per pair of ids, for sorted distinct ``(a, b, place)`` keys: its words ``at`` with their ``bits``."""
    word, bit = links >> 6, np.left_shift(np.uint64(1), (links & 63).astype(np.uint64))
    starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
    word, bits = word[starts], np.bitwise_or.reduceat(bit, starts).view(np.int64)
    pair = word >> (PLACE_BITS - 6)
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    pair, ends = pair[first], pa.array(np.append(first, len(word)).astype(np.int32))
    at = (word & ((1 << PLACE_BITS - 6) - 1)).astype(np.int32)
    return {
        "a": pa.array((pair >> ID_BITS).astype(np.int32)),
        "b": pa.array((pair & ((1 << ID_BITS) - 1)).astype(np.int32)),
        "at": pa.ListArray.from_arrays(ends, pa.array(at)),
        "bits": pa.ListArray.from_arrays(ends, pa.array(bits)),
    }


def _rows(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """A batch of the index; columns not given are NULL."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in INDEX], schema=INDEX)


def _index(byte_file: str, piece_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokens(byte_file, piece_file)
        block, documents, held = None, 0, []

        def planes() -> Iterator[pa.RecordBatch]:
            links = np.sort(np.concatenate([*held, np.zeros(0, np.int64)]))
            if not len(links):
                return
            first = np.flatnonzero(np.append(True, links[1:] != links[:-1]))
            links, further = links[first], np.diff(np.append(first, len(links))) - 1
            for plane in range(1 + int(further.max()).bit_length()):
                # Plane 0 says which documents link the pair, plane k has digit k - 1 of how many more links they have.
                own = links if plane == 0 else links[(further >> (plane - 1)) & 1 == 1]
                if len(own):
                    rows = _bitmaps(own)
                    n = len(rows["a"])
                    yield _rows(rows | {"block": pa.array(np.full(n, block)), "plane": pa.array(np.full(n, plane, np.int32))})

        for batch in batches:
            for piece in pieces(batch, "text"):
                if block is None:
                    block = piece.column("part")[0].as_py() << 32
                figures, text, a, b = _align(known, piece.column("text").to_pylist())
                n_a, n_b, groups, digest = zip(*figures)
                counts = {name: pa.array(x, pa.int64()) for name, x in (("n_a", n_a), ("n_b", n_b), ("n_groups", groups))}
                place = pa.array(np.arange(documents, documents + piece.num_rows, dtype=np.int32))
                yield _rows({"block": pa.array(np.full(piece.num_rows, block)), "place": place, "doc_id": piece.column("doc_id"), "groups_sha256": pa.array(digest)} | counts)
                held.append((a << (ID_BITS + PLACE_BITS)) | (b << PLACE_BITS) | (text + documents))
                documents += piece.num_rows
                if documents >= BLOCK_DOCUMENTS or sum(map(len, held)) >= BLOCK_LINKS:
                    yield from planes()
                    block, documents, held = block + 1, 0, []
        yield from planes()

    return run


def _give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document of a block: its links of which the pair is a best one, and the totals of all its links."""
    for batch in batches:
        lists = batch.column("at")
        row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        at, bits = lists.flatten().to_numpy(), batch.column("bits").flatten().to_numpy()
        blocks, block = np.unique(batch.column("block").to_numpy(), return_inverse=True)
        weight = np.left_shift(1, np.maximum(batch.column("plane").to_numpy() - 1, 0).astype(np.int64))
        value = np.stack([weight * batch.column("best").to_numpy(), weight * batch.column("links").to_numpy()])
        for i, name in enumerate(blocks):
            own = np.flatnonzero(block[row] == i)
            sums = np.zeros((2, 64 * (int(at[own].max()) + 1)), np.int64)
            for some in np.array_split(own, len(own) // 500_000 + 1):
                word, bit = np.nonzero(np.unpackbits(bits[some].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                place = 64 * at[some][word].astype(np.int64) + bit
                for total, given in zip(sums, value):
                    np.add.at(total, place, given[row[some][word]])
            place = np.flatnonzero(sums[1])
            columns = [np.full(len(place), name), place.astype(np.int32), sums[0][place], sums[1][place]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "place", "n_best", "count_sum"])


def align_tokenizers(documents: DataFrame, byte_file: str, piece_file: str) -> tuple[DataFrame, DataFrame]:
    """The aligned documents and the pairs of ids that they link.

    The first result has ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256)`` per row of ``documents(doc_id, text)``. The second has ``(a, b,
    documents, links, best)``: in how many documents and how often the ids are linked,
    and whether no other A id is linked more often with this B id.
    """
    texts = documents.select("doc_id", "text", F.spark_partition_id().alias("part"))
    index = stored(texts.mapInArrow(_index(byte_file, piece_file), INDEX_DDL), "alignment-index")
    planes = index.filter("a is not null").select("block", "a", "b", "plane", "at", "bits")
    set_bits = F.aggregate("bits", F.lit(0).cast("long"), lambda n, word: n + F.bit_count(word))
    weight = F.expr("shiftleft(1L, greatest(plane - 1, 0))")
    pairs = planes.groupBy("a", "b").agg(F.sum(F.when(F.col("plane") == 0, set_bits).otherwise(0)).alias("documents"), F.sum(set_bits * weight).alias("links"))
    most = F.max("links").over(Window.partitionBy("b"))  # as many rows as A has ids, at most
    pairs = stored(pairs.withColumn("best", F.col("links") == most), "alignment-pairs")

    known = small_side(pairs.select("a", "b", "links", F.col("best").cast("long").alias("best")))
    scores = planes.join(known, ["a", "b"]).select("block", "plane", "at", "bits", "links", "best")
    sums = scores.mapInArrow(_give_back, "block long, place int, n_best long, count_sum long")
    sums = sums.groupBy("block", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    rows = index.filter("a is null").select("block", "place", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
    aligned = rows.join(sums, ["block", "place"], "left").fillna(0, ["n_best", "count_sum"])
    # Every group ends in one A and one B token, which are its link.
    columns = ["doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"]
    return aligned.select(*columns), pairs


def alignment_job(spark, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of every document line up between the two vocabularies."""
    files = (tokenizer_file(name, tokenizers) for name in (BYTE_BPE_FILE, PIECE_BPE_FILE))
    return align_tokenizers(spark.read.parquet(f"{root}/documents.parquet"), *files)[0]
