"""Near-duplicate documents by a multi-index Hamming join over b-bit MinHash signatures.

Two documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold. The join goes in linear steps, whatever the sizes of the
groups of copies:

1. Documents with equal sets fold into one representative.
2. Each representative gets a signature of ``CHUNKS * WIDTH`` MinHash values of
   ``BITS`` bits. By the pigeonhole principle, two signatures that differ in at
   most ``2 * CHUNKS - 1`` values have a chunk with at most one difference, so
   every chunk is indexed once per position left out, and such a pair always
   meets in some bucket. At a similarity of 0.85 a pair is missed about once in
   2 million, at 0.8 once in 40,000.
3. In every bucket, each member is compared only with the bucket's hub, the
   member that shares most buckets with others. Sets are compared in full.
4. Two linked members that the hub does not connect are found from how they
   deviate from it: ``|x ^ y| = |x ^ hub| + |y ^ hub| - 2 |(x ^ hub) & (y ^ hub)|``.
   If they share no deviation, the hub is linked to both, so only pairs with a
   member not linked to the hub are compared, in blocks of bounded size, and
   only links leave a task.
5. The links' connected components are the groups.

Defined results: a NULL or empty text, or one without words, has no shingles and
is linked with nothing; a text shorter than a shingle is one shingle. Repeated
rows of one ``doc_id`` and text give equal repeated rows. Other columns of the
input, whatever their names, are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.words import distinct, mix, pieces, shingle_hashes, word_hashes
from claimwise.llm.tables import small_side, stored
from claimwise.operators.components import connected_components
from claimwise.session import run_folder

CHUNKS, WIDTH, BITS = 8, 5, 16
BLOCK_MEMBERS = 500

_SEEDS = np.random.RandomState(7).randint(0, 2**31, CHUNKS * WIDTH, dtype=np.int64).astype(np.uint32) * np.uint32(2) + np.uint32(1)

SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"
SETS = "id long, shingles array<long>"


def _index_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of bucket keys per document: every chunk with each of its positions left out."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    signature = np.empty((len(starts), CHUNKS * WIDTH), np.uint64)
    for k, seed in enumerate(_SEEDS):
        value = low * seed
        value ^= value >> np.uint32(15)
        signature[:, k] = mix(np.minimum.reduceat(value * _SEEDS[k - 1], starts).astype(np.uint64))
    signature &= np.uint64(2**BITS - 1)
    keys = np.empty((len(starts), CHUNKS * WIDTH), np.uint64)
    for chunk in range(CHUNKS):
        for out in range(WIDTH):
            key = np.full(len(starts), chunk * WIDTH + out, np.uint64)
            for at in range(WIDTH):
                if at != out:
                    key = mix(key * np.uint64(2**BITS + 1) + signature[:, chunk * WIDTH + at])
            keys[:, chunk * WIDTH + out] = key
    return keys.view(np.int64)


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                shingles, ends = shingle_hashes(*word_hashes(piece.column("text")), size)
                counts, set_a, set_b = (np.zeros(piece.num_rows, np.int64) for _ in range(3))
                filled = np.flatnonzero(np.diff(ends))
                for i in filled:
                    one = distinct(shingles[ends[i] : ends[i + 1]])
                    counts[i] = len(one)
                    set_a[i], set_b[i] = one.sum().view(np.int64), mix(one ^ np.uint64(size)).sum().view(np.int64)
                keys = _index_keys(shingles, ends[filled]) if len(filled) else np.zeros((0, 0), np.int64)
                lists = np.zeros(piece.num_rows + 1, np.int32)
                lists[filled + 1] = CHUNKS * WIDTH
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("doc_id"),
                        pa.array(counts),
                        pa.array(set_a),
                        pa.array(set_b),
                        pa.ListArray.from_arrays(pa.array(np.cumsum(lists, dtype=np.int32)), pa.array(keys.ravel())),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "keys"],
                )

    return run


def _collect_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                shingles, ends = shingle_hashes(*word_hashes(piece.column("text")), size)
                sets = [distinct(shingles[a:z]).view(np.int64) for a, z in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"]
                )

    return run


def _links_in_block(per_cent: int):
    """Links between members of a hub's star of which at least one is not linked to the hub."""

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        left, linked = table.column("left").to_numpy(), table.column("linked").to_numpy()
        size = table.column("n").to_numpy().astype(np.int64)
        lists = table.column("deviation").combine_chunks()
        away = np.diff(lists.offsets.to_numpy())
        flat = lists.values.to_numpy()[lists.offsets[0].as_py() : lists.offsets[-1].as_py()]
        _, element, seen = np.unique(flat, return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(ids)), away)
        shared = seen[element] > 1
        order = np.argsort(element[shared], kind="stable")
        element, row = element[shared][order], row[shared][order]
        a_rows, b_rows = np.flatnonzero(left), np.flatnonzero(~left)
        place = np.empty(len(ids), np.int64)
        place[a_rows], place[b_rows] = np.arange(len(a_rows)), np.arange(len(b_rows))
        common = np.zeros((len(a_rows), len(b_rows)), np.float32)
        _, element = np.unique(element, return_inverse=True)
        for at in range(0, int(element.max(initial=-1)) + 1, 4096):
            lo, hi = np.searchsorted(element, [at, at + 4096])
            r, e, on_left = row[lo:hi], element[lo:hi] - at, left[row[lo:hi]]
            a, b = np.zeros((len(a_rows), 4096), np.float32), np.zeros((len(b_rows), 4096), np.float32)
            a[place[r[on_left]], e[on_left]] = 1
            b[place[r[~on_left]], e[~on_left]] = 1
            common += a @ b.T
        apart = away[a_rows][:, None] + away[b_rows][None, :] - 2 * common.astype(np.int64)
        total = size[a_rows][:, None] + size[b_rows][None, :]
        # With the union (total + apart) / 2 and the intersection (total - apart) / 2.
        found = 100 * (total - apart) >= per_cent * (total + apart)
        found &= ~(linked[a_rows][:, None] & linked[b_rows][None, :])
        i, j = np.nonzero(found & (ids[a_rows][:, None] != ids[b_rows][None, :]))
        return pa.table({"src": ids[a_rows][i], "dst": ids[b_rows][j]})

    return run


def _stars(signed: DataFrame, folder: str) -> DataFrame:
    """Distinct ``(id, hub)`` pairs: every member of a bucket with the bucket's hub."""
    spark = signed.sparkSession
    keys = signed.select(F.col("doc_id").alias("id"), F.explode("keys").alias("key"))
    crowded = keys.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    keys.join(crowded, "key").write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")
    known = buckets.groupBy("id").agg(F.sum("members").alias("met"))
    hubs = (
        buckets.join(known, "id")
        .groupBy("key")
        .agg(F.max(F.struct("met", -F.col("id"))).alias("most"))
        .select("key", (-F.col("most")[F.lit("col2")]).alias("hub"))
    )
    return buckets.join(hubs, "key").filter("id != hub").select("id", "hub").distinct()


def _full_sets(documents: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The shingle sets of the documents named in ``ids``; few ids are broadcast, more are joined by a shuffle."""
    wanted = ids.select(F.col("id").alias("doc_id"))
    texts = documents.join(small_side(wanted), "doc_id", "left_semi")
    return texts.mapInArrow(_collect_sets(size), SETS).dropDuplicates(["id"])


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, per_cent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at least
    ``per_cent`` similarity, and ``kept`` marks that document of each group.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    documents.mapInArrow(_sign(shingle_words), SIGNED).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = signed.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first"))
    members = signed.select("doc_id", *same_set).join(classes, same_set, "left")
    leaders = signed.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    _stars(leaders, folder).write.parquet(f"{folder}/stars")
    stars = spark.read.parquet(f"{folder}/stars")
    ids = stars.select("id").union(stars.select(F.col("hub").alias("id"))).distinct()
    ids.write.parquet(f"{folder}/ids")
    _full_sets(documents, spark.read.parquet(f"{folder}/ids"), shingle_words).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    both = stars.join(sets, "id").join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("centre")), "hub")
    deviation = F.concat(F.array_except("shingles", "centre"), F.array_except("centre", "shingles"))
    total = F.size("shingles") + F.size("centre")
    both.select("id", "hub", F.size("shingles").alias("n"), total.alias("total"), deviation.alias("deviation")).withColumn(
        "linked",
        100 * (F.col("total") - F.size("deviation")) >= per_cent * (F.col("total") + F.size("deviation")),
    ).drop("total").write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")
    linked = compared.filter("linked").select(F.col("id").alias("src"), F.col("hub").alias("dst"))

    links = linked.unionByName(_links_past_hubs(compared, per_cent))
    links.write.parquet(f"{folder}/links")
    groups = connected_components(spark.read.parquet(f"{folder}/links"))
    component = F.coalesce("component", "first", "doc_id")
    return members.join(groups, members["first"] == groups["id"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def _links_past_hubs(compared: DataFrame, per_cent: int) -> DataFrame:
    """Links between two members of a star that its hub does not connect.

    The members that are not linked to the hub are dealt over blocks of about
    ``BLOCK_MEMBERS``, and so are all members; a task holds one block of each.
    """
    blocks = lambda n: F.greatest(F.lit(1), F.ceil(n / F.lit(BLOCK_MEMBERS))).cast("int")
    sizes = (
        compared.groupBy("hub")
        .agg(F.count("*").alias("members"), F.count_if(~F.col("linked")).alias("loose"))
        .filter("loose > 0 and members > 1")
        .select("hub", blocks(F.col("members")).alias("b"), blocks(F.col("loose")).alias("a"))
    )
    rows = compared.join(sizes, "hub")
    place = F.xxhash64("id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    loose = rows.filter(~F.col("linked")).withColumn("i", F.pmod(place, "a").cast("int")).withColumn("j", every("b"))
    others = rows.withColumn("j", F.pmod(place, "b").cast("int")).withColumn("i", every("a"))
    dealt = loose.withColumn("left", F.lit(True)).unionByName(others.withColumn("left", F.lit(False)))
    return (
        dealt.select("hub", "i", "j", "left", "id", "n", "linked", "deviation")
        .repartition("hub", "i", "j")  # or all blocks of a hub would stay in the task of the join above
        .groupBy("hub", "i", "j")
        .applyInArrow(_links_in_block(per_cent), "src long, dst long")
    )


def without_near_duplicates(documents: DataFrame, shingle_words: int = 5, per_cent: int = 80) -> DataFrame:
    """``documents``, with all their columns, less all but the first ``doc_id`` of each group.

    Rows are told apart by an id of their own, so those that share a ``doc_id`` are
    kept or dropped each for its text, and of equal rows one stays.
    """
    rows = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "near-duplicates-rows")
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words, per_cent)
    groups = stored(groups.select(F.col("doc_id").alias("_row"), "component_id"), "near-duplicates-groups")
    shared = groups.groupBy("component_id").agg(F.count("*").alias("n")).filter("n > 1").select("component_id")
    members = groups.join(shared, "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row"))["_row"].alias("first"))
    dropped = stored(members.join(first, "component_id").filter("_row != first").select("_row"), "near-duplicates-dropped")
    return rows.join(small_side(dropped), "_row", "left_anti").select(*documents.columns)


def near_duplicate_groups_job(spark, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85% alike."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=3, per_cent=85)
