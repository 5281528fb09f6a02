"""Packing, tokenizer alignment and source divergence on small made-up texts, against plain Python versions."""

import hashlib
import itertools
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimwise.llm import alignment, divergence, packing
from claimwise.llm.tokens import BYTE_BPE_FILE, PIECE_BPE_FILE, tokenizer_file

# Columns beside the documents' own have names that the jobs use inside.
DOCS = "doc_id long, text string, lang string, source string, n long, part string, rank int, block int, length long"


def _prose(seed, n):
    draw = np.random.RandomState(seed)
    return " ".join(f"{'The Über naïve reader IS 42'.split()[x % 6]}{x % 7 or ''}" for x in draw.randint(0, 60, n))


TEXTS = [
    None, "", " ", "\n\n  a", "one", "one", "<|endoftext|> and <s>", "a▁b", "日本語 text 🙂 é", "tab\tend \0",
    _prose(1, 9000), *[_prose(k % 17, 20 + 3 * k) for k in range(60)], _prose(3, 400), _prose(3, 400), "x" * 5000,
]


@pytest.fixture(scope="module")
def documents(spark):
    langs, sources = ["en", "de", None, ""], ["s1", "s2", None, "é", "s3"]
    rows = [(i, t, langs[i % 4], sources[i % 5], i, "x", 1, 2, 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_packed_pieces_are_whole_and_near_the_fewest_sequences(documents, empty):
    reference = Tokenizer.from_file(tokenizer_file(BYTE_BPE_FILE))
    pieces = {}
    sequences = {}
    for r in packing.pack_documents(documents, tokenizer_file(BYTE_BPE_FILE), with_ids=True).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert sorted(pieces) == list(range(len(TEXTS)))
    total = 0
    for i, text in enumerate(TEXTS):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [x for r in own for x in r.ids] == ids and [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [0, *itertools.accumulate(r.length for r in own)][:-1]
        assert all(r.length == 2048 for r in own[1:]) and len(own) == -(-len(ids) // 2048)
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) for r in own)
        total += len(ids)
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == [0, *itertools.accumulate(r.length for r in rows)][:-1]
        assert sum(r.length for r in rows) <= 2048
    assert len(sequences) <= -(-total // 2048) + 1
    whole = packing.packed_sequences(documents, tokenizer_file(BYTE_BPE_FILE)).collect()
    assert {r.sequence_id: r.ids for r in whole} == {s: [x for r in rows for x in r.ids] for s, rows in sequences.items()}
    assert packing.pack_documents(empty, tokenizer_file(BYTE_BPE_FILE)).count() == 0


@pytest.mark.parametrize("seed,capacity", [(0, 64), (1, 200), (2, 2048)])
def test_plans_use_every_piece_once_and_stay_within_capacity(seed, capacity):
    draw = np.random.RandomState(seed)
    for counts in (draw.poisson(3, capacity + 1), draw.poisson(0.05, capacity + 1), draw.poisson(5, capacity + 1) * (np.arange(capacity + 1) > capacity // 2)):
        counts[0] = 0
        runs = packing.plan_sequences(counts.astype(np.int64))
        filled = Counter()
        ranks = {n: [] for n in range(capacity + 1)}
        for length, first, pieces, each, sequence, offset in runs.tolist():
            ranks[length] += range(first, first + pieces)
            for k in range(pieces):
                filled[sequence + k // each] += length
                assert offset + (k % each + 1) * length <= capacity
        assert all(ranks[n] == list(range(counts[n])) for n in ranks)
        assert max(filled.values()) <= capacity
        # No packing of two pieces over half the capacity into one sequence is possible.
        fewest = max(-(-int(counts @ np.arange(capacity + 1)) // capacity), int(counts[capacity // 2 + 1 :].sum()))
        assert len(filled) <= 1.02 * fewest + 2


def _plain_alignment(texts):
    """Groups and linked id pairs of every text, token by token."""
    byte_bpe = Tokenizer.from_file(tokenizer_file(BYTE_BPE_FILE))
    byte_bpe.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=tokenizer_file(PIECE_BPE_FILE))
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    out = []
    for text in texts:
        a = [(i, bytes(byte[c] for c in byte_bpe.id_to_token(i))) for i in byte_bpe.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i, p in ((i, model.id_to_piece(i)) for i in model.encode(text or ""))]
        if any(b"".join(t for _, t in side) != (" " + (text or "")).encode() for side in (a, b)):
            a, b = [], []
        ends_a, ends_b = (list(itertools.accumulate(len(t) for _, t in side)) for side in (a, b))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(str(x) for x, _ in a[i:k]) + "|" + ",".join(str(x) for x, _ in b[j:m]))
            links.append((a[k - 1][0], b[m - 1][0]))
            i, j = k, m
        out.append((len(a), len(b), groups, links))
    return out


def test_alignment_equals_a_plain_token_walk(documents, empty, monkeypatch):
    files = [tokenizer_file(name) for name in (BYTE_BPE_FILE, PIECE_BPE_FILE)]
    plain = _plain_alignment(TEXTS)
    count = Counter(link for *_, links in plain for link in links)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(highest.get(b, 0), n)
    rows, pairs = alignment.align_tokenizers(documents, *files)
    got = {r.doc_id: r for r in rows.collect()}
    assert len(got) == len(TEXTS)
    for i, (n_a, n_b, groups, links) in enumerate(plain):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(count[x] == highest[x[1]] for x in links)
        assert tuple(got[i]) == (i, n_a, n_b, len(groups), len(links), best, sum(count[x] for x in links), digest)
    assert {(r.a, r.b): r.links for r in pairs.collect()} == count
    assert {(r.a, r.b): r.documents for r in pairs.collect()} == Counter(x for *_, links in plain for x in set(links))
    assert alignment.align_tokenizers(empty, *files)[0].count() == 0


def test_blocks_of_the_pair_index_add_up():
    """Links of many documents over blocks of any size: bits and planes give every count back."""
    draw = np.random.RandomState(5)
    links = np.sort((draw.randint(0, 3, 4000) << 44) | (draw.randint(0, 2, 4000) << 24) | draw.randint(0, 300, 4000))
    distinct = np.unique(links)
    rows = alignment._bitmaps(distinct)
    found = []
    for a, b, at, bits in zip(*(rows[c].to_pylist() for c in ("a", "b", "at", "bits"))):
        found += [(a << 44) | (b << 24) | (64 * word + k) for word, x in zip(at, bits) for k in range(64) if x >> k & 1]
    assert found == distinct.tolist()


def _plain_divergence(rows, least, reported):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, docs = {}, {}
    for text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in term.findall(text or "")]
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(found)
        docs.setdefault(lang or "", Counter()).update(set(found))
    out = set()
    for lang, by_source in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        everywhere = sum(by_source.values(), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[x] for x in kept) + len(kept)) for t in kept}
        shares, whole = {s: share(c) for s, c in by_source.items()}, share(everywhere)
        apart = lambda p, q: (p - q) * (p - q) // q
        for source, p in shares.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), other) for other, q in shares.items() if other != source]
            terms = [(-apart(p[t], whole[t]), t) for t in kept if by_source[source][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))
                out |= {(lang, source, part, item, -v, k + 1) for k, (v, item) in enumerate(ranked) if part == "pair" or k < reported}
    return out


@pytest.mark.parametrize("reported", [200, 3])
def test_divergence_equals_plain_arithmetic(spark, documents, empty, reported):
    extra = [(1000, "only-here", "fr", "s1"), (1001, None, "fr", "s2"), (1002, "a b a b", "en", "none!"), (1003, "a b a b", "en", "none!")]
    df = documents.unionByName(spark.createDataFrame(extra, "doc_id long, text string, lang string, source string"), allowMissingColumns=True)
    rows = [tuple(r) for r in df.select("text", "lang", "source").collect()]
    got = [tuple(r) for r in divergence.source_divergence(df, 3, reported).collect()]
    want = _plain_divergence(rows, 3, reported)
    assert len(got) == len(want) and set(got) == want
    assert divergence.source_divergence(empty).count() == 0
