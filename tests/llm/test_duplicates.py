"""Exact copies, linked documents and repeated passages against brute force."""

import hashlib
import random

from pyspark.sql import functions as F

from drillyard.llm import exact_dedup, repeated_text, similarity_join
from drillyard.llm.components import components

WHITE = dict.fromkeys(map(ord, " \t\n\x0b\x0c\r"))


def expected_copies(texts):
    groups = {}
    for doc, text in enumerate(texts):
        groups.setdefault((text or "").translate(WHITE), []).append((-len(text or ""), doc))
    return {(doc, min(group)[1], len(group), doc == min(group)[1], hashlib.sha256(content.encode()).hexdigest())
            for content, group in groups.items() for _, doc in group}


def test_copies_match_brute_force(make_documents, varied_texts):
    docs = make_documents(varied_texts)
    found = exact_dedup.group_copies(docs.union(docs.limit(5)))  # repeated rows count once
    assert {tuple(r) for r in found.collect()} == expected_copies(varied_texts)


def test_colliding_hashes_keep_contents_apart(make_documents, varied_texts):
    found = exact_dedup.group_copies(make_documents(varied_texts),
                                     lambda content: F.substring(F.md5(content), 1, 1))
    assert {tuple(r) for r in found.collect()} == expected_copies(varied_texts)


def test_different_texts_with_one_id_stay(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "c"), (None, "ab"), (1, "d"), (1, "e"), (1, "e"), (2, "d")],
                                 "doc_id long, text string")
    kept = [(r.doc_id, r.text.replace(" ", "")) for r in exact_dedup.without_copies(docs).collect()]
    assert sorted(kept, key=str) == [(1, "d"), (1, "e"), (None, "ab"), (None, "c")]


def test_links_match_brute_force(make_documents, varied_texts):
    sets = [set(similarity_join.shingles(t).tolist()) for t in varied_texts]
    part = list(range(len(sets)))

    def root(n):
        return n if part[n] == n else root(part[n])

    for a, left in enumerate(sets):
        for b in range(a):
            if left and sets[b] and 100 * len(left & sets[b]) >= 80 * len(left | sets[b]):
                low, high = sorted((root(a), root(b)))
                part[high] = low
    found = similarity_join.link_documents(make_documents(varied_texts)).collect()
    assert {tuple(r) for r in found} == {(n, len(s), root(n)) for n, s in enumerate(sets)}


def test_few_texts_of_a_large_near_copy_group_are_compared(make_documents, monkeypatch):
    rng = random.Random(5)
    texts = []
    for n in range(400):  # made-up copies of one text, with three to five words changed in each
        words = [f"w{at}" for at in range(160)]
        for at in rng.sample(range(160), rng.randint(3, 5)):
            words[at] = f"own{n}x{at}"
        texts.append(" ".join(words))
    sets = [set(similarity_join.shingles(t).tolist()) for t in texts]
    links = [(a, b) for a in range(400) for b in range(a) if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    part = list(range(400))
    for _ in part:
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    compared = []
    compare = similarity_join.compare_sets

    def counted(*tables):
        found = compare(*tables)
        compared.append(found.where("not linked").count())
        return found

    monkeypatch.setattr(similarity_join, "compare_sets", counted)
    found = similarity_join.link_documents(make_documents(texts)).collect()
    assert {tuple(r) for r in found} == {(n, len(s), part[n]) for n, s in enumerate(sets)}
    assert sum(compared) < 4 * len(texts)


def test_one_link_to_a_group_is_enough(make_documents, monkeypatch):
    rng = random.Random(7)
    texts = []
    for n in range(300):  # made-up copies of one text; those with one changed word are linked with all others
        words = [f"w{at}" for at in range(160)]
        for at in rng.sample(range(160), 2 if n % 15 else 1):
            words[at] = f"own{n}x{at}"
        texts.append(" ".join(words))
    compared = []
    compare = similarity_join.compare_sets

    def counted(*tables):
        found = compare(*tables)
        compared.append(found.count())
        return found

    monkeypatch.setattr(similarity_join, "compare_sets", counted)
    found = similarity_join.link_documents(make_documents(texts)).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(n, 0) for n in range(300)}
    assert sum(compared) < 4 * len(texts), compared


def test_different_texts_with_one_id_keep_their_own_links(spark):
    words = [f"w{n}" for n in range(60)]
    near, far = " ".join(words), " ".join(reversed(words))
    docs = spark.createDataFrame([(1, near), (1, far), (2, near + " end"), (3, far + " end"), (4, "end " + near)],
                                 "doc_id long, text string")
    found = {tuple(r) for r in similarity_join.link_documents(docs).collect()}
    assert found == {(1, 56, 1), (2, 57, 1), (3, 57, 1), (4, 57, 1)}
    apart = docs.where("doc_id <> 1").union(docs.where("doc_id = 1").selectExpr("0", "'other'"))
    assert {tuple(r) for r in similarity_join.link_documents(apart).collect()} == {
        (0, 1, 0), (2, 57, 2), (3, 57, 3), (4, 57, 2)}


def test_components_of_chains_stars_and_rings(spark):
    chain = [(n, n + 1) for n in range(100, 140)]
    star = [(7, n) for n in range(8, 30)] + [(3, 29)]
    ring = [(50, 52), (52, 51), (51, 50), (51, 51)]
    found = components(spark.createDataFrame(chain + star + ring, "a long, b long")).collect()
    expected = {(n, 100) for n in range(100, 141)} | {(n, 3) for n in [3, *range(7, 30)]} | {(n, 50) for n in (50, 51, 52)}
    assert sorted(map(tuple, found)) == sorted(expected)


def test_shingles_of_short_texts():
    assert len(similarity_join.shingles(None)) == len(similarity_join.shingles(" \n")) == 0
    assert len(similarity_join.shingles("a b")) == 1
    assert (similarity_join.shingles("A b") == similarity_join.shingles("a\tb")).all()
    assert len(similarity_join.shingles("a b c d e f")) == 2


def test_repeats_match_brute_force(make_documents, varied_texts):
    seen, expected = {}, set()
    for doc, text in enumerate(varied_texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if seen.setdefault(data[at:at + 50], doc) < doc:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(c for c, cut in zip(data, gone) if not cut)
        expected.add((doc, len(data), sum(gone), hashlib.sha256(kept).hexdigest()))
    found = repeated_text.cut_repeats(make_documents(varied_texts))
    assert {(r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in found.collect()} == expected


def test_no_documents(make_documents):
    empty = make_documents(["x"]).limit(0)
    assert exact_dedup.group_copies(empty).count() == 0
    assert similarity_join.link_documents(empty).count() == 0
    assert repeated_text.cut_repeats(empty).count() == 0


def test_ordinary_text_has_many_anchors(varied_texts):
    texts = [(t or "").encode() for t in varied_texts]
    anchors = repeated_text.Stretches().find(texts)[0]
    assert len(set(anchors.tolist())) > sum(map(len, texts)) / 100
