"""Reports and mixes over the sources and languages of a corpus, against brute force."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from drillyard.llm import collocations, source_divergence, source_mixing

SCHEMA = "doc_id long, text string, lang string, source string, size int, item string, phrase string, copies int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def corpus(spark):
    """Made up for the tests: few words, so that phrases repeat, with odd rows."""
    rng = random.Random(5)
    words = ["Oil rig", "mud pump", "é", "the", "mud of the", "and", "naïve x1y", "Top drive of the rig", "drive", "Oil"]
    odd = [(None, None, None), ("", "en", ""), (" \t.,", "en", "a"), ("one", "xx", "lone"), ("Lone word", None, "b"),
           ("mud pump " * 3000, "en", "a"), ("top\x0bdrive\ttop drive", "de", None)]
    rows = odd + [("".join(rng.choice(words) + rng.choice([*[" "] * 12, "\t", ", ", ". ", "\n", "\r", "  "])
                           for _ in range(rng.randint(1, 80))),
                   rng.choice(["en", "en", "de", None, "und"]), rng.choice(["a", "a", "a", "b", "é", None, ""]))
                  for _ in range(400)]
    rows += rows[20:40]
    return [(n, *row) for n, row in enumerate(rows)], spark.createDataFrame(
        [(n, *row, 1, "x", "x", 1) for n, row in enumerate(rows)], SCHEMA).repartition(5)


def expected_collocations(rows):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[n:n + size]) for n in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= 30}
        inside = Counter()
        for phrase, a in frequent.items():
            for size in range(2, len(phrase)):
                for n in range(len(phrase) - size + 1):
                    part = phrase[n:n + size]
                    inside[part] = max(inside[part], a)
        scored = []
        for phrase, a in frequent.items():
            if 100 * inside[phrase] < 80 * a:
                score, _, left, right = min((2000000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]],
                                             count[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, n, phrase.decode(), -a, left, right, totals[lang], -score)
                  for n, (score, a, phrase, left, right) in enumerate(sorted(scored)[:2000], 1)]
    return found


def test_collocations_match_brute_force(corpus):
    rows, documents = corpus
    expected = expected_collocations(rows)
    assert len(expected) > 60
    assert sorted(map(tuple, collocations.find_collocations(documents).collect())) == sorted(expected)


def test_chunks_overlap_and_cover_every_word_once():
    words = [b"w%d" % (n % 97) for n in range(5000)]
    chunks = list(collocations.chunks_of(words))
    assert 20 < len(chunks) < 500
    assert [w for own, text in chunks for w in text.split()[:own]] == words
    assert all(len(text.split()) == own + 3 for own, text in chunks[:-1] if text.split()[-1] != words[-1])
    assert len(set(chunks)) < len(chunks)  # repeated text gives the same chunks


def expected_divergence(rows):
    count, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [lower(t) for t in terms]
        groups.add((lang or "", source or ""))
        count[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = []
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= 30]

        def share(counts, kept=kept):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        p = share(count[lang, source])
        pairs = [(-sum(abs(p[t] - q) for t, q in share(count[lang, other]).items()), other.encode())
                 for of, other in groups if of == lang and other != source]
        q = share(sum((count[lang, s] for of, s in groups if of == lang), Counter()))
        terms = [(q[t] - p[t], t.encode()) for t in kept if count[lang, source][t] and p[t] > q[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
            found += [(lang, source, part, item.decode(), -value, n) for n, (value, item) in enumerate(items, 1)]
    return found


def test_divergence_matches_brute_force(corpus):
    rows, documents = corpus
    found = source_divergence.compare_sources(documents)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(expected_divergence(rows))


def test_shares_stay_exact_beyond_64_bits():
    import numpy as np
    counts = [3 * 10**11, 10**13]
    assert source_divergence.shares(np.array(counts), 10**14, 7).tolist() == [
        1 + 10**9 * (c + 5) // (10**14 + 35) for c in counts]


def test_targets_share_what_sources_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), ("d", 0), (None, 90)], "source string, source_size long")
    found = {r.source: r.target for r in source_mixing.source_targets(sizes).collect()}
    # weights 5, 2, 1, 5, 2: a, b and the nameless source are full, c takes the rest of 1800
    assert found == {"a": 20, "b": 200, "c": 1400, "d": 0, None: 180}


def test_mixture_comes_near_its_targets(corpus):
    rows, documents = corpus
    sizes = {n: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for n, text, _, _ in rows}
    plan = source_mixing.plan_mixture(documents)
    found = plan.select("document.doc_id", "document.source", "size", "source_size", "target", "copies").collect()
    assert {r.doc_id: r["size"] for r in found} == sizes
    by_source = defaultdict(list)
    for row in found:
        by_source[row.source].append(row)
    assert sum(same[0].target for same in by_source.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for same in by_source.values():
        rate = same[0].target / max(same[0].source_size, 1)
        assert same[0].source_size == sum(r["size"] for r in same)
        assert {r.copies for r in same} <= {int(rate), min(2, int(rate) + 1)}
        spread = sum(r["size"] ** 2 for r in same) ** 0.5 / 2
        assert abs(sum(r.copies * r["size"] for r in same) - same[0].target) <= 4 * spread
    again = {r.doc_id: r.copies for r in source_mixing.plan_mixture(documents.repartition(3)).selectExpr(
        "document.doc_id", "copies").collect()}
    assert again == {r.doc_id: r.copies for r in found}
    mixed = source_mixing.mix_sources(documents)
    assert mixed.columns == documents.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({n: c for n, c in again.items() if c})


def test_no_documents(corpus):
    none = corpus[1].where(F.lit(False))
    assert collocations.find_collocations(none).count() == 0
    assert source_divergence.compare_sources(none).count() == 0
    assert source_mixing.plan_mixture(none).count() == 0
