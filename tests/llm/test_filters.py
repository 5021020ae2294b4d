"""Benchmark passages, licences, URLs, toxicity and personal data."""

import re
import textwrap
import time

import numpy as np
import pyarrow as pa

from drillyard.llm import decontamination, licenses, personal_data, toxicity, url_filter
from drillyard.llm.tagger import Tagger

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_benchmark_passages_match_brute_force(spark, make_documents, varied_texts):
    items = {"7": varied_texts[7], "10": "one", "9": " ".join(varied_texts[-2].split()[50:75]), "8": None}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    expected = set()
    for doc, text in enumerate(varied_texts):
        words, hit, found = WORDS.findall(lower(text)), set(), set()
        for item, item_text in items.items():
            own = WORDS.findall(lower(item_text))
            size = min(10, len(own))
            windows = {tuple(own[at:at + size]) for at in range(len(own) - size + 1)} if size else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found.add(item)
        expected.add((doc, len(words), len(hit), tuple(sorted(found))))
    result = decontamination.find_contamination(make_documents(varied_texts), benchmark)
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in result.collect()} == expected


def test_licences_in_lines(make_documents):
    docs = make_documents(["Prose here.\nReleased under the MIT License.\nMore prose.", None, "",
                           "licensed under the apache license version 2.0", "the version of a license"])
    found = {r.doc_id: [(x.license, x.passages) for x in r.licenses] for r in licenses.find_licenses(docs).collect()}
    assert found == {0: [("MIT", 1)], 1: [], 2: [], 3: [("Apache-2.0", 1)], 4: []}


def test_licences_inside_longer_texts(make_documents):
    notice = "Released under the MIT License."
    permission = next(text for _, text in licenses.NOTICES if text.startswith("Permission is hereby"))
    docs = make_documents(["We wrote this. " + notice + " Please enjoy it.",
                           "Some prose first.\n" + textwrap.fill(permission, 75) + "\nAnd prose after it.",
                           notice + " " + notice])
    found = {r.doc_id: [tuple(x) for x in r.licenses] for r in licenses.find_licenses(docs).collect()}
    assert found == {0: [(1.0, "MIT", 1)], 1: [(1.0, "MIT", 1)], 2: [(1.0, "MIT", 2)]}


def test_whole_licences(make_documents):
    names = ["BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-3.0-only", "LGPL-2.1-only", "MIT", "MPL-2.0"]
    docs = make_documents(["Copyright 2020 A. Writer\n" + (licenses.TEXTS / f"{name}.txt").read_text() for name in names])
    found = {r.doc_id: r.licenses[0] for r in licenses.find_licenses(docs).collect()}
    assert [found[n].license for n in range(len(names))] == names
    assert all(best.dice > 0.99 for best in found.values())


def test_urls(spark):
    urls = ["https://WWW.Example.org/es/1", "http://example.org/en/12?q#x", "https://a.example.org/fr", None,
            "no scheme", "http://x.com/de/1", "http://x.com", "ftp://y.net/p?a=http://b.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.filter_urls(pages).collect()}
    assert found == {
        0: ("www.example.org", "/es/1", "example.org/es/"), 1: ("example.org", "/en/12", "example.org/en/1"),
        2: ("a.example.org", "/fr", "org/"), 3: ("", "", None), 4: ("", "", None),
        5: ("x.com", "/de/1", "com/de/"), 6: ("x.com", "", None), 7: ("y.net", "/p", None)}


def test_url_models_tell_accepted_from_rejected():
    good, bad = ([f"http://{w}.net/{n}/{p}" for n in range(200)] for w, p in (("news", "story"), ("bets", "spin")))
    judge = url_filter.UrlJudge(good, bad)
    assert judge.score("http://news.net/999/story") > judge.threshold > judge.score("http://bets.net/999/spin")


def test_passages_are_all_maximal_segments():
    rng = np.random.default_rng(0)
    for _ in range(200):
        weights = rng.integers(-3, 4, 12).astype(float)
        found = toxicity.passages(weights)
        best = max(weights[a:b].sum() for a in range(12) for b in range(a + 1, 13))
        assert max((s for *_, s in found), default=0) == max(best, 0)
        assert all(weights[a:b + 1].sum() == s > 0 for a, b, s in found)
        assert all(x[1] < y[0] for x, y in zip(found, found[1:], strict=False))


def test_toxicity_on_held_out_labels(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels))
    rows = scored.join(labels, "doc_id").where(toxicity.held_out(scored.doc_id)).select("score", "toxic").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == x] for x in (1, 0))
    assert np.mean(toxic) > 0.5 and np.mean(np.array(clean) >= toxicity.THRESHOLD) < 0.05


def test_pattern_spans():
    # made up for the test; a run of digits that fails its check is dropped as a whole
    text = "x@y.z@w.v; 1.2.3.4.5; 4111 1111 1111 1111; 4111 1111 1111 1112; +1 (487) 555-7209; 300.1.1.1"
    assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.pattern_spans(text)] == [
        ("email", "x@y.z"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (487) 555-7209")]


def test_phone_numbers_with_long_leaders():
    # made up for the test: a number, a dotted leader and a page number
    text = "+1 487 555 7209 " + "." * 300 + " 12"
    assert personal_data.pattern_spans(text) == [(0, 3, len(text))]


def test_stretches_hold_long_addresses():
    # made up for the test
    address = "a.rather.long.name.of.somebody@mail.of.some.department.example.org"
    text = f"{'word ' * 20}{address}{' word' * 20}"
    [(start, end)] = personal_data.stretches(text)
    assert address in text[start:end] and end - start < len(text)
    assert personal_data.tags_of(start, end - start, personal_data.pattern_spans(text)).any()


def test_tagger_slopes_and_learning():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 4, (60, 9))
    tags = (codes == 2).astype(int)
    tagger = Tagger(4, 2, hidden=5)

    def loss():
        emit, move = tagger.emissions(codes), tagger.weights["move"]
        total, own = emit[:, 0], emit[np.arange(60), 0, tags[:, 0]]
        for at in range(1, 9):
            total = np.log(np.exp(total[:, :, None] + move).sum(1)) + emit[:, at]
            own = own + move[tags[:, at - 1], tags[:, at]] + emit[np.arange(60), at, tags[:, at]]
        return (np.log(np.exp(total).sum(1)) - own).sum()

    slopes = tagger.slopes(codes, tags)
    for name, place in (("move", (0, 1)), ("fin", (2, 3)), ("bagain", (1, 7)), ("out", (4, 1))):
        before = loss()
        tagger.weights[name][place] += 1e-5
        assert abs((loss() - before) / 1e-5 - slopes[name][place]) < 1e-2
    tagger.fit(codes, tags, steps=150)
    assert np.mean([tagger.decode(e) == t.tolist() for e, t in zip(tagger.emissions(codes), tags, strict=True)]) > 0.9


def test_patterns_stay_quick_and_safe_on_any_text():
    # made up for the test: endless digits, and a log file of 2 MB full of addresses
    assert personal_data.pattern_spans("0" * 5000 + ".0.0.0") == [(0, 1, 5006)]
    assert personal_data.pattern_spans("9" * 5000 + ".0.0.0") == []
    log = "10.0.0.7 GET /rigs?page=12 by ed@rig.test in 34 ms\n" * 40_000
    batch = pa.RecordBatch.from_arrays([pa.array([log])], ["text"])
    started = time.monotonic()
    [found] = personal_data._examples(iter([batch]))
    assert found.num_rows > 50_000 and time.monotonic() - started < 60


def test_added_spans_keep_clear_of_patterns():
    spans = [(5, 0, 30), (10, 1, 12), (40, 2, 60)]
    added = [(0, 0, 5), (0, 0, 6), (15, 0, 20), (30, 0, 40), (29, 0, 31), (59, 0, 70), (60, 0, 70)]
    assert personal_data.beside(added, spans) == [
        s for s in added if all(s[2] <= a or b <= s[0] for a, _, b in spans)] == [(0, 0, 5), (30, 0, 40), (60, 0, 70)]


def test_tagger_finds_most_spans_of_held_out_texts(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    tagger = personal_data.fit_tagger(documents.where("doc_id % 2 = 0"))
    texts = [r.text for r in documents.where("doc_id % 2 = 1").collect()]
    found = personal_data.tagged_spans(tagger, texts)
    expected = {(n, *span) for n, text in enumerate(texts) for span in personal_data.pattern_spans(text)}
    caught = expected & {(n, *span) for n, spans in enumerate(found) for span in spans}
    assert len(caught) > 0.5 * len(expected) > 10  # learned from a few dozen examples
