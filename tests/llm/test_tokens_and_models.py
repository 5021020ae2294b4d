"""Token ids, packing and the hidden Markov model."""

import math
import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from drillyard.llm import hidden_markov, packing
from drillyard.llm.tokens import ChunkEncoder


def test_ids_equal_the_tokenizers_library(varied_texts):
    plain, own = Tokenizer.from_file(packing.vocabulary()), ChunkEncoder(packing.vocabulary())
    odd = ["I'll don't İstanbul ΣΑΣ x²½ \x1c a\x85b <|endoftext|>y", "é ̈a 日本語 12ab34", "\r\n\x00"]
    for text in [t or "" for t in varied_texts] + odd:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == np.array(ids, "<u4").tobytes()


def test_packing_is_gapless_and_tight(make_documents, varied_texts):
    rows = packing.pack(make_documents(varied_texts), packing.vocabulary(), capacity=256).collect()
    plain = Tokenizer.from_file(packing.vocabulary())
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for doc, text in enumerate(varied_texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        parts = [ids[at:at + 256] for at in range(0, len(ids), 256)]
        assert ([(r.piece, r.start, r.length, r.ids_crc32) for r in sorted(pieces[doc], key=lambda r: r.piece)]
                == [(n, 256 * n, len(p), crc32(p.tobytes())) for n, p in enumerate(parts)])
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 256) + 2


def test_no_documents_to_pack(make_documents):
    assert packing.pack(make_documents(["x"]).limit(0), packing.vocabulary()).count() == 0


def test_scores_against_counts(make_documents, varied_texts):
    rows = {r.doc_id: r for r in hidden_markov.score_texts(make_documents(varied_texts)).collect()}
    words = {n: hidden_markov.tokens(t) for n, t in enumerate(varied_texts)}
    counts = Counter(w for n, own in words.items() if crc32(str(n).encode()) % 10 for w in own)
    total, size = sum(counts.values()), len(counts)
    for n, own in words.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (size + 1))) for w in own)
        assert abs(rows[n].base_score - base) < 1e-6 and rows[n].train_tokens == total
        assert (rows[n].n_tokens, rows[n].n_known) == (len(own), sum(w in counts for w in own))


def test_forward_recursion_sums_over_all_paths():
    from itertools import product
    rng = np.random.default_rng(2)
    model = hidden_markov.Model(*(a / a.sum(-1, keepdims=True) for a in (rng.random(3), rng.random((3, 3)))),
                                rng.random((5, 3)))
    codes = [np.array([0, 4, 2]), np.array([1]), np.array([3, 3, 0, 1])]
    for found, text in zip(hidden_markov.log_likelihoods(model, codes), codes, strict=True):
        paths = sum(model.start[p[0]] * np.prod([model.move[a, b] for a, b in zip(p, p[1:], strict=False)])
                    * np.prod(model.emit[text, p]) for p in map(list, product(range(3), repeat=len(text))))
        assert abs(found - math.log10(paths)) < 1e-9


def test_expected_counts_sum_over_all_paths():
    from itertools import product
    rng = np.random.default_rng(4)
    model = hidden_markov.Model(*(a / a.sum(-1, keepdims=True) for a in (rng.random(2), rng.random((2, 2)))),
                                rng.random((3, 2)))
    codes = [np.array([1]), np.array([0, 2, 1, 1]), np.array([2, 0])]
    starts, moves, emissions, total = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2)), 0
    for text in codes:
        paths = {p: model.start[p[0]] * np.prod([model.move[m] for m in zip(p, p[1:], strict=False)])
                 * np.prod(model.emit[text, p]) for p in product(range(2), repeat=len(text))}
        total += math.log(sum(paths.values()))
        for path, chance in paths.items():
            share = chance / sum(paths.values())
            starts[path[0]] += share
            np.add.at(moves, (path[:-1], path[1:]), share)
            np.add.at(emissions, (text, path), share)
    for found, expected in zip(hidden_markov.expected_counts(model, codes), (starts, moves, emissions, total), strict=True):
        assert np.allclose(found, expected)


def test_every_round_reads_all_texts(spark):
    codes = [np.array([n % 3, 3, n % 2], np.int32) for n in range(2000)]
    usual = np.full(4, 0.25)
    emit = np.random.default_rng(5).random((4, 2))
    model = hidden_markov.Model(np.full(2, 0.5), np.full((2, 2), 0.5), emit / emit.sum(0))
    table = spark.createDataFrame([(bytearray(c.tobytes()),) for c in codes], "codes binary")
    _, course = hidden_markov.fit(table, model, usual)
    for likelihood in course:
        *counts, expected = hidden_markov.expected_counts(model, codes)
        assert abs(likelihood - expected) < 1e-6 * abs(expected)
        model = hidden_markov.reestimate(counts, usual)


def test_model_beats_word_counts_on_held_out_text(spark, data_dir):
    scored = hidden_markov.score_texts(spark.read.parquet(f"{data_dir}/documents.parquet")).where("held_out")
    model, base = scored.selectExpr("sum(score)", "sum(base_score)").first()
    assert model > base
