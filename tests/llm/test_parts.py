"""The numeric parts of the text operators against plain versions of the same thing."""

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest

from slowstreets.llm import cover_tree, grammar, language_model, marks, ngram_join, packing, quality, text, token_counts, tokens, toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "a", "A b", "a  b", " a", "a ", "a\n\nb", "a \n b", "x\t y", "a\xa0b \x1cc", "it's don't", "<|endoftext|> x", "Été ÉTÉ été", "a 'll b", "5² x", "𝔘 n", "w " * 3000]


def test_token_ids_equal_the_library():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    plain.encode_special_tokens = True
    encode = tokens.encoder(TOKENIZER)
    for t in ODD:
        assert np.frombuffer(encode(t), "<u4").tolist() == plain.encode(t or "", add_special_tokens=False).ids, repr(t)[:40]


def test_words_hash_alike_in_any_batch():
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    hashes, counts = text.word_hashes(pa.array(ODD, pa.string()))
    words = [re.findall("[^\x20\x09-\x0d]+", (t or "").translate(low)) for t in ODD]
    assert counts.tolist() == [len(w) for w in words]
    seen: dict[str, int] = {}
    for w, h in zip(sum(words, []), hashes.tolist()):
        assert seen.setdefault(w, h) == h
    assert len(set(seen.values())) == len(seen)
    assert text.word_hashes(pa.array(["zz Été"]))[0][1] == text.word_hashes(pa.array(["Été"]))[0][0]


@pytest.mark.parametrize("ids", [[], [5], [3] * 1000, list(range(50)), [1, 2, 3, 4] * 300 + [9] + [2, 3] * 200])
def test_grammar_round_trip_and_random_access(ids):
    ids = np.array(ids, "<u4")
    first, rules, spans, symbols = grammar.compress(ids)
    assert grammar.expand(first, rules, symbols).tolist() == ids.tolist()
    block = {"first_rule": first, "rules": rules.tobytes(), "spans": spans.tobytes(), "symbols": symbols.tobytes()}
    for start, length in ((0, len(ids)), (len(ids) // 3, len(ids) // 2), (len(ids) // 2, 1)):
        if length and len(ids):
            assert grammar.read_range(block, start, length).tolist() == ids[start : start + length].tolist()
    if len(ids) > 900:
        assert len(symbols) < len(ids) / 5


def test_packing_is_gapless_and_tight():
    sizes = np.sort(np.random.default_rng(0).integers(1, 101, 3000))[::-1]
    sequence, offset = packing.sum_of_squares(sizes, 100)
    for s in np.unique(sequence):
        own = np.argsort(offset[sequence == s])
        ends = np.cumsum(sizes[sequence == s][own])
        assert offset[sequence == s][own].tolist() == [0, *ends[:-1]] and ends[-1] <= 100
    gaps: list[int] = []  # best fit, longest first: as few sequences as a common rule takes
    for size in sizes.tolist():
        fits = [g for g in gaps if g >= size]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 100) - size)
    assert sequence.max() + 1 <= 1.005 * len(gaps)


def test_token_ids_leave_in_small_batches():
    """A batch of long texts is not held whole as token ids."""
    batch = pa.record_batch({"doc_id": pa.array(range(6)), "text": pa.array([None, *["w " * 400_000] * 4, "w"])})
    found = list(packing._cut(iter([batch]), TOKENIZER, 2, 1024, True))
    assert len(found) > 2 and max(b.nbytes for b in found) < 4 << 20
    totals = [sum(b.filter(pa.compute.equal(b.column("doc_id"), k)).column("length").to_numpy().sum() for b in found) for k in range(6)]
    assert totals == [1, *[len(tokens.encoder(TOKENIZER)("w " * 400_000)) // 4 + 1] * 4, 2]


@pytest.mark.parametrize("share", [(80, 100), (90, 100)])
def test_trie_join_links_what_is_similar(share):
    draw = np.random.default_rng(share[0])
    sets = [np.arange(10, dtype=np.uint64), np.arange(9, dtype=np.uint64), np.array([99], np.uint64), np.array([99], np.uint64)]
    for _ in range(30):
        base = draw.choice(2000, draw.integers(3, 60), replace=False)
        for _ in range(5):
            sets.append(np.unique(np.append(base[draw.random(len(base)) > 0.06], draw.integers(0, 2000, 2))).astype(np.uint64))

    def groups(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(np.flatnonzero(np.array(label) == x).tolist()) for x in label}

    held = [set(s.tolist()) for s in sets]
    similar = lambda a, b: share[1] * len(held[a] & held[b]) >= share[0] * len(held[a] | held[b])
    links = ngram_join.trie_join(sets, share)
    assert all(similar(a, b) for a, b in links)
    assert groups(links) == groups([(a, b) for a in range(len(sets)) for b in range(a) if similar(a, b)])


def test_search_equals_brute_force_with_ties():
    draw = np.random.default_rng(1)
    vectors = np.concatenate([draw.integers(-9, 9, (3000, 6)), np.ones((40, 6))]).astype(float)
    ids = np.arange(len(vectors)) * 3
    asked = np.arange(0, len(vectors), 10)
    found, scores = cover_tree.search(vectors[asked], ids[asked], vectors, ids, 15)
    for row, best, score in zip(asked, found, scores):
        products = vectors @ vectors[row]
        products[row] = -np.inf
        expected = np.lexsort((ids, -products))[:15]
        assert best.tolist() == expected.tolist() and score.tolist() == products[expected].tolist()


def test_trie_counts_equal_word_by_word_search():
    pieces = {"▁": -1.0, "▁a": -2.0, "a": -3.0, "ab": -2.5, "b": -3.0, "abab": -4.0, "▁ab": -4.0}
    trie = token_counts.UnigramTrie(pieces, -20.0)

    def best(rest):
        if not rest:
            return (0.0, 0)
        ways = [(pieces[rest[:n]], -1, rest[n:]) for n in range(1, 5) if rest[:n] in pieces and n <= len(rest)] + [(-20.0, -len(rest[0].encode()), rest[1:])]
        return max((s + best(r)[0], t + best(r)[1]) for s, t, r in ways)

    texts = ["a ab abab ababab", "b é aé", "", None, "ab ab"]
    expected = [(len((t or "").split()), -sum(best("▁" + w)[1] for w in (t or "").split())) for t in texts]
    assert trie.count(texts) == expected


def test_long_words_count_like_short_ones():
    """Words on both sides of the trie's depth get the same counts by either way."""
    pieces = {"▁": -1.0, "a": -2.0, "b": -2.0, "ab": -2.5, "▁ab": -3.0, "bab": -3.0, "baba": -5.5}
    trie = token_counts.UnigramTrie(pieces, -20.0)
    words = [("ab" * 40 + "é中")[k:][:n] for n in (1, 7, token_counts.TRIE_DEPTH, token_counts.TRIE_DEPTH + 1, 82) for k in (0, 1)]
    assert trie.count(words) == [(1, trie._count_alone(w)) for w in words]
    assert trie._terminal_counts(sorted(words)).tolist() == [trie._count_alone(w) for w in sorted(words)]


def test_language_model_is_normalised():
    counts = np.zeros((language_model.CLASSES, language_model.CLASSES))
    counts[:50, :50] = np.random.default_rng(0).integers(0, 50, (50, 50))
    table = language_model.train(counts, steps=5)
    assert np.allclose((10.0**table).sum(axis=1), 1)


def test_classifiers_without_both_classes():
    for fit in (quality.fit, toxicity.fit):
        for texts, y in (([], []), (["a b"], [1]), (["a b", ""], [0, 0])):
            score = fit(texts, np.array(y, np.int64)).score(pa.array(ODD, pa.string()))
            assert len(score) == len(ODD) and ((score >= 0) & (score <= 1)).all()


def test_toxic_words_may_occur_in_clean_texts():
    # Made-up words stand for insults and for ordinary text; each insult is quoted in two clean texts
    draw = np.random.default_rng(0)
    word = lambda: "".join(draw.choice(list("abcdefghijklmnoprstuvw"), draw.integers(4, 9)))
    plain, insults = [word() for _ in range(3000)], ["zyxx" + word() for _ in range(10)]
    clean = [" ".join(draw.choice(plain, 60)) for _ in range(400)]
    toxic = [" ".join([*draw.choice(plain, 56), *draw.choice(insults, 4)]) for _ in range(400)]
    quoting = [f"{t} {insults[k % 10]}" for k, t in enumerate(clean[:20])]
    model = toxicity.fit([*quoting, *clean[20:300], *toxic[:300]], np.repeat([0, 1], 300))
    assert (model.score(pa.array(toxic[300:])) >= 0.5).mean() > 0.95
    assert (model.score(pa.array(clean[300:])) < 0.5).mean() > 0.95


def test_rows_without_certain_keys(spark):
    rows = spark.createDataFrame([(k, k % 7) for k in range(200)] + [(3, 3), (5, 5)], "k long, v long")
    keys = spark.createDataFrame([(k,) for k in range(0, 200, 3)], "k long")
    assert sorted(r.k for r in marks.without(rows, keys, "k").collect()) == sorted([k for k in range(200) if k % 3] + [5])


def test_ngram_sets_are_stored_only_where_a_trie_is_too_small(spark, monkeypatch):
    stored, keep = [], ngram_join.checkpoint
    monkeypatch.setattr(ngram_join, "checkpoint", lambda rows, name: stored.append(name) or keep(rows, name))
    # texts made up for this test: three near copies, one exact copy, one of its own
    base = [f"w{i}" for i in range(60)]
    texts = [base, [*base[:-1], "x"], ["y", *base[1:]], base, [f"v{i}" for i in range(40)]]
    docs = spark.createDataFrame([(i + 1, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = ngram_join.similar_documents(docs, 3, (90, 100)).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5}
    assert "links" in stored and "members" not in stored
