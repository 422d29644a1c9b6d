"""The text jobs on small tables, odd rows included, against brute force or held-out labels."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from slowstreets.llm import cover_tree, jobs, language_model, ngram_join, packing, phrase_index, quality, sharding, token_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LINE = "one two three four five six seven eight nine ten eleven twelve"
# Made-up texts: copies, near copies, nulls, blanks, a repeated row and a row without an id
ROWS = [(1, LINE), (2, LINE), (3, LINE + " thirteen"), (4, None), (5, ""), (6, " \n"), (7, "One"), (8, "one"), (8, "one"), (None, LINE), (9, "x y"), (10, "zero " + LINE.upper() + " end")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "z", 1.5) for i, t in ROWS], "doc_id long, text string, score string, shard double")


def test_similar_documents(odd):
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in ngram_join.similar_documents(odd, 3, (90, 100)).collect()), key=str)
    expected = [(1, 10, 1), (2, 10, 1), (3, 11, 1), (4, 0, 4), (5, 0, 5), (6, 0, 6), (7, 1, 7), (8, 1, 7), (8, 1, 7), (None, 10, None), (9, 1, 9), (10, 12, 10)]
    assert got == sorted(expected, key=str)


def test_large_groups_are_dealt_and_still_whole(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TRIE_SETS", 4)
    words = [f"w{k}" for k in range(60)]
    rows = [(i, " ".join([*words[: 50], f"own{i}"])) for i in range(30)] + [(100 + i, " ".join(words[10 * i : 10 * i + 12])) for i in range(3)]
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, (90, 100)).collect()}
    assert {got[i] for i in range(30)} == {0} and all(got[100 + i] == 100 + i for i in range(3))


def test_benchmark_overlap(spark, odd):
    items = [(1, LINE), (2, "eleven twelve thirteen"), (3, None), (10, ""), (20, "nine ten eleven twelve end")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(LOWER))
    expected = []
    for i, t in ROWS:
        w, hit, found = words(t), set(), set()
        for item, body in items:
            b = words(body)
            n = min(10, len(b))
            for a in range(len(b) - n + 1 if n else 0):
                for k in range(len(w) - n + 1):
                    if w[k : k + n] == b[a : a + n]:
                        hit.update(range(k, k + n))
                        found.add(str(item))
        expected.append((i, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    assert Counter(map(tuple, phrase_index.benchmark_overlap(odd, bench).collect())) == Counter(expected)
    terms, placed = phrase_index.item_terms(spark.createDataFrame([(1, "five three four")], "item_id long, text string"))
    near = phrase_index.proximity_matches(phrase_index.build_index(odd, terms), placed, 10, 3)
    assert near.count() == 5  # in any order: rows 1, 2, 3, 10 and the one without an id


def test_shards_are_even_and_keep_copies(odd):
    rows = sharding.shard_evenly(odd, 3).collect()
    held = defaultdict(list)
    for r in rows:
        held[r.shard].append(r.slot)
    assert sorted(map(len, held.values())) == [4, 4, 4] and all(sorted(s) == list(range(4)) for s in held.values())


@pytest.mark.parametrize("copies, singles, ranked_rows", [({1600: 1, 2: 1200}, 800, 1 << 20), ({700: 1, 150: 4, 5: 220, 2: 1200}, 0, 1 << 20), ({700: 1, 8: 600}, 0, 50)])
def test_few_groups_of_copies_are_split(spark, monkeypatch, copies, singles, ranked_rows):
    monkeypatch.setattr(sharding, "RANKED_ROWS", ranked_rows)
    texts = [f"{size} copies, text {k}" for size, groups in copies.items() for k in range(groups) for _ in range(size)] + [f"single {k}" for k in range(singles)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    held, sizes = defaultdict(set), Counter()
    for r in sharding.shard_evenly(rows, 24).collect():
        held[texts[r.doc_id]].add(r.shard)
        sizes[r.shard] += 1
    assert len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 1
    count, share = Counter(texts), len(texts) // 24
    assert len(held[texts[0]]) == -(-count[texts[0]] // share)
    assert sum(len(shards) > 1 for t, shards in held.items() if count[t] <= share) <= 48


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    assert ngram_join.similar_documents(none).count() == 0
    assert sharding.shard_evenly(none, 3).count() == 0
    assert packing.pack(packing.cut_documents(none, jobs.tokenizer_file(), 2, 16), 16).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.quality_scores(odd, labels).count() == len(ROWS)


def test_packing_keeps_token_ids_out_of_its_groups(spark):
    """Sequences are the same with and without ids, also for rows with equal or null ids of documents."""
    docs = spark.createDataFrame([(k % 40 or None, "w " * (k % 23)) for k in range(120)], "doc_id long, text string")
    cut = lambda keep: packing.pack(packing.cut_documents(docs, jobs.tokenizer_file(), 2, 16, keep_ids=keep), 16)
    packed, places = cut(True), lambda rows: sorted((r.sequence_id if r.length < 16 else -1, r.offset, r.length, r.ids_crc32) for r in rows)
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    groups = [line for line in plan.splitlines() if "FlatMapGroupsInArrow" in line]
    assert groups and not any(re.search(r"\bids#", line) for line in groups)
    rows = packed.collect()
    assert places(rows) == places(cut(False).collect())
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in rows)


def test_vectors_that_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 1.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 0.0]), (6, []), (7, [1.0]), (8, [1.0, 1.0])]
    got = cover_tree.highest_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 3 * 4096), (0, 2, 8, 3 * 4096)]


def test_token_jobs_on_stored_tables(spark, data_root):
    from tokenizers import Tokenizer

    folder = os.path.join(data_root, "odd")
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    tokenizer.encode_special_tokens = True
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in jobs.documents(spark, folder).collect()}
    raw = lambda part: zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
    start = 0
    for r in sorted(jobs.compressed_token_ids(spark, folder).collect(), key=lambda r: r.doc_id):
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids[r.doc_id]), raw(ids[r.doc_id]))
        start += r.n_tokens
    pieces = jobs.packed_sequences(spark, folder).collect()
    assert all(raw(ids[r.doc_id][r.start : r.start + r.length]) == r.ids_crc32 for r in pieces)
    assert sum(r.length for r in pieces) == start and len({r.sequence_id for r in pieces}) < 1.02 * start / 1024 + 1


def test_classifiers_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    for job, label, least in ((jobs.document_quality, "quality", 0.97), (jobs.document_toxicity, "toxic", 0.93)):
        rows = job(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
        assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_language_model_beats_word_frequencies(spark, data_root):
    rows = jobs.language_model_scores(spark, os.path.join(data_root, "sf0.01")).filter("held_out")
    base, score = rows.agg(F.sum("base_score"), F.sum("score")).first()
    assert base < score < 0


def test_scores_do_not_depend_on_which_counts_are_sent(spark, data_root, monkeypatch):
    """Few or no listed words: the others are joined, with the same scores."""
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    scores = lambda: {r.doc_id: r for r in language_model.language_model_scores(docs, F.col("doc_id") % 7 != 2).collect()}
    whole = scores()
    for most in (0, 900):
        monkeypatch.setattr(language_model, "LISTED_WORDS", most)
        for i, r in scores().items():
            assert r[:4] == whole[i][:4] and abs(r.base_score - whole[i].base_score) < 1e-6 and abs(r.score - whole[i].score) < 1e-6


def test_pipeline_keeps_odd_rows_in_order(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 1024").isEmpty() and packed.count() > 50


def test_stages_tell_rows_apart_without_ids(spark, tmp_path):
    spark.createDataFrame([(1, LINE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    other, third = "a b c d e f g h", "i j k l m n o p"
    docs = spark.createDataFrame([(None, LINE), (None, other), (7, LINE), (7, third), (8, other), (9, None)], "doc_id long, text string")
    left = lambda stage: Counter(map(tuple, stage(spark, docs, str(tmp_path)).select("doc_id", "text").collect()))
    assert left(corpus_pipeline.drop_benchmark_text) == Counter([(None, other), (7, third), (8, other), (9, None)])
    assert left(corpus_pipeline.drop_near_copies) == Counter([(7, LINE), (7, third), (8, other), (9, None)])


def test_short_items_count_as_whole_texts(spark, tmp_path):
    spark.createDataFrame([(1, "What is it?"), (2, ""), (3, LINE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["what is IT", "What is it? A bird.", "what is", "", None, LINE]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path)).collect()) == [1, 2, 3, 4]
