"""Passages of benchmark items in documents, found with a distributed positional index.

The index lists every place where a document has a word that some item has too. A passage is
found from its rarest word: each posting of that word fixes where the passage would have to
start, and the lists of the other words, shifted by their places in the item, either agree or
rule it out. Everything is DataFrame operations; no document is compared with an item whole.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import checkpoint

#: Rows that may be broadcast (at most some 50 MB); beyond, Spark shuffles both sides.
BROADCAST_ROWS = 1_000_000

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """Runs of digits, letters and other characters beyond ASCII, in order."""
    return F.array_remove(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), SEPARATORS), "")


def lowered(word: str) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    plain = F.octet_length(word) == F.char_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def small(rows: DataFrame) -> DataFrame:
    """A stored table with a hint to broadcast it, if it is small enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def item_terms(benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(word, term) of the distinct words of all items, and (item, item_id, off, length, term)
    of each word in its place."""
    placed = checkpoint(
        benchmark.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("string").alias("item_id"), words("text").alias("words"))
        .select("item", "item_id", F.size("words").alias("length"), F.posexplode("words").alias("off", "raw"))
        .select("item", "item_id", "length", "off", lowered("raw").alias("word")), "item-words")
    terms = checkpoint(placed.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "terms")
    return terms, checkpoint(placed.join(terms, "word").drop("word"), "item-terms")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (doc, pos, term) of all documents, stored. `doc` numbers the input rows. Each
    document's last word, or an empty row, also carries its doc_id and n_words."""
    placed = docs.select(F.monotonically_increasing_id().alias("doc"), "doc_id", words("text").alias("words")).select(
        "doc", "doc_id", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("pos", "raw"))
    last = F.coalesce(F.col("pos") == F.col("n_words") - 1, F.lit(True))
    found = placed.withColumn("word", lowered("raw")).join(small(terms), "word", "left").filter(F.col("term").isNotNull() | last)
    return checkpoint(found.select("doc", "pos", "term", F.when(last, F.col("doc_id")).alias("doc_id"), F.when(last, F.col("n_words")).alias("n_words")), "postings")


def anchors(index: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """(item, off, term) of the rarest word of every window of an item. Windows with a word
    that no document has are left out."""
    counts = index.filter("term is not null").groupBy("term").agg(F.count("*").alias("postings"))
    known = items.join(small(checkpoint(counts, "counts")), "term", "left")
    ahead = Window.partitionBy("item").orderBy("off").rowsBetween(0, window - 1)
    best = known.select("item", "length", "off", F.min(F.struct(F.coalesce("postings", F.lit(0)).alias("postings"), "off", "term")).over(ahead).alias("best"))
    whole = F.col("off") <= F.greatest(F.col("length") - window, F.lit(0))
    return checkpoint(best.filter(whole & (F.col("best.postings") > 0)).select("item", "best.off", "best.term").distinct(), "anchors")


def phrase_matches(index: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """(doc, pos, item_id) of every document word inside an occurrence of `window` consecutive
    words of an item, or of all its words if it has fewer."""
    starts = checkpoint(index.join(small(anchors(index, items, window)), "term").select(
        "doc", "item", (F.col("pos") - F.col("off")).alias("start")).distinct(), "starts")
    near = index.filter("term is not null").select("doc", "pos", "term").join(small(checkpoint(starts.select("doc").distinct(), "docs")), "doc", "left_semi")
    expected = starts.join(small(items), "item").select(
        "doc", "item", "item_id", "length", "start", "off", (F.col("start") + F.col("off")).alias("pos"), "term")
    agreed = expected.join(near, ["doc", "pos", "term"])
    line = ["doc", "item", "start"]
    runs = agreed.withColumn("run", F.col("off") - F.row_number().over(Window.partitionBy(*line).orderBy("off")))
    long = runs.withColumn("n", F.count("*").over(Window.partitionBy(*line, "run"))).filter(F.col("n") >= F.least(F.lit(window), "length"))
    return long.select("doc", "pos", "item_id")


def proximity_matches(index: DataFrame, items: DataFrame, window: int, within: int) -> DataFrame:
    """(doc, pos, item_id) where a window's rarest word has all other words of the window at
    most `within` words away, in any order."""
    best = anchors(index, items, window).withColumnRenamed("off", "at").withColumnRenamed("term", "rare")
    spans = items.select("item", F.explode(F.sequence(F.greatest(F.col("off") - window + 1, F.lit(0)), "off")).alias("first"), "off", "length", "term", "item_id").filter(
        F.col("first") <= F.greatest(F.col("length") - window, F.lit(0)))
    wanted = best.join(spans.select("item", "first", F.col("off").alias("at")), ["item", "at"]).join(spans, ["item", "first"]).select(
        "item", "item_id", "first", "rare", "term").distinct()
    wanted = wanted.withColumn("terms", F.count("*").over(Window.partitionBy("item", "first", "rare")))
    postings = index.filter("term is not null").select("doc", "pos", "term")
    places = postings.withColumnRenamed("term", "rare").join(small(checkpoint(wanted, "wanted")), "rare").select(
        "doc", F.col("pos").alias("center"), "item", "item_id", "first", "terms", "term",
        F.explode(F.array(*[F.floor(F.col("pos") / within) + k for k in (-1, 0, 1)])).alias("cell"))
    met = places.join(postings.withColumn("cell", F.floor(F.col("pos") / within)), ["doc", "term", "cell"]).filter(F.abs(F.col("pos") - F.col("center")) <= within)
    return met.groupBy("doc", "center", "item", "item_id", "first", "terms").agg(F.count_distinct("term").alias("n")).filter("n = terms").select(
        "doc", F.col("center").alias("pos"), "item_id").distinct()


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside an occurrence of a window), n_items
    (items with occurring windows), items_sha256 (of their ids) and contaminated.

    Takes `doc_id` and `text`, `item_id` and `text`; other columns are ignored. Null and empty
    texts have no words. Every input row gets a row of its own, also with a repeated or null
    id. Items without an id count as hits, but not as items."""
    terms, items = item_terms(benchmark)
    index = build_index(docs, terms)
    hits = phrase_matches(index, items, window).groupBy("doc").agg(
        F.count_distinct("pos").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    n_hit, found = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return index.filter("n_words is not null").select("doc", "doc_id", "n_words").join(hits, "doc", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(found, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
