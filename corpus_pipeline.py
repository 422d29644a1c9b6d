"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

Each stage works on everything that the stage before it kept. Between stages, documents are
stored as Parquet, so a stage that fails is repeated alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowstreets import session
from slowstreets.llm import jobs, ngram_join, packing, phrase_index, quality, toxicity
from slowstreets.sources.store import checkpoint, checkpoint_root

#: Shorter benchmark items occur in ordinary text by chance; they count only as a whole text.
LEAST_ITEM_WORDS = 5
#: The first stage numbers the rows in this column; ids of documents may be null or repeated.
ROW_KEY = "_row_key"


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def _score_name(docs: DataFrame) -> str:
    """A column name that the documents don't have."""
    name = "score"
    while name in docs.columns:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with ROW_KEY. Those that don't have it yet are stored with it, so that it stays the same."""
    return docs if ROW_KEY in docs.columns else checkpoint(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "documents")


def _compared(docs: DataFrame) -> DataFrame:
    """The texts, with the row key in the place of the document's id."""
    return docs.select(F.col(ROW_KEY).alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose row key isn't among the rejected ones. The texts are not shuffled unless the list is long."""
    keys = phrase_index.small(checkpoint(rejected.toDF("rejected_key"), "rejected"))
    return docs.join(keys, docs[ROW_KEY] == keys["rejected_key"], "left_anti")


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, and give the others their row keys."""
    session.tune_for_texts(spark)
    score = _score_name(docs)
    model = quality.train(docs, _labels(spark, folder))
    docs = docs.withColumn(ROW_KEY, F.monotonically_increasing_id())
    return quality.scored(docs, model, docs.columns, score).filter(F.col(score) >= 0.5).drop(score)


def drop_toxic_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    session.tune_for_texts(spark)
    score = _score_name(docs)
    model = toxicity.train(docs, _labels(spark, folder))
    return quality.scored(docs, model, docs.columns, score).filter(F.col(score) < 0.5).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group that shares at least 80%
    of its five-word n-grams. One without an id is kept if no other of its group has one."""
    session.tune_for_texts(spark)
    docs = _keyed(docs)
    groups = ngram_join.similar_documents(_compared(docs), width=5, share=(80, 100)).withColumnRenamed("doc_id", ROW_KEY)
    groups = checkpoint(groups.join(docs.select(ROW_KEY, "doc_id"), ROW_KEY), "groups")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)
    kept = groups.groupBy("component_id").agg(F.min(first)[ROW_KEY].alias("kept_key"), F.count("*").alias("rows")).filter("rows > 1")
    copies = groups.join(phrase_index.small(checkpoint(kept, "kept")), "component_id").filter(F.col(ROW_KEY) != F.col("kept_key"))
    return _without(docs, copies.select(ROW_KEY))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of ten words, or a whole shorter item, of a benchmark.
    Of items below LEAST_ITEM_WORDS, only documents without any other words are dropped."""
    docs = _keyed(docs)
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    is_short = F.size(phrase_index.words("text")) < LEAST_ITEM_WORDS
    found = phrase_index.benchmark_overlap(_compared(docs), items.filter(~is_short))
    found = checkpoint(found.filter(F.col("contaminated") | F.col("n_words").between(1, LEAST_ITEM_WORDS - 1)).select("doc_id", "contaminated"), "overlap")
    whole = lambda texts: texts.withColumn("line", F.array_join(phrase_index.words("text"), " ")).withColumn("line", phrase_index.lowered("line"))
    lines = whole(items.filter(is_short)).filter("line != ''").select("line").distinct()
    brief = _compared(docs).join(phrase_index.small(found.filter("not contaminated").select("doc_id")), "doc_id", "left_semi")
    equal = whole(brief).join(lines, "line", "left_semi").select("doc_id")
    return _without(docs, found.filter("contaminated").select("doc_id").unionByName(equal))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 1024."""
    session.tune_for_texts(spark)
    pieces = packing.cut_documents(docs, jobs.tokenizer_file(), jobs.END_ID, jobs.SEQUENCE_IDS, keep_ids=True)
    return packing.pack(pieces, jobs.SEQUENCE_IDS)


STAGES = [
    ("quality", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = jobs.documents(spark, folder)
    top = f"{checkpoint_root(spark).rstrip('/')}/pipeline/{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{top}/{k}")
        docs = spark.read.parquet(f"{top}/{k}")
    return docs
