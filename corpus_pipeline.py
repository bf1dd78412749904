"""Prepare a training corpus: drop toxic documents and near copies, remove repeated passages, pack the rest.

Each stage's result is written as Parquet and read again, so a lost executor
costs no earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdmood.llm import jobs, packing, simhash, substring_dedup, toxicity
from crowdmood.llm.workspace import stored
from crowdmood.session import table_path


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't likelier toxic than not."""
    labels = jobs.table(spark, data_dir, "labels").where(~jobs.held_out())
    tagged = toxicity.tag(docs, toxicity.train(docs, labels), into="_toxicity")
    return tagged.where("_toxicity.score < 0.5").drop("_toxicity")


def distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies: the one with the smallest id, nulls last.

    Rows are told apart by numbers of their own, since ids can be missing or repeated.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicates(rows, "_row", words=3, bits=3).select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row")
    first = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that an earlier one has.

    Earlier means a smaller id, so documents without one, or with the same, are
    not compared.  A document that loses all its words stays, with an empty text.
    A column ``n_chars``, if there is one, follows the text.
    """
    found = substring_dedup.remove_repeats(docs, window=50)
    found = found.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's pieces and their places in training sequences of 2048 tokens.

    A document without words is a piece of its own: the end token alone.
    """
    return packing.pack(packing.pieces(docs, jobs.word_bpe(), 2048, end=0), 2048)


STAGES = [("toxicity", clean), ("near copies", distinct), ("repeated passages", without_repeats), ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
