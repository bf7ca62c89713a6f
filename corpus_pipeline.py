"""From raw documents to packed training sequences.

Every stage takes what the one before it wrote, and the labels and
vocabularies it needs from the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import jobs, line_dedup, near_dedup, packing, quality_rules, toxicity
from tessera.llm.texts import broadcast_if_few, filter_texts
from tessera.session import fresh_dir, read_table, work_root


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely toxic than not go.  Null and empty texts
    stay; repeated rows are judged alike."""
    work_root(spark)
    model = toxicity.fit_severity(jobs.labelled_texts(spark, docs, data_dir))
    return filter_texts(docs, "text", lambda texts: model.beyond(texts)[:, 0] < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that fail the quality rules go, null and empty texts among
    them; repeated rows are judged alike."""
    weights = quality_rules.log_ratios(docs, jobs.trusted_documents(spark, data_dir))
    return filter_texts(docs, "text", lambda texts: quality_rules.verdicts(texts, weights)["kept"])


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that many documents of a source share go; the documents stay,
    null, empty and repeated ones as they are."""
    work_root(spark)
    return (line_dedup.drop_boilerplate(docs, count_col=None)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies stays, and one row of each
    ``doc_id``.  Texts without words are copies of nothing and stay."""
    groups = near_dedup.near_duplicates(docs)
    copies = groups.filter("not kept").select("doc_id").distinct()
    kept = docs.join(broadcast_if_few(copies), "doc_id", "left_anti").select(*docs.columns)
    repeated = broadcast_if_few(groups.filter("kept and doc_id is not null").groupBy("doc_id")
                                .count().filter("count > 1").select("doc_id"))
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in sequences.  A null or
    empty text is one piece that holds the end token; every row is packed."""
    return packing.pack(packing.token_pieces(docs, jobs.vocabulary("byte_bpe_50k")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("line dedup", drop_common_lines),
    ("near dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared
    folder before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
