"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the stage before
kept, and returns a DataFrame; :func:`run` writes it as Parquet and hands the
table to the next stage.  All stages but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from toxlake.llm import decontaminate, jobs, packing, quality_model, quality_rules, similar
from toxlake.session import freeze
from toxlake.sources.tables import read_table


def _with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` as one struct column beside the named ones, so that no added column can clash with its own."""
    return docs.select(F.struct("*").alias("document"), *columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``(row, document)``: each row with its place in the files it comes from, which is unique even for equal rows."""
    try:
        return docs.select(F.struct("_metadata.file_path", "_metadata.row_index").alias("row"), F.struct("*").alias("document"))
    except AnalysisException:  # not read from files
        return _numbered(freeze(docs))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject short, repetitive and, for their language and source, unusual texts."""
    measured = quality_rules.with_text_measures(_with_row(docs, "text", "lang", "source")).drop("text")
    return quality_rules.judged(measured).where("kept").select("document.*")


def drop_poorly_rated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject texts that are hardly readable by the grades learned from all rated documents."""
    rated = jobs.rated(read_table(spark, sf_dir, "labels"))
    model = quality_model.learn(read_table(spark, sf_dir, "documents"), rated, jobs.N_GRADES)
    return quality_model.with_grades(_with_row(docs, "text"), model, 1, jobs.LEAST_READABLE).where("selected").select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of several equal rows."""
    rows = _numbered(docs)
    groups = similar.near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "document.text"))
    copies = freeze(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row")))
    return rows.join(copies, "row", "left_anti").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents of which a twentieth or more lies in passages of benchmark items."""
    marked = decontaminate.with_contamination(_with_row(docs, "text"), read_table(spark, sf_dir, "benchmark"))
    return marked.where("NOT contaminated").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens of all documents in training sequences of several permitted lengths."""
    return packing.packed_sequences(jobs.with_token_count(docs), "n_tokens", jobs.SEQUENCE_LENGTHS)


STAGES = [
    ("quality rules", drop_low_quality),
    ("quality classifier", drop_poorly_rated),
    ("n-gram Jaccard join", keep_one_per_group),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = freeze(stage(spark, docs, sf_dir))
    return docs
