"""Turn raw documents into token ids for training.

``STAGES`` lists the steps in order. Each takes (spark, docs, table_dir) and
returns the documents that it keeps; ``run`` writes the result of each step
to the shared folder and hands it to the next. ``table_dir`` holds the tables
that steps learn from or compare with (``labels``, ``benchmark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import byte_bpe, queries
from shoplens.llm.automaton import remove_repeated_passages
from shoplens.llm.decontaminate import without_leaks
from shoplens.llm.scratch import stored
from shoplens.llm.shingle_join import link_similar_texts


def keep_good(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that the quality model scores 0.5 or more."""
    return queries.quality_model(spark, table_dir).score(docs).where("score >= 0.5").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return link_similar_texts(docs).where("kept").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents without the passages that others have too; those with nothing left go, ``n_chars`` follows the text."""
    cut = remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return (cut.withColumns({"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length("kept").cast("long"))
                             .otherwise(F.col("n_chars"))})
            .where("n_removed = 0 or n_removed < n_words").select(*docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return without_leaks(docs, queries.table(spark, table_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents with the token ids of their text."""
    return byte_bpe.encode(docs, queries.vocabulary(spark))


STAGES = [("quality", keep_good), ("near copies", keep_one_copy), ("repeated passages", cut_repeats),
          ("benchmark leaks", drop_leaks), ("tokens", tokenize)]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All steps applied to the ``documents`` of a folder."""
    docs = queries.table(spark, table_dir, "documents")
    for name, step in STAGES:
        docs = stored(step(spark, docs, table_dir), name.replace(" ", "-"))
    return docs
