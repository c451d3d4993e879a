"""Tell the licence of every file of a tree, from its own notice or from the nearest licence file above it.

Lines, paragraphs and comments of files (and whole licence files) are compared
with notices, standard headers and licence texts by the cosine of sparse TF-IDF vectors; how rare a term is comes from all
files. A passage can only reach the threshold if it holds one of a template's
rarer terms, so passages without any are passed over without loss. Long
licence texts are compared with whole licence files only. Files without a notice inherit the licence of the
nearest ancestor folder that has a licence file, known or not; folders are matched by
joining on paths. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import csv
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.scratch import stored

LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.][a-z]+)?$"

LONG = 500  # terms; a longer template is compared with whole licence files only
WORDLESS = r"\n[\x00-\x09\x0B-/:-@\[-`{-\x7F]*\n"  # a line without words, which parts paragraphs
CODE = r"(?m)^(?![ \t]*(?:[#*;%]|//|--)).*$"  # a line that isn't a comment
ENCLOSED = r'(?s)/\*.*?\*/|<!--.*?-->|""".*?"""'


def notices(spark: SparkSession) -> DataFrame:
    """(license, text): licence texts, standard headers, titles and common short notices, by their SPDX names."""
    here = Path(__file__).parent
    rows = [(p.name.removesuffix(".txt"), p.read_text("utf-8")) for p in sorted((here / "license_texts").glob("*.txt"))]
    with (here / "license_notices.csv").open(newline="") as file:
        rows += [(r["license"], r["text"]) for r in csv.DictReader(file)]
    return spark.createDataFrame(rows, "license string, text string")


def _passages(text: Column) -> Column:
    """All lines of a text, and its paragraphs and comments of several lines."""
    comments = F.split(F.regexp_replace(text, CODE, "\f"), "[\n\f]*\f[\n\f]*")
    blocks = F.concat(F.split(text, WORDLESS), comments, F.regexp_extract_all(text, F.lit(ENCLOSED), F.lit(0)))
    return F.array_distinct(F.concat(F.split(text, "\n"), F.filter(blocks, lambda block: F.contains(block, F.lit("\n")))))


def _terms(text: Column) -> Column:
    """Lower-case runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return F.split(F.lower(text), "[\\x00-/:-`{-\\x7F]+")


def _counts(rows: DataFrame, by: str, text: str) -> DataFrame:
    """(by, term, tf) for every term of a text."""
    return rows.select(by, F.explode(_terms(F.col(text))).alias("term")).where("term <> ''").groupBy(by, "term").agg(
        F.count(F.lit(1)).alias("tf"))


def scan_licenses(files: DataFrame, templates: DataFrame, path: str = "path", text: str = "text",
                  least: float = 0.6) -> DataFrame:
    """The columns of ``files`` but ``text``, with ``license``, ``score`` and ``license_from``.

    ``license``: the template most alike (ties: the first by name) among those
    with a cosine of at least ``least``, for the file's best passage.
    ``license_from``: 'file' if the file has a notice, else the folder whose
    licence file it inherits from ('' is the root), else null, as are the
    other two. They are null too if that licence file isn't recognised. A null
    text has no notice, a file with a null path inherits nothing. Columns of these names are replaced; equal rows get equal results.
    """
    columns = [c for c in files.columns if c not in (text, "license", "score", "license_from")]
    sample = templates.where("text is not null").select("license", "text", F.xxhash64("license", "text").alias("id")).distinct()
    tf = _counts(sample, "id", "text")
    every = stored(files.agg(F.count(F.lit(1)).alias("every")), "every")
    rarity = lambda df: F.log((1 + F.col("every")) / (1 + df)) + 1
    held = stored(files.select(F.explode(F.array_distinct(_terms(F.col(f"`{text}`")))).alias("term"))
                  .groupBy("term").agg(F.count(F.lit(1)).alias("df")), "frequencies")
    weigh = lambda counts: (counts.join(held, "term", "left").join(F.broadcast(every))
                            .select("id", "term", "tf", (F.col("tf") * rarity(F.coalesce("df", F.lit(0)))).alias("w")))
    per = Window.partitionBy("id")
    vectors = (weigh(tf)
               .withColumn("w", F.col("w") / F.sqrt(F.sum(F.col("w") * F.col("w")).over(per)))
               .withColumn("rest", F.sum(F.col("w") * F.col("w")).over(
                   per.orderBy(F.col("w") / F.col("tf"), "term").rowsBetween(Window.unboundedPreceding, 0))))
    vectors = stored(vectors.join(sample.select("id", "license", (F.size(_terms(F.col("text"))) > LONG).alias("long")), "id")
                     .select("term", F.col("id").alias("template"), "license", "long", "w", "rest"),
                     "templates")
    telling = stored(vectors.where(~F.col("long") & (F.col("rest") >= (least - 1e-9) ** 2)).select("term").distinct(), "telling")

    key = [F.xxhash64(*files.columns).alias("__k1"), F.xxhash64(F.lit(1), *files.columns).alias("__k2")]
    whole = F.col(f"`{path}`").rlike(LICENCE_FILE)
    told = (files.select(*key, F.explode(_passages(F.col(f"`{text}`"))).alias("line"))
            .select("__k1", "__k2", "line", F.lit(False).alias("entire"), F.explode(_terms(F.col("line"))).alias("term"))
            .join(telling, "term", "left_semi").drop("term"))
    entire = files.where(whole & F.col(f"`{text}`").isNotNull()).select(*key, F.col(f"`{text}`").alias("line"), F.lit(True).alias("entire"))
    lines = stored(told.unionByName(entire).distinct().withColumn("id", F.xxhash64("line", "entire")), "lines")

    def alike(passages: DataFrame, against: DataFrame) -> DataFrame:
        weighed = weigh(_counts(passages.select("id", "line").distinct(), "id", "line")).withColumnRenamed("w", "u")
        size = weighed.groupBy("id").agg(F.sqrt(F.sum(F.col("u") * F.col("u"))).alias("size"))
        return (weighed.join(against, "term").groupBy("id", "template", "license").agg(F.sum(F.col("u") * F.col("w")).alias("dot"))
                .join(size, "id").withColumn("score", F.least(F.lit(1.0), F.round(F.col("dot") / F.col("size"), 9)))
                .where(F.col("score") >= least))

    scored = alike(lines, vectors.where("not long")).unionByName(alike(lines.where("entire"), vectors.where("long")))
    best = scored.groupBy("id").agg(F.min(F.struct((-F.col("score")).alias("s"), "license")).alias("best"))
    own = stored(lines.join(best, "id").groupBy("__k1", "__k2").agg(F.min("best").alias("best")), "own")

    slim = (files.select(*(F.col(f"`{c}`") for c in columns), *key, whole.alias("__whole"),
                         F.regexp_extract(F.concat(F.lit("/"), F.ltrim(F.col(f"`{path}`"), F.lit("/"))), "^(.*)/", 1).alias("__dir"))
            .join(own, ["__k1", "__k2"], "left"))
    slim = stored(slim.drop("__k1", "__k2"), "files")
    granted = slim.where("__whole").groupBy(F.col("__dir").alias("above")).agg(F.min("best").alias("given"))
    parts = F.split("__dir", "/")
    above = slim.select("__dir").where("__dir is not null").distinct().withColumn(
        "depth", F.explode(F.sequence(F.lit(1), F.size(parts)))).withColumn(
        "above", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/"))
    nearest = above.join(granted, "above").groupBy("__dir").agg(F.max_by(F.struct("above", "given"), "depth").alias("near"))
    result = F.coalesce("best", "near.given")
    return slim.join(nearest, "__dir", "left").select(
        *(F.col(f"`{c}`") for c in columns), result.license.alias("license"), (-result.s).alias("score"),
        F.when(F.col("best").isNotNull(), "file").otherwise(F.ltrim(F.col("near.above"), F.lit("/"))).alias("license_from"))
