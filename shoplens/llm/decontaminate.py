"""Find passages of test items in training texts, even with some words replaced.

Masks pick some words of a window and ignore the others; they are chosen by
the length of an item, so that no allowed change of words escapes all. Windows of
test items and of training texts whose picked words have equal hashes are
joined; a hit fixes how the item lies along the text. The words of both are
then compared around the hit, position by position. Everything runs as Spark
SQL expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.scratch import stored

WHOLE = 7  # items of fewer words match only as a whole
BLOCK = 200_000  # words of test items that are broadcast at once, with about three seeds each


def masks_for(size: int, least_words: int, share: float) -> tuple[str, ...]:
    """Masks for an item of ``size`` words; one fits on equal words wherever the replaced words of a passage are.

    The passage is cut into two parts more than words may be replaced, so two
    parts stay as they are. There is a mask for two parts at each distance.
    """
    if size < WHOLE:
        return ("1" * size,)
    span = min(size, least_words)
    spare = span - math.ceil(share * span)
    part = span // (spare + 2)
    if not spare or not part:
        return ("1" * (1 if spare else span),)
    return tuple("1" * part + "0" * part * gap + "1" * part for gap in range(spare + 1))


def words_of(text: Column) -> Column:
    """Lower-case words, which are runs without ASCII white space."""
    return F.split(F.btrim(F.lower(text), F.lit(" \t\n\v\f\r")), r"[\x20\x09-\x0D]+")


def _seeds(masks: list[str]) -> list[Column]:
    """A hash for each mask laid on ``words`` at position ``at``."""
    return [F.xxhash64(F.lit(k), *(F.get("words", F.col("at") + i) for i, c in enumerate(mask) if c == "1"))
            for k, mask in enumerate(masks)]


def _windows(rows: DataFrame, shortest: int) -> DataFrame:
    """A row for every start of a shortest window."""
    return (rows.where(F.size("words") >= shortest)
            .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - shortest))))


def _leak(least_words: int, share: float) -> Column:
    """Whether ``region``, the words that lie along ``item_words`` from word ``skip`` on, has a stretch of them; else null."""
    same = F.transform("region", lambda word, i: F.when(word == F.get("item_words", F.col("skip") + i), 1).otherwise(0))
    size = F.size("item_words")
    span = F.when(size < WHOLE, size).otherwise(F.least(F.lit(least_words), size))
    enough = F.when(size < WHOLE, span).otherwise(share * span)
    total = lambda values: F.aggregate(values, F.lit(0), lambda n, x: n + x)
    dense = F.when(F.size("region") >= span, F.exists(F.sequence(F.lit(1), F.size("region") - span + 1),
                   lambda i: total(F.slice(same, i, span)) >= enough)).otherwise(False)
    return F.when(dense, total(same))


def find_leaks(docs: DataFrame, tests: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text",
               item: str = "item_id", item_text: str = "text", least_words: int = 12, share: float = 0.8) -> DataFrame:
    """A row for each passage of a test item in a text: the columns ``keep`` of ``docs``, item, start, n_alike.

    A passage counts if, of some ``least_words`` neighbouring words of the item
    (all words of a shorter one), at least ``share`` stand in the same order
    and distance in the text, whatever stands between. ``start`` is the text's
    word where it begins (from 0), ``n_alike`` the number of words alike over
    the whole item. Case makes no difference. Null and empty texts hold
    nothing. Items of under 7 words count only if all their words stand there; of items with equal words, the smallest stands for all. Rows
    equal in ``keep`` and passage give one row.

    Test items are broadcast in blocks of ``BLOCK`` words, with a pass over
    the texts for each block.
    """
    items = stored(
        tests.select(F.col(f"`{item}`").alias("item"), words_of(F.col(f"`{item_text}`")).alias("item_words"))
        .groupBy("item_words").agg(F.min("item").alias("item")).where("item_words <> array('')")
        .withColumn("number", F.xxhash64("item_words")), "items")
    blocks = max(1, math.ceil((items.agg(F.sum(F.size("item_words"))).first()[0] or 0) / BLOCK))
    most = max(WHOLE, least_words)  # longer items have the same masks
    sizes = [x[0] for x in items.select(F.least(F.size("item_words"), F.lit(most))).distinct().collect()] or [most]
    chosen = {size: masks_for(size, least_words, share) for size in sizes}
    masks = sorted({mask for some in chosen.values() for mask in some})
    shortest = min(map(len, masks))
    own = F.array(*(F.array(*(F.lit(m in chosen.get(size, ())) for m in masks)) for size in range(most + 1)))
    texts = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), words_of(F.col(f"`{text}`")).alias("words"))
    spread = _windows(texts, shortest).select("row", "words", F.col("at").alias("text_at"), F.explode(F.array(*_seeds(masks))).alias("seed"))

    def leaks_of(block: int) -> DataFrame:
        part = items.where(F.pmod("number", F.lit(blocks)) == block)
        seeds = (_windows(part.withColumnRenamed("item_words", "words"), shortest)
                 .select("number", "at", F.size("words").alias("size"), F.posexplode(F.array(*_seeds(masks))).alias("mask", "seed"))
                 .where(F.col("at") + F.get(F.array(*(F.lit(len(m)) for m in masks)), "mask") <= F.col("size"))
                 .where(F.get(F.get(own, F.least("size", F.lit(most))), "mask"))
                 .select("seed", "number", "size", "at").distinct())
        offset = F.col("text_at") - F.col("at")
        skip = F.greatest(F.lit(0), -offset)
        hits = (spread.join(F.broadcast(seeds), "seed")
                .select("row", "number", offset.alias("offset"), skip.alias("skip"),
                        F.slice("words", offset + skip + 1, F.col("size") - skip).alias("region")).distinct())
        return (hits.join(F.broadcast(part), "number").withColumn("n_alike", _leak(least_words, share))
                .where("n_alike is not null").select("row.*", "item", (F.col("offset") + F.col("skip")).alias("start"), "n_alike"))

    return reduce(DataFrame.unionByName, map(leaks_of, range(blocks)))


def without_leaks(docs: DataFrame, tests: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of a test item; see ``find_leaks`` for what counts."""
    keyed = docs.withColumns({"__k1": F.xxhash64(F.col(f"`{text}`")), "__k2": F.xxhash64(F.lit(1), F.col(f"`{text}`"))})
    leaked = find_leaks(keyed, tests, ("__k1", "__k2"), text, **options).select("__k1", "__k2").distinct()
    return keyed.join(leaked, ["__k1", "__k2"], "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
