"""Rank all documents for each of a set of short texts by the words they share.

Only words of the items matter, so a document is reduced to its bag: how often it holds
each of them, and a number for its length.  Many documents have the same bag (copies,
short texts, texts that differ in other words).  They score alike for every item, so one
document of each class of equal bags is scored.  Its members follow in the order of
their ids.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.batches import text_slices
from cinelake.llm.decontaminate import WORD_BYTES
from cinelake.llm.storage import documents, stored
from cinelake.operators.joins import broadcast_if_bounded
from cinelake.sources.lake import read_table

BEST = 50
# Item text whose words every task holds.  More items are searched in blocks, each in a scan of its own.
BLOCK_BYTES = 8_000_000

Best = tuple[np.ndarray, np.ndarray, np.ndarray]


def terms_of(text: str | bytes | None) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and characters beyond ASCII."""
    return ((text.encode() if isinstance(text, str) else text) or b"").translate(WORD_BYTES).split()


def _counter(vocabulary: Sequence[bytes]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {term: i for i, term in enumerate(vocabulary)}
        for part in text_slices(batches):
            sizes, terms, counts = [], [], []
            for text in part.column("text"):
                found = Counter(terms_of(text.as_py()))
                bag = sorted((index[term], found[term]) for term in found.keys() & index.keys())
                sizes.append(found.total())
                terms.append([i for i, _ in bag])
                counts.append([n for _, n in bag])
            columns = [part.column("id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "counts"])

    return count


def _best(found: Best, k: int) -> Best:
    """The ``k`` highest scores; equal ones by the smaller first id."""
    order = np.lexsort((found[1], -found[0]))[:k]
    return found[0][order], found[1][order], found[2][order]


def _scorer(items: Sequence[np.ndarray], weights: np.ndarray, k: int) -> Callable:
    """Each item's ``k`` best classes among those of a task."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best: list[Best] = [(none, none, none)] * len(items)
        for batch in batches:
            first, bag_hash, length = (batch.column(c).to_numpy() for c in ("first", "bag_hash", "m"))
            term, tf = batch.column("terms").flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("terms").offsets.to_numpy()))
            gain = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * length[row]))
            order = np.argsort(term, kind="stable")
            row, gain, start = row[order], gain[order], np.searchsorted(term[order], np.arange(len(weights) + 1))
            for i, terms in enumerate(items):
                scores = np.zeros(batch.num_rows, np.int64)
                for t in terms:
                    postings = slice(start[t], start[t + 1])
                    scores[row[postings]] += gain[postings]
                least = best[i][0][-1] if len(best[i][0]) == k else 1
                found = np.flatnonzero(scores >= max(least, 1))
                if len(found):
                    merged = zip(best[i], (scores[found], first[found], bag_hash[found]))
                    best[i] = _best(tuple(np.concatenate(pair) for pair in merged), k)
        sizes = [len(scores) for scores, _, _ in best]
        if sum(sizes):
            columns = [np.repeat(np.arange(len(items), dtype=np.int32), sizes), *(np.concatenate(c) for c in zip(*best))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "score", "first", "bag_hash"])

    return score


def _search(texts: DataFrame, items: list, k: int) -> DataFrame:
    """The ``k`` best documents for each item of one block: ``item`` (its place), ``id``, ``score``."""
    item_terms = [{term for text in item.texts for term in terms_of(text)} for item in items]
    vocabulary = sorted(set().union(*item_terms))
    index = {term: i for i, term in enumerate(vocabulary)}
    bags = stored(texts.mapInArrow(_counter(vocabulary), "id long, n long, terms array<int>, counts array<long>"), "bags")

    n_docs, n_terms = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    # Equal hashes bring equal bags together, and the bags themselves decide.
    length = F.expr(f"100 - 50 + ((50 * n * {n_docs}L) div {max(n_terms, 1)}L)")
    held = bags.where(F.size("terms") > 0).select("id", "terms", "counts", length.alias("m"))
    same = Window.partitionBy("bag_hash", "m", "terms", "counts")
    # No item needs more than the first k members of a class.  Spark cuts them before the shuffle.
    firsts = held.withColumn("bag_hash", F.xxhash64("terms", "counts", "m")).withColumn("place", F.row_number().over(same.orderBy("id"))).where(F.col("place") <= k)
    members = stored(firsts.withColumn("first", F.min("id").over(same)), "bag-members")

    # A class outside the best k, by score and first id, has k documents before its own.
    classes = members.where("place = 1").select("first", "bag_hash", "m", "terms", "counts")
    scorer = _scorer([np.array(sorted(index[t] for t in terms), np.int64) for terms in item_terms], weights, k)
    hits = classes.mapInArrow(scorer, "item int, score long, first long, bag_hash long")
    by_item = Window.partitionBy("item")
    best = hits.withColumn("place", F.row_number().over(by_item.orderBy(F.desc("score"), "first"))).where(F.col("place") <= k).drop("place")
    found = members.select("id", "first", "bag_hash").join(broadcast_if_bounded(stored(best, "best-bags")), ["first", "bag_hash"])
    rank = F.row_number().over(by_item.orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item", "rank", "id", "score")


def ranked_documents(
    docs: DataFrame, items: DataFrame, k: int = BEST, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """For each item, the ``k`` documents with the highest scores above 0.

    Returns the item's id, ``rank`` (from 1), ``id`` and ``score``; equal scores go by
    ascending id.  A term counts once for an item, weighs more the fewer documents hold
    it, and counts for more the more often a document holds it for its length.

    Texts are read whole, however long.  Null and empty texts have no terms, so they
    are never found and find nothing.  Rows of one item id, null included, are one item.
    Document ids must be whole numbers; rows without one are left out, and repeated rows
    each take a rank.  Without documents or items the result is empty.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = items.select(F.col(item_col).alias("key"), F.col(item_text_col).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    results = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).groupBy("key").agg(F.collect_set("text").alias("texts")).collect()
        keys = docs.sparkSession.createDataFrame([(i, row.key) for i, row in enumerate(part)], asked.select(F.lit(0).alias("item"), "key").schema)
        # The items of one block, all of which the tasks hold anyway.
        results.append(_search(texts, part, k).join(F.broadcast(keys), "item").select(F.col("key").alias(item_col), "rank", "id", "score"))
    return reduce(DataFrame.unionByName, results)


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    found = ranked_documents(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
