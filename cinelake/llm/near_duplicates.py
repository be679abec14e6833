"""Link documents whose sets of word shingles are similar (an exact Jaccard join).

Two sets that are similar enough share a token among the first few of each, if
both list their tokens in one common order.  Rare tokens come first, so few
documents meet.  Where a document's first tokens are frequent, it would meet many;
it then gets a longer prefix, and in return its partners must share that many more
tokens with it.  Each document takes the length with the least estimated cost.

Copies and near copies form groups of any size, so pairs within a group are never
listed.  First every document is compared with one pivot per shared token, which
joins nearly all groups.  Then only documents of different groups that share
prefix tokens are compared, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.batches import join_classes, text_slices
from cinelake.llm.storage import documents, stored
from cinelake.operators.joins import broadcast_if_bounded

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Entries of the table of frequent tokens that every task holds (8 bytes each).  It only
# orders tokens and weighs costs; it never decides what is found.
FREQUENT_TOKENS = 4_000_000
# Tokens of a candidate's whole set that cost as much as reading one prefix entry.
TOKENS_PER_ENTRY = 8

MIX = np.uint64(0x9E3779B97F4A7C15)
# Tokens are counted by their upper 32 bits: a range of them, and a place within the range.
PLACE_BITS = 20


def shingle_set(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words, ASCII letters lower-cased.

    A text of fewer words is one run; a text without words has none.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    run = min(width, len(words))
    if not run:
        return hashes
    last = len(words) - run + 1
    combined = np.full(last, run, np.uint64)
    for i in range(run):
        combined = (combined ^ hashes[i : i + last]) * MIX
        combined ^= combined >> np.uint64(29)
    return np.unique(combined)


def choose_prefix(tokens: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """A document's prefix and how many tokens of it a partner must share.

    ``tokens`` are sorted; ``frequency`` estimates each one's documents.  With
    ``m`` required matches, the prefix has ``m - 1`` tokens more than the shortest.
    No more than the summed frequencies over ``m`` documents can share ``m`` tokens.
    """
    n = len(tokens)
    needed = -(-n * percent // 100)
    order = np.argsort(frequency, kind="stable")
    shortest = n - needed + 1
    if not frequency[order[shortest - 1]]:
        return tokens[order[:shortest]], 1
    matches = np.arange(1, needed + 1)
    entries = np.cumsum(frequency[order])[shortest - 1 :]
    cost = shortest + matches + entries * (1 + n / TOKENS_PER_ENTRY / matches)
    best = int(np.argmin(cost))
    return tokens[order[: shortest + best]], best + 1


def _cells(tokens: np.ndarray) -> np.ndarray:
    """The upper half of each token, by which tokens are counted; sorted if ``tokens`` are."""
    return (tokens >> np.uint64(32)).astype(np.uint32)


def _place_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of each slice of texts, packed into one row for each range.

    A row holds the lower 16 bits of its cells and, for each value of the place's upper
    bits, how many cells have it.  That is half the size of whole cells.
    """
    ranges, tops = 1 << (32 - PLACE_BITS), 1 << (PLACE_BITS - 16)
    edges = np.arange(ranges * tops + 1, dtype=np.uint64) << np.uint64(16)
    for part in text_slices(batches):
        cells = np.concatenate([np.empty(0, np.uint32), *(_cells(shingle_set(text.as_py())) for text in part.column("text"))])
        cells.sort()
        ends = np.searchsorted(cells, edges).astype(np.int32)
        starts = ends[::tops]
        packed = pa.Array.from_buffers(pa.binary(), ranges, [None, pa.py_buffer(starts * 2), pa.py_buffer(cells.astype(np.uint16))])
        sizes = pa.Array.from_buffers(pa.binary(), ranges, [None, pa.py_buffer(np.arange(ranges + 1, dtype=np.int32) * 4 * tops), pa.py_buffer(np.diff(ends))])
        held = pa.array(np.flatnonzero(np.diff(starts)).astype(np.int32))
        yield pa.RecordBatch.from_arrays([held, sizes.take(held), packed.take(held)], ["range", "sizes", "places"])


def _count_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells found three times or more, from packed rows in the order of their ranges."""
    counts = np.zeros(1 << PLACE_BITS, np.int32)
    tops = np.arange(1 << (PLACE_BITS - 16), dtype=np.int32) << 16
    current = None

    def found() -> pa.RecordBatch:
        often = np.flatnonzero(counts >= 3)
        cells = (often + (current << PLACE_BITS)).astype(np.uint32)
        return pa.RecordBatch.from_arrays([pa.array(cells.view(np.int32)), pa.array(counts[often])], ["cell", "n"])

    for batch in batches:
        for of_row, sizes, places in zip(batch.column("range").to_pylist(), batch.column("sizes"), batch.column("places")):
            if of_row != current:
                if current is not None:
                    yield found()
                    counts[:] = 0
                current = of_row
            upper = np.repeat(tops, np.frombuffer(sizes.as_buffer(), np.int32))
            np.add.at(counts, upper + np.frombuffer(places.as_buffer(), np.uint16), 1)
    if current is not None:
        yield found()


def _frequent_tokens(texts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells of the most frequent tokens of all texts, sorted, and their numbers of texts.

    Every text counts, equal ones once: copies are merged before the join.  Of the
    tokens found three times or more, those from the least power of two on that leaves
    at most ``most`` are returned.
    """
    firsts = texts.groupBy(F.xxhash64("text")).agg(F.min("id").alias("id")).select("id")
    once = texts.join(broadcast_if_bounded(stored(firsts, "firsts")), "id", "left_semi")
    # A fixed number, as Spark would otherwise count the small packed rows in a few tasks.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = once.mapInArrow(_place_cells, "range int, sizes binary, places binary").repartition(tasks, "range").sortWithinPartitions("range")
    frequent = stored(placed.mapInArrow(_count_places, "cell int, n int"), "frequencies")
    level = F.floor(F.log2("n")).cast("int")
    kept, least = 0, 3
    for row in frequent.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        kept += row["count"]
        if kept > most:
            least = 2 << row["level"]
            break
    table = frequent.where(F.col("n") >= least).toArrow()
    cells = table.column("cell").to_numpy().view(np.uint32)
    order = np.argsort(cells)
    return cells[order], table.column("n").to_numpy()[order].astype(np.float32)


def _signer(frequent: np.ndarray, estimate: np.ndarray, percent: int) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sizes, digests, required, prefixes = [], [], [], []
            for text in part.column("text"):
                tokens = shingle_set(text.as_py())
                sizes.append(len(tokens))
                digests.append(xxhash.xxh3_128_digest(tokens.tobytes()))
                if not len(tokens):
                    required.append(0)
                    prefixes.append(np.empty(0, np.int64))
                    continue
                frequency = np.zeros(len(tokens))
                if len(frequent):
                    cells = _cells(tokens)
                    at = np.minimum(np.searchsorted(frequent, cells), len(frequent) - 1)
                    frequency = np.where(frequent[at] == cells, estimate[at], 0.0)
                prefix, matches = choose_prefix(tokens, frequency, percent)
                required.append(matches)
                prefixes.append(prefix.view(np.int64))
            columns = [part.column("id"), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary())]
            columns += [pa.array(required, pa.int32()), pa.array(prefixes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "digest", "required", "prefix"])

    return sign


def _token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        sets = [shingle_set(text.as_py()).view(np.int64) for text in part.column("text")]
        columns = [part.column("id"), part.column("pivots"), pa.array(sets, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "pivots", "tokens"])


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every end of a link.

    ``links`` has columns ``a`` and ``b``.  Two steps alternate until nothing
    changes: each node sends its larger neighbours, then its smaller ones, to the
    smallest neighbour it knows.  The rounds grow with the logarithm of the links,
    and no node's neighbours are ever gathered in one place.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        root = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(root, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a > b")
        edges = stored(smaller.unionByName(root.select("a", F.col("root").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )


def _similar_from(a: str, b: str, percent: int, first: bool) -> Column:
    """Whether two sets that share this token can be similar enough.

    Shared tokens before it have a lower rank in both prefixes.  Those from here on are
    among the matches left in both, up to the end of the prefix that ends first, and
    then in the rest of that set.  The other prefix may go on with tokens of that rest,
    which are no matches, so the larger rest is the safe bound.  If this is to be the
    ``first`` shared token, none came before and all required matches must still follow.
    """
    x, y = ({c: F.col(f"{side}.{c}") for c in ("n", "rank", "matches", "required", "rest")} for side in (a, b))
    enough = lambda shared: (100 + percent) * shared >= percent * (x["n"] + y["n"])
    left = F.least(x["matches"] - x["rank"], y["matches"] - y["rank"])
    following = left + F.greatest(x["rest"], y["rest"])
    if not first:
        return enough(F.least(x["rank"], y["rank"]) + following)
    return enough(following) & (left >= F.least(x["required"], y["required"]))


def _sharing(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """The pairs that share enough prefix tokens to be worth verifying."""
    per_id = prefixes.groupBy("id").agg(F.collect_list("token").alias("tokens"), *[F.first(c).alias(c) for c in ("n", "required", "rest")])
    x, y = (per_id.select(F.col("id").alias(side), F.struct("tokens", "n", "required", "rest").alias(f"{side}_set")) for side in "ab")
    both = pairs.join(x, "a").join(y, "b")
    shared = F.size(F.array_intersect("a_set.tokens", "b_set.tokens"))
    most = shared + F.greatest("a_set.rest", "b_set.rest")
    enough = (shared >= F.least("a_set.required", "b_set.required")) & ((100 + percent) * most >= percent * (F.col("a_set.n") + F.col("b_set.n")))
    return both.where(enough).select("a", "b", "pivot")


def _pairs_once(met: DataFrame) -> DataFrame:
    """Each pair of ``x.id`` and ``y.id`` once, as ``a`` < ``b``, with the end that was met as ``y``."""
    return met.groupBy(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).agg(F.min("y.id").alias("pivot"))


def _verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough.

    Many pairs share a pivot.  Its set is sent once; the other end's set goes straight to it.
    """
    other = F.when(F.col("a") == F.col("pivot"), F.col("b")).otherwise(F.col("a")).alias("id")
    compared_with = pairs.groupBy(other).agg(F.collect_list("pivot").alias("pivots"))
    itself = pairs.select(F.col("pivot").alias("id")).distinct().select("id", F.array("id").alias("pivots"))

    def sets(wanted: DataFrame, tokens: str) -> DataFrame:
        found = docs.join(broadcast_if_bounded(wanted), "id").select("id", "pivots", "text")
        made = found.mapInArrow(_token_sets, "id long, pivots array<long>, tokens array<long>")
        return made.select("id", F.explode("pivots").alias("pivot"), F.col("tokens").alias(tokens))

    both = sets(compared_with, "tokens").join(sets(itself, "pivot_tokens").drop("id"), "pivot")
    shared = F.size(F.array_intersect("tokens", "pivot_tokens"))
    enough = (100 + percent) * shared >= percent * (F.size("tokens") + F.size("pivot_tokens"))
    return both.where(enough).select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))


def near_duplicate_components(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, id_col: str = "doc_id", text_col: str = "text", frequent_tokens: int = FREQUENT_TOKENS
) -> DataFrame:
    """Group documents linked by shingle sets with a Jaccard similarity of ``percent`` or more.

    Returns ``id``, ``n_shingles`` and ``component_id``, the smallest id reachable
    over links.  Ids must be unique whole numbers; rows without an id are left out
    (nothing can refer to them).  Null and empty texts have no shingles and stand
    alone, as does a text linked with nothing.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    frequent, estimate = _frequent_tokens(texts, frequent_tokens)
    schema = "id long, n int, digest binary, required int, prefix array<long>"
    signed = stored(texts.mapInArrow(_signer(frequent, estimate, percent), schema), "signatures")

    # Equal sets are one class, represented by its smallest id.
    classes = stored(signed.where("n > 0").groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("members")), "classes")
    distinct = signed.join(broadcast_if_bounded(classes.select("id")), "id", "left_semi")
    rest = (F.col("n") - F.size("prefix")).alias("rest")
    entries = distinct.select("id", "n", "required", rest, F.posexplode("prefix").alias("pos", "token"))
    # A set holds a token once, so even a token of every document is a small part of all entries.
    same_token = Window.partitionBy("token")
    shared = (
        entries.withColumn("holders", F.count("*").over(same_token))
        .withColumn("fewest", F.min("required").over(same_token))
        .where("holders > 1")
    )
    in_document = Window.partitionBy("id")
    in_order = in_document.orderBy("pos")
    ranked = shared.select(
        "*",
        (F.row_number().over(in_order) - 1).alias("rank"),
        F.lag("token").over(in_order).alias("previous"),
        F.count("*").over(in_document).alias("matches"),
    )
    # A pair must share the smaller of its two required numbers, so the partners' count too.
    prefixes = stored(ranked.where("matches >= fewest").select("token", "previous", "id", "n", "pos", "rank", "matches", "required", "rest"), "prefixes")

    # The pivot of a token has the fewest rarer tokens, so it's likely what the others were copied from.
    state = ["id", "n", "rank", "matches", "required", "rest"]
    pivots = prefixes.groupBy("token").agg(F.min(F.struct("pos", F.xxhash64("id"), *state)).alias("p")).select("token", "p.*")
    same = (F.col("x.token") == F.col("y.token")) & (F.col("x.id") != F.col("y.id"))
    met = prefixes.alias("x").join(pivots.alias("y"), same & _similar_from("x", "y", percent, first=False))
    pairs = stored(_sharing(_pairs_once(met), prefixes, percent), "pairs")
    links = stored(_verified(pairs, texts, percent), "links")
    groups = connected_components(links)

    # What remains: documents of different groups that share a token.  A token's most
    # frequent group isn't compared with itself, only the others with it and one another.
    grouped = prefixes.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    largest = grouped.groupBy("token", "component").count().groupBy("token").agg(
        F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("groups")
    )
    open_tokens = largest.where("groups > 1").select("token", F.col("top.component").alias("main"))
    apart = stored(grouped.join(open_tokens, "token").withColumn("in_main", F.col("component") == F.col("main")).drop("main"), "apart")
    across = apart.where("not in_main").alias("x").join(
        apart.alias("y"),
        (F.col("x.token") == F.col("y.token"))
        & (F.col("x.component") != F.col("y.component"))
        & (F.col("y.in_main") | (F.col("x.id") < F.col("y.id")))
        # After the same token in both, this one isn't the first that they share.
        & F.coalesce(F.col("x.previous") != F.col("y.previous"), F.lit(True))
        & _similar_from("x", "y", percent, first=True),
    )
    candidates = stored(_sharing(_pairs_once(across), prefixes, percent).join(pairs, ["a", "b"], "left_anti"), "pairs")
    more = _verified(candidates, texts, percent)
    groups = connected_components(links.unionByName(more))

    members = classes.join(groups, "id", "left").select("digest", "members", F.coalesce("component", "id").alias("component_id"))
    alone = signed.where("n = 0").withColumn("component_id", F.col("id"))
    every = join_classes(signed.where("n > 0"), stored(members, "members"), "digest").unionByName(alone)
    return every.select("id", F.col("n").cast("bigint").alias("n_shingles"), "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group."""
    return near_duplicate_components(documents(spark, data_dir)).withColumnRenamed("id", "doc_id")
