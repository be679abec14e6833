"""Find benchmark questions and answers inside a corpus.

Every run of ``width`` consecutive words of a benchmark item is a window (an
item with fewer words is one window).  All windows go into one Aho-Corasick
automaton, so each text is scanned once however many items there are.  The
automaton's alphabet is words, not letters: each word of the benchmark gets a
character of its own and every other word shares one spare character.  A match
position is then a word position, which maps back to the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.batches import row_and_text, text_slices, with_texts
from cinelake.llm.storage import documents, stored
from cinelake.sources.lake import read_table

WINDOW_WORDS = 10
# Benchmark text held in one automaton (about 100 MB of it in each worker).  A
# larger benchmark is split into blocks of this size, each with its own scan.
BLOCK_BYTES = 2_000_000

# Word bytes map to themselves in lower case, all other bytes to a space.  Words
# are ASCII letters and digits and anything beyond ASCII.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
OTHER_WORD = "\x00"

OVERLAP_TYPE = (
    "struct<n_words:bigint,n_hit:bigint,items:array<string>,"
    "runs:array<struct<first_word:bigint,last_word:bigint,start:bigint,end:bigint>>>"
)


def _letter(index: int) -> str:
    """The character of the index-th benchmark word; skips the surrogate range."""
    return chr(index + 1 if index + 1 < 0xD800 else index + 0x801)


def _windows(items: Iterable[tuple[str | None, str | None]], width: int) -> dict[tuple[bytes, ...], set[str]]:
    """Each window with the items that hold it."""
    found: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item, text in items:
        words = (text or "").encode().translate(WORD_BYTES).split()
        for i in range(max(1, len(words) - width + 1) if words else 0):
            found[tuple(words[i : i + width])].update([] if item is None else [item])
    return found


def _runs(hit: np.ndarray, normal: bytes, text: bytes) -> list[dict[str, int]]:
    """Runs of hit words, as word positions and as character offsets in the text."""
    is_word = np.frombuffer(normal, np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], is_word, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    turns = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return [
        {
            "first_word": int(a),
            "last_word": int(b - 1),
            "start": int(characters[starts[a]]),
            "end": int(characters[ends[b - 1]]),
        }
        for a, b in zip(turns[::2], turns[1::2])
    ]


def _scanner(items: Sequence[tuple[str | None, str | None]], width: int, overlap_type: pa.DataType, place: int | None = None) -> Callable:
    """A function for mapInArrow that adds these items' overlaps to each row.

    ``place`` is that of the text in the row, if it has no column of its own.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _windows(items, width)
        letters = {w: _letter(i) for i, w in enumerate(dict.fromkeys(w for words in windows for w in words))}
        automaton = ahocorasick.Automaton()
        for words, holders in windows.items():
            automaton.add_word("".join(letters[w] for w in words), (len(words), holders))
        automaton.make_automaton()
        for batch in text_slices(with_texts(batches, place)):
            overlaps = []
            for text, before in zip(batch.column("text").to_pylist(), batch.column("overlap").to_pylist()):
                normal = (text or b"").translate(WORD_BYTES)
                words = normal.split()
                line = "".join([letters.get(w, OTHER_WORD) for w in words])
                matches = list(automaton.iter(line)) if windows and line else []
                runs, n_hit = (before or {}).get("runs") or [], (before or {}).get("n_hit") or 0
                found = set((before or {}).get("items") or [])
                if matches:
                    hit = np.zeros(len(words), bool)
                    for run in runs:
                        hit[run["first_word"] : run["last_word"] + 1] = True
                    for end, (length, holders) in matches:
                        hit[end - length + 1 : end + 1] = True
                        found |= holders
                    runs, n_hit = _runs(hit, normal, text), int(hit.sum())
                overlaps.append({"n_words": len(words), "n_hit": n_hit, "items": sorted(found), "runs": runs})
            text = batch.column("text") if place is None else pa.nulls(batch.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), text, pa.array(overlaps, overlap_type)], ["row", "text", "overlap"])

    return scan


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: Sequence[str] | None = None,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mark the words of each document that lie in a benchmark window.

    Returns one row per input row: ``row``, a struct of the ``keep`` columns
    (all by default, so no column name can clash), and ``overlap``, a struct of
    ``n_words``, ``n_hit`` (words inside any window), ``items`` (ids of items
    with a window in the text, sorted) and ``runs`` (stretches of hit words, with
    character offsets into the original text).

    Null and empty texts have no words.  Items without words match nothing, and
    an item with a null id marks words but adds no id.  Repeated documents each
    keep their row; repeated items count once.  Without documents or items the
    result is empty or unmarked.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    row, text, place = row_and_text(docs, keep, text_col)
    marked = docs.select(row, text, F.lit(None).cast(OVERLAP_TYPE).alias("overlap"))
    overlap_type = pa.struct(
        [
            ("n_words", pa.int64()),
            ("n_hit", pa.int64()),
            ("items", pa.list_(pa.string())),
            ("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("first_word", "last_word", "start", "end")]))),
        ]
    )
    for block in range(blocks):
        if block:
            marked = stored(marked, "benchmark-scan")
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        marked = marked.mapInArrow(_scanner([tuple(x) for x in part], width, overlap_type, place), marked.schema)
    return marked.select("row", "overlap")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in benchmark windows and of which items."""
    found = find_overlap(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "row.doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "overlap.items"), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
        "overlap.runs",
    )
