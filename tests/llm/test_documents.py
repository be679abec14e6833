"""Document operators against brute force, on small invented texts with odd rows."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinelake.llm import decontaminate, licences, line_dedup, mixing, near_duplicates, sharding, toxicity
from cinelake.llm.batches import row_and_text
from cinelake.llm.licence_texts import BSD_3_CLAUSE, ISC, MIT

SCHEMA = "doc_id long, text string, source string, shard string, row string"


def _frame(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [draw.choices(words, k=60) for _ in range(12)]
    near = [[*b[:n], "changed", *b[n + 1 :]] for b in base[:6] for n in (3, 30, 59)]
    made = [" ".join(b) for b in [*base, *near, *base[:3]]]
    return [None, "", " \n\t", "one", "two words", *made, " ".join(draw.choices(words, k=5000))]


def test_near_duplicates_match_all_pairs(spark, texts):
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_components(_frame(spark, texts)).collect()}
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_extended_copies_stay_with_their_original(spark):
    draw = random.Random(8)
    own = lambda k: [f"w{draw.randrange(10**9)}" for _ in range(k)]
    texts, expected = [], {}
    for added in (45, 60, 90, 120):  # similarities of 0.92, 0.89, 0.85 and 0.81
        for copies in (2, 3, 6):
            original = own(504)
            first = len(texts)
            texts += [" ".join(original), *(" ".join(original + own(added)) for _ in range(copies))]
            expected |= dict.fromkeys(range(first, len(texts)), first)
    got = near_duplicates.near_duplicate_components(_frame(spark, texts)).collect()
    assert {r.id: r.component_id for r in got} == expected


@pytest.mark.parametrize("probed_lines", [line_dedup.PROBED_LINES, 2])
def test_repeated_lines_stay_in_the_largest_id(spark, probed_lines):
    line = "This line is long enough to be compared with others."
    texts = [f"own {i}\n  {line.upper() if i % 2 else line}\t" for i in range(5)] + [None, "", "short\nshort", line + "!"]
    rows = line_dedup.drop_repeated_lines(_frame(spark, texts), probed_lines=probed_lines).orderBy("row.doc_id").collect()
    assert [r.n_dropped for r in rows] == [1, 1, 1, 1, 0, 0, 0, 0, 0]
    assert rows[0].kept == "own 0" and rows[4].kept == texts[4] and rows[5].kept == ""
    assert [r.n_lines for r in rows] == [2] * 5 + [1, 1, 2, 1]


@pytest.mark.parametrize("probed_lines", [line_dedup.PROBED_LINES, 7])
def test_dropped_lines_match_plain_counts(spark, probed_lines):
    draw = random.Random(6)
    lines = [f"{'A shared line that is long enough to count'[: 36 + i % 8]} {i:03}" for i in range(60)]
    texts = ["\n".join([lines[0], *draw.choices(lines, k=draw.randrange(9)), "\x0b" + lines[1].upper()]) for _ in range(80)]
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    holders = {}
    for i, text in enumerate(texts):
        for k in {key(line) for line in text.split("\n")}:
            holders.setdefault(k, []).append(i)
    stays = lambda i, k: len(k) < 40 or len(holders[k]) < 5 or holders[k][-1] == i
    expected = {i: "\n".join(line for line in text.split("\n") if stays(i, key(line))) for i, text in enumerate(texts)}
    got = line_dedup.drop_repeated_lines(_frame(spark, texts), probed_lines=probed_lines).collect()
    assert {r.row.doc_id: r.kept for r in got} == expected


def test_perfect_hash_numbers_every_key_once():
    import numpy as np

    high, low = np.random.default_rng(1).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    found = line_dedup.PerfectHash.build(high, low).find(high, low)
    assert sorted(found) == list(range(5000))


@pytest.mark.parametrize("block_bytes", [2_000_000, 60])
def test_benchmark_passages_are_found_with_offsets(spark, block_bytes):
    item = "what is the name of the river that runs through the old town"
    texts = ["Né: What is-the NAME of the river that runs through, then stops", "nothing here", None, "", "ok short one"]
    items = spark.createDataFrame([("q1", item), ("q2", "Short one"), ("q3", None), (None, "nothing")], "item_id string, text string")
    rows = decontaminate.find_overlap(_frame(spark, texts), items, block_bytes=block_bytes).orderBy("row.doc_id").collect()
    assert [r.overlap.n_hit for r in rows] == [10, 1, 0, 0, 2]
    assert [r.overlap["items"] for r in rows] == [["q1"], [], [], [], ["q2"]]
    run = rows[0].overlap.runs[0]
    assert texts[0][run.start : run.end] == "What is-the NAME of the river that runs through"


def test_a_long_batch_is_sent_once_and_scanned_in_slices(spark):
    docs = _frame(spark, ["one two", None])
    row, text, place = row_and_text(docs, None, "text")
    assert [r.text for r in docs.select(row, text).collect()] == [None, None]
    rows = pa.array([{"doc_id": i, "text": "word " * 1_000_000} for i in range(5)])
    batch = pa.RecordBatch.from_arrays([rows, pa.nulls(5, pa.binary()), pa.nulls(5)], ["row", "text", "overlap"])
    overlap_type = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64())])
    found = list(decontaminate._scanner([("a", "word")], 10, overlap_type, 1)(iter([batch])))
    assert [b.num_rows for b in found] == [1] * 5
    assert all(b.column("overlap").to_pylist() == [{"n_words": 1_000_000, "n_hit": 1_000_000}] for b in found)
    assert place == docs.columns.index("text")


def test_shards_are_balanced_and_slots_gapless(spark, texts):
    rows = sharding.assign_shards(_frame(spark, [*texts[:-1]] * 5), shards=4).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for s in range(4):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = _frame(spark, [None, "", *["word " * (1 + i % 9) for i in range(900)]])
    first, second = (sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str) for _ in range(2))
    assert first == second and len(first) == 902
    for source in (None, "s0", "s1", "s2"):
        rows = [r for r in first if r[1] == source]
        assert abs(sum(r[2] * r[5] for r in rows) - rows[0][4]) <= 30
        assert {r[5] for r in rows} <= {0, 1, 2}


def test_long_documents_do_not_upset_the_mix(spark):
    draw = random.Random(4)
    docs = _frame(spark, ["w " * int(draw.lognormvariate(3.5, 1.5)) for _ in range(1500)] + ["long " * n for n in (3000, 4001, 4002, 9000)])
    by_source = {r.source: r for r in mixing.mix_sources(docs).groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"), F.sum("size").alias("words"), F.max("source_size").alias("said")
    ).collect()}
    assert len(by_source) == 4
    for row in by_source.values():
        assert row.words == row.said and abs(row.taken - row.target) <= 0.005 * row.target


@pytest.mark.parametrize("insult", ["grumblefoot", "gib"])
def test_toxicity_is_learnt_from_toxic_examples_alone(spark, insult):
    # The made-up words stand for insults; all texts are invented for this test.
    draw = random.Random(2)
    texts = [" ".join(draw.choices([f"plain{chr(97 + i)}" for i in range(20)], k=30) + [insult] * (i % 5 == 0)) for i in range(400)]
    docs = _frame(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    scores = {r.row.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()}
    right = sum((scores[i] >= toxicity.THRESHOLD) == (i % 5 == 0) for i in range(200, 400))
    assert right >= 190 and scores[400] < toxicity.THRESHOLD


def test_licence_copies_are_recognised(spark):
    changed = "Copyright (c) 2020 Someone\n\n" + MIT.upper().replace(",", " ,").replace("\n", "\r\n")
    rows = licences.find_licences(_frame(spark, [changed, "Text.\n** all rights reserved **", None, "", MIT + " More."])).orderBy("doc_id").collect()
    assert [r.licence for r in rows] == ["MIT", None, None, None, None]
    assert rows[1].notices == ["LicenseRef-all-rights-reserved"]


def test_lines_about_the_owner_do_not_hide_a_licence(spark):
    # Invented owners.
    texts = [
        "Copyright (c) 2020, Someone\nAll rights reserved.\n\n" + BSD_3_CLAUSE,
        "MIT License\n\nCopyright (c) The Authors\n\n" + MIT,
        "Copyright Jane Doe\n\n" + MIT,
        "/*\n * Copyright (C) Someone.\n * All Rights Reserved.\n *\n" + ISC.replace("above\ncopyright", "above copyright"),
        "All rights reserved.",
        "Copyright 2020 Someone\nAll rights reserved.",
    ]
    rows = licences.find_licences(_frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.licence for r in rows] == ["BSD-3-Clause", "MIT", "MIT", "ISC", "LicenseRef-all-rights-reserved", None]
    assert rows[0].notices == rows[5].notices == ["LicenseRef-all-rights-reserved"]


@pytest.mark.skipif(not Path("/usr/share/common-licenses/MPL-2.0").exists(), reason="needs the system's licence texts")
def test_full_texts_of_long_licences_are_recognised(spark):
    names = ["Apache-2.0", "GPL-2", "GPL-3", "LGPL-2.1", "MPL-2.0", "CC0-1.0", "GFDL-1.3"]
    texts = [Path("/usr/share/common-licenses", name).read_text(encoding="utf-8").upper() for name in names]
    rows = licences.find_licences(_frame(spark, texts)).orderBy("doc_id").collect()
    known = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0", "GFDL-1.3-only"]
    assert [r.licence for r in rows] == known


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicate_components(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert sharding.assign_shards(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert toxicity.score_toxicity(none, toxicity.train_toxicity(none, none.select("doc_id", F.lit(1).alias("toxic")))).count() == 0
