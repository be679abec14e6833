"""Block-format parsing on small hand-made inputs, including odd lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinelake.sources import blocks
from cinelake.sources.text_files import read_text_lines

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"


def lines_df(spark, files: dict[str, list[str]]):
    rows, next_id = [], 1
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((next_id, name, i, line))
            next_id += 1
    return spark.createDataFrame(rows, LINE_SCHEMA)


# The golden case: four shard files as in a small hand-checked example.
GOLDEN = {
    "ratings_1.txt": ["1:", "101,5,2005-09-06", "102,4,2005-09-06", "103,4,2004-01-31", "2:", "101,3,2003-05-13", "3:"],
    "ratings_2.txt": ["4:", "104,1,2005-12-31", "104,1,2005-12-31"],
    "ratings_3.txt": ["5:", "105,2,2000-02-29", "6:", "106,5,2001-07-04"],
    "ratings_4.txt": ["7:", "107,4,2002-03-03", "99:", "108,5,2002-03-03"],
}


def test_golden_blocks(spark):
    rows = blocks.parse_rating_blocks(lines_df(spark, GOLDEN)).orderBy("line_id").collect()
    assert len(rows) == 10
    assert [(r.movie_id, r.user_id, r.rating, r.shard) for r in rows][:4] == [
        (1, 101, 5, 1), (1, 102, 4, 1), (1, 103, 4, 1), (2, 101, 3, 1)
    ]
    assert rows[-1].movie_id == 99 and rows[-1].date == dt.datetime(2002, 3, 3)
    assert {r.shard for r in rows} == {1, 2, 3, 4}


ODD = {
    "mr_000_1.txt": [
        "5,3,2005-01-01",            # before the first header
        " 1:2: ",                    # header with an inner colon: key 12
        "101,5,2005-09-06\r",        # CRLF ending
        "\t102,4,2005-09-06 ",  # tab and no-break space around it
        "",
        "   ",
        "103,4",                     # two fields
        "104,4,2005-01-01,x",        # four fields
        "105,,2005-01-01",           # empty rating
        "106,4.5,2005-01-01",        # decimal rating
        "１０７,4,2005-01-01",  # full-width digits
        "108,4,2005-02-30",          # impossible date
        "109,0,2005-02-28",          # rating 0 stays
        "x:",                        # header with a bad key
        "110,4,2005-01-01",          # in a bad block
        "2:",
        "3:　",                  # two headers in a row, ideographic space
        "111,6,2006-06-30",
        "4:",                        # trailing header
    ],
    "mr_000_2.txt": ["112,5,2005-01-01", "4:", "113,2,2005-01-02"],
}


def test_odd_lines_outcomes(spark):
    labelled = blocks.label_rating_lines(lines_df(spark, ODD)).orderBy("line_id").collect()
    got = [(r.file_name, r.line_no, r.outcome, r.reason, r.movie_id) for r in labelled]
    f1 = [g for g in got if g[0] == "mr_000_1.txt"]
    assert f1[0][2:4] == ("reject", "no_header")
    assert f1[1][2:] == ("header", None, None)
    assert f1[2][2:] == ("rating", None, 12) and f1[3][2:] == ("rating", None, 12)
    assert [g[2] for g in f1[4:6]] == ["blank", "blank"]
    assert [g[3] for g in f1[6:12]] == ["field_count", "field_count", "bad_rating", "bad_rating", "bad_user", "bad_date"]
    assert f1[12][2] == "rating"
    assert f1[13][2:4] == ("reject", "bad_header")
    assert f1[14][2:4] == ("reject", "bad_block")
    assert f1[17][2:] == ("rating", None, 3)
    assert f1[18][2] == "header"
    f2 = [g for g in got if g[0] == "mr_000_2.txt"]
    # Keys never pass into another file.
    assert f2[0][2:4] == ("reject", "no_header")
    assert f2[2][2:] == ("rating", None, 4)


def test_every_line_has_exactly_one_outcome(spark):
    labelled = blocks.label_rating_lines(lines_df(spark, ODD))
    counts = {r.outcome: r["count"] for r in labelled.groupBy("outcome").count().collect()}
    assert sum(counts.values()) == sum(len(v) for v in ODD.values())


@pytest.mark.parametrize("chunk", [1, 2, 3, 5, 64])
def test_result_does_not_depend_on_chunking(spark, chunk):
    df = lines_df(spark, ODD | GOLDEN)
    expected = sorted(tuple(r) for r in blocks.label_rating_lines(df).select("line_id", "block_key", "outcome").collect())
    got = sorted(
        tuple(r) for r in blocks.label_rating_lines(df, chunk_lines=chunk).select("line_id", "block_key", "outcome").collect()
    )
    assert got == expected


def test_text_files_numbered_the_same_for_any_split_size(spark, tmp_path):
    body = ["7:"] + [f"{1000 + i},{i % 5 + 1},2005-01-{i % 28 + 1:02d}" for i in range(3000)] + ["8:", "1,2,2005-02-02"]
    (tmp_path / "mr_001_3.txt").write_text("\n".join(body) + "\n")
    (tmp_path / "mr_002_4.txt").write_text("9:\r\n5,5,2004-04-04\r\n")
    path = str(tmp_path)
    whole = sorted(tuple(r) for r in read_text_lines(spark, path).collect())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        numbered = read_text_lines(spark, path)
        assert numbered.rdd.getNumPartitions() > 2
        small = sorted(tuple(r) for r in numbered.collect())
        parsed = blocks.parse_rating_blocks(numbered.withColumn("line_id", F.lit(None).cast("bigint"))).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert small == whole
    assert [r for r in whole if r[0] == "mr_001_3.txt"][:2] == [("mr_001_3.txt", 1, "7:"), ("mr_001_3.txt", 2, "1000,1,2005-01-01")]
    assert len(parsed) == 3002
    assert sum(1 for r in parsed if r.movie_id == 7) == 3000


def test_numbering_text_lines_does_not_shuffle_them(spark, tmp_path):
    (tmp_path / "a_1.txt").write_text("1:\n5,3,2004-01-01\n")
    key = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as if the files had too many lines to guess a small side
    try:
        numbered = read_text_lines(spark, str(tmp_path))
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        rows = sorted(tuple(r) for r in numbered.collect())
    finally:
        spark.conf.set(key, previous)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert rows == [("a_1.txt", 1, "1:"), ("a_1.txt", 2, "5,3,2004-01-01")]


def test_lines_are_sorted_once_for_their_keys(spark):
    plan = blocks.label_rating_lines(lines_df(spark, ODD))._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan
