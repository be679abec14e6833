"""Strict rating CSV reads and Latin-1 title CSV reads on hand-made files."""

from __future__ import annotations

import datetime as dt

import pytest

from cinelake.sources import csv


def test_rating_csv_reads_good_rows(spark, tmp_path):
    (tmp_path / "ratings_1.csv").write_text("1,101,5,2005-09-06\n2,102,0,2000-02-29\n")
    rows = sorted(tuple(r) for r in csv.read_rating_csv(spark, str(tmp_path / "ratings_1.csv")).collect())
    assert rows == [(1, 101, 5, dt.datetime(2005, 9, 6)), (2, 102, 0, dt.datetime(2000, 2, 29))]


@pytest.mark.parametrize("bad", ["1,101,,2005-09-06", "1,101,x,2005-09-06", "1,101,5,2005-02-30", "1,,5,2005-09-06"])
def test_rating_csv_fails_on_a_bad_row(spark, tmp_path, bad):
    path = tmp_path / "ratings_2.csv"
    path.write_text("1,101,5,2005-09-06\n" + bad + "\n")
    with pytest.raises(Exception):
        csv.read_rating_csv(spark, str(path)).collect()


def test_title_csv_keeps_bytes_commas_and_quotes(spark, tmp_path):
    path = tmp_path / "titles.csv"
    path.write_bytes(b'1,1999,Caf\xe9, Nocturne\r\n2,NULL,"Q, R"\n3,1987.0,NA\n')
    rows = {r.movie_id: (r.year_of_release, r.title) for r in csv.read_title_csv(spark, str(path)).collect()}
    assert rows == {1: (1999.0, "Café, Nocturne"), 2: (None, "Q, R"), 3: (1987.0, "NA")}


def test_dataset_names_come_from_base_names():
    assert csv.dataset_name("/lake/in/ratings_3.csv") == "ratings_3"
    assert csv.dataset_name("s3a://b/x/titles.csv/") == "titles"


def test_convert_batch_routes_by_base_name_and_replaces_output(spark, tmp_path):
    from cinelake.plans import ingest

    (tmp_path / "ratings_1.csv").write_text("1,101,5,2005-09-06\n1,102,4,2005-09-07\n")
    (tmp_path / "movie_titles.csv").write_bytes(b"1,1999,Paper Harbor\n2,NULL,Undated, Reel\n")
    paths = [str(tmp_path / "ratings_1.csv"), str(tmp_path / "movie_titles.csv")]
    out = str(tmp_path / "parquet")
    for _ in range(2):
        counts = {r.dataset: r.rows for r in ingest.convert_csv_to_parquet(spark, paths, out).collect()}
        assert counts == {"ratings_1": 2, "movie_titles": 2}
    titles = spark.read.parquet(f"{out}/movie_titles")
    assert titles.columns == ["movie_id", "year_of_release", "title"]
    assert sorted(r.title for r in titles.collect()) == ["Paper Harbor", "Undated, Reel"]
