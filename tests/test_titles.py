"""Latin-1 title decoding rules on hand-made lines."""

from __future__ import annotations

from cinelake.sources import titles


def decode(spark, lines: list[bytes]):
    df = spark.createDataFrame([(i + 1, bytearray(b)) for i, b in enumerate(lines)], "line_no bigint, raw binary")
    return {r.line_no: r for r in titles.decode_title_lines(df).collect()}


def test_title_rules(spark):
    got = decode(spark, [
        b"1,1999,Paper Harbor",
        b"2,NULL,Undated Reel",
        b"4,2000,Caf\xe9 Nocturne\r",
        b"6,2004,Red, Green, Blue",
        b'7,1975,"Glass Night, Part 2"',
        b'8,1987.0,"Say ""Hi"""',
        b"9,1999.7,NA",
        b"10,NaN,x",
        b"11,,",
        b"12,abc,Trailing  ",
        b"no commas",
        b"13,1999",
        b"x1,1999,Bad id",
        b"\xef\xbc\x91,1999,Full-width id",
    ])
    assert got[1].movie_id == 1 and got[1].year_of_release == 1999.0 and got[1].title == "Paper Harbor"
    assert got[2].year_of_release is None and got[2].title == "Undated Reel"
    assert got[3].title == "Café Nocturne"
    assert got[4].title == "Red, Green, Blue"
    assert got[5].title == "Glass Night, Part 2"
    assert got[6].title == 'Say "Hi"' and got[6].year_of_release == 1987.0
    assert got[7].title == "NA" and got[7].year_of_release == 1999.7
    assert got[8].year_of_release is None
    assert got[9].title is None and got[9].year_of_release is None
    assert got[10].title == "Trailing  " and got[10].year_of_release is None
    assert set(got) == {1, 2, 3, 4, 5, 6, 7, 8, 9, 10}


def test_clean_titles_truncate_years(spark):
    df = spark.createDataFrame(
        [(1, bytearray(b"1,1999.7,A")), (2, bytearray(b"2,-15.5,B")), (3, bytearray(b"3,NULL,C"))],
        "line_no bigint, raw binary",
    )
    clean = {r.movie_id: r.year_of_release for r in titles.clean_titles(titles.decode_title_lines(df)).collect()}
    assert clean == {1: 1999, 2: -15}
