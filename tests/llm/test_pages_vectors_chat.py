"""Archives by round trip, vector search by brute force, chat by expected text."""

import base64
import hashlib
import io
import zlib

import numpy as np

from cinelake.llm import chat, vectors, web_archives
from cinelake.llm.storage import scratch_path


def test_archives_round_trip(spark):
    html = ["<p>é\r\n\r\nWARC/1.1</p>", None, "", "<p>é\r\n\r\nWARC/1.1</p>", "x"]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = scratch_path(spark, "test-archives")
    web_archives.write_archives(pages, path)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in web_archives.read_archives(spark, path).collect()}
    first = {}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        original = first.setdefault(payload, i)
        kind = ("response", None) if original == i else ("revisit", original)
        assert got[i] == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *kind)


def test_every_record_is_a_gzip_member(spark):
    # Made-up pages; the long one makes a record of over 16 MiB.
    html = ["<p>one</p>", "x" * (17 << 20), None, "é\0"]
    pages = spark.createDataFrame([(i, None, h) for i, h in enumerate(html)], "page_id long, url string, html string").coalesce(1)
    path = scratch_path(spark, "test-members")
    web_archives.write_archives(pages, path)
    content = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(path).collect())
    members = []
    while content:
        member = zlib.decompressobj(wbits=31)
        members.append(member.decompress(content))
        assert member.eof
        content = member.unused_data
    records = [m for m in members if m]
    assert len(records) == 4 and len(members) == 5
    assert sorted(len(list(web_archives.parse_records(io.BytesIO(m)))) for m in records) == [1] * 4
    assert {r.page_id: r.payload_bytes for r in web_archives.read_archives(spark, path).collect()} == {0: 10, 1: 17 << 20, 2: 0, 3: 3}


def test_neighbours_match_brute_force(spark):
    made = np.random.default_rng(3).normal(size=(300, 8)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vectors.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect()
    exact = made.astype(float)
    for q in range(0, 300, 50):
        scores = exact @ exact[q]
        scores[q] = -np.inf
        assert [r.vec_id for r in got if r.query_id == q] == np.argsort(-scores)[:5].tolist()


def test_long_and_short_vectors_are_found(spark, monkeypatch):
    draw = np.random.default_rng(4)
    made = draw.normal(size=(4000, 32))
    made *= draw.lognormal(0, 0.6, (4000, 1)) / np.linalg.norm(made, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")
    got = vectors.nearest_neighbours(table, table.where("vec_id % 40 = 0")).select("query_id", "vec_id").collect()
    scores = made[::40] @ made.T
    scores[np.arange(100), np.arange(0, 4000, 40)] = -np.inf
    exact = {(40 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:20]}
    assert len(exact & {tuple(r) for r in got}) >= 0.95 * len(exact)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 40)
    whole = vectors.nearest_neighbours(table, table.where("vec_id % 40 = 0"), reranked_share=1.0)
    assert {tuple(r) for r in whole.select("query_id", "vec_id").collect()} == exact


def test_every_speaker_is_the_assistant_once(spark):
    # Invented turns of a three-party chat.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 3, None, None)]
    rows = chat.render_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    by_name = {r.participant: r for r in rows}
    assert set(by_name) == {"ann", "bob", "unknown"}
    ann = by_name["ann"]
    assert "<|im_start|>assistant\nHi<|im_end|>" in ann.text and "<|im_start|>user name=bob\nHello" in ann.text
    assert [ann.text[s.start : s.end] for s in ann.trained] == ["Hi"]


def test_long_dialogues_are_whole_for_everyone(spark):
    # Invented turns: numbers with gaps, and turns without a conversation or a number.
    talk = [(1, 0, "system", "Be kind."), (1, 300, "ann", "Hi"), (1, 600, "bob", "Yes"), (1, 601, "bob", "No"), (1, 900, "cy", "Bye")]
    lost = [(None, None, "ann", "same")] * 50
    table = spark.createDataFrame(talk + lost, "conv_id long, turn long, role string, text string")
    assert {(r.participant, r.part) for r in chat.render_perspectives(table).where("conv_id = 1").collect()} == {("ann", 0), ("bob", 0), ("cy", 0)}

    rows = chat.render_perspectives(table, part_turns=2).collect()
    parts = {(r.participant, r.part): r for r in rows if r.conv_id == 1}
    assert set(parts) == {(name, part) for name in ("ann", "bob", "cy") for part in range(3)}
    scene = "<|im_start|>system\nBe kind.<|im_end|>\n"
    assert parts["ann", 1].text == scene + "<|im_start|>user name=bob\nYes<|im_end|>\n<|im_start|>user name=bob\nNo<|im_end|>\n"
    assert parts["ann", 1].trained == [] and parts["ann", 0].text == scene + "<|im_start|>assistant\nHi<|im_end|>\n"
    assert [parts["cy", 2].text[s.start : s.end] for s in parts["cy", 2].trained] == ["Bye"]
    assert sorted((r.part, len(r.trained)) for r in rows if r.conv_id is None) == [(part, 2) for part in range(25)]
