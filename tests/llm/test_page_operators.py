"""Page, archive and vector operators on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np

from blackspot.llm import main_text, neighbours, warc

PAGES = "page_id long, url string, html string"


def test_page_text_leaves_out_marked_parts():
    page = ("<title>t</title><header>Site</header><main><header><h1>T &amp; x</h1></header><p>a<b>b</b>c<br>d"
            "<p class=ad>no<p>e &nbsp; f<div id='comments'>z</div><script>if(a<b){'</p>'}</script></main><footer>g")
    assert main_text.page_text(page) == "T & x abc d e f"
    assert main_text.page_text("") == ""
    assert main_text.page_text("plain < text") == "plain < text"
    assert main_text.page_text("<div>" * 5000 + "deep") == "deep"


def test_names_of_frames_and_parts_of_names_set_nothing_apart():
    page = ("<html class='no-js cookies'><body class='single has-sidebar search'><div class='no-sidebar'>"
            "<article class='post comments comments-open x hidden y'><p>Story<p class='ad-free lead'>goes on</p>"
            "<div class='x comment_list'>z</div><div id='ad-2'>z</div><div hidden>z</div></article></div>")
    assert main_text.page_text(page) == "Story goes on"
    assert main_text.page_text("<main class='ad'>a</main><article hidden>b</article>") == "a"


def test_constant_nodes_become_template(spark):
    rows = [(i, f"http://h.example/{i}", f"<body><div>Always here</div><div><p>Story {i}<p>More {i}</div><div>End</div>")
            for i in range(15)]
    rows += [(20, None, None), (21, "no url", "<p>alone</p>"), (22, "http://h.example/x", "<p>other form</p>")]
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.main_texts(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[3] == ("Story 3 More 3", 14)
    assert got[20] == ("", 0)
    assert got[21] == ("alone", 5)
    assert got[22][0] == "other form"
    assert main_text.main_texts(spark.createDataFrame([], PAGES)).count() == 0


def test_menus_and_notices_with_neutral_names_go(spark):
    # Made-up host: no tag or class name marks its menu, notice and imprint.
    page = ("<body><div class=a1><ul><li><a href=/>Start</a><li><a href=/n>News</a></ul></div><div class=a2>We store data"
            "</div><div class=a3><h1>Title {0}</h1>{1}</div><div class=a2><p>Imprint<p>Contact</div>")
    rows = [(i, f"http://n.example/{i}", page.format(i, "".join(f"<p>Part {k} of {i}" for k in range(i % 4)))) for i in range(24)]
    rows += [(100, *rows[5][1:]), (100, *rows[5][1:])]
    got = [(r.page_id, r.text) for r in main_text.main_texts(spark.createDataFrame(rows, PAGES)).collect()]
    assert sorted(got) == [(i, " ".join([f"Title {j}", *(f"Part {k} of {j}" for k in range(j % 4))]))
                           for i, j in [*((i, i) for i in range(24)), (100, 5), (100, 5)]]


def test_story_beside_article_cards_stays(spark):
    story = "<div><p>Story {0} is long enough to outweigh the card</div><article>Card {0}</article>"
    rows = [(i, f"http://{host}.example/{i}", f"<body>{top}{story.format(i)}")
            for host, first, top in (("a", 0, "<div>Always here</div>"), ("b", 20, "")) for i in range(first, first + 15)]
    rows += [(i, f"http://c.example/{i}", f"<div>Links {i}</div><article>A much longer article {i}</article>")
             for i in range(40, 55)]
    got = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Story {i} is long enough to outweigh the card Card {i}" if i < 40
                   else f"A much longer article {i}" for i in got}


def test_copies_of_an_article_are_no_template(spark):
    # Made-up host: 180 copies that differ in an advert and a counter, and 20 other pages.
    page = "<body><div>Always here</div><div class=ad>Buy {0}</div><script>n({0})</script><div><p>{1}<p>{2}</div>"
    rows = [(i, f"http://h.example/{i}", page.format(i, *(("Copied", "article") if i < 180 else (f"Own {i}", f"end {i}"))))
            for i in range(200)]
    got = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: "Copied article" if i < 180 else f"Own {i} end {i}" for i in range(200)}


def test_archives_round_trip(spark, tmp_path):
    rows = [(5, "http://b.example/", "same\r\n\r\nWARC/1.1\r\n"), (2, "http://a.example/x y", "same\r\n\r\nWARC/1.1\r\n"),
            (3, None, None), (4, "http://www.a.example/\r\nx", ""), (1, "http://a.example/", "é" * 9)]
    warc.write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / "w"))
    got = warc.capture_index(warc.read_captures(spark, str(tmp_path / "w"))).collect()
    first = {5: 2, 4: 3}
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == {
        i: (len((t or "").encode()), base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode(),
            "revisit" if i in first else "response", first.get(i)) for i, _, t in rows}
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)


def test_loser_tree_merges_runs():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted((rng.randrange(9), r, i) for i in range(rng.randrange(6))) for r in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_nearest_against_all_pairs(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((600, 16)) * rng.uniform(0.5, 2, (600, 1))
    x[100:140] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.filter("vec_id % 20 = 0"), k=10).toPandas()
    hits = 0
    for i in range(0, 600, 20):
        scores = (x * x[i]).sum(axis=1)
        scores[i] = -np.inf
        own = got[got["query_id"] == i].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(scores[own["vec_id"]], own["score"])
        hits += len(set(np.lexsort((np.arange(600), -scores))[:10]) & set(own["vec_id"]))
    assert hits >= 0.9 * 300
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0
