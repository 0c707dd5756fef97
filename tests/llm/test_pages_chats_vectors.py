"""Pages, conversations and vectors against expected or brute-force results."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from spruce.llm import chat, extract, hosts, topk


def test_main_text_of_pages():
    boiler = "<nav><a href=/a>A</a></nav><div class='ad'>Buy this thing now, it is really very cheap today</div>"
    page = f"<html><head><title>T</title><script>x='</p>'</script></head><body>{boiler}<article><h1>Head &amp; line</h1><p><b>One  two<br>\n three<p>Four</article><div id=comments><p>Reader says a lot of things here</div><footer>&copy;</footer>"
    assert extract.main_text(page) == "Head & line\nOne two three\nFour"
    assert extract.main_text("") == "" == extract.main_text("<nav>menu</nav>")
    assert extract.main_text("plain < text &am") == "plain < text &am"
    assert extract.main_text("<div><p>Long text of the page.<ul><li>a<li>b</ul></div><p class=notice>no") == "Long text of the page.\na\nb"


def test_wrappers_stay_whatever_they_are_called():
    text = "<h1 class=entry-header>Head</h1><p>The text of the page, which is long enough."
    for name in ("content has-sidebar", "post no-comments", "hentry social", "sidebar"):
        for tag in ("div", "article", "main"):
            page = f"<body><div class='{name}'><{tag}>{text}</{tag}></div><div class='site-footer'>All rights reserved</div>"
            assert extract.main_text(page) == "Head\nThe text of the page, which is long enough."
    replies = "<div id=comments><article><p>" + "A reader says a lot. " * 9 + "</article></div>"
    assert extract.main_text(f"<main>{text}{replies}</main>") == "Head\nThe text of the page, which is long enough."


def test_replies_are_left_out_however_many_there_are():
    replies = "<div class=comment-list>" + "<p>A reader's reply, made up for the test." * 30 + "</div>"
    for page in (f"<article><p>One line.</article>{replies}", f"<div><p>One line.</div>{replies}", f"<main><p>One line.{replies}</main>"):
        assert extract.main_text(page) == "One line."


def test_deeply_nested_pages_take_no_longer_than_flat_ones():
    started = time.process_time()
    assert extract.main_text("<div>" * 50_000 + "<p>Deep</p>" + "</div>" * 50_000) == "Deep"
    assert time.process_time() - started < 20


def test_pages_without_an_article_element_keep_all_sections():
    long = "A long paragraph of the page that goes on for quite a while. " * 3
    menu = "<ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul>"
    page = f"<div><h1>Title</h1><p>Intro</p><div><p>{long}<p>{long}</div></div>"
    assert extract.main_text(menu + page).split("\n") == ["Title", "Intro", long.strip(), long.strip()]
    page = f"<div><div><p>{long}<p>{long}</div></div>{menu}<section><div>{long}</div></section>"
    assert extract.main_text(page).split("\n") == [long.strip()] * 3


def test_extract_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, None, None), (1, "u", "<p>x</p>"), (2, "u", "")], "page_id long, url string, html string")
    assert sorted(map(tuple, extract.extract(pages).select("page_id", "text").collect())) == [(1, ""), (1, "x"), (2, "")]


def test_chat_windows_read_back(spark):
    """The turns are made up for the test; some imitate the template."""
    rng = random.Random(3)
    texts = ["", "<|end|>", "<^|x", "<<|text|>", "|>", "<", "[INST] ok", "é" * 900] + ["word " * n for n in (3, 40, 200)]
    rows = []
    for conv in range(12):
        roles = ["system"] * (conv % 2) + ["user", "assistant"] * 30
        rows += [(conv, i, role, rng.choice([*texts, None])) for i, role in enumerate(roles)]
    rows += [(None, i, role, f"turn {i} " * 30) for i, role in enumerate(["system"] + ["user", "assistant"] * 20)]
    rows += [(50, None, None, "a"), (50, 1, "assistant", "b"), (50, 1, "assistant", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    written = chat.windows(turns, budget=400, history=80).cache()
    read = {r.conv_id: r for r in chat.read_back(written).collect()}
    assert read.keys() == {x[0] for x in rows}
    for conv, r in read.items():
        own = sorted((x for x in rows if x[0] == conv), key=lambda x: -1 if x[1] is None else x[1])
        assert [tuple(t) for t in r.turns] == [(x[2] or "", x[3] or "") for x in own]
        assert r.targets == [x[3] or "" for x in own if x[2] == "assistant"]
    first = written.groupBy("conv_id").agg(F.min("window").alias("first"))
    later = written.join(first, "conv_id").filter("window > first and conv_id % 2 = 1")
    assert later.filter(~F.col("text").startswith("<|start|>system")).count() == 0 < later.filter("repeated > 1").count()
    assert chat.windows(turns.limit(0)).count() == 0


def test_chat_windows_keep_their_budget(spark):
    """The turns are made up for the test."""
    rng = random.Random(5)
    rows = []
    for conv, system in enumerate([0, 40, 900, 3_000]):
        rows += [(conv, 0, "system", "s" * system)] if system else []
        rows += [(conv, i, ("assistant", "user")[i % 2], "x" * rng.choice([5, 60, 150, 300, 2_500])) for i in range(1, 300)]
    written = chat.windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=400, history=80).collect()
    several = 0
    for w in written:
        turns = [(t.split("<|text|>")[0], -(-len(t.split("<|text|>")[1]) // 4) + 4) for t in w.text.split("<|end|>")[:-1]]
        new = [t for t in turns[w.repeated :] if "system" not in t[0]]
        assert sum(n for _, n in turns) <= 400 or (len(new) == 1 and w.repeated <= 1)
        assert new and (w.conv_id == 0 or "system" in turns[0][0])
        several += len(new) > 1 and w.conv_id == 0
    assert several > 0.3 * sum(w.conv_id == 0 for w in written)
    short = spark.createDataFrame([(1, i, "user", "x" * 64) for i in range(400)], "conv_id long, turn long, role string, text string")
    assert chat.windows(short, budget=400, history=80).count() == -(-400 * 20 // 220)


def test_urls_follow_rules_then_hosts(spark):
    rules = [hosts.Rule("allow", "good.org", "/"), hosts.Rule("block", "bad.org", "/"), hosts.Rule("block", "good.org", "/spam/")]
    link = "<a class=x href='https://{}/p'>t</a>".format
    pages = [
        (1, "http://WWW.Good.org/a?b", link("friend.net")),
        (2, "https://good.org/spam/1", None),
        (3, "https://bad.org/", ""),
        (4, "https://friend.net", ""),
        (5, "https://farm.net/x", link("bad.org")),
        (6, "https://lonely.net/x#y", ""),
        (7, None, link("bad.org")),
        (8, "no scheme", None),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in hosts.judge(table, rules).collect()}
    assert found == {
        1: ("www.good.org", "/a", "good.org/", "allow"),
        2: ("good.org", "/spam/1", "good.org/spam/", "block"),
        3: ("bad.org", "/", "bad.org/", "block"),
        4: ("friend.net", "", None, "allow"),
        5: ("farm.net", "/x", None, "block"),
        6: ("lonely.net", "/x", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("", "", None, "allow"),
    }
    assert hosts.judge(table.limit(0), rules).count() == 0


def test_distrust_reaches_every_host_that_leads_to_a_blocked_one(spark):
    """The hosts and links are made up for the test."""
    pages = [(i, f"http://h{i}.net/", f"<a href='http://h{i - 1}.net/x'>t</a>") for i in range(1, 25)]
    pages += [(0, "http://h0.net/", ""), (0, "http://h0.net/", ""), (None, "http://bad.co.uk/", ""), (50, "http://innocent.co.uk/", "")]
    rules = [hosts.Rule("block", "h0.net", "/"), hosts.Rule("block", "bad.co.uk", "/")]
    found = hosts.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert len(found) == len(pages) and [r.host for r in found if r.verdict == "allow"] == ["innocent.co.uk"]


def test_ranks_settle_at_the_solution_of_their_equation(spark):
    rng = random.Random(6)
    edges = sorted({(a, b) for a, b in ((rng.randrange(12), rng.randrange(12)) for _ in range(40)) if a != b})
    links = spark.createDataFrame([(str(a), str(b), 1 + (a + b) % 3) for a, b in edges], "source string, target string, links long")
    seeds = spark.createDataFrame([("trust", "0", 3), ("trust", "1", 1), ("distrust", "2", 5)], "kind string, host string, weight long")
    found = {(r.kind, int(r.host)): r["rank"] for r in hosts.spread(links, seeds).collect()}
    for kind, start in (("trust", {0: 0.75, 1: 0.25}), ("distrust", {2: 1.0})):
        step = np.zeros((12, 12))
        for a, b in edges:
            step[(b, a) if kind == "trust" else (a, b)] = 1 + (a + b) % 3
        step /= np.maximum(step.sum(0), 1)
        ranks = np.linalg.solve(np.eye(12) - 0.85 * step, [0.15 * start.get(i, 0) for i in range(12)])
        assert np.allclose(ranks, [found.get((kind, i), 0) for i in range(12)], atol=1e-5)


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 40)
    rng = random.Random(4)
    rows = [(i, [rng.randint(-3, 3) for _ in range(rng.choice([4, 4, 3, 0]))]) for i in range(150)] + [(200, None), (None, [3, 3, 3, 3])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.top_k(vectors.filter("vec_id is null or vec_id % 10 = 0").withColumnRenamed("vec_id", "query_id"), vectors, k=7)
    want = []
    for q, a in rows[:150:10]:
        scores = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in rows[:150] if i != q)
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:7])]
    assert sorted(map(tuple, found.collect())) == want
    assert topk.top_k(vectors.limit(0).withColumnRenamed("vec_id", "query_id"), vectors, k=7).count() == 0


def test_scaled_leaves_out_odd_vectors(spark):
    rows = [(1, [0.5, -0.0004]), (2, [float("nan")]), (3, [None, 1.0]), (4, None), (5, [float("inf")])]
    found = spark.createDataFrame(rows, "id long, v array<double>").select("id", topk.scaled(F.col("v"), 1024)).collect()
    assert dict(map(tuple, found)) == {1: [512, -1], 2: None, 3: None, 4: None, 5: None}
