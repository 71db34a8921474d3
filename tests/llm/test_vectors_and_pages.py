"""Neighbour search against a full scan, and page text of small pages."""

import numpy as np

from finmart.llm.html_tree import align
from finmart.llm.neighbours import nearest_neighbours
from finmart.llm.page_text import extract_page_text

SCHEMA = "vec_id long, embedding array<float>, rank string"


def test_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 24))
    vectors = (centres[rng.integers(0, 8, 3000)] + rng.normal(size=(3000, 24))).astype(np.float32)
    vectors[:900] = vectors[0]  # a third of all rows are one vector
    rows = [(i, v.tolist(), "old") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    rows += [(5000 + 20 * k, v, "old") for k, v in enumerate(odd)]
    found = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, SCHEMA)).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert sorted(found) == list(range(0, 3000, 20))
    exact = vectors.astype(np.float64)
    hits = 0
    for query, near in found.items():
        scores = (exact * exact[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        hits += len(set(near.values()) & set(best.tolist()))
        assert sorted(near) == list(range(1, 21)) and query not in near.values()
    assert hits >= 0.9 * 20 * len(found)
    few = spark.createDataFrame([(20 * k, [1.0, float(k)], "") for k in range(4)], SCHEMA)
    assert nearest_neighbours(few).count() == 12
    assert nearest_neighbours(few.limit(0)).count() == 0


def test_neighbours_in_other_files_are_found(spark):
    """Vectors without clusters have near ones all over the index."""
    vectors = np.random.default_rng(5).normal(size=(2000, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    scores = vectors[::20] @ vectors.T
    scores[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    best = {(20 * q, int(i)) for q, near in enumerate(np.argsort(-scores, axis=1)[:, :20]) for i in near}
    assert len(found & best) >= 0.95 * len(best)


def test_page_text(spark):
    def page(k, body, side="<div class='sidebar'>All news</div>"):
        return f"<html><head><title>T{k}</title></head><body><nav><a href='/'>Home</a></nav>{side}{body}<footer>&copy; us</footer>"

    article = page(1, "<article><h1>Big &amp; new</h1><p>One <b>two\n three<p>Four<br>five</p><form>Mail <input></form>"
                      "<script>var a='</p>';</script><section id='comments'>Nice!</section></article>")
    plain = [(k, "http://plain.example/a", page(k, f"<div><div>Always the same</div><div id='text'><p>Story {k}</p></div></div>")) for k in range(10, 20)]
    rows = [(1, "http://news.example/1", article), (2, None, None), (3, "http://[broken", "just text"), (4, "", ""), *plain]
    found = {r.page_id: r for r in extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "Big & new\nOne two three\nFour five"
    assert (found[2].text, found[2].n_chars) == ("", 0) and found[3].text == "just text" and found[4].text == ""
    assert found[12].text == "Story 12"
    assert len(found) == len(rows)


def texts_of(spark, pages):
    rows = [(k, "http://site.example/a", html) for k, html in enumerate(pages)]
    found = extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_copies_of_a_page_are_no_template(spark):
    assert texts_of(spark, ["<body><nav>Home</nav><div><p>The only story</p></div></body>"] * 6) == ["The only story"] * 6


def test_layout_classes_do_not_hide_the_article(spark):
    pages = [
        "<body class='post has-sidebar'><div>One</div><div class='sidebar'>News</div></body>",
        "<body class='no-sidebar'><main class='search'><p>Two</p></main></body>",
        "<html class='ads'><article class='post comments-open'><p>Three</p><div class='comment-list'>Nice</div></article></html>",
        "<div class='wrap with-sidebar'><p>Four</p></div><div class='site-footer'>Us</div>",
        "<article><p>Five</p></article><article class='comment'><p>Nice</p></article>",
    ]
    assert texts_of(spark, pages) == ["One", "Two", "Three", "Four", "Five"]


def test_template_inside_an_article(spark):
    story = "<article><h1>Report</h1><p>Story {}</p><div><p>All rights reserved</p></div></article><div>Page {}</div>"
    assert texts_of(spark, [story.format(k, k) for k in range(6)]) == [f"Report\nStory {k}" for k in range(6)]
    same = "<article><p>One story</p></article><div>Page {}</div>"
    assert texts_of(spark, [same.format(k) for k in range(6)]) == ["One story"] * 6


def test_plain_menus_and_notices_go_on_any_number_of_pages(spark):
    plain = "<body><div>Home News Shop</div><div>Story {}</div><div>All rights reserved</div></body>"
    for n in (2, 4, 5, 8):
        assert texts_of(spark, [plain.format(k) for k in range(n)]) == [f"Story {k}" for k in range(n)]
    beside = "<article><p>Story {}</p><p>All rights reserved</p></article>"
    assert texts_of(spark, [beside.format(k) for k in range(3)]) == [f"Story {k}" for k in range(3)]


def test_versions_of_an_article_keep_what_they_share(spark):
    shared = "".join(f"<p>Part {k}</p>" for k in "abc")
    found = texts_of(spark, [f"<article>{shared}<p>Updated {k}</p></article>" for k in range(2)])
    assert found == [f"Part a\nPart b\nPart c\nUpdated {k}" for k in range(2)]


def test_alignment_keeps_most_nodes_in_order():
    def shape(*labels):
        return [(-1, "page"), *((0, label) for label in labels)]

    assert align(shape("a", "b", "c", "d"), shape("d", "a", "x", "b", "c")) == [0, 2, 4, 5, -1]
    heavy = [*shape("a", "b"), (1, "u"), (1, "v")]  # `a` has two matching children, so `b` gives way
    assert align(heavy, [*shape("b", "a"), (2, "u"), (2, "v")]) == [0, 2, -1, 3, 4]
