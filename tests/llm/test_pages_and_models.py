"""Page jobs, the quality classifier, vector search and the pipeline."""

import glob
import hashlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from tidemark.llm import (
    archive,
    contamination,
    extraction,
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    secret_scan,
    url_filter,
)

PAGES = "page_id long, url string, html string"


def test_extraction_takes_the_article_only(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="<p>no</p>";</script></head><body class="nav-open">
    <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div><article><h1>Fish &amp; chips</h1>
    <p>First <b>bold</b>
    line<p>Second&nbsp;one<div class="ad">Buy</div><ul><li>Item</ul><section class="comments"><p>Nice!</p></section></article>
    <aside>More</aside><footer>&copy; x</footer></body></html>"""
    rows = [(1, "http://a.org/1", page), (2, "http://a.org/2", None), (3, None, ""), (4, None, "plain <i>text"), (5, "x", "<p")]
    got = {r.page_id: r.text for r in extraction.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {1: "Fish & chips\nFirst bold line\nSecond one\nItem", 2: "", 3: "", 4: "plain text", 5: ""}


@pytest.mark.parametrize(
    "page",
    [
        '<div class="has-sidebar"><article><p>One<p>Two</article><div class="sidebar">Other</div></div>',
        '<div class="sidebar-right"><article><p>One<p>Two</article></div><div class="sidebar">A much longer list</div>',
        '<article><div class="elementor-widget"><p>One</div><div class="elementor-widget"><p>Two</div><div class="ad">Buy</div></article>',
        '<article><p>One<p>Two</article><div class="comment-list"><article class="comment">A much longer comment</article></div>',
    ],
)
def test_layout_names_do_not_hide_the_article(page):
    assert extraction.main_text(page, None) == "One\nTwo"


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_headings_beside_the_body_are_kept(tag):
    body = "A long body. " * 20
    page = f"<html><body><p>Site<{tag} class=post><h1>Title</h1><p>Intro</p><div class=body><p>{body}</p></div></{tag}><p>Site</body></html>"
    for winner in (None, f"html>body>{tag}.post>div.body"):
        assert extraction.main_text(page, winner) == f"Title\nIntro\n{body.strip()}"


def test_articles_in_several_containers_are_whole(spark):
    part = lambda word, n: f"<p>{' '.join([word] * n)}</p>"
    page = lambda n: (
        f"<html><body><div id=page><div class=start>{part('one', 30 + n)}</div><div class=rest>{part('two', 20)}</div>"
        "<div class=teaser><p>Read on</p></div></div></body></html>"
    )
    want = lambda n: " ".join(["one"] * (30 + n)) + "\n" + " ".join(["two"] * 20)
    rows = [(n, "http://a.org/1", page(n)) for n in range(5)]
    got = {r.page_id: r.text for r in extraction.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {n: want(n) for n in range(5)}
    assert extraction.main_text(page(0), None) == want(0)


def test_archives_round_trip(spark, tmp_path):
    large = "<p>é\r\n\r\n" * 300
    rows = [(1, "http://a.org/ x%", large), (7, None, large), (3, "u", large), (4, "u", None), (5, "u", "s"), (6, "u", "s"), (5, "u", "s")]
    path = str(tmp_path / "archives")
    archive.write_archives(spark.createDataFrame(rows, PAGES), path)
    got = archive.read_archives(spark, path).collect()
    want = []
    for page, url, html in rows:
        content = (html or "").encode()
        revisit = html == large and page != 7
        want.append((page, len(content), hashlib.sha1(content).hexdigest(), "revisit" if revisit else "response", 7 if revisit else None, url, None if revisit else content))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    for name in glob.glob(f"{path}/part-*"):
        data = open(name, "rb").read()
        size = int.from_bytes(data[4:8], "little")
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
        assert data[:4] == archive.DICTIONARY_MAGIC
        assert reader.stream_reader(data, read_across_frames=True).read().startswith(b"WARC/1.1\r\n")


def test_url_rules_and_templates(spark):
    urls = [None, "no scheme", "HTTP://WWW.Example.ORG/es/1?x", "http://example.org/en/19#t", "http://myexample.org/es/1",
            "http://a.com/fr/", "http://a.com/de/x", "http://a.com://b", "http://org", "http://x.net/de/"]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], PAGES)).collect()}
    assert [got[i].rule for i in range(10)] == [None, None, "example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None, None, None]
    assert (got[2].host, got[2].path, got[2].verdict, got[8].path) == ("www.example.org", "/es/1", "block", "")


def test_url_templates_learn_from_labelled_urls(spark):
    rules = (("block", "a.com", "/shop/1"), ("allow", "a.com", "/news/1"))
    urls = [(i, f"http://a.com/{kind}/{i}", "") for i in range(400) for kind in ("shop", "news")]
    rows = url_filter.judge_urls(spark.createDataFrame(urls, PAGES), rules).where("rule is null").collect()
    assert {(r.path.split("/")[1], r.verdict, r.template) for r in rows} == {("shop", "block", "/shop/*"), ("news", "allow", "/news/*")}


def test_url_templates_reach_any_depth(spark):
    """Made-up rules that decide some URLs five segments down; repeated rows are judged alike."""
    rules = (("block", "a.com", "/x/y/z/bad/1"), ("allow", "a.com", "/x/y/z/good/1"))
    urls = [(i % 300, f"http://a.com/x/y/z/{kind}/{i % 300}", "") for i in range(400) for kind in ("bad", "good")]
    rows = url_filter.judge_urls(spark.createDataFrame(urls, PAGES), rules).collect()
    undecided = [r for r in rows if r.rule is None]
    assert len(rows) == 800 and {(r.path.split("/")[4], r.verdict, r.template) for r in undecided} == {
        ("bad", "block", "/*/*/*/bad/*"), ("good", "allow", "/*/*/*/good/*")
    }


def test_url_templates_learn_from_other_hosts(spark):
    """Made-up hosts: no rule names c.net, whose shop is like the blocked ones elsewhere."""
    rules = (("block", "a.com", "/shop/"), ("block", "b.org", "/shop/"), ("allow", "com", "/"), ("allow", "org", "/"))
    urls = [(i, f"http://{host}/{kind}/{i}", "") for i in range(60) for host in ("a.com", "b.org", "c.net") for kind in ("shop", "news")]
    rows = url_filter.judge_urls(spark.createDataFrame(urls, PAGES), rules).where("host = 'c.net'").collect()
    assert {(r.path.split("/")[1], r.verdict) for r in rows} == {("shop", "block"), ("news", "allow")}


def test_quality_on_held_out_documents(spark):
    scores = quality.quality_scores(spark, data_dir("sf0.1")).where("held_out")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet").where("quality is not null")
    rows = scores.join(labels, "doc_id").select("predicted", "quality").collect()
    for label in (0, 1):
        assert np.mean([r.predicted == label for r in rows if r.quality == label]) > 0.97


def test_quality_learns_from_long_documents(spark):
    """Invented texts, one of each kind, of 300,000 characters; null and repeated rows change nothing."""
    texts = ["Plain words make a calm sentence here.\n" * 8_000, "$$$ BUY NOW!!! 9999 ###\n" * 13_000]
    rows = [(7, texts[0]), (8, texts[1]), (8, texts[1]), (9, None), (None, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(7, 1), (8, 0), (8, 0), (None, 1)], "doc_id long, quality int")
    assert labels.where(quality.held_out(F.col("doc_id"))).isEmpty()
    scored = docs.select("doc_id", quality.quality_score(F.col("text"), quality.train(docs, labels)).alias("score")).collect()
    assert all((r.score > 0.9) == (r.doc_id == 7) for r in scored if r.doc_id != 9) and len(scored) == 5
    assert quality.train(docs, labels, max_bytes=100) is None


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_neighbouring_cells(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    keys = neighbours.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_neighbours_against_brute_force(spark):
    """Random vectors, a third of them equal, and rows that take no part."""
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(900, 16)).round(3)
    vectors[::3] = vectors[0]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (None, [1.0] * 16), (3, vectors[3].tolist())]
    rows = [*((i, v.tolist()) for i, v in enumerate(vectors)), *odd]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    hits = total = 0
    for query in range(0, 900, 20):
        scores = vectors @ vectors[query]
        want = sorted((i for i in range(900) if i != query), key=lambda i: (-round(scores[i], 9), i))[:20]
        got = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query]
        assert len(got) == len(set(got)) == 20 and query not in got
        hits, total = hits + len(set(got) & set(want)), total + 20
    assert {r.query_id for r in found} == set(range(0, 900, 20)) and hits / total >= 0.9


def found_share(spark, vectors):
    """The share of the true neighbours that are found, for every 50th vector."""
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    got = {(r.query_id, r.vec_id) for r in found.collect()}
    products = vectors[::50] @ vectors.T
    products[np.arange(len(products)), np.arange(0, len(vectors), 50)] = -np.inf
    best = np.argsort(-products, axis=1)[:, : min(20, len(vectors) - 1)]
    want = {(50 * query, int(i)) for query, ids in enumerate(best) for i in ids}
    return len(got & want) / len(want)


@pytest.mark.parametrize("lengths", ["mixed", "one long"])
def test_neighbours_of_vectors_of_unequal_length(spark, lengths):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(6_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    if lengths == "mixed":
        vectors *= np.exp(draw.normal(size=(6_000, 1)))
    else:
        vectors[7] *= 1_000
    assert found_share(spark, vectors) >= 0.9


@pytest.mark.parametrize("n_vectors", [15, 20])
def test_few_vectors_are_searched_whole(spark, n_vectors):
    assert found_share(spark, np.random.default_rng(9).normal(size=(n_vectors, 64))) == 1


def test_pipeline_on_odd_rows(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    mixed = corpus_pipeline.run(spark, data_dir("odd"))
    assert 0 < mixed.select("doc_id").distinct().count() < docs.count()
    assert mixed.columns[:5] == docs.columns


def test_near_duplicate_stage_compares_rows_by_text(spark, tmp_path):
    """Made-up rows: repeated ids with unlike texts, rows without an id, equal rows and near copies."""
    text = lambda word: " ".join(f"{word}{i}" for i in range(100))
    rows = [(1, text("a")), (1, text("b")), (1, text("b")), (2, text("a") + " end"), (None, text("c")), (None, text("d")), (3, text("c"))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(row.text[0] for row in kept) == ["a", "b", "c", "d"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    pages = spark.createDataFrame([], PAGES)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    items = spark.createDataFrame([], "item_id long, text string")
    model = secret_scan.log_ratios(secret_scan.training_samples(docs))
    for frame in (
        line_dedup.dedup_lines(docs), near_duplicates.near_duplicates(docs), contamination.find_contaminated(docs, items),
        mixing.mix_sources(docs), secret_scan.find_secrets(docs, model), extraction.extract_main_text(pages),
        url_filter.judge_urls(pages), neighbours.nearest_neighbours(vectors, F.lit(True)),
    ):
        assert frame.isEmpty()
    assert quality.train(docs, spark.createDataFrame([], "doc_id long, quality int")) is None


@pytest.mark.parametrize(
    "part",
    [
        '<h2 id="related-work">Kept</h2>', '<section class="market-share"><p>Kept</p></section>',
        "<header><span>by someone</span><h1>Kept</h1><p>3 May</p></header>", '<p class="share">Kept</p>',
    ],
)
def test_parts_of_the_article_are_kept(part):
    page = f"""<html><body><header><h1>Site</h1></header><article>{part}<p>Text of the article.</p>
    <div class="share-buttons">Share</div></article><footer><h2>About</h2></footer></body></html>"""
    assert extraction.main_text(page, None) == "Kept\nText of the article."


@pytest.mark.parametrize("n_pages", [1, 60])
def test_pages_may_hold_what_separates_records(spark, tmp_path, n_pages):
    end = archive.RECORD_END
    texts = [f"{end}{i}{end}{end}<p>{'x' * i}</p>{end[:4]}" for i in range(n_pages)]
    rows = [(i, "http://a.example/", text) for i, text in enumerate(texts)]
    archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/archives")
    found = archive.read_archives(spark, f"{tmp_path}/archives").collect()
    assert {r.page_id: bytes(r.payload).decode() for r in found} == dict(enumerate(texts)) and len(found) == n_pages
