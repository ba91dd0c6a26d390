"""Line labels, pairwise quality and page text on small made-up rows."""

import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pytest

from forgepulse.llm import line_labels, page_text, pairwise_quality
from forgepulse.llm.words import Texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    """The counts of the base rules, one word at a time."""
    words, seen, repeats, places = WORD.findall(text or ""), set(), 0, {}
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered), failed


def test_words_and_windows_stay_within_rows():
    t = Texts.of(pa.array(["a b", None, "", "b a b", " \n"]))
    assert t.n_words.tolist() == [2, 0, 0, 3, 0]
    assert t.word_hashes[0] == t.word_hashes[3] != t.word_hashes[1]
    assert t.windows(2)[0].tolist() == [0, 2, 3]


def test_viterbi_finds_the_best_path():
    draw = np.random.default_rng(3)
    scores, move, offsets = draw.normal(size=(12, 2)), draw.normal(size=(2, 2)), np.array([0, 5, 5, 6, 12])
    states = line_labels.viterbi(scores, move, offsets)
    for a, b in itertools.pairwise(offsets):
        total = lambda p: sum(scores[a + i, s] for i, s in enumerate(p)) + sum(move[s, t] for s, t in itertools.pairwise(p))
        assert tuple(states[a:b]) == max(itertools.product((0, 1), repeat=b - a), key=total)


def test_field_gradient_matches_differences():
    draw = np.random.default_rng(4)
    x, y, offsets = draw.normal(size=(7, 3)), np.array([0, 1, 1, 0, 1, 0, 0]), np.array([0, 4, 7])
    field = line_labels.Field(draw.normal(size=(3, 2)), draw.normal(size=(2, 2)))

    def likelihood():
        out = 0.0
        for a, b in itertools.pairwise(offsets):
            score = lambda p: sum(x[a + i] @ field.emit[:, s] for i, s in enumerate(p)) + sum(field.move[s, t] for s, t in itertools.pairwise(p))
            out += score(y[a:b]) - np.logaddexp.reduce([score(p) for p in itertools.product((0, 1), repeat=b - a)])
        return out

    for weights, gradient in zip((field.emit, field.move), line_labels._gradient(x, y, offsets, field)):
        for at in np.ndindex(weights.shape):
            before, ends = weights[at], []
            for step in (1e-5, -1e-5):
                weights[at] = before + step
                ends.append(likelihood())
            weights[at] = before
            assert gradient[at] == pytest.approx((ends[0] - ends[1]) / 2e-5, abs=1e-5)


def test_line_verdicts_on_odd_rows(odd_docs, no_docs):
    field = line_labels.Field.neutral()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    rows = line_labels.line_verdicts(odd_docs, field).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(texts[r.doc_id])
        assert r.kept == (not r.base_failed)
    kept = line_labels.keep_content(odd_docs, field)
    assert kept.schema == odd_docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in rows if r.kept)
    assert line_labels.line_verdicts(no_docs, field).count() == line_labels.keep_content(no_docs, field).count() == 0


def test_line_field_tells_labelled_documents_apart(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    judged = [(labels[r.doc_id], r.kept) for r in line_labels.label_lines(spark, root).where("not base_failed").collect() if r.doc_id in labels]
    assert np.mean([kept for quality, kept in judged if quality == 1]) > 0.98
    assert np.mean([not kept for quality, kept in judged if quality == 0]) > 0.9


def test_quality_scores_on_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = pairwise_quality.score_quality(spark, root).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    held = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    assert np.mean([a == b for a, b in held]) > 0.95


def test_quality_scores_on_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(7, 1), (8, 1), (11, 1), (13, 0), (10, 0), (3, None), (14, 0), (15, 1), (17, 1)], "doc_id long, quality int")
    rows = pairwise_quality.score(spark, odd_docs, labels).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in pairwise_quality.score(spark, odd_docs, labels.where("quality = 1")).collect()} == {0.7}
    assert pairwise_quality.score(spark, no_docs, labels).count() == 0


ARTICLE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Tea &amp;\n cake</h1><p>Short.<p>Long  text with a <b>bold</b>&nbsp;word.</p><div class='ad'><div>Buy</div> now</div>
<script>if (a < b) { "</p>" }</script><form>Name <input name=n></form><p>Last &eacute;&#33;</p></article>
<div id="comments"><p>First!</p></div><footer>&copy; me</footer></body></html>"""


def test_marked_article_is_kept_whole():
    assert page_text.main_text(ARTICLE) == "Tea & cake\nShort.\nLong text with a bold word.\nLast é!"


def test_unmarked_page_is_cut_at_surge_and_dive():
    menu = "".join(f"<div><a href=/{i}>Item {i}</a></div>" for i in range(6))
    body = "".join(f"<p>{'word ' * 30}{i}</p>" for i in range(4)) + "<p>End.</p>"
    text = page_text.main_text(f"<body>{menu}{body}{menu}</body>")
    assert text.split("\n") == [f"{'word ' * 30}{i}" for i in range(4)] + ["End."]


LONG = "\n".join(f"{'word ' * 30}{i}." for i in range(4))
PARAGRAPHS = "".join(f"<p>{line}</p>" for line in LONG.split("\n"))


def test_teasers_marked_as_articles_do_not_replace_the_text():
    teasers = "".join(f"<article><a href=/{i}>Teaser {i}</a></article>" for i in range(3))
    assert page_text.main_text(f"<body><div>{PARAGRAPHS}</div>{teasers}</body>") == LONG


def test_short_lines_that_open_an_article_are_kept():
    assert page_text.main_text(f"<article><h1>Tea.</h1><p>Tea.</p><p>On tea.</p>{PARAGRAPHS}</article>") == f"Tea.\nTea.\nOn tea.\n{LONG}"


def test_text_around_a_marked_article_must_surge_by_itself():
    more = "".join(f"<p>{'more ' * 70}{i}.</p>" for i in range(2))
    page = "<body><p>Short line before.</p><article>" + PARAGRAPHS + "</article><p>Short line after.</p>{}</body>"
    assert page_text.main_text(page.format("")) == LONG
    assert page_text.main_text(page.format("<hr>" + more)).split("\n")[-1] == "more " * 70 + "1."


@pytest.mark.parametrize("name", ["site-content no-sidebar", "has-sidebar", "header-fixed", "comments-open", "sidebar", "page-header"])
@pytest.mark.parametrize("inner", ["<article>{}</article>", "<div>{}</div>"])
def test_wrappers_of_the_text_are_kept(name, inner):
    page = f"<body><div class='{name}'>{inner.format(PARAGRAPHS)}<div class='ad'><div>Buy</div> now.</div></div><div class='site-footer'>Us.</div></body>"
    assert page_text.main_text(page) == LONG
    assert page_text.main_text(f"<form>{page}</form>") == LONG


CELLS = "".join(f"<tr><td>{i}</td><td>{i * i}</td></tr>" for i in range(8))
NUMBERS = "\n".join(f"{i}\n{i * i}" for i in range(8))
FIRST, LAST = PARAGRAPHS[:len(PARAGRAPHS) // 2], PARAGRAPHS[len(PARAGRAPHS) // 2:]
UPPER, LOWER = LONG[:len(LONG) // 2], LONG[len(LONG) // 2 + 1:]


@pytest.mark.parametrize(("html", "text"), [
    ("<article><p>a</p><p>b</p><p>c</p></article>", "a\nb\nc"),
    (f"<article>{FIRST}<table>{CELLS}</table>{LAST}</article>", f"{UPPER}\n{NUMBERS}\n{LOWER}"),
    (f"<article><h1>Title</h1><h2>A</h2><h2>B</h2><h2>C</h2><h2>D</h2>{PARAGRAPHS}</article>", f"Title\nA\nB\nC\nD\n{LONG}"),
    (f"<div>{FIRST}<ul><li>Milk<li>Eggs<li>Salt<li>Tea</ul>{LAST}</div>", f"{UPPER}\nMilk\nEggs\nSalt\nTea\n{LOWER}"),
    (f"<div>{FIRST}" + "<p><a href=/>See there</a></p>" * 5 + f"{LAST}</div>", f"{UPPER}\n" + "See there\n" * 5 + LOWER),
    (f"<article>{FIRST}<p>So <math><mi>E</mi><mo>=</mo><mi>m</mi></math> holds.</p>{LAST}</article>", f"{UPPER}\nSo E=m holds.\n{LOWER}"),
])
def test_nothing_within_the_text_is_lost(html, text):
    menu = "<nav>Home</nav>" + "".join(f"<div><a href=/{i}>Item {i}</a></div>" for i in range(6))
    assert page_text.main_text(html) == text
    assert page_text.main_text(f"<body>{menu}{html}<div class=ad>Buy now!</div>{menu}</body>") == text


def test_very_long_page():
    assert page_text.main_text(f"<body><nav>Home</nav><article>{PARAGRAPHS * 5000}</article></body>") == "\n".join([LONG] * 5000)


def test_long_comments_do_not_replace_the_article():
    assert page_text.main_text(f"<article>{PARAGRAPHS}</article><div id='comments'>{'<p>' + 'reply ' * 900 + '</p>'}</div>") == LONG


@pytest.mark.parametrize("html", [None, "", "<p", "<script>never closed", "</p></div>", "<!-- open", "<p class='ad'>x"])
def test_pages_without_text(html):
    assert page_text.main_text(html) == ""


def test_extract_keeps_every_row(spark):
    rows = [(1, None, None, 5), (2, "u", ARTICLE, 5), (2, "u", ARTICLE, 5), (None, "v", "<p>alone</p>", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars long")
    assert sorted((r.page_id or 0, r.n_chars) for r in page_text.extract(pages).collect()) == [(0, 5), (1, 0), (2, 53), (2, 53)]
    assert page_text.extract(pages.limit(0)).count() == 0
