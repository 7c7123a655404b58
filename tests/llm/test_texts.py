"""Operators that work on single texts, against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from ledgerspark.llm import byte_bpe, html_text, licenses, quality_model, quality_rules
from ledgerspark.llm.shrinkage import NO_DIFFERENCE, prior_documents

ODD_TEXTS = [None, "", " \n\t ", "a", "Ünï   cödé 😀\x00 don't  \n\n 12345", "word " * 30_000, "x" * 20_000, "<unk> ▁ <s>"]
SCHEMA = "doc_id long, text string, source string, lang string, n_words string"


def _documents(spark, texts):
    rows = [(i, t, "host" if i % 2 else None, "en", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, *rows[0][1:])] if rows else [], SCHEMA)


def test_tokens_equal_tiktoken_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = _documents(spark, ODD_TEXTS)
    tokens = byte_bpe.encode_texts(docs, path)
    ids = {r.doc_id: r.ids for r in tokens.collect() if r.doc_id is not None}
    assert ids == {i: plain.encode_ordinary(t or "") for i, t in enumerate(ODD_TEXTS)}
    assert {r.doc_id: r.text for r in byte_bpe.decode_texts(tokens).where("doc_id is not null").collect()} == {
        i: t or "" for i, t in enumerate(ODD_TEXTS)
    }
    digests = byte_bpe.round_trip_digests(docs).where("doc_id is not null").collect()
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in digests} == {
        (i, len(x), sha(" ".join(map(str, x))), sha(ODD_TEXTS[i] or "")) for i, x in ids.items()
    }
    assert byte_bpe.round_trip_digests(_documents(spark, [])).count() == 0


def test_license_phrases_and_notices(spark):
    texts = [
        *ODD_TEXTS,
        "Used under CC-BY, cc by; and the General  Public\nLicense.",
        "Released under the terms of the MIT License",
        "Released under the terms of a MIT License",
        "Neither the name of Made Up Company Ltd nor the names of its contributors may be used to endorse or promote products",
        "accby all rights not reserved",
    ]
    found = {r.doc_id: r for r in licenses.license_notices(_documents(spark, texts)).collect()}
    assert all(found[i].n_base == 0 and found[i].first_word is None and found[i].score == 0 for i in range(len(ODD_TEXTS)))
    row = found[len(ODD_TEXTS)]
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (11, 3, 2, 8)
    assert (row.base_labels, row.labels) == ("cc-by,gpl", "cc-by,gpl")
    assert [found[len(ODD_TEXTS) + i].labels for i in (1, 2, 3, 4)] == ["mit", "", "bsd-3-clause", ""]
    assert 0 < row.score < 1 and licenses.license_notices(_documents(spark, [])).count() == 0


def _figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_figures_equal_plain_counts(spark):
    line = "a made up line of nine words stands here"
    texts = [*ODD_TEXTS, f"{line}\n" * 3, f"{line} {line} once more " + " ".join(map(str, range(60))), "a b " * 5, "# * $ <b>"]
    found = quality_rules.judge_documents(_documents(spark, texts)).where("doc_id is not null").dropDuplicates(["doc_id"])
    for r in found.collect():
        figures = _figures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == figures
        assert r.base_failed == (figures[0] < 20 or 100 * figures[4] > 30 * figures[0])
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge_documents(_documents(spark, [])).count() == 0


def test_doubtful_documents_stay_only_on_trusted_hosts(spark):
    good = " ".join(f"word{i}" for i in range(40))
    doubtful = " ".join(f"word{i}##" for i in range(40))
    rows = [(i, doubtful if i % 40 == 0 else good, "trusted") for i in range(200)]
    rows += [(1000 + i, doubtful if i % 2 else good, "other") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows if r[2] == "trusted" or r[1] == good}


def test_hosts_of_one_document_have_the_rate_of_all(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, good if i % 10 else "short", f"host{i}") for i in range(300)]
    found = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == 300 and all(r.host_failure_rate == pytest.approx(0.1, abs=1e-3) for r in found)


def test_prior_is_as_strong_as_groups_are_alike(spark):
    """Rates drawn from a known beta distribution give its strength back."""
    draw = np.random.default_rng(3)
    sizes = draw.integers(1, 60, 6000)
    rates = draw.beta(3, 9, len(sizes))
    rows = [(int(n), float(k), float(k)) for n, k in zip(sizes, draw.binomial(sizes, rates))]
    groups = spark.createDataFrame(rows, "n long, total double, squares double")
    assert prior_documents(groups) == pytest.approx(12, rel=0.1)
    halves = groups.selectExpr("*", "n % 2 as half")
    assert prior_documents(halves, "half") == pytest.approx(12, rel=0.1)
    assert prior_documents(groups.where("n = 1")) == prior_documents(groups.limit(0)) == NO_DIFFERENCE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("just < text &amp; more", ""),
        (
            "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href='/'>Home</a></nav>"
            "<header class=top>Site name</header><article><header><h1>Head&nbsp;line</h1></header><!-- <p>no</p> -->"
            "<p>First <b>bold</b>,<br>second\n line &lt;3<p>Ok.</p><div class='comments'><p>A reader says a lot about this</p></div>"
            "</article><aside>More</aside><form>Your name <input></form><footer>&copy; Nobody</footer>",
            "Head line\nFirst bold, second line <3\nOk.",
        ),
        (
            "<div id='menu'><a href=a>One</a> <a href=b>Two</a></div><div>" + "long text of an article " * 8 + "</div>"
            "<div class='cookie-notice'>" + "we store cookies on your machine " * 6 + "</div>",
            ("long text of an article " * 8).strip(),
        ),
        (
            "<html class='no-sidebar'><body class='single has-sidebar'><div class='site with-header'><nav>Home</nav>"
            "<article><h1>Title</h1><p>" + "long text of an article " * 8 + "</p></article>"
            "<div class='sidebar'><article>A teaser</article></div></div></body></html>",
            "Title\n" + ("long text of an article " * 8).strip(),
        ),
        (
            "<body class='has-sidebar'><div>" + "long text of an article " * 8 + "</div><div class='related'><article>"
            + "teaser of another page " * 3 + "</article></div></body>",
            ("long text of an article " * 8).strip(),
        ),
    ],
)
def test_main_text_of_a_page(spark, page, text):
    pages = spark.createDataFrame([(1, "u", page, 5), (None, None, page, None)], "page_id long, url string, html string, text long")
    assert [(r.text, r.n_chars) for r in html_text.extract_texts(pages).collect()] == [(text, len(text))] * 2


ARTICLE = "long text of an article " * 8


@pytest.mark.parametrize(
    ("body", "text"),
    [
        ("<div class='wrap with-sidebar'><h1>Head</h1><p>{0}<p>{0}</div>", "Head\n{0}\n{0}"),
        ("<div class='layout sidebar-left'><div class='widget'><p>{0}<p>{0}</div></div><footer>Nobody</footer>", "{0}\n{0}"),
        ("<div class='post category-social'>{0}</div>", "{0}"),
        ("<article class='social-policy'>{0}</article>", "{0}"),
        ("<article><header class='entry-header'><h1>Headline</h1></header>{0}</article>", "Headline\n{0}"),
        ("<div class='post-header'><h1><a href=/>Headline</a></h1></div><div class=post>{0}</div>", "Headline\n{0}"),
        ("<article><p>{0}<p><a href=/x>Read another story of ours</a><p>See <a href=/y>this</a> one.</article>", "{0}\nSee this one."),
        ("<aside>Subscribe to our newsletter today</aside><article>{0}</article>", "{0}"),
        ("<form id=page><div>{0}</div></form>", "{0}"),
        ("<div>{0}</div><div id=comments><p>{0}{0}{0}</div>", "{0}"),
        ("<article>{0}</article><div class='widget'><p>{0}{0}{0}</div>", "{0}"),
    ],
)
def test_names_of_elements_are_only_hints(body, text):
    rows = [tuple(map(float, line.split())) for line in html_text.LABELLED_BLOCKS.strip().splitlines()]
    page = f"<body><nav><a href=/>Home</a></nav>{body.format(ARTICLE)}</body>"
    assert html_text.main_text(page, html_text.learn_tree(rows)) == text.format(ARTICLE.strip())


def test_quality_model_on_held_out_documents(spark, small):
    docs, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.where("quality is not null")
    scores = quality_model.score_documents(docs, labels.where("doc_id % 3 > 0"))
    held = scores.join(labels.where("doc_id % 3 = 0"), "doc_id").select("kept", "quality").collect()
    assert sum(r.kept == (r.quality == 1) for r in held) >= 0.85 * len(held) > 0


def test_quality_model_on_odd_rows(spark):
    docs = _documents(spark, ODD_TEXTS)
    none = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    rows = quality_model.score_documents(docs, none).collect()
    assert len(rows) == len(ODD_TEXTS) + 2 and all(0 < r.score < 1 for r in rows)
    assert quality_model.score_documents(_documents(spark, []), none).count() == 0
