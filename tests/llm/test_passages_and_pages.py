"""Benchmark passages, page texts and URL verdicts on small rows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from runlens.llm import decontaminate, pages, urls

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_copied_phrases_match_brute_force(spark, unique_odd):
    copied = unique_odd.where("doc_id = 9")
    unnamed = copied.withColumn("doc_id", F.lit(None).cast("bigint"))
    docs = unique_odd.unionByName(copied).unionByName(unnamed).unionByName(unnamed)
    texts = {r.doc_id: r.text for r in docs.collect()}
    whole = words_of(texts[9])
    items = [
        ("i1", " ".join(whole[20:45])), ("i10", "Two, WORDS!"), ("i2", "one"), ("i3", None), ("i4", "..."), ("i1", "one"),
        ("i5", " ".join(whole[30:39]) + " unseen"), ("i6", " ".join(whole[100:110])), ("i7", "a b a b a b a b a b"),
    ]
    phrases = {
        (i, tuple(w[k : k + 10])) for i, t in items for w in [words_of(t)] if w for k in range(max(1, len(w) - 9))
    }
    got = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        words = words_of(texts[row.doc_id])
        hit, found = set(), set()
        for item, phrase in phrases:
            for k in range(len(words) - len(phrase) + 1):
                if tuple(words[k : k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found.add(item)
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(found))


def test_contaminated_documents_go_and_odd_ones_stay(spark, odd, no_docs):
    items = spark.createDataFrame([("i", "Two words"), (None, "one"), ("e", None)], "item_id string, text string")
    kept = decontaminate.keep_clean(odd, items)
    assert kept.columns == odd.columns and {3, 4}.isdisjoint(r.doc_id for r in kept.collect())
    assert kept.count() == odd.count() - 2
    assert decontaminate.keep_clean(no_docs, items).count() == 0
    assert decontaminate.keep_clean(odd, items.limit(0)).count() == odd.count()
    assert decontaminate.contamination(odd, items).count() == odd.count()


def test_words_close_together_in_any_order(spark):
    docs = spark.createDataFrame(
        [(1, "green apples grow in old gardens"), (2, "old gardens where green apples grow in"), (3, "green " + "x " * 60 + "apples grow in old gardens")],
        "doc_id bigint, text string",
    )
    items = spark.createDataFrame([("i", "green apples grow in old gardens")], "item_id string, text string")
    assert {r.doc_id for r in decontaminate.near_matches(items, docs).collect()} == {1, 2}


STORY = "The river rose for three days before anyone in the village thought of moving the boats to higher ground."


def test_article_without_the_rest_of_the_page():
    page = f"""<!doctype html><html><head><title>T</title><style>p {{}}</style></head><body>
      <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
      <div class="cookie-notice"><p>We use cookies on this site and you agree to that by reading on, as all others do here.</p></div>
      <article><h2>A &amp; B</h2><p>{STORY}</p><p>Short.</p><p>{STORY}<br>Next &#8211; line</p></article>
      <section class="comments"><p>{STORY}</p></section><aside><p>{STORY}</p></aside>
      <script>var a = "<p>{STORY}</p>";</script><footer><p>{STORY}</p></footer></body></html>"""
    assert pages.main_text(page) == f"A & B\n\n{STORY}\n\nShort.\n\n{STORY} Next – line"


def test_marked_article_of_short_blocks_stays_whole():
    verses = [f"Verse {i} is a short one." for i in range(12)]
    page = "<body><nav><p>Menu</p></nav><article>" + "".join(f"<p>{v}</p>" for v in verses) + "</article><p>Imprint</p></body>"
    assert pages.main_text(page) == "\n\n".join(verses)


def test_wrappers_around_the_page_are_not_left_out():
    rest = f'<div class="site-footer"><p>{STORY}</p></div><div id="comments"><p>{STORY}</p></div>'
    text = f"<p>{STORY}</p>" * 4
    for wrapper in ('div class="content has-sidebar"', 'div id="page" class="no-comments"', 'div class="widget"', "form"):
        for article in (f"<article>{text}</article>", f"<div>{text}</div>"):
            page = f"<body><{wrapper}>{article}{rest}</{wrapper.split()[0]}></body>"
            assert pages.main_text(page) == "\n\n".join([STORY] * 4)


def test_comments_and_related_articles_are_left_out_wherever_they_stand():
    # Made-up comments and cards for the test, longer than the article itself.
    comment = f"<li><article class='comment-body'><p>{STORY} I agree.</p></article></li>"
    comments = f"<ol class='comment-list'>{comment * 5}</ol>"
    cards = f"<div class='related-posts'>{'<article><h3>Another story</h3><p>Read on.</p></article>' * 4}</div>"
    for page in (f"<article><p>{STORY}</p><section id='comments'>{comments}</section></article>{cards}",
                 f"<main><article><p>{STORY}</p></article>{cards}{comments}</main>",
                 f"<div class='post'><p>{STORY}</p></div>{comments}"):
        assert pages.main_text(f"<html><body class='comments'>{page}</body></html>") == STORY


def test_text_of_a_page_without_article_runs_from_surge_to_dive():
    links = "<ul>" + '<li><a href="/">Another page</a></li>' * 5 + "</ul>"
    page = f"""<body><div>{links}</div><div><h1><a href="/1">Title</a></h1><p>By A. B.</p><p>{STORY}</p></div>
      <div><p>One.</p><p>Two.</p><p>Three.</p><p>Four.</p><p>Five.</p></div>
      <div><p>{STORY}</p><p>The end.</p>{links}<p>Imprint and terms</p></div><div><p>All rights reserved</p></div></body>"""
    between = ["One.", "Two.", "Three.", "Four.", "Five."]
    assert pages.main_text(page).split("\n\n") == ["Title", "By A. B.", STORY, *between, STORY, "The end."]


def test_lists_of_links_and_short_articles_beside_a_long_one_go():
    # Made-up teasers for the test.
    links = "<ul>" + '<li><a href="/">Another page</a></li>' * 4 + "</ul>"
    teasers = "<article><h3>Boats</h3><p>Read on.</p></article>" * 3
    article = f"<article><h1>River</h1><p>{STORY}</p>{links}<p>More.</p><p>{STORY}</p><p><a href='/2'>Source</a></p></article>"
    assert pages.main_text(f"<body>{article}{teasers}</body>").split("\n\n") == ["River", STORY, "More.", STORY, "Source"]


def test_short_texts_are_kept():
    links = "<ul>" + '<li><a href="/">Another page</a></li>' * 4 + "</ul>"
    assert pages.main_text(f"<body><div>{links}</div><div><h1>Closed</h1><p>Back on Monday.</p></div></body>") == "Closed\n\nBack on Monday."
    assert pages.main_text("<article><a href='/'>All of it</a></article>") == "All of it"
    assert pages.main_text(f"<body>{links}</body>") == ""


def test_odd_pages(spark):
    html = [None, "", "<", "<p", "<!-- open", "</p></div>", "<div " * 2000, "<p>" + STORY * 20, "<b>" * 3000 + "x", "plain " * 100]
    rows = spark.createDataFrame([(h,) for h in html], "html string")
    got = {r.html: r.text for r in rows.select("html", pages.extract_text("html").alias("text")).collect()}
    assert got[None] == got[""] == got["<!-- open"] == "" and got["<p>" + STORY * 20] == STORY * 20
    assert got["plain " * 100] == ("plain " * 100).strip()


def test_url_parts_and_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    cases = {
        "http://A.Example.COM/en/X?q=://b": ("a.example.com", "/en/X", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://example.com/de#x": ("example.com", "/de", "com/", "allow"),
        "https://example.com": ("example.com", "", None, None),
        "http://notexample.com/en/?a": ("notexample.com", "/en/", "com/", "allow"),
        "http://h?x/y": ("h", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    model = urls.fit_urls(urls.labelled_urls(spark))
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id bigint, url string, host string")
    for row in urls.judge_urls(rows, rules, model).collect():
        host, path, rule, verdict = list(cases.values())[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")


def test_classifier_judges_hosts_that_it_was_not_trained_on(spark):
    model = urls.fit_urls(urls.labelled_urls(spark))
    unwanted = ["https://casino.org/", "http://casino-royal.com/en/5", "https://freeporn.org/adult"]
    ordinary = ["https://history-museum.org/visit", "http://www.schoolbooks.net/", "https://travel-journal.org/music"]
    rows = spark.createDataFrame(list(enumerate(unwanted + ordinary)), "page_id bigint, url string")
    got = [r.verdict for r in urls.judge_urls(rows, {}, model).orderBy("page_id").collect()]
    assert got == ["block"] * 3 + ["allow"] * 3
