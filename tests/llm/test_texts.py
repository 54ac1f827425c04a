import os
import random
import re

import brute
import pytest
from pyspark.sql import functions as F

from feedpulse.llm.decontamination import find_items, remove_contaminated
from feedpulse.llm.hosts import judge_pages, longest_rule
from feedpulse.llm.main_text import extract_main_text, extract_pages
from feedpulse.llm.mixing import mix_sources, source_targets
from feedpulse.llm.quality import clean_documents, judge
from feedpulse.llm.secret_scan import find_secrets, window_entropy
from feedpulse.llm.tokens import VOCABULARY_FILE, count_tokens, load_merger


def test_token_counts_match_the_library(documents):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    library, merger = tokenizers.Tokenizer.from_file(path), load_merger(path)
    rng = random.Random(5)
    pieces = ["a", "B", "'s", "LL", "Σ", "é", "é", " ", "\n", "12", "!!", "<|endoftext|>", "漢字", "🎉", "the ", "ing", "İ"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 15))) for _ in range(500)] + ["ab" * 20000, "a" * 3001]
    assert [merger.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    found = {r["doc_id"]: tuple(r)[1:] for r in count_tokens(documents([(1, None), (2, "é e")]), path).collect()}
    assert found == {1: (0, 0, False), 2: (4, 2, False)}


def test_quality_counts_and_verdicts(spark, documents):
    rng = random.Random(6)
    prose = "\n".join(" ".join(rng.choices([f"word{i}" for i in range(60)], k=30)) + "." for _ in range(4))
    rows = [
        (1, prose),
        (2, prose.replace(" ", "*** ")),
        (3, "same words here " * 40),
        (4, None),
        (5, ""),
        (6, prose + "\nHome | News | Sport | About\n" + prose.split("\n")[0]),
    ]
    found = {r["doc_id"]: r["q"] for r in documents(rows).select("doc_id", judge(F.col("text")).alias("q")).collect()}
    for doc_id, text in rows:
        words = brute.WORD.findall(text or "")
        q = found[doc_id]
        assert (q["n_words"], q["word_chars"]) == (len(words), sum(map(len, words)))
        assert q["n_repeat_words"] == brute.repeated_words(words)
    assert {d for d, q in found.items() if q["kept"]} == {1, 6}
    assert (found[6]["n_dup_lines"], found[2]["n_symbols"]) == (1, rows[1][1].count("*"))
    clean = {r["doc_id"]: r["text"] for r in clean_documents(documents(rows)).collect()}
    assert clean[1] == prose and "Sport" not in clean[6]


def test_secrets(spark):
    # All credentials here are made up for the test.
    key = "k9Xv2QpL7mZr4TbN8sWd1HfY"
    texts = [
        "Password = hunter22 token:abc",
        f"id AKIA{'Z' * 16} and {'0a1b2c3d' * 3}",
        f"see {key} but not 123e4567-e89b-12d3-a456-426614174000",
        None,
        "plain",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r["i"]: [tuple(s) for s in r["s"]] for r in frame.select("i", find_secrets(F.col("text")).alias("s")).collect()}
    assert found[0] == [(0, "assign", 19)]
    assert found[1] == [(3, "access", 23), (28, "hex", 52)]
    assert found[2] == [(4, "entropy", 4 + len(key))]
    assert found[3] == found[4] == []
    entropy = spark.sql("select 'aaaabbbbccccddddabcdefghijklmnopqrst' s").select(window_entropy(F.col("s"), 16)).first()[0]
    assert entropy == pytest.approx(4.0)


def test_longest_rule_wins(spark):
    rules = {"org/": "allow", "example.org/es/": "block"}
    urls = [("a.example.org", "/es/1"), ("a.example.org", "/en"), ("borg", "/"), ("example.org", "")]
    frame = spark.createDataFrame(urls, "host string, path string")
    found = [r[0] for r in frame.select(longest_rule(F.col("host"), F.col("path"), rules)).collect()]
    assert found == ["example.org/es/", "org/", None, None]


def test_hosts_with_bad_outcomes_are_blocked(spark):
    urls = [f"https://{host}.test/{i}" for host in ("good", "bad", "new") for i in range(30)] + [None, "no scheme"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = [("good.test", True)] * 40 + [("bad.test", False)] * 40
    outcomes = spark.createDataFrame(labelled, "host string, good boolean")
    found = judge_pages(pages, {"other/": "block"}, outcomes)
    verdicts = {(r["host"], r["verdict"]) for r in found.select("host", "verdict").distinct().collect()}
    assert verdicts == {("good.test", "allow"), ("bad.test", "block"), ("new.test", "allow"), ("", "allow")}
    assert found.count() == len(urls)


def test_main_text(spark):
    page = """<html><head><title>T</title></head><body class="has-sidebar"><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies, as you know.</div><article><h1>A &amp; B</h1><p>First, a line.<p>Second
    one;&nbsp;here<br>goes on.<div class="comments"><p>Nice text, thank you.</p></div></article>
    <aside>More, and more.</aside><form>Your name, please.</form><script>x = "<p>no</p>"</script><footer>End.</footer>"""
    assert extract_main_text(page) == "A & B\nFirst, a line.\nSecond one; here goes on."
    assert extract_main_text(None) == extract_main_text("<p> </p>") == ""
    rows = [(1, "u", page), (2, None, None)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [len(r["text"]) for r in extract_pages(frame).orderBy("page_id").collect()] == [46, 0]


def test_main_text_without_an_article_element():
    text = "A sentence, and another one. It goes on; it ends."
    page = f"<body><div><a href=a>One</a> <a href=b>Two</a></div><div><h2>Title</h2><p>{text}</p><p>{text}</p></div></body>"
    assert extract_main_text(page) == f"Title\n{text}\n{text}"


def test_main_text_outside_a_small_article_element():
    text = "A sentence, and another one. It goes on; it ends."
    card = "<article><h3>Related story</h3><p>Read this, too.</p></article>"
    story = f"<h1>Title</h1><p>{text}</p><p>{text}</p><p>{text}</p>"
    wanted = "\n".join(["Title", text, text, text])
    for page in (f"<div>{story}</div>{card}", f"{card}<div><div>{story}</div></div>", f"<main><div>{story}</div>{card}</main>"):
        assert extract_main_text(f"<html><body>{page}</body></html>") == wanted


def test_main_text_keeps_every_piece_of_the_article():
    text = "A sentence, and another one. It goes on; it ends. " * 4
    pieces = f"""<h2>Cake</h2><p>{text}</p><ul id="needed"><li>Two eggs</li><li><a href=m>Milk</a></li></ul><p>{text}</p>
    <table><tr><th>Size</th><td>Small</td></tr></table><blockquote>So good</blockquote>"""
    short = "<section id=end class=last><h3>Tips</h3><p>Serve cold</p></section><div id=note>Keeps a week</div>"
    wanted = ["Cake", text.strip(), "Two eggs", "Milk", text.strip(), "Size", "Small", "So good", "Tips", "Serve cold", "Keeps a week"]
    links = "<div><a href=a>One</a> <a href=b>Two</a></div>"
    for page in (
        f"{links}<div>{pieces}{short}</div>{links}",
        f"{links}<div><div id=start>{pieces}</div>{short}</div>{links}",
        f"{links}{pieces}{short}",
    ):
        assert extract_main_text(f"<html><body>{page}</body></html>").split("\n") == wanted


def test_main_text_in_elements_named_after_other_parts():
    text = "A sentence, and another one. It goes on; it ends. " * 6
    left_out = '<div class="page-sidebar">Also read, here.</div><div id=comments><p>Nice text, thank you.</p></div>'
    for opening in (
        '<article class="post category-social">',
        '<div class="elementor-widget elementor-widget-theme-post-content">',
        '<div class="content-with-sidebar">',
        '<div class="site-content sidebar-right">',
        '<div class="sidebar-right">',
        '<div class="single comments-open">',
    ):
        closing = f"</{opening[1:].split()[0]}>"
        story = f"<h2 id=social-life>Life</h2><p>{text}</p>"
        page = f"<html><body>{opening}{story}{left_out}{closing}<div class=ad>Buy, now.</div></body></html>"
        assert extract_main_text(page) == f"Life\n{text.strip()}", opening


def test_main_text_is_not_the_longer_comments():
    comments = "<p>Nice text, thank you. I read it, twice.</p>" * 20
    page = f"<body><div><h1>Title</h1><p>A short text, but whole.</p></div><div class=comments-area>{comments}</div></body>"
    assert extract_main_text(page) == "Title\nA short text, but whole."


def test_mix_meets_its_targets(documents):
    rows = [(i, "w " * (i % 9), s) for i, s in enumerate(["a", "b", "c", None] * 30)] + [(500, None, "a"), (500, None, "a")]
    found = mix_sources(documents(rows), ranges=4).collect()
    assert len(found) == len(rows) and sorted(found) == sorted(mix_sources(documents(rows), ranges=4).collect())
    for source in ("a", "b", "c", None):
        own = [r for r in found if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=1)
        assert all(0 <= r["taken"] <= 2 * r["size"] for r in own)


def test_targets_share_out_what_full_sources_leave():
    targets = source_targets({"a": 10, "b": 1000, None: 1000}, weights=(3, 1, 2))
    assert targets == {"a": 20, "b": pytest.approx(2995 / 3), None: pytest.approx(2995 * 2 / 3)}


def test_benchmark_items_are_found_in_long_documents(spark, documents):
    rng = random.Random(7)
    words = [f"t{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(5, 70)))) for i in range(40)] + [(98, None), (99, "two words")]
    rows = [(i, " ".join(rng.choices(words, k=4000)) + f" {items[i][1].upper()} " + " ".join(rng.choices(words, k=rng.randint(0, 900)))) for i in range(0, 40, 2)]
    rows += [(100, None), (101, "two words"), (102, " ".join(rng.choices(words, k=500)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_items(documents(rows), benchmark).collect()}
    assert found == {(i, i) for i in range(0, 40, 2)} | {(101, 99)}
    assert {r["doc_id"] for r in remove_contaminated(documents(rows), benchmark).collect()} == {100, 102}


def test_no_benchmark_items(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_items(documents([(1, "some text")]), none).collect() == []


def test_word_pattern_is_the_one_of_the_brute_force_versions():
    from feedpulse.llm.words import WORD

    assert re.compile(WORD).pattern == brute.WORD.pattern


def test_short_benchmark_items_match_as_they_stand(spark, documents):
    rows = [(1, "what is  The Capital of peru today"), (2, "the capital is not of peru"), (3, "Capital of"), (4, None), (5, "x " * 50_000 + "the capital of peru")]
    items = [(1, "The capital of Peru"), (2, "capital"), (3, ""), (4, None), (5, "of capital")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["containment"]) for r in find_items(documents(rows), benchmark).collect()}
    assert found == {(i, 1, 1.0) for i in (1, 5)} | {(i, 2, 1.0) for i in (1, 2, 3, 5)}


@pytest.mark.parametrize(
    "notice",
    ["Accept all cookies", "Tous droits réservés.", "Alle Rechte vorbehalten", "POLÍTICA DE PRIVACIDAD", "Conditions d’utilisation", "Nutzungsbedingungen", "Aviso legal"],
)
def test_notices_go_in_every_language(documents, notice):
    prose = "\n".join(" ".join(f"word{i}x{k}" for k in range(9)) + "." for i in range(12))
    frame = documents([(1, f"{prose}\n{notice}")]).selectExpr("*", "1 AS document", "2 AS judged")
    row = clean_documents(frame).first()
    assert (row["text"], row["n_chars"], row["document"], row["judged"]) == (prose, len(prose), 1, 2)
