"""Token counts, page texts and text statistics, against libraries and plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from binforge.llm.html_text import extract_text, main_text
from binforge.llm.text_stats import COUNTS, measure, text_stats
from binforge.llm.token_counts import longest_prefix_within, prefix_counter, prefix_token_counts, token_counts, tokens_of_prefix

PIECES = st.sampled_from(["the", " ", "  ", "\n", "'re", "'", "Hello", "é", "漢字", "12", "...", "<|endoftext|>", "<|end", " ", "\x1c", "ation"])


@settings(max_examples=150, deadline=None)
@given(parts=st.lists(PIECES, max_size=9))
def test_counts_at_every_prefix_equal_encoding_it(parts):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    counter = prefix_counter(os.path.join(folder, "byte_bpe_50k.json"))
    text = "".join(parts)
    expected = [len(counter.tokenizer.encode(text[: i + 1], add_special_tokens=False).ids) for i in range(len(text))]
    assert counter.counts(text).tolist() == expected


def test_token_counts_and_questions_about_prefixes(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    docs = documents([(1, "Hello there, world"), (2, None), (3, ""), (None, "é" * 40), (3, "x " * 600)])
    rows = {(r.doc_id, r.n_bytes, r.over_limit) for r in token_counts(docs, path).collect()}
    assert rows == {(1, 18, False), (2, 0, False), (3, 0, False), (None, 80, False), (3, 1200, True)}
    counts = prefix_token_counts(docs.where("doc_id < 3"), path)
    asked = counts.select("doc_id", tokens_of_prefix(5).alias("cut"), longest_prefix_within(2).alias("chars")).collect()
    assert {tuple(row) for row in asked} == {(1, 1, 11), (2, 0, 0)}
    assert token_counts(docs.limit(0), path).count() == 0


PAGE = """<!doctype html><html><head><title>T</title><script>if (a < b) x = "</p>";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href="/a">Home</a></ul></nav>
<div class="cookie-notice">We use cookies on this site and they are good for you, as you will see.</div>
<article><header><h1>A &lt;small&gt; title</h1></header>
<p>This is the   first paragraph of the article, and it is
long enough to be clear by itself &amp; in all of its words.<br>Next line
<p><b>Short one.</b>
<ul><li><a href="/x">Related link one</a></li></ul>
<div class="share">Share this with all of your friends</div>
<pre>q | w | e</pre></article>
<div id="comments"><p>I am a reader and this is what I have to say about the article that you wrote.</p></div>
<form>Search <input name=q></form><footer>&copy; 2020</footer></body></html>"""


def test_page_text_without_its_surroundings():
    assert main_text(PAGE).split("\n") == [
        "A <small> title",
        "This is the first paragraph of the article, and it is long enough to be clear by itself & in all of its words. Next line",
        "Short one.",
        "q | w | e",
    ]


def test_page_without_an_article_element():
    body = "It was the best of times, and it was the worst of times, as they said to him in the town that he came from. " * 3
    page = f"<body><div>Menu</div><div><a href=/>One</a> <a href=/>Two</a></div><p>{body}</p><p>Yes.</p><p>{body}</p><div><a href=x>Next</a></div>"
    assert main_text(page).split("\n")[-3:] == [body.strip(), "Yes.", body.strip()]
    assert "Next" not in main_text(page) and "One" not in main_text(page)


LONG_TEXT = "It was the best of times, and it was the worst of times, as they said to him in the town that he came from. " * 3


@pytest.mark.parametrize(
    "page",
    [
        "<html class='no-sidebar'><body class='has-sidebar'><p>{}</p><p>Yes.</p></body></html>",
        "<article class='category-social-media'><p>{}</p><p>Yes.</p></article>",
        "<div class='with-comments'><aside><main><p>{}</p><p>Yes.</p></main></aside></div>",
        "<form id=page><div><p>{}</p><p>Yes.</p></div></form>",
        "<div class=ad><html><body><p>{}</p><p>Yes.</p></body></html>",
        "<article><h1></h1></article><div class='notice share'><p>{}</p><p>Yes.</p></div>",
    ],
)
def test_wrappers_named_like_side_parts_keep_their_text(page):
    assert main_text(page.format(LONG_TEXT)).split("\n") == [LONG_TEXT.strip(), "Yes."]


def test_short_paragraphs_in_a_wrapper_named_like_a_side_part():
    lines = ["It was the best of times, and it was the worst of times, as they said to him."] * 4
    page = "<div class='has-sidebar'>" + "".join(f"<p>{line}</p>" for line in lines) + "</div><div class='share'>Share this with all of your friends</div>"
    assert main_text(page).split("\n") == lines


@pytest.mark.parametrize(
    "text",
    [
        "Он вышел из дома, когда было ещё темно, и пошёл по дороге к реке, которая была не так далеко от города. " * 3,
        "Wyszedł z domu, gdy było jeszcze ciemno, i poszedł drogą do rzeki, która nie była tak daleko od miasta. " * 3,
        "天还没亮他就出了门，沿着大路向河边走去，那条河离城里并不远。路上没有别的人，只有风吹过田野的声音。他走得很慢，一边走一边想着昨天的事情，直到太阳升起。",
        "เขาออกจากบ้านตั้งแต่ฟ้ายังไม่สาง แล้วเดินไปตามถนนสู่แม่น้ำซึ่งอยู่ไม่ไกลจากเมือง " * 4,
    ],
)
def test_texts_in_other_languages_without_an_article_element(text):
    page = f"<div><a href=/>{text}</a></div><div>{text}</div><div>1999</div><div>{text}</div><footer>{text}</footer>"
    assert main_text(page).split("\n") == [text.strip(), "1999", text.strip()]


def test_long_code_and_word_lists_outside_an_article_element():
    code, words = "x = f(y); " * 30, "cheap blue shoes " * 20
    page = f"<p>{LONG_TEXT}</p><div>{code}</div><p>{LONG_TEXT}</p><pre>{code}</pre><div>{words}</div>"
    assert main_text(page).split("\n") == [LONG_TEXT.strip(), code.strip(), LONG_TEXT.strip(), code.strip()]


@pytest.mark.parametrize("html", ["", "   ", "<", "<p", "<article>", "</div></p>", "<!-- open", "<script>never closed", "&", "<a b='"])
def test_broken_pages_have_no_text_or_their_own(html):
    assert isinstance(main_text(html), str)


def test_pages_keep_one_row_each(spark):
    rows = [(1, "u", "<article><p>Text &eacute;</p></article>", "x"), (2, None, None, "y"), (2, "v", "", "z"), (None, "w", "<nav>menu</nav>", "t")]
    got = extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string"))
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(
        map(str, [(1, "u", "Text é", 6), (2, None, "", 0), (2, "v", "", 0), (None, "w", "", 0)])
    )


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@settings(max_examples=150, deadline=None)
@given(text=st.text(st.sampled_from("ab é#|\n\t\x0b"), max_size=90))
def test_counts_by_definition(text):
    assert measure(text.encode())[: len(COUNTS)] == plain_counts(text)


def test_counts_of_long_repeats(documents):
    text = "a b c d e f g h i j " * 500 + "once\nonce"
    (row,) = documents([(1, text)]).select(text_stats(documents([]).sparkSession).alias("s")).select("s.*").collect()
    assert tuple(row)[: len(COUNTS)] == plain_counts(text)


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><meta charset=utf-8><body><article><p>{}</p></article>",
        "<head><title>T</title><p>{}</p>",
        "<svg/><article><p>{}</p></article>",
        "<svg><svg><path/></svg><text>Logo</text></svg><article><p>{}</p></article>",
        "<div><button>Menu</div><article><p>{}</p></article><form><button>Send</button></form>",
        "<body><select><option>One<main><p>{}</p></main>",
        "<noscript>Turn it on</noscript><template><p>Row</p></template><div><p>{}</p></div>",
    ],
)
def test_elements_without_text_end_where_they_should(page):
    text = main_text(page.format(LONG_TEXT)).split("\n")
    assert text[-1] == LONG_TEXT.strip()
    assert not {"T", "Logo", "Send", "Turn it on", "Row"} & set(text)


def test_formulas_and_buttons_inside_a_line():
    page = "<article><p>It is <math><mi>x</mi><mo>=</mo><mn>2</mn></math> as<button>Copy</button> we know.</p></article>"
    assert main_text(page) == "It is x=2 as we know."


SIDE_TEXT = "I am one of those who have read this, and it is not what I had for a text of the kind that they had in the past. " * 5


@pytest.mark.parametrize("part", ["div class=comments", "div id=cookie-notice", "div class='page-sidebar'", "section class=advert", "form", "aside", "nav"])
@pytest.mark.parametrize(
    "page",
    [
        "<article><h1>Head</h1><p>{text}</p></article><{part}><p>{side}</p></{end}>",
        "<{part}><p>{side}</p></{end}><article><h1>Head</h1><p>{text}</p></article>",
        "<article><h1>Head</h1><p>{text}</p><{part}><p>{side}</p><p>{side}</p></{end}></article>",
        "<div class=has-sidebar><h1>Head</h1><p>{text}</p><{part}><p>{side}</p></{end}></div>",
        "<form><h1>Head</h1><p>{text}</p><div><{part}><div>{side}</div></{end}></div></form>",
    ],
)
def test_long_side_parts_beside_and_inside_a_text(page, part):
    if page.startswith("<form>") and part == "form":
        pytest.skip("forms cannot be nested")
    html = page.format(part=part, end=part.split()[0], text=LONG_TEXT, side=SIDE_TEXT)
    assert main_text(html).split("\n") == ["Head", LONG_TEXT.strip()]


def test_long_comments_beside_a_short_article():
    short = "It was the best of times, and it was the worst of times, as they said to him in the town."
    assert main_text(f"<article><p>{short}</p></article><div class=comments><p>{SIDE_TEXT}</p></div>") == short


def test_text_shared_by_parts_with_doubtful_names():
    parts = [f"{LONG_TEXT}{i}" for i in range(4)]
    page = "".join(f"<div class='share-column'><p>{part}</p></div>" for part in parts)
    assert main_text(page + "<div class=share>Share</div>").split("\n") == parts
