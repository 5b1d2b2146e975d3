"""Main text of pages and roles of chats on made-up pages and transcripts."""

import re

from candlestream.llm import chat_roles, html_text
from candlestream.llm.sample_pages import SAMPLE_PAGES

# Made up for the test.
PAGE = """<html><head><title>No</title><style>p{}</style><script>var t="</p><p>no</p>";</script></head><body>
<header><a href="/">Site</a><p>A line about the site that nobody reads twice</p></header><nav><a href="/a">A menu</a></nav>
<!-- <p>hidden</p> --><div class="cookie-banner"><p>We store cookies to know you better the next time you come.</p></div>
<article><h1>Head &amp; shoulders</h1><p>First   <b>bold</b>ly<br>said &lt;here&gt;.<p>Short.</p><aside><p>An aside with a number
of words in it</p></aside><p>The last one, with a <a href="/x">link</a> among many other words.</p></article>
<div id="comments"><article><p>I think this is the best article that I have read for years.</p></article></div>
<footer><p>All rights are reserved by the owners of this page.</p></footer></body></html>"""
TEXT = "Head & shoulders\n\nFirst boldly said <here>.\n\nShort.\n\nThe last one, with a link among many other words."


def test_page_text_without_furniture(spark):
    odd = [None, "", "<p", "<script>only()", "no markup at all, just a line of several plain words", PAGE, PAGE]
    rows = spark.createDataFrame([(i, x, "m") for i, x in enumerate(odd)], "page_id int, html string, text string")
    found = html_text.with_main_text(rows).select("page_id", "main.*").toPandas().sort_values("page_id")
    assert found.text.tolist() == ["", "", "", "", odd[4], TEXT, TEXT]
    assert found.n_chars.tolist() == [len(x) for x in found.text]


def test_icons_and_formulas_do_not_hide_text():
    def blocks(html):
        return [b.text for b in html_text.text_blocks_of(html)]

    # Made up for the test.
    assert blocks('<p>One <svg class="i"/>two</p><p>three</p><svg><path d=""/><text>no</text></svg>') == ["One two", "three"]
    assert blocks("<p>An <button>open one</p><p>and more</p>") == ["An open one", "and more"]
    assert blocks("<p>If <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='t'>x=2"
                  "</annotation></semantics></math> then</p>") == ["If x=2 then"]
    assert blocks("<p>a<object>b<object>c</object>d</object>e<svg-icon></svg-icon></p><p>f</p>") == ["ae", "f"]
    assert blocks("<script src='a.js'/><p>kept</p><script>var no") == ["kept"]


def test_tree_learns_its_table():
    rows, kept = html_text.labelled_blocks(SAMPLE_PAGES)
    tree = html_text.grown(rows, kept)
    assert [html_text.is_text(tree, row) for row in rows.tolist()] == kept.tolist()


def test_roles_from_markers_names_and_order(spark):
    # Made up for the test.
    taught = []
    for a, b in (("User: ", "Assistant: "), ("Ann: ", "Helper: "), ("Human: ", "AI: ")):
        text = f"{a}how are you?\n{b}fine\nand you?\n{a}well\n\n{b}good"
        taught.append((text, ["user", "assistant", "assistant", "user", "assistant"], [True, True, False, True, True]))
    labelled = spark.createDataFrame(taught * 20 + [("User: x", ["user"] * 2, [True])],
                                     "text string, roles array<string>, firsts array<boolean>")
    model = chat_roles.fit_roles(labelled)
    asked = [(1, "Q: why?\nA: because\nof that\nQ: ok"), (2, "Zoe: hi there?\nSam: hello\nZoe: bye"), (3, None), (4, " \n")]
    frame = spark.createDataFrame(asked, "conv_id int, text string")
    found = {r.conv_id: r.chat for r in chat_roles.with_turns(frame, model).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "why?"), ("assistant", "because\nof that"), ("user", "ok")]
    assert [t.role for t in found[2].turns] == ["user", "assistant", "user"]
    assert found[3].turns == [] and found[4].rendered == ""
    assert found[1].rendered.startswith("<|user|>\nwhy?\n<|end|>\n<|assistant|>\nbecause")


def test_lines_with_a_colon_inside_a_turn_stay_whole(spark):
    # Made up for the test.
    text = "User: how?\nAssistant: so\nand so\nand on\nand on\nUser: ok"
    roles = ["user", *["assistant"] * 4, "user"]
    labelled = spark.createDataFrame([(text, roles, [True, True, False, False, False, True])] * 20,
                                     "text string, roles array<string>, firsts array<boolean>")
    model = chat_roles.fit_roles(labelled)
    answer = "so\nIngredients:\nrice\n\nWarning: do not mix these"
    assert chat_roles.turns_of(f"User: how?\nAssistant: {answer}\nUser: ok", model) == [
        ("user", "how?"), ("assistant", answer), ("user", "ok")]
    inside = chat_roles.STATES.index(("assistant", False))
    sure = model._replace(features=[x * 0 for x in model.features], start=model.start * 0, change=model.change * 0 - 99)
    sure.change[:, inside] = 0
    assert chat_roles.turns_of("Ann: hi\nNote: stay", sure)[0][1] == "hi\nNote: stay"


def test_plain_notices_go_and_linked_paragraphs_stay():
    # Made up for the test: furniture whose names say nothing, and article blocks that look like furniture.
    tree = html_text.grown(*html_text.labelled_blocks(html_text.SAMPLE_PAGES))
    page = ("<body><div class='x1'>We use cookies to make this site better for all our readers.</div><article><h1>Roads</h1>"
            "<p>The committee met on Monday and talked for a long time about roads.</p>"
            "<p><a href='r'>Read the full report of the committee</a></p>"
            "<div class='related-work'>Earlier studies of roads came to other results in the north.</div>"
            "<ul><li><a href='1'>Part one</a><li>Part two</ul><div class='related-posts'><a href='2'>More roads</a></div>"
            "</article><div class='x2'>Copyright 2024 by the paper, all rights reserved.</div></body>")
    assert html_text.main_text(page, tree).split("\n\n") == [
        "Roads", "The committee met on Monday and talked for a long time about roads.",
        "Read the full report of the committee", "Earlier studies of roads came to other results in the north.",
        "Part one", "Part two"]
    used = repr(tree).replace("np.float64", "")
    assert re.search(r"\((0|2|4), ", used)  # a number of words decides somewhere
