"""Pages, conversations and vectors against direct versions, on small made-up rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalmill.llm import chat_format, html_text, vector_search

PARAGRAPH = "The fence was old and the dog that lived behind it had never been over it in all of its long and quiet life."


@pytest.mark.parametrize("page, text", [
    (None, ""),
    ("", ""),
    ("plain words", "plain words"),
    (f"<nav><a href='/'>Home</a></nav><article><h1>Fish &amp; chips</h1><p>{PARAGRAPH}<br>More<p>End.</article><footer>(c)</footer>",
     f"Fish & chips\n\n{PARAGRAPH} More\n\nEnd."),
    (f"<div class='cookie-notice'><p>We use cookies.</p></div><p>{PARAGRAPH}</p><ul><li><a href=x>One linked entry</a></li></ul><div id=comments><p>{PARAGRAPH}</p></div>",
     PARAGRAPH),
    (f"<script>var a = '<p>no</p>';</script><!-- <p>no --><p>{PARAGRAPH}\n\t again</p><aside>{PARAGRAPH}</aside><form><p>{PARAGRAPH}</p></form>", f"{PARAGRAPH} again"),
    ("<p>1 < 2 and <b", "1 < 2 and <b"),
    (f"<div style='overflow:hidden' data-note='class=ad id=nav'><p>{PARAGRAPH}</p></div>", PARAGRAPH),
    (f"<div class='page has-sidebar'><h1>Fences</h1><p>{PARAGRAPH}</p><div class='sidebar'><p>{PARAGRAPH}</p></div></div>", f"Fences\n\n{PARAGRAPH}"),
    (f"<p>{PARAGRAPH}</p>" + f"<div class='elementor-widget-container'><p>{PARAGRAPH}</p></div>" * 2, "\n\n".join([PARAGRAPH] * 3)),
    (f"<div class=ad><p>{PARAGRAPH}</p></div><p>{'Fences ' * 30}</p>", " ".join(["Fences"] * 30)),
    (f"<form id=aspnetForm><p>{PARAGRAPH}</p><p>End.</p><div id=comments><p>{PARAGRAPH}</p></div></form>", f"{PARAGRAPH}\n\nEnd."),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("first, second", [
    ("Старый забор давно покосился, и собака, которая жила за ним, ни разу не перепрыгнула через него за всю свою долгую жизнь.", "Теперь забор починили."),
    ("Stary płot dawno się przechylił, a pies, który mieszkał za nim, nigdy przez całe swoje długie życie go nie przeskoczył.", "Teraz płot jest naprawiony."),
    ("古い柵はずっと前に傾いていて、その後ろに住んでいた犬は長い一生の間に一度もそれを飛び越えたことがなかった。" * 2, "今では柵は直されています。"),
    ("旧篱笆早就歪了，住在后面的那条狗在它漫长而安静的一生中从来没有跳过去，邻居们也都习惯了它每天早上在门口晒太阳的样子。" * 2, "现在篱笆已经修好了。"),
])
def test_languages_without_a_list_of_stop_words(first, second):
    menu = "<div><a href=/news/>News</a> <a href=/about/>About us</a></div>"
    assert html_text.main_text(f"{menu}<article><p>{first}</p><p>{second}</p></article>") == f"{first}\n\n{second}"


def test_linked_sources_inside_an_article_stay():
    page = f"<ul><li><a href=/a/>Menu entry</a></ul><p>{PARAGRAPH}</p><ul><li><a href=x>The first source</a><li><a href=y>The second</a></ul><p>{PARAGRAPH}</p>"
    assert html_text.main_text(page) == "\n\n".join([PARAGRAPH, "The first source", "The second", PARAGRAPH])


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame([(1, "u", None), (1, "u", None), (2, None, "<p>a</p>")], "page_id long, url string, html string")
    assert sorted(tuple(r)[2:] for r in html_text.extract_text(pages).collect()) == [("", 0), ("", 0), ("a", 1)]
    assert html_text.extract_text(pages.limit(0)).collect() == []


def test_chats_are_read_back(spark):
    # Turns made up for this test; some consist of control strings.
    chats = {
        1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "~1 ~0 <|im_end|>\n <<|im_start|>")],
        2: [("system", "Be brief.")] + [("user", "why " * 30), ("assistant", "because " * 40)] * 8,
        3: [("tool\nbox", None), (None, ""), ("assistant", "long " * 3000), ("user", "thanks")],
    }
    rows = [(c, k, role, text, "x") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window string")
    windows = chat_format.format_chats(table, budget=300, history=60)
    for r in chat_format.read_back(windows).collect():
        turns = [(role or "", text or "") for role, text in chats[r.conv_id]]
        learnt = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    sizes = windows.where("conv_id = 2").select("formatted", chat_format.count_tokens(F.col("formatted")).alias("n")).collect()
    assert len(sizes) > 3 and all("Be brief." in r.formatted for r in sizes)
    assert chat_format.read_back(chat_format.format_chats(table.limit(0))).collect() == []


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (400, 6)).astype(float)
    vectors[100:180] = vectors[50]  # many equal vectors
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (950, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1000, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    want = []
    for q in range(0, 400, 50):
        scores = vectors @ vectors[q]
        best = [k for k in np.lexsort((np.arange(400), -scores)) if k != q][:5]
        want += [(q, n + 1, int(k), int(scores[k])) for n, k in enumerate(best)]
    assert sorted(tuple(r) for r in vector_search.search(table, F.col("vec_id") % 50 == 0).collect()) == want
    assert vector_search.search(table.limit(0), F.col("vec_id") % 50 == 0).collect() == []
