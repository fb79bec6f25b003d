"""Counts against plain Python, and verdicts on made-up texts."""

import random
import re
import textwrap

from postsieve.llm.line_rules import judge_documents

PROSE = "The ferry left the harbour before sunrise and nobody on the pier waved at number {}.\n"


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_counts(spark):
    draw = random.Random(1)
    texts = [None, "", " \t\n", "a", "a b", "a a a", "a a a a", "x y z x y z", "é😀 #|\x0b<>\r\n\né😀 #|\x0b<>\r\n",
             "   a\x1cb"]
    texts += [" ".join(draw.choices("abcde", k=n)).replace("e", "\n") for n in (5, 30, 60, 400)]
    texts += [" ".join(draw.choices([f"w{i}" for i in range(40)], k=n)) for n in (100, 2000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = judge_documents(table).collect()
    assert {r.document.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            for r in rows} == {i: counts(t) for i, t in enumerate(texts)}
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.kept and r.base_failed)


def test_verdicts(spark):
    prose = "".join(" ".join(f"{word}{n}" for word in "one two three four five six seven".split()) + ".\n" for n in range(9))
    menu = "Home | News | Sport | Weather | Travel | Contact\n"
    numbered = [(1, prose, "x"), (2, prose + menu + "All rights reserved.\n", "x"), (3, None, "x"),
                (4, prose + "".join(menu.replace(" ", f"{i} ") for i in range(30)), "x"), (5, PROSE * 20, "x")]
    table = spark.createDataFrame(numbered, "doc_id long, text string, kept string")
    rows = {r.document.doc_id: r for r in judge_documents(table).collect()}
    assert {i: r.kept for i, r in rows.items()} == {1: True, 2: True, 3: False, 4: False, 5: False}
    assert rows[1].clean_text == rows[2].clean_text == prose.strip("\n") and rows[3].clean_text is None
    assert rows[1].document.kept == "x" and not rows[4].base_failed and rows[5].base_failed
    assert judge_documents(table.where("kept = 'x' and not (doc_id <= 2)")).where("kept").count() == 0
    assert judge_documents(table.limit(0)).count() == 0


def test_stock_phrases_in_long_lines(spark):
    """A phrase within an article on one line costs nothing; a line made of such phrases goes."""
    article = " ".join(f"The mill{n} was powered by water{n} until its owner{n} sold it." if n == 4 else
                       f"Boat{n} left harbour{n} before sunrise{n} and nobody{n} waved." for n in range(12))
    footer = "Privacy policy. Terms of use. Cookie policy. All rights reserved. Follow us on every network. Back to top. Powered by Example."
    table = spark.createDataFrame([(1, article), (2, article + "\n" + footer + "\nRead more: here.")], "doc_id long, text string")
    assert [(r.kept, r.clean_text) for r in judge_documents(table).orderBy("document.doc_id").collect()] == [
        (True, article), (True, article)]


def test_wrapped_lines_and_scripts_without_sentence_marks(spark):
    """Made-up articles: wrapped, unwrapped, in Thai, and one that only looks wrapped."""
    sentences = [" ".join(f"{word}{n}" for word in "after the long winter those two old friends rebuilt their small wooden "
                          "boat beside the river and sold it to a neighbour".split()) + "." for n in range(8)]
    article = " ".join(sentences)
    wrapped = textwrap.fill(article, 72)
    thai = "\n".join(" ".join(f"เรือ{n}ลำ{k}" for k in range(10)) for n in range(9))
    headings = "\n".join(f"Heading{n} about topic{n} without any end{n}" [:38] for n in range(30))
    texts = [article, wrapped, wrapped.replace("\n", "\r\n"), thai, headings, wrapped + "\n\nHome\nContact us\n"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.document.doc_id: r for r in judge_documents(table).collect()}
    assert [rows[k].kept for k in range(6)] == [True, True, True, True, False, True]
    assert rows[1].clean_text == rows[5].clean_text == wrapped and rows[3].clean_text == thai
