"""Repetition figures against a plain count, on texts made up for these tests."""

import random
import re
from collections import Counter

import pytest

from merchflow.llm import repetition_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    """The exact figures of one text, by counting strings."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    inside = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
            n < 20 or 100 * len(inside) > 30 * n)


def texts():
    rng = random.Random(3)
    some = [" ".join(rng.choice("ab é <x> 漢字 $5 𝔘".split()) for _ in range(rng.randint(0, 90))) for _ in range(60)]
    prose = " ".join(f"w{i}" for i in range(400))
    lines = "\n".join(rng.choice(("same line", " same line", "other\r", "", "  ", "x y z")) for _ in range(50))
    return some + [None, "", " \n\t", " ", "one", "a\x0bb\x0cc\x1cd", prose, prose + "\n" + prose, lines, lines + "\n",
                   "\n" + lines, "é" * 5000, "word " * 30000, "x\n" * 5, "x\n" * 5, " ".join(f"u{i}" for i in range(200_000))]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts())] + [(None, "no id", None, None), (0, texts()[0], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words long")
    return repetition_rules.judge(docs.repartition(3)).collect()


def test_figures_equal_a_plain_count(judged):
    every = texts()
    assert len(judged) == len(every) + 2
    for r in judged:
        want = counted("no id" if r.doc_id is None else every[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want, r.doc_id
        assert not (r.kept and r.base_failed)


def test_repeated_passages_are_dropped_and_prose_is_kept(spark):
    prose = [f"word{i}" for i in range(300)]
    part = prose[:6]
    rows = [("prose", " ".join(prose)), ("one quote", " ".join(prose + prose[:20])),
            ("slogan", " ".join(w for i in range(0, 300, 10) for w in prose[i:i + 10] + part)),
            ("menu", "\n".join(" ".join(prose[i:i + 4]) + "\nhome news shop help" for i in range(0, 200, 4)))]
    got = repetition_rules.judge(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: r.kept for r in got} == {"prose": True, "one quote": True, "slogan": False, "menu": False}
    assert not any(r.base_failed for r in got)


def test_no_documents(spark):
    assert repetition_rules.judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0
