"""Cleaning chain: worked cases, each step alone, and laws."""

import hashlib
import re

import pytest

from postsieve.functions import text as T
from postsieve.operators.cleaning import with_preprocessed
from postsieve.sources.lexicons import build_lexicons, load_slang
from tests.lexicons import lexicon_frames

GOLDEN = [
    ("Macet BGT di Jl. Solo!!", "macet banget jalan solo"),
    ("RT @budi_01: cek https://t.co/x #macet,parah ok", "rt cek ok"),
    ("yg gak dan", ""),
    ("ramlan lancar", "ramai lancar"),
    ("per3an per3an 24", "pertigaan pertigaan 24"),
    ("aa bb", "bb cc"),
    ("a@b.com www.x.id", "a com www x id"),
    ("http xhttpy c# z", "http x c z"),
    ("@userhttp://t.co/x", ""),
    ("café don't a_b 😀", "caf don t a b"),
    ("http://a b", "b"),
    ("#a\u001cb", "b"),
    ("İni", "i ni"),
    ("", ""),
    (None, None),
    ("Macet BGT di Jl. Solo!!", "macet banget jalan solo"),
]

# Python's own reading of the cleaning rules, used as a brute-force check.
PY_SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def py_clean(text, slang, stop):
    if text is None:
        return None
    text = text.lower()
    text = re.sub(r"http\S+", " ", text)
    text = re.sub(r"#\S+", " ", text)
    text = re.sub(r"@[a-zA-Z0-9_]+", " ", text)
    text = re.sub(r"RT\s", " ", text)
    text = re.sub(r"[^a-zA-Z0-9]", " ", text)
    words = [slang.get(w, w) for w in text.split()]
    return " ".join(w for w in words if w not in stop).strip()


@pytest.fixture(scope="module")
def lex(spark):
    slang, stop = lexicon_frames(spark)
    return build_lexicons(slang, stop)


def test_golden_cases(spark, lex):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(GOLDEN)], "i int, text string")
    got = {r.i: r.preprocessed_text for r in with_preprocessed(df, lex).collect()}
    assert [got[i] for i in range(len(GOLDEN))] == [want for _, want in GOLDEN]


def test_python_whitespace_class_matches_isspace():
    pattern = re.compile("[" + T.WHITESPACE_CLASS.replace(r"\x{", r"\u").replace("}", "") + "]")
    spaces = {c for c in PY_SPACE}
    assert {c for c in map(chr, range(0x3100)) if pattern.match(c)} == {c for c in spaces if ord(c) < 0x3100}


def test_steps_alone(spark):
    rows = [("xhttpy http", "x  http"), ("#macet,parah ok", "  ok"), ("x@y.example @user:", "x .example  :"),
            ("RT x RT:y rt z RT\u00a0w", " x RT:y rt z  w"), ("kaf\u00e9_1", "kaf  1")]
    df = spark.createDataFrame([(a,) for a, _ in rows], "t string")
    out = df.select(T.strip_urls("t").alias("u"), T.strip_hashtags("t").alias("h"),
                    T.strip_mentions("t").alias("m"), T.strip_retweet_marker("t").alias("r"),
                    T.strip_non_alphanumeric("t").alias("n")).collect()
    assert out[0].u == rows[0][1]
    assert out[1].h == rows[1][1]
    assert out[2].m == rows[2][1]
    assert out[3].r == rows[3][1]
    assert out[4].n == rows[4][1]


def test_tokenize_law_and_zero_width_space(spark):
    df = spark.createDataFrame([("  a​b \t c　d  ",), ("",), ("   ",), (None,)], "t string")
    out = df.select(T.tokenize("t").alias("k")).collect()
    assert out[0].k == ["a​b", "c", "d"]
    assert out[1].k == [] and out[2].k == [] and out[3].k is None
    again = spark.createDataFrame([(" ".join(out[0].k),)], "t string").select(T.tokenize("t").alias("k"))
    assert again.first().k == out[0].k


def test_lowercase_is_idempotent_and_full(spark):
    df = spark.createDataFrame([("İSTANBUL Ünï",), (None,)], "t string")
    once = df.select(T.lowercase("t").alias("a")).select("a", T.lowercase("a").alias("b")).collect()
    assert once[0].a == "İSTANBUL Ünï".lower() and once[0].a == once[0].b
    assert once[1].a is None


def test_content_key(spark):
    texts = ["Macet!", "", "macet!", "kafé 😀"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = [r.k for r in df.select(T.content_key("t").alias("k")).collect()]
    assert got[:4] == [hashlib.sha256(t.encode("utf-8")).hexdigest()[:16] for t in texts]
    assert got[4] is None


def test_load_slang_rules(spark):
    # Made-up lexicon lines with the kinds of damage real files carry.
    lines = [" a , b ", "a,c,d", "", "no comma", "\tsm\t,\tsama\t", "Tp,tapi", "tp,tetapi"]
    df = spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no int, line string")
    got = {r.from_word: r.to_word for r in load_slang(df).collect()}
    assert got == {"a": "c", "sm": "sama", "Tp": "tapi", "tp": "tetapi"}


def test_chain_matches_python_on_landed_tweets(spark, sf001):
    from postsieve.plans.common import Inputs
    inputs = Inputs(spark, sf001)
    lex = inputs.lexicons
    slang = {r.from_word: r.to_word for r in lex.slang_df.collect()}
    stop = {r.word for r in lex.stop_df.collect()}
    tweets = inputs.table("tweets").select("id", "renderedContent")
    got = with_preprocessed(tweets, lex, "renderedContent").collect()
    bad = [r for r in got if r.preprocessed_text != py_clean(r.renderedContent, slang, stop)]
    assert len(got) > 1000 and not bad[:3]
