"""Fingerprints, spelling variants and collocations on small made-up texts, against plain versions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattcast.llm import collocations, spelling
from wattcast.llm.fingerprints import fingerprint, likeness, minus, plus

DOCS = "doc_id long, text string, lang string, word string, n string, ids string"  # names that clash with results


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(60)]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ". ", "\n", ", "]) for _ in range(rng.randint(0, 80)))
        if i % 3 == 0:
            text += " As Seen on tv " * (i % 4)
        rows.append((i, text, ["en", "de", None][i % 3], "x", None, "y"))
    rows += [(300, None, "en", "", "", ""), (301, "", None, "", "", ""), (302, " \n\t.,", "xx", "", "", ""), rows[3], rows[3]]
    rows += [(303, "a\x01 b a\x01 b a b a b " * 9, "en", "", "", ""), (304, "long words " * 30_000, "en", "", "", ""), (None, "stormi " * 2 + "stormin " * 5 + "storming " * 12, "en", "", "", "")]
    return spark.createDataFrame(rows, DOCS)


# --- fingerprints ---


def test_fingerprints_ignore_the_order_of_paragraphs_and_add_up(spark):
    rows = [("one two three\n\nfour", "five six\nseven"), ("", "a"), (None, ""), ("é\n漢字 x", "é"), ("tail\n", "\ntail")]
    table = spark.createDataFrame(rows, "a string, b string").withColumns({"x": F.coalesce("a", F.lit("")), "y": F.coalesce("b", F.lit(""))})
    joined, turned = F.concat_ws("\n", "x", "y"), F.concat_ws("\n", "y", "x")
    got = table.select(
        (fingerprint(joined) == fingerprint(turned)).alias("order"),
        (plus(fingerprint("a"), fingerprint("b")) == fingerprint(joined)).alias("sum"),
        (minus(fingerprint(joined), fingerprint("b")) == fingerprint("a")).alias("difference"),
        (fingerprint("a") == fingerprint("b")).alias("equal"),
    ).collect()
    assert all(r["order"] and r["sum"] and r["difference"] for r in got)
    assert [r["equal"] for r in got] == [False, False, True, False, True]


def test_one_changed_letter_or_copy_changes_the_fingerprint(spark, docs):
    texts = {r.text or "" for r in docs.collect()}
    texts |= {t + "x" for t in texts} | {t + "\n" for t in texts}
    table = spark.createDataFrame([(t,) for t in texts], "text string").select("text", fingerprint("text").alias("print"))
    kinds = {tuple(sorted(t.split("\n"))) for t in texts}
    assert table.select("print").distinct().count() == len(kinds)


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(5)
    page = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(400))
    rows = []
    for _ in range(40):
        a, b = page(), page()
        rows.append((a, a[: len(a) // 2] + b[len(b) // 2 :], b))
    near = spark.createDataFrame(rows, "a string, half string, b string").select(
        likeness(fingerprint("a"), fingerprint("a")).alias("same"), likeness(fingerprint("a"), fingerprint("half")).alias("half"),
        likeness(fingerprint("a"), fingerprint("b")).alias("other"),
    ).toPandas()
    assert (near["same"] == 1).all() and near["half"].between(0.25, 0.75).all() and (near["other"] < 0.25).all()
    assert abs(near["half"].mean() - 0.5) < 0.05


def test_texts_without_words_are_alike_only_if_equal(spark):
    near = spark.createDataFrame([("", None), ("", " "), (" ", "a b")], "a string, b string").select(likeness(fingerprint("a"), fingerprint("b")))
    assert [r[0] for r in near.collect()] == [1.0, 0.0, 0.0]


# --- spelling variants ---


def _edits(word, letters):
    cut = {word[:i] + word[i + 1 :] for i in range(len(word))}
    put = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    return (cut | put | {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}) - {word}


def test_variants_equal_a_plain_search(docs):
    counts = Counter()
    for row in docs.collect():
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", (row.text or "").lower()))
    words = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 2}
    letters = set("".join(words))
    want = {}
    for word, n in words.items():
        near = [w for w in _edits(word, letters) if w in words]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        form = best if best and words[best] >= 2 * n else None
        want[word] = [form, word, n, len(near), words.get(form)]
    for row in want.values():
        while want[row[1]][0]:
            row[1] = want[row[1]][0]
    got = {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in spelling.group_variants(
        spelling.count_words(docs).where((F.char_length("word") >= 3) & (F.col("n") >= 2)), dominance=2).collect()}
    assert got == want
    assert any(v[0] and v[0] != v[1] for v in want.values())


def test_each_kind_of_edit_is_found_once(spark):
    words = spark.createDataFrame([("aab", 9), ("ab", 1), ("aaab", 1), ("axb", 1), ("ba", 1), ("aabb", 1), ("zzzz", 1)], "word string, n long")
    got = {r.word: (r.n_near, r.near) for r in spelling.near_words(words).collect()}
    assert got == {"aab": (4, "aaab"), "ab": (2, "aab"), "aaab": (2, "aab"), "axb": (2, "aab"), "aabb": (2, "aab")}
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0


# --- collocations ---


def _plain_collocations(rows, min_count, limit):
    counts, sizes = defaultdict(Counter), Counter()
    for row in rows:
        lang = row.lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (row.text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(zip(*[words[i:] for i in range(k)], strict=False))
    out = []
    for lang, of in counts.items():
        phrases = {p: a for p, a in of.items() if len(p) > 1 and a >= min_count}
        inside = {p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * of[p[i : i + k]]}
        ranked = []
        for p in phrases.keys() - inside:
            score, k = min((2_000_000 * of[p] // (of[p[:k]] + of[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -of[p], " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        out += [(lang, i, t.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, t, l, r) in enumerate(sorted(ranked)[:limit], 1)]
    return sorted(out)


@pytest.mark.parametrize(("min_count", "limit"), [(2, 10_000), (4, 25)])
def test_collocations_equal_a_plain_count(docs, min_count, limit):
    got = collocations.find_collocations(docs, min_count, limit)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == _plain_collocations(docs.collect(), min_count, limit)


def test_an_empty_table_has_no_collocations(docs):
    assert collocations.find_collocations(docs.limit(0)).count() == 0
    assert collocations.find_collocations(docs.where("text is null")).count() == 0


def test_filters_keep_every_number_and_count():
    rng = np.random.default_rng(1)
    for bits in (2, 17, 40, 64):
        high, low = (rng.integers(0, 1 << bits, 5000, dtype=np.uint64, endpoint=False) if bits < 64 else rng.integers(0, 1 << 63, 5000, dtype=np.uint64) for _ in range(2))
        a, b = collocations.permute(high, low, bits)
        assert int(max(a.max(), b.max())) < 1 << bits
        back = collocations.permute(a, b, bits, back=True)
        assert (back[0] == high).all() and (back[1] == low).all()
        n = rng.integers(1, 1000, 5000)
        width = -(-bits // 8)
        read = collocations._read_filter(collocations._write_filter(a, b, n, (width, width)), (width, width))
        assert all((x == y).all() for x, y in zip(read, (a, b, n), strict=True))
