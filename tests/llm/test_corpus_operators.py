"""Corpus operators on small built tables, against brute force and exact round trips."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wattcast.llm import (
    chat,
    decontamination,
    host_rules,
    line_templates,
    main_text,
    near_duplicates,
    packing,
    quality_model,
    shards,
    url_rules,
    words,
)
from wattcast.llm.queries import word_vocabulary

WORD = re.compile("[^\x20\x09-\x0d]+")
DOCS = "doc_id long, text string, lang string, source string, n_words string"  # one name clashes with results


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up prose with copies, edited copies, shared lines, a hot source and odd rows."""
    rng = random.Random(7)
    shared = [_sentence(rng, 12) for _ in range(3)]
    rows = []
    for i in range(60):
        lines = [_sentence(rng, rng.randint(5, 60)) for _ in range(rng.randint(1, 5))]
        rows.append((i, "\n".join([*lines, shared[i % 3]]), "en", "hot" if i % 2 else f"host{i % 7}", "x"))
    for i in range(60, 80):
        text = rows[i % 6][1].split(" ")
        text[len(text) // 2] = f"edit{i}"
        rows.append((i, " ".join(text) if i % 2 else rows[i % 6][1], "de", "hot", None))
    rows += [(80, None, None, None, None), (81, "", "en", "hot", ""), (82, " \n\t ", "en", "hot", ""), (83, "one two", "en", "a", "")]
    rows += [(84, "éß 漢字 \U0001f600 x " * 40, "en", "a", ""), (85, "long " * 30_000, "en", "a", ""), rows[3], rows[3], (None, "no id at all", "en", "a", "")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_word_hashes_find_the_words_of_each_text():
    texts = ["a b  A", None, "", " x\ny ", "éa b", "b"]
    hashes, starts, ends, first = words.word_hashes(*words.text_bytes(pa.array(texts)), lower=True)
    found = [hashes[a:b].tolist() for a, b in zip(first, first[1:], strict=False)]
    assert [len(f) for f in found] == [3, 0, 0, 2, 2, 1]
    assert found[0][0] == found[0][2] and found[0][1] == found[4][1] == found[5][0]
    assert len({h for f in found for h in f}) == 5


def test_measures_equal_a_plain_count(docs, empty):
    got = {r.doc_id: r for r in host_rules.judge(docs).collect()}
    for row in docs.collect():
        text = row.text or ""
        w = WORD.findall(text)
        places: dict = {}
        for i in range(len(w) - 2):
            places.setdefault(tuple(w[i : i + 3]), []).append(i)
        repeated = len({j for p in places.values() if len(p) > 1 for i in p for j in (i, i + 1, i + 2)})
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated)
        g = got[row.doc_id]
        assert (g.n_words, g.word_chars, g.n_symbols, g.n_dup_lines, g.n_repeat_words) == want
        assert g.base_failed == (len(w) < 50 or 100 * repeated > 50 * len(w))
    assert host_rules.judge(empty).count() == 0


def test_very_long_texts_are_counted_exactly(spark):
    """Two made-up texts of 2,000,000 different words; in the second, three words come again."""
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(2_000_000)), lambda i: F.concat(F.lit("w"), i.cast("string"))), " ")
    docs = spark.range(2).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 0, words).otherwise(F.concat(words, F.lit(" w7 w8 w9"))).alias("text"), F.lit("h").alias("source"))
    assert {r.doc_id: r.n_repeat_words for r in host_rules.judge(docs).collect()} == {0: 0, 1: 6}


def test_a_bad_host_takes_its_documents_along(spark):
    fine = " ".join(f"word{i}" for i in range(80))
    rows = [(i, fine if i % 10 == 0 else "junk", "en", "bad", "") for i in range(100)]
    rows += [(100 + i, fine, "en", f"good{i % 5}", "") for i in range(100)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = {r.doc_id for r in host_rules.judge(docs).where("kept").collect()}
    assert kept == set(range(100, 200))
    assert {r.doc_id for r in host_rules.keep_documents(docs).collect()} == kept
    assert host_rules.keep_documents(docs).columns == docs.columns


def test_url_rules_equal_a_scan_of_all_rules(spark):
    rng = random.Random(3)
    parts = ["net", "com", "example", "a", "b", "www", "x-y"]
    hosts = [".".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(300)]
    urls = [f"https://{h}{rng.choice(['', '/', '/en/x', '/de', '/en?q=/de/', '#a'])}" for h in hosts]
    urls += [None, "", "no scheme", "://", "HTTP://WWW.Example.NET/en/", "http://example.net:80/en/"]
    rules = sorted({(".".join(rng.choices(parts, k=rng.randint(1, 3))), rng.choice(["/", "/en/", "/d"]), "block") for _ in range(25)})
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r for r in url_rules.judge(pages, url_rules.rule_table(spark, rules)).collect()}
    for i, url in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), len(h), h + p) for h, p, _ in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, max(fits)[2] if fits else None)
        assert got[i].verdict == ("block" if fits else "allow")


def test_shards_are_even_gapless_and_keep_small_groups(docs, empty):
    small = docs.where("doc_id is null or doc_id <> 85")
    rows = shards.shard_by_bytes(small, 4).collect()
    assert len(rows) == small.count()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)
    for s in range(4):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    want = sorted((len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in small.collect())
    assert sorted((r.size, r.text_crc32) for r in rows) == want
    assert shards.shard_by_bytes(empty, 4).count() == 0


def test_chats_come_back_from_their_format(spark):
    # Made-up turns full of control strings.
    said = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<", "a\nb", "", None, "é<\\\\|x", "|" * 5]
    rows = [(c, t, role, said[(c + t) % len(said)], "x") for c in range(9) for t, role in enumerate(["user", "assistant", "a\\nb\n", "assistant"])]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    formatted = chat.format_conversations(turns)
    got = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    for c in range(9):
        mine = [(r, t or "") for i, _, r, t, _ in rows if i == c]
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        loss = "".join(t for r, t in mine if r == "assistant")
        assert (got[c].n_turns, got[c].loss_chars) == (4, len(loss))
        assert got[c].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.conversation_digests(chat.format_conversations(turns.limit(0))).count() == 0


def test_packing_covers_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    vocabulary = word_vocabulary()
    whole = Tokenizer.from_str(vocabulary)
    rows = packing.pack(docs, vocabulary, capacity=256, step=4).collect()
    want = []
    for r in docs.collect():
        ids = [*whole.encode(r.text or "", add_special_tokens=False).ids, 2]
        want += [(r.doc_id, a, zlib.crc32(np.array(ids[a : a + 256], "<u4").tobytes()), len(ids)) for a in range(0, len(ids), 256)]
    key = lambda x: (x[0] is None, x)
    assert sorted([(r.doc_id, r.start, r.ids_crc32, r.doc_tokens) for r in rows], key=key) == sorted(want, key=key)
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack(empty, vocabulary).count() == 0


def test_patterns_cover_the_demand_near_the_bound():
    rng = np.random.default_rng(1)
    sizes = np.arange(1, 33)  # no piece fills over half a sequence, so little padding is needed
    demand = rng.integers(1, 400, 32)
    patterns = packing.solve_patterns(sizes, demand.astype(float), 64)
    assert (sum(p * c for p, c in patterns) == demand).all()
    assert all((p * sizes).sum() <= 64 for p, _ in patterns)
    assert sum(c for _, c in patterns) <= 1.03 * (sizes * demand).sum() / 64 + 1


PROSE = "Some words, here and there. "


@pytest.mark.parametrize(("page", "n_blocks"), [
    ("<article><p>{short}</p><blockquote><p>{long}</p></blockquote></article>", 2),
    ("<article><h1>{short}</h1><div><p>{long}</p></div></article>", 2),
    ("<h1>{short}</h1><div><p>{long}</p><ul><li>{short}</li></ul></div>", 3),
    ("<div class='content has-sidebar'><p>{long}</p><p>{short}</p></div><div class='sidebar'><p>side</p></div>", 2),
    ("<div class='elementor-widget'><article><p>{short}</p></article></div><div class='comments'><p>{long}</p></div>", 1),
    ("<div class='widget'><h2>{short}</h2><p>{long}</p></div><p>links</p>", 2),
])
def test_the_whole_article_is_kept(page, n_blocks):
    found = main_text.main_text(page.format(short=PROSE * 2, long=PROSE * 30)).split("\n")
    assert len(found) == n_blocks and all(text.startswith("Some words") for text in found)


def test_main_text_leaves_page_furniture_out(spark):
    page = (
        "<html><head><title>t</title><script>var a='<p>no</p>';</script></head><body><nav><ul><li><a href='/'>menu, item</a></ul></nav>"
        "<div class='cookie-notice'>We use cookies, really.</div><article><h1>A &amp; B</h1><p>First  part,\n with <b>bold</b> text.<br>More."
        "<p>Second &lt;part&gt;.</p></article><div id='comments'><p>Great post, thanks. I read it all, twice.</p></div>"
        "<form><p>Mail, please.</p></form><footer>&copy; me</footer></body>"
    )
    assert main_text.main_text(page) == "A & B\nFirst part, with bold text. More.\nSecond <part>."
    plain = "<body><div class='sidebar'>Links, links.</div><div><p>Long text, with some marks. And more, of it.</p><p>As.</p></div></body>"
    assert main_text.main_text(plain) == "Long text, with some marks. And more, of it.\nAs."
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, None), (3, "v", "", ""), (4, "w", "just  text", "")], "page_id long, url string, html string, text string")
    assert [(r.page_id, r.n_chars) for r in main_text.extract(pages).orderBy("page_id").collect()] == [
        (1, len(main_text.main_text(page))), (2, 0), (3, 0), (4, 9)
    ]


def test_near_duplicates_equal_all_pairs(docs, empty):
    rows, sets = docs.select("doc_id", "text").collect(), []
    lower = {c: c + 32 for c in range(65, 91)}
    for r in rows:
        w = WORD.findall((r.text or "").translate(lower))
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest: dict = {}
    for g, r in zip(group, rows, strict=True):
        if r.doc_id is not None:
            lowest[g] = min(lowest.get(g, 1 << 60), r.doc_id)
    key = lambda x: (x[0] is None, x)
    want = sorted([(r.doc_id, len(s), lowest.get(g)) for r, s, g in zip(rows, sets, group, strict=True)], key=key)
    got = near_duplicates.near_duplicate_groups(docs)
    assert sorted([tuple(r) for r in got.collect()], key=key) == want
    kept = near_duplicates.one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets, strict=True) if s}) + sum(not s for s in sets)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in near_duplicates.connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_recurring_templates_go_but_one_copy_stays(spark, empty):
    rng = random.Random(5)
    passage = _sentence(rng, 60)
    rows = []
    for i in range(12):
        own = _sentence(rng, 30)
        rows.append((i, f"{own}\nuser {i * 37} logged in at 12:{i:02d} from the east office\n{passage}\nAs.", "en", "a", ""))
    rows += [(50, None, "en", "a", ""), (51, "As.", "en", "a", "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    for i, text, *_ in rows[1:12]:
        assert got[i].text == f"{text.split(chr(10))[0]}\nAs."
    assert got[0].text == rows[0][1] and got[50].text is None and got[51].text == "As."
    assert line_templates.drop_recurring_lines(empty).count() == 0


def test_columns_named_like_the_figures_of_cleaned_lines(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one\ntwo", "x", 5), (2, None, None, None)], "doc_id long, text string, N_lines string, kept_share int")
    line_templates.drop_recurring_lines(docs).write.parquet(f"{tmp_path}/figures")
    got = spark.read.parquet(f"{tmp_path}/figures")
    assert sorted(got.columns) == ["doc_id", "kept_share", "n_dropped_lines", "n_lines", "text"]
    assert {r.doc_id: (r.n_lines, r.kept_share) for r in got.collect()} == {1: (2, 1.0), 2: (0, 1.0)}
    assert sorted(line_templates.remove_recurring_lines(docs).collect()) == sorted(docs.collect())


def test_long_passages_with_a_few_changed_words_are_templates(spark):
    rng = random.Random(6)
    passage = _sentence(rng, 60).split()
    rows = []
    for i in range(8):
        mine = list(passage)
        for at in (10, 21, 32, 43, 54):
            mine[at] = f"{'qrstuvwx'[i]}{'qrstuvwx'[at % 8]}"
        rows.append((i, f"{_sentence(rng, 30)}\n{' '.join(mine)}"))
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: t if i == 0 else t.split("\n")[0] for i, t in rows}


def test_frequent_values_of_a_large_template_stay_variable(spark):
    rng = random.Random(8)
    names, cities = (["".join(rng.choices(letters, k=6)) for _ in range(20)] for letters in ("abcdefgh", "stuvwxyz"))
    rows = [(i, f"{_sentence(rng, 20)}\nThis page was written by {names[i % 20]} in {cities[i // 20]}") for i in range(400)]
    rows += [(400 + i, f"{_sentence(rng, 20)}\nThis page was moved here from an archive") for i in range(6)]  # another one of the leaf
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if not r.n_dropped_lines} == {0, 400}


def test_reworded_questions_are_found(spark, docs, empty):
    question = "A train leaves Boston at 9:30 and travels 120 miles to the city where Maria waits. How many hours does it take if Maria walks 3 miles"
    other = "A train leaves Denver at 8:15 and travels 340 km to the city where Peter waits. How many hours does it take if Peter walks 7 miles"
    mixed = other.replace("if Peter", "if Susan")
    rows = [(1, f"so it goes here and then {question} or not at all"), (2, f"so it goes: {other}"), (3, f"so it goes: {mixed}"), (4, "A train leaves"), (5, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, question, 1), (8, None, 1), (7, "too short", 1)], "item_id long, text string, doc_id long")
    found = {r.doc_id: r.verbatim for r in decontamination.find_questions(texts, benchmark).collect()}
    assert found == {1: True, 2: False}
    assert decontamination.find_questions(docs, benchmark).count() == 0
    assert decontamination.find_questions(empty, benchmark).count() == 0


def test_openings_short_items_and_items_full_of_numbers_are_found(spark):
    tom = "Tom has three more pears than his sister. Tom gives her two of the pears today. Tom wants to know how many he still has"
    numbers = "12 34 Rome 7 Oslo 9.5 Lima 3 by 77 Paris 8 1 Kyiv 4"
    phrase = "count all the little green boxes on every shelf and count all the little green boxes on every shelf again"
    texts = [tom, tom.replace("Tom", "Anna"), f"x {numbers} y", numbers.replace("7", "6"), f"so {phrase} now", "a line\nWho  was Ada?\nb", "so who was Ada? b", phrase[:50]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, tom), (2, numbers), (3, phrase), (4, "who was Ada"), (4, "who was Ada")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.coverage, r.verbatim) for r in decontamination.find_questions(docs, benchmark).collect()}
    assert found == {(0, 1, 1.0, True), (1, 1, 1.0, False), (2, 2, 1.0, True), (4, 3, 1.0, True), (5, 4, 1.0, True)}


def _plain_windows(text: str) -> list[tuple[tuple, tuple, bool]]:
    """Template, values and whether most words are constant, of every window of eight words."""
    words = [w.strip(".,?") for w in WORD.findall(text)]
    kinds = ["#" if re.search("[0-9]", w) else "@" if w[0].isupper() else "" for w in words]
    kinds = ["~" if w == "km" and before == "#" else k for w, k, before in zip(words, kinds, ["", *kinds], strict=False)]
    found = []
    for i in range(len(words) - 7):
        kind, values = kinds[i : i + 8], tuple(w.lower() for w in words[i : i + 8])
        mostly = sum(k != "" for k in kind) <= 4
        found.append((tuple(k or v for k, v in zip(kind, values, strict=True)) if mostly else (None, *values), tuple(zip(kind, values, strict=True)), mostly))
    return found


def _plain_coverage(text: str, item: str) -> float:
    there, asked = _plain_windows(text), _plain_windows(item)
    mostly = 2 * sum(w[2] for w in asked) >= len(asked)
    asked = {i: w for i, w in enumerate(asked) if w[2] or not mostly}
    covered = set()
    for place in range(-len(asked) - 20, len(there)):
        met = [i for i, w in asked.items() if 0 <= place + i < len(there) and there[place + i][0] == w[0]]
        names = {(a[1], b[1]) for i in met for a, b in zip(asked[i][1], there[place + i][1], strict=True) if a[0] == "@"}
        if len(names) == len({a for a, _ in names}):
            covered |= set(met)
    return len(covered) / len(asked)


def test_questions_equal_a_plain_search(spark):
    rng = random.Random(11)
    some = lambda n: [rng.choice(["Tom", "Ann", "Bo", "7", "12", "the", "red", "box", "sees", "km", "of"]) for _ in range(n)]
    items = [some(rng.randint(8, 30)) for _ in range(12)]
    texts = []
    for i in range(120):  # made-up copies with changed words, some cut or doubled
        words = list(items[i % 12])
        for _ in range(i % 5):
            at = rng.randrange(len(words))
            words[at : at + 1] = some(rng.choice([1, 1, 1, 0, 2]))
        texts.append(" ".join([*some(i % 7), *words, *(words if i % 11 == 0 else []), *some(3)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.coverage for r in decontamination.find_questions(docs, benchmark).collect()}
    plain = {(d, i): _plain_coverage(t, " ".join(w)) for d, t in enumerate(texts) for i, w in enumerate(items)}
    assert got == {k: c for k, c in plain.items() if c >= 0.6} and 40 < len(got) < 120


def test_trusted_prose_is_told_from_noise(spark, empty):
    rng = random.Random(11)
    common = ["the", "of", "and", "to", "in", "house", "tree", "walks", "green", "old"]
    prose = lambda: " ".join(rng.choices(common, k=80))
    noise = lambda: " ".join("".join(rng.choices("#$%QXZ0123", k=9)) for _ in range(80))
    rows = [(i, prose() if i % 4 else noise(), "en") for i in range(1600)]  # some eighty documents set the threshold
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", "en")], "doc_id long, text string, lang string")
    trusted = docs.where("doc_id % 4 = 1")
    kept = {r.doc_id for r in quality_model.classify(docs, trusted).where("kept").collect()}
    good = {i for i, _, _ in rows if i % 4}
    assert len(kept & good) >= 0.95 * len(good) and not kept - good
    assert quality_model.classify(empty, trusted).count() == 0


def test_log_probabilities_equal_a_plain_model_that_sums_to_one(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcdefghij", range(1, 11), k=rng.randint(1, 9))) for _ in range(60)]
    padded = lambda text: ["<", "<", *text.split(), ">"]
    levels = {3: Counter(tuple(w[i : i + 3]) for w in map(padded, texts) for i in range(len(w) - 2))}
    for k in (2, 1):
        levels[k] = Counter(s[1:] for s in levels[k + 1])
    taken = {}
    for k, counts in levels.items():
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] + n[2] else 0.5
        taken[k] = [min(max(j - (j + 1) * y * n[j + 1] / n[j] if n[j] and n[j + 1] else 0.5 * j, 0.05), j) for j in (1, 2, 3)]

    def p(*seen):
        k = len(seen)
        same = {s: n for s, n in levels[k].items() if s[:-1] == seen[:-1]}
        lower = p(*seen[1:]) if k > 1 else 1 / (len(same) + 1)
        if not same:
            return lower
        left = sum(taken[k][min(n, 3) - 1] for n in same.values())
        own = same[seen] - taken[k][min(same[seen], 3) - 1] if seen in same else 0
        return (own + left * lower) / sum(same.values())

    for context in (("<", "<"), ("<", "j"), ("i", "j"), ("a", "a"), ("j", "new")):
        assert np.isclose(sum(p(*context, w) for w in [*"abcdefghij", ">", "new"]), 1)
    asked = [*texts[:20], "new", "j new j i", "a a a a b", texts[0]]
    docs = spark.createDataFrame([(i % 23, "en", t) for i, t in enumerate(asked)], "doc_id long, lang string, text string")
    model = quality_model.kneser_ney(quality_model.sequence_counts(docs.sparkSession.createDataFrame([(t,) for t in texts], "text string")))
    rows = quality_model.log_probabilities(docs, *model).collect()
    want = [(i % 23, sum(np.log(p(*w[j : j + 3])) for j in range(len(w) - 2))) for i, w in enumerate(map(padded, asked))]
    assert len(rows) == len(want) and np.allclose(sorted((r.doc_id, r.log_p) for r in rows), sorted(want))


def test_rare_words_count_in_the_perplexity(spark):
    """Texts of equally shaped words differ only by which rare words they use."""
    rng = random.Random(4)
    kinds = [["".join(rng.choices(letters, k=5)) for _ in range(3000)] for letters in ("abcdefgh", "stuvwxyz")]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=80)), "en") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = [r.doc_id % 2 for r in quality_model.classify(docs, docs.where("doc_id % 4 = 0")).where("kept").collect()]
    assert kept.count(0) >= 475 and kept.count(1) == 0


def test_line_dedup_keeps_every_text_of_its_own(spark):
    import corpus_pipeline

    rng = random.Random(9)
    licence = _sentence(rng, 400)
    rows = [(i, f"{licence}\n{_sentence(rng, 300)}" if i < 8 else licence, 0) for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.line_dedup(spark, docs, "").collect()}
    assert got == {i: t if i == 0 else t.split("\n")[1] for i, t, _ in rows[:8]}


def test_every_stage_of_the_pipeline_takes_odd_rows(spark, docs, tmp_path):
    import corpus_pipeline

    benchmark = spark.createDataFrame([(1, "a question that no document holds at all today")], "item_id long, text string")
    benchmark.write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
