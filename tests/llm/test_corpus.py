"""Corpus operators against plain-Python versions on small made-up texts, odd rows included."""

import collections
import os
import random
import re
import textwrap
import time

import pytest
from pyspark.sql import functions as F

from earshot.llm import (bpe, decontaminate, html_text, jaccard_join, licenses, line_dedup, passages, quality_crf,
                         quality_rules, secrets)

SCHEMA = "doc_id long, text string, words string, n_words string"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def make_texts(seed=5, n=60):
    """Made-up texts with copies, near copies, shared passages, repeated lines and empty rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefgéß") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    shared = " ".join(rng.choices(vocabulary, k=25))
    texts = []
    for i in range(n):
        lines = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 6))]
        if i % 7 == 0:
            lines.insert(rng.randint(0, len(lines)), shared)
        texts.append("\n".join(lines))
        if i % 5 == 0:
            words = texts[-1].split(" ")
            words[rng.randrange(len(words))] = "changed"
            texts += [texts[-1], " ".join(words)]
    return [*texts, "", None, "  \n\t ", "one", texts[0], "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(make_texts())]
    # A repeated row, a null id and an id that two texts share.
    return spark.createDataFrame([*rows, rows[3], (None, rows[1][1], None, None), (4, "another text with the same id", None, None)],
                                 SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_tokens_round_trip_whatever_the_leaf_size(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    plain = bpe.load_codec(path)._leaf
    for leaf in (5, 64, bpe.LEAF_CHARS):
        for row in bpe.decode(bpe.encode(docs, path, leaf_chars=leaf), path).collect():
            ids = b"".join(i.to_bytes(4, "little") for i in plain.encode_ordinary(row.text or ""))
            assert bytes(row.token_ids) == ids and bytes(row.decoded).decode() == (row.text or "")


def test_tokens_of_awkward_borders():
    codec = bpe.Codec(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), leaf_chars=7)
    rng = random.Random(1)
    parts = ["a", "'s", "'", "re", "'ll", " ", "  ", "\n", "1", "22", ".", "!", "é", "中", "。", "\x1c", " "]
    for text in ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(500)] + ["a" + " " * 9000 + "b"]:
        assert codec.encode(text).tolist() == codec._leaf.encode_ordinary(text)


def test_repeated_passages_go_by_brute_force(docs, texts):
    first = {}
    last = 2**63 - 1
    for i, text in texts:
        words = words_of(text)
        for k in range(len(words) - 12):
            key = tuple(words[k : k + 13])
            first[key] = min(first.get(key, last), last if i is None else i)
    expected = collections.Counter()
    for i, text in texts:
        words, gone = words_of(text), set()
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < (last if i is None else i):
                gone.update(range(k, k + 13))
        expected[i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    assert collections.Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in passages.remove_repeats(docs).collect()) == expected


def test_similar_documents_by_brute_force(docs, texts):
    sets = collections.defaultdict(list)
    for i, text in texts:
        words = words_of(text)
        sets[i].append(({tuple(words[k : k + 5]) for k in range(len(words) - 4)}, tuple(words)))
    ids = [i for i in sets if i is not None and i != 4]

    def linked(a, b):
        (x, xw), (y, yw) = sets[a][0], sets[b][0]
        return xw == yw or bool(x or y) and len(x & y) >= 0.8 * len(x | y)

    got = {r.doc_id: r for r in jaccard_join.join_similar(docs).collect()}
    for a in ids:
        near = [b for b in ids if b != a and linked(a, b)]
        assert got[a].n_links == len(near) or 4 in near
        assert got[a].class_id <= min([a, *near])
    assert got[None].class_id is None


def test_documents_linked_through_a_later_one_are_one_class(spark):
    rows = []
    for i in range(0, 600, 3):
        words = [f"w{i}-{k}" for k in range(100)]
        # The third is similar to both others, which are not similar to each other.
        rows += [(i, " ".join(["x"] * 9 + words[9:])), (i + 1, " ".join(words[:-9] + ["y"] * 9)), (i + 2, " ".join(words))]
    got = jaccard_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == {i: (i - i % 3, 1 + (i % 3 == 2)) for i in range(600)}


def test_large_bucket_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SPLIT_ABOVE", 16)
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    base = [f"w{k}" for k in range(80)]
    rows = [(i, " ".join([*base[:79], f"end{i}"])) for i in range(40)]
    got = jaccard_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 39)}


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_long_lines_may_differ_in_more_words(spark):
    rng = random.Random(4)
    rows, expected = [], {}
    for i in range(150):
        line = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(32, 150))]
        other = list(line)
        for _ in range(rng.randint(1, len(line) // 16 + 2)):
            at = rng.randrange(len(other))
            other[at : at + rng.randint(0, 1)] = rng.choice([[], ["new"], ["new"]])
        rows += [(2 * i, " ".join(line)), (2 * i + 1, " ".join(other))]
        expected[2 * i + 1] = int(word_edits(line, other) <= min(len(line), len(other)) // 16)
    # Lines that begin alike; the last one is similar to the second only.
    start, ends = [f"s{k}" for k in range(20)], [[f"e{n}-{k}" for k in range(20)] for n in range(2)]
    rows += [(1000 + n, " ".join(start + end)) for n, end in enumerate([*ends, ["x", "y", *ends[1][2:]]])]
    expected |= {1000: 0, 1001: 0, 1002: 1}
    got = {r.doc_id: r.n_removed_lines for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: got[i] for i in expected} == expected and 20 < sum(expected.values()) < 140


def test_lines_by_brute_force(docs, texts):
    def near(a, b):
        size = min(len(a), len(b))
        allowed = max(1, size // 16) if size >= 8 else 0
        return abs(len(a) - len(b)) <= allowed and len(set(a) - set(b)) <= allowed and word_edits(a, b) <= allowed

    last = 2**63 - 1
    places = sorted({((last if i is None else i, k), tuple(words_of(line))) for i, text in texts
                     for k, line in enumerate(text.split("\n")) if words_of(line)})
    got = collections.Counter((r.doc_id, r.text or "") for r in line_dedup.dedup_lines(docs).collect())
    first = {}
    for place, words in places:
        first.setdefault(words, place)
    dropped = {w for w, p in first.items() if any(q < p and near(w, v) for v, q in first.items() if v != w)}
    expected = collections.Counter()
    for i, text in texts:
        keep = [line for k, line in enumerate(text.split("\n")) if not (w := tuple(words_of(line)))
                or w not in dropped and first[w] == (last if i is None else i, k)]
        expected[i, "\n".join(keep)] += 1
    assert got == expected


def test_rule_measurements_and_ablation(docs, texts):
    ledger = quality_rules.build_ledger(docs).cache()
    got = collections.Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect())
    expected = collections.Counter()
    for i, text in texts:
        words = words_of(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        counts = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if words_of(line)]
        expected[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)] += 1
    assert got == expected
    report = {r.rule: r for r in quality_rules.ablate(ledger).collect()}
    assert report["too_short"].n_failed == sum(len(words_of(t)) < 20 for _, t in texts)


def test_repeats_within_a_text(spark):
    text = " ".join(["a b c d e f g h i j"] * 2 + ["k"])
    (row,) = quality_rules.build_ledger(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row.n_repeat_words == 20


def test_secrets_keep_positions_and_add_random_tokens(spark):
    # Made-up credentials.
    rng = random.Random(3)
    token = "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz0123456789", k=40))
    rows = [(1, f"é password = '{token[:12]}' and AKIA{'Z9' * 8} end"), (2, f"see {token} there"), (3, "token=token:longvalue"), (4, None),
            (5, "internationalisation_of_ordinary_words"), (6, "deadbeef" * 4)]
    samples = [("".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz0123456789", k=30)), True) for _ in range(300)]
    samples += [(w, False) for w in "the international ordinary words of this text are spelled as usual with lower case letters".split() * 50]
    model = secrets.fit_models(spark.createDataFrame(samples, "string string, is_random boolean"))
    found = secrets.scan(spark.createDataFrame(rows, "doc_id long, text string"), model)
    got = {r[0]: r[1] for r in found.select("doc_id", secrets.spans_as_text(F.col("secrets"))).collect()}
    assert got == {1: "assign:2:26,access:32:52", 2: "random:4:44", 3: "", 4: "", 5: "", 6: "hex:0:32"}


def test_article_text_without_other_parts(spark):
    def page(i, body):
        return (i, f"<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><article><h1>Title {i}</h1>{body}</article>"
                   f"<div class='ad'>Buy now</div><footer>&copy; x</footer></body></html>")

    filler = "<p>" + "some words of a paragraph that is long enough to be text " * 3 + "</p>"
    pages = spark.createDataFrame([page(i, filler * (1 + i % 4)) for i in range(40)], "page_id long, html string")
    odd = spark.createDataFrame([
        page(0, "<p>one &amp; <b>two<br>three<p>four&nbsp;five<div class='comments'><p>Nice post</p></div><script>x='<p>'</script>"),
        (1, None), (2, ""), (3, "<<p>a < b")], "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extract(odd, html_text.fit(pages)).collect()}
    assert got[0] == "Title 0\none & two three\nfour five" and got[1] == got[2] == ""


def test_page_text_after_a_script_with_comparisons():
    for raw in ("<script>for(i=0;i<n;i++)f(i)</script>", "<head><script>if(a<b)c='</head>'</SCRIPT ></head>", "<style>a<b</style>",
                "<textarea><p>no</textarea>", "<title>a<b</title>", "<script src='a.js'></script>"):
        assert [t for t in html_text.parse(f"<p>one</p>{raw}<p>two</p><script>g()</script><p>three").text if t] == ["one", "two", "three"]
    assert [t for t in html_text.parse("<p>one</p><script>never closed <p>two").text if t] == ["one"]


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title><body><article><p>one</p></article></body></html>",
    "<head><meta charset=utf-8><p>one</p>",
    "<article class='post has-sidebar'><p>one</article>",
    "<div class='entry category-social'><p>one</div>",
    "<div><datalist><option>no<option>never</datalist><p>one</div>",
    "<div><button>no</div><p>one",
    "<article data-x=it's><p>one</p></article><i title='a'></i>",
    "<p class=\"a\"\">one</p>",
    "<p title='a > b'>one</p>"])
def test_markup_that_is_common_or_broken(page):
    parsed = html_text.parse(page)
    assert [text for text in parsed.text if text] == ["one"]
    assert all(marker >= 0 for marker in parsed.marker)


def test_broken_tags_take_no_time():
    start = time.monotonic()
    for part in ("<a b", "<a b='", '<a "', "<a b=\"<", "<!", "<p class='x' \""):
        html_text.parse(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 60


def test_wrapped_and_embedded_notices():
    prose = "This tool began as a small script that somebody wrote on a train and it has grown a lot since then. " * 3
    gpl = licenses.TEMPLATES[6][1] + ", or any later version."
    for wording, name in ((gpl, "GPL-3.0"), (licenses.TEMPLATES[1][1] + ", including without limitation", "MIT")):
        wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(wording, 72))
        for text in (wrapped, prose + wording + " " + prose, prose + "\n" + wrapped + "\n" + prose, f"{wording}\n\nLicensed under CC BY 4.0."):
            found = [notice[2] for notice in licenses.find_notices(text)]
            assert found == [name] + ["CC-BY-4.0"] * text.endswith("4.0.")
    assert not licenses.find_notices(prose + "The license of the tool is a matter of taste. " + prose)


def test_score_of_a_very_long_token(spark):
    # A made-up token as long as an embedded picture.
    token = "".join(random.Random(1).choices("abcXYZ019", k=1_000_000))
    ratios = [0.25] * secrets._SIZE**2
    start = time.monotonic()
    (row,) = spark.createDataFrame([(token,)], "token string").select(secrets.score(F.col("token"), ratios).alias("score")).collect()
    assert row.score == 0.25 * (len(token) - 1) and time.monotonic() - start < 60


def test_benchmark_items_are_found_and_others_left(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    items = [(i, " ".join(word() for _ in range(rng.randint(15, 50)))) for i in range(30)] + [(90, None), (91, "too short")]
    rows = [(i, " ".join([*(word() for _ in range(40)), *([items[i][1]] if i < 20 else []), *(word() for _ in range(40))])) for i in range(40)]
    rows += [(50, items[25][1].upper().replace(" ", ", ")), (51, None), (52, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (decontaminate.BLOCK_CHARS, 2000):
        found = decontaminate.find_leaks(docs, benchmark, block_chars=block_chars).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(20)} | {(50, 25)}


def test_every_passage_as_similar_as_asked_is_found():
    rng = random.Random(2)
    items = [(i, " ".join(f"{rng.randrange(10**6)}" for _ in range(40))) for i in range(1500)]
    index = decontaminate.ItemIndex(items)
    for i, text in items:
        changed = " ".join([*"abcd", *text.split()[4:]])
        if decontaminate._similarity(*decontaminate._shingles(changed), *decontaminate._shingles(text)) >= decontaminate.SIMILARITY:
            assert i in {found[0] for found in index.search(changed)}


def test_licenses_differ_by_version(spark):
    lines = ["Text", "This work is licensed under the GNU General Public License, version 2.", "Licensed under CC BY-SA 4.0.",
             "Our licence to talk about anything else is long and has nothing in common with a notice."]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, None), (3, "")], "doc_id long, text string")
    assert [(r.line_no, r.license) for r in licenses.scan_licenses(docs).orderBy("line_no").collect()] == [(1, "GPL-2.0"), (2, "CC-BY-SA-4.0")]


def test_line_model_matches_enumeration():
    import itertools

    import numpy as np

    rng = np.random.default_rng(2)
    model = quality_crf.LineModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    features, lengths = rng.normal(size=(9, 3)), np.array([4, 1, 4])
    got = quality_crf.marginals(model, features, lengths)
    for start, n in ((0, 4), (4, 1), (5, 4)):
        evidence, total, good = features[start : start + n] @ model.weights, 0.0, np.zeros(n)
        for labels in itertools.product((0, 1), repeat=n):
            weight = np.exp(sum(e * y for e, y in zip(evidence, labels, strict=True)) + sum(model.moves[a, b] for a, b in itertools.pairwise(labels)))
            total += weight
            good += weight * np.array(labels)
        assert np.allclose(got[start : start + n], good / total)


def test_quality_on_held_out_documents(spark, data_root):
    from earshot.llm.queries import score_quality

    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = score_quality(spark, f"{data_root}/sf0.01").where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for result in (passages.remove_repeats(none), jaccard_join.join_similar(none), line_dedup.dedup_lines(none), quality_rules.build_ledger(none),
                   secrets.scan(none, secrets.fit_models(secrets.labelled_samples(none))), licenses.scan_licenses(none),
                   decontaminate.find_leaks(none, none.withColumnRenamed("doc_id", "item_id")),
                   html_text.extract(none, html_text.fit(none, "text"), "text", "main"),
                   quality_crf.score(none, quality_crf.fit(none.withColumn("quality", F.lit(1))))):
        assert result.count() == 0


def test_long_lines_that_share_a_passage(spark):
    rng = random.Random(9)
    passage = [f"p{k}" for k in range(50)]
    rows, lines = [], []
    for i in range(60):
        line = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([10, 14, 40, 300]))]
        at = rng.choice([0, 3, len(line)])
        line[at:at] = passage
        # Some are like an earlier line that isn't the first with the passage.
        if i > 20 and rng.random() < 0.5:
            line = list(rng.choice(lines))
            for _ in range(rng.randint(1, len(line) // 16 + 1)):
                line[rng.randrange(len(line))] = "new"
        lines.append(line)
        rows.append((i, " ".join(line)))
    expected = {i: int(any(word_edits(a, b) <= min(len(a), len(b)) // 16 for b in lines[:i])) for i, a in enumerate(lines)}
    got = {r.doc_id: r.n_removed_lines for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == expected and 10 < sum(expected.values()) < 50


def test_passages_of_copies_and_of_documents_with_one_id(spark, monkeypatch):
    def refuse(df):
        raise AssertionError("a table that grows with the corpus is sent to every executor")

    monkeypatch.setattr(F, "broadcast", refuse)
    words = [f"w{k}" for k in range(60)]
    rows = [(3, " ".join(words)), (3, " ".join(words[:20])), (5, " ".join(words)), (5, " ".join(words)), (7, " ".join(["x", *words[30:43], "y"])),
            (8, " ".join(words[:12])), (9, " ".join(words[:12])), (None, " ".join(words[5:20])), (1, None)]
    got = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 99, r.n_words, r.n_removed) for r in got) == [
        (1, 0, 0), (3, 20, 0), (3, 60, 0), (5, 60, 60), (5, 60, 60), (7, 15, 13), (8, 12, 0), (9, 12, 0), (99, 15, 15)]


def test_near_copies_of_one_line_do_not_meet_pair_by_pair(spark):
    rng = random.Random(3)
    base, rows = list(range(64)), []
    for i in range(200):
        # Five changed words, three of them in a row, where four edits are allowed.
        codes = list(base)
        for at in (4 * rng.randrange(1, 8), 40, 41, 42, 4 * rng.randrange(11, 16)):
            codes[at] = rng.randrange(10**6, 10**9)
        rows.append((i, 64, codes))
    lines = spark.createDataFrame(rows, "place long, size int, codes array<long>")
    places = lines.select("place")
    assert line_dedup._pairs_by_rare_runs(lines, places, places).count() < 200


def test_runs_are_chosen_by_how_many_partners_have_them(spark):
    # All lines begin alike, and only the last one is looked up.
    rows = [(i, 32, [*range(16), *range(1000 * (i + 1), 1000 * (i + 1) + 16)]) for i in range(100)]
    lines = spark.createDataFrame(rows, "place long, size int, codes array<long>")
    assert line_dedup._pairs_by_rare_runs(lines, lines.where("place = 99").select("place"), lines.select("place")).count() == 0


def test_few_lines_with_one_opening_are_compared_directly(spark, monkeypatch):
    counted = []
    by_runs = line_dedup._pairs_by_rare_runs

    def spy(lines, rest, partners):
        counted.append(rest.count())
        return by_runs(lines, rest, partners)

    monkeypatch.setattr(line_dedup, "_pairs_by_rare_runs", spy)
    opening = [f"opening{i}" for i in range(10)]
    texts = [" ".join(opening + [f"own{d}x{i}" for i in range(30)]) for d in range(6)]
    texts.append(texts[4].replace("own4x3 ", "other ").replace("own4x20 ", "another "))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_removed_lines for r in line_dedup.dedup_lines(docs).collect()}
    assert found == {d: int(d == 6) for d in range(7)}
    assert counted == [0]


def test_documents_are_shuffled_once_for_both_passes(spark, capsys):
    docs = spark.range(40).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 60), i -> concat('w', i + id div 2))) AS text")
    # Large tables are joined by shuffle; this makes small ones do the same.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = passages.remove_repeats(docs)
        assert sum(r.n_removed > 0 for r in result.collect()) == 39
        capsys.readouterr()
        result.explain()
        assert "ReusedExchange" in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
