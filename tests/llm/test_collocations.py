"""Phrase mining against counting in plain Python."""

import collections
import random
import re

from earshot.llm import collocations


def phrases_of(rows, least, top):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\f\r]", small):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * count[p[i:j]]}
        scored = []
        for phrase in frequent.keys() - inside:
            a = count[phrase]
            score, _, left, right = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                                        for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def rows_for(seed):
    rng = random.Random(seed)
    words = ["The", "the", "of", "new", "york", "New", "é", "É", "à b", "\x1f", "x1", "long-word"]
    rows = [(rng.choice(["en", "fr", None, ""]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", " ; "])
                                                         for _ in range(rng.randint(0, 200)))) for _ in range(300)]
    return [*rows, ("en", None), ("en", ""), ("en", " .,"), ("xx", "one two"), ("en", "the of " * 5000)]


def test_phrases_by_brute_force(spark):
    rows = rows_for(3)
    docs = spark.createDataFrame(rows, "lang string, text string")
    for least, top in ((30, 2000), (3, 40)):
        assert sorted(map(tuple, collocations.mine(docs, least=least, top=top).collect())) == phrases_of(rows, least, top)


def test_a_text_in_parts_has_the_same_phrases(monkeypatch):
    text = " ".join(text or "" for _, text in rows_for(4)[:20]) + " word" * 100 + " " + "x" * 500 + " end"
    data = text.encode().translate(collocations._PLAIN)

    def counted(size):
        monkeypatch.setattr(collocations, "CHUNK_BYTES", size)
        count = collections.Counter()
        for part, repeated in collocations._parts(data):
            words = collocations._Words("en", part, repeated)
            for n in range(1, 5):
                count.update((n, h) for h in words.hashes(n)[words.phrases(n)].tolist())
        return count

    whole = counted(1 << 20)
    assert all(counted(size) == whole for size in (40, 97, 1000))


def test_no_texts(spark):
    assert collocations.mine(spark.createDataFrame([], "lang string, text string")).count() == 0
