"""Phrases, test passages and fill-in-the-middle texts against plain-Python versions, with odd rows mixed in.

All texts are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stationflow.llm import collocations, decontamination, infilling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    vocabulary = ["river", "Stone", "the", "of", "a", "bridge.", "été", "Über;", "garden\t", "walks,", "light\n", "x1-y2", "?", "the the"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 150))) for _ in range(70)]
    texts += [texts[0], None, "", " \n\t ", ".", "one", "a <M> mark", "x " * 3000, "\U0001f600é" * 40, " the  end "]
    return [(i, text, [None, "en", "de"][i % 3], "kept") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """The texts with a repeated row, a missing id and a column named like a result."""
    return spark.createDataFrame([*rows, rows[0], (None, "the river of light", "en", "kept")],
                                 "doc_id long, text string, lang string, items string")


def all_phrases(rows, min_count=10):
    """Every phrase of two or three words with its counts, by looking at all of them."""
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= min_count}
        for p, a in frequent.items():
            if any(100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in frequent.items() if len(q) == 3):
                continue
            score, k = min((1_000_000 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
            found.append((lang, " ".join(p), a, seen[p[:k]], seen[p[k:]], sizes[lang], score))
    return found


@pytest.mark.parametrize("common", [1_000_000, 40])
def test_phrases_equal_a_full_count(spark, rows, documents, common, monkeypatch):
    monkeypatch.setattr(collocations, "COMMON", common)
    phrases = collocations.mine_phrases(documents)
    want = all_phrases([*rows, rows[0], (None, "the river of light", "en", "kept")])
    assert len(want) > 50
    assert sorted(map(tuple, phrases.collect())) == sorted(want)
    best = sorted((r for r in want if r[0] == "en"), key=lambda r: (-r[6], -r[2], r[1].encode()))[:5]
    ranked = collocations.strongest(phrases, 5).where("grp = 'en'").orderBy("rank")
    assert [r["phrase"] for r in ranked.collect()] == [r[1] for r in best]
    assert collocations.mine_phrases(documents.limit(0)).isEmpty()


def test_scores_stay_exact_beyond_64_bits(spark):
    n = 3_000_000_000_017
    parts = spark.createDataFrame([("en", "new", n + 5), ("en", "york", n + 1)], "grp string, phrase string, n long")
    cut = collocations.weakest_cuts(spark.createDataFrame([("en", "new york", n)], "grp string, phrase string, a long"), parts)
    assert cut.first()["score"] == 1_000_000 * n * n // ((n + 5) * (n + 1))


def passages_of(text, items, width=10):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))

    own, hit, found = words(text), set(), set()
    for item, body in items:
        theirs = words(body)
        for k in range(max(1, len(theirs) - width + 1) if theirs else 0):
            window = theirs[k:k + width]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(own), hit, sorted(found)


def test_passages_equal_a_full_comparison(spark, rows, documents):
    long = rows[3][1]
    items = [(1, " ".join(long.upper().split()[5:40])), (2, rows[8][1][:200]), (10, "Garden of light"), (4, None), (5, "?!"),
             (6, "the"), (7, "no such words here at all and none of them anywhere else")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(documents.where("doc_id is not null"), benchmark, ["doc_id", "text"])
    assert found.count() == len(rows) + 1
    for row in found.collect():
        n, hit, ids = passages_of(row["text"], items)
        assert row["n_words"] == n
        assert [w for p in row["passages"] for w in range(p["start"], p["end"])] == sorted(hit)
        assert row["items"] == ids
    assert decontamination.find_passages(documents, benchmark.limit(0)).where("size(passages) > 0").isEmpty()
    assert decontamination.find_passages(documents.limit(0), benchmark).isEmpty()


def test_passages_are_cut_or_texts_dropped(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Before, {passage.title()}. After it?"), (2, "Left - as it was."), (3, None)], "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert dict(map(tuple, decontamination.without_passages(found).collect())) == {
        1: "Before, After it?", 2: "Left - as it was.", 3: None}
    assert sorted(r["doc_id"] for r in decontamination.without_contaminated(found).collect()) == [2, 3]


def infilled(doc_id, text):
    """Form, prefix, middle and output of a text, from a list of all its units."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilled_texts_can_be_undone(spark, rows, documents, monkeypatch):
    monkeypatch.setattr(infilling, "PIECE_UNITS", 7)
    every = [*rows, rows[0], (None, "the river of light", "en", "kept")]
    want = sorted((str(i), *infilled(i, text), text or "") for i, text, *_ in every)
    texts = infilling.infill_texts(documents)
    assert sorted((str(i), form, text) for i, form, text in texts.collect()) == sorted((w[0], w[2], w[5]) for w in want)

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    digests = infilling.infill_digests(documents).collect()
    assert sorted(map(str, ((str(r[0]), *r[1:]) for r in digests))) == sorted(
        str((*w[:5], sha(w[5]), sha(w[6]))) for w in want)
    assert {r["form"] for r in digests} == {"plain", "psm", "spm"}
    assert infilling.infill_digests(documents.select("doc_id", F.lit(None).cast("string").alias("text")).limit(0)).isEmpty()
