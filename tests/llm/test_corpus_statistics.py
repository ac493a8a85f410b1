"""Source audit, text quality and phrases, each against a plain Python version; odd rows included."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from docweave.llm import divergence, phrases, quality, queries

DOCS = "doc_id long, text string, lang string, source string, rank int, value string"
WORDS = "amber river stone lantern copper meadow violet harbour winter Signal orchard Été ß naïve 中文 x".split()


def table(seed, n, words=9):
    """Texts made up for the test, with nulls, odd white space, marks, repeats and long ones."""
    pick = random.Random(seed)
    gaps = [" "] * 12 + ["  ", "\t", "\n", ", ", ". ", "! ", "\x0b", "\x00", "-", "'", " ", " ", "; "]
    rows = [(None, None, None, None, 1, "x"), (1, "", "", "", 1, "x"), (2, "The. the, THE", None, "s0", 1, "x"),
            (2, "The. the, THE", None, "s0", 1, "x"), (3, "river " * 5000, "en", "long", 1, "x"), (4, " .,\t\n", "zz", "s1", 1, "x")]
    for i in range(n):
        own = pick.choices(WORDS, weights=range(len(WORDS), 0, -1), k=pick.randint(1, 12 * words))
        text = "".join(w + pick.choice(gaps) for w in own)
        rows.append((10 + i, text, pick.choice(["en", "en", "de", None]), pick.choice(["s0", "s0", "s1", "s2", "é", None]), 1, "x"))
    return rows


def divergence_by_hand(rows, least, top):
    group, lang, docs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, own, source, *_ in rows:
        own, source = own or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        group[own, source].update(terms)
        lang[own].update(terms)
        docs[own].update(set(terms))
    out = set()
    kept = {own: [t for t in lang[own] if docs[own][t] >= least] for own in lang}

    def share(counts, own, term):
        total = sum(counts[t] for t in kept[own]) + 2 * len(kept[own])
        return 1 + 10**9 * (counts[term] + 2) // total

    for own, source in group:
        p = {t: share(group[own, source], own, t) for t in kept[own]}
        pairs = []
        for other in [s for o, s in group if o == own and s != source]:
            q = {t: share(group[own, other], own, t) for t in kept[own]}
            pairs.append((-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in p), other.encode()))
        q = {t: share(lang[own], own, t) for t in p}
        terms = [(-((p[t] - q[t]) ** 2 // (p[t] + q[t])), t.encode()) for t in p if group[own, source][t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(own, source, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("top", [1, 3, 10])
def test_source_divergence(spark, top):
    rows = table(1, 150)
    df = spark.createDataFrame(rows, DOCS)
    found = [tuple(r[c] for c in ("lang", "source", "part", "item", "value", "rank"))
             for r in divergence.source_divergence(df, top=top).collect()]
    assert len(found) == len(set(found)) and set(found) == divergence_by_hand(rows, 10, top)
    assert divergence.source_divergence(df.limit(0)).count() == 0


def test_skyband_keeps_every_possible_leader(spark):
    pick = random.Random(4)
    rows = [("en", pick.choice("ab"), f"t{i:04}", pick.randint(1, 30), pick.randint(1, 60)) for i in range(3000)]
    df = spark.createDataFrame(rows, "lang string, source string, term string, n long, n_lang long").repartition(1)
    found = {(r.source, r.term) for r in divergence.skyband(df, 4).collect()}
    want = {(s, t) for _, s, t, n, m in rows
            if sum(s == z and u < t and x >= n and y <= m for _, z, u, x, y in rows) < 4}
    assert found == want


def test_quality_counts(spark):
    rows = table(2, 80)
    df = spark.createDataFrame(rows, DOCS)
    found = sorted((tuple(r)[:6] for r in quality.compression_quality(df).collect()), key=str)
    want = []
    for key, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in range(3)}
        want.append((key, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                     len(lines) - len(set(lines)), len(covered)))
    assert found == sorted(want, key=str)
    assert quality.compression_quality(df.limit(0)).count() == 0


def test_repetitive_and_incompressible_texts_are_told(spark):
    pick = random.Random(6)
    letters = "etaoinshrdlucmfwypvbgk"
    lexicon = ["".join(pick.choices(letters, weights=range(22, 0, -1), k=pick.randint(2, 9))) for _ in range(4000)]
    weights = [1 / (i + 3) for i in range(4000)]

    def prose(n):
        return " ".join(pick.choices(lexicon, weights, k=n))

    noise = "".join(pick.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=9000))
    texts = {"good": [prose(60), prose(600), prose(20_000)], "short": ["", "a b c", None],
             "repetitive": ["buy now " * 100, prose(1500) + " spam ham eggs" * 900, "x" * 50_000],
             "incompressible": [noise, prose(900) + noise]}
    rows = [(i, t, want) for want, own in texts.items() for i, t in enumerate(own)]
    df = spark.createDataFrame(rows, "n long, text string, want string")
    df = df.selectExpr("concat(want, n) as doc_id", "text")
    assert {r.doc_id: r.verdict for r in quality.compression_quality(df).collect()} == {f"{w}{i}": w for i, _, w in rows}


def phrases_by_hand(rows, least, top):
    count, size = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(words)
            for k in (1, 2, 3):
                count[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, own in count.items():
        longer = defaultdict(int)
        for p, a in own.items():
            if len(p) == 3 and a >= least:
                longer[p[:2]], longer[p[1:]] = max(longer[p[:2]], a), max(longer[p[1:]], a)
        found = []
        for p, a in own.items():
            if len(p) == 1 or a < least or (longer[p] and 100 * longer[p] >= 50 * a):
                continue
            cuts = [(10**6 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, size[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("chunk", [phrases.CHUNK_BYTES, 60])
def test_phrases(spark, chunk):
    copied = "one quiet evening by the old mill they met again and spoke of nothing"
    rows = table(3, 300) + [(1000 + i, f"Well, {copied}. So it was", "en", "s0", 1, "x") for i in range(12)]
    df = spark.createDataFrame(rows, DOCS).repartition(5)
    for least, top in ((10, 40), (3, 5000)):
        found = phrases.collocations(df, least=least, top=top, chunk=chunk).collect()
        assert sorted(map(tuple, found)) == phrases_by_hand(rows, least, top)
    graph = phrases.phrase_graph(df, chunk=chunk)
    whole = {" ".join(r.words): r.n for r in phrases.fixed_runs(graph).collect()}
    assert whole[copied] == 12
    assert phrases.collocations(df.limit(0)).count() == 0


def test_chunks_carry_words_over():
    text = "".join(random.Random(8).choices("ab cd. \t\n,é", k=3000)).encode()
    whole = [w for run in phrases.runs(text) for w in run]
    parts = list(phrases.runs(text, 50))
    assert len(parts) > 20 and [w for i, run in enumerate(parts) for w in run[2 * (i > 0):]] == whole


def test_query_columns(spark, tmp_path):
    rows = table(5, 60)
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.text_quality(spark, str(tmp_path)).collect()}
    for key, text, *_ in rows:
        r = found[key]
        failed = r.n_words < 50 or r.n_repeat_words / r.n_words > 0.5
        assert r.base_failed == failed and r.kept == (not failed and r.verdict in ("good", "short"))
        assert math.isclose(r.n_words, len((text or "").encode().split()))
