"""The trie of conversations, periodic runs and fingerprints against plain versions, on rows made up for the test."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vinrich.llm import fingerprints, periodic_runs, prefix_trie

RANDOM = random.Random(3)


def plain_trie(convs):
    """``convs``: conv_id to its list of (role, text)."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}

    def below(path):
        return [path, *itertools.chain.from_iterable(below(q) for q in children[path])]

    rows = set()
    for path, found in members.items():
        under = below(path)
        ends = ",".join(str(c) for c in sorted(found) if len(convs[c]) == len(path))
        rows.add((
            min(found), len(path), min(members[path[:-1]]) if path else None, len(found), len(children[path]),
            sum(not children[p] for p in under), sum((len(members[p]) - 1) * len(p[-1][1]) for p in under if p),
            hashlib.sha256(ends.encode()).hexdigest()))
    return rows


TURNS = "extra string, conv_id long, turn long, role string, text string, edge string"


@pytest.mark.parametrize("shard_turns", [1 << 19, 1000, 40])
def test_trie_matches_plain_version(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    # Made-up chats: few different turns, one opening and one whole chat that many share, a very long one.
    convs = {c: [(RANDOM.choice("ua"), RANDOM.choice(["", "hi", "née", "ok"])) for _ in range(RANDOM.randint(0, 5))] for c in range(-5, 60)}
    convs |= {c: [("u", "same"), ("a", "reply"), ("u", "bye")][: 2 + c % 2] for c in range(100, 160)}
    convs |= {200: [("u", str(k % 3)) for k in range(45)], 201: [("u", str(k % 3)) for k in range(30)]}
    convs |= {202: convs[200], 203: convs[200][:16], 204: convs[200][:8]} | {c: [] for c in range(300, 300 + 4 * prefix_trie.LISTED)}
    rows = [("x", c, k, None if (r, t) == ("u", "") else r, t or None, "y") for c, turns in convs.items() for k, (r, t) in enumerate(turns)]
    rows.append((None, None, None, None, None, None))
    convs = {c: [("" if x == ("u", "") else x[0], x[1]) for x in turns] for c, turns in convs.items()}
    RANDOM.shuffle(rows)
    got = prefix_trie.build(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in convs] + [(None,)], "conv_id long"))
    listed = [tuple(r) for r in got.collect()]
    assert len(listed) == len(set(listed)) and set(listed) == plain_trie(convs)


def test_trie_of_nothing_and_of_repeated_rows(spark):
    assert prefix_trie.build(spark.createDataFrame([], TURNS)).collect() == []
    # A null number comes first, and a repeated row is a turn of its own.
    rows = [("", 1, 1, "u", "b", ""), ("", 1, None, "u", "a", ""), ("", 1, 1, "u", "b", "")]
    got = {tuple(r) for r in prefix_trie.build(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == plain_trie({1: [("u", "a"), ("u", "b"), ("u", "b")]})


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q), q)
                start = None
    return sorted((s, e - s, q) for (s, e), q in found.items())


def plain_collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def periodic_texts():
    """Made-up texts of few words, with loops of all sizes, loops in loops, and none at all."""
    yield from ["", None, " \t\n", "a", "a a a a a", "a a a a a a", "a A a A a A a A", "x " * 3000]
    for _ in range(150):
        text = []
        for _ in range(RANDOM.randint(1, 4)):
            loop = RANDOM.choices("abc", k=RANDOM.randint(1, 30))
            text += (loop * 9)[: RANDOM.randint(1, 8 * len(loop))] + RANDOM.choices("abcdefg", k=RANDOM.randint(0, 9))
        yield RANDOM.choice([" ", "\n", " \x0b "]).join(text)
    inner = ["a", "b"] * 5 + ["c"]
    yield " ".join(inner * 6 + ["é"])
    # This sequence holds no stretch that repeats more than twice, however long it gets.
    yield " ".join("ab"[bin(k).count("1") % 2] for k in range(5000))
    yield " ".join([*("u%d" % k for k in range(700))] * 5)


@pytest.mark.parametrize("tile", [1 << 20, 64])
def test_runs_match_plain_version(spark, tile):
    texts = list(periodic_texts())
    rows = [(k, t, "own") for k, t in enumerate(texts)] + [(None, texts[9], None), (9, texts[9], "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.find_runs(docs, tile)
    got = found.select("text", "runs", "collapsed").collect()
    assert len(got) == len(rows)
    for text, runs, rest in got:
        words = (text or "").split()
        want = plain_runs(words)
        assert [tuple(r) for r in runs] == want, text
        assert rest == plain_collapsed(words, want)
    assert periodic_runs.find_runs(docs.limit(0)).collect() == []


def test_a_long_loop_takes_no_long_time():
    words = np.repeat(np.uint64(5), 1 << 20)
    assert list(periodic_runs.repeats(words, 1, 1 << 18)) == [(0, 1 << 20, 1)]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_fingerprints_estimate_containment(spark):
    prose = lambda n: " ".join(str(RANDOM.randint(0, 10**6)) + "x" for _ in range(n))
    long, middle, short = prose(6000), prose(240), prose(60)
    pairs = [
        (long, " ".join(long.split()[:3000])), (long, " ".join(long.split()[1000:1400])), (long, prose(3000)), (short, short.upper()),
        (short, " ".join(short.split()[:40]) + " " + prose(20)), ("a b", "A  b"), ("a b", "b a"), ("", None), ("", "a"), (long + " " + middle, middle)]
    df = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fingerprints.fingerprint("a").alias("x"), fingerprints.fingerprint("b").alias("y"),
        fingerprints.fingerprint(F.concat_ws(" ", "a", "b")).alias("joined"))
    near, both = fingerprints.likeness(F.col("x"), F.col("y")), fingerprints.merged(F.array("x", "y"))
    for a, b, near, both, joined in df.select("a", "b", near, both, "joined").collect():
        one, two = shingles(a), shingles(b)
        want = len(one & two) / min(len(one), len(two)) if one and two else float(one == two)
        assert abs(near - want) <= (0.15 if len(one | two) > fingerprints.LEAST else 0), (len(one), len(two))
        if len(one) > 5 < len(two):
            # Joining two texts adds the four shingles across the seam and loses none.
            assert len(set(joined.split(",")) ^ set(both.split(","))) <= 8
