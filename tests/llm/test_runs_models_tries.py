"""Periodic runs, the language model and the conversation trie against plain-Python versions.

All texts and conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ticksnap.llm import conversation_trie, language_model, periodic_runs


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs_of(words: list[str], min_words: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // min_periods + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[at : end + q]
            smaller = any(all(a == b for a, b in zip(run, run[p:])) for p in range(1, q))
            if end > at and len(run) >= max(min_words, min_periods * q) and not smaller:
                found.append((at, len(run), q))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _periodic_texts() -> list[str | None]:
    rng, texts = random.Random(1), [None, "", " \n", "na", "na " * 6, "na " * 5, "x " + "a b\t" * 40 + "a c", "é ü " * 4]
    for _ in range(120):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 30]))) for _ in range(rng.randrange(80))]
        at, period = rng.randrange(len(words) + 1), rng.randint(1, 9)
        texts.append(" ".join(w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)))
    return [*texts, texts[-1], "so " + " ".join(f"w{i % 700}" for i in range(9000))]


def test_periodic_runs_equal_a_search_of_all_periods(spark):
    texts = _periodic_texts()
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id int, text string, runs string, id string")
    got = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    report = {r["doc_id"]: r for r in periodic_runs.run_report(docs).collect()}
    assert len(got) == len(report) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = words_of(text)
        runs = runs_of(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs
        dropped = {k for a, n, q in runs for k in range(a + q, a + n)}
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert tuple(report[i])[1:6] == (len(runs), *((*best, 1000 * best[1] // best[2]) if best else (None,) * 4))
    assert [tuple(r) for r in got[len(texts) - 1]["runs"]] == [(1, 9000, 700)]


def test_language_model_counts_and_learns(spark):
    rng = random.Random(3)
    tongues = [[f"{x}{i}" for i in range(40)] for x in "abc"]  # which words follow depends on the words before
    texts = {i: " ".join(rng.choices(rng.choice(tongues), k=rng.randint(20, 60))) for i in range(900)}
    texts |= {900: None, 901: "", 902: "Unseen\tWORDS b1 unseen", 903: "B1 b1"}
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in texts.items()], "doc_id int, text string, score string, n string")
    rows = language_model.score_texts(docs, held_out=(F.col("doc_id") % 5 == 2)).collect()
    tokens = {i: [*words_of(t and t.lower()), None] for i, t in texts.items()}
    counts = Counter(w for i, own in tokens.items() if i % 5 != 2 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (r["doc_id"] % 5 == 2, len(own), total)
        assert r["n_known"] == sum(w in counts for w in own) and abs(r["base_score"] - base) < 1e-6
        assert r["score"] < 0
    unseen = [r for r in rows if r["held_out"] and r["doc_id"] < 900]
    gained = sum(r["score"] - r["base_score"] for r in unseen) / sum(r["n_tokens"] for r in unseen)
    assert 0.2 < gained < math.log10(3) + 0.05  # three equal shares can gain log10(3) at most


def test_model_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    counts = np.sort(rng.integers(5, 900, 3000))[::-1]
    model = language_model.Model(pa.array([f"w{i}" for i in range(3000)], pa.large_string()), counts, int(counts.sum()) + 70, 3040)
    model.weights = rng.normal(size=model.weights.shape).astype(np.float32)
    tokens = language_model.tokenize(pa.array(["w1 w2900 unknown W7"], pa.large_string()), model.known)
    features = model.features(tokens)
    classes = language_model.class_shares(model, model.weights, features[2])
    assert np.allclose(classes.sum(axis=1), 1, atol=1e-5)
    last = 3  # after the same words, every word might follow
    total = classes[last, -1]
    for word in range(len(model.classes)):
        tokens.known[last] = word
        total += 10 ** language_model.token_scores(model, *(x[..., last : last + 1] for x in model.features(tokens)))[0]
    assert abs(total - 1) < 1e-3


def trie_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(words_of(node[-1][1])) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(m), len(x), min(members[x[:-1]]) if x else -1, len(m), len(children[x]), leaves[x], saved[x], digest(i for i in m if len(conversations[i]) == len(x)))
        for x, m in members.items()
    )


def test_conversation_trie_equals_plain_prefixes(spark):
    rng = random.Random(6)
    turns = [("user", "hello there"), ("user", "Hello"), ("bot", "hello there"), ("", ""), ("bot", "a  b\nc"), ("bo", "thello there")]
    conversations = {7 * i: rng.choices(turns, k=rng.choice([1, 2, 3, 5, 9])) for i in range(300)}
    conversations |= {10_000 + i: conversations[7] for i in range(400)} | {20_000: [], 20_001: []}
    rows = [(i, no, role or None, text or None, "clash") for i, own in conversations.items() for no, (role, text) in enumerate(own)]
    rows += [(None, 0, "user", "of no conversation", "clash")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, path string").repartition(5)
    names = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    got = conversation_trie.trie_report(table, names).fillna(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, got)) == trie_of(conversations)


def test_turns_without_a_number_come_first(spark):
    rows = [("b", 1, "user", "one"), ("b", None, "user", "none"), ("a", 0, "user", "none"), ("a", 1, "user", "one"), ("a", 1, "user", "one")]
    nodes = conversation_trie.prefix_trie(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"))
    assert sorted((r["depth"], r["conv_id"], r["n_convs"]) for r in nodes.collect()) == [(0, "a", 2), (1, "a", 2), (2, "a", 2), (3, "a", 1)]
