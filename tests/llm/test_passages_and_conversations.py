"""Benchmark passages, repair of conversations and their shared beginnings, each
against a plain version on made-up rows."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from posada.llm.contamination import find_contamination
from posada.llm.contraction import NODE, subtree_totals
from posada.llm.prefixes import prefix_trie
from posada.llm.repair import audit_conversations, cheapest_edits

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_passages(docs, items, length=10):
    """Look every window of words up in a dictionary of the items' windows."""
    passages = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        size = min(length, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            passages[tuple(words[i:i + size])].add(str(item_id))
    found = []
    for doc_id, text in docs:
        words, hit, ids = words_of(text), set(), set()
        for size in {len(p) for p in passages}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in passages:
                    hit |= set(range(i, i + size))
                    ids |= passages[tuple(words[i:i + size])]
        found.append((doc_id, len(words), len(hit), sorted(ids - {"None"})))
    return sorted(found, key=str)


def found_passages(docs, items):
    found = find_contamination(docs, items).select("doc_id", "n_words", "n_hit", "items")
    return sorted(((d, w, h, list(i)) for d, w, h, i in found.collect()), key=str)


def test_passages_match_a_dictionary_of_windows(spark):
    rng = random.Random(4)
    # Few different words, so that items, shingles and single words repeat a lot.
    text = lambda n: " ".join(rng.choice(["a", "B", "é", "É", "d2", "e"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([0, 1, 3, 9, 10, 11, 14, 30, 30])] + [(None, text(12)), (20, None)]
    items.append((21, items[7][1]))
    docs = [(i, text(n)) for i, n in enumerate([0, 1, 2, 9, 10, 40, 300])] + [(7, None), (None, "..."), (8, "x " * 50)]
    docs += [(30 + k, f"{text(5)}, {t}! {text(7)}") for k, (_, t) in enumerate(items) if t]
    docs += docs[-1:] + [(50, items[7][1] + " zz " + items[8][1][:40])]
    item_rows = spark.createDataFrame(items, "item_id long, text string")
    doc_rows = spark.createDataFrame(docs, "doc_id long, text string")
    assert found_passages(doc_rows, item_rows) == plain_passages(docs, items)
    longer = [x for x in items if len(words_of(x[1])) >= 10]
    assert found_passages(doc_rows, spark.createDataFrame(longer, item_rows.schema)) == plain_passages(docs, longer)


def test_passages_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "one two", 5, "kept")], "doc_id long, text string, n_hit int, other string")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert [r.asDict() for r in find_contamination(docs, items).collect()] == [
        {"doc_id": 1, "other": "kept", "n_words": 2, "n_hit": 2, "items": ["1"]}]
    assert find_contamination(docs, items.limit(0)).collect()[0].n_hit == 0
    assert find_contamination(docs.limit(0), items).count() == 0


FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_audit(turns):
    """Search all edits by cost and then letters, without dynamic programming."""
    turns = sorted(((n is not None, n or 0, r or "", t or "") for n, r, t in turns))
    turns = [(n if known else None, r, t) for known, n, r, t in turns]
    numbers, seen, faults = [n for n, _, _ in turns if n is not None], set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, lines = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            break
        if (at, last) in done:
            continue
        done.add((at, last))
        steps = [("I", 2, at, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last, lines))
            if faults[at] not in ("blank", "duplicate"):
                left = int(faults[at] == "truncated")
                steps.append(("K", left, at + 1, role, text))
                steps += [("R", 2 + left, at + 1, role, text) for role in ("user", "assistant")]
        for letter, price, after, role, text in steps:
            if (last, role[:1]) in FOLLOWS:
                heapq.heappush(heap, (cost + price, audit + letter, after, FOLLOWS[last, role[:1]], lines + (f"{role}:{text}",)))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repair_matches_a_search_of_all_edits(spark):
    # Conversations made up for this test, with all kinds of faults.
    rng = random.Random(5)
    conversations = {i: [(rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "system", "tool", "", None]),
                          rng.choice(["Yes.", "No?", "Well", " ", None, "Étage!\n", f"It is {rng.random()}."]))
                         for _ in range(rng.randrange(1, 14))] for i in range(150)}
    conversations[None] = [(1, "user", "Hello."), (1, "user", "Hello."), (2, "assistant", "Hi")]
    rows = [(c, *turn, 7) for c, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    found = {r[0]: tuple(r[1:]) for r in audit_conversations(turns).collect()}
    assert found == {c: plain_audit(t) for c, t in conversations.items()}
    assert audit_conversations(turns.limit(0)).count() == 0


def test_repair_of_a_long_conversation_follows_all_checkpoints():
    codes = bytes([4, 8] * 50_000)  # user and assistant in turn
    assert "".join(cheapest_edits(codes)) == "K" * len(codes)
    assert "".join(cheapest_edits(codes[1:])) in ("D" + "K" * (len(codes) - 2), "I" + "K" * (len(codes) - 1))


def plain_trie(turns, conversations):
    said = defaultdict(list)
    for c, turn, role, text in turns:
        said[c].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple((r, t) for _, _, r, t in sorted(said[c])) for c in {*conversations, *said} if c is not None}
    members = defaultdict(list)
    for c, turns_of in whole.items():
        for depth in range(len(turns_of) + 1):
            members[turns_of[:depth]].append(c)
    rows = []
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in inside if whole[c] == node)))
        rows.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children),
                     len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_matches_a_dictionary_of_prefixes(spark):
    rng = random.Random(6)
    turns = [(c, turn, rng.choice(["user", None]), rng.choice(["a", "bb", "ccc"])) for c in range(60)
             for turn in range(rng.randrange(7))]
    turns += [(c, turn, "user", f"text {turn}") for c in (70, 71) for turn in range(40)] + [(None, 1, "user", "a"), (72, None, None, None)]
    ids = [*range(60), 80, 81, None, 80]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("x"))
    known = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    assert sorted((tuple(r) for r in prefix_trie(rows, known).collect()), key=str) == plain_trie(turns, ids)
    assert prefix_trie(rows.limit(0), known.limit(0)).count() == 0
    assert [r.n_convs for r in prefix_trie(rows.limit(0), known).collect()] == [62]


@pytest.mark.parametrize("reach", [1, 3, 10_000])
def test_subtree_totals(spark, reach):
    """A path, a mixed tree and a bushy forest, whose parents come before their children."""
    rng = random.Random(reach)
    parents = [None] + [max(0, i - rng.randrange(1, reach + 1)) for i in range(1, 120)] + [None]
    ids = [(rng.getrandbits(62), rng.getrandbits(62)) for _ in parents]
    weights = [rng.randrange(9) for _ in parents]
    totals = weights[:]
    for i in range(len(parents) - 1, 0, -1):
        if parents[i] is not None:
            totals[parents[i]] += totals[i]
    nodes = spark.createDataFrame([(ids[i], None if p is None else ids[p], parents.count(i), weights[i])
                                   for i, p in enumerate(parents)], f"node {NODE}, parent {NODE}, n_children int, weight long")
    assert {tuple(r.node): r.weight for r in subtree_totals(nodes, ["weight"]).collect()} == dict(zip(ids, totals))
