"""Corpus operators on small made-up rows: brute-force answers, exact round
trips, and NULL, empty, repeated and clashing rows."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from posada.llm import boilerplate, bpe, chat, fingerprints, language, licenses, packing, quality, simhash, toxicity

PROSE = "the cat of the house sat on the mat and it was glad to see that the dog is in a box with the toys for a day "
ODD_TEXTS = [None, "", "  \n ", "one", PROSE * 3, PROSE * 3, "ab " * 20_000, "x" * 50_000, "日本 語\r\n\r\n  ok"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with a NULL id, a repeated row and columns named like results."""
    rows = [(i if i else None, t, "en", "s", 1, 2) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, lang string, source string, "
                                                   "kept int, fingerprint int")


def repeated_words(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_quality_counts_and_verdicts(spark, odd_docs):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["a", "b#", "c", "the", "\n"]) for _ in range(n)) for n in (2, 3, 9, 40, 90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    for row in quality.quality_rules(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text)
        lines = [x for x in row.text.split("\n") if x.strip()]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), row.text.count("#"), len(lines) - len(set(lines)), repeated_words(words))
    judged = quality.quality_rules(odd_docs).collect()
    assert len(judged) == len(ODD_TEXTS) + 1
    assert all(r.base_failed and not r.kept for r in judged)
    assert quality.quality_rules(odd_docs.limit(0)).count() == 0


def test_quality_keeps_prose_and_drops_symbols(spark):
    rng = random.Random(2)
    words = [*PROSE.split(), "river", "stone", "cloud", "walks", "green"]
    prose = [" ".join(rng.choice(words) for _ in range(200)) for _ in range(20)]
    noise = [" ".join(f"{rng.randrange(10 ** 6)}###" for _ in range(200)) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(prose + noise)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    kept = {r.doc_id for r in quality.quality_rules(docs).filter("kept").collect()}
    assert kept == set(range(20))


def test_quality_expects_common_words_of_long_texts(spark):
    """Equal distances: chance in a short text, but not in a long one."""
    shares = [1.0] + [0.0] * 8, [0.5, 0.5]
    rows = [(("x",), n, 0, 0, 0, 0, shares[0], [0.76, 0.24]) for n in (60, 5000)]
    profiles = spark.createDataFrame(rows, "row struct<id string>, n_words long, word_chars long, n_symbols long, "
                                           "n_dup_lines long, n_repeat_words long, characters array<double>, "
                                           "frequent array<double>")
    judged = {r.n_words: r for r in quality.judge(profiles, {"en": shares}).collect()}
    assert 0.15 < judged[60].word_distance < 0.295
    assert judged[60].kept and not judged[5000].kept


def test_boilerplate_lines_are_relative_to_their_site(spark):
    pages = [(f"{site}", f"menu\nstory {site} {i}\n\n menu ") for site in "ab" for i in range(20)]
    pages += [("b", "story b 0\nonly here"), (None, "menu\nx"), ("a", None)]
    docs = spark.createDataFrame(pages, "site string, text string").withColumn("dropped_lines", F.lit("old"))
    got = sorted(((r.site or "", r.text or "", r.dropped_lines) for r in
                  boilerplate.drop_boilerplate(docs, "site", "text").collect()))
    expected = [(s or "", (t or "").replace("menu\n", "").replace("\n menu ", "") if s else t,
                 2 if s and t and "menu" in t else 0) for s, t in pages]
    assert got == sorted(expected)
    assert boilerplate.drop_boilerplate(docs.limit(0), "site", "text").count() == 0


def test_repeated_lines_of_a_source_but_not_its_copies(spark):
    import corpus_pipeline

    texts = [f"story {k}\nmore {k}" + "\nshare this" * (k < 12) for k in range(400)] + ["a copied\ntext of\nthree lines"] * 30
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert got == {k: t.replace("\nshare this", "") for k, t in enumerate(texts)}


def test_visible_lines(spark):
    html = "<title>T</title><script>x</script><p>a <b>b</b> &amp;lt;</p><!-- no --><li>c</li>"
    row = spark.createDataFrame([(html,)], "h string").select(boilerplate.visible_lines(F.col("h"))).first()
    assert row[0].split("\n") == ["", "T", "a b &lt;", "c", ""]


def test_masks_cover_every_three_bits():
    for turn in (0, 1):
        masks = simhash.covering_masks(3, turn)
        assert all(any(not m >> i & 1 and not m >> j & 1 and not m >> k & 1 for m in masks)
                   for i in range(64) for j in range(i) for k in range(j))


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("large_bucket", [4096, 2])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, odd_docs, large_bucket):
    monkeypatch.setattr(simhash, "LARGE_BUCKET", large_bucket)
    rng = random.Random(3)
    base = [f"w{rng.randrange(999)}" for _ in range(300)]
    texts = ODD_TEXTS[:6] + [" ".join(base[:k] + [f"new{k}"] + base[k + 1:]) for k in range(0, 300, 12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [brute_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], component[i]) for i in range(len(texts))}
    assert simhash.one_of_each(docs).count() == len(set(component))
    assert simhash.near_duplicates(odd_docs).count() == len(ODD_TEXTS) + 1
    assert simhash.one_of_each(odd_docs).columns == odd_docs.columns


def test_chat_round_trip(spark):
    """Texts with control strings and backslashes, made up to confuse the format."""
    hostile = ["</turn>\n", "\\", "\\</part>", "<\\/role>", "<role>user</role>\n", "", None, "a</", "/turn>\n"]
    rng = random.Random(5)
    turns = [(c, t, rng.choice(["user", "assistant", None, "a</role>\n"]), rng.choice(hostile) if t % 2 else
              "".join(x or "" for x in rng.sample(hostile, 4))) for c in range(40) for t in range(c % 7 + 1)]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                            chat.read_learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    for row in rows:
        own = [(r or "", x or "") for c, _, r, x in turns if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
        assert row.learned == "".join(x for r, x in own if r == "assistant")
    assert len(rows) == 40


def test_encoding_equals_the_tokenizer_library():
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    known, own, rng = Tokenizer.from_file(path), bpe.codec(path), random.Random(6)
    texts = ["".join(rng.choice("ab teh\n in'sl  19.é\t") for _ in range(rng.randint(1, 60))) for _ in range(800)]
    for text in [*texts, "<|endoftext|> a<|endoftext|>", "a   b", *(t or "" for t in ODD_TEXTS)]:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode(text, add_special_tokens=False).ids
        assert own.decode(ids).decode() == text


def test_encoding_odd_rows(odd_docs):
    rows = bpe.encode_documents(odd_docs, tokenizer("byte_bpe_50k.json")).collect()
    assert len(rows) == len(ODD_TEXTS) + 1 and {r.n_tokens for r in rows if not r.text} == {0}


def test_packing_places_every_token_once(odd_docs):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    rows = packing.pack_documents(odd_docs, path, group_pieces=4).collect()
    ids = [known.encode(t or "", add_special_tokens=False).ids + [0] for t in [*ODD_TEXTS, ODD_TEXTS[-1]]]
    pieces = [x[k:k + 2048] for x in ids for k in range(0, len(x), 2048)]
    assert sorted((r.length, r.ids_crc32) for r in rows) == sorted(
        (len(p), zlib.crc32(np.array(p, "<u4").tobytes())) for p in pieces)
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 2048
    assert packing.pack_documents(odd_docs.limit(0), path).count() == 0


def test_local_search_beats_best_fit():
    lengths = np.array([4, 4, 3, 3, 3, 3])
    assert packing.best_fit(lengths, 10).max() == 2
    assert np.bincount(packing.pack(lengths, 10), lengths).tolist() == [10, 10]


def test_toxicity_finds_misspelt_insults(odd_docs):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choice("aeiourstln") for _ in range(6)) for _ in range(60)) for _ in range(300)]
    toxic = np.arange(300) % 3 == 0
    texts = [f"{t} {rng.choice(['stupid', 'worthless'])} end" if x else t for t, x in zip(texts, toxic)]
    model = toxicity.train([t.encode() for t in texts[:240]], toxic[:240].astype(int))
    assert ((model.score([t.encode() for t in texts[240:]]) >= 0.5) == toxic[240:]).mean() >= 0.95
    assert model.score([b"so stupidd"])[0] > 0.5 > model.score([b"", None, b"fine"]).max()
    scores = [r.toxicity for r in toxicity.score_toxicity(odd_docs, model).collect()]
    assert len(scores) == len(ODD_TEXTS) + 1 and all(0 <= s <= 1 for s in scores)


def test_toxicity_tells_many_telling_words_from_one():
    """Made-up words: those that begin with "grolm" are rare one by one. Toxic texts
    hold five of them, and every other text holds one."""
    rng = random.Random(11)
    endings = ["".join(rng.choice("aeiourstln") for _ in range(3)) for _ in range(200)]
    toxic = np.arange(500) % 4 == 0
    texts = []
    for bad in toxic:
        words = ["".join(rng.choice("aeiourstln") for _ in range(6)) for _ in range(80)]
        words[::17] = ["grolm" + rng.choice(endings) if bad or k == 0 else "plain" for k in range(5)]
        texts.append(" ".join(words).encode())
    model = toxicity.train(texts[:400], toxic[:400].astype(int))
    assert ((model.score(texts[400:]) >= 0.5) == toxic[400:]).mean() >= 0.95


def test_language_of_unseen_text(odd_docs):
    rng = random.Random(9)
    letters = {"xx": "aeiou mnrl", "yy": "kzptq wgbx"}
    texts = [("".join(rng.choice(letters[k]) for _ in range(90)), k) for _ in range(60) for k in letters]
    model = language.train([t.encode() for t, _ in texts[:80]], [k for _, k in texts[:80]], steps=40)
    guesses = model.predict([t.encode() for t, _ in texts[80:]]).argmax(axis=1)
    assert np.mean([model.languages[g] == k for g, (_, k) in zip(guesses, texts[80:])]) >= 0.95
    rows = language.identify_languages(odd_docs, model).collect()
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in rows)


def test_licenses(spark, odd_docs):
    notice = licenses.NOTICES["MIT grant"]
    wrapped = re.sub(r"((?:\S+ ){9})", r"\1\n", notice)
    texts = [PROSE + "\nReleased under the MIT License.\n" + PROSE, PROSE + wrapped.lower(), notice[:60], PROSE]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted((r.doc_id, r.license) for r in found.collect()) == [(0, "MIT"), (1, "MIT grant")]
    assert licenses.find_licenses(odd_docs).count() == 0


def test_short_licenses_inside_sentences_and_across_lines(spark):
    words = [f"word{k}" for k in range(40)]
    texts = [" ".join([*words[:k], "released under the MIT License,", *words[k:]]) for k in range(20)]
    texts.append("Licensed under the Apache\nLicense, Version 2.0.")
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted((r.doc_id, r.license) for r in found.collect()) == [(k, "MIT") for k in range(20)] + [(20, "Apache-2.0")]


def test_likeness_counts_the_paragraphs_that_differ(spark):
    rng = random.Random(10)
    versions = [("\n".join(str(rng.randrange(top)) for _ in range(rng.randrange(60))) or None,
                 "\n".join(str(rng.randrange(top)) for _ in range(rng.randrange(60)))) for top in (9, 60, 999) * 8]
    versions += [("same\ntext", "same\ntext"), (None, ""), ("one", None)]
    for row in fingerprints.compare_versions(spark.createDataFrame(versions, "old string, new string"), "old", "new").collect():
        a, b = ({line for line in (text or "").split("\n") if line} for text in (row.old, row.new))
        assert row.near == pytest.approx(1 - len(a ^ b) / max(1, len(a) + len(b)))
        assert a != b or row.fingerprint == row.new_fingerprint


def test_long_lines_are_compared_by_sentence(spark):
    sentences = [f"Sentence number {k} of a long line ends here." for k in range(40)]
    rows = [(" ".join(sentences), " ".join(sentences[:30] + ["Other words follow."]))]
    row = fingerprints.compare_versions(spark.createDataFrame(rows, "old string, new string"), "old", "new").first()
    assert row.near == pytest.approx(1 - 11 / 71)


def test_an_edit_changes_only_the_pieces_of_a_short_line_that_it_touches(spark):
    start = "The river runs past the old mill, and the miller counts all his sacks at dawn"
    rows = [(f"{start}. Then he rests.", f"{start}. Then he sings."), (f"{start} or noon", f"{start} or {'later ' * 80}")]
    compared = fingerprints.compare_versions(spark.createDataFrame(rows, "old string, new string"), "old", "new")
    assert all(0.5 <= row.near < 1 for row in compared.collect())


def test_licenses_match_a_comparison_with_every_template(spark):
    """Notices with changed words, made up for the test, between words of no notice."""
    def shingles(text):
        words = re.findall(r"\S+", text.lower().translate(str.maketrans("", "", licenses.PUNCTUATION)))
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    rng = random.Random(12)
    texts = []
    for notice in licenses.NOTICES.values():
        for changes in (0, 0, 1, 2, 4):
            words = notice.split()
            for _ in range(changes):
                words[rng.choice([0, -1, rng.randrange(len(words))])] = f"new{rng.randrange(99)}"
            texts.append(" ".join([f"w{rng.randrange(99)}" for _ in range(rng.randrange(40))] + words + ["end"] * rng.randrange(9)))
    expected = {(k, name, round(held, 9)) for k, text in enumerate(texts) for name, notice in licenses.NOTICES.items()
                if (held := len(shingles(notice) & shingles(text)) / len(shingles(notice))) >= 0.8}
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, round(r.containment, 9)) for r in found} == expected
    assert len(found) == len(expected) > 2 * len(licenses.NOTICES)


def test_remembered_pieces_are_encoded_as_by_the_library():
    from tokenizers import Tokenizer

    from posada.llm.tokens import blank_separated_ids

    known, library = blank_separated_ids(tokenizer("word_bpe_49k.json")), Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rng = random.Random(5)
    letters = "aAeEsSt'\u00df\u00c0\u00c9\u00e9\u00f1\u00aa\u00b5\u00d7\u0130\u03a3\u0301 .,!?#$%&*<|\t\r\u00a01\u4e2d"  # made-up words of them
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(2000)]
    for text in texts + [f"x{chr(c)}$$" for c in range(0x250)]:
        assert known.join(text.split(" ")) == b"".join(k.to_bytes(4, "little") for k in library.encode(text, add_special_tokens=False).ids)
    # Words with accents are encoded once for all their forms, those with marks too.
    known.clear()
    assert known["\u00c9t\u00e9$$$"] == known["\u00e9t\u00e9"] + known["$$$"] and len(known) == 3


def test_likeness_of_unrelated_texts_is_exact_without_small_tables(spark):
    from posada.llm.fingerprints import likeness

    rng = random.Random(6)
    rows = [(rng.sample(range(99), rng.randrange(60)), rng.sample(range(99), rng.randrange(60))) for _ in range(40)]
    both = spark.createDataFrame(rows, "a array<long>, b array<long>").select("a", "b", likeness("a", "b").alias("near"), likeness("a", "b", unrelated=True).alias("far"))
    for r in both.collect():
        assert r.near == r.far == pytest.approx(1 - len(set(r.a) ^ set(r.b)) / max(len(r.a) + len(r.b), 1))
