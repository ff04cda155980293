"""Finds benchmark passages in documents by winnowing.

A passage is a run of some words of a benchmark item. Both sides hash shingles of
half as many words and keep the least hash of every window of neighbouring
shingles (Schleimer et al. 2003). A shared passage covers a whole window on either
side, so both keep the same shingle of it and meet in a join on hashes. Each
meeting is then extended word by word to the passages around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.llm.words import with_results
from posada.session import scratch_folder

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Between words: everything in ASCII but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# The low bits of a hash that give way to its place while the least is sought.
PLACE_BITS = 31


def _let(value: str, name: str, body: str) -> str:
    """SQL of ``body``, in which ``name`` is ``value``, computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def word_hashes(text: str) -> str:
    """SQL of the 64-bit hashes of a text's words in order, ASCII capitals lowered."""
    lowered = f"if(octet_length(w) = length(w), lower(w), translate(w, '{CAPITALS}', '{CAPITALS.lower()}'))"
    # Only the first and the last part can be empty.
    inner = "slice(parts, if(parts[0] = '', 2, 1), greatest(size(parts) - if(parts[0] = '', 1, 0) - if(parts[size(parts) - 1] = '', 1, 0), 0))"
    return _let(f"split(coalesce({text}, ''), r'{BETWEEN}')", "parts", f"transform({inner}, w -> xxhash64({lowered}))")


def _shingle_words(length: int) -> int:
    """Words of a shingle for passages of ``length`` words."""
    return (length + 1) // 2


def kept_shingles(w: str, length: int) -> str:
    """SQL of the shingles (length, place, shingle) that winnowing keeps of an array
    of word hashes; none if it is shorter than a passage. The first of equal
    shingles in a window is kept."""
    width = _shingle_words(length)
    hashed = f"transform(sequence(0, size({w}) - {width}), i -> xxhash64({', '.join(f'{w}[i + {k}]' for k in range(width))}))"
    placed = f"transform(shingles, (x, i) -> shiftleft(shiftright(x, {PLACE_BITS}), {PLACE_BITS}) + i)"
    window = [f"p[i + {k}]" for k in range(length - width + 1)]
    least = f"least({', '.join(window)})" if len(window) > 1 else window[0]
    places = f"transform(array_distinct(transform(sequence(0, size({w}) - {length}), i -> {least})), x -> CAST(x & {2 ** PLACE_BITS - 1}L AS int))"
    kept = f"transform({places}, at -> named_struct('length', {length}, 'place', at, 'shingle', shingles[at]))"
    none = "CAST(array() AS array<struct<length: int, place: int, shingle: bigint>>)"
    return f"if(size({w}) < {length}, {none}, {_let(hashed, 'shingles', _let(placed, 'p', kept))})"


def _around(w: str, place: str, length: str | int) -> str:
    """SQL of the words of all passages that hold the shingle at ``place``; NULL
    where the text has none."""
    return f"transform(sequence(CAST({place} - {length} DIV 2 AS int), {place} + {length} - 1), i -> if(i < 0, NULL, get({w}, i)))"


def _extended(w: str, length: int) -> str:
    """SQL of the words, from first to last, to which a meeting ``m`` extends within
    the passages that hold its shingle; NULL if they are fewer than a passage."""
    reach = length - _shingle_words(length)
    differing = f"""filter(transform({_around(w, 'm.place', length)}, (x, i) -> if(coalesce(x = m.around[i], false), -1, i)), i -> i >= 0)"""
    ends = f"""named_struct('before', coalesce(array_max(filter(d, i -> i < {reach})), -1),
                            'after', coalesce(array_min(filter(d, i -> i >= {reach})), {reach + length}))"""
    span = f"""if(e.after - e.before > {length}, named_struct('first', m.place - {reach} + e.before + 1,
                                                              'last', m.place - {reach} + e.after - 1, 'ids', m.ids), NULL)"""
    return _let(differing, "d", _let(ends, "e", span))


def item_shingles(items: DataFrame, length: int, text: str, item_id: str) -> DataFrame:
    """The kept shingles of all items, each with the words around it and the ids of
    the items that have both. An item of fewer words is one passage."""
    words = items.select(F.col(item_id).cast("string").alias("id"), F.expr(word_hashes(f"`{text}`")).alias("w"))
    shorter = " ".join(f"WHEN size(w) = {n} THEN {kept_shingles('w', n)}" for n in range(1, length))
    kept = words.select("id", "w", F.explode(F.expr(f"CASE {shorter} ELSE {kept_shingles('w', length)} END")).alias("m"))
    return (kept.select("m.length", "m.shingle", F.expr(_around("w", "m.place", "m.length")).alias("around"), "id")
            .groupBy("length", "shingle", "around").agg(F.collect_set("id").alias("ids")))


def find_contamination(docs: DataFrame, items: DataFrame, length: int = 10, text: str = "text",
                       item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Every row of ``docs``, without its text, with n_words, n_hit and items: the
    number of its words, of those inside a passage of ``length`` words that an item
    has too, and the sorted ids (as strings) of all such items.

    Words are lower-cased in ASCII only. An item of fewer words counts as one
    passage; NULL texts have no words; an item without an id marks words but is not
    listed. Repeated rows are judged alike, and an empty table gives no rows. A
    column of ``docs`` that is named like a result gives way to it.

    Documents are read twice: all for their shingles, which are joined without the
    text, and then those that meet an item, each distinct text once."""
    spark = docs.sparkSession
    of_items = scratch_folder(spark, "item-shingles")
    item_shingles(items, length, item_text, item_id).write.parquet(of_items)
    known = spark.read.schema("length int, shingle bigint, around array<bigint>, ids array<string>").parquet(of_items)
    lengths = sorted(r[0] for r in known.select("length").distinct().collect()) or [length]

    digest = F.md5(F.coalesce(text, F.lit(""))).alias("digest")
    kept = ", ".join(kept_shingles("w", n) for n in lengths)
    profile = _let(word_hashes(f"`{text}`"), "w", f"named_struct('n_words', CAST(size(w) AS bigint), 'kept', concat({kept}))")
    rest = [F.col(f"`{name}`") for name in docs.columns if name.lower() != text.lower()]
    profiled = docs.select(F.struct(*rest).alias("row"), digest, F.expr(profile).alias("profile"))
    folder = scratch_folder(spark, "document-shingles")
    profiled.write.parquet(folder)
    written = spark.read.schema(profiled.schema).parquet(folder)

    met = (written.select("digest", F.inline("profile.kept")).join(known, ["length", "shingle"])
           .groupBy("digest").agg(F.collect_set(F.struct("length", "place", "around", "ids")).alias("met")))
    texts = docs.select(digest, F.col(text).alias("text")).groupBy("digest").agg(F.any_value("text").alias("text")).join(met, "digest")
    spans = ", ".join(f"transform(filter(met, m -> m.length = {n}), m -> {_extended('w', n)})" for n in lengths)
    spans = F.expr(_let(word_hashes("text"), "w", f"array_sort(filter(concat({spans}), x -> x IS NOT NULL))"))
    n_hit = F.expr("""aggregate(spans, named_struct('n', 0L, 'upto', -1), (s, x) -> named_struct(
        'n', s.n + greatest(0, x.last - greatest(s.upto, x.first - 1)), 'upto', greatest(s.upto, x.last)), s -> s.n)""")
    hits = texts.select(F.inline(F.array(F.struct("digest", spans.alias("spans"))))).select(
        "digest", n_hit.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("spans.ids"))).alias("items"))
    judged = written.select("row", "digest", F.col("profile.n_words").alias("n_words")).join(hits, "digest", "left").select(
        "row", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return with_results(judged, ["n_words", "n_hit", "items"])
