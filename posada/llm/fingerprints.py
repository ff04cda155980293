"""Fingerprints of texts that tell which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup table. Each paragraph's digest goes
into one cell of each of three parts; a cell keeps a count and the exclusive or
of its digests. What two texts share cancels out when one table is subtracted
from the other, and cells with a single digest left give the differing ones away
one after another. A table too small for that is replaced by a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS, CELLS, ROUNDS = 3, 8, 12
# Where a line is cut: at the ends of sentences, and between some words
# by their letters alone. As no length counts, an edit changes only the pieces it touches.
CUTS = r"(?<=[.!?。])\s*(?=[^\s.!?。])|(?<=[，；：、])|(?<=[st])\s+(?=[cp])"


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit hashes of a text's paragraphs, which are the pieces of its
    lines between ``CUTS``; none for NULL."""
    parts = F.split(F.coalesce(text, F.lit("")), rf"\n|{CUTS}")
    return F.array_distinct(F.transform(F.filter(parts, lambda part: part != ""), lambda part: F.xxhash64(part)))


def _entries(key: str, n: str, cells: str) -> str:
    """SQL of what one digest puts into its cell of each part."""
    return f"""transform(sequence(0L, {PARTS - 1}L), part -> named_struct(
        'cell', part * {cells} + pmod(xxhash64({key}, part), {cells}), 'n', {n}, 'key', {key}, 'check', xxhash64({key}, 'check')))"""


def _table(entries: str) -> str:
    """SQL of the cells (cell, n, key, check) that an array of entries adds up to,
    by cell and without those where all cancels out. Entries are sorted by cell
    and each run is added up, so the work hardly grows faster than their number."""
    return f"""transform(array(sort_array({entries})), e -> transform(
        array(filter(transform(e, (x, i) -> if(i > 0 AND e[i - 1].cell = x.cell, -1, i)), i -> i >= 0)), starts ->
        filter(transform(starts, (at, j) -> aggregate(
            slice(e, at + 1, coalesce(get(starts, j + 1), size(e)) - at),
            named_struct('cell', e[at].cell, 'n', 0L, 'key', 0L, 'check', 0L),
            (sum, x) -> named_struct('cell', sum.cell, 'n', sum.n + x.n, 'key', sum.key ^ x.key, 'check', sum.check ^ x.check))),
            x -> x.n != 0L OR x.key != 0L OR x.check != 0L))[0])[0]"""


def _all_entries(digests: str, n: str, cells: str) -> str:
    return f"flatten(transform({digests}, k -> {_entries('k', n, cells)}))"


def _difference(a: str, b: str, cells: str) -> str:
    """SQL of the number of digests in only one of two arrays, recovered from the
    difference of their tables; NULL if cells are left over. One pass adds the
    entries of the first and takes away those of the second."""
    left = _table(f"concat({_all_entries(a, '1L', cells)}, {_all_entries(b, '-1L', cells)})")
    single = """array_distinct(transform(filter(s.cells, x -> abs(x.n) = 1L AND x.check = xxhash64(x.key, 'check')),
        x -> named_struct('n', x.n, 'key', x.key)))"""
    without = _table(f"concat(s.cells, flatten(transform(found, k -> {_entries('k.key', '-k.n', cells)})))")
    return f"""aggregate(sequence(1, {ROUNDS}), named_struct('cells', {left}, 'found', 0),
        (s, round) -> transform(array({single}), found -> if(size(found) = 0, s,
            named_struct('cells', {without}, 'found', s.found + size(found))))[0],
        s -> if(size(s.cells) > 0, NULL, s.found))"""


def fingerprint(digests: str) -> Column:
    """The smallest table of a column of digests as text; equal for equal texts."""
    table = _table(_all_entries(digests, "1L", f"{CELLS}L"))
    return F.expr(f"CAST(transform({table}, x -> named_struct('cell', x.cell, 'n', x.n, 'key', x.key)) AS string)")


def likeness(a: str, b: str, unrelated: bool = False) -> Column:
    """Share (0 to 1) of the paragraphs of two columns of digests that both texts
    have: 1 for equal sets, also if both are empty. The differing digests come
    from the tables. If the smallest ones don't give them all away, tables with
    more cells in each part than there are paragraphs do, or larger ones. Should
    even those leave cells over, which hardly happens, the digests are compared.
    For ``unrelated`` texts, which share little, the smallest tables are left out:
    they would hardly ever do."""
    both = f"CAST(size({a}) + size({b}) AS bigint)"
    tries = ", ".join(_difference(a, b, cells) for cells in (f"{CELLS}L", f"({both} + {CELLS}L)", f"(4L * {both} + 29L)")[unrelated:])
    plain = f"size(array_except({a}, {b})) + size(array_except({b}, {a}))"
    return F.expr(f"1D - coalesce({tries}, {plain}) / greatest({both}, 1L)")


def compare_versions(texts: DataFrame, old: str, new: str, known: str | None = None) -> DataFrame:
    """Every row with old_digests, new_digests, fingerprint, new_fingerprint and
    near, the likeness of both versions. NULL texts count as empty; a repeated
    paragraph counts once; an empty table gives no rows. ``known`` may name a column
    that has the digests of the old version already."""
    old_digests = F.col(known) if known else paragraph_digests(F.col(old))
    digested = texts.withColumns({"old_digests": old_digests, "new_digests": paragraph_digests(F.col(new))})
    return digested.withColumns({"fingerprint": fingerprint("old_digests"), "new_fingerprint": fingerprint("new_digests"),
                                 "near": likeness("old_digests", "new_digests")})
