"""Rule-based quality decisions for documents.

Two kinds of rules apply. Base rules reject texts that are too short or mostly
repeat themselves. The others compare a text with its language: the shares of
six character classes and of the language's commonest words are two histograms,
and a text whose histograms lie too far from those of every reference language,
by Jensen-Shannon distance, is not prose. Everything is a column expression on
the document's own row, so no text is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.llm.words import with_results, words_of
from posada.session import scratch_folder

# The commonest function words of each reference language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "was", "on"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "ist"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "pour", "dans"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "del", "se", "las", "por", "un"),
}
VOCABULARY = tuple(sorted({word for words in COMMON_WORDS.values() for word in words}))

# Character classes as regular expressions. Blanks and symbols are classes too;
# the last share holds the rest, which is mostly lower-case letters.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{N}", r".,;:?!'\"()-")
SYMBOLS = "#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count_of(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _shares(counts: Column) -> Column:
    """Counts as shares of their sum (all zero if the sum is zero)."""
    return F.transform(F.array(counts), lambda c: F.transform(
        c, lambda n: n / F.greatest(F.aggregate(c, F.lit(0.0), lambda a, b: a + b), F.lit(1.0))))[0]


def text_profiles(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with the counts of its whole
    text that :func:`quality_rules` describes and two histograms: ``characters``
    (shares of the character classes) and ``frequent`` (shares of all words that
    each word of ``VOCABULARY`` has, and that the others have together)."""
    split = (docs.select(F.struct("*").alias("row"))
             .withColumn("text", F.coalesce(F.col(f"row.{text}"), F.lit("")))
             .withColumn("words", words_of(F.col("text"))))
    words, content = F.col("words"), F.col("text")
    common = F.transform(F.filter(words, lambda w: F.lower(w).isin(*VOCABULARY)), F.lower)
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"\S"))
    bits = F.length(F.bin(F.size(words)))
    # Sorted hashes of the three-word windows, each with its position in the lowest bits.
    windows = F.expr("""sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) ->
        shiftleft(xxhash64(w, words[i + 1], words[i + 2]), length(bin(size(words)))) | i))""")
    counted = split.select(
        "row", F.size(words).cast("long").alias("n_words"), F.length(content).alias("length"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _count_of(content, SYMBOLS).cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0]
        .cast("long").alias("n_dup_lines"),
        F.array(*(_count_of(content, c) for c in CHARACTER_CLASSES)).alias("classes"),
        F.concat(F.lit(" "), F.array_join(common, "  "), F.lit(" ")).alias("common"), F.size(common).alias("n_common"),
        windows.alias("windows"), bits.alias("bits"))
    classes = [F.col("classes")[i] for i in range(len(CHARACTER_CLASSES))]
    classes += [F.col("n_symbols"), F.col("length") - F.col("word_chars")]
    found = [(F.length("common") - F.length(F.replace("common", F.lit(f" {w} ")))) / (len(w) + 2) for w in VOCABULARY]
    same = "shiftrightunsigned(windows[i {0} 1], bits) = shiftrightunsigned(x, bits)"
    repeated = F.expr(f"""sort_array(transform(filter(windows, (x, i) ->
        (i > 0 AND {same.format('-')}) OR (i < size(windows) - 1 AND {same.format('+')})),
        x -> x & (shiftleft(1L, bits) - 1)))""")
    shared = counted.select(
        "row", *COUNTS[:-1], repeated.alias("repeated"),
        _shares(F.array(*classes, F.col("length") - reduce(lambda a, b: a + b, classes)).cast("array<double>"))
        .alias("characters"),
        _shares(F.array(*found, F.col("n_words") - F.col("n_common")).cast("array<double>")).alias("frequent"))
    covered = F.expr("""aggregate(transform(repeated, (x, i) ->
        if(i < size(repeated) - 1, least(repeated[i + 1] - x, 3L), 3L)), 0L, (a, b) -> a + b)""")
    return shared.select("row", *COUNTS[:-1], covered.alias("n_repeat_words"), "characters", "frequent")


def language_references(profiles: DataFrame, lang: str = "lang",
                        min_words: int = 50) -> dict[str, tuple[list[float], list[float]]]:
    """Mean histograms of each language in ``COMMON_WORDS``, over all profiles
    marked as that language that have ``min_words`` words or more. One short row
    per language reaches the driver; a language without such texts is left out."""
    n_classes, n_words = len(CHARACTER_CLASSES) + 3, len(VOCABULARY) + 1
    means = (profiles.filter(F.col(f"row.{lang}").isin(*COMMON_WORDS) & (F.col("n_words") >= min_words))
             .groupBy(F.col(f"row.{lang}").alias("language"))
             .agg(*(F.avg(F.col("characters")[i]).alias(f"c{i}") for i in range(n_classes)),
                  *(F.avg(F.col("frequent")[i]).alias(f"w{i}") for i in range(n_words))))
    return {r[0]: (list(r[1:1 + n_classes]), list(r[1 + n_classes:])) for r in means.collect()}


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    def term(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    divergence = F.aggregate(F.zip_with(p, q, lambda a, b: term(a, b) + term(b, a)), F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(divergence / 2, F.lit(0.0)))


def quality_rules(docs: DataFrame, text: str = "text", lang: str = "lang", **bounds: float) -> DataFrame:
    """Judge every whole text against base rules and its language; every input
    row and column comes back, with the columns that :func:`judge` adds. The
    references are means over ``docs`` itself, so rows and profiles are written
    to the session's scratch folder first and each text is profiled once.

    A NULL text counts as empty and fails; repeated rows are judged alike; an
    empty table gives no rows. A result column replaces an input column of the
    same name. Equal windows are found by 64-bit hashes, shortened by the bits
    that a position in the text needs."""
    folder, profiled = scratch_folder(docs.sparkSession, "profiles"), text_profiles(docs, text)
    profiled.write.parquet(folder)
    profiles = docs.sparkSession.read.schema(profiled.schema).parquet(folder)
    return judge(profiles, language_references(profiles, lang), lang=lang, **bounds)


def judge(profiles: DataFrame, references: dict[str, tuple[list[float], list[float]]], min_words: int = 50,
          max_repeated: float = 0.5, max_character_distance: float = 0.25,
          max_word_distance: float = 0.295, long_word_distance: float = 0.15, word_noise: float = 1.2, lang: str | None = None) -> DataFrame:
    """The rows behind :func:`text_profiles` with

    - n_words, word_chars (their characters), n_symbols (``#*$%&|<>``),
      n_dup_lines (lines with a word that equal an earlier line),
      n_repeat_words (words inside three-word windows that the text holds twice
      or more);
    - character_distance, word_distance: Jensen-Shannon distance to the nearest
      reference language (NULL without references);
    - base_failed: fewer than ``min_words`` words, or more than ``max_repeated``
      of them in repeated windows;
    - kept: base rules passed, and neither distance is above its bound. Shorter
      texts than ``min_words`` never get that far, as their histograms say little.

    The shares of words in a short text vary by chance, so the bound of
    word_distance falls with the length: ``long_word_distance`` + ``word_noise``
    / sqrt(n_words), and at most ``max_word_distance``, since a text without any
    common word is hardly further away. Texts that the column ``lang`` marks as a
    language without a reference are not held against the words of others.
    """
    def nearest(name: str, k: int) -> Column:
        each = [jensen_shannon(F.col(name), F.array(*map(F.lit, shares[k]))) for shares in references.values()]
        return F.array_min(F.array(*each)) if each else F.lit(None).cast("double")

    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    word_bound = F.least(F.lit(max_word_distance), long_word_distance + word_noise / F.sqrt(F.greatest("n_words", F.lit(1))))
    comparable = F.coalesce(F.col(f"row.{lang}").isin(*references), F.lit(True)) if lang else F.lit(True)
    unlike = (F.col("character_distance") > max_character_distance) | (comparable & (F.col("word_distance") > word_bound))
    judged = (profiles.select("row", *COUNTS, nearest("characters", 0).alias("character_distance"),
                              nearest("frequent", 1).alias("word_distance"))
              .withColumn("base_failed", base_failed)
              .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(unlike, F.lit(False))))
    return with_results(judged, [*COUNTS, "character_distance", "word_distance", "base_failed", "kept"])
