"""Rule-based quality filter in DataFrame functions only.

Besides counts of words, symbols, repeated lines and repeated word windows, each
document's mix of character classes and of common words is compared with its language's
by Jensen-Shannon distance.  The reference of a language is the median over its documents
that pass the basic rules, so a minority of odd or very long documents does not move it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.tables import SPACES, lookup_join, text_of, without
from ordercraft.session import stage_table

#: Very common words of each language; documents in other languages are compared by
#: character classes only.
COMMON_WORDS = {
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"),
    "en": ("the", "of", "and", "to", "in", "is", "that", "it", "for", "with"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "del", "las", "una"),
    "fr": ("de", "la", "le", "et", "les", "des", "un", "une", "en", "que"),
}

#: Character classes as sets to count; what is left are small letters and others.
CLASSES = (r"\p{Lu}", r"\p{Nd}", r"[.,;:'\"()-]", r"[#*$%&|<>!?@^~=+_\\/{}\[\]`]")

#: Windows of this many words count as repeated when found twice.
WINDOW = 8
#: Documents with fewer words than this are too short for a histogram to mean much.
LEAST_WORDS = 60
#: Largest distance, from 0 to 1, between a document's histogram and its language's.
MOST_CLASS_DISTANCE, MOST_WORD_DISTANCE = 0.215, 0.3


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_in_repeated_windows(words: Column, window: int = WINDOW) -> Column:
    """Number of words covered by windows that occur at least twice in ``words``.

    Windows are compared by a 64-bit hash.  Most texts repeat none, which shows in the
    number of distinct hashes; for the others the hashes are sorted with their
    positions, and the positions of equal neighbours are covered in order."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)), lambda i: F.xxhash64(F.slice(words, i, window)))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(order: Column) -> Column:
            twin = lambda x, k: (F.get(order, k - 1)["h"] == x["h"]) | (F.get(order, k + 1)["h"] == x["h"])
            return F.sort_array(F.transform(F.filter(order, lambda x, k: F.coalesce(twin(x, k), F.lit(False))), lambda x: x["i"]))

        def total(starts: Column) -> Column:
            steps = F.transform(starts, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - p, F.lit(window))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return _let(placed, lambda order: _let(repeated(order), total))

    count = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(F.size(words) < window, F.lit(0)).otherwise(count)


def js_distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms given as arrays that
    each add up to one."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))
    parts = F.zip_with(a, b, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda s, x: s + x) / 2))


def _shares(counts: Sequence[Column], total: Column) -> Column:
    """Counts and the rest of ``total`` as shares of it."""
    whole = F.greatest(total, F.lit(1)).cast("double")
    rest = total
    for c in counts:
        rest = rest - c
    return F.array(*[c / whole for c in counts], F.greatest(rest, F.lit(0)) / whole)


def _normal(shares: Column) -> Column:
    """Medians of shares, scaled to add up to one."""
    total = F.aggregate(shares, F.lit(0.0), lambda s, x: s + x)
    return F.transform(shares, lambda x: x / total)


def text_features(docs: DataFrame, common_words: Mapping[str, Sequence[str]] = COMMON_WORDS, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts and histograms of every document, computed in one pass over the texts."""
    text = F.col("text")
    rows = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[lang_col], F.lit("")).alias("lang"), text_of(docs, text_col).alias("text"))
    words = F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    word_lists = F.create_map(*[x for k, v in sorted(common_words.items()) for x in (F.lit(k), F.array(*[F.lit(w) for w in v]))])
    size = max(map(len, common_words.values()))

    def frequent(ws: Column) -> Column:
        """How often each common word of the language occurs, as an array."""
        listed = F.coalesce(word_lists[F.col("lang")], F.array().cast("array<string>"))
        places = F.filter(F.transform(ws, lambda w: F.array_position(listed, F.lower(w))), lambda p: p > 0)
        return _let(places, lambda at: F.transform(F.sequence(F.lit(1), F.lit(size)), lambda k: F.size(F.filter(at, lambda p: p == k))))

    measured = _let(words, lambda ws: F.struct(
        F.size(ws).cast("bigint").alias("n_words"),
        F.aggregate(ws, F.lit(0).cast("bigint"), lambda n, w: n + F.length(w)).alias("word_chars"),
        words_in_repeated_windows(ws).cast("bigint").alias("n_repeat_words"),
        frequent(ws).alias("common"),
    ))
    doubled = _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))
    counts = [F.length(text) - F.length(F.regexp_replace(text, f"{c}+", "")) for c in CLASSES]
    return rows.select(
        "doc_id", "lang", measured.alias("m"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("bigint").alias("n_symbols"),
        doubled.alias("n_dup_lines"), F.array(*counts).alias("classes"),
    ).select("doc_id", "lang", "m.*", "n_symbols", "n_dup_lines", "classes")


def quality_rules(docs: DataFrame, least_words: int = LEAST_WORDS, most_class_distance: float = MOST_CLASS_DISTANCE, most_word_distance: float = MOST_WORD_DISTANCE, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, class_distance, word_distance.

    A document fails the basic rules with fewer than 20 words or with more than 30% of
    its words in repeated windows.  One that passes is kept unless it has at least
    ``least_words`` words and a histogram too far from its language's.  Null text has no
    words and fails; a null language is a language of its own."""
    size = max(map(len, COMMON_WORDS.values()))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = text_features(docs, id_col=id_col, text_col=text_col, lang_col=lang_col).select(
        "*", failed.alias("base_failed"),
        _shares([F.col("classes")[k] for k in range(len(CLASSES))], F.col("word_chars")).alias("class_shares"),
        _shares([F.col("common")[k] for k in range(size)], F.col("n_words")).alias("word_shares"),
    )
    rows = stage_table(rows.drop("classes", "common"), "text-features")

    def medians(name: str, n: int) -> Column:
        return F.array(*[F.percentile_approx(F.col(name)[k], 0.5, 1000) for k in range(n)])

    usual = (
        rows.where(~F.col("base_failed") & (F.col("n_words") >= least_words)).groupBy("lang")
        .agg(medians("class_shares", len(CLASSES) + 1).alias("usual_classes"), medians("word_shares", size + 1).alias("usual_words"))
        .withColumnRenamed("lang", "_lang")
    )
    # One row per language: joined without moving the documents, half of which can share one.
    usual = stage_table(usual, "usual-histograms")
    found = lookup_join(rows, usual, rows["lang"] == usual["_lang"])
    class_distance = js_distance(F.col("class_shares"), _normal(F.col("usual_classes")))
    word_distance = js_distance(F.col("word_shares"), _normal(F.col("usual_words")))
    found = found.withColumn("class_distance", class_distance).withColumn("word_distance", word_distance)
    far = (F.col("n_words") >= least_words) & ((F.col("class_distance") > most_class_distance) | (F.col("word_distance") > most_word_distance))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"), "class_distance", "word_distance",
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject."""
    return without(docs, stage_table(quality_rules(docs).where("not kept").select("doc_id"), "low-quality"))
