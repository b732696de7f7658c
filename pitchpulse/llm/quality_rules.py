"""Rule-based quality verdicts on documents, from counts and from how far a text lies from its language.

A document's histogram of character classes and its histogram of common words
are compared with references, the mean histograms of each language in the
corpus, by Jensen-Shannon distance. Symbol noise, shouting, number tables and
word lists lie far from every reference. Short texts scatter more, so the limits
widen with the inverse square root of the word count.

Means of few documents are unsteady. Each language's character classes are
therefore blended with those of the whole corpus, and its own documents get a
wider limit for common words; both effects fade as the language's documents grow
in number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pitchpulse.session import checkpoint_ready

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Largest distance from the nearest language for a very long text, and the allowance at one word.
CLASS_LIMIT, CLASS_SLACK = 0.12, 1.1
WORD_LIMIT, WORD_SLACK = 0.05, 2.2
#: The whole corpus counts as so many documents in the mean classes of a language.
PRIOR_DOCUMENTS = 20
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = tuple(dict.fromkeys(
    "the of and to in is that for "
    "der die und den zu mit das nicht "
    "de la le et les des un que "
    "el y los se por con para una".split()
))
_COMMON_FORMS = (*COMMON_WORDS, *map(str.capitalize, COMMON_WORDS))
_SPACES = " \t\n\x0b\x0c\r"


def _split_words(text: Column) -> Column:
    """Words between ASCII white space; a split at a single character needs no regular expression."""
    for c in _SPACES[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _without(text: Column, chars: str) -> Column:
    for c in chars:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _removed(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, F.lit(pattern), F.lit(""))


def _windows(words: Column, place_bits: Column) -> Column:
    """A number for each three-word window, sorted: the leading bits are its hash, the last ``place_bits`` its place."""

    def number(i: Column) -> Column:
        h = F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.call_function("shiftleft", h, place_bits).bitwiseOR(i)

    ends = F.when(F.size(words) >= 3, F.size(words) - 3).otherwise(0).cast("long")
    return F.sort_array(F.transform(F.sequence(F.lit(0).cast("long"), ends), number))


def _beside_alike(windows: Column, place_bits: Column) -> Column:
    """The windows whose hash is also that of a neighbour."""
    alike = lambda a, b: F.call_function("shiftright", a.bitwiseXOR(b), place_bits) == 0
    return F.filter(windows, lambda w, i: alike(w, F.get(windows, i + 1)) | alike(w, F.get(windows, i - 1)))


def _repeated_words(words: Column, windows: Column, place_bits: Column) -> Column:
    """Number of words in three-word windows that occur twice or more in the text, the first occurrence included.

    ``windows`` are those with a neighbour of the same hash; the words decide.
    """
    place = lambda window: window.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), place_bits) - 1).cast("int")
    same_words = lambda a, b: F.slice(words, place(a) + 1, 3) == F.slice(words, place(b) + 1, 3)
    repeated = F.filter(windows, lambda w, i: same_words(w, F.get(windows, i + 1)) | same_words(w, F.get(windows, i - 1)))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    cover = lambda acc, at: F.struct((acc["n"] + at + 3 - F.greatest(acc["end"], at)).cast("long").alias("n"), (at + 3).alias("end"))
    return F.aggregate(F.sort_array(F.transform(repeated, place)), start, cover, lambda acc: acc["n"])


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with its base counts, the base verdict, and the two histograms as counts."""
    own = [docs[f"`{c}`"] for c in docs.columns]
    text = F.coalesce(docs["text"], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        *own,
        text.alias("_text"),
        _split_words(text).alias("_words"),
        F.length(F.bin(F.length(text))).alias("_bits"),
        lines.alias("_lines"),
        _removed(text, r"\p{L}+").alias("_no_letters"),
    )
    own = [F.col(f"`{c}`") for c in docs.columns]
    counted = split.select(
        *own, "_words",
        F.size("_words").cast("long").alias("n_words"),
        F.length(_without(F.col("_text"), _SPACES)).cast("long").alias("word_chars"),
        (F.length("_no_letters") - F.length(_without(F.col("_no_letters"), SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _windows(F.col("_words"), F.col("_bits")).alias("_windows"), "_bits",
        F.length("_text").alias("_chars"),
        F.length("_no_letters").alias("_others"),
        F.length(_removed(F.col("_text"), r"\P{Lu}+")).alias("_upper"),
        F.length(_removed(F.col("_no_letters"), r"\P{N}+")).alias("_digits"),
        F.concat(F.lit(" "), F.lower(F.array_join(F.filter("_words", lambda w: w.isin(*_COMMON_FORMS)), "  ")), F.lit(" ")).alias("_hits"),
    )
    counted = counted.withColumn("_windows", _beside_alike(F.col("_windows"), F.col("_bits")))
    count = lambda word: (F.length("_hits") - F.length(F.replace(F.col("_hits"), F.lit(f" {word} "), F.lit("")))) / (len(word) + 2)
    spaces = F.col("_chars") - F.col("word_chars")
    marks = F.col("_others") - spaces - F.col("_digits") - F.col("n_symbols")
    classes = (F.col("_chars") - F.col("_others") - F.col("_upper"), F.col("_upper"), F.col("_digits"), marks, F.col("n_symbols"), spaces)
    result = counted.select(
        *own, "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.when(F.col("n_words") >= 4, _repeated_words(F.col("_words"), F.col("_windows"), F.col("_bits"))).otherwise(F.lit(0).cast("long")).alias("n_repeat_words"),
        F.array(*(x.cast("double") for x in classes)).alias("_classes"),
        F.array(*(count(w).cast("double") for w in COMMON_WORDS)).alias("_common"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return result.withColumn("base_failed", failed)


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda x: x / total)


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance with base 2: 0 for equal distributions, 1 for disjoint ones."""
    term = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    both = F.zip_with(p, q, lambda a, b: term(a, b) + term(b, a))
    return F.sqrt(F.greatest(F.aggregate(both, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def _histograms(counted: DataFrame) -> DataFrame:
    """Counts as shares of a document's characters and words; the last word bin holds all other words."""
    total = lambda column: F.aggregate(column, F.lit(0.0), lambda s, x: s + x)
    other = F.greatest(F.col("n_words") - total("_common"), F.lit(0.0))
    return counted.withColumns({
        "_classes": _shares(F.col("_classes"), F.greatest(total("_classes"), F.lit(1.0))),
        "_common": _shares(F.concat("_common", F.array(other)), F.greatest(F.col("n_words"), F.lit(1))),
    })


def language_references(docs: DataFrame) -> DataFrame:
    """Mean histograms of each language with long enough texts, and the allowance ``_loose`` for its own documents' words."""
    long_enough = _histograms(text_counts(docs.select("text", "lang"))).where((F.col("n_words") >= MIN_WORDS) & F.col("lang").isNotNull())
    means = (F.array(*(F.avg(F.col(name)[i]) for i in range(n))).alias(name) for name, n in (("_classes", 6), ("_common", len(COMMON_WORDS) + 1)))
    # Checkpointed, as each use would count all texts again.
    checkpoint_ready(docs.sparkSession)
    languages = long_enough.groupBy("lang").agg(F.count("*").alias("n"), *means).checkpoint()
    corpus = languages.agg(F.array(*(F.sum(F.col("_classes")[i] * F.col("n")) / F.sum("n") for i in range(6))).alias("_all"))
    prior = F.lit(float(PRIOR_DOCUMENTS)) / (F.col("n") + PRIOR_DOCUMENTS)
    blended = F.zip_with("_classes", "_all", lambda own, every: own + (every - own) * prior)
    return languages.crossJoin(F.broadcast(corpus)).select("lang", "_common", blended.alias("_classes"), prior.alias("_loose"))


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` with counts, ``base_failed``, the distances from the nearest language, and ``kept``.

    Needs text and lang. A null text is empty, has no words and fails the base
    rules. A null lang is fine: every document is compared with all languages, and
    its own only allows more. Repeated rows are judged alike; without any reference
    the base rules decide. Results replace columns of ``docs`` that have their names.
    """
    references = language_references(docs)
    results = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    own = docs.select(*(c for c in docs.columns if c not in {*results, "word_distance", "class_distance", "kept"}))
    languages = references.agg(F.collect_list(F.struct("lang", "_common", "_classes", "_loose")).alias("_languages"))
    scatter = F.sqrt(F.greatest(F.col("n_words"), F.lit(1)))
    word_limit, class_limit = WORD_LIMIT + WORD_SLACK / scatter, CLASS_LIMIT + CLASS_SLACK / scatter

    def compared(language: Column) -> Column:
        """Distances from a language, led by the larger of the two as a share of its limit."""
        words, classes = _distance(F.col("_common"), language["_common"]), _distance(F.col("_classes"), language["_classes"])
        allowed = F.when(language["lang"] == F.col("lang"), language["_loose"]).otherwise(0.0)
        return F.struct(F.greatest(words / (word_limit + allowed), classes / class_limit).alias("share"), words.alias("words"), classes.alias("classes"))

    histograms = _histograms(text_counts(own)).crossJoin(F.broadcast(languages))
    none = F.struct(*(F.lit(0.0).alias(c) for c in ("share", "words", "classes")))
    judged = histograms.withColumn("_near", F.coalesce(F.array_min(F.transform("_languages", compared)), none)).select(
        *own.columns, *results,
        F.col("_near.words").alias("word_distance"), F.col("_near.classes").alias("class_distance"),
        (~F.col("base_failed") & (F.col("_near.share") <= 1)).alias("kept"),
    )
    # No filter moves below an observation. One on ``kept`` would take copies of all
    # its nested expressions along, which multiply at each step.
    return judged.observe(Observation(), F.count_if("kept").alias("kept"))
