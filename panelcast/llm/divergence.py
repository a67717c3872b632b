"""Quality rules from the distance between a document and its language.

A document's histogram of character classes and its histogram of common words are
compared with those of its language by Jensen-Shannon distance. Text that is not prose
(shouting, symbols between words, word lists) lies far from both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.expressions import let, windows
from panelcast.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
#: Texts below these lengths say too little about their distribution and are not judged.
LEAST_WORDS = 40
LEAST_LETTERS = 150
#: A document is refused when its classes lie this far off (0: equal, 1: disjoint), ...
MAX_CLASS_DISTANCE = 0.3
#: ... or when its classes and its common words both exceed these lower bounds.
ODD_CLASS_DISTANCE = 0.2
ODD_WORD_DISTANCE = 0.24
#: Common words this far off refuse a document alone: it is a word list or in another
#: language than its label says. Shorter texts vary more.
MAX_WORD_DISTANCE = 0.3
MAX_SHORT_WORD_DISTANCE = 0.4
SHORT_WORDS = 80
#: Frequent function words of English, German, Spanish and French.
COMMON_WORDS = (
    "the of and to in is that for it was with as be by on are at this from or "
    "der die und den von zu das mit sich des auf ist im nicht ein eine als auch "
    "de la que el en y los se del las un por con una su para al lo "
    "le et les du qui dans est pour au sur par il sont avec ce"
).split()
#: Capitals, digits, punctuation and symbols; letters are what remains. Removing each class
#: in turn gives its number of characters.
CLASSES = (
    r"\p{Lu}+",
    r"\p{N}+",
    r"""[.,;:!?'"()-]+""",
    r"""[^\p{L}\p{N}\x20\x09-\x0D.,;:!?'"()-]+""",
)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window found twice or more, its first place included."""

    def covered(found: Column) -> Column:
        pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            equal = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
            twice = F.filter(s, lambda x, k: equal(x, k - 1) | equal(x, k + 1))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        zero = F.struct(F.lit(0).alias("n"), F.lit(-5).alias("last"))
        step = lambda a, i: F.struct((a["n"] + F.least(F.lit(5), i - a["last"])).alias("n"), i.alias("last"))
        return F.aggregate(let(pairs, places), zero, step, lambda a: a["n"])

    return let(
        windows(words, 5),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)),
    )


def measures(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of ``docs (doc_id, text, lang)``, and histograms.

    Works row by row without a shuffle. Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("lang"),
        text.alias("text"),
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
    )
    length = F.char_length("text")
    letters = F.char_length(F.array_join("words", ""))
    without = [length - F.char_length(F.regexp_replace("text", c, "")) for c in CLASSES]
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    common = F.filter(F.transform("words", lambda w: F.lower(w)), lambda w: w.isin(COMMON_WORDS))
    counted = words.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        letters.cast("long").alias("word_chars"),
        (length - F.char_length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array(*without).alias("classes"),
        let(common, lambda c: F.transform(F.array(*map(F.lit, COMMON_WORDS)), lambda w: F.size(F.filter(c, lambda x: x == w)))).alias("common"),
    )
    total = lambda values: F.aggregate(values, F.lit(0), lambda a, x: a + x)
    shares = lambda values, whole: F.transform(
        F.concat(values, F.array(whole - total(values))), lambda x: x / F.greatest(whole, F.lit(1))
    )
    return counted.withColumns(
        {
            "classes": shares(F.col("classes"), F.col("word_chars").cast("int")),
            "common": shares(F.col("common"), F.col("n_words").cast("int")),
        }
    )


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms with sum 1, from 0 to 1."""
    term = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (term(a, b) + term(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def judge(docs: DataFrame) -> DataFrame:
    """Applies the rules to ``docs (doc_id, text, lang)``, one result row per input row.

    ``base_failed`` marks texts of under 10 words or with over a fifth of their words in
    repeated five-word windows. The others make up their language's reference histograms
    (rows without a language form a group of their own). ``kept`` also asks for distances
    within bounds, where the text is long enough to tell. Rows without a language may mix
    several, so their common words alone don't refuse them.
    """
    n = F.col("n_words")
    failed = (n < 10) | (100 * F.col("n_repeat_words") > 20 * n)
    counted = stored(measures(docs).withColumn("base_failed", failed), "histograms")
    usual = lambda of, name, size: F.array(*[of(F.col(name)[i]) for i in range(size)])
    # The median of a class ignores junk as long as most documents are prose.
    median = lambda share: F.percentile_approx(share, 0.5, 1000)
    long_enough = (n >= LEAST_WORDS) & (F.col("word_chars") >= LEAST_LETTERS)
    references = stored(
        counted.where(~F.col("base_failed") & long_enough)
        .groupBy("lang")
        .agg(
            usual(median, "classes", len(CLASSES) + 1).alias("usual_classes"),
            usual(F.avg, "common", len(COMMON_WORDS) + 1).alias("usual_common"),
        ),
        "references",
    )
    classes = F.when(F.col("word_chars") >= LEAST_LETTERS, F.col("class_distance"))
    common = F.when(n >= LEAST_WORDS, F.col("word_distance"))
    far = common > F.when(n < SHORT_WORDS, MAX_SHORT_WORD_DISTANCE).otherwise(MAX_WORD_DISTANCE)
    refused = (
        (classes > MAX_CLASS_DISTANCE)
        | ((classes > ODD_CLASS_DISTANCE) & (common > ODD_WORD_DISTANCE))
        | ((F.col("lang") != "") & far)
    )
    return (
        counted.join(references, "lang", "left")
        .withColumn("class_distance", distance(F.col("classes"), F.col("usual_classes")))
        .withColumn("word_distance", distance(F.col("common"), F.col("usual_common")))
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(refused, F.lit(False)))
        .drop("lang", "classes", "common", "usual_classes", "usual_common")
    )
