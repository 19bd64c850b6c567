"""Groups of words that are spelling variants of each other.

Two words are near when one inserted, deleted or replaced letter turns one into the other. The
form of a word is its most frequent near word, if that is clearly more frequent; the root is where
following the forms ends, so a chain of variants shares one root.

Near words are found by partition-and-enumerate signatures. A word's letters, without their order,
are a binary vector with one dimension for each occurrence of each letter. One edit changes two
dimensions at most. The dimensions are dealt to three groups, so near words agree in one group
entirely, and in two groups when their lengths differ. As one edit also leaves the first or the
last half of a word intact, a signature joins the letters of a group to the text of a half. Words
with an equal signature meet in an equi-join, which checks the edit distance before it emits a pair.

Defined results: a null text has no words, repeated rows count each time, ties go to the word that
comes first in code-point order, and a word without near words is its own root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from expworks.llm.tables import ascii_lower, written

LETTERS = r"a-zÀ-ÿ"
# Letters by frequency, dealt in turn, so that each group tells words apart about equally well.
FIRST_GROUP, SECOND_GROUP = "eosdufpkq", "tihlmgbjz"


def word_counts(docs: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """(word, n): the words of docs(text) with that many letters and occurrences at least."""
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(rf"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)


def letter_groups(word: Column) -> list[Column]:
    """The letters of each group, sorted."""
    others = (f"[^{FIRST_GROUP}]", f"[^{SECOND_GROUP}]", f"[{FIRST_GROUP}{SECOND_GROUP}]")
    return [F.array_join(F.array_sort(F.split(F.regexp_replace(word, o, ""), "")), "") for o in others]


def signatures(word: Column, shorter: Column, groups: list[str]) -> Column:
    """The signatures under which a word meets words of the length ``shorter``, its own or one less."""
    half = F.floor(shorter / 2).cast("int")
    ends = F.substring(word, F.lit(1), half), F.substring(word, F.char_length(word) - shorter + half + 1, shorter)
    return F.array(*[F.concat_ws("|", F.lit(f"{side}{i}"), shorter.cast("string"), end, F.col(g))
                     for side, end in enumerate(ends) for i, g in enumerate(groups)])


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n) for both directions of every pair of near words in counts(word, n)."""
    word, length = F.col("word"), F.char_length("word")
    grouped = counts.select("word", "n", *[g.alias(f"g{i}") for i, g in enumerate(letter_groups(word))])
    own = grouped.select("word", "n", F.explode(signatures(word, length, ["g0", "g1", "g2"])).alias("signature"))
    longer = grouped.select("word", "n", F.explode(signatures(word, length - 1, ["g0", "g1"])).alias("signature"))
    other = own.withColumn("longer", F.lit(False)).unionByName(longer.withColumn("longer", F.lit(True)))
    other = other.select(F.col("signature").alias("_signature"), "longer", F.col("word").alias("near"), F.col("n").alias("near_n"))
    apart = (F.col("longer") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1)
    met = own.join(other, (F.col("signature") == F.col("_signature")) & apart).select("word", "n", "near", "near_n").distinct()
    met = written(met, "near-words")
    back = met.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return met.select("word", "near", "near_n").unionByName(back)


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for forms(word, form): where the chain of forms ends. Each step doubles the reach."""
    reached = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while not reached.filter("moved").isEmpty():
        onward = reached.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        reached = written(reached.join(onward, F.col("root") == F.col("_word"), "left").select(
            "word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")), "spelling-roots")
    return reached.select("word", "root")


def spelling_variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n for every row of counts(word, n).

    A form is at least ``ratio`` times as frequent as the word, so chains of forms are short and end.
    """
    counts = written(counts, "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    told = counts.join(near, "word", "left").withColumn("clear", -F.col("best.less") >= ratio * F.col("n"))
    told = written(told.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("clear"), F.col("best.form")).alias("form"),
                               F.when(F.col("clear"), -F.col("best.less")).alias("form_n")), "spelling-forms")
    found = told.join(roots(told.filter("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
