"""Group the spelling variants of words by permuterm rotations.

A word followed by a terminator is turned in all ways, so that each place in it comes to the end once.
Two words that differ by one letter there agree in all that stands before it: ``colour`` and ``colouk``
share ``$colou``, and ``colou`` is that beginning itself.  All rotations are sorted over the cluster, and
a scan of equal beginnings gives each word its neighbours.  A beginning has at most one word per letter of
the alphabet, so no group grows with the number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteomart.operators.positions import with_global_position
from meteomart.session import run_folder

_TERMINATOR = "$"
_LONGEST_KEY = 48  # characters; of longer beginnings a part and a digest are sorted
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 6) -> DataFrame:
    """``(id, word)`` for each longest run of at least ``least`` Latin letters, A to Z in lower case.

    Accented letters keep their case.  Null texts have no words.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    word = F.col("word")
    lowered = F.when(word == F.lower(word), word).otherwise(F.translate(word, _UPPER, _LOWER))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word")).withColumn("word", lowered)


def _gaps(ranked: DataFrame) -> DataFrame:
    """The rotations of each word around every place in it, as ``gap``: the text without the letter there
    (``edited``), and the text with nothing taken out.

    Of equal letters in a row only the first counts as removable (``first``), so that two words meet once.
    """
    at, word, size = F.col("at"), F.col("word"), F.char_length("word")
    turned = F.concat(word.substr(at + F.lit(1), size), F.lit(_TERMINATOR), word.substr(F.lit(1), at))
    places = ranked.select("rank", "word", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    letter, before = word.substr(at + F.lit(1), F.lit(1)), word.substr(at, F.lit(1))
    whole = places.select("rank", turned.alias("gap"), F.lit(False).alias("edited"), F.lit(False).alias("first"))
    edited = places.where(at < size).select(
        "rank", turned.substr(F.lit(2), size).alias("gap"), F.lit(True).alias("edited"),
        ((at == 0) | (letter != before)).alias("first"))
    gap = F.col("gap")
    short = F.when(F.char_length(gap) <= _LONGEST_KEY, gap).otherwise(
        F.concat(gap.substr(1, _LONGEST_KEY - 31), F.md5(gap)))
    return whole.unionByName(edited).withColumn("gap", short)


def _neighbours(ranked: DataFrame) -> DataFrame:
    """``(rank, n_near, near)``: how many words are one edit away, and the smallest rank among them."""
    group = Window.partitionBy("gap")
    everything = group.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def ranks(condition: Column) -> Column:
        return F.when(condition, F.col("rank"))

    edited, first = F.col("edited"), F.col("first")
    scanned = _gaps(ranked).repartitionByRange("gap").select(
        "rank", "edited", "first",
        F.count(ranks(edited)).over(everything).alias("n_edited"),
        F.nth_value(ranks(edited), 1, True).over(everything).alias("best"),
        F.nth_value(ranks(edited), 2, True).over(everything).alias("second"),
        F.count(ranks(first)).over(everything).alias("n_first"),
        F.min(ranks(first)).over(everything).alias("best_first"),
        F.min(ranks(~edited)).over(everything).alias("whole"))
    shorter = F.when(first, F.col("whole"))
    other = F.when(F.col("best") == F.col("rank"), F.col("second")).otherwise(F.col("best"))
    found = scanned.select(
        "rank",
        F.when(edited, F.col("n_edited") - 1 + shorter.isNotNull().cast("int"))
        .otherwise(F.col("n_first")).alias("n"),
        F.when(edited, F.least(other, shorter)).otherwise(F.col("best_first")).alias("near"))
    return found.where("n > 0").groupBy("rank").agg(F.sum("n").alias("n_near"), F.min("near").alias("near"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``(rank, root)``: where the forms lead from each word that has one.

    Every round doubles the steps taken.  A form is several times as frequent as its word, so chains are
    as short as the logarithm of the greatest count.
    """
    spark, step = forms.sparkSession, 0
    roots = forms.select("rank", F.col("form_rank").alias("root"))
    while True:
        path = f"{folder}/roots-{step}"
        ahead = roots.select(F.col("rank").alias("root"), F.col("root").alias("next"))
        (roots.join(ahead, "root", "left")
         .select("rank", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
         .write.parquet(path))
        written = spark.read.parquet(path)
        roots, step = written.select("rank", "root"), step + 1
        if written.where("moved").isEmpty():
            return roots


def spelling_groups(words: DataFrame, word_col: str = "word", least_letters: int = 6, least_count: int = 5,
                    ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` per different word with at least ``least_letters``
    characters and ``least_count`` rows.

    Words are near if one inserted, deleted or replaced character turns one into the other.  A word's form
    is its most frequent near word (of equally frequent ones the first in character order), if that is at
    least ``ratio`` (over 1) times as frequent; ``root`` follows the forms to the last.  Words without a form
    have a null ``form`` and ``form_n`` and are their own ``root``.  Null words don't count, and no words
    give no rows.  Work grows with the square of a word's length.
    """
    spark = words.sparkSession
    folder = run_folder(spark, "spellings")
    word = F.col(word_col).alias("word")
    counted = (words.select(word).where(F.char_length("word") >= least_letters)
               .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))
    # The rank orders words as possible forms: by falling count, then by their characters.
    ranked = with_global_position(counted, [F.desc("n"), F.asc("word")], pos_col="rank", folder=folder)
    _neighbours(ranked).write.parquet(f"{folder}/neighbours")
    near = spark.read.parquet(f"{folder}/neighbours")

    names = ranked.select(F.col("rank").alias("near"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    frequent = F.col("form_n") >= ratio * F.col("n")
    (ranked.join(near, "rank", "left").join(names, "near", "left")
     .select("rank", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
             *[F.when(frequent, F.col(c)).alias(a) for c, a in
               (("near", "form_rank"), ("form", "form"), ("form_n", "form_n"))])
     .write.parquet(f"{folder}/forms"))
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _roots(forms.where("form_rank is not null"), folder)
    root_names = ranked.select(F.col("rank").alias("root"), F.col("word").alias("root_word"))
    return (forms.join(roots.join(root_names, "root").drop("root"), "rank", "left")
            .select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"))
