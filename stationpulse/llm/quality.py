"""Quality rules: fixed limits, then outliers among documents of a kind.

Documents of one language and source form a group.  Its usual statistics are
estimated by minimum covariance determinant: of the half of its documents that
lie closest together, mean and covariance are taken, distances measured anew,
and so on.  Outliers thus have no part in the estimate that rejects them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stationpulse.llm.storage import saved, saved_table
from stationpulse.llm.text import WORD

#: Spread that each statistic has at least, so that groups in which nearly all
#: documents are alike don't reject small differences.
STATISTICS = {"word_length": 0.07, "symbols": 0.2, "duplicate_lines": 0.2, "repeats": 0.4}
#: Rounds of choosing the closest half and estimating from it.
ROUNDS = 3
#: Squared distance that one in 10,000 usual documents exceeds (chi-square
#: with four degrees of freedom), and its median.
LIMIT, MEDIAN = 23.51, 3.357


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of whole texts; all are 0 for a null text.

    Keeps doc_id, lang and source, and adds n_words, word_chars (characters in
    words), n_symbols, n_dup_lines (lines with a word that equal an earlier
    line) and n_repeat_words (words in a sequence of three that occurs at
    least twice in the text).
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select(F.col("doc_id").cast("long"), "lang", "source", text.alias("text"),
                        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    threes = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    counted = words.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"), threes.alias("threes"))
    in_order = F.array_sort(F.transform("threes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = counted.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("threes")) < F.size("threes"), in_order).alias("sorted"))
    same = F.filter("sorted", lambda x, i: (x["h"] == F.get("sorted", i + 1)["h"]).eqNullSafe(True)
                    | ((i > 0) & (x["h"] == F.get("sorted", F.greatest(i - 1, F.lit(0)))["h"])))
    covered = F.aggregate(
        F.array_sort(F.transform(same, lambda x: x["i"])), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda sofar, at: F.struct((sofar["n"] + at + 3 - F.greatest(sofar["end"], at)).alias("n"), (at + 3).alias("end")),
        lambda sofar: sofar["n"])
    return repeats.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("sorted")


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance to the group's mean, by its covariance's
    triangular factor."""
    steps: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j, step in enumerate(steps):
            rest = rest - F.col(f"l_{i}{j}") * step
        steps.append(rest / F.col(f"l_{i}{i}"))
    return sum((s * s for s in steps[1:]), steps[0] * steps[0])


def _estimate(chosen: DataFrame, names: list[str]) -> DataFrame:
    """Mean and triangular factor of the covariance, by group."""
    found = chosen.groupBy("group").agg(
        *(F.avg(n).alias(f"mean_{i}") for i, n in enumerate(names)),
        *(F.covar_pop(a, names[j]).alias(f"c_{i}{j}") for i, a in enumerate(names) for j in range(i + 1)))
    for i, name in enumerate(names):
        for j in range(i + 1):
            left = F.col(f"c_{i}{j}") + (STATISTICS[name] ** 2 if i == j else 0.0)
            for k in range(j):
                left = left - F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}")
            found = found.withColumn(f"l_{i}{j}", F.sqrt(left) if i == j else left / F.col(f"l_{j}{j}"))
    return found.drop(*(f"c_{i}{j}" for i in range(len(names)) for j in range(i + 1)))


def _closest_half(rows: DataFrame) -> DataFrame:
    """Rows whose distance is at most the median of their group."""
    half = rows.groupBy("group").agg(F.percentile_approx("distance", 0.5, 10_000).alias("half"))
    return rows.join(saved_table(half, "quality-halves"), "group").filter("distance <= half")


def _share(column: str) -> Column:
    """A count in proportion to the words of its text, on a scale on which
    large shares differ less."""
    return F.log1p(10 * F.col(column) / F.greatest("n_words", F.lit(1)))


def judge(statistics: DataFrame) -> DataFrame:
    """Add base_failed and kept to ``text_statistics``.

    base_failed: fewer than 50 words, or more than half of them in repeated
    sequences.  Of the others, kept are those whose mean word length and
    shares of symbols, duplicate lines and repeated words lie within the usual
    distance for their language and source.  Null languages and sources form
    groups of their own; a document alone in its group is kept.
    """
    names = list(STATISTICS)
    rows = saved(statistics.withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")))
    vectors = rows.select(
        "*", F.to_json(F.struct("lang", "source")).alias("group"),
        F.log(F.greatest("word_chars", F.lit(1)) / F.greatest("n_words", F.lit(1))).alias("word_length"),
        _share("n_symbols").alias("symbols"), _share("n_dup_lines").alias("duplicate_lines"),
        _share("n_repeat_words").alias("repeats"))
    usable = vectors.filter("NOT base_failed").select("group", *names)
    centre = usable.groupBy("group").agg(*(F.percentile_approx(n, 0.5, 10_000).alias(f"mean_{i}") for i, n in enumerate(names)))
    centre = centre.withColumns({f"l_{i}{j}": F.lit(STATISTICS[n] if i == j else 0.0) for i, n in enumerate(names) for j in range(i + 1)})
    for _ in range(ROUNDS):
        centre = saved_table(centre, "quality-centres")
        centre = _estimate(_closest_half(usable.join(centre, "group").withColumn("distance", _distance(names))), names)
    centre = saved_table(centre, "quality-centres")
    judged = vectors.join(centre, "group", "left").withColumn("distance", _distance(names))
    # The closest half spreads less than all; their median sets that right.
    scale = judged.filter("NOT base_failed").groupBy("group").agg(
        F.greatest(F.percentile_approx("distance", 0.5, 10_000) / MEDIAN, F.lit(1.0)).alias("scale"))
    return judged.join(saved_table(scale, "quality-scales"), "group", "left").select(
        *rows.columns, (~F.col("base_failed") & F.coalesce(F.col("distance") <= LIMIT * F.col("scale"), F.lit(False))).alias("kept"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Judge whole documents by their text, language and source.

    ``docs`` has doc_id, text, lang and source; other columns are ignored.
    Returns doc_id, the counts of ``text_statistics``, base_failed and kept,
    one row for each row of ``docs``.
    """
    return judge(text_statistics(docs)).drop("lang", "source")
