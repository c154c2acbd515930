"""Quality rules: documents unlike the others of their language and source.

Counts of symbols, repeated lines and repeated passages are turned into a
vector of four ratios per document. For every language and source, the robust
mean and covariance of these vectors come from the half of its documents whose
covariance has the least determinant: starting from the medians, the half
nearest to the present estimate gives the next one until the determinant no
longer falls. Documents too far from the estimate are rejected.

Everything is an expression or a grouped aggregate; only estimates, one row for
each language and source, are joined back to the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5

FEWEST_WORDS = 10
MOST_REPEATED = 20          # per cent of the words
DIMENSIONS = 4
#: 99.9 % quantile of the chi-square distribution with four degrees of freedom.
FARTHEST = 18.4668
#: The covariance of the inner half of a normal distribution, scaled to that of the whole.
INNER_HALF = 2.11
#: Every estimate counts this many more documents of variance one, which matters to small sources only.
PRIOR = 10
MOST_STEPS = 50


def _repeated_words(windows: str, places: str) -> Column:
    """Words covered by windows at sorted ``places``."""
    after = F.zip_with(places, F.slice(places, 2, F.size(places)), lambda here, after: F.coalesce(F.least(after - here, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.when(F.col(windows), F.aggregate(after, F.lit(0), lambda total, n: total + n)).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and counts of each whole text, null texts as empty:

    ``n_words``; ``word_chars``, their code points; ``n_symbols``; ``n_lines``
    with a word; ``n_dup_lines``, equal to an earlier one; ``n_repeat_words``,
    in runs of five words that the text has more than once.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), text.alias("text"))
    counted = rows.select(
        "doc_id", "lang", "source",
        F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word)).alias("words"),
        (F.length("text") - F.regexp_count("text", F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    counts = ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    windows = F.transform(F.slice("words", 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))),
                          lambda word, i: F.xxhash64(word, *[F.get("words", i + k) for k in range(1, WINDOW)]))
    hashed = counted.withColumns({"n_words": F.size("words").cast("long"), "n_lines": F.size("lines").cast("long"),
                                  "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")}).select(*counts, windows.alias("windows"))
    some = hashed.select(*counts, "windows", (F.size(F.array_distinct("windows")) < F.size("windows")).alias("some"))
    placed = some.select(*counts, "some", F.when(F.col("some"), F.sort_array(
        F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))).alias("sorted"))
    same = lambda one, i: F.coalesce(F.get("sorted", i)["window"] == one["window"], F.lit(False))
    twice = F.filter("sorted", lambda one, i: same(one, i - 1) | same(one, i + 1))
    places = placed.select(*counts, "some", F.sort_array(F.transform(twice, lambda one: one["at"])).alias("places"))
    return places.select(*counts, _repeated_words("some", "places").cast("long").alias("n_repeat_words"))


def ratios() -> list[Column]:
    """The vector of a document; a difference of one is noticeable in each."""
    return [10 * F.log(F.col("word_chars") / F.col("n_words")), 20 * F.sqrt(F.col("n_symbols") / F.col("word_chars")),
            5 * F.sqrt(F.col("n_dup_lines") / F.col("n_lines")), 5 * F.sqrt(F.col("n_repeat_words") / F.col("n_words"))]


def _of_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join rows to their language and source; nulls are values of their own."""
    same = rows.lang.eqNullSafe(groups.lang) & rows.source.eqNullSafe(groups.source)
    return rows.join(groups, same).drop(groups.lang, groups.source)


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the estimate."""
    off = [F.col(f"v{i}") - F.col(f"mean{i}") for i in range(DIMENSIONS)]
    axes = [sum((F.col(f"inverse{i}{j}") * off[j] for j in range(i + 1)), F.lit(0.0)) for i in range(DIMENSIONS)]
    return _of_group(rows, estimates).select(*rows.columns, reduce(Column.__add__, [axis * axis for axis in axes]).alias("distance"))


def _estimates(rows: DataFrame) -> DataFrame:
    """Mean and covariance of each language and source: ``mean``, the inverse of
    the covariance's Cholesky factor, and ``size``, the logarithm of its determinant."""
    dims = range(DIMENSIONS)
    sums = rows.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f"v{i}").alias(f"mean{i}") for i in dims],
        *[F.sum(F.col(f"v{i}") * F.col(f"v{j}")).alias(f"sum{i}{j}") for i in dims for j in range(i + 1)])
    for i in dims:
        for j in range(i + 1):
            spread = INNER_HALF * (F.col(f"sum{i}{j}") - F.col("n") * F.col(f"mean{i}") * F.col(f"mean{j}"))
            spread = (spread + (PRIOR if i == j else 0)) / (F.col("n") + PRIOR) + (1 if i == j else 0)
            rest = spread - sum((F.col(f"factor{i}{k}") * F.col(f"factor{j}{k}") for k in range(j)), F.lit(0.0))
            sums = sums.withColumn(f"factor{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"factor{j}{j}"))
    for i in dims:
        for j in range(i + 1):
            rest = F.lit(1.0) if i == j else -sum((F.col(f"factor{i}{k}") * F.col(f"inverse{k}{j}") for k in range(j, i)), F.lit(0.0))
            sums = sums.withColumn(f"inverse{i}{j}", rest / F.col(f"factor{i}{i}"))
    size = reduce(Column.__add__, [F.log(f"factor{i}{i}") for i in dims])
    return sums.select("lang", "source", *[f"mean{i}" for i in dims], *[f"inverse{i}{j}" for i in dims for j in range(i + 1)], size.alias("size"))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates from ``lang, source, v0, ..., v3``."""
    dims = range(DIMENSIONS)
    half = lambda value, name: F.percentile_approx(value, 0.5, 10_000).alias(name)
    middle = rows.groupBy("lang", "source").agg(*[half(f"v{i}", f"mean{i}") for i in dims])
    found = saved(middle.select("*", *[F.lit(float(i == j)).alias(f"inverse{i}{j}") for i in dims for j in range(i + 1)],
                                F.lit(float("inf")).alias("size")), "estimates")
    for _ in range(MOST_STEPS):
        far = _distances(rows, found)
        nearest = _of_group(far, far.groupBy("lang", "source").agg(half("distance", "limit"))).where("distance <= limit")
        before, found = found, saved(_estimates(nearest), "estimates")
        old = before.select("lang", "source", F.col("size").alias("old_size"))
        if _of_group(found, old).where("size < old_size - 1e-9").isEmpty():
            break
    return found


def judge_documents(docs: DataFrame) -> DataFrame:
    """Judge the whole text of every document against others of its kind.

    ``docs`` has ``doc_id, text, lang, source``. Returns the counts of
    ``text_statistics`` with ``base_failed`` (under ten words, or more than a
    fifth of them repeated), ``distance`` from the estimate of the document's
    language and source (null where the base rules failed) and ``kept``.

    Null and empty texts fail the base rules. Null languages and sources are
    values of their own. Repeated rows count as documents each.
    """
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted = saved(text_statistics(docs).withColumn("base_failed", failed), "text-statistics")
    rows = counted.where(~F.col("base_failed")).select("*", *[value.alias(f"v{i}") for i, value in enumerate(ratios())])
    judged = _distances(rows, robust_estimates(rows.select("lang", "source", *[f"v{i}" for i in range(DIMENSIONS)])))
    judged = judged.select(*counted.columns, "distance", (F.col("distance") <= FARTHEST).alias("kept"))
    return judged.unionByName(counted.where("base_failed").select("*", F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))
