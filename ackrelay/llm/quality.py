"""Quality rules: fixed limits on a text's statistics, then robust multivariate outliers.

Each document becomes a vector of transformed statistics. For every language and
source the minimum-covariance-determinant estimate gives the centre and spread of the
tightest three quarters of its documents, so junk does not widen the estimate that is
to expose it. Documents far from the centre, by Mahalanobis distance, are rejected.
A source with few documents is judged by the estimate of its whole language, and a
language with few by that of the whole corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ackrelay.llm.tables import let, read_table, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = r"[#*$%&|<>]"

#: Share of a cohort's documents that an estimate is fitted to.
CORE_SHARE = 0.75
#: Share of clean, normally distributed documents beyond the rejection distance.
TAIL = 1e-6
#: Concentration steps after the start from medians; each can only tighten the estimate.
STEPS = 3
#: Cohorts with fewer documents are judged by their language's estimate, then by the corpus's.
MIN_COHORT = 100
#: Natural spread of each feature, added to every estimate: a cohort whose core has no
#: symbols at all must not reject a document for one.
FLOORS = {"f_word": 0.08, "f_symbol": 0.05, "f_line": 0.05, "f_repeat": 0.08}
FEATURES = list(FLOORS)
#: Words added below a share, so that one repeated line in a short text stays a small share.
#: Symbols come one by one, so a few added words are enough for them.
SHRINK_WORDS, SHRINK_SYMBOL_WORDS = 200, 50


def _chi2_cdf(x: float, even_df: int) -> float:
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(even_df // 2))


def _chi2_quantile(share: float, even_df: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi2_cdf(mid, even_df) < share else (low, mid)
    return high


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word sequence that the text has at least twice.

    Sequences are hashed. Only a text with a repeated hash is sorted to find where the
    repeats start; a start then covers its three words, or those up to the next start.
    """
    def starts(grams: Column) -> Column:
        placed = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        return let(placed, lambda p: F.array_sort(F.transform(
            F.filter(p, lambda x, i: (F.get(p, i - 1)["g"] == x["g"]) | F.coalesce(F.get(p, i + 1)["g"] == x["g"], F.lit(False))),
            lambda x: x["i"])))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))),
                           F.lit(0).cast("long"), lambda total, n: total + n)

    grams = let(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))
    return let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0).cast("long"))
               .otherwise(let(starts(g), covered)))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` for every whole text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = F.split(text, r"[\x20\x09-\x0D]")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = let(parts, lambda p: let(F.array_remove(p, ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        (F.length(text) - F.size(p) + 1).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"))))
    return (docs.withColumn("_counted", counted)
            .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
            .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
            .withColumns({c: F.col("_counted")[c] for c in ("n_words", "word_chars", "n_repeat_words")})
            .drop("_counted"))


def with_distance(vectors: DataFrame, name: str, scale: float = 1.0) -> DataFrame:
    """Add the squared Mahalanobis distance to the row's ``mean_*`` and ``cov_*`` columns.

    Solves by forward substitution in the Cholesky factor, one row of it at a time.
    """
    rows, total = vectors, F.lit(0.0)
    for i, feature in enumerate(FEATURES):
        floor = FLOORS[feature] ** 2
        for j in range(i):
            done = sum((F.col(f"_l_{i}_{k}") * F.col(f"_l_{j}_{k}") for k in range(j)), F.lit(0.0))
            rows = rows.withColumn(f"_l_{i}_{j}", (F.col(f"cov_{i}_{j}") * scale - done) / F.col(f"_l_{j}_{j}"))
        left = F.col(f"cov_{i}_{i}") * scale + floor - sum((F.pow(f"_l_{i}_{k}", F.lit(2)) for k in range(i)), F.lit(0.0))
        off = F.col(feature) - F.col(f"mean_{i}") - sum((F.col(f"_l_{i}_{k}") * F.col(f"_z_{k}") for k in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"_l_{i}_{i}", F.sqrt(F.greatest(left, F.lit(floor / 4))))
        rows = rows.withColumn(f"_z_{i}", off / F.col(f"_l_{i}_{i}"))
        total = total + F.pow(f"_z_{i}", F.lit(2))
    return rows.withColumn(name, total).drop(*[c for c in rows.columns if c.startswith(("_l_", "_z_"))])


def covariance_determinant(vectors: DataFrame, steps: int = STEPS, core_share: float = CORE_SHARE) -> DataFrame:
    """Minimum-covariance-determinant estimates, one row for each ``cohort`` of ``vectors``.

    Starts from medians and quartiles. Every step then measures all documents against
    the estimate and refits it to the nearest ``core_share`` of them, which never raises
    the determinant. Estimates are aggregates that tasks combine before the shuffle.
    """
    n = range(len(FEATURES))
    quartiles = vectors.groupBy("cohort").agg(
        *[F.percentile_approx(f, [0.25, 0.5, 0.75], 10_000).alias(f"q_{i}") for i, f in enumerate(FEATURES)])
    estimate = stored(quartiles.select(
        "cohort", *[F.col(f"q_{i}")[1].alias(f"mean_{i}") for i in n],
        *[(F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, 2) if i == j else F.lit(0.0)).alias(f"cov_{i}_{j}")
          for i in n for j in range(i + 1)]), "mcd-start")
    for _ in range(steps):
        measured = with_distance(vectors.join(estimate, "cohort"), "d")
        cut = measured.groupBy("cohort").agg(F.percentile_approx("d", core_share, 10_000).alias("cut"))
        bounded = stored(estimate.join(cut, "cohort"), "mcd-cut")
        core = with_distance(vectors.join(bounded, "cohort"), "d").where("d <= cut")
        estimate = stored(core.groupBy("cohort").agg(
            *[F.avg(f).alias(f"mean_{i}") for i, f in enumerate(FEATURES)],
            *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"cov_{i}_{j}") for i in n for j in range(i + 1)]), "mcd-step")
    return estimate


def _with_cohorts(stats: DataFrame) -> DataFrame:
    """Add ``cohort``, whose estimate judges the row, and ``fits``, all cohorts whose estimates it takes part in.

    Both are settled on one row for each language and source. That table is written first,
    so Spark knows its size when it joins it, and large cohorts are not moved if it is small.
    """
    lang, source = F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit(""))
    keyed = stats.withColumns({"narrow": F.to_json(F.array(lang, source)), "wide": F.to_json(F.array(lang))})
    sizes = stored(keyed.where("not base_failed").groupBy("narrow", "wide").agg(F.count(F.lit(1)).alias("n")), "cohort-sizes")
    languages = sizes.groupBy("wide").agg(F.sum("n").alias("total"), F.min("n").alias("least"))
    rare = not languages.where(F.col("total") < MIN_COHORT).isEmpty()
    own, common = F.col("n") >= MIN_COHORT, F.col("total") >= MIN_COHORT
    cohorts = stored(sizes.join(languages, "wide").select(
        "narrow", F.when(own, F.col("narrow")).when(common, F.col("wide")).otherwise("[]").alias("cohort"),
        F.array_compact(F.array(F.when(own, F.col("narrow")), F.when(common & (F.col("least") < MIN_COHORT), F.col("wide")),
                                F.when(F.lit(rare), "[]"))).alias("fits")), "cohorts")
    return keyed.join(cohorts, "narrow", "left").drop("narrow", "wide")


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", source_col: str = "source", tail: float = TAIL) -> DataFrame:
    """Judge every document by its whole text.

    Returns one row per input row: ``id_col, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, distance, kept``. ``base_failed`` marks
    texts under 50 words and texts with over half of their words in repeated
    three-word sequences. Of the rest, those beyond the distance that a share ``tail``
    of clean documents exceeds are rejected. A null or empty text fails for its
    length. Null languages and sources form cohorts of their own. Repeated rows get
    equal verdicts. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.col(lang_col).cast("string").alias("lang"), F.col(source_col).cast("string").alias("source"))
    words, symbol_words = F.col("n_words") + SHRINK_WORDS, F.col("n_words") + SHRINK_SYMBOL_WORDS
    stats = stored(
        text_statistics(rows).drop("text")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
        .withColumns({"f_word": F.log(F.greatest("word_chars", F.lit(1)) / F.greatest("n_words", F.lit(1))),
                      "f_symbol": F.sqrt(F.col("n_symbols") / symbol_words),
                      "f_line": F.sqrt(F.col("n_dup_lines") / words),
                      "f_repeat": F.sqrt(F.col("n_repeat_words") / words)}), "text-statistics")
    vectors = stored(_with_cohorts(stats), "quality-vectors")
    estimate = covariance_determinant(vectors.where("not base_failed").select(F.explode("fits").alias("cohort"), *FEATURES))
    p = len(FEATURES)
    widen = CORE_SHARE / _chi2_cdf(_chi2_quantile(CORE_SHARE, p), p + 2)
    judged = with_distance(vectors.join(estimate, "cohort", "left"), "distance", widen).withColumn("distance", F.sqrt("distance"))
    limit = math.sqrt(_chi2_quantile(1 - tail, p))
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "distance", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like text, and which are junk by fixed limits or by their statistics?"""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
