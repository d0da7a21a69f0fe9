"""Per-language collocations: phrases whose parts co-occur far more often than they occur apart.

A phrase's score is the minimum over its split points. A split is scored as the probability of the
phrase given its prefix times the probability of the phrase given its suffix.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroom.common.scaling import join_skewed, join_salted
from sortroom.common.scratch import materialize
from sortroom.llm.frequent_phrases import MiningConfig, mine_phrases, n_words
from sortroom.llm.staging import Staging

SCORE_SCALE = 1_000_000
NESTED_PERCENT = 50

_LONG_DECIMAL_TYPE = "decimal(19, 0)"


def find_collocations(
    docs: DataFrame,
    config: MiningConfig = MiningConfig(),
    nested_percent: int = NESTED_PERCENT,
) -> DataFrame:
    """Mine frequent phrases from all rows with `mine_phrases` and score them with `score_phrases`.

    Null or empty texts yield no phrases, a null `lang` is treated as `und`, and duplicate rows are
    each counted. An empty input returns no collocations.
    """
    with Staging(docs.sparkSession) as staging:
        counts = mine_phrases(docs, staging, config).counts
        return materialize(score_phrases(counts, nested_percent))


def score_phrases(counts: DataFrame, nested_percent: int = NESTED_PERCENT) -> DataFrame:
    """Return `lang`, `phrase`, `count` and the lowest-scoring split per frequent multi-word phrase.

    A split's `score` is floor(10^6 * count^2 / (`left_count` * `right_count`)), computed exactly.
    Ties go to the first split. `n_lang_words` is the language's total word count. A phrase is
    dropped if it is nested in a longer frequent phrase with at least `nested_percent` of its count.
    """
    count = F.col("count")
    words = F.split("phrase", " ")
    phrases = counts.filter(n_words() > 1)
    max_words = phrases.agg(F.max(n_words())).first()[0] or 2

    # A phrase is never more frequent than its subphrases, so checking one-word extensions suffices.
    subphrases = (_slice_phrase(words, start, n_words() - 1) for start in (1, 2))
    extensions = (
        phrases.filter(n_words() > 2)
        .select("lang", F.explode(F.array(*subphrases)).alias("phrase"), count)
        .groupBy("lang", "phrase")
        .agg(F.max(count).alias("longer_count"))
    )
    is_nested = (100 * F.col("longer_count") >= nested_percent * count).eqNullSafe(True)
    candidates = phrases.join(extensions, ["lang", "phrase"], "left").filter(~is_nested)

    # Part k is the k-word prefix of a phrase, and part -k is the remaining suffix.
    split_points = range(1, max_words)
    part_no = F.col("part_no")
    part = F.when(part_no > 0, _slice_phrase(words, 1, part_no)).otherwise(
        _slice_phrase(words, 1 - part_no, max_words)
    )
    candidate_parts = (
        candidates.withColumn(
            "part_no", F.explode(F.sequence(1 - n_words(), n_words() - 1))
        )
        .filter(part_no != 0)
        .select("lang", "phrase", count, part_no, _phrase_join_key(part))
    )
    part_counts = counts.filter(n_words() < max_words).select(
        _phrase_join_key("phrase"), count.alias("part_count")
    )

    def score_split(split_point: int) -> Column:
        left, right = (
            F.max(F.when(part_no == k, F.col("part_count")))
            for k in (split_point, -split_point)
        )
        numerator = count.cast(_LONG_DECIMAL_TYPE) * count * SCORE_SCALE
        denominator = left.cast(_LONG_DECIMAL_TYPE) * right
        score = F.call_function("div", numerator, denominator).alias("score")
        count_cols = (left.alias("left_count"), right.alias("right_count"))
        return F.when(
            left.isNotNull(),
            F.struct(score, F.lit(split_point).alias("cut"), *count_cols),
        )

    # Salt the join: common words appear in many phrases and skew the join key.
    scored = (
        join_salted(candidate_parts, part_counts, "key", "phrase", "inner")
        .groupBy("lang", "phrase", "count")
        .agg(F.array_min(F.array(*map(score_split, split_points))).alias("weakest"))
        .select("lang", "phrase", "count", "weakest.*")
    )
    lang_totals = counts.filter(F.col("phrase") == "").select(
        "lang", count.alias("n_lang_words")
    )
    return join_skewed(scored, lang_totals, "lang", "phrase")


def get_top_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the top rows per language with a 1-based `rank` by score, count, then phrase bytes.

    Spark pushes a window limit below the shuffle only for small limits. Rows are therefore ranked
    within salt buckets first, so neither stage ranks more than sqrt(rows * `top_n`) rows per group.
    """
    order = [F.desc("score"), F.desc("count"), "phrase"]
    n_buckets = 1 + math.isqrt(collocations.count() // top_n)

    def take_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn("rank", rank).filter(F.col("rank") <= top_n)

    return take_top_n(
        take_top_n(collocations, "lang", F.pmod(F.hash("phrase"), F.lit(n_buckets))),
        "lang",
    )


def _slice_phrase(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _phrase_join_key(phrase: Column | str) -> Column:
    return F.concat_ws("\n", phrase, "lang").alias("key")
