"""Rule-based quality filtering with cutoffs calibrated to bound the false rejection rate.

Each rule compares a metric with a nominal limit, and a document's `severity` is its highest
metric-to-limit ratio, so a severity cutoff scales all limits at once. No model is fitted to the
labels, so all of them form the holdout set on which candidate cutoffs are tested per stratum with
an exact binomial test. See Angelopoulos et al., "Learn then test".

Only built-in Spark functions are used. Evaluation reads the texts once and never shuffles them.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from courtledger.llm.frames import (
    ROW_KEY,
    bind_once,
    select_keyed_texts,
    stored,
    exclude_documents,
)
from courtledger.operators.groups import join_back

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Upper limit of each metric for ordinary prose, before calibration.
NOMINAL_LIMITS = {
    "symbols_per_word": 0.1,
    "duplicate_line_share": 0.3,
    "repeated_word_share": 0.4,
    "characters_per_word": 10.0,
    "words_per_character": 1 / 3,
    "capital_share": 0.3,
    "non_letter_share": 0.25,
}

# The candidate cutoffs are 2 ** (step / 8), from 0.25x to 64x the nominal limits.
_STEPS_PER_DOUBLING = 8
_FIRST_STEP, _LAST_STEP = -16, 48

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class RiskTolerance:
    """With probability `confidence`, no stratum's false rejection rate exceeds `false_rejection`."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "Give a rate between 0 and 1, and a confidence between 0.5 and 1."
            )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_column: str = "lang",
    risk: RiskTolerance = RiskTolerance(),
    limits: Mapping[str, float] = NOMINAL_LIMITS,
) -> DataFrame:
    """Return the `measure_quality` columns plus the stratum's `cutoff` and a `kept` flag.

    Texts that fail the base rules, including null or empty ones, are always rejected and are not
    covered by the guarantee. The rest are kept if their severity is at most the cutoff. A stratum
    with too few good labels to certify a cutoff gets a null cutoff and applies only the base rules.
    Null is treated as its own stratum, and duplicate rows get the same result.
    """
    metrics = stored(measure_quality(docs, stratum_column, limits))
    cutoffs = stored(calibrate_cutoffs(metrics, labels, risk)).select(
        "stratum", "cutoff"
    )
    within_cutoff = coalesce(col("severity") <= col("cutoff"), lit(True))
    metrics_with_cutoffs = join_back(metrics, cutoffs, ["stratum"], "left")
    return metrics_with_cutoffs.withColumn("kept", ~col("base_failed") & within_cutoff)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_column: str = "lang",
    risk: RiskTolerance = RiskTolerance(),
    limits: Mapping[str, float] = NOMINAL_LIMITS,
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged."""
    rejected = evaluate_quality(docs, labels, stratum_column, risk, limits).filter(
        ~col("kept")
    )
    same_stratum = col(f"document.{stratum_column}").eqNullSafe(col("found.stratum"))
    rejected = stored(rejected.select(*ROW_KEY, "stratum").distinct())
    return exclude_documents(docs, rejected, same_stratum)


def measure_quality(
    docs: DataFrame,
    stratum_column: str = "lang",
    limits: Mapping[str, float] = NOMINAL_LIMITS,
) -> DataFrame:
    """Compute each document's text counts, `severity`, `worst_rule` and `base_failed` flag.

    Words are delimited by ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts words covered by a trigram that occurs more than once.
    The base rules require at least `MIN_WORDS` words, with at most half in repeated trigrams.
    """
    texts = select_keyed_texts(docs, col(stratum_column).alias("stratum"))
    # A generator keeps Spark from inlining the counting logic into every expression that uses a count.
    doc_counts = texts.select(*ROW_KEY, "stratum", inline(array(_counts(col("text")))))
    metrics = {
        "symbols_per_word": try_divide("n_symbols", "n_words"),
        "duplicate_line_share": try_divide("n_dup_lines", "n_lines"),
        "repeated_word_share": try_divide("n_repeat_words", "n_words"),
        "characters_per_word": try_divide("word_chars", "n_words"),
        "words_per_character": try_divide("n_words", "word_chars"),
        "capital_share": try_divide("n_capitals", "word_chars"),
        "non_letter_share": try_divide("n_non_letters", "word_chars"),
    }
    ratios = [
        struct(
            zeroifnull(metrics[rule] / limit).alias("ratio"), lit(rule).alias("rule")
        )
        for rule, limit in limits.items()
    ]
    worst = array_max(array(*ratios))
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return doc_counts.withColumns(
        {
            "base_failed": (col("n_words") < MIN_WORDS) | is_repetitive,
            "severity": worst["ratio"],
            "worst_rule": worst["rule"],
        }
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, risk: RiskTolerance = RiskTolerance()
) -> DataFrame:
    """Return the `cutoff` and its test statistics for each stratum where one can be certified.

    A candidate is certified if the binomial test rejects the null hypothesis that its false
    rejection rate exceeds the tolerance. The significance level is Bonferroni-corrected across
    strata. Within a stratum, p-values decrease as the cutoff increases, so the candidates form a
    fixed-sequence test and need no further correction. The certified cutoff that misclassifies the
    fewest labelled documents is selected, taking the upper median on ties.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad) columns. Null labels are ignored,
    and conflicting labels resolve to good. Duplicate texts count as one observation.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg(F.max(col("quality") == 1).alias("good")).dropna()
    )
    holdout = (
        metrics.filter(~col("base_failed"))
        .join(doc_labels, "doc_id")
        .groupBy("stratum", "text_hash", "severity")
        .agg(F.max("good").alias("good"))
    )
    steps = range(_FIRST_STEP, _LAST_STEP + 1)
    grid = lit([2 ** (step / _STEPS_PER_DOUBLING) for step in steps])
    is_good = col("good")
    is_rejected = col("severity") > col("cutoff")
    candidates = stored(
        holdout.withColumn("cutoff", explode(grid))
        .groupBy("stratum", "cutoff")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("good_rejected"),
            count_if(~is_good).alias("n_bad"),
            count_if(~is_good & ~is_rejected).alias("bad_kept"),
        )
    )
    num_strata = max(candidates.count() // len(steps), 1)
    p_value = binomial_cdf(col("good_rejected"), col("n_good"), risk.false_rejection)
    # At or above the mean, the p-value is at least 0.5, so the CDF need not be computed.
    below_mean = col("good_rejected") < risk.false_rejection * col("n_good")
    certified = candidates.withColumn("p_value", when(below_mean, p_value)).filter(
        col("p_value") <= (1 - risk.confidence) / num_strata
    )

    stratum_window = Window.partitionBy("stratum")
    errors = col("good_rejected") + col("bad_kept")
    best_cutoffs = certified.withColumn(
        "chosen", errors == F.min(errors).over(stratum_window)
    ).filter("chosen")
    median_rank = floor(count("*").over(stratum_window) / 2) + 1
    is_median = row_number().over(stratum_window.orderBy("cutoff")) == median_rank
    return best_cutoffs.withColumn("chosen", is_median).filter("chosen").drop("chosen")


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Compute the exact probability of at most `successes` in `trials`, summing in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + log((trials - k + 1) / k) + math.log(rate / (1 - rate))
        log_cdf = greatest(log_pmf, acc["total"]) + log1p(
            exp(-F.abs(log_pmf - acc["total"]))
        )
        return when(
            k > 0, struct(log_pmf.alias("term"), log_cdf.alias("total"))
        ).otherwise(acc)

    log_pmf_zero = trials * math.log1p(-rate)
    initial = struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    return exp(aggregate(sequence(lit(0), successes), initial, add_term)["total"])


def _counts(text: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_non_letters": count_matches(rf"[^\p{{L}}\p{{M}}{_WHITESPACE_CHARS}]"),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    all_words = regexp_extract_all(text, lit(f"[^{_WHITESPACE_CHARS}]+"), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return bind_once(
        all_words,
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, using a sort so it scales to long texts.

    Trigrams are first sorted as integer keys, with the hash in the high bits and the start index in
    the low bits. Only those that share a hash are re-sorted by text, which is exact but far slower.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def encode_key(start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), 32) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    keys = transform(sequence(lit(0), size(words) - 3), encode_key)
    candidate_keys = _filter_shared_prefixes(keys, lambda key: shiftright(key, 32))
    repeated = _filter_shared_prefixes(
        transform(candidate_keys, decode_key), lambda trigram: trigram["words"]
    )
    positions = transform(
        repeated["start"], lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(positions)))


def _filter_shared_prefixes(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the elements of `values` whose prefix, given by `get_prefix`, occurs more than once."""

    def filter_sorted(sorted_values: Column) -> Column:
        def matches_neighbour(value: Column, index: Column) -> Column:
            prev_prefix, next_prefix = (
                get_prefix(get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return (get_prefix(value) == prev_prefix) | (
                get_prefix(value) == next_prefix
            )

        return F.filter(sorted_values, matches_neighbour)

    return bind_once(sort_array(values), filter_sorted)
