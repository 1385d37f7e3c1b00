"""Secret scanning that weighs each candidate by who holds it, over the whole corpus.

A string that many owners have is an example from some manual. One that a single owner has, and
that looks random, is probably a live credential. Candidates are compared by their SHA-256, so no
secret is written to a shuffle or to a table of findings. Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    inline,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from courtledger.llm.frames import (
    ROW_KEY,
    bind_once,
    join_documents,
    merge_adjacent_spans,
    select_keyed_texts,
    replace_spans,
    stored,
)
from courtledger.operators.groups import join_back


@dataclass(frozen=True)
class _SecretRule:
    """The candidate is the `group` that ends a match of `pattern`, if it has `min_length`."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1


_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)

# These are reported wherever they occur.
_BASE_RULES = (
    _SecretRule(
        "assign", _ASSIGNMENT_PATTERN + "([A-Za-z0-9+/_.=-]+)", group=2, min_length=6
    ),
    _SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    _SecretRule("hex", "[0-9a-f]{24,}"),
)
# Any long token could be a key. It is reported only if it looks live and few owners have it.
_OPAQUE_TOKEN_RULE = _SecretRule("opaque", "[A-Za-z0-9+/_-]{20,}")

BASE_KINDS = [kind.name for kind in _BASE_RULES]

_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|placeholder|change_?me|your[_-]|password|x{4}|0{8}"
)
_MIN_CHAR_DIVERSITY = 0.7
_MIN_CLASS_TRANSITION_RATE = 0.2


@dataclass(frozen=True)
class OwnershipConfig:
    """The columns that say whose a document is, and how widespread an example is at least."""

    repository: str = "repository"
    owner: str = "owner"
    example_repositories: int = 5
    example_owners: int = 3


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """One row for each secret in each distinct document.

    It has the `doc_id` and `text_hash`, the `kind`, `start` and `end` in code points, `byte_start`
    and `byte_end`, the `secret_hash` with its `n_repositories` and `n_owners`, and a `verdict`:

    - `example`: as widespread as `ownership` says;
    - `placeholder`: rarer, but too regular to be generated, or saying that it stands in for a key;
    - `live`: looks generated, and has one owner;
    - `shared`: looks generated, and has a few owners, as a leaked key has after forks.

    Repositories count per owner. Null counts as one owner, or as one repository. `match_start` is
    where the whole match begins, which for an assignment is at the name before the secret.
    """
    holders = col(ownership.repository).alias("repository"), col(ownership.owner).alias(
        "owner"
    )
    matches = stored(_find_matches(select_keyed_texts(docs, *holders)))
    spread = (
        matches.filter("candidate")
        .select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
        .count()
        .groupBy("secret_hash")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )
    widespread = (col("n_repositories") >= ownership.example_repositories) & (
        col("n_owners") >= ownership.example_owners
    )
    verdict = (
        when(widespread, "example")
        .when(~col("looks_live"), "placeholder")
        .when(col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    judged = join_back(_locate_candidates(matches), spread, ["secret_hash"]).withColumn(
        "verdict", verdict
    )
    credential = col("verdict").isin("live", "shared")
    return judged.filter(col("kind").isin(BASE_KINDS) | credential).drop("looks_live")


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Every row's `doc_id` and `secrets`, ordered by start and then kind; see `find_secrets`.

    A null or empty text has an empty list. Repeated rows each get the same one.
    """
    details = "kind", "end", "verdict", "n_repositories", "n_owners", "match_start"
    secrets = sort_array(collect_list(struct("start", "kind_order", *details)))
    found = find_secrets(docs, ownership).groupBy(ROW_KEY).agg(secrets.alias("secrets"))
    rows = join_back(select_keyed_texts(docs).select(ROW_KEY), found, ROW_KEY, "left")
    return rows.select("doc_id", coalesce("secrets", array()).alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "[SECRET]",
    spare: tuple[str, ...] = (),
    length: str | None = None,
) -> DataFrame:
    """`docs` with `mask` in place of every secret, except those with a verdict to `spare`.

    Secrets that overlap or touch get one mask. All rows stay, and other texts, null ones too, are
    unchanged. The column that `length` names, if there is one, is recounted for masked texts.
    """
    secrets = find_secrets(docs, ownership).filter(~col("verdict").isin(*spare))
    in_order = Window.partitionBy(ROW_KEY).orderBy("byte_start", "byte_end")
    masked_to = F.max("byte_end").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint = secrets.withColumn("byte_start", greatest("byte_start", masked_to))
    spans = merge_adjacent_spans(collect_list("byte_start"), collect_list("byte_end"))
    found = (
        disjoint.filter("byte_start < byte_end")
        .groupBy(ROW_KEY)
        .agg(spans.alias("spans"))
    )

    masked = replace_spans(col("document.text"), col("found.spans"), mask)
    changed = {"text": masked, length: F.length(masked)}

    def updated(name: str) -> Column:
        value = col(f"document.`{name}`")
        if name in changed:
            value = when(col("found.spans").isNull(), value).otherwise(changed[name])
        return value.alias(name)

    return join_documents(docs, stored(found), "left").select(
        *map(updated, docs.columns)
    )


def _find_matches(texts: DataFrame) -> DataFrame:
    """Every match of every kind, with its distance from the end of that kind's previous match."""
    kinds = (*_BASE_RULES, _OPAQUE_TOKEN_RULE)
    found = concat(
        *[_extract_rule_matches(kind, order) for order, kind in enumerate(kinds)]
    )
    value = col("value")
    plausible = (col("kind") != _OPAQUE_TOKEN_RULE.name) | _has_mixed_char_classes(
        value
    )
    return texts.select(*ROW_KEY, "repository", "owner", inline(found)).select(
        *ROW_KEY,
        *("repository", "owner", "kind", "kind_order", "place", "match_length"),
        F.length("passed").alias("advance"),
        octet_length("passed").alias("byte_advance"),
        F.length(value).alias("length"),
        ((F.length(value) >= col("min_length")) & plausible).alias("candidate"),
        sha2(value, 256).alias("secret_hash"),
        _has_high_char_diversity(value).alias("looks_live"),
    )


def _extract_rule_matches(kind: _SecretRule, order: int) -> Column:
    def described(matches: Column, gaps: Column) -> Column:
        return transform(
            matches,
            lambda match, place: struct(
                lit(kind.name).alias("kind"),
                lit(order).alias("kind_order"),
                lit(kind.min_length).alias("min_length"),
                place.alias("place"),
                F.length(match).alias("match_length"),
                concat(gaps[place], match).alias("passed"),
                regexp_extract(match, kind.pattern, kind.group).alias("value"),
            ),
        )

    def with_gaps(matches: Column) -> Column:
        between = when(size(matches) > 0, split("text", kind.pattern))
        return bind_once(between, lambda gaps: described(matches, gaps))

    return bind_once(regexp_extract_all("text", lit(kind.pattern), 0), with_gaps)


def _locate_candidates(matches: DataFrame) -> DataFrame:
    """The candidates with their positions, less opaque tokens that lie inside another candidate."""
    in_order = Window.partitionBy(*ROW_KEY, "kind").orderBy("place")
    end = F.sum("advance").over(in_order).cast("int")
    byte_end = F.sum("byte_advance").over(in_order).cast("int")
    positions = {
        "start": end - col("length"),
        "end": end,
        "byte_start": byte_end - col("length"),
        "byte_end": byte_end,
        "match_start": end - col("match_length"),
    }
    distinct = matches.drop("repository", "owner").distinct().repartition(*ROW_KEY)
    by_start = Window.partitionBy(ROW_KEY).orderBy("start", "kind_order")
    reach = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (
        distinct.withColumns(positions)
        .filter("candidate")
        .withColumn("reach", coalesce(reach, lit(0)))
        .filter(col("kind").isin(BASE_KINDS) | (col("end") > col("reach")))
        .select(*ROW_KEY, "kind", "kind_order", *positions, "secret_hash", "looks_live")
    )


def _has_high_char_diversity(value: Column) -> Column:
    """Whether `value` has nearly as many different characters as random hex digits would have."""
    expected = 16 * (1 - F.pow(lit(15 / 16), F.length(value)))
    varied = size(array_distinct(split(value, ""))) >= _MIN_CHAR_DIVERSITY * expected
    return varied & ~value.rlike(_PLACEHOLDER_PATTERN)


def _has_mixed_char_classes(value: Column) -> Column:
    """Whether digits and letters of either case alternate more often than they do in names."""
    switches = regexp_count(
        value, lit("[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")
    )
    return value.rlike("[0-9]") & (
        switches >= _MIN_CLASS_TRANSITION_RATE * F.length(value)
    )
