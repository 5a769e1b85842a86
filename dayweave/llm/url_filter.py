"""Allow or block URLs using manual rules first, then rules mined from labelled URLs.

Both rule types compile to lookup tables inside a column expression, so classification needs no shuffle or
Python UDF and is unaffected by host skew.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import product
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    from_json,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    startswith,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from dayweave.sources.scratch import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class ManualRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


class MinedRule(NamedTuple):
    """Blocks URLs that contain all of ``tokens``, such as ``host:casino`` and ``path:bonus``."""

    tokens: tuple[str, ...]
    confidence: float
    support: float


def classify_urls(
    pages: DataFrame,
    manual_rules: Sequence[ManualRule],
    mined_rules: Sequence[MinedRule] = (),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` for each ``url``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    continues to ``?`` or ``#``. The longest matching manual rule takes precedence, with ties resolved in
    favour of blocking. If none matches, the highest-confidence matching mined rule blocks the URL; otherwise
    it is allowed. A URL that is null or lacks ``://`` has an empty host and path and is allowed. Rows are
    classified independently, regardless of length or duplicates.
    """
    parsed_df = pages.withColumns(
        {"host": _extract_host(col("url")), "path": _extract_url_part(col("url"), 2)}
    )
    with_manual_rule = parsed_df.withColumn(
        "rule", _match_longest_rule(col("host"), col("path"), manual_rules)
    )
    with_mined_rule = with_manual_rule.withColumn(
        "mined_rule",
        when(isnull("rule"), _match_most_confident_rule(col("url"), mined_rules)),
    )
    fallback = when(isnull("mined_rule"), "allow").otherwise("block")
    return with_mined_rule.withColumns(
        {"rule": col("rule.name"), "verdict": coalesce("rule.verdict", fallback)}
    )


def mine_rules(
    labelled_df: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.95,
    min_examples: int = 10,
) -> list[MinedRule]:
    """Mine ``url`` token combinations that predict ``blocked`` with FP-growth, sorted by descending confidence.

    A rule's blocked matches must make up at least ``min_support`` of all labelled rows, number at least
    ``min_examples``, and make up at least ``min_confidence`` of all its matches. Supersets of another rule are
    redundant and are pruned. Rows with a null label are ignored, duplicates are counted separately, and empty
    input returns no rules.

    All tokens of all URLs are considered, so every qualifying rule is found with exact support and confidence.
    Tokens that occur in the same rows are mined as one item, and the resulting rules are expanded to each token.
    """
    blocked = col("blocked").cast("long")
    columns = (
        tokenize_url("url").alias("tokens"),
        blocked.alias("hits"),
        (1 - blocked).alias("misses"),
    )
    examples = materialize(labelled_df.dropna(subset="blocked").select(*columns))
    total = examples.count()
    is_frequent = col("hits") >= max(min_support * total, min_examples, 1)
    is_confident = col("hits") / (col("hits") + col("misses")) >= min_confidence
    groups = _group_equivalent_tokens(examples, is_frequent)
    equivalent_tokens = {group.pattern[0]: group.twins for group in groups.collect()}
    rules = [
        MinedRule(
            tuple(sorted(tokens)), row.hits / (row.hits + row.misses), row.hits / total
        )
        for row in _mine_confident_patterns(
            examples, groups.drop("twins"), is_frequent, is_confident
        )
        for tokens in product(*(equivalent_tokens[token] for token in row.pattern))
    ]
    return sorted(
        rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def tokenize_url(url: Column | str) -> Column:
    """Return the distinct letter or digit sequences in a URL's host, path and query, prefixed by component."""

    def tokenize_part(name: str, group: int) -> Column:
        tokens = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}+|\p{N}+"), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{name}:"), token))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))


def _extract_host(url: Column) -> Column:
    return translate(
        _extract_url_part(url, 1),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def _label_count_aggregates() -> list[Column]:
    """Return aggregates that count a group's blocked (``hits``) and allowed (``misses``) URLs."""
    return [F.sum(name).alias(name) for name in ("hits", "misses")]


def _group_equivalent_tokens(examples: DataFrame, is_frequent: Column) -> DataFrame:
    """Group frequent tokens that occur in the same rows into ``twins``, comparing sums of 64-bit row hashes."""
    hashed_df = examples.withColumn("holder", xxhash64("tokens").cast("decimal(38, 0)"))
    exploded_df = hashed_df.select(
        explode("tokens").alias("token"), "holder", "hits", "misses"
    )
    counts = (
        exploded_df.groupBy("token")
        .agg(F.sum("holder").alias("holders"), *_label_count_aggregates())
        .filter(is_frequent)
    )
    groups = counts.groupBy("holders", "hits", "misses").agg(
        collect_list("token").alias("twins")
    )
    return materialize(
        groups.select(
            array(array_min("twins")).alias("pattern"), "hits", "misses", "twins"
        )
    )


def _mine_confident_patterns(
    examples: DataFrame,
    singletons: DataFrame,
    is_frequent: Column,
    is_confident: Column,
) -> Iterator[Row]:
    """Yield all minimal patterns that meet the confidence threshold, extending singletons one token at a time.

    ``bases`` holds the conditional pattern bases: for each pattern, ``rest`` lists the more frequent tokens in
    its URLs, with identical paths merged. Spark's built-in FP-growth cannot prune a branch early, and would
    enumerate every subset of the tokens shared by a large site's URLs.
    """
    yield from singletons.filter(is_confident).collect()
    frontier = singletons.filter(~is_confident)
    tokens_by_frequency = [
        row.pattern[0]
        for row in sorted(frontier.collect(), key=lambda row: (row.hits, row.pattern))
    ]
    path = array_intersect(
        _nested_literal(tokens_by_frequency, "array<string>"), "tokens"
    )
    bases = examples.select(
        _nested_literal([], "array<string>").alias("pattern"),
        path.alias("rest"),
        "hits",
        "misses",
    )
    bases = _extend_patterns(_merge_pattern_bases(bases))
    while not frontier.isEmpty():
        bases = _extend_patterns(
            materialize(_merge_pattern_bases(bases.join(frontier, "pattern", "semi")))
        )
        counts = (
            bases.groupBy("pattern").agg(*_label_count_aggregates()).filter(is_frequent)
        )
        patterns = materialize(_prune_redundant_patterns(counts, frontier))
        yield from patterns.filter(is_confident).collect()
        frontier = patterns.filter(~is_confident)


def _merge_pattern_bases(bases: DataFrame) -> DataFrame:
    return (
        bases.filter(size("rest") > 0)
        .groupBy("pattern", "rest")
        .agg(*_label_count_aggregates())
    )


def _extend_patterns(bases: DataFrame) -> DataFrame:
    """Extend each pattern by each token in ``rest``, keeping the subsequent tokens as the new ``rest``."""
    exploded_df = bases.select("*", posexplode("rest").alias("place", "token"))
    pattern = array_append("pattern", col("token"))
    rest = F.slice("rest", col("place") + 2, size("rest"))
    return exploded_df.select(
        pattern.alias("pattern"), rest.alias("rest"), "hits", "misses"
    )


def _prune_redundant_patterns(
    counts: DataFrame, parent_patterns: DataFrame
) -> DataFrame:
    """Keep patterns whose leave-one-out subsets are all in ``parent_patterns`` and match more allowed URLs.

    A token that excludes no allowed URL here excludes none in a longer pattern either. Any rule derived from
    such a pattern would also qualify without that token, so the branch is safe to prune.
    """
    subsets = transform("pattern", lambda token: array_remove("pattern", token))
    parent_counts = parent_patterns.select(
        col("pattern").alias("part"), col("misses").alias("part_misses")
    )
    pairs = counts.withColumn("part", explode(subsets)).join(parent_counts, "part")
    improvement_counts = (
        pairs.filter(col("misses") < col("part_misses"))
        .groupBy(*counts.columns)
        .count()
    )
    return improvement_counts.filter(col("count") == size("pattern")).drop("count")


def _match_longest_rule(
    host: Column, path: Column, rules: Sequence[ManualRule]
) -> Column:
    rules_by_host = defaultdict(list)
    ranked_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    for rank, rule in enumerate(ranked_rules):
        rules_by_host[rule.host].append(
            {"rank": rank, "name": rule.host + rule.path, **rule._asdict()}
        )
    depths = sequence(
        lit(1), lit(max((name.count(".") + 1 for name in rules_by_host), default=1))
    )
    domains = transform(
        depths, lambda depth: call_function("substring_index", host, lit("."), -depth)
    )
    candidates = _lookup_postings(
        rules_by_host, "rank int, name string, path string, verdict string", domains
    )
    return array_min(F.filter(candidates, lambda rule: startswith(path, rule["path"])))


def _match_most_confident_rule(url: Column, rules: Sequence[MinedRule]) -> Column:
    """Return the highest-confidence matching rule, indexing each rule only by its least-shared token."""
    token_counts = Counter(token for rule in rules for token in rule.tokens)
    rules_by_token = defaultdict(list)
    for rank, rule in enumerate(sorted(rules, key=lambda rule: -rule.confidence)):
        rules_by_token[min(rule.tokens, key=token_counts.get)].append(
            {"rank": rank, "tokens": rule.tokens}
        )

    def find_best_match(tokens: Column) -> Column:
        candidates = _lookup_postings(
            rules_by_token, "rank int, tokens array<string>", tokens
        )
        matches = F.filter(
            candidates, lambda rule: size(array_except(rule["tokens"], tokens)) == 0
        )
        return array_join(array_min(matches)["tokens"], " ")

    # Bind the tokens to a lambda argument so they are computed once rather than per candidate.
    return transform(array(tokenize_url(url)), find_best_match)[0]


def _lookup_postings(
    index: dict[str, list[dict]], entry_schema: str, keys: Column
) -> Column:
    """Return all postings for the given keys from an inverted index."""
    table = _nested_literal(index, f"map<string, array<struct<{entry_schema}>>>")
    return flatten(
        array_compact(transform(keys, lambda key: try_element_at(table, key)))
    )


def _nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested value that the optimizer constant-folds into a single literal."""
    return from_json(lit(json.dumps(value)), data_type)
