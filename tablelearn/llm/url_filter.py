"""URL filtering by host and path, with allowlists and blocklists of any size."""

import string
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    translate,
)

from tablelearn.llm import digest_array
from tablelearn.llm.digest_array import DigestArray, DigestFiles
from tablelearn.llm.rows import text_of, unwrap_rows, wrap_rows
from tablelearn.operators.lookup import join_lookup
from tablelearn.sources.scratch import materialize_to_parquet

RULES_SCHEMA = "host STRING, path STRING, verdict STRING"

# Maximum DNS name length, which bounds the parent domains that need a lookup.
_MAX_HOST_LENGTH = 253
_URLS_PER_BATCH = 2048


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    url_column: str = "url",
    max_index_bytes: int = 2 << 30,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the matching ``rule`` (if any) and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path follows it up to ``?`` or ``#``. A rule has a ``host``, a ``path`` and a ``verdict`` of
    allow or block. It matches its host and all subdomains if its path is a prefix of the URL's. The
    longest rule takes precedence; ties go to the longer host, and then to block over allow.

    Rules are indexed in a sorted digest array that each executor memory-maps, which avoids
    shuffling pages. If the index would exceed ``max_index_bytes``, an equivalent join is used.

    A URL that is null or lacks ``://`` gets an empty host and path and the default verdict. Cost is
    linear in URL length, duplicate rows get the same verdict, and empty input produces empty
    output. Input columns with the same names as the added ones are overwritten. A rule with a null
    path matches every path; an invalid host or verdict raises ``ValueError``.
    """
    if default not in ("allow", "block"):
        raise ValueError(f"the default must be allow or block, got {default!r}")
    url_pattern = "://([^/?#]*)([^?#]*)"
    host, path = (
        regexp_extract(text_of(url_column), url_pattern, group) for group in (1, 2)
    )
    urls = wrap_rows(pages, host=_ascii_lower(host), path=path)
    entries = _build_index_entries(rules)
    n_bytes = digest_array.estimate_size_bytes(entries)
    if n_bytes <= max_index_bytes:
        matched = _match_by_index(
            urls, digest_array.distribute_digest_map(entries, n_bytes)
        )
    else:
        matched = _match_by_join(urls, entries)
    verdict = coalesce("match.verdict", lit(default)).alias("verdict")
    classified = matched.select("row", "host", "path", "match.rule", verdict)
    return unwrap_rows(classified, "host", "path", "rule", "verdict")


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Build entries mapping each rule to its verdict and each ``host#`` to its rules' path lengths.

    A URL then needs one lookup per parent domain, plus one per path length for domains with rules.
    """
    normalised = rules.select(
        _ascii_lower(col("host")).alias("host"),
        expr("nvl(path, '') AS path"),
        "verdict",
    )
    is_valid = rf"""host RLIKE r'\A[^/?#]{{1,{_MAX_HOST_LENGTH}}}\z' AND path RLIKE r'\A(/[^?#]*)?\z'
        AND verdict IN ('allow', 'block')"""
    if invalid_rule := normalised.filter(f"({is_valid}) IS NOT TRUE").first():
        raise ValueError(f"not a valid rule: {invalid_rule}")
    verdicts = normalised.groupBy(expr("host || path AS key")).agg(
        expr("max(verdict) AS value")
    )
    path_lengths = normalised.groupBy(concat("host", lit("#"))).agg(
        expr("concat_ws(' ', sort_array(collect_set(string(length(path)))))")
    )
    return materialize_to_parquet(verdicts.union(path_lengths))


def _match_by_index(urls: DataFrame, index_files: DigestFiles) -> DataFrame:
    @arrow_udf("rule STRING, verdict STRING")
    def find_longest_rule(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        index = DigestArray(index_files)
        match_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
        for hosts, paths in batches:
            for url_batch in batched(
                zip(hosts.to_pylist(), paths.to_pylist()), _URLS_PER_BATCH
            ):
                yield pa.array(
                    _find_longest_matches(index, *zip(*url_batch)), match_type
                )

    return urls.withColumn("match", find_longest_rule("host", "path"))


def _find_longest_matches(
    index: DigestArray, hosts: tuple[str, ...], paths: tuple[str, ...]
) -> list:
    domains = [
        (row, domain)
        for row, host in enumerate(hosts)
        for domain in _list_domain_suffixes(host)
    ]
    candidates = []
    for position, lengths in index.find(
        [f"{domain}#" for _, domain in domains]
    ).items():
        row, domain = domains[position]
        rules = (
            domain + paths[row][:n]
            for n in map(int, lengths.split())
            if n <= len(paths[row])
        )
        candidates += [(len(rule), len(domain), row, rule) for rule in rules]
    verdicts = index.find([rule for *_, rule in candidates])
    best_matches = [(None, None)] * len(hosts)
    for position in sorted(verdicts, key=candidates.__getitem__):
        *_, row, rule = candidates[position]
        best_matches[row] = rule, verdicts[position]
    return best_matches


def _list_domain_suffixes(host: str) -> list[str]:
    labels = host[-_MAX_HOST_LENGTH - 1 :].split(".")
    return [".".join(labels[start:]) for start in range(len(labels))]


def _match_by_join(urls: DataFrame, entries: DataFrame) -> DataFrame:
    distinct_urls = urls.selectExpr(
        "host", "path", f"right(host, {_MAX_HOST_LENGTH + 1}) AS tail"
    ).distinct()
    suffixes = r"transform(split(tail, r'\.'), (label, n) -> substring_index(tail, '.', -n - 1))"
    domains = distinct_urls.selectExpr("*", f"explode({suffixes}) AS domain")
    matched_domains = join_lookup(
        domains.selectExpr("*", "domain || '#' AS key"), entries, "key"
    )
    candidates = (
        matched_domains.selectExpr(
            "*", "explode(cast(split(value, ' ') AS ARRAY<INT>)) AS n"
        )
        .filter("n <= length(path)")
        .selectExpr("host", "path", "domain", "domain || left(path, n) AS key")
    )
    longest_match = "max(struct(length(key), length(domain), key AS rule, value AS verdict)) AS match"
    matches = (
        join_lookup(candidates, entries, "key")
        .groupBy("host", "path")
        .agg(expr(longest_match))
    )
    return join_lookup(urls, materialize_to_parquet(matches), ["host", "path"], "left")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
