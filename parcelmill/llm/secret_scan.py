"""Detect credentials and distinguish live secrets from examples by their number of owners.

An example key from documentation appears under many owners, whereas a leaked key appears under a
single owner no matter how often that owner copies it. Candidates are hashed during extraction, so
no plaintext secret is shuffled or stored. Only built-in Spark functions are used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from parcelmill.llm.tables import deduplicate_by_id, settle, settled
from parcelmill.operators.joins import lookup_join


class SecretRule(NamedTuple):
    """A detection rule: its kind, its regex, and the secret's capture group and minimum length."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 0


# Matches of these rules are always reported.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Matches of these looser rules are reported only if classified as live.
LOOSE_RULES = (
    SecretRule("bearer", r"Bearer ([A-Za-z0-9+/_.=-]{16,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]{6,}+)@", group=1),
    SecretRule(
        "opaque",
        r"(?<![\w-])(?=[\w-]{24})(?=[a-zA-Z_-]*+\d)(?=[a-z\d_-]*+[A-Z])(?=[A-Z\d_-]*+[a-z])[\w-]+",
    ),
)
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)

_RULES = BASE_RULES + LOOSE_RULES
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|your|12345678|(.)\1{5}"
)


def scan_secrets(
    docs: DataFrame, owner: str, repository: str, example_owners: int = 3
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and secret ``spans``, sorted by start.

    Span fields are described in :func:`secret_findings`. Matches of ``BASE_RULES`` are reported
    regardless of verdict; matches of ``LOOSE_RULES`` are reported only if they are ``live``.

    Texts are scanned in full; a null or empty text has no spans. Rows with a null id are dropped,
    and rows are deduplicated by id, keeping the greatest text. Other columns are ignored.
    """
    docs = deduplicate_by_id(docs)
    findings = secret_findings(docs, owner, repository, example_owners)
    reported = findings.filter(
        col("kind").isin(*BASE_KINDS) | (col("verdict") == "live")
    )
    span = struct(
        "start", "rule", "end", "kind", "verdict", "n_owners", "n_repositories"
    )
    spans = reported.groupBy("doc_id").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    all_docs = docs.select("doc_id").join(spans, "doc_id", "left")
    return all_docs.withColumn("spans", coalesce("spans", array()))


@settled
def secret_findings(
    docs: DataFrame, owner: str, repository: str, example_owners: int = 3
) -> DataFrame:
    """Return every candidate secret with its corpus-wide counts. Document ids must be unique.

    ``start`` and ``end`` are the code point offsets of the full match. ``n_owners`` and
    ``n_repositories`` count the distinct values of the ``owner`` and ``repository`` columns that
    share the same secret; all null owners count as one. The ``verdict`` is ``example`` if the
    secret has at least ``example_owners`` owners, otherwise ``placeholder`` if the value looks like
    a placeholder, otherwise ``live``.
    """
    candidates = settle(_find_candidates(docs, owner, repository))
    secret_locations = candidates.select(
        "secret_hash", "owner", "repository"
    ).distinct()
    secret_counts = (
        secret_locations.groupBy("secret_hash", "owner")
        .count()
        .groupBy("secret_hash")
        .agg(count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    verdict = (
        when(col("n_owners") >= example_owners, "example")
        .when(col("placeholder"), "placeholder")
        .otherwise("live")
    )
    classified = lookup_join(
        candidates, settle(secret_counts), ["secret_hash"]
    ).withColumn("verdict", verdict)
    return classified.drop("placeholder")


def _find_candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    matches = docs.select(
        "doc_id",
        col(owner).alias("owner"),
        col(repository).alias("repository"),
        inline(
            concat(
                *(
                    _extract_matches(rule_id, rule)
                    for rule_id, rule in enumerate(_RULES)
                )
            )
        ),
    )
    running_window = Window.partitionBy("doc_id", "rule").orderBy("place")
    with_offsets = matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(running_window)
    )
    return (
        with_offsets.filter("long_enough")
        .withColumn("start", col("end") - col("length"))
        .drop("place", "gap", "length", "long_enough")
    )


def _extract_matches(rule_id: int, rule: SecretRule) -> Column:
    """Return a rule's matches, each with the length of the preceding gap for computing offsets."""
    text = col("text").cast("string")
    pattern = lit(rule.pattern)

    def build_match_struct(pair: Column, index: Column) -> Column:
        secret = regexp_extract(pair["match"], rule.pattern, rule.group)
        return struct(
            lit(rule_id).alias("rule"),
            lit(rule.kind).alias("kind"),
            index.alias("place"),
            length(pair["gap"]).alias("gap"),
            length(pair["match"]).alias("length"),
            (length(secret) >= rule.least_length).alias("long_enough"),
            secret.rlike(_PLACEHOLDER_PATTERN).alias("placeholder"),
            sha2(secret, 256).alias("secret_hash"),
        )

    pairs = arrays_zip(
        regexp_extract_all(text, pattern, 0).alias("match"),
        split(text, pattern).alias("gap"),
    )
    matches = transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()), build_match_struct
    )
    return when(text.rlike(rule.pattern), matches).otherwise(array())
