"""Finding credentials, and telling the live ones from examples that everybody copies.

A real credential belongs to one owner, however many of their repositories hold it. A value from
a tutorial turns up under many owners. So candidates are hashed, and each hash is judged by the
distinct repositories and owners that hold it anywhere in the corpus. No secret leaves the task
that read it, and all the work is done by built-in functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroom.common.scaling import join_skewed
from sortroom.common.scratch import materialize
from sortroom.functions.expressions import bind
from sortroom.llm.documents import doc_key, repartition_small_input, text_or_empty


@dataclass(frozen=True)
class Detector:
    """A kind of candidate: the leftmost, non-overlapping matches of a Java pattern.

    The span is the whole match, and the secret is its `group`. A match whose secret has fewer than
    `min_chars` characters is dropped. Matches of a `speculative` pattern are reported only if they
    are judged live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0
    speculative: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
    Detector(
        "url", r"://[^\s/:@]++:([^\s/@]++)@", group=1, min_chars=8, speculative=True
    ),
    Detector("opaque", r"[A-Za-z0-9+/_-]{24,}", speculative=True),
)

# Words with which people mark a value as a stand-in.
PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|changeme|your_|xxxx|12345678"
MIN_DISTINCT_CHARS = 7


@dataclass(frozen=True)
class OwnershipRule:
    """A value is an example under `example_owners` owners, or `example_repositories` of two."""

    example_owners: int = 3
    example_repositories: int = 10


def find_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    rule: OwnershipRule = OwnershipRule(),
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Per row: `doc_id` and its `findings`, sorted by start and then in the detectors' order.

    A finding has `start` and exclusive `end` in code points, `kind`, `secret_sha256`,
    `n_repositories`, `n_owners` and a `verdict`: `example` if the value is widely copied, else
    `live` if it looks random, else `inert`.

    `repository` and `owner` name columns. Equal repository names under two owners are two
    repositories, and null is one more name, so repeated rows add nothing to the counts. A null or
    empty text has no findings.
    """
    key = doc_key(F.col(repository), F.col(owner))
    holders = [
        F.xxhash64(owner).alias("owner"),
        F.xxhash64(repository).alias("repository"),
    ]
    texts = repartition_small_input(
        docs.select(key, *holders, text_or_empty().alias("text"))
    )
    candidates = materialize(_extract_candidates(texts, detectors))
    ownership = materialize(
        candidates.groupBy("secret_sha256", "owner")
        .agg(F.count_distinct("repository").alias("n_repositories"))
        .groupBy("secret_sha256")
        .agg(
            F.sum("n_repositories").alias("n_repositories"),
            F.count("*").alias("n_owners"),
        )
    )
    finding = F.struct(
        "start",
        "detector",
        "end",
        "kind",
        "secret_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    per_document = (
        join_skewed(candidates, ownership, "secret_sha256", "doc_key")
        .withColumn("verdict", _classify_secret(rule))
        .filter(~F.col("speculative") | (F.col("verdict") == "live"))
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    )
    findings = F.transform("findings", lambda found: found.dropFields("detector"))
    return (
        docs.select(key, "doc_id")
        .join(per_document, "doc_key", "left")
        .select("doc_id", F.coalesce(findings, F.array()).alias("findings"))
    )


def _extract_candidates(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """One row per match. Its end is the running sum of the gaps and matches up to it."""
    matches = F.concat(
        *(_extract_matches(number, each) for number, each in enumerate(detectors))
    )
    so_far = Window.partitionBy("doc_key", "detector").orderBy("match_no")
    return (
        texts.select("doc_key", "owner", "repository", F.inline_outer(matches))
        .filter(F.col("detector").isNotNull())
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("n_chars")).over(so_far))
        .withColumn("start", F.col("end") - F.col("n_chars"))
        .filter("is_long_enough")
        .drop("match_no", "gap", "n_chars", "is_long_enough")
    )


def _extract_matches(number: int, detector: Detector) -> Column:
    def describe(match: Column, match_no: Column, gap: Column) -> Column:
        secret = F.regexp_extract(match, detector.pattern, detector.group)
        return F.struct(
            F.lit(number).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.speculative).alias("speculative"),
            match_no.alias("match_no"),
            F.length(gap).alias("gap"),
            F.length(match).alias("n_chars"),
            (F.length(secret) >= detector.min_chars).alias("is_long_enough"),
            F.sha2(secret, 256).alias("secret_sha256"),
            bind(secret, _looks_random).alias("looks_random"),
        )

    def describe_all(found: Column) -> Column:
        described = bind(
            F.split("text", detector.pattern),
            lambda gaps: F.transform(
                found, lambda match, at: describe(match, at, gaps[at])
            ),
        )
        return F.when(F.size(found) > 0, described).otherwise(F.array())

    return bind(F.regexp_extract_all("text", F.lit(detector.pattern), 0), describe_all)


def _looks_random(secret: Column) -> Column:
    n_distinct = F.size(F.array_distinct(F.split(secret, "")))
    is_mixed = secret.rlike("[A-Za-z]") & secret.rlike("[0-9]")
    return is_mixed & (n_distinct >= MIN_DISTINCT_CHARS) & ~secret.rlike(PLACEHOLDER)


def _classify_secret(rule: OwnershipRule) -> Column:
    n_owners = F.col("n_owners")
    widely_copied = (n_owners >= rule.example_owners) | (
        (n_owners > 1) & (F.col("n_repositories") >= rule.example_repositories)
    )
    return (
        F.when(widely_copied, "example")
        .when(F.col("looks_random"), "live")
        .otherwise("inert")
    )
