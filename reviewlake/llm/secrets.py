"""Find credentials in texts and tell live-looking ones from copied examples by who has them.

Patterns find candidates. A key from a tutorial turns up with many owners or all over one owner's
repositories, a real one in few places of a single owner. So every candidate's value is hashed and
counted over the whole corpus by distinct owners and repositories. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.tables import Workspace

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group that holds the credential, and the least length of that group.
KINDS = [
    ("assign", ASSIGNMENT, 2, 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 1, 20),
    ("hex", r"([0-9a-f]{24,})", 1, 24),
]
COPIED_OWNERS = 3  # a value that so many owners have is an example
COPIED_REPOSITORIES = 10  # and so is one in so many repositories, whoever owns them

_MATCHES = "array<struct<rank: int, nth: int, gap: int, size: int, inner: int, value: string>>"
_SPANS = "array<struct<start: bigint, rank: int, stop: bigint, kind: string>>"


def _matches(text: Column, rank: int) -> Column:
    """All matches of one kind in the order of the text, each with the length of the gap before it.

    ``inner`` is the length of the credential at the match's end, and ``value`` its digest.
    """
    _, pattern, group, _ = KINDS[rank]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))

    def measured(pair: Column, nth: Column) -> Column:
        value = F.regexp_extract(pair["match"], pattern, group)
        return F.struct(
            F.lit(rank).alias("rank"),
            nth.alias("nth"),
            F.length(pair["gap"]).alias("gap"),
            F.length(pair["match"]).alias("size"),
            F.length(value).alias("inner"),
            F.sha2(value, 256).alias("value"),
        )

    matches = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("match")), measured)
    return F.when(F.size(found) > 0, matches).otherwise(F.array().cast(_MATCHES))  # most texts need no split


def candidate_spans(scanned: DataFrame) -> DataFrame:
    """One row per credential that the patterns found, with its place in code points.

    ``scanned`` has ``row_id`` and ``found``, the matches of each text. Running totals of gaps and
    matches tell where each match lies; ``from`` is where the credential itself starts.
    """
    others = [c for c in scanned.columns if c != "found"]
    # Rows of one text stay together from here to where its spans are gathered again.
    matches = scanned.where(F.size("found") > 0).select(*others, F.inline("found")).repartition("row_id")
    sofar = Window.partitionBy("row_id", "rank").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    least, kinds = F.lit([kind[3] for kind in KINDS]), F.lit([kind[0] for kind in KINDS])
    return (
        matches.withColumn("stop", F.sum(F.col("gap") + F.col("size")).over(sofar))
        .where(F.col("inner") >= F.element_at(least, F.col("rank") + 1))
        .select(
            *others,
            (F.col("stop") - F.col("size")).alias("start"),
            "rank",
            "stop",
            F.element_at(kinds, F.col("rank") + 1).alias("kind"),
            (F.col("stop") - F.col("inner")).alias("from"),
            "value",
        )
    )


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct owners and repositories of each ``value``.

    Repeats within a repository are merged before anything is shuffled, so a value that a third
    of the corpus has costs no more than its number of repositories.
    """
    repositories = candidates.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    owners = repositories.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def find_secrets(
    workspace: Workspace, docs: DataFrame, key: str, owner: Column, repository: Column, text: str = "text"
) -> DataFrame:
    """Candidates of every row of ``docs``, classified by their ownership in the whole corpus.

    Returns one row per row: ``key``, ``spans`` (what the patterns found) and ``judged``, an array
    of ``start``, ``stop`` and ``kind`` of the credentials alone: ``copied`` if the value has
    ``COPIED_OWNERS`` owners or is in ``COPIED_REPOSITORIES`` repositories, else ``live`` if it has
    a single owner. Other values are left open. Null texts are empty; null owners or repositories
    count as one of their own.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = F.concat(*(_matches(whole, rank) for rank in range(len(KINDS))))
    scanned = workspace.save(
        docs.select(F.col(key).alias("key"), owner.alias("owner"), repository.alias("repository"), found.alias("found"))
        .withColumn("row_id", F.monotonically_increasing_id()),
        "matches",
    )
    candidates = workspace.save(candidate_spans(scanned.drop("key")), "spans")
    copied = (F.col("owners") >= COPIED_OWNERS) | (F.col("repositories") >= COPIED_REPOSITORIES)
    kind = F.when(copied, "copied").when(F.col("owners") == 1, "live")
    counted = ownership(candidates).select("value", kind.alias("verdict"))
    gathered = (
        candidates.join(counted, "value")
        .groupBy("row_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("start", "rank", "stop", "kind"))).alias("spans"),
            F.collect_set(F.when(F.col("verdict").isNotNull(), F.struct(F.col("from").alias("start"), "stop", F.col("verdict").alias("kind")))).alias("judged"),
        )
    )
    nothing = F.array().cast("array<struct<start: bigint, stop: bigint, kind: string>>")
    return scanned.select("key", "row_id").join(gathered, "row_id", "left").select(
        "key", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"), F.coalesce("judged", nothing).alias("judged")
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, with its source as owner and each distinct text as a repository.

    One row per document: ``doc_id``, ``n_assign``, ``n_access`` and ``n_hex`` (pattern matches by
    kind), ``base_sha256`` (digest of their ``kind:start:end`` list), ``spans`` (that list with
    the ``live`` and ``copied`` credentials added), ``n_live`` and ``n_copied``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_secrets(Workspace(spark, "secrets"), docs, "doc_id", F.col("source"), F.md5("text"))

    def count(spans: str, kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    ranked = lambda spans, rank: F.transform(spans, lambda s: F.struct(s["start"], rank(s).alias("rank"), s["stop"], s["kind"]))
    added = ranked("judged", lambda s: F.lit(len(KINDS)))
    return found.select(
        F.col("key").alias("doc_id"),
        *(count("spans", kind).alias(f"n_{kind}") for kind, *_ in KINDS),
        F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat(ranked("spans", lambda s: s["rank"]), added))).alias("spans"),
        count("judged", "live").alias("n_live"),
        count("judged", "copied").alias("n_copied"),
    )
