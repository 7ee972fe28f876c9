"""Find credentials in text and tell owner-specific ones from widely copied examples, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcast.llm.tables import read_corpus_table
from bloomcast.runtime import cut_lineage

#: Kind, pattern, the group that holds the secret, and the least length of that group. Patterns take a
#: run of characters to its end, so a short run is dropped and never searched again from its middle.
BASE_KINDS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Long runs of letters and digits, as bare keys and tokens are.
OPAQUE_KIND = ("opaque", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}", 0, 20)

_SPAN = "struct<start: int, kind_order: int, end: int, kind: string, value_hash: string>"


def spans_of(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Spans of a pattern's leftmost non-overlapping matches whose ``group`` has at least ``least`` characters.

    The text between matches and the matches themselves give every position, in code points.
    Values appear only as SHA-256 hashes.
    """
    pieces = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
                          F.split(text, pattern, -1).alias("before"))
    none = F.array().cast(f"array<{_SPAN}>")

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["before"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(kind).alias("kind"),
                        F.sha2(piece["value"].cast("binary"), 256).alias("value_hash"))
        spans = F.when(F.length(piece["value"]) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.when(piece["match"].isNull(), done).otherwise(F.struct(end.alias("at"), spans.alias("spans")))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas in order."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(documents: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Credentials in every text, with how far each value is spread over the corpus.

    Returns, per row of ``documents`` (``doc_id``, ``text``): ``doc_id``, ``base`` (spans of the base kinds) and
    ``spans`` (those and the opaque values), each span with ``owners``, ``repositories`` and ``copied`` in ``spans``.
    A value counts as copied if no single owner has every distinct text that holds it, so copies of one
    document under other owners do not make its key look like a public example.
    Opaque runs need a letter and a digit and never overlap a base span. A null text is empty and has no
    spans; a null owner or repository counts as one more. Equal rows get equal results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.concat(*(spans_of(F.col("text"), kind, i, *rest) for i, (kind, *rest) in enumerate(BASE_KINDS)))
    kind, pattern, group, least = OPAQUE_KIND
    found = documents.select("doc_id", text.alias("text"), owner.cast("string").alias("owner"), repository.cast("string").alias("repository"))
    found = found.select("doc_id", F.xxhash64("text").alias("text_key"), "owner", "repository", base.alias("base"),
                         spans_of(F.col("text"), kind, len(BASE_KINDS), pattern, group, least).alias("runs"), "text")
    taken = lambda run: F.exists("base", lambda b: (b["start"] < run["end"]) & (run["start"] < b["end"]))
    mixed = lambda run: F.substr("text", run["start"] + 1, run["end"] - run["start"]).rlike("[0-9].*[A-Za-z]|[A-Za-z].*[0-9]")
    found = cut_lineage(found.select("doc_id", "text_key", "owner", "repository", "base",
                                     F.filter("runs", lambda run: ~taken(run) & mixed(run)).alias("opaque")))

    candidates = found.select("doc_id", "text_key", "owner", "repository", F.explode(F.concat("base", "opaque")).alias("span"))
    # Distinct counts are merged from partial ones, so a value never meets in one task, however often it is copied.
    held = candidates.select(F.col("span.value_hash").alias("value_hash"), "text_key", F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repository", F.lit("")).alias("repository")).distinct()
    spread = held.groupBy("value_hash").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"), F.count_distinct("text_key").alias("texts"))
    most = held.groupBy("value_hash", "owner").agg(F.count_distinct("text_key").alias("texts")).groupBy("value_hash").agg(F.max("texts").alias("most_of_one_owner"))
    spread = spread.join(most, "value_hash").withColumn("copied", F.col("most_of_one_owner") < F.col("texts"))
    judged = candidates.withColumn("value_hash", F.col("span.value_hash")).join(spread, "value_hash")
    spans = judged.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(F.struct(
        "span.start", "span.kind_order", "span.end", "span.kind", "owners", "repositories", "copied"))).alias("spans"))
    left, right = found.alias("l"), spans.alias("r")
    same = F.col("l.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("l.text_key") == F.col("r.text_key"))
    return left.join(right, same, "left").select("l.doc_id", "l.base", "r.spans")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in the ``documents`` table; its sources are the owners, and a source's languages its repositories."""
    documents = read_corpus_table(spark, folder, "documents")
    found = find_secrets(documents, F.col("source"), F.concat_ws("/", "source", "lang"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *(count(kind) for kind, *_ in BASE_KINDS), F.sha2(span_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        F.coalesce(span_text(F.col("spans")), F.lit("")).alias("spans"),
                        F.coalesce(F.size(F.filter("spans", lambda s: ~s["copied"])), F.lit(0)).cast("bigint").alias("n_owner_specific"))
