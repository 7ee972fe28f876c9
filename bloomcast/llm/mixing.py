"""Mix sources to target weights by temperature, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomcast.llm.tables import read_corpus_table
from bloomcast.runtime import cut_lineage

#: Levels of bisection whose midpoints are tried in one aggregation, and how often.
LEVELS, ROUNDS = 5, 6
#: A pass over a source is permuted in 2**BLOCK_BITS blocks.
BLOCK_BITS = 12
#: A source's documents are spread over so many join keys, as one source may hold much of the corpus.
SALTS = 64


def token_count(text: Column) -> Column:
    """Words of a text, as a measure of its tokens; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def fit_exponent(sources: DataFrame, min_entropy: float | None = None, max_repetition: float | None = None) -> float:
    """The exponent, 0 to 1, that shares of ``sources`` (``tokens`` each) are raised to before they are normalised.

    With ``min_entropy``, a part of the greatest possible entropy, it is the largest exponent that reaches
    it; with ``max_repetition``, the smallest that repeats no source more often, where the largest share is
    used once. Both grow steadily one way, so the exponent is bisected, ``LEVELS`` halvings in each aggregation.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        points = [low + (high - low) * i / 2**LEVELS for i in range(2**LEVELS + 1)]
        tried = sources.where("tokens > 0").select("tokens", F.explode(F.array(*map(F.lit, points))).alias("exponent"))
        raised = F.pow("tokens", "exponent")
        by_point = tried.groupBy("exponent").agg(
            F.sum(raised).alias("all"), F.sum(raised * F.log("tokens")).alias("logs"), F.count("*").alias("n"),
            F.pow(F.max("tokens") / F.min("tokens"), 1 - F.first("exponent")).alias("repetition"))
        entropy = (F.log("all") - F.col("exponent") * F.col("logs") / F.col("all")) / F.greatest(F.log("n"), F.lit(1e-9))
        flat = entropy >= min_entropy - 1e-12 if min_entropy is not None else F.col("repetition") > max_repetition + 1e-12
        flattest = by_point.where(flat).agg(F.max("exponent")).first()[0]
        if flattest is None:
            return low
        if flattest == high:
            return high
        low, high = flattest, points[points.index(flattest) + 1]
    return low if min_entropy is not None else high


def mixing_plan(sources: DataFrame, exponent: float, budget_tokens: int | None = None) -> DataFrame:
    """``sources`` (``source``, ``tokens``) with ``weight``, ``passes`` (whole passes) and ``rest`` (tokens of one more, partial pass).

    Weights share out ``budget_tokens``. Without a budget it is the smallest one that uses every source
    at least once. A source without tokens has weight 0 and is passed once.
    """
    raised = F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(exponent))).otherwise(0.0)
    total, largest = sources.agg(F.sum(raised), F.max("tokens")).first()
    budget = budget_tokens if budget_tokens is not None else (largest or 0) ** (1 - exponent) * (total or 0)
    some, quota = F.col("tokens") > 0, F.round(F.lit(float(budget)) * F.col("weight")).cast("bigint")
    return sources.withColumn("weight", F.when(some, raised / F.lit(total)).otherwise(0.0)).withColumn("quota", quota).select(
        "source", "tokens", "weight", F.when(some, F.floor(F.col("quota") / F.col("tokens"))).otherwise(1).alias("passes"),
        F.when(some, F.col("quota") % F.col("tokens")).otherwise(0).alias("rest"))


def _place(number: Column) -> Column:
    """Where a document stands in pass ``number``: a random 64-bit value that the document and the pass fix."""
    return F.xxhash64("doc_id", "text_key", number)


def mix_sources(documents: DataFrame, min_entropy: float | None = None, max_repetition: float | None = None,
                budget_tokens: int | None = None) -> DataFrame:
    """Repeat the rows of ``documents`` (``doc_id``, ``text``, ``source``) so that its sources have flattened weights.

    Adds ``pass_number`` from 1, ``place`` (the order within a source's pass) and ``source_weight``.
    A source's budget is spent in whole passes and one partial pass, each a permutation of its own. The
    partial pass takes the permutation's blocks while they fit and then documents of the next block, so it
    stays within the budget by less than a document; only block totals and one block per source are ordered.
    Null sources count as one source. Rows that are equal in ``doc_id`` and ``text`` stay together. Columns
    of the added names are replaced. An empty table gives an empty result.
    """
    keyed = documents.withColumn("text_key", F.xxhash64("text"))
    sized = cut_lineage(keyed.select("source", "doc_id", "text_key", token_count(F.col("text")).alias("n")))
    sources = cut_lineage(sized.groupBy("source").agg(F.sum("n").alias("tokens")))
    plan = cut_lineage(mixing_plan(sources, fit_exponent(sources, min_entropy, max_repetition), budget_tokens))

    same_source = lambda left, right: F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))
    same_salt = lambda left, right: F.pmod(F.col(f"{left}.text_key"), F.lit(SALTS)) == F.col(f"{right}.salt")
    every_salt = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))).alias("salt")
    partial = plan.where("rest > 0").select("*", every_salt)
    placed = sized.alias("d").join(partial.alias("p"), same_source("d", "p") & same_salt("d", "p")).select("d.*", "p.rest", _place(F.col("p.passes") + 1).alias("place"))
    placed = placed.withColumn("block", F.shiftright("place", 64 - BLOCK_BITS))
    so_far = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = placed.groupBy("source", "block", "rest").agg(F.sum("n").alias("n")).withColumn("until", F.sum("n").over(so_far))
    last = blocks.where("until > rest").groupBy("source").agg(F.min(F.struct("block", (F.col("rest") - F.col("until") + F.col("n")).alias("room"))).alias("last")).select("source", "last.*")
    in_last = placed.alias("d").join(last.alias("b"), same_source("d", "b") & (F.col("d.block") == F.col("b.block"))).select("d.source", "d.block", "d.place", "d.n", "b.room")
    in_order = Window.partitionBy("source", "block").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    fitting = in_last.withColumn("fits", F.sum("n").over(in_order) <= F.col("room")).groupBy("source", "block").agg(F.max(F.when(F.col("fits"), F.col("place"))).alias("place"))
    ends = fitting.select("source", F.coalesce("place", F.shiftleft("block", 64 - BLOCK_BITS) - 1).alias("end"))
    schedule = plan.alias("p").join(ends.alias("e"), same_source("p", "e"), "left").select("p.source", "p.weight", "p.passes", "e.end", every_salt)

    added = ["pass_number", "place", "source_weight"]
    mixed = keyed.drop(*added).alias("d").join(schedule.alias("s"), same_source("d", "s") & same_salt("d", "s"))
    once_more = (_place(F.col("passes") + 1) <= F.col("end")).cast("int")
    uses = F.col("passes") + F.coalesce(once_more, F.lit(0))
    repeated = mixed.where(uses > 0).withColumn("pass_number", F.explode(F.sequence(F.lit(1).cast("bigint"), uses)))
    own = [F.col(f"d.`{name}`") for name in documents.columns if name not in added]
    return repeated.select(*own, "pass_number", _place(F.col("pass_number")).alias("place"), F.col("s.weight").alias("source_weight"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table mixed so that no source is repeated more than twice: which document is used in which pass, and where."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(documents, max_repetition=2.0).drop("text")
