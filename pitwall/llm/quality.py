"""Quality rules whose cutoffs keep a promise.

Each rule rejects documents whose value of a measure reaches a cutoff.  The
cutoffs are chosen on labelled documents, separately for every stratum.  They
are lowered one at a time, in an order that only bad and unlabelled documents
decide, and what all rules reject together is tested after each step: the order
goes on as long as an exact binomial upper bound on the share of good documents
rejected stays within the allowed risk.  Tests in an order that the tested
documents did not shape need no correction; the doubt is shared by the strata
tested (Bonferroni), those with the most good documents, and no other gets a cutoff.  With a risk of 2 % and a doubt of 5 %, a
stratum needs 149 good documents if it is the only one and 217 if it is one of
four; with fewer, only the base rule works there.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitwall.llm.components import stored, whole_texts
from pitwall.llm.textscan import WHITE, SpanHash, mix, runs, slices, word_spans

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each text: words (runs of non-white characters), characters in
    words, symbols, lines with a word, such lines equal to an earlier one, and
    words inside three-word windows that the text has at least twice."""
    found = {name: np.zeros(len(texts), np.int64) for name in COUNTS}
    for row, end, data, offsets in slices(texts):
        if not len(data):
            continue
        docs = np.arange(end - row)
        hashed = SpanHash(data)
        starts, ends, first = word_spans(data, offsets)
        words = np.diff(first)

        def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])

        keys = hashed(starts, ends)
        if len(keys) > 2:
            doc = np.repeat(docs, words)
            inside = doc[2:] == doc[:-2]
            window = mix(mix(mix(keys[:-2]) + keys[1:-1]) + keys[2:]) ^ mix(doc[2:].astype(np.uint64) + np.uint64(1))
            at = np.flatnonzero(inside)
            at = at[_repeated(window[at])]
            covered = np.zeros(len(keys), bool)
            covered[at] = covered[at + 1] = covered[at + 2] = True
            found["n_repeat_words"][row:end] = per_text(covered, first)

        breaks = np.flatnonzero(data == 0x0A)
        opens = np.unique(np.concatenate((offsets[:-1][np.diff(offsets) > 0], breaks[breaks + 1 < len(data)] + 1)))
        closes = np.append(opens[1:], len(data))
        closes = closes - (data[closes - 1] == 0x0A)
        full = np.searchsorted(starts, closes) > np.searchsorted(starts, opens)
        opens, closes = opens[full], closes[full]
        of = np.searchsorted(offsets, opens, side="right") - 1
        lines = hashed(opens, closes) ^ mix(of.astype(np.uint64) + np.uint64(1))
        distinct = np.unique(lines, return_index=True)[1]
        found["n_lines"][row:end] = np.bincount(of, minlength=end - row)
        found["n_dup_lines"][row:end] = found["n_lines"][row:end] - np.bincount(of[distinct], minlength=end - row)
        found["n_words"][row:end] = words
        found["word_chars"][row:end] = per_text(~WHITE[data] & ((data & 0xC0) != 0x80), offsets)
        found["n_symbols"][row:end] = per_text(_SYMBOL[data], offsets)
    return found


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def counts_of(texts: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(x) for x in text_counts(texts).values()], names=list(COUNTS))


def base_failed(counts: str) -> Column:
    """Too short, or more than half of it repeated phrases."""
    words, repeated = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (words < 50) | (100 * repeated > 50 * words)


def measures(counts: str) -> dict[str, Column]:
    """What the rules judge, in whole thousandths; larger is worse."""

    def share(part: str, of: str) -> Column:
        return F.least(F.lit(1000), F.floor(1000 * F.col(f"{counts}.{part}") / F.greatest(F.col(f"{counts}.{of}"), F.lit(1)))).cast("int")

    letters = F.floor(20 * F.col(f"{counts}.word_chars") / F.greatest(F.col(f"{counts}.n_words"), F.lit(1)))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "long_words": F.least(F.lit(1000), letters).cast("int"),
    }


def risk_bound(rejected: int, total: int, doubt: float) -> float:
    """Exact (Clopper-Pearson) upper bound on a share of which ``rejected`` of
    ``total`` were seen, wrong with a probability of at most ``doubt``."""
    if rejected >= total:
        return 1.0
    logs = [math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1) for k in range(rejected + 1)]
    low, high = rejected / total, 1.0
    for _ in range(40):
        p = (low + high) / 2
        tail = sum(math.exp(c + k * math.log(p) + (total - k) * math.log1p(-p)) for k, c in enumerate(logs)) if p < 1 else 0
        low, high = (p, high) if tail > doubt else (low, p)
    return high


def choose_cutoff(bins: dict[int, tuple[int, int]], good: int, risk: float, doubt: float) -> int | None:
    """The admitted cutoff that rejects most bad documents net of good ones, from
    (good, bad) documents by value; None if no cutoff is worth its cost."""
    best, gain, lost, caught = None, 0, 0, 0
    for cutoff in sorted(bins, reverse=True):
        lost, caught = lost + bins[cutoff][0], caught + bins[cutoff][1]
        if lost > risk * good or risk_bound(lost, good, doubt) > risk:
            break
        if caught - lost > gain:
            best, gain = cutoff, caught - lost
    return best


def severities(values: dict[str, dict[int, tuple[int, int]]]) -> dict[tuple[str, int], int]:
    """The place of each rule's values in the common order, the worst highest; 0
    for values that no cutoff is to reach.

    ``values`` has (bad, unlabelled) documents by rule and value.  A cutoff is
    worth the share of bad documents among those that it rejects, less where
    these are few; the way down to a rule's best cutoff comes before all that is
    worth less.
    """
    steps = []
    for place, (rule, counts) in enumerate(values.items()):
        cutoffs = sorted((v for v, n in counts.items() if any(n)), reverse=True)
        bad, total = (np.cumsum([f(counts[v]) for v in cutoffs]) for f in (lambda n: n[0], sum))
        worth = np.maximum.accumulate((bad / (total + 10))[::-1])[::-1]
        steps += [(-w, place, -v, rule) for w, v in zip(worth.tolist(), cutoffs, strict=True) if w > 0]
    known = {(rule, -value): len(steps) - i for i, (_, _, value, rule) in enumerate(sorted(steps))}
    found = {}
    for rule, counts in values.items():
        reached = 0
        for value in sorted(counts):
            found[rule, value] = reached = known.get((rule, value), reached)
    return found


def strata_tested(good: dict, risk: float, doubt: float) -> list:
    """The strata that get a cutoff: as many of those with the most good documents as
    can keep the promise with an equal share of the doubt each."""
    order = sorted(good, key=lambda stratum: (-good[stratum], str(stratum)))
    return order[: max((k for k, x in enumerate(order, 1) if (1 - risk) ** good[x] <= doubt / k), default=0)]


def fit_cutoffs(judged: DataFrame, labels: DataFrame, risk: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """A row per stratum with the cutoff of each rule, null for none.

    ``judged`` has ``doc_id``, ``stratum`` and ``counts``; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad; null is no label, and a document
    with several labels takes the lowest).  ``risk`` is the largest share of
    good documents that all rules together may reject in a stratum.
    """
    labels = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rules = list(measures("counts"))
    pairs = F.explode(F.array(*(F.struct(F.lit(k).alias("rule"), v.alias("value")) for k, v in measures("counts").items())))
    held = judged.where(~base_failed("counts")).join(labels, "doc_id", "left").select("doc_id", "stratum", "quality", pairs.alias("m")).select("*", "m.*")
    table = held.groupBy("stratum", "rule", "value").agg(F.count_if(F.col("quality") <= 0), F.count_if(F.col("quality").isNull()))
    values: dict = defaultdict(lambda: {rule: {} for rule in rules})
    for stratum, rule, value, bad, unlabelled in table.collect():  # at most 1,001 values a rule and stratum
        values[stratum][rule][value] = (bad, unlabelled)
    order = {stratum: severities(x) for stratum, x in values.items()}

    kind = judged.schema["stratum"].dataType.simpleString()
    places = judged.sparkSession.createDataFrame(
        [(stratum, *step, place) for stratum, x in order.items() for step, place in x.items()], f"_stratum {kind}, _rule string, _value int, place int"
    )
    same = F.col("stratum").eqNullSafe(F.col("_stratum")) & (F.col("rule") == F.col("_rule")) & (F.col("value") == F.col("_value"))
    worst = held.where("quality is not null").join(F.broadcast(places), same).groupBy("stratum", "doc_id").agg(F.max("place").alias("place"), F.min("quality").alias("quality"))
    bins: dict = defaultdict(dict)
    for stratum, place, good, bad in worst.groupBy("stratum", "place").agg(F.count_if(F.col("quality") > 0), F.count_if(F.col("quality") <= 0)).collect():
        bins[stratum][place] = (good, bad)
    totals = {stratum: sum(good for good, _ in x.values()) for stratum, x in bins.items()}
    tested = strata_tested(totals, risk, doubt)
    rows = []
    for stratum, x in bins.items():
        least = choose_cutoff(x, totals[stratum], risk, doubt / len(tested)) if stratum in tested else None
        reached = [[v for (r, v), place in order[stratum].items() if r == rule and least is not None and place >= least] for rule in rules]
        rows.append((stratum, *(min(x, default=None) for x in reached)))
    return judged.sparkSession.createDataFrame(rows, ", ".join([f"_stratum {kind}", *(f"_{r} int" for r in rules)]))


def with_verdict(judged: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept``; a stratum without cutoffs rejects nothing more."""
    names = list(measures("counts"))
    over = [F.coalesce(value >= F.col(f"_{name}"), F.lit(False)) for name, value in measures("counts").items()]
    # One small row a stratum, put together by the driver; a shuffle would send
    # all texts of a stratum to one task.
    joined = judged.join(F.broadcast(cutoffs), F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    joined = joined.withColumn("base_failed", base_failed("counts"))
    rejected = F.col("base_failed")
    for x in over:
        rejected = rejected | x
    return joined.withColumn("kept", ~rejected).drop("_stratum", *(f"_{n}" for n in names))


def judge_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """``doc_id``, ``stratum``, ``counts``, ``base_failed`` and ``kept`` of every row.

    Null and empty texts have no words and fail.  Repeated rows are judged
    alike.  Without labels only the base rule rejects.
    """
    judged = stored(whole_texts(docs).select("doc_id", F.col(stratum).alias("stratum"), counts_of("text").alias("counts")), "text-counts")
    return with_verdict(judged, fit_cutoffs(judged, labels, risk, doubt))


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that the rules keep, all columns as they were.

    Texts are counted once to fit the cutoffs and once to apply them, which
    spares a shuffle of all texts.
    """
    judged = stored(whole_texts(docs).select("doc_id", F.col(stratum).alias("stratum"), counts_of("text").alias("counts")), "text-counts")
    whole = docs.select(F.struct("*").alias("row"), F.col(stratum).alias("stratum"), counts_of("text").alias("counts"))
    return with_verdict(whole, fit_cutoffs(judged, labels, risk, doubt)).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document; strata are languages."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return judge_documents(docs, labels).select("doc_id", "counts.*", "base_failed", "kept").drop("n_lines")
