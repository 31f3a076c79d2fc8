"""Log-probabilities of texts under a deleted-interpolation bigram model.

The model mixes maximum-likelihood estimates of a word given the one before it
and of the word alone with a uniform share.  The weights depend on how often the
previous word was seen; expectation-maximisation learns them on a fold of the
training documents, with that fold's own counts deleted.

The corpus is kept as coded chunks of whole documents.  Each chunk asks for the
counts of its distinct words and word pairs in sorted lists, one for each range
of keys that it has; a range adds up all lists and answers each.  A frequent word
so costs one entry a chunk, however many documents hold it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import stored, whole_texts
from pitwall.llm.textscan import LOWER, SpanHash, mix, slices, word_spans

#: Tokens after which a chunk is closed; bounds a task's memory.
CHUNK_TOKENS = 1 << 20
#: Tokens whose words, or word pairs, one task adds up.  More than a chunk's, as every
#: chunk has a list for every range.
RANGE_TOKENS = 1 << 21
#: Tokens of a chunk that are looked up and scored at a time, and keys of a range that are added up.
SCORED_TOKENS = 1 << 18
#: Classes of the previous word's frequency: none, then powers of two.
CLASSES = 18
#: Roles of documents: counted; counted and used to learn the weights; only scored.
COUNTED, TUNING, HELD_OUT = 0, 1, 2

_END = np.uint64(0x5851F42D4C957F2D)
_WORDS, _PAIRS = 0, 1


def packed(values: np.ndarray) -> bytes:
    """Numbers by byte place, highest zero bytes together, so that they compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpacked(data: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def coded_corpus(docs: DataFrame) -> DataFrame:
    """Chunks of documents with equal ``role``: ``doc_ids``, token counts, the
    sorted keys of distinct words, and each token as a place among these."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {role: [] for role in (COUNTED, TUNING, HELD_OUT)}
        number = TaskContext.get().partitionId() << 24

        def close(role: int) -> pa.RecordBatch:
            nonlocal number
            names, sizes, keys = zip(*held[role], strict=True)
            held[role] = []
            words = np.unique(np.concatenate(keys))
            tokens = np.concatenate([np.searchsorted(words, k).astype(np.uint32) for k in keys])
            ids = pa.concat_arrays(names)
            number += 1
            columns = [pa.array([number]), pa.array([role], pa.int32()), pa.array([len(tokens)]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)]
            blobs = [np.concatenate(sizes), np.diff(words, prepend=np.uint64(0)), tokens]
            return pa.RecordBatch.from_arrays([*columns, *(pa.array([packed(x)]) for x in blobs)], ["chunk", "role", "n_tokens", "doc_ids", "sizes", "words", "tokens"])

        for batch in batches:
            roles = batch.column(2).to_numpy()
            for row, end, data, offsets in slices(batch.column(1)):
                data = LOWER[data]
                starts, ends, first = word_spans(data, offsets)
                keys = np.insert(SpanHash(data)(starts, ends), first[1:], _END)
                sizes = np.diff(first) + 1
                for role, waiting in held.items():
                    mine = roles[row:end] == role
                    if mine.any():
                        waiting.append((batch.column(0).slice(row, end - row).filter(pa.array(mine)), sizes[mine], keys[np.repeat(mine, sizes)]))
                        if sum(len(x[2]) for x in waiting) >= CHUNK_TOKENS:
                            yield close(role)
        for role, waiting in held.items():
            if waiting:
                yield close(role)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return whole_texts(docs).select("doc_id", "text", "role").mapInArrow(
        code, f"chunk long, role int, n_tokens long, doc_ids array<{kind}>, sizes binary, words binary, tokens binary"
    )


def _decoded(words: pa.Scalar, tokens: pa.Scalar, sizes: pa.Scalar) -> tuple[np.ndarray, ...]:
    """Word keys, each token's and its predecessor's place there, and pair keys.
    A document's first word follows the end of another."""
    keys = np.cumsum(unpacked(words, np.uint64), dtype=np.uint64)
    token, size = unpacked(tokens, np.uint32), unpacked(sizes, np.int64)
    before = np.roll(token, 1)
    before[np.cumsum(size) - size] = np.searchsorted(keys, _END)
    pairs = np.empty(len(token), np.uint64)
    for a in range(0, len(token), SCORED_TOKENS):
        part = slice(a, a + SCORED_TOKENS)
        pairs[part] = mix(keys[before[part]] * np.uint64(0xD1342543DE82EF95) + keys[token[part]])
    return keys, token, before, pairs, size


def count_table(corpus: DataFrame, ranges: int) -> DataFrame:
    """For every chunk, kind of key and range: ``counts`` of its keys in all
    counted documents and ``deleted``, those without the tuning fold.  A row
    without chunk has the number of distinct keys of a range."""
    splits = (np.arange(1, ranges).astype(object) * 2**64 // ranges).astype(np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, role, words, tokens, sizes in zip(*batch.columns, strict=True):
                keys, token, _, pairs, _ = _decoded(words, tokens, sizes)
                asked = {_WORDS: (keys, np.bincount(token, minlength=len(keys))), _PAIRS: np.unique(pairs, return_counts=True)}
                for kind, (names, counts) in asked.items():
                    cuts = np.searchsorted(names, splits)
                    lists = enumerate(zip(np.split(names, cuts), np.split(counts.astype(np.uint32), cuts), strict=True))
                    places, parts = zip(*((i, x) for i, x in lists if len(x[0])), strict=True)
                    n = len(parts)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(n, kind, np.int32)), pa.array(places, pa.int32()), pa.array([chunk.as_py()] * n), pa.array([role.as_py()] * n, pa.int32()),
                            pa.array([packed(np.diff(k, prepend=np.uint64(0))) for k, _ in parts], pa.binary()), pa.array([packed(c) for _, c in parts], pa.binary()),
                        ],
                        ["kind", "part", "chunk", "role", "keys", "counts"],
                    )

    def answer(table: pa.Table) -> pa.Table:
        lists = [np.cumsum(unpacked(x, np.uint64), dtype=np.uint64) for x in table["keys"]]
        counts = [unpacked(x, np.uint32) for x in table["counts"]]
        roles, distinct = table["role"].to_numpy(), 0
        whole = [np.empty(len(x), np.uint64) for x in lists]
        less = [np.empty(len(x) if r == TUNING else 0, np.uint64) for x, r in zip(lists, roles, strict=True)]
        # Keys are hashes, so equal steps through the range have about as many each.
        low, high = int(min(x[0] for x in lists)), int(max(x[-1] for x in lists))
        steps = sum(map(len, lists)) // SCORED_TOKENS + 1
        edges = (low + np.arange(1, steps).astype(object) * (high - low) // steps).astype(np.uint64)
        cuts = np.array([[0, *np.searchsorted(x, edges), len(x)] for x in lists])
        for begin, end in pairwise(cuts.T):
            these = [slice(a, b) for a, b in zip(begin, end, strict=True)]
            names, which = np.unique(np.concatenate([x[s] for x, s in zip(lists, these, strict=True)]), return_inverse=True)
            seen = np.concatenate([x[s] for x, s in zip(counts, these, strict=True)]).astype(np.float64)
            role = np.repeat(roles, end - begin)
            all_seen = np.bincount(which, seen * (role != HELD_OUT), len(names)).astype(np.uint64)
            counted = np.bincount(which, seen * (role == COUNTED), len(names)).astype(np.uint64)
            distinct += int((all_seen > 0).sum())
            for i, places in enumerate(np.split(which, np.cumsum(end - begin)[:-1])):
                whole[i][these[i]] = all_seen[places]
                if roles[i] == TUNING:
                    less[i][these[i]] = counted[places]
        kind, part, n = table["kind"][0].as_py(), table["part"][0].as_py(), len(lists) + 1
        columns = [
            pa.array([*table["chunk"].to_pylist(), None], pa.int64()), pa.array([kind] * n, pa.int32()), pa.array([part] * n, pa.int32()),
            pa.array([*map(packed, whole), None], pa.binary()),
            pa.array([*(packed(x) if r == TUNING else None for x, r in zip(less, roles, strict=True)), None], pa.binary()),
            pa.array([*[None] * len(lists), distinct], pa.int64()),
        ]
        return pa.Table.from_arrays(columns, ["chunk", "kind", "part", "counts", "deleted", "distinct"])

    asked = corpus.select("chunk", "role", "words", "tokens", "sizes").mapInArrow(ask, "kind int, part int, chunk long, role int, keys binary, counts binary")
    # One range a task: hashed, several large ones would meet.
    return asked.repartitionById(ranges, "part").groupBy("kind", "part").applyInArrow(answer, "chunk long, kind int, part int, counts binary, deleted binary, distinct long")


def _counts(chunk: dict, answers: pa.Table, column: str) -> Iterator[tuple]:
    """Runs of a chunk's documents: which these are, where each begins, and for each
    token how often its predecessor, the pair and the token itself were seen."""
    _, token, before, pairs, sizes = _decoded(*(chunk[k] for k in ("words", "tokens", "sizes")))
    kinds, order = answers["kind"].to_numpy(), np.argsort(answers["part"].to_numpy())
    words, found = (np.concatenate([unpacked(answers[column][int(i)], np.uint64) for i in order[kinds[order] == kind]]) for kind in (_WORDS, _PAIRS))
    names, starts = np.unique(pairs), np.concatenate(([0], np.cumsum(sizes)))
    for a, b in pairwise(np.unique([0, *np.searchsorted(starts, np.arange(SCORED_TOKENS, starts[-1], SCORED_TOKENS)), len(sizes)])):
        part = slice(starts[a], starts[b])
        yield slice(a, b), starts[a:b] - starts[a], words[before[part]], found[np.searchsorted(names, pairs[part])], words[token[part]]


def frequency_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(counts.astype(np.float64))[1], CLASSES - 1)


def _estimates(context: np.ndarray, pair: np.ndarray, word: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """The pair's, the word's and the uniform estimate of each token."""
    return np.stack((pair / np.maximum(context, 1), word / max(total, 1), np.full(len(word), 1 / (distinct + 1))))


def learn_weights(events: list[tuple[int, float, float, int]], turns: int = 60) -> np.ndarray:
    """Mixture weights of each frequency class by expectation-maximisation.

    An event is a class, the pair's and the word's estimate relative to the
    uniform one, and how many tokens had these.  Classes without events take the
    weights learned over all.
    """
    table = np.array(events, np.float64).reshape(-1, 4)

    def learn(rows: np.ndarray, pairs: bool) -> np.ndarray:
        weights = np.array([pairs, 1, 1]) / (2 + pairs)
        parts = np.stack((rows[:, 1], rows[:, 2], np.ones(len(rows))))
        for _ in range(turns if len(rows) else 0):
            shares = weights[:, None] * parts
            weights = (shares / shares.sum(axis=0)) @ rows[:, 3] / rows[:, 3].sum()
        weights = np.maximum(weights, [0, 0, 1e-4])  # anything stays possible
        return weights / weights.sum()

    found = [learn(rows if len(rows := table[table[:, 0] == k]) else table, k > 0) for k in range(CLASSES)]
    return np.array(found)


def score_texts(docs: DataFrame, role: Column) -> DataFrame:
    """Score every whole text, learning from all that are not held out.

    ``role`` is ``COUNTED``, ``TUNING`` or ``HELD_OUT``.  Letters A-Z count as
    lower case; tokens are runs of non-white characters and one end a text, so a
    null or empty text is one end.  Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (add-one unigrams) and ``score``, both log10.
    """
    corpus = stored(coded_corpus(docs.select("doc_id", "text", role.cast("int").alias("role"))), "coded-corpus")
    sizes = corpus.agg(F.sum("n_tokens"), F.sum(F.when(F.col("role") != HELD_OUT, F.col("n_tokens"))), F.sum(F.when(F.col("role") == COUNTED, F.col("n_tokens"))))
    tokens, total, less = (x or 0 for x in sizes.first())
    # By tokens, not by chunks: these are many and small where the input has many small files.
    counts = stored(count_table(corpus, max(8, tokens // RANGE_TOKENS)), "ngram-counts")
    distinct = counts.where(f"chunk is null and kind = {_WORDS}").agg(F.sum("distinct")).first()[0] or 0
    answers = counts.where("chunk is not null")

    def tune(left: pa.Table, right: pa.Table) -> pa.Table:
        tables = []
        for _, _, context, pair, word in _counts({k: left[k][0] for k in left.column_names}, right, "deleted"):
            parts = _estimates(context, pair, word, less, distinct)
            # Half powers of two; -1 stands for an estimate of zero.
            steps = [np.where(p > 0, np.round(2 * np.log2(np.maximum(p, 1e-300) / parts[2])) + 100, -1) for p in parts[:2]]
            found, n = np.unique(np.stack((frequency_class(context), *steps)).astype(np.int32), axis=1, return_counts=True)
            tables.append(pa.Table.from_arrays([*map(pa.array, found), pa.array(n)], ["class", "pair", "word", "n"]))
        return pa.concat_tables(tables)

    def paired(tuning: bool):
        left = corpus.where(F.col("role") == TUNING) if tuning else corpus
        right = answers.where("deleted is not null").select("chunk", "kind", "part", "deleted") if tuning else answers.select("chunk", "kind", "part", "counts")
        # More places than chunks, so that few of these large rows meet in a task.
        left, right = (x.repartition(2 * (tokens // CHUNK_TOKENS) + 8, "chunk") for x in (left, right))
        return left.groupBy("chunk").cogroup(right.groupBy("chunk"))

    events = paired(True).applyInArrow(tune, "class int, pair int, word int, n long").groupBy("class", "pair", "word").agg(F.sum("n"))
    ratio = {step: 2 ** ((step - 100) / 2) for step in range(400)} | {-1: 0.0}
    weights = learn_weights([(k, ratio[a], ratio[b], n) for k, a, b, n in events.collect()])  # a bounded grid

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk = {k: left[k][0] for k in left.column_names}
        sizes = unpacked(chunk["sizes"], np.int64)
        known, base, mixed = np.zeros(len(sizes), np.int64), np.zeros(len(sizes)), np.zeros(len(sizes))
        for these, first, context, pair, word in _counts(chunk, right, "counts"):
            estimates = _estimates(context, pair, word, total, distinct)
            mixed[these] = np.add.reduceat(np.log10((weights[frequency_class(context)].T * estimates).sum(axis=0)), first)
            base[these] = np.add.reduceat(np.log10((word + 1.0) / (total + distinct + 1)), first)
            known[these] = np.add.reduceat((word > 0).astype(np.int64), first)
        ids = chunk["doc_ids"].values
        columns = [
            pa.array(np.full(len(ids), chunk["role"].as_py() == HELD_OUT)), pa.array(sizes), pa.array(known),
            pa.array(np.full(len(ids), total)), pa.array(base), pa.array(mixed),
        ]
        return pa.Table.from_arrays([ids, *columns], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return paired(False).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """All documents; one fold of seven is held out, the next learns the weights."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7, F.lit(0))
    role = F.when(fold == 2, HELD_OUT).when(fold == 3, TUNING).otherwise(COUNTED)
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"), role)
