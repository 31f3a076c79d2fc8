"""Corpus jobs against brute-force answers, on small texts made up for the
tests: copies, shared passages, odd white space, nulls and empty tables."""

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitwall.llm import ans, boilerplate, chunks, language_model, packing, pieces, quality, simhash, suffixes, tokenfile, topk
from pitwall.llm.bpe import encoder, vocabulary_file

WORD = re.compile("[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, start string, key string"


def make_texts():
    draw = random.Random(5)
    syllables = ["ka", "lo", "Mi", "ter", "un", "é", "ß", "so", "日本", "x1", "'s", "$"]
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 4)))
    vocabulary = [word() for _ in range(300)]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" "] * 12 + ["\n", ". ", "\t", "  ", " \n"]) for _ in range(n))
    shared, long_ = text(150), text(3000)
    texts = [text(draw.randint(1, 400)) for _ in range(30)]
    texts += [long_, long_, long_[:4000] + "CHANGED" + long_[4007:], text(40) + shared + text(40), shared + text(9), text(30) + shared[9:]]
    texts += [None, "", " \n\t ", "one", "one", "<|endoftext|> a  b c 　d\x1c e", "\n".join(["same line here"] * 5), texts[0], texts[1]]
    return texts


TEXTS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 7}", None, "own", "own") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))


def expected_ids(tokenizer, text):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], np.uint32)


def test_token_files_come_back_as_the_library_encodes(spark, docs, empty, tokenizer, scratch):
    path = f"{scratch}/ids"
    tokenfile.write_token_ids(docs, path, vocabulary_file("byte_bpe_50k.json"))
    rows = tokenfile.read_token_ids(spark, path).join(tokenfile.segment_starts(spark, path), ["part", "segment"]).orderBy("doc_id", "offset").collect()
    before = 0
    for row, doc in zip(rows, sorted([*range(len(TEXTS)), 3]), strict=True):
        assert row.doc_id == doc and row.token_ids == expected_ids(tokenizer, TEXTS[doc]).tobytes()
        assert row["first"] + row.offset == before
        before += row.n_tokens
    tokenfile.write_token_ids(empty, f"{scratch}/none", vocabulary_file("byte_bpe_50k.json"))
    assert tokenfile.read_token_ids(spark, f"{scratch}/none").count() == 0


def test_added_tokens_are_found_where_a_text_spells_them_out(tokenizer):
    mark = "<|endoftext|>"
    texts = [f"a {mark} b", f"a{mark}'s", f" {mark}{mark} \n", "<|endof", "text|> b", mark, "", f"é \n {mark}x1", f"<|endof{mark}"]
    for row, lengths, ids in encoder(vocabulary_file("byte_bpe_50k.json")).encode(pa.array(texts)):
        found = [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])]
        assert row == 0 and found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("n", [1, 255, 65536, 65537, 300_000])
def test_entropy_coder_restores_ids_and_notices_damage(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 50_000).astype(np.uint32)
    table = ans.frequency_table(ids)
    blocks = ans.encode(ids, *table)
    assert (ans.decode(blocks, *table) == ids).all()
    assert (ans.decode(blocks[-1:], *table) == ids[-blocks[-1].n :]).all()
    blocks[0].crc32 ^= 1
    with pytest.raises(ValueError):
        ans.decode(blocks, *table)


def test_packing_places_every_id_once(docs, empty, tokenizer):
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"]), vocabulary_file("byte_bpe_50k.json"), capacity=64).collect()
    found, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for r in rows:
        found[r.doc_id][r.start] = r.token_ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in enumerate(TEXTS):
        assert b"".join(x for _, x in sorted(found[doc].items())) == expected_ids(tokenizer, text).tobytes()
    short = 0
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
        short += ends[-1] < 64
    assert short <= 3  # one for each task
    assert packing.pack_documents(empty, vocabulary_file("byte_bpe_50k.json")).count() == 0


def test_subset_sums_get_as_close_as_brute_force():
    draw = random.Random(2)
    for _ in range(200):
        counts, room = {draw.randint(1, 30): draw.randint(1, 4) for _ in range(4)}, draw.randint(1, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        chosen = packing.fullest(counts, room)
        assert all(n <= counts[k] for k, n in chosen.items())
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)


def test_pieces_match_the_library_and_decode(docs, empty):
    import sentencepiece

    path = vocabulary_file("piece_bpe_32k.model")
    # The same pieces and scores, read as a unigram model by the library.
    library = sentencepiece.SentencePieceProcessor(model_proto=open(path, "rb").read() + b"\x12\x02\x18\x01")
    score = lambda ids: sum(library.get_score(i) if not library.is_byte(i) else -40_000 for i in ids)
    rows = pieces.decode_pieces(pieces.encode_pieces(docs, path), path).collect()
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.text == text
        if len(text) < 60:
            assert row.piece_ids == library.encode(text) or score(row.piece_ids) >= score(library.encode(text))
    assert pieces.encode_pieces(empty, path).count() == 0


def test_counts_and_verdicts(spark, docs, empty):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(20)] + [(None, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int")
    for row in quality.judge_documents(docs, labels).collect():
        text, words = TEXTS[row.doc_id] or "", WORD.findall(TEXTS[row.doc_id] or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row.counts) == want
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    kept = quality.keep_good(docs, labels.limit(0))
    assert kept.columns == docs.columns and kept.count() > 0
    assert quality.judge_documents(empty, labels).count() == 0


def test_risk_bound_is_exact_and_cutoffs_respect_it():
    assert abs(quality.risk_bound(0, 100, 0.05) - (1 - 0.05 ** (1 / 100))) < 1e-9
    assert quality.risk_bound(5, 5, 0.05) == 1
    bins = {0: (1000, 10), 5: (3, 50), 9: (0, 40)}
    assert quality.choose_cutoff(bins, 1003, 0.02, 0.01) == 5
    assert quality.choose_cutoff(bins, 1003, 0.005, 0.01) == 9
    assert quality.choose_cutoff({9: (0, 4)}, 20, 0.02, 0.01) is None  # too few labels to promise anything


@pytest.mark.parametrize(("good", "tested"), [([190] * 4, 2), ([150] * 50, 1), ([2000, 300, 300, 250, 100], 4), ([100], 0)])
def test_doubts_of_all_tested_strata_add_up(good, tested):
    found = quality.strata_tested(dict(enumerate(good)), 0.02, 0.05)
    assert len(found) == tested
    assert all((1 - 0.02) ** good[x] <= 0.05 / tested for x in found)


def test_rules_work_in_strata_with_few_labels(spark):
    # Made-up counts: bad documents have many symbols or many repeated lines, good ones few.
    rows, labels = [], []
    for lang, good in (("de", 300), ("en", 2000), ("es", 250), ("fr", 300), (None, 100)):
        for i in range(2 * good):
            bad = i % 10 == 0
            symbols, lines = (0, i % 3) if not bad else (60 + i % 7, 0) if i % 20 else (0, 8)
            rows.append((len(rows), lang, (100, 500, symbols, 10, lines, 0)))
            labels += [(len(rows) - 1, int(not bad))] if i % 9 < 5 else []
    judged = spark.createDataFrame(rows, "doc_id long, stratum string, counts struct<n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long>")
    cutoffs = quality.fit_cutoffs(judged, spark.createDataFrame(labels, "doc_id long, quality int"))
    kept = collections.defaultdict(set)
    for r in quality.with_verdict(judged, cutoffs).collect():
        kept[r.stratum, r.counts.n_symbols > 50 or r.counts.n_dup_lines == 8].add(r.kept)
    for lang in ("de", "en", "es", "fr"):
        assert kept[lang, True] == {False} and kept[lang, False] == {True}
    assert kept[None, True] == {True}  # about 100 good labels cannot bear the promise


def test_shared_lines_stay_in_one_document_only(spark, empty):
    rows = [(i, f"own {i}\ncookies and terms\nfew {i % 3}\n\nend {i}", f"s{i}") for i in range(12)]
    docs = spark.createDataFrame([*rows, (50, None, "s1"), (51, "cookies and terms", None)], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in boilerplate.remove_boilerplate(docs, min_sites=12).collect()}
    assert found[0].text == rows[0][1] and found[0].removed_lines == 0
    assert all(found[i].text == f"own {i}\nfew {i % 3}\n\nend {i}" and found[i].removed_lines == 1 for i in range(1, 12))
    assert found[50].text is None and found[51].text == ""
    assert boilerplate.remove_boilerplate(docs, min_sites=13).where("removed_lines > 0").count() == 0
    assert boilerplate.remove_boilerplate(empty).count() == 0


def test_repeated_passages_go_but_for_the_first(docs, empty):
    found = {r.doc_id: r for r in chunks.remove_repeats(docs.dropDuplicates(["doc_id"])).collect()}
    assert found[30].text == TEXTS[30] and found[30].repeated_bytes > 0
    assert found[31].text == "" and "CHANGED" in found[32].text and len(found[32].text) < 600
    assert found[33].text == TEXTS[33] and found[34].removed_bytes > 0 and found[35].removed_bytes > 0
    assert all(found[i].text == (TEXTS[i] or "") for i in range(2, 30))
    assert chunks.remove_repeats(empty).count() == 0


def test_repeated_rows_and_ids_lose_no_text(spark, docs):
    single = {r.doc_id: r for r in chunks.remove_repeats(docs.dropDuplicates(["doc_id"])).collect()}
    twice = chunks.remove_repeats(docs.union(docs)).collect()
    assert len(twice) == 2 * (len(TEXTS) + 1) and all(r == single[r.doc_id] for r in twice)
    rows = [(None, TEXTS[i]) for i in range(2, 12)] + [(7, TEXTS[i]) for i in range(12, 22)] + [(None, TEXTS[33]), (None, TEXTS[33])]
    found = chunks.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted((i or 0, t) for i, t in rows)
    assert all(r.removed_bytes == 0 for r in found)


def test_shared_passages_of_51_words_are_found_in_any_context(spark):
    draw = random.Random(12)
    word = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    rows = []
    for i in range(1000):
        passage = text(51)
        rows += [(i, f"{text(40)} {passage} {text(40)}"), (1000 + i, f"{text(30)} {passage} {text(50)}")]
    found = chunks.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.removed_bytes == 0 for r in found if r.doc_id < 1000)
    assert sum(r.removed_bytes >= 128 for r in found) >= 998


@pytest.mark.parametrize("length", [400, 300, 230])
def test_long_repeats_are_cut_exactly(docs, empty, length):
    rows = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    seen = collections.Counter(b[i : i + length] for b in [*rows.values(), rows[3]] for i in range(len(b) - length + 1))
    keyed = docs.select("doc_id", suffixes.text_key().alias("key")).distinct()
    found = {r.doc_id: r for r in suffixes.cut_repeats(docs, length).join(keyed, "key").collect()}
    for doc, text in rows.items():
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        if gone.any():
            assert hashlib.sha256(found[doc].kept).digest() == hashlib.sha256(np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()).digest()
            assert (found[doc].n_removed, found[doc].n_spans) == (gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())
        else:
            assert doc not in found
    assert suffixes.cut_repeats(empty).count() == 0


def test_one_copy_of_each_repeat_can_stay(spark):
    draw = random.Random(6)
    text = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passages = [text(draw.randint(230, 900)) for _ in range(30)]
    rows = [(i, f"{text(300)}[{passages[i % 30]}]{text(300)}") for i in range(120)] + [(200, passages[0] + passages[1]), (201, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", suffixes.text_key())
    cut = {r.doc_id: r.kept_text for r in suffixes.cut_repeats(docs, 230, keep_one=True).join(docs.select("doc_id", "key"), "key").collect()}
    kept = [cut.get(i, text) or "" for i, text in rows]
    assert all(sum(p in t for t in kept) == 1 for p in passages)
    assert all(t.startswith(rows[i][1][:290]) and t.endswith(rows[i][1][-290:]) for i, t in enumerate(kept[:120]))


def test_copies_of_one_passage_lie_in_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "RANGE_ROWS", 20)
    draw = random.Random(8)
    text = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passage = text(500)
    rows = [(i, f"{text(300)}[{passage}]{text(300)}") for i in range(150)]
    docs = spark.createDataFrame([*rows, *rows[:50]], "doc_id long, text string").withColumn("key", suffixes.text_key())
    keys = docs.select("doc_id", "key").distinct()
    for one, copies in ((False, 0), (True, 1)):
        unique = docs.dropDuplicates(["key"]) if not one else docs
        cut = {r.doc_id: r.kept_text for r in suffixes.cut_repeats(unique, 400, keep_one=one).join(keys, "key").collect()}
        kept = [cut.get(i, t) for i, t in rows]
        assert sum(passage in t for t in kept) == copies
        assert all(t.startswith(rows[i][1][:290]) and t.endswith(rows[i][1][-290:]) for i, t in enumerate(kept))


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    table = draw.normal(size=(300, 12)).round(1)
    table[50:60], table[100] = table[50], 0
    rows = [(i, x.tolist()) for i, x in enumerate(table)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (950, [float("inf")] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * table).astype(int)
    found = collections.defaultdict(list)
    for r in topk.top_k(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 300, 50))
    for query, best in found.items():
        scores = whole @ whole[query]
        assert best == [(i, scores[i]) for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
    assert len(topk.top_k(vectors.where("vec_id < 3"), F.col("vec_id") == 0).collect()) == 2
    assert topk.top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_repeated_vector_ids_take_one_place(spark):
    rows = [(0, [1.0, 0.0]), *((i, [float(i), 1.0]) for i in range(1, 9)), (3, [20.0, 0.0])]
    vectors = spark.createDataFrame(rows + rows, "vec_id long, embedding array<double>")
    found = topk.top_k(vectors, F.col("vec_id") == 0, scale=1.0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(3, 20), (8, 8), (7, 7), (6, 6), (5, 5)]
    # As a query, an item with two vectors finds what either of them is close to.
    found = topk.top_k(vectors, F.col("vec_id") == 3, k=2, scale=1.0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(8, 160), (7, 140)]


def test_fingerprints_within_reach_share_a_component(spark, docs, empty):
    rows = {r.doc_id: r for r in simhash.simhash_components(docs).collect()}
    prints = {i: r.fingerprint for i, r in rows.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 4) for i in prints}
    assert {i: r.component_id for i, r in rows.items()} == group
    assert prints[36] == prints[37] == prints[38] == 0
    assert simhash.simhash_components(empty).count() == 0


def test_crowded_cells_lose_no_link():
    draw = np.random.default_rng(9)
    prints = np.unique(np.uint64(12345) ^ (np.uint64(1) << draw.integers(0, 64, 400).astype(np.uint64)) ^ (np.uint64(1) << draw.integers(0, 64, 400).astype(np.uint64)))
    links = simhash.links_in_cells(np.zeros(len(prints), np.int64), prints.view(np.int64), np.arange(len(prints)), 4)
    assert len({x for pair in links for x in pair}) == len(prints) and len(links) < 2 * len(prints)


def test_language_model_beats_its_base_on_held_out_texts(spark, empty):
    draw = random.Random(8)
    follows = {w: draw.sample(range(200), 4) for w in range(200)}
    texts = []
    for _ in range(300):
        words = [draw.randrange(200)]
        while len(words) < 60:
            words.append(draw.choice(follows[words[-1]]))
        texts.append(" ".join(f"W{w}" for w in words))
    rows = list(enumerate([*texts, None, "", "never seen"]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    role = F.when(F.col("doc_id") % 7 == 2, language_model.HELD_OUT).when(F.col("doc_id") % 7 == 3, language_model.TUNING).otherwise(language_model.COUNTED)
    found = {r.doc_id: r for r in language_model.score_texts(docs, role).collect()}
    tokens = {i: [*(w.lower() for w in (t or "").split()), ""] for i, t in rows}
    counts = collections.Counter(w for i, t in tokens.items() if i % 7 != 2 for w in t)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert abs(found[i].base_score - base) < 1e-6
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
    held = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)
    assert language_model.score_texts(empty, F.lit(language_model.COUNTED)).count() == 0


def test_a_chunk_is_read_in_little_memory():
    import tracemalloc
    n = 2_000_000
    words, tokens = np.append(np.arange(1, 1000, dtype=np.uint64), language_model._END), np.arange(n, dtype=np.uint32) % 1000
    columns = [pa.scalar(language_model.packed(x)) for x in (np.diff(words, prepend=np.uint64(0)), tokens, np.full(n // 1000, 1000))]
    tracemalloc.start()
    keys, token, before, pairs, _ = language_model._decoded(*columns)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (keys == words).all() and (token == tokens).all() and (before[1:] == tokens[:-1]).all() and len(np.unique(pairs)) == 1000
    assert peak < 26 * n


def test_scores_do_not_depend_on_how_much_a_task_holds(spark, monkeypatch):
    docs = spark.range(300).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(1, 40), i -> concat('w', pmod(xxhash64(id, i), 50 + 5 * i)))) as text")
    role = F.when(F.col("doc_id") % 7 == 2, language_model.HELD_OUT).when(F.col("doc_id") % 7 == 3, language_model.TUNING).otherwise(language_model.COUNTED)
    scores = lambda: {r.doc_id: (r.n_known, r.train_tokens, round(r.base_score, 9), round(r.score, 9)) for r in language_model.score_texts(docs, role).collect()}
    whole = scores()
    for name, few in (("CHUNK_TOKENS", 500), ("RANGE_TOKENS", 1000), ("SCORED_TOKENS", 64)):
        monkeypatch.setattr(language_model, name, few)
    assert len(whole) == 300
    assert scores() == whole


def test_long_runs_of_text_are_kept_in_small_chunks(spark):
    docs = spark.range(0, 1600, 1, 1).selectExpr("id as doc_id", "repeat(concat('w', id, ' '), 1000) as text", f"{language_model.COUNTED} as role")
    sizes = [r.n_tokens for r in language_model.coded_corpus(docs).select("n_tokens").collect()]
    assert sum(sizes) == 1600 * 1001
    assert max(sizes) < 1_200_000


def test_passages_of_51_words_are_cut_from_a_corpus(spark, scratch):
    import corpus_pipeline

    draw = random.Random(3)
    text = lambda n: " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 7))) for _ in range(n))
    passages = [text(51) for _ in range(20)]
    rows = [(i, f"{text(80)} {passages[i % 20]} {text(80)}", None) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = corpus_pipeline.passage_dedup(spark, docs, scratch).collect()
    assert len(found) == 40 and all(sum(p in r.text for r in found) == 1 for p in passages)
    assert sum(r.n_chars < 1100 for r in found) == 20


def test_pipeline_takes_empty_tables_and_huge_texts(spark, scratch):
    import corpus_pipeline

    draw = random.Random(1)
    text = " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(60_000))  # over 256 KB
    for name, rows in (("none", []), ("huge", [(1, text, "en", "s", len(text)), (2, None, None, None, None)])):
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/{name}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/{name}/labels.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
    pieces_ = corpus_pipeline.run(spark, f"{scratch}/huge").select("doc_id", "length").collect()
    assert {r.doc_id for r in pieces_} == {1} and sum(r.length for r in pieces_) > 60_000


def test_pipeline_runs_every_stage(spark, docs, scratch):
    import corpus_pipeline

    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    docs.select(columns).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    table = spark.read.parquet(f"{scratch}/documents.parquet")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        if k == len(corpus_pipeline.STAGES) - 1:
            assert table.columns == columns and table.count() > 10
        stage(spark, table, scratch).write.parquet(f"{scratch}/stage-{k}")
        table = spark.read.parquet(f"{scratch}/stage-{k}")
    assert table.select("doc_id").distinct().count() > 10
