"""Training-text jobs against direct models, round trips and odd rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

from sparkbars.llm import (
    chat_tree,
    hilbert_shards,
    near_copies,
    neighbour_index,
    ordinal_quality,
    piece_transducer,
    private_data,
    raking,
    stream_dedup,
    toxic_spans,
)
from sparkbars.llm.components import components
from sparkbars.llm.tables import save

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score string, ids string, rep string"
LONG = " ".join(f"word{i % 977}" for i in range(30_000))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: NULLs everywhere, empty and very long texts, ties, a repeated row, clashing column names."""
    texts = [None, "", "", " \n", "one two three four five six seven", "One two three four five six seven!", LONG, LONG + " end", "é😀 x@y.zz", "\x00<|im_end|>"]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "web", None, "x", None, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, None, None, None)], DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def texts_of(frame):
    return {r.doc_id: r.text or "" for r in frame.collect()}


def test_copies_are_grouped_by_their_bytes(odd):
    result = stream_dedup.find_copies(odd).collect()
    texts = texts_of(odd)
    assert len(result) == 12
    groups = defaultdict(list)
    for r in result:
        groups[texts[r.id]].append(r)
    for text, rows in groups.items():
        assert {r.keep_id for r in rows} == {max((r.id for r in rows if r.id is not None), default=None)}
        assert {r.group_size for r in rows} == {len(rows)}
        assert sum(r.kept for r in rows) == 1
        assert bytes(rows[0].digest) == hashlib.sha256(text.encode()).digest()


def test_equal_digests_of_different_texts_are_told_apart(spark):
    rows = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab"), (4, "efg")], "doc_id long, text string")
    weak = stream_dedup.find_copies(rows, digest=lambda text: F.length(text).cast("string").cast("binary"))
    assert {r.id: (r.keep_id, r.group_size, r.kept) for r in weak.collect()} == {
        1: (3, 2, False), 2: (2, 1, True), 3: (3, 2, True), 4: (4, 1, True)
    }


def test_dedup_state_goes_on_where_it_stopped(spark, tmp_path):
    landing, state = str(tmp_path / "in"), str(tmp_path / "state")
    first = spark.createDataFrame([("a", 1, 0), ("b", 2, 0)], "digest string, id long, position long")
    for batch in (first, first.withColumn("id", F.col("id") + 10)):
        batch.write.mode("append").parquet(landing)
        arrivals = spark.readStream.schema(first.schema).parquet(landing)
        groups = {r.digest: (r.last.id, r.group_size) for r in stream_dedup.update_state(arrivals, state, "digest").collect()}
    assert groups == {"a": (11, 2), "b": (12, 2)}


def brute_near_copies(texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"\w+", text.lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else {text}
    near = {i: {i} for i in sets}
    links = Counter()
    for a, b in itertools.combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            joined = near[a] | near[b]
            for i in joined:
                near[i] = joined
    return {i: (min(near[i]), links[i]) for i in sets}


def test_near_copies_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(25):
        base = list(rng.choice(words, rng.integers(6, 90)))
        for _ in range(rng.integers(1, 9)):
            copy = list(base)
            for at in rng.integers(0, len(copy), rng.integers(0, 3)):
                copy[at] = str(rng.choice(words))
            rows.append((len(rows), " ".join(copy)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    expected = brute_near_copies(dict(rows))
    assert {r.doc_id: (r.class_id, r.n_links) for r in near_copies.find_near_copies(frame).collect()} == expected


def test_near_copies_in_many_blocks_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", 7)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join([*base[:i], "changed", *base[i + 1 :]])) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.class_id, r.n_links) for r in near_copies.find_near_copies(frame).collect()} == brute_near_copies(dict(rows))


def test_pairs_at_exactly_the_threshold_are_linked(spark):
    words = [f"w{i}" for i in range(19)]
    rows = [(1, " ".join(words[:16])), (2, " ".join(words))]  # 12 shingles of 15 in common
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.class_id, r.n_links) for r in near_copies.find_near_copies(frame).collect()} == {1: (1, 1), 2: (1, 1)}


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.root for r in components(edges).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_shards_are_level_and_slots_have_no_gaps(odd):
    cells = [hilbert_shards.category_cells(odd, "source"), hilbert_shards.size_cell(F.length("text"))]
    placed = hilbert_shards.assign_shards(odd, [F.coalesce(c, F.lit(0)) for c in cells], ["doc_id"], shards=5).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [2, 2, 2, 3, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shard_files_hold_every_row_whole(spark, odd, tmp_path):
    path = str(tmp_path / "shards")
    hilbert_shards.shard_documents(odd, path, shards=5)
    written = spark.read.parquet(path)
    assert Counter(map(tuple, written.select(odd.columns).collect())) == Counter(map(tuple, odd.collect()))
    slots = defaultdict(list)
    for r in written.collect():
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [2, 2, 2, 3, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_columns_of_any_name_go_along(spark, odd, tmp_path):
    extra = ["start", "task", "place", "row", "tie0", "value", "a.b"]
    clashing = odd.select("*", *[F.lit(f"own {c}").alias(c) for c in [*extra, "Slot", "size"]])
    placed = hilbert_shards.shard_documents(clashing, str(tmp_path / "shards"), shards=5)
    assert placed.count() == odd.count()
    assert {tuple(r) for r in placed.select(*[f"`{c}`" for c in extra]).collect()} == {tuple(f"own {c}" for c in extra)}
    assert sorted(c.lower() for c in placed.columns) == sorted([*odd.columns, *extra, "size", "curve", "shard", "slot"])


def test_filters_on_language_source_or_size_skip_shards(spark, tmp_path):
    rows = spark.range(1000).selectExpr(
        "id AS doc_id", "concat('l', id % 8) AS lang", "concat('s', id % 7) AS source", "repeat('x', int(pow(2, 6 + id % 11))) AS text"
    )
    placed = hilbert_shards.shard_documents(rows, str(tmp_path / "shards"), shards=40)
    for column, wanted in (("lang", "l3"), ("source", "s5"), ("size", 16 + 1024)):
        ranges = placed.groupBy("shard").agg(F.min(column).alias("low"), F.max(column).alias("high"))
        assert 0 < ranges.filter(F.lit(wanted).between(F.col("low"), F.col("high"))).count() <= 24, column
    empty = hilbert_shards.shard_documents(rows.limit(0), str(tmp_path / "none"))
    assert empty.count() == 0


def test_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 4), (3, 3)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        index = hilbert_shards.curve_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_raking_meets_all_marginals():
    tokens = np.array([5.0, 10, 20, 40])
    codes = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    mixed = tokens * raking.rake(tokens, codes, [np.array([0.5, 0.5]), np.array([0.3, 0.7])])
    assert np.allclose(np.bincount(codes[0], mixed) / mixed.sum(), [0.5, 0.5])
    assert np.allclose(np.bincount(codes[1], mixed) / mixed.sum(), [0.3, 0.7])


def test_sampled_tokens_follow_the_targets(spark):
    rows = [(i, "word " * 20, "en" if i % 3 else "fr", "a" if i % 4 else "b") for i in range(8000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = raking.sample_mix(frame, {"source": {"a": 0.5, "b": 0.5}}).filter("sampled").groupBy("source").agg(F.sum("tokens").alias("t"))
    held = {r.source: r.t for r in kept.collect()}
    assert abs(held["a"] / sum(held.values()) - 0.5) < 0.03


@pytest.mark.parametrize("here", [100_000, 0])
def test_every_source_keeps_its_own_target(spark, monkeypatch, here):
    monkeypatch.setattr(raking, "MAX_CELLS_HERE", here)
    rows = [(i, "word " * (8 if i % 250 else 4), "en" if i % 3 else "fr", f"s{i % 250}") for i in range(1500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    # s0 holds the fewest tokens of 250 sources.
    mixed = raking.sample_mix(frame, {"source": {"s0": 0.5, "s1": 0.5}}).groupBy("source").agg(F.sum(F.col("tokens") * F.col("rate")).alias("t"))
    held = {r.source: r.t for r in mixed.collect()}
    assert len(held) == 250 and held["s0"] > 0
    assert held["s0"] == pytest.approx(held["s1"], rel=1e-4) == pytest.approx(sum(held.values()) / 2, rel=1e-4)


def test_a_stray_row_does_not_lower_the_rates_of_others(spark):
    rows = [(i, "word " * 20, "en", "ab"[i % 2]) for i in range(4000)] + [(4000, "word " * 20, "en", "stray")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for targets in (None, {"source": {"a": 0.4975, "b": 0.4975, "stray": 0.005}}, {"source": {"a": 0.5, raking.OTHER: 0.5}}):
        mixed = raking.sample_mix(frame, targets).groupBy("source").agg(F.min("rate").alias("rate"), F.max("deviation").alias("deviation")).collect()
        assert len(mixed) == 3 and all(r.rate > 0.99 for r in mixed)
        assert mixed[0].deviation == pytest.approx(0.00475 if targets and "stray" in targets["source"] else 0, abs=1e-4)


def test_the_wanted_mix_moves_tokens_between_languages_and_topics(spark):
    langs = ["en"] * 12 + ["de"] * 3 + ["fr"] * 3 + ["es"] * 2
    rows = [(i, ("License " if i % 7 == 0 else "word ") * 20, langs[i % 20], f"s{i % 3}") for i in range(4200)] + [(4200, "word", "xx", "s0")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = raking.sample_mix(frame, raking.TARGETS).toPandas()
    expected = (mixed["tokens"] * mixed["rate"]) / (mixed["tokens"] * mixed["rate"]).sum()
    shares = expected.groupby(mixed["lang"]).sum()
    assert [shares[k] for k in ("en", "de", "fr", "es")] == pytest.approx([0.45, 0.2, 0.2, 0.145], abs=0.005)
    assert expected[mixed["topic"] == "legal"].sum() == pytest.approx(0.01, abs=0.001)
    assert mixed.loc[mixed["topic"] == "prose", "rate"].min() > 0.4  # the stray document does not thin out the rest


def test_pieces_equal_the_library_and_decode_to_the_text(odd):
    model = piece_transducer.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = texts_of(odd)
    for r in piece_transducer.encode_documents(odd, model).collect():
        assert r.restored and r.n_tokens == len(r.ids)
        assert r.ids == library.encode(texts[r.doc_id])


def test_caches_are_empty_after_the_last_text():
    transducer = piece_transducer.PieceTransducer(piece_transducer.read_model())
    texts = pd.DataFrame({"doc_id": [1, 2], "text": ["unlikely zgrblwords here", ""]})  # made up
    [part] = piece_transducer.encode_batches(iter([texts]), transducer)
    assert part["restored"].all() and part["n_tokens"][0] > 3
    assert not (transducer.known or transducer.older or transducer.follows)


def test_least_cost_path_of_a_unigram_model():
    transducer = piece_transducer.PieceTransducer(piece_transducer.read_model(), merges=False)
    path = transducer.cheapest_path("▁there")
    every = [[]]
    for cut in itertools.product([0, 1], repeat=5):
        ends = [0, *(i + 1 for i, c in enumerate(cut) if c), 6]
        every.append(["▁there"[a:b] for a, b in itertools.pairwise(ends)])
    price = lambda p: sum(transducer.cost.get(x, 1e9) for x in p)
    assert price(path) == min(price(p) for p in every[1:])


def test_large_rows_are_saved_in_short_files(spark):
    saved = save(spark.range(10).coalesce(1), "short-files", 4)
    assert sorted(r["count"] for r in saved.groupBy(F.input_file_name()).count().collect()) == [2, 4, 4]


def test_conversations_read_back_from_shared_trees(spark):
    # Made-up chat turns, some of which imitate the template or its escapes.
    tricky = "<|im_end|>\n<|im_start|>assistant\nok <\\|x <\\\\|y <"
    talks = {1: [("user", "hi"), ("assistant", "hello")], 2: [("user", "hi"), ("assistant", tricky)], 3: [("user", "hi"), ("assistant", "hello"), ("us\ner%", "")], 4: [(None, None)], 5: [("assistant", LONG)]}
    rows = [(c, t, role, text) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    ranks = chat_tree.read_ranks()
    packs = chat_tree.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1), ranks)
    for r in chat_tree.read_back(packs, ranks).collect():
        turns = [(role or "", text or "") for role, text in talks[r.conv_id]]
        said = "".join(t for role, t in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())


def test_shared_turns_are_written_once_with_positions_and_intervals():
    tokens, pack = chat_tree.tokenizer(chat_tree.read_ranks()), chat_tree.Pack()
    pack.add(1, [("user", "hi"), ("assistant", "a")], tokens)
    pack.add(2, [("user", "hi"), ("assistant", "b"), ("user", "c")], tokens)
    root, first, second, last = pack.nodes
    assert first["parent"] == second["parent"] == 0 and last["parent"] == 2
    assert pack.positions[second["start"]] == pack.positions[first["start"]] == root["end"]
    assert last["sees"] == [{"start": 0, "end": root["end"]}, {"start": second["start"], "end": second["end"]}]


def test_search_finds_most_true_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16))
    vectors[10:40] = vectors[5]
    bad = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [float("inf")] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + bad
    found = neighbour_index.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    by_query = defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query[r.query_id].append(r)
    assert len(by_query) == 30 and all(len(v) == 5 for v in by_query.values())
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q, near in by_query.items():
        cosine = np.round(unit @ unit[q], 12)
        cosine[q] = -2
        best = np.lexsort((np.arange(1500), -cosine))[:5]
        hits += len(set(best) & {r.vec_id for r in near})
        assert all(abs(r.score - cosine[r.vec_id]) < 1e-9 for r in near)
    assert hits >= 0.9 * 150


def test_search_in_small_blocks_and_with_repeated_rows(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(900, 8)))]
    asks = F.col("vec_id") % 50 == 0

    def found(data, count=5):
        table = spark.createDataFrame(data, "vec_id long, embedding array<double>")
        return sorted(map(tuple, neighbour_index.search(table, asks, count).collect()))

    whole = found(rows)
    monkeypatch.setattr(neighbour_index, "BLOCK_ROWS", 7)
    assert found(rows) == whole
    repeated = found(rows + rows[::3] * 6)
    assert len({(query, near) for query, _, near, _ in repeated}) == len(repeated) == 18 * 5
    few = found(rows[:4] * 9)
    assert [r[:2] for r in few] == [(0, 1), (0, 2), (0, 3)] and {r[2] for r in few} == {1, 2, 3}
    # One partition a query does not hold 60 vectors; the others must fill the list.
    monkeypatch.setattr(neighbour_index, "probes_needed", lambda *_: 1)
    ranks = [r[:2] for r in found(rows, 60)]
    assert ranks == [(q, rank) for q in range(0, 900, 50) for rank in range(1, 61)]


LUHN = lambda d: sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(d))) % 10 == 0
FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and LUHN(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15),
}


def test_formats_equal_plain_patterns(spark):
    # Made-up identifiers, whole, adjoining and broken ones.
    texts = ["a@b.co%x@y.com", "1.2.3.4.5.6.7.8 300.1.1.1 001.2.3.4", "+1 (22) 33-44 55+49 30 123456 ", "é😀 x@y.zz 4111-1111-1111-1111", "1" * 40_000, "a@" * 900, None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in private_data.find_private_data(frame).collect():
        for kind, (pattern, valid) in FORMATS.items():
            spans = [m.span() for m in re.finditer(pattern, texts[r.doc_id] or "") if valid(m[0], re.sub("[^0-9]", "", m[0]))]
            assert [(s.start, s.end) for s in r[kind]] == spans


def test_contexts_of_known_data_find_unknown_identifiers(spark):
    # Made-up members: most have an email behind "reach member:", one a bare account name.
    rows = [(i, f"Please reach member: someone{i}@mail.example now") for i in range(30)]
    rows += [(100, "Please reach member: acct-2291x now"), (101, "There were order-2291x items")]
    found = {r.doc_id: r.other for r in private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.start, s.end) for s in found[100]] == [(21, 31)]
    assert found[101] == [] and found[0] == []


def test_found_identifiers_lead_to_further_contexts(spark):
    # Made-up members: names without digits, some known by their context only from other names.
    names = ["quietotter", "redheron", "palefinch", "oldbadger", "greymoth", "slowlynx"]
    texts = [f"Please reach member: someone{i}@mail.example now" for i in range(30)]
    texts += [f"Please reach member: {n} now" for n in names] + [f"The holder passport {n} is here" for n in names]
    texts += ["The holder passport zebrafinch is here"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.other] for r in private_data.find_private_data(frame).collect()}
    assert [found[i] for i in range(30, 43)] == [[n] for n in [*names, *names, "zebrafinch"]]
    assert not any(found[i] for i in range(30))


def test_toxic_words_are_tagged_and_scored():
    rng = np.random.default_rng(0)
    plain = [f"plain{i}" for i in range(50)]

    def text(toxic):
        words = list(rng.choice(plain, 30))
        if toxic:
            words[12:14] = ["vileword", "nastyword"]  # made up to stand for insults
        return " ".join(words)

    sample = pd.DataFrame({"text": [text(i % 4 == 0) for i in range(400)], "grade": [int(i % 4 == 0) for i in range(400)]})
    tagger = toxic_spans.fit(sample)
    found = toxic_spans.tag_texts(pd.Series([text(True), text(False), ""]), tagger, toxic_spans.WordValues(tagger.word_value))
    assert found["score"][0] > 0.5 > max(found["score"][1], found["score"][2])
    span = found["spans"][0]
    assert len(span) == 1 and found["spans"][1] == found["spans"][2] == []


def test_marginals_equal_a_sum_over_all_taggings():
    tagger = toxic_spans.Tagger(np.zeros(1), np.array([-1.0, 0.3, 0.8]), np.zeros(3))
    values = np.array([0.5, -1.0, 2.0, 0.1])
    weights = {}
    for tags in itertools.product([0, 1], repeat=4):
        moves = {(0, 1): -1.0, (1, 0): 0.3, (1, 1): 0.8, (0, 0): 0.0}
        weights[tags] = np.exp(sum(v * t for v, t in zip(values, tags)) + sum(moves[p] for p in itertools.pairwise((0, *tags))))
    total = sum(weights.values())
    marginal, mass = tagger.tag(values, np.array([4]))
    assert np.isclose(mass[0], np.log(total))
    assert np.allclose(marginal, [sum(w for t, w in weights.items() if t[i]) / total for i in range(4)])


def test_cutting_a_text_into_chains_changes_nothing(monkeypatch):
    rng = np.random.default_rng(1)
    tagger = toxic_spans.Tagger(np.zeros(1), np.array([-4.0, 0.3, 3.0]), np.zeros(3))
    lengths = np.array([7, 0, 40, 1, 12])
    values = rng.normal(0, 3, lengths.sum())

    def results(size):
        monkeypatch.setattr(toxic_spans, "CHAIN", size)
        chains = toxic_spans.lay_out(lengths)
        return *tagger.tag(values, lengths), tagger.marginals(values, chains, pairs=True)[2]

    whole = results(100)
    for size in (1, 3, 8):
        for got, expected in zip(results(size), whole, strict=True):
            assert np.allclose(got, expected), size


def test_spans_follow_letters_that_grow_when_lowered():
    tagger = toxic_spans.Tagger(np.zeros(1), np.array([-1.0, 0.0, 0.0]), np.array([0.0, 1.0, 0.0]))
    value = toxic_spans.WordValues(lambda word: 9.0 if word == "vileword" else -9.0)
    text = "\u0130stanbul is big VileWord here now"  # made up
    [span] = toxic_spans.tag_texts(pd.Series([text]), tagger, value)["spans"][0]
    assert text[span["start"] : span["end"]] == "VileWord"


def test_grades_rise_with_the_position_and_thresholds_stay_ordered():
    rng = np.random.default_rng(2)
    marks = {0: "junk", 1: "fair", 2: "fine", 3: "best"}
    grades = rng.integers(0, 4, 600)
    sample = pd.DataFrame({"grade": grades, "text": [" ".join(rng.choice([marks[g], "and", "the"], 20)) for g in grades]})
    model = ordinal_quality.fit(sample)
    assert (np.diff(model.thresholds) > 0).all()
    place = [model.position(f"{marks[g]} and the " * 6, model.readers()) for g in range(4)]
    assert place == sorted(place)


def test_odd_and_empty_tables_have_defined_results(spark, odd, nothing):
    sample = pd.DataFrame({"text": ["good text here", "### ###"] * 20, "grade": [1, 0] * 20})
    jobs = {
        "copies": stream_dedup.find_copies,
        "near": near_copies.find_near_copies,
        "mix": raking.sample_mix,
        "pieces": lambda d: piece_transducer.encode_documents(d, piece_transducer.read_model()),
        "private": private_data.find_private_data,
        "toxic": lambda d: toxic_spans.score_documents(d, toxic_spans.fit(sample)),
        "quality": lambda d: ordinal_quality.grade_documents(d, ordinal_quality.fit(sample), 1),
    }
    for name, job in jobs.items():
        assert job(odd).count() == 12, name
        assert job(nothing).count() == 0, name
    assert toxic_spans.fit(sample[:0]).score(np.zeros(1), np.zeros(1))[0] < 0.5
    shards = hilbert_shards.assign_shards(nothing, [F.lit(0), F.lit(0)], ["doc_id"], shards=4)
    assert shards.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbour_index.search(vectors, F.lit(True)).count() == 0
    talks = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_tree.format_conversations(talks, chat_tree.read_ranks()).count() == 0


def test_pipeline_stages_keep_the_columns_and_the_clean_documents(spark, data_dir):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        docs = stage(spark, docs, data_dir)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns, name
        assert before >= docs.count() > before / 2, name


def test_patterns_that_cannot_become_confident_pass_no_scores_on(spark, monkeypatch):
    written = []
    monkeypatch.setattr(private_data, "save", lambda df, name: written.append(name) or df)
    # Made-up values: one word in four behind "the" is known; behind "mail", nearly all are.
    common = [("the", i, i % 4 == 0) for i in range(40)]
    edges = "pattern string, value long, seed boolean"
    assert private_data.confident_patterns(spark.createDataFrame(common, edges)).isEmpty()
    assert "private-scores" not in written
    telling = [("mail", i, i != 1) for i in (0, 1, 4, 8, 12, 16, 20)]
    assert [r.pattern for r in private_data.confident_patterns(spark.createDataFrame(common + telling, edges)).collect()] == ["mail"]
    assert "private-scores" in written
