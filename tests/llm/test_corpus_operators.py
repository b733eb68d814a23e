"""Corpus operators against brute force, round trips and planted cases. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (
    decontaminate,
    language_id,
    parity_join,
    passages,
    personal_data,
    piece_codec,
    quality,
    suffix_tree,
    template_lines,
    vector_search,
)
from ledgerline.llm.words import hashed_words, shingles
from ledgerline.operators.graph import connected_components

SCHEMA = "doc_id long, text string, doc string, node string"


def _prose(seed: int, words: int, vocabulary: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(vocabulary, k=draw.randint(2, 7))) for _ in range(words))


def _frame(spark, texts):
    """Documents with extra columns named like ones the operators use inside."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "one", "a " * 5000]


@pytest.fixture(scope="module")
def copies():
    base = _prose(1, 120)
    words = base.split()
    near = [" ".join(words[:k] + ["changed"] + words[k + 1 :]) for k in (5, 60, 110)]
    return [base, base, *near, _prose(2, 120), _prose(3, 9), *ODD]


def _grams(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_match_brute_force(spark, copies):
    found = {r.doc_id: r for r in parity_join.near_duplicate_components(_frame(spark, copies)).collect()}
    sets = [_grams(t, 4) for t in copies]
    label = list(range(len(copies)))
    for _ in copies:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = min(label[i], label[j])
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(copies))] == [
        (len(s), label[i]) for i, s in enumerate(sets)
    ]


@pytest.mark.parametrize("size, percent", [(5, 80), (7, 85), (10, 80), (14, 85)])
def test_small_sets_that_link_always_meet(size, percent):
    drawn = np.sort(np.random.default_rng(size).integers(1, 1 << 63, (8000, size), dtype=np.uint64), axis=1)
    differing = size * (100 - percent) // 100
    for i, grams in enumerate(drawn):
        other = np.delete(grams, (i + np.arange(differing)) % size)
        assert np.intersect1d(parity_join.block_keys(grams, percent), parity_join.block_keys(other, percent)).size


def test_parities_never_differ_more_than_the_sets(spark):
    drawn = np.random.default_rng(3).integers(1, 1 << 63, 3000, dtype=np.uint64)
    spans = [(0, 0, 0, 5), (0, 120, 10, 140), (0, 128, 0, 129), (0, 1000, 150, 1100), (0, 300, 0, 3000), (0, 900, 900, 1800)]
    pairs = [[parity_join.coarse_parity(drawn[a:b]).tolist() for a, b in (s[:2], s[2:])] for s in spans]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a array<long>, b array<long>")
    found = [r[0] for r in frame.orderBy("i").select(parity_join.parity_distance("a", "b")).collect()]
    differing = [len(set(range(*s[:2])) ^ set(range(*s[2:]))) for s in spans]
    assert all(0 < f <= d and f % 2 == d % 2 for f, d in zip(found, differing))
    assert found[5] > 800


def test_a_passage_in_many_unlike_texts_hides_no_near_copy(spark):
    passage = _prose(1, 60)
    texts = [f"{passage} {_prose(1000 + i, 70)}" for i in range(150)]
    near = [f"{t} one more" for t in texts[:20]]
    found = {r.doc_id: r.component_id for r in parity_join.near_duplicate_components(_frame(spark, texts + near)).collect()}
    assert found == {i: i if i < 150 else i - 150 for i in range(170)}


@pytest.mark.parametrize("size, percent", [(1, 80), (7, 85), (40, 80), (300, 85)])
def test_sets_that_link_share_one_of_their_rarest_grams(size, percent):
    draw = np.random.default_rng(size)
    counts = draw.integers(0, 50, 1 << 18)
    for _ in range(200):
        grams = draw.integers(1, 1 << 63, size, dtype=np.uint64)
        other = grams[size * (100 - percent) // 100 :]
        assert np.intersect1d(*(parity_join.rarest_grams(np.sort(g), counts, percent) for g in (grams, other))).size


def test_texts_that_only_share_a_passage_are_not_compared_with_each_other(spark):
    passage = _prose(1, 60)
    texts = [f"{passage} {_prose(1000 + i, 40)}" for i in range(100)]
    texts += [f"{texts[0]} one more", f"{texts[0]} once again"]
    grams = [parity_join.signed(np.unique(shingles(words, 4))).tolist() for words in hashed_words(texts)]
    sets = spark.createDataFrame(list(enumerate(grams)), "doc long, grams array<long>")
    shared = spark.createDataFrame([(1, i) for i in range(102)], "key long, doc long")
    links = spark.createDataFrame([(0, 100)], "src long, dst long")
    found = parity_join.meetings_left_apart(shared, links, sets, 85).select("doc").distinct().collect()
    assert {r.doc for r in found} == {0, 100, 101}


def test_recurring_lines_go_but_their_first_stays(spark):
    texts = [f"{_prose(i, 12)}\nPosted by user{i} on day {i} of spring\n{_prose(100 + i, 12)}" for i in range(6)] + ODD
    rows = template_lines.drop_recurring_lines(_frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.lines_dropped for r in rows] == [0] + [1] * 5 + [0] * len(ODD)
    assert rows[0].text == texts[0] and "Posted" not in rows[3].text and rows[3].text.count("\n") == 1
    assert [r.text for r in rows[6:]] == ODD and rows[0].doc == "x"


def test_a_filter_on_the_cleaned_text_does_not_clean_it_twice(spark):
    cleaned = template_lines.drop_recurring_lines(_frame(spark, ODD)).where("trim(text) != ''")
    assert cleaned._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_short_lines_recur_and_long_ones_from_two_documents_on(spark):
    short = [f"{_prose(i, 12)}\nRead on.\nMore" for i in range(5)]
    long = [f"{_prose(10 + i, 12)}\n{_prose(99, 60)}\n{_prose(98, 9)}" for i in range(2)]
    rows = template_lines.drop_recurring_lines(_frame(spark, short + long)).orderBy("doc_id").collect()
    assert [r.lines_dropped for r in rows] == [0, 2, 2, 2, 2, 0, 1]
    assert rows[1].text == _prose(1, 12) and rows[6].text == f"{_prose(11, 12)}\n{_prose(98, 9)}"


def test_records_go_but_sentences_about_different_things_stay(spark):
    places = ["Rome", "Paris", "Oslo", "Lima", "Quito", "Accra"]
    texts = [f"The capital of {p} is well known to many people" for p in places]
    texts += [f"{_prose(i, 12)}\nPosted by {p} {_prose(i, 1)} on 1{i} May in our local news" for i, p in enumerate(places)]
    rows = template_lines.drop_recurring_lines(_frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.lines_dropped for r in rows] == [0] * 7 + [1] * 5


def test_rows_of_number_tables_stay(spark):
    tables = ["\n".join(f"{i}.{k} {i * k} | {k} 7{i}" for k in range(1, 5)) for i in range(8)]
    rows = template_lines.drop_recurring_lines(_frame(spark, tables)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == tables


def test_benchmark_items_are_found_inside_long_texts(spark):
    items = [_prose(50, 30), _prose(51, 12), None, ""]
    texts = [f"{_prose(1, 3000)} {items[0]} {_prose(2, 500)}", f"{_prose(3, 40)} {items[1].upper()}", _prose(4, 300), *ODD]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.contained_items(_frame(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.containment) for r in found} == {(0, 0, 1.0), (1, 1, 1.0)}
    assert decontaminate.drop_contaminated(_frame(spark, texts), benchmark).count() == len(texts) - 2


def test_short_benchmark_items_are_found_inside_long_texts(spark):
    items = ["Answer is\nblue whales", "blue whale songs", "word", _prose(50, 9)]
    texts = [f"{_prose(1, 900)} the answer IS blue whales {_prose(2, 50)}", "blue whale song", "blue whale songs", f"a {items[3]}"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.contained_items(_frame(spark, texts + ODD), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (2, 1), (3, 3)}


def test_passage_in_the_middle_of_other_text_is_found(spark):
    passage = _prose(70, 60)
    texts = [f"{_prose(i, 80)} {passage} {_prose(20 + i, 90)}" for i in range(3)] + [_prose(9, 200), *ODD]
    rows = passages.repeated_passages(_frame(spark, texts)).collect()
    assert {r.doc_id for r in rows} == {0, 1, 2}
    assert len({r.cluster for r in rows}) == 1 and [r.doc_id for r in rows if r.keep] == [0]


def test_passages_are_found_whole_from_the_least_length_on(spark):
    texts, expected = [], set()
    for i in range(30):
        passage = _prose(200 + i, 30 + i).split()
        changed = [*passage[:29], "changed", *passage[30:]] if i == 29 else passage
        for own in (passage, changed):
            expected.add((len(texts), 50, 80 + i))
            texts.append(" ".join([_prose(1000 + len(texts), 50), *own, _prose(2000 + len(texts), 50)]))
    rows = passages.repeated_passages(_frame(spark, texts)).collect()
    assert {(r.doc_id, r.first_word, r.last_word) for r in rows} == expected


def test_words_beside_an_anchor_are_compared_with_every_other_text(spark):
    # Texts may have an anchor several times; only what another text has beside it counts.
    draw = random.Random(3)
    rows = []
    for edge in range(100, 500):
        words = "".join(draw.choice("ab") * passages.CODE_BYTES for _ in range(draw.randint(1, passages.WINDOW)))
        rows.append((draw.randint(1, 2), draw.choice([-1, 1]), draw.choice([1, 1, 1, 1, 2, 3]), edge, words.encode()))

    def common(one, two):
        return len(os.path.commonprefix([one, two])) // passages.CODE_BYTES

    expected = set()
    for anchor, side, doc, edge, words in rows:
        reach = max(common(words, other[4]) for other in rows if other[:2] == (anchor, side) and other[2] != doc)
        if reach:
            expected.add((doc, edge - reach, edge) if side < 0 else (doc, edge, edge + reach))
    given = spark.createDataFrame(rows, "anchor long, side int, doc long, edge int, words binary")
    found = [tuple(row) for row in passages.shared_surroundings(given).collect()]
    assert len(found) <= len(rows) and set(found) == expected


def test_edited_copies_are_joined_through_their_original(spark):
    original = _prose(71, 80).split()
    copies = [" ".join(original[:k] + [f"edit{k}"] + original[k + 1 :]) for k in range(80)]
    rows = [passages.described(words) for words in hashed_words([" ".join(original), *copies])]
    frame = spark.createDataFrame(
        [(node, *(x.tolist() for x in lists)) for node, *lists in rows],
        "node long, grams array<long>, bands array<long>, parity array<long>",
    )
    joined = connected_components(passages.similar_passages(frame, 80))
    assert joined.count() == 81 and joined.select("component").distinct().count() == 1


def test_languages_are_told_apart(spark):
    texts = [(_prose(i, 60, "abcde"), "aa") for i in range(8)] + [(_prose(i, 60, "vwxyé"), "bb") for i in range(8)]
    prototypes = language_id.learn_prototypes(spark.createDataFrame([*texts, (None, "aa"), ("x", None)], "text string, lang string"))
    asked = [_prose(90, 30, "abcde"), _prose(91, 30, "vwxyé"), None, "", "12 34"]
    rows = _frame(spark, asked).select("doc_id", language_id.identifier(prototypes)("text").alias("r")).orderBy("doc_id").collect()
    assert [r.r.lang for r in rows] == ["aa", "bb", "und", "und", "und"] and rows[2].r.score == 0
    nothing = _frame(spark, asked).select(language_id.identifier({})("text").lang).distinct().collect()
    assert [r[0] for r in nothing] == ["und"]


def test_suffix_tree_beats_word_counts_on_unseen_texts(spark):
    # Words follow each other in set phrases, which word counts can't see.
    phrases = ["red fox ran home", "slow bus came late", "old oak fell down", "wet dog shook dry"]
    texts = [" ".join(random.Random(i).choices(phrases, k=20)) for i in range(40)] + ODD
    rows = suffix_tree.score_texts(_frame(spark, texts), F.col("doc_id") % 4 == 0).collect()
    unseen = [r for r in rows if r.held_out and r.n_tokens > 50 and r.doc_id < 40]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert {r.n_tokens for r in rows if r.doc_id in (40, 41, 42)} == {1} and len(rows) == len(texts)


def test_the_tree_grows_in_little_memory(spark):
    grams = spark.range(200_000, numPartitions=4).select(F.col("id").alias("gram"), F.lit(1000).cast("long").alias("n"))
    tracemalloc.start()
    try:
        tree = suffix_tree.grow_tree(grams)
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()
    assert len(tree.contexts) == suffix_tree.DEPTH


def test_grams_of_long_texts_are_counted_together(spark):
    texts = spark.createDataFrame([("abc def " * 90_000,)] * 3, "text string").coalesce(1)
    grams = suffix_tree._counted(texts).where("not is_word")
    assert grams.count() == grams.select("value").distinct().count()
    assert grams.agg(F.sum("n")).first()[0] == 3 * 8 * 90_000


def test_tree_distributions_sum_to_one():
    data = np.frombuffer(b"abracadabra abraham\n", dtype=np.uint8)
    _, grams = suffix_tree.context_grams(data, np.array([0, len(data)]))
    tree = suffix_tree.SuffixTree(np.full(256, 1 / 256), [], [], [], [])
    for depth in (1, 2):
        keys, counts = np.unique(grams & ((1 << 8 * (depth + 1)) - 1), return_counts=True)
        contexts, at = np.unique(keys >> 8, return_inverse=True)
        for held, new in zip((tree.contexts, tree.totals, tree.symbols, tree.counts), (contexts, np.bincount(at, counts), keys, counts)):
            held.append(new)
    context = int(grams[3]) >> 8 << 8
    assert np.isclose(tree.probabilities(context | np.arange(256)).sum(), 1)


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library_and_decode_exactly(spark, model_file):
    sentencepiece = pytest.importorskip("sentencepiece")
    texts = [_prose(1, 200, "aeinrst.,"), "Two  spaces\n\nand 日本 🙂", "x" * 300, "", " ", "tab\tend "]
    pieces = piece_codec.load_pieces(model_file)
    rows = _frame(spark, [*texts, "own ▁ sign \0", None]).withColumn("ids", piece_codec.encoder(spark, pieces)("text"))
    rows = rows.withColumn("back", piece_codec.decoder(spark, pieces)("ids")).orderBy("doc_id").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert [r.ids for r in rows[: len(texts)]] == library.encode(texts)
    assert all(r.back == r.text for r in rows)


def test_ids_are_passed_on_before_the_next_block_is_read(model_file):
    texts = pd.Series(["a few words " * 50_000, None, "", "another text"])
    found = list(piece_codec.encoded_blocks(piece_codec.load_pieces(model_file), [texts, texts[:0]]))
    assert [len(block) for block, _ in found if len(block)] == [1, 3]
    assert [ids is None for _, block in found for ids in block] == [False, True, False, False]


def test_viterbi_finds_the_best_sum(model_file):
    pieces = piece_codec.load_pieces(model_file, merged=False)

    def best(text):
        if not text:
            return 0.0
        ends = (n for n in range(1, len(text) + 1) if text[:n] in pieces.by_text)
        return max((pieces.scores[pieces.by_text[text[:n]]] + best(text[n:]) for n in ends), default=-np.inf)

    for names, ids in piece_codec.encode_units(pieces, [" hello", " there", " quality"]):
        for name, row in zip(names, ids):
            assert pieces.scores[row].sum() == best(name.replace(" ", piece_codec.SPACE))


def test_quality_learns_the_form_of_junk(spark):
    texts = [_prose(i, 40) if i % 2 else _prose(i, 40).replace(" ", "### ") for i in range(60)] + ODD
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(41, None), (None, 1)], "doc_id long, quality int")
    frame = _frame(spark, texts)
    weights = quality.fit(frame, labels)
    scores = {r.doc_id: r.s for r in frame.select("doc_id", quality.scorer(frame, weights)("text").alias("s")).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(40, 60)) and all(0 <= s <= 1 for s in scores.values())
    assert not quality.fit(frame, labels.limit(0)).any()


def _added(spark, texts):
    rows = personal_data.personal_data(_frame(spark, texts)).collect()
    return {(texts[r.doc_id][s["start"] : s["end"]], s["kind"]) for r in rows for s in r.added}


def test_ordinary_numbers_after_a_shared_context_are_left_alone(spark):
    texts = [f"we saw server at 10.0.0.{i} today" for i in range(5)] + [f"we kept server at {20 + i}C today" for i in range(10)]
    assert _added(spark, texts) == set()


def test_found_identifiers_lead_to_further_patterns(spark):
    texts = [f"please mail user{i}@example.org now" for i in range(40)]
    # The first context is learned from addresses, the second only from what the first one found.
    texts += [f"please mail user{i}-at-home now" for i in range(5)]
    texts += [f"old login user{i}-at-home here" for i in range(5)] + ["old login user77-at-work here"]
    assert _added(spark, texts) == {*((f"user{i}-at-home", "email") for i in range(5)), ("user77-at-work", "email")}


def test_personal_data_by_form_and_by_context(spark):
    # Invented identifiers; the last line's number has no known form.
    texts = [f"{_prose(i, 5)} badge number 10.0.0.{i} {_prose(i + 50, 4)}" for i in range(8)]
    texts += ["call +1 (555) 010-0199 or a.b@mail.example.org", "see badge number QX-77-81 there", "in 1999 we met", *ODD]
    rows = {r.doc_id: r for r in personal_data.personal_data(_frame(spark, texts)).collect()}
    assert [(s.kind, s.start) for s in rows[8].known] == [("email", 26), ("phone", 5)]
    assert [(s.kind, texts[9][s.start : s.end]) for s in rows[9].added] == [("ip", "QX-77-81")]
    assert not rows[10].added and not rows[11].known and len(rows) == len(texts)


def test_nearest_vectors_match_brute_force(spark):
    matrix = np.random.default_rng(5).standard_normal((300, 24)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [None] * 24), (905, [1.0, 2.0]), (None, rows[0][1])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest(frame, F.col("vec_id") % 5 == 0).collect()
    unit = matrix.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for r in found:
        cosine = unit @ unit[r.query_id]
        cosine[r.query_id] = -2
        hits += r.vec_id in np.argsort(-cosine)[:5]
        assert np.isclose(r.score, cosine[r.vec_id])
    assert len(found) == 300 and hits >= 0.99 * len(found)


def test_repeated_vectors_leave_room_for_other_neighbours(spark):
    matrix = np.random.default_rng(6).standard_normal((9, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(matrix) for _ in range(12)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = vector_search.nearest(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    cosine = matrix @ matrix[0] / np.linalg.norm(matrix, axis=1)
    assert [r.vec_id for r in found] == [i for i in np.argsort(-cosine).tolist() if i][:5]


def test_empty_tables(spark, model_file):
    none = _frame(spark, ["x"]).limit(0)
    benchmark = none.select(F.col("doc_id").alias("item_id"), "text")
    vectors = none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))
    for result in (
        parity_join.near_duplicate_components(none),
        template_lines.drop_recurring_lines(none),
        decontaminate.contained_items(none, benchmark),
        passages.repeated_passages(none),
        personal_data.personal_data(none),
        suffix_tree.score_texts(none, F.lit(False)),
        vector_search.nearest(vectors, F.lit(True)),
    ):
        assert result.count() == 0
