"""Corpus operators against brute-force versions, round trips and held-out accuracy.

All texts are made up for the tests, personal data included.
"""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import (embedding_neighbours, language_id, ngram_join, personal_data, quality_rules,
                           sentencepiece_codec, source_mix, token_trees, tool_calls, weak_labels)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DDL = "doc_id long, text string, lang string, source string, n_chars long, shingle long, row string"


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeéi", k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated lines, odd and very long texts; two columns clash with working names."""
    texts = [None, "", " \t\n", "one", "One", "two words", "a b c d e", "a b c d e"]
    base = _words(1, 90)
    for i in range(25):
        near = list(base)
        for k in range(i % 6):
            near[(7 * i + 17 * k) % 90] = f"w{i}x{k}"
        texts.append(" ".join(near))
    texts += [" ".join(_words(i, 60)) + "\nsame line here\nsame line here\n#### |" for i in range(100, 108)]
    texts += ["spam " * 400, " ".join(_words(7, 30_000)), "Mail a.b@c.org, 10.0.0.1 or +1 (212) 555-0100."]
    return spark.createDataFrame([(i, t, "en", [None, "s1", "s2"][i % 3], 1, 5, "x") for i, t in enumerate(texts)], DDL)


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _linked(docs):
    """Set size and component of every document, from all pairs."""
    sets = {r["doc_id"]: _shingles(r["text"]) for r in docs.collect()}
    root = {d: d for d in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(s), root[d]) for d, s in sets.items()}


def test_similar_documents_match_all_pairs(docs):
    wanted = _linked(docs)
    assert {r[0]: (r[1], r[2]) for r in ngram_join.similar_documents(docs).collect()} == wanted
    kept = ngram_join.representatives(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {root for _, root in wanted.values()}


@pytest.mark.parametrize("frequent", [ngram_join.FREQUENT_SHINGLES, 40])
def test_pages_of_one_template_match_all_pairs(spark, monkeypatch, frequent):
    """Tails of many lengths: some pages link, some only share the template, some share a second passage too."""
    monkeypatch.setattr(ngram_join, "FREQUENT_SHINGLES", frequent)
    template, passages = _words(1, 80), [_words(50 + i, 14) for i in range(4)]
    pages = [template + (passages[i % 4] if i % 3 == 0 else []) + _words(1000 + i, i % 41) for i in range(240)]
    docs = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(pages)], "doc_id long, text string")
    wanted = _linked(docs)
    assert 20 < len({root for _, root in wanted.values()}) < 220
    assert {r[0]: (r[1], r[2]) for r in ngram_join.similar_documents(docs).collect()} == wanted


def test_quality_measures_match_python(docs):
    def measures(text):
        text, lines = text or "", [line for line in (text or "").split("\n") if WORD.search(line)]
        words, places = WORD.findall(text), {}
        for i in range(len(words) - 2):
            places.setdefault(tuple(words[i:i + 3]), []).append(i)
        repeated = {p + k for found in places.values() if len(found) > 1 for p in found for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(repeated))

    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = quality_rules.judged_documents(docs).collect()
    assert {r["doc_id"]: tuple(r[1:6]) for r in rows} == {d: measures(t) for d, t in texts.items()}
    kept = quality_rules.accepted_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in rows if r["kept"]}
    failed = {r["rule"]: r["n_failed"] for r in quality_rules.ablation(quality_rules.rule_ledger(docs), "web-1").collect()}
    assert failed["few_words"] == sum(len(WORD.findall(t or "")) < 50 for t in texts.values())


def test_repeated_lines_count_by_their_text(spark):
    """A short line said twice is a third of three lines; repeats that hold much of the text still fail it."""
    line = " ".join(_words(1, 12))
    texts = [f"{line}\n{' '.join(_words(3, 90))}\n{line}", f"{line}\n" * 4 + " ".join(_words(4, 60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality_rules.judged_documents(docs).collect()} == {
        0: (False, True), 1: (False, False)}
    assert [r["doc_id"] for r in quality_rules.accepted_documents(docs).collect()] == [0]


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, " ".join(["w"] * (i % 90)), ["a", "b", None][min(2, i % 7)]) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mix.mixed_documents(docs)
    got = mix.join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert len(got) == 6000 and (got["taken"] <= 2 * got["size"]).all() and (got["taken"] >= 0).all()
    by = got.groupby("source", dropna=False).agg({"size": "sum", "target": "max", "taken": "sum"})
    assert (abs(by["taken"] - by["target"]) <= 90).all()
    assert abs(by["target"].sum() - 1.5 * by["size"].sum()) < 1
    assert sorted(mix.collect()) == sorted(source_mix.mixed_documents(docs.repartition(7)).collect())
    repeated = source_mix.repeated_documents(docs)
    assert repeated.columns == docs.columns and repeated.count() == got["taken"].where(got["size"] > 0, 0).div(
        got["size"].clip(lower=1)).sum()


def test_patterns_of_personal_data():
    text = "x@y@a.b-c.de_z@q.io 1.2.3.4.5.6.7.8 300.1.1.1 4111 1111-1111 1111 4111111111111112 +44 20 7946 0958."
    found = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.pattern_spans(text)]
    assert found == [("email", "y@a.b-c.de"), ("email", "_z@q.io"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
                     ("phone", "+44 20 7946 0958")]
    assert personal_data.pattern_spans("card 4111 1111-1111 1111!") == [(2, 5, 24)]
    assert personal_data.pattern_spans("9" * 200_000) == [] == personal_data.pattern_spans(None)


def test_similar_mention_gets_the_same_label(spark):
    """The second number lacks its plus sign; many clear phone numbers teach the shape."""
    rows = [(i, f"call +1 (212) 555-01{i:02d} now") for i in range(30)] + [(99, "call +12125550100 or 12125550100"), (100, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    assert got[99] == "phone:5:17,phone:21:32" and got[100] == ""
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == "call <phone> now" and masked[100] is None


@pytest.mark.parametrize("again", ["12125550100", "(212) 555-0100", "212 555 0100", "212.555.0100", "555-0100", "0012125550100"])
def test_every_repeat_of_a_sure_mention_is_found(again):
    """Invented numbers: no pattern takes the repeats, and nothing is known of their shapes."""
    for text in (f"call +12125550100, then {', '.join([again] * 5)} or 7654321", f"{again} and {again} for +1 (212) 555-0100"):
        _, spans = personal_data.personal_spans(text, {})
        masked = personal_data.masked(text, spans)
        assert masked == text.replace("+12125550100", "<phone>").replace("+1 (212) 555-0100", "<phone>").replace(again, "<phone>")
    shape = {personal_data._shape(again): np.log([0.9999, 1e-9, 1e-9, 1e-4, 1e-9]).tolist()}
    assert len(personal_data.personal_spans(f"+12125550100 or {again}; {again}", shape)[1]) == 3


def test_shapes_are_sent_or_joined_alike(spark, monkeypatch):
    """Invented cards; the last one is glued to other digits, so only its shape and checksum tell what it is."""
    rows = [(i, f"card 4111111111111111, {i}", 1) for i in range(12)] + [(None, "pay 4111111111111111 43 now", 2)] * 2 + [(50, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_shapes int")
    sent = [sorted(map(str, f(docs).collect())) for f in (personal_data.find_personal_data, personal_data.mask_personal_data)]
    assert sum("card:4:20" in row for row in sent[0]) == 2 and sum("pay <card> 43 now" in row for row in sent[1]) == 2
    monkeypatch.setattr(personal_data, "SENT_SHAPES", 0)
    joined = personal_data.mask_personal_data(docs)
    assert joined.columns == docs.columns
    assert sent == [sorted(map(str, f.collect())) for f in (personal_data.find_personal_data(docs), joined)]


def test_long_words_are_not_remembered():
    """Invented text without spaces: it is encoded right and leaves the memory of words as it was."""
    folder, text = os.environ["TOKENIZER_DIR"], "ab1c" * 5000
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        codec = sentencepiece_codec.Codec(file.read())
    for _ in range(2):
        ids = np.frombuffer(codec.encode([f"a {text}", text])[0], np.int32).tolist()
        assert ids == codec.original.encode(f"a {text}") and set(codec.words) == {" a"}
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        counter = token_trees.Counter(file.read())
    assert token_trees.TokenTree.of(text, counter).total == len(counter.encode(text)) and not counter


def test_languages_of_held_out_texts(spark):
    alphabets = {"x": "aeioulmn", "y": "krtzgdu", "z": "éàçoisv"}
    rng, rows = random.Random(4), []
    for i in range(300):
        lang = "xyz"[i % 3]
        rows.append((i, " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(rng.randint(3, 80))), lang))
    docs = spark.createDataFrame(rows + [(900, None, "x"), (901, "12 ?!", None), (902, "", "y")],
                                 "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs.filter("doc_id % 4 <> 2"))
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs, model).collect()}
    assert all(got[i] == "und" for i in (900, 901, 902))
    assert np.mean([got[i] == lang for i, _, lang in rows if i % 4 == 2]) > 0.97
    none = language_id.learn_languages(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, none).collect()} == {"und"}


def test_token_trees_follow_edits():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        counter = token_trees.Counter(file.read())
    rng, letters = random.Random(2), "ab 's don't 12 \n\t  é—\x85 ."
    for _ in range(1500):
        text = "".join(rng.choices(letters, k=rng.choice([0, 1, 5, 300])))
        tree = token_trees.TokenTree.of(text, counter)
        for _ in range(3):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 2, 20]))
            text, _ = tree.edit(text, start, end, "".join(rng.choices(letters, k=rng.choice([0, 1, 30]))), counter)
            assert tree.total == len(counter.encode(text)) and tree.chars[1] == len(text)


def test_sentencepiece_parity_and_round_trip(docs):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    original = SentencePieceProcessor(model_file=file)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in sentencepiece_codec.encode_documents(docs, file).collect():
        text = texts[row["doc_id"]]
        assert row["ids"] == (None if text is None else original.encode(text))
        assert row["round_trip"] is (None if text is None else True)
    codec = sentencepiece_codec.Codec(open(file, "rb").read())
    for text in ("  two  spaces ", "日本 😀\x00", "<s> </s> <0x41>", "▁a ▁"):
        assert np.frombuffer(codec.encode([text])[0], np.int32).tolist() == original.encode(text)


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 32))
    vectors = np.concatenate([c + 0.12 * rng.normal(size=(n, 32)) for c, n in zip(centres, [1] * 40 + [6] * 19 + [80])])
    vectors = np.concatenate([vectors, vectors[-3:]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 32), (1003, [float("nan")] * 32), (1004, [None] * 32), (1005, [1.0])]
    got = {r[0]: tuple(r[1:]) for r in embedding_neighbours.near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    assert sum(got[i][0] for i in range(len(rows))) >= 0.98 * (close.sum() - len(rows))
    assert all(got[i][0] <= close[i].sum() - 1 for i in range(len(rows)))
    assert all(got[i] == (0, i, True) for i, _ in odd)


@pytest.mark.parametrize("vectors", [10_000, 1_000_000, 10_000_000])
def test_close_vectors_meet_at_every_size_of_table(vectors):
    code = embedding_neighbours.CapCode(64, vectors, 0.9)
    left, right = embedding_neighbours.random_pairs(np.random.default_rng(8), 400, 64, 0.9)
    assert np.allclose((left * right).sum(1), 0.9)
    assert np.mean([bool({*a} & {*b}) for a, b in zip(code.caps(left), code.caps(right))]) >= 0.93


def test_quality_is_learned_from_votes(spark):
    good = [(i, " ".join(_words(i, 120)) + ".", 1) for i in range(300)]
    junk = [(1000 + i, " ".join(w + "%%%" for w in _words(i, 100)), 0) for i in range(60)]
    docs = spark.createDataFrame(good + junk + [(5000, None, 0), (5001, "", 0)], "doc_id long, text string, fine int")
    got = {r["doc_id"]: r["kept"] for r in weak_labels.score_quality(docs).collect()}
    assert np.mean([got[d] == bool(fine) for d, _, fine in docs.collect()]) > 0.97
    assert weak_labels.score_quality(docs.limit(0)).count() == 0


def test_tool_calls_are_ordered_and_checked(spark):
    """Invented calls: a chain out of order, a cycle, bad arguments and a missing result."""
    calls = spark.createDataFrame([
        (1, "c", 0, "f", '{"b":1,"a":"é"}', "b"), (1, "b", 5, "f", '{"a":"x"}', "a"), (1, "a", 9, "f", '{"a":1}', None),
        (1, "a", 9, "f", '{"a":1}', None), (2, "p", 0, "f", '{"a":"x"}', "q"), (2, "q", 1, "f", "{", "p"),
        (3, "z", 0, "g", "{}", "gone")], "conv_id long, call_id string, turn int, name string, arguments string, parent_id string")
    results = spark.createDataFrame([(1, "c", "ok"), (2, "p", "ok")], "conv_id long, call_id string, content string")
    schemas = {"f": {"type": "object", "required": ["a"], "properties": {"a": {"type": "string"}}}}
    got = {(r["conv_id"], r["call_id"]): r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {k: r["depth"] for k, r in got.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (2, "p"): None, (2, "q"): None, (3, "z"): 0}
    assert got[1, "c"]["message"] == '{"arguments":{"a":"é","b":1},"id":"c","name":"f","result":"ok"}'
    assert [got[k]["fault"] for k in ((1, "c"), (1, "b"), (1, "a"), (2, "p"), (3, "z"))] == [
        None, "no result", "$.a: not string", "circular parents", "unknown tool"]


def test_empty_tables(docs):
    none = docs.limit(0)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for result in (ngram_join.similar_documents(none), quality_rules.judged_documents(none), source_mix.mixed_documents(none),
                   personal_data.find_personal_data(none), sentencepiece_codec.encode_documents(none, file),
                   token_trees.count_tokens(none, ranks),
                   embedding_neighbours.near_vectors(none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding")))):
        assert result.count() == 0


def test_noisy_labeller_gets_a_low_accuracy():
    """Votes drawn from known accuracies: the third labeller rejects a third of the good documents."""
    rng = np.random.default_rng(6)
    good = rng.random(20_000) < 0.8
    false_alarms, missed = np.array([0.01, 0.02, 0.33, 0.01]), np.array([0.1, 0.2, 0.3, 0.15])
    wrong = rng.random((len(good), 4)) < np.where(good[:, None], false_alarms, missed)
    patterns, counts = np.unique(np.where(wrong == good[:, None], -1, 1), axis=0, return_counts=True)
    found, shares = weak_labels.estimate_accuracies(patterns, counts)
    assert np.allclose(shares[1, :, 0], false_alarms, atol=0.02) and np.allclose(shares[0, :, 2], missed, atol=0.03)
    alone = (patterns == [1, 1, -1, 1]).all(1)
    assert found[alone] > 0.95 and found[(patterns == -1).sum(1) >= 3].max() < 0.05


def test_sample_of_distinct_texts_per_group(spark):
    from churnlens.llm.ngrams import sampled_texts

    rows = [("a", "copy")] * 50 + [("a", f"t{i}") for i in range(30)] + [("b", f"t{i}") for i in range(3)] + [(None, "x"), ("c", "")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = [tuple(r) for r in sampled_texts(docs, 10, 100, "lang").collect()]
    assert len(set(got)) == len(got) == 13 and {g for g, _ in got} == {"a", "b"} and set(got) <= set(rows)
    assert sorted(got) == sorted(tuple(r) for r in sampled_texts(docs.repartition(5), 10, 100, "lang").collect())


def test_long_unbroken_text_is_read_once():
    """Invented text without a space: letters, digits and an address at its end."""
    import time

    run = "ab1c" * 250_000
    start = time.monotonic()
    _, spans = personal_data.personal_spans(f"{run}@x.org {run}", {})
    assert time.monotonic() - start < 10 and [s[0] for s in spans] == [0]


def test_numbers_that_fail_the_checksum_are_no_cards():
    """Invented numbers: the corpus says that tokens of this shape are always cards."""
    shape = {"16": np.log([0.009, 0.0003, 0.0003, 0.99, 0.0004]).tolist()}
    for other in ("", " and 7654321"):
        assert personal_data.personal_spans(f"id 4111111111111112{other}", shape)[1] == []
    text = "x4111111111111111 4 and 4111111111111111x"
    assert {text[a:b] for _, a, b in personal_data.personal_spans(text, shape)[1]} == {"4111111111111111"}


def test_odd_calls_and_lone_results(spark):
    """Invented calls with half an emoji and very deep nesting, and a result that nobody asked for."""
    ddl = "conv_id long, call_id string, turn int, name string, arguments string, parent_id string"
    calls = spark.createDataFrame([(1, "half", 0, "f", '{"a":"\\ud83d"}', None), (1, "deep", 1, "f", "[" * 100_000, None)], ddl)
    results = spark.createDataFrame([(1, "half", "ok"), (1, "deep", "ok"), (2, "lone", "ok"), (None, "x", "y")],
                                    "conv_id long, call_id string, content string")
    got = {r["call_id"]: r["fault"] for r in tool_calls.link_tool_calls(calls, results, {"f": {"type": "object"}}).collect()}
    assert got == {"half": "arguments are not JSON", "deep": "arguments are not JSON", "lone": "no call"}


def test_stages_neither_multiply_nor_lose_odd_ids(spark):
    rows = [(7, " ".join(_words(1, 80)))] * 3 + [(None, " ".join(_words(2, 80))), (8, " ".join(_words(3, 80)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("a"))
    kept = ngram_join.representatives(docs)
    assert sorted(map(str, (r["doc_id"] for r in kept.collect()))) == ["7", "7", "7", "8", "None"]
    counts = {r[0]: r[1] for r in source_mix.repeated_documents(docs).groupBy("doc_id").count().collect()}
    assert counts[7] in (3, 6) and set(counts.values()) <= {1, 2, 3, 6} and sum(counts.values()) >= 5
