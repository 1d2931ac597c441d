"""The training-data operators on small tables with odd rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from campaignlens.llm import (bpe, chat, decontamination, fingerprints, langid, language_model, length_report,
                              near_duplicates, sharding, token_files)
from campaignlens.llm.texts import tokenizer_json

tokenizers = pytest.importorskip("tokenizers")
SCHEMA = "doc_id bigint, text string, lang string, token_ids string, component string"


def sentence(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(["the", "of", "river"]) + str(draw.randrange(500)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(4)
    base = sentence(draw, 120)
    near = [re.sub(r"\S+$", f"end{k}", base) for k in range(40)]
    chain = [" ".join(base.split()[k * 8:] + sentence(random.Random(9), 60).split()[:k * 8]) for k in range(6)]
    odd = [None, "", " \n\t", "one", "one", "Two words", "x" * 30_000, "É été <|endoftext|> it's 42!!",
           "\x85 \xa0", sentence(draw, 9_000)]
    return odd + near + chain + [base, base] + [sentence(draw, draw.randrange(1, 90)) for _ in range(60)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "clash", "clash") for i, t in enumerate(texts)],
                                 SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_library(documents, nothing, texts):
    library = tokenizers.Tokenizer.from_str(tokenizer_json())
    for row in bpe.encode_and_decode(documents, tokenizer_json()).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(nothing, tokenizer_json()).count() == 0


def test_length_report_counts_every_limit(documents, nothing, texts):
    library = tokenizers.Tokenizer.from_str(tokenizer_json())
    sizes = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    rows = length_report.context_limits(length_report.length_histogram(documents, tokenizer_json())).collect()
    assert {r.n_tokens for r in rows} == set(sizes)
    for r in rows:
        assert r.truncated_tokens == sum(min(s, r.n_tokens) for s in sizes)
        assert r.docs_within == sum(s <= r.n_tokens for s in sizes)
    assert length_report.context_limits(length_report.length_histogram(nothing, tokenizer_json())).count() == 0


def test_token_files_give_back_every_document(documents, nothing, texts, tmp_path):
    library = tokenizers.Tokenizer.from_str(tokenizer_json())
    folder = str(tmp_path / "ids")
    repeated = documents.unionByName(documents.where("doc_id = 7"))
    manifest = token_files.write_token_files(repeated, tokenizer_json(), folder, end_id=2)
    shards = manifest.collect()
    for key in (3, 7, 9, len(texts) - 1):
        shard = next(s for s in shards if s.first_key <= key <= s.last_key)
        ids = token_files.ShardReader(folder, shard.shard, shard.id_bytes).get(key).tolist()
        want = [*library.encode(texts[key] or "", add_special_tokens=False).ids, 2]
        assert ids == (want * 2 if key == 7 else want)
    assert token_files.ShardReader(folder, shards[0].shard, shards[0].id_bytes).get(10**9) is None
    assert token_files.stored_documents(manifest, folder).count() == len(texts)
    empty = token_files.write_token_files(nothing, tokenizer_json(), str(tmp_path / "none"), end_id=2)
    assert token_files.stored_documents(empty, str(tmp_path / "none")).count() == 0


def components_by_force(texts: list[str | None]) -> dict[int, int]:
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = root(i), root(j)
                parent[max(x, y)] = min(x, y)
    return {i: root(i) for i in range(len(sets))}


@pytest.mark.parametrize("large", [2, 16])
def test_near_duplicates_equal_brute_force(documents, nothing, texts, large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LARGE_BUCKET", large)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(documents).collect()}
    assert found == components_by_force(texts)
    if large == 2:
        assert near_duplicates.near_duplicate_components(nothing).count() == 0


def test_near_duplicates_are_linked_across_the_end_of_a_size_band(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LARGE_BUCKET", 2)
    draw, copies = random.Random(8), []
    for _ in range(40):
        base = sentence(draw, 129).split()
        for _ in range(8):  # 100 to 125 shingles, with one or two words changed
            words = base[:draw.randrange(104, 130)]
            for _ in range(draw.randrange(1, 3)):
                words[draw.randrange(len(words))] = f"new{draw.random()}"
            copies.append(" ".join(words))
    draw.shuffle(copies)
    table = spark.createDataFrame(list(enumerate(copies)), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(table).collect()}
    assert found == components_by_force(copies)


def test_signatures_avoid_a_passage_that_a_few_documents_quote(spark):
    draw = random.Random(3)
    passage = sentence(draw, 60)
    quoting = [(i, f"{sentence(draw, 60)} {passage} {sentence(draw, 60)}") for i in range(9)]
    found = near_duplicates._summaries(spark.createDataFrame(quoting, "id bigint, text string"))
    shared = found.select(F.explode("signatures").alias("s")).groupBy("s").count().where("count > 2")
    assert shared.count() == 0


def test_fingerprints_estimate_likeness(spark):
    draw = random.Random(1)
    pairs = []
    for share in (0, 50, 100, 150, 200):
        words = sentence(draw, 200).split()
        pairs.append((share, " ".join(words), " ".join(words[:share] + sentence(draw, 200 - share).split())))
    pairs += [(-1, None, ""), (-2, "", "word"), (-3, "A  b", "a b")]
    rows = spark.createDataFrame(pairs, "share int, a string, b string").select(
        "share", fingerprints.likeness(fingerprints.fingerprint(F.col("a")),
                                       fingerprints.fingerprint(F.col("b"))).alias("near")).collect()
    near = {r.share: r.near for r in rows}
    assert (near[-1], near[-2], near[-3], near[200]) == (1, 0, 1, 1)
    for share in (0, 50, 100, 150):
        shared = max(0, share - 4)
        assert abs(near[share] - shared / (2 * 196 - shared)) < 0.12


def test_shards_are_even_and_keep_equal_texts_together(documents, nothing, texts):
    rows = sharding.assign_shards(documents, shards=4).collect()
    sizes = [sum(r.shard == s for r in rows) for s in range(4)]
    assert sum(sizes) == len(texts) and max(sizes) - min(sizes) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(sizes[s])) for s in range(4))
    shard = {r.doc_id: r.shard for r in rows}
    assert shard[3] == shard[4]
    assert sharding.assign_shards(nothing).count() == 0


@pytest.mark.parametrize("hot", [0, 1_600])
def test_equal_texts_meet_although_all_shards_are_full(spark, hot):
    pairs = (4_800 - hot) // 2
    rows = [(k, f"text {k % pairs}" if k < 2 * pairs else "the same") for k in range(2 * pairs + hot)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sharding.assign_shards(table, shards=16).select("doc_id", "shard").collect()
    shard = {r.doc_id: r.shard for r in found}
    assert {sum(s == k for s in shard.values()) for k in range(16)} == {300}
    assert sum(shard[k] != shard[k + pairs] for k in range(pairs)) <= 15
    assert len({shard[k] for k in range(2 * pairs, len(rows))}) == (6 if hot else 0)


def test_repeated_rows_and_groups_of_all_sizes_stay_together(spark):
    rows = [(group, f"text {group}") for group in range(3_000) for _ in range(1 + group % 4)] + [(9_999, None)] * 50
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=4).collect()
    sizes = [sum(r.shard == s for r in found) for s in range(4)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert len({(r.doc_id, r.shard) for r in found if r.doc_id < 9_999}) == 3_000


def test_chat_format_is_reversible_and_masks_assistant_texts(spark):
    turns = [("user", "<|end|> <\\|text|>"), ("assistant", " <|turn|>é\n"), (None, None), ("assistant", ""),
             ("assistant", "x<")]
    table = spark.createDataFrame([(1, k, r, t) for k, (r, t) in enumerate(turns)] + [(2, None, "user", "a")],
                                  "conv_id bigint, turn bigint, role string, text string")
    definition = tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    row = chat.format_conversations(table, definition).where("conversation = 1").first()
    assert chat.read_turns(row.formatted) == [(r or "", t or "") for r, t in turns]
    assert chat.masked_text(row.formatted, row.starts, row.ends, np.array(row.loss_mask)) == " <|turn|>é\nx<"
    assert chat.conversation_digests(table.limit(0), definition).count() == 0


def test_conversation_digests_cover_all_turns_in_order(spark):
    # Turns made up for this test; the first conversation spans several parts.
    said = {1: 3_500, 2: 3, None: 2}
    rows = [(c, k, ("user", "assistant")[k % 2], f"<|end|> turn {k}") for c, n in said.items() for k in range(n)]
    table = spark.createDataFrame([(*r, "clash") for r in rows],
                                  "conv_id bigint, turn bigint, role string, text string, split string")
    definition = tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.conversation: r for r in chat.conversation_digests(table.repartition(5), definition).collect()}
    assert len(found) == 3
    for c, n in said.items():
        own = [r for r in rows if r[0] == c]
        loss = "".join(t for _, _, role, t in own if role == "assistant")
        assert (found[c].n_turns, found[c].loss_chars) == (n, len(loss))
        assert found[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for *_, r, t in own).encode()).hexdigest()
        assert found[c].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_benchmark_items_are_found_after_edits(spark, documents, nothing):
    draw = random.Random(2)
    items = [sentence(draw, n) for n in (15, 30, 60)] + [None, "", "one"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    leaks = []
    for k in range(3):
        words = items[k].upper().split()
        words[5] = "changed"
        leaks.append((1000 + k, " ".join([sentence(draw, 50), *words, sentence(draw, 50)])))
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(leaks, "doc_id bigint, text string"))
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_items(docs, benchmark).collect()}
    assert found == {(1000, 0): 1, (1001, 1): 1, (1002, 2): 1, (3, 5): 0, (4, 5): 0}
    assert decontamination.find_items(nothing, benchmark).count() == 0


def test_benchmark_items_are_found_wherever_the_edits_lie(spark):
    draw = random.Random(5)
    items = [sentence(draw, n).split() for n in range(12, 61, 4) for _ in range(4)]
    docs, want = [], {}
    for i, words in enumerate(items):
        n, most = len(words), decontamination.allowed_edits(len(words))
        for k, at in enumerate((0, (n - most) // 2, n - most)):
            changed = words[:at] + [f"new{j}" for j in range(most)] + words[at + most:]
            docs.append((10 * i + k, " ".join(sentence(draw, 20).split() + changed + sentence(draw, 20).split())))
            want[10 * i + k, i] = most
        docs.append((10 * i + 3, " ".join(words[most:]) + " " + sentence(draw, 20)))  # begins inside the item
        want[10 * i + 3, i] = most
        docs.append((10 * i + 4, " ".join(["unlike"] * 9 + words[most + 1:])))  # one edit too many
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    assert {(r.doc_id, r.item_id): r.edits for r in decontamination.find_items(table, benchmark).collect()} == want


def least_edits(item: list[str], text: list[str]) -> int:
    """Plain table of the edits that make ``item`` part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        before, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(before[j - 1] + (word != other), before[j] + 1, row[-1] + 1))
    return min(row)


def test_benchmark_search_equals_a_plain_comparison(spark):
    draw = random.Random(11)
    items = [sentence(draw, n).split() for n in [*range(1, 12)] * 4 + [16, 23, 31, 40] * 6] + [list("早上好世界和平"), ["hello", "world"]]
    docs = [[w for item in draw.sample(items, 2) for w in sentence(draw, 8).split() + item] for _ in range(40)]
    for item in items:
        for _ in range(3):
            words = list(item)
            for _ in range(draw.randrange(len(item) // 4 + 2)):
                at = draw.randrange(len(words) + 1)
                words[at:at + draw.randrange(2)] = draw.choice([[], ["added"]])
            docs.append(sentence(draw, 12).split() + words + sentence(draw, 12).split())
    texts = ["".join(d[:12]) + "".join(d[12:]) if "早" in d else " ".join(d) for d in docs]
    docs = [re.findall(r"[a-z0-9]+|[^a-z0-9\s]", t) for t in texts]
    want = {(d, i): e for d, words in enumerate(docs) for i, item in enumerate(items)
            if (e := least_edits(item, words)) <= len(item) // 4}
    benchmark = spark.createDataFrame([(i, ("" if "早" in w else " ").join(w)) for i, w in enumerate(items)],
                                      "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_items(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), benchmark).collect()}
    assert found.items() <= want.items()
    assert len(found) >= 0.98 * len(want)
    assert {k for k, edits in want.items() if not edits} <= found.keys()


def test_languages_are_told_apart(spark, documents, nothing):
    draw = random.Random(3)
    words = {"aa": ["kato", "mika", "tuli"], "bb": ["schwer", "dicht", "macht"]}
    rows = [(i, " ".join(draw.choices(words[lang], k=12)), lang) for i, lang in enumerate(["aa", "bb"] * 50)]
    model = langid.train(spark.createDataFrame(rows[:60], "doc_id bigint, text string, lang string"))
    tested = spark.createDataFrame([*rows[60:], (-1, None, None), (-2, "42 !", None)],
                                   "doc_id bigint, text string, lang string")
    for r in langid.identify(tested, model).join(tested, "doc_id").collect():
        assert r.lang_pred == (r.lang or "und")
    assert langid.identify(documents, langid.train(nothing)).where("lang_pred != 'und'").count() == 0


def test_documents_without_any_label_stay_if_they_have_letters(spark):
    table = spark.createDataFrame([(1, "A clean text", None), (2, "42 !", None), (3, None, None), (4, "é", None)],
                                  "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, table, "").collect()} == {1, 4}


def test_scores_follow_counts_and_sum_to_one(documents, nothing):
    counts = language_model.word_counts(documents)
    scorer = language_model.fit(documents, counts)
    rows = {r.doc_id: r for r in language_model.score(documents, scorer, counts).collect()}
    assert rows[0].n_tokens == rows[1].n_tokens == 1 and rows[3].score == rows[4].score
    total = scorer.tokens + 0.1 * (scorer.words + 1)
    known = {r.word: r.n for r in counts.collect()}
    want = np.log10((known["one"] + 0.1) / total) + np.log10((scorer.ends + 0.1) / total)
    assert abs(rows[3].base_score - want) < 1e-9
    every = np.arange(language_model.CLASSES)
    texts = np.array([0])
    chance = [np.exp(scorer.model.log_probabilities(np.array([5, 9, c]), texts)[2]) for c in every]
    assert abs(sum(chance) - 1) < 1e-3
    assert language_model.score(nothing, scorer, counts).count() == 0


def test_a_training_pass_takes_the_plain_gradient():
    classes, texts = np.array([5, 9, 5, 9, 3, 0, 5, 0]), np.array([0, 6])
    model = language_model.LogBilinear(np.arange(language_model.CLASSES)[::-1] ** 4.0)
    names, noise_rows = language_model.WEIGHTS, language_model.NOISE
    old = {n: getattr(model, n).astype(float) for n in names}
    step = {n: np.zeros_like(x) for n, x in old.items()}
    model.train(classes, texts, seed=4)
    draw = np.random.default_rng(4)
    draw.permutation(len(classes))
    noise = draw.choice(language_model.CLASSES, noise_rows, p=model.noise_share)
    assert len(set(noise)) < len(noise)
    for a, b, w in zip(*language_model.contexts(classes, texts), classes):
        before, earlier, pull = old["context"][b], old["context"][a], 0
        guess = before @ old["near"] + earlier @ old["far"]
        for n, right in [(w, 1), *((n, 0) for n in noise)]:
            score = guess @ old["target"][n] + old["bias"][n] - np.log(noise_rows * model.noise_share[n])
            error = right - 1 / (1 + np.exp(-score))
            step["target"][n] += error * guess
            step["bias"][n] += error
            pull = pull + error * old["target"][n]
        step["context"][b] += old["near"] @ pull
        step["context"][a] += old["far"] @ pull
        step["near"] += np.outer(before, pull)
        step["far"] += np.outer(earlier, pull)
    for n in names:
        mean = step[n] / len(classes)
        assert np.allclose(getattr(model, n), old[n] + 0.05 * mean / np.sqrt(0.01 + mean ** 2), atol=1e-5)


def test_words_with_the_same_ending_are_classed_together(monkeypatch):
    words = ["", "a", "ab", *(f"{k}日本語" for k in range(1_000)), "the"]
    want = [language_model.ending_class(w) for w in words[:-1]] + [1]
    plain, asked = language_model.ending_class, []
    monkeypatch.setattr(language_model, "ending_class", lambda w: asked.append(w) or plain(w))
    scorer = language_model.Scorer(None, pa.array(["the"]), None, None, 0, 0, 0, None, None)
    assert scorer.classes(pa.array(words)).tolist() == want
    assert len(asked) == 4


def test_the_network_learns_from_texts_behind_a_very_long_one(spark):
    long = " ".join(f"filler{k % 7}" for k in range(2_000_100))
    rows = [(0, long)] + [(k, "left right " * 20) for k in range(1, 3_000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    scorer = language_model.fit(documents, language_model.word_counts(documents))
    left, right = scorer.classes(pa.array(["left", "right"]))
    chance = scorer.model.log_probabilities(np.array([right, left, right, left, left]), np.array([0]))
    assert chance[2] > np.log(0.5) and chance[2] > chance[4] + 2
