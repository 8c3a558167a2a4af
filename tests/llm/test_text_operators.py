"""Text operators against brute force and exact round trips, on rows built here.

All texts, credentials, chat turns and damaged records in this file are made up for the tests.
"""

import hashlib
import json
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlake.llm import chat_layouts as chats
from reviewlake.llm import decontamination, mixing, near_duplicates, secrets, sharding, toxicity, url_rules
from reviewlake.llm import piecewise_hashing as hashing
from reviewlake.llm import token_records as records
from reviewlake.llm.checksums import crc32c
from reviewlake.llm.components import connected_components
from reviewlake.llm.tables import Workspace
from reviewlake.llm.tokens import WordwiseTokenizer
from reviewlake.llm.words import word_hashes

BASE = " ".join(f"word{i}" for i in range(60))
NEAR = BASE.replace("word59", "other")
TEXTS = [BASE, BASE, NEAR, None, None, "", "", "...", "a b", "A b!", "quite another text of eight plain words here", "x " * 50_000]


@pytest.fixture()
def docs(spark):
    """Copies, a near copy, nulls, empty and very long texts, and a column with a clashing name."""
    rows = [(i, text, "s" if i % 3 else None, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key long").repartition(3)


@pytest.fixture()
def workspace(spark):
    return Workspace(spark, "test")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words_are_told_apart_as_by_a_pattern():
    texts = ["The cat, the CAT! été 42x", None, "", "cat", "a" * 300_000 + " b cat", " the"]
    hashes, bounds = word_hashes(pa.array(texts))
    words = [w for t in texts for w in plain_words(t)]
    assert np.diff(bounds).tolist() == [len(plain_words(t)) for t in texts]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


def test_components(spark, workspace):
    edges = [(1, 2), (2, 3), (3, 4), (10, 11), (5, 5)] + [(100, n) for n in range(101, 140)]
    found = connected_components(workspace, spark.createDataFrame(edges, "src long, dst long")).collect()
    groups = {}
    for node, component in found:
        groups.setdefault(component, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [[1, 2, 3, 4], [10, 11], list(range(100, 140))]
    assert connected_components(workspace, spark.createDataFrame([], "src long, dst long")).count() == 0


def test_near_duplicates(docs, workspace):
    found = {r["key"]: (r["class_key"], r["n_links"]) for r in near_duplicates.similar_documents(workspace, docs, "doc_id").collect()}
    expected = {i: (i, 0) for i in range(len(TEXTS))}
    expected |= {0: (0, 2), 1: (0, 2), 2: (0, 2), 5: (5, 1), 6: (5, 1), 8: (8, 1), 9: (8, 1)}
    assert found == expected
    kept = near_duplicates.distinct_documents(workspace, docs, "doc_id")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5, 7, 8, 10, 11]
    assert kept.columns == docs.columns


def test_null_and_repeated_ids_do_not_make_texts_similar(spark, workspace):
    other = "eight plain words that are in no other text"
    rows = [(None, BASE), (None, NEAR), (None, other), (None, "a b"), (7, "c d"), (7, "e f"), (7, "c d"), (8, NEAR), (7, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = near_duplicates.distinct_documents(workspace, docs, "doc_id").collect()
    expected = [(None, other), (None, "a b"), (7, "c d"), (7, "e f"), (8, NEAR), (7, None), (None, None)]
    assert sorted(map(tuple, kept), key=str) == sorted(expected, key=str)


def test_similar_texts_against_brute_force(spark, workspace):
    draw = np.random.default_rng(5)
    texts = []
    for family in range(80):
        words = [f"f{family}w{i}" for i in draw.integers(0, 500, 120)]
        for edits in (0, 1, 1, 2, 3, 4, 6):
            edited = list(words)
            for at in draw.integers(0, 120, edits):
                edited[at] = f"x{draw.integers(1 << 30)}"
            texts.append(" ".join(edited))
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    links, first = [0] * len(texts), list(range(len(texts)))
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
        low, high = sorted((first[i], first[j]))
        first = [low if f == high else f for f in first]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.similar_documents(workspace, docs, "doc_id").toPandas().sort_values("key")
    assert len(pairs) > 300 and found.n_links.sum() >= 0.99 * sum(links) and (found.n_links <= links).all()
    assert (found.class_key == first).mean() > 0.99


def test_large_group_of_near_copies_is_counted_in_blocks(spark, workspace):
    rows = [(i, BASE + f" end{i}") for i in range(450)]
    found = near_duplicates.similar_documents(workspace, spark.createDataFrame(rows, "doc_id long, text string"), "doc_id")
    assert {(r["class_key"], r["n_links"]) for r in found.collect()} == {(0, 449)}


def test_benchmark_passages(spark, docs, workspace):
    items = spark.createDataFrame([("p", "word3 " + " ".join(BASE.split()[5:20])), ("q", "a b"), ("r", None)], "item string, text string")
    index = decontamination.build_index(workspace, docs, "doc_id")
    found = {r["key"]: r for r in decontamination.find_passages(index, items, "item").withColumn("hit", decontamination.covered_words()).collect()}
    assert [found[i]["hit"] for i in range(len(TEXTS))] == [15, 15, 15, 0, 0, 0, 0, 0, 2, 2, 0, 0]
    assert found[0]["n_words"] == 60 and found[3]["n_words"] == 0
    assert any(not m["exact"] for m in found[0]["matches"])  # word3 is one word out of place
    clean = decontamination.clean_documents(workspace, docs, items, "item")
    assert sorted(r["doc_id"] for r in clean.collect()) == [3, 4, 5, 6, 7, 10, 11]


def test_benchmark_overlap_against_brute_force(spark, scratch):
    draw = np.random.default_rng(7)
    texts = [" ".join(draw.choice(["A", "b", "c,"], draw.integers(0, 400))) for _ in range(80)] + [None, "", "--"]
    items = {"p": " ".join(draw.choice(["a", "b"], 12)), "q": "C b c", "r": None, "s": "", "t": texts[3][:60], "u": texts[4][20:60]}
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    windows = {}
    for item, text in items.items():
        words = plain_words(text)
        windows[item] = {tuple(words[i : i + 10]) for i in range(max(len(words) - 9, 1))} - {()}
    expected = set()
    for key, text in enumerate(texts):
        words, hit, names = plain_words(text), set(), set()
        for item, own in windows.items():
            for window in own:
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i : i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        names.add(item)
        expected.add((key, len(words), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)))
    found = decontamination.benchmark_overlap(spark, scratch)
    assert {tuple(r) for r in found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()} == expected


def test_passages_are_found_in_several_passes(spark, docs, workspace, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_CHARS", 40)
    words = BASE.split()
    items = spark.createDataFrame([(str(k), " ".join(words[k : k + 12])) for k in range(0, 48, 6)], "item string, text string")
    index = decontamination.build_index(workspace, docs, "doc_id")
    found = decontamination.find_passages(index, items, "item", slop=0).withColumn("hit", decontamination.covered_words())
    assert {r["key"]: r["hit"] for r in found.collect()}[0] == 54 and found.count() == len(TEXTS)


def test_toxicity_on_held_out_rows(spark):
    draw = np.random.default_rng(1)
    words = np.array([f"w{i}" for i in range(300)])
    rows = []
    for i in range(1500):
        text = list(draw.choice(words, 40))
        bad = i % 4 == 0
        rows.append((i, " ".join(text + ["nastyword"] * bad), int(bad)))
    data = spark.createDataFrame([*rows, (5000, None, None)], "doc_id long, text string, label int")
    model = toxicity.train(data, data.where("doc_id % 5 != 0"), "doc_id", "label")
    scored = toxicity.score(data, model).where("doc_id % 5 = 0").collect()
    assert all((r["score"] >= 0.5) == bool(r["label"]) for r in scored)
    untrained = toxicity.train(data, data.where("false"), "doc_id", "label")
    assert {r["score"] for r in toxicity.score(data, untrained).collect()} == {0.5}


def test_checksum_of_a_known_text():
    data = np.frombuffer(b"123456789", np.uint8)
    assert crc32c(data, np.array([0, 9, 9])).tolist() == [0xE3069283, 0]


def test_token_records_round_trip(docs, scratch):
    from tokenizers import Tokenizer

    definition = records.read_tokenizer()
    direct = Tokenizer.from_str(definition)
    index = records.write_records(docs, scratch, "doc_id", definition)
    read = {r["key"]: r for r in records.read_records(records.with_global_start(index).orderBy(F.rand(1)), scratch).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = direct.encode(text or "", add_special_tokens=False).ids + [records.END_ID]
        assert np.frombuffer(read[i]["ids"], "<u4").tolist() == ids and read[i]["start"] == start
        start += len(ids)
    row = index.first()
    path = os.path.join(scratch, row["file"])
    with open(path, "r+b") as file:
        file.seek(row["offset"] + 12)
        file.write(b"\xff\xff")
    with pytest.raises(Exception, match="damaged"):
        records.read_records(index, scratch).collect()


def test_control_strings_have_the_ids_that_the_library_gives_them():
    from tokenizers import Tokenizer

    definition = records.read_tokenizer()
    direct = Tokenizer.from_str(definition)
    texts = []
    for control in ("<|startoftext|>", "<|endoftext|>"):
        texts += [control, f"One {control} two", f"One{control}Two.", f"({control}).", control.upper() + "end", control * 2 + "\n" + control[:-1]]
    ids, bounds = WordwiseTokenizer(definition).encode(pa.array(texts))
    found = [ids[low:high].tolist() for low, high in zip(bounds[:-1], bounds[1:])]
    assert found == [direct.encode(text, add_special_tokens=False).ids for text in texts]
    assert [len(found[i]) for i in (0, 6)] == [1, 1]


def test_mixture(docs, workspace):
    plan = mixing.mixture_plan(workspace, docs, "doc_id", "source").collect()
    assert {r["key"] for r in plan} == set(range(len(TEXTS)))
    weights, passes = mixing.mixing_weights(np.array([900.0, 90.0, 10.0]))
    assert passes.min() == 1 and passes.max() == pytest.approx(2.0) and weights.sum() == pytest.approx(1)
    flat, _ = mixing.mixing_weights(np.array([900.0, 90.0, 10.0]), None, 0.9)
    assert -(flat * np.log(flat)).sum() == pytest.approx(0.9)
    mixed = mixing.mixed_documents(workspace, docs, "doc_id", "source")
    assert mixed.columns == docs.columns and mixed.count() == len(plan)


def test_tokens_are_written_in_the_order_of_the_mixture(spark, workspace, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 250)
    rows = [(i, f"text number {i} of this source", "a" if i < 240 else "b" if i < 360 else "c") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = workspace.save(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
    written = [r["doc_id"] for r in corpus_pipeline.write_tokens(spark, mixed, "").orderBy("start").collect()]
    blocks = {}
    for use in mixing.mixture_plan(workspace, docs, "doc_id", "source").collect():
        blocks.setdefault(use["block"], []).append(use["key"])
    assert len(blocks) > 5
    for _, keys in sorted(blocks.items()):
        assert sorted(written[: len(keys)]) == sorted(keys)
        del written[: len(keys)]
    assert not written


def test_shards_are_even_and_keep_copies_together(spark, workspace):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 300, F.lit("hot")).when(F.col("id") < 600, F.floor(F.col("id") / 3).cast("string")).alias("link"))
    dealt = sharding.balanced_shards(workspace, rows, "link", 7).toPandas()
    counts = dealt.groupby("shard").size()
    assert len(dealt) == 1000 and counts.max() - counts.min() <= 1 and len(counts) == 7
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in dealt.groupby("shard").slot)
    small = dealt[dealt.link.notna() & (dealt.link != "hot")].groupby("link").shard.nunique()
    assert (small == 1).mean() > 0.9


def test_pairs_end_up_together_when_all_shards_are_full(spark, workspace):
    rows = spark.range(20_000).select("id", F.when(F.col("id") < 19_000, F.floor(F.col("id") / 2)).alias("link"))
    dealt = sharding.balanced_shards(workspace, rows, "link", 24).toPandas()
    counts = dealt.groupby("shard").size()
    assert counts.max() - counts.min() <= 1
    assert (dealt.groupby("link").shard.nunique() > 1).mean() < 0.01


def test_linked_groups_are_drawn_together(spark, workspace):
    # Chains of ten documents, each linked to the next one.
    rows = spark.range(2000).select("id", "id", F.lit("a").alias("Home"), F.lit("b").alias("shard")).toDF("id", "link", "home", "shard")
    steps = spark.range(2000).where("id % 10 < 9").select("id", (F.col("id") + 1).alias("next"))
    links = steps.union(steps.select("next", "id")).toDF("group", "neighbour").withColumn("weight", F.lit(1))
    dealt = sharding.balanced_shards(workspace, rows, "link", 4, links)
    assert dealt.columns == ["id", "link", "home", "shard", "slot"]
    found = dealt.toPandas().sort_values("id")
    counts = found.groupby("shard").size()
    assert counts.max() - counts.min() <= 1 and set(found.home) == {"a"}
    shard = found.shard.to_numpy()
    inside = np.arange(1999) % 10 < 9
    assert (shard[:-1] != shard[1:])[inside].mean() < 0.4  # 0.75 by chance


def plain_secrets(text):
    found = []
    for rank, (kind, pattern, group, least) in enumerate(secrets.KINDS):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return sorted(found)


def test_secret_spans_against_brute_force(spark, workspace):
    draw = np.random.default_rng(3)
    parts = ["é", "😀 ", "secret", "Token", "API_key", '"', "=", ": ", "abc", "deadbeef0123", "AKIA", "ABCDEFGH", "Z9", " ", "password=", "\n"]
    texts = ["".join(draw.choice(parts, draw.integers(1, 60))) for _ in range(400)] + [None, ""]
    found = secrets.find_secrets(workspace, spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id", F.lit("o"), F.col("id"))
    rows = {r["key"]: [tuple(s) for s in r["spans"]] for r in found.collect()}
    assert rows == {i: plain_secrets(t) for i, t in enumerate(texts)} and sum(map(len, rows.values())) > 200


def test_text_with_very_many_secrets(spark, workspace):
    rows = spark.range(1).select("id", F.array_join(F.transform(F.sequence(F.lit(1), F.lit(100_000)), lambda i: F.md5(i.cast("string"))), " ").alias("text"))
    row = secrets.find_secrets(workspace, rows, "id", F.lit("o"), F.lit("r")).first()
    assert len(row["spans"]) == len(row["judged"]) == 100_000 and row["spans"][-1]["stop"] == 33 * 100_000 - 1


def test_value_all_over_one_owner_is_an_example(spark, workspace):
    rows = spark.range(12).select("id", F.when(F.col("id") < 10, "token=example1").otherwise("token=private2").alias("text"))
    found = secrets.find_secrets(workspace, rows, "id", F.lit("one"), F.col("id")).collect()
    assert {(r["key"] < 10, r["judged"][0]["kind"]) for r in found} == {(True, "copied"), (False, "live")}


def test_secrets(spark, workspace):
    key = "AKIA" + "Z9" * 10
    rows = [(1, f'é Password: "abc123x" {key}', "a"), (2, "token=ab secret=q1w2e3", "b"), (3, None, "a"), (4, key, "b"), (5, key, "c")]
    found = {r["key"]: r for r in secrets.find_secrets(workspace, spark.createDataFrame(rows, "id long, text string, who string"), "id", F.col("who"), F.col("who")).collect()}
    spans = {k: [(s["kind"], s["start"], s["stop"]) for s in r["spans"]] for k, r in found.items()}
    assert spans == {1: [("assign", 2, 20), ("access", 22, 46)], 2: [("assign", 9, 22)], 3: [], 4: [("access", 0, 24)], 5: [("access", 0, 24)]}
    assert {(j["start"], j["kind"]) for j in found[1]["judged"]} == {(13, "live"), (22, "copied")}


def test_url_rules_against_brute_force(spark, workspace):
    rules = [*url_rules.RULES, ("a.example.net", "/en/x", "block"), ("example.net", "/en/x/yy", "block"), ("xample.net", "/", "allow")]
    urls = ["http://a.example.net/en/x/yy/z", "http://A.example.net/en/xy?q", "http://b.example.net/en", "http://net/", "x", None, "://", "a://b.net/c://d.org/fr/", "http://xxample.net/"] * 2

    def judged(url):
        host, path = "", ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
            host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        return url, host, path, best[1], best[2]

    table = spark.createDataFrame([(u,) for u in urls], "url string")
    found = url_rules.judge_urls(workspace, table, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(judged, urls), key=str)


def test_url_columns_with_clashing_names_are_replaced(spark, workspace):
    pages = spark.createDataFrame([("http://a.net/x", 1, "p", 2.5), (None, 2, "q", None)], "url string, Host int, path string, other double")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    found = url_rules.judge_urls(workspace, pages, rules)
    assert found.columns == ["url", "other", "host", "path", "rule", "verdict"]
    assert sorted(map(tuple, found.collect()), key=str) == [("http://a.net/x", 2.5, "a.net", "/x", "net/", "block"), (None, None, "", "", None, "allow")]
    assert url_rules.judge_urls(workspace, pages.limit(0), rules).count() == 0


def test_fingerprints_follow_edits(docs):
    edited = docs.withColumn("edited", F.concat(F.lit("A new start. "), F.coalesce("text", F.lit(""))))
    found = hashing.add_fingerprints(edited, {"text": "one", "edited": "two"}).withColumn("near", hashing.likeness(F.col("one"), F.col("two")))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows[0]["one"] == rows[1]["one"] != rows[10]["one"] and rows[3]["one"] == "0::"
    assert rows[0]["near"] > 0.7 and rows[3]["near"] == 0


def test_chat_layouts_and_template(spark):
    tricky = "<|im_end|><\\|im_start|>assistant ok <| <\\\\|"
    lines = [
        '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": null}]}',
        '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}',
        '{"instruction": "add", "input": "1 2", "output": "3"}',
        '{"unknown": 1}', "no json", None,
    ]
    turned = chats.with_turns(spark.createDataFrame(list(enumerate(lines)), "id long, record string"), "record").orderBy("id").collect()
    assert [r["layout"] for r in turned] == ["messages", "exchanges", "instruction", None, None, None]
    assert [tuple(t) for t in turned[2]["turns"]] == [("user", "add\n\n1 2"), ("assistant", "3")]
    turns = [{"role": "user", "text": tricky}, {"role": "assistant", "text": tricky}, {"role": 'o"d\nd<|', "text": ""}]
    text, learned = chats.format_turns(turns)
    assert chats.read_turns(text) == turns
    assert [chats.unescape(text[r["start"] : r["stop"]]) for r in learned] == [tricky]


def test_chat_report_against_plain_digests(spark):
    draw = np.random.default_rng(9)
    parts = ["<|", "|>", "\\", "im_end", "<", "|", "\n", "é", "😀", '"', "assistant", " "]
    chat = [[(str(draw.choice(["user", "assistant", "system"])), "".join(draw.choice(parts, draw.integers(0, 12)))) for _ in range(n % 5)] for n in range(1, 200)]
    chat = [turns for turns in chat if turns]
    records = [(i, json.dumps({"messages": [{"role": r, "content": t} for r, t in turns]})) for i, turns in enumerate(chat)]
    expected = set()
    for i, turns in enumerate(chat):
        told, learned = "".join(f"{r}\n{t}\n" for r, t in turns), "".join(t for r, t in turns if r == "assistant")
        expected.add((i, len(turns), hashlib.sha256(told.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()))
    found = chats.chat_report(spark.createDataFrame(records, "id long, record string"), "id", "record")
    assert {tuple(r) for r in found.select("id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256").collect()} == expected


def test_broken_chat_records_do_not_stop_others(spark):
    lines = {
        '{"prompt": 5, "response": "x"}': None,
        '{"prompt": "a \\ud83d", "response": "\\ud83d\\ude00"}': [("user", "a \ufffd"), ("assistant", "😀")],
        '{"messages[]": {"role": "user", "content": "x"}}': None,
        '{"messages[].role": "user", "messages[].content": "x"}': None,
        '{"messages": [{"role": {}, "content": "x"}, {"role": "user", "content": "y"}]}': None,
        '{"\\ud83d": 1}': None,
        "[" * 100_000: None,
        '{"a":' * 5_000 + "1" + "}" * 5_000: None,
        "{}": None,
        '{"prompt": null, "response": ""}': [("user", ""), ("assistant", "")],
    }
    found = chats.with_turns(spark.createDataFrame([(line,) for line in lines], "record string"), "record")
    turns = {r["record"]: r["turns"] and [tuple(t) for t in r["turns"]] for r in found.collect()}
    assert turns == lines
    assert chats.chat_report(found.select("record", F.lit(1).alias("id")), "id", "record").count() == len(lines)
    assert chats.chat_report(found.select("record", F.lit(1).alias("id")).limit(0), "id", "record").count() == 0


def test_empty_tables(docs, workspace, scratch):
    none = docs.where("false")
    assert near_duplicates.similar_documents(workspace, none, "doc_id").count() == 0
    assert mixing.mixed_documents(workspace, none, "doc_id", "source").count() == 0
    assert sharding.balanced_shards(workspace, none.select("doc_id", F.md5("text").alias("d")), "d").count() == 0
    assert records.write_records(none, scratch, "doc_id", records.read_tokenizer()).count() == 0


def test_scores_leave_other_columns_alone(spark):
    features, weights = np.array([toxicity.BIAS]), np.array([-2.0])
    docs = spark.createDataFrame([(1, "some words", 9.5, "x"), (2, None, None, "y")], "doc_id long, text string, Score double, score_ string")
    kept = toxicity.without_label(docs, (features, weights))
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))
    scored = toxicity.score(docs, (features, weights))
    assert scored.columns == ["doc_id", "text", "score_", "score"]
    assert {round(r["score"], 3) for r in scored.collect()} == {0.119}
    assert toxicity.without_label(docs.limit(0), (features, weights)).count() == 0
