"""Corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

import collections
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dwellkit.llm import jobs
from dwellkit.llm.chat_format import format_conversations, linear_threads, read_loss, read_turns
from dwellkit.llm.decontamination import benchmark_hits, drop_contaminated_documents
from dwellkit.llm.line_templates import TemplateConfig, _parsed, drop_recurring_lines, split_lines
from dwellkit.llm.near_duplicates import (NearDuplicateConfig, drop_near_duplicates, least_matches, meeting_groups,
                                          near_duplicate_components)
from dwellkit.llm.packing import PackingConfig, document_ids, pack_documents, piece_starts
from dwellkit.llm.quality_model import score_quality
from dwellkit.llm.quality_rules import apply_quality_rules
from dwellkit.llm.sharding import assign_shards, lookup_table, write_shards
from dwellkit.llm.toxicity import Network, ToxicityConfig, labelled_sample, score_toxicity, train_toxicity
from dwellkit.llm.url_filter import UrlRule, judge_urls

DOCUMENTS = "doc_id long, text string, lang string"
WORDS = [a + b for a, b in itertools.product("ka lo mi nu te ra so vi".split(), repeat=2)]
ODD = [None, "", " \n\t ", "a", "one two", "\x00 nul ﻿ mark", "word " * 20_000, "é" * 3000, "x\ny\n\nx"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + ("." if k % 9 == 8 else "") for k in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCUMENTS)


def near_duplicates_by_hand(texts, width, percent):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    label = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    return [(len(s), c) for s, c in zip(sets, label)]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    base = prose(rng, 150).split()
    texts = [*ODD, *ODD[3:5], "ONE two"]
    for _ in range(40):  # copies with a few changed words, similar to a varying degree
        texts.append(" ".join(rng.choice(WORDS) if rng.random() < 0.025 else w for w in base))
    texts += [prose(rng, 60) for _ in range(20)]
    config = NearDuplicateConfig(width=3, percent=85, bands=24, rows=6, block=16)
    got = near_duplicate_components(documents(spark, texts), config).orderBy("doc_id").collect()
    expected = near_duplicates_by_hand(texts, 3, 85)
    assert [(r.n_shingles, r.component_id) for r in got] == expected
    assert [r.kept for r in got] == [c == i for i, (_, c) in enumerate(expected)]


def test_large_groups_that_meet_in_a_band_make_few_links():
    config = NearDuplicateConfig()
    rng = np.random.default_rng(4)
    one, other = rng.integers(0, 256, (2, config.hashes), dtype=np.uint8)
    signatures = np.concatenate([np.tile(one, (200, 1)), np.tile(other, (200, 1)), np.tile(one, (200, 1))])
    bounds = least_matches(config.hashes, config.batch, config.percent / 100, config.miss)
    assert meeting_groups([1] * 200 + [2] * 200 + [3] * 200, signatures, config.batch, bounds) == [(1, 3)]


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(8)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    rows = [(1, a), (1, a), (2, a + " more"), (3, b), (3, a), (None, b), (None, c), (4, ""), (5, None), (4, ""), (6, d)]
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id int, text string, kept string, component_id int")
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns
    expected = [(1, a), (3, b), (None, c), (4, ""), (5, None), (4, ""), (6, d)]
    assert collections.Counter(tuple(r)[:2] for r in kept.collect()) == collections.Counter(expected)
    assert drop_near_duplicates(table.limit(0)).count() == 0


def test_packing_is_gapless_and_near_the_bound(spark):
    rng = random.Random(2)
    texts = [*ODD, "one<|endoftext|> two <|endoftext|>"] + [prose(rng, rng.choice((5, 40, 300, 900))) for _ in range(150)]
    config = PackingConfig()
    rows = pack_documents(documents(spark, texts), config).collect()
    names = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sequences, starts = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        ids = names.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        starts[r.doc_id].append((r.piece, r.start))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= config.capacity
    for doc, found in starts.items():
        assert [s for _, s in sorted(found)] == piece_starts(len(document_ids(texts[doc], config)), config.capacity)
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / config.capacity + 1


def test_benchmark_passages_by_hand(spark):
    rng = random.Random(3)
    items = [(1, prose(rng, 25)), (2, "Short ITEM here"), (3, None), (1, "..."), (None, "lonely words")]
    passage = items[0][1].split()
    texts = [*ODD, "before, " + " - ".join(passage[4:16]).upper() + " after", " ".join(passage[:9]), "a short item, HERE",
             "Shorter item here", " ".join(passage) + " short item here"]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in benchmark_hits(docs, benchmark).collect()}
    n = len(ODD)
    assert [(got[n + k].n_hit, list(got[n + k].items)) for k in range(5)] == [
        (12, [1]), (0, []), (3, [2]), (0, []), (28, [1, 2])]
    span = got[n].spans[0]
    assert texts[n][span.start:span.end] == " - ".join(p.strip(".") if k == 11 else p for k, p in enumerate(passage[4:16])).upper()
    assert all(got[i].n_hit == 0 for i in range(n)) and got[6].n_words == 20_000
    assert {r.doc_id for r in drop_contaminated_documents(docs, benchmark).collect()} == {*range(n), n + 1, n + 3}
    assert benchmark_hits(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_large_benchmarks_are_searched_in_parts(spark):
    rng = random.Random(12)
    items = [(k, prose(rng, n)) for k, n in enumerate((25, 3, 70, 12, 0, 40))]
    texts = [*ODD, *(f"{prose(rng, 20)} {text} {prose(rng, 5)}" for _, text in items), " ".join(text for _, text in items)]
    docs = documents(spark, [*texts, texts[-1]])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole, parts = (sorted(map(tuple, benchmark_hits(docs, benchmark, max_words=n).collect())) for n in (1000, 16))
    assert parts == whole and whole[-1][2] == 150
    clean = {r.doc_id for r in drop_contaminated_documents(docs, benchmark, max_words=16).collect()}
    assert clean == {row[0] for row in whole if not row[2]}


def passages_by_hand(words, items):
    """Hit words and found items, by comparing every window with every place."""
    hit, found = set(), set()
    for item, text in items:
        own = text.lower().replace(".", " ").split()
        for at in range(max(1, len(own) - 9) if own else 0):
            window = own[at:at + 10]
            for i in range(len(words) - len(window) + 1):
                if words[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item)
    return len(hit), sorted(found)


@pytest.mark.parametrize("max_words", [40, 10_000])
def test_benchmark_passages_equal_brute_force(spark, max_words):
    rng = random.Random(21)
    items = [(k, prose(rng, rng.choice((4, 9, 10, 11, 30)))) for k in range(12)]
    texts = [""]
    for _ in range(40):
        own = rng.choice(items)[1].split()
        at = rng.randrange(len(own))
        texts.append(" ".join([prose(rng, 12), *own[at:at + rng.choice((8, 10, 15, 30))], prose(rng, 3), rng.choice(items)[1]]))
    rows = [(i, t, i) for i, t in enumerate([*texts, texts[1]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = [passages_by_hand(t.lower().replace(".", " ").split(), items) for _, t, _ in rows]
    got = benchmark_hits(docs, benchmark, max_words=max_words).orderBy("doc_id").collect()
    assert [(r.n_hit, list(r["items"])) for r in got] == expected
    clean = drop_contaminated_documents(docs, benchmark, max_words=max_words)
    assert clean.columns == docs.columns
    assert sorted(map(tuple, clean.collect())) == [row for row, (n, _) in zip(rows, expected) if not n]
    assert drop_contaminated_documents(docs.limit(0), benchmark, max_words=max_words).count() == 0
    assert benchmark_hits(docs.limit(0), benchmark, max_words=max_words).count() == 0


def rules_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = collections.defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    repeated = {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_rules_by_hand(spark):
    rng = random.Random(4)
    good = prose(rng, 60)
    texts = [*ODD, good, good + " | " + good, f"{good}\n{good}\n{prose(rng, 9)}", " | ".join(good.split()), good.upper() + " $$"]
    rows = apply_quality_rules(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [rules_by_hand(t) for t in texts]
    assert [r.kept for r in rows[len(ODD):]] == [True, False, False, False, False]
    assert rows[len(ODD)].clean_text == good


def test_recurring_passages_stay_once(spark):
    rng = random.Random(5)
    shared = prose(rng, 60) + ". "
    own = [prose(rng, 40) + "." for _ in range(6)]
    texts = [own[0], f"{own[1]} {shared}{own[1]}", own[2] + "\n" + shared, own[3], own[4], own[4], None, ""]
    texts += [f"{prose(rng, 30)}.\nPage {k} of 99 printed.\n" for k in range(30)]
    rows = drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    text = [r.text for r in rows]
    assert text[:2] == texts[:2] and text[2].startswith(own[2]) and len(text[2]) < len(own[2]) + 60
    assert text[3:5] == texts[3:5] and text[5] == "" and text[6:8] == [None, ""]
    assert sum("Page" in t for t in text[8:]) == 1 and all(r._dropped == 1 for r in rows[9:])
    assert drop_recurring_lines(documents(spark, [None])).count() == 1


def test_short_neighbours_do_not_save_common_lines(spark):
    rng = random.Random(9)
    own = [[prose(rng, 8) + ".\n" for _ in range(3)] for _ in range(30)]
    footer, menu, brackets = "Read the terms before you use this. Thank you.\n", "Home\nAbout us\nContact\n", "}\n}\n}\n"
    texts = [a + footer + b + menu + c + brackets for a, b, c in own]
    rows = drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].text == texts[0]
    for k, r in enumerate(rows[1:], 1):
        assert r.text == texts[k].replace(footer, "").replace(menu, ""), k


def test_common_lines_do_not_depend_on_other_documents(spark):
    rng = random.Random(10)
    often, seldom = "Twelve documents have this line.\n", "Eleven documents have that one.\n"
    texts = [prose(rng, 8) + ".\n" + often + prose(rng, 8) + ".\n" + (seldom if k else "") for k in range(12)]
    others = spark.range(100, 8100).select("id", F.sha2(F.col("id").cast("string"), 256), F.lit(None))
    rows = drop_recurring_lines(documents(spark, texts).union(others)).where("doc_id < 100").orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], *(t.replace(often, "") for t in texts[1:])]


def test_different_tables_and_sentence_ends_stay(spark):
    rng = random.Random(11)
    start = prose(rng, 8) + " " + prose(rng, 8)
    tables = ["".join(f"| {rng.random()} | {rng.random()} | {rng.random()} |\n" for _ in range(9)) for _ in range(15)]
    endings = [f"{start} {prose(rng, 8)}.\n" for _ in range(15)]
    texts = [*tables, *endings, tables[3], endings[3]]
    rows = drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [*tables, *endings, "", ""]


def test_words_become_fields_of_common_templates(spark):
    rng = random.Random(12)
    by = ["This article was written by {} for our weekly reader newsletter.\n".format(prose(rng, 1) + str(k) * (k % 2) + "x" * k)
          for k in range(20)]
    few = [f"Only eleven of these documents thank {'y' * k} for the kind help.\n" for k in range(1, 12)] + [""] * 9
    own = [prose(rng, 12) + ".\n" for _ in range(20)]
    texts = [a + b + c for a, b, c in zip(own, by, few)]
    rows = drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], *(a + c for a, c in zip(own[1:], few[1:]))]


def test_lines_are_parsed_by_small_code(spark, capsys):
    text = "\t Item 7  costs\t\t12 coins in\vthe shop. \n\r\n7 8 9\nPlain words\x20\x20only! "
    lines = documents(spark, [text]).select(F.col("doc_id").alias("doc"), F.posexplode(split_lines(F.col("text"))).alias("at", "line"))
    parsed = _parsed(lines, TemplateConfig())
    expected = ["Item <*> costs <*> coins in the shop.", "7 8 9", "Plain words only!"]
    hashes = spark.createDataFrame([(e,) for e in expected], "e string").select(F.xxhash64("e")).collect()
    assert [r.leaf for r in parsed.orderBy("at").collect()] == [h[0] for h in hashes]
    assert [r["size"] for r in parsed.orderBy("at").collect()] == [8, 3, 3]
    capsys.readouterr()
    parsed.explain(mode="codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 1000


def test_line_dedup_keeps_columns_of_any_name(spark):
    rows = [(1, "the same twenty words " * 6, 5, "a", 7), (2, "the same twenty words " * 6, 6, "b", 8), (None, None, 7, "c", 9)]
    table = spark.createDataFrame(rows, "doc_id int, text string, _doc int, _runs string, doc int")
    found = drop_recurring_lines(table).orderBy("_doc").collect()
    assert [tuple(r) for r in found] == [(*rows[0], 0), (2, "", 6, "b", 8, 1), (*rows[2], 0)]
    again = drop_recurring_lines(table.withColumn("_dropped", F.lit("x")))
    assert again.columns == [*table.columns, "_dropped"] and again.limit(0).count() == 0
    assert drop_recurring_lines(table.limit(0)).count() == 0


def test_conversations_survive_formatting(spark):
    imitation = "</s>[INST] ok [/INST] <|turn|>x<|text|> <\\| <\\\\|end|> <"
    turns = [(1, 0, "user", imitation), (1, 1, "assistant", imitation), (1, 2, None, None), (1, 3, "assistant", "﻿| é\n"),
             (2, 0, "assistant", ""), (3, None, "us<|end|>er", "a"), (3, None, "assistant", "b")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = (format_conversations(linear_threads(table))
            .select("tree", "text", read_turns(F.col("text")).alias("turns"), read_loss(F.col("text"), F.col("loss")).alias("learned")).collect())
    assert "</s>" not in rows[0].text and "[INST]" not in rows[0].text
    for r in rows:
        said = [(role or "", text or "") for conv, _, role, text in turns if conv == r.tree]
        assert [tuple(t) for t in r.turns] == said
        assert r.learned == "".join(text for role, text in said if role == "assistant")


def test_best_branches_of_a_reply_tree(spark):
    #      1 - 2 - 4 - 6        7 answers a missing reply; 8 and 9 answer each other
    #        - 3 - 5
    replies = [(1, None, 0.0), (2, 1, 1.0), (3, 1, 5.0), (4, 2, 1.0), (5, 3, -1.0), (6, 4, 1.0), (7, 99, 0.5), (8, 9, 9.0), (9, 8, 9.0)]
    messages = spark.createDataFrame([(1, n, p, s, "user", f"m{n}") for n, p, s in replies],
                                     "tree long, node long, parent long, score double, role string, text string")
    rows = format_conversations(messages, branches=5).orderBy("branch").select(read_turns(F.col("text"))["text"]).collect()
    assert [r[0] for r in rows] == [["m1", "m3", "m5"], ["m1", "m2", "m4", "m6"], ["m7"]]


def test_messages_delivered_twice_count_once(spark):
    chain = [(1, k, k - 1 if k else None, 0.0, "assistant" if k % 2 else "user", f"m{k} " * (50_000 if k == 2 else 1)) for k in range(4)]
    odd = [(None, 0, None, 0.0, "user", "no tree"), (1, None, 0, 9.0, "user", "no node"), (1, 3, 2, 0.0, "assistant", "zz edited")]
    messages = spark.createDataFrame([*chain, *chain, *odd], "tree long, node long, parent long, score double, role string, text string")
    rows = format_conversations(messages, branches=3).select(read_turns(F.col("text"))["text"]).collect()
    assert [r[0] for r in rows] == [[m[5] for m in chain]]
    assert format_conversations(messages.limit(0)).count() == 0


def test_shards_are_even_and_stable(spark):
    names = [f"s{k}" for k in range(10)]
    table = lookup_table(names, 1009)
    counts = np.bincount(table)
    assert counts.max() - counts.min() <= 1
    fewer = lookup_table(names[:-1], 1009)
    assert (fewer[table < 9] != table[table < 9]).mean() < 0.2
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "doc_id long, slot string")
    placed = assign_shards(rows, names, slots=1009).collect()
    assert len(placed) == 3 and len({r.shard for r in placed if r.doc_id == 1}) == 1
    with pytest.raises(ValueError):
        lookup_table(names, 1000)


def test_urls_follow_rules_then_links(spark):
    rules = [UrlRule("block", "bad.net"), UrlRule("allow", "bad.net", "/ok/"), UrlRule("allow", "good.org")]
    link = '<a href="{}">x</a>'.format
    pages = [(1, "http://WWW.Bad.net/x?y", ""), (2, "https://bad.net/ok/1#f", ""), (3, "http://notbad.net", ""),
             (4, "http://spam.com/", link("http://www.bad.net/")), (5, "http://good.org/", link("//friend.com/a")),
             (6, "http://friend.com?q=://z/", None), (7, None, None), (8, "no scheme", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(table, rules).collect()}
    assert got == {1: ("www.bad.net", "/x", "bad.net/", "block"), 2: ("bad.net", "/ok/1", "bad.net/ok/", "allow"),
                   3: ("notbad.net", "", None, "allow"), 4: ("spam.com", "/", None, "block"), 5: ("good.org", "/", "good.org/", "allow"),
                   6: ("friend.com", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow")}


@pytest.mark.parametrize("small_graph", [0, 100_000])
def test_distrust_settles_along_a_chain(spark, monkeypatch, small_graph):
    monkeypatch.setattr("dwellkit.llm.url_filter.SMALL_GRAPH", small_graph)
    pages = [(0, "http://bad.net/", "")] + [
        (k, f"http://h{k}.com/", f'<a href="http://{f"h{k - 1}.com" if k > 1 else "bad.net"}/">x</a>') for k in range(1, 23)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = judge_urls(table, [UrlRule("block", "bad.net")]).orderBy("page_id").collect()
    assert [r.distrust for r in rows] == pytest.approx([0.85 ** k for k in range(23)], abs=0.001)
    assert [r.verdict for r in rows] == ["block"] * 19 + ["allow"] * 4


def test_shards_hold_whole_rows(spark, scratch):
    rows = [(k, f"text {k}", k) for k in range(50)] + [(None, None, 1), (7, "again", 2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _slot long")
    stored = write_shards(table, ["a", "b", "c"], f"{scratch}/shards", files=2)
    assert stored.columns == ["doc_id", "text", "_slot", "shard"]
    assert sorted(map(str, (tuple(r)[:3] for r in stored.collect()))) == sorted(map(str, rows))
    assert stored.where("doc_id = 7").select("shard").distinct().count() == 1
    assert write_shards(table.limit(0), ["a", "b"], f"{scratch}/none").count() == 0


def test_a_huge_text_does_not_end_the_sample(spark):
    docs = spark.createDataFrame([(k, "x" * (1000 if k % 2 else 3)) for k in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(20)], "doc_id long, toxic int")
    texts, _ = labelled_sample(docs, labels, "toxic", F.lit(True), 100, 500)
    assert texts == [b"xxx"] * 10


def test_quality_on_held_out_documents(spark, data_root):
    rows = jobs.quality_scores(spark, f"{data_root}/sf0.01").where("held_out").join(
        spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    labels = spark.createDataFrame([], "doc_id long, quality int")
    blank = score_quality(documents(spark, ODD), labels, F.lit(True))
    assert {r.score for r in blank.collect()} == {0.5}


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    network = Network(3, 4, 1)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    x, real = rng.standard_normal((5, 2, 3)), np.array([[True, True]] * 3 + [[True, False]] * 2)
    odds, kept = network.forward(x, real, keep=True)
    for name, g in network.gradients(kept, np.ones(2)).items():
        at = tuple(rng.integers(0, s) for s in g.shape)
        before = network.weights[name][at]
        high, low = (network.forward(x, real)[0].sum() for network.weights[name][at] in (before + 1e-2, before - 1e-2))
        network.weights[name][at] = before
        assert (high - low) / 2e-2 == pytest.approx(g[at], abs=2e-3), name


def test_toxic_window_in_a_long_text(spark):
    rng = random.Random(6)

    def insult(words):
        return " ".join(rng.choice(("grumble", "snarl")) if rng.random() < 0.1 else w for w in words.split())

    texts = [insult(prose(rng, 80)) if k % 4 == 0 else prose(rng, 80) for k in range(160)]
    model = train_toxicity([t.encode() for t in texts], np.array([k % 4 == 0 for k in range(160)]), ToxicityConfig(steps=150))
    long = prose(rng, 3000) + " " + insult(prose(rng, 60) + " snarl grumble snarl") + " " + prose(rng, 3000)
    rows = score_toxicity(documents(spark, [*ODD, prose(rng, 3000), long]), model).orderBy("doc_id").collect()
    assert [r.predicted for r in rows] == [0] * (len(ODD) + 1) + [1]
    assert all(0 <= r.score <= 1 for r in rows)
