"""Corpus operators against brute-force versions and exact round trips, on small made-up rows.

The texts are random words made up for the tests, with nulls, blanks, repeated
rows, ties and extra columns whose names the operators also use inside.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm import chat, exact_dedup, jaccard_join, language, line_runs, minhash, mixing, packing, url_rules, warc
from farebox.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, row string, component string"
WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "se") for b in ("n", "ma", "lo", "pe", "shi", "da")]


def _text(rng, lines, words):
    return "\n".join(" ".join(rng.choice(WORDS) for _ in range(words)) for _ in range(lines))


def _docs(spark, texts, ids=None):
    rows = [(i, t, "xx", "s1" if i is None or i % 3 else None, None, "x", "y", "z") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    texts = [_text(rng, rng.randint(1, 6), rng.randint(3, 40)) for _ in range(40)]
    for k in range(30):  # near copies, and documents that share lines
        words = texts[k].split(" ")
        words[rng.randrange(len(words))] = "other"
        texts.append(" ".join(words))
        texts.append(_text(rng, 1, 12) + "\n" + texts[k] + "\n" + _text(rng, 1, 9))
    return texts + [None, "", "  \n ", "one", "One", "one two", texts[0], texts[0] + " ", texts[3].upper()]


def test_components_of_chains_and_stars(spark, tmp_path):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(9)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long"), str(tmp_path)).collect()
    want = {i: 0 for i in range(31)} | {100 + i: 100 for i in range(9)} | {200: 200, 201: 200}
    assert len(found) == len(want) and {r["node"]: r["component"] for r in found} == want


@pytest.mark.parametrize("width,percent", [(5, 80), (4, 85), (1, 50)])
def test_similar_documents_match_brute_force(spark, texts, tmp_path, width, percent):
    def shingles(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = jaccard_join.similar_documents(spark, _docs(spark, texts), str(tmp_path), width, percent).collect()
    assert sorted((r[0], r[1], r[2]) for r in rows) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_exact_copies_match_sql(spark, texts, tmp_path):
    texts = texts + [texts[1]] * 60
    got = exact_dedup.exact_copies(spark, _docs(spark, texts), str(tmp_path)).toPandas()
    documents = _docs(spark, texts).select("doc_id", "text").toPandas()
    want = duckdb.query_df(documents, "documents", exact_dedup.EXACT_COPIES_SQL).df()
    for frame in (got, want):
        frame.sort_values("doc_id", inplace=True, ignore_index=True)
    assert got.astype(str).equals(want[got.columns].astype(str))


def test_one_of_fully_repeated_rows_stays(spark, tmp_path):
    got = exact_dedup.exact_copies(spark, _docs(spark, ["a b"] * 5, [3, 3, 3, None, 9]), str(tmp_path)).collect()
    assert [r["kept"] for r in got].count(True) == 1 and {(r["keep_id"], r["group_size"]) for r in got} == {(3, 5)}


def _without_runs(texts, least):
    """Brute force over every run of lines; first copies stay, also inside one text."""
    def runs(text):
        lines = [line.strip() for line in (text or "").split("\n")]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(line.split()) for line in lines[a:b]) >= least:
                    yield tuple(lines[a:b]), a, b

    first, out = {}, {}
    for i, text in enumerate(texts):
        for run, *_ in runs(text):
            first.setdefault(run, i)
    for i, text in enumerate(texts):
        cut = {k for run, a, b in runs(text) if first[run] < i for k in range(a, b)}
        left = "\n".join(line for k, line in enumerate((text or "").split("\n")) if k not in cut)
        if not cut or left.strip():
            out[i] = text if not cut else left
    return out


def test_repeated_runs_match_brute_force(spark, texts, tmp_path):
    got = line_runs.without_repeated_runs(spark, _docs(spark, texts), str(tmp_path), min_words=20)
    assert got.columns == _docs(spark, []).columns
    assert {r["doc_id"]: r["text"] for r in got.collect()} == _without_runs(texts, 20)


def test_runs_repeated_inside_a_text(spark, tmp_path):
    line = "a b c d e f g h i j"
    got = line_runs.without_repeated_runs(spark, _docs(spark, ["\n".join([line, "x", line, line])]), str(tmp_path), min_words=10)
    assert got.first()["text"] == f"{line}\nx"


def test_packing_keeps_every_id_once(spark, texts):
    texts = texts + ["<|endoftext|> and " + texts[2], texts[5] * 40, " " * 1_000_000 + "\n\nx"]
    rows = packing.pack_documents(_docs(spark, texts), window=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        assert sum((ids for _, ids in sorted(pieces[i])), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for laid in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(laid)]
        assert [offset for offset, _ in sorted(laid)] == ends[:-1] and ends[-1] <= 256
    assert sum(sum(n for _, n in laid) < 256 for laid in sequences.values()) <= 3  # one per task


def test_closest_fill_is_the_best_subset():
    rng = random.Random(3)
    for _ in range(200):
        lengths, room = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))], rng.randint(1, 60)
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums if s + n <= room}
        fill = packing.closest_fill(Counter(lengths), room)
        assert sum(n * k for n, k in fill.items()) == max(sums) and not Counter(fill) - Counter(lengths)


def test_fingerprints_estimate_similarity(spark):
    rng = random.Random(8)
    base = [rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(900)]
    pairs = [(" ".join(base), " ".join(base[:k] + [w + "x" for w in base[k:]])) for k in (0, 300, 600, 900)]
    df = spark.createDataFrame(pairs + [("", None), ("a b", "A  b"), ("a", "")], "a string, b string")
    got = [r[0] for r in df.select(minhash.likeness(minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b")))).collect()]
    for estimate, k in zip(got, (0, 300, 600, 900)):
        assert abs(estimate - max(0, k - 4) / (2 * 896 - max(0, k - 4))) < 0.12
    assert got[4] == got[5] == 1 and got[6] < 0.05


def test_mixing_reaches_target_weights(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "'ten chars.' text", "if(id < 5000, 'big', null) source", "id weight")
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0)], "source string, weight double")
    mixed = mixing.repeat_to_weights(docs, weights)
    assert mixed.columns == docs.columns
    count = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(count["big"] - 1500) < 200 and abs(count[None] - 4500) < 300
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mixing.repeat_to_weights(docs.repartition(7), weights).collect()))


def test_an_empty_source_leaves_its_share_to_the_others(spark, monkeypatch):
    docs = spark.range(400).selectExpr("id doc_id", "if(id < 200, 'text', '') text", "if(id < 200, 'full', 'empty') source")
    weights = spark.createDataFrame([("full", 1.0), ("empty", 1.0)], "source string, weight double")
    count = mixing.repeat_to_weights(docs, weights).count()
    assert 150 < count < 250
    monkeypatch.setattr(mixing, "FEW_SOURCES", 0)
    assert mixing.repeat_to_weights(docs, weights).count() == count


def test_archives_read_back(spark, texts, tmp_path):
    long = "<p>\r\n\r\nWARC/1.1\r\n</p>" * 60
    payloads = [*texts, long, long, long + "é", "", None, long]
    pages = spark.createDataFrame([(i, f"http://x.org/{i}\r\nEvil: 1" if i % 2 else None, t) for i, t in enumerate(payloads)],
                                  "page_id long, url string, payload string").selectExpr("*", "1 as size", "2 as digest", "3 as refers_to")
    warc.write_archives(pages, f"{tmp_path}/warc", "2024-01-01T00:00:00Z")
    rows = {r["page_id"]: r for r in warc.read_archives(spark, f"{tmp_path}/warc").collect()}
    last = {t: i for i, t in enumerate(payloads)}
    for i, text in enumerate(payloads):
        r, data = rows.pop(i), (text or "").encode()
        source = last[text] if len(data) >= 1000 and last[text] != i else None
        assert (r["refers_to"], r["payload_bytes"]) == (source, len(data))
        assert r["payload"] is None if source is not None else bytes(r["payload"]) == data
    assert not rows


def test_conversations_read_back(spark):
    tricky = ["<|endoftext|>", r"<\|a", "", None, " hi\n", "é😀", "<|", r"a<\\|b"]
    turns = [(c, t, "assistant" if t % 2 else "user", text) for c in range(3) for t, text in enumerate(tricky[c:] + tricky[:c])]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    for r in chat.format_conversations(df).collect():
        said = [(role, text or "") for c, _, role, text in turns if c == r["conv_id"]]
        assert chat.turns_of(r["formatted"]) == said
        learned = chat.learned_texts(r["formatted"], r["token_starts"], r["token_ends"], r["loss"])
        assert learned == [text for role, text in said if role == "assistant" and text]


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    words = {"xx": ["the", "and", "thing", "other"], "yy": ["und", "nicht", "schon", "ein"]}
    rows = [(i, lang, " ".join(rng.choice(words[lang]) for _ in range(20))) for i, lang in enumerate(["xx", "yy"] * 30)]
    docs = spark.createDataFrame(rows + [(90, "xx", None), (91, None, "12 !?"), (92, None, "")], "id long, lang string, text string")
    models = language.fit_languages(docs.where("id < 20 or id >= 90"))
    docs = docs.union(spark.createDataFrame([(93, None, "½ ² ①"), (94, None, "½ the ①")], docs.schema))
    got = {r["row"]["id"]: r["language"] for r in language.identify_languages(docs, models).collect()}
    assert all(got[i]["lang_pred"] == lang for i, lang, _ in rows) and got[94]["lang_pred"] == "xx"
    assert all(tuple(got[i]) == ("und", 0.0) for i in (90, 91, 92, 93))


@pytest.mark.parametrize("remembered,chars", [(5, 1), (3, 10_000)])
def test_answers_do_not_depend_on_memory(spark, monkeypatch, texts, remembered, chars):
    docs = spark.createDataFrame([(i, "xy"[i % 2], text) for i, text in enumerate(texts)], "id long, lang string, text string")
    models = language.fit_languages(docs)
    want = language.identify_languages(docs, models).collect()
    for name, value in (("REMEMBERED_WORDS", remembered), ("COUNTED_CHARS", chars), ("SCORED_WORDS", 2)):
        monkeypatch.setattr(language, name, value)
    for a, b in zip(want, language.identify_languages(docs, models).collect()):
        assert a["row"] == b["row"] and a["language"]["lang_pred"] == b["language"]["lang_pred"]
        assert np.isclose(a["language"]["score"], b["language"]["score"])


def test_missing_languages_are_filled_in(spark):
    rows = [(1, "the thing", "xx"), (2, "une chose", "yy"), (3, "the other thing", None), (4, None, "xx"), (5, "12!", None)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, lang string, language string")
    assert {r["doc_id"]: r["lang"] for r in language.in_a_known_language(docs).collect()} == {1: "xx", 2: "yy", 3: "xx"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language.in_a_known_language(unlabelled)
    assert kept.columns == docs.columns and {r["doc_id"]: r["lang"] for r in kept.collect()} == {1: None, 2: None, 3: None}


def test_filters_on_answers_need_no_second_pass_over_texts(spark, tmp_path, capsys):
    docs = spark.createDataFrame([(1, "an ant", "xx"), (2, "der hund", "yy"), (3, "an", None)], "doc_id long, text string, lang string")
    for found in (language.in_a_known_language(docs), line_runs.without_repeated_runs(spark, docs, str(tmp_path))):
        capsys.readouterr()
        found.explain()
        assert capsys.readouterr().out.count("ArrowEvalPython") == 1
        assert found.count() == 3


def test_word_costs_follow_the_escapes():
    tables = language.context_costs(iter(["ab ab ac"]))
    cost = language.word_costs([tables], ["ab", "ac", "zz"])[:, 0]
    # " a" always comes first: 3 of 4 after one follower. Then b: 2 of 5, or c: 1 of 5, and a space: 2 of 3, or 1 of 2.
    assert np.allclose(cost[:2], [-np.log2(3 / 4 * 2 / 5 * 2 / 3), -np.log2(3 / 4 * 1 / 5 * 1 / 2)])
    assert cost[2] > 16


def test_blocks_follow_redirects_and_canonical_links(spark, tmp_path):
    pages = [  # made up for the test
        (1, "https://bad.org/x/1", "<p>"), (2, "http://new.org/a?utm_source=q", '<link href="https://bad.org/x/1" rel="canonical">'),
        (3, "https://old.org/r", '<META http-equiv=refresh content="0; url=http://new.org/a">'), (4, "https://GOOD.org/", None),
        (5, "https://free.org/q", "<link rel=canonical href=/s>"), (6, "http://free.org/s#t", ""), (7, None, ""), (8, "nothing", ""),
        (9, "http://good.org/r", "<link rel=canonical href='//bad.org/x/1'>")]
    rules = spark.createDataFrame([("bad.org", "/x/", "block"), ("good.org", "/r", "allow")], "host string, path string, verdict string")
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    judge = lambda some, to: {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(spark, some, rules, f"{tmp_path}/{to}").collect()}
    found = judge(df.where("page_id != 9"), "a")
    assert {i for i, verdict in found.items() if verdict == "block"} == {1, 2, 3}
    found = judge(df, "b")  # an allowed alias outweighs the block, except for the url that the rule names
    assert {i for i, verdict in found.items() if verdict == "block"} == {1} and len(found) == 9


def test_broken_links_tie_no_sites_together(spark, tmp_path):
    broken = "<link rel=canonical href='http://'>"
    pages = [(1, "http://bad.org/x/", broken), (2, "http://free.org/", broken), (3, None, "<link rel=canonical href='http://bad.org/x/'>"),
             (4, "?", "<link rel=canonical href='http://free.org/'>")]
    rules = spark.createDataFrame([("bad.org", "/x/", "block")], "host string, path string, verdict string")
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    judged = url_rules.judge_urls(spark, df, rules, str(tmp_path)).collect()
    assert {r["page_id"]: r["verdict"] for r in judged} == {1: "block", 2: "allow", 3: "allow", 4: "allow"}


def test_hosts_paths_and_rules_match_a_plain_reading(spark, tmp_path):
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "myexample.com", "x.net", "net", "b.org", ""]
    urls = [f"{scheme}{host}{path}" for scheme in ("http://", "HTTPS://", "") for host in hosts
            for path in ("", "/", "/en/", "/en", "/es/a?b=/fr/", "/fr/#x", "?/en/", "//en/")] + [None]
    rules = [(f"{host}{path}", host, path, verdict) for host, path, verdict in url_rules.RULES]

    def read(url):
        rest = url.partition("://")[2] if url else ""
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fitting = [r for r in rules if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
        best = max(fitting, key=lambda r: len(r[0]), default=(None, "", "", "allow"))
        return host, path, best[0], best[3]

    df = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)], "page_id long, url string, html string")
    table = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    got = {r["page_id"]: (r["host"] or "", r["path"] or "", r["rule"], r["verdict"]) for r in url_rules.judge_urls(spark, df, table, str(tmp_path)).collect()}
    assert got == {i: read(url) for i, url in enumerate(urls)}


def test_empty_tables(spark, tmp_path):
    docs = _docs(spark, ["x"]).limit(0)
    assert jaccard_join.one_per_group(spark, docs, f"{tmp_path}/a").isEmpty()
    assert exact_dedup.exact_copies(spark, docs, f"{tmp_path}/b").isEmpty()
    assert line_runs.without_repeated_runs(spark, docs, f"{tmp_path}/c").isEmpty()
    assert mixing.repeat_to_weights(docs, mixing.flattened_weights(docs)).isEmpty()
    assert packing.pack_documents(docs).isEmpty()
    assert language.in_a_known_language(docs).isEmpty()
    pages = spark.createDataFrame([], "page_id long, url string, payload string, html string")
    warc.write_archives(pages, f"{tmp_path}/d", "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, f"{tmp_path}/d").isEmpty()
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    assert url_rules.judge_urls(spark, pages, rules, f"{tmp_path}/e").isEmpty()
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()
