"""Deduplication operators against direct computations on small tables."""

import itertools
import random
from collections import defaultdict

import pytest
import xxhash

from cdrflow.llm import exact_dedup, simhash_dedup, substring_dedup
from cdrflow.llm.components import connected_components
from cdrflow.workspace import materialize

SCHEMA = "doc_id long, text string, kept string, count long"


def table(spark, texts):
    return spark.createDataFrame([(i, text, "x", None) for i, text in texts], SCHEMA)


def smallest_reachable(nodes, linked):
    names = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and names[a] != names[b]:
                    names[a] = names[b] = min(names[a], names[b])
                    changed = True
    return names


def test_exact_groups_with_nulls_ties_and_clashing_columns(spark):
    prefix = "p" * 300
    texts = [(1, None), (2, ""), (3, "a"), (4, "b"), (5, "a"), (6, prefix + "x"), (7, prefix + "y"), (8, prefix + "x"), (9, "A")]
    docs = table(spark, texts)
    rows = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs).collect()}
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[text or ""].append(doc_id)
    assert rows == {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    left = exact_dedup.drop_duplicates(docs.union(table(spark, [(None, "a")])))
    assert left.columns == docs.columns
    assert {row.doc_id for row in left.collect()} == {2, 4, 5, 7, 8, 9}
    assert exact_dedup.duplicate_groups(docs.where("false")).count() == 0


def test_repeated_rows_give_equal_rows(spark):
    docs = table(spark, [(1, "a"), (1, "a"), (2, "b")])
    rows = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs).collect())
    assert rows == [(1, 1, 2, True), (1, 1, 2, True), (2, 2, 1, True)]
    near = sorted((r.doc_id, r.component_id) for r in simhash_dedup.near_duplicates(docs).collect())
    assert near == [(1, 1), (1, 1), (2, 2)]


@pytest.mark.parametrize("drop", [exact_dedup.drop_duplicates, simhash_dedup.drop_near_duplicates])
def test_one_row_of_each_text_stays_where_ids_repeat_or_are_missing(spark, drop):
    a, b, c, d, e = (" ".join(f"{kind}{n}" for n in range(30)) for kind in "abcde")
    rows = [(1, a), (2, a), (1, b), (2, c), (3, d), (3, d), (None, d), (None, e), (None, e), (4, None), (4, ""), (None, "")]
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, digest string")
    left = [(r.doc_id, r.text or "") for r in drop(docs).collect()]
    keeper = 2 if drop is exact_dedup.drop_duplicates else 1
    assert sorted(left, key=str) == sorted([(keeper, a), (1, b), (2, c), (3, d), (None, e), (4, "")], key=str)
    assert drop(docs).columns == docs.columns


@pytest.mark.parametrize("paired_group", [64, 1])
def test_links_of_fingerprints_match_all_pairs(spark, paired_group):
    random.seed(5)
    prints = {}
    for doc_id in range(120):  # families of fingerprints a few bits apart
        value = random.getrandbits(64) if doc_id % 12 == 0 else value ^ sum(1 << b for b in random.sample(range(64), doc_id % 4))
        prints[doc_id] = value
    rows = [(v - (1 << 64) if v >> 63 else v, i) for i, v in {v: i for i, v in reversed(prints.items())}.items() for v, i in [(i, v)]]
    frame = spark.createDataFrame(rows, "fingerprint long, first_id long")
    links = simhash_dedup._links(frame, paired_group)
    found = {row.node: row.component for row in connected_components(links).collect()}
    ids = [i for _, i in rows]
    expected = smallest_reachable(ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: found.get(i, i) for i in ids} == expected


def depth(line):
    return len(line) - len(line.lstrip(" :+-"))


def sent_to_every_task(plan):
    """The parts of a physical plan below each broadcast."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            below = itertools.takewhile(lambda part: depth(part) > depth(line), lines[i + 1 :])
            yield "\n".join(below)


def test_finer_signatures_are_not_sent_to_every_task(spark):
    frame = spark.createDataFrame([(i, i) for i in range(16)], "fingerprint long, first_id long")
    plan = simhash_dedup._links(frame, 1)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan
    assert not [part for part in sent_to_every_task(plan) if "Generate" in part]


def test_signatures_are_not_sent_to_every_task(spark, monkeypatch):
    written = {}

    def noted(df, purpose):
        written[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return materialize(df, purpose)

    monkeypatch.setattr(simhash_dedup, "materialize", noted)
    simhash_dedup._links(spark.createDataFrame([(i, i) for i in range(16)], "fingerprint long, first_id long"), 64)
    assert "Generate" in written["simhash-signatures"]
    assert not list(sent_to_every_task(written["simhash-signatures"]))


def test_fingerprint_of_few_words():
    assert simhash_dedup.fingerprint(None) == simhash_dedup.fingerprint(" \n") == 0
    assert simhash_dedup.fingerprint("One  two") == simhash_dedup.fingerprint("one\ttwo") != 0
    long = "w1 w2 w3 w4 " * 50_000
    assert simhash_dedup.fingerprint(long) == simhash_dedup.fingerprint("w1 w2 w3 w4 " * 40_000)


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    rows = connected_components(spark.createDataFrame(chain + hub, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}
    assert len(rows) == 122


def expected_repeats(texts, window):
    seen, result = set(), {}
    for doc_id, text in sorted(texts):
        words = (text or "").split()
        covered = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                covered[i : i + window] = [True] * window
            seen.add(run)
        result[doc_id] = (len(words), sum(covered), " ".join(w for w, c in zip(words, covered) if not c))
    return result


@pytest.mark.parametrize("held", [substring_dedup.HELD_WINDOWS, 50])
def test_repeated_passages_match_a_direct_search(spark, held):
    random.seed(3)
    words = [f"w{i}" for i in range(40)]
    shared = random.choices(words, k=30)
    texts = [(i, " ".join(random.choices(words, k=random.randrange(60)) + shared[random.randrange(12) :])) for i in range(40)]
    texts += [(50, None), (51, ""), (52, "same " * 70), (53, texts[0][1]), (54, "short text")]
    docs = table(spark, texts).repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in substring_dedup.remove_repeats(docs, held_windows=held).collect()}
    assert found == expected_repeats(texts, 20)


def test_equal_rows_do_not_remove_each_other(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = substring_dedup.remove_repeats(table(spark, [(1, text), (1, text), (2, text)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(1, 0), (1, 0), (2, 30)]


def test_every_row_of_a_repeated_id_is_returned_once(spark):
    from cdrflow.llm import queries
    from cdrflow.workspace import new_folder

    folder = new_folder(spark, "tables")
    rows = [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, ""), (5, "b"), (5, "c")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = sorted((r.doc_id, r.keep_id, r.kept) for r in queries.duplicate_documents(spark, folder).collect())
    assert found == [(1, 2, False), (1, 2, False), (2, 2, True), (3, 4, False), (4, 4, True), (5, 5, True), (5, 5, True)]


@pytest.mark.parametrize("held", [1, 1_000])
def test_texts_of_one_id_lose_only_their_own_repeats(spark, held):
    shared, clean = "a b c d e f", "p q r s t u v w x y z"
    docs = table(spark, [(1, shared), (2, f"{clean} {shared}"), (2, "k l m"), (2, clean[::-1]), (2, "k l m")])
    rows = substring_dedup.remove_repeats(docs, window=4, held_windows=held).collect()
    assert sorted(r.kept for r in rows) == sorted([shared, clean, "k l m", clean[::-1], "k l m"])


def plain_fingerprint(text):
    """A bit is set where over half of the shingles' hashes have it."""
    found = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_count_of_each_bit():
    random.seed(8)
    for n in range(60):
        text = " ".join(random.choices(["One", "two", "É", "x-y", "7", "the"], k=n))
        assert simhash_dedup.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("drop", [exact_dedup.drop_duplicates, simhash_dedup.drop_near_duplicates])
def test_columns_of_any_name_are_kept(spark, drop):
    schema = "doc_id long, text string, `meta.url` string, `a``b` int, count int"
    docs = spark.createDataFrame([(1, "same", "u", 1, 1), (2, "same", "v", 2, 2), (3, "same", "v", 2, 2), (3, "same", "v", 2, 2)], schema)
    left = drop(docs)
    assert left.columns == docs.columns and left.count() == 1
    assert drop(docs.where("false")).count() == 0
