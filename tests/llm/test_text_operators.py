"""Text operators against brute force, round trips and held-out accuracy, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_contaminated, drop_near_duplicates, drop_poor_texts
from logpulse.llm import queries
from logpulse.llm.contamination import find_contamination
from logpulse.llm.graph import components
from logpulse.llm.licences import MIT_TERMS, scan_licences
from logpulse.llm.mixing import mix_sources, plan_blocks
from logpulse.llm.near_duplicates import near_duplicates
from logpulse.llm.pseudonyms import Feistel, _check_digit, pseudonymise, replace_values
from logpulse.llm.quality_model import fit_rules, score_quality
from logpulse.llm.quality_rules import judge_quality
from logpulse.llm.repeated_windows import remove_repeats
from logpulse.llm.shared_passages import shared_passages
from logpulse.llm.toxicity import fit_chain, score_toxicity


def made_up_texts() -> list[tuple]:
    """Random words with copies, near copies, shared passages and odd rows, made up for these tests."""
    rng = random.Random(5)
    text = lambda n: [rng.choice("alpha beta gamma delta Eps zeta eta theta iota kappa".split()) + str(rng.randrange(60)) for _ in range(n)]
    passage, base = text(60), text(200)
    rows = [(i, " ".join(text(rng.randrange(0, 150)))) for i in range(30)]
    rows += [(100 + i, " ".join(text(30) + passage + text(20))) for i in range(4)]
    for i in range(12):
        near = list(base)
        for _ in range(i):
            near[rng.randrange(200)] = "changed"
        rows.append((200 + i, " \t".join(near)))
    rows += [(300, None), (301, ""), (302, " \n "), (303, "one"), (304, "ONE"), (None, "no id here"), (200, rows[34][1]),
             (305, "same " * 3000), (306, "same " * 2500)]
    return [(i, t, f"s{(i or 0) % 3}", "kept") for i, t in rows]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(made_up_texts(), "doc_id long, text string, source string, _id string").repartition(5)


def _words(text):
    return [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]


def test_repeated_windows_match_brute_force(texts):
    rows = [(-1 if i is None else i, _words(t)) for i, t, *_ in made_up_texts()]
    first: dict = {}
    for i, w in rows:
        for k in range(len(w) - 19):
            g = tuple(w[k:k + 20])
            first[g] = min(first.get(g, (i, k)), (i, k))
    want = []
    for i, w in rows:
        gone = {j for k in range(len(w) - 19) if first[tuple(w[k:k + 20])] < (i, k) for j in range(k, k + 20)}
        want.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    got = remove_repeats(texts).select(F.coalesce("doc_id", F.lit(-1)), "n_words", "n_removed", "text")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_near_duplicates_match_brute_force(texts):
    sets = {}
    for i, t, *_ in made_up_texts():
        w = _words((t or "").lower())
        sets[i] = {tuple(w[k:k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set()
    order = sorted(sets, key=lambda i: -1 if i is None else i)
    root = {i: i for i in order}
    for _ in order:
        for a in order:
            for b in order:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b], key=order.index)
    got = near_duplicates(texts, 85, 3).collect()
    assert len(got) == len(made_up_texts())
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), root[i], root[i] == i) for i in order}


def test_shared_passages_are_found_whole(texts):
    found = {r.doc_id: (r.start_word, r.end_word) for r in shared_passages(texts).collect()}
    assert all(found[100 + i] == (30, 90) for i in range(4))
    assert not set(found) & set(range(30)) and {305, 306} <= set(found)


@pytest.mark.parametrize("most", [20_000, 3])
def test_shared_passages_match_brute_force_around_common_lines(spark, monkeypatch, most):
    monkeypatch.setattr("logpulse.llm.shared_passages.MOST", most)
    rng = random.Random(8)
    some = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    lines = [some(12) for _ in range(10)]
    rows = [(i, some(60) + lines[i // 2 % 10] + some(60)) for i in range(300)]
    for i in range(0, 200, 2):  # pairs that share 38 words before a line, and the line
        rows[i + 1][1][22:60] = rows[i][1][22:60]
    twice = some(55)
    rows += [(400, some(9) + twice + some(50) + twice + some(70)), (401, twice + some(3)), (402, ["-"] * 130 + twice[:30]), (403, some(5) + ["-"] * 70 + twice[:30])]
    owners: dict = {}
    for i, w in rows:
        for k in range(len(w) - 49):
            owners.setdefault(tuple(w[k:k + 50]), set()).add(i)
    want = []
    for i, w in rows:
        for k in range(len(w) - 49):
            if len(owners[tuple(w[k:k + 50])]) > 1:
                if want and want[-1][0] == i and k <= want[-1][2]:
                    want[-1][2] = k + 50
                else:
                    want.append([i, k, k + 50])
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    found = shared_passages(docs).collect()
    assert sorted([r.doc_id, r.start_word, r.end_word] for r in found) == want and len(want) == 205
    assert all(r.other_doc_id == r.doc_id ^ 1 for r in found if r.doc_id < 300)


def test_shared_passages_shuffle_a_few_times_the_texts(spark):
    rng = random.Random(4)
    some = lambda n: [f"{rng.randrange(10**7):x}" for _ in range(n)]
    texts = [some(400) for _ in range(1000)]  # made up; each second text is the one before with every 80th word changed
    for a, b in zip(texts[::2], texts[1::2]):
        b[:] = [w if i % 80 else b[i] for i, w in enumerate(a)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    files = lambda: {f: f.stat().st_size for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*.data")}
    before = files()
    assert shared_passages(docs).count() == 5000
    assert sum(size for f, size in files().items() if f not in before) < 4 * sum(len(" ".join(w)) for w in texts)


def test_contamination_counts_hit_words(spark, texts):
    passage = _words(dict((r[0], r[1]) for r in made_up_texts())[100])[30:90]
    items = [(1, " ".join(passage[:25])), (2, " ".join(passage[20:40]).upper()), (3, "one"), (4, None), (5, "not there at all")]
    got = {r.doc_id: r for r in find_contamination(texts, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert [(got[100 + i].n_hit, got[100 + i]["items"], got[100 + i].contaminated) for i in range(4)] == [(40, ["1", "2"], True)] * 4
    assert got[304].contaminated and not got[300].contaminated and got[300].n_words == 0


def test_quality_statistics_and_verdicts(spark):
    clean = "the cat sat on the mat and then it was gone from there " .split()
    good = " ".join(w + ("" if i % 3 else chr(97 + i % 26)) for i, w in enumerate(clean * 6))
    rows = [(1, "a b c a b c\na b\n\na b\n#$"), (2, None), (3, good), (4, " ".join(f"x{i}%%%" for i in range(80)))]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].word_chars, got[1].n_symbols, got[1].n_dup_lines, got[1].n_repeat_words) == (11, 12, 2, 1, 8)
    assert got[2].base_failed and not got[2].kept and got[4].failed_rules[0] == "symbols_per_word" and not got[4].base_failed


def test_pseudonyms_keep_format_links_and_the_way_back(spark):
    # All personal data is made up.
    rows = [(1, "ann@mail.example.com 4111111111111111 2024-02-29 10.0.0.1 +1 (555) 555-0199"), (2, "again 4111111111111111"), (3, None), (4, "")]
    df = spark.createDataFrame(rows, "n_values long, text string")
    new = pseudonymise(df, "test key")
    a, b, c, d = new.collect()
    assert a.n_values == 5 and re.fullmatch(r"\w{3}@mail\.example\.com \d{16} \d{4}-\d\d-\d\d [\d.]+ \+1 \(\d{3}\) \d{3}-\d{4}", a.text)
    assert a.text.split()[1] == b.text.split()[1] != "4111111111111111" and (c.text, d.text) == (None, "")
    assert [r.text for r in pseudonymise(new, "test key", back=True).collect()] == [t for _, t in rows]
    assert all(sorted(Feistel(b"k").permute("x", i, n) for i in range(n)) == list(range(n)) for n in (1, 2, 10, 97))


def test_pseudonyms_for_more_spellings():
    # All personal data is made up.
    there, back = Feistel(b"k"), Feistel(b"k", back=True)
    for text in ("12/31/1999", "31-12-1999", "03/04/2001", "123-45-6789", "899-99-9999", "665-01-0001", "667-01-0001", "01 42 68 53 00", "+33 1 42 68 53 00", "01.42.68.53.00"):
        new, found = replace_values(f"so {text}, yes", there)
        assert found == 1 and text not in new and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"so {text}, yes")
        assert replace_values(new, back) == (f"so {text}, yes", 1)
    assert replace_values("01 42 68 53 00", there)[0][1:] == replace_values("+33 1 42 68 53 00", there)[0][4:]
    assert replace_values("31/31/1999 666-12-1234", there)[1] == 0


def test_ordinary_numbers_stay():
    for text in ("10 000 000 habitants", "1990-1995 2000", "ISBN 9781234567897", "ts 1700000000000", "4111111111111112", "9111111111111111", "see 100 200 3000"):
        assert replace_values(text, Feistel(b"k")) == (text, 0)


def test_cards_and_phones_stay_valid():
    # All personal data is made up.
    rng = random.Random(6)
    there, back = Feistel(b"k"), Feistel(b"k", back=True)
    shapes = ["(2##) 3##-####", "5##-9##-####", "020 7### ####", "(030) ### ####", "+44 20 7### ####", "+4930#######", "+1 (555) 555-01##"]
    texts = [re.sub("#", lambda _: str(rng.randrange(10)), shape) for shape in shapes for _ in range(50)]
    for start, length in (("4", 16), ("55", 16), ("2720", 16), ("2221", 16), ("6011", 16), ("3528", 16), ("37", 15), ("305", 14)):
        body = start + "".join(str(rng.randrange(10)) for _ in range(length - 1 - len(start)))
        texts.append(body + _check_digit(body))
    texts.append("4111-1111-1111-1111")
    for text in texts:
        new, found = replace_values(text, there)
        assert found == 1 and new != text and replace_values(new, back) == (text, 1), text


def test_licences_in_any_spelling(spark):
    changed = "The MIT Licence (MIT)\n\nCopyright (c) 2020 A. Nobody\n\n" + MIT_TERMS.upper().replace(",", " ,").replace("SUBLICENSE", "sub-licence")
    rows = [(1, changed.replace("sub-licence", "sub-license")), (2, "text\nReleased under the MIT License!"), (3, None), (4, MIT_TERMS[:-30])]
    got = {r.doc_id: (r.licence, r.notices) for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("MIT", ["MIT"]), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}


def test_mixture_stays_within_a_block_of_its_weights(texts):
    for weights in ({"a": 0.7, "b": 0.2, "c": 0.1}, {"a": 50, "b": 30, "c": 1, **{f"x{i}": 0.5 + i for i in range(17)}},
                    {"a": 0.5, **{f"x{i}": 0.5 / 1200 for i in range(1200)}}):
        total, done = sum(weights.values()), dict.fromkeys(weights, 0)
        for slot, (s, block, lasting) in zip(range(1, 20_001), plan_blocks(weights, dict.fromkeys(weights, 10**6), 10)):
            assert lasting and block == done[s]
            done[s] += 1
            assert abs(done[s] - weights[s] * slot / total) < 1 + 1e-6
            if slot % 500 == 0:
                assert all(abs(done[x] - weights[x] * slot / total) < 1 + 1e-6 for x in weights)
    assert sorted(plan_blocks({"a": 1, "b": 3}, {"a": 25, "b": 20}, 10)) == [("a", 0, True), ("a", 1, False), ("a", 2, False), ("b", 0, True), ("b", 1, True), ("b", 2, False)]
    mixed = mix_sources(texts, {"s0": 2, "s1": 1, "s2": 1}, block_chars=500)
    assert mixed.count() == len(made_up_texts()) and mixed.columns[:4] == texts.columns
    assert mix_sources(texts.limit(0)).count() == 0
    many = mix_sources(texts.withColumn("source", F.col("doc_id").cast("string")), block_chars=500)
    assert many.count() == len(made_up_texts()) and many.filter("not share <=> coalesce(source, '(others)')").count() == 0


def test_classifiers_on_held_out_texts(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    quality = queries.quality_scores(spark, mid_dir).filter("held_out").join(labels, "doc_id")
    assert quality.filter("predicted = quality").count() >= 0.95 * quality.count()
    toxic = queries.toxicity_scores(spark, mid_dir).withColumnRenamed("toxic", "flagged").join(labels, "doc_id")
    assert toxic.filter("toxic = 0 and not flagged").count() >= 0.98 * toxic.filter("toxic = 0").count()
    assert toxic.filter("toxic = 1 and flagged").count() >= 0.7 * toxic.filter("toxic = 1").count()


def test_rare_abuse_is_learned_but_copies_are_not(spark):
    # Made-up texts: 2 percent are toxic, each with one of three insults; one toxic text has 60 copies.
    rng = random.Random(3)
    some = lambda: " ".join(f"word{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(8))}" for _ in range(30))
    rows = [(i, some() + (f" {['dimwit', 'numbskull', 'blockhead'][i // 50 % 3]}" if i % 50 == 0 else ""), int(i % 50 == 0)) for i in range(6000)]
    rows += [(7000 + i, "lonely sentence about harbours", 1) for i in range(60)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    chain = fit_chain(examples, ["toxic"])
    assert {"dimwit", "numbskull", "blockhead"} <= set(chain.words.vocabulary) and not {"lonely", "harbours"} & set(chain.words.vocabulary)
    new = spark.createDataFrame([(1, some() + " dimwit"), (2, some() + " blockhead"), (3, some()), (4, some())], "doc_id long, text string")
    assert [r.toxic > 0.5 for r in score_toxicity(new, chain).orderBy("doc_id").collect()] == [True, True, False, False]


def test_empty_tables(spark, texts):
    none = texts.limit(0)
    assert [f(none).count() for f in (near_duplicates, remove_repeats, shared_passages, scan_licences, judge_quality)] == [0] * 5
    model = fit_rules(none.select("text", F.lit(1).alias("label")))
    assert score_quality(texts, model).filter("score between 0 and 1").count() == len(made_up_texts())
    assert hashlib.sha256(b"").hexdigest() == remove_repeats(texts).filter("doc_id = 300").select(F.sha2("text", 256)).first()[0]
    chain = fit_chain(none.withColumns({"a": F.lit(1), "b": F.lit(0)}).union(texts.limit(5).withColumns({"a": F.lit(1), "b": F.lit(0)})), ["a", "b"])
    assert score_toxicity(texts, chain).count() == len(made_up_texts())


def test_documents_are_kept_without_usable_labels(spark, texts, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert drop_poor_texts(spark, texts, str(tmp_path)).count() == len(made_up_texts())


def test_components_of_a_chain_and_a_star(spark):
    links = [(1, 2), (2, 3), (3, 4), (4, 5), (9, 7), (8, 7), (7, 7)]
    table = spark.createDataFrame(links, "u long, v long")
    whole = {r.node: r.component for r in components(table).collect()}
    assert whole == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 7: 7, 8: 7, 9: 7}


def test_near_copies_take_a_few_comparisons_each(spark, monkeypatch):
    """A cloud of made-up copies near the limit, where comparing all pairs would take half its size for each copy."""
    from logpulse.llm import near_duplicates as module

    rng, pairs, confirm = random.Random(3), [0], module._confirmed
    base = [f"w{k}" for k in range(300)]

    def counted(candidates, sets, percent):
        pairs[-1] += candidates.count()
        return confirm(candidates, sets, percent)

    monkeypatch.setattr(module, "_confirmed", counted)
    for size in (150, 300):
        rows = [(i, " ".join(f"x{rng.random()}" if rng.random() < 0.022 else w for w in base)) for i in range(size)]
        sets = [{tuple(w[k:k + 5]) for k in range(296)} for w in (t.split() for _, t in rows)]
        group = list(range(size))
        for a in range(size):
            for b in range(a):
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    low, high = sorted((group[a], group[b]))
                    group = [low if g == high else g for g in group]
        pairs[-1] = 0
        found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
        assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))
        assert pairs[-1] <= 5 * size


def test_stages_keep_columns_of_any_name(spark, scratch_dir):
    """Copies, a benchmark passage and odd rows, all made up, in a table whose columns bear working names."""
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join(words)), (2, " ".join(words)), (3, " ".join(f"b{i}" for i in range(20))), (4, None), (5, ""), (6, "a short text")]
    clashes = ["_id", "_key", "_kept", "text_key", "row", "id", "key", "kept_id", "found_id", "found_key", "class"]
    docs = spark.createDataFrame([(*r, *clashes) for r in rows], ["doc_id", "text", *clashes])
    spark.createDataFrame([("q", " ".join(f"B{i}" for i in range(20)))], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for stage, left in ((drop_near_duplicates, [1, 3, 4, 5, 6]), (drop_contaminated, [1, 2, 2, 4, 5, 6])):
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == left
        assert all(tuple(r)[2:] == tuple(clashes) for r in kept.collect())
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0
