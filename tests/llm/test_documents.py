"""Operators on documents against plain versions, on small made-up texts with odd cases among them."""

import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dermalake.llm import contamination, likelihood, language, mixing, privacy, quality, sharding, simhash, substrings
from tests.llm import brute


def prose(seed, n, vocabulary=3000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


LONG = prose(1, 4000)
COPIED = prose(2, 300)
# Invented texts: copies, near copies, shared passages, repeats, nothing at all, odd spaces, control characters.
TEXTS = {
    1: None, 2: "", 3: " \t\n", 4: "One", 5: COPIED, 6: COPIED, 7: COPIED.replace("w1", "w2", 1), 8: LONG,
    9: prose(3, 60) + "\n" + " ".join(COPIED.split()[40:90]), 10: "la " * 200, 11: "a\x0bb\x0cc\x1fd e f " * 9,
    12: "same line here\n" * 5 + "ÄÖ # $ <b>\n\n  \nSAME line here", 13: prose(4, 34), 14: prose(5, 35), 15: "\U0001f600 x " * 40,
}


def test_quality_measures(documents):
    got = quality.apply_quality_rules(documents(TEXTS)).collect()
    found = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
             for r in got}
    assert found == {k: brute.quality(t) for k, t in TEXTS.items()}


def test_lines_of_many_documents_are_removed_and_depleted_documents_rejected(documents):
    common = "\n".join(prose(90 + i, 20) for i in range(4))
    texts = {i: prose(i, 150) + "\n" + common for i in range(6)} | {9: common + "\n" + prose(9, 10)}
    # Exact copies count once, so the copied text keeps its lines.
    texts |= {20 + i: prose(77, 90) for i in range(8)}
    docs = documents(texts)
    kept = {r["doc_id"]: r["kept"] for r in quality.apply_quality_rules(docs, limit=5).collect()}
    assert [k for k, v in kept.items() if not v] == [9]
    left = {r["doc_id"]: r["text"] for r in quality.without_frequent_lines(docs, limit=5).collect()}
    assert left[0] == prose(0, 150) and left[9] == prose(9, 10) and left[20] == texts[20]


def test_lines_are_judged_by_their_share_of_the_host(documents):
    # Invented hosts: two small ones and one without a name with a footer in every document, and a large one where few share it.
    footer = prose(91, 80)
    sizes = {"small": (8, 8), "other": (30, 30), None: (12, 12), "large": (900, 7)}
    rows = [(f"{host} {i}", host, i < n) for host, (size, n) in sizes.items() for i in range(size)]
    docs = documents([(k, prose(name, 60) + ("\n" + footer) * held, "en", host) for k, (name, host, held) in enumerate(rows)])
    kept = {r["doc_id"]: (r["kept"], r["n_removed_chars"]) for r in quality.apply_quality_rules(docs).collect()}
    assert kept == {k: (host == "large", 0 if host == "large" else len(footer)) for k, (_, host, _) in enumerate(rows)}
    left = {r["doc_id"]: r["text"] for r in quality.without_frequent_lines(docs).collect()}
    assert left == {k: prose(name, 60) + ("\n" + footer) * (held and host == "large") for k, (name, host, held) in enumerate(rows)}


def test_fingerprints_and_groups(documents):
    rows = {r["doc_id"]: r for r in simhash.near_duplicate_groups(documents(TEXTS)).collect()}
    codes = {k: brute.fingerprint(t) for k, t in TEXTS.items()}
    assert {k: r["fingerprint"] % 2**64 for k, r in rows.items()} == codes
    assert {k: r["component_id"] for k, r in rows.items()} == brute.components(codes)


def test_tree_links_equal_all_pairs():
    rng = random.Random(6)
    centre = rng.getrandbits(64)
    flip = lambda code, n: code ^ sum(1 << b for b in rng.sample(range(64), n))
    codes = {rng.getrandbits(64) for _ in range(900)} | {flip(centre, rng.randrange(1, 7)) for _ in range(900)}
    codes = simhash.np.array(sorted(codes), simhash.np.uint64)
    group = {i: i for i in range(len(codes))}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in simhash.near_links(codes, 4):
        for x, y in zip(a, b):
            group[root(int(x))] = root(int(y))
    want = brute.components(dict(enumerate(map(int, codes))))
    names = {}
    assert all(names.setdefault(root(i), want[i]) == want[i] for i in group)
    assert len(names) == len(set(want.values()))


def test_one_document_of_each_group_stays(documents):
    docs = documents(TEXTS).union(documents({5: COPIED})).withColumn("component_id", F.lit("mine"))
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = brute.components({k: brute.fingerprint(t) for k, t in TEXTS.items()})
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_texts_that_share_an_id_or_have_none_are_told_apart(documents):
    rows = [(1, COPIED), (1, LONG), (1, LONG), (2, LONG + " end"), (None, prose(7, 90)), (None, prose(7, 90)), (None, COPIED)]
    docs = documents([(k, t, "en", "s") for k, t in rows])
    kept = [(r["doc_id"], r["text"]) for r in simhash.without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, COPIED), (1, LONG), (None, prose(7, 90))], key=str)


def test_shards_lose_no_pair(spark):
    rng = random.Random(12)
    signed = lambda code: code - (1 << 64) * (code >> 63)
    pairs = [(c, c ^ sum(1 << b for b in rng.sample(range(64), 4))) for c in (rng.getrandbits(64) for _ in range(500))]
    table = spark.createDataFrame([(signed(a), signed(b)) for a, b in pairs], "a long, b long")
    shared = F.arrays_overlap(simhash.block_pairs(F.col("a"), 4), simhash.block_pairs(F.col("b"), 4))
    assert table.where(shared).count() == 500


def test_repeated_passages(documents):
    got = substrings.remove_repeated_passages(documents(TEXTS)).collect()
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], brute.sha(r["kept_text"])) for r in got}
    assert found == brute.without_repeats(TEXTS)


def test_personal_data_patterns_and_repeats(documents):
    texts = TEXTS | {  # invented personal data
        30: "mail jo.doe42@mail.example.com, later jo.doe42 again; +49 (30) 123-4567 or 030 1234567. 1.2.3.4.5.6.7.8 256.1.1.1",
        31: "card 4111 1111 1111 1111 4111111111111112 a@b a@@b.c x@y.z.@q.r %@-.- " + "9" * 3000 + "@" + "a" * 3000 + "@b.co",
    }
    rows = {r["doc_id"]: r for r in privacy.find_personal_data(documents(texts)).collect()}
    plain = lambda spans: [tuple(s) for s in spans]
    assert {k: plain(r["base"]) for k, r in rows.items()} == {k: brute.personal_data(t) for k, t in texts.items()}
    assert all(set(plain(r["base"])) <= set(plain(r["spans"])) for r in rows.values())
    added = [texts[30][s["start"]:s["end"]] for s in rows[30]["spans"] if s not in rows[30]["base"]]
    assert "jo.doe42" in added and "030 1234567" in added
    assert not rows[8]["spans"]


@pytest.mark.parametrize("again", ["maria1985", "030 7654321"])
def test_every_repeat_of_personal_data_is_found(documents, again):
    # Invented personal data: one clear mention before, between or after its repeats.
    clear = "maria1985@web.example and +49 (30) 765-4321"
    texts = {n * 100 + at: " so ".join([again] * at + [clear] + [again] * (n - at)) for n in (1, 2, 5, 50) for at in (0, 1, n)}
    # Numbers of the same look that are no phone numbers
    rows = privacy.find_personal_data(documents(texts | {9999: " x ".join(f"{i:03} 5550000" for i in range(900))})).collect()
    added = {r["doc_id"]: len(r["spans"]) - len(r["base"]) for r in rows}
    assert added == {k: k // 100 for k in texts} | {9999: 0}


def test_benchmark_items_inside_documents(spark, documents):
    items = [(1, prose(50, 20)), (2, prose(51, 60)), (3, None), (4, "Two words"), (5, prose(50, 20)), (6, ""),
             (None, prose(52, 30)), (7, "just one, two three")]
    partly = " ".join(prose(51, 60).split()[:52])
    texts = TEXTS | {40: LONG + " " + items[0][1].upper().replace(" ", ", ") + " " + LONG, 41: partly, 42: "two  WORDS!",
                     43: " ".join(prose(51, 60).split()[:40]), 44: "Then " + prose(52, 30), 45: "It says: two words.", 46: "two. Other words",
                     47: LONG + " just ONE two three " + LONG, 48: "one two three"}
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(texts)
    got = {(r["doc_id"], r["item_id"]): round(r["containment"], 9)
           for r in contamination.contaminated_documents(docs, bench).collect()}
    want = {(k, i): round(c, 9) for k, t in texts.items() for i, s in items if (c := brute.containment(t, s)) >= 0.8}
    assert got == want and {k for k, _ in got} == {40, 41, 42, 44, 45, 47}
    clean = contamination.without_benchmark_items(docs, bench)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == set(texts) - {40, 41, 42, 44, 45, 47}


def test_mix_meets_targets_and_limits(documents):
    rng = random.Random(8)
    rows = [(i, prose(i, rng.randrange(1, 40)), "en", rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    rows += [(5000, None, "en", "a"), (5001, prose(1, 9), "en", "tiny"), (5002, "", None, "void")]
    docs = documents(rows)
    got = mixing.mix(docs).collect()
    sizes = {}
    for r in got:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    weights = dict(zip(sorted(filter(None, sizes)) + [None], [5, 2, 1] * 3))
    target, left, capped = {}, sum(sizes.values()), set()
    while over := {s for s in sizes if s not in capped
                   and left * weights[s] / sum(weights[x] for x in sizes if x not in capped) > 3 * sizes[s]}:
        capped |= over
        left -= sum(3 * sizes[s] for s in over)
    for s in sizes:
        target[s] = 3 * sizes[s] if s in capped else left * weights[s] / sum(weights[x] for x in sizes if x not in capped)
    for s in sizes:
        mine = [r for r in got if r["source"] == s]
        assert all(abs(r["target"] - target[s]) < 1e-6 and r["source_size"] == sizes[s] and r["copies"] <= 3 for r in mine)
        assert abs(sum(r["size"] * r["copies"] for r in mine) - target[s]) <= 40
    again = mixing.mix(docs.repartition(7)).collect()
    assert {(r["doc_id"], r["copies"]) for r in again} == {(r["doc_id"], r["copies"]) for r in got}
    assert mixing.mixed(docs).count() == sum(r["copies"] for r in got)


def test_empty_documents_are_repeated_no_more_than_others(documents):
    rows = [(i, None if i % 2 else "", "en", "b") for i in range(60)] + [(99, "few words", "en", "b"), (100, prose(1, 900), "en", "a")]
    times = {}
    for r in mixing.mixed(documents(rows)).collect():
        times[r["doc_id"]] = times.get(r["doc_id"], 0) + 1
    assert {times[i] for i in range(60)} == {3} and times[99] == 3


def test_shards_are_even_and_stable():
    names = sharding.shard_names(10)
    size = sharding.next_prime(1001)
    full, less = sharding.fill_slots(names, size), sharding.fill_slots(names[:-1], size)
    assert max(map(full.count, range(10))) - min(map(full.count, range(10))) <= 1
    moved = sum(a != b for a, b in zip(full, less) if a != 9)
    assert moved < 0.25 * size


def test_every_document_gets_one_shard(documents):
    docs = documents([(None, "a", "en", "s"), (None, None, "en", "s"), *[(i % 500, "x", "en", "s") for i in range(1000)]])
    got = sharding.place_on_shards(docs.withColumn("slot", F.lit("mine")), sharding.shard_names(4)).collect()
    assert len(got) == 1002 and {r["shard"] for r in got} == {0, 1, 2, 3} and got[0]["slot"] == "mine"
    assert len({(r["doc_id"], r["shard"]) for r in got if r["doc_id"] is not None}) == 500


def test_languages_of_held_out_texts(documents):
    # Invented languages: each has its own syllables.
    syllables = {"xa": ["tho", "ing", "er", "the"], "yo": ["ción", "os", "ñe", "rra"], "zu": ["sch", "ung", "über", "ein"]}
    rng = random.Random(9)
    say = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(n))
    rows = [(i, say(lang, rng.randrange(1, 60)), lang, "s") for i, lang in enumerate(list(syllables) * 60)]
    model = language.train(documents([*rows, (900, None, "xa", "s"), (901, "12 !", "yo", "s"), (902, "er", None, "s")]))
    wanted = [lang for lang in syllables for _ in range(50)]
    names, scores = model.predict([say(lang, 5) for lang in wanted])
    assert sum(a == b for a, b in zip(names, wanted)) >= 0.95 * len(wanted) and 0 <= min(scores) <= max(scores) <= 1
    assert model.predict([None, "", "12 - !"])[0] == ["und"] * 3
    assert language.train(documents([(1, "x", None, "s")])).predict(["x"])[0] == ["und"]


def test_documents_stay_where_no_language_is_labelled(spark, documents):
    docs = documents([(i, t, None, "s") for i, t in enumerate(["one", "два", "三", "12 - !", "", None])])
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1, 2}


def test_long_numbers_and_many_addresses(documents):
    # Invented personal data, in texts that once took too long or stopped the search
    many = " ".join(f"user{i}x@mail{i % 7}.example" for i in range(50_000)) + " ask user77x or user49999x, not user5x5"
    texts = {1: f"at {'0' * 5000}1.2.3.{'0' * 9000} or {'7' * 5000}.1.1.1", 2: many}
    started = time.monotonic()
    rows = {r["doc_id"]: r for r in privacy.find_personal_data(documents(texts)).collect()}
    assert time.monotonic() - started < 60
    assert {k: [tuple(s) for s in r["base"]] for k, r in rows.items()} == {k: brute.personal_data(t) for k, t in texts.items()}
    assert {many[s["start"]:s["end"]] for s in rows[2]["spans"][50_000:] if s not in rows[2]["base"]} <= {"user77x", "user49999x"}
    assert len(rows[2]["spans"]) == 50_002


def test_empty_tables(spark, documents):
    docs = documents([])
    bench = spark.createDataFrame([], "item_id long, text string")
    for result in (quality.apply_quality_rules(docs), simhash.near_duplicate_groups(docs), substrings.remove_repeated_passages(docs),
                   privacy.find_personal_data(docs), contamination.contaminated_documents(docs, bench), mixing.mix(docs),
                   sharding.place_on_shards(docs, ["one"]), simhash.without_near_duplicates(docs), mixing.mixed(docs),
                   docs.select(language.identify(language.train(docs), F.col("text"))),
                   docs.select(likelihood.pseudo_likelihood(docs, likelihood.train(docs), F.col("text")))):
        assert result.count() == 0
