"""Quality rules, language identification, near-duplicates and decontamination against plain versions."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from corpus_samples import ODD_TEXTS, SCHEMA, sentence
from pyspark.sql import functions as F

from tidewater.llm import contamination, language, near_duplicates, quality


def alnum_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


# Quality -----------------------------------------------------------------


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_plain_ones(make_docs):
    texts = [*ODD_TEXTS, "a b c d e f a b c d e", "x\ny\nx\n \n \nx", "# | <b> 5% &", *[sentence(i) for i in range(5)]]
    rows = quality.with_statistics(make_docs(texts)).select("doc_id", "stats.*").collect()
    assert [tuple(r)[1:6] for r in sorted(rows)] == [plain_statistics(t) for t in texts]


def test_quality_drops_outliers_and_keeps_the_rest(make_docs):
    good = [sentence(i, 60) for i in range(150)]
    bad = [" ".join(w + "###" for w in sentence(i, 60).split()) for i in range(5)]
    rows = quality.judge(quality.with_statistics(make_docs(good + bad + ["too short", None, "again and " * 30]))).collect()
    kept = {r["doc_id"] for r in rows if r["kept"]}
    assert kept == set(range(150))
    assert {r["doc_id"] for r in rows if r["base_failed"]} == {155, 156, 157}


def test_estimate_is_that_of_the_best_subset(spark):
    """Ten of thirteen points, chosen from all subsets by the determinant."""
    rng = np.random.default_rng(4)
    groups = {name: np.vstack([rng.normal(0, 1, (10, 5)) @ rng.normal(0, 1, (5, 5)), rng.normal(9, 3, (3, 5))]) for name in "ab"}
    rows = [(name, x.tolist(), [50.0, 40.0, 30.0, 20.0, 10.0]) for name, points in groups.items() for x in points]
    found = quality.fit_groups(spark.createDataFrame(rows, "grp string, x array<double>, shares_of array<double>").checkpoint()).collect()
    chance = np.diag(1 / (4 * np.array([50.0, 40.0, 30.0, 20.0, 10.0])))

    def volume(subset):
        return np.linalg.slogdet(np.cov(subset.T, bias=True) * quality.CORE_SCALE + chance)[1]

    for row in found:
        best = min((groups[row["grp"]][list(chosen)] for chosen in combinations(range(13), 10)), key=volume)
        assert row["volume"] == pytest.approx(volume(best)) and row["mean"] == pytest.approx(best.mean(0).tolist())


def test_odd_combinations_of_usual_values_are_outliers(spark):
    """Texts with longer words have more capitals here, but for one that has long words and few capitals."""

    def row(i, words, length, capitals):
        stats = dict.fromkeys(quality.STATISTICS, 0) | {"n_words": words, "word_chars": int(words * length), "n_upper": int(words * capitals), "n_lines": 100}
        return (i, "en", "web", tuple(stats[k] for k in quality.STATISTICS))

    rng = np.random.default_rng(6)
    usual = [row(i, 50_000, 5 + k, 0.5 + 0.25 * k + rng.normal(0, 0.01)) for i, k in enumerate(rng.normal(0, 0.2, 300))]
    odd = row(300, 50_000, 5.4, 0.4)
    assert min(r[3][6] for r in usual) < odd[3][6] and max(r[3][1] for r in usual) > odd[3][1]
    schema = f"doc_id bigint, lang string, source string, stats struct<{', '.join(f'{k}: bigint' for k in quality.STATISTICS)}>"
    judged = quality.judge(spark.createDataFrame([*usual, odd], schema)).collect()
    assert [r["doc_id"] for r in judged if not r["kept"]] == [300]


def test_quality_of_odd_and_empty_tables(spark, make_docs):
    docs = make_docs(ODD_TEXTS).unionByName(make_docs([(None, sentence(1)), (None, sentence(1))], lang=None, source=None))
    docs = docs.withColumns({name: F.concat(F.lit(name), "n_chars") for name in ("x", "stats", "kept", "distance", "base_failed", "_own", "doc")})
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id IS NULL").count() == 2
    assert kept.exceptAll(docs).count() == 0
    assert quality.keep_good_documents(spark.createDataFrame([], SCHEMA)).count() == 0


# Language ----------------------------------------------------------------

SAMPLES = {
    "en": "the weather was fine and they walked along the river with their friends until the evening came ",
    "de": "das wetter war schön und sie gingen mit ihren freunden am fluss entlang bis der abend kam ",
    "fr": "le temps était beau et ils marchaient avec leurs amis le long de la rivière jusqu'au soir ",
}


def test_language_of_held_out_texts(spark):
    rows = [(i, " ".join(np.random.default_rng(i).permutation(text.split() * 3)), lang, None, 1) for i, (lang, text) in enumerate(SAMPLES.items())]
    profiles = language.learn(spark.createDataFrame(rows, SCHEMA))
    assert profiles.languages == ["de", "en", "fr"]
    new = {"en": "their friends came with the river", "de": "der fluss war schön mit ihren freunden", "fr": "les amis de la rivière le soir"}
    asked = spark.createDataFrame([(i, t, None, None, 1) for i, t in enumerate(new.values())], SCHEMA)
    assert [r["lang_pred"] for r in language.identify(asked, profiles).orderBy("doc_id").collect()] == list(new)


def test_copies_of_a_text_count_once_in_the_sample(make_docs):
    copies = make_docs([sentence(i) for i in range(5)] * 200)
    sample = language.labelled_texts(copies).collect()
    assert sorted(r["text"] for r in sample) == sorted(sentence(i) for i in range(5))


def test_profiles_count_every_text(spark):
    drawn = np.random.default_rng(3).choice(list("abcdefghijklmnopqrstuvwxyz"), (9000, 12))
    texts = ["".join(letters) for letters in drawn]
    docs = spark.createDataFrame([(i, t, "en", None, 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    counts = Counter(g for codes in language.Letters().texts(pa.array(texts)) for g in language.grams(codes).tolist())
    ranked = sorted(counts, key=lambda g: (-counts[g], g))[: language.PROFILE_SIZE]
    for profiles in (language.learn(docs), language.profiles_of(language.labelled_texts(docs), at_once=1000)):
        places = dict(zip(profiles.grams.tolist(), profiles.places[0].tolist()))
        assert sorted(places, key=places.get) == ranked


def test_language_of_odd_texts_and_without_training(make_docs, spark):
    profiles = language.learn(make_docs([SAMPLES["en"]] * 3))
    rows = language.identify(make_docs(ODD_TEXTS), profiles).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in rows] == [not any(c.isalpha() for c in t or "") for t in ODD_TEXTS]
    assert all(0 <= r["lang_score"] <= 1 for r in rows)
    nothing = language.learn(make_docs([SAMPLES["en"]], lang=None))
    assert {r["lang_pred"] for r in language.identify(make_docs(["some text"]), nothing).collect()} == {"und"}
    assert language.keep_known_languages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_foreign_texts_go_and_short_clean_ones_stay(spark):
    mixed = lambda text, seed, n: " ".join(np.random.default_rng(seed).choice(text.split(), n))
    known = [(mixed(text, i, 5 + i), lang) for lang, text in SAMPLES.items() for i in range(60)]
    letters = np.random.default_rng(1).choice(list("abcdefghijklmnopqrstuvwxyz     "), 400)
    foreign = [
        "Biblioteka miejska otwiera się o dziewiątej rano i wielu studentów przychodzi wcześnie, aby znaleźć miejsce przy oknie.",
        "Kaupungin kirjasto avataan yhdeksältä aamulla ja monet opiskelijat tulevat aikaisin löytääkseen paikan ikkunan vierestä.",
        "".join(letters),
    ]
    short = ["the river", "their friends came", "der fluss war schön", "les amis de la rivière"]
    texts = [*known, *[(t, None) for t in [*short, *foreign]]]
    docs = spark.createDataFrame([(i, t, lang, None, 1) for i, (t, lang) in enumerate(texts)], SCHEMA)
    kept = {r["doc_id"] for r in language.keep_known_languages(docs).collect()}
    assert kept == set(range(len(known) + len(short)))


def test_out_of_place_distance_by_hand():
    profiles = language.Profiles(["a", "b"], np.array([5, 6, 7], np.uint64), np.array([[0, 1, 400], [400, 0, 1]]))
    text = np.array([1, 7, 7, 6, 1], np.uint64)
    top = language.top_grams(text, language.PROFILE_SIZE).tolist()
    assert top[0] == 7 and Counter(top).most_common(1)[0][1] == 1
    distance = {"a": 0, "b": 0}
    for place, gram in enumerate(top):
        for i, name in enumerate(profiles.languages):
            at = {5: 0, 6: 1, 7: 2}.get(gram)
            there = 400 if at is None else int(profiles.places[i, at])
            distance[name] += 400 if there == 400 else abs(there - place)
    best = min(distance, key=distance.get)
    assert language.nearest(text, profiles) == (best, pytest.approx(1 - distance[best] / (400 * len(top))))


# Near-duplicates ---------------------------------------------------------


def shingles(text):
    words = alnum_words(text)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def plain_groups(rows):
    """Links and groups by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    links = [set() for _ in rows]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and len(a & b) >= 0.8 * len(a | b):
                links[i].add(j)
                links[j].add(i)
    out = {}
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[rows[i][0]] = (min(rows[j][0] for j in seen), len(links[i]))
    return out


def near_copies():
    base = sentence(3, 120).split()
    texts = [" ".join([*base[:k], f"new{k}", *base[k + 1 :]]) for k in range(0, 120, 6)]
    return [*texts, *texts[:4], *[sentence(i, 90) for i in range(20, 40)], sentence(20, 90).upper() + "!", *ODD_TEXTS]


@pytest.mark.parametrize("block", [2048, 4])
def test_groups_and_links_equal_all_pairs(make_docs, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rows = [(i * 3, t) for i, t in enumerate(near_copies())]
    found = near_duplicates.similarity_join(make_docs(rows)).collect()
    assert {r["doc_id"]: (r["group_id"], r["n_links"]) for r in found} == plain_groups(rows)


def test_links_are_counted_once_beside_empty_blocks(make_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_GRAMS", 150)
    rows = [(2 * i + k, sentence(i, 90) + " end" * k) for i in range(12) for k in (0, 1)]
    found = near_duplicates.similarity_join(make_docs(rows)).collect()
    assert {r["doc_id"]: (r["group_id"], r["n_links"]) for r in found} == plain_groups(rows)


def test_one_of_each_group_stays(make_docs, spark):
    docs = make_docs([*near_copies(), (None, "no id"), (None, "no id"), (0, near_copies()[0])])
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    groups = plain_groups(list(enumerate(near_copies())))
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([*{g for g, _ in groups.values()}, None, None])
    assert near_duplicates.similarity_join(spark.createDataFrame([], SCHEMA)).count() == 0


def test_band_count_reaches_recall():
    for threshold, recall, rows in [(0.8, 0.999, 6), (0.5, 0.9, 3)]:
        bands = near_duplicates.bands_for(threshold, recall, rows)
        chance = lambda b: 1 - (1 - threshold**rows) ** b
        assert chance(bands) >= recall > chance(bands - 1)


# Decontamination ---------------------------------------------------------


def plain_hits(text, items):
    words, hit, found = alnum_words(text), set(), set()
    for item, item_text in items:
        wanted = alnum_words(item_text)
        n = min(10, len(wanted))
        windows = {tuple(wanted[i : i + n]) for i in range(len(wanted) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("max_broadcast", [1 << 20, 100])
def test_benchmark_hits_equal_plain_search(make_docs, spark, max_broadcast):
    items = [(1, sentence(1, 30)), (2, sentence(2, 12)), (3, "Short one"), (4, sentence(1, 30)), (5, ""), (6, None), (None, sentence(9, 15)), (1, "again")]
    texts = [
        *ODD_TEXTS, sentence(1, 30).upper(), "x " + sentence(1, 25).replace(" ", ", ") + " y", sentence(1, 9), "a short, one again",
        sentence(2, 12) + " " + sentence(2, 12), sentence(9, 15), sentence(50, 30),
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = contamination.find_benchmark(make_docs(texts), benchmark, max_broadcast=max_broadcast).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in rows] == [plain_hits(t, items) for t in texts]
    for row in rows:
        for span in row["spans"]:
            passage = row["text"][span["start"] : span["end"]]
            assert alnum_words(passage) == alnum_words(row["text"])[span["first"] : span["last"] + 1]


def test_clean_documents_stay(make_docs, spark):
    docs = make_docs([sentence(1, 30), sentence(2, 30), None])
    benchmark = spark.createDataFrame([(7, sentence(2, 14))], "item_id bigint, text string")
    assert {r["doc_id"] for r in contamination.drop_contaminated(docs, benchmark).collect()} == {0, 2}
    assert contamination.drop_contaminated(docs, benchmark.limit(0)).count() == 3


def test_columns_of_clean_documents_stay_as_they_are(make_docs, spark):
    docs = make_docs([sentence(1, 30), sentence(2, 30)]).withColumns({name: F.lit(name) for name in ("n_words", "n_hit", "items", "spans", "doc")})
    benchmark = spark.createDataFrame([(7, sentence(2, 14))], "item_id bigint, text string")
    clean = contamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.collect() == docs.where("doc_id = 0").collect()
