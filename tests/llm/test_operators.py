"""Text operators against brute force, exact round trips and held-out documents, with odd rows.

All texts are made up for the tests.
"""

import os
import random
import re
import time
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import bpe, components, fertility, fingerprints, jaccard_join, language, mixing, quality, sampling, secrets, toxicity, url_filter
from tidemark.llm.recurrent import run, run_back, starting_weights

WORDS = "river stone cloud market window garden silver engine letter morning valley bridge paper winter signal".split()
SCHEMA = "doc_id long, text string, source string, n_tokens string, score string"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def table(spark, texts):
    """Documents with two extra columns named like results."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i and i % 7 else None, "x", "y") for i, t in texts], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (5, "one"), (None, "two words"), (6, "x" * 30_000), (7, "a b " * 8_000)]


def brute_groups(rows):
    def runs(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: runs(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_documents_equal_brute_force(spark):
    rng, rows = random.Random(5), []
    for base in range(6):
        words = prose(base, 120).split()
        for _ in range(25):  # more sets than an ordinary index entry may have
            copy = list(words)
            for _ in range(rng.randrange(8)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, "a b c"), (901, "A b  c"), (902, ""), (903, None), (904, None)]
    got = jaccard_join.similar_documents(table(spark, rows))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == brute_groups(rows)
    kept = jaccard_join.without_copies(table(spark, rows + [(900, "a b c")]))
    want = {g for _, g in brute_groups(rows).values()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(want)


def test_components(spark):
    path = [(i, i + 1) for i in range(20)] + [(100, 101), (7, 7)]
    found = components.connected_components(spark.createDataFrame(path, "a long, b long"))
    assert {r.node: r.label for r in found.collect()} == {**dict.fromkeys(range(21), 0), 100: 100, 101: 100}
    assert components.connected_components(spark.createDataFrame([(7, 7)], "a long, b long")).isEmpty()


def test_components_of_random_graphs(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [(500, n) for n in range(501, 700)]
    want = {n: n for pair in edges if pair[0] != pair[1] for n in pair}
    for _ in want:
        for a, b in edges:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.label for r in found.collect()} == want


def test_encoding_equals_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library = Tokenizer.from_file(path)
    texts = [t for _, t in ODD] + ["ΑΣ Σ I'll 12½ <|endoftext|> #### é É 日本 😀", "aaaa aaa b", prose(1)]
    rows = bpe.encode_documents(table(spark, enumerate(texts)), path).collect()
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_mix_comes_near_targets(spark):
    rows = [(i, prose(i, 5 + i % 60)) for i in range(600)] + ODD
    taken = mixing.mix_sources(table(spark, rows)).toPandas()
    taken["words"] = taken["copies"] * taken["size"] * taken["rows"]
    by = taken.groupby("source", dropna=False).agg(target=("target", "first"), words=("words", "sum"), size=("source_size", "first"))
    assert (by.words - by.target).abs().max() <= 16_000 / 2 + 1  # half of the largest document
    assert taken.copies.between(0, 3).all() and by.target.sum() == pytest.approx(by["size"].sum())
    assert mixing.mix_sources(table(spark, rows)).toPandas().copies.sum() == taken.copies.sum()


def test_secrets_and_masking(spark):
    made_up = "ab12" * 6
    rows = ODD + [(20, f"é password = \"{made_up}\" AKIA{'Q7' * 8} end"), (21, "token: token: abcdefghijklmnop")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(table(spark, rows)).collect()}
    assert found[20] == [("assign", 2, 38), ("hex", 14, 38), ("access", 40, 60)]
    assert found[21] == [] and found[1] == []
    masked = {r.doc_id: r.text for r in secrets.without_secrets(table(spark, rows)).collect()}
    assert masked[20] == 'é [secret]" [secret] end' and masked[1] is None and masked[4] == "one"


def test_running_totals_and_free_tokens(spark):
    rng = random.Random(8)
    for size in (0, 1, 255, 256, 257, 1500):
        values = [rng.randrange(100) for _ in range(size)]
        df = spark.createDataFrame([(values,)], "v array<int>")
        sums = df.select(secrets.running(F.col("v"), F.lit(0), lambda a, b: a + b)).first()[0]
        assert sums == [sum(values[: i + 1]) for i in range(size)]
    for _ in range(20):
        edges = sorted(rng.sample(range(400), 60))
        tokens = list(zip(edges[::2], edges[1::2]))
        spans = [(s, s + rng.randrange(1, 25)) for s in rng.sample(range(400), rng.randrange(9))]
        df = spark.createDataFrame([(tokens, spans)], "t array<struct<start:int,end:int>>, s array<struct<start:int,end:int>>")
        free = df.select(secrets.apart_from(F.col("t"), F.col("s"))).first()[0]
        assert [tuple(t) for t in free] == [t for t in tokens if not any(s < t[1] and e > t[0] for s, e in spans)]


def test_long_lists_of_digests_take_linear_time(spark):
    rng, seconds = random.Random(2), []
    for count in (100, 5_000, 20_000):
        digests = [f"{rng.getrandbits(128):032x}" for _ in range(count)]  # made up for the test
        start = time.time()
        row = secrets.find_secrets(table(spark, [(1, "\n".join(digests))])).first()
        seconds.append(time.time() - start)
        assert [(s.start, s.end) for s in row.secrets] == [(33 * i, 33 * i + 32) for i in range(count)]
    assert seconds[2] < 8 * seconds[1]


def test_random_strings_pass_and_words_do_not(spark):
    rng = random.Random(3)
    random_one = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(80))
    df = spark.createDataFrame([(0, random_one), (1, "abcabcabc1" * 8), (2, "thinthethat" * 4)], "i int, t string")
    chance = [r[0] for r in df.orderBy("i").select(secrets.ordinary_chance(F.col("t"))).collect()]
    assert chance[0] < 0.01 and chance[1] > 0.5 and chance[2] == 1


def test_few_keys_are_found_among_ordinary_tokens(spark):
    rng = random.Random(11)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(symbols, k=n)) for n in (20, 32, 32, 40, 40, 64)]  # made up for the test
    forms = (
        lambda w, n: f"{w[0]}-{w[1]}-{w[2]}-{w[3]}-{n}",
        lambda w, n: f"{w[0]}/{w[1]}/{n}/{w[2]}/{w[3]}",
        lambda w, n: w[0] + w[1].title() + w[2].title() + str(n) + w[3].title(),
        lambda w, n: f"{w[0]}_{w[1]}_{n}_{w[2]}".upper(),
    )
    rows = [(i, " and ".join(rng.choice(forms)(rng.sample(WORDS, 4), rng.randrange(3000)) for _ in range(20))) for i in range(300)]
    rows += [(1000 + i, f"the key {k} opens it") for i, k in enumerate(keys)]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(table(spark, rows)).collect()}
    assert all(found[1000 + i] == [("random", 8, 8 + len(k))] for i, k in enumerate(keys))
    assert sum(len(found[i]) for i in range(300)) <= 1


def test_fingerprints_estimate_similarity(spark):
    rows = [(i, prose(i // 2, 300)) for i in range(12)] + ODD
    got = fingerprints.edited_fingerprints(table(spark, rows)).toPandas()
    assert len(got) == len(rows)
    pairs = got[got.doc_id.between(8, 11)].set_index("doc_id")
    assert pairs.near_next[8] == pairs.near_next[10] == 1 and pairs.near_next[9] < 0.1
    assert got.near_edited.between(0, 1).all()


def test_repeated_passages_weigh_more(spark):
    passage, rest = prose(1, 40), prose(2, 400)
    texts = [(1, f"{passage} {rest}"), (2, " ".join([passage] * 50 + [rest])), (3, "a b c d e a b c d e a")]
    terms = fingerprints.text_terms(table(spark, texts), ["doc_id"], "text")
    third = sorted(r.weight for r in terms.where("doc_id = 3").collect())
    assert third == [6, 6, 6, 12, 12]  # seven runs, two of them twice
    samples = fingerprints.sample_places(terms, ["doc_id"], 512)
    one, many = (r["sample"] for r in samples.where("doc_id < 3").orderBy("doc_id").collect())
    weights = [{r.term: r.weight for r in terms.where(f"doc_id = {i}").collect()} for i in (1, 2)]
    both = [[w.get(t, 0) for w in weights] for t in weights[0].keys() | weights[1].keys()]
    exact = sum(map(min, both)) / sum(map(max, both))
    assert exact < 0.25 and np.mean(np.equal(one, many)) == pytest.approx(exact, abs=0.08)


def test_url_rules_and_reputation(spark):
    rules = [url_filter.Rule("block", "bad.test", "/x/"), url_filter.Rule("allow", "good.test", "/")]
    urls = ["http://A.bad.test/x/1?q"] * 40 + ["http://a.bad.test/y", "https://good.test/#f", "nothing", None, "http://notgood.test/"]
    got = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).toPandas().set_index("page_id")
    assert (got.rule[0], got.verdict[0], got.host[0], got.path[0]) == ("bad.test/x/", "block", "a.bad.test", "/x/1")
    assert got.verdict[40] == "block" and got.rule[40] is None  # by the host's other pages
    assert got.verdict[41] == "allow" and got.host[42] == "" and got.host[43] == "" and got.rule[44] is None


def test_quality_rules(spark):
    assert fertility.repeated_words("a b c a b c d".split()) == 6
    assert fertility.repeated_words("a a a a".split()) == 4
    judged = {r.doc_id: r for r in fertility.judge_quality(table(spark, ODD + [(30, "the house of the king is in the north and " * 9)])).collect()}
    assert judged[1].n_words == 0 and not judged[1].kept and judged[30].base_failed and judged[7].n_repeat_words == 16_000


def test_garbled_text_fails_in_every_script(spark):
    common = {
        "armenian": "և է որ ես դու մենք տուն ջուր օր մարդ գիրք լավ մեծ նոր",
        "hebrew": "של את על לא הוא היא אני בית מים יום ספר טוב גדול חדש",
        "arabic": "في من على إلى هذا التي كان بيت ماء يوم كتاب جديد كبير الناس",
        "devanagari": "के में है और की से को यह घर पानी दिन किताब नया लोग",
        "bengali": "এবং এই করে থেকে জন্য আমি তুমি বাড়ি জল দিন বই নতুন মানুষ ভালো",
        "tamil": "ஒரு இந்த மற்றும் என்று நான் வீடு தண்ணீர் நாள் புத்தகம் புதிய மக்கள் நல்ல",
        "telugu": "ఒక ఈ మరియు నేను ఇల్లు నీరు రోజు కొత్త మంచి ప్రజలు వారు అని",
        "thai": "และ ที่ ใน การ เป็น บ้าน น้ำ วัน หนังสือ ใหม่ คน ดี มาก ไม่",
        "georgian": "და არის რომ მე შენ სახლი წყალი დღე წიგნი ახალი ხალხი კარგი",
        "han": "我们，是的 中国 今天 天气 很好 他们在 学生 工作。 时间 这个 地方 可以",
        "hangul": "그리고 나는 이것은 사람 집 물 오늘 책 새로운 좋은 시간 학교 우리 있다",
        "signs": "12 7.5 2024 3,1 88 410 5.25 19 63 0.4 1,000 72",
    }
    bounds = [*fertility.SCRIPTS.values(), 0x110000]
    rng, rows = random.Random(4), []
    for i, (script, words) in enumerate(common.items()):
        begin = fertility.SCRIPTS[script]
        end = min(bounds[bounds.index(begin) + 1], begin + 0x7000)
        kinds = "S" if script == "signs" else "LM"
        letters = [chr(c) for c in range(begin, end) if unicodedata.category(chr(c))[0] in kinds]
        rows.append((2 * i, " ".join(rng.choices(words.split(), k=150))))
        rows.append((2 * i + 1, " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(150))))
    judged = {r.doc_id: r for r in fertility.judge_quality(table(spark, rows)).collect()}
    wrong = [(script, judged[k]) for i, script in enumerate(common) for k in (2 * i, 2 * i + 1) if judged[k].kept != (k % 2 == 0)]
    assert not wrong


def test_discriminant_separates(spark):
    rows = [(i, prose(i, 60 + i) if i % 2 else "### " * (30 + i)) for i in range(80)]
    measured = quality.kept_statistics(table(spark, rows + ODD)).withColumn("label", F.col("doc_id") % 2)
    model = quality.fit_discriminant(measured.where("doc_id >= 20"))
    scored = quality.score_quality(measured.where("doc_id < 20 and doc_id > 7"), model).toPandas()
    assert ((scored.score > 0.5) == (scored.doc_id % 2 == 1)).all()
    assert quality.fit_discriminant(measured.where("label = 1")).score(np.zeros((1, 11)))[0] == 0.5


def test_recurrent_gradients():
    rng = np.random.default_rng(0)
    steps, weights = rng.standard_normal((5, 6, 3)).astype("f"), starting_weights(rng, 6, 2)
    live, aim = np.ones((5, 3), "f"), rng.standard_normal((5, 2, 3)).astype("f")
    trace = []
    run(steps, weights, live, True, trace)
    inputs, gradient = run_back(trace, weights, live, aim)
    for array, slope, at in ((steps, inputs, (2, 3, 1)), (weights, gradient, (4, 1))):
        array[at] += 0.01
        up = (run(steps, weights, live, True) * aim).sum()
        array[at] -= 0.02
        assert slope[at] == pytest.approx((up - (run(steps, weights, live, True) * aim).sum()) / 0.02, rel=0.05, abs=1e-3)
        array[at] += 0.01


def test_languages_and_toxicity_learn(spark):
    rows = [(i, " ".join(random.Random(i).choices(("der und nicht ich", "the and this of")[i % 2].split(), k=60))) for i in range(80)]
    docs = table(spark, rows).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "en").otherwise("de"))
    model = language.train_language_model(docs.where("doc_id < 60"))
    found = {r.doc_id: r for r in language.identify_languages(table(spark, rows[60:] + ODD), model).collect()}
    assert all(found[i].lang_pred == ("en" if i % 2 else "de") for i in range(60, 80))
    assert found[1].lang_pred == found[2].lang_pred == "und" and found[6].lang_pred != "und"
    signs = language.identify_languages(table(spark, enumerate(["½ ² ① 12", "½ é"])), model).orderBy("doc_id").collect()
    assert signs[0].lang_pred == "und" and signs[1].lang_pred != "und"

    insulted = [(i, prose(i) + (" blockhead " + prose(i + 500, 20) if i % 2 else "")) for i in range(120)]  # a made-up insult
    labelled = table(spark, insulted).withColumn("toxic", F.col("doc_id") % 2)
    net = toxicity.train_toxicity_model(labelled.where("doc_id < 90"))
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(table(spark, insulted[90:] + ODD), net).collect()}
    assert np.mean([(scores[i] > 0.5) == (i % 2 == 1) for i in range(90, 120)]) > 0.9
    assert scores[1] == scores[2] == 0


def test_insults_at_the_end_of_long_texts_are_learned(spark):
    rows = [(i, prose(i, 700) + (f" {prose(i + 500, 5)} blockhead" if i % 2 else "")) for i in range(180)]  # a made-up insult
    labels = spark.createDataFrame([(i, i % 2 if i != 3 else None) for i in range(150)], "doc_id long, toxic int")
    sample = sampling.sample_by_id(table(spark, rows).select("doc_id", "text"), labels, "toxic", 100)
    assert sample.count() == 149
    net = toxicity.train_toxicity_model(sample)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(table(spark, rows[150:]), net).collect()}
    assert np.mean([(scores[i] > 0.5) == (i % 2 == 1) for i in range(150, 180)]) > 0.9


def test_empty_tables(spark):
    none = table(spark, [(1, "x")]).where("doc_id > 5")
    for result in (
        jaccard_join.similar_documents(none), mixing.mix_sources(none), secrets.find_secrets(none), fingerprints.edited_fingerprints(none),
        fertility.judge_quality(none), bpe.encode_documents(none), quality.with_statistics(none),
        language.identify_languages(none, language.train_language_model(none.withColumn("lang", F.lit("en")))),
        toxicity.score_toxicity(none, toxicity.train_toxicity_model(none.withColumn("toxic", F.lit(1)))),
        url_filter.filter_urls(none.withColumn("url", F.col("text")), []),
    ):
        assert result.count() == 0
