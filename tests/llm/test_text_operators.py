"""Fingerprints, benchmark phrases, personal data, languages, mixes and scores on small corpora."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import xxhash

from emberflow.llm import backoff, decontamination, disclosure, language_id, mixing, simhash
from tests.llm.corpus import SCHEMA, corpus, sentence, table


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def fingerprint(text):
    words = blank_words(text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rows = corpus()
    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = defaultdict(lambda: None)
    for g, row in zip(group, rows):
        if row[0] is not None:
            smallest[g] = row[0] if smallest[g] is None else min(smallest[g], row[0])
    expected = [(r[0], p, smallest[g]) for r, p, g in zip(rows, prints, group)]
    found = simhash.near_duplicates(table(spark, rows)).collect()
    assert sorted(map(repr, expected)) == sorted(repr((r.doc_id, r.fingerprint % 2 ** 64, r.component_id)) for r in found)
    kept = simhash.keep_one_of_each(table(spark, rows))
    assert kept.columns == table(spark, rows).columns and kept.count() == len(set(group))


def test_near_duplicates_of_nothing(spark):
    assert simhash.near_duplicates(table(spark, [])).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(table(spark, corpus()), max_bits=3)


def test_benchmark_phrases_match_a_plain_search(spark):
    rng = random.Random(5)
    rows = corpus()
    items = [(1, " ".join(rows[2][1].split()[:25]) if rows[2][1] else "x"), (2, "river1 STONE2"), (3, sentence(rng, 12)), (4, None), (5, "!?"), (None, "a")]
    rows.append((99, f"before, {items[2][1]}. after", "en", "s", 1, None, None))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    expected = []
    for row in rows:
        words, hit, found = split(row[1]), set(), set()
        for item, text in items:
            phrase = split(text)
            size = min(10, len(phrase))
            for p in range(len(phrase) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == phrase[p:p + size]:
                        hit.update(range(at, at + size))
                        found.add(str(item) if item else "nameless")
        expected.append((row[0], len(words), len(hit), sorted(found)))
    docs = table(spark, rows)
    for block_bytes in (1, 10 ** 6):
        hits = docs.select("doc_id", decontamination.find_phrases(spark, docs.text, benchmark, block_bytes=block_bytes).alias("h"))
        got = hits.select("doc_id", "h.words", decontamination.covered_words("h.found"), "h.found.item").collect()
        assert sorted(map(repr, expected)) == sorted(repr((r[0], r[1], r[2], sorted({i or "nameless" for i in r[3]}))) for r in got)
    cleaned = {r.doc_id: r for r in decontamination.decontaminate(docs, benchmark).where("doc_id = 99").collect()}
    assert cleaned[99].text == "before, . after" and cleaned[99].n_chars == 15
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == len(rows)


def test_nameless_benchmark_items_count_as_hits(spark, tmp_path):
    table(spark, [(1, "so the copper lantern fell", "en", "s", 1, None, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    items = spark.createDataFrame([(None, "copper lantern"), (7, "lantern fell")], "item_id bigint, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    row = decontamination.benchmark_hits(spark, str(tmp_path)).first()
    assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (5, 3, 1, True)


def test_identifiers_and_what_reveals_them(spark):
    # Made-up people and numbers.
    hint = "Zephyrine writes to zed@corp.example about {} today"
    rows = [(i, f"w{i} " + hint.format(t), "en", "s", 1, None, None) for i, t in enumerate(["tax", "rent", "cats", "dogs", "sun"])]
    rows += [(i + 10, f"about the rent and tax today the cats writes to dogs number {i} " * 5, "en", "s", 1, None, None) for i in range(60)]
    rows += [(80, "call +1 (743) 555-3824, card 4111 1111 1111 1111 not 4111 1111 1111 1112, host 10.0.0.256 or 10.0.0.25", "en", "s", 1, None, None),
             (81, None, None, None, None, None, None), (None, "", None, None, None, None, None)]
    docs = table(spark, rows)
    cleaned = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    assert cleaned[0] == "w0  writes to [email] about tax today"
    assert cleaned[80] == "call [phone], card [card] not 4111 1111 1111 1112, host 10.0.0.256 or [ip]"
    assert cleaned[81] is None and cleaned[None] == "" and cleaned[12] == rows[7][1]
    assert disclosure.sanitise(docs.limit(0)).columns == docs.columns


def test_revealing_terms_go_from_every_text(spark):
    # Made-up people and addresses.
    texts = [f"{t} Zephyrine writes to zephyrine@corp.example about {t} today" for t in ("tax", "rent", "cats", "dogs", "sun")]
    texts[0] += ". Later on that very long and sunny day in the old town by the river Zephyrine left"
    texts += ["nobody but Zephyrine came"] + [f"today the tax on cats writes about rent number {i} " * 9 for i in range(60)]
    docs = table(spark, [(i, t, "en", "s", 1, None, None) for i, t in enumerate(texts)])
    cleaned = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    assert cleaned[0].startswith("tax [term] writes to [email] about tax today") and cleaned[0].endswith("river [term] left")
    assert cleaned[5] == "nobody but [term] came" and cleaned[6] == texts[6]


def test_terms_of_fixed_bylines_and_rare_entities(spark):
    # Made-up people and addresses.
    filler = "the weather stays mild along the coast and trains run on time "
    texts = [f"{filler * 3} part {i}. Words by editor Quillon, desk@paper.example, for the paper" for i in range(6)]
    texts += ["ask Marwenna at once@home.example about the coast", "then Marwenna went home"]
    texts += [f"the editor asks for words about paper and home at desk {i} {filler * 20}" for i in range(200)]
    docs = table(spark, [(i, t, "en", "s", 1, None, None) for i, t in enumerate(texts)])
    cleaned = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    assert all("editor , [email], for the paper" in cleaned[i] for i in range(6))
    assert cleaned[6] == "[term] [term] at [email] about the coast" and cleaned[7] == "then [term] went home"
    assert cleaned[8] == texts[8]


def test_ordinary_words_beside_identifiers_stay(spark):
    # Made-up addresses. Hindi words carry marks that are no letters.
    rng = random.Random(2)
    common = "में किताबें सुनाई देती हैं"
    texts = [f"{common} {i}" for i in range(300)] + [f"{common} a@corp.example"]
    # One rare word in eight, as in any large corpus, and one address beside some of them.
    rare = ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(4)) for _ in range(1500)]
    prose = [" ".join(rng.choice(rare) if rng.random() < 0.13 else sentence(rng, 1).strip("0123456789") for _ in range(60)) for _ in range(300)]
    held = [f"{text} mail x{i % 10}@corp.example or Zorbane{'abcdefghij'[i % 10]} {prose[i + 20]}"
            for i, text in enumerate(prose[:20])]
    docs = table(spark, [(i, t, "en", "s", 1, None, None) for i, t in enumerate(texts + prose[40:] + held)])
    before = {r.doc_id: r.text for r in docs.collect()}
    after = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    assert [i for i in after if "@" not in before[i] and after[i] != before[i]] == []
    assert not any("@" in text or "Zorbane" in text for text in after.values())


def test_identifiers_match_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(4)
    for _ in range(20000):
        text = "".join(rng.choice("a1_.@.@ 20") for _ in range(rng.randrange(25)))  # made-up noise
        expected = [(m.start(), 0, m.end()) for m in email.finditer(text)]
        expected += [(m.start(), 1, m.end()) for m in address.finditer(text) if all(int(n) <= 255 for n in m[0].split("."))]
        assert [s for s in disclosure.find_identifiers(text) if s[1] < 2] == sorted(expected)
    # Runs that quadratic matching would not get through.
    long = "a" * 10 ** 6 + " @ " + "1" * 10 ** 6 + " " + "0" * 6000 + "1.2.3.4"
    assert disclosure.find_identifiers(long) == [(len(long) - 6007, 1, len(long))]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    made = {"aa": ["kala", "mupo", "tiri", "senka"], "bb": ["strez", "vlok", "grund", "pfalz"], "cc": ["ouai", "eaux", "leux", "oinai"]}
    text = lambda words, n: " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))
    learn = [(i, text(made[lang], 40), lang, "s", 1, None, None) for i, lang in enumerate(list(made) * 60)]
    held = [(i, text(made[lang], 12), lang, "s", 1, None, None) for i, lang in enumerate(list(made) * 20)]
    odd = [(900, None, "aa", None, None, None, None), (901, "12 34 !", "aa", None, None, None, None), (902, "", None, None, None, None, None)]
    dictionaries = language_id.language_dictionaries(table(spark, learn + odd))
    assert set(dictionaries) == set(made)
    docs = table(spark, held + odd)
    got = docs.select("doc_id", "lang", language_id.identify(spark, docs.text, dictionaries).alias("g")).collect()
    assert sum(r.g.lang == r.lang for r in got if r.doc_id < 900) >= 57
    assert {r.g.lang for r in got if r.doc_id >= 900} == {"und"}
    assert language_id.keep_identified(docs, dictionaries).where("doc_id >= 900").count() == 0
    assert language_id.keep_identified(docs, {}).count() == 0


def test_mix_reaches_its_weights(spark):
    sources = ["big"] * 9000 + ["small"] * 900 + [None] * 100
    docs = spark.createDataFrame([(i, f"t{i}", "en", s, 1, None, None) for i, s in enumerate(sources)], SCHEMA)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 2.0), ("absent", 9.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    shares = Counter(r.source for r in mixed.collect())
    assert abs(shares["big"] - 2500) < 250 and abs(shares["small"] - 2500) < 250 and abs(shares[None] - 5000) < 350
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in mixing.mix_sources(docs.repartition(5), weights).collect())
    copies = Counter(Counter(r.doc_id for r in mixed.where("source is null").collect()).values())
    assert len(copies) > 5  # counts of a mean of 50 spread out
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_pairs_with_nearly_equal_hashes_stay_apart():
    # The hashes of the first and the last pair of words share their upper 48 bits.
    tokens = backoff.Tokens(pa.table({"doc_id": [1], "text": ["w2850 w3739 w2641 w1818"]}))
    assert len(tokens.pair_keys.distinct) == 5


def test_scores_match_a_model_in_memory(spark):
    rows = corpus()
    texts = [(r[0], backoff.is_training(r[0]), [*blank_words(r[1]), "\n"]) for r in rows]
    words = Counter(w for _, train, ws in texts if train for w in ws)
    pairs = Counter(p for _, train, ws in texts if train for p in zip(["\r", *ws], ws))
    seen = lambda c: [*[sum(n == r for n in c.values()) for r in range(1, 7)], len(c), sum(c.values())]
    left, left_pairs = backoff.discounts(seen(words)), backoff.discounts(seen(pairs))
    total = sum(words.values())
    freed = sum((1 - left[min(n, 6)]) * n for n in words.values())
    alone = lambda w: (left[min(words[w], 6)] * words[w] if words[w] else freed + 0.5) / (total + 0.5)
    after = defaultdict(list)
    for context, word in pairs:
        after[context].append(word)
    size = lambda c: (words["\n"] if c == "\r" else words[c]) + 0.5
    direct = lambda c, w: left_pairs[min(pairs[c, w], 6)] * pairs[c, w] / size(c)
    weight = lambda c: (1 - sum(direct(c, w) for w in after[c])) / (1 - sum(map(alone, after[c])))
    chance = lambda c, w: direct(c, w) if pairs[c, w] else weight(c) * alone(w)
    for context in ["\r", *list(words)[:5]]:
        assert math.isclose(sum(chance(context, w) for w in words) + chance(context, "unseen\n"), 1, abs_tol=1e-9)
    got = backoff.score_texts(table(spark, rows)).collect()
    expected = [(i, not train, len(ws), sum(words[w] > 0 for w in ws), total,
                 sum(math.log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in ws),
                 sum(math.log10(chance(c, w)) for c, w in zip(["\r", *ws], ws))) for i, train, ws in texts]
    order = lambda r: (r[0] is None, r[0] or 0, r[2], round(r[6], 3))
    for a, b in zip(sorted(map(tuple, got), key=order), sorted(expected, key=order)):
        assert a[:5] == b[:5] and math.isclose(a[5], b[5], abs_tol=1e-6) and math.isclose(a[6], b[6], abs_tol=1e-6)
    assert backoff.score_texts(table(spark, [])).count() == 0
