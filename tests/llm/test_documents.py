"""Operators on documents, on small tables made up for the tests."""

from __future__ import annotations

import gc
import pickle
import random
import re
import weakref

import numpy as np
import pytest

from logtally.llm import decontamination, languages, licenses, mixing, near_duplicates, sharding, surrogates, words, work

DOCS = "doc_id long, text string, source string, lang string, size string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def table(spark, texts: dict, source="s"):
    """Documents with an extra column whose name operators also use."""
    return spark.createDataFrame([(i, t, source, None, "extra") for i, t in texts.items()], DOCS)


def shingle_set(text: str | None) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_word_and_shingle_hashes_follow_the_text():
    texts = ["A b\tc  D", "a B C d", "", " ", "É é x y z w", "one", "long" * 300]
    hashed = [words.words(np.frombuffer(t.encode(), np.uint8)) for t in texts]
    assert list(map(len, hashed)) == [4, 4, 0, 0, 6, 1, 1]
    assert (hashed[0] == hashed[1]).all() and hashed[4][0] != hashed[4][1]
    assert [len(words.shingles(h)) for h in hashed] == [1, 1, 0, 0, 2, 1, 1]


def test_near_duplicates_equal_brute_force(spark):
    texts, rng = {}, random.Random(1)
    for group in range(12):
        base = prose(group, rng.choice([3, 30, 80, 400]))
        texts[len(texts)] = " ".join(base)
        for _ in range(rng.randint(0, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
            texts[len(texts)] = "  ".join(copy).upper()
    texts |= {900: None, 901: "", 902: " \t", 903: "One", 904: "one", 905: " ".join(prose(99, 30_000))}
    sets = {i: shingle_set(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    rows = near_duplicates.near_duplicates(table(spark, texts), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), root(i), root(i) == i) for i in texts}
    kept = near_duplicates.drop_near_duplicates(table(spark, texts))
    assert kept.columns == DOCS.replace(",", "").split()[::2]
    assert near_duplicates.near_duplicates(table(spark, {0: "x"}).limit(0)).count() == 0


@pytest.mark.parametrize("changes, percent, groups", [(1, 85, 1), (2, 80, None), (2, 85, None)])
def test_families_of_similar_texts_make_few_rows(spark, monkeypatch, changes, percent, groups):
    rng, base, written = random.Random(8), prose(8, 110), {}
    saved = work.WorkingTables.saved

    def counted(self, df, purpose):
        table_ = saved(self, df, purpose)
        written[purpose] = max(written.get(purpose, 0), table_.count())
        return table_

    monkeypatch.setattr(work.WorkingTables, "saved", counted)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 40_000)  # several blocks
    texts = {}
    for i in range(800):
        copy = list(base)
        for place in rng.sample(range(110), changes):
            copy[place] = f"changed{i}"
        texts[i] = " ".join(copy)
    sets = [shingle_set(t) for t in texts.values()]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a + 1, len(sets)):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table(spark, texts), percent=percent).collect()}
    assert found == dict(enumerate(root)) and (groups is None or len(set(root)) == groups)
    n_keys = 28
    assert all(rows <= 4 * n_keys * len(texts) for rows in written.values()), written


def test_repeated_rows_and_missing_ids_lose_no_text(spark):
    one, two, three = (" ".join(prose(i, 30)) for i in range(3))
    rows = [(5, one), (5, one), (5, two), (6, one + " end"), (7, three), (None, three), (None, None), (8, None)]
    docs = spark.createDataFrame([(i, t, "s", None, "extra") for i, t in rows], DOCS)
    kept = [(r.doc_id, r.text) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(5, one), (5, two), (7, three), (None, three), (None, None), (8, None)], key=str)
    assert near_duplicates.near_duplicates(docs).filter("kept is null").count() == 0


def test_texts_that_stay_are_not_moved_to_drop_the_others(spark):
    texts = {i: " ".join(prose(i, 30)) for i in range(40, 0, -1)}
    texts[0] = texts[7] + " end"
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as with more ids than fit into a broadcast
    try:
        kept = [r.doc_id for r in near_duplicates.drop_near_duplicates(table(spark, texts).coalesce(1)).collect()]
    finally:
        spark.conf.set(threshold, before)
    assert kept == [i for i in texts if i != 7]  # still in the order in which they are read


def test_dropping_stages_leave_columns_of_their_own_names_alone(spark):
    docs = table(spark, {1: " ".join(prose(1, 30)), 2: "12"}).selectExpr("doc_id", "text", "'aa' AS lang", "7 AS score", "8 AS leaks")
    left = languages.drop_unidentified(docs, languages.learn_languages(docs))
    assert [(r.doc_id, r.score, r.leaks) for r in left.collect()] == [(1, 7, 8)]
    benchmark = spark.createDataFrame([(1, " ".join(prose(1, 30)))], "item_id long, text string")
    assert [(r.doc_id, r.score, r.leaks) for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [(2, 7, 8)]


def test_benchmark_passages_are_found_anywhere(spark):
    items = {i: " ".join(prose(100 + i, 12 + 3 * i)) for i in range(12)} | {50: None, 51: "too short", 52: ""}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    texts = {i: " ".join([*prose(i, 40 + i), items[i].upper(), *prose(i + 50, 25)]) for i in range(12)}
    texts |= {20: None, 21: "", 22: "too short", 23: " ".join(prose(7, 20_000)), 24: f"{items[3]} {items[4]} {items[3]}", 25: " ".join(items[5].split()[:8]), 26: "not too short"}
    docs = table(spark, texts)
    found = {(r.doc_id, r.item_id): r.first_word for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(i, i): 40 + i for i in range(12)} | {(24, 3): 0, (24, 4): 21, (22, 51): 0}
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == {20, 21, 23, 25, 26} and clean.columns == docs.columns
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_long_items_are_compared_whole(spark):
    item, other = prose(1, 10_000), prose(2, 3_000)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    parts = {
        1: item[1_500:], 2: item[:4_000], 3: other[:700] + item[1_500:] + other[700:], 4: other[:50] + item[:8_500] + other,
        5: item[:5_000] + other[:2_000] + item[5_000:], 6: item[:4_000] + item[5_500:] + other, 7: other + item, 8: item[:7_000] + other, 9: item[:8_500] * 2,
    }
    found = {r.doc_id: r for r in decontamination.benchmark_leaks(table(spark, {i: " ".join(t) for i, t in parts.items()}), benchmark).collect()}
    assert {i: round(r.similarity, 2) for i, r in found.items()} == {1: 0.85, 3: 0.85, 4: 0.85, 5: 0.83, 6: 0.85, 7: 1.0, 9: 0.85}
    assert {i: (r.first_word, r.n_words) for i, r in found.items() if i < 5} == {1: (0, 8_500), 3: (700, 8_500), 4: (50, 8_500)}
    assert (found[7].first_word, found[7].n_words) == (3_000, 10_000)


def test_a_large_benchmark_is_held_one_pass_at_a_time(spark, monkeypatch):
    alive, most, build = weakref.WeakSet(), [], decontamination.ItemIndex

    def counted(*args):
        gc.collect()
        most.append(len(alive))
        index = build(*args)
        alive.add(index)
        return index

    items = [" ".join(prose(i, 20)) for i in range(8)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = table(spark, {i: f"{items[i]} {items[i - 1]}" for i in range(8)} | {20: None, 21: "none", 22: f"{items[0]} {items[7]}"})
    want = sorted(decontamination.benchmark_leaks(docs, benchmark).collect())
    monkeypatch.setattr(decontamination, "ITEMS_A_PASS", 3)
    monkeypatch.setattr(decontamination, "ItemIndex", counted)
    assert sorted(decontamination.benchmark_leaks(docs, benchmark).collect()) == want and len(want) == 18
    assert len(most) == 3 and max(most) <= 1, most
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [20, 21]


@pytest.mark.parametrize("n_words", [14, 40, 1000])
def test_the_index_of_one_pass_is_small(n_words):
    vocabulary, characters = prose(3, 5_000), decontamination.CHARACTERS_A_PASS // 10
    rng, items = random.Random(4), []
    while characters > 0 and len(items) < decontamination.ITEMS_A_PASS // 10:
        items.append((len(items), " ".join(rng.choices(vocabulary, k=n_words + rng.randrange(n_words // 7 + 1)))))
        characters -= len(items[-1][1])
    tenth, hundredth = (len(pickle.dumps(decontamination.ItemIndex(part, 0.8))) for part in (items, items[::10]))
    per_item = (tenth - hundredth) / (len(items) - len(items[::10]))
    assert tenth + 9 * len(items) * per_item < 100_000_000


def test_edited_items_are_found(spark):
    rng, items, texts = random.Random(6), {}, {}
    for i in range(300):
        item = prose(1000 + i, rng.randint(20, 120))
        copy = list(item)
        copy[rng.randrange(len(copy))] = "changed"
        sets = [shingle_set(" ".join(w)) for w in (item, copy)]
        if len(sets[0] & sets[1]) >= 0.8 * len(sets[0] | sets[1]):
            items[i], texts[i] = " ".join(item), " ".join([*prose(2000 + i, rng.randint(0, 60)), *copy, *prose(3000 + i, 40)])
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(table(spark, texts), benchmark).collect()}
    assert len(texts) > 150 and found <= {(i, i) for i in texts} and len(found) >= 0.99 * len(texts)


def test_every_near_fingerprint_is_found():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 300, dtype=np.uint64)
    windows = decontamination._Windows([(int(p), i, 0) for i, p in enumerate(prints)])
    queries = prints.copy()
    for i in range(len(queries)):
        for bit in rng.choice(64, rng.integers(0, decontamination.RADIUS + 1), replace=False):
            queries[i] ^= np.uint64(1) << np.uint64(bit)
    assert {(i, i) for i in range(300)} <= set(windows.near(queries))


def test_license_notices_with_other_punctuation_and_edits(spark):
    mit = licenses.TEMPLATES[2][1]
    texts = {
        1: " ".join(prose(1, 60)) + " released under the MIT license! " + " ".join(prose(2, 60)),
        2: f"{' '.join(prose(3, 500))}\n* {mit.replace('software', 'programme', 1)} {' '.join(prose(4, 9))} Licensed under CC BY-NC 4.0.",
        3: "This work is licensed under the GNU General Public License, version 3.",
        4: None, 5: "", 6: "no license here, only words about a license", 7: " ".join(prose(5, 20_000)),
    }
    found = sorted((r.doc_id, r.license) for r in licenses.license_notices(table(spark, texts)).collect())
    assert found == [(1, "MIT"), (2, "CC-BY-NC-4.0"), (2, "MIT"), (3, "GPL-3.0")]


def test_each_notice_gives_its_own_license(spark):
    header = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version 3"
    notices = {
        header.format("General Public License"): "GPL", header.format("Lesser General Public License"): "LGPL", header.format("Affero General Public License"): "AGPL",
        "Licensed under CC BY 3.0": "CC-BY-3.0", "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0", "licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "This work is licensed under the Creative Commons Attribution-Noncommercial-No Derivative Works 2.5 License": "CC-BY-NC-ND-2.5",
    } | {wording: name for name, wording in licenses.TEMPLATES}
    texts = {i: " ".join([*prose(i, 30), notice, *prose(i + 500, 30)]) for i, notice in enumerate(notices)}
    found = sorted((r.doc_id, r.license) for r in licenses.license_notices(table(spark, texts)).collect())
    assert found == list(enumerate(notices.values()))


def test_notices_do_not_depend_on_neighbouring_texts(spark):
    mit, bsd = (next(text for name, text in licenses.TEMPLATES if name == kind and len(text) > 99) for kind in ("MIT", "BSD"))
    texts = {i: (mit, bsd)[i % 2] for i in range(200)} | {500: f"{mit} {mit}. {bsd} {mit}"}
    docs = table(spark, texts)
    found = {n: sorted((r.doc_id, r.license, r.first_word) for r in licenses.license_notices(docs.repartition(n)).collect()) for n in (1, 7)}
    assert found[1] == found[7] and [r[:2] for r in found[1][:200]] == [(i, ("MIT", "BSD")[i % 2]) for i in range(200)]
    assert [r[1] for r in sorted(found[1][200:], key=lambda r: r[2])] == ["MIT", "MIT", "BSD", "MIT"]


def test_common_short_wordings(spark):
    notices = {
        "licensed under the terms of the MIT license": "MIT", "distributed under the MIT License": "MIT", "Licensed under the Apache License 2.0": "Apache-2.0",
        "GNU General Public License v3.0": "GPL-3.0", "released under the BSD 3-Clause License": "BSD-3-Clause", "released under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later",
    }
    docs = table(spark, {i: " ".join([*prose(i, 30), notice, *prose(i + 500, 30)]) for i, notice in enumerate(notices)})
    assert sorted((r.doc_id, r.license) for r in licenses.license_notices(docs).collect()) == list(enumerate(notices.values()))
    alone = table(spark, {1: "SPDX-License-Identifier: MIT", 2: "// SPDX-License-Identifier:", 3: "MIT"})
    assert [(r.doc_id, r.license, r.first_word, r.n_words) for r in licenses.license_notices(alone).collect()] == [(1, "MIT", 0, 4)]


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcdefgh", "bb": "hijklmno", "cc": "абвгдежз"}
    rows = []
    for i in range(240):
        lang, rng = list(letters)[i % 3], random.Random(i)
        text = " ".join("".join(rng.choices(letters[lang], k=4)) for _ in range(rng.randint(2, 60)))
        rows.append((i, text, "s", lang if i < 150 else None, "x"))
    rows += [(900, None, None, "aa", None), (901, "", "s", "aa", None), (902, "12 + 3 !", "s", None, None), (903, "abcd " * 50_000, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    model = languages.learn_languages(docs)
    found = {r.doc_id: (r.lang_pred, r.score) for r in languages.identify_language(docs, model).collect()}
    assert [found[i] for i in (900, 901, 902)] == [("und", 0.0)] * 3 and found[903][0] == "aa"
    assert all(0 <= score <= 1 for _, score in found.values())
    assert np.mean([found[i][0] == list(letters)[i % 3] for i in range(150, 240)]) > 0.95
    unlearned = languages.identify_language(docs, languages.learn_languages(docs.limit(0)))
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}


def test_texts_with_letters_stay_without_any_label(spark):
    docs = table(spark, {1: "some text", 2: "12 + 3", 3: None, 4: "текст"})
    left = languages.drop_unidentified(docs, languages.learn_languages(docs))
    assert sorted(r.doc_id for r in left.collect()) == [1, 4] and left.columns == docs.columns


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), f"s{i % 4}" if i % 3 else "big", None, "x") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (9000, None, None, None, None), (9001, "a b", None, None, None)], DOCS)
    mix = mixing.copies_to_take(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert (mix["size"].sum() * 1.5) == pytest.approx(mix.groupby("source", dropna=False).target.first().sum())
    for _, source in mix.groupby("source", dropna=False):
        assert source["size"].sum() == source.source_size.iloc[0] and source.target.iloc[0] <= 2 * source.source_size.iloc[0]
        assert abs(source.taken.sum() - source.target.iloc[0]) <= source["size"].max() + 1
    assert (mix.taken <= 2 * mix["size"]).all()
    again = mixing.copies_to_take(docs.repartition(7)).toPandas().set_index("doc_id").taken
    assert (again.sort_index() == mix.set_index("doc_id").taken.sort_index()).all()
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == mix.copies.sum()
    assert mixing.copies_to_take(docs.limit(0)).count() == 0


def test_shards_are_even_and_stay_when_one_is_removed(spark):
    names = [f"n{i}" for i in range(10)]
    table_ = sharding.fill_table(names, 1009)
    sizes = np.bincount(table_)
    assert sizes.max() - sizes.min() <= 1
    fewer = sharding.fill_table(names[:-1], 1009)
    assert np.mean([a != b for a, b in zip(table_, fewer) if a != 9]) < 0.25
    with pytest.raises(ValueError):
        sharding.fill_table(names, 1000)
    docs = table(spark, {i: "x" for i in range(500)}).union(table(spark, {1: None}))
    placed = sharding.assign_shards(docs, 10).collect()
    assert len(placed) == 501 and len({r.shard for r in placed if r.doc_id == 1}) == 1 and len({r.shard for r in placed}) == 10


def test_surrogates_keep_form_and_distinctness(spark):
    # Made-up persons, numbers and addresses.
    texts = {
        1: "Mail ann.b7@mail.example.com or ANN.B7@MAIL.EXAMPLE.COM, call +1 (988) 555-2485.",
        2: "ann.b7@mail.example.com; 988-555-2485; 4041894974608795; 142.144.135.254; Mr. John Wexford and Anna Wexford",
        3: "No data: 2024-01-15, version 1.2.3, 12 (3).", 4: None, 5: "", 6: "Анна Петрова",
    } | {100 + i: f"call 201-555-{i:04d}" for i in range(300)}
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(table(spark, texts), b"secret").collect()}
    assert [rows[i].text for i in (3, 4, 5)] == [texts[i] for i in (3, 4, 5)]
    one, two = rows[1].text, rows[2].text
    mail = re.search(r"\S+@\S+?(?= or)", one)[0]
    assert mail.upper() in one and mail in two and re.fullmatch(r"[a-z]{3}\.[a-z]\d@[a-z]{4}\.example\.\w+", mail)
    phone = re.search(r"\+1 \((\d{3})\) (\d{3}-\d{4})", one)
    assert f"{phone[1]}-{phone[2]}" in two and "555-2485" not in one + two
    card = re.search(r"4\d{15}", two)[0]
    assert surrogates._luhn(card) == 0 and card != "4041894974608795"
    name = re.search(r"Mr\. (\w+) (\w+) and (\w+) (\w+)", two)
    assert name[2] == name[4] != "Wexford" and name[1] in surrogates.GIVEN_NAMES["m", "latin"] and name[3] in surrogates.GIVEN_NAMES["f", "latin"]
    assert re.fullmatch(r"[А-Яа-я]+ [А-Яа-я]+ова", rows[6].text)
    assert len({rows[100 + i].text for i in range(300)}) == 300


@pytest.mark.parametrize("number, same", [
    ("+14155552671", "415-555-2671"), ("+1 415 555 2671", "(415) 555-2671"), ("+33 1 23 45 67 89", "01 23 45 67 89"), ("+33123456789", "01.23.45.67.89"),
    ("0033 1 23 45 67 89", "+33 (0)1 23 45 67 89"), ("+442079460958", "+44 (0)20 7946 0958"), ("+41 44 123 45 67", "044 123 45 67"), ("+4915112345678", "+49 151 12345678"), ("+32 475 12 34 56", "0475 12 34 56"),
])
def test_phone_numbers_in_all_ways_of_writing(number, same):
    # Made-up numbers.
    one, two = surrogates.find_entities(f"Call {number} 2024 times, or {same}.")
    assert (one.kind, one.written, two.kind, two.written) == ("phone", number, "phone", same) and one.value == two.value
    new = surrogates.Surrogates(b"secret").written(one)
    assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", number) and new != number and new[:2] == number[:2]


def test_account_numbers():
    # Commonly printed sample numbers, of no real account.
    for number in ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "FR14 2004 1010 0505 0001 3M02 606"):
        (found,) = surrogates.find_entities(f"Pay to {number} NOW or never.")
        new = surrogates.Surrogates(b"secret").written(found)
        assert (found.kind, found.written) == ("iban", number) and new != number and new[:2] == number[:2]
        assert [c == " " for c in new] == [c == " " for c in number] and surrogates._iban_rest(new.replace(" ", "")) == 1
        assert [c.isdigit() for c in new] == [c.isdigit() for c in number]
    assert not [e for e in surrogates.find_entities("DE88 3704 0044 0532 0130 00") if e.kind == "iban"]


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "mail a.b@mail.example.com", 7, 8, 9)], "doc_id long, text string, _id long, _new long, _retries long")
    row = surrogates.replace_personal_data(docs, b"secret").first()
    assert (row._id, row._new, row._retries, row.replaced) == (7, 8, 9, 1)


def test_other_numbers_are_no_phone_numbers():
    assert surrogates.find_entities("2024-01-15 12:30, 01.02.2024 12.30, 1 + 12345, 10 20 30 40 50, 0.12345678, 12345678901") == []


def test_persons_with_common_given_names():
    # Made-up persons.
    names = {"Emily Carter": "gs", "Dr. Emily Carter": "gs", "Mary Jane O'Neil": "ggs", "Jean-Pierre Dupont": "ggs", "John F. McDonald": "gs", "Łukasz Żak": "gs", "Ксения Белова": "gs", "Herr Zorn": "s", "The Carter": ""}
    for text, kinds in names.items():
        assert "".join(e.kind[0] for e in surrogates.find_entities(f"Yesterday {text} came.")) == kinds, text
    lists = surrogates.GIVEN_NAMES
    assert sum(map(len, lists.values())) == len({name for names in lists.values() for name in names})
    new = surrogates.Surrogates(b"secret").written(surrogates.find_entities("Emily Carter")[0])
    assert new != "Emily" and new in lists["f", "latin"]


def test_a_surrogate_that_is_taken_is_replaced(spark):
    class Narrow(surrogates.Surrogates):
        def of(self, kind, value, attempt=0):  # ten surrogates for the first attempt
            return value[-1] if attempt == 0 else super().of(kind, value, attempt)

    entities = spark.createDataFrame([("ssn", f"{i:09d}") for i in range(50)], "kind string, value string")
    again = {r.value: r.attempt for r in surrogates._attempts(entities, Narrow(b"k")).collect()}
    named = {Narrow(b"k").of("ssn", f"{i:09d}", again.get(f"{i:09d}", 0)) for i in range(50)}
    assert len(named) == 50 and len(again) == 40
