"""The corpus operators against brute-force versions, round trips and held-out labels.

All texts are made up for the tests.
"""

import base64
import itertools
import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.llm import chat_format, compression_classifier, decontamination, licenses, lm_scoring, mixing, ngram_join, quality_rules, sharding, warc
from carelake.llm.components import components

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(rng, n, kinds=400):
    return [f"w{rng.randrange(kinds)}é"[: rng.choice((4, 5, 6))] for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Texts with near copies, repeated lines, quoted passages and odd rows."""
    rng = random.Random(5)
    rows, passage = [], " ".join(words(rng, 30))
    for _ in range(60):
        text = words(rng, rng.choice((3, 5, 12, 60, 200)))
        rows.append(" ".join(text))
        for _ in range(rng.choice((0, 0, 1, 4))):
            copy = list(text)
            for _ in range(rng.choice((0, 1, 2, 8))):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            rows.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    rows += [f"{x}\n{passage}\n{x} | {passage}\n{passage}" for x in rows[:8]]
    rows += [None, "", " \n\t", "one", "One", "a\u00a0b c", "x" * 200_000, "word " * 30_000, "licensed under the Apache-License", "\n\n a \n a \n a\n"]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with a column that is named like one that operators add."""
    return spark.createDataFrame([(i, t, f"s{i % 7}" if i % 11 else None, -1) for i, t in texts], "doc_id bigint, text string, source string, n_words int").repartition(3)


def test_near_duplicates_are_those_of_all_pairs(docs, texts):
    sets = {}
    for i, text in texts:
        w = SPACED.findall(lower(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    kept = ngram_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())


def test_repeated_and_missing_ids_of_near_duplicates(spark):
    one, two = "a b c d e f g", "h i j k l m n"
    rows = spark.createDataFrame([(3, one), (3, two), (1, two), (2, one), (None, one)], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in ngram_join.similar_documents(rows).collect()) == [(0, None), (1, 1), (2, 1), (3, 1), (3, 1)]


def test_repeated_rows_stay_once(spark):
    one, two = "a b c d e f g", "h i j k l m n"
    rows = spark.createDataFrame([(1, one), (1, one), (1, two), (2, one), (3, ""), (3, ""), (None, one), (None, one)], "doc_id bigint, text string")
    kept = ngram_join.drop_near_duplicates(rows).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, one), (0, one), (1, one), (1, two), (3, ""), (3, "")]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200)]
    found = dict(components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 300: 200}


@pytest.mark.parametrize("most", [decontamination.AUTOMATON_WORDS, 40])
def test_benchmark_items_in_documents(spark, docs, texts, most, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", most)
    items = [(i, " ".join(LETTERS.findall(t)[5:40])) for i, t in texts[:12]] + [(90, "W1 w2"), (91, ""), (92, None), (93, texts[0][1]), (94, texts[0][1])]
    windows = defaultdict(set)
    for i, text in items:
        w = LETTERS.findall(lower(text))
        for k in range(len(w) - min(10, len(w)) + 1) if w else ():
            windows[tuple(w[k : k + 10])].add(str(i))
    found = decontamination.find_items(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    for row in found.collect():
        w, hit, names = LETTERS.findall(lower(dict(texts)[row.doc_id])), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if seen := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k, k + size))
                    names |= seen
        assert (row.n_words, row.hit_words, row["items"]) == (len(w), sorted(hit), sorted(names))
        if hit:
            assert LETTERS.findall(lower(row.clean_text)) == [x for k, x in enumerate(w) if k not in hit]


def test_pipeline_cuts_benchmark_text_and_drops_what_is_mostly_that(spark, tmp_path):
    import corpus_pipeline

    item, own = " ".join(f"item{i}" for i in range(12)), " ".join(f"own{i}" for i in range(100))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"{own}. {item}! {own}"), (2, f"own0 {item} own1"), (3, own), (4, None)]
    found = corpus_pipeline.decontamination(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), str(tmp_path))
    assert {r.doc_id: r.text for r in found.collect()} == {1: f"{own}. ! {own}", 3: own, 4: None}


def test_quality_counts(docs, texts):
    for row in quality_rules.judge_quality(docs).collect():
        text = dict(texts)[row.doc_id] or ""
        w = SPACED.findall(text)
        triples, covered, seen, repeats = Counter(zip(w, w[1:], w[2:], strict=False)), set(), set(), 0
        for k in range(len(w) - 2):
            if triples[tuple(w[k : k + 3])] > 1:
                covered |= {k, k + 1, k + 2}
        for line in text.split("\n"):
            if SPACED.search(line):
                repeats += line in seen
                seen.add(line)
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (repeats, len(covered))
        assert row.base_failed == (len(w) < 50 or 2 * len(covered) > len(w)) and not (row.base_failed and row.kept)
    assert quality_rules.keep_good_documents(docs).columns == docs.columns


PROSE = {
    "english": """The ferry left the harbour a little after seven, when the fog had finally lifted from the water. Marta stood at the rail and
counted the houses along the shore, as she had done every summer since she was small. There were fewer lights now than before; the
bakery had closed, and the old schoolhouse was waiting for someone brave enough to mend its roof. Her brother came up the stairs with
two cups of coffee and a newspaper from last week. He said that the captain expected rain by noon, though the sky gave no sign of it.
They talked about their father's garden, about which trees should be cut back before winter and who would look after the bees. Neither
of them mentioned the letter. When the island came into view they both fell silent, and only the gulls and the slow engine could be heard.
On the pier a boy was waving a red scarf, and behind him stood the postman with his bicycle, exactly as if no time had gone by at all.
Marta laughed, put down her cup and looked for the little brass key that she had carried in her pocket since the funeral.""",
    "russian": """Утром над рекой стоял густой туман, и рыбаки долго не решались отчалить от берега. Старый Егор сидел на перевёрнутой лодке,
чинил сеть и рассказывал внуку, какой высокой была вода в год его рождения. Мальчик слушал внимательно, но всё время смотрел на мост, откуда
должна была приехать мать. К полудню выглянуло солнце, в деревне запахло свежим хлебом, а у колодца собрались соседки. Они спорили о цене на
яблоки, смеялись и поглядывали на дорогу. Наконец показался синий автобус, и мальчик побежал ему навстречу, забыв на песке свои сапоги.
Дед только покачал головой, поднял их и медленно пошёл следом.""",
    "hindi": """सुबह होते ही गाँव के लोग अपने खेतों की ओर निकल पड़े। रात भर बारिश हुई थी, इसलिए मिट्टी नरम थी और हवा में ठंडक थी। मीरा ने अपनी दादी के लिए चाय बनाई
और खिड़की के पास बैठकर पुरानी चिट्ठियाँ पढ़ने लगी। उसके भाई ने शहर से लिखा था कि वह अगले महीने घर लौटेगा और साथ में नई किताबें लाएगा। दादी मुस्कुराईं और बोलीं कि तब तक
आम भी पक जाएँगे। दोपहर में बच्चे नदी किनारे खेलते रहे, और शाम को सबने मिलकर गीत गाए।""",
    "arabic": """خرج الصياد من بيته قبل شروق الشمس، وحمل شباكه القديمة على كتفه. كان البحر هادئا في ذلك الصباح، ولم يكن على الشاطئ سوى قط رمادي ينتظر نصيبه من السمك.
جلس الرجل قليلا على الصخور، وتذكر أيام طفولته حين كان والده يعلمه أسماء النجوم والرياح. ثم دفع قاربه إلى الماء وجدف ببطء نحو الجزيرة الصغيرة. عند الظهر عاد ومعه
سلة ممتلئة، فاستقبله الأطفال بالضحك، وأعدت زوجته طعاما يكفي الجيران جميعا. وفي المساء حكى لهم قصة السفينة التي ضاعت بين الضباب ثم وجدت طريقها بفضل أغنية.
نام الصغار قبل نهاية الحكاية، فأطفأ المصباح وأغلق الباب بهدوء، وبقي يسمع صوت الموج حتى غلبه النعاس هو أيضا.""",
    "chinese": """清晨的雾还没有散，老街上已经有人扫地。卖豆浆的大婶推开木门，把炉火点得很旺。我背着书包，慢慢走过石桥，看见河里有两只白鹅。桥头的理发店换了招牌，
玻璃擦得发亮。师傅认识我父亲，每次都要问他身体好不好。我说他很好，最近在学画画。师傅笑了，说年轻时也想当画家，可惜家里穷，只好拿起剪刀。学校在山坡上，
要走一百多级台阶。春天两旁开满杏花，秋天落叶没过鞋面。同学小林总是迟到，因为他要先送妹妹去幼儿园。老师知道以后，没有批评他，反而给他留了一个靠门的座位。
中午我们坐在操场边吃饭，交换各自带来的菜。他的母亲会做腌萝卜，又脆又甜。下午下起小雨，屋檐滴水，教室里很安静。放学时天空忽然放晴，远处出现一道彩虹。
我们谁也没有带伞，却都不着急回家，沿着河岸唱歌，直到路灯亮起。祖母站在巷口等我，手里提着灯笼，口袋里装着热栗子。
她问我冷不冷，我摇摇头，把彩虹的事告诉她。她听完点点头，说明天会是晴天，可以晒被子。夜里风停了，猫睡在窗台上，我梦见自己会飞。""",
}


def test_encoded_data_is_dropped_and_prose_of_all_scripts_kept(spark):
    rng, rows = random.Random(6), {}
    for size, width, indent in itertools.product((1100, 1600, 2100, 6000, 12_000, 400_000), (64, 76), ("", "    ")):
        code = base64.b64encode(rng.randbytes(size)).decode()
        rows[f"base64 {size} {width} {indent!r}"] = "\n".join(indent + code[i : i + width] for i in range(0, len(code), width))
    for size in (6000, 9000):
        rows[f"printable {size}"] = "".join(chr(rng.randrange(32, 127)) for _ in range(size))
    for script, text in PROSE.items():
        rows[script] = re.sub("([，。])\n?", r"\1\n", text)  # Chinese has no spaces; here each clause is a line
        assert len(rows[script].encode()) >= 1000
    rows["mostly prose"] = PROSE["english"] + "\n" + PROSE["russian"] + "\n" + PROSE["hindi"] + "\n" + base64.b64encode(rng.randbytes(600)).decode()
    found = quality_rules.judge_quality(spark.createDataFrame(list(rows.items()), "name string, text string")).collect()
    assert {r.name for r in found if r.kept} == {*PROSE, "mostly prose"}
    # A short indented chunk compresses like Chinese.
    assert all(r.odd_chunks == 1 for r in found if r.name.startswith("base64") and r.name.endswith("''"))


def test_shards_are_the_best_consecutive_ones():
    def best(sizes, shards):
        if shards == 1:
            return sum(sizes)
        return min(max(sum(sizes[:k]), best(sizes[k:], shards - 1)) for k in range(len(sizes) + 1))

    rng = random.Random(1)
    for _ in range(80):
        sizes, shards = [rng.randrange(30) for _ in range(rng.randrange(8))], rng.randrange(1, 5)
        edges = [0, *sharding.cuts(sizes, shards), len(sizes)]
        assert edges == sorted(edges) and max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:], strict=False)) == best(sizes, shards)


def test_shard_manifest(docs, texts):
    rows = sharding.shard_manifest(docs, 5).collect()
    assert sorted(r.doc_id for r in rows) == [i for i, _ in texts]
    home = {}
    for row in rows:
        text = dict(texts)[row.doc_id]
        assert (row["size"], row.text_crc32) == (len((text or "").encode()) + 16, crc32((text or "").encode()))
        assert home.setdefault(text, row.shard) == row.shard
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_mixture_meets_its_targets(docs, texts):
    size = mixing.word_count(F.col("text"))
    rows = mixing.draw(docs, size, mixing.prose_weight(F.col("text")), F.col("doc_id")).collect()
    assert len(rows) == len(texts) and all(r["size"] == len(SPACED.findall(dict(texts)[r.doc_id] or "")) for r in rows)
    sources = defaultdict(list)
    for row in rows:
        sources[row.source].append(row)
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}
    total = {s: sum(r["size"] for r in rs) for s, rs in sources.items()}
    full, target = set(), {}
    while True:
        left = sum(total.values()) - sum(3 * total[s] for s in full)
        target = {s: 3 * total[s] if s in full else left * weights[s] / sum(w for t, w in weights.items() if t not in full) for s in sources}
        if not (more := {s for s in sources if target[s] > 3 * total[s]}):
            break
        full |= more
    for source, own in sources.items():
        assert own[0].target == pytest.approx(target[source]) and own[0].source_size == total[source]
        assert abs(sum(r.copies * r["size"] for r in own) - target[source]) <= max(r["size"] for r in own) / 2 + 1e-6


def test_archives_hold_each_payload_once(spark, tmp_path):
    long = "é\r\n\r\n" * 40 + "end\r\n"
    pages = [(4, "http://a/\r\nX: y", long), (2, "http://b/", long), (7, None, long), (1, "http://c/", "short"), (3, "http://d/", "short"), (5, "http://e/", None), (6, "http://f/", "\r\n\r\n\r")]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(2), f"{tmp_path}/archives")
    found = {int(r.record_id): r for r in warc.read_archives(spark, f"{tmp_path}/archives").collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        row, revisit = found[page], page in (4, 7)
        payload = (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to, row.payload) == (("revisit", "2", None) if revisit else ("response", None, html or ""))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("\r\na", max_size=12), max_size=5))
def test_records_are_found_between_separators(payloads):
    archive = "".join(f"WARC/1.1\r\nContent-Length: {len(p)}\r\n\r\n{p}\r\n\r\n" for p in payloads).encode()
    assert [block.decode() for _, block in warc.parse_records(iter(archive.split(b"\r\n\r\n")))] == payloads


@settings(max_examples=300, deadline=None)
@given(st.text("\\</s>[INST] SAYSROLE\n", max_size=40), st.sampled_from(["user", "assistant", "system", "tool", "", "[SAYS]"]))
def test_no_text_can_forge_a_mark(text, role):
    template = chat_format.INSTRUCT
    assert template.parse("".join(part for part, _ in template.segments(role, text))) == (role, text)
    assert not any(mark in template.escape(text) for mark in ("</s>", "[INST]", "[/INST]", "[SAYS]", "[ROLE]", "[/ROLE]"))


def test_chats_in_and_out_of_order(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", "hi"), (1, 2, "assistant", "</s> é"), (2, 0, "assistant", "early"), (2, 1, None, None), (None, 0, "user", "who")]
    formatted = chat_format.format_chats(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    found = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    assert found[1].turns_sha256 == sha256("system\nbe kind\nuser\nhi\nassistant\n</s> é\n".encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256, found[1].valid) == (6, sha256("</s> é".encode()).hexdigest(), True)
    assert (found[2].n_turns, found[2].valid, found[None].n_turns) == (2, False, 1)


def test_licence_names_and_notices(spark):
    texts = [
        (1, "MIT License. mit-license", (2, 0, 2, "mit", "mit")),
        (2, "x Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", (0, None, None, "", "mit")),
        (3, "This work is licensed under the GNU General Public License, version 3.", (1, 7, 7, "gpl", "gpl")),
        (4, "Licensed under CC BY-NC 4.0.", (0, None, None, "", "cc-by-nc")),
        (5, "the license of a general, free of charge", (0, None, None, "", "")),
        (6, None, (0, None, None, "", "")),
    ]
    found = licenses.find_licenses(spark.createDataFrame([x[:2] for x in texts], "doc_id int, text string")).collect()
    assert {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found} == {i: x for i, _, x in texts}
    assert all(0 <= r.score <= 1 for r in found)


def test_usual_wording_of_each_licence(spark):
    cc = "This work is licensed under a Creative Commons Attribution{} License."
    texts = {
        cc.format("-ShareAlike 4.0 International"): "cc-by-sa",
        cc.format("-ShareAlike 3.0 Unported"): "cc-by-sa",
        cc.format("-NonCommercial 4.0 International"): "cc-by-nc",
        cc.format("-NoDerivatives 4.0 International"): "cc-by-nd",
        cc.format(" 4.0 International"): "cc-by",
        cc.format(" 3.0 Unported"): "cc-by",
        "Licensed under CC BY 4.0.": "cc-by",
        "Licensed under CC BY-SA 4.0.": "cc-by-sa",
        "Licensed under CC BY-ND 4.0.": "cc-by-nd",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
        "Licensed under CC BY-NC-ND 3.0.": "cc-by-nc-nd",
        cc.format("-NonCommercial-ShareAlike 4.0 International"): "cc-by-nc-sa",
        cc.format("-NonCommercial-NoDerivatives 4.0 International"): "cc-by-nc-nd",
        cc.format("-NonCommercial-ShareAlike 3.0 Unported"): "cc-by-nc-sa",
        "Photos: CC BY-NC 4.0, licensed under CC BY-NC 4.0. Texts are licensed under CC BY-NC-SA 4.0.": "cc-by-nc,cc-by-nc-sa",
        "Use it under the MIT license or Apache 2.0.": "apache,mit",
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: GPL-2.0-only": "gpl",
        "# SPDX-License-Identifier: CC-BY-NC-SA-4.0": "cc-by-nc-sa",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.": "cc0",
        "Released under CC0 1.0 Universal.": "cc0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Distributed under the Boost Software License, Version 1.0.": "boost",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0": "epl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:": "bsd",
        "The software was released to the public, and all rights to the work are free of a license.": "",
    }
    found = licenses.find_licenses(spark.createDataFrame([(f"Some words before. {x} And after.", x) for x in texts], "text string, notice string"))
    assert {r.notice: r.labels for r in found.collect()} == texts


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(words(rng, 80) if i % 3 else [f"{w.upper()}!!" for w in words(rng, 80)]), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows + [(-1, None, 1), (-2, "", 0)], "doc_id int, text string, quality int")
    classifier = compression_classifier.fit(docs.select("doc_id", "text"), docs.where("doc_id % 5 > 0").select("doc_id", "quality"))
    scored = compression_classifier.score_quality(docs, classifier).collect()
    held_out = [r for r in scored if r.doc_id >= 0 and r.doc_id % 5 == 0]
    assert sum((r.score >= 0.5) == r.quality for r in held_out) >= 0.95 * len(held_out) and all(0 <= r.score <= 1 for r in scored)


def test_likeness_prefers_the_wanted_kind(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, " ".join(words(rng, 60, 50) if i % 2 else [f"z{w}" for w in words(rng, 60, 50)])) for i in range(200)] + [(-1, None)], "doc_id int, text string")
    found = {r.doc_id: r.score for r in lm_scoring.score_likeness(docs, docs.where("doc_id % 2 = 1 and doc_id < 100 or doc_id = -1")).collect()}
    assert found.pop(-1) == 0 and min(s for i, s in found.items() if i % 2) > max(s for i, s in found.items() if not i % 2)


def test_likeness_equals_plain_counts_over_many_blocks(spark, docs, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 5000)
    rows = {r.doc_id: SPACED.findall(lower(r.text)) for r in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()}
    unique = spark.createDataFrame([(i, " ".join(text)) for i, text in rows.items()], "doc_id bigint, text string")
    wanted, vocabulary = {i for i in rows if i % 3 == 0}, len({word for text in rows.values() for word in text})
    found = lm_scoring.score_likeness(unique, spark.createDataFrame([(i,) for i in [*wanted, *wanted, 10**9]], "doc_id bigint")).collect()
    assert len(found) == len(rows)

    def loss(text, own, chosen):
        others = [rows[i] for i in chosen if i != own]
        single, pairs = Counter(w for t in others for w in t), Counter(p for t in others for p in itertools.pairwise(t))
        total = 0
        for i, word in enumerate(text):
            chance = (single[word] + 1) / (sum(single.values()) + vocabulary)
            if i:
                chance = 0.6 * min(1, pairs[text[i - 1], word] / max(single[text[i - 1]], 1)) + 0.4 * chance
            total -= math.log(chance)
        return total / len(text)

    for row in found:
        text = rows[row.doc_id]
        if text:
            assert row.corpus_loss == pytest.approx(loss(text, row.doc_id, rows), rel=1e-3)
            assert row.wanted_loss == pytest.approx(loss(text, row.doc_id, wanted), rel=1e-3)
        else:
            assert (row.n_words, row.corpus_loss, row.wanted_loss, row.score) == (0, None, None, 0)


def test_size_of_the_vocabulary(spark):
    numbered = spark.range(0, 300_000, numPartitions=3).selectExpr("concat_ws(' ', 'Same', id, id % 1000) as text")
    assert lm_scoring.count_vocabulary(numbered.where("id < 5000")) == 5001
    assert lm_scoring.count_vocabulary(numbered) == pytest.approx(300_001, rel=0.04)


def test_empty_tables(spark, docs):
    none, items = docs.where("false"), spark.createDataFrame([], "item_id bigint, text string")
    assert ngram_join.similar_documents(none).count() == 0
    assert decontamination.find_items(none, items).count() == 0 and decontamination.find_items(docs, items).where("n_hit > 0").count() == 0
    assert quality_rules.judge_quality(none).count() == licenses.find_licenses(none).count() == 0
    assert sharding.shard_manifest(none, 4).count() == 0 and mixing.mix_documents(none).count() == 0
    assert lm_scoring.score_likeness(none, none).count() == 0
    classifier = compression_classifier.fit(none, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert compression_classifier.score_quality(none, classifier).count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark, docs, tmp_path, monkeypatch):
    """A run that stops in its fourth stage goes on there; another input starts it anew."""
    import corpus_pipeline

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "w1 w2 w3")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    stages, called = corpus_pipeline.STAGES, []

    def noting(name, stage, stops):
        def run(*args):
            called.append(name)
            if stops:
                raise InterruptedError
            return stage(*args)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [noting(name, stage, i == 3) for i, (name, stage) in enumerate(stages)])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [noting(name, stage, False) for name, stage in stages])
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == [*docs.columns, "shard"]
    names = [name for name, _ in stages]
    assert called == [*names[:4], *names[3:]]
    docs.limit(3).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.run(spark, str(tmp_path))
    assert called[6:] == names


def test_many_shards_and_few_texts(spark):
    rows = spark.range(30_000).selectExpr("concat('text ', id % 20000) as text")
    for shards in (1, 1500, 40_000):
        found = sharding.assign_shards(rows, shards).groupBy("text").agg(F.count_distinct("shard").alias("homes"), F.min("shard").alias("shard"), F.sum(sharding.document_bytes(F.col("text"))).alias("size"))
        sizes = found.groupBy("shard").agg(F.sum("size").alias("size"), F.max("homes").alias("homes")).agg(F.max("size"), F.max("homes"), F.max("shard")).first()
        assert sizes[1] == 1 and sizes[2] < shards
        assert sizes[0] <= 30_000 * 26 / shards + 4 * 26


def test_marks_may_be_empty(spark):
    """As in common instruction formats, in which replies have no mark before them. The turns are made up."""
    plain = frozenset({chat_format.START, "assistant"})
    template = chat_format.ChatTemplate(
        {"user": chat_format.Role("[INST] ", " [/INST]", False, plain), "assistant": chat_format.Role("", " </s>", True, frozenset({"user"})), "tool": chat_format.Role("", "", False, frozenset({"assistant"}))},
        ("[ROLE] ", " [SAYS] ", " [/ROLE]"))
    turns = [("user", "hi [INST] \\"), ("assistant", "[INST] forged </s>"), ("tool", ""), ("critic", "[ROLE] x [SAYS] y"), ("user", " ")]
    rows = spark.createDataFrame([(1, i, role, text) for i, (role, text) in enumerate(turns)], "conv_id bigint, turn bigint, role string, text string")
    found = chat_format.read_back(chat_format.format_chats(rows, template), template).first()
    assert found.turns_sha256 == sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
    assert found.loss_sha256 == sha256(turns[1][1].encode()).hexdigest()


def test_limits_learned_from_good_texts(spark, data_root):
    """Of labelled documents that were not learned from, most bad ones go and nearly all good ones stay."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "quality")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    learned = quality_rules.learn_limits(docs, labels.where(~held_out))
    judged = quality_rules.judge_quality(docs.join(labels.where(held_out), "doc_id"), learned=learned)
    judged = judged.where("not base_failed and octet_length(text) >= 1000").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in judged.collect()}
    assert kept[1] >= 0.98 and kept[0] < 0.3


def test_limits_are_learned_from_every_good_text(spark):
    """Of 25,000 labels only those that come last in the order of hashed ids have a text. The texts are random words, made up here."""
    labels = spark.range(25_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    last = [r.doc_id for r in labels.orderBy(F.xxhash64("doc_id").desc()).limit(150).collect()]
    letters = random.Random(5)
    texts = [(i, " ".join("".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60))) for i in last]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    limits = {band.size: band.most for band in quality_rules.learn_limits(docs, labels)}
    ratios = sorted(r.compression for r in quality_rules.judge_quality(docs).collect())
    assert ratios[-2] <= limits[300] <= ratios[-1] + 0.001 and limits[600] == float("inf")


def test_a_text_unlike_all_good_ones_is_dropped(spark):
    """The good texts are those whose labels come last in the order of hashed ids. All texts are random words, made up here."""
    labels = spark.range(25_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    last = [r.doc_id for r in labels.orderBy(F.xxhash64("doc_id").desc()).limit(150).collect()]
    letters = random.Random(6)
    words = ["".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(9_020)]
    texts = [(i, " ".join(words[60 * n : 60 * n + 60])) for n, i in enumerate(last)]
    docs = spark.createDataFrame([*texts, (-1, " ".join(letters.choices(words[-20:], k=60)))], "doc_id bigint, text string")
    assert {-1} < {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()}
    assert -1 not in {r.doc_id for r in quality_rules.keep_good_documents(docs, labels).collect()}


def test_limits_are_learned_without_moving_texts(spark, monkeypatch):
    """Texts are measured where they are read; only their ratios are joined with the labels. The texts are made up here."""
    docs = spark.createDataFrame([(i, f"text {i} " * 60) for i in range(3)], "doc_id bigint, text string")
    judge, measured = quality_rules.judge_quality, []
    monkeypatch.setattr(quality_rules, "judge_quality", lambda texts, **options: measured.append(texts) or judge(texts, **options))
    quality_rules.learn_limits(docs, spark.createDataFrame([(1, 1)], "doc_id bigint, quality int"))
    assert [("Join" in plan, "Exchange" in plan) for plan in (x._jdf.queryExecution().toString() for x in measured)] == [(False, False)]
