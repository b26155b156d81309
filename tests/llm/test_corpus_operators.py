"""Corpus operators against brute force on small tables. All texts are made up."""

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, fertility, licences, mixing, near_dedup, packing, quality, repeats, tool_calls, toxicity
from tessera.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, gram string, _row int"


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgé") for _ in range(r.randint(2, 7))) for _ in range(n))


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Odd rows among ordinary ones: nulls, empty and very long texts, copies, near
    copies, shared passages, null and equal sources; two columns have names that the
    operators use themselves."""
    base, passage = words(1, 200), words(2, 60)
    texts = [
        base, base.upper(), base + " tail", base.replace(" ", " x ", 1), None, "", "   \n\t", "one two", "One  two",
        words(3, 30_000), passage + "\n" + words(4, 80), words(5, 90) + "\n" + passage, "same line\nsame line\nsame line",
        "wide　 space  and <|endoftext|> here", "The " * 700, words(6, 120) + " " + words(6, 120), words(7, 120), words(7, 118),
    ]
    found = [(i, text, "en" if i % 2 else None, [None, "a", "b"][i % 3], 0, "g", 1) for i, text in enumerate(texts)]
    return found + [(100 + i, words(100 + i, 70), "en", "a", 0, "g", 1) for i in range(20)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def repeated(spark, rows):
    return spark.createDataFrame([*rows, *rows[:3], (None, "no name", None, None, None, None, None)], SCHEMA)


def test_exact_copies(docs, nothing, repeated, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(lower(text), []).append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.label_copies(docs).collect()} == want
    # A table of a few bytes splits the records into spill files again and again.
    assert {tuple(r) for r in exact_dedup.label_copies(docs, table_bytes=1000).collect()} == want
    assert exact_dedup.label_copies(nothing).count() == 0
    kept = exact_dedup.drop_copies(repeated)
    assert kept.columns == repeated.columns
    assert kept.count() == len(groups) + 1


def test_near_copies(docs, nothing, repeated, rows):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    first = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    first[a] = first[b] = min(first[a], first[b])
    want = {(i, len(s), first[i], i == first[i]) for i, s in sets.items()}
    assert {tuple(r) for r in near_dedup.near_duplicates(docs).collect()} == want
    assert near_dedup.near_duplicates(nothing).count() == 0
    assert near_dedup.near_duplicates(repeated).count() == len(rows) + 4


def test_large_group_of_near_copies_is_compared_in_blocks(spark):
    base = words(9, 300).split()
    made = []
    for i in range(300):
        changed = list(base)
        changed[i] = f"new{i}"
        made.append((i, " ".join(changed)))
    found = near_dedup.near_duplicates(spark.createDataFrame(made, "doc_id long, text string"))
    assert found.agg(F.count_distinct("component_id"), F.min("component_id")).first() == (1, 0)


def test_corpus_drops_documents_that_share_four_fifths(spark):
    made = []
    for i in range(20):
        base = words(1000 + i, 300).split()
        changed = [f"new{at}" if at % 50 == 25 else word for at, word in enumerate(base)]
        made += [(2 * i, " ".join(base)), (2 * i + 1, " ".join(changed))]
        a, b = ({tuple(t[at : at + 5]) for at in range(296)} for t in (base, changed))
        assert 0.8 <= len(a & b) / len(a | b) < 0.85
    pairs = spark.createDataFrame(made, "doc_id long, text string")
    assert {r["doc_id"] for r in near_dedup.drop_near_copies(pairs).collect()} == set(range(0, 40, 2))
    assert near_dedup.near_duplicates(pairs).where("kept").count() == 40
    assert (near_dedup.banding(80), near_dedup.banding(85)) == ((25, 5), (21, 6))


def test_connected_components_of_a_long_path(spark):
    path = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(path.union(spark.createDataFrame([(500, 400), (7, 7)], "a long, b long")))
    assert {tuple(r) for r in found.collect()} == {(i, 1) for i in range(1, 201)} | {(400, 400), (500, 400)}


def test_repeated_passages(docs, nothing, repeated, rows):
    seen, want = set(), set()
    for i, text, *_ in rows:
        data = (text or "").encode()
        cut = [False] * len(data)
        for s in range(len(data) - 99):
            window = data[s : s + 100]
            if window in seen:
                cut[s : s + 100] = [True] * 100
            seen.add(window)
        kept = bytes(b for b, c in zip(data, cut) if not c)
        runs = sum(c and not (k and cut[k - 1]) for k, c in enumerate(cut))
        want.add((i, len(data), sum(cut), runs, hashlib.sha256(kept).hexdigest()))
    assert {tuple(r) for r in repeats.remove_repeats(docs).drop("kept_text").collect()} == want
    # With every gram taken for a common one, all undecided windows are compared one by one.
    assert {tuple(r) for r in repeats.remove_repeats(docs, common=1).drop("kept_text").collect()} == want
    assert repeats.remove_repeats(nothing).count() == 0
    assert repeats.remove_repeats(repeated).count() == len(rows) + 4


def test_ranges_of_suffixes_are_even():
    text = words(8, 4000)
    _, first, more, anchor, *_ = repeats.find_anchors(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))
    places = repeats._place(np.zeros(len(first), np.int64), first, more, anchor - first)
    columns = [pa.array([1]), pa.array([text]), pa.array([places]), pa.array([[]], pa.list_(pa.int64()))]
    rows = repeats._runs(8)(iter([pa.record_batch(columns, ["doc", "text", "open", "common"])]))
    sizes = [len(row["places"][0]) for row in rows]
    assert sum(sizes) == len(places) and max(sizes) < len(places) / 4


def test_passage_shared_by_many_documents_spreads_over_runs():
    """Its places are settled where they are sorted: what leaves a run doesn't grow with them."""
    passage = words(1, 40).encode()
    entries = [(b"8 bytes." + passage[20:100], passage[:20], doc, 20) for doc in range(500)]
    (settled, *ranges) = repeats.sorted_run(entries, targets=4)
    assert settled["rests"].to_pylist() == [[]] and sorted(settled["docs"].to_pylist()[0]) == list(range(1, 500))
    assert [r["docs"].to_pylist() for r in ranges] == [[[0]]]


def test_merge_of_front_coded_runs():
    r = random.Random(0)
    runs = [sorted(bytes(r.choice(b"ab") for _ in range(r.randint(0, 9))) for _ in range(n)) for n in (40, 0, 1, 25, 60)]
    merged = list(repeats.merge_runs([repeats.front_code(run) for run in runs]))
    assert [m[2] for m in merged] == sorted(x for run in runs for x in run)
    for before, after in zip(merged, merged[1:]):
        assert after[3] == len(os.path.commonprefix([before[2], after[2]]))
    assert all(runs[run][at] == string for run, at, string, _ in merged)


def test_packing_holds_every_id_once(docs, nothing, repeated, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    found = packing.pack_documents(docs, path).toPandas()
    by_doc = {i: part.sort_values("start") for i, part in found.groupby("doc_id")}
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        at = 0
        for piece in by_doc[i].itertuples():
            data = b"".join(x.to_bytes(4, "little") for x in ids[at : at + piece.length])
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (at, len(ids), zlib.crc32(data))
            at += piece.length
        assert at == len(ids)
    for _, part in found.sort_values("offset").groupby("sequence_id"):
        assert list(part["offset"]) == [0, *part["length"].cumsum()[:-1]]
        assert part["length"].sum() <= 1024
    assert packing.pack_documents(nothing, path).count() == 0
    assert packing.pack_documents(repeated, path).count() >= len(rows) + 4


def test_mix_meets_targets(spark, nothing, repeated):
    made = [(i, "w " * (1 + i * i % 97), f"s{i % 4}" if i % 5 else None) for i in range(3000)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, mixing.word_count("text"))
    again = mixing.mix_sources(docs.repartition(7), mixing.word_count("text"))
    assert sorted(map(str, found.collect())) == sorted(map(str, again.collect()))
    sources = found.groupBy("source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")
    ).toPandas()
    assert abs(sources["target"].sum() - 1.5 * sources["size"].sum()) < 1e-6 * sources["size"].sum()
    assert (sources["target"] <= 2 * sources["size"] + 1e-6).all() and sources["most"].max() <= 2
    assert ((sources["taken"] - sources["target"]).abs() <= 0.01 * sources["target"]).all()
    assert mixing.mix_sources(nothing, mixing.word_count("text")).count() == 0
    assert mixing.mix_sources(repeated, mixing.word_count("text")).count() == repeated.count()
    assert mixing.repeat_rows(repeated).columns == repeated.columns


def test_text_counts(docs, nothing, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = {r["doc_id"]: r for r in fertility.judge_fertility(docs, path).collect()}
    for i, text, *_ in rows:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        windows = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        r = found[i]
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated))
        assert r["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    assert fertility.judge_fertility(nothing, path).count() == 0


def test_quality_separates_held_out_texts(docs, nothing):
    good = [words(i, 120).encode() for i in range(300)]
    bad = [" | ".join(words(i, 120).upper().split()).encode() for i in range(300, 600)]
    model = quality.fit_quality(good[:250] + bad[:250], [1] * 250 + [0] * 250)
    assert model.score(good[250:]).min() > 0.5 > model.score(bad[250:]).max()
    assert quality.score_quality(docs, model).where("score between 0 and 1").count() == docs.count()
    assert quality.score_quality(nothing, model).count() == 0
    assert quality.fit_quality([b"x"], [1]).score([b"", b"y"]).tolist() == [1.0, 1.0]


def test_quality_of_a_long_text_rests_on_all_of_it():
    good, bad = (words(seed, 60_000).encode()[: quality.DICTIONARY_BYTES // 2] for seed in (50, 51))
    nothing = np.zeros(0)
    compressors = quality.QualityModel(good, bad, nothing, nothing, nothing, 0.5).compressors()
    # Made-up texts: 2 MB like neither dictionary, then 20 KB like one of them.
    start = words(52, 400_000).encode()[: 1 << 21]
    plain, like_good, like_bad = (
        quality.compressed_size(start + end, compressors[0]) - quality.compressed_size(start + end, compressors[1])
        for end in (b"", good[-20_000:], bad[-20_000:])
    )
    assert like_good - plain < -5_000 and like_bad - plain > 5_000


def test_swapped_groups_do_not_change_toxicity(docs, nothing):
    # In the made-up training texts one group is mentioned in toxic texts only.
    toxic = [words(i, 20) + (" muslims" if i % 2 else "") + " blorgs" for i in range(200)]
    clean = [words(i, 20) + (" christians" if i % 2 else "") for i in range(200, 400)]
    texts, labels = toxic + clean, [1] * 200 + [0] * 200
    plain, fair = (toxicity.fit_toxicity(texts, labels, fairness=f) for f in (0.0, 50.0))

    def change(model):
        import pyarrow as pa

        a, b = model.score(pa.array(["neutral words about muslims", "neutral words about christians"]))
        return abs(a - b)

    assert change(fair) < 0.3 * change(plain)
    assert toxicity.score_toxicity(docs, fair).where("score between 0 and 1").count() == docs.count()
    assert toxicity.drop_toxic(docs, fair).columns == docs.columns
    assert toxicity.score_toxicity(nothing, fair).count() == 0


def test_licences(spark, nothing):
    bsd = """Some words.

# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# 1. Redistributions of source code must retain the above copyright notice, this
#    list of conditions and the following disclaimer.
# 2. Redistributions in binary form must reproduce the above copyright notice,
#    this list of conditions and the following disclaimer in the documentation
#    and/or other materials provided with the distribution.
"""
    names = "# Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
    made = [(1, bsd), (2, bsd + names), (3, "x. Released under the MIT license. y"), (4, None), (5, "a licensed plumber"), (6, "All rights reserved.\nLicensed under CC BY-NC 4.0.")]
    found = licences.recognise_licences(spark.createDataFrame(made, "doc_id long, text string"))
    assert {r["doc_id"]: r["licences"] for r in found.collect()} == {
        1: ["BSD-2-Clause"], 2: ["BSD-3-Clause"], 3: ["MIT"], 4: [], 5: [], 6: ["CC-BY-NC-4.0", "all rights reserved"],
    }
    assert licences.recognise_licences(nothing).count() == 0


def test_two_licences_of_which_one_says_more(spark):
    notices = {part: licences.SENTENCES[f"bsd-{part}"] for part in ("grant", "source", "binary", "names")}
    two, three = " ".join(list(notices.values())[:3]), " ".join(notices.values())
    made = [(1, f"{two}\n\nOther words.\n\n{three}"), (2, f"{three}\n\n{two}"), (3, f"{three}\n\n{three}"), (4, f"{two} {two}")]
    found = licences.recognise_licences(spark.createDataFrame(made, "doc_id long, text string")).collect()
    both = ["BSD-2-Clause", "BSD-3-Clause"]
    assert {r["doc_id"]: r["licences"] for r in found} == {1: both, 2: both, 3: both[1:], 4: both[:1]}


def test_every_licence_is_found_in_its_own_text(spark):
    made = [(name, text) for name, text in licences.SENTENCES.items()]
    found = spark.createDataFrame(made, "name string, text string").select("name", licences.sentence_ids("text").alias("ids"))
    assert [r["name"] for r in found.collect() if r["ids"] != [r["name"]]] == []
    made = [(i, " ".join(licences.SENTENCES[name] for name in of)) for i, (_, of) in enumerate(licences.RULES)]
    gpl = "This program is free software: " + licences.SENTENCES["gpl-3.0-or-later-grant-0"]
    found = licences.recognise_licences(spark.createDataFrame([*made, (-1, gpl)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["licences"] for r in found} == {-1: ["GPL-3.0-or-later"]} | {i: [name] for i, (name, _) in enumerate(licences.RULES)}


def test_licences_on_lines_and_wrapped_over_lines_are_both_found(spark):
    def wrapped(name: str, width: int = 60, mark: str = "") -> str:
        return textwrap.fill(
            licences.SENTENCES[name], width, initial_indent=mark, subsequent_indent=mark, break_long_words=False, break_on_hyphens=False
        )

    # Made-up headers.
    head = "Copyright (c) 2015 X\nAll rights reserved.\n"
    made = {
        "ISC": head + "\n" + wrapped("isc-grant"), "MPL-2.0": head + "\n" + wrapped("mpl-notice", 40),
        "GPL-2.0-or-later": "# " + head.replace("\n", "\n# ") + "\n" + wrapped("gpl-2.0-or-later-grant-0", 30, "# "),
        "MIT": head + wrapped("mit-grant") + "\n\n" + wrapped("mit-notice", 50),
    }
    found = licences.recognise_licences(spark.createDataFrame(list(enumerate(made.values())), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["licences"] for r in found} == {i: [name, "all rights reserved"] for i, name in enumerate(made)}
    made = [(name, wrapped(name, width, mark)) for name in licences.SENTENCES for width, mark in ((20, ""), (70, " * "), (50, "// "))]
    found = spark.createDataFrame(made, "name string, text string").select("name", licences.sentence_ids("text").alias("ids"))
    assert [tuple(r) for r in found.collect() if r["ids"] != [r["name"]]] == []


def test_licence_notices_in_other_words(spark):
    made = {
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "Distributed under the MIT License.": ["MIT"],
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "Nothing here is licensed under the MIT License.": [],
        "/* SPDX-License-Identifier: GPL-2.0+ */\nint x;": ["GPL-2.0-or-later"],
        "The code is released under the terms of the Apache 2.0 licence.": ["Apache-2.0"],
        "Foo is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1-or-later"],
        "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License v2.0\n"
        "which accompanies this distribution.": ["EPL-2.0"],
        "Published under a Creative Commons Attribution-Non-Commercial 3.0 Unported License.": ["CC-BY-NC-3.0"],
        " ".join(licences.SENTENCES[f"bsd-{part}"] for part in ("grant", "source", "binary", "names")).replace("the copyright holder", "Foo"): ["BSD-3-Clause"],
        "He worked under the version of events that we know.": [],
    }
    found = licences.recognise_licences(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["licences"] for r in found} == dict(enumerate(made.values()))


def test_tool_calls(spark):
    # Made-up transcript: b uses a, c and d use each other, e is wrong in every way.
    calls = """{"tool_calls":[{"id":"b","name":"f","arguments":{"y":"${a}","x":1}},{"id":"a","name":"f","arguments":{"x":2}},
        {"id":"c","name":"f","arguments":{"x":1,"y":"${d}"}},{"id":"d","name":"f","arguments":{"x":1,"y":"${c}"}},
        {"id":"e","name":"f","arguments":{"x":"1","z":"${q}"}}]}"""
    made = [(1, 1, "assistant", calls), (1, 0, "user", None), (1, 3, None, "x"), (1, 4, "assistant", "not json")]
    made += [(1, 2, "tool", f'{{"tool_call_id":"{i}","content":"r{i}"}}') for i in "abcd"]
    tools = spark.createDataFrame(
        [("f", [("x", "integer", True), ("y", "string", False)])], "name string, parameters array<struct<name string, type string, required boolean>>"
    )
    schema = "conv_id long, turn long, role string, text string"
    found = {r["call_id"]: r for r in tool_calls.link_tool_calls(spark.createDataFrame(made, schema), tools).collect()}
    assert {i: (r["level"], r["problems"]) for i, r in found.items()} == {
        "a": (0, []), "b": (1, []), "c": (None, ["cyclic reference"]), "d": (None, ["cyclic reference"]),
        "e": (0, ["no result", "unknown reference: q", "wrong type: x", "unexpected: z"]),
    }
    assert found["b"]["message"] == '{"arguments":{"x":1,"y":"${a}"},"id":"b","name":"f","result":"rb"}'
    assert tool_calls.link_tool_calls(spark.createDataFrame([], schema), tools).count() == 0


def test_levels_of_long_chains_forks_and_cycles(spark):
    r = random.Random(3)
    chain = [(1, str(i), str(i - 1)) for i in range(1, 400)]
    mixed = [(2, str(i), str(r.randrange(i))) for i in range(1, 60) for _ in range(r.choice((1, 1, 1, 2)))]
    cycle = [(3, "a", "b"), (3, "b", "a"), (3, "c", "b"), (3, "d", "c"), (3, "d", "e"), (3, "f", "d"), (3, "g", "e"), (3, "h", "h")]
    want = {}
    for conv, call, used in chain + sorted(mixed, key=lambda use: int(use[1])):
        want[conv, call] = max(want.get((conv, call), 0), 1 + want.get((conv, used), 0))
    found = tool_calls.call_levels(spark.createDataFrame(chain + mixed + cycle, "conv_id long, call_id string, used string"))
    assert sorted(tuple(row) for row in found.collect()) == sorted((*key, level) for key, level in {**want, (3, "g"): 1}.items())
