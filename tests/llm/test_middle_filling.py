"""Moved middles against a plain version and back again. All texts are made up."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from tessera.llm import middle_filling


def plainly(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    form = "spm" if h4 % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, form, low, high - low, output


def made_texts() -> list[str | None]:
    r = random.Random(4)
    texts = ["".join(r.choice("ab é日🙂<>PSM\n") for _ in range(r.randint(0, 40))) for _ in range(600)]
    return texts + [None, "", "x", "<P>", "ends with <", "P> begins", "<P", ">", "<M>" + "y" * 50, "word " * 5_000]


def test_middles_move_and_come_back(spark):
    texts = made_texts()
    made = [(i, text, "z", 1) for i, text in enumerate(texts)] + [(3, texts[3], "z", 1), (None, "no id", "z", 1)]
    docs = spark.createDataFrame(made, "doc_id long, text string, form string, first int").repartition(3)
    found = middle_filling.restore_texts(middle_filling.move_middles(docs)).collect()
    assert sorted((tuple(row)[:6] for row in found), key=str) == sorted((plainly(i, text) for i, text, *_ in made), key=str)
    originals = {i: text or "" for i, text, *_ in made}
    assert all(row["restored"] == originals[row["doc_id"]] for row in found)
    assert {row["form"] for row in found} == {"plain", "psm", "spm"}
    assert middle_filling.restore_texts(middle_filling.move_middles(docs.where("doc_id < 0"))).count() == 0


def test_running_sums_go_on_across_slices(monkeypatch):
    monkeypatch.setattr(middle_filling, "SLICE", 7)
    texts = made_texts()
    want = [plainly(i, text) for i, text in enumerate(texts)]
    forms = np.array([row[2] for row in want])
    draws = [[int(hashlib.sha256(f"1:{i}".encode()).hexdigest()[a : a + 8], 16) for i in range(len(texts))] for a in (0, 8)]
    outputs, *_ = middle_filling.rearrange(pa.array(texts), *map(np.array, draws), forms)
    assert outputs.to_pylist() == [row[5] for row in want]
    assert middle_filling.restore(outputs, forms).to_pylist() == [text or "" for text in texts]
