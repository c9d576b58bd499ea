"""Quality classifier, language model, licence scan, mixing and embeddings."""

import math
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carestar.llm import embeddings, language_model, licences, mixture, quality


def test_classifier_tells_held_out_junk_from_prose(spark, docs, prose):
    texts = [prose(60, k) if k % 3 else (prose(1, k) + " ") * 40 if k % 2 else prose(40, k).upper().replace(" ", "!! ") for k in range(400)]
    labels = spark.createDataFrame([(k + 1, int(k % 3 > 0)) for k in range(300)] + [(1, None), (None, 1)], "doc_id long, label int")
    model = quality.fit(docs(texts), labels)
    found = {r.doc_id: r.score for r in quality.score(docs(texts), model).collect()}
    right = [(found[k + 1] >= 0.7) == (k % 3 > 0) for k in range(300, 400)]
    assert sum(right) >= 97
    again = quality.fit(docs(texts), labels)
    assert (again.weights == model.weights).all()


def test_classifier_on_odd_rows(spark, odd, docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 1)], "doc_id long, label int")
    found = quality.score(odd.withColumn("score", F.lit("old")), quality.fit(odd, labels))
    assert found.count() == 9 and found.where("score BETWEEN 0 AND 1").count() == 9
    empty = quality.fit(odd, labels.limit(0))
    assert {r.score for r in quality.score(odd, empty).select("score").collect()} == {0.5}
    assert quality.score(docs([]), empty).count() == 0


def test_language_model_matches_plain_version(docs, prose):
    pool = prose(30, 1).split()
    texts = [" ".join(pool[(k * j) % 30] for j in range(1, 5 + k % 9)).title() + f" {prose(1, k)}" for k in range(60)] + [None, ""]
    found = {r.doc_id: r for r in language_model.score(docs(texts), F.col("doc_id") % 5 == 1).collect()}
    tokens = {k: [*(t or "").lower().split(), None] for k, t in enumerate(texts, 1)}
    single, pair = Counter(), Counter()
    for k, parts in tokens.items():
        if k % 5 != 1:
            single.update(parts)
            pair.update(zip(parts, parts[1:]))
    total, types = sum(single.values()), len(single)
    unseen = max(sum(n == 1 for n in single.values()), 1) / (total + 1)
    for k, parts in tokens.items():
        score = 0.0
        for before, word in zip([None, *parts], parts):
            below = single[word] / total * (1 - unseen) if single[word] else unseen
            seen = single[before] if before else 0
            failure = language_model.SCALE * max(seen, 1) ** language_model.POWER
            score += math.log10(((pair[before, word] if before else 0) + failure * below) / (seen + failure))
        r = found[k]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (k % 5 == 1, len(parts), sum(single[w] > 0 for w in parts), total)
        assert r.score == pytest.approx(score) and r.base_score == pytest.approx(sum(math.log10((single[w] + 0.5) / (total + 0.5 * (types + 1))) for w in parts))


def test_language_model_on_odd_rows(odd, docs):
    assert language_model.score(odd, F.lit(True)).where("score < 0 AND n_known = 0").count() == 9
    assert language_model.score(odd, F.col("doc_id") == 4).where("score < 0").count() == 9
    assert language_model.score(docs([]), F.lit(False)).count() == 0


def plain_licences(text, templates, min_dice):
    """(line, last line, licence, dice) of the best passages, by trying every template at every word."""
    tokens = [(w, i) for i, line in enumerate((text or "").split("\n"), 1) for w in re.findall(r"[^\W_]+", line.lower())]
    pairs, out = [((a, b), i, j) for (a, i), (b, j) in zip(tokens, tokens[1:])], []
    for name, template in ((n, re.findall(r"[^\W_]+", t.lower())) for n, all_ in templates.items() for t in all_):
        grams = set(zip(template, template[1:]))
        for start in (i for i, p in enumerate(pairs) if p[0] in grams):
            stop = max(i for i in range(start, min(start + len(template) - 1, len(pairs))) if pairs[i][0] in grams)
            run = {p[0] for p in pairs[start : stop + 1]}
            if 2 * len(run & grams) / (len(run) + len(grams)) >= min_dice:
                out.append((start, stop, len(run & grams), 2 * len(run & grams) / (len(run) + len(grams)), name))
    kept = []
    for p in sorted(out):
        if not kept or kept[-1][1] < p[0]:
            kept.append(p)
        elif p[2:] > kept[-1][2:]:
            kept[-1] = p
    return [(pairs[p[0]][1], pairs[p[1]][2], p[4], p[3]) for p in kept]


def test_licences_match_plain_dice(docs, prose):
    mit = licences.TEMPLATES["MIT"]
    texts = ["A text.\nReleased under the MIT License.\nMore", "released under MIT license", "Licensed under the GNU General Public License, version 3", *mit,
             "\n".join(mit[2].split(", ")), "under the license of the software", None, "", "MIT", f"{mit[2]} {mit[2]}\n{mit[0]}",
             *(" ".join(w for i, w in enumerate(f"{prose(9, k)} {all_[-1]}\n{prose(9, k)} {all_[0]}".split(" ")) if (i * 7 + k) % (k + 9)) for k, all_ in enumerate(licences.TEMPLATES.values()))]
    want = [(i, *r) for i, text in enumerate(texts, 1) for r in plain_licences(text, licences.TEMPLATES, 0.8)]
    found = licences.scan(docs(texts)).select("doc_id", "line", "last_line", "licence", "dice").collect()
    assert sorted(map(tuple, found)) == sorted(want) and len(want) > 12


def test_licences_inside_longer_texts_are_found(docs, prose):
    # The texts around the notices are made up, and so are the year and the holder.
    before, after = [prose(8, k) for k in range(30)], [prose(8, k) for k in range(30, 90)]
    whole = {name: textwrap.wrap(licences.TEMPLATES[name][-1], 70) for name in ("MIT", "Apache-2.0", "ISC")}
    texts = ["\n".join([*before, "Copyright (c) 2020 Some Body", "", *whole["MIT"], *after]),
             "\n".join(["#!/usr/bin/env python", *(f"# {line}" for line in whole["Apache-2.0"]), "import os", *after]),
             f"{before[0]} is released under the MIT License. {after[0]}", "\n".join(["ISC License", "", *whole["ISC"]]), "\n".join(before)]
    found = {(r.doc_id, r.line, r.last_line, r.licence) for r in licences.scan(docs(texts)).collect()}
    assert found == {(1, 33, 32 + len(whole["MIT"]), "MIT"), (2, 2, 1 + len(whole["Apache-2.0"]), "Apache-2.0"), (3, 1, 1, "MIT"), (4, 3, 2 + len(whole["ISC"]), "ISC")}


def test_licences_in_odd_rows(odd, docs):
    assert licences.scan(odd).count() == 0 and licences.scan(docs([])).count() == 0


def test_targets_stop_at_the_limit_and_share_the_rest():
    found = mixture.targets({"a": 10, "b": 100, None: 90}, {"a": 3, "b": 1, None: 2}, 3)
    assert found == pytest.approx({"a": 30, "b": 170 / 3, None: 340 / 3})
    assert mixture.targets({"a": 0, "b": 5}, {"a": 1, "b": 0}, 3) == {"a": 0, "b": 0}


def test_mix_comes_near_its_targets_in_order_of_demand(docs, prose):
    corpus = docs([prose(1 + k % 90, k) for k in range(3000)], sources=("x", "y", None))
    # x fades out over the training while y comes in.
    plan = mixture.plan_mix(corpus, {"x": [(0, 1), (1, 0)], "y": [(0, 0), (1, 1)], None: [(0, 1), (1, 1)]})
    for r in plan.groupBy("source").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("source_size")).collect():
        assert r.source_size == r["size"] and abs(r.taken - r.target) <= 90
    order = mixture.training_order(corpus.withColumn("position", F.lit(0)), plan).collect()
    assert len(order) == plan.agg(F.sum("passes")).first()[0]
    assert [r.position for r in order] == sorted(r.position for r in order)
    early = Counter(r.source for r in order if r.position < 0.25)
    assert early["x"] > 4 * early["y"]


def test_mix_of_odd_rows(odd, docs):
    plan = mixture.plan_mix(odd, mixture.cycling_weights)
    assert plan.count() == 9 and plan.where("size = 0 AND taken > 0 OR taken > 3 * size").count() == 0
    mixture.training_order(odd, plan).collect()
    assert mixture.plan_mix(docs([]), mixture.cycling_weights).count() == 0


def test_embeddings_match_double_precision(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 40)
    pick = np.random.RandomState(4)
    centres = pick.normal(size=(30, 16))
    rows = [(k, (centres[k % 30] * pick.uniform(0.1, 9) + pick.normal(size=16) * (k % 7) * 0.03).astype(np.float32).tolist(), k % 3) for k in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    rows += [(300 + k, v, 1) for k, v in enumerate(odd)] + [(310, rows[0][1], None), (311, [2.0] * 3, 1)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    x = np.array([r[1] for r in rows[:300]], dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(300) % 3
    near = (x @ x.T >= 0.98) & (label[:, None] == label[None])
    group = np.arange(300)
    while (new := np.array([group[row].min() for row in near])).tolist() != group.tolist():
        group = new
    assert [found[k] for k in range(300)] == list(zip((near.sum(1) - 1).tolist(), group.tolist()))
    assert {k: v for k, v in found.items() if k >= 300} == {**{k: (0, k) for k in (300, 301, 302, 303, 304, 305, 310)}, 306: (1, 306), 311: (1, 306)}


def test_no_embeddings(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
