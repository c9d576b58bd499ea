"""The jobs over a folder of tables, against plain versions of what they return."""

import hashlib
import zlib

import pytest
import xxhash

from carestar.llm import decontaminate, language_model, licences, lines, mixture, quality, repeats, simhash


@pytest.fixture(scope="module")
def texts(prose):
    """Made-up texts by doc_id: varied ones, copies, a near copy, and some without words."""
    out = {k: prose(60 + k, k) for k in range(1, 41)}
    out |= {41: out[3], 42: out[4] + " tail", 43: None, 44: "", 45: f"{prose(30, 99)}\nReleased under the MIT License.", 46: f"{prose(30, 98)} {out[5]}", 47: "Two Words"}
    return out


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, t, "en", "abc"[k % 3] if k % 7 else None, len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(k, int(k % 2)) for k in texts], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, " ".join(texts[9].split()[10:30])), (2, "words that stand in no document at all")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def rows_by_id(found):
    rows = found.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def test_fingerprints_and_groups(spark, folder, texts):
    codes = {}
    for k, text in texts.items():
        parts = (text or "").lower().split()
        shingles = [" ".join(parts[i : i + 3]) for i in range(max(len(parts) - 2, 1))] if parts else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        codes[k] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    groups = {k: k for k in codes}
    for _ in codes:
        groups = {k: min(groups[j] for j in codes if (codes[j] ^ codes[k]).bit_count() <= 3) for k in codes}
    found = rows_by_id(simhash.simhash_near_dedup(spark, folder))
    assert {k: (r.fingerprint, r.component_id) for k, r in found.items()} == {k: (f"{codes[k]:016x}", groups[k]) for k in codes}
    assert groups[41] == 3 and groups[44] == 43


def test_digests_of_texts_without_repeats(spark, folder, texts):
    seen, want = set(), {}
    for k, text in sorted(texts.items()):
        parts, gone = (text or "").split(), set()
        for i in range(len(parts) - 19):
            window = tuple(parts[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        want[k] = (len(parts), len(gone), hashlib.sha256(" ".join(w for i, w in enumerate(parts) if i not in gone).encode()).hexdigest())
    found = rows_by_id(repeats.substring_dedup(spark, folder))
    assert {k: (r.n_words, r.n_removed, r.kept_sha256) for k, r in found.items()} == want and want[41][1] == 63 and want[46][1] == 65


def test_held_out_documents_and_decisions(spark, folder, texts):
    scored = rows_by_id(quality.quality_scores(spark, folder))
    assert {k: r.held_out for k, r in scored.items()} == {k: zlib.crc32(str(k).encode()) % 4 == 2 for k in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scored.values())
    modelled = rows_by_id(language_model.language_model_scores(spark, folder))
    out = {k: zlib.crc32(str(k).encode()) % 5 == 1 for k in texts}
    tokens = {k: len((t or "").split()) + 1 for k, t in texts.items()}
    assert {k: (r.held_out, r.n_tokens, r.train_tokens) for k, r in modelled.items()} == {k: (out[k], tokens[k], sum(n for j, n in tokens.items() if not out[j])) for k in texts}


def test_mix_comes_near_its_targets(spark, folder, texts):
    found = rows_by_id(mixture.source_mixture(spark, folder))
    assert {k: r["size"] for k, r in found.items()} == {k: len((t or "").split()) for k, t in texts.items()}
    source = {k: "abc"[k % 3] if k % 7 else None for k in texts}
    sizes = {s: sum(found[k]["size"] for k in texts if source[k] == s) for s in {*source.values()}}
    # Weights by source: a 1, b 2, c 3, none 1.
    for s, weight in (("a", 1), ("b", 2), ("c", 3), (None, 1)):
        own = [r for k, r in found.items() if source[k] == s]
        assert {(r.source_size, round(r.target, 6)) for r in own} == {(sizes[s], round(sum(sizes.values()) * weight / 7, 6))}
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=max(r["size"] for r in own))
        assert all(0 <= r.taken <= 3 * r["size"] for r in own)


def test_lines_licences_and_benchmark_items(spark, folder, texts):
    found = rows_by_id(lines.line_dedup(spark, folder))
    assert {k: r.n_dropped for k, r in found.items()} == dict.fromkeys(texts, 0)
    assert all(found[k].kept_sha256 == (None if t is None else hashlib.sha256(t.encode()).hexdigest()) for k, t in texts.items())
    assert [(r.doc_id, r.line, r.licence) for r in licences.licence_scan(spark, folder).collect()] == [(45, 2, "MIT")]
    assert {(r.doc_id, r.item_id) for r in decontaminate.benchmark_decontamination(spark, folder).collect()} == {(9, 1)}


def test_mixture_places_each_pass_in_the_training_and_sorts_by_it(spark, tmp_path):
    """The texts are made up for the test."""
    docs = spark.createDataFrame([(i, "word " * (i % 9 + 1), "ab"[i % 2]) for i in range(200)] + [(200, None, "a")], "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = mixture.source_mixture(spark, str(tmp_path)).collect()
    assert all(r.taken == r.size * len(r.positions) for r in rows)
    assert all(0 <= at <= 1 for r in rows for at in r.positions)
    first = [r.positions[0] if r.positions else 2 for r in rows]
    assert len(rows) == 201 and first == sorted(first)
    plan = mixture.plan_mix(docs, mixture.cycling_weights)
    ordered = mixture.training_order(docs, plan).collect()
    assert sorted((r.doc_id, r.position) for r in ordered) == sorted((r.doc_id, at) for r in rows for at in r.positions)
