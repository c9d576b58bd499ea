"""Substring dedup, shared passages, line dedup and decontamination against plain versions."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carestar.llm import decontaminate, lines, passages, repeats


@pytest.fixture(scope="module")
def copied(prose):
    """Made-up texts that share passages of many lengths, within and across documents."""
    shared = [prose(n, n) for n in (12, 19, 20, 21, 35, 49, 50, 51, 90, 200)]
    texts = [prose(30, 100 + k) + " " + shared[k % 10] + "\n" + prose(k % 7, 300 + k) + " " + shared[(k * 3) % 10] for k in range(60)]
    return [*texts, texts[0], texts[5], "For " * 90, "no " + "For " * 70, None, "", shared[2], shared[9] + " " + shared[9]]


def plain_removal(texts, window):
    seen, out = set(), {}
    for i, text in enumerate(texts, 1):
        parts = (text or "").split()
        gone = set()
        for k in range(len(parts) - window + 1):
            if (run := tuple(parts[k : k + window])) in seen:
                gone.update(range(k, k + window))
            seen.add(run)
        out[i] = (len(parts), len(gone), " ".join(p for k, p in enumerate(parts) if k not in gone))
    return out


def test_substring_dedup_matches_plain_version(docs, copied):
    found = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs(copied)).collect()}
    assert found == plain_removal(copied, 20)


def test_substring_dedup_of_odd_rows(odd, docs):
    found = repeats.remove_repeats(odd)
    rows = {r.doc_id: (r.n_words, r.n_removed) for r in found.select("doc_id", "n_words", "n_removed").collect()}
    assert rows[1] == rows[2] == rows[3] == (0, 0) and rows[6] == rows[None] == (3, 0)
    assert rows[5] == (200_000, 200_000) and rows[4][1] < 200_000 and found.count() == 9
    assert repeats.remove_repeats(docs([])).count() == 0


def test_shared_passages_match_plain_version(docs, copied):
    places = defaultdict(set)
    for i, text in enumerate(copied, 1):
        parts = (text or "").split()
        for k in range(len(parts) - 49):
            places[tuple(parts[k : k + 50])].add((i, k))
    want = defaultdict(set)
    for at in places.values():
        if len({i for i, _ in at}) > 1:
            for i, k in at:
                want[i].update(range(k, k + 50))
    got = defaultdict(set)
    for r in passages.shared_passages(docs(copied)).collect():
        assert r.stop - r.start >= 50 and not got[r.doc_id] & set(range(r.start, r.stop))
        got[r.doc_id].update(range(r.start, r.stop))
    assert got == want


def test_passages_within_a_document_and_the_copy_that_stays(docs, prose):
    twice, both = prose(60, 1), prose(70, 2)
    texts = [f"{prose(9, 10)} {twice} {prose(5, 11)} {twice}", f"{both} {prose(9, 12)}", f"{prose(4, 13)} {both}", "la " * 99]
    found = {(r.doc_id, r.start, r.stop, r.stays, tuple(map(tuple, r.cut))) for r in passages.shared_passages(docs(texts)).collect()}
    assert found == {(1, 9, 69, True, ()), (1, 74, 134, False, ((74, 134),)), (2, 0, 70, True, ()), (3, 4, 74, False, ((4, 74),))}


def test_shared_passages_of_odd_rows(odd, docs):
    assert {(r.doc_id, r.start, r.stop) for r in passages.shared_passages(odd).collect()} == {(4, 0, 200_000), (5, 0, 200_000)}
    assert passages.shared_passages(docs([])).count() == 0


def test_recurring_lines_go_and_copied_documents_stay(docs, prose):
    notice = "Order 12345 was sent to the address that you gave us on Monday"
    texts = [f"{prose(9, k)}\n{notice.replace('12345', str(k)).replace('Monday', prose(1, k))}\n\n{prose(8, 50 + k)}" for k in range(20)]
    copy = "\n".join(prose(10, 900 + k) for k in range(4))
    found = {r.doc_id: r for r in lines.drop_boilerplate(docs([*texts, *[copy] * 30]).withColumn("N_lines", F.lit("old"))).collect()}
    for k, text in enumerate(texts, 1):
        parts = text.split("\n")
        assert found[k].text == "\n".join([parts[0], "", parts[3]]) and (found[k].n_lines, found[k].n_dropped) == (4, 1)
    assert all(found[k].text == copy for k in range(21, 51))


def test_notices_of_several_lines_go_from_copies_too(docs, prose):
    notice = [prose(5, 1), "", prose(7, 2), prose(1, 3)]
    texts = ["\n".join([prose(20, 100 + k), "", *notice]) for k in range(20)]
    copies = ["\n".join([prose(30, 500), prose(30, 501), *notice])] * 60
    found = {r.doc_id: r.text for r in lines.drop_boilerplate(docs([*texts, *copies])).collect()}
    assert all(found[k] == prose(20, 99 + k) + "\n\n" for k in range(1, 21))
    assert all(found[k] == "\n".join([prose(30, 500), prose(30, 501), ""]) for k in range(21, 81))


def test_copies_with_a_changed_line_keep_the_others(docs, prose):
    page = [prose(8, k) for k in range(12)]
    texts = ["\n".join(prose(8, 100 + k) if k % 12 == j else line for j, line in enumerate(page)) for k in range(60)]
    assert lines.drop_boilerplate(docs(texts)).where("n_dropped > 0").count() == 0


def test_lines_that_recur_in_one_document_stay(docs, prose):
    refrain = "\n".join(f"{prose(8, k)}\n{prose(6, 999)}" for k in range(30))
    table = "\n".join(f"{k} {k * 7} | {k * 3}.5" for k in range(30))
    tables = [f"{prose(9, 200 + k)}\n{k} 17 | 4.5\n{prose(9, 300 + k)}" for k in range(20)]
    found = lines.drop_boilerplate(docs([refrain, table, *tables]))
    assert found.where("n_dropped > 0").count() == 0


def test_line_dedup_of_odd_rows(odd, docs):
    found = lines.drop_boilerplate(odd, min_documents=2)
    assert found.count() == 9 and found.columns == [*odd.columns, "n_lines", "n_dropped"]
    rows = {r.doc_id: (r.text, r.n_lines) for r in found.where("doc_id < 4").collect()}
    assert rows == {1: (None, 0), 2: ("", 1), 3: (" \n\t ", 2)}
    assert lines.drop_boilerplate(docs([])).count() == 0


def test_contained_items_match_exact_containment(spark, docs, prose):
    items = [prose(n, n) for n in (3, 5, 8, 13, 30, 44, 60, 100)]
    texts = [f"{prose(40 * k, 500 + k)} {items[k % 8].upper()} {prose(900, 600 + k)}" for k in range(24)]
    texts += [" ".join(w if k % 40 != 20 else "other" for k, w in enumerate(items[7].split())), prose(50, 1), None, ""]
    shingles = lambda t: {tuple((t or "").lower().split()[k : k + 5]) for k in range(len((t or "").split()) - 4)}
    want = {(i, j) for i, t in enumerate(texts, 1) for j, item in enumerate(items)
            if shingles(item) and len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item))}
    table = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    found = decontaminate.contained_items(docs(texts), table)
    assert Counter((r.doc_id, r.item_id) for r in found.collect()) == Counter(want) and want
    clean = decontaminate.drop_contaminated(docs(texts), table)
    assert {r.doc_id for r in clean.collect()} == set(range(1, len(texts) + 1)) - {i for i, _ in want}


def test_items_are_searched_in_passes(spark, docs, prose, monkeypatch):
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", 2)
    table = spark.createDataFrame([(k, prose(20, k)) for k in range(5)], "item_id long, text string")
    texts = [prose(20, k) for k in range(5)]
    assert {(r.doc_id, r.item_id) for r in decontaminate.contained_items(docs(texts), table).collect()} == {(k + 1, k) for k in range(5)}
    assert decontaminate.drop_contaminated(docs(texts), table).count() == 0


def test_decontamination_of_odd_rows(spark, odd, docs):
    table = spark.createDataFrame([(1, "one two three four five six"), (None, None)], "item_id long, text string")
    assert decontaminate.contained_items(odd, table).count() == 0
    assert decontaminate.drop_contaminated(odd, table).count() == 9
    assert decontaminate.drop_contaminated(odd, table.limit(0)).count() == 9
    assert decontaminate.contained_items(docs([]), table).count() == 0


def test_near_copies_of_a_page_lose_no_line(docs, prose):
    # One page with short lines that all copies keep, and long ones in which each copy changes some words.
    page = [prose(4 if k % 2 else 25, 9000 + k) for k in range(30)]
    texts = []
    for copy in range(35):
        rng = random.Random(copy)
        texts.append("\n".join(" ".join(prose(1, rng.random()) if len(line.split()) > 4 and rng.random() < 0.07 else w for w in line.split()) for line in page))
    assert lines.drop_boilerplate(docs(texts)).where("n_dropped > 0").count() == 0


def test_a_notice_that_fills_short_documents_goes(docs, prose):
    notice = f"{prose(30, 9100)}\n{prose(25, 9101)}"
    found = lines.drop_boilerplate(docs([f"{notice}\n{prose(8, k)}" for k in range(40)])).collect()
    assert {r.n_dropped for r in found} == {2} and {r.text for r in found} == {prose(8, k) for k in range(40)}


def test_any_column_name_is_kept(docs, prose):
    corpus = docs([prose(9, 1)]).selectExpr("*", "1 AS lines_to_drop", "2 AS drops", "3 AS doc", "4 AS text_key")
    (row,) = lines.drop_boilerplate(corpus).collect()
    assert (row.lines_to_drop, row.drops, row.doc, row.text_key, row.n_dropped) == (1, 2, 3, 4, 0)
