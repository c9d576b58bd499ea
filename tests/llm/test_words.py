import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from carestar.llm import blocks, words


def test_words_match_split_at_ascii_whitespace():
    pick = random.Random(1)
    texts = ["".join(pick.choice("ab é\t\n\r\x0b\x0c\x1f\xa0") for _ in range(pick.randint(0, 40))) for _ in range(300)] + [None, "", "a"]
    seen, row = {}, 0
    for b in words.blocks(pa.array(texts), block_bytes=500):
        assert b.row == row
        for t, (lo, hi) in enumerate(zip(b.first, b.first[1:])):
            want = (texts[row + t] or "").encode().split()
            assert [bytes(b.data[i:j]) for i, j in zip(b.starts[lo:hi], b.ends[lo:hi])] == want
            for word, key in zip(want, b.hashes[lo:hi]):
                assert seen.setdefault(word, key) == key
        row += len(b.first) - 1
    assert row == len(texts) and len(set(seen.values())) == len(seen)


def test_runs_of_words_have_one_hash_wherever_they_stand():
    (b,) = words.blocks(pa.array(["a b c d", "x a b c", "b"]))
    grams, ok = words.ngrams(b.hashes, 3), words.inside(b.first, 3)
    assert grams[0] == grams[5] and ok.tolist() == [True, True, False, False, True, True, False]


def test_every_window_holds_a_minimiser_chosen_by_its_words():
    grams = np.random.RandomState(3).randint(1, 50, 400).astype(np.uint64)
    grams[200:203] = 0
    at = set(blocks.anchors(None, grams, 7).tolist())
    for i in range(len(grams) - 6):
        window = grams[i : i + 7]
        if window.all():
            assert {i + int(k) for k in np.flatnonzero(window == window.min())} <= at


def test_blocks_write_only_to_shards_they_have_keys_for(docs, prose):
    texts = [prose(12, k % 25) for k in range(50)]
    dealt = docs(texts).withColumn("block", (F.col("doc_id") % 4).cast("int"))
    keys_of = lambda group: np.concatenate([b.hashes for b in words.blocks(group["text"].combine_chunks())])
    answers = blocks.repeated_keys(dealt, 100_000, keys_of).toArrow()
    held = {k: [t for i, t in enumerate(texts, 1) if i % 4 == k] for k in range(4)}
    distinct = {k: len({w for t in own for w in t.split()}) for k, own in held.items()}
    assert 4 < len(answers) <= sum(distinct.values())
    counts = Counter(w for t in texts for w in t.split())
    for k, own in held.items():
        keys = keys_of(pa.table({"text": own}))
        assert blocks.marked(keys, answers.filter(pc.equal(answers["block"], k))).tolist() == [counts[w] > 1 for t in own for w in t.split()]


def test_keys_of_several_lengths_are_cut_at_the_same_shards():
    long, short = (np.sort(np.random.RandomState(bits).randint(0, 2**bits, 40).astype(np.uint64)) for bits in (62, 48))
    ids, cuts = blocks.cuts(7, long, short, bits=(64, 48))
    for keys, bits, at in zip((long, short), (64, 48), cuts):
        assert {int(i): part.tolist() for i, part in zip(ids, np.split(keys, at))} == {int(i): [k for k in keys.tolist() if (k >> bits - 32) * 7 >> 32 == i] for i in ids}
    ids, cuts = blocks.cuts(7, np.zeros(0, np.uint64))
    assert ids.tolist() == [0] and cuts[0].tolist() == []
