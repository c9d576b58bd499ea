import numpy as np
import xxhash

from carestar.llm import simhash


def plain_fingerprint(text):
    parts = (text or "").encode().translate(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))).split()
    shingles = [b" ".join(parts[i : i + 3]) for i in range(max(len(parts) - 2, 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def groups(codes, ids, bits=3):
    """Smallest id that each code hangs together with, by comparing all pairs."""
    near, label = np.bitwise_count(codes[:, None] ^ codes[None]) <= bits, np.array(ids)
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return label.tolist()
        label = new


def test_close_codes_hang_together_as_by_all_pairs():
    pick = np.random.RandomState(1)
    for copies in (1, 5, 60):
        base = pick.randint(0, 2**63, 12).astype(np.uint64)
        flips = [np.uint64(1) << pick.randint(0, 64, 12).astype(np.uint64) for _ in range(3 * copies)]
        codes = np.unique(np.concatenate([base] + [base ^ a ^ b for a, b in zip(flips, flips[1:])]))
        codes = codes[np.argsort(simhash._gray_rank(codes))]
        assert simhash.link_close(codes, 3).tolist() == groups(codes, range(len(codes)))


def test_near_duplicates_match_all_pairs(docs, prose):
    texts = []
    for seed in range(40):
        text = prose(400, seed).split()
        texts.append(" ".join(text).upper() if seed % 2 else " ".join(text))
        for k in range(seed % 4):
            texts.append(" ".join([*text[: 10 * k], "changed", *text[10 * k + 1 :]]))
    found = sorted(simhash.near_duplicates(docs(texts)).collect())
    codes = np.array([plain_fingerprint(t) for t in texts], dtype=np.uint64)
    assert [r.code for r in found] == codes.view(np.int64).tolist()
    assert [r.component_id for r in found] == groups(codes, range(1, len(texts) + 1))


def test_odd_rows(odd, docs):
    found = {r.doc_id: (r.code, r.component_id) for r in simhash.near_duplicates(odd).collect()}
    assert found[1] == found[2] == found[3] == (0, 1)
    assert found[4][1] == found[5][1] == 4 and found[6] == found[None]
    assert simhash.near_duplicates(odd).count() == 9
    assert simhash.near_duplicates(docs([])).count() == 0
