"""Packing: the pieces give back every document's tokens, and cuts are as cheap as can be."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from areastat.llm import packing


def cheapest(ends, costs, length):
    """The cost of the best cuts, trying every pair of cuts."""
    place, best = [0, *ends], [0]
    for j, (end, cost) in enumerate(zip(ends, costs), 1):
        best.append(min(best[i] + length - end + place[i] + cost for i in range(j) if end - place[i] <= length))
    return best[-1]


def test_cuts_are_cheapest():
    rng = random.Random(4)
    for _ in range(200):
        gaps = [rng.randint(1, 9) for _ in range(rng.randint(1, 40))]
        ends, costs, length = np.cumsum(gaps), np.array([rng.choice([0, 2, 5]) for _ in gaps]), rng.randint(9, 30)
        cost = dict(zip(ends.tolist(), costs.tolist()))
        chain = packing.cuts(ends, costs, length)
        sizes = np.diff([0, *chain])
        assert chain[-1] == ends[-1] and sizes.max() <= length
        assert sum(length - n for n in sizes) + sum(cost[c] for c in chain) == cheapest(ends.tolist(), costs.tolist(), length)


def test_low_costs_are_decided_by_whole_sequences(monkeypatch):
    """The same cuts as one by one, also among equally cheap ones."""
    rng, one_by_one, asked = random.Random(8), packing._by_queue, []
    monkeypatch.setattr(packing, "_by_queue", lambda *x: asked.append(x) or one_by_one(*x))
    for _ in range(100):
        gaps = [rng.randint(1, 16) for _ in range(rng.randint(1, 400))]
        ends, costs = np.cumsum(gaps), np.array([rng.choice([0, 8, 16]) for _ in gaps])
        chain = packing.cuts(ends, costs, 700)
        assert not asked
        place, came = one_by_one(ends, costs, 700)
        want, j = [], len(ends)
        while j:
            want.append(place[j])
            j = came[j]
        assert chain == want[::-1]


@pytest.mark.parametrize("length", [4096, 100])
def test_tokens_come_back(documents, odd_texts, length):
    from tokenizers import Tokenizer
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed(documents.where("doc_id <> 6"), length).collect():
        ids = np.frombuffer(r["ids"], "<u4")
        pieces[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], len(ids)))
    for i, text in enumerate(odd_texts):
        if i == 6:
            continue
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(pieces[i], key=lambda p: p[0])
        assert [p[0] for p in own] == np.cumsum([0, *[len(p[1]) for p in own]])[:-1].tolist()
        assert np.concatenate([p[1] for p in own]).tolist() == want
        assert {p[2] for p in own} == {len(want)}
    room = used = 0
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *[n for _, n in own]])[:-1].tolist()
        size = sum(n for _, n in own)
        assert size <= length
        room, used = room + (size if size & (size - 1) == 0 else length), used + size
    assert used >= 0.9 * room


def test_empty_table(documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    assert packing.packed(documents.limit(0)).count() == 0
