"""Host rules against counts in plain Python, and the balance of shards."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

from epiflow.llm.host_rules import host_rules, host_verdicts
from epiflow.llm.sharding import balanced_shards, propagated


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def made_up_texts():
    rng = random.Random(8)
    texts = ["", None, "a", "a b", "a b c", "a b c a b c", "x " * 3000, " \n\r\n ", "é😀 ü x\x0by", "a\nb\na\n a\n\n"]
    texts += [" ".join(rng.choices("a b c d e #x \n".split(" "), k=rng.randint(3, 90))) for _ in range(150)]
    return texts + [" ".join(f"w{rng.randint(0, 9999)}" for _ in range(80)) for _ in range(200)]


def test_counts_and_verdicts(spark):
    texts = made_up_texts()
    hosts = [None if i % 30 == 0 else "bad" if i < 160 else f"good{i % 3}" for i in range(len(texts))]
    rows = [(i, t, h, 1) for i, (t, h) in enumerate(zip(texts, hosts))] + [(900, "word%d " * 3 % (1, 2, 3), "new", 1), (901, texts[-1], "bad", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")
    got = {r.doc_id: r for r in host_rules(docs).collect()}
    assert len(got) == len(rows)
    for i, text, host, _ in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), text
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        if i >= 160 and i < 900:
            assert r.kept
    assert not got[901].kept  # fails nothing itself, but its host's other documents do
    assert host_rules(docs.limit(0)).count() == 0


def test_hosts_with_one_document_are_judged_by_what_is_usual(spark):
    rows = [(f"host {i}", i % 5 == 0) for i in range(2000)]
    hosts = host_verdicts(spark.createDataFrame(rows, "source string, failed boolean")).collect()
    assert len(hosts) == 2000 and all(abs(h.failure_rate - 0.2) < 0.02 for h in hosts)
    mixed = [(f"bad {i % 20}", True) for i in range(400)] + [(f"good {i % 80}", False) for i in range(1600)]
    rates = {h.source: h.failure_rate for h in host_verdicts(spark.createDataFrame(mixed, "source string, failed boolean")).collect()}
    assert min(rates[f"bad {i}"] for i in range(20)) > 0.9 and max(rates[f"good {i}"] for i in range(80)) < 0.1


def test_shards_are_even_and_keep_copies(spark):
    texts = ["hot"] * 700 + [f"copy {i // 4}" for i in range(600)] + [f"own {i}" for i in range(701)] + [None, None, "", ""]
    docs = spark.createDataFrame([(i % 1900, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = balanced_shards(docs.repartition(3)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(16)) and len(rows) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    split = defaultdict(set)
    for r in rows:
        split[r.text_crc32].add(r.shard)
    copies = [len(split[zlib.crc32(f"copy {i}".encode())]) for i in range(150)]
    assert sum(n > 1 for n in copies) < 30
    assert balanced_shards(docs.limit(0)).count() == 0 and balanced_shards(docs.limit(3)).count() == 3


def test_copies_stay_together_when_shards_are_full(spark):
    hot = ["hot"] * 1600 + [f"copy {i // 2}" for i in range(2400)] + [f"own {i}" for i in range(800)]
    pairs = [f"copy {i // 2}" for i in range(3840)] + [f"own {i}" for i in range(960)]
    middle = ["hot"] * 3000 + [f"middle {i // 200}" for i in range(800)] + [f"own {i}" for i in range(1000)]
    for texts in (hot, pairs, middle):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        split, sizes = defaultdict(set), Counter()
        for r in balanced_shards(docs.repartition(3)).collect():
            split[r.text_crc32].add(r.shard)
            sizes[r.shard] += 1
        assert set(sizes.values()) == {300}
        groups = {t for t, n in Counter(texts).items() if 1 < n <= 300}
        assert sum(len(split[zlib.crc32(t.encode())]) > 1 for t in groups) == 0


def cut(starts, placed):
    """Pairs of linked rows in different shards; links that were not placed stay where they began."""
    total = 0
    for link, counts in starts.items():
        if link not in placed:
            n = sum(counts.values())
            total += (n * n - sum(c * c for c in counts.values())) // 2
    return total


def test_links_move_to_the_best_neighbour_shard_with_room(spark):
    starts = {
        1: {0: 6, 1: 2},  # enters shard 0 and fills it
        2: {0: 3, 1: 1},  # smaller, so it has to wait; then shard 1 is its best one with room
        3: {1: 3, 2: 4},
        4: {0: 1, 3: 1},  # shard 3 never has room, and shard 0 none after the first pass
    }
    rows = [(link, s, n, sum(c.values())) for link, c in starts.items() for s, n in c.items()]
    groups = spark.createDataFrame(rows, "link long, start int, n long, members long")
    placed = {r.link: r.shard for r in propagated(groups, [8, 4, 9, 0]).collect()}
    assert placed == {1: 0, 2: 1, 3: 2, 4: 2}


def test_no_pass_cuts_more_links(spark):
    rng = random.Random(4)
    starts = {link: Counter(rng.choices(range(4), k=rng.choice([2, 2, 3, 9, 40]))) for link in range(120)}
    total = sum(sum(c.values()) for c in starts.values())
    rows = [(link, s, n, sum(c.values())) for link, c in starts.items() for s, n in c.items()]
    groups = spark.createDataFrame(rows, "link long, start int, n long, members long")
    cuts = [cut(starts, {})]
    for passes in range(1, 6):
        placed = {r.link: r.shard for r in propagated(groups, [total // 4] * 4, passes).collect()}
        held = Counter()
        for link, shard in placed.items():
            held[shard] += sum(starts[link].values())
        assert max(held.values()) <= total // 4
        cuts.append(cut(starts, placed))
    assert cuts == sorted(cuts, reverse=True) and cuts[-1] < cuts[0] / 10
