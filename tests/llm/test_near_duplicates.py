"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random

from txnscope.llm.near_duplicates import near_duplicate_groups


def _shingles(text: str, n: int) -> set:
    words = text.lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def _smallest_reachable(texts: dict[int, str], n: int) -> dict[int, int]:
    sets = {i: _shingles(t, n) for i, t in texts.items()}
    label = {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_texts_of_one_template_are_linked_only_if_near(spark):
    # Made-up forms: one long shared wording with fields of several lengths, so similarities lie on both sides of the limit.
    rng = random.Random(5)
    form = [f"form{i}" for i in range(80)]
    texts = {i: " ".join(form + [f"field{rng.randrange(10**9)}" for _ in range(rng.choice([4, 8, 9, 10, 12, 20]))]) for i in range(250)}
    for i in range(0, 60, 3):  # chains of small edits
        words = texts[i].split()
        words[rng.randrange(len(words))] = "edited"
        texts[1000 + i] = " ".join(words)
    for i in range(300, 380):  # a large group of copies that differ in one word
        texts[i] = " ".join([f"notice{j}" for j in range(70)] + [f"number{i}"])
    got = near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == _smallest_reachable(texts, 5)
