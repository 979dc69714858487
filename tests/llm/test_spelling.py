import random
import re
from collections import Counter

from feedlake.llm.spelling import document_words, spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced character makes two different words equal."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(occurrences, min_chars=5, min_count=3):
    n = {w: c for w, c in Counter(occurrences).items() if w is not None and len(w) >= min_chars and c >= min_count}
    around = {w: sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: a[0] if a and n[a[0]] >= 2 * n[w] else None for w, a in around.items()}
    def root(w):
        return w if form[w] is None else root(form[w])
    return sorted((w, form[w], root(w), n[w], len(around[w]), n.get(form[w])) for w in n)


def results(spark, occurrences):
    words = spark.createDataFrame([(w, 1, "x") for w in occurrences], "word string, n long, prefix_1 string")
    return sorted(tuple(r) for r in spelling_variants(words).collect())


def test_matches_brute_force_on_made_up_words(spark):
    """Few letters and many edits, so that repeated letters and chains of forms occur."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abé") for _ in range(rng.randrange(4, 8))) for _ in range(150)] + ["a" * k for k in range(4, 10)]
    occurrences = [w for w in vocabulary for _ in range(rng.choice([1, 2, 3, 4, 8, 9, 20, 45]))] + [None, "", "x"] * 4
    assert results(spark, occurrences) == brute_force(occurrences)


def test_long_chain_of_forms(spark):
    words = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb", "bbbbc", "bbbcc"]
    occurrences = [w for i, w in enumerate(words) for _ in range(3 * 2**i)]
    got = results(spark, occurrences)
    assert got == brute_force(occurrences)
    assert {r[2] for r in got} == {"bbbcc"}


def test_words_of_documents(spark):
    texts = ["Straße, ÉTÉ été! a1B b", "", None, " 12 ", "don'tł X", "ÿ\U0001f600z", "a" * 70000]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter((i, w.translate(lower)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    expected = sorted((*key, n) for key, n in counts.items())
    assert sorted(tuple(r) for r in document_words(documents).collect()) == expected


def test_empty_table(spark):
    assert results(spark, []) == []
