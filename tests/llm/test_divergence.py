"""Source divergence against a direct computation on small made-up rows."""

import random
import re
from collections import Counter

from skyledger.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n string"


def by_hand(rows):
    """All rows of the result, from the texts alone."""
    rows = [tuple(x or "" for x in r[1:4]) for r in rows]
    out = set()
    for lang in {r[1] for r in rows}:
        counts, held = {}, Counter()
        for text, _, source in (r for r in rows if r[1] == lang):
            words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
            counts.setdefault(source, Counter()).update(words)
            held.update(set(words))
        terms = [t for t, n in held.items() if n >= 10]
        whole = sum(counts.values(), Counter())

        def rates(c, terms=terms):
            total = sum(c[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in terms}

        p = {s: rates(c) for s, c in counts.items()}
        q = rates(whole)
        for s in counts:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in terms), o.encode(), o) for o in counts if o != s]
            above = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode(), t) for t in terms if counts[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", sorted(above)[:10])):
                out |= {(lang, s, part, o, -v, i + 1) for i, (v, _, o) in enumerate(sorted(items))}
    return out


def test_gaps_equal_a_direct_computation(spark, monkeypatch):
    # Small blocks and slices, so that several of each take part.
    monkeypatch.setattr(divergence, "BLOCK", 3000)
    monkeypatch.setattr(divergence, "SLICE", 50)
    rng = random.Random(4)
    words = ["a", "The", "ÉTÉ", "été", "Straße", "abcdefgh", "abcdefghi", "sixteen" + "x" * 9, "Y" * 17, "y" * 16 + "é", "z" * 40, "z" * 41, "ab cd"]
    words += ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 20))) for _ in range(60)]
    rows = []
    for i in range(300):
        text = rng.choice([" ", "_", "1", "\n", "\0"]).join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.randint(0, 60)))
        rows.append((i, rng.choice([text, text, text, text, None, ""]), rng.choice(["en", "en", "fr", None]), rng.choice(["a", "b", "ü", "😀", None]), "x", "y"))
    # Repeated rows, a very long text and word, a source without terms, and a language without common terms.
    rows += rows[:40] + [(900, "the " * 20000 + "w" * 9000, "en", "a", "", ""), (901, "12", "en", "silent", "", ""), (902, "once", "de", "a", "", ""), (903, "", "de", "b", "", "")]
    got = [tuple(r) for r in divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(rows)


def test_no_documents_have_no_gaps(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
