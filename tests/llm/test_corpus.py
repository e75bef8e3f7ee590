"""Corpus operators on small made-up rows, odd ones included, against direct computation."""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm import code_search, fingerprints, language, mixing, near_copies, personal_data, pieces, repeats, secrets, urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnopé") for _ in range(rng.randint(2, 9))) for _ in range(n))


def texts():
    base, passage = words(1, 200), words(2, 60)
    changed = base.split(" ")
    changed[100] = "changed"
    return [base, base, " ".join(changed), words(3, 90) + " " + passage + " " + words(4, 50), passage + "\n" + words(5, 70),
            None, "", "x", "same same same " * 80, words(6, 3000), "▁ tab\t\0 emoji 😀  two  spaces "]


@pytest.fixture(scope="module")
def docs(spark):
    # The last columns clash with names that the operators use themselves.
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 4 else None, None, "big", "r") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repeated_strings_are_removed_like_by_hand(docs):
    seen, want = set(), {}
    for i, t in enumerate(texts()):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        own = {raw[p:p + 50] for p in range(len(raw) - 49)}
        for p in range(len(raw) - 49):
            if raw[p:p + 50] in seen:
                gone[p:p + 50] = b"\1" * 50
        seen |= own
        want[i] = (sum(gone), bytes(b for b, g in zip(raw, gone, strict=True) if not g))
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert got == want


def test_fingerprints_follow_edits(docs):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_with_edits(docs).collect()}
    every = texts()
    for i, t in enumerate(every):
        t, after = t or "", every[i - 1] or ""
        cut = len(t) // 3
        assert rows[i].edited_sha256 == hashlib.sha256((t[:len(t) - cut] + after[:cut]).encode()).hexdigest()
    assert rows[0].fingerprint == rows[1].fingerprint and rows[1].near_next == 1.0
    assert rows[9].near_edited > 0.4 > rows[9].near_next
    pairs = {(r.doc_id, r.near_id) for r in fingerprints.near_prints(docs.sparkSession.createDataFrame(list(rows.values()))).collect()}
    assert (1, 0) in pairs and not any(9 in p for p in pairs)


def test_alike_prints_link_behind_other_titles_and_common_openings(spark):
    opening, long = words(300, 80), [words(301 + i, 3000) for i in range(4)]
    edited = long[1][:9000] + "edited" + long[1][9006:]
    every = [long[0], words(310, 60)[:300].ljust(300) + long[0][300:], *[f"{opening} {t}" for t in (long[2], long[1], edited, long[3])]]
    prints = fingerprints.fingerprint_texts(every)
    want = {(b, a) for b in range(6) for a in range(b) if fingerprints.likeness([prints[a]], [prints[b]])[0] >= 0.8}
    assert want == {(1, 0), (4, 3)}
    frame = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint string")
    assert {(r.doc_id, r.near_id) for r in fingerprints.near_prints(frame).collect()} == want


def test_pieces_decode_exactly_and_match_the_library(docs):
    rows = pieces.encode_documents(docs).collect()
    assert len(rows) == 11 and all(r.exact for r in rows)


def test_encoding_many_new_words_needs_little_memory_at_once():
    table = pieces.PieceTable(pieces.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    many = [words(i, 400) for i in range(200)]
    tracemalloc.start()
    try:
        pieces.WordMemory(table).encode(many)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 70e6


def test_near_copies_share_a_class(docs):
    rows = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    assert rows[0] == rows[1] == rows[2] == 0
    assert all(rows[i] == i for i in range(3, 11))
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == 9


def test_chains_of_edits_make_the_classes_of_all_pairs(spark):
    rng, versions = random.Random(8), []
    for chain in range(6):
        text = words(100 + chain, 200).split(" ")
        for step in range(12):
            versions.append(" ".join(text))
            for _ in range(rng.randint(1, 5)):
                text[rng.randrange(200)] = f"new{chain}x{step}"
    rng.shuffle(versions)
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (v.split(" ") for v in versions)]
    want = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((want[a], want[b]))
                want = [low if c == high else c for c in want]
    frame = spark.createDataFrame(list(enumerate(versions)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(frame).collect()}
    assert [got[i] for i in range(len(sets))] == want


def test_a_large_group_of_edited_copies_makes_the_classes_of_all_pairs(spark):
    # Most versions are too far from the first one to be its near copies; some are near copies of each other.
    rng, base = random.Random(9), words(150, 160).split(" ")
    versions = [base]
    for i in range(500):
        text = list(base if i % 5 else versions[rng.randrange(len(versions))])
        for j in range(rng.randint(2, 9)):
            text[rng.randrange(len(text))] = f"new{i}x{j}"
        versions.append(text[:len(text) - rng.randint(0, 12)] if i % 3 else text)
    number = {}
    shown = np.zeros((len(versions), 60_000), dtype=np.float32)
    for i, w in enumerate(versions):
        shown[i, [number.setdefault(tuple(w[k:k + 5]), len(number)) for k in range(len(w) - 4)]] = 1
    common, sizes = shown @ shown.T, shown.sum(axis=1)
    linked = common >= 0.8 * (sizes[:, None] + sizes - common)
    want = np.arange(len(versions))
    while (lower := np.where(linked, want, len(want)).min(axis=1)).tolist() != want.tolist():
        want = lower
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(versions)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(frame).collect()}
    assert 50 < len(set(want)) < 450 and [got[i] for i in range(len(want))] == want.tolist()


def test_a_text_and_its_repeated_self_are_near_copies(spark):
    once = [words(200 + i, 300) for i in range(20)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(once + [" ".join([t] * 5) for t in once])], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_copies.near_copy_classes(frame).collect()} == {i: i % 20 for i in range(40)}


def test_sets_are_compared_without_copies_in_python(spark):
    texts = ["a b c d e f g h i j k l m", "a b c d e f g h i j k l n", "a b c d e f g h i j x l n", ""]
    sets = near_copies.shingle_sets(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).checkpoint()
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2), (0, 3)], "a long, b long")
    similar = near_copies.similar_pairs(sets, pairs, 0.8)
    assert [tuple(r) for r in similar.collect()] == [(0, 1)]
    assert "Python" not in similar._jdf.queryExecution().optimizedPlan().toString()


def test_signatures_of_many_texts_need_little_memory_at_once():
    many = [words(i % 7, 300) + f" {i}" for i in range(1000)]
    tracemalloc.start()
    try:
        for low, high in near_copies._blocks(many):
            element, owner, _ = near_copies.shingles(many[low:high])
            near_copies.dart_signatures(element, owner, np.ones(len(element)), high - low, 80)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 30e6


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (i % 40), "", f"s{i % 4}" if i % 5 else None, 0, "", "") for i in range(2000)]
    sizes = mixing.measure(spark.createDataFrame(rows, SCHEMA)).checkpoint()
    mixed = mixing.mix_sources(sizes, mixing.cyclic_weights(sizes)).checkpoint()
    by = mixed.groupBy("source_key", "no_source").agg(F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("taken"))
    assert all(abs(r.taken - r.t) <= 0.02 * r.t for r in by.collect())
    assert mixed.agg(F.max("copies")).first()[0] <= 2 and mixed.count() == 2000
    again = mixing.mix_sources(sizes.repartition(7), mixing.cyclic_weights(sizes))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, mixed.collect()))


def test_repeating_documents_keeps_each(docs):
    mixed = mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == 11


def test_repeating_documents_brings_sources_to_their_weights(spark):
    def grown(counts):
        rows = [(i * 1000 + j, "w " * (5 + j % 30), "", f"s{i:02}", 0, "", "") for i, n in enumerate(counts) for j in range(n)]
        docs = spark.createDataFrame(rows, SCHEMA)
        size = F.sum(mixing.word_count(F.col("text")))
        own, mixed = ({r[0]: r[1] for r in d.groupBy("source").agg(size).collect()} for d in (docs, mixing.repeat_documents(docs)))
        return [mixed[s] / own[s] for s in sorted(own)]

    # Twenty equal sources: the heaviest double, the lightest keep their size, the rest share what is left.
    assert grown([90] * 20) == pytest.approx([(2, 1, 1.5)[i % 3] for i in range(20)], abs=0.03)
    # A large source with a low weight does not grow.
    assert grown([60, 600, 300, 300])[1] == 1


def test_secrets_and_linked_parts(spark):
    # Made-up credentials for this test.
    access, bare = "AKIA" + "Q7" * 8, "aB3/" * 10
    cases = ["é password = hunter22 token: ab", f"id {access} key {bare} at https://store.example.com/x", f"only {bare}", None,
             f"{access} {'far ' * 200} {bare}", "secret=token:abcdef " + "0f" * 12]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)], "doc_id long, text string, found string")
    rows = secrets.scan_secrets(frame).select("row.doc_id", "found.*").collect()
    found = {r.doc_id: [(s.kind, cases[r.doc_id][s.start:s.end]) for k in ("assign", "access", "hex", "linked") for s in r[k]] for r in rows}
    assert found[0] == [("assign", "password = hunter22")]
    assert found[1] == [("access", access), ("secret", bare), ("endpoint", "https://store.example.com")]
    assert found[2] == [] and found[3] == [] and found[4] == [("access", access)]
    assert found[5] == [("hex", "0f" * 12)]
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(frame).collect()}
    assert clean[0] == "é [secret] token: ab" and clean[2] == cases[2] and clean[3] is None


def test_many_secrets_in_one_text_are_found_like_by_hand(spark):
    # Made-up credentials for this test.
    rng = random.Random(31)
    parts = ["token=abcdef1 ", "password: x ", "AKIA" + "Z9" * 8 + " ", "0f" * 12 + " ", "aB3/" * 10 + " ", "http://h.example/ ", "é ", "far " * 90]

    def by_hand(text):
        found = {k: [m.span() for m in re.finditer(p, text) if k != "assign" or len(m[1]) >= 6] for k, p in (
            ("assign", secrets.ASSIGN), ("access", secrets.ACCESS), ("hex", secrets.HEX), ("secret", secrets.BARE_SECRET), ("endpoint", secrets.ENDPOINT))}
        for kind, others in (("secret", found["access"]), ("endpoint", found["access"] + found["assign"])):
            found[kind] = [(s, e) for s, e in found[kind] if any(a <= e + secrets.SCOPE and b >= s - secrets.SCOPE for a, b in others)]
        gone = sorted(span for k, spans in found.items() if k != "endpoint" for span in spans)
        out, at = [], 0
        for s, e in gone:
            if s >= at:
                out += [text[at:s], "[secret]"]
            at = max(at, e)
        return sorted((s, e, k) for k, spans in found.items() for s, e in spans), "".join(out) + text[at:]

    cases = ["".join(rng.choices(parts, k=n)) for n in [*range(40), 400, 401, 3000]]
    frame = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: sorted((s.start, s.end, s.kind) for k in ("assign", "access", "hex", "linked") for s in r[k])
             for r in secrets.scan_secrets(frame).select("row.doc_id", "found.*").collect()}
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(frame).collect()}
    for i, text in enumerate(cases):
        assert (found[i], clean[i]) == by_hand(text), i


def test_unquoted_secret_beside_its_access_identifier(spark):
    # Made-up credentials for this test.
    access, bare = "AKIA" + "Q7" * 8, "aB3/" * 10
    text = f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={bare}\nREGION=x"
    frame = spark.createDataFrame([(0, text), (1, f"AWS_SECRET_ACCESS_KEY={bare}")], "doc_id long, text string")
    linked = {r[0]: [text[s.start:s.end] for s in r[1]] for r in secrets.scan_secrets(frame).select("row.doc_id", "found.linked").collect()}
    assert linked == {0: [bare], 1: []}
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(frame).collect()}
    assert clean[0] == "AWS_ACCESS_KEY_ID=[secret]\nAWS_SECRET_ACCESS_KEY=[secret]\nREGION=x"


def test_personal_data_and_linked_mentions():
    # Made-up personal data for this test.
    text = "é a.b@c.example.com, 4111 1111 1111 1111 and +1 (555) 010-9999; later 1 555 010 9999. 10.0.0.300 10.0.0.3"
    checked = personal_data.checked_spans(text)
    assert {k: [text[s:e] for s, e in v] for k, v in checked.items()} == {
        "email": ["a.b@c.example.com"], "ip": ["10.0.0.3"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 010-9999"]}
    assert [(k, text[s:e]) for k, s, e in personal_data.linked_mentions(text, checked)] == [("phone", "1 555 010 9999")]
    assert personal_data.linked_mentions("call 1 555 010 9999", personal_data.checked_spans("call 1 555 010 9999")) == []


def test_base_spans_follow_the_patterns_on_random_text():
    # Made-up text of the signs that the patterns use.
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def passes(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else None,
                "card": 13 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    rng = random.Random(12)
    pieces_of_text = ["a@b.co", "10.0.0.3", "4111 1111 1111 1111", "+1 555 010 9999", "x.y@z", "10.0.0.300", *"0123456789.@+-( )", "é", " 12 ", "\n"]
    for text in ["a@b.co runs 12 10.0.0.300", *("".join(rng.choices(pieces_of_text, k=rng.randint(1, 40))) for _ in range(4000))]:
        checked = personal_data.checked_spans(text)
        assert checked == {k: [m.span() for m in re.finditer(p, text) if passes(k, m[0])] for k, p in patterns.items()}, text
        personal_data.linked_mentions(text, checked)


def test_url_rules_and_model(spark):
    rows = [(i, f"https://good{i}.example.net/en/{i}") for i in range(30)] + [(100 + i, f"http://spam{i}.Example.net/x/{i}?q") for i in range(30)]
    rows += [(200, "https://good.example.edu/en/7"), (201, "http://spam.example.edu/x/9"), (202, None), (203, "no scheme"), (200, rows[0][1])]
    got = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    by = {(r.page_id, r.host): r for r in got}
    assert len(got) == len(rows)
    assert by[0, "good0.example.net"].rule == "example.net/en/" and by[100, "spam0.example.net"].verdict == "block"
    assert by[200, "good.example.edu"].verdict == "allow" and by[201, "spam.example.edu"].verdict == "block"
    assert by[202, ""].path == by[203, ""].path == "" and by[202, ""].rule is None


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    bits = rng.integers(0, 2, (300, 32))
    bits[50:90] = bits[50]
    frame = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(bits)], "vec_id long, embedding array<float>")
    codes = code_search.sign_codes(frame, "vec_id", "embedding", 32).checkpoint()
    got = {}
    for r in code_search.nearest_codes(codes, codes.where("id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.id))
    assert got == {q: sorted((int((bits[i] != bits[q]).sum()), i) for i in range(300) if i != q)[:5] for q in range(0, 300, 20)}


def test_search_takes_only_codes_as_close_as_the_last_one_that_counts(spark):
    rng = np.random.default_rng(6)
    bits = rng.integers(0, 2, (400, 48))
    frame = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(bits)], "vec_id long, embedding array<float>")
    codes = code_search.sign_codes(frame, "vec_id", "embedding", 48).checkpoint()
    away = (bits != bits[0]).sum(axis=1)
    closest = (bits != bits[0]).reshape(400, 3, 16).sum(axis=2).min(axis=1)
    query = codes.where("id = 0").select(F.col("code").alias("query_code"), F.lit(13).alias("bound"))
    index = codes.select("code", F.posexplode("code").alias("segment", "value"))
    # Three segments within 13 bits: one of the first two differs in 4 bits, or any in fewer.
    assert {r.segment for r in code_search.probes(query, 4, 3).select("segment").distinct().collect()} == {0, 1}
    for bound in (13, 17, 20):
        got = [r.distance for radius in range(bound // 3 + 1) for r in code_search.codes_at(index, query.withColumn("bound", F.lit(bound)), radius, 3).collect()]
        assert sorted(got) == sorted(away[away <= bound]), bound
    every = code_search.codes_at(index, query.withColumn("bound", F.lit(None).cast("int")), 4, 3)
    assert every.count() == (closest == 4).sum()
    got = {}
    for r in code_search.nearest_codes(codes, codes.where("id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.id))
    assert got == {q: sorted((int((bits[i] != bits[q]).sum()), i) for i in range(400) if i != q)[:5] for q in range(0, 400, 20)}


def test_language_of_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    names, model = language.train_text_model(docs.where("doc_id % 2 = 0"))
    rest = docs.where("doc_id % 2 = 1").select("text", "lang", *[F.lit(None).cast("string").alias(c) for c in ("declared", "suffix", "host", "site")])
    right = language.identify(rest, names, model).agg(F.avg((F.col("lang") == F.col("language")).cast("double"))).first()[0]
    assert right > 0.97


def test_short_texts_keep_their_declared_language(spark):
    rows = [(i, words(i, 40), "en" if i % 2 else "fr", f"s{i % 2}", 0, "", "") for i in range(40)]
    rows += [(100, "A.", "en", "s1", 0, "", ""), (101, "12", "fr", "s0", 0, "", ""), (102, "B.", None, "s1", 0, "", ""),
             (103, " ", "en", "s1", 0, "", ""), (104, "привет " * 20, None, "s1", 0, "", "")]
    kept = {r.doc_id for r in language.keep_told_languages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {*range(40), 100, 101, 102}
    unlabelled = spark.createDataFrame([(i, t, None, *rest) for i, t, _, *rest in rows], SCHEMA)
    assert language.keep_told_languages(unlabelled).count() == len(rows)


def test_the_whole_pipeline_on_odd_documents(spark, docs, tmp_path):
    more = [(100 + i, words(400 + i, 60), "en" if i % 2 else "fr", f"s{i % 3}") for i in range(30)]
    plain = docs.select("doc_id", "text", "lang", "source").union(spark.createDataFrame(more, "doc_id long, text string, lang string, source string"))
    plain.write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in rows}
    assert {100 + i for i in range(30)} <= kept and not {1, 2, 5, 6} & kept and all(r.exact for r in rows)


def test_odd_and_empty_tables(spark, docs):
    kept = language.keep_told_languages(docs)
    assert kept.columns == docs.columns and {5, 6} & {r.doc_id for r in kept.collect()} == set()
    none = docs.where("false")
    for job in (repeats.remove_repeats, fingerprints.fingerprint_with_edits, pieces.encode_documents, near_copies.near_copy_classes,
                mixing.repeat_documents, secrets.redact_secrets, personal_data.find_personal_data, language.keep_told_languages):
        assert job(none).count() == 0, job
