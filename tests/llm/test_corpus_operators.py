"""The training-data operators against brute-force versions, library results and held-out accuracy.

All texts are made up for the tests.
"""

import base64
import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (byte_bpe, fingerprints, language_model, near_duplicates, quality_rules, queries, repeated_text,
                        source_mix, token_counts, toxicity, url_rules)
from quarry.llm.attention_model import AttentionModel, SubwordClasses

SCHEMA = "doc_id long, text string, source string, n_words int"
BLANK = re.compile("[ \t-\r]+")


def words(text):
    return [w for w in BLANK.split(text or "") if w]


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, NULL, empty, blank and very long texts, and repeated rows."""
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(5, 150)) for _ in range(60)]
    passage = prose(rng, 60)
    texts += [texts[0], texts[1], texts[2] + " one more", f"{texts[3]}\n{passage}", f"{passage}\n{texts[4]}", None, "", " \n\t ",
              "ab" * 5000, "don't  stop <|endoftext|> 日本語 é\x1c 12345", "\n".join([texts[5]] * 3), "x " * 30000]
    out = [(i * 3, t, [None, "a", "b", "é"][i % 4], 7) for i, t in enumerate(texts)]
    return out + [out[10], (None, texts[7], "a", 7)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_quality_counts(docs, rows):
    def expected(text):
        own, seen = words(text), defaultdict(list)
        for i in range(len(own) - 7):
            seen[tuple(own[i:i + 8])].append(i)
        lines = [x for x in (text or "").split("\n") if words(x)]
        return (len(own), sum(map(len, own)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
                len({p for at in seen.values() if len(at) > 1 for i in at for p in range(i, i + 8)}))
    got = quality_rules.judge_documents(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(r.text)
        assert r.kept <= (not r.base_failed)


def test_quality_lines(spark):
    good = "This line is a plain sentence that says something of interest to its readers."
    other = "Another sentence follows after a blank line and closes the text with further words."
    text = f"Home | About | News | Contact\n{good}\n\n{other}\nAll rights reserved."
    r = quality_rules.judge_documents(spark.createDataFrame([(text,)], "text string")).first()
    assert r.kept and r.clean_text == f"{good}\n\n{other}"


def test_token_counts_match_the_library(docs):
    from tokenizers import Tokenizer
    path = queries.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in docs.withColumn("n", token_counts.token_count(F.col("text"), path)).collect():
        assert r.n == len(library.encode(r.text or "", add_special_tokens=False).ids)


def test_bpe_round_trip(docs):
    import tiktoken
    path = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=queries.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = docs.withColumn("ids", byte_bpe.encode_column(F.col("text"), path, queries.SPLIT_PATTERN))
    for r in ids.withColumn("back", byte_bpe.decode_column(F.col("ids"), path, queries.SPLIT_PATTERN)).collect():
        assert r.ids == ",".join(map(str, library.encode_ordinary(r.text or "")))
        assert bytes(r.back).decode() == (r.text or "")


def test_bpe_round_trip_in_one_function(docs):
    path = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    both = byte_bpe.round_trip_column(F.col("text"), path, queries.SPLIT_PATTERN)
    for r in docs.select("text", both.alias("b"), byte_bpe.encode_column(F.col("text"), path, queries.SPLIT_PATTERN).alias("ids")).collect():
        assert r.b.ids == r.ids and bytes(r.b.decoded).decode() == (r.text or "")


def test_bpe_forgets_only_pieces_not_seen_again(monkeypatch):
    path = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 6)
    db = byte_bpe.BpeDatabase(byte_bpe.parse_ranks(Path(path).read_bytes()), queries.SPLIT_PATTERN)
    merged = []
    merge = db.merge
    monkeypatch.setattr(db, "merge", lambda pieces: merged.extend(pieces) or merge(pieces))
    for rare in ("alpha beta gamma", "delta epsilon zeta", "eta theta iota"):
        text = f"often {rare}"
        assert db.encode([text, ""]) == [",".join(map(str, db.library.encode_ordinary(text))), ""]
    assert merged.count("often") == 1
    db.encode([" alpha"])
    assert merged.count(" alpha") == 2


def test_source_mix_meets_targets(docs):
    got = source_mix.mix_sources(docs).collect()
    sizes, order = Counter(), [None, "a", "b", "é"]
    for r in docs.collect():
        sizes[r.source] += len(words(r.text))
    order = ["a", "b", "é", None]
    weight, open_ = dict(zip(order, (1, 2, 3, 1))), set(order)
    target, left = {}, float(sum(sizes.values()))
    while True:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if 3 * sizes[s] < level * weight[s]}
        if not full:
            break
        target |= {s: 3 * sizes[s] for s in full}
        left, open_ = left - sum(3 * sizes[s] for s in full), open_ - full
    target |= {s: level * weight[s] for s in open_}
    by_size = {(sizes[s], round(target[s], 3)) for s in order}
    assert {(r.source_size, round(r.target, 3)) for r in got} == by_size
    taken, largest = Counter(), Counter()
    for r in got:
        taken[r.source_size] += r.taken
        largest[r.source_size] = max(largest[r.source_size], r.size)
        assert r.taken <= 3 * r.size
    assert all(abs(taken[n] - t) <= largest[n] for n, t in by_size)
    assert sorted(map(repr, got)) == sorted(map(repr, source_mix.mix_sources(docs.repartition(5)).collect()))


def test_url_rules(spark):
    urls = {"https://a.example.net/en/1": "allow", "http://NET/x": "block", "http://net": "allow", "http://x.org/fr/?q": "allow",
            "http://example.com/de/": "block", "http://badexample.com/de/": "allow", "http://cheap-pills.io": "block",
            "http://ok.io/a.net/b": "allow", "no scheme": "allow", "": "allow", None: "allow", "http://" + "a" * 3000 + ".net/": "block"}
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r.verdict for r in url_rules.judge_urls(df, queries.SITE_RULES, queries.BLOCKED_HOSTS).collect()}
    assert got == urls


def test_toxicity_on_held_out_texts():
    rng = random.Random(2)
    texts = [prose(rng, 40) for _ in range(600)]
    labels = [i % 4 == 0 for i in range(600)]
    texts = [t.replace(" ", f" {rng.choice(['grobnik', 'vuxter', 'plimzo'])} ", 1) if y else t for t, y in zip(texts, labels)]
    model = toxicity.fit_toxicity(texts[:400], list(map(int, labels[:400])))
    right = (model.scores(texts[400:]) >= 0.5) == np.array(labels[400:])
    assert right.mean() > 0.97 and 0 <= model.scores([""])[0] <= 1


def test_toxicity_learns_from_labelled_documents_only(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda texts, labels: seen.append(sorted(zip(texts, labels))))
    docs = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (3, "c"), (4, "d"), (None, "e")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, None), (9, 1), (None, 1)], "doc_id long, toxic int")
    toxicity.train_toxicity(docs, labels)
    toxicity.train_toxicity(docs, labels, most_rows=2)
    toxicity.train_toxicity(docs.limit(0), labels)
    assert seen[0] == [("", 0), ("a", 1), ("c", 0), ("c", 0)] and len(seen[1]) == 2 and seen[2] == []


def test_fingerprints(docs, rows, monkeypatch):
    plain = fingerprints.with_next_document
    monkeypatch.setattr(fingerprints, "with_next_document", lambda d: plain(d, 20_000))
    ordered = sorted((r[0] if r[0] is not None else -1, r[1] or "") for r in rows)
    expected = sorted((i, len(t), hashlib.sha256(fingerprints.edited(t, ordered[(k + 1) % len(ordered)][1]).encode()).hexdigest())
                      for k, (i, t) in enumerate(ordered))
    got = fingerprints.compare_edited(docs).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_chars, r.edited_sha256) for r in got) == expected
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    long = prose(random.Random(8), 2000)
    a, b = fingerprints.fingerprints([long, "a new start. " + long])
    assert fingerprints.containment(a, b) > 0.95 and fingerprints.containment(a, a) == 1


def classes_of_all_pairs(rows):
    def shingles(text):
        own = words(text)
        return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    sets = [(r[0], shingles(r[1])) for r in rows]
    label = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    members = defaultdict(list)
    for (doc_id, _), x in zip(sets, label):
        members[x].append(doc_id)
    return Counter((i, min((m for m in ids if m is not None), default=None)) for ids in members.values() for i in ids)


def test_near_duplicates_match_all_pairs(docs, rows):
    assert Counter(tuple(r) for r in near_duplicates.near_duplicate_classes(docs).collect()) == classes_of_all_pairs(rows)


@pytest.mark.parametrize("leaders", [8, 1])
def test_crowded_bands_are_compared_throughout(spark, monkeypatch, leaders):
    monkeypatch.setattr(near_duplicates, "LEADERS", leaders)
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(60):  # texts that differ from the first in 3 to 9 words: some pairs are similar enough, others just not
        changed = rng.sample(range(300), 3 + i % 7)
        rows.append((i, " ".join(f"x{i}" if k in changed else w for k, w in enumerate(base))))
    expected = classes_of_all_pairs(rows)
    assert 5 < len({c for _, c in expected}) < 55
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(tuple(r) for r in found.collect()) == expected


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    items, a, b = rng.integers(0, 2**63, 60).astype(np.uint64), rng.random(60) + 0.01, rng.random(60) + 0.01
    s = near_duplicates.dart_signatures(np.r_[items, items], np.r_[a, b] / 2, np.repeat([0, 1], 60), 2, 4000)
    assert abs((s[0] == s[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


@pytest.mark.parametrize("common", [2000, 1])
def test_repeated_text_matches_brute_force(spark, docs, rows, monkeypatch, common):
    monkeypatch.setattr(repeated_text, "COMMON_ANCHOR", common)
    seen, expected = set(), {}
    for doc_id, text in sorted({(r[0] if r[0] is not None else 10**9, r[1] or "") for r in rows}):
        data = text.encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    for r in repeated_text.drop_repeats(docs).collect():
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == expected[r.doc_id if r.doc_id is not None else 10**9]


def test_language_model(docs, rows):
    held_out = F.col("doc_id") % 10 == 0
    got = language_model.score_documents(docs, held_out, queries.tokenizer_file("byte_bpe_50k.tiktoken"), queries.SPLIT_PATTERN).collect()
    tokens = [(i, [*words((t or "").encode().lower().decode()), None]) for i, t, _, _ in rows]
    count = Counter(w for i, own in tokens if i is None or i % 10 for w in own)
    total, share = sum(count.values()), sum(count.values()) + 0.1 * (len(count) + 1)
    expected = sorted((i or 0, len(own), sum(count[w] > 0 for w in own), total, round(sum(math.log10((count[w] + 0.1) / share)
                       for w in own), 3)) for i, own in tokens)
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in got) == expected
    assert all(r.score >= r.base_score - 0.302 * r.n_tokens for r in got)
    assert sum(r.score - r.base_score for r in got if r.held_out) > 0


def test_attention_model_learns_from_every_document(spark):
    vocabulary = Path(queries.tokenizer_file("byte_bpe_50k.tiktoken")).read_bytes()
    docs = spark.range(4000).selectExpr("id AS doc_id", "concat('tree ', id) AS text")
    subwords = language_model.subwords_in([r.text for r in docs.collect()], vocabulary, queries.SPLIT_PATTERN)
    counts = np.bincount(np.concatenate(subwords), minlength=len(vocabulary.splitlines()) + 1)
    model = AttentionModel(SubwordClasses.from_counts(counts))
    learned = language_model.train_on_all(model, docs, 40_000, vocabulary, queries.SPLIT_PATTERN)
    assert learned == sum(len(s) + 1 for s in subwords) + language_model.ROUNDS


def test_attention_model_tells_rare_subwords_apart():
    """Of four equally rare subwords, each of two is always followed by its own one of the others."""
    counts = np.append(np.full(3000, 50.0), np.full(4, 9.0))
    model = AttentionModel(SubwordClasses.from_counts(counts))
    a, b, after_a, after_b = model.by.number[-4:]
    assert len(set(model.by.of_number[[a, b, after_a, after_b]])) == 1
    pairs = [np.array([a, after_a]), np.array([b, after_b])]
    model.learn([pairs[i] for i in np.random.default_rng(3).integers(0, 2, 2000)], 300)
    right, wrong = (model.log_probabilities([np.array(p) for p in pairs]).reshape(2, 3)[:, 1]
                    for pairs in ([(a, after_a), (b, after_b)], [(a, after_b), (b, after_a)]))
    assert (right > wrong + 2).all()
    every = model.log_probabilities([np.array([a, n]) for n in range(model.by.end)]).reshape(-1, 3)[:, 1]
    end = model.log_probabilities([np.array([a])])[1]
    assert np.exp(every.astype(float)).sum() + np.exp(end) == pytest.approx(1, abs=1e-3)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    vocabulary = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    for result in (quality_rules.judge_documents(none), source_mix.mix_sources(none), fingerprints.compare_edited(none),
                   near_duplicates.near_duplicate_classes(none), repeated_text.drop_repeats(none),
                   language_model.score_documents(none, F.lit(False), vocabulary, queries.SPLIT_PATTERN)):
        assert result.count() == 0


@pytest.mark.parametrize("few", [100_000, 0])
def test_mixed_rows_are_repeated_as_planned(docs, monkeypatch, few):
    monkeypatch.setattr(source_mix, "FEW_SOURCES", few)
    planned = Counter()
    for row in source_mix.mix_sources(docs).collect():
        planned[row.doc_id] += row.copies
    mixed = source_mix.apply_mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +planned
    if few:  # texts stay where they are
        assert "Exchange hashpartitioning" not in mixed._jdf.queryExecution().executedPlan().toString()
