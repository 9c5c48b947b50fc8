"""Corpus operators against plain versions, on small tables with odd rows."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaxgrid.llm import bpe, chat, fingerprints, mixing, pii, quality, repeats, simhash, tokens, warc
from vaxgrid.operators import graph

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    shared = prose(rng, 70)
    plain = [prose(rng, rng.randint(1, 200)) for _ in range(60)]
    return [None, "", " \n\t ", "one", "one two", "Ünï cødé   x y", plain[0], plain[0], plain[1] + "\nsame line\nsame line",
            "a b c " * 400, "x" * 5000, prose(rng, 30) + " " + shared + " " + prose(rng, 10), shared + " " + prose(rng, 40),
            "##** &&& |||", "line\n\nline\n line", *plain]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, quality int")


def test_mix_reaches_targets_and_repeats(spark, docs):
    rows = mixing.mix_sources(mixing.measured(docs), mixing.rotating_weights(docs, [3, 1, 2])).collect()
    again = mixing.mix_sources(mixing.measured(docs), mixing.rotating_weights(docs, [3, 1, 2])).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)
    total, taken, largest = collections.Counter(), collections.Counter(), collections.Counter()
    for r in rows:
        assert r.size == len(WORD.findall(r.text or "")) and 0 <= r.taken <= 2 * r.size
        total[r.source] += r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
    target = {r.source: r.target for r in rows}
    assert sum(target.values()) == pytest.approx(1.5 * sum(total.values()))
    for r in rows:
        assert r.source_size == total[r.source] and target[r.source] <= 2 * total[r.source]
        assert abs(taken[r.source] - target[r.source]) <= largest[r.source]


def test_targets_share_out_what_limits_cut_off(spark):
    sizes = spark.createDataFrame([("a", 10, 3.0), ("b", 1000, 1.0), ("c", 1000, 2.0), ("d", 0, 1.0)], "source string, source_size long, weight double")
    target = {r.source: r.target for r in mixing.source_targets(sizes, 1.0, 2.0).collect()}
    assert target == pytest.approx({"a": 20, "b": 1990 / 3, "c": 2 * 1990 / 3, "d": 0})


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(10).alias("size"),
                                    F.when(F.col("id") % 2 == 0, 1.0).otherwise(0.2).alias("quality"))
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    share = mixing.mix_sources(docs, weights, share=0.2).filter("copies = 1").agg(F.avg("quality"), F.sum("size")).first()
    assert share[0] > 0.8 and abs(share[1] - 8000) <= 10


def test_drawn_documents_keep_clashing_columns(docs):
    drawn = mixing.draw_documents(docs, [3, 1, 2])
    assert drawn.columns == docs.columns and {r.size for r in drawn.collect()} == {"clash"}
    assert mixing.draw_documents(docs.limit(0), [1]).count() == 0


def test_quality_counts(docs, texts):
    rows = {r.doc_id: r for r in quality.measures(docs).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        seen = collections.Counter(tuple(words[j:j + 3]) for j in range(len(words) - 2))
        repeated = {j + k for j in range(len(words) - 2) if seen[tuple(words[j:j + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, i


def test_rule_order_changes_nothing(docs):
    rules = quality.length_and_repetition_rules(F.col("text")) + quality.style_rules(F.col("text"))
    kept = lambda order: {r.doc_id for r in docs.filter(quality.passes(order)).collect()}
    assert kept(rules) == kept(rules[::-1]) == {r.doc_id for r in quality.keep_good_documents(docs).collect()} != set()
    assert quality.keep_good_documents(docs.limit(0)).count() == 0


def test_cheap_selective_rules_come_first(docs):
    text = F.col("text")
    slow = quality.Rule("slow", quality.bind(quality.words(F.repeat(text, 300)), F.size) < 0)
    fast = quality.Rule("fast", F.length(text) >= 0)
    assert [r.name for r in quality.order_rules(docs, [slow, fast])] == ["fast", "slow"]


def test_fingerprints_estimate_containment(spark):
    rng = random.Random(2)
    long, other = prose(rng, 4000), prose(rng, 4000)
    part = " ".join(long.split()[1000:1600])
    rows = spark.createDataFrame([(long, part), (part, long), (long, other), (part, part), (None, ""), ("", part)], "a string, b string")
    a, b = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    near = [r[0] for r in rows.select(fingerprints.likeness(a, b)).collect()]
    assert near[0] > 0.9 and near[1] > 0.9 and near[2] < 0.05 and near[3:] == [1.0, 1.0, 0.0]
    merged = rows.limit(1).select(fingerprints.merge(a, b) == a).first()[0]
    assert merged or len(part.split()) < 600


def test_short_texts_with_an_equal_half_are_alike(spark):
    rng = random.Random(10)
    halves = [[prose(rng, n // 2) for _ in range(3)] for n in (rng.randint(10, 60) for _ in range(500))]
    rows = spark.createDataFrame([(f"{a} {b}", f"{a} {c}") for a, b, c in halves], "a string, b string")
    near = fingerprints.likeness(*(fingerprints.fingerprint(F.col(c)) for c in "ab"))
    assert rows.filter(near == 0).count() < 0.08 * len(halves)


def test_archive_round_trip(spark, scratch):
    pages = [(1, "http://a/1", "<p>same</p>"), (2, "http://a/2", "<p>same</p>"), (3, None, None), (4, "http://a/4\r\nX: y", ""),
             (5, "http://a/5", "é" * 100_000), (5, "http://a/5", "é" * 100_000)]
    path = f"{scratch}/archive"
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {(r.record_id, r.record_type, r.refers_to): r for r in warc.read_archive(spark, path).collect()}
    assert sorted((k[0], k[1], k[2] or "") for k in found) == [
        ("page:1", "revisit", "page:2"), ("page:2", "response", ""), ("page:3", "revisit", "page:4"), ("page:4", "response", ""),
        ("page:5", "response", "")]
    assert found["page:5", "response", None].payload.decode() == "é" * 100_000
    assert found["page:1", "revisit", "page:2"].payload is None and found["page:1", "revisit", "page:2"].payload_bytes == 11
    light = warc.read_archive(spark, path, ["record_id", "record_type"]).filter("record_type = 'revisit'")
    assert {r.record_id for r in light.collect()} == {"page:1", "page:3"}


def test_archives_of_others(spark, scratch):
    """Plain records and compressed ones without a length in their gzip header are read too."""
    import gzip

    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Type: text/plain\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    with open(f"{scratch}/a.warc", "wb") as f:
        f.write(record % 1 + record % 2)
    with open(f"{scratch}/b.warc.gz", "wb") as f:
        f.write(gzip.compress(record % 3) + gzip.compress(record % 4))
    rows = warc.read_archive(spark, scratch).collect()
    assert sorted(r.record_id for r in rows) == [f"urn:x:{i}" for i in range(1, 5)]
    assert {bytes(r.payload) for r in rows} == {b"hello"}


def test_damaged_archives(spark, scratch):
    """Records with wrong headers or cut short, made up for this test, don't stop the reading of sound ones."""
    import gzip

    def record(name: str, block: bytes, length: object = None, kind: str = "response") -> bytes:
        return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\nContent-Type: application/http\r\n"
                f"Content-Length: {len(block) if length is None else length}\r\n\r\n").encode() + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\nContent-Length: %s\r\n\r\n"
    sound = [record("wrong", http % b"900" + b"hello"), record("twice", http % b"5, 5" + b"hello"), record("bare", b"hello"),
             record("known", http % b"7", kind="revisit"), record("unknown", http % b"7, 7", kind="revisit")]
    cut = record("cut", http % b"5" + b"hello", 40_000)
    for name, last in {"a": cut, "b": record("no", b"hello", "5, 5") + sound[0], "c": b"WARC/1.1\r\nWARC-Type: resp"}.items():
        with open(f"{scratch}/{name}.warc", "wb") as f:
            f.write(b"".join(sound) + last)
    with open(f"{scratch}/d.warc.gz", "wb") as f:
        f.write(b"".join(map(gzip.compress, [cut, record("no", b"hello", "x"), b"WARC/1.1\r\n", *sound])) + gzip.compress(sound[0])[:60])
    sizes = {"wrong": 5, "twice": 5, "bare": 5, "known": 7, "unknown": None}
    for columns in (None, ["record_id", "payload_bytes"]):
        rows = warc.read_archive(spark, scratch, columns).collect()
        assert sorted((r.record_id, r.payload_bytes or 0) for r in rows) == sorted((k, v or 0) for k, v in sizes.items() for _ in range(4))
        assert all(r.payload_bytes == sizes[r.record_id] for r in rows)
        assert columns or all(r.payload == (b"hello" if sizes[r.record_id] == 5 else None) for r in rows)


def test_chat_round_trip(spark):
    # Made-up turns full of markers.
    odd = ["<|turn|>", r"<\|end|>", r"\<|says|>\\", "<|<|", "", None, "ünï\n", r"<\\\|", "assistant"]
    rows = [(i % 3, i, role, text) for i, (role, text) in enumerate((r, t) for r in ("user", "assistant", None, "<|says|>") for t in odd)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    done = chat.format_conversations(turns).withColumn("back", chat.read_turns(F.col("formatted"))).withColumn(
        "learned", chat.learned_text(F.col("formatted"), F.col("loss")))
    found = {r.conv_id: r for r in done.collect()}
    for conv in range(3):
        mine = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in found[conv].back] == mine
        assert found[conv].learned == "".join(text for role, text in mine if role == "assistant")
        assert found[conv].formatted.count("<|") == 3 * len(mine)
    assert chat.format_conversations(turns.limit(0)).count() == 0


def repeated_words(texts: list[str | None]) -> set[tuple[int, int]]:
    """(text, word) of all runs of 50 words that another text holds too, by comparing every run."""
    windows = collections.defaultdict(set)
    words = [(t or "").encode().split() for t in texts]
    for i, w in enumerate(words):
        for j in range(len(w) - 49):
            windows[tuple(w[j:j + 50])].add(i)
    return {(i, j + k) for i, w in enumerate(words) for j in range(len(w) - 49) if len(windows[tuple(w[j:j + 50])]) > 1 for k in range(50)}


def found_words(docs) -> set[tuple[int, int]]:
    return {(r.doc_id, j) for r in repeats.repeated_passages(docs).collect() for j in range(r.first_word, r.end_word)}


def test_repeated_passages(docs, texts):
    expected = repeated_words(texts)
    assert found_words(docs) == expected and expected
    assert repeats.repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("batch_rows", [10_000, 7])
def test_repeated_passages_around_a_common_line(spark, batch_rows):
    """Pairs of documents share a few words more than the line of 45 words that all documents hold."""
    rng = random.Random(8)
    line = prose(rng, 45)
    texts = [f"{prose(rng, 25)} {line} {prose(rng, 25)}" for _ in range(1200)]
    for i in range(0, 80, 2):
        before, after = prose(rng, 5 + i % 16), prose(rng, i % 6)
        texts[i], texts[1199 - i] = (f"{prose(rng, 25)} {before} {line} {after} {prose(rng, 25)}" for _ in range(2))
    expected = repeated_words(texts)
    assert len({i for i, _ in expected}) == 80
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows)
    spark.conf.set(rows, batch_rows)
    try:
        assert found_words(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")) == expected
    finally:
        spark.conf.set(rows, before)


def linked(bits: list[int]) -> list[int]:
    """Component of each fingerprint, by comparing all pairs."""
    labels = list(range(len(bits)))
    for i, a in enumerate(bits):
        for j in range(i):
            if (a ^ bits[j]).bit_count() <= 2 and labels[i] != labels[j]:
                low, high = sorted((labels[i], labels[j]))
                labels = [low if x == high else x for x in labels]
    return labels


def test_close_fingerprints_connect_all(spark):
    """Large buckets, too: many fingerprints share a segment."""
    rng = random.Random(3)
    dense = [rng.getrandbits(10) | 5 << 40 for _ in range(150)] + [rng.getrandbits(7) << 50 | 9 for _ in range(100)]
    bits = sorted({*dense, *(rng.getrandbits(63) for _ in range(50)), 0, 3 << 31, 1 << 62 | 1})
    classes = spark.createDataFrame(list(enumerate(bits)), "rep long, bits long")
    links = [(r.src, r.dst) for r in simhash.close_fingerprints(classes).collect()]
    assert all((bits[a] ^ bits[b]).bit_count() <= 2 for a, b in links)
    labels = list(range(len(bits)))
    for a, b in links:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if x == high else x for x in labels]
    assert labels == linked(bits)


def test_fingerprint_variants_are_not_broadcast(spark, monkeypatch, capsys):
    """Their size is many times that of the file they are made from, which may be small enough to broadcast."""
    stage, staged = simhash.stage, {}
    monkeypatch.setattr(simhash, "stage", lambda df, name: stage(staged.setdefault(name, df), name))
    simhash.close_fingerprints(stage(spark.range(100).selectExpr("id AS rep", "id * 7 AS bits"), "classes"))
    staged["simhash_buckets"].explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_near_duplicates_are_joined_without_broadcasts(spark, monkeypatch, capsys):
    """The staged tables are small as files here, as they can be for many documents whose rows compress well."""
    stage = simhash.stage

    def explained(df, name):
        df.explain()
        return stage(df, name)

    monkeypatch.setattr(simhash, "stage", explained)
    monkeypatch.setattr(graph, "stage", explained)
    monkeypatch.setattr(graph, "BROADCAST_EDGES", 0)
    line = " ".join(f"word{i}" for i in range(400))
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.concat(F.lit(line + " end"), F.col("id") % 20).alias("text"))
    found = simhash.near_duplicates(docs)
    found.explain()
    plans = capsys.readouterr().out
    # Labels are joined to fingerprints by ``rep``, in the way that suits their size as a join returns it, not as a file.
    assert plans.count("SortMergeJoin") >= 6 and set(re.findall(r"Broadcast\w*Join \[(\w+)#", plans)) <= {"rep"}
    assert 1 < found.select("bits").distinct().count() > found.select("component_id").distinct().count()


def test_near_duplicates(docs, texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    bits = [simhash.simhash(t.encode() if t else None) for t in texts]
    assert [found[i].component_id for i in range(len(texts))] == linked(bits)
    kept = simhash.drop_near_duplicates(docs.union(docs.limit(3)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(linked(bits))) and kept.columns == docs.columns


def test_simhash_ignores_case_and_spacing():
    assert simhash.simhash(b"A b  C\nd") == simhash.simhash(b"a B c D") != simhash.simhash(b"a b c")
    assert simhash.simhash(b"") == simhash.simhash(None) == 0


def test_token_counts(docs, texts, spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r.n for r in docs.select("doc_id", tokens.token_counter(spark, path)("text").alias("n")).collect()}
    assert [got[i] for i in range(len(texts))] == [len(model.encode(t or "")) for t in texts]


def test_splitting_long_texts_keeps_counts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        proto = f.read()
    rng = random.Random(4)
    text = "".join(rng.choice(["word", " ", "  ", "▁", "é", "\n", "x", " a"]) for _ in range(3000))
    parts = tokens.split_long(text, 50)
    assert len(parts) > 20 and sum(tokens.count_tokens(parts, proto, False)) == tokens.count_tokens([text], proto, False)[0]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(bpe.ranks_file(), "rb") as f:
        return f.read()


def test_encoding_long_texts_in_chunks(spark, ranks):
    rng = random.Random(5)
    mixed = "".join(rng.choice(["word", " ", "  ", "'s", "é", "\n", "12", "!?", " a", "漢字", "\t"]) for _ in range(4000))
    chinese = "".join(rng.choice("天地玄黃宇宙洪荒日月盈昃辰宿列張。，") for _ in range(3000))
    quotes = "".join(rng.choice(["'s", "'t", "'ll", "'", "s", "l", " "]) for _ in range(3000))
    texts = [mixed, mixed, chinese, quotes, "x" * 1000, " " * 1000 + "end", mixed[:300] + "y" * 900 + mixed, mixed[:240], mixed[:241],
             mixed[:401], "short", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in bpe.encoded(docs.union(docs.limit(1)), bpe.ranks_file(), 200, 40).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == bpe._encoding(ranks).encode_ordinary(text or "")
        assert bytes(rows[i].decoded).decode() == (text or "")
    assert bpe.encoded(docs.union(docs), bpe.ranks_file(), 200, 40).count() == 2 * len(texts)


def test_most_chunks_are_encoded_on_their_own():
    rng = random.Random(6)
    for letters in ("abcdefg   .", "天地玄黃宇宙洪荒日月盈昃。，"):
        parts = bpe.chunks_of("".join(rng.choice(letters) for _ in range(20_000)), 500, 60)
        closed = [bpe.own_piece(part, i == 0, i == len(parts) - 1, 500, 60)[1] for i, part in enumerate(parts)]
        assert sum(closed) > 0.9 * len(parts)


def test_encoding_round_trip(docs, texts, ranks):
    rows = {r.doc_id: r for r in bpe.encoded(docs, bpe.ranks_file()).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == bpe._encoding(ranks).encode_ordinary(text or "")
        assert bytes(rows[i].decoded).decode() == (text or "")


def passes_luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plainly_found(text: str) -> list[tuple[int, int, int]]:
    """Personal data by one straightforward pattern per kind."""
    digits = lambda value: re.sub("[^0-9]", "", value)
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
        (r"[0-9]([ -]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and passes_luhn(digits(v))),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    ]
    return sorted((m.start(), i, m.end()) for i, (pattern, valid) in enumerate(kinds)
                  for m in re.finditer(pattern, text) if valid(m.group()))


def test_plain_personal_data():
    # Made-up personal data, then random strings of the characters it is made of.
    rng = random.Random(6)
    texts = ["mail me at a.b-c@x-1.example.org, or @nobody", "hosts 10.0.0.256 and 010.1.2.3.4", "ring +49 (30) 1234-5678.",
             "card 4111 1111-1111 1111 not 4111 1111 1111 1112", ""]
    texts += ["".join(rng.choices("0123456789.+-@() ab", [3] * 10 + [6, 1, 1, 2, 1, 1, 2, 1, 1], k=120)) for _ in range(4000)]
    assert sum(len(plainly_found(t)) for t in texts) > 1000
    for text in texts:
        assert pii.plain_spans(text) == plainly_found(text), text
    assert pii.plain_spans("1" * 50_000 + "@" * 2000) == []


def test_trained_model_on_new_examples(spark):
    model = pii.train(spark)
    fresh = pii.generated_examples(1400, seed=99)
    chosen = [(label, model.score(x) >= model.thresholds[int(x[0])]) for x, label in fresh]
    right = sum(1 for label, hit in chosen if hit and label)
    assert right / sum(hit for _, hit in chosen) > 0.95 and right / sum(label for label, _ in chosen) > 0.8
    assert pii.redact('the token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" of a@b.example', model) == 'the token = "[SECRET]" of [EMAIL]'
    assert pii.redact(None, model) is None


def test_national_phone_numbers(spark):
    # Made-up numbers.
    model = pii.train(spark)
    for text in ("call 07700900123", "tel 555 1234567", "phone (555)123-4567", "call 555-123-4567"):
        assert pii.redact(f"please {text} today", model) == f"please {text.split()[0]} [PHONE] today"
    assert pii.redact("the order 07700900123 of today", model) == "the order 07700900123 of today"


def test_long_secrets(spark):
    # Made-up tokens.
    rng, model = random.Random(9), pii.train(spark)
    mixed = lambda n: "".join(rng.choices(pii.BASE64, k=n))
    for token in (mixed(201), mixed(5000), "abcdefgh" * 6 + mixed(60), f"{mixed(36)}.{mixed(300)}.{mixed(43)}"):
        assert pii.redact(f'the token = "{token}" here', model) == 'the token = "[SECRET]" here'
    assert not list(pii.candidates("x" * 1_000_000 + " " + "a." * 100_000))


def test_secrets_around_a_card_number(spark):
    # A made-up key that holds 16 digits in a row which pass the check of card numbers.
    text = 'the token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9ab4111111111111111cdef0a1b2c3d4e" here'
    assert [pii.KINDS[kind] for _, kind, _ in pii.plain_spans(text)] == ["card"]
    assert pii.redact(text, pii.train(spark)) == 'the token = "[SECRET]" here'


def test_redaction_keeps_columns(docs):
    clean = pii.redact_documents(docs.withColumn("n_chars", F.lit(-1)))
    assert clean.columns == [*docs.columns, "n_chars"]
    assert {r.n_chars for r in clean.filter("text IS NOT NULL").select(F.expr("n_chars - length(text)").alias("n_chars")).collect()} == {0}
