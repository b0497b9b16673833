"""Corpus operations against brute force, on small texts made up for the tests."""

import hashlib
import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from feedpulse.llm import (byte_cnn, mixing, personal_data, pieces, pitman_yor, quality_rules, repeated_passages, secret_scan,
                           simhash, sketches)

PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from old trees near a calm river".split()


def prose(seed: int, words: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(PROSE[k] + str(k * seed % 7).translate(str.maketrans("0123456", "abcdefg")) for k in draw.integers(0, len(PROSE), words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, NULLs, empty and long texts, a repeated row, and columns whose names the operations use themselves."""
    texts = [prose(k, 60 + 10 * k) for k in range(12)]
    texts += [texts[3], texts[3].replace("fox", "cat", 1), None, "", "  \n ", prose(99, 9000), "éé ▁ 日本", "word " * 400]
    rows = [(i, text, [None, "b", "a", "c"][i % 4]) for i, text in enumerate(texts)]
    rows += [rows[5], (None, texts[2], "a")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for name in ("size", "fingerprint", "rate", "votes", "row", "base", "text_key", "component_id"):
        frame = frame.withColumn(name, F.lit("clash"))
    return frame


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_simhash_links_equal_brute_force(docs):
    found = simhash.near_duplicates(docs).filter("doc_id IS NOT NULL").toPandas()
    values = np.array([int(v, 16) for v in found["fingerprint"]], np.uint64)
    groups = simhash.Groups(len(values))
    groups.join(*np.nonzero(simhash.distance(values[:, None], values[None]) <= 3))
    expected = found.groupby(groups.label)["doc_id"].transform("min")
    assert (found["component_id"] == expected).all()
    assert found.set_index("doc_id").loc[14, "fingerprint"] == "0" * 16


@pytest.mark.parametrize("spread", [62, 8])
def test_vantage_shards_lose_no_link(spark, spread):
    """Random fingerprints, then ones so dense that shards must be dealt out in blocks."""
    draw = np.random.default_rng(spread)
    centres = draw.integers(0, 1 << 62, 40)
    values = np.unique([int(c) ^ int(sum(1 << int(b) for b in set(draw.integers(0, spread, 4)))) for c in centres for _ in range(40)])
    frame = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    groups = simhash.Groups(len(values))
    groups.join(*np.nonzero(simhash.distance(values[:, None].astype(np.uint64), values[None].astype(np.uint64)) <= 3))
    roots = {r["member"]: r["root"] for r in simhash.components(simhash.forest(frame, 3, shard_rows=100)).collect()}
    place = {int(v): k for k, v in enumerate(values)}
    found = [place[roots.get(int(v), int(v))] for v in values]
    assert len(set(zip(found, groups.label.tolist()))) == len(set(found)) == len(set(groups.label.tolist()))


def test_near_duplicate_filter_keeps_one_and_all_columns(docs):
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    components = simhash.near_duplicates(docs).filter("doc_id IS NOT NULL").select("component_id").distinct().count()
    assert kept.filter("doc_id IS NOT NULL").count() == components


def test_unrelated_texts_with_one_id_both_stay(spark):
    rows = [(1, prose(1, 90)), (1, prose(2, 90)), (1, prose(2, 90)), (2, prose(2, 90)), (3, prose(3, 90))]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted({rows[0], rows[1], rows[4]})


def test_personal_data_formats_and_context(spark):
    """All addresses and numbers here are made up."""
    known = [f"{w} please ring desk at +1 (415) 555-{n} today" for w, n in zip(PROSE, range(1000, 1012))]
    rows = known + ["so please ring desk at 555-73321 today", "a@b.co, x..y@c-d.e.f 10.0.0.256 10.0.0.25; 4111 1111 1111 1111; 4111111111111112", None, ""]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(frame).collect()}
    assert found[0]["spans"] == f"phone:{known[0].index('+')}:{known[0].index(' today')}"
    assert found[12]["n_phone"] == 0 and found[12]["spans"] == "phone:23:32"
    assert [found[13][f"n_{k}"] for k in personal_data.KINDS] == [2, 1, 1, 0]
    assert found[14]["spans"] == found[15]["spans"] == ""
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(frame).collect()}
    assert clean[12] == "so please ring desk at <phone> today" and clean[14] is None
    assert clean[13].startswith("<email>, <email> 10.0.0.256 <ip>; <card>; ")


def test_numbers_written_in_groups_are_found_by_context(spark):
    """All numbers here are made up."""
    known = [f"{w} please ring desk at +1 (415) 555-{n} today" for w, n in zip(PROSE, range(1000, 1012))]
    numbers = ["020 7946 0958", "(415) 555 1234", "(415) 555-1234", "0123.456.789", "415 - 555 - 1234", "555-73321"]
    rows = known + [f"so please ring desk at {n}{end}" for n in numbers for end in (" today", ", 5th floor", " 5th floor", ".")]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(frame).collect()}
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(frame).collect()}
    for k, text in enumerate(rows[12:], 12):
        number = numbers[(k - 12) // 4]
        assert (found[k], clean[k]) == (f"phone:23:{23 + len(number)}", text.replace(number, "<phone>"))


def test_secrets_follow_names_through_variables():
    """The keys are made up."""
    text = 'x = "qR7+tz/98Lm21kPw"\ny = x\nauth_key = y\ncolour = "qR7+tz/98Lm21kPv"\npassword: abc\nAPI_KEY="abcdef1"'
    spans = [(secret_scan.KINDS[kind], text[start:end]) for start, kind, end in secret_scan.secret_spans(text)]
    assert spans == [("literal", "qR7+tz/98Lm21kPw"), ("assign", 'API_KEY="abcdef1')]
    assert secret_scan.secret_spans("") == []


@pytest.mark.parametrize("text", [
    'x = "{}"\nClient(api_key=x)', 'apiKey := "{}"', "'api_key' => '{}'", 'encryption_key = "{}"', "STRIPE_KEY={}", 'x = "{}"\nencryptionKey = x'])
def test_random_literals_under_key_names_are_secrets(text):
    """The keys and passwords are made up."""
    key = "qR7xtz498Lm21kPwXc5vB3nM0aSdF6gHjK4lQ8eY"
    for value, pattern in ((key, text), ("hunter2", "'password' => '{}'"), ("hunter2", 'x = "{}"\npassword := x')):
        whole = pattern.format(value)
        assert [whole[start:end] for start, _, end in secret_scan.secret_spans(whole)] == [value]
    assert secret_scan.secret_spans(f'colour = "{key}"\nsort_key = "last_name"') == []


def test_all_fragments_of_a_joined_secret_are_found():
    """The key is made up; joining a variable to itself again and again must not take long."""
    key = "qR7xtz498Lm21kPwXc5v" * 10
    text = "x = " + " + ".join(f'"{c}"' for c in key) + "\n" + "x = x + x\n" * 2000 + "auth_key = x"
    assert "".join(text[start:end] for start, _, end in secret_scan.secret_spans(text)) == key
    text = 'x = "q"\n' + 'x = x + "R7"\n' * 5000 + "auth_key = x"
    assert len(secret_scan.secret_spans(text)) == 5001


def test_byte_network_learns_junk_it_has_not_seen(spark):
    good, bad = [prose(k, 80) for k in range(150)], [prose(k, 80).upper().replace(" ", "!! ") for k in range(150, 300)]
    rows = [(i, text) for i, text in enumerate(good + bad)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    scored = {r["doc_id"]: r for r in byte_cnn.score_documents(docs, labels).collect()}
    held = [r for r in scored.values() if r["held_out"] and r["doc_id"] < 300]
    assert held and np.mean([r["predicted"] == (r["doc_id"] < 150) for r in held]) > 0.95
    assert 0 <= scored[900]["score"] == scored[901]["score"] <= 1


def assert_repeats_equal_brute_force(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r for r in repeated_passages.summarize_repeats(frame).collect()}
    raw = [(text or "").encode() for text in texts]
    times = Counter(text[i: i + 400] for text in raw for i in range(len(text) - 399))
    for doc_id, text in enumerate(raw):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if times[text[i: i + 400]] > 1:
                gone[i: i + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (found[doc_id]["n_removed"], found[doc_id]["kept_sha256"]) == (gone.sum(), hashlib.sha256(kept).hexdigest())


def test_repeated_passages_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = "".join(draw.choice(list("abcdefgh "), 2500))
    texts = []
    for _ in range(60):
        start, cut = int(draw.integers(0, 1500)), int(draw.integers(0, 300))
        part = base[start: start + int(draw.integers(350, 1000))]
        texts.append("".join(draw.choice(list("klmnop"), 40)) + part[:cut] + "X" * int(draw.integers(0, 2)) + part[cut:])
    texts += ["ab " * n for n in (133, 134, 140, 300)] + ["x" * 400, "x" * 401, None, "", base[:400], base[:400]]
    assert_repeats_equal_brute_force(spark, texts)


def test_passages_repeated_within_a_text_are_removed_whole(spark):
    """Blocks of random letters, repeated up to somewhere in the fourth copy, where neighbouring keys lie a multiple of a cell apart."""
    texts = []
    for seed, size, cut in ((202, 288, 105), (245, 338, 139), (336, 224, 115)):
        texts.append(("".join(np.random.default_rng(seed).choice(list("abcdefgh "), size)) * 4)[:-cut])
    assert_repeats_equal_brute_force(spark, texts)


def test_mix_meets_targets(docs):
    shares = mixing.document_shares(docs).toPandas()
    assert len(shares) == docs.count()
    by_source = shares.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert by_source["target"].sum() == pytest.approx(1.5 * shares["size"].sum())
    assert (shares["taken"] <= 2 * shares["size"]).all() and (by_source["target"] <= 2 * by_source.index).all()
    assert shares.equals(mixing.document_shares(docs).toPandas())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == shares["copies"].sum()


def test_piece_encoding_equals_the_library_across_chunks(docs):
    library, texts = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model()), texts_of(docs)
    rows = pieces.encode_documents(docs, giant_chars=300, chunk_chars=64).collect()
    assert len(rows) == docs.count() and all(r["restored"] for r in rows)
    assert all(list(r["token_ids"]) == library.encode(texts[r["doc_id"]]) for r in rows if pieces.SPACE not in texts[r["doc_id"]])


def test_rules_tell_junk_from_prose(spark):
    """The junk is made up: capitals, symbols and one repeated word."""
    texts = [prose(k, 120) for k in range(60)] + [prose(k, 120).upper().replace(" ", "!! ") for k in range(8)]
    texts += [prose(k, 120).replace(" ", "*** ") for k in range(8)] + ["word " * 90, None, ""]
    judged = {r["doc_id"]: r for r in quality_rules.judge_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [judged[i]["kept"] for i in range(len(texts))] == [True] * 60 + [False] * 19
    assert judged[76]["n_repeat_words"] == 90 and judged[77]["n_words"] == 0


def test_repeated_window_words_and_lines():
    n, chars, symbols, lines, repeats, _ = quality_rules.measure("a b c d\na b c é\n\nx#\nx#".encode())
    assert (n, chars, symbols, lines, repeats) == (10, 12, 2, 1, 6)


def test_sketches_estimate_and_merge(docs, spark):
    rows = {r["doc_id"]: r for r in sketches.compare_edited(docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()}
    texts = texts_of(docs.filter("doc_id IS NOT NULL"))
    assert rows[3]["fingerprint"] == rows[12]["fingerprint"] and rows[14]["fingerprint"] == ""
    order = sorted(texts, reverse=True)
    for doc_id, after in zip(order, order[1:] + order[:1]):
        text, third = texts[doc_id], len(texts[doc_id]) // 3
        edited = text[: len(text) - third] + texts[after][:third]
        assert rows[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    words = texts[17].split()
    parts = spark.createDataFrame([(1, " ".join(words[:5000])), (1, " ".join(words[4996:])), (2, texts[17])], "k int, text string")
    merged = sketches.merge_sketches(sketches.add_sketch(parts, "text", "s"), "k", "s").collect()
    assert merged[0]["s"] == merged[1]["s"]


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    rows = [(k, " ".join(PROSE[(k + i) % len(PROSE)] for i in range(80))) for k in range(100)] + [(200, None), (201, "unseen words only")]
    scored = pitman_yor.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), coded=10, tabled=5).toPandas()
    held = scored[scored["held_out"] & (scored["doc_id"] < 100)]
    assert len(held) and held["score"].sum() > held["base_score"].sum()
    assert scored.set_index("doc_id").loc[200, "n_tokens"] == 1


@pytest.mark.parametrize("coded, tabled", [(5, 2), (300, 20), (5000, 5000)])
def test_words_after_rare_words_are_scored_by_their_context(spark, coded, tabled):
    """Each of 600 equally rare words is always followed by the same one, so the word before tells nearly all."""
    words = [f"w{k}" for k in range(600)]
    rows = [(k, " ".join(words[(k * 37 + i) % 600] for i in range(200))) for k in range(150)]
    scored = pitman_yor.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), coded=coded, tabled=tabled).toPandas()
    held = scored[scored["held_out"]]
    count = Counter(word for k, text in rows if k not in set(held["doc_id"]) for word in [*text.split(), ""])
    total, n = sum(count.values()), len(count)
    for r in held.itertuples():
        expected = sum(np.log10((count[w] + 0.5) / (total + 0.5 * (n + 1))) for w in [*rows[r.doc_id][1].split(), ""])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (201, 201, total) and r.base_score == pytest.approx(expected)
    assert held["score"].sum() > 0.2 * held["base_score"].sum()


def test_frequent_words_are_counted_whole(spark):
    """Of 600 equally rare words, five are chosen; one more occurrence decides."""
    rows = [(" ".join(f"w{k}" for k in range(600)) + " w77", True)]
    docs = spark.createDataFrame(rows, "text string, learned boolean").select("learned", F.col("text").cast("binary").alias("raw"))
    found = pitman_yor.frequent_words(docs, 5)
    assert len(found) == 5 and found[0] == pitman_yor.word_hashes([b"w77"])[0]


def test_most_frequent_words_among_many_equals(spark):
    """Thousands of words occur once, a hundred twice and one often."""
    text = " ".join([*(f"w{k}" for k in range(6000)), *(f"w{k}" for k in range(100))] + ["often"] * 3000)
    docs = spark.createDataFrame([(text, True)], "text string, learned boolean").select("learned", F.col("text").cast("binary").alias("raw"))
    hashes = {f"w{k}": int(h) for k, h in enumerate(pitman_yor.word_hashes([f"w{k}".encode() for k in range(6000)]).view(np.int64))}
    ranked = [int(pitman_yor.word_hashes([b"often"]).view(np.int64)[0])] + sorted(hashes[f"w{k}"] for k in range(100)) + sorted(
        hashes[f"w{k}"] for k in range(100, 6000))
    for most in (1, 60, 150, 5000, 9000):
        assert pitman_yor.frequent_words(docs, most).view(np.int64).tolist() == ranked[:most]


def test_workers_do_not_need_the_package(tmp_path):
    """The session's own process finds the package; its Python workers, started elsewhere, do not."""
    root = str(Path(pieces.__file__).parents[2])
    script = tmp_path / "job.py"
    script.write_text(f"""
import sys
sys.path.insert(0, {root!r})
from feedpulse.session import build_session
from feedpulse.llm import pieces, pitman_yor
spark = build_session(master="local[2]", shuffle_partitions=2, extra={{"spark.checkpoint.dir": {str(tmp_path / "shared")!r}}})
docs = spark.createDataFrame([(k, "one two three " * (k + 1)) for k in range(12)], "doc_id long, text string")
def importable(batches):
    import importlib.util
    for batch in batches:
        yield batch.assign(found=importlib.util.find_spec("feedpulse") is not None)[["found"]]
assert not docs.mapInPandas(importable, "found boolean").where("found").count()
assert pitman_yor.score_documents(docs).count() == 12
assert pieces.encode_documents(docs, giant_chars=60, chunk_chars=30).where("restored").count() == 12
""")
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [simhash.near_duplicates(none), personal_data.find_personal_data(none), secret_scan.find_secrets(none), byte_cnn.score_documents(none, labels),
               repeated_passages.summarize_repeats(none), mixing.document_shares(none), pieces.encode_documents(none), quality_rules.judge_documents(none),
               sketches.compare_edited(none), pitman_yor.score_documents(none)]
    assert [r.count() for r in results] == [0] * 10


def test_texts_full_of_personal_data_are_searched_whole(spark):
    """The addresses are made up. Positions go on across blocks of matches, characters of two units count once, and overlaps become one."""
    many = " ".join(f"é𝄞 u{k}@x.co" for k in range(1500))
    both = "call +177.100.20.30 now"
    frame = spark.createDataFrame([(1, many), (2, both)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(frame).collect()}
    spans = [f"email:{many.index(f'u{k}@')}:{many.index(f'u{k}@') + len(f'u{k}@x.co')}" for k in range(1500)]
    assert found[1]["n_email"] == 1500 and found[1]["spans"] == ",".join(spans)
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(frame).collect()}
    assert clean == {1: " ".join(["é𝄞 <email>"] * 1500), 2: "call <phone> now"}
