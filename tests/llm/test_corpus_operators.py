"""Corpus operators against brute force, round trips and small hand-made rows.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import io
import random
import re
import struct
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sightline.llm import (
    bpe, components, decontaminate, line_dedup, near_dup, pii, quality, sharding, token_counts,
    url_filter, warc)

ODD_TEXTS = [None, "", " ", "one", "a\n\nb\n", "é中🙂 x\x00y", "same same " * 400]


@pytest.fixture()
def documents(spark):
    """Builds a documents table with an own column named like a result column."""
    def build(rows):
        return spark.createDataFrame([(i, t, "mine") for i, t in rows],
                                     "doc_id long, text string, kept string")
    return build


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_quality_counts_and_verdicts(spark, documents):
    rng = random.Random(1)
    texts = [words(rng, 80) for _ in range(30)] + ["$$$ &&& " * 60, words(rng, 40)] + ODD_TEXTS
    texts.append("the cat sat on the mat the cat sat\n" * 2 + words(rng, 60))
    docs = documents(enumerate(texts))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)] + [(30, 0, 0)],
                                   "doc_id long, quality int, toxic int")
    rows = {r["doc_id"]: r for r in quality.scored(
        docs, quality.ngram_weights(docs, labels)).select("row.doc_id", "*").collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = list(zip(w, w[1:], w[2:]))
        often = Counter(triples)
        covered = {k for at, t in enumerate(triples) if often[t] > 1 for k in (at, at + 1, at + 2)}
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"]) == (len(w), len(covered))
    assert all(rows[i]["kept"] for i in range(30)) and not rows[30]["kept"]
    assert quality.keep_good(docs, labels).columns == ["doc_id", "text", "kept"]
    assert quality.keep_good(docs.limit(0), labels.limit(0)).count() == 0


def test_rare_telling_words_count_in_a_large_vocabulary(spark, documents):
    # Texts and labels are made up: random words, the last documents from a small list of their own.
    rng = random.Random(2)
    common, telling = (words(rng, n, letters).split() for n, letters in (
        (40_000, "abcdefghijklmnop"), (200, "qrstuvwxyz")))
    texts = [" ".join(rng.choices(common, k=200)) for _ in range(2000)]
    texts += [" ".join(rng.choices(telling, k=200)) for _ in range(2)]
    labels = spark.createDataFrame([(i, int(i < 2000), 0) for i in range(len(texts))],
                                   "doc_id long, quality int, toxic int")
    good = quality.keep_good(documents(enumerate(texts)), labels)
    assert {r["doc_id"] for r in good.select("doc_id").collect()} == set(range(2000))


def test_good_documents_with_rare_words_pass_in_a_small_corpus(spark, documents):
    # Made-up texts: every document has words of its own beside common ones; the last are junk.
    rng = random.Random(3)
    common = words(rng, 60).split()
    texts = [" ".join(rng.choices(common, k=100)) + " " + words(rng, 60, "mnopqrstuv") for _ in range(200)]
    texts += ["$$$ &&& ### %%% " + " ".join(rng.choices(["xx|", "yy|", "zz|"], k=90)) for _ in range(20)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    good = quality.keep_good(documents(enumerate(texts)), labels)
    assert {r["doc_id"] for r in good.select("doc_id").collect()} == set(range(200))


def test_unlabelled_toxic_documents_go(spark, documents):
    # Made-up texts: the toxic ones differ from the others by three words of a short list.
    rng = random.Random(4)
    common, insults = words(rng, 300).split(), words(rng, 8, "wxyz").split()
    texts = [" ".join(rng.sample(rng.choices(common, k=150) + (
        rng.sample(insults, 3) if i % 5 == 0 else []), k=150 + 3 * (i % 5 == 0))) for i in range(1000)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(500)],
                                   "doc_id long, quality int, toxic int")
    good = quality.keep_good(documents(enumerate(texts)), labels)
    assert {r["doc_id"] for r in good.select("doc_id").collect()} == {i for i in range(1000) if i % 5}


def test_every_trusted_document_counts(spark):
    labels = spark.range(60_000).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    assert quality.trusted_ids(labels).count() == 60_000


def test_encoding_equals_the_library():
    from tokenizers import Tokenizer

    path = bpe.vocabulary_path()
    encoder, library = bpe.Encoder(path), Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = [t or "" for t in ODD_TEXTS] + ["the" * 900, "<|endoftext|>A<|startoftext|>", "ΑΣ It's"]
    texts += ["".join(rng.choice("aAbÉ'sS1２<|>_ \t\nΣ中🙂") for _ in range(30)) for _ in range(300)]
    shown = bpe.Decoder(encoder, spelled=True)
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = encoder.encode(text)
        assert packed == struct.pack(f"<{len(ids)}I", *ids)
        assert "".join(shown.chunks(packed, 3)) == library.decode(ids, skip_special_tokens=False)


def test_streamed_tokens_do_not_depend_on_the_buffer():
    encoder = bpe.Encoder(bpe.vocabulary_path())
    rng = random.Random(3)
    for _ in range(20):
        piece = "".join(rng.choice("theanigr") for _ in range(1500))
        whole = encoder.merged([*piece[:-1], piece[-1] + bpe.END_OF_WORD])
        assert list(encoder.tokens(piece.encode())) == whole


def test_decoded_text_keeps_the_words(documents):
    row = bpe.encoded(documents([(1, "Über  naïve\ncafés"), (2, None)]), bpe.vocabulary_path())
    assert {r["doc_id"]: r["text"].strip() for r in row.collect()} == {1: "über naïve cafés", 2: ""}


def test_token_counts_equal_the_library():
    import sentencepiece

    path = bpe.vocabulary_path(token_counts.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(4)
    texts = [t or "" for t in ODD_TEXTS] + ["  a  b ", "▁a▁ b", "<s> x</s>"]
    texts += ["".join(rng.choice("ab  \n\x00é▁1") for _ in range(25)) for _ in range(300)]
    assert token_counts.block_counts(texts, path).tolist() == [len(library.encode(t)) for t in texts]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r["id"]: r["component"] for r in components.components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def jaccard_components(texts, width, percent):
    sets = {}
    for i, text in texts:
        w = (text or "").encode().lower().split()
        n = max(1, len(w) - width + 1) if w else 0
        sets[i] = {tuple(w[k:k + width]) for k in range(n)}
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(documents, width):
    rng = random.Random(width)
    texts = [words(rng, rng.choice([3, 12, 60, 200])) for _ in range(30)]
    for _ in range(90):
        copy = rng.choice(texts).split(" ")
        for _ in range(rng.randint(0, 1 + len(copy) // 40)):
            copy[rng.randrange(len(copy))] = words(rng, 1)
        texts.append(" ".join(copy))
    rows = list(enumerate(texts + ODD_TEXTS))
    got = near_dup.near_duplicates(documents(rows), width).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == jaccard_components(rows, width, 80)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_a_block_of_alike_documents_needs_no_link_per_pair():
    shared = np.arange(100, dtype=np.uint64)
    sets = [np.append(shared, np.uint64(1000 + i)).tobytes() for i in range(40)]
    block = pd.DataFrame({"id": range(40), "component": range(40), "open": True, "shingles": sets})
    links = near_dup.block_links(block, 80)
    assert len(links) == 39
    assert set(links["a"]) | set(links["b"]) == set(range(40))


def test_documents_unlike_their_bucket_centre_are_compared_without_a_row_per_pair(spark, documents):
    rng = random.Random(5)
    text = words(rng, 60)
    docs = documents([(0, words(rng, 60)), *((i, f"{text} {words(rng, 2)}") for i in range(1, 41))])
    members = spark.createDataFrame([(7, i, 0) for i in range(1, 41)], "key long, id long, centre long")
    checked = spark.createDataFrame([], "a long, b long, alike boolean, related boolean")
    grouped = spark.createDataFrame([], "id long, component long")
    links = near_dup.stranger_links(docs, members, checked, grouped, 2, 80)
    assert links.count() == 39
    assert {r["component"] for r in components.components(links).collect()} == {1}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_similar_lines_equal_brute_force(spark, edits):
    rng = random.Random(edits)
    lines = sorted({"".join(rng.choice("ab é") for _ in range(rng.randint(1, 9))) for _ in range(120)})
    table = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {tuple(sorted((r["a"], r["b"]))) for r in line_dedup.similar_lines(table, edits).collect()}
    assert got == {(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines))
                   if edit_distance(lines[i], lines[j]) <= edits}


def test_variants_of_one_template_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK_CHARS", 1000)
    rng = random.Random(3)
    start = words(rng, 12)
    lines = sorted({f"{start} {rng.randint(100, 99999)} {words(rng, 1, 'ab')}" for _ in range(60)})
    pairs, made = [], line_dedup.stored

    def noted(df, purpose):
        table = made(df, purpose)
        if purpose == "line-pairs":
            pairs.append(table.count())
        return table
    monkeypatch.setattr(line_dedup, "stored", noted)
    table = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {tuple(sorted((r["a"], r["b"]))) for r in line_dedup.similar_lines(table).collect()}
    assert got == {(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines))
                   if edit_distance(lines[i], lines[j]) <= 2}
    assert pairs[0] < 10 * len(lines)


def test_repeated_lines_go_but_the_first_stays(documents):
    line = "a notice that many pages carry at their very end, word for word"
    docs = documents([(1, f"first\n{line}"), (2, f"{line[:-1]}\nown text"), (3, line), (4, None),
                      (5, "short\nshort")])
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs)
           .select("row.doc_id", "text").collect()}
    assert got == {1: f"first\n{line}", 2: "own text", 3: "", 4: None, 5: "short\nshort"}


def test_blank_lines_with_carriage_returns_stay(documents):
    docs = documents([(1, "one\r\n\r\ntwo\r\n\r\n"), (2, "three\r\n\r\ntwo\r\n\t\r\nfour")])
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs)
           .select("row.doc_id", "text").collect()}
    assert got == {1: "one\r\n\r\ntwo\r\n\r\n", 2: "three\r\n\r\n\t\r\nfour"}


def test_short_lines_of_earlier_documents_go(documents):
    docs = documents([(1, "All rights reserved.\n\nfirst"), (2, "second\n\nAll rights reserved."),
                      (3, "All rights reserved!\nthird")])
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs)
           .select("row.doc_id", "text").collect()}
    assert got == {1: "All rights reserved.\n\nfirst", 2: "second\n",
                   3: "All rights reserved!\nthird"}


def test_rebalancing_moves_few_slots_and_evens_shards():
    load = np.random.default_rng(5).integers(0, 1000, 4096).tolist()
    before = sharding.even_map()
    after = sharding.rebalanced(before, load, sharding.SHARDS)
    held = np.bincount(after, load, sharding.SHARDS)
    assert held.max() - held.min() < 0.001 * held.mean()
    assert sum(a != b for a, b in zip(before, after)) < 400


def test_archives_read_back_and_find_damage():
    pages = [(1, "http://x.example/a", b"<p>" + b"x" * 70_000, None), (2, "u\r\nv", b"", None),
             (3, None, b"<p>" + b"x" * 70_000, 1)]
    data = b"".join(warc.page_record(*p, "2024-01-01T00:00:00Z") for p in pages)
    got = list(warc.read_records(io.BytesIO(data)))
    assert [r["payload"] for r in got] == [pages[0][2], b"", None]
    assert [r["payload_bytes"] for r in got] == [70_003, 0, 70_003]
    assert got[0]["payload_digest"] == got[2]["payload_digest"]
    with pytest.raises(warc.ArchiveError):
        list(warc.read_records(io.BytesIO(data[:-20])))


def test_equal_pages_become_revisits(spark, tmp_path):
    body = "<p>" + "same text " * 200
    pages = spark.createDataFrame([(1, "a", body), (2, "b", body), (3, "c", "s"), (4, "d", "s"),
                                   (5, None, None)], "page_id long, url string, html string")
    archives = warc.write_archives(warc.first_copies(pages), f"{tmp_path}/w")
    got = {r["page_id"]: (r["record_type"], r["refers_to"], r["html"])
           for r in warc.read_archives(archives, f"{tmp_path}/w").collect()}
    assert got[1] == ("revisit", 2, None) and got[2] == ("response", None, body)
    assert got[3][0] == got[4][0] == "response" and got[5] == ("response", None, "")


def test_url_rules_and_held_out_accuracy(spark):
    rng = random.Random(6)
    urls = [(i, f"https://{words(rng, 1)}.{'good' if i % 2 else 'spam'}-site.net/{i}") for i in range(400)]
    parts = spark.createDataFrame(urls, "page_id long, url string")
    host, path = url_filter.host_and_path(F.col("url"))
    table = parts.select("page_id", host.alias("host"), path.alias("path"),
                         (F.col("page_id") % 2 == 0).alias("blocked"))
    model = url_filter.train(table.filter("page_id < 200"))
    tested = url_filter.judged(parts.filter("page_id >= 200"), model=model).collect()
    assert np.mean([(r["verdict"] == "block") == (r["page_id"] % 2 == 0) for r in tested]) > 0.95
    few = spark.createDataFrame(
        [(1, "http://A.Example.ORG/es/1?q"), (2, "http://a.example.org/en/12"), (3, "x"), (4, None),
         (5, "http://b.com/fr/")], "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"])
           for r in url_filter.judged(few, model=model).collect()}
    assert got[1] == ("a.example.org", "example.org/es/", "block")
    assert got[2][1:] == ("example.org/en/1", "block") and got[5][1:] == ("com/fr/", "allow")
    assert got[3][:2] == got[4][:2] == ("", None)


def test_questions_with_new_values_are_found(spark, documents):
    asked = "Tom has 3 apples and gives 2 to his friend Anna before lunch today, how many are left?"
    items = spark.createDataFrame([(1, asked), (2, None)], "item_id long, text string")
    changed = asked.replace("Tom", "Tim").replace("3", "9").replace("2", "4").replace("Anna", "Lena")
    mixed = changed.replace("4", "9")       # two values of the question become one
    docs = documents([(1, f"so. {asked}"), (2, f"so. {changed} end"), (3, mixed), (4, None), (5, "")])
    got = {r["doc_id"]: r["new_values"] for r in decontaminate.contaminated(docs, items).collect()}
    assert got == {1: False, 2: True}


def test_exact_copies_of_number_heavy_and_short_questions_are_found(spark, documents):
    # The questions are made up for this test.
    items = spark.createDataFrame([
        (1, "Compute 12 + 35 * 7"), (2, "Name the largest lake in Africa"),
        (3, "Add 4 8 15 16 23 42 and 99 then 7 11 13 17 19")], "item_id long, text string")
    docs = documents([(1, "as follows: Compute 12 + 35 * 7"), (2, "Compute 12 + 35 * 8"),
                      (3, "he said Name the largest lake in Africa"),
                      (4, "Add 4 8 15 16 23 42 and 99 then 7 11 13 17 19")])
    got = {(r["doc_id"], r["item_id"], r["coverage"], r["new_values"])
           for r in decontaminate.contaminated(docs, items).collect()}
    assert got == {(1, 1, 1.0, False), (3, 2, 1.0, False), (4, 3, 1.0, False)}


def test_personal_data_patterns_and_learned_spans(documents):
    rng = random.Random(7)
    rows = [(i, f"{words(rng, 20)} +1 ({rng.randint(200, 999)}) 555-0{rng.randint(100, 199)} "
                f"{words(rng, 20)} n{i}@mail.example.com {words(rng, 9)}") for i in range(150)]
    model = pii.trained(pii.training_table(documents(rows)))
    text = "please call (417) 555-0120 or 10.0.0.300 or 10.0.0.3 now"
    got = {r["doc_id"]: r for r in pii.personal_data(
        documents([(1, text), (2, None), (3, "a" * 50_000 + "@")]), model).collect()}
    assert (got[1]["n_phone"], got[1]["n_ip"]) == (0, 1)
    assert got[1]["spans"] == f"ip:{text.index('10.0.0.3 ')}:{text.index(' now')},phone:12:26"
    assert got[2]["spans"] == got[3]["spans"] == ""
