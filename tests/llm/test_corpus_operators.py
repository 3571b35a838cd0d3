"""Corpus operators against brute force, round trips and worked examples.  All texts are made up for the tests."""

import datetime
import hashlib
import os
import random

import numpy as np
import pytest

from secondlife.llm import near_dedup, passage_dedup
from secondlife.llm.bpe import Tokenizer, with_decoded_text, with_token_ids
from secondlife.llm.chat_format import conversation_digests, read_back, reply_examples
from secondlife.llm.components import connected_components
from secondlife.llm.decontaminate import contaminated_passages
from secondlife.llm.exact_dedup import duplicate_groups, without_duplicates
from secondlife.llm.language_id import fit_languages, predict_languages
from secondlife.llm.licence_scan import scan_licences
from secondlife.llm.near_dedup import near_duplicate_classes
from secondlife.llm.passage_dedup import without_repeated_passages
from secondlife.llm.toxicity import fit_chain, predict_toxicity
from secondlife.llm.url_filter import judge_captures

DOCS = "doc_id long, text string, _group string, score string"


def prose(seed: int, n: int) -> str:
    luck = random.Random(seed)
    return " ".join("".join(luck.choices("abcdefghijklmnop", k=luck.randint(2, 9))) for _ in range(n))


def docs_of(spark, texts):
    """Documents numbered from 0, with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(n, text, "x", "y") for n, text in enumerate(texts)], DOCS)


ODD = [None, "", " ", "a", prose(1, 60), prose(1, 60), prose(2, 30_000), "é" * 70, "\x00 tab\t"]


def test_exact_duplicates_keep_the_longest_text_then_the_smallest_id(spark):
    found = {r["doc_id"]: r for r in duplicate_groups(docs_of(spark, ["ab c", "a b c", "abc", None, " ", "x"])).collect()}
    assert [found[n]["keep_id"] for n in range(6)] == [1, 1, 1, 4, 4, 5]
    assert [n for n in range(6) if found[n]["kept"]] == [1, 4, 5]
    assert found[0]["group_size"] == 3 and found[0]["text_sha256"] == hashlib.sha256(b"abc").hexdigest()


def test_frequent_and_repeated_rows_keep_one(spark):
    rows = spark.createDataFrame([(n % 50, "same text", "x", "y") for n in range(500)] + [(99, "other", "x", "y")], DOCS)
    assert sorted(r["doc_id"] for r in without_duplicates(rows).collect()) == [0, 99]
    assert duplicate_groups(rows).filter("group_size = 500").count() == 500


def test_near_duplicates_equal_brute_force(spark):
    luck, texts = random.Random(5), list(ODD)
    for base in range(6):
        words = prose(100 + base, 120).split()
        for edits in (0, 1, 2, 5, 9):
            copy = list(words)
            for at in luck.sample(range(120), edits):
                copy[at] = "zz"
            texts.append(" ".join(copy))
    sets = [near_dedup.shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if near_dedup.probability_jaccard(sets[a], sets[b]) >= 0.8:
                    root[a] = root[b] = min(root[a], root[b])
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs_of(spark, texts)).collect()}
    assert found == dict(enumerate(root))


def test_near_duplicates_in_a_family_without_its_original(spark):
    luck, texts, words = random.Random(6), [], prose(300, 200).split()
    places = {tuple(sorted(luck.sample(range(5, 190, 6), 4))) for _ in range(40)}
    for changed in sorted(places):  # similarity is 0.81 if two texts differ from the original in the same four places, else below 0.78
        for _ in range(2):
            texts.append(" ".join(f"new{len(texts)}" if n in changed else word for n, word in enumerate(words)))
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs_of(spark, texts), block_texts=20).collect()}
    assert found == {n: n - n % 2 for n in range(len(texts))}


def brute_force_classes(texts):
    sets, root = [near_dedup.shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if near_dedup.probability_jaccard(sets[a], sets[b]) >= 0.8:
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    return dict(enumerate(root))


def test_near_duplicates_in_a_family_with_repeated_phrases(spark):
    luck, texts, words = random.Random(7), [], (prose(301, 12) + " " + prose(302, 60)).split()
    words = words[:12] * 3 + words[12:] + words[:12]
    for edits in [1, 2, 3, 3, 4, 4] * 12:
        copy = list(words)
        for at in luck.sample(range(len(words)), edits):
            copy[at] = f"new{luck.randint(0, 5)}"
        texts.append(" ".join(copy))
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs_of(spark, texts), block_texts=20).collect()}
    assert found == brute_force_classes(texts) and len(set(found.values())) > 1


def test_highest_similarity_is_never_too_low():
    luck = random.Random(8)
    sets = [near_dedup.shingles(" ".join(luck.choices("abc", k=luck.randint(5, 60)))) for _ in range(40)]
    for left, right in ((sets, sets), (sets[:15], sets[15:])):
        highest = near_dedup.highest_similarity(left, right)
        assert all(highest[n, m] >= near_dedup.probability_jaccard(a, b) - 1e-9 for n, a in enumerate(left) for m, b in enumerate(right) if a is not b)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(tuple(r) for r in connected_components(links).collect())
    assert found == {n: 0 for n in range(41)} | {100: 100, 101: 100}


def test_repeated_passages_equal_brute_force(spark):
    shared = prose(9, 20)
    texts = [*ODD, prose(11, 40) + shared + prose(12, 9), shared, prose(13, 30) + shared[:60] + "#" + shared[61:], "ab" * 60, "ab" * 60]
    texts = [t for t in texts if t is None or len(t) < 10_000]
    found = {r["doc_id"]: r for r in without_repeated_passages(docs_of(spark, texts)).collect()}
    first: dict[bytes, int] = {}
    for doc, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 49):
            if first.setdefault(raw[at:at + 50], doc) < doc:
                gone[at:at + 50] = True
        assert bytes(found[doc]["kept"]) == bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        assert found[doc]["n_removed"] == gone.sum()


def test_each_50_byte_string_is_compared_around_one_anchor():
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefghij klmnop", k=n)) for n in (0, 49, 50, 51, 700, 3000)] + [None, "é" * 10]
    judged = []
    for letters, least, places, own, starts in passage_dedup.anchors(texts):
        for context, text, start in zip(passage_dedup.contexts_of(letters, least, places), own, starts - passage_dedup.BEFORE, strict=True):
            inside = np.flatnonzero(context != passage_dedup.OUTSIDE)
            first, last = inside[0], inside[-1] + 1
            assert context[first:last].tobytes().decode() == texts[text][start + first:start + last]
            judged += [(text, start + at) for at in range(first, last - 49)]
    assert sorted(judged) == [(n, at) for n, text in enumerate(texts[:6]) for at in range(len(text) - 49)]


def test_benchmark_passages_are_found_through_edits(spark):
    item = prose(21, 40)
    edited = item[:30] + "#" + item[31:]
    benchmark = spark.createDataFrame([(7, item, 0), (8, None, 0), (9, "short", 0)], "item_id long, text string, doc_id int")
    texts = [*ODD, prose(22, 50) + " " + item.upper() + " " + prose(23, 50), edited, prose(24, 500)]
    for block in (8_000_000, 50):
        found = contaminated_passages(docs_of(spark, texts), benchmark, block).collect()
        assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(len(ODD), 7), (len(ODD) + 1, 7)]


def test_languages_on_held_out_texts(spark):
    def text(lang, seed, n=60):
        luck = random.Random(seed)
        return " ".join("".join(luck.choices(["tion", "the", "ing", "er"] if lang == "x" else ["keit", "sch", "ung", "zu"], k=3)) for _ in range(n))
    rows = [(n, text("xy"[n % 2], n), "xy"[n % 2]) for n in range(60)] + [(90, None, "x"), (91, "123", "y"), (92, "abc", None)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = predict_languages(docs_of(spark, [text("x", 500), text("y", 501), None, "12 !", ""]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["x", "y", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found) and [r["rejected"] for r in found] == [False, False, True, True, True]


def test_a_language_that_was_not_learnt_is_rejected(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.filter("lang <> 'es' and doc_id % 2 = 0"))
    found = predict_languages(docs.filter("doc_id % 2 = 1 and length(text) > 300"), model).select("lang", "lang_pred", "rejected").collect()
    unknown, known = [r for r in found if r["lang"] == "es"], [r for r in found if r["lang"] not in ("es", None)]
    assert len(unknown) > 10 and sum(r["rejected"] for r in unknown) >= 0.95 * len(unknown)
    assert not any(r["rejected"] for r in known) and sum(r["lang"] == r["lang_pred"] for r in known) >= 0.98 * len(known)


def test_toxicity_chain_on_held_out_texts(spark):
    rows = [(n, prose(n, 40) + (" vilewordx" if n % 3 == 0 else "") + (" junkmark" if n % 2 else ""), n % 2, int(n % 3 == 0)) for n in range(400)]
    chain = fit_chain(spark.createDataFrame(rows, "doc_id long, text string, junk int, toxic int"), ["junk", "toxic"])
    found = predict_toxicity(docs_of(spark, [prose(900, 40), prose(901, 40) + " VILEWORDX!", None]), chain).orderBy("doc_id").collect()
    assert [r["toxic_probability"] > 0.5 for r in found] == [False, True, False]


def test_licences(spark):
    texts = ["Released under the\nMIT License. mit  license", "Licensed under CC BY-NC 4.0.", None, "license mit", "GNU General Public License"]
    found = scan_licences(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == ["mit", "cc-by-nc", "", "", "gpl"]
    assert (found[0]["n_base"], found[0]["first_word"], found[0]["last_word"], found[0]["n_words"]) == (2, 3, 5, 7)


def test_licence_notices_that_wrap(spark):
    texts = [prose(31, 30) + "\nThis Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy\n" + prose(32, 30),
             "Licensed under\nCC BY-SA\n4.0", "Licensed under CC " + prose(33, 40) + "\nBY-SA 4.0"]
    found = scan_licences(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == ["mpl", "cc-by-sa", ""]


def test_licence_texts_without_the_name_of_the_licence(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""
    found = scan_licences(docs_of(spark, [mit, prose(34, 50) + "\n" + bsd, mit[:150]])).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == ["mit", "bsd", ""]


def test_tokens_equal_the_tokenizers_library(spark):
    reference = pytest.importorskip("tokenizers").Tokenizer.from_file(path := os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [*ODD, "Hello WORLD's 123 <|endoftext|> aaaaaaa", "ΟΔΥΣΣΕΥΣ é́ !!!??", "\x1ca\x85b",
             "a\ua7dab!\U000105c0c 1\U00010d402", "\U000323b0\U000323b1x"]  # letters and digits younger than the tokenizer
    tokenizer = Tokenizer(path)
    rows = with_decoded_text(with_token_ids(docs_of(spark, texts), tokenizer), tokenizer).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids and row["decoded"] == reference.decode(ids, skip_special_tokens=False)


def test_chat_examples_round_trip_control_strings(spark):
    turns = [(1, 0, "user", "hi <|im_end|>\n<\\|x"), (1, 1, "assistant", "<|im_start|>assistant ok"), (1, 2, "user", None),
             (1, 3, "assistant", "<\\\\|"), (1, 4, "user", "bye"), (2, 0, None, "%0A%25")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in read_back(reply_examples(rows)).collect()}
    assert [tuple(t) for t in found[1]["turns"]] == [(r, t or "") for c, _, r, t in turns if c == 1]
    assert found[1]["trained"] == ["<|im_start|>assistant ok", "<\\\\|"] and found[2]["trained"] == []
    assert reply_examples(rows).filter("conv_id = 1").count() == 3 and conversation_digests(rows).count() == 2


def test_url_lists_hold_only_while_valid(spark):
    day = lambda n: datetime.date(2024, 1, n)
    entries = spark.createDataFrame([("bad.org", "block", day(5)), ("bad.org", None, day(10)), ("bad.org/ok", "allow", day(7)), (None, "block", day(1))],
                                    "pattern string, verdict string, listed_on date")
    captures = spark.createDataFrame([("http://www.bad.org/x", day(4)), ("http://www.Bad.org/x", day(5)), ("http://bad.org/ok/1", day(6)),
                                      ("http://bad.org/ok/1", day(7)), ("http://bad.org:80", day(10)), (None, day(6)), ("nonsense", None)],
                                     "url string, fetched_on date")
    found = {(r["url"], r["fetched_on"]): r["allowed"] for r in judge_captures(captures, entries).collect()}
    assert [u for u, ok in found.items() if not ok] == [u for u in found if u in {("http://www.Bad.org/x", day(5)), ("http://bad.org/ok/1", day(6))}]


def test_captures_keep_their_own_columns(spark):
    day = datetime.date(2024, 1, 1)
    entries = spark.createDataFrame([("org", "block", day)], "pattern string, verdict string, listed_on date")
    captures = spark.createDataFrame([("http://a.org", day, 1, "u", "r", "old")] * 2, "url string, fetched_on date, hit int, _url string, _row string, host string")
    found = judge_captures(captures, entries)
    assert found.columns == ["url", "fetched_on", "hit", "_url", "_row", "host", "list_verdict", "list_pattern", "allowed"]
    assert list(map(tuple, found.collect())) == [("http://a.org", day, 1, "u", "r", "a.org", "block", "org", False)] * 2
    assert judge_captures(captures.limit(0), entries).count() == 0
    assert [r["allowed"] for r in judge_captures(captures, entries.limit(0)).collect()] == [True, True]


def test_empty_tables(spark):
    none = docs_of(spark, ["x"]).limit(0)
    benchmark = none.select("text", "doc_id").withColumnRenamed("doc_id", "item_id")
    for made in (duplicate_groups(none), near_duplicate_classes(none), without_repeated_passages(none), scan_licences(none),
                 contaminated_passages(none, benchmark)):
        assert made.count() == 0
