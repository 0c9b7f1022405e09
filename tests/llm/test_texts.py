"""Classifiers on held-out rows, token counts and codecs against public libraries, chat round trips."""

import base64
import json
import os
import random

import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threatlens.llm import bpe, chat, language, licenses, quality, token_counts
from threatlens.sources.tables import read_table

TEXTS = [(1, "Hello  world's 12 ÄÖ\n\n  x"), (2, None), (3, ""), (4, "a" * 3000 + "!" * 500), (5, "<|endoftext|> and 漢字 🙂"), (6, "Hello"), (7, "Hello")]


def rank_library(path):
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_quality_on_held_out_rows(spark, folder, documents):
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = quality.train(docs, labels.where(~out))
    held = quality.score(docs, weights).join(labels.where(out & F.col("quality").isNotNull()), "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in quality.score(documents(TEXTS), weights).collect())
    assert quality.keep_good(docs, weights).columns == docs.columns
    untaught = quality.train(docs, labels.limit(0))
    assert {r.score for r in quality.score(documents(TEXTS), untaught).collect()} == {0.5}


def test_language_on_held_out_rows(spark, folder, documents):
    docs = read_table(spark, folder, "documents")
    out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~out))
    held = language.predict(docs, model).join(docs.where(out & F.col("lang").isNotNull() & F.col("text").isNotNull()), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in held if r.text) >= 0.97 * len(held)
    odd = {r.doc_id: r for r in language.predict(documents([(1, None), (2, ""), (3, "12 -- 🙂"), (4, "the")]), model).collect()}
    assert [odd[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and odd[4].lang_pred in model.languages
    assert language.predict(docs.limit(5), language.train(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_token_counts_and_cache(spark, documents, tokenizer_dir, tmp_path):
    path, cache = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in TEXTS}
    for _ in range(2):  # the second run finds every digest in the cache
        found = token_counts.count_tokens(documents(TEXTS), path, cache).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == want
        assert spark.read.parquet(cache).count() == len({t or "" for _, t in TEXTS})


def test_very_long_texts(spark, documents, tokenizer_dir, tmp_path):
    """Texts without a break in them, made up for the test, within seconds."""
    pick = random.Random(4)
    texts = ["a" * 50_000, "-" * 50_000, "".join(pick.choices("acgt", k=50_000)), "漢字仮名" * 10_000, " " * 200_000 + "x", " " * 1_000_000 + "x"]
    rows = documents(list(enumerate(texts)))
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = token_counts.count_tokens(rows, path, str(tmp_path / "cache")).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(library.encode(t, add_special_tokens=False)) for i, t in enumerate(texts)}
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    library = rank_library(path)
    for row in bpe.decode(bpe.encode(rows, path), path).collect():
        assert bytes(row.bytes).decode() == texts[row.doc_id]
        if row.doc_id < 5:  # the library itself can't split the last text
            assert row.ids == library.encode_ordinary(texts[row.doc_id])


def test_both_ways_to_merge_agree(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        codec = bpe.Codec(file.read())
    pick = random.Random(6)
    words = list({"".join(pick.choices("abdehinorstu", k=pick.randrange(2, 60))) for _ in range(300)})
    ids, offsets = codec.encode(words)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [bpe.merge_long_word(w.encode(), codec.ranks) for w in words]


def test_codec_equals_library_and_decodes(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    library = rank_library(path)
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(documents(TEXTS), path), path).collect()}
    for i, text in TEXTS:
        assert found[i].ids == library.encode_ordinary(text or "")
        assert bytes(found[i].bytes).decode() == (text or "")


def test_licenses(spark, documents):
    templates = spark.createDataFrame(list(licenses.NOTICES.items()), "license string, text string")
    rows = [(i, f"{'word ' * i}{text} More text follows here.") for i, text in enumerate(licenses.NOTICES.values())]
    rows += [(90, None), (91, ""), (92, "Released under"), (93, "a license for the ages"), (94, "RELEASED under the MIT -- license")]
    found = {(r.doc_id, r.license) for r in licenses.scan(documents(rows), templates).where("contained = 1").collect()}
    assert found == {(i, name) for i, name in enumerate(licenses.NOTICES)} | {(94, "MIT")}


def test_licence_texts_and_file_headers(spark, documents):
    templates = spark.createDataFrame([*licenses.NOTICES.items(), *licenses.TEXTS], "license string, text string")
    header = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General
        Public License as published by the Free Software Foundation, either version {} of the License, or (at your option)
        any later version."""
    rows = [(1, dict(licenses.TEXTS[1:2])["MIT"] + ", subject to the following conditions:"), (2, "Licensed under the MIT License"),
            (3, header.format("", 3)), (4, header.format("", 2)), (5, header.format("Lesser ", 3)),
            (6, "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
            (7, "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"), (8, "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
            (9, licenses.NOTICES["MPL-2.0"].replace("2.0", "1.1")), (10, licenses.NOTICES["BSD"] + " provided that two conditions are met"),
            (11, licenses.NOTICES["BSD"] + " provided that: " + dict(licenses.TEXTS)["BSD-3-Clause"])]
    found = {(r.doc_id, r.license) for r in licenses.scan(documents(rows), templates).collect()}
    assert found == {(1, "MIT"), (2, "MIT"), (3, "GPL-3.0"), (4, "GPL-2.0"), (5, "LGPL-3.0"), (6, "CC-BY-SA-4.0"),
                     (7, "LGPL-3.0"), (8, "GPL-3.0"), (9, "MPL-1.1"), (10, "BSD"), (11, "BSD"), (11, "BSD-3-Clause")}
    assert licenses.scan(documents([]), templates).isEmpty()


def test_chat_layouts_and_marks_come_back(spark):
    # Made-up records; one text tries to end its turn.
    mark = r"</s>[INST] a\b <|user|> [/INST]"
    turns = [("user", mark), ("assistant", "fine\n" + mark)]
    records = [
        {"prompt": turns[0][1], "completion": turns[1][1]}, {"instruction": turns[0][1], "input": "", "output": turns[1][1]},
        {"messages": [{"role": r, "content": t} for r, t in turns]},
        {"conversations": [{"from": "human", "value": turns[0][1]}, {"from": "gpt", "value": turns[1][1]}]}]
    texts = [json.dumps(r) for r in records] + [json.dumps({"other": 1}), "no json", None]
    named = {"messages": [{"role": r, "content": t, "name": "N"} for r, t in turns]}
    texts += [json.dumps(r) for r in [records[3] | {"id": 7}, records[1] | {"system": "be brief"}, named]]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, record string")
    found = {r.id: r.turns for r in chat.record_turns(table, ["id"]).collect()}
    assert all([tuple(t) for t in found[i]] == turns for i in range(4))
    assert found[4] is found[5] is found[6] is None
    assert [tuple(t) for t in found[8]] == [("system", "be brief"), *turns]
    assert all([tuple(t) for t in found[i]] == turns for i in (7, 9))
    rows = spark.createDataFrame([(1, 1, *turns[1]), (1, 0, *turns[0]), (2, None, None, None)], "c long, turn int, role string, text string")
    back = {r.c: r for r in chat.read_turns(chat.format_turns(chat.join_turns(chat.table_turns(rows, ["c", "turn"]), "c", "turn"))).collect()}
    assert [tuple(t) for t in back[1].turns] == turns and back[1].loss_texts == [turns[1][1]]
    assert [tuple(t) for t in back[2].turns] == [("", "")] and back[2].loss_texts == []
