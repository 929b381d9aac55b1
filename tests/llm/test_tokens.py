"""Packed token files and token counts against the tokenizer libraries; mixing; languages."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from eventide.llm import queries
from eventide.llm.language import fit_languages, identify_languages
from eventide.llm.mixing import mix
from eventide.llm.packing import pack, unpack
from eventide.llm.token_counts import SPACE, PieceCounter
from eventide.llm.token_files import CachingEncoder, read_token_counts, write_token_files
from tests.llm.samples import odd_rows, table


@pytest.mark.parametrize("bits", [1, 7, 16, 31, 60, 64])
def test_packing_round_trip(bits):
    rng = random.Random(bits)
    groups = [np.array([rng.getrandbits(rng.randint(1, bits)) for _ in range(n)], dtype=np.uint64) for n in (0, 1, 59, 0, 60, 61, 997)]
    lengths = np.array([len(g) for g in groups])
    for a, b in zip(groups, unpack(*pack(groups), lengths), strict=True):
        assert (a == b).all()


def test_token_files_hold_every_id(spark, scratch_dir):
    rows = [r for r in odd_rows() if r[0] not in (None, 5, 21)] + [(70, "<|endoftext|> x"), (71, "tabs\t\tand  two   spaces \n\n end ")]
    model = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(table(spark, rows), f"{scratch_dir}/tokens", model, 2)
    tokenizer, want, start = Tokenizer.from_file(model), [], 0
    for i, t in sorted(rows):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_counts(spark, f"{scratch_dir}/tokens").collect())) == want


def test_encoder_equals_the_tokenizer_on_odd_characters():
    """Made-up texts of spaces, marks, rare scripts, controls, and names of special tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = f.read()
    tokenizer, encoder, rng = Tokenizer.from_str(model), CachingEncoder(model), random.Random(1)
    signs = [*"ab Z9.,'\n\t  éß×÷½²漢🙂\u200b\x1c\x85_-", "<|endoftext|>", "'ll", " the", "\U0010ffff", "\r\n"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(3000)] + ["", " ", " a ", "\n"]
    encoder.MOST_CHARACTERS = 5000  # forgets now and then
    found = [ids for i in range(0, len(texts), 7) for ids in encoder.encode(texts[i:i + 7])]
    assert [list(ids) for ids in found] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_known_words_take_little_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder, rng = CachingEncoder(f.read()), random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=10)) for _ in range(50_000)]
    tracemalloc.start()
    try:
        encoder.encode([" ".join(words)])
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 400 * len(words)


def test_piece_counts_equal_the_tokenizer():
    rng = random.Random(5)
    pieces = sorted({"".join(rng.choices("abc" + SPACE, k=rng.randint(2, 4))) for _ in range(60)})
    pieces = [p for p in pieces if SPACE not in p[1:]] + list("abc" + SPACE)
    scores = {p: -float(rng.randint(1, 12)) for p in pieces}
    unigram = Tokenizer(models.Unigram([("<unk>", 0.0), *scores.items()], 0, False))
    counter = PieceCounter(scores)
    for _ in range(300):
        text = " ".join("".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(rng.randint(1, 4)))
        words = [SPACE + w for w in text.split(" ")]
        assert counter.count(text) == sum(len(unigram.encode(w).ids) for w in words)


def test_mixing_reaches_its_targets(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, rng.choice("aab"), rng.choice(["x", "y", None]), rng.randrange(50), "clash") for i in range(500)],
                                 "doc_id long, source string, lang string, tokens long, weight string")
    share = spark.createDataFrame([("a", 0.25), ("b", 0.75)], "source string, share double")
    langs = spark.createDataFrame([("x", 0.5), ("y", 0.3), (None, 0.2)], "lang string, share double")
    found = mix(docs, ["source", "lang"], {"source": share, "lang": langs}).cache()
    assert found.count() == 500
    for trait, wanted in (("source", {"a": 0.25, "b": 0.75}), ("lang", {"x": 0.5, "y": 0.3, None: 0.2})):
        got = {r[0]: r[1] for r in found.groupBy(trait).agg(F.sum(F.col("tokens") * F.col("probability"))).collect()}
        assert all(abs(got[v] / sum(got.values()) - s) < 1e-4 for v, s in wanted.items())
    assert found.where("sampled and tokens = 0").count() == 0 and found.agg(F.max("probability")).first()[0] == pytest.approx(1)


def test_a_rare_value_does_not_thin_out_the_rest(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "x" if i else "rare", 50 if i == 0 else 10_000) for i in range(2000)],
                                 "doc_id long, source string, lang string, tokens long")
    found = mix(docs, ["source", "lang"], keep=0.75).cache()
    kept, total = found.agg(F.sum(F.col("tokens") * F.col("probability")), F.sum("tokens")).first()
    assert kept / total == pytest.approx(0.75, abs=1e-4)
    rare = found.where("lang = 'rare'").first()
    assert rare.probability == pytest.approx(1) and rare.short_of == ["lang"]
    assert found.where("lang = 'x' and size(short_of) > 0").count() == 0


def test_mixing_a_source_with_its_own_language(spark):
    docs = spark.createDataFrame([(i, "abc"[i % 3], "xyy"[i % 3], 10) for i in range(300)],
                                 "doc_id long, source string, lang string, tokens long")
    found = mix(docs, ["source", "lang"])
    assert [tuple(r) for r in found.select(F.round("probability", 4), "short_of").distinct().collect()] == [(1.0, [])]


def test_held_out_languages(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    judged = queries.document_languages(spark, sf01).where("held_out and not rejected").join(docs, "doc_id").where("lang is not null")
    right, n = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 200 and right > 0.95


def test_an_unlearned_language_is_rejected(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("lang is not null and length(text) >= 200")
    model = fit_languages(queries.training_half(docs).where("lang <> 'de'"))
    judged = identify_languages(docs.where(queries.held_out()), model).join(docs.select("doc_id", "lang"), "doc_id")
    rejected = {r[0]: r[1] for r in judged.groupBy(F.col("lang") == "de").agg(F.avg(F.col("rejected").cast("double"))).collect()}
    assert rejected[True] > 0.9 and rejected[False] < 0.05


def test_languages_without_labelled_text(spark):
    docs = table(spark, [(1, "some words"), (2, None)])
    model = fit_languages(docs)
    assert sorted(map(tuple, identify_languages(docs, model).collect())) == [(1, "und", 0.0, True), (2, "und", 0.0, True)]
    assert identify_languages(docs.limit(0), fit_languages(docs.limit(0))).collect() == []
