"""Round trips of token files and archives, edits of token counts, and held-out scores."""

from __future__ import annotations

import os
import tracemalloc
from collections import Counter as Counts

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketstar.llm import language_model
from marketstar.llm.language_model import fit, score_texts
from marketstar.llm.token_files import WordEncoder, pack, read_token_files, tokenizer_file, unpack, write_token_files
from marketstar.llm.token_trees import Counter, apply_edits, token_trees
from marketstar.llm.warc import read_warc, write_warc
from marketstar.llm.words import word_runs

TEXTS = ["Plain words, it's fine!", None, "", "  spaces\n\n and\ttabs ", "Ünïcode ﬁ é <|endoftext|> 12345 a.b...c", "long text " * 3000, "x"]


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_packed_numbers_round_trip():
    numbers = np.array([0, 255, 256, 65535, 65536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1, 7])
    for n in range(len(numbers) + 1):
        assert unpack(*pack(numbers[:n]), n).tolist() == numbers[:n].tolist()


def test_token_files_hold_the_tokenizer_ids(spark, tmp_path):
    # Made-up texts that spell out added tokens, alone and inside words.
    texts = [*TEXTS, "a <|endoftext|> b", "don<|endoftext|>'t <|startoftext|><|endoftext|>.", "A <|EndOfText|> <|endoftext"]
    docs = spark.createDataFrame([(10 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    write_token_files(docs, f"{tmp_path}/ids", tokenizer_file("word_bpe_49k.json"), block_ids=10)
    rows = sorted(read_token_files(spark, f"{tmp_path}/ids").collect())
    encode, start = tokenizer("word_bpe_49k.json").encode, 0
    for row, text in zip(rows, reversed(texts), strict=True):
        ids = encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_edited_counts_equal_a_new_count(spark):
    rng = np.random.default_rng(5)
    edits = [[(int(rng.integers(-5, 400)), int(rng.integers(0, 40)), str(rng.choice(["", " ", "new words ", "\n\n", "x", "<|endoftext|>", "<|end", "oftext|>"]))) for _ in range(8)] for _ in range(60)]
    rows = [(TEXTS[i % len(TEXTS)], e) for i, e in enumerate(edits)] + [("some text", None), ("a <|endoftext|> b", None), ("a<|endof|>b", [(6, 3, "oftext")])]
    docs = spark.createDataFrame(rows, "text string, edits array<struct<at: int, remove: int, insert: string>>")
    json = tokenizer_file("byte_bpe_50k.json")
    counted = docs.withColumn("trees", token_trees("text", json, leaf_chars=16)).withColumn("after", apply_edits("text", "trees", "edits", json, leaf_chars=16))
    whole = tokenizer("byte_bpe_50k.json")
    encode = whole.encode
    for row in counted.collect():
        text = row.text or ""
        for at, remove, insert in row.edits or []:
            at = min(max(at, 0), len(text))
            text = text[:at] + insert + text[at + remove :]
        assert row.after.text == text
        assert row.after.trees.tokens[1] == len(encode(text).ids)
        assert row.after.trees.chars[1] == len(text)


def test_known_words_take_little_memory():
    # Made-up words of 8 letters, each of them once.
    letters = np.random.default_rng(4).integers(97, 123, (60_000, 8)).astype(np.uint8)
    texts = pa.array([" ".join(row.tobytes().decode() for row in part) for part in np.split(letters, 10)])
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"))
    tracemalloc.start()
    try:
        for run in word_runs(texts, lower=False):
            encoder.encode(run)
        del run
        assert tracemalloc.get_traced_memory()[0] < 60_000 * 320
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_those_of_whole_texts(name):
    # Made-up texts of words, marks and white space in any order.
    rng, parts = np.random.default_rng(3), [" ", " ", " ", "  ", " \n", "\n", "\t", "\xa0", "\r", "a", "the", "Word", "é", "中", "'s", "12", ",", ".", "|", "_", "<", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 14))) for _ in range(3000)]
    assert Counter(tokenizer_file(name)).count(texts) == [len(e.ids) for e in tokenizer(name).encode_batch(texts, add_special_tokens=False)]


def test_plain_words_need_the_model_only():
    counter, encoded = Counter(tokenizer_file("byte_bpe_50k.json")), []
    whole = counter.tokenizer

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    counter.tokenizer = Recorder()
    text = " plain words, and more words."
    assert counter.count([text]) == [len(whole.encode(text).ids)]
    assert sorted(encoded) == [",", "."]


def test_edits_at_one_place_stay_small(spark):
    # Ninety words are put in at one place, one by one; a leaf has 16 characters or a little more.
    edits = [(100, 0, f" word{i}") for i in range(90)]
    docs = spark.createDataFrame([("plain text " * 100, edits)], "text string, edits array<struct<at: int, remove: int, insert: string>>")
    json = tokenizer_file("byte_bpe_50k.json")
    after = docs.select(apply_edits("text", token_trees("text", json, leaf_chars=16), "edits", json, leaf_chars=16).alias("a")).first().a
    assert after.trees.tokens[1] == len(tokenizer("byte_bpe_50k.json").encode(after.text).ids)
    assert after.encoded < 90 * 70


def test_archives_give_back_every_page(spark, tmp_path):
    large = "WARC/1.1\r\n\r\né" * 400
    pages = [(1, "http://a/", large), (2, None, large), (3, "http://b/\r\nX: y", "small"), (4, "", None), (5, "u", "small"), (6, "v", "ü" * 5000)]
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/warc", segment_bytes=999)
    rows = {r.record_id: r for r in read_warc(spark, f"{tmp_path}/warc").collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        row = rows[f"<urn:page:{page_id}>"]
        if page_id == 1:
            assert row.record_type == "revisit" and row.refers_to == "<urn:page:2>"
        else:
            assert row.record_type == "response" and bytes(row.payload).decode() == (html or "")


def test_model_beats_single_words_on_held_out_texts(spark):
    rng = np.random.default_rng(2)
    # Made-up texts in which every word mostly decides the next one.
    texts = []
    for _ in range(400):
        word, words = 0, []
        for _ in range(60):
            word = (word * 7 + 3) % 40 if rng.random() < 0.8 else int(rng.integers(0, 400))
            words.append(f"w{word}")
        texts.append((" ".join(words),))
    docs = spark.createDataFrame(texts, "text string").withColumn("id", F.monotonically_increasing_id())
    model = fit(docs.where("id % 10 != 0").select("text"))
    held = score_texts(docs.where("id % 10 = 0"), model).agg(F.sum("scored.score"), F.sum("scored.base_score")).first()
    assert held[0] > 0.8 * held[1]
    odd = score_texts(spark.createDataFrame([(None,), ("",), ("never seen",)], "text string"), model).collect()
    odd.sort(key=lambda r: r.scored.n_tokens)
    assert [r.scored.n_tokens for r in odd] == [1, 1, 3] and odd[0].scored.score == pytest.approx(odd[1].scored.score)
    assert odd[2].scored.n_known == 1 and odd[2].scored.score < odd[0].scored.score
    assert fit(spark.createDataFrame([], "text string")).tokens == 0


def test_model_learns_what_follows_rare_words(spark):
    # Made-up texts with 20,000 pairs of words, each pair seen three times.
    texts = [(" ".join(f"a{i} b{i}" for i in range(j, j + 40)),) for j in range(0, 20000, 40)] * 3
    model = fit(spark.createDataFrame(texts, "text string"))
    pairs = spark.createDataFrame([(i, k, f"a{i} b{i + k}") for i in range(50) for k in (0, 7)], "i int, k int, text string")
    scores = {(r.i, r.k): r.scored.score for r in score_texts(pairs, model).collect()}
    assert all(scores[i, 0] > scores[i, 7] + 1 for i in range(50))
    # The chances of all words that can follow add up to one.
    words, seen = model.words.toPandas().set_index("word"), model.pairs.where("context = 0").toPandas()
    parent, spread = np.stack(words["parent"]), words.loc[0, "spread"]
    unseen = parent[~words.index.isin(seen["word"])].sum(axis=0) + model.new_word
    assert len(words) == model.types == 40001
    assert seen["p"].sum() + (spread * unseen).mean() == pytest.approx(1)


def test_pairs_seen_once_take_eight_bytes_in_any_number_of_ranges(spark, monkeypatch):
    # Made-up texts of random words; most pairs of words are seen once.
    rng = np.random.default_rng(6)
    texts = [(i, [f"w{k}" for k in rng.zipf(1.3, 300) % 5000]) for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts], "doc_id long, text string")
    seen = Counts(pair for i, words in texts if i % 5 for pair in zip(["", *words], [*words, ""]))

    def scores():
        model = fit(docs.where("doc_id % 5 > 0").select("text"), sweeps=3, burn_in=1)
        assert model.once.agg(F.sum(F.length("keys"))).first()[0] == 8 * sum(n == 1 for n in seen.values())
        assert model.often.count() == sum(n > 1 for n in seen.values())
        return {r.doc_id: r.scored.score for r in score_texts(docs, model).collect()}

    in_one = scores()
    monkeypatch.setattr(language_model, "RANGE_WORDS", 4000)
    assert scores() == pytest.approx(in_one)
