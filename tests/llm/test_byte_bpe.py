import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tidepool.llm import byte_bpe


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def odd_texts():
    rng = random.Random(3)
    alphabets = ["ab ", "etaoin shrdlu", "= -", "éñß漢字あ ", "aA1 '", "\t\n  x", "0123456789,."]
    made = ["".join(rng.choice(a) for _ in range(rng.choice([1, 4, 30, 200]))) for a in alphabets for _ in range(60)]
    return made + [None, "", " ", "\n\n\n", "it's we'll I'D", "a" * 3000, "=" * 777, "".join(rng.choices("etaoins", k=20_000)),
                   "<|endoftext|>", "é  x y", "🙂🙃 👨‍👩‍👧", "word " * 100_000, "word word"]


def test_equals_the_public_encoder_and_decodes_exactly(spark, tokens, monkeypatch):
    monkeypatch.setattr(byte_bpe, "BYTES_AT_ONCE", 5000)
    texts = odd_texts()
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    table = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "n int, text string, ids int, row string").repartition(2)
    encoded = byte_bpe.encode_texts(table, tokens)
    assert encoded.columns == ["n", "row", "ids"]
    rows = encoded.select("n", "ids", F.sha2(byte_bpe.decoded(F.col("ids"), tokens), 256).alias("digest")).collect()
    assert len(rows) == len(texts)
    for n, ids, digest in rows:
        assert ids == encoder.encode_ordinary(texts[n] or ""), texts[n][:50]
        assert digest == hashlib.sha256((texts[n] or "").encode()).hexdigest()


def test_empty_table_and_small_vocabulary(spark, tokens):
    empty = spark.createDataFrame([], "text string")
    assert byte_bpe.encode_texts(empty, tokens).columns == ["ids"]
    assert byte_bpe.encode_texts(empty, tokens).count() == 0
    single = [bytes([b]) for b in range(256)]
    (row,) = byte_bpe.encode_texts(spark.createDataFrame([("hé",)], "text string"), single).collect()
    assert row.ids == list("hé".encode())


def test_gaps_in_the_ranks_are_refused(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError):
        byte_bpe.read_ranks(str(tmp_path / "ranks"))
