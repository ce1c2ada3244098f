import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from liftrank.llm.bpe import PART_CHARS, ByteBpe, decode_bpe, encode_bpe

# Made-up texts: odd spacing, scripts, contractions, control characters and long unbroken runs.
ODD_TEXTS = [
    "", " ", "a  b   c\n\n d \t e", "it's we'll I'D", "naïve 北京 ١٢٣ 😀 é", "\x00\x1c\x85x   y", "<|endoftext|> stays text", "trailing   ",
]


def long_texts():
    rng = random.Random(7)
    words = " ".join("".join(rng.choices("abcdé ,.\n", k=rng.randint(1, 12))) for _ in range(40_000))
    return [words, "x" * (PART_CHARS + 5), "a" + " " * 400_000 + "b" + "\n" * 2_000, " " * 5_000]


def test_long_texts_encode_like_their_whole():
    bpe, plain = ByteBpe(), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    for text in [*ODD_TEXTS, *long_texts()]:
        assert bpe.encode(text) == plain.encode(text, add_special_tokens=False).ids, text[:40]


def test_round_trip_and_nulls(spark):
    texts = [None, *ODD_TEXTS, *long_texts()[:2], *ODD_TEXTS]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    ids = docs.withColumn("ids", encode_bpe(F.col("text")))
    rows = ids.withColumn("back", decode_bpe(F.when(F.col("text").isNotNull(), F.col("ids")))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.text == texts[r.id]
        assert (r.ids == []) == (not r.text)
        assert r.back is None if r.text is None else bytes(r.back) == r.text.encode()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(decode_bpe(encode_bpe(F.col("text")))).count() == 0
