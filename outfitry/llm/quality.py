"""Quality rules on the text of documents.

Text that compresses far better than prose repeats itself; text that hardly
compresses is noise, such as encoded data. What is usual depends on the
length, so the limits do too. They hold for a whole document and for chunks of
fixed size, which shows a bad stretch inside a long document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfitry.llm.text import WORDS, read_documents

# Bytes from which limits hold: the lowest and the highest usual ratio of
# compressed to plain bytes, and the highest for text of mostly one-byte
# characters. That one lies below what Base64 reaches, which is 0.75 and the frame;
# scripts with longer characters, such as Chinese, come close to it in short texts.
# Under 256 bytes prose and encoded data compress alike.
RATIO_LIMITS = (
    (0, 0.30, 9.99, 9.99),
    (256, 0.30, 1.05, 0.85),
    (384, 0.30, 1.05, 0.81),
    (512, 0.28, 0.90, 0.76),
    (1_024, 0.26, 0.80, 0.73),
    (4_096, 0.24, 0.74, 0.73),
    (16_384, 0.20, 0.72, 0.72),
)
ONE_BYTE = 1.25  # bytes a character up to which most characters take one
CHUNK_BYTES = 4_096
BAD_CHUNK_SHARE = 0.25  # a document with more chunks out of the limits is rejected
LEVEL = 3

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "ratio double, bad_chunks double, usual_ratio boolean")
SYMBOLS = str.maketrans("", "", "#*$%&|<>")


def in_limits(data: bytes, ratio: float) -> bool:
    low, high, high_one_byte = next(limits for least, *limits in reversed(RATIO_LIMITS) if len(data) >= least)
    one_byte = len(data) <= ONE_BYTE * len(data.decode(errors="ignore"))
    return low <= ratio <= (high_one_byte if one_byte else high)


def repeated_words(words: list[str]) -> int:
    """Words covered by three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    covered = end = 0
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return len(lines) - len(set(lines))


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """The columns of `MEASURES` for one text; null is taken as empty."""
    text = text or ""
    words, data = WORDS.findall(text), text.encode()
    ratio = len(compressor.compress(data)) / len(data) if data else 1.0
    # A short rest belongs to the last chunk.
    starts = range(0, max(1, len(data) - CHUNK_BYTES // 2), CHUNK_BYTES)
    chunks = [data[i:i + CHUNK_BYTES] if i != starts[-1] else data[i:] for i in starts]
    if len(chunks) > 1:
        bad = sum(not in_limits(c, len(compressor.compress(c)) / len(c)) for c in chunks) / len(chunks)
    else:
        bad = 0.0
    return (len(words), sum(map(len, words)), len(text) - len(text.translate(SYMBOLS)), repeated_lines(text),
            repeated_words(words), ratio, bad, in_limits(data, ratio) and bad <= BAD_CHUNK_SHARE)


def with_quality(docs: DataFrame, text_col: str = "text", into: str = "quality") -> DataFrame:
    """`docs` with a struct `into` of text measures and the verdict `usual_ratio`.

    `usual_ratio` is false where the compression ratio of the whole text, or of
    more than a quarter of its chunks, is out of the limits for its length. Null
    and empty texts measure zero and have a usual ratio of 1. Rows are judged one
    by one, so repeated rows agree; an empty table stays empty. An input column
    named `into` is replaced.
    """
    @F.pandas_udf(MEASURES)
    def measures(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        names = [c.split()[0] for c in MEASURES.split(", ")]
        for batch in texts:
            yield pd.DataFrame([measure(t, compressor) for t in batch], columns=names)

    return docs.withColumn(into, measures(F.col(text_col)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it is kept.

    Documents under 50 words, or with more than half of their words in repeated
    phrases, fail the basic rules; compression decides on the others.
    """
    q = with_quality(read_documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "quality.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return q.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & F.col("usual_ratio")).alias("kept"), "ratio", "bad_chunks")
