"""Token counts of whole texts, without token ids.

No piece of the vocabulary goes on after a space, after a letter that a sign
follows, or beside a line feed.  A text therefore falls into pre-tokens that
the tokenizer cuts one by one: the number of pieces is counted once per
distinct pre-token, joined to each document's pre-token frequencies, and summed.

Most of a text consists of few pre-tokens.  The counts of up to ``COMMON``
frequent ones, a table of fixed size, are sent to every task, which sums them
while it reads; only the rest of the pre-tokens is shuffled to meet its
counts.  Which pre-tokens are common changes the speed, never the result.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.llm.common import in_pieces, table, utf8

#: Pre-tokens whose counts every task holds: about 10 MB.
COMMON = 1 << 17
#: The tokenizer's sign for a space; it may also stand in a text, with the same effect.
SPACE = "▁"
_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
_PRE_TOKEN = re.compile(rf"\n| *[^ \n{_LETTER}]*[{_LETTER}]*")
#: Where texts are cut; no piece may hold such a place.
_CUT = re.compile(rf"[^{SPACE}]{SPACE}|\n|[{_LETTER}][^{SPACE}{_LETTER}]")
_processors: dict[str, object] = {}


def _processor(path: str, content: bytes):
    """The tokenizer, loaded once per Python worker."""
    if path not in _processors:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = range(processor.get_piece_size())
        odd = (processor.is_byte, processor.is_control, processor.is_unknown)
        pieces = (processor.id_to_piece(i) for i in ids if not any(kind(i) for kind in odd))
        if crossing := [piece for piece in pieces if _CUT.search(piece)]:
            raise ValueError(f"texts can't be cut into pre-tokens for this vocabulary; it has {crossing[:5]}")
        _processors[path] = processor
    return _processors[path]


def pre_tokens(text: str | None) -> list[str]:
    """The text's pre-tokens, with the space that the tokenizer puts in front."""
    return [t for t in _PRE_TOKEN.findall(" " + text.replace(SPACE, " ")) if t] if text else []


def count_pieces(processor, tokens: list[str]) -> list[int]:
    """Pieces of each pre-token.

    The tokenizer puts a space in front of what it gets.  It stands for the first
    space of the pre-token, or is kept apart by a line feed where there is none.
    """
    encoded = processor.encode([t[1:] if t[0] == " " else "\n" + t for t in tokens], num_threads=1)
    # A lone space is one piece, though nothing is left to encode.
    return [len(e) - 2 if t[0] != " " else len(e) or 1 for t, e in zip(tokens, encoded, strict=True)]


def token_counts(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", common: int = COMMON
) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``model_path`` names a sentencepiece BPE model on the driver.  Begin and end
    tokens are not added, and strings that look like special tokens count as
    ordinary text.  Null counts as the empty text, which has no tokens.  Ids must
    be unique; rows that repeat an id get the id's total.
    """
    with open(model_path, "rb") as f:
        content = f.read()
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(content)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()

    def frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_pieces(frames):
            counts = Counter()
            for text in frame["_text"]:
                counts.update(pre_tokens(text))
            often = {t: n for t, n in counts.items() if n > 1}
            yield pd.DataFrame({"token": list(often), "n": list(often.values())})

    frequent = (
        rows.mapInPandas(frequencies, "token string, n long")
        .groupBy("token").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "token").limit(common).select("token")
    )
    tokens = [r["token"] for r in frequent.toLocalIterator()]
    known = spark.sparkContext.broadcast(dict(zip(tokens, count_pieces(_processor(model_path, content), tokens), strict=True)))

    def by_document(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row with the sum over the common pre-tokens, then one for each other pre-token."""
        get = known.value.get
        for frame in in_pieces(frames, 500):
            out = []
            for key, text in zip(frame["_id"], frame["_text"], strict=True):
                found = pre_tokens(text)
                counts = [get(t) for t in found]
                rest = Counter(t for t, n in zip(found, counts, strict=True) if n is None)
                out.append((key, "", sum(filter(None, counts)), len(utf8(text))))
                out.extend((key, t, n, 0) for t, n in rest.items())
            yield pd.DataFrame(out, columns=["_id", "token", "n", "n_bytes"])

    def weighed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Frequencies times pieces; rows of one pre-token follow each other, so it is counted once."""
        processor = _processor(model_path, model.value)
        last: dict[str, int] = {"": 1}
        for frame in frames:
            new = [t for t in frame["token"].unique() if t not in last]
            pieces = last | dict(zip(new, count_pieces(processor, new), strict=True))
            yield frame[["_id", "n_bytes"]].assign(n=frame["n"] * frame["token"].map(pieces))
            end = frame["token"].iloc[-1] if len(frame) else ""
            last = {"": 1, end: pieces[end]}

    # The rows with a document's common sum have no pre-token; a salt spreads them.
    spread = F.when(F.col("token") == "", F.xxhash64("_id")).otherwise(F.lit(0))
    parts = rows.mapInPandas(by_document, f"_id {id_type}, token string, n long, n_bytes long")
    return (
        parts.repartition("token", spread).sortWithinPartitions("token")
        .mapInPandas(weighed, f"_id {id_type}, n_bytes long, n long")
        .groupBy(F.col("_id").alias(id_col))
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens"))
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 4096
) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts(table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
