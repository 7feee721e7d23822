"""Byte-level BPE tokenization over a table of distinct words.

Spark splits the texts into words. Each block of texts is dictionary-encoded as a lexicon plus, per text,
the positions of its words in that lexicon. Words are deduplicated across lexicons and encoded once, and
the token ids are joined back by block and position. The blocks are stored in a bucketed table, so the
join shuffles only the ids: shuffle size scales with the lexicons rather than with the corpus.
"""

from __future__ import annotations

import json
import os
import re
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from operator import methodcaller
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from blotter.llm.frames import (
    lean_steps,
    shuffle_partitions,
    text_or_empty,
    unpack_struct,
)
from blotter.llm.lexicon import group_ids_by_block, lexicon_blocks, spell_out
from blotter.llm.memory import releases_memory
from blotter.llm.words import from_byte_buffer, to_byte_buffer
from blotter.sources.scratch import materialize, resolve_output_folder

# Each word row covers this many input partitions, with at most one location per block. This bounds
# the row size even for frequent words such as "the".
PARTITIONS_PER_ROW = 20_000
_MAX_BUCKETS = 100_000

# Per-row overhead is about 100 times the cost of a broadcast join probe, so look up this many ids per row.
IDS_PER_ROW = 32

# In a vocabulary file, printable bytes map to themselves and the rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CODE_POINT = {
    byte: 256 + index
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
}


class Vocabulary:
    """A byte-level BPE vocabulary in the `tokenizers` format. Bare file names resolve against TOKENIZER_DIR.

    Stores the raw file bytes. The merges and pieces need far more memory, so they are built on the executors.
    """

    def __init__(self, file: str, folder: str | None = None):
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        self.content = path.read_bytes()
        config = json.loads(self.content)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex") is False,
            *(
                model.get(name)
                for name in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            ),
            *(
                token[name]
                for token in added_tokens
                for name in ("lstrip", "rstrip", "single_word")
            ),
        )
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        self.special_ids: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }

    def pieces(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table from token id to token bytes."""
        content = spark.sparkContext.broadcast(self.content)
        special_ids = self.special_ids

        @releases_memory
        def read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocab = json.loads(content.value)["model"]["vocab"]
            pieces = {
                id_: piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                for piece, id_ in vocab.items()
            }
            pieces |= {id_: token.encode() for token, id_ in special_ids.items()}
            for _ in batches:
                yield pa.record_batch(
                    {
                        "id": pa.array(list(pieces), pa.int32()),
                        "piece": list(pieces.values()),
                    }
                )

        return spark.range(1, numPartitions=1).mapInArrow(
            read_pieces, "id int, piece binary"
        )

    def word_pattern(self, spark: SparkSession) -> str:
        """Build the Java regex for byte-level pre-tokenization, treating special tokens as text boundaries."""
        letter, digit = _character_classes(spark)
        special = (
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        return (
            rf"(?U){special}|'(?:[stmd]|re|ve|ll)| ?{letter}++| ?{digit}++"
            rf"| ?(?:(?!{special})[^\s{letter}{digit}])++|\s+(?=\s|\z|{special})|\s+"
        )


@dataclass(frozen=True)
class _SerializedTokenizer:
    """Broadcast wrapper that pickles as the vocabulary file's bytes and unpickles as a Tokenizer, once per worker."""

    content: bytes

    def __reduce__(self) -> tuple:
        return methodcaller("from_buffer", self.content), (Tokenizer,)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = 1 << 26
) -> DataFrame:
    """Replace the `text` column with token `ids`, matching `tokenizers` output with no special tokens added.

    `id_bytes` holds the same ids as little-endian uint32, the format used in training files. Returns one row
    per input row, including duplicates, and preserves all other columns. Null or empty text produces no ids.
    A special token that appears literally in the text is encoded as that token.

    A smaller `block_bytes` uses less memory but shuffles more data. It does not affect the ids.
    """
    words = F.regexp_extract_all(
        text_or_empty("text"), F.lit(vocabulary.word_pattern(docs.sparkSession)), 0
    )
    df = docs.select(
        F.struct("*").withField("text", F.lit("")).alias("row"), words.alias("words")
    )
    blocks = df.mapInArrow(
        lexicon_blocks,
        _build_row_schema(df, "block bigint, positions binary, lexicon array<string>"),
    )
    with lean_steps(docs.sparkSession, block_bytes):
        blocks = _write_bucketed(blocks, "block")

    ids = _encode_words(distinct_words(blocks), vocabulary)
    texts = blocks.filter("positions IS NOT NULL").select("block", "row", "positions")
    cogrouped = texts.groupBy("block").cogroup(ids.groupBy("block"))
    encoded = cogrouped.applyInArrow(
        spell_out, _build_row_schema(df, "ids array<int>, id_bytes binary")
    )
    return unpack_struct(
        encoded, "row", ids=encoded.ids, id_bytes=encoded.id_bytes
    ).drop("text")


def distinct_words(blocks: DataFrame) -> DataFrame:
    """Return each distinct word with its (block, position) locations in the lexicons, per partition group."""
    # The upper 32 bits of a block id hold its input partition id.
    partition_group = F.floor(F.shiftright("block", 32) / PARTITIONS_PER_ROW)
    return (
        blocks.select(
            "block",
            partition_group.alias("stretch"),
            F.posexplode("lexicon").alias("position", "word"),
        )
        # Words are already unique within a lexicon, so map-side aggregation would only enlarge the rows.
        .repartition("word", "stretch")
        .groupBy("word", "stretch")
        .agg(F.collect_list(F.struct("block", "position")).alias("places"))
        .drop("stretch")
    )


def _encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply the BPE merges once per word and emit the token ids for every block that contains it."""
    tokenizer = words.sparkSession.sparkContext.broadcast(
        _SerializedTokenizer(vocabulary.content)
    )
    special_ids = vocabulary.special_ids

    def encode_word(word: str, model: BPE) -> list[int]:
        if word in special_ids:
            return [special_ids[word]]
        return [
            token.id
            for token in model.tokenize(
                word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
        ]

    @releases_memory
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tokenizer.value.model
        for batch in batches:
            ids = pa.array(
                [encode_word(word, model) for word in batch["word"].to_pylist()],
                pa.list_(pa.int32()),
            )
            yield group_ids_by_block(ids, batch["places"])

    return words.mapInArrow(
        encode_batches, "block bigint, positions binary, n_ids binary, ids binary"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the `ids` column with decoded `text`, keeping special tokens.

    An existing `text` column is overwritten; all other columns are preserved. Null or empty arrays decode to
    an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.

    The piece lookup table is no larger than the vocabulary file and is broadcast. The join therefore preserves
    row order, so each text is reassembled in a streaming pass without a shuffle.
    """
    pieces = F.broadcast(materialize(vocabulary.pieces(encoded.sparkSession)))
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(F.array_size("ids") - 1, F.lit(0)), F.lit(IDS_PER_ROW)
    )
    tokens = encoded.select(
        F.struct("*").withField("ids", F.lit(0)).alias("row"), "ids"
    )
    tokens = tokens.withColumn("start", F.explode(chunk_starts))
    pieces = encoded.sparkSession.sql(_build_pieces_sql(), tokens=tokens, pieces=pieces)
    texts = pieces.mapInArrow(_join_pieces, _build_row_schema(tokens, "text string"))
    return unpack_struct(texts, "row", text=F.col("text")).drop("ids")


def _build_pieces_sql() -> str:
    """Build one query with all id lookups. Chained DataFrame joins would re-analyze the growing plan at each step."""
    offsets = range(IDS_PER_ROW)
    piece_exprs = ", ".join(f"coalesce(p{n}.piece, X'')" for n in offsets)
    joins = " ".join(
        f"LEFT JOIN {{pieces}} p{n} ON p{n}.id = get(t.ids, t.start + {n})"
        for n in offsets
    )
    return f"SELECT if(t.start = 0, array(t.row), NULL) AS opens, concat({piece_exprs}) AS piece FROM {{tokens}} t {joins}"


def _build_row_schema(df: DataFrame, extra_fields_ddl: str) -> StructType:
    return StructType(
        [df.schema["row"], *StructType.fromDDL(extra_fields_ddl)]
    ).toNullable()


@releases_memory
def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def assemble_texts(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(buffered)
        data, offsets = to_byte_buffer(combined["piece"])
        doc_starts = np.flatnonzero(
            combined["opens"].is_valid().to_numpy(zero_copy_only=False)
        )
        texts = [
            text.decode(errors="replace")
            for text in from_byte_buffer(
                data, offsets[np.append(doc_starts, -1)]
            ).to_pylist()
        ]
        return pa.record_batch(
            {"row": combined["opens"].flatten(), "text": pa.array(texts, pa.string())}
        )

    buffered = []
    for batch in batches:
        doc_starts = np.flatnonzero(
            batch["opens"].is_valid().to_numpy(zero_copy_only=False)
        )
        if len(doc_starts):
            yield assemble_texts([*buffered, batch[: doc_starts[-1]]])
            buffered, batch = [], batch[doc_starts[-1] :]
        buffered.append(batch)
    if buffered:
        yield assemble_texts(buffered)


def _character_classes(spark: SparkSession) -> list[str]:
    """Build Java regex character classes for letters and digits.

    Includes characters that `tokenizers` recognizes but the JVM's older Unicode version does not.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    classes = []
    for category, example in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        category_chars = "".join(regex.findall(f"{category}+", all_chars))
        (unknown,) = (
            spark.range(1)
            .select(
                F.regexp_replace(F.lit(category_chars), category, "").alias("unknown")
            )
            .first()
        )
        missing = np.array(
            [
                ord(char)
                for char in unknown
                if len(pre_tokenizer.pre_tokenize_str(example + char)) == 1
            ],
            int,
        )
        runs = np.split(missing, np.flatnonzero(np.diff(missing) > 1) + 1)
        ranges = "".join(
            rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs if len(run)
        )
        classes.append(rf"[{category}[\p{{Cn}}&&[{ranges}]]]" if ranges else category)
    return classes


def _write_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Write `df` to shared storage, bucketed so that grouping by `key` needs no shuffle. Leaves no catalog entry."""
    spark = df.sparkSession
    name = f"blotter_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(min(shuffle_partitions(df), _MAX_BUCKETS), key)
    writer.saveAsTable(
        name,
        "parquet",
        path=f"{resolve_output_folder(spark)}/{name}",
        compression="zstd",
    )
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table
