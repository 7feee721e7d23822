"""Dictionary-encode a block of texts as a lexicon of distinct words plus each text's positions in that lexicon."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from blotter.llm.memory import release_memory, releases_memory
from blotter.llm.words import (
    from_byte_buffer,
    to_byte_buffer,
    counts_to_offsets,
    enumerate_runs,
    iter_batch_slices,
)

_TEXTS_PER_BATCH = 256


def encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each integer list as one binary value, seven bits per byte. The high bit marks an integer's last byte."""
    n_bytes = 1 + np.searchsorted(1 << np.arange(7, 32, 7), values, "right")
    value_idx, byte_idx = enumerate_runs(n_bytes)
    data = (values[value_idx] >> 7 * byte_idx & 0x7F).astype(np.uint8)
    offsets = counts_to_offsets(n_bytes)
    data[offsets[1:] - 1] |= 0x80
    return from_byte_buffer(data, offsets[bounds])


def decode_varints(encoded: pa.Array) -> pa.ListArray:
    data, offsets = to_byte_buffer(encoded)
    starts = np.append(0, np.flatnonzero(data & 0x80) + 1)
    _, byte_idx = enumerate_runs(np.diff(starts))
    values = np.diff(
        counts_to_offsets((data & 0x7F).astype(np.int64) << 7 * byte_idx)[starts]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), values.astype(np.int32)
    )


@releases_memory
def lexicon_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each (row, words) batch as a block: one lexicon row, plus one row of positions per text."""
    for batch_idx, batch in enumerate(batches):
        yield from _block_rows(TaskContext.get().partitionId() << 32 | batch_idx, batch)
        release_memory()


def _block_rows(block_id: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    types = {
        "row": batch["row"].type,
        "block": pa.int64(),
        "positions": pa.binary(),
        "lexicon": pa.list_(pa.string()),
    }

    def make_batch(n_rows: int, **columns: pa.Array) -> pa.RecordBatch:
        nulls = {name: pa.nulls(n_rows, dtype) for name, dtype in types.items()}
        return pa.record_batch(nulls | columns | {"block": np.full(n_rows, block_id)})

    words = batch["words"].flatten().dictionary_encode()
    indices = words.indices.to_numpy()
    bounds = counts_to_offsets(pc.list_value_length(batch["words"]).to_numpy())
    counts = np.zeros(len(words.dictionary), np.int64)
    np.add.at(counts, indices, 1)
    # Frequent words get the shortest varints. Ties are sorted by word for better compression.
    entries = pa.table({"count": counts, "word": words.dictionary})
    order = pc.sort_indices(
        entries, [("count", "descending"), ("word", "ascending")]
    ).to_numpy()
    yield make_batch(
        1,
        lexicon=pa.ListArray.from_arrays([0, len(order)], words.dictionary.take(order)),
    )

    ranks = np.argsort(order)
    for start in range(0, len(batch), _TEXTS_PER_BATCH):
        offsets = bounds[start : start + _TEXTS_PER_BATCH + 1]
        positions = encode_varints(
            ranks[indices[offsets[0] : offsets[-1]]], offsets - offsets[0]
        )
        yield make_batch(
            len(positions),
            row=batch["row"].slice(start, _TEXTS_PER_BATCH),
            positions=positions,
        )


def group_ids_by_block(ids: pa.ListArray, locations: pa.ListArray) -> pa.RecordBatch:
    """Group words' token IDs by their (block, position) locations: one row per block, with three varint lists."""
    block, position = (field.to_numpy() for field in locations.flatten().flatten())
    order = np.lexsort((position, block))
    sorted_ids = ids.take(pc.list_parent_indices(locations).take(order))
    blocks, block_starts = np.unique(block[order], return_index=True)
    bounds = np.append(block_starts, len(order))
    offsets = sorted_ids.offsets.to_numpy()
    encoded = {
        "positions": encode_varints(position[order], bounds),
        "n_ids": encode_varints(np.diff(offsets), bounds),
        "ids": encode_varints(sorted_ids.values.to_numpy(), offsets[bounds]),
    }
    return pa.record_batch({"block": blocks, **encoded})


def spell_out(texts: pa.Table, dealt: pa.Table) -> pa.Table:
    """Replace the lexicon positions in a block's texts with the corresponding token IDs from `dealt`."""

    def decode_column(name: str) -> np.ndarray:
        return np.concatenate(
            [
                decode_varints(dealt[name][part]).values
                for part in iter_batch_slices(dealt[name])
            ]
        )

    id_lookup = pa.ListArray.from_arrays(
        counts_to_offsets(decode_column("n_ids")).astype(np.int32), decode_column("ids")
    )
    id_lookup = id_lookup.take(np.argsort(decode_column("positions")))
    chunks = []
    for part in iter_batch_slices(texts["positions"]):
        positions = decode_varints(texts["positions"][part])
        ids_per_word = id_lookup.take(positions.values)
        ids = pa.ListArray.from_arrays(
            ids_per_word.offsets.take(positions.offsets), ids_per_word.values
        )
        id_bytes = from_byte_buffer(
            ids.values.to_numpy().astype("<i4", copy=False), 4 * ids.offsets.to_numpy()
        )
        chunks.append(
            pa.table({"row": texts["row"][part], "ids": ids, "id_bytes": id_bytes})
        )
    return pa.concat_tables(chunks)
