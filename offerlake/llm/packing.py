"""Pack tokenized documents into sequences using Karmarkar-Karp multiway differencing.

Documents are hash-partitioned into pools of a few hundred sequences' worth, and each pool is tokenized and
packed by one task. A document longer than a sequence is split into full sequences and a remainder. A pool's
remainders are packed into windows of nearly equal length, using as few windows as will hold them.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.batches import (
    ROW_OVERHEAD_BYTES,
    binary_array,
    sizes_to_offsets,
    segment_starts,
    segment_ids,
    concat_ranges,
    release_memory,
    estimate_row_bytes,
    segment_sums,
)
from offerlake.llm.tokenizing import (
    SLICE_BYTES,
    WordFunction,
    WordValues,
    make_cached_word_mapper,
    load_tokenizer,
)
from offerlake.runtime import limit_arrow_batch_size, get_shuffle_partitions

PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
TOKEN_ID_DTYPE = np.dtype("<u4")
POOLS_PER_TASK = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    max_padding: float | None = 0.01,
    pool_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Pack ``(doc_id, text)`` into sequences of at most ``capacity`` tokens, returning one row per document piece.

    Each document is encoded with the ``tokenizers`` library and terminated with ``end_id``, for a total of
    ``doc_tokens`` tokens. A piece holds ``length`` tokens from ``start`` as little-endian 32-bit ``ids``, placed at
    ``offset`` in sequence ``sequence_id``. Every token is in exactly one piece. Sequence ids are unique but not consecutive.

    Documents that fit in a sequence are not split, unless their pool would then exceed its minimum sequence count
    by more than the fraction ``max_padding``. With None they are never split, and sequences are added until they fit.
    The result is independent of the input partitioning.
    Every row is a document, including duplicates and rows with a null id. Null or empty text encodes to just ``end_id``.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    limit_arrow_batch_size(spark)
    encode_words = make_cached_word_mapper(spark, tokenizer_file, _make_word_encoder)
    total_bytes = texts.agg(
        F.sum(F.zeroifnull(F.octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES)
    ).first()[0]
    num_pools = math.ceil((total_bytes or 1) / pool_bytes)
    num_partitions = min(
        num_pools,
        max(get_shuffle_partitions(spark), math.ceil(num_pools / POOLS_PER_TASK)),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for pool, rows in _iter_pools(batches, 2 * pool_bytes):
            ids, sizes = _concat_token_ids(
                encode_words(rows["text"].fill_null("")), end_id
            )
            doc_index, start, length, sequence, offset = plan_packing(
                sizes, capacity, max_padding
            )
            sequence += max(next_id, pool << 32)
            next_id = int(sequence.max()) + 1
            piece_ids = binary_array(
                sizes_to_offsets(length) * TOKEN_ID_DTYPE.itemsize, ids
            ).cast(pa.binary())
            columns = [
                rows["doc_id"].take(doc_index),
                start,
                length,
                piece_ids,
                sizes[doc_index],
                sequence,
                offset,
            ]
            yield pa.record_batch(
                columns, [field.split()[0] for field in PIECES_SCHEMA.split(", ")]
            )
        release_memory()

    hashed_df = texts.withColumn("lot", F.xxhash64("doc_id", "text")).withColumn(
        "pool", F.pmod("lot", F.lit(num_pools))
    )
    partitioned_df = hashed_df.repartitionById(
        num_partitions, (F.col("pool") % num_partitions).cast("int")
    )
    return (
        partitioned_df.sortWithinPartitions("pool", "lot")
        .drop("lot")
        .mapInArrow(pack_partition, PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into ``(sequence_id, n_tokens, piece_lengths, ids)``.

    ``ids`` is padded to ``capacity`` with ``pad_id``, unless ``n_tokens`` is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    padded_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * TOKEN_ID_DTYPE.itemsize
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_ids = F.rpad(
        ids,
        padded_bytes.cast("int"),
        F.lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")),
    )
    lengths = F.col("parts.length").alias("piece_lengths")
    return sequences.select("sequence_id", "n_tokens", lengths, padded_ids.alias("ids"))


def karmarkar_karp_partition(lengths: np.ndarray, num_windows: int) -> np.ndarray:
    """Assign each item to a window so that the window sums are nearly equal (Karmarkar and Karp, 1982).

    Every item starts as a partial partition with one non-empty window. The two most imbalanced partitions are
    merged, pairing the largest window of one with the smallest of the other, until one partition remains.
    A partition stores only its non-empty windows, largest first, each as its sum and a representative item.
    """
    parents = np.arange(len(lengths))
    heap = [
        (-size, item, np.array([size]), np.array([item]))
        for item, size in enumerate(lengths.tolist())
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, partition_id, sums, roots), (_, _, other_sums, other_roots) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        # Pair the other partition's largest windows with this one's empty windows, and the rest with its non-empty ones in reverse.
        num_empty = num_windows - len(sums)
        overlap = slice(num_windows - len(other_sums), len(sums))
        parents[other_roots[num_empty:][::-1]] = roots[overlap]
        sums = np.concatenate([sums, other_sums[:num_empty]])
        roots = np.concatenate([roots, other_roots[:num_empty]])
        sums[overlap] += other_sums[num_empty:][::-1]
        order = np.argsort(-sums, kind="stable")
        sums, roots = sums[order], roots[order]
        heapq.heappush(
            heap,
            (
                int(sums[-1] if len(sums) == num_windows else 0) - int(sums[0]),
                partition_id,
                sums,
                roots,
            ),
        )
    while ((grandparents := parents[parents]) != parents).any():
        parents = grandparents
    return np.unique(parents, return_inverse=True)[1]


def pack_into_windows(
    lengths: np.ndarray, capacity: int, most: int
) -> np.ndarray | None:
    """Run :func:`karmarkar_karp_partition`, adding windows until none exceeds ``capacity``.

    Return None if the items still don't fit at the limit of ``most`` windows.
    """
    num_windows = math.ceil(lengths.sum() / capacity)
    while True:
        window_ids = karmarkar_karp_partition(lengths, num_windows)
        max_window_size = np.bincount(window_ids, lengths).max(initial=0)
        if max_window_size <= capacity:
            return window_ids
        if num_windows >= most:
            return None
        num_windows = min(most, math.ceil(num_windows * max_window_size / capacity))


def plan_packing(
    sizes: np.ndarray, capacity: int, max_padding: float | None
) -> tuple[np.ndarray, ...]:
    """Split and pack documents of the given ``sizes``; return each piece's document, start, length, sequence and offset."""
    min_sequences = math.ceil(sizes.sum() / capacity)
    full_counts, remainders = np.divmod(sizes, capacity)
    max_windows = (
        len(sizes)
        if max_padding is None
        else min_sequences + int(min_sequences * max_padding) - int(full_counts.sum())
    )
    max_piece_length, window_ids = capacity, None
    while window_ids is None:
        piece_counts = full_counts + -(-remainders // max_piece_length)
        doc_index = segment_ids(piece_counts)
        piece_index = concat_ranges(0, piece_counts)
        is_full = piece_index < full_counts[doc_index]
        start = piece_index * capacity - np.maximum(
            piece_index - full_counts[doc_index], 0
        ) * (capacity - max_piece_length)
        length = np.where(
            is_full, capacity, np.minimum(max_piece_length, sizes[doc_index] - start)
        )
        # A small pool may need a near-perfect fit. Allow one extra sequence to avoid excessive fragmentation.
        window_ids = pack_into_windows(
            length[~is_full], capacity, max_windows + (max_piece_length < capacity // 4)
        )
        max_piece_length = -(-max_piece_length // 2)

    sequence = np.cumsum(is_full) - 1
    sequence[~is_full] = window_ids + full_counts.sum()
    order = np.argsort(sequence, kind="stable")
    offset = np.empty_like(length)
    sequence_lengths = np.bincount(sequence, length).astype(np.int64)
    offset[order] = (
        segment_starts(length[order])
        - segment_starts(sequence_lengths)[sequence[order]]
    )
    return doc_index, start, length, sequence, offset


def _iter_pools(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each pool with its rows. A pool skewed by duplicate rows is split into chunks of about ``limit`` bytes."""

    def iter_keyed_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        last_pool, bytes_seen = None, 0
        for batch in batches:
            keys = []
            for pool, row_bytes in zip(
                batch["pool"].to_numpy().tolist(),
                estimate_row_bytes(batch["text"]).tolist(),
            ):
                bytes_seen = bytes_seen if pool == last_pool else 0
                last_pool = pool
                keys.append((pool, bytes_seen // limit))
                bytes_seen += row_bytes
            for key, indices in groupby(range(len(keys)), keys.__getitem__):
                indices = list(indices)
                yield key, batch.slice(indices[0], len(indices))

    for (pool, _), slices in groupby(
        iter_keyed_slices(), lambda keyed_slice: keyed_slice[0]
    ):
        yield pool, pa.concat_batches([rows for _, rows in slices])


def _concat_token_ids(words: WordValues, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts, each terminated by ``end_id``, and the token count per text."""
    entries = [*words.distinct, end_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")]
    lengths = (
        np.fromiter(map(len, entries), np.int64, len(entries))
        // TOKEN_ID_DTYPE.itemsize
    )
    entry_indices = np.insert(
        words.indices, np.cumsum(words.sizes), len(words.distinct)
    )
    ids = np.frombuffer(b"".join(entries), TOKEN_ID_DTYPE)[
        concat_ranges(segment_starts(lengths)[entry_indices], lengths[entry_indices])
    ]
    return ids, segment_sums(lengths[entry_indices], words.sizes + 1)


def _make_word_encoder(definition: str) -> WordFunction:
    tokenizer = load_tokenizer(definition)

    def encode(words: list[str]) -> list[bytes]:
        encoded = []
        for batch in batched(words, 256):
            tokens = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            data = np.array(tokens.ids, TOKEN_ID_DTYPE).tobytes()
            offsets = (
                np.searchsorted(tokens.word_ids, range(len(batch) + 1))
                * TOKEN_ID_DTYPE.itemsize
            )
            encoded += [data[start:end] for start, end in pairwise(offsets.tolist())]
        return encoded

    return encode
