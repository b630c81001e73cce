"""Token ids in raw binary shards, with constant-time access by document id.

A store is a directory with this layout:

- ``shards/<name>.bin``: raw little-endian token ids for a range of documents in ascending order.
  Ids are 16-bit if the vocabulary fits, otherwise 32-bit.
- ``index/<name>.idx``: one hash partition of the index. It contains the 32-bit pilots of a minimal
  perfect hash, followed by one ``INDEX_RECORD_DTYPE`` record per slot.
- ``documents``: a Parquet table of document ids and their locations, for scans and joins.
- ``manifest.json``: the id type and the index files. It is written last and commits the store.

A lookup takes three reads regardless of store size: a pilot, a record and the token ids. The
record's fingerprint distinguishes the stored key from an unknown key that hashes to the same slot.

Each task attempt uses unique file names, and only files from attempts that Spark commits are
referenced. A lost executor may therefore leave an orphaned file, but cannot corrupt the store.
"""

import json
import math
import secrets
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from cursus.llm.batches import (
    WorkerSingleton,
    iter_text_slices,
    lengths_to_offsets,
    iter_row_slices,
    find_run_boundaries,
)
from cursus.llm.frames import (
    deduplicate_by_id,
    read_table,
    with_exclusive_running_total,
)
from cursus.llm.hashing import PerfectHash, bucket_count, bucket_indices, slot_indices
from cursus.llm.token_ids import (
    ID_TYPE,
    CachingSegmentEncoder,
    to_ids_array,
    ids_type,
    resolve_tokenizer_path,
)
from cursus.runtime.filesystem import FileSystem
from cursus.runtime.scratch import (
    intermediate_scope,
    materialize_with_metrics,
    new_scratch_path,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
KEYS_PER_INDEX_FILE = 1 << 18
INDEX_RECORD_DTYPE = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("shard", "<i8"),
        ("offset", "<i8"),
        ("n_tokens", "<i8"),
        ("start", "<i8"),
    ]
)

_Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
_PILOT_DTYPE = np.dtype("<i4")
_LOCATION_FIELDS = INDEX_RECORD_DTYPE.names[1:]
_SPARK_HASH_SEED = 42
_SEGMENTS_PER_CALL = 256
_MAX_READ_GAP_BYTES = 16 << 10
_IDS_PER_CHUNK = 1 << 22


@dataclass(frozen=True)
class TokenStore:
    """A committed token store. ``index`` lists the file id and key count of each index partition."""

    root: str
    id_type: str
    index: list[tuple[int, int]]

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` if not found. No Spark session is required."""
        is_stored, records = self._locate(np.array([_fingerprint(doc_id)], np.int64))
        return self._payloads(records) if is_stored[0] else None

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return spark.read.schema("doc_id long").parquet(f"{self.root}/documents")

    def read(
        self, keys: DataFrame, id_column: str = "doc_id", packed: bool = False
    ) -> DataFrame:
        """Look up ``(doc_id, start, n_tokens, token_ids)`` for each distinct key using the index.

        ``start`` is the total token count of all stored documents with a lower id. Null and unknown
        keys are dropped. Keys are partitioned by index file and then by shard location, so each
        read serves many keys. The token ids themselves are never shuffled.
        """

        def locate_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_stored, records = self._locate(batch["fingerprint"].to_numpy())
                locations = {name: records[name] for name in _LOCATION_FIELDS}
                yield pa.record_batch({"doc_id": batch["doc_id"], **locations}).filter(
                    is_stored
                )

        def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_row_slices(
                    batch["n_tokens"].to_numpy() * ID_TYPE.itemsize
                ):
                    locations = {
                        name: batch[name][row_slice].to_numpy()
                        for name in _LOCATION_FIELDS
                    }
                    ids = to_ids_array(
                        self._payloads(locations),
                        lengths_to_offsets(locations["n_tokens"]),
                        packed,
                    )
                    metadata = batch[row_slice].select(["doc_id", "start", "n_tokens"])
                    yield metadata.append_column("token_ids", ids)

        partition_id = F.pmod("fingerprint", len(self.index))
        schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type(packed)}"
        return (
            keys.select(F.col(id_column).cast("long").alias("doc_id"))
            .dropna()
            .distinct()
            .withColumn("fingerprint", F.xxhash64("doc_id"))
            .repartition(partition_id)
            .sortWithinPartitions(partition_id)
            .mapInArrow(
                locate_documents,
                ", ".join(f"{name} long" for name in ("doc_id", *_LOCATION_FIELDS)),
            )
            .repartition("shard", F.floor(F.col("offset") / _IDS_PER_CHUNK))
            .sortWithinPartitions("start")
            .mapInArrow(fetch_tokens, schema)
        )

    def _locate(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each key is stored, along with the index record in its slot."""
        records = np.zeros(len(fingerprints), INDEX_RECORD_DTYPE)
        is_stored = np.zeros(len(fingerprints), bool)
        partition_ids = fingerprints % len(self.index)
        for partition_id in np.unique(partition_ids):
            file_id, n_keys = self.index[partition_id]
            if n_keys == 0:
                continue
            in_partition = partition_ids == partition_id
            keys = fingerprints[in_partition]
            filesystem, path = _resolve_file_path(self.root, "index", file_id)
            with filesystem.open_input_file(path) as file:
                pilots = _read_items(file, _PILOT_DTYPE, bucket_indices(keys, n_keys))
                records_offset = bucket_count(n_keys) * _PILOT_DTYPE.itemsize
                records[in_partition] = _read_items(
                    file,
                    INDEX_RECORD_DTYPE,
                    slot_indices(keys, pilots, n_keys),
                    records_offset,
                )
            is_stored[in_partition] = records["fingerprint"][in_partition] == keys
        return is_stored, records

    def _payloads(self, locations: np.ndarray | dict[str, np.ndarray]) -> np.ndarray:
        chunks = []
        for start, stop in pairwise(find_run_boundaries(locations["shard"])):
            offsets = locations["offset"][start:stop]
            counts = locations["n_tokens"][start:stop]
            filesystem, path = _resolve_file_path(
                self.root, "shards", locations["shard"][start]
            )
            with filesystem.open_input_file(path) as file:
                chunks.append(
                    _read_items(file, np.dtype(self.id_type), offsets, counts=counts)
                )
        return np.concatenate(chunks)


def open_token_store(spark: SparkSession, root: str) -> TokenStore:
    filesystem = FileSystem(spark, root)
    return TokenStore(
        filesystem.qualify(root),
        **json.loads(filesystem.read_text(f"{root}/manifest.json")),
    )


def write_token_store(
    documents: DataFrame,
    root: str,
    tokenizer: str | Path,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    keys_per_index_file: int = KEYS_PER_INDEX_FILE,
) -> TokenStore:
    """Encode full texts with a ``tokenizers`` file, append ``end_id`` and write a new store.

    Texts are range-partitioned by id in a single shuffle, and each partition becomes a shard.
    Special token strings are encoded as ordinary text. A null or empty text is stored as ``end_id``
    alone. Rows are deduplicated by id, keeping the text that sorts first. Rows with a null id cannot
    be indexed and are dropped, and other columns are ignored. Empty input produces an empty store.

    ``root`` must not already contain a store and must be accessible to Arrow from every executor.
    """
    spark = documents.sparkSession
    filesystem = FileSystem(spark, root)
    root = filesystem.qualify(root)
    definition = Path(tokenizer).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.make_valid_utf8(text).alias("text"),
    ).filter(F.col("doc_id").isNotNull())

    for folder in ("shards", "index"):
        filesystem.make_folder(f"{root}/{folder}")
    encoder = WorkerSingleton(spark, _build_tokenizers_encoder, definition)
    locations = _write_shards(
        deduplicate_by_id(texts, "doc_id", "text"), root, encoder, end_id, id_type
    )
    locations.write.parquet(f"{root}/documents")
    with intermediate_scope(spark):
        locations = spark.read.schema(locations.schema).parquet(f"{root}/documents")
        store = TokenStore(
            root, id_type, _write_index(locations, root, keys_per_index_file)
        )
    manifest = {name: value for name, value in asdict(store).items() if name != "root"}
    filesystem.create_text(f"{root}/manifest.json", json.dumps(manifest))
    return store


def _build_tokenizers_encoder(definition: str) -> _Encode:
    """Build a ``tokenizers`` encoder, using segment caching when that produces the same ids."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def tokenize(text: str | list[str]) -> np.ndarray:
        (encoding,) = tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = list(map(tokenize, texts.to_pylist()))
        return np.concatenate(ids), lengths_to_offsets(np.array(list(map(len, ids))))

    def encode_segments(segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments. Tokens cover each segment exactly, so byte lengths give the offsets."""
        starts = range(0, len(segments), _SEGMENTS_PER_CALL)
        ids = np.concatenate(
            [tokenize(segments[start : start + _SEGMENTS_PER_CALL]) for start in starts]
        )
        segment_lengths = np.fromiter(map(len, map(str.encode, segments)), np.int64)
        return ids, np.searchsorted(
            lengths_to_offsets(token_lengths[ids]), lengths_to_offsets(segment_lengths)
        )

    return (
        CachingSegmentEncoder(encode_segments).encode
        if _is_byte_level(tokenizer)
        else encode_texts
    )


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with the standard pre-tokenizer regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and isinstance(model, models.BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _write_shards(
    texts: DataFrame,
    root: str,
    encoder: WorkerSingleton[_Encode],
    end_id: int,
    id_type: str,
) -> DataFrame:
    """Return each document's location. Evaluating the result writes the shards as a side effect."""

    def encode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for text_slice in iter_text_slices(batch["text"]):
                ids, offsets = encoder.get()(text_slice)
                slice_doc_ids = doc_ids[: len(text_slice)]
                doc_ids = doc_ids[len(text_slice) :]
                yield slice_doc_ids, np.insert(ids, offsets[1:], end_id), np.diff(
                    offsets
                ) + 1

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_id, n_written = _generate_file_id(), 0
        filesystem, path = _resolve_file_path(root, "shards", file_id)
        with filesystem.open_output_stream(path) as shard:
            for doc_ids, ids, lengths in encode_batches(batches):
                shard.write(ids.astype(id_type))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "shard": np.full(len(doc_ids), file_id),
                        "offset": n_written + lengths_to_offsets(lengths)[:-1],
                        "n_tokens": lengths,
                    }
                )
                n_written += len(ids)

    return (
        texts.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write_shard, "doc_id long, shard long, offset long, n_tokens long")
    )


def _write_index(
    locations: DataFrame, root: str, keys_per_file: int
) -> list[tuple[int, int]]:
    shards, metrics = materialize_with_metrics(
        locations.groupBy("shard").agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("size"),
        ),
        n_documents=F.sum("n_documents"),
        n_shards=F.count("*"),
    )
    shard_offsets = with_exclusive_running_total(
        shards, [], ["first_id"], "size"
    ).select("shard", "total_before")
    n_partitions = max(
        math.ceil((metrics["n_documents"] or 1) / keys_per_file), metrics["n_shards"]
    )

    def write_index_file(entries: pa.Table) -> pa.Table:
        keys = entries["fingerprint"].to_numpy()
        perfect_hash = PerfectHash.build(keys)
        slots = perfect_hash.slots(keys)
        records = np.zeros(len(keys), INDEX_RECORD_DTYPE)
        for field in INDEX_RECORD_DTYPE.names:
            records[field][slots] = entries[field].to_numpy()
        file_id = _generate_file_id()
        filesystem, path = _resolve_file_path(root, "index", file_id)
        with filesystem.open_output_stream(path) as file:
            file.write(
                perfect_hash.pilots.astype(_PILOT_DTYPE).tobytes() + records.tobytes()
            )
        return pa.table(
            {"part": entries["part"][:1], "name": [file_id], "size": [len(keys)]}
        )

    index_files = (
        locations.join(shard_offsets, "shard")
        .withColumn("fingerprint", F.xxhash64("doc_id"))
        .withColumn("start", F.col("total_before") + F.col("offset"))
        .select(
            F.pmod("fingerprint", n_partitions).alias("part"), *INDEX_RECORD_DTYPE.names
        )
        .groupBy("part")
        .applyInArrow(write_index_file, "part long, name long, size long")
    )
    partitions = {
        partition_id: (file_id, n_keys)
        for partition_id, file_id, n_keys in index_files.collect()
    }
    return [
        partitions.get(partition_id, (0, 0)) for partition_id in range(n_partitions)
    ]


def _fingerprint(doc_id: int) -> int:
    """Compute Spark's ``xxhash64``. It is bijective on 64-bit keys, ruling out false positives."""
    digest = xxhash.xxh64_digest(np.array(doc_id, "<i8").tobytes(), _SPARK_HASH_SEED)
    return int.from_bytes(digest, signed=True)


def _generate_file_id() -> int:
    return secrets.randbits(63)


def _resolve_file_path(
    root: str, folder: str, file_id: int
) -> tuple[fs.FileSystem, str]:
    suffix = "bin" if folder == "shards" else "idx"
    return fs.FileSystem.from_uri(
        quote(f"{root}/{folder}/{file_id:016x}.{suffix}", safe=":/@")
    )


def _read_items(
    file: pa.NativeFile,
    dtype: np.dtype,
    start_indices: np.ndarray,
    base_offset: int = 0,
    counts: np.ndarray | int = 1,
) -> np.ndarray:
    """Read item ranges from the array at byte ``base_offset``, coalescing nearby reads."""
    order = np.argsort(start_indices)
    starts = base_offset + start_indices[order] * dtype.itemsize
    stops = base_offset + (start_indices + counts)[order] * dtype.itemsize
    read_groups = lengths_to_offsets(starts[1:] - stops[:-1] > _MAX_READ_GAP_BYTES)
    chunks = [b""] * len(start_indices)
    for group_start, group_stop in pairwise(find_run_boundaries(read_groups)):
        read_offset = starts[group_start]
        data = file.read_at(stops[group_stop - 1] - read_offset, read_offset)
        for i in range(group_start, group_stop):
            chunks[order[i]] = data[starts[i] - read_offset : stops[i] - read_offset]
    return np.frombuffer(b"".join(chunks), dtype)


def stored_token_checksums(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_folder: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write a token store, read it back, and return each document's token range and checksum.

    Without ``output``, the store is temporary and is deleted when the application exits.
    """
    root = output or new_scratch_path(spark, "tokens")
    documents = read_table(spark, source, "documents")
    write_token_store(
        documents,
        root,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_folder),
        end_id,
    )
    if not output:
        FileSystem(spark, root).remove_at_exit(root)
    store = open_token_store(spark, root)
    return store.read(store.keys(spark), packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
