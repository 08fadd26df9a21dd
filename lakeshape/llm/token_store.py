"""Token ids of documents as raw binary shards with constant-time keyed access.

A store is a folder of shard pairs and a manifest.  ``<shard>.ids`` holds the
ids of its documents back to back (little-endian, 16 bits each where the
vocabulary allows, else 32), in ascending key order.  ``<shard>.idx`` (a NumPy
archive) maps a key to its place: a minimal perfect hash with fingerprints
gives the key's slot, ``first`` the first record of that slot, and ``bounds``
the record's limits in the id file.  Documents without a key have shards of their
own, which can be read through but not looked up.  The manifest is a Parquet table naming
the shards that belong to the store; files of failed or repeated task attempts
are not in it.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.llm.perfect_hash import PerfectHash
from lakeshape.llm.staging import bound_batches
from lakeshape.llm.tokenizing import encoder
from lakeshape.session import file_store, lake_table, scratch_path, task_location

END_ID = 1
SHARD_TOKENS = 1 << 25
_MANIFEST = "shard string, width int, keyed boolean, first_key long, n_docs long, n_tokens long"
_RECORDS = "doc_id long, start long, n_tokens long, ids_crc32 long"


class _ShardWriter:
    """Writes one shard: ids as they come, the index when it closes."""

    def __init__(self, folder: str, dtype: str, keyed: bool):
        self.name, self.folder, self.dtype, self.keyed = uuid.uuid4().hex, folder, np.dtype(dtype), keyed
        self.store, base = file_store(folder)
        self.base = f"{base}/{self.name}"
        self.out = self.store.open_output_stream(f"{self.base}.ids")
        self.keys: list[int] = []
        self.bounds = [0]

    def add(self, key: int, ids: bytes) -> None:
        self.out.write(ids)
        self.keys.append(key)
        self.bounds.append(self.bounds[-1] + len(ids) // self.dtype.itemsize)

    def close(self) -> tuple:
        self.out.close()
        keys = np.array(self.keys, np.int64)
        distinct, first = np.unique(keys, return_index=True)
        table = PerfectHash.build(distinct)
        places = np.empty(len(distinct), np.int64)
        places[table.lookup(distinct)] = first
        index = io.BytesIO()
        np.savez(index, bits=table.bits, sizes=table.sizes, prints=table.prints, first=places,
                 bounds=np.array(self.bounds, np.int64), keys=keys)
        with self.store.open_output_stream(f"{self.base}.idx") as out:
            out.write(index.getbuffer())
        return self.name, self.dtype.itemsize, self.keyed, self.keys[0], len(self.keys), self.bounds[-1]


class TokenShard:
    """Keyed reading of one shard."""

    def __init__(self, folder: str, shard: str, width: int):
        self.store, base = file_store(folder)
        self.path, self.dtype = f"{base}/{shard}.ids", np.dtype(f"<u{width}")
        with self.store.open_input_file(f"{base}/{shard}.idx") as src:
            parts = np.load(io.BytesIO(src.read()))
        self.table = PerfectHash(parts["bits"], parts["sizes"], parts["prints"])
        self.first, self.bounds, self.keys = parts["first"], parts["bounds"], parts["keys"]

    def records(self, key: int) -> range:
        """The record numbers of a key (several where it repeats, none where it is absent)."""
        slot = int(self.table.lookup(np.array([key], np.int64))[0])
        if slot < 0 or self.keys[self.first[slot]] != key:
            return range(0)
        at = end = int(self.first[slot])
        while end < len(self.keys) and self.keys[end] == key:
            end += 1
        return range(at, end)

    def ids(self, record: int) -> np.ndarray:
        lo, hi = int(self.bounds[record]), int(self.bounds[record + 1])
        with self.store.open_input_file(self.path) as src:
            return np.frombuffer(src.read_at((hi - lo) * self.dtype.itemsize, lo * self.dtype.itemsize), self.dtype)


class TokenStore:
    """Keyed reading of a whole store: the manifest tells the shard, the shard's index the place."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = task_location(spark, path)
        # One row for each shard of tens of millions of ids.
        rows = _manifest(spark, path).where("keyed").orderBy("first_key").collect()
        self.shards, self.first_keys = rows, [r.first_key for r in rows]
        self.open: dict[str, TokenShard] = {}

    def documents(self, key: int) -> list[np.ndarray]:
        """The ids of every document with this key, none if it is absent."""
        at = bisect_right(self.first_keys, key) - 1
        if at < 0:
            return []
        row = self.shards[at]
        shard = self.open.setdefault(row.shard, TokenShard(self.folder, row.shard, row.width))
        return [shard.ids(record) for record in shard.records(key)]


def _manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MANIFEST).parquet(f"{path}/manifest")


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode every document, append ``end_id``, and write the store; returns its manifest.

    ``docs`` needs ``doc_id`` and ``text`` (other columns are ignored).  Null and
    empty texts hold the end id alone.  Rows that share an id become records of
    their own, side by side; rows without an id have no key and are left out.
    An empty table gives a store without shards.
    """
    from tokenizers import Tokenizer

    size = Tokenizer.from_file(tokenizer_file).get_vocab_size()
    dtype = "<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4"
    folder = task_location(docs.sparkSession, path)
    store, base = file_store(folder)
    store.create_dir(base, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer_file, dtype).encode, np.array([end_id], dtype).tobytes()
        shard, last, done = None, None, []
        for batch in batches:
            for keyed, key, text in zip(batch["keyed"].tolist(), batch["doc_id"].tolist(), batch["text"].tolist(), strict=True):
                full = shard and shard.bounds[-1] >= shard_tokens and (key != last or not keyed)
                if shard and (full or keyed != shard.keyed):
                    done.append(shard.close())
                    shard = None
                shard = shard or _ShardWriter(folder, dtype, keyed)
                shard.add(key, encode(text) + end)
                last = key
        if shard:
            done.append(shard.close())
        if done:
            yield pd.DataFrame(done, columns=["shard", "width", "keyed", "first_key", "n_docs", "n_tokens"])

    bound_batches(docs.sparkSession)
    # Records without a key are dealt out and ordered by a hash of their text instead.
    rows = docs.select(F.col("doc_id").isNotNull().alias("keyed"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    order = [F.desc("keyed"), "doc_id"]
    manifest = rows.repartitionByRange(*order).sortWithinPartitions(*order, "text").mapInPandas(write, _MANIFEST)
    manifest.write.parquet(f"{path}/manifest")
    return _manifest(docs.sparkSession, path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored record, read from the shard files through their key index.

    ``doc_id`` is null for records without a key.  ``start`` counts the ids of all records before it in the whole store;
    ``ids_crc32`` is taken over the ids as little-endian 32-bit integers.
    """
    # One row per shard (tens of millions of ids), so ordering them is small work.
    manifest, folder = _manifest(spark, path), task_location(spark, path)
    before = Window.orderBy(F.desc("keyed"), "first_key", "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                shard = TokenShard(folder, row.shard, row.width)
                with shard.store.open_input_stream(shard.path) as src:
                    yield _digests(shard, src, row.base).assign(keyed=row.keyed)

    # A stated number: adaptive execution would gather the few manifest rows, and with them all reading, in one task.
    records = shards.repartition(max(1, manifest.count())).mapInPandas(read, f"{_RECORDS}, keyed boolean")
    return records.withColumn("doc_id", F.when(F.col("keyed"), F.col("doc_id"))).drop("keyed")


def _digests(shard: TokenShard, src, base: int) -> pd.DataFrame:
    slots = shard.table.lookup(shard.keys)
    repeats = np.arange(len(shard.keys)) - np.searchsorted(shard.keys, shard.keys)
    records = shard.first[slots] + repeats
    sizes = np.diff(shard.bounds)[records]
    crcs = [zlib.crc32(np.frombuffer(src.read(int(n) * shard.dtype.itemsize), shard.dtype).astype("<u4"))
            for n in sizes]
    return pd.DataFrame({"doc_id": shard.keys, "start": base + shard.bounds[records],
                         "n_tokens": sizes, "ids_crc32": crcs})


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_store_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write all documents as a token store and return what its files hold per document."""
    path = scratch_path(spark, "token-store")
    write_token_store(lake_table(spark, lake_dir, "documents"), path, default_tokenizer())
    return read_token_store(spark, path)
