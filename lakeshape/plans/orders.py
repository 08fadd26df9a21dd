"""Order normalization: nested order documents split into flat tables.

An order document carries four lineage columns from the replication stream,
61 scalar order fields, a billing address struct and three arrays of structs
(shipping addresses, coupons, product lines); product lines nest two more
arrays (applied discounts, chosen options).  Each flat table is a projection
or generator over the documents: no shuffle, no Python, one pipelined stage.

Every stored version of an order and every repeated line are kept by the flat
tables; the ``current`` tables keep only each order's latest version.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshape.operators.nested import (
    explode_array, flatten_struct, project_array_field, select_fields, select_nested_fields, unnest,
    unnest_keep_parent,
)
from lakeshape.operators.profile import as_json, field_profile, schema_paths
from lakeshape.operators.relational import latest_per_key, pick, table_transform
from lakeshape.operators.sampling import uniform_sample
from lakeshape.schemas import (
    BILLING_FIELDS, COUPON_FIELDS, DISCOUNT_FIELDS, HEADER_ORDER_FIELDS, LINE_FIELDS, LINEAGE,
    OPTION_FIELDS, ORDER_DOC_SCHEMA, ORDER_FIELDS, SHIPPING_FIELDS,
)
from lakeshape.session import configure_jobs, drop_scratch, lake_table, pin_utc, scratch_path
from lakeshape.sinks.files import read_json, read_text_file, sample_tap, write_json, write_schema, write_text_file
from lakeshape.sources.files import path_exists, read_lines, read_order_docs
from lakeshape.sources.ledger import RunLedger

TABLES = [
    "order_shipping_addresses", "order_header", "order_coupons", "order_lines",
    "order_line_discounts",
]
BILLING_WITH_FORM = BILLING_FIELDS[:-1] + ["form_fields", "zip"]
SHORT_HEADER = LINEAGE + [f for f in ORDER_FIELDS if f in HEADER_ORDER_FIELDS] + BILLING_FIELDS
SHORT_HEADER_WITH_FORM = (LINEAGE + [f for f in ORDER_FIELDS if f in HEADER_ORDER_FIELDS]
                          + BILLING_WITH_FORM)
VERSION_ORDER = ["_sdc_sequence", "_sdc_batched_at", "_sdc_received_at"]


def documents(order_lines_df: DataFrame) -> DataFrame:
    """Usable documents: every line that parsed, repeats and versions included."""
    return order_lines_df.where(F.col("_corrupt_record").isNull())


def rejects(order_lines_df: DataFrame) -> DataFrame:
    """Order file lines that are not usable documents, with a reason each.

    ``malformed`` when the line did not parse, else ``missing_id`` when the
    document has no id.  Repeated lines give repeated rows.
    """
    reason = (F.when(F.col("_corrupt_record").isNotNull(), F.lit("malformed"))
              .when(F.col("id").isNull(), F.lit("missing_id")))
    return (order_lines_df.select("source_file", F.col("_corrupt_record").alias("raw_line"),
                                  reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def _present(df: DataFrame, names):
    have = set(df.columns)
    return [n for n in names if n in have]


def shipping_addresses(docs: DataFrame) -> DataFrame:
    """One row per shipping address: lineage, then the 29 address fields."""
    return unnest(docs, "shipping_addresses", LINEAGE, SHIPPING_FIELDS)


def header(docs: DataFrame, form_fields: bool = False) -> DataFrame:
    """One row per document: lineage, all 61 scalar order fields, billing fields.

    A null billing address gives null billing columns; the row stays.  With
    ``form_fields`` the billing address's free-form fields are kept as a
    nested list just before ``zip``.
    """
    billing = BILLING_WITH_FORM if form_fields else BILLING_FIELDS
    return docs.select(*LINEAGE, *_present(docs, ORDER_FIELDS),
                       *[F.col(f"billing_address.{f}").alias(f) for f in billing])


def short_header(docs: DataFrame, form_fields: bool = False) -> DataFrame:
    """The header's everyday columns: lineage, 20 order fields, billing fields."""
    return select_fields(header(docs, form_fields),
                         SHORT_HEADER_WITH_FORM if form_fields else SHORT_HEADER)


def coupons(docs: DataFrame) -> DataFrame:
    """One row per coupon: lineage, then the coupon's fields."""
    return unnest(docs, "coupons", LINEAGE, COUPON_FIELDS)


def lines(docs: DataFrame) -> DataFrame:
    """One row per product line: lineage, then the 45 allowed line fields."""
    return unnest(docs, "products", LINEAGE, LINE_FIELDS)


# Discount fields kept in nested lines.
NESTED_DISCOUNT_FIELDS = ["amount", "code", "name", "id"]
NESTED_LINE_PATHS = (LINE_FIELDS + [f"applied_discounts.{f}" for f in NESTED_DISCOUNT_FIELDS]
                     + [f"product_options.{f}" for f in OPTION_FIELDS])


def lines_nested(docs: DataFrame) -> DataFrame:
    """Product lines with their discounts (amount, code, name, id) and options kept nested.

    One row per product line: lineage, the line fields, then the two lists; null
    lists, empty lists and null elements stay as they are.
    """
    per_line = unnest(docs, "products", LINEAGE, LINE_FIELDS + ["applied_discounts", "product_options"])
    return select_nested_fields(per_line, LINEAGE + NESTED_LINE_PATHS)


def _line_children(docs: DataFrame, child: str, line_keys, fields) -> DataFrame:
    per_line = docs.select(*LINEAGE, F.explode("products").alias("_line"))
    keys = [F.col(f"_line.{k}").alias(k) for k in line_keys]
    per_child = per_line.select(*LINEAGE, *keys, F.explode(f"_line.{child}").alias("_child"))
    return per_child.select(*LINEAGE, *line_keys, *[F.col(f"_child.{f}").alias(f) for f in fields])


def line_discounts(docs: DataFrame) -> DataFrame:
    """One row per discount of each product line: lineage and the discount, no keys."""
    return _line_children(docs, "applied_discounts", [], DISCOUNT_FIELDS)


def line_discounts_keyed(docs: DataFrame) -> DataFrame:
    """Line discounts with the line's order_id, product_id and sku to join back on."""
    return _line_children(docs, "applied_discounts", ["order_id", "product_id", "sku"],
                          DISCOUNT_FIELDS)


def line_options(docs: DataFrame) -> DataFrame:
    """One row per chosen option of each product line, keyed to the line."""
    return _line_children(docs, "product_options", ["order_id", "product_id"], OPTION_FIELDS)


def form_fields(docs: DataFrame) -> DataFrame:
    """One row per free-form billing field: lineage, the order id, name and value."""
    exploded = docs.select(*LINEAGE, F.col("id").alias("order_id"),
                           F.explode("billing_address.form_fields").alias("_f"))
    return exploded.select(*LINEAGE, "order_id", F.col("_f.name").alias("name"),
                           F.col("_f.value").alias("value"))


def lines_with_parent(docs: DataFrame) -> DataFrame:
    """One row per product line carrying every document column, the line and its fields."""
    return unnest_keep_parent(docs, "products", element="pr_struct", prefix="products")


UNNEST_RETURNED = [
    "id", *LINEAGE, "base_wrapping_cost", "total_inc_tax", "wrapping_cost_ex_tax", "external_id",
    "wrapping_cost_inc_tax", "total_ex_tax", "wrapping_cost_tax", "total_tax", "product_id",
    "products_base_wrapping_cost", "products_total_inc_tax", "products_wrapping_cost_ex_tax", "sku",
    "price_ex_tax", "products_external_id", "products_wrapping_cost_inc_tax", "price_inc_tax",
    "products_id", "products_total_ex_tax", "name", "quantity", "order_id",
    "products_wrapping_cost_tax", "type", "products_total_tax",
]

BUILDERS = {
    "order_shipping_addresses": shipping_addresses,
    "order_header": header,
    "order_coupons": coupons,
    "order_lines": lines,
    "order_line_discounts": line_discounts,
}
# The table set for consumers that read lines with their lists and headers with their form fields.
NESTED_BUILDERS = {
    "order_shipping_addresses": shipping_addresses,
    "order_header_with_form_fields": lambda docs: header(docs, form_fields=True),
    "order_coupons": coupons,
    "order_line_discounts_keyed": line_discounts_keyed,
    "order_lines_nested": lines_nested,
}


def normalize(spark: SparkSession, order_lines_df: DataFrame, outputs: Mapping[str, str],
              mode: str = "append", quarantine: str | None = None,
              stage_input: bool = True, builders: Mapping[str, Callable[[DataFrame], DataFrame]] = BUILDERS) -> dict[str, int]:
    """Write the tables of ``builders`` from one read of the documents; return rows per table.

    With ``stage_input`` (for JSON sources) the parsed lines are first
    written once as Parquet under the work folder; the quarantine and the
    tables then read that copy, side by side, each scanning only the columns it needs,
    and a lost executor re-reads the staged files instead of re-parsing the
    source.  A columnar source (the lake's Parquet table, or a batch already
    staged by the run ledger) is read directly with the same pruning.  Row
    counts are observed during the writes themselves, with no extra pass.
    Malformed lines go to ``quarantine`` when given.
    """
    missing = [t for t in builders if t not in outputs]
    if missing:
        raise ValueError(f"no output path for {missing}")
    source = order_lines_df
    if stage_input:
        staged = scratch_path(spark, "order-docs-stage")
        order_lines_df.write.parquet(staged)
        source = spark.read.parquet(staged)
    docs = documents(source)

    def write(table: str) -> int:
        if table not in builders:
            write_json(rejects(source).where(F.col("reason") == "malformed"), quarantine, mode=mode)
            return 0
        out = builders[table](docs)
        obs = Observation(f"rows_{table}")
        write_json(out.observe(obs, F.count(F.lit(1)).alias("rows")), outputs[table], mode=mode)
        write_schema(spark, outputs[table], out.schema)
        return int(obs.get.get("rows", 0) or 0)

    # The writes do not depend on each other, so their tasks share the cluster.
    tables = [*builders, *(["_quarantine"] if quarantine else [])]
    with ThreadPoolExecutor(len(tables)) as pool:
        counts = dict(zip(tables, pool.map(inheritable_thread_target(spark)(write), tables), strict=True))
    if stage_input:
        drop_scratch(spark, staged)
    return {table: counts[table] for table in builders}


def current_documents(docs: DataFrame) -> DataFrame:
    """Each order's latest replicated version: one document per non-null id.

    The latest is the greatest ``_sdc_sequence`` (null lowest), then
    ``_sdc_batched_at``, then ``_sdc_received_at``.  Chosen by ``max_by`` with
    a partial aggregate, so an order with very many versions is reduced on the
    map side.
    """
    keyed = docs.where(F.col("id").isNotNull())
    return latest_per_key(keyed, ["id"], [F.col(c) for c in VERSION_ORDER])


# Buckets of the current-orders store; size so one bucket holds about a gigabyte.
CURRENT_BUCKETS = 64


def order_bucket(id_col: F.Column, buckets: int = CURRENT_BUCKETS) -> F.Column:
    """The current-orders store's bucket of an order id (a partition folder per bucket)."""
    return F.pmod(F.xxhash64(id_col), F.lit(buckets)).cast("int")


def _write_buckets(df: DataFrame, store: str) -> None:
    """Replace the buckets present in ``df``; rows are rebalanced so each bucket gets few files."""
    (df.hint("rebalance", "_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").parquet(store))


def upsert_current(spark: SparkSession, batch_docs: DataFrame, store: str,
                   buckets: int = CURRENT_BUCKETS) -> DataFrame:
    """Merge a batch of documents into the stored current-orders table by id.

    The store holds one document per order id (its latest version), in
    Parquet partitioned by a hash bucket of the id.  A merge reads and
    rewrites only the buckets the batch touches: the list of touched buckets
    is bounded by ``buckets``, so it is safe to turn into a partition filter.
    An older version never replaces a newer one and rerunning a batch
    changes nothing, because the merge keeps the latest version of the union.
    The batch and the merged buckets are staged under the work folder before
    the store is replaced, since a job cannot overwrite the files it reads.
    The first load fixes the number of buckets and the columns, which are
    kept in the store; later merges use those, whatever ``buckets`` says.
    Returns the stored table (without the bucket column) as read back.
    """

    latest = current_documents(batch_docs.drop("source_file", "file_modified_at", "_corrupt_record"))
    layout_path = f"{store.rstrip('/')}/_layout.json"
    first = not path_exists(spark, layout_path)
    if first:
        if path_exists(spark, store):
            raise ValueError(f"{store} exists but is not a current-orders store")
        write_text_file(spark, layout_path, json.dumps({"buckets": buckets, "schema": latest.schema.jsonValue()}))
    layout = json.loads(read_text_file(spark, layout_path))
    schema = T.StructType.fromJson(layout["schema"]).add("_bucket", T.IntegerType())
    latest = latest.withColumn("_bucket", order_bucket(F.col("id"), layout["buckets"]))
    if first:
        _write_buckets(latest, store)
    else:
        batch_path = scratch_path(spark, "current-orders-batch")
        latest.write.parquet(batch_path)
        batch = spark.read.schema(latest.schema).parquet(batch_path)
        touched = [r[0] for r in batch.select("_bucket").distinct().collect()]
        stored = spark.read.schema(schema).parquet(store).where(F.col("_bucket").isin(touched))
        merged = latest_per_key(stored.unionByName(batch), ["id"], [F.col(c) for c in VERSION_ORDER])
        staged = scratch_path(spark, "current-orders-stage")
        merged.write.mode("overwrite").parquet(staged)
        _write_buckets(spark.read.schema(merged.schema).parquet(staged), store)
        drop_scratch(spark, batch_path, staged)
    return spark.read.schema(schema).parquet(store).drop("_bucket")


# ---------------------------------------------------------------------------
# Lake-table queries, (spark, lake_dir) -> DataFrame
# ---------------------------------------------------------------------------

def _docs(spark: SparkSession, lake_dir: str) -> DataFrame:
    pin_utc(spark)
    return documents(lake_table(spark, lake_dir, "order_docs"))


def shipping_addresses_query(spark, lake_dir):
    """One row per shipping address of every stored document version."""
    return shipping_addresses(_docs(spark, lake_dir))


def header_query(spark, lake_dir):
    """The order header's everyday columns, one row per stored document version."""
    return short_header(_docs(spark, lake_dir))


def header_with_form_fields_query(spark, lake_dir):
    """The order header with the billing address's free-form fields kept nested."""
    return short_header(_docs(spark, lake_dir), form_fields=True)


def coupons_query(spark, lake_dir):
    """One row per coupon applied to an order, with the document's lineage."""
    return coupons(_docs(spark, lake_dir))


def lines_query(spark, lake_dir):
    """One row per product line, with the document's lineage."""
    return lines(_docs(spark, lake_dir))


def line_discounts_query(spark, lake_dir):
    """One row per discount applied to a product line, lineage only."""
    return line_discounts(_docs(spark, lake_dir))


def line_discounts_keyed_query(spark, lake_dir):
    """Line discounts with the line's order id, product id and SKU."""
    return line_discounts_keyed(_docs(spark, lake_dir))


def lines_nested_query(spark, lake_dir):
    """Product lines with discounts and options kept nested, cut to their named fields."""
    return lines_nested(_docs(spark, lake_dir))


def line_options_query(spark, lake_dir):
    """One row per option chosen on a product line, keyed to the line."""
    return line_options(_docs(spark, lake_dir))


def form_fields_query(spark, lake_dir):
    """One row per free-form field of an order's billing address."""
    return form_fields(_docs(spark, lake_dir))


def rejects_query(spark, lake_dir):
    """Quarantine report of order lines; the rejects are also written to a quarantine folder."""
    pin_utc(spark)
    bad = rejects(lake_table(spark, lake_dir, "order_docs"))
    folder = scratch_path(spark, "order-quarantine")
    write_json(bad, folder, mode="overwrite")
    return read_json(spark, folder, bad.schema)


def unnest_keep_parent_query(spark, lake_dir):
    """One row per product line with every document column beside it."""
    return lines_with_parent(_docs(spark, lake_dir)).select(*UNNEST_RETURNED)


def lines_sample_query(spark, lake_dir, topk: int = 100):
    """Up to ``topk`` order lines with all parent columns, written to a side folder."""
    full = lines_with_parent(_docs(spark, lake_dir))
    side = scratch_path(spark, "order-lines-sample")
    sample_tap(full, side, topk=topk, prob=1.0)
    return spark.read.schema(full.schema).json(side).select(*UNNEST_RETURNED)


def sample_tap_query(spark, lake_dir, topk: int = 100, prob: float = 1.0):
    """All order lines, passed through a tap that writes up to ``topk`` to a side folder."""
    side = scratch_path(spark, "order-lines-tap")
    return sample_tap(lines(_docs(spark, lake_dir)), side, topk=topk, prob=prob)


SAMPLED_LINE_FIELDS = ["product_id", "sku", "name", "quantity", "total_inc_tax"]


def status_sample(docs: DataFrame, topk: int = 100, seed: int = 17) -> DataFrame:
    """``topk`` random order lines of every status (all, if fewer), and how many lines the status has.

    Every line of a status has the same chance, and the same rows give the same
    sample whatever their order; null is a status of its own.
    """
    per_line = docs.select("status", F.col("id").alias("order_id"), "_sdc_sequence", F.explode("products").alias("_line"))
    rows = per_line.select("status", "order_id", "_sdc_sequence", *[F.col(f"_line.{f}").alias(f) for f in SAMPLED_LINE_FIELDS])
    sample = uniform_sample(rows, topk, seed, groups=["status"], counted_as="candidates")
    return sample.select("status", "candidates", "order_id", "_sdc_sequence", *SAMPLED_LINE_FIELDS)


def status_sample_query(spark, lake_dir, topk: int = 100, seed: int = 17):
    """Random order lines of every status, written to a side folder for inspection."""
    sample = status_sample(_docs(spark, lake_dir), topk, seed)
    side = scratch_path(spark, "order-lines-by-status")
    write_json(sample, side, mode="errorifexists")
    return read_json(spark, side, sample.schema)


def documents_profile(docs: DataFrame) -> DataFrame:
    """The fields that order documents hold, from documents as a table; where a row came from is no field of it."""
    origin = ("source_file", "file_modified_at", "_corrupt_record")
    return field_profile(docs.select(as_json(docs.drop(*origin)).alias("document"), F.col("source_file").alias("file")))


def run_field_profile(spark: SparkSession, job_name: str, input_root: str, output: str) -> DataFrame:
    """Job: list every field of the order files below ``input_root``, declared or not.

    Writes the profile to ``output``, with ``declared`` telling whether the schema that the
    other jobs read with has the field; returns the fields that it lacks.
    """
    configure_jobs(spark, [input_root])
    spark.sparkContext.setJobGroup(job_name, "order field profile")
    lines = read_lines(spark, input_root, input_root, recursive=True)
    profile = field_profile(lines.select(F.col("line").alias("document"), F.col("source_file").alias("file")))
    profile = profile.withColumn("declared", F.col("path").isin(sorted(schema_paths(ORDER_DOC_SCHEMA))))
    write_json(profile, output, mode="overwrite")
    return read_json(spark, output, profile.schema).where("NOT declared")


def documents_profile_query(spark, lake_dir):
    """Every field of the order documents with its types and counts."""
    return documents_profile(_docs(spark, lake_dir))


def sampled_lines(docs, fraction: float, seed: int):
    """Order lines, each kept with probability ``fraction`` by a hash of the seed and its place in the stored files.

    ``docs`` comes straight from a Parquet table; how its files are split into
    tasks does not change the sample.
    """
    placed = docs.withColumns({"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")})
    spread = 1_000_000

    def kept(_, position):
        return F.pmod(F.xxhash64(F.lit(seed), "_file", "_row", position), F.lit(spread)) < int(fraction * spread)

    return lines(documents(placed.withColumn("products", F.filter("products", kept)).drop("_file", "_row")))


def bernoulli_sample_query(spark, lake_dir, fraction: float = 0.1, seed: int = 7):
    """Each order line kept independently with probability ``fraction``."""
    pin_utc(spark)
    return sampled_lines(lake_table(spark, lake_dir, "order_docs"), fraction, seed)


def header_current_query(spark, lake_dir):
    """Latest version of each order, upserted into a current-orders store; short header columns."""
    store = scratch_path(spark, "current-orders")
    current = upsert_current(spark, _docs(spark, lake_dir), store)
    return short_header(current)


def lines_current_query(spark, lake_dir):
    """Lines of each order's latest version only."""
    store = scratch_path(spark, "current-orders")
    current = upsert_current(spark, _docs(spark, lake_dir), store)
    return lines(current)


def shipping_addresses_current_query(spark, lake_dir):
    """Shipping addresses of each order's latest version only."""
    return shipping_addresses(current_documents(_docs(spark, lake_dir).drop("products", "coupons", "billing_address")))


def coupons_current_query(spark, lake_dir):
    """Coupons of each order's latest version only."""
    return coupons(current_documents(_docs(spark, lake_dir).drop("products", "shipping_addresses", "billing_address")))


def normalize_query(spark, lake_dir, mode: str = "overwrite"):
    """Five flat tables written from one read of the documents; rows per table."""
    pin_utc(spark)
    root = scratch_path(spark, "orders-normalized")
    outputs = {t: f"{root}/{t}" for t in TABLES}
    counts = normalize(spark, lake_table(spark, lake_dir, "order_docs"), outputs, mode=mode,
                       quarantine=f"{root}/_quarantine")
    return spark.createDataFrame([(t, counts[t]) for t in TABLES], "table_name string, rows bigint")


def normalize_nested_query(spark, lake_dir, mode: str = "overwrite"):
    """The table set with nested lines, written from one read; rows and distinct orders of each written table."""
    pin_utc(spark)
    root = scratch_path(spark, "orders-nested")
    outputs = {t: f"{root}/{t}" for t in NESTED_BUILDERS}
    source = lake_table(spark, lake_dir, "order_docs")
    counts = normalize(spark, source, outputs, mode=mode, quarantine=f"{root}/_quarantine", builders=NESTED_BUILDERS)

    def held(table: str) -> DataFrame:
        order = "id" if table == "order_header_with_form_fields" else "order_id"
        ids = spark.read.schema(f"{order} bigint").json(outputs[table])
        return ids.agg(F.lit(table).alias("table_name"), F.lit(counts[table]).cast("bigint").alias("rows"),
                       F.count_distinct(order).alias("orders"))

    return reduce(DataFrame.unionByName, map(held, NESTED_BUILDERS))


def select_fields_query(spark, lake_dir):
    """Documents cut to an allow-list of top-level fields (absent names skipped)."""
    allow = LINEAGE + ["id", "status", "customer_id", "date_modified", "gift_wrap_note"]
    return select_fields(_docs(spark, lake_dir), allow)


def select_nested_fields_query(spark, lake_dir):
    """Documents cut to their id and products' ids, SKUs and discount amounts and codes."""
    paths = ["id", "products.product_id", "products.sku", "products.applied_discounts.amount",
             "products.applied_discounts.code"]
    return select_nested_fields(_docs(spark, lake_dir), paths)


def project_array_field_query(spark, lake_dir):
    """Per document, parallel arrays of product ids and SKUs, with the currency."""
    return project_array_field(_docs(spark, lake_dir), "products", ["product_id", "sku"],
                               carry=["currency_code"])


def explode_array_query(spark, lake_dir):
    """One row per coupon element beside the document's id and sequence."""
    return explode_array(_docs(spark, lake_dir), "coupons", ["id", "_sdc_sequence"], as_name="coupon")


def expand_struct_query(spark, lake_dir):
    """Coupon elements promoted to columns beside the lineage columns."""
    return coupons(_docs(spark, lake_dir))


def flatten_struct_query(spark, lake_dir):
    """Billing address fields as columns, one row per document even without an address."""
    return flatten_struct(_docs(spark, lake_dir), "billing_address", LINEAGE, BILLING_WITH_FORM)


def document_columns_query(spark, lake_dir):
    """Order documents as read from files at any depth: key, lineage, a few fields, coupons, origin."""
    pin_utc(spark)
    docs = lake_table(spark, lake_dir, "order_docs")
    return docs.select("id", *LINEAGE, "total_inc_tax", "date_modified", "status", "customer_id",
                       "coupons", "source_file", "file_modified_at", "_corrupt_record")


def normalize_new_files(spark: SparkSession, order_lines_df: DataFrame, ledger, out_root: str,
                        job_name: str = "orders_normalize", mode: str = "overwrite") -> dict[str, int]:
    """Normalize only documents of files no committed run has read, into the run's own folder.

    The run is recorded with its files and committed only after all five
    writes; a failed or stopped run is not committed, so its files are
    normalized again, whole, by the next run into a new folder.
    """
    root = out_root.rstrip("/")
    run_id, new = ledger.claim_new(order_lines_df, job_name, scratch_path(spark, f"{job_name}-batch"))
    folder = f"{root}/run-{run_id}"
    outputs = {t: f"{folder}/{t}" for t in TABLES}
    counts = normalize(spark, new, outputs, mode=mode, quarantine=f"{folder}/_quarantine",
                       stage_input=False)
    ledger.commit(run_id, job_name)
    return counts


def incremental_normalize_query(spark, lake_dir, job_name: str = "orders_normalize"):
    """Rows per flat table written by a run over only the order files not yet normalized."""

    pin_utc(spark)
    ledger = RunLedger(spark, scratch_path(spark, "run-ledger"))
    ledger.adopt(lake_table(spark, lake_dir, "job_runs"))
    counts = normalize_new_files(spark, lake_table(spark, lake_dir, "order_docs"), ledger,
                                 scratch_path(spark, "orders-normalized"), job_name)
    return spark.createDataFrame([(t, counts[t]) for t in TABLES], "table_name string, rows bigint")


def table_transform_query(spark, lake_dir):
    """Two chained table transforms over the documents, one output picked by name.

    The first splits documents into their line and coupon tables; the second
    keeps the lines with a discount beside the coupons; the discounted lines
    are picked.
    """

    def split(tables):
        docs = tables["order_docs"]
        return {"order_lines": unnest(docs, "products", LINEAGE, LINE_FIELDS + ["applied_discounts"]),
                "order_coupons": coupons(docs)}

    def discounted(tables):
        lines_df = tables["order_lines"]
        return {"discounted_lines": lines_df.where(F.size("applied_discounts") > 0).drop("applied_discounts"),
                "order_coupons": tables["order_coupons"]}

    first = table_transform({"order_docs": _docs(spark, lake_dir)}, split)
    return pick(table_transform(first, discounted), "discounted_lines")


def run_normalize_orders(spark: SparkSession, job_name: str, input_root: str,
                         outputs: Mapping[str, str], quarantine: str, mode: str = "append",
                         nested: bool = False) -> dict[str, int]:
    """Job: order documents at any depth under ``input_root`` into five JSON Lines tables.

    With ``nested`` these are the tables of ``NESTED_BUILDERS``.
    """

    configure_jobs(spark, [input_root])
    spark.sparkContext.setJobGroup(job_name, "order normalization")
    return normalize(spark, read_order_docs(spark, input_root, numbered=False), outputs, mode=mode,
                     quarantine=quarantine, builders=NESTED_BUILDERS if nested else BUILDERS)


def run_normalize_new_orders(spark: SparkSession, job_name: str, input_root: str, output_root: str,
                             ledger_path: str) -> dict[str, int]:
    """Job: order files that no committed run of ``job_name`` has read, into ``<output_root>/run-<id>``."""
    configure_jobs(spark, [input_root])
    spark.sparkContext.setJobGroup(job_name, "normalization of new orders")
    ledger = RunLedger(spark, ledger_path)
    new = ledger.new_files(input_root, job_name,
                           lambda paths: read_order_docs(spark, input_root, numbered=False, paths=paths))
    return normalize_new_files(spark, new, ledger, output_root, job_name)


def status_summary(current: DataFrame) -> DataFrame:
    """Current orders per status and currency: order count, totals and the latest change.

    Sums are rounded to cents.  Null status or currency are values of their
    own.
    """
    return current.groupBy("status", "currency_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.round(F.sum("total_inc_tax"), 2).alias("total_inc_tax"),
        F.round(F.sum("refunded_amount"), 2).alias("refunded_amount"),
        F.sum("items_total").alias("items_total"),
        F.max("_sdc_sequence").alias("latest_sequence"))


def status_summary_query(spark, lake_dir):
    """Status report over each order's latest version."""
    nested = ("products", "coupons", "shipping_addresses", "billing_address")
    return status_summary(current_documents(_docs(spark, lake_dir).drop(*nested)))
