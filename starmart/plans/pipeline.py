"""The warehouse pipeline: extract, clean, load, gate and publish.

All state lives under one warehouse root (a shared folder):

* ``raw/<feed>``      staged deliveries. Full-refresh feeds are versioned
                      tables; incremental feeds are append-only, one
                      published partition per successful extract run.
* ``clean/<table>``   the seven clean tables and ``cleaning_report``.
* ``<table>``         warehouse tables; ``fact_orders`` is partitioned by
                      ``order_month``.
* ``load_log``, ``lineage``  append-only control tables.

Every table write goes to a new version folder and becomes visible only when
the manifest is republished (see :mod:`starmart.sources.store`), so a stopped
run leaves the published state as it was, and running it again with the same
run time ends in the same state. Only small metadata (marks, counts, the
list of months to rewrite) ever reaches the driver.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.functions.parse import parse_timestamp
from starmart.operators import incremental as inc
from starmart.operators import merge, model, quality
from starmart.operators.analytics import is_live, money_sum, revenue
from starmart.operators.cleaners import clean_all
from starmart.operators.dedup import keep_first
from starmart.operators.model import FACT_COLUMNS, Star
from starmart.plans.quality import FACT_ROW_CEILING, all_checks
from starmart.session import saved_table
from starmart.sources import store
from starmart.sources.csv import read_csv_feed
from starmart.sources.feeds import FEED_COLUMNS, read_feed

LOG = logging.getLogger(__name__)

FULL_REFRESH_FEEDS = ["customers", "geolocation", "products", "sellers",
                      "product_category_name_translation"]
TIMESTAMP_FEEDS = {"orders": "order_purchase_timestamp", "order_reviews": "review_creation_date"}
CHILD_FEEDS = ["order_items", "order_payments"]
CLEAN_TABLES = ["products", "customers", "sellers", "orders", "order_items",
                "order_payments", "order_reviews"]
WAREHOUSE_TABLES = ["dim_date", "dim_geography", "dim_product", "dim_seller", "dim_customer",
                    "fact_orders"]
LINEAGE_SOURCES = {
    "dim_date": [],
    "dim_geography": ["geolocation"],
    "dim_product": ["products"],
    "dim_seller": ["sellers"],
    "dim_customer": ["customers"],
    "fact_orders": ["orders", "order_items", "order_payments", "order_reviews"],
}
LOAD_AS_OF = date(2018, 10, 20)


def _ts_lit(value: datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


class Warehouse:
    """A warehouse root and the jobs that maintain it."""

    def __init__(self, spark: SparkSession, root: str, calendar: tuple[date, date] = model.CALENDAR):
        """``calendar`` has the first and last day of the date dimension."""
        self.spark = spark
        self.calendar = calendar
        self.root = root.rstrip("/")
        self.tables = store.TableStore(spark, self.root)

    # ---- control tables --------------------------------------------------

    def load_log(self) -> DataFrame:
        if self.tables.has("load_log"):
            return self.tables.read("load_log")
        return self.spark.createDataFrame(
            [], "id bigint, table_name string, last_loaded_at timestamp_ntz, rows_loaded bigint, "
                "status string, run_started_at timestamp_ntz, error_message string")

    def _append(self, name: str, rows: DataFrame) -> str:
        """Write the table's current rows plus ``rows`` as a new version."""
        current = self.tables.read(name) if self.tables.has(name) else None
        combined = rows if current is None else current.unionByName(rows)
        return self.tables.write(name, combined.coalesce(1))

    def _log_rows(self, rows: list[tuple]) -> DataFrame:
        df = self.spark.createDataFrame(
            rows, "table_name string, last_loaded_at timestamp_ntz, rows_loaded bigint, "
                  "status string, run_started_at timestamp_ntz, error_message string")
        run = uuid.uuid4().hex  # runs may share a start time
        return df.select(F.xxhash64("table_name", F.lit(run)).alias("id"), *df.columns)

    # ---- extract -----------------------------------------------------------

    def staged(self, feed: str) -> DataFrame:
        """The published staged rows of a feed."""
        name = f"raw/{feed}"
        if not self.tables.has(name):
            return self.spark.createDataFrame([], read_feed_schema(feed))
        return self.tables.read(name).drop("_run")

    def run_extract(self, data_dir: str, run_at: datetime, file_format: str = "parquet") -> DataFrame:
        """One extract run; returns rows loaded per table.

        ``file_format`` of the delivered feeds is parquet or csv.

        Marks come from the load log. Every feed of the run is written as an
        unpublished version first; the staged rows, the full refreshes and the
        load-log rows (which advance the marks) are then published together,
        so a failed run leaves nothing visible and can simply run again. Rows
        that a successful run has staged stay, whatever ``run_at`` later runs have.
        """
        spark = self.spark
        marks = {r["table_name"]: r["mark"]
                 for r in inc.high_water_mark(spark, self.load_log(), list(TIMESTAMP_FEEDS)).collect()}
        counts: dict[str, int] = {}
        new_marks: dict[str, datetime] = {}
        published: dict[str, str] = {}
        run_key = f"{run_at:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"

        def delivered(feed: str) -> DataFrame:
            if file_format == "csv":
                return read_csv_feed(spark, data_dir, feed)
            return read_feed(spark, data_dir, feed, validate=True)

        try:
            for feed in FULL_REFRESH_FEEDS:
                rows = delivered(feed).withColumn("_loaded_at", _ts_lit(run_at))
                obs = Observation(f"extract_{feed}")
                published[f"raw/{feed}"] = self.tables.write(
                    f"raw/{feed}", rows.observe(obs, F.count(F.lit(1)).alias("n")))
                counts[feed] = obs.get["n"]
            run_parts: dict[str, dict[str, str]] = {}
            for feed, ts_col in TIMESTAMP_FEEDS.items():
                rows = delivered(feed)
                ts = parse_timestamp(ts_col)
                picked = (rows.filter(ts > _ts_lit(marks[feed]))
                          .withColumn("_loaded_at", _ts_lit(run_at)).withColumn("_run", F.lit(run_key)))
                obs = Observation(f"extract_{feed}")
                picked = picked.observe(obs, F.count(F.lit(1)).alias("n"), F.max(ts).alias("mark"))
                run_parts[feed] = self.tables.write_parts(f"raw/{feed}", picked, "_run")
                counts[feed] = obs.get["n"]
                new_marks[feed] = obs.get["mark"] or marks[feed]
            loaded_ids = (spark.read.parquet(*run_parts["orders"].values()).select("order_id")
                          if run_parts["orders"] else spark.createDataFrame([], "order_id string"))
            for feed in CHILD_FEEDS:
                rows = delivered(feed)
                picked = (rows.join(loaded_ids, "order_id", "left_semi")
                          .withColumn("_loaded_at", _ts_lit(run_at)).withColumn("_run", F.lit(run_key)))
                obs = Observation(f"extract_{feed}")
                run_parts[feed] = self.tables.write_parts(
                    f"raw/{feed}", picked.observe(obs, F.count(F.lit(1)).alias("n")), "_run")
                counts[feed] = obs.get["n"]
            for feed, parts in run_parts.items():
                published[f"raw/{feed}"] = self.tables.merged_parts(f"raw/{feed}", parts)
        except Exception as err:
            failed = [(t, run_at, 0, "failed", run_at, str(err)) for t in FEED_COLUMNS]
            self.tables.publish({"load_log": self._append("load_log", self._log_rows(failed))})
            raise
        log = [(t, new_marks.get(t, run_at), counts[t], "success", run_at, None) for t in FEED_COLUMNS]
        published["load_log"] = self._append("load_log", self._log_rows(log))
        self.tables.publish(published)
        return spark.createDataFrame([(t, counts[t]) for t in FEED_COLUMNS],
                                     "table_name string, rows_loaded bigint")

    def run_extracts(self, deliveries: list[tuple[str, datetime]], file_format: str = "parquet") -> DataFrame:
        """Extract successive deliveries, each a folder and its run time.

        Every run continues from the marks that the one before left. Returns per run
        (from 1) and table the rows it loaded, and those staged after it.
        """
        rows = []
        for run, (data_dir, run_at) in enumerate(deliveries, 1):
            loaded = self.run_extract(data_dir, run_at, file_format).collect()
            rows += [(run, r.table_name, r.rows_loaded, self.staged(r.table_name).count()) for r in loaded]
        return self.spark.createDataFrame(rows, "run int, table_name string, rows_loaded bigint, rows_staged bigint")

    def stage_records(self, records: dict[str, DataFrame], run_at: datetime) -> DataFrame:
        """Add records to the incremental staging tables; all become visible together.

        Returns the ids of the orders that they belong to.
        """
        run_key = f"{run_at:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
        parts = {f"raw/{feed}": self.tables.write_parts(
            f"raw/{feed}", df.withColumn("_loaded_at", _ts_lit(run_at)).withColumn("_run", F.lit(run_key)), "_run")
            for feed, df in records.items()}
        self.tables.publish({name: self.tables.merged_parts(name, new) for name, new in parts.items() if new})
        written = [folder for new in parts.values() for folder in new.values()]
        if not written:
            return self.spark.createDataFrame([], "order_id string")
        return self.spark.read.schema("order_id string").parquet(*written).distinct()

    def backfill(self, delivered: dict[str, DataFrame], run_at: datetime) -> DataFrame:
        """Stage what the increments lost, once per record; returns the ids of the orders it belongs to.

        That is every order record with a readable purchase time, and every line and
        payment of a staged order. Running it again stages nothing.
        """
        def lost(feed: str) -> DataFrame:
            # Few records are left after the join, and copies of one already lie together.
            return keep_first(delivered[feed].join(self.staged(feed).select("ingest_seq"), "ingest_seq", "left_anti"),
                              ["ingest_seq"], ["received_at"])

        orders = saved_table(lost("orders").where(parse_timestamp("order_purchase_timestamp").isNotNull()), "lost-orders")
        known = self.staged("orders").select("order_id").union(orders.select("order_id"))
        return self.stage_records(
            {"orders": orders} | {f: lost(f).join(known, "order_id", "left_semi") for f in CHILD_FEEDS}, run_at)

    # ---- clean -------------------------------------------------------------

    def run_clean(self, publish: bool = True) -> tuple[DataFrame, dict[str, str]]:
        """Clean the staged tables; returns the seven reports and new versions.

        Each clean table is written once; the report's counts are observed
        during that write, and only the raw row count is a separate (cheap)
        aggregate, so the staged data is not cleaned twice.
        """
        feeds = {f: self.staged(f) for f in FEED_COLUMNS}
        cleaned = clean_all(feeds)
        written, reports, total = {}, None, 0
        for t in CLEAN_TABLES:
            obs = Observation(f"clean_{t}")
            written[f"clean/{t}"] = self.tables.write(f"clean/{t}", cleaned[t].observed(obs))
            rows_in = feeds[t].count()
            total += rows_in
            rep = cleaned[t].report_from(self.spark, obs, rows_in)
            reports = rep if reports is None else reports.unionByName(rep)
        written["clean/cleaning_report"] = self.tables.write("clean/cleaning_report", reports.coalesce(1))
        rows_out = sum(self.spark.read.parquet(written[f"clean/{t}"]).count() for t in CLEAN_TABLES)
        LOG.info("cleaned %d tables: %d rows in, %d rows out", len(CLEAN_TABLES), total, rows_out)
        if publish:
            self.tables.publish(written)
        return self.spark.read.parquet(written["clean/cleaning_report"]), written

    # ---- load --------------------------------------------------------------

    def _clean(self, table: str, versions: dict[str, str] | None) -> DataFrame:
        if versions and f"clean/{table}" in versions:
            return self.spark.read.parquet(versions[f"clean/{table}"])
        return self.tables.read(f"clean/{table}")

    def build(self, as_of: date, clean_versions: dict[str, str] | None = None, tables: list[str] | None = None) -> Star:
        """Warehouse tables merged onto the published ones (lazy).

        With ``tables``, only those are built. The fact then takes its keys from the
        published version of every other dimension, and has none where there is none.
        """
        loading = set(tables or WAREHOUSE_TABLES)
        c = {t: self._clean(t, clean_versions) for t in CLEAN_TABLES}
        existing = {t: self.tables.read(t) for t in WAREHOUSE_TABLES if self.tables.has(t)}
        cal = model.dim_date(self.spark, *self.calendar)
        if "dim_date" in existing:
            cal = merge.insert_if_absent(existing["dim_date"], cal, ["date_key"])
        geo = model.dim_geography(self.staged("geolocation")) if "dim_geography" in loading else None
        products = model.dim_product(c["products"])
        sellers = model.dim_seller(c["sellers"])
        source = c["customers"].withColumnRenamed("customer_zip_code_prefix", "customer_zip_prefix")
        if "dim_customer" in existing:
            customers = merge.scd2_merge(existing["dim_customer"], source, as_of)
        else:
            customers = model.customer_snapshot_dim(c["customers"], as_of)
        for name, key in (("dim_geography", "zip_code_prefix"), ("dim_product", "product_id"),
                          ("dim_seller", "seller_id")):
            if name in existing and name in loading:
                new = {"dim_geography": geo, "dim_product": products, "dim_seller": sellers}[name]
                merged = merge.upsert(existing[name], new, [key])
                if name == "dim_geography":
                    geo = merged
                elif name == "dim_product":
                    products = merged
                else:
                    sellers = merged
        customers, products, sellers = (
            built if name in loading else existing.get(name, built.where("false"))
            for name, built in (("dim_customer", customers), ("dim_product", products), ("dim_seller", sellers)))
        fact = model.fact_orders(c["orders"], c["order_items"], model.payments_per_order(c["order_payments"]),
                                 c["order_reviews"], customers, products, sellers)
        if "fact_orders" in existing:
            fact = merge.upsert(existing["fact_orders"].select(*FACT_COLUMNS), fact,
                                ["order_id", "order_item_id"])
        return Star(fact=fact, dim_date=cal, dim_customer=customers, dim_product=products,
                    dim_seller=sellers, dim_geography=geo)

    def write_star(self, star: Star, tables: list[str] | None = None) -> dict[str, str | dict]:
        """Write the given warehouse tables, or all, as new versions (not yet published)."""
        out: dict[str, str | dict] = {}
        for name, df in star.tables().items():
            if tables and name not in tables:
                continue
            if name == "fact_orders":
                path = self.tables.write(name, df.hint("rebalance", "order_month"), partition_by="order_month")
                out[name] = {d.split("=", 1)[1]: f"{path}/{d}" for d in self.tables.fs.list_dirs(path)
                             if d.startswith("order_month=")}
            else:
                out[name] = self.tables.write(name, df)
        return out

    def run_load(self, as_of: date | None = None, clean_versions: dict[str, str] | None = None,
                 publish: bool = True, run_at: datetime | None = None,
                 tables: list[str] | None = None) -> tuple[DataFrame, dict]:
        """Load the warehouse; returns table sizes and the new versions.

        ``as_of`` dates new customer versions, by default with the day of the
        run. With ``tables``, only those are loaded and the others stay as they are.
        """
        if unknown := set(tables or []) - set(WAREHOUSE_TABLES):
            raise ValueError(f"no such warehouse tables: {', '.join(sorted(unknown))}")
        run_at = run_at or datetime.now()
        star = self.build(as_of or run_at.date(), clean_versions, tables)
        written = self.write_star(star, tables)
        sizes = self._sizes(written)
        lineage = self.lineage_rows(sizes, clean_versions, run_at)
        if publish:
            written_all = dict(written)
            written_all["lineage"] = self._append("lineage", lineage)
            self.tables.publish(written_all)
        return (self.spark.createDataFrame(sorted(sizes.items()), "table_name string, rows bigint"),
                {"tables": written, "lineage": lineage})

    def read_version(self, value: str | dict) -> DataFrame:
        if isinstance(value, str):
            return self.spark.read.parquet(value)
        base = next(iter(value.values())).rsplit("/", 2)[0]
        return self.spark.read.option("basePath", base).parquet(*value.values()).drop("version")

    def _sizes(self, written: dict) -> dict[str, int]:
        return {name: self.read_version(v).count() for name, v in written.items()}

    def lineage_rows(self, sizes: dict[str, int], clean_versions: dict[str, str] | None,
                     run_at: datetime) -> DataFrame:
        """One row per (source, target): summed staged source rows, target size."""
        source_rows = {}
        loaded = {target: sources for target, sources in LINEAGE_SOURCES.items() if target in sizes}
        for sources in loaded.values():
            for s in sources:
                if s not in source_rows:
                    df = self.staged(s) if s == "geolocation" else self._clean(s, clean_versions)
                    source_rows[s] = df.count()
        rows = []
        for target, sources in loaded.items():
            rows_in = sum(source_rows[s] for s in sources)
            for s in sources or ["-"]:
                rows.append((s, target, rows_in, sizes[target], "load", run_at))
        return self.spark.createDataFrame(
            rows, "source_table string, target_table string, rows_in bigint, rows_out bigint, "
                  "stage string, run_at timestamp_ntz")

    # ---- gate and publish ----------------------------------------------------

    def run_end_to_end(self, data_dir: str, run_at: datetime, as_of: date | None = None,
                       max_rows: int = FACT_ROW_CEILING, file_format: str = "parquet") -> DataFrame:
        """Extract, clean, load into candidates, gate, then publish.

        Candidates are written as unpublished versions. The gate report is
        written in any case; the candidates are published only when every
        check passes, otherwise :class:`QualityGateFailed` is raised and the
        published warehouse stays as it was.
        """
        self.run_extract(data_dir, run_at, file_format)
        _, clean_versions = self.run_clean(publish=False)
        _, loaded = self.run_load(as_of, clean_versions, publish=False, run_at=run_at)
        written = loaded["tables"]
        report = self._gate({name: self.read_version(v) for name, v in written.items()}, max_rows)
        publish = dict(written)
        publish.update(clean_versions)
        publish["lineage"] = self._append("lineage", loaded["lineage"])
        self.tables.publish(publish)
        return report

    def run_gate(self, max_rows: int = FACT_ROW_CEILING) -> DataFrame:
        """Check the published warehouse; the report is published even if a check fails."""
        tables = {name: self.tables.read(name) for name in WAREHOUSE_TABLES}
        return self._gate(tables, max_rows)

    def _gate(self, tables: dict[str, DataFrame], max_rows: int) -> DataFrame:
        star = Star(fact=tables["fact_orders"], **{t: tables[t] for t in WAREHOUSE_TABLES if t != "fact_orders"})
        report = quality.gate_report(all_checks(star, self.load_log(), max_rows))
        path = self.tables.write("quality_report", report.coalesce(1))
        self.tables.publish({"quality_report": path})
        report = self.spark.read.parquet(path)
        quality.enforce(report)
        return report

    # ---- month-scoped refresh -------------------------------------------------

    def refresh_fact_months(self, new_fact: DataFrame) -> list[int]:
        """Upsert new fact lines, rewriting only the months that change.

        Lines are compared with the stored fact on every column; a changed or
        new line marks its month, and a moved line also marks its old month.
        Marked months are rewritten from the merged table, marked months left
        without lines are retired from the manifest, and every other month
        keeps its files. Returns the rewritten or retired months.
        """
        keys = ["order_id", "order_item_id"]
        stored = self.tables.read("fact_orders").select(*FACT_COLUMNS)
        compared = [c for c in FACT_COLUMNS if c not in keys + ["order_key"]]
        old = stored.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in compared],
                            F.col("order_key").alias("_old_key"))
        joined = merge.assert_unique(new_fact, keys).join(old, keys, "left")
        differs = F.lit(False)
        for c in compared:
            differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        lines = saved_table(joined.withColumn("_changed", differs | F.col("_old_key").isNull())
                            .withColumn("order_key", F.coalesce(F.col("_old_key"), F.col("order_key")))
                            .select(*FACT_COLUMNS, "_old_order_month", "_changed"), "compared-lines")
        changed = lines.filter("_changed")
        months = (changed.select(F.col("order_month").alias("m"))
                  .unionByName(changed.filter(F.col("_old_order_month").isNotNull())
                               .select(F.col("_old_order_month").alias("m")))
                  .distinct().collect())
        touched = sorted(r["m"] for r in months if r["m"] is not None)
        if not touched:
            return []
        in_touched = F.col("order_month").isin(touched)
        rewrite = (stored.filter(in_touched).join(lines.select(*keys), keys, "left_anti").select(*FACT_COLUMNS)
                   .unionByName(lines.filter(in_touched).select(*FACT_COLUMNS)))
        path = self.tables.write("fact_orders", rewrite.hint("rebalance", "order_month"), partition_by="order_month")
        parts = dict(self.tables.published()["fact_orders"])
        for m in touched:
            parts.pop(str(m), None)
        for d in self.tables.fs.list_dirs(path):
            if d.startswith("order_month="):
                parts[d.split("=", 1)[1]] = f"{path}/{d}"
        self.tables.publish({"fact_orders": parts})
        return touched


    def replace_orders(self, lines: DataFrame, orders: DataFrame) -> tuple[list[int], dict[str, str]]:
        """Replace the fact lines of ``orders`` with ``lines``, month by month.

        Months holding an old or new line of those orders are rewritten from
        the merged table; such months left without lines are retired, and
        every other month keeps its files. Returns the touched months, and the
        folders of all months for the caller to publish.
        """
        lines = lines.select(*FACT_COLUMNS)
        if not self.tables.has("fact_orders"):
            parts = self._write_months(lines)
            return sorted(int(m) for m in parts), parts
        parts = dict(self.tables.published()["fact_orders"])
        stored = self.tables.read("fact_orders").select(*FACT_COLUMNS)
        old = stored.join(orders, "order_id", "left_semi")
        touched = sorted(r["order_month"] for r in old.select("order_month").unionByName(
            lines.select("order_month")).distinct().collect() if r["order_month"] is not None)
        if touched:
            merged = stored.join(orders, "order_id", "left_anti").unionByName(lines)
            written = self._write_months(merged.filter(F.col("order_month").isin(touched)))
            parts = {m: path for m, path in parts.items() if int(m) not in touched} | written
        return touched, parts

    def _write_months(self, fact: DataFrame) -> dict[str, str]:
        path = self.tables.write("fact_orders", fact.hint("rebalance", "order_month"), partition_by="order_month")
        return {d.split("=", 1)[1]: f"{path}/{d}" for d in self.tables.fs.list_dirs(path)
                if d.startswith("order_month=")}


def read_feed_schema(feed: str) -> str:
    cols = ", ".join(f"{c} string" for c in FEED_COLUMNS[feed])
    return f"{cols}, received_at timestamp_ntz, ingest_seq bigint, _loaded_at timestamp_ntz"


# ---- jobs over a delivery folder ---------------------------------------------

# Deliveries received before this instant form the stored fact that
# refresh_fact_months then refreshes with everything delivered.
REFRESH_CUTOVER = datetime(2018, 6, 1)


def _run_time(spark: SparkSession, data_dir: str) -> datetime:
    """The run time of a one-shot run: the newest delivery of the orders feed."""
    newest = read_feed(spark, data_dir, "orders").agg(F.max("received_at")).first()[0]
    return newest or datetime(1970, 1, 1)


def _fresh(spark: SparkSession, name: str) -> Warehouse:
    from starmart.session import scratch_path
    return Warehouse(spark, scratch_path(spark, name))


def run_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """One extract run into an empty warehouse; rows loaded per table."""
    return _fresh(spark, "run_extract").run_extract(data_dir, _run_time(spark, data_dir))


def run_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract then clean; the seven cleaning reports."""
    wh = _fresh(spark, "run_clean")
    wh.run_extract(data_dir, _run_time(spark, data_dir))
    reports, _ = wh.run_clean()
    return reports


def run_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, clean and load an empty warehouse; table sizes."""
    wh = _fresh(spark, "run_load")
    run_at = _run_time(spark, data_dir)
    wh.run_extract(data_dir, run_at)
    wh.run_clean()
    sizes, _ = wh.run_load(LOAD_AS_OF, run_at=run_at)
    return sizes


def lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lineage rows recorded by one warehouse load."""
    wh = _fresh(spark, "lineage")
    run_at = _run_time(spark, data_dir)
    wh.run_extract(data_dir, run_at)
    wh.run_clean()
    wh.run_load(LOAD_AS_OF, run_at=run_at)
    return wh.tables.read("lineage")


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality-gate report of one full run; publishes only when it passes."""
    wh = _fresh(spark, "run_end_to_end")
    return wh.run_end_to_end(data_dir, _run_time(spark, data_dir), LOAD_AS_OF)


def _fact_from(feeds: dict[str, DataFrame], spark: SparkSession) -> DataFrame:
    from starmart.plans.warehouse import build_star
    return build_star(feeds, clean_all(feeds), spark).fact.select(*FACT_COLUMNS)


def refresh_fact_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact of early deliveries, then refresh it month by month."""
    from starmart.sources.feeds import read_feeds
    feeds = read_feeds(spark, data_dir)
    early = {f: df.filter(F.col("received_at") < _ts_lit(REFRESH_CUTOVER)) for f, df in feeds.items()}
    wh = _fresh(spark, "refresh_fact_months")
    wh.tables.publish({"fact_orders": _write_fact(wh, _fact_from(early, spark))})
    wh.refresh_fact_months(_fact_from(feeds, spark))
    return wh.tables.read("fact_orders").select(*FACT_COLUMNS)


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact alone from all deliveries, against dimensions that only know the early ones.

    Returns the stored fact with the ids of the dimension rows that its keys point to.
    """
    from starmart.sources.feeds import read_feeds
    feeds = read_feeds(spark, data_dir)
    early = {f: df.filter(F.col("received_at") < _ts_lit(REFRESH_CUTOVER)) for f, df in feeds.items()}
    wh, run_at = _fresh(spark, "load_fact"), _run_time(spark, data_dir)
    for given, tables in ((early, ["dim_product", "dim_seller", "dim_customer", "fact_orders"]), (feeds, ["fact_orders"])):
        cleaned = clean_all(given)
        wh.tables.publish({f"clean/{t}": wh.tables.write(f"clean/{t}", cleaned[t].data) for t in CLEAN_TABLES})
        wh.run_load(LOAD_AS_OF, run_at=run_at, tables=tables)
    fact = wh.tables.read("fact_orders").select(*FACT_COLUMNS)
    for party in ("customer", "product", "seller"):
        fact = fact.join(wh.tables.read(f"dim_{party}").select(f"{party}_key", f"{party}_id"), f"{party}_key", "left")
    keys = ["order_key", "order_id", "order_item_id", "customer_key", "product_key", "seller_key"]
    return fact.select(*keys, "customer_id", "product_id", "seller_id", *(c for c in FACT_COLUMNS if c not in keys))


def backfill_lost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair what the daily increments lost; per month, live lines and revenue before and after.

    The warehouse starts with the records that the daily runs loaded and the fact made
    of them. The lost records are then staged, and the fact lines of their orders derived anew.
    """
    from starmart.plans.ingest import Replay
    from starmart.sources.feeds import read_feeds
    feeds, run_at = read_feeds(spark, data_dir), _run_time(spark, data_dir)
    replay, wh = Replay(feeds), _fresh(spark, "backfill_lost_rows")
    loaded = {"orders": replay.loaded_orders()} | {f: replay.child_loads(f) for f in CHILD_FEEDS}
    wh.stage_records({f: keep_first(feeds[f].join(df.select("ingest_seq"), "ingest_seq", "left_semi"),
                                    ["ingest_seq"], ["received_at"]) for f, df in loaded.items()}, run_at)

    def fact(orders: DataFrame | None = None) -> DataFrame:
        """Fact lines of the staged records, or only those of the given orders."""
        records = feeds | {f: wh.staged(f).drop("_loaded_at") for f in loaded}
        if orders is not None:
            records |= {f: records[f].join(orders, "order_id", "left_semi") for f in (*loaded, "order_reviews")}
        return _fact_from(records, spark)

    def live(side: str) -> DataFrame:
        stored = wh.tables.read("fact_orders") if wh.tables.has("fact_orders") else fact().where("false")
        return stored.where(is_live()).groupBy("order_month").agg(
            F.count("*").alias(f"lines_{side}"), money_sum(revenue()).alias(f"revenue_{side}"))

    wh.tables.publish({"fact_orders": _write_fact(wh, fact())})
    before = live("before")
    restored = saved_table(wh.backfill(feeds, run_at), "restored-orders")
    _, months = wh.replace_orders(saved_table(fact(restored), "restored-lines"), restored)
    wh.tables.publish({"fact_orders": months})
    zero = F.lit(0).cast("decimal(18,2)")
    return before.join(live("after"), "order_month", "full").select(
        F.col("order_month").cast("int").alias("order_month"),
        *(F.coalesce(f"lines_{side}", F.lit(0)).cast("long").alias(f"lines_{side}") for side in ("before", "after")),
        *(F.coalesce(f"revenue_{side}", zero).alias(f"revenue_{side}") for side in ("before", "after")))


def _write_fact(wh: Warehouse, fact: DataFrame) -> dict[str, str]:
    path = wh.tables.write("fact_orders", fact.hint("rebalance", "order_month"), partition_by="order_month")
    return {d.split("=", 1)[1]: f"{path}/{d}" for d in wh.tables.fs.list_dirs(path)
            if d.startswith("order_month=")}
