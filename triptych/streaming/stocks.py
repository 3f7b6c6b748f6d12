"""Stock statistics kept current while price records and fundamentals lines arrive.

Price deliveries replace one another per ticker and day (latest arrival wins,
ties to the larger close), so close statistics cannot simply be added up: a
late correction changes a value already counted. These jobs therefore keep a
table of the current close per ticker and day. A batch upserts the days it
brings, and the figures of the tickers it touches are computed anew from that
table by the operators the batch jobs use.

The audit needs only per-ticker flags and counts, which Spark's own streaming
aggregation keeps. All jobs read their inputs as file streams, record progress
in a checkpoint folder and resume from it after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from triptych.operators import stocks
from triptych.sources.fundamentals import classify_fundamental_lines, parse_fundamental_fields
from triptych.streaming.tables import current, file_stream, run_until_caught_up, snapshot_if_due, write_batch

PRICE_STATS_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("n_days", LongType()),
        StructField("p_mean", DoubleType()),
        StructField("p_min", DoubleType()),
        StructField("p_max", DoubleType()),
        StructField("p_var", DoubleType()),
    ]
)

CLOSES_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("trade_date", DateType()),
        StructField("loaded_at", TimestampType()),
        StructField("close", DoubleType()),
    ]
)
# Distinct good fundamentals lines, by a digest of their text.
SHARES_SCHEMA = StructType(
    [StructField("ticker", StringType()), StructField("line_key", StringType()), StructField("shares", DoubleType())]
)

REPORT_SCHEMA = StructType(
    [StructField("ticker", StringType())]
    + [StructField(c, DoubleType()) for c in ("p_mean", "p_min", "p_max", "p_var", "v_mean", "v_min", "v_max", "v_var")]
)
REPORT_CHANGE_SCHEMA = StructType(list(REPORT_SCHEMA.fields) + [StructField("matched", BooleanType())])

AUDIT_FLAGS_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("price_rows", LongType()),
        StructField("fund_rows", LongType()),
        StructField("priced", BooleanType()),
        StructField("good", BooleanType()),
        StructField("usable", BooleanType()),
    ]
)


def _upsert(spark: SparkSession, rows: DataFrame, table: str, schema: StructType, keys: list[str], batch_id: int) -> DataFrame:
    """Write a batch's rows to a keyed table and return its state with them."""
    write_batch(rows, table, batch_id)
    snapshot_if_due(spark, table, schema, keys, batch_id)
    return current(spark, table, schema, keys, before=batch_id + 1)


def _upsert_closes(spark: SparkSession, prices: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Merge deliveries into the current close per ticker and day; returns all current closes."""
    keys, rank = ["ticker", "trade_date"], ["loaded_at", "close"]
    fresh = prices.where(F.col("close").isNotNull()).groupBy(*keys).agg(F.max(F.struct(*rank)).alias("new"))
    held = current(spark, table, CLOSES_SCHEMA, keys, before=batch_id).select(*keys, F.struct(*rank).alias("old"))
    # A late delivery can be older than the one already held.
    best = fresh.join(held, keys, "left").select(*keys, F.greatest("new", "old").alias("best"))
    return _upsert(spark, best.select(*keys, "best.*"), table, CLOSES_SCHEMA, keys, batch_id)


def streaming_price_stats(
    spark: SparkSession, prices_source: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Close statistics per ticker, published for the changed tickers after each batch.

    Reads the price feed at ``prices_source`` (a folder or pattern of Parquet
    files) as a stream. Writes ``{out_dir}/closes`` and ``{out_dir}/stats`` (one
    partition per batch) and keeps progress in ``{out_dir}/checkpoint``. Returns
    the current statistics: ``ticker, n_days, p_mean, p_min, p_max, p_var``.
    """
    out = out_dir.rstrip("/")
    rows = file_stream(spark, prices_source, files_per_batch).select("ticker", "trade_date", "loaded_at", "close")

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        closes = _upsert_closes(session, batch, f"{out}/closes", batch_id)
        touched = closes.join(batch.select("ticker").distinct(), "ticker", "left_semi")
        _upsert(session, stocks.price_stats(touched), f"{out}/stats", PRICE_STATS_SCHEMA, ["ticker"], batch_id)

    run_until_caught_up(rows, publish, f"{out}/checkpoint")
    return current(spark, f"{out}/stats", PRICE_STATS_SCHEMA, ["ticker"])


def _good_fundamentals(lines: DataFrame) -> DataFrame:
    good = classify_fundamental_lines(lines).where(F.col("reason").isNull())
    fields = parse_fundamental_fields(F.col("line"))
    return good.select(fields[1], F.sha2("line", 256).alias("line_key"), fields[3])


def incremental_stock_report(
    spark: SparkSession,
    fundamentals_source: str,
    prices_source: str,
    out_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The eight-statistic stock report, maintained as both inputs land.

    Fundamentals lines and price records are read as one stream. Current closes
    are kept in ``{out_dir}/closes`` and distinct good lines in ``{out_dir}/shares``,
    so a new share value revalues every day of its ticker. Changed tickers are
    upserted into ``{out_dir}/report`` (a ticker that drops out of the report gets
    ``matched = false``). Returns the current report.
    """
    out = out_dir.rstrip("/")
    prices = file_stream(spark, prices_source, files_per_batch).select("ticker", "trade_date", "loaded_at", "close")
    fundamentals = _good_fundamentals(file_stream(spark, fundamentals_source, files_per_batch))
    changes = prices.unionByName(fundamentals, allowMissingColumns=True)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        try:
            closes = _upsert_closes(session, batch, f"{out}/closes", batch_id)
            lines = batch.where("line_key IS NOT NULL").select("ticker", "line_key", "shares").distinct()
            records = _upsert(session, lines, f"{out}/shares", SHARES_SCHEMA, ["ticker", "line_key"], batch_id)
            touched = batch.select("ticker").distinct()
            report = stocks.stock_report(
                closes.join(touched, "ticker", "left_semi"), records.join(touched, "ticker", "left_semi")
            ).withColumn("matched", F.lit(True))
            rows = touched.join(report, "ticker", "left").withColumn("matched", F.coalesce("matched", F.lit(False)))
            _upsert(session, rows, f"{out}/report", REPORT_CHANGE_SCHEMA, ["ticker"], batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(changes, upsert, f"{out}/checkpoint")
    report = current(spark, f"{out}/report", REPORT_CHANGE_SCHEMA, ["ticker"])
    return report.where("matched").select(*[f.name for f in REPORT_SCHEMA.fields])


def streaming_stock_audit(
    spark: SparkSession,
    fundamentals_source: str,
    prices_source: str,
    out_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Record and ticker counts of both inputs, kept current while they stream in.

    Spark's streaming aggregation keeps per-ticker counts and flags (bad
    fundamentals lines under a NULL ticker); each batch upserts the changed
    tickers into ``{out_dir}/flags``. Returns one row: ``price_records,
    fundamentals_records, price_tickers, fundamentals_tickers, matched_tickers``.
    """
    out = out_dir.rstrip("/")
    prices = file_stream(spark, prices_source, files_per_batch).select(
        "ticker",
        F.lit(1).alias("price_row"),
        F.lit(0).alias("fund_row"),
        F.col("close").isNotNull().alias("priced"),
        F.lit(False).alias("good"),
        F.lit(False).alias("usable"),
    )
    lines = classify_fundamental_lines(file_stream(spark, fundamentals_source, files_per_batch))
    fields = parse_fundamental_fields(F.col("line"))
    good = F.col("reason").isNull()
    fundamentals = lines.select(
        F.when(good, fields[1]).alias("ticker"),
        F.lit(0).alias("price_row"),
        F.lit(1).alias("fund_row"),
        F.lit(False).alias("priced"),
        good.alias("good"),
        (good & fields[3].isNotNull()).alias("usable"),
    )
    flags = prices.unionByName(fundamentals).groupBy("ticker").agg(
        F.sum("price_row").cast("bigint").alias("price_rows"),
        F.sum("fund_row").cast("bigint").alias("fund_rows"),
        F.max("priced").alias("priced"),
        F.max("good").alias("good"),
        F.max("usable").alias("usable"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/flags", batch_id)
        snapshot_if_due(spark, f"{out}/flags", AUDIT_FLAGS_SCHEMA, ["ticker"], batch_id)

    run_until_caught_up(flags, upsert, f"{out}/checkpoint", "update")
    per_ticker = current(spark, f"{out}/flags", AUDIT_FLAGS_SCHEMA, ["ticker"])
    named = F.col("ticker").isNotNull()
    return per_ticker.agg(
        F.coalesce(F.sum("price_rows"), F.lit(0)).cast("bigint").alias("price_records"),
        F.coalesce(F.sum("fund_rows"), F.lit(0)).cast("bigint").alias("fundamentals_records"),
        F.count_if(named & F.col("priced")).alias("price_tickers"),
        F.count_if(named & F.col("good")).alias("fundamentals_tickers"),
        F.count_if(named & F.col("priced") & F.col("usable")).alias("matched_tickers"),
    )
