"""One code per requested account and 30-second window, from a stream of
code requests.

Requests are stamped with their window start and deduplicated on
``(owner_id, account_key, window_start)`` under a watermark, so each window is
emitted once, as soon as its first request arrives (also the last, still
open window), and the deduplication state is dropped once the watermark
passes. A stream-static join adds each account's secret; codes are computed
with column expressions. The Parquet sink and the checkpoint make the output
exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import crypto
from quarry.streaming.sources import run_until_caught_up

WINDOW_SECONDS = crypto.PERIOD


def window_start(ts: str = "ts") -> F.Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / F.lit(WINDOW_SECONDS)) * F.lit(WINDOW_SECONDS))


def code_windows(requests: DataFrame, accounts: DataFrame, watermark: str = "6 hours 30 seconds") -> DataFrame:
    """Streaming (or batch) frame of ``(owner_id, account_key, window_start,
    code)``; ``accounts`` is static ``(owner_id, account_key, pads)``.

    The watermark follows window starts, which lie up to 30 seconds before the
    requests, so it waits that much longer than the 6 hours a request may be late."""
    stamped = requests.select("owner_id", "account_key", window_start().alias("window_start"))
    if requests.isStreaming:
        stamped = stamped.withWatermark("window_start", watermark)
    windows = stamped.dropDuplicates(["owner_id", "account_key", "window_start"])
    joined = windows.join(accounts, ["owner_id", "account_key"], "left")
    return joined.select(
        "owner_id", "account_key", "window_start", crypto.totp(F.col("pads"), F.col("window_start")).alias("code")
    )


def run_code_stream(spark: SparkSession, stream: DataFrame, accounts: DataFrame, out: str) -> DataFrame:
    frame = code_windows(stream, accounts)
    writer = frame.writeStream.format("parquet").outputMode("append").option("path", f"{out}/codes")
    run_until_caught_up(writer, f"{out}/_checkpoint")
    return spark.read.schema("owner_id bigint, account_key string, window_start timestamp, code string").parquet(
        f"{out}/codes"
    )
