"""The flight application: the daily-delay rollup and the surge alerts, run together.

    python -m skyroll.app --band-minutes 60 --min-count 2 --sink-mode upsert \\
        --airports /data/airports.csv --kafka-servers broker:9092 --alert-topic flight-anomalies \\
        --jdbc-url jdbc:postgresql://db:5432/delays_db --jdbc-user ... --jdbc-password ...

Without --kafka-servers the input topic is read from --input-path (a captured topic in
Parquet) and alerts go to --alert-path; without --jdbc-url the delays table is kept as
Parquet snapshots under --delays-path. Checkpoints live under --checkpoint-root, one
folder per query and sink mode.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyroll.session import use_utc
from skyroll.sinks.delay_table import FileDelayTable, JdbcDelayTable
from skyroll.sources.airports import read_airports_csv
from skyroll.sources.topics import read_topic
from skyroll.streaming.jobs import decoded_event_stream, start_daily_delay_job, start_surge_alert_job

INPUT_TOPIC = "flights-input"

# Sink modes by name, with the single-letter names the original launch scripts used.
SINK_MODE_NAMES = {"upsert": "upsert", "replace": "replace", "A": "upsert", "C": "replace"}


@dataclass
class AppConfig:
    band_minutes: int
    min_count: int
    sink_mode: str
    airports: str
    checkpoint_root: str
    kafka_servers: str | None = None
    input_topic: str = INPUT_TOPIC
    alert_topic: str | None = None
    input_path: str | None = None
    alert_path: str | None = None
    jdbc_url: str | None = None
    jdbc_table: str = "delays"
    jdbc_properties: dict = field(default_factory=dict)
    delays_path: str | None = None
    console: bool = True
    state_partitions: int | None = None
    min_partitions: int | None = None

    def validate(self) -> "AppConfig":
        problems = []
        if self.band_minutes <= 0:
            problems.append("band minutes (D) must be a positive whole number")
        if self.min_count < 1:
            problems.append("minimum count (N) must be at least 1")
        if self.sink_mode not in SINK_MODE_NAMES:
            problems.append(f"sink mode must be one of {sorted(SINK_MODE_NAMES)}")
        if not self.airports:
            problems.append("the airports path is required")
        if self.kafka_servers:
            if not self.alert_topic:
                problems.append("an alert topic is required with Kafka")
        elif not (self.input_path and self.alert_path):
            problems.append("without Kafka, give --input-path and --alert-path")
        if not self.jdbc_url and not self.delays_path:
            problems.append("give --jdbc-url or --delays-path for the delays table")
        if problems:
            raise ValueError("; ".join(problems))
        self.sink_mode = SINK_MODE_NAMES[self.sink_mode]
        return self


def parse_args(argv: list[str]) -> AppConfig:
    p = argparse.ArgumentParser(prog="skyroll.app", description=__doc__.split("\n\n")[0])
    p.add_argument("--band-minutes", type=int, required=True, help="D: width of the band above 30 minutes")
    p.add_argument("--min-count", type=int, required=True, help="N: in-band arrivals that raise an alert")
    p.add_argument("--sink-mode", required=True, help="upsert (or A) / replace (or C)")
    p.add_argument("--airports", required=True, help="airport file(s): CSV, or a Parquet table ending in .parquet")
    p.add_argument("--checkpoint-root", required=True)
    p.add_argument("--kafka-servers")
    p.add_argument("--input-topic", default=INPUT_TOPIC)
    p.add_argument("--alert-topic")
    p.add_argument("--input-path")
    p.add_argument("--alert-path")
    p.add_argument("--jdbc-url")
    p.add_argument("--jdbc-table", default="delays")
    p.add_argument("--jdbc-user")
    p.add_argument("--jdbc-password")
    p.add_argument("--delays-path")
    p.add_argument("--no-console", action="store_true")
    p.add_argument("--state-partitions", type=int, help="partitions of the streaming state (fixed at first start)")
    p.add_argument("--min-partitions", type=int, help="split the Kafka input over at least this many tasks")
    a = p.parse_args(argv)
    props = {k: v for k, v in (("user", a.jdbc_user), ("password", a.jdbc_password)) if v}
    return AppConfig(
        band_minutes=a.band_minutes, min_count=a.min_count, sink_mode=a.sink_mode, airports=a.airports,
        checkpoint_root=a.checkpoint_root, kafka_servers=a.kafka_servers, input_topic=a.input_topic,
        alert_topic=a.alert_topic, input_path=a.input_path, alert_path=a.alert_path, jdbc_url=a.jdbc_url,
        jdbc_table=a.jdbc_table, jdbc_properties=props, delays_path=a.delays_path, console=not a.no_console,
        state_partitions=a.state_partitions, min_partitions=a.min_partitions,
    ).validate()


def load_airports(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_airports_csv(spark, path, header=False)


def start_app(spark: SparkSession, cfg: AppConfig, trigger: dict | None = None,
              input_filter: str | None = None) -> list[StreamingQuery]:
    """Start the rollup (with its delays-table sink) and the alert publisher on one input.

    `input_filter` narrows a captured-topic folder to matching file names.
    """
    use_utc(spark)
    airports = load_airports(spark, cfg.airports)
    if cfg.kafka_servers:
        kafka_in = {"kafka.bootstrap.servers": cfg.kafka_servers, "subscribe": cfg.input_topic}
        messages = read_topic(spark, kafka=kafka_in, stream=True, starting="latest", min_partitions=cfg.min_partitions)
        kafka_out = {"kafka.bootstrap.servers": cfg.kafka_servers, "topic": cfg.alert_topic}
    else:
        messages = read_topic(spark, path=cfg.input_path, stream=True, file_filter=input_filter)
        kafka_out = None
    events = decoded_event_stream(messages)
    if cfg.jdbc_url:
        table = JdbcDelayTable(spark, cfg.jdbc_url, cfg.jdbc_table, cfg.jdbc_properties,
                               rejects_path=f"{cfg.checkpoint_root}/delays-rejects")
    else:
        table = FileDelayTable(spark, cfg.delays_path)
    rollup = start_daily_delay_job(
        events, airports, table, checkpoint=f"{cfg.checkpoint_root}/delays-{cfg.sink_mode}", mode=cfg.sink_mode,
        trigger=trigger, console=cfg.console, state_partitions=cfg.state_partitions,
    )
    alerts = start_surge_alert_job(
        events, airports, checkpoint=f"{cfg.checkpoint_root}/alerts", band_minutes=cfg.band_minutes,
        min_count=cfg.min_count, kafka=kafka_out, path=cfg.alert_path, trigger=trigger,
        state_partitions=cfg.state_partitions,
    )
    return [rollup, alerts]


def main(argv: list[str] | None = None) -> None:
    import sys

    cfg = parse_args(sys.argv[1:] if argv is None else argv)
    spark = (
        SparkSession.builder.appName("skyroll-flight-app")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    start_app(spark, cfg)
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
