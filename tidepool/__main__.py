"""Command-line entry for spark-submit: ``spark-submit --py-files tidepool.zip -m tidepool <job> ...``.

Jobs:

* ``load``     topic table + subscriber table -> stored tables (batch, idempotent per load)
* ``report``   stored tables -> the dashboard table, as Parquet
* ``capture``  capture-file folder + host cache -> packet messages (JSON lines) and node counts
* ``stream``   continuous traffic job from Kafka or a folder of topic files, until stopped
* ``index``    upload folder -> documents of the search index and rejects; with ``--watch``, continuously
* ``search``   index + search requests -> hits and the requests that can't be answered, as Parquet
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _session(name: str) -> SparkSession:
    from tidepool.session import ensure_settings

    spark = SparkSession.builder.appName(f"tidepool-{name}").getOrCreate()
    ensure_settings(spark)
    return spark


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidepool")
    jobs = parser.add_subparsers(dest="job", required=True)

    load = jobs.add_parser("load", help="load packet messages into the stored tables")
    load.add_argument("--topic", required=True, help="Parquet topic table (msg_offset, arrival_ts, value)")
    load.add_argument("--subscribers", required=True, help="Parquet subscriber table")
    load.add_argument("--out", required=True, help="folder of the stored tables")
    load.add_argument("--load-id", default=None)

    report = jobs.add_parser("report", help="write the dashboard report")
    report.add_argument("--tables", required=True, nargs="+", help="folders holding subscriber_stats and traffic_anomalies, read as one")
    report.add_argument("--as-of", required=True, help="UTC time, e.g. 2026-03-01T18:00:00")
    report.add_argument("--out", required=True)

    cap = jobs.add_parser("capture", help="turn capture files into packet messages")
    cap.add_argument("--lines", required=True, help="folder of capture files, one sub-folder per node")
    cap.add_argument("--host-names", required=True, help="Parquet host cache (ip, hostname)")
    cap.add_argument("--out", required=True)

    stream = jobs.add_parser("stream", help="run the continuous traffic job")
    stream.add_argument("--topic-folder", default=None, help="folder of Parquet topic files")
    stream.add_argument("--kafka", default=None, help="bootstrap servers")
    stream.add_argument("--kafka-topic", default=None)
    stream.add_argument("--subscribers", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--partitions", type=int, required=True, help="how many partitions the topic has")
    stream.add_argument("--idle-seconds", type=float, default=300.0, help="how long windows wait for a silent partition")

    index = jobs.add_parser("index", help="index the audio files of an upload folder")
    index.add_argument("--uploads", required=True, help="folder of uploaded files")
    index.add_argument("--metadata", default=None, help="Parquet table of the uploads' form metadata (path, metadata)")
    index.add_argument("--out", required=True, help="folder of the index and its rejects")
    index.add_argument("--watch", action="store_true", help="go on with files that arrive later, until stopped")

    search = jobs.add_parser("search", help="answer search requests against the audio index")
    search.add_argument("--index", required=True)
    search.add_argument("--requests", required=True)
    search.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = _session(args.job)

    if args.job == "load":
        from tidepool.plans.traffic_load import traffic_batch_load

        topic = spark.read.parquet(args.topic)
        print(traffic_batch_load(spark, topic, spark.read.parquet(args.subscribers), args.out, args.load_id))
    elif args.job == "report":
        from tidepool.operators.reports import dashboard_report
        from tidepool.sources.sinks import stored_rows

        stored = [stored_rows(spark, table, *args.tables) for table in ("subscriber_stats", "traffic_anomalies")]
        dashboard_report(*stored, as_of=args.as_of).write.mode("overwrite").parquet(args.out)
    elif args.job == "capture":
        from tidepool.operators.capture import forward_lines, node_counts
        from tidepool.sources.capture_files import publish_messages, read_capture_files

        flagged = forward_lines(read_capture_files(spark, args.lines), spark.read.parquet(args.host_names))
        flagged = flagged.persist()
        publish_messages(flagged.where("forwarded"), folder=f"{args.out}/messages")
        node_counts(flagged).write.mode("overwrite").parquet(f"{args.out}/node_counts")
    elif args.job == "stream":
        from tidepool.streaming.topic import file_topic_stream, kafka_topic_stream
        from tidepool.streaming.traffic import start_traffic_job

        if args.kafka:
            topic = kafka_topic_stream(spark, args.kafka, args.kafka_topic)
        else:
            topic = file_topic_stream(spark, args.topic_folder)
        queries = start_traffic_job(spark, topic, spark.read.parquet(args.subscribers), args.out, args.partitions,
                                    idle_seconds=args.idle_seconds)
        spark.streams.awaitAnyTermination()
        for query in queries:
            query.stop()
    elif args.job == "index":
        from tidepool.streaming.audio import start_audio_index, upload_stream

        metadata = spark.read.parquet(args.metadata) if args.metadata else None
        trigger = {"processingTime": "60 seconds"} if args.watch else None
        start_audio_index(spark, upload_stream(spark, args.uploads, metadata), args.out, trigger).awaitTermination()
    elif args.job == "search":
        from tidepool.operators.search import exact_search, search_errors

        requests = spark.read.parquet(args.requests)
        exact_search(spark.read.parquet(args.index), requests).write.mode("overwrite").parquet(args.out)
        search_errors(requests).write.mode("overwrite").parquet(args.out.rstrip("/") + "_errors")


if __name__ == "__main__":
    main()
