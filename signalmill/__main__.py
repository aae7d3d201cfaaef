"""Command line: run the round job, a stream, or any named query.

    spark-submit -m signalmill rounds --data DIR --store DIR [--lexicon-file 1]
    spark-submit -m signalmill stream --data DIR --landing DIR --store DIR [--interval "15 minutes"]
    spark-submit -m signalmill log-stream --log DIR --store DIR
    spark-submit -m signalmill query NAME --data DIR --out DIR

(or ``python -m signalmill ...`` with pyspark installed). ``--data`` is a folder of
``<table>.parquet`` inputs. Query results are written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from signalmill.plans import cycle as C
from signalmill.plans import queries as Q
from signalmill.sinks.tables import TableStore
from signalmill.sources.tables import TableFolder
from signalmill.streaming import jobs as ST


def _query(name: str):
    for module in (Q, ST):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="signalmill")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("rounds", help="process every landed round into the table store")
    r.add_argument("--data", required=True)
    r.add_argument("--store", required=True)
    r.add_argument("--lexicon-file", type=int, default=1)
    s = sub.add_parser("stream", help="keep the table store current from landing files")
    s.add_argument("--data", required=True, help="folder with watch_list, lexicon_files and the starting tables")
    s.add_argument("--landing", required=True, help="folder where landing Parquet files arrive")
    s.add_argument("--store", required=True)
    s.add_argument("--lexicon-file", type=int, default=1)
    s.add_argument("--interval", default="15 minutes")
    g = sub.add_parser("log-stream", help="keep a post table current from message log files")
    g.add_argument("--log", required=True)
    g.add_argument("--store", required=True)
    q = sub.add_parser("query", help="run one named query and write its result")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"signalmill-{args.command}").getOrCreate()
    if args.command == "rounds":
        t = TableFolder(spark, args.data)
        store = TableStore(spark, args.store)
        lexicon = C.load_lexicon(t.lexicon_files(), args.lexicon_file)
        C.run_rounds(store, t.feed_landing(), t.watch_list(), lexicon, t.stored_posts(), t.stored_profiles())
    elif args.command == "stream":
        t = TableFolder(spark, args.data)
        store = TableStore(spark, args.store)
        lexicon = C.load_lexicon(t.lexicon_files(), args.lexicon_file)
        ST.start_round_stream(spark, args.landing, t.watch_list(), lexicon, store, t.stored_posts(),
                              t.stored_profiles(), available_now=False,
                              trigger_interval=args.interval).awaitTermination()
    elif args.command == "log-stream":
        ST.start_log_stream(spark, args.log, TableStore(spark, args.store), available_now=False).awaitTermination()
    else:
        _query(args.name)(spark, args.data).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
