"""Command line: ``python -m reelbeam <command> ...``.

Commands
  report NAME TABLES_DIR       run one report over the raw tables and print it
  cleaning SOURCE OUTPUT       cleaning job: profile, repair, audit, summary, preview
  analytics SOURCE BASE_OUT    analytics job: base as SQL view 'movies' + four reports
  wordcount SOURCE             the 20 most frequent words (--charset cjk for CJK runs)
  bench SOURCE                 timed genre benchmark
  telemetry INBOX OUTPUT CKPT  run the telemetry stream over the files in INBOX
SOURCE is a folder of catalogue CSV files (or Parquet with --format parquet).
"""

from __future__ import annotations

import argparse
import inspect

from reelbeam.jobs import catalog, streams, telemetry, visits
from reelbeam.session import build_session
from reelbeam.sources.csv import preview

REPORT_MODULES = (catalog, telemetry, visits, streams)


def reports() -> dict:
    found = {}
    for module in REPORT_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelbeam", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None)
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("report")
    r.add_argument("name", choices=sorted(reports()))
    r.add_argument("tables_dir")
    for name, extra in [("cleaning", ["output"]), ("analytics", ["base_output"]), ("wordcount", []), ("bench", [])]:
        p = sub.add_parser(name)
        p.add_argument("source")
        for e in extra:
            p.add_argument(e)
        p.add_argument("--format", default="csv")
        if name == "wordcount":
            p.add_argument("--charset", default="ascii", choices=["ascii", "cjk"])
    t = sub.add_parser("telemetry")
    t.add_argument("inbox")
    t.add_argument("output")
    t.add_argument("checkpoint")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "report":
        preview(reports()[args.name](spark, args.tables_dir), args.rows)
    elif args.command == "cleaning":
        result = catalog.run_catalog_cleaning(spark, args.source, args.output, args.format)
        for title, df in [("missing values", result.profile), ("fields with missing values", result.missing_fields),
                          ("row audit", result.audit), ("numeric summary", result.summary), ("cleaned sample", result.preview)]:
            print(f"== {title}")
            preview(df, args.rows)
    elif args.command == "analytics":
        result = catalog.run_catalog_analytics(spark, args.source, args.base_output, args.format)
        for title, df, n in [("genres", result.genre_stats, 10), ("most rated", result.most_rated, 10),
                             ("years", result.year_trend, 30), ("top 3 per country", result.country_top3, 60)]:
            print(f"== {title}")
            preview(df, n)
    elif args.command == "wordcount":
        from reelbeam.plans import words

        preview(words.word_count(catalog.load_catalog(spark, args.source, args.format), args.charset, 20), 20, False)
    elif args.command == "bench":
        result = catalog.run_genre_stats_bench(spark, args.source, args.format)
        for row in result.rows:
            print(row)
        print(f"wall time {result.seconds:.3f} s")
    elif args.command == "telemetry":
        from reelbeam.sources.streams import read_stream
        from reelbeam.sources.tables import MESSAGE_SCHEMA
        from reelbeam.streaming.telemetry import run_telemetry

        result = run_telemetry(spark, read_stream(spark, args.inbox, MESSAGE_SCHEMA), args.output, args.checkpoint)
        print("== latest per sensor")
        preview(result.latest, args.rows)
        print("== newest messages")
        preview(result.recent, args.rows)


if __name__ == "__main__":
    main()
