"""Command line: run a job from text files to text files.

    python -m tally seller-counts <inputs...> <output> [--order code|desc|tiebreak|asc]
    python -m tally top-categories <books> <categories> <top10-output> <output> [--by count|id]

On a cluster, ship the package with ``--py-files`` and submit this file.

Run ``python -m tally --help`` for every job.
"""

from __future__ import annotations

import argparse
import json

from tally.plans import billing, book_table, catalogue, invoices, saved
from tally.session import build_session, checkpoint_dir
from tally.sources.lines import scan_lines
from tally.streaming import counts as streaming


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tally", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master, for a run outside spark-submit")
    jobs = parser.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("seller-counts", help="invoices per seller, written as seller<TAB>count")
    p.add_argument("inputs", nargs="+", help="invoice files, folders or globs")
    p.add_argument("output")
    p.add_argument("--order", choices=["code", "desc", "tiebreak", "asc"], default="code")
    p.add_argument("--rejects", help="folder to keep dropped lines in, as Parquet")
    p.add_argument("--single-file", action="store_true")

    p = jobs.add_parser("top-categories", help="the ten largest book categories with names")
    p.add_argument("books")
    p.add_argument("categories")
    p.add_argument("stage_output", help="where the unnamed top ten is kept")
    p.add_argument("output")
    p.add_argument("--by", choices=["count", "id"], default="count")
    p.add_argument("--rejects")
    p.add_argument("-k", type=int, default=catalogue.TOP_K)

    p = jobs.add_parser("seller-ranking-from-saved", help="rank sellers from saved partial counts")
    p.add_argument("saved", nargs="+")
    p.add_argument("output")

    p = jobs.add_parser("top-categories-from-saved", help="named top ten from saved partial counts")
    p.add_argument("saved")
    p.add_argument("categories")
    p.add_argument("output")

    p = jobs.add_parser("create-seller-totals", help="start a seller totals table from saved counts")
    p.add_argument("saved", nargs="+")
    p.add_argument("table")

    p = jobs.add_parser("update-seller-totals", help="add new invoice files to a seller totals table")
    p.add_argument("table")
    p.add_argument("inputs", nargs="+")

    p = jobs.add_parser("load-invoices", help="load invoice files into a typed table, folder by folder")
    p.add_argument("inputs", nargs="+")
    p.add_argument("table")

    p = jobs.add_parser("update-books", help="take catalogue files into the typed table of books")
    p.add_argument("inputs", nargs="+")
    p.add_argument("table")

    for name, text in [("stream-seller-counts", "keep seller counts current"),
                       ("stream-top-categories", "keep the named top ten current")]:
        p = jobs.add_parser(name, help=text)
        p.add_argument("landing", help="folder the files land in")
        if name == "stream-top-categories":
            p.add_argument("categories")
        p.add_argument("sink")
        p.add_argument("--checkpoint", help="defaults to a folder below spark.checkpoint.dir")
        p.add_argument("--once", action="store_true", help="process what has landed, then stop")
        p.add_argument("--max-files", type=int, help="files per micro-batch, to bound a backlog's batches")
    return parser


def main(argv: list[str] | None = None) -> None:
    """Run the job named on the command line (``argv``, or the process arguments)."""
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master)
    if args.job == "seller-counts":
        figures = invoices.run_seller_counts(
            spark, args.inputs, args.output, args.order, args.rejects, args.single_file
        )
        print(json.dumps(figures))
    elif args.job == "top-categories":
        figures = catalogue.run_top_categories(
            spark, args.books, args.categories, args.stage_output, args.output, args.by, args.rejects, args.k
        )
        print(json.dumps(figures))
    elif args.job == "seller-ranking-from-saved":
        saved.run_seller_ranking_from_saved(spark, args.saved, args.output)
    elif args.job == "top-categories-from-saved":
        saved.run_top_categories_from_saved(spark, args.saved, args.categories, args.output)
    elif args.job == "create-seller-totals":
        lines = saved.as_saved(scan_lines(spark, args.saved), saved.SELLER_COUNTS_PREFIX)
        saved.create_seller_totals(lines, args.table)
    elif args.job == "update-seller-totals":
        saved.update_seller_totals(spark, args.table, scan_lines(spark, args.inputs, line_numbers=False))
    elif args.job == "load-invoices":
        billing.load_invoices(scan_lines(spark, args.inputs), args.table, args.inputs)
    elif args.job == "update-books":
        book_table.update_books(args.table, scan_lines(spark, args.inputs))
    else:
        checkpoint = args.checkpoint or f"{checkpoint_dir(spark).rstrip('/')}/{args.job}"
        lines = streaming.read_lines_stream(spark, args.landing, max_files_per_trigger=args.max_files)
        if args.job == "stream-seller-counts":
            query = streaming.start_seller_counts(lines, args.sink, checkpoint, available_now=args.once)
        else:
            query = streaming.start_top_categories(lines, lambda: scan_lines(spark, args.categories), args.sink, checkpoint, available_now=args.once)
        query.awaitTermination()


if __name__ == "__main__":
    main()
