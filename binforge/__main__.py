"""Command line: run one named job over a folder of tables.

    python -m binforge list
    python -m binforge run popular_packages --data /path/to/tables [--out /path/to/result] [--show 20]
    python -m binforge run next_builds --data D --param as_of=2026-12-24 --param "targets=['aarch64-apple-darwin']"
    python -m binforge convert --out /path/to/tables [--dump D] [--index-mirror M] [--runs R --logs L] [--releases S]
        [--ledger F] [--pages P] [--manifests I] [--curated C]

Results are written as Parquet with ``--out``, or shown with ``--show``. The session's
``spark.checkpoint.dir`` (set with ``--conf`` or by spark-submit) is where jobs keep
saved results and streaming progress.
"""

from __future__ import annotations

import argparse
import ast
import contextlib
import sys
from datetime import UTC, datetime

from binforge import catalog
from binforge.session import build_session, ship_library


def parameter(text: str) -> tuple[str, object]:
    """``name=value`` with the value as a Python literal, a time (UTC if it names no zone) or else plain text."""
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    with contextlib.suppress(ValueError, SyntaxError):
        return name, ast.literal_eval(value)
    with contextlib.suppress(ValueError):
        time = datetime.fromisoformat(value)
        return name, time if time.tzinfo else time.replace(tzinfo=UTC)
    return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="binforge")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("name", choices=sorted(catalog.JOBS))
    run.add_argument("--data", required=True, help="folder holding the <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument(
        "--param", action="append", default=[], type=parameter, help="parameter of the job as name=value, such as as_of=2026-12-24"
    )
    run.add_argument("--master", default=None)
    run.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    conv = sub.add_parser("convert", help="turn raw inputs into the Parquet table folder")
    conv.add_argument("--out", required=True)
    conv.add_argument("--dump", help="unpacked registry dump (holding data/*.csv)")
    conv.add_argument("--index-mirror", help="root of the sharded version index mirror")
    conv.add_argument("--runs", help="JSON run listing")
    conv.add_argument("--logs", help="folder of <run_id>.log files")
    conv.add_argument("--releases", help="folder of <tag>.json release documents")
    conv.add_argument("--ledger", help="failure ledger: a folder per target with a text file per day")
    conv.add_argument("--pages", help="listing pages: a folder per category with an .html file per page")
    conv.add_argument("--manifests", help="install manifests: <package>/<version>/<target>.json")
    conv.add_argument("--curated", help="text file of the curated list")
    conv.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "convert":
        from binforge.plans import convert

        spark = build_session(args.master)
        written = []
        if args.dump:
            written += convert.convert_registry_dump(spark, args.dump, args.out)
        if args.index_mirror:
            written += convert.convert_index_mirror(spark, args.index_mirror, args.out)
        if args.runs and args.logs:
            written += convert.convert_ci(spark, args.runs, args.logs, args.out)
        if args.releases:
            written += convert.convert_release_documents(spark, args.releases, args.out)
        if args.ledger:
            written += convert.convert_failure_ledger(spark, args.ledger, args.out)
        if args.pages:
            written += convert.convert_listing_pages(spark, args.pages, args.out)
        if args.manifests:
            written += convert.convert_install_manifests(spark, args.manifests, args.out)
        if args.curated:
            written += convert.convert_curated_list(spark, args.curated, args.out)
        for path in written:
            print(path)
        return 0

    if args.command == "list":
        for name in sorted(catalog.JOBS):
            doc = (catalog.JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0

    extra = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, extra=extra)
    if spark.conf.get("spark.checkpoint.dir", None):
        ship_library(spark)
    result = catalog.run(spark, args.name, args.data, **dict(args.param))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
