"""Command line: run one job against a catalogue folder.

    python -m docweave backfill --base /data/catalog --target /data/targets/movies
    python -m docweave sync --base /data/catalog --target /data/targets/movies --sources person
    python -m docweave catch-up --base /data/catalog --target /data/targets/movies --batch-size 100
    python -m docweave stream-sync --base /data/catalog --target /data/targets/movies \\
        --checkpoint /data/checkpoints/movies
    python -m docweave export bulk-payloads --base /data/catalog --out /data/exports/run-42

With ``spark-submit``, pass this module's path or package it with ``--py-files``; the
session then comes from the submit settings.
"""

from __future__ import annotations

import argparse
import json

from docweave.session import build_session

EXPORTS = ("bulk-payloads", "repair-actions", "bulk-rejects", "index-drift", "strict-validate",
           "index-snapshot", "index-upsert")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="docweave", description=__doc__.split("\n")[0])
    p.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("backfill", "sync", "catch-up", "stream-sync"):
        s = sub.add_parser(name)
        s.add_argument("--base", required=True, help="folder holding <table>.parquet")
        s.add_argument("--target", required=True, help="document target folder")
        if name in ("sync", "catch-up", "stream-sync"):
            s.add_argument("--sources", nargs="+", default=["filmwork", "person", "genre"])
        if name == "sync":
            s.add_argument("--compact-every", type=int, default=None)
        if name == "catch-up":
            s.add_argument("--batch-size", type=int, default=100)
            s.add_argument("--batches-per-job", type=int, default=None)
        if name == "stream-sync":
            s.add_argument("--checkpoint", required=True)
            s.add_argument("--max-files-per-trigger", type=int, default=None)
    e = sub.add_parser("export")
    e.add_argument("what", choices=EXPORTS)
    e.add_argument("--base", required=True, help="folder holding <table>.parquet")
    e.add_argument("--out", required=True, help="new folder for the written tables or files")
    return p


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    from docweave.plans import exports, sync
    from docweave.streaming import jobs

    if args.job == "backfill":
        r = sync.run_backfill(spark, args.base, args.target)
        result = {"run_id": r.run_id, "version": r.version}
    elif args.job == "sync":
        r = sync.run_sync(spark, args.base, args.target, tuple(args.sources),
                          compact_every=args.compact_every)
        result = {"run_id": r.run_id, "version": r.version}
    elif args.job == "catch-up":
        rs = sync.run_paged_catch_up(spark, args.base, args.target, args.batch_size,
                                     tuple(args.sources), args.batches_per_job)
        result = {"batches": len(rs), "run_ids": [r.run_id for r in rs]}
    elif args.job == "stream-sync":
        q = jobs.start_stream_sync(spark, args.base, args.target, args.checkpoint,
                                   tuple(args.sources), args.max_files_per_trigger)
        q.awaitTermination()
        result = {"stream": "finished"}
    else:
        run = {"bulk-payloads": exports.run_bulk_payloads,
               "repair-actions": exports.run_repair_actions,
               "bulk-rejects": exports.run_bulk_rejects,
               "index-drift": exports.run_index_drift,
               "strict-validate": exports.run_strict_validate,
               "index-snapshot": exports.run_index_snapshot,
               "index-upsert": exports.run_index_upsert}[args.what]
        result = {"written": run(spark, args.base, args.out)}
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main()
