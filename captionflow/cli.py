"""Command-line entry points: build a manifest, caption a manifest or uploads, write the utilisation report.

    python -m captionflow.cli build-manifest --meta-dir DIR --url-col url --output PATH --count N
    python -m captionflow.cli caption-run --manifest PATH --cache PATH --run-dir PATH --run-id ID
    python -m captionflow.cli caption-uploads --uploads DIR --output PATH
    python -m captionflow.cli utilisation-report --tables DIR --output PATH

Each exits with status 1 on failure.  Spark settings (master, checkpoint
folder, ...) come from spark-submit or the environment as usual.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import functions as F

from .operators import manifest as mf
from .plans.captioning import LINES_PER_STEP
from .session import build_session
from .sinks.text import write_url_list
from .sources.shards import read_url_shards
from .sources.url_list import scan_url_list

log = logging.getLogger("captionflow")


def build_manifest_command(spark, meta_dir: str, url_col: str, output: str, count: int,
                           skip_existing: bool = False) -> dict:
    """Read every shard, keep the first ``count`` distinct non-blank URLs, write them stripped, one per line.

    Returns the loaded, non-blank, distinct and selected counts; warns when
    fewer than ``count`` distinct URLs exist.
    """
    if count < 0:
        raise ValueError(f"--count must be >= 0, got {count}")
    rows = read_url_shards(spark, meta_dir, url_col)
    stats = mf.manifest_stats(rows, count).first().asDict()
    manifest = mf.build_manifest(rows, count)
    write_url_list(manifest, output, order_col="ord", value_col="url", mode="ignore" if skip_existing else "overwrite")
    log.info("loaded %d rows, %d non-blank, %d distinct, %d selected", stats["loaded"], stats["non_blank"],
             stats["distinct_raw"], stats["selected"])
    if stats["shortfall"]:
        log.warning("only %d distinct URLs exist, fewer than the %d requested", stats["distinct_raw"], count)
    return stats


def caption_run_command(spark, manifest_path: str, cache_path: str, run_dir: str, run_id: str,
                        partitions: int | None = None, **limits) -> None:
    """Caption a URL list with the default HTTP client and BLIP model (resumes an existing run)."""
    from .plans.captioning import run_captioning
    lines = scan_url_list(spark, manifest_path).select(F.col("line_no").alias("ord"), "url")
    run_captioning(spark, lines, cache_path, run_dir, run_id, partitions=partitions, **limits)


def caption_uploads_command(spark, uploads: str, output: str, **components) -> None:
    """Caption a folder of upload requests; the results page goes to ``output/page``.

    The files are read once and stored as a table under ``output/files``.
    """
    from .plans.captioning import upload_caption_job
    from .sources.uploads import read_upload_dirs
    output = output.rstrip("/")
    read_upload_dirs(spark, uploads).write.mode("overwrite").parquet(f"{output}/files")
    page = upload_caption_job(spark, spark.read.parquet(f"{output}/files"), output, **components)
    page.write.mode("overwrite").parquet(f"{output}/page")


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    parser = argparse.ArgumentParser(prog="captionflow")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build-manifest", help="first N distinct non-blank URLs of all metadata shards")
    b.add_argument("--meta-dir", required=True)
    b.add_argument("--url-col", default="url")
    b.add_argument("--output", required=True)
    b.add_argument("--count", type=int, default=mf.DEFAULT_MANIFEST_SIZE)
    b.add_argument("--skip-existing", action="store_true", help="keep an existing manifest")
    c = sub.add_parser("caption-run", help="caption every URL of a manifest")
    c.add_argument("--manifest", required=True)
    c.add_argument("--cache", required=True)
    c.add_argument("--run-dir", required=True)
    c.add_argument("--run-id", required=True)
    c.add_argument("--partitions", type=int)
    c.add_argument("--lines-per-step", type=int, default=LINES_PER_STEP,
                   help="lines after which results are stored")
    c.add_argument("--timeout-s", type=float, help="stop after this many seconds; run again to resume")
    j = sub.add_parser("caption-uploads", help="caption a folder that holds one folder of images per request")
    j.add_argument("--uploads", required=True)
    j.add_argument("--output", required=True)
    u = sub.add_parser("utilisation-report", help="CPU and RAM percent per node and step")
    u.add_argument("--tables", required=True)
    u.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"captionflow-{args.command}")
    try:
        if args.command == "build-manifest":
            build_manifest_command(spark, args.meta_dir, args.url_col, args.output, args.count, args.skip_existing)
        elif args.command == "caption-run":
            caption_run_command(spark, args.manifest, args.cache, args.run_dir, args.run_id, args.partitions,
                                lines_per_step=args.lines_per_step, timeout_s=args.timeout_s)
        elif args.command == "caption-uploads":
            caption_uploads_command(spark, args.uploads, args.output)
        else:
            from .plans.metrics import write_utilisation_report
            write_utilisation_report(spark, args.tables, args.output)
    except Exception as exc:
        log.error("%s failed: %s", args.command, exc)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
