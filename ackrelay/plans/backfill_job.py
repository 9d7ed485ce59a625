"""The batch ack job as a runnable program: read the four tables, write its results.

    python -m ackrelay.plans.backfill_job --data /lake/acks --out /lake/acks-applied

writes, under ``--out``, the sync log and machine tables as the ack job leaves
them, the outcome of every ack record and the quarantined records, each as a
Parquet table. Output folders that already exist are never overwritten: the run
fails instead, so an earlier result is not lost by mistake.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ackrelay.operators.decode import quarantine_records
from ackrelay.plans import sync_jobs
from ackrelay.plans.derived import ack_tables
from ackrelay.session import build_session, scratch_path

OUTPUTS = ("sync_log", "machines", "ack_outcomes", "ack_quarantine")


def run_backfill(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the backfill's four result tables under ``out_dir``; return their paths."""
    tables = {
        "sync_log": sync_jobs.ack_sync_backfill(spark, data_dir),
        "machines": sync_jobs.machine_lock_state(spark, data_dir),
        "ack_outcomes": sync_jobs.ack_outcomes(spark, data_dir),
        "ack_quarantine": quarantine_records(ack_tables(spark, data_dir).records),
    }
    paths = {}
    for name in OUTPUTS:
        path = f"{out_dir.rstrip('/')}/{name}"
        tables[name].write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def backfilled_sync_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole backfill into a fresh shared folder and return the sync log it wrote."""
    return spark.read.parquet(run_backfill(spark, data_dir, scratch_path(spark, "backfill"))["sync_log"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Apply every ack record to the sync log and machines.")
    parser.add_argument("--data", required=True, help="folder with ack_records, sync_log and machines")
    parser.add_argument("--out", required=True, help="folder for the result tables (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master; the submitting cluster's by default")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    for name, path in run_backfill(spark, args.data, args.out).items():
        print(f"{name}: {path}")


if __name__ == "__main__":
    main()
